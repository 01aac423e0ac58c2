"""Column expressions shared by the operators.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from fieldpulse.functions.columns import (
    clip_lower,
    clip_upper,
    day_name,
    first_chars,
    hour_label,
    iso_date,
    lenient_number,
    long_date,
    month_name,
    order_free_mean,
    parse_text_timestamp,
    percent_label,
    ratio_or_zero,
    round_half_even,
    seconds_between,
    thousands,
    weekday_index,
)
from fieldpulse.functions.sizing import broadcast_if_small
