"""Scalar column helpers.

Each helper pins down one behaviour that a naive Spark expression gets
subtly wrong: lenient number parsing, text timestamps in two layouts,
sub-second time differences between zone-less timestamps, and rounding that
scales first and then rounds half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional fraction or
# exponent. Anything else (``n/a``, empty text, ``NaN``) is not a number.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The two timestamp layouts found in the planning extracts:
# ISO ``yyyy-MM-dd HH:mm:ss`` and US ``M/d/yyyy H:mm``.
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_US = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c) -> Column:
    """Text without white space (blanks, tabs, line ends) around it."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def lenient_number(c) -> Column:
    """Text to double: surrounding blanks ignored, anything else null."""
    text = stripped(_col(c).cast("string"))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_text_timestamp(c, strict: bool = False) -> Column:
    """Text to ``timestamp_ntz`` in the ISO or US layout; other text is null.

    With ``strict`` a non-blank text in neither layout fails the query
    instead of becoming null.

    Fields are pulled out with regular expressions and assembled with
    ``try_make_timestamp_ntz``, so the wall-clock value never passes through
    the session time zone and impossible dates (30 February) become null.
    """
    text = stripped(_col(c).cast("string"))

    def part(pattern, i):
        return F.regexp_extract(text, pattern, i).try_cast("int")

    zero = F.lit(0).cast("decimal(16,6)")
    iso = F.when(
        text.rlike(_ISO),
        F.try_make_timestamp_ntz(
            part(_ISO, 1), part(_ISO, 2), part(_ISO, 3), part(_ISO, 4), part(_ISO, 5),
            part(_ISO, 6).cast("decimal(16,6)"),
        ),
    )
    us = F.when(
        text.rlike(_US),
        F.try_make_timestamp_ntz(
            part(_US, 3), part(_US, 1), part(_US, 2), part(_US, 4), part(_US, 5), zero,
        ),
    )
    parsed = F.coalesce(iso, us)
    if strict:
        bad = parsed.isNull() & text.isNotNull() & (text != F.lit(""))
        return F.when(bad, F.raise_error(F.concat(F.lit("unparseable timestamp text: "), text)).cast("timestamp_ntz")).otherwise(parsed)
    return parsed


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds with microsecond fractions; null if either is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def round_half_even(c, digits: int) -> Column:
    """Scale by ``10**digits``, round half to even, scale back.

    This is how the analyses round (``1.015`` becomes ``1.01`` at two
    places, because the double is slightly below the tie), which differs from
    ``bround``'s exact decimal rounding.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


# Magnitude below which a value fits ``decimal(38, 12)`` so well that sums of
# up to a trillion of them cannot overflow.
_EXACT_SUM_LIMIT = 1e14


def order_free_mean(c) -> Column:
    """Mean (an aggregate) whose value does not depend on row order.

    A double sum depends on the order in which rows and partial sums arrive,
    which changes with partitioning; at a rounding tie that moves a rounded
    mean by one unit in the last place. Here values are summed as exact
    ``decimal(38, 12)`` numbers. Values too large for that (or NaN) have a
    double sum of their own, which is added to it, so they never change how
    the others are summed.
    """
    x = _col(c)
    fits = F.abs(x) < F.lit(_EXACT_SUM_LIMIT)
    exact = F.sum(F.when(fits, x).cast("decimal(38,12)")).cast("double")
    large = F.sum(F.when(~fits, x))
    return F.try_divide(F.coalesce(exact, F.lit(0.0)) + F.coalesce(large, F.lit(0.0)), F.count(x))


def ratio_or_zero(numerator, denominator) -> Column:
    """``numerator / denominator``, or 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(_col(numerator), _col(denominator)), F.lit(0.0))


def first_chars(c, n: int) -> Column:
    """First ``n`` characters of the text, as stored (no trimming)."""
    return F.substring(_col(c).cast("string"), 1, n)


def weekday_index(c) -> Column:
    """Weekday of a date, Monday = 0 to Sunday = 6."""
    return F.weekday(_col(c))


def day_name(c) -> Column:
    """Full English weekday name, ``Monday`` ... ``Sunday``."""
    return F.date_format(_col(c), "EEEE")


def month_name(c) -> Column:
    """Full English month name, ``January`` ... ``December``."""
    return F.date_format(_col(c), "MMMM")


def clip_upper(c, upper) -> Column:
    """``min(c, upper)`` that keeps nulls null (``least`` would not)."""
    c = _col(c)
    return F.when(c > upper, F.lit(upper)).otherwise(c)


def clip_lower(c, lower) -> Column:
    """``max(c, lower)`` that keeps nulls null."""
    c = _col(c)
    return F.when(c < lower, F.lit(lower)).otherwise(c)


def percent_label(c, digits: int = 1) -> Column:
    """``12.3%``: the value rounded half to even, then printed with a percent sign."""
    return F.format_string(f"%.{digits}f%%", round_half_even(c, digits))


def hour_label(c) -> Column:
    """Clock hour as ``08:00``."""
    return F.format_string("%02d:00", _col(c))


def thousands(c) -> Column:
    """Whole number with thousands separators, ``12,345``."""
    return F.format_number(_col(c), 0)


def long_date(c) -> Column:
    """``January 05, 2024``."""
    return F.date_format(_col(c), "MMMM dd, yyyy")


def iso_date(c) -> Column:
    """``2024-01-05``."""
    return F.date_format(_col(c), "yyyy-MM-dd")
