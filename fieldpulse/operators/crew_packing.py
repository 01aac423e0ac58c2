"""Per-district crew assignment: the one step that runs in Python.

Assigning jobs to (workday, crew) slots with a capacity per slot and a
window per job contains bin packing, which no relational operator
expresses. Spark groups the jobs by district and hands each district's
jobs to ``assign_district`` (through ``applyInPandas``); everything around
it -- feasibility proofs, calendars, checks -- stays in the JVM.

The heuristic, deterministic for a given input:

1. Jobs are taken by due day, release day, duration (longest first) and
   key. Each goes to the earliest on-time slot with room. When none has
   room, the longest job already placed inside the new job's on-time window
   is considered: if it is longer than the new job and removing it makes
   room, the new job takes its place and the old one is deferred; otherwise
   the new job is deferred. This is Moore's rule for the fewest late jobs
   applied to parallel slots.
2. Deferred jobs are placed longest first in the earliest slot with room on
   or after their release day.
3. If some job still has no slot, the district is packed again ignoring due
   days, latest release first and longest first; if that also fails, the
   district is reported unsolved.
"""

from __future__ import annotations

import pandas as pd

def _pack_ignoring_due(jobs, n_days, crews, capacity):
    free = [[capacity] * crews for _ in range(n_days)]
    placed = {}
    order = sorted(jobs, key=lambda j: (-j[1], -j[3], j[0]))
    for key, release, _due, duration in order:
        spot = _first_fit(free, release, n_days - 1, duration)
        if spot is None:
            return None
        d, c = spot
        free[d][c] -= duration
        placed[key] = spot
    return placed


def _first_fit(free, lo, hi, duration):
    for d in range(max(lo, 0), hi + 1):
        row = free[d]
        for c, room in enumerate(row):
            if room >= duration:
                return d, c
    return None


def pack_jobs(jobs, n_days: int, crews: int, capacity: int):
    """Assign ``(key, release_day, due_day, duration)`` jobs to slots.

    Returns ``{key: (day, crew)}`` or ``None`` when no assignment was found.
    ``due_day`` is the last on-time day index (may be -1 or beyond the month).
    """
    free = [[capacity] * crews for _ in range(n_days)]
    slot_jobs: dict[tuple[int, int], list] = {}
    placed: dict = {}
    deferred = []
    order = sorted(jobs, key=lambda j: (j[2], j[1], -j[3], j[0]))
    for job in order:
        key, release, due, duration = job
        if release >= n_days:
            return None
        last_on_time = min(due, n_days - 1)
        spot = _first_fit(free, release, last_on_time, duration) if last_on_time >= release else None
        if spot is not None:
            d, c = spot
            free[d][c] -= duration
            slot_jobs.setdefault(spot, []).append(job)
            placed[key] = spot
            continue
        # Look for a longer job inside this job's on-time window to displace.
        best = None
        for d in range(max(release, 0), last_on_time + 1):
            for c in range(crews):
                for other in slot_jobs.get((d, c), []):
                    if other[3] > duration and free[d][c] + other[3] >= duration:
                        if best is None or (other[3], -d, -c) > (best[0][3], -best[1], -best[2]):
                            best = (other, d, c)
        if best is None:
            deferred.append(job)
            continue
        other, d, c = best
        slot_jobs[(d, c)].remove(other)
        free[d][c] += other[3] - duration
        slot_jobs[(d, c)].append(job)
        del placed[other[0]]
        placed[key] = (d, c)
        deferred.append(other)
    for job in sorted(deferred, key=lambda j: (-j[3], j[1], j[0])):
        key, release, _due, duration = job
        spot = _first_fit(free, release, n_days - 1, duration)
        if spot is None:
            return _pack_ignoring_due(jobs, n_days, crews, capacity)
        d, c = spot
        free[d][c] -= duration
        placed[key] = spot
    return placed


def assign_district(
    pdf: pd.DataFrame, n_days: int, crews: int, capacity: int, carry=()
) -> pd.DataFrame:
    """Grouped-map body: one district's jobs in, one row per job out.

    Input columns ``callid, release_idx, due_idx, duration`` plus ``carry``;
    output the ``carry`` columns with ``day_index`` and ``crew``. Ties in the
    packing order are broken by ``callid`` so that a district gets the same
    schedule whatever order its rows arrive in. An unsolved district
    returns its jobs with null ``day_index`` and ``crew``.
    """
    pdf = pdf.sort_values(["callid", "release_idx", "due_idx", "duration"], kind="mergesort")
    pdf = pdf.reset_index(drop=True)
    jobs = list(zip(
        range(len(pdf)),
        pdf["release_idx"].astype("int64").tolist(),
        pdf["due_idx"].astype("int64").tolist(),
        pdf["duration"].astype("int64").tolist(),
    ))
    placed = pack_jobs(jobs, n_days, crews, capacity)
    out = pdf[list(carry)].copy()
    if placed is None:
        out["day_index"] = pd.array([None] * len(pdf), dtype="Int64")
        out["crew"] = pd.array([None] * len(pdf), dtype="Int64")
        return out
    out["day_index"] = [placed[i][0] for i in range(len(pdf))]
    out["crew"] = [placed[i][1] for i in range(len(pdf))]
    return out
