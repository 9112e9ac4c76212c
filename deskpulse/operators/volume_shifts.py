"""Days on which a channel's daily ticket volume moved lastingly to a new level.

A channel's daily counts, less their weekday's mean, are split into runs of nearly
constant level.  Each further run must explain enough of the variation to pay for
itself.  Dynamic programming finds the best split; days that can't begin the last
run of any better split are left out of the search as it goes.
"""

from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.time import in_period, local_date, range_bounds

SHIFT_SCHEMA = "channel string, shift_date date, level_before double, level_after double"


def best_shifts(counts: list[int], shortest: int = 14, price: Fraction = Fraction(3, 100)) -> tuple[int, ...]:
    """Where new runs begin in daily counts of whole weeks.

    The split has runs of at least ``shortest`` days and the least sum of squared
    differences from the runs' means, each shift costing the share ``price`` of
    the whole sum of squares.  Equal costs go to fewer, then to earlier shifts.
    All arithmetic is exact.
    """
    weeks = len(counts) // 7
    # The number of weeks times the difference from the weekday's mean, a whole number.
    values = [weeks * count - sum(counts[i % 7 :: 7]) for i, count in enumerate(counts)]
    sums, squares = [0, *accumulate(values)], [0, *accumulate(v * v for v in values)]
    toll = price * squares[-1]

    def cost(start: int, end: int) -> Fraction:
        return squares[end] - squares[start] - Fraction((sums[end] - sums[start]) ** 2, end - start)

    # For each end, the best split of the days before it: cost, number of shifts, shifts.
    best: dict[int, tuple[Fraction, int, tuple[int, ...]]] = {0: (-toll, -1, ())}
    starts, leaves = [0], {}
    for end in range(shortest, len(values) + 1):
        starts = [start for start in starts if leaves.get(start, end + 1) > end]
        reached = {start: best[start][0] + cost(start, end) for start in starts if end - start >= shortest}
        best[end] = min((total + toll, best[start][1] + 1, best[start][2] + ((start,) if start else ())) for start, total in reached.items())
        for start, total in reached.items():
            if total > best[end][0]:  # beginning a run at `end` is better for every end that allows it
                leaves.setdefault(start, end + shortest)
        starts.append(end)
    return best[len(values)][2] if len(values) >= shortest else ()


def lasting_volume_shifts(tickets: DataFrame, project: str, start: date, end: date, zone: str) -> DataFrame:
    """One row for each shift of a channel: ``shift_date``, and the mean daily count of the run before and of the new run.

    The range must be whole weeks.  A group is one channel's counts, a row a day at most.
    """
    days = (end - start).days
    if days % 7:
        raise ValueError(f"{start} to {end} is not a number of whole weeks")
    lo, hi = range_bounds(start, end, zone)
    created = tickets.where((F.col("project") == F.lit(project)) & F.col("channel").isNotNull() & in_period(F.col("created_at"), lo, hi))
    daily = created.groupBy("channel", F.datediff(local_date(F.col("created_at"), zone), F.lit(start)).alias("at")).agg(F.count(F.lit(1)).alias("n"))

    def shifts(channel: pd.DataFrame) -> pd.DataFrame:
        counts = [0] * days
        for at, n in zip(channel["at"], channel["n"]):
            counts[at] = int(n)
        begins = best_shifts(counts)
        edges = [0, *begins, days]
        levels = [sum(counts[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
        rows = [(channel["channel"].iloc[0], start + timedelta(begin), levels[i], levels[i + 1]) for i, begin in enumerate(begins)]
        return pd.DataFrame(rows, columns=["channel", "shift_date", "level_before", "level_after"])

    return daily.groupBy("channel").applyInPandas(shifts, SHIFT_SCHEMA)
