"""Daily ticket flow, the running backlog ledger and backlog aging.

Each ticket becomes at most two movements (created on its local creation day,
resolved on its local resolution day, whatever its status), which aggregate per
day before they meet the date spine.  The running balance is a window over one
row per day (per project), so the un-partitioned window only ever sees the
length of the range, never raw tickets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.time import MICROS_PER_DAY, day_sequence, in_period, local_date, range_bounds


def _movements(tickets: DataFrame, zone: str, lo, hi, keys: Sequence[str]) -> DataFrame:
    touched = tickets.where(in_period(F.col("created_at"), lo, hi) | in_period(F.col("resolved_at"), lo, hi))
    moves = F.array(
        F.struct(local_date(F.col("created_at"), zone).alias("day"), F.lit(1).alias("c"), F.lit(0).alias("r")),
        F.struct(local_date(F.col("resolved_at"), zone).alias("day"), F.lit(0).alias("c"), F.lit(1).alias("r")),
    )
    return touched.select(*keys, F.inline(moves))


def daily_ticket_flow(
    tickets: DataFrame, start: date, end: date, zone: str, project: str | None = None, by_project: bool = False
) -> DataFrame:
    """Created and resolved tickets per local day of [start, end), quiet days as zeros.

    With ``project`` only that project's tickets count.  With ``by_project`` the
    flow is kept per non-null project, each with every day of the range.
    """
    lo, hi = range_bounds(start, end, zone)
    scoped = tickets
    if project is not None:
        scoped = scoped.where(F.col("project") == F.lit(project))
    keys = ["project"] if by_project else []
    if by_project:
        scoped = scoped.where(F.col("project").isNotNull())
    moves = _movements(scoped, zone, lo, hi, keys)
    counted = (
        moves.where(F.col("day").isNotNull() & (F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end)))
        .groupBy(*keys, "day")
        .agg(F.sum("c").cast("long").alias("created"), F.sum("r").cast("long").alias("resolved"))
    )
    if by_project:
        spine = scoped.select("project").distinct().select("project", F.explode(day_sequence(start, end)).alias("day"))
    else:
        spine = tickets.sparkSession.range(1).select(F.explode(day_sequence(start, end)).alias("day"))
    return spine.join(counted, [*keys, "day"], "left").select(
        *keys,
        "day",
        F.coalesce(F.col("created"), F.lit(0)).cast("long").alias("created"),
        F.coalesce(F.col("resolved"), F.lit(0)).cast("long").alias("resolved"),
    )


def running_balance(flow: DataFrame, opening: int | Column, by: Sequence[str] = ()) -> DataFrame:
    """``total`` = opening + cumulative (created - resolved); ``started`` = previous total."""
    net = F.col("created") - F.col("resolved")
    upto = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opening_col = opening if isinstance(opening, Column) else F.lit(int(opening))
    total = (opening_col + F.sum(net).over(upto)).cast("long")
    return flow.withColumn("total", total).select(
        *by, "day", (F.col("total") - net).cast("long").alias("started"), "created", "resolved", "total"
    )


def backlog_ledger(
    tickets: DataFrame,
    project: str,
    start: date,
    end: date,
    zone: str,
    opening: int,
    as_of: date | None = None,
) -> DataFrame:
    """Started, created, resolved and closing total per day, days after ``as_of`` hidden."""
    ledger = running_balance(daily_ticket_flow(tickets, start, end, zone, project=project), opening)
    if as_of is not None:
        ledger = ledger.where(F.col("day") <= F.lit(as_of))
    return ledger.orderBy("day")


def backlog_ledger_by_project(tickets: DataFrame, start: date, end: date, zone: str, opening: int = 0) -> DataFrame:
    """The ledger of every non-null project, each with its own running balance from ``opening``."""
    flow = daily_ticket_flow(tickets, start, end, zone, by_project=True)
    return running_balance(flow, opening, by=["project"])


# Age bands of open tickets: label, first and last whole day of age (None = no limit).
AGE_BANDS = (("0-1", 0, 1), ("2-7", 2, 7), ("8-30", 8, 30), ("31+", 31, None))


def backlog_aging(
    tickets: DataFrame, project: str, start: date, end: date, zone: str, bands=AGE_BANDS, by: Sequence[str] = ()
) -> DataFrame:
    """Open tickets at the end of each local day of [start, end) by age band.

    A ticket is open at the end of day d when it was created before the next
    local midnight M and is unresolved at M; its age is the whole days from
    creation to M.  ``by`` adds grouping columns of the ticket (e.g. channel;
    nulls form a group of their own).  For each band the days a ticket spends in it form one run, so
    each ticket emits a +1 and a -1 per band and a running sum per band over the
    days gives the counts, without expanding tickets into days.
    """
    spark = tickets.sparkSession
    if end <= start:
        key_ddl = "".join(f"{k} string, " for k in by)
        return spark.createDataFrame([], f"day date, {key_ddl}band string, open_tickets bigint")
    scoped = tickets.where((F.col("project") == F.lit(project)) & F.col("created_at").isNotNull())
    c_us = F.unix_micros(F.col("created_at"))
    r_us = F.unix_micros(F.col("resolved_at"))
    runs = []
    for label, first, last in bands:
        # In the band at the end of day d  <=>  lo_us <= M(d+1) < hi_us, M(d+1) the closing midnight.
        lo_us = F.greatest(c_us + F.lit(1), c_us + F.lit(first * MICROS_PER_DAY))
        hi_us = r_us + F.lit(1)
        if last is not None:
            # least() skips a null resolution, leaving the band's own limit.
            hi_us = F.least(hi_us, c_us + F.lit((last + 1) * MICROS_PER_DAY))
        # The first day whose closing midnight is >= x is the local date of x - 1 microsecond.
        d0 = local_date(F.timestamp_micros(lo_us - F.lit(1)), zone)
        d1 = local_date(F.timestamp_micros(hi_us - F.lit(1)), zone)
        runs.append(F.struct(F.lit(label).alias("band"), d0.alias("d0"), d1.alias("d1")))
    spans = scoped.select(*by, F.inline(F.array(*runs))).where(
        (F.col("d1").isNull() | (F.col("d0") < F.col("d1")))
        & (F.col("d0") < F.lit(end))
        & (F.col("d1").isNull() | (F.col("d1") > F.lit(start)))
    )
    events = spans.select(
        *by,
        "band",
        F.inline(
            F.array(
                F.struct(F.greatest(F.col("d0"), F.lit(start)).alias("day"), F.lit(1).alias("delta")),
                F.struct(F.col("d1").alias("day"), F.lit(-1).alias("delta")),
            )
        ),
    ).where(F.col("day").isNotNull() & (F.col("day") < F.lit(end)))
    deltas = events.groupBy(*by, "band", "day").agg(F.sum("delta").alias("delta"))
    # Every group and band needs every day of the range for the running sum: a day
    # without events carries the previous count.  Groups come from the tickets
    # that have a run in the range, so the spine is groups x bands x days.
    groups = spans.select(*by, "band").distinct()
    spine = groups.select(*by, "band", F.explode(day_sequence(start, end)).alias("day"))
    keys = [*by, "band"]
    joined = spine.alias("s").join(
        deltas.alias("d"),
        F.expr(" AND ".join([f"s.{k} <=> d.{k}" for k in keys] + ["s.day = d.day"])),
        "left",
    ).select(*[F.col(f"s.{k}").alias(k) for k in keys], F.col("s.day").alias("day"), F.col("d.delta").alias("delta"))
    upto = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = joined.select(
        "day", *by, "band", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(upto).cast("long").alias("open_tickets")
    )
    return counts.where(F.col("open_tickets") > 0)


def ledger_closing(ledger: DataFrame) -> int | None:
    """The closing total of the last day of a stored ledger (one value to the driver)."""
    last = ledger.orderBy(F.desc("day")).select("total").limit(1).collect()
    return int(last[0]["total"]) if last else None
