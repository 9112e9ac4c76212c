"""How many tickets are open at once.

Each ticket adds one when it is created and takes one away when it is resolved.
The count at any instant is a running sum over all these events, which no single
task could make.  So the events are first summed up by short ranges of time; a
running sum over the ranges, a few rows a day, says how many tickets are open when
each range begins; and within the ranges the sums run side by side.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from deskpulse.functions.time import date_spine, local_date, local_midnight_of, range_bounds

RANGE_MICROS = 15 * 60 * 1_000_000


def open_counts(events: DataFrame, range_micros: int = RANGE_MICROS) -> DataFrame:
    """``at`` and ``open`` (the sum of ``change`` up to and with that instant) for each instant with events.

    Events of one instant count together.
    """
    instants = events.groupBy("at").agg(F.sum("change").alias("change")).withColumn("part", F.floor(F.unix_micros("at") / F.lit(range_micros)))
    parts = instants.groupBy("part").agg(F.sum("change").alias("total"))
    before = F.sum("total").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("total")
    offsets = parts.select("part", before.alias("before"))
    within = F.sum("change").over(W.partitionBy("part").orderBy("at").rowsBetween(W.unboundedPreceding, W.currentRow))
    return instants.withColumn("within", within).join(offsets, "part").select("at", (F.col("before") + F.col("within")).alias("open"))


def peak_open_tickets(tickets: DataFrame, project: str, start: date, end: date, zone: str, range_micros: int = RANGE_MICROS) -> DataFrame:
    """For each local day from ``start`` up to ``end``: ``peak_open`` and the first instant ``peak_at`` with so many tickets open.

    A ticket is open from its creation up to its resolution, whatever its status.
    What happened before the range counts as its first instant's number.
    """
    lo, hi = range_bounds(start, end, zone)
    created, resolved = F.col("created_at"), F.col("resolved_at")
    counted = tickets.where((F.col("project") == F.lit(project)) & created.isNotNull() & (resolved.isNull() | (resolved > created)))
    ends = F.array(F.struct(created.alias("at"), F.lit(1).alias("change")), F.struct(resolved.alias("at"), F.lit(-1).alias("change")))
    events = counted.select(F.inline(ends)).where(F.col("at") < F.lit(hi)).withColumn("at", F.greatest("at", F.lit(lo)))
    # Each day begins with an event that changes nothing, so quiet days have a count too.
    midnights = date_spine(tickets.sparkSession, start, end).select(local_midnight_of(F.col("day"), zone).alias("at"), F.lit(0).alias("change"))
    counts = open_counts(events.unionByName(midnights), range_micros)
    peak = F.max(F.struct("open", (-F.unix_micros("at")).alias("earlier")))
    by_day = counts.groupBy(local_date(F.col("at"), zone).alias("day")).agg(peak.alias("peak"))
    return by_day.select("day", F.col("peak.open").alias("peak_open"), F.timestamp_micros(-F.col("peak.earlier")).alias("peak_at"))
