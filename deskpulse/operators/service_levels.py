"""Resolution-time quantiles for any range of days, from small sketches kept for each day.

A day's resolution times become one sketch a channel, of a few kilobytes however
many tickets there were.  Sketches merge, so a report on a month or a year reads
and merges sketches and never goes back to the tickets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.tickets import is_resolved, range_cohort, ttr_hours

SKETCH_SIZE = 800  # keeps the rank error of merged sketches below half a percent


def daily_sketches(tickets: DataFrame, project: str | None, start: date, end: date, zone: str, resolved_status: str, size: int = SKETCH_SIZE) -> DataFrame:
    """``report_date``, ``channel``, ``tickets`` and ``sketch`` of the resolved tickets created on each local day."""
    resolved = range_cohort(tickets, project, start, end, zone).where(is_resolved(resolved_status)).withColumn("ttr", ttr_hours())
    measured = resolved.where(F.col("ttr").isNotNull()).groupBy("report_date", "channel")
    return measured.agg(F.count(F.lit(1)).alias("tickets"), F.kll_sketch_agg_double("ttr", size).alias("sketch"))


def range_quantiles(sketches: DataFrame, start: date, end: date, ranks: Sequence[float] = (0.5, 0.9), size: int = SKETCH_SIZE) -> DataFrame:
    """``channel``, ``tickets`` and a column like ``p50_hours`` for each rank, over the days from ``start`` up to ``end``."""
    days = sketches.where((F.col("report_date") >= F.lit(start)) & (F.col("report_date") < F.lit(end)))
    merged = days.groupBy("channel").agg(F.sum("tickets").alias("tickets"), F.kll_merge_agg_double("sketch", size).alias("sketch"))
    return merged.select("channel", "tickets", *[F.kll_sketch_get_quantile_double("sketch", F.lit(float(rank))).alias(f"p{rank * 100:g}_hours") for rank in ranks])
