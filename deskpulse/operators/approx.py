"""Approximate aggregates for cheap service-level tracking.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna sketch of ``percentile_approx``; both merge partial sketches
map-side, so a hot group never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.time import local_date
from deskpulse.operators.tickets import is_resolved, ttr_hours


def approx_ttr_quantiles(tickets: DataFrame, project: str, zone: str, resolved_status: str = "Resolved", accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile resolution hours per channel and local month of creation."""
    resolved = tickets.where((F.col("project") == F.lit(project)) & is_resolved(resolved_status)).select(
        "channel", "created_at", ttr_hours().alias("ttr_hours")
    )
    resolved = resolved.where(F.col("ttr_hours").isNotNull())
    month = F.trunc(local_date(F.col("created_at"), zone), "month").alias("month")
    return resolved.groupBy("channel", month).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.percentile_approx("ttr_hours", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("ttr_hours", 0.9, accuracy).alias("p90_hours"),
    )


def approx_distinct_organizations(tickets: DataFrame, zone: str, rsd: float = 0.02) -> DataFrame:
    """Per local creation day and channel: exact tickets and estimated distinct organizations."""
    raised = tickets.where(F.col("organization").isNotNull() & F.col("created_at").isNotNull())
    return raised.groupBy(local_date(F.col("created_at"), zone).alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.approx_count_distinct("organization", rsd).alias("organizations"),
    )
