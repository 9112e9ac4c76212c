"""Agent scorecard: per assignee, tickets got and resolved, mean resolution hours and close ratio.

All measures come from one conditional aggregation over the cohort (no joins of
partial results).  The mean is computed from integer microseconds, so it does
not depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.numbers import percent_text, ratio_band, ratio_pct, round_half_even
from deskpulse.operators.tickets import is_resolved

SCORECARD_MEASURES = (
    "tickets_created",
    "tickets_closed",
    "avg_ttr_hours",
    "close_ratio_pct",
    "close_ratio_text",
    "band",
)


def agent_scorecard(
    cohort: DataFrame,
    keys: Sequence[str] = ("assignee",),
    resolved_status: str = "Resolved",
    green_from: float = 90.0,
    amber_from: float = 75.0,
    ordered: bool = True,
) -> DataFrame:
    """One row per non-null combination of ``keys`` (names compared exactly)."""
    resolved = is_resolved(resolved_status)
    ttr_us = F.unix_micros(F.col("resolved_at")) - F.unix_micros(F.col("created_at"))
    scored = cohort
    for k in keys:
        scored = scored.where(F.col(k).isNotNull())
    agg = scored.groupBy(*keys).agg(
        F.count("ticket_key").alias("tickets_created"),
        F.count(F.when(resolved, F.col("ticket_key"))).alias("tickets_closed"),
        F.sum(F.when(resolved, ttr_us)).alias("ttr_us_sum"),
        F.count(F.when(resolved, ttr_us)).alias("ttr_n"),
    )
    mean_hours = F.when(F.col("ttr_n") > 0, F.col("ttr_us_sum") / F.col("ttr_n") / F.lit(3.6e9))
    pct = round_half_even(ratio_pct(F.col("tickets_closed"), F.col("tickets_created")))
    out = agg.select(
        *keys,
        F.col("tickets_created").cast("long").alias("tickets_created"),
        F.col("tickets_closed").cast("long").alias("tickets_closed"),
        round_half_even(mean_hours).alias("avg_ttr_hours"),
        pct.alias("close_ratio_pct"),
    )
    out = out.withColumn("close_ratio_text", percent_text(F.col("close_ratio_pct"))).withColumn(
        "band", ratio_band(F.col("close_ratio_pct"), green_from, amber_from)
    )
    if ordered:
        out = out.orderBy(F.desc("close_ratio_pct"), *keys)
    return out
