"""Unresolved tickets of a cohort: counts per channel and the detail list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.tickets import is_unresolved, ttr_hours

DETAIL_COLUMNS = (
    "ticket_key",
    "channel",
    "created_at",
    "updated_at",
    "resolved_at",
    "assignee",
    "t1_transfer_date",
    "status",
    "organization",
    "component",
    "ttr_hours",
)


def unresolved_by_channel(cohort: DataFrame, resolved_status: str = "Resolved", by: tuple[str, ...] = (), ordered: bool = True) -> DataFrame:
    """Unresolved tickets (any status but the resolved one, null included) per exact, non-null channel."""
    counted = (
        cohort.where(is_unresolved(resolved_status) & F.col("channel").isNotNull())
        .groupBy(*by, "channel")
        .agg(F.count("ticket_key").alias("unresolved_count"))
    )
    return counted.orderBy(F.desc("unresolved_count"), "channel") if ordered else counted


def unresolved_details(cohort: DataFrame, resolved_status: str = "Resolved", by: tuple[str, ...] = ()) -> DataFrame:
    """The unresolved tickets (null channels included) without project, with their resolution hours."""
    return cohort.where(is_unresolved(resolved_status)).select(
        *by, *[ttr_hours().alias(c) if c == "ttr_hours" else F.col(c) for c in DETAIL_COLUMNS]
    )
