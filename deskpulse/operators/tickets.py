"""The current ticket table and per-ticket derivations.

Snapshots come from every usable search page.  The current table keeps, per
ticket key, the snapshot with the latest ``updated_at`` (null lowest), then the
latest ``fetched_at``, then the highest ``page_id``.  The ranking is a max over a
struct, an aggregate that combines map-side, so a ticket seen on many pages
never gathers all its copies in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.time import day_bounds, elapsed_hours, in_period, local_date, local_hour, range_bounds
from deskpulse.sources.issues import TICKET_COLUMNS

RANK_COLUMNS = ("updated_at", "fetched_at", "page_id")
PAYLOAD_COLUMNS = tuple(c for c in TICKET_COLUMNS if c != "ticket_key")


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per ticket key the highest-ranked snapshot, with its fetched_at and page_id."""
    rank = [F.col(c).alias(f"rank_{c}") for c in RANK_COLUMNS]
    best = F.max(F.struct(*rank, *[F.col(c) for c in PAYLOAD_COLUMNS])).alias("best")
    return snapshots.groupBy("ticket_key").agg(best).select(
        "ticket_key",
        *[F.col(f"best.{c}").alias(c) for c in PAYLOAD_COLUMNS],
        F.col("best.rank_fetched_at").alias("fetched_at"),
        F.col("best.rank_page_id").alias("page_id"),
    )


def current_tickets(snapshots: DataFrame) -> DataFrame:
    """One row per ticket key: the latest snapshot's ticket columns."""
    return latest_snapshots(snapshots).select(*TICKET_COLUMNS)


def is_resolved(status_value: str = "Resolved") -> Column:
    """Status equals ``status_value`` exactly; null status is not resolved."""
    return F.coalesce(F.col("status") == F.lit(status_value), F.lit(False))


def is_unresolved(status_value: str = "Resolved") -> Column:
    """Any other status, null included."""
    return ~F.col("status").eqNullSafe(F.lit(status_value))


def ttr_hours() -> Column:
    """Hours from creation to resolution, whatever the status; negative values are kept."""
    return elapsed_hours(F.col("created_at"), F.col("resolved_at"))


def daily_cohort(tickets: DataFrame, project: str, day: date, zone: str) -> DataFrame:
    """One project's tickets created on the local ``day``."""
    lo, hi = day_bounds(day, zone)
    return tickets.where((F.col("project") == F.lit(project)) & in_period(F.col("created_at"), lo, hi))


def range_cohort(tickets: DataFrame, project: str | None, start: date, end: date, zone: str) -> DataFrame:
    """Tickets created on the local days ``start`` up to ``end``, with their ``report_date``.

    ``project=None`` keeps every non-null project.
    """
    lo, hi = range_bounds(start, end, zone)
    project_ok = F.col("project").isNotNull() if project is None else (F.col("project") == F.lit(project))
    return tickets.where(project_ok & in_period(F.col("created_at"), lo, hi)).withColumn(
        "report_date", local_date(F.col("created_at"), zone)
    )


def ticket_ttr(tickets: DataFrame, resolved_status: str = "Resolved") -> DataFrame:
    """Resolution hours of every ticket and whether its status counts as resolved."""
    return tickets.select("ticket_key", ttr_hours().alias("ttr_hours"), is_resolved(resolved_status).alias("is_resolved"))


def ticket_local_times(tickets: DataFrame, zone: str) -> DataFrame:
    """Local date and hour of each ticket's creation and resolution."""
    return tickets.select(
        "ticket_key",
        local_date(F.col("created_at"), zone).alias("created_date"),
        local_hour(F.col("created_at"), zone).alias("created_hour"),
        local_date(F.col("resolved_at"), zone).alias("resolved_date"),
        local_hour(F.col("resolved_at"), zone).alias("resolved_hour"),
    )


def created_per_day_by_channel(tickets: DataFrame, zone: str) -> DataFrame:
    """New tickets per local day, project and channel (null project and channel are groups)."""
    return (
        tickets.where(F.col("created_at").isNotNull())
        .groupBy(local_date(F.col("created_at"), zone).alias("day"), "project", "channel")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def resolved_per_day(tickets: DataFrame, zone: str) -> DataFrame:
    """Tickets per local resolution day and project, whatever their status."""
    return (
        tickets.where(F.col("resolved_at").isNotNull())
        .groupBy(local_date(F.col("resolved_at"), zone).alias("day"), "project")
        .agg(F.count(F.lit(1)).alias("resolved"))
    )


def reopened_tickets(snapshots: DataFrame, resolved_status: str = "Resolved") -> DataFrame:
    """Tickets resolved in an earlier snapshot but not in their current one, from one pass over the snapshots."""
    resolved = is_resolved(resolved_status)
    return (
        snapshots.groupBy("ticket_key")
        .agg(
            F.max(F.struct(*RANK_COLUMNS, "status")).alias("latest"),
            F.max(F.when(resolved, F.col("updated_at"))).alias("last_resolved_at"),
            F.max(resolved).alias("was_resolved"),
        )
        .where(F.col("was_resolved") & ~F.col("latest.status").eqNullSafe(F.lit(resolved_status)))
        .select("ticket_key", "last_resolved_at", F.col("latest.status").alias("current_status"), F.col("latest.updated_at").alias("reopened_at"))
    )


def status_timeline(snapshots: DataFrame) -> DataFrame:
    """Each ticket's status changes in snapshot order, numbered from 1."""
    observed = (
        snapshots.where(F.col("updated_at").isNotNull())
        .groupBy("ticket_key", "updated_at", "status")
        .agg(F.min(F.struct("fetched_at", "page_id")).alias("first_seen"))
    )
    order = Window.partitionBy("ticket_key").orderBy("updated_at", "first_seen")
    changes = observed.withColumn("from_status", F.lag("status").over(order)).withColumn(
        "is_first", F.row_number().over(order) == 1
    )
    changes = changes.where(F.col("is_first") | ~F.col("status").eqNullSafe(F.col("from_status")))
    numbered = Window.partitionBy("ticket_key").orderBy("updated_at", "first_seen")
    return changes.select(
        "ticket_key",
        F.row_number().over(numbered).cast("int").alias("seq"),
        "from_status",
        F.col("status").alias("to_status"),
        F.col("updated_at").alias("changed_at"),
    )


def validate_tickets(tickets: DataFrame, resolved_status: str = "Resolved") -> DataFrame:
    """One row per ticket and broken rule."""
    rules = F.array(
        F.when(F.col("created_at").isNull(), F.lit("missing_created")),
        F.when(F.col("resolved_at") < F.col("created_at"), F.lit("resolved_before_created")),
        F.when(is_resolved(resolved_status) & F.col("resolved_at").isNull(), F.lit("resolved_without_date")),
        F.when(F.col("project").isNull(), F.lit("missing_project")),
    )
    return tickets.select("ticket_key", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
