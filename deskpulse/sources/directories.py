"""Queue and agent directories from their listing pages.

Each page holds an array of directory entries.  An id listed on several pages
keeps the entry of the latest listing (then the highest page number); the
aggregation combines map-side, so repeated ids never gather in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _latest_entry(entries: DataFrame, key: str, rank: Sequence[str], payload: Sequence[str]) -> DataFrame:
    best = F.max(F.struct(*[F.col(c) for c in rank], *[F.col(c) for c in payload])).alias("best")
    return entries.groupBy(key).agg(best).select(key, *[F.col(f"best.{c}").alias(c) for c in payload])


def scan_queue_directory(queue_pages: DataFrame) -> DataFrame:
    """One row per queue id, all queue types: queue_id, queue_name, queue_arn, queue_type."""
    entries = (
        queue_pages.select("listed_at", "page_no", F.inline("queue_summary_list"))
        .where(F.col("Id").isNotNull())
        .select(
            "listed_at",
            "page_no",
            F.col("Id").alias("queue_id"),
            F.col("Name").alias("queue_name"),
            F.col("Arn").alias("queue_arn"),
            F.col("QueueType").alias("queue_type"),
        )
    )
    return _latest_entry(entries, "queue_id", ["listed_at", "page_no"], ["queue_name", "queue_arn", "queue_type"]).select(
        "queue_id", "queue_name", "queue_arn", "queue_type"
    )


def queues_of_type(queues: DataFrame, types: Sequence[str]) -> DataFrame:
    """Queues whose type is exactly one of ``types``, with their listed names."""
    return queues.where(F.col("queue_type").isin(list(types))).select("queue_id", "queue_name")


def scan_agent_directory(user_pages: DataFrame) -> DataFrame:
    """One row per agent id with its username (null usernames stay null)."""
    entries = (
        user_pages.select("listed_at", "page_id", F.inline("user_summary_list"))
        .where(F.col("Id").isNotNull())
        .select("listed_at", "page_id", F.col("Id").alias("agent_id"), F.col("Username").alias("username"))
    )
    return _latest_entry(entries, "agent_id", ["listed_at", "page_id"], ["username"])


def shared_queue_names(queues: DataFrame) -> DataFrame:
    """Non-null queue names (exact) that belong to two or more queue ids."""
    return (
        queues.where(F.col("queue_name").isNotNull())
        .groupBy("queue_name")
        .agg(F.count_distinct("queue_id").alias("queue_ids"))
        .where(F.col("queue_ids") >= 2)
    )
