"""The queued-call event feed.

Records are delivered at least once; copies of a contact are identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALL_COLUMNS = ("contact_id", "queued_at", "queue_id", "agent_id", "channel", "landed_at")


def ingest_queued_calls(queued_calls: DataFrame) -> DataFrame:
    """One row per contact_id (redelivered copies dropped)."""
    return queued_calls.select(*CALL_COLUMNS).dropDuplicates(["contact_id"])


def duplicate_call_deliveries(queued_calls: DataFrame) -> DataFrame:
    """Contacts delivered more than once, with the number of deliveries and landing span."""
    return (
        queued_calls.groupBy("contact_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("deliveries") >= 2)
    )
