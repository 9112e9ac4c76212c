"""Streaming ingest of the call feed and hourly contact counts with a lateness limit.

Redelivered copies are dropped with streaming ``dropDuplicates`` on
``contact_id``.  A copy may land any time later, so the de-duplication state has
no watermark: it holds one key per contact, spread over the shuffle partitions
and kept on the executors' disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskpulse.functions.time import MICROS_PER_HOUR
from deskpulse.operators.contacts import hourly_contacts
from deskpulse.sources.calls import CALL_COLUMNS
from deskpulse.sources.sinks import read_table, write_table
from deskpulse.streaming.state import start_with_state


def unique_contacts(calls_stream: DataFrame) -> DataFrame:
    """The stream with each contact once, however late its copies land."""
    return calls_stream.select(*CALL_COLUMNS).dropDuplicates(["contact_id"])


def start_call_ingest(
    calls_stream: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each new contact once to the call table at ``table_path``."""
    unique = unique_contacts(calls_stream)
    writer = unique.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    return start_with_state(calls_stream.sparkSession, writer.outputMode("append"), available_now)


def start_hourly_contacts(
    calls_stream: DataFrame,
    counts_path: str,
    late_path: str,
    checkpoint: str,
    lateness_hours: int = 48,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain hourly contact counts; calls landing more than ``lateness_hours`` late go to ``late_path``.

    Each micro-batch writes its partial counts and its late rows into folders
    named by batch id; the counts table is the sum of the partial counts.
    """
    unique = unique_contacts(calls_stream)
    limit = F.lit(lateness_hours * MICROS_PER_HOUR)
    delay = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("queued_at"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Two outputs from one micro-batch: keep it so the source and state are not read twice.
        batch.persist()
        on_time = hourly_contacts(batch.where(delay <= limit), one_row_per_contact=True)
        write_table(on_time, f"{counts_path}/batch_id={batch_id}")
        write_table(batch.where(delay > limit), f"{late_path}/batch_id={batch_id}")
        batch.unpersist()

    writer = unique.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode("append")
    return start_with_state(calls_stream.sparkSession, writer, available_now)


CALL_SCHEMA = (
    "contact_id bigint, queued_at timestamp, queue_id string, agent_id string, channel string, landed_at timestamp"
)
HOURLY_SCHEMA = "window_start timestamp, queue_id string, agent_id string, contacts_queued bigint"


def hourly_contacts_table(spark: SparkSession, counts_path: str) -> DataFrame:
    """Current hourly counts: the partial counts of all batches summed per window, queue and agent."""
    parts = read_table(spark, counts_path, schema=_with_batch(HOURLY_SCHEMA))
    return parts.groupBy("window_start", "queue_id", "agent_id").agg(
        F.sum("contacts_queued").cast("long").alias("contacts_queued")
    )


def late_calls_table(spark: SparkSession, late_path: str) -> DataFrame:
    """Calls that landed too late to be counted, each contact once."""
    return read_table(spark, late_path, schema=_with_batch(CALL_SCHEMA)).drop("batch_id")


def _with_batch(ddl: str) -> str:
    return f"{ddl}, batch_id bigint"
