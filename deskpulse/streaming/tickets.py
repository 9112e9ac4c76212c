"""Streaming upserts of the ticket table and a daily flow that retracts revised counts.

Ticket table: every micro-batch of issue pages is parsed; unusable pages go to
the quarantine output and each key's best snapshot of the batch is appended to
the ticket log, in a folder named by batch id (a replayed batch overwrites its
own folder).  The current table is the highest-ranked row per key over the log,
so a late, older snapshot never overrides a newer one.  Every so many batches the
log so far is merged into a table of its own, and readers start from there.

Daily flow: a streaming aggregation holds the rank and the counted days of each
ticket's best snapshot.  Every micro-batch writes the tickets it saw; a ticket's
newer row takes the place of its earlier ones, so a revised resolution moves the
count from the old day to the new one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskpulse.config import FieldMap
from deskpulse.functions.time import local_date
from deskpulse.operators.tickets import RANK_COLUMNS, latest_snapshots
from deskpulse.sources import issues
from deskpulse.sources.sinks import read_table, write_table
from deskpulse.streaming.state import start_with_state

TICKET_LOG_SCHEMA = (
    "ticket_key string, project string, channel string, created_at timestamp, updated_at timestamp, "
    "resolved_at timestamp, assignee string, t1_transfer_date string, status string, organization string, "
    "component string, fetched_at timestamp, page_id bigint, batch_id bigint"
)
MERGE_EVERY = 50  # micro-batches between two merges of the ticket log
QUARANTINE_SCHEMA = "page_id bigint, search string, fetched_at timestamp, status_code int, reason string, batch_id bigint"


def start_ticket_upserts(
    pages_stream: DataFrame,
    log_path: str,
    quarantine_path: str,
    checkpoint: str,
    fields: FieldMap = FieldMap(),
    available_now: bool = True,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Stream issue pages into the ticket log and the quarantine, one folder per micro-batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = issues.parse_pages(batch, fields).persist()
        write_table(issues.quarantine(parsed), f"{quarantine_path}/batch_id={batch_id}")
        write_table(latest_snapshots(issues.snapshots(parsed, fields)), f"{log_path}/batch_id={batch_id}")
        parsed.unpersist()
        if (batch_id + 1) % merge_every == 0:
            write_table(_latest_rows(batch.sparkSession, log_path), f"{_merged_path(log_path)}/batch_id={batch_id}")

    writer = pages_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _merged_path(log_path: str) -> str:
    return f"{log_path}_merged"


def _latest_rows(spark: SparkSession, log_path: str) -> DataFrame:
    """Each ticket's highest-ranked row: the last merged table and the log's batches since.

    A merged table counts once the log has a later batch; until then a restarted
    stream may still be replacing it.
    """
    log = read_table(spark, log_path, schema=TICKET_LOG_SCHEMA)
    try:
        merged = read_table(spark, _merged_path(log_path), schema=TICKET_LOG_SCHEMA)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return latest_snapshots(log)
    newest = log.agg(F.max("batch_id")).first()[0]
    start = merged.where(F.col("batch_id") < F.lit(newest)).agg(F.max("batch_id")).first()[0]
    if start is None:
        return latest_snapshots(log)
    return latest_snapshots(merged.where(F.col("batch_id") == start).unionByName(log.where(F.col("batch_id") > start)))


def ticket_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The current ticket table over the ticket log."""
    return _latest_rows(spark, log_path).select(*issues.TICKET_COLUMNS)


def quarantine_table(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Quarantined pages, each once (a page is classified in one batch only)."""
    return read_table(spark, quarantine_path, schema=QUARANTINE_SCHEMA).drop("batch_id")


FLOW_LOG_SCHEMA = (
    "ticket_key string, latest struct<updated_at: timestamp, fetched_at: timestamp, page_id: bigint, "
    "project: string, created_day: date, resolved_day: date>, batch_id bigint"
)


def start_daily_flow(
    pages_stream: DataFrame, changes_path: str, checkpoint: str, zone: str, fields: FieldMap = FieldMap(), available_now: bool = True
) -> StreamingQuery:
    """Keep each ticket's highest-ranked snapshot as state; write the tickets seen in a micro-batch to its folder."""
    snaps = issues.snapshots(issues.parse_pages(pages_stream, fields), fields).select(
        "ticket_key",
        *RANK_COLUMNS,
        "project",
        local_date(F.col("created_at"), zone).alias("created_day"),
        local_date(F.col("resolved_at"), zone).alias("resolved_day"),
    )
    latest = snaps.groupBy("ticket_key").agg(F.max(F.struct(*RANK_COLUMNS, "project", "created_day", "resolved_day")).alias("latest"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{changes_path}/batch_id={batch_id}")

    writer = latest.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start_with_state(pages_stream.sparkSession, writer, available_now)


def daily_flow_table(spark: SparkSession, changes_path: str) -> DataFrame:
    """Created and resolved counts per project and local day; only a ticket's latest row counts."""
    log = read_table(spark, changes_path, schema=FLOW_LOG_SCHEMA)
    current = log.groupBy("ticket_key").agg(F.max("latest").alias("latest")).select("latest.*").where(F.col("project").isNotNull())
    moves = F.array(
        F.struct(F.col("created_day").alias("day"), F.lit(1).alias("created"), F.lit(0).alias("resolved")),
        F.struct(F.col("resolved_day").alias("day"), F.lit(0).alias("created"), F.lit(1).alias("resolved")),
    )
    counted = current.select("project", F.inline(moves)).where(F.col("day").isNotNull())
    return counted.groupBy("project", "day").agg(F.sum("created").alias("created"), F.sum("resolved").alias("resolved"))
