"""Alerts for tickets that stay unresolved for too long, from the tickets' change log.

Two streams follow each other.  The first stores the changes in an inbox and stamps
them with the log's clock: the latest change time heard of so far.  Changes may
arrive days late, but the clock never goes back, so the second stream can use it as
event time without losing any of them.  That stream keeps the histories of the tickets
as state, many tickets to a group because each call for a group has its price, and sets
a timer for the moment at which the next ticket of a group would be overdue.  It
writes an alert when that moment passes, and takes it back when a late change shows
that the ticket was resolved in time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from deskpulse.functions.time import MICROS_PER_HOUR
from deskpulse.sources.sinks import read_table, write_table
from deskpulse.streaming.state import start_with_state

GROUPS = 1 << 12  # of tickets; a checkpoint holds for one number of groups
INBOX_SCHEMA = "ticket_key string, change_id bigint, changed_us bigint, field string, to_value string, clock timestamp"
ALERT_SCHEMA = "ticket_key string, waiting_us bigint, due_us bigint, assignee string, overdue boolean, number bigint"


def start_change_inbox(changes_stream: DataFrame, inbox: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store the ticket changes of each micro-batch with the log's clock, one folder a batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        heard = batch.agg(F.max("changed_at").alias("at"))
        try:
            earlier = read_table(spark, f"{inbox}_clock", "at timestamp, batch_id bigint").where(F.col("batch_id") < batch_id).select("at")
            heard = heard.union(earlier).agg(F.max("at").alias("at"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        write_table(heard, f"{inbox}_clock/batch_id={batch_id}")
        clock = read_table(spark, f"{inbox}_clock/batch_id={batch_id}", "at timestamp").first()["at"]
        rows = batch.select("ticket_key", "change_id", F.unix_micros("changed_at").alias("changed_us"), "field", "to_value", F.lit(clock).cast("timestamp").alias("clock"))
        write_table(rows, f"{inbox}/batch_id={batch_id}")

    writer = changes_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def overdue_waits(first_us: int, changes: list[list], limit_us: int) -> Iterator[tuple[int, int, str | None]]:
    """Start, due time and assignee of each wait that was not resolved by its due time.

    ``changes`` are [time, id, field, value], of assignees and resolutions.  A ticket
    waits from its first change, and from each reopening, until it is next resolved.
    """
    ordered, since, waits = sorted(changes, key=lambda change: change[:2]), first_us, []
    for at, _, field, value in ordered:
        if field == "resolution" and (value is None) == (since is None):
            if since is not None:
                waits.append((since, at))
            since = at if since is None else None
    if since is not None:
        waits.append((since, None))
    for start, end in waits:
        due = start + limit_us
        if end is None or end > due:
            assignees = [value for at, _, field, value in ordered if field == "assignee" and at <= due]
            yield start, due, assignees[-1] if assignees else None


def start_overdue_alerts(spark: SparkSession, inbox: str, alerts: str, checkpoint: str, hours: int = 72, available_now: bool = True) -> StreamingQuery:
    """Append an alert, or its withdrawal, for each wait of more than ``hours`` hours that the inbox shows."""
    limit_us = hours * MICROS_PER_HOUR

    def follow(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        tickets = dict(json.loads(state.get[0])) if state.exists else {}
        now, moved, rows = state.getCurrentWatermarkMs(), set(), []
        for batch in batches:
            for key, change_id, at, field, value in zip(*(batch[name].tolist() for name in ("ticket_key", "change_id", "changed_us", "field", "to_value"))):
                held = tickets.setdefault(key, {"first": at, "changes": {}, "alerts": {}, "number": 0, "timer": None})
                held["first"] = min(held["first"], at)
                if field in ("assignee", "resolution"):
                    held["changes"][str(change_id)] = [at, change_id, field, value if isinstance(value, str) else None]
                moved.add(key)
        moved |= {key for key, held in tickets.items() if held["timer"] is not None and held["timer"] <= now}
        for key in moved:
            held = tickets[key]
            waits = list(overdue_waits(held["first"], list(held["changes"].values()), limit_us))
            before, due = held["alerts"], {str(start): [end, name] for start, end, name in waits if end // 1000 <= now}
            changed = [(start, *due.get(start, before.get(start)), start in due) for start in sorted(before.keys() | due.keys()) if before.get(start) != due.get(start)]
            rows += [(key, int(start), end, name, is_due, held["number"] + i) for i, (start, end, name, is_due) in enumerate(changed)]
            held |= {"alerts": due, "number": held["number"] + len(changed), "timer": min((end // 1000 for _, end, _ in waits if end // 1000 > now), default=None)}
        state.update((json.dumps(list(tickets.items())),))
        if timers := [held["timer"] for held in tickets.values() if held["timer"] is not None]:
            state.setTimeoutTimestamp(min(timers))
        if rows:
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in ALERT_SCHEMA.split(", ")])

    # A millisecond behind the clock, on which it may therefore never fall: changes of equal clock times are all heard.
    changes = spark.readStream.schema(INBOX_SCHEMA).parquet(f"{inbox}/batch_id=*").withColumn("clock", F.col("clock") + F.expr("INTERVAL '0.002' SECOND"))
    grouped = changes.withColumn("tickets", F.pmod(F.xxhash64("ticket_key"), F.lit(GROUPS)))
    followed = grouped.withWatermark("clock", "1 millisecond").groupBy("tickets").applyInPandasWithState(
        follow, ALERT_SCHEMA, "histories string", "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = followed.writeStream.format("parquet").outputMode("append").option("path", alerts).option("checkpointLocation", checkpoint)
    return start_with_state(spark, writer, available_now)


def overdue_tickets(spark: SparkSession, inbox: str, alerts: str) -> DataFrame:
    """The alerts that stand: one row for each overdue wait, with the assignee when it became overdue."""
    clock = read_table(spark, f"{inbox}_clock", "at timestamp").agg(F.max("at")).first()[0]
    latest = read_table(spark, alerts, ALERT_SCHEMA).groupBy("ticket_key", "waiting_us").agg(F.max(F.struct("number", "overdue", "due_us", "assignee")).alias("last"))
    due_at = F.timestamp_micros("last.due_us")
    standing = latest.where(F.col("last.overdue") & (due_at <= F.lit(clock)))
    return standing.select("ticket_key", F.timestamp_micros("waiting_us").alias("waiting_since"), due_at.alias("due_at"), F.col("last.assignee").alias("assignee"))
