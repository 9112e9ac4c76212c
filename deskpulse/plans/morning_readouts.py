"""Every morning's readout over a range of days, as files that people can open.

The readout of a report day is sent the morning after.  All days are computed
together from one stored ticket table; only the writing is by day, one CSV file
for each report and day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SETTINGS, ReportSettings
from deskpulse.functions.time import date_spine, report_label
from deskpulse.operators import backlog, contacts, scorecard, unresolved, volume
from deskpulse.operators.tickets import range_cohort
from deskpulse.plans import inputs
from deskpulse.plans.publish import job_output, of_project, partition_path, publish_table
from deskpulse.plans.report_jobs import scorecard_order
from deskpulse.sources.sinks import write_partitions, write_table


def export_days(table: DataFrame, path: str, start: date, end: date, order: Sequence[Column | str] = ()) -> None:
    """Write ``table`` as one CSV file for each report date in [start, end), in ``order``.

    A date without rows gets a file with the header alone, so a rerun replaces every file of the range.
    """
    by_day = table.repartition("report_date").sortWithinPartitions("report_date", *order)
    write_partitions(by_day, path, ["report_date"], "csv", clustered=True)
    filled = {row["report_date"] for row in table.select("report_date").distinct().collect()}
    for day in (start + timedelta(days=i) for i in range((end - start).days)):
        if day not in filled:
            write_table(table.drop("report_date").limit(0), partition_path(path, day), "csv")


def ledgers_by_morning(tickets: DataFrame, project: str, start: date, end: date, zone: str, opening: int) -> DataFrame:
    """For each report date in [start, end), the backlog ledger from ``start`` through the morning after.

    One ledger is computed; each of its days goes to every report date whose morning has reached it.
    """
    flow = backlog.daily_ticket_flow(tickets, start, end + timedelta(days=1), zone, project=project)
    first = F.greatest(F.lit(start), F.date_sub("day", 1))
    return backlog.running_balance(flow, opening).select(F.explode(F.sequence(first, F.lit(end - timedelta(days=1)))).alias("report_date"), "*")


def reports_by_day(spark: SparkSession, landing_dir: str, tickets: DataFrame, settings: ReportSettings) -> dict[str, tuple[DataFrame, list]]:
    """The six reports of each day of the export range, with the order of their rows."""
    start, end, zone = settings.export_start, settings.export_end, settings.zone
    queues, calls = inputs.reported_queues(spark, landing_dir, settings), inputs.calls(spark, landing_dir)
    cohort = range_cohort(tickets, settings.project, start, end, zone)
    scores = scorecard.agent_scorecard(
        cohort, ["report_date", "assignee"], settings.resolved_status, settings.green_from, settings.amber_from, ordered=False
    )
    ticket_hours = volume.tickets_by_channel_hour(cohort, settings.ticket_channels, zone, by=["report_date"])
    phone_hours = contacts.phone_by_day_hour(calls, queues, start, end, zone, settings.excluded_queue_names)
    days = date_spine(spark, start, end, "report_date")
    return {
        "contacts_by_queue": (
            contacts.contacts_by_queue_daily(calls, queues, start, end, zone, settings.excluded_queue_names),
            [F.desc("contacts_queued"), "queue_name"],
        ),
        "backlog_ledger": (ledgers_by_morning(tickets, settings.project, start, end, zone, settings.ledger_opening), ["day"]),
        "agent_scorecard": (scores, scorecard_order()),
        "unresolved_by_channel": (
            unresolved.unresolved_by_channel(cohort, settings.resolved_status, by=("report_date",), ordered=False),
            [F.desc("unresolved_count"), "channel"],
        ),
        "unresolved_details": (unresolved.unresolved_details(cohort, settings.resolved_status, by=("report_date",)), ["ticket_key"]),
        "hourly_volume": (volume.hourly_volume_daily(ticket_hours, phone_hours, days, settings.phone_channel), volume.channel_order(settings.phone_channel)),
    }


def morning_readouts(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Issue the readout of every day of the export range; one row per day with its labels and main figures.

    The files are ``morning_readouts/project=<p>/files/<report>/report_date=<day>/*.csv``.
    Days without calls or tickets have their files and a row too.
    """
    root = f"{job_output(spark, landing_dir, out_dir)}/{of_project('morning_readouts', settings.project)}"
    start, end = settings.export_start, settings.export_end
    tickets = publish_table(inputs.tickets(spark, landing_dir, settings), "tickets", root)
    stored = {}
    for name, (report, order) in reports_by_day(spark, landing_dir, tickets, settings).items():
        stored[name] = publish_table(report, f"tables/{name}", root)
        export_days(stored[name], f"{root}/files/{name}", start, end, order)

    calls = stored["contacts_by_queue"].groupBy("report_date").agg(F.sum("contacts_queued").alias("calls"))
    created = range_cohort(tickets, settings.project, start, end, settings.zone).groupBy("report_date").agg(F.count("*").alias("new_tickets"))
    still_open = stored["unresolved_details"].groupBy("report_date").agg(F.count("*").alias("unresolved"))
    closing = stored["backlog_ledger"].groupBy("report_date").agg(F.max_by("total", "day").alias("backlog"))
    rows = date_spine(spark, start, end, "report_date")
    for figures in (calls, created, still_open, closing):
        rows = rows.join(figures, "report_date", "left")
    return rows.select(
        "report_date",
        report_label(F.col("report_date")).alias("readout_label"),
        report_label(F.date_add("report_date", 1)).alias("ledger_label"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("calls", "new_tickets", "unresolved", "backlog")],
    )
