"""The whole daily readout: land the sources, build the six reports for the day, write them.

Each landed source is written once as a table and read back, so the reports
share one parse of the issue pages and one pass over the call feed, and a lost
executor never forces a recomputation from the raw pages.  Each report replaces
its own ``report_date`` partition (the ledger its range), so a rerun, also after
a failure midway, leaves exactly the rows of the last run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SETTINGS, ReportSettings
from deskpulse.functions.time import day_bounds
from deskpulse.operators import backlog, contacts, scorecard, unresolved, volume
from deskpulse.operators.tickets import daily_cohort
from deskpulse.plans import inputs
from deskpulse.plans.publish import job_output, of_project, publish_day, publish_table, table_path
from deskpulse.plans.backlog_jobs import BACKLOG_LEDGER_SQL
from deskpulse.plans.call_jobs import CONTACTS_BY_QUEUE_SQL
from deskpulse.plans.report_jobs import (
    AGENT_SCORECARD_SQL,
    HOURLY_VOLUME_SQL,
    UNRESOLVED_BY_CHANNEL_SQL,
    UNRESOLVED_DETAILS_SQL,
)
from deskpulse.sources import calls as call_source
from deskpulse.sources import directories

REPORTS = (
    "contacts_by_queue",
    "backlog_ledger",
    "agent_scorecard",
    "unresolved_by_channel",
    "unresolved_details",
    "hourly_volume",
)


def land_sources(spark: SparkSession, landing_dir: str, settings: ReportSettings, out_dir: str) -> dict[str, DataFrame]:
    """Write the directories and the report day's calls; return them read back.

    Only the calls whose hour window starts on the report day are landed (as that
    day's partition of the call table), so a daily run reads and writes one day
    of the call feed, not its whole history.
    """
    queues = publish_table(inputs.queue_directory(spark, landing_dir), "queue_directory", out_dir)
    agents = publish_table(inputs.agent_directory(spark, landing_dir), "agent_directory", out_dir)
    lo, hi = day_bounds(settings.report_day, settings.zone)
    day_calls = call_source.ingest_queued_calls(contacts.calls_in_range(inputs.calls(spark, landing_dir), lo, hi))
    calls = publish_day(day_calls, "calls", settings.report_day, out_dir)
    return {"queues": queues, "agents": agents, "calls": calls}


def build_reports(landed: dict[str, DataFrame], settings: ReportSettings) -> dict[str, DataFrame]:
    """The six reports of the report day, as plans over the landed tables."""
    day, zone = settings.report_day, settings.zone
    standard = directories.queues_of_type(landed["queues"], settings.queue_types)
    cohort = daily_cohort(landed["tickets"], settings.project, day, zone)
    ticket_hours = volume.tickets_by_channel_hour(cohort, settings.ticket_channels, zone)
    # The landed call table holds one row per contact, so plain counts suffice.
    phone_hours = contacts.phone_by_hour(
        landed["calls"], standard, day, zone, settings.excluded_queue_names, one_row_per_contact=True
    )
    return {
        "contacts_by_queue": contacts.contacts_by_queue(
            landed["calls"], standard, day, zone, settings.excluded_queue_names, one_row_per_contact=True
        ),
        "backlog_ledger": backlog.backlog_ledger(
            landed["tickets"],
            settings.project,
            settings.ledger_start,
            settings.ledger_end,
            zone,
            settings.ledger_opening,
            settings.ledger_as_of,
        ),
        "agent_scorecard": scorecard.agent_scorecard(
            cohort, ["assignee"], settings.resolved_status, settings.green_from, settings.amber_from, ordered=False
        ),
        "unresolved_by_channel": unresolved.unresolved_by_channel(cohort, settings.resolved_status, ordered=False),
        "unresolved_details": unresolved.unresolved_details(cohort, settings.resolved_status),
        "hourly_volume": volume.fold_and_pivot(volume.channel_hour_grid(ticket_hours, phone_hours, settings.phone_channel)),
    }


def daily_readout_job(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Run the readout for the report day; one row per report with its number of rows."""
    out_dir = job_output(spark, landing_dir, out_dir)
    root = table_path(spark, "daily_readout", out_dir)
    # All ticket reports share one stored table; only pages that landed since its last version are parsed.
    landed = land_sources(spark, landing_dir, settings, root) | {"tickets": inputs.tickets(spark, landing_dir, settings, out_dir)}
    written = []
    for name, report in build_reports(landed, settings).items():
        if name == "backlog_ledger":
            ledger_name = f"backlog_ledger/project={settings.project}/range={settings.ledger_start}_{settings.ledger_end}"
            back = publish_table(report, ledger_name, root)
        else:
            table = name if name == "contacts_by_queue" else of_project(name, settings.project)
            back = publish_day(report, table, settings.report_day, root)
        written.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count"))
    return reduce(DataFrame.unionByName, written)


def _report_count_sql() -> str:
    reports = {
        "contacts_by_queue": CONTACTS_BY_QUEUE_SQL,
        "backlog_ledger": BACKLOG_LEDGER_SQL,
        "agent_scorecard": AGENT_SCORECARD_SQL,
        "unresolved_by_channel": UNRESOLVED_BY_CHANNEL_SQL,
        "unresolved_details": UNRESOLVED_DETAILS_SQL,
        "hourly_volume": HOURLY_VOLUME_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, count(*)::BIGINT AS row_count FROM ({sql})" for name, sql in reports.items()
    )


# DuckDB SQL: the number of rows of each of the six reports for the report day.
DAILY_READOUT_JOB_SQL = _report_count_sql()
