"""Backlog jobs: daily flow, the ledger (whole, per project, resumed) and aging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SETTINGS, ReportSettings
from deskpulse.operators import backlog
from deskpulse.plans import inputs
from deskpulse.plans.inputs import TICKETS_CTE
from deskpulse.plans.publish import job_output, publish_table, table_path
from deskpulse.sources.sinks import read_table, write_table


def _ledger_name(settings: ReportSettings, start, end) -> str:
    return f"backlog_ledger/project={settings.project}/range={start.isoformat()}_{end.isoformat()}"


def daily_ticket_flow(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Tickets created and resolved per local day of the ledger range, quiet days as zeros."""
    return backlog.daily_ticket_flow(
        inputs.tickets(spark, landing_dir, settings),
        settings.ledger_start,
        settings.ledger_end,
        settings.zone,
        project=settings.project,
    )


def backlog_ledger(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """The ledger of the readout range, replacing the stored ledger for that range."""
    out_dir = job_output(spark, landing_dir, out_dir)
    ledger = backlog.backlog_ledger(
        inputs.tickets(spark, landing_dir, settings),
        settings.project,
        settings.ledger_start,
        settings.ledger_end,
        settings.zone,
        settings.ledger_opening,
        settings.ledger_as_of,
    )
    name = _ledger_name(settings, settings.ledger_start, settings.ledger_end)
    return publish_table(ledger, name, out_dir, order=[F.col("day")])


def backlog_ledger_by_project(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The ledger of the readout range for every project at once, each opened at zero."""
    return backlog.backlog_ledger_by_project(
        inputs.tickets(spark, landing_dir, settings), settings.ledger_start, settings.ledger_end, settings.zone, 0
    )


def backlog_ledger_full_span(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The ledger over the whole landed history, every day included."""
    return backlog.backlog_ledger(
        inputs.tickets(spark, landing_dir, settings),
        settings.project,
        settings.history_start,
        settings.history_end,
        settings.zone,
        settings.ledger_opening,
    )


def ledger_continuation(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Store the ledger up to the resume day, then continue it from the stored closing total."""
    out_dir = job_output(spark, landing_dir, out_dir)
    tickets = inputs.tickets(spark, landing_dir, settings)
    first = backlog.backlog_ledger(
        tickets, settings.project, settings.ledger_start, settings.ledger_resume_day, settings.zone, settings.ledger_opening
    )
    path = table_path(spark, _ledger_name(settings, settings.ledger_start, settings.ledger_resume_day), out_dir)
    write_table(first, path)
    closing = backlog.ledger_closing(read_table(spark, path, schema=first.schema))
    opening = settings.ledger_opening if closing is None else closing
    rest = backlog.backlog_ledger(
        tickets, settings.project, settings.ledger_resume_day, settings.ledger_end, settings.zone, opening
    )
    return publish_table(rest, _ledger_name(settings, settings.ledger_resume_day, settings.ledger_end), out_dir, order=[F.col("day")])


def backlog_aging(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Open tickets at the end of each day of the ledger range by age band."""
    return backlog.backlog_aging(
        inputs.tickets(spark, landing_dir, settings), settings.project, settings.ledger_start, settings.ledger_end, settings.zone
    )


def backlog_aging_by_channel(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Open tickets at the end of each day of the ledger range by channel (exact, nulls kept) and age band."""
    return backlog.backlog_aging(
        inputs.tickets(spark, landing_dir, settings),
        settings.project,
        settings.ledger_start,
        settings.ledger_end,
        settings.zone,
        by=["channel"],
    )


# DuckDB SQL cross-checks over the landed tables (default settings).
LOCAL = "AT TIME ZONE 'America/New_York'"


def _flow_sql(start: str, end: str, by_project: bool = False) -> str:
    keys = "project, " if by_project else ""
    scope = "project IS NOT NULL" if by_project else "project = '10000'"
    spine = (
        f"(SELECT DISTINCT project FROM scoped) p CROSS JOIN range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) r(d)"
        if by_project
        else f"range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) r(d)"
    )
    join_on = "USING (project, day)" if by_project else "USING (day)"
    return f"""scoped AS (SELECT * FROM tickets WHERE {scope}),
days AS (SELECT {keys}d::DATE AS day FROM {spine}),
created AS (SELECT {keys}(created_at {LOCAL})::DATE AS day, count(*) AS n FROM scoped
            WHERE created_at IS NOT NULL GROUP BY ALL),
resolved AS (SELECT {keys}(resolved_at {LOCAL})::DATE AS day, count(*) AS n FROM scoped
             WHERE resolved_at IS NOT NULL GROUP BY ALL),
flow AS (SELECT {keys}day, coalesce(c.n, 0)::BIGINT AS created, coalesce(r.n, 0)::BIGINT AS resolved
         FROM days LEFT JOIN created c {join_on} LEFT JOIN resolved r {join_on})"""


def _ledger_sql(start: str, end: str, opening: int, as_of: str | None = None, by_project: bool = False) -> str:
    part = "PARTITION BY project " if by_project else ""
    keys = "project, " if by_project else ""
    cut = f"WHERE day <= DATE '{as_of}'" if as_of else ""
    return f"""WITH {TICKETS_CTE}, {_flow_sql(start, end, by_project)},
ledger AS (
  SELECT {keys}day, created, resolved,
         ({opening} + sum(created - resolved) OVER ({part}ORDER BY day ROWS UNBOUNDED PRECEDING))::BIGINT AS total
  FROM flow)
SELECT {keys}day, (total - (created - resolved))::BIGINT AS started, created, resolved, total
FROM ledger {cut} ORDER BY {keys}day"""


DAILY_TICKET_FLOW_SQL = f"WITH {TICKETS_CTE}, {_flow_sql('2025-08-18', '2025-09-04')}\nSELECT * FROM flow"
BACKLOG_LEDGER_SQL = _ledger_sql("2025-08-18", "2025-09-04", 3286, "2025-08-31")
BACKLOG_LEDGER_FULL_SPAN_SQL = _ledger_sql("2025-02-01", "2025-12-01", 3286)
BACKLOG_LEDGER_BY_PROJECT_SQL = _ledger_sql("2025-08-18", "2025-09-04", 0, by_project=True)
# A resumed ledger equals the same days of one ledger over the whole range.
LEDGER_CONTINUATION_SQL = f"""SELECT * FROM ({_ledger_sql("2025-08-18", "2025-09-04", 3286)})
WHERE day >= DATE '2025-08-25' ORDER BY day"""

# Brute force: every ticket against every day's closing midnight.
BACKLOG_AGING_SQL = f"""WITH {TICKETS_CTE},
days AS (SELECT d::DATE AS day, timezone('America/New_York', (d + INTERVAL 1 DAY)::TIMESTAMP) AS closing
         FROM range(DATE '2025-08-18', DATE '2025-09-04', INTERVAL 1 DAY) r(d)),
open_at AS (
  SELECT day, floor((epoch_us(closing) - epoch_us(created_at)) / 86400000000)::BIGINT AS age_days
  FROM days JOIN tickets ON created_at < closing AND (resolved_at IS NULL OR resolved_at >= closing)
  WHERE project = '10000' AND created_at IS NOT NULL)
SELECT day, CASE WHEN age_days <= 1 THEN '0-1' WHEN age_days <= 7 THEN '2-7' WHEN age_days <= 30 THEN '8-30' ELSE '31+' END AS band,
       count(*)::BIGINT AS open_tickets
FROM open_at GROUP BY ALL"""

BACKLOG_AGING_BY_CHANNEL_SQL = f"""WITH {TICKETS_CTE},
days AS (SELECT d::DATE AS day, timezone('America/New_York', (d + INTERVAL 1 DAY)::TIMESTAMP) AS closing
         FROM range(DATE '2025-08-18', DATE '2025-09-04', INTERVAL 1 DAY) r(d)),
open_at AS (
  SELECT day, channel, floor((epoch_us(closing) - epoch_us(created_at)) / 86400000000)::BIGINT AS age_days
  FROM days JOIN tickets ON created_at < closing AND (resolved_at IS NULL OR resolved_at >= closing)
  WHERE project = '10000' AND created_at IS NOT NULL)
SELECT day, channel,
       CASE WHEN age_days <= 1 THEN '0-1' WHEN age_days <= 7 THEN '2-7' WHEN age_days <= 30 THEN '8-30' ELSE '31+' END AS band,
       count(*)::BIGINT AS open_tickets
FROM open_at GROUP BY ALL"""
