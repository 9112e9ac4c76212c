"""Jobs over the tickets' change log: past days as they stood, reopenings, workloads and time in each status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.config import DEFAULT_SETTINGS, ReportSettings
from deskpulse.operators import change_log
from deskpulse.plans import inputs
from deskpulse.plans.inputs import TICKETS_CTE
from deskpulse.sources.landing import read_landed


def time_in_status(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How long tickets sat in each status in each month, to see whether they wait for agents or for customers."""
    tickets, changes = inputs.tickets(spark, landing_dir, settings), read_landed(spark, landing_dir, "ticket_changes")
    return change_log.time_in_status(tickets, changes, settings.project, settings.history_end, settings.zone)


def ledger_with_reopenings(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The backlog ledger of the whole history with reopened tickets on the day they were reopened."""
    tickets, changes = inputs.tickets(spark, landing_dir, settings), read_landed(spark, landing_dir, "ticket_changes")
    return change_log.ledger_with_reopenings(
        tickets, changes, settings.project, settings.history_start, settings.history_end, settings.zone, settings.ledger_opening
    )


def scorecards_as_they_stood(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The agent scorecard of every day of the backfill range as it stood a day later."""
    tickets, changes = inputs.tickets(spark, landing_dir, settings), read_landed(spark, landing_dir, "ticket_changes")
    return change_log.scorecards_as_they_stood(
        tickets, changes, settings.project, settings.backfill_start, settings.backfill_end, settings.zone,
        settings.resolved_status, settings.green_from, settings.amber_from,
    )


def agent_workload_daily(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How many open tickets each agent held at the end of every day, and how old the oldest was."""
    tickets, changes = inputs.tickets(spark, landing_dir, settings), read_landed(spark, landing_dir, "ticket_changes")
    return change_log.agent_workload_daily(tickets, changes, settings.project, settings.history_start, settings.history_end, settings.zone)


# DuckDB SQL cross-checks over the landed tables (default settings).

_ZONE = "'America/New_York'"
_LOG_CTE = f"""{TICKETS_CTE},
own AS (FROM tickets WHERE project = '10000'),
log AS (SELECT DISTINCT ON (change_id) c.* FROM ticket_changes c SEMI JOIN own USING (ticket_key)),
days AS (SELECT d::DATE AS day, (d + INTERVAL 1 DAY) AT TIME ZONE {_ZONE} AS closes
  FROM (SELECT unnest(generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2025-11-30', INTERVAL 1 DAY)) AS d))"""

TIME_IN_STATUS_SQL = f"""WITH {_LOG_CTE},
months AS (SELECT m::DATE AS month, m AT TIME ZONE {_ZONE} AS opens, (m + INTERVAL 1 MONTH) AT TIME ZONE {_ZONE} AS closes
  FROM (SELECT unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2025-11-01', INTERVAL 1 MONTH)) AS m)),
spans AS (SELECT ticket_key, to_value AS status, changed_at AS since,
    lead(changed_at, 1, TIMESTAMPTZ '2099-01-01 00:00+00') OVER (PARTITION BY ticket_key ORDER BY changed_at, change_id) AS until
  FROM log WHERE field = 'status')
SELECT month, status, sum(epoch_us(least(until, closes)) - epoch_us(greatest(since, opens))) / 3.6e9 AS hours, count(DISTINCT ticket_key) AS tickets
FROM spans JOIN months ON since < closes AND until > opens WHERE status IS NOT NULL AND since < until GROUP BY ALL"""

LEDGER_WITH_REOPENINGS_SQL = f"""WITH {_LOG_CTE},
states AS (SELECT changed_at, to_value IS NOT NULL AS resolved,
    lag(to_value IS NOT NULL, 1, false) OVER (PARTITION BY ticket_key ORDER BY changed_at, change_id) AS before
  FROM log WHERE field = 'resolution'),
counts AS (SELECT day,
    (SELECT count(*) FROM own WHERE (created_at AT TIME ZONE {_ZONE})::DATE = day) AS created,
    (SELECT count(*) FROM states WHERE before AND NOT resolved AND (changed_at AT TIME ZONE {_ZONE})::DATE = day) AS reopened,
    (SELECT count(*) FROM states WHERE resolved AND NOT before AND (changed_at AT TIME ZONE {_ZONE})::DATE = day) AS resolved
  FROM days),
totals AS (SELECT *, (3286 + sum(created + reopened - resolved) OVER (ORDER BY day))::BIGINT AS total FROM counts)
SELECT day, lag(total, 1, 3286) OVER (ORDER BY day) AS started, created, reopened, resolved, total FROM totals"""

SCORECARDS_AS_THEY_STOOD_SQL = f"""WITH {_LOG_CTE},
cohort AS (SELECT ticket_key, created_at, day AS report_date, (day + INTERVAL 2 DAY) AT TIME ZONE {_ZONE} AS closes
  FROM own JOIN days ON day = (created_at AT TIME ZONE {_ZONE})::DATE WHERE day >= DATE '2025-03-01'),
latest AS (SELECT ticket_key, field, to_value, changed_at FROM log JOIN cohort USING (ticket_key) WHERE changed_at < closes
  QUALIFY row_number() OVER (PARTITION BY ticket_key, field ORDER BY changed_at DESC, change_id DESC) = 1),
stood AS (SELECT report_date, created_at, s.to_value AS status, a.to_value AS assignee, r.changed_at AS resolved_at FROM cohort
  LEFT JOIN (FROM latest WHERE field = 'status') s USING (ticket_key)
  LEFT JOIN (FROM latest WHERE field = 'assignee') a USING (ticket_key)
  LEFT JOIN (FROM latest WHERE field = 'resolution' AND to_value IS NOT NULL) r USING (ticket_key)),
scored AS (SELECT report_date, assignee, count(*) AS tickets_created, count(*) FILTER (WHERE status = 'Resolved') AS tickets_closed,
    round_even(100 * avg((epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9) FILTER (WHERE status = 'Resolved'), 0) / 100 AS avg_ttr_hours
  FROM stood WHERE assignee IS NOT NULL GROUP BY ALL),
rated AS (SELECT *, round_even((tickets_closed::DOUBLE / tickets_created) * 100 * 100, 0) / 100 AS close_ratio_pct FROM scored)
SELECT *, CAST(close_ratio_pct AS VARCHAR) || '%' AS close_ratio_text,
  CASE WHEN close_ratio_pct >= 90 THEN 'green' WHEN close_ratio_pct >= 75 THEN 'amber' ELSE 'red' END AS band FROM rated"""

AGENT_WORKLOAD_DAILY_SQL = f"""WITH {_LOG_CTE},
stood AS (SELECT day, ticket_key, created_at,
    arg_max(struct_pack(v := to_value), (changed_at, change_id)) FILTER (WHERE field = 'assignee') AS assignee,
    arg_max(struct_pack(v := to_value), (changed_at, change_id)) FILTER (WHERE field = 'resolution') AS resolution
  FROM own JOIN days ON created_at < closes JOIN log USING (ticket_key) WHERE changed_at < closes GROUP BY ALL)
SELECT day, assignee.v AS assignee, count(*) AS open_tickets, min(created_at) AS oldest_created_at
FROM stood WHERE assignee.v IS NOT NULL AND resolution.v IS NULL GROUP BY ALL"""
