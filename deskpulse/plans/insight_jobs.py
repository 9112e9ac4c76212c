"""Jobs that look for patterns in the desk's history: service levels, shifts in volume, status paths, shared staff."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SETTINGS, ReportSettings
from deskpulse.operators import service_levels as levels
from deskpulse.operators import shared_staff, status_paths, volume_shifts
from deskpulse.plans import inputs
from deskpulse.plans.inputs import CALLS_CTE, TICKETS_CTE
from deskpulse.plans.publish import job_output, of_project, publish_days, publish_table
from deskpulse.sources.landing import read_landed


def service_levels(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None) -> DataFrame:
    """Median and 90th percentile resolution hours per channel over the backfill range, from sketches stored for each day."""
    tickets = inputs.tickets(spark, landing_dir, settings)
    start, end = settings.backfill_start, settings.backfill_end
    sketches = levels.daily_sketches(tickets, settings.project, start, end, settings.zone, settings.resolved_status)
    stored = publish_days(sketches, of_project("resolution_sketches", settings.project), start, end, job_output(spark, landing_dir, out_dir))
    return levels.range_quantiles(stored, start, end)


def lasting_volume_shifts(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The days when a channel's daily ticket volume moved lastingly to a new level."""
    tickets = inputs.tickets(spark, landing_dir, settings)
    return volume_shifts.lasting_volume_shifts(tickets, settings.project, settings.shifts_start, settings.history_end, settings.zone)


def frequent_status_paths(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The sequences of statuses that at least 5 percent of the project's tickets pass through."""
    tickets = inputs.tickets(spark, landing_dir, settings).where(F.col("project") == F.lit(settings.project))
    return status_paths.frequent_status_paths(status_paths.status_histories(tickets, read_landed(spark, landing_dir, "ticket_changes")))


def queues_sharing_staff(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None) -> DataFrame:
    """Which queues are answered by largely the same agents each month and can cover for each other."""
    folder = f"{job_output(spark, landing_dir, out_dir)}/shared_staff/run-{uuid.uuid4().hex}"
    return shared_staff.queues_sharing_staff(inputs.calls(spark, landing_dir), settings.zone, lambda df, name: publish_table(df, name, folder))


# DuckDB SQL cross-checks over the landed tables (default settings).

FREQUENT_STATUS_PATHS_SQL = f"""WITH RECURSIVE {TICKETS_CTE},
moves AS (
  SELECT DISTINCT ticket_key, changed_at, change_id, to_value FROM ticket_changes SEMI JOIN (FROM tickets WHERE project = '10000') USING (ticket_key)
  WHERE field = 'status' AND to_value IS NOT NULL),
steps AS (SELECT *, lag(to_value) OVER (PARTITION BY ticket_key ORDER BY changed_at, change_id) AS before FROM moves),
histories AS (
  SELECT ticket_key, list(to_value ORDER BY changed_at, change_id) AS history FROM steps WHERE before IS DISTINCT FROM to_value GROUP BY ticket_key),
paths AS (
  SELECT DISTINCT ticket_key, [history[i]] AS path, list_position(history, history[i]) AS reached
  FROM (SELECT *, unnest(range(1, len(history) + 1)) AS i FROM histories)
  UNION
  SELECT ticket_key, list_append(path, history[j]), reached + list_position(history[reached + 1:], history[j])
  FROM (SELECT ticket_key, path, reached, history, unnest(range(reached + 1, len(history) + 1)) AS j FROM paths JOIN histories USING (ticket_key)))
SELECT path, count(*)::BIGINT AS tickets, count(*) / (SELECT count(*) FROM histories) AS share
FROM paths WHERE len(path) >= 2 GROUP BY path HAVING 20 * count(*) >= (SELECT count(*) FROM histories)"""

QUEUES_SHARING_STAFF_SQL = f"""WITH RECURSIVE {CALLS_CTE},
staff AS (
  SELECT DISTINCT date_trunc('month', queued_at AT TIME ZONE 'America/New_York')::DATE AS month, queue_id, agent_id
  FROM calls WHERE queue_id IS NOT NULL AND agent_id IS NOT NULL),
sizes AS (SELECT month, queue_id, count(*) AS n FROM staff GROUP BY ALL),
links AS (
  SELECT x.month, x.queue_id AS a, y.queue_id AS b
  FROM staff x JOIN staff y USING (month, agent_id) JOIN sizes p ON p.month = x.month AND p.queue_id = x.queue_id JOIN sizes q ON q.month = x.month AND q.queue_id = y.queue_id
  GROUP BY ALL HAVING 2 * count(*) >= any_value(p.n) + any_value(q.n) - count(*)),
reached AS (SELECT month, queue_id, queue_id AS other FROM sizes UNION SELECT r.month, r.queue_id, l.b FROM reached r JOIN links l ON l.month = r.month AND l.a = r.other),
groups AS (SELECT month, queue_id, min(other) AS group_id FROM reached GROUP BY ALL)
SELECT month, queue_id, group_id, group_queues, group_agents FROM groups JOIN (
  SELECT month, group_id, count(DISTINCT queue_id) AS group_queues, count(DISTINCT agent_id) AS group_agents
  FROM groups JOIN staff USING (month, queue_id) GROUP BY ALL) USING (month, group_id)"""
