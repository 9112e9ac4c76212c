"""Jobs that look at the desk as it was at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.config import DEFAULT_SETTINGS, ReportSettings
from deskpulse.operators import directory_history, open_tickets
from deskpulse.operators.working_time import with_working_hours
from deskpulse.plans import inputs
from deskpulse.plans.inputs import CALLS_CTE, TICKETS_CTE
from deskpulse.sources import metrics
from deskpulse.sources.landing import read_landed


def working_hours_ttr(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each ticket's time to resolution in working hours, so that nights, weekends and holidays don't count against the desk."""
    tickets = inputs.tickets(spark, landing_dir, settings).select("ticket_key", "created_at", "resolved_at")
    return with_working_hours(tickets, settings.working_week, "created_at", "resolved_at").select("ticket_key", "working_hours")


def calls_as_named_then(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each call with the queue name and agent name that were valid when it was queued."""
    return directory_history.calls_as_named_then(read_landed(spark, landing_dir, "queued_calls"), read_landed(spark, landing_dir, "directory_listings"))


def missing_metric_hours(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every hour of the calendar range, and whether its call metrics landed or must be fetched again."""
    pages = read_landed(spark, landing_dir, "metric_pages")
    return metrics.missing_metric_hours(pages, settings.calendar_start, settings.calendar_end, settings.zone)


def peak_open_tickets(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The most tickets open at once on each day of the history, and since when."""
    tickets = inputs.tickets(spark, landing_dir, settings)
    return open_tickets.peak_open_tickets(tickets, settings.project, settings.history_start, settings.history_end, settings.zone)


# DuckDB SQL cross-checks over the landed tables (default settings).

_ZONE = "'America/New_York'"

WORKING_HOURS_TTR_SQL = f"""WITH {TICKETS_CTE},
days AS (
  SELECT (d + INTERVAL 8 HOUR) AT TIME ZONE {_ZONE} AS opens, (d + INTERVAL 18 HOUR) AT TIME ZONE {_ZONE} AS closes
  FROM (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY)) AS d)
  WHERE isodow(d) <= 5 AND d::DATE NOT IN ('2025-02-17', '2025-05-26', '2025-06-19', '2025-07-04', '2025-09-01', '2025-11-27', '2025-12-25')),
worked AS (
  SELECT ticket_key, sum(epoch_us(least(resolved_at, closes)) - epoch_us(greatest(created_at, opens))) / 3.6e9 AS hours
  FROM tickets JOIN days ON opens < resolved_at AND closes > created_at GROUP BY ticket_key)
SELECT ticket_key, CASE WHEN resolved_at >= created_at THEN coalesce(hours, 0)::DOUBLE END AS working_hours
FROM tickets LEFT JOIN worked USING (ticket_key)"""

CALLS_AS_NAMED_THEN_SQL = f"""WITH {CALLS_CTE},
entries AS (
  SELECT kind, listed_at, page_id, generate_subscripts(entries, 1) AS place, unnest(entries) AS e FROM directory_listings),
named AS (
  SELECT c.contact_id, kind, arg_max(struct_pack(n := e."Name"), (listed_at, page_id, place)).n AS name
  FROM calls c JOIN entries ON listed_at <= queued_at AND ((kind = 'QUEUE' AND e.Id = queue_id) OR (kind = 'AGENT' AND e.Id = agent_id))
  GROUP BY ALL)
SELECT contact_id, queued_at, q.name AS queue_name, a.name AS username FROM calls
LEFT JOIN (FROM named WHERE kind = 'QUEUE') q USING (contact_id) LEFT JOIN (FROM named WHERE kind = 'AGENT') a USING (contact_id)"""

MISSING_METRIC_HOURS_SQL = f"""WITH hours AS (
  SELECT epoch(t)::BIGINT AS start_time, t AT TIME ZONE {_ZONE} AS wall
  FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2025-02-01 05:00+00', TIMESTAMPTZ '2025-12-01 04:00+00', INTERVAL 1 HOUR)) AS t))
SELECT start_time, start_time + 3600 AS end_time, wall::DATE AS day, strftime(wall, '%d-%b-%Y') AS day_text,
       ltrim(strftime(wall, '%I'), '0') || lower(strftime(wall, '%p')) AS hour_label,
       EXISTS (FROM metric_pages m WHERE m.start_time = hours.start_time AND m.end_time = hours.start_time + 3600 AND page_token IS NULL) AS landed
FROM hours"""

PEAK_OPEN_TICKETS_SQL = f"""WITH {TICKETS_CTE},
own AS (SELECT created_at, resolved_at FROM tickets
  WHERE project = '10000' AND created_at IS NOT NULL AND (resolved_at IS NULL OR resolved_at > created_at)),
days AS (SELECT d::DATE AS day, d AT TIME ZONE {_ZONE} AS midnight
  FROM (SELECT unnest(generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2025-11-30', INTERVAL 1 DAY)) AS d)),
events AS (
  SELECT created_at AS moment, 1 AS change FROM own UNION ALL SELECT resolved_at, -1 FROM own WHERE resolved_at IS NOT NULL
  UNION ALL SELECT midnight, 0 FROM days),
counts AS (SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS n FROM events GROUP BY moment)
SELECT day, max(n)::BIGINT AS peak_open, arg_max(moment, (n, -epoch_us(moment))) AS peak_at
FROM days JOIN counts ON (moment AT TIME ZONE {_ZONE})::DATE = day GROUP BY day"""
