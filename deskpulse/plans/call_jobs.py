"""Jobs over the contact-centre landings: directories, calls and metric pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SETTINGS, ReportSettings
from deskpulse.operators import contacts as ops
from deskpulse.operators.profile import weekly_demand_profile as demand_profile
from deskpulse.plans import inputs
from deskpulse.plans.inputs import AGENT_DIRECTORY_CTE, CALLS_CTE, METRIC_ROWS_CTE, QUEUE_DIRECTORY_CTE, TICKETS_CTE
from deskpulse.plans.publish import job_output, publish_day, publish_days, publish_table
from deskpulse.sources import calls as call_source
from deskpulse.sources import directories, metrics
from deskpulse.sources.landing import read_landed


def scan_queue_directory(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per queue id of every type, written as the queue directory table."""
    out_dir = job_output(spark, landing_dir, out_dir)
    return publish_table(inputs.queue_directory(spark, landing_dir), "queue_directory", out_dir)


def standard_queues(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Queues of the reported types (STANDARD), with their listed names."""
    return inputs.reported_queues(spark, landing_dir, settings)


def scan_agent_directory(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per agent id with its username, written as the agent directory table."""
    out_dir = job_output(spark, landing_dir, out_dir)
    return publish_table(inputs.agent_directory(spark, landing_dir), "agent_directory", out_dir)


def validate_queue_directory(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Queue names shared by several reported queue ids, which the reports merge into one row."""
    return directories.shared_queue_names(inputs.reported_queues(spark, landing_dir, settings))


def scan_contact_metrics(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per metric result of every landed page, read once; written as the contact-metrics table."""
    out_dir = job_output(spark, landing_dir, out_dir)
    return publish_table(inputs.contact_metrics(spark, landing_dir), "contact_metrics", out_dir)


def metric_page_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Metric requests whose continuation page never landed, so their hour is incomplete."""
    return metrics.metric_page_gaps(read_landed(spark, landing_dir, "metric_pages"))


def ingest_queued_calls(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """The call table: one row per contact, redelivered copies dropped."""
    out_dir = job_output(spark, landing_dir, out_dir)
    return publish_table(call_source.ingest_queued_calls(inputs.calls(spark, landing_dir)), "calls", out_dir)


def duplicate_call_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Contacts delivered more than once by the call feed, for monitoring it."""
    return call_source.duplicate_call_deliveries(inputs.calls(spark, landing_dir))


def hourly_contacts(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Contacts per UTC hour, queue and agent over the whole call feed; written as a table."""
    out_dir = job_output(spark, landing_dir, out_dir)
    return publish_table(ops.hourly_contacts(inputs.calls(spark, landing_dir)), "hourly_contacts", out_dir)


def contacts_in_standard_queues(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Hourly contacts of the report day in the reported queues."""
    hourly = ops.report_day_hourly_contacts(inputs.calls(spark, landing_dir), settings.report_day, settings.zone)
    return ops.in_queues(hourly, inputs.reported_queues(spark, landing_dir, settings))


def enriched_contacts(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Hourly contacts of the report day with username and queue name, excluded queues removed."""
    hourly = ops.report_day_hourly_contacts(inputs.calls(spark, landing_dir), settings.report_day, settings.zone)
    return ops.enriched_contacts(
        hourly,
        inputs.agent_directory(spark, landing_dir),
        inputs.queue_directory(spark, landing_dir),
        settings.excluded_queue_names,
    )


def contacts_by_queue(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Calls of the report day per queue name, busiest first; written for the report day."""
    out_dir = job_output(spark, landing_dir, out_dir)
    table = ops.contacts_by_queue(
        inputs.calls(spark, landing_dir),
        inputs.reported_queues(spark, landing_dir, settings),
        settings.report_day,
        settings.zone,
        settings.excluded_queue_names,
    )
    return publish_day(
        table, "contacts_by_queue", settings.report_day, out_dir, order=[F.desc("contacts_queued"), F.col("queue_name")]
    )


def phone_by_hour(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Calls of the report day per local hour: the Phone row of the hourly matrix."""
    return ops.phone_by_hour(
        inputs.calls(spark, landing_dir),
        inputs.reported_queues(spark, landing_dir, settings),
        settings.report_day,
        settings.zone,
        settings.excluded_queue_names,
    )


def contacts_by_queue_from_metrics(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Queue totals of the report day from the landed metric pages."""
    return ops.contacts_by_queue_from_metrics(
        inputs.contact_metrics(spark, landing_dir),
        inputs.reported_queues(spark, landing_dir, settings),
        settings.report_day,
        settings.zone,
        settings.excluded_queue_names,
    )


def phone_by_hour_from_metrics(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The Phone row by local hour from the landed metric pages."""
    return ops.phone_by_hour_from_metrics(
        inputs.contact_metrics(spark, landing_dir),
        inputs.reported_queues(spark, landing_dir, settings),
        settings.report_day,
        settings.zone,
        settings.excluded_queue_names,
    )


def reconcile_calls_with_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hours and queues where call records and landed metric values disagree."""
    return ops.reconcile_calls_with_metrics(
        ops.hourly_contacts(inputs.calls(spark, landing_dir)), inputs.contact_metrics(spark, landing_dir)
    )


def _queue_totals_daily(spark: SparkSession, landing_dir: str, settings: ReportSettings) -> DataFrame:
    return ops.contacts_by_queue_daily(
        inputs.calls(spark, landing_dir),
        inputs.reported_queues(spark, landing_dir, settings),
        settings.backfill_start,
        settings.backfill_end,
        settings.zone,
        settings.excluded_queue_names,
    )


def contacts_by_queue_daily(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Backfill of queue totals for every local day of the range, written by report date."""
    out_dir = job_output(spark, landing_dir, out_dir)
    return publish_days(
        _queue_totals_daily(spark, landing_dir, settings),
        "contacts_by_queue",
        settings.backfill_start,
        settings.backfill_end,
        out_dir,
    )


def busiest_queues_daily(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The three busiest queue names of each local day of the backfill range."""
    return ops.busiest_queues(_queue_totals_daily(spark, landing_dir, settings), top=3)


def abandoned_calls(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of callers who left before an agent answered, per queue and day with its weekly trend."""
    return ops.abandoned_calls(
        inputs.calls(spark, landing_dir),
        inputs.reported_queues(spark, landing_dir, settings),
        settings.backfill_start,
        settings.backfill_end,
        settings.zone,
        settings.excluded_queue_names,
    )


def validate_call_references(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Calls whose queue is null or unlisted, or whose agent is unlisted."""
    return ops.validate_call_references(
        inputs.calls(spark, landing_dir), inputs.queue_directory(spark, landing_dir), inputs.agent_directory(spark, landing_dir)
    )


def late_call_report(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Calls landing more than 1 and 48 hours late per local day, to size lateness limits."""
    return ops.late_call_report(inputs.calls(spark, landing_dir), settings.zone)


def contacts_by_agent_daily(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Calls taken per agent and local day, with the agent's username."""
    return ops.contacts_by_agent_daily(inputs.calls(spark, landing_dir), inputs.agent_directory(spark, landing_dir), settings.zone)


def approx_agents_per_queue(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Exact calls and an estimate of distinct answering agents per queue and local day."""
    return ops.approx_agents_per_queue(inputs.calls(spark, landing_dir), settings.zone)


def call_volume_anomalies(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Queue hours whose calls exceed mean + 3 standard deviations of their weekday and hour."""
    return ops.call_volume_anomalies(
        spark, inputs.calls(spark, landing_dir), settings.backfill_start, settings.backfill_end, settings.zone
    )


def weekly_demand_profile(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Average calls and new tickets per local weekday and hour, a staffing profile."""
    return demand_profile(
        spark,
        inputs.calls(spark, landing_dir),
        inputs.tickets(spark, landing_dir, settings),
        settings.project,
        settings.backfill_start,
        settings.backfill_end,
        settings.zone,
    )


# DuckDB SQL cross-checks over the landed tables (default settings).
LOCAL = "AT TIME ZONE 'America/New_York'"
_EXCLUDED = "('Training Sandbox', 'Chat Overflow - Offshore', 'Chat Overflow - Onshore')"
_HOURLY_CTE = f"""{CALLS_CTE},
hourly AS (
  SELECT to_timestamp(floor(epoch(queued_at) / 3600) * 3600) AS window_start, queue_id, agent_id,
         count(*)::BIGINT AS contacts_queued
  FROM calls GROUP BY ALL)"""

HOURLY_CONTACTS_SQL = f"WITH {_HOURLY_CTE}\nSELECT * FROM hourly"

CONTACTS_IN_STANDARD_QUEUES_SQL = f"""WITH {_HOURLY_CTE}, {QUEUE_DIRECTORY_CTE}
SELECT h.* FROM hourly h
WHERE (window_start {LOCAL})::DATE = DATE '2025-06-10' AND queue_id IN (SELECT queue_id FROM standard_queues)"""

ENRICHED_CONTACTS_SQL = f"""WITH {_HOURLY_CTE}, {QUEUE_DIRECTORY_CTE}, {AGENT_DIRECTORY_CTE}
SELECT h.window_start, h.queue_id, h.agent_id, a.username, q.queue_name, h.contacts_queued
FROM hourly h LEFT JOIN agent_directory a USING (agent_id) LEFT JOIN queue_directory q USING (queue_id)
WHERE (window_start {LOCAL})::DATE = DATE '2025-06-10'
  AND (q.queue_name IS NULL OR q.queue_name NOT IN {_EXCLUDED})"""

CONTACTS_BY_QUEUE_SQL = f"""WITH {_HOURLY_CTE}, {QUEUE_DIRECTORY_CTE}
SELECT s.queue_name, sum(h.contacts_queued)::BIGINT AS contacts_queued
FROM hourly h JOIN standard_queues s USING (queue_id)
WHERE (window_start {LOCAL})::DATE = DATE '2025-06-10' AND s.queue_name IS NOT NULL
  AND s.queue_name NOT IN {_EXCLUDED}
GROUP BY s.queue_name ORDER BY contacts_queued DESC, queue_name"""

CONTACTS_BY_QUEUE_DAILY_SQL = f"""WITH {_HOURLY_CTE}, {QUEUE_DIRECTORY_CTE}
SELECT (window_start {LOCAL})::DATE AS report_date, s.queue_name, sum(h.contacts_queued)::BIGINT AS contacts_queued
FROM hourly h JOIN standard_queues s USING (queue_id)
WHERE (window_start {LOCAL})::DATE >= DATE '2025-03-01' AND (window_start {LOCAL})::DATE < DATE '2025-12-01'
  AND s.queue_name IS NOT NULL AND s.queue_name NOT IN {_EXCLUDED}
GROUP BY ALL"""

BUSIEST_QUEUES_DAILY_SQL = f"""WITH daily AS ({CONTACTS_BY_QUEUE_DAILY_SQL})
SELECT report_date, rank_in_day, queue_name, contacts_queued FROM (
  SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY contacts_queued DESC, queue_name)::INT AS rank_in_day
  FROM daily)
WHERE rank_in_day <= 3"""

PHONE_BY_HOUR_SQL = f"""WITH {_HOURLY_CTE}, {QUEUE_DIRECTORY_CTE}
SELECT hour(window_start {LOCAL})::INT AS hour, sum(contacts_queued)::BIGINT AS calls
FROM hourly JOIN standard_queues USING (queue_id)
WHERE (window_start {LOCAL})::DATE = DATE '2025-06-10' AND (queue_name IS NULL OR queue_name NOT IN {_EXCLUDED})
GROUP BY 1"""

VALIDATE_QUEUE_DIRECTORY_SQL = f"""WITH {QUEUE_DIRECTORY_CTE}
SELECT queue_name, count(DISTINCT queue_id)::BIGINT AS queue_ids FROM standard_queues
WHERE queue_name IS NOT NULL GROUP BY queue_name HAVING count(DISTINCT queue_id) >= 2"""

DUPLICATE_CALL_DELIVERIES_SQL = """SELECT contact_id, count(*)::BIGINT AS deliveries, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM queued_calls GROUP BY contact_id HAVING count(*) >= 2"""

LATE_CALL_REPORT_SQL = f"""WITH {CALLS_CTE}
SELECT (queued_at {LOCAL})::DATE AS day, count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(queued_at) > 3600000000)::BIGINT AS late_1h,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(queued_at) > 48 * 3600000000)::BIGINT AS late_48h,
       max(epoch_us(landed_at) - epoch_us(queued_at)) / 3.6e9 AS max_delay_hours
FROM calls GROUP BY 1"""

CONTACTS_BY_AGENT_DAILY_SQL = f"""WITH {CALLS_CTE}, {AGENT_DIRECTORY_CTE}
SELECT (queued_at {LOCAL})::DATE AS day, c.agent_id, a.username, count(*)::BIGINT AS calls
FROM calls c LEFT JOIN agent_directory a USING (agent_id)
WHERE c.agent_id IS NOT NULL GROUP BY ALL"""

VALIDATE_CALL_REFERENCES_SQL = f"""WITH {CALLS_CTE}, {QUEUE_DIRECTORY_CTE}, {AGENT_DIRECTORY_CTE}
SELECT 'null_queue' AS "check", NULL::VARCHAR AS ref_id, count(*)::BIGINT AS calls FROM calls
WHERE queue_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'unknown_queue', queue_id, count(*)::BIGINT FROM calls
WHERE queue_id IS NOT NULL AND queue_id NOT IN (SELECT queue_id FROM queue_directory) GROUP BY queue_id
UNION ALL
SELECT 'unknown_agent', agent_id, count(*)::BIGINT FROM calls
WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agent_directory) GROUP BY agent_id"""

WEEKLY_DEMAND_PROFILE_SQL = f"""WITH {CALLS_CTE}, {TICKETS_CTE},
days AS (SELECT isodow(d)::INT AS weekday, count(*) AS n_days
         FROM range(DATE '2025-03-01', DATE '2025-12-01', INTERVAL 1 DAY) t(d) GROUP BY 1),
slots AS (SELECT w::INT AS weekday, h::INT AS hour FROM range(1, 8) a(w) CROSS JOIN range(24) b(h)),
c AS (SELECT isodow(queued_at {LOCAL})::INT AS weekday, hour(queued_at {LOCAL})::INT AS hour, count(*) AS n
      FROM calls WHERE (queued_at {LOCAL})::DATE >= DATE '2025-03-01' AND (queued_at {LOCAL})::DATE < DATE '2025-12-01'
      GROUP BY ALL),
t AS (SELECT isodow(created_at {LOCAL})::INT AS weekday, hour(created_at {LOCAL})::INT AS hour, count(*) AS n
      FROM tickets WHERE project = '10000'
        AND (created_at {LOCAL})::DATE >= DATE '2025-03-01' AND (created_at {LOCAL})::DATE < DATE '2025-12-01'
      GROUP BY ALL)
SELECT s.weekday, s.hour, coalesce(c.n, 0) / d.n_days AS avg_calls, coalesce(t.n, 0) / d.n_days AS avg_tickets
FROM slots s JOIN days d USING (weekday) LEFT JOIN c USING (weekday, hour) LEFT JOIN t USING (weekday, hour)"""

SCAN_CONTACT_METRICS_SQL = f"WITH {METRIC_ROWS_CTE}\nSELECT * FROM contact_metrics"

METRIC_PAGE_GAPS_SQL = """SELECT DISTINCT to_timestamp(m.start_time) AS interval_start, m.next_token
FROM metric_pages m
WHERE m.next_token IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM metric_pages p WHERE p.start_time = m.start_time AND p.page_token = m.next_token)"""

CONTACTS_BY_QUEUE_FROM_METRICS_SQL = f"""WITH {METRIC_ROWS_CTE}, {QUEUE_DIRECTORY_CTE}
SELECT s.queue_name, CAST(trunc(coalesce(sum(m.contacts_queued), 0)) AS BIGINT) AS contacts_queued
FROM contact_metrics m JOIN standard_queues s USING (queue_id)
WHERE (interval_start {LOCAL})::DATE = DATE '2025-06-10' AND s.queue_name IS NOT NULL AND s.queue_name NOT IN {_EXCLUDED}
GROUP BY s.queue_name ORDER BY contacts_queued DESC, queue_name"""

PHONE_BY_HOUR_FROM_METRICS_SQL = f"""WITH {METRIC_ROWS_CTE}, {QUEUE_DIRECTORY_CTE}
SELECT hour(interval_start {LOCAL})::INT AS hour, CAST(trunc(coalesce(sum(m.contacts_queued), 0)) AS BIGINT) AS calls
FROM contact_metrics m JOIN standard_queues s USING (queue_id)
WHERE (interval_start {LOCAL})::DATE = DATE '2025-06-10' AND (s.queue_name IS NULL OR s.queue_name NOT IN {_EXCLUDED})
GROUP BY 1"""

RECONCILE_CALLS_WITH_METRICS_SQL = f"""WITH {_HOURLY_CTE}, {METRIC_ROWS_CTE},
from_calls AS (SELECT window_start, queue_id, sum(contacts_queued)::BIGINT AS from_calls FROM hourly
               WHERE queue_id IS NOT NULL GROUP BY ALL),
from_metrics AS (SELECT interval_start AS window_start, queue_id, coalesce(sum(contacts_queued), 0) AS from_metrics
                 FROM contact_metrics WHERE queue_id IS NOT NULL GROUP BY ALL),
matched AS (
  SELECT coalesce(c.window_start, m.window_start) AS window_start, coalesce(c.queue_id, m.queue_id) AS queue_id,
         coalesce(c.from_calls, 0)::BIGINT AS from_calls, coalesce(m.from_metrics, 0.0)::DOUBLE AS from_metrics
  FROM from_calls c FULL OUTER JOIN from_metrics m ON c.window_start = m.window_start AND c.queue_id = m.queue_id)
SELECT *, from_metrics - from_calls AS diff FROM matched WHERE from_calls <> from_metrics"""

# Brute force: every queue with calls in the range gets every hour window, zeros included.
CALL_VOLUME_ANOMALIES_SQL = f"""WITH {CALLS_CTE},
in_range AS (SELECT * FROM calls WHERE queue_id IS NOT NULL
             AND queued_at >= to_timestamp(1740805200) AND queued_at < to_timestamp(1764565200)),
windows AS (SELECT to_timestamp(s) AS window_start FROM range(1740805200, 1764565200, 3600) t(s)),
queues AS (SELECT DISTINCT queue_id FROM in_range),
counts AS (SELECT queue_id, to_timestamp(floor(epoch(queued_at) / 3600) * 3600) AS window_start, count(*) AS n
           FROM in_range GROUP BY ALL),
grid AS (
  SELECT q.queue_id, w.window_start, coalesce(c.n, 0) AS calls,
         isodow(w.window_start {LOCAL}) AS weekday, hour(w.window_start {LOCAL}) AS hour
  FROM queues q CROSS JOIN windows w LEFT JOIN counts c ON c.queue_id = q.queue_id AND c.window_start = w.window_start),
baseline AS (
  SELECT *, count(*) OVER slot AS n, sum(calls) OVER slot AS s1, sum(calls * calls) OVER slot AS s2,
         avg(calls) OVER slot AS baseline_mean, stddev_pop(calls) OVER slot AS baseline_stddev
  FROM grid WINDOW slot AS (PARTITION BY queue_id, weekday, hour))
SELECT queue_id, window_start, calls::BIGINT AS calls, baseline_mean, baseline_stddev FROM baseline
-- calls > mean + 3 sd, decided exactly in integers
WHERE n * s2 - s1 * s1 > 0 AND n * calls - s1 > 0 AND (n * calls - s1) * (n * calls - s1) > 9 * (n * s2 - s1 * s1)"""
