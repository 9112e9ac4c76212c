"""Jobs over the issue-tracker pages: snapshots, the ticket table and ticket views."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SETTINGS, ReportSettings
from deskpulse.operators import approx, profile, review
from deskpulse.operators import tickets as ops
from deskpulse.plans import inputs
from deskpulse.plans.inputs import CURRENT_TICKETS_SQL, SNAPSHOTS_CTE, TICKETS_CTE
from deskpulse.plans.publish import job_output, publish_table, table_path
from deskpulse.sources import issues
from deskpulse.sources.landing import read_landed
from deskpulse.sources.sinks import read_table, write_table


def scan_issue_pages(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One flat snapshot row per issue entry of every usable page."""
    return inputs.snapshots(spark, landing_dir, settings)


def issue_page_quarantine(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Unusable pages with their reason, written to the quarantine table."""
    out_dir = job_output(spark, landing_dir, out_dir)
    bad = issues.quarantine(inputs.parsed_issue_pages(spark, landing_dir, settings))
    return publish_table(bad, "issue_page_quarantine", out_dir)


def short_issue_pages(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Usable pages holding fewer issues than the response said, a sign of lost tickets."""
    return issues.short_pages(inputs.parsed_issue_pages(spark, landing_dir, settings))


def current_tickets(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """The current ticket table, one row per ticket key, latest update wins; new pages are merged into it first."""
    return inputs.tickets(spark, landing_dir, settings, out_dir)


def upsert_tickets(
    table: DataFrame, new_pages: DataFrame, settings: ReportSettings, quarantine_name: str, out_dir: str | None = None
) -> DataFrame:
    """Merge newly fetched pages into a ticket table (with rank columns); returns the merged table.

    A key's row is replaced only by a higher-ranked snapshot; new keys are
    inserted and no key is deleted, and merging pages already merged changes
    nothing.  Unusable pages among the new ones are written to ``quarantine_name``.
    """
    parsed = issues.parse_pages(new_pages, settings.fields)
    publish_table(issues.quarantine(parsed), quarantine_name, out_dir)
    fresh = ops.latest_snapshots(issues.snapshots(parsed, settings.fields))
    return ops.latest_snapshots(table.unionByName(fresh))


def upsert_tickets_incremental(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Build the ticket table from pages before the cutoff, then merge the later pages into it."""
    out_dir = job_output(spark, landing_dir, out_dir)
    pages = read_landed(spark, landing_dir, "issue_pages")
    cutoff = F.lit(settings.incremental_cutoff)
    base_path = table_path(spark, "incremental_tickets_base", out_dir)
    parsed = issues.parse_pages(pages.where(F.col("fetched_at") < cutoff), settings.fields)
    publish_table(issues.quarantine(parsed), "incremental_quarantine_base", out_dir)
    base = ops.latest_snapshots(issues.snapshots(parsed, settings.fields))
    write_table(base, base_path)
    stored = read_table(spark, base_path, schema=base.schema)
    later = pages.where(F.col("fetched_at") >= cutoff)
    merged = upsert_tickets(stored, later, settings, "incremental_upsert_quarantine", out_dir)
    return publish_table(merged, "incremental_tickets", out_dir).select(*issues.TICKET_COLUMNS)


def daily_cohort(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The project's tickets created on the report day: the base of the daily ticket reports."""
    return ops.daily_cohort(inputs.tickets(spark, landing_dir, settings), settings.project, settings.report_day, settings.zone)


def ticket_ttr(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Resolution hours of every current ticket and whether it counts as resolved."""
    return ops.ticket_ttr(inputs.tickets(spark, landing_dir, settings), settings.resolved_status)


def ticket_local_times(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Local creation and resolution date and hour of every current ticket."""
    return ops.ticket_local_times(inputs.tickets(spark, landing_dir, settings), settings.zone)


def validate_tickets(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Current tickets breaking basic rules, one row per ticket and rule."""
    return ops.validate_tickets(inputs.tickets(spark, landing_dir, settings), settings.resolved_status)


def reopened_tickets(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Tickets resolved in an earlier snapshot but not in their current one."""
    return ops.reopened_tickets(inputs.snapshots(spark, landing_dir, settings), settings.resolved_status)


def customer_review(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly review of each customer organization over the landed history."""
    tickets = inputs.tickets(spark, landing_dir, settings)
    return review.customer_review(tickets, settings.project, settings.history_start, settings.history_end, settings.zone, settings.resolved_status)


def split_labels(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Ticket labels that differ only in spelling, which split one person's scorecard or drop tickets from reports."""
    return review.split_labels(inputs.tickets(spark, landing_dir, settings))


def time_to_resolve_curve(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per channel, the share of tickets still unresolved after 1 hour up to 30 days, open tickets included."""
    return review.time_to_resolve_curve(inputs.tickets(spark, landing_dir, settings), settings.project, settings.history_end, settings.zone)


def readout_restatements(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each past day's ticket figures as known the day after and now, to see which sent reports no longer hold."""
    snaps = inputs.snapshots(spark, landing_dir, settings)
    return review.readout_restatements(
        spark, snaps, settings.project, settings.backfill_start, settings.backfill_end, settings.zone, settings.resolved_status
    )


def status_timeline(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each ticket's observed status changes in snapshot order."""
    return ops.status_timeline(inputs.snapshots(spark, landing_dir, settings))


def created_per_day_by_channel(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """New tickets per local day, project and channel over the whole history."""
    return ops.created_per_day_by_channel(inputs.tickets(spark, landing_dir, settings), settings.zone)


def resolved_per_day(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Tickets resolved per local day and project, whatever their status."""
    return ops.resolved_per_day(inputs.tickets(spark, landing_dir, settings), settings.zone)


def approx_ttr_quantiles(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate median and 90th percentile resolution hours per channel and month."""
    return approx.approx_ttr_quantiles(
        inputs.tickets(spark, landing_dir, settings), settings.project, settings.zone, settings.resolved_status
    )


def approx_distinct_organizations(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Estimated distinct organizations raising tickets per local day and channel."""
    return approx.approx_distinct_organizations(inputs.tickets(spark, landing_dir, settings), settings.zone)


def ticket_volume_forecast(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Next week's expected new tickets per channel, from the weeks before the end of the history."""
    return profile.ticket_volume_forecast(
        spark,
        inputs.tickets(spark, landing_dir, settings),
        settings.project,
        settings.history_end,
        settings.zone,
        settings.forecast_history_weeks,
        settings.forecast_days,
    )


def ticket_forecast_accuracy(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How well the forecast would have done on the last week of the history, per channel."""
    cutoff = settings.history_end - timedelta(days=settings.forecast_days)
    return profile.forecast_accuracy(
        spark,
        inputs.tickets(spark, landing_dir, settings),
        settings.project,
        cutoff,
        settings.zone,
        settings.forecast_history_weeks,
        settings.forecast_days,
    )


# DuckDB SQL cross-checks over the landed tables (default settings).

LOCAL = "AT TIME ZONE 'America/New_York'"

DAILY_COHORT_SQL = f"""WITH {TICKETS_CTE}
SELECT * FROM tickets WHERE project = '10000' AND (created_at {LOCAL})::DATE = DATE '2025-06-10'"""

TICKET_TTR_SQL = f"""WITH {TICKETS_CTE}
SELECT ticket_key, (epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9 AS ttr_hours,
       coalesce(status = 'Resolved', false) AS is_resolved
FROM tickets"""

TICKET_LOCAL_TIMES_SQL = f"""WITH {TICKETS_CTE}
SELECT ticket_key, (created_at {LOCAL})::DATE AS created_date, hour(created_at {LOCAL})::INT AS created_hour,
       (resolved_at {LOCAL})::DATE AS resolved_date, hour(resolved_at {LOCAL})::INT AS resolved_hour
FROM tickets"""

VALIDATE_TICKETS_SQL = f"""WITH {TICKETS_CTE}
SELECT ticket_key, 'missing_created' AS rule FROM tickets WHERE created_at IS NULL
UNION ALL SELECT ticket_key, 'resolved_before_created' FROM tickets WHERE resolved_at < created_at
UNION ALL SELECT ticket_key, 'resolved_without_date' FROM tickets WHERE status = 'Resolved' AND resolved_at IS NULL
UNION ALL SELECT ticket_key, 'missing_project' FROM tickets WHERE project IS NULL"""

CREATED_PER_DAY_BY_CHANNEL_SQL = f"""WITH {TICKETS_CTE}
SELECT (created_at {LOCAL})::DATE AS day, project, channel, count(*)::BIGINT AS tickets
FROM tickets WHERE created_at IS NOT NULL GROUP BY ALL"""

RESOLVED_PER_DAY_SQL = f"""WITH {TICKETS_CTE}
SELECT (resolved_at {LOCAL})::DATE AS day, project, count(*)::BIGINT AS resolved
FROM tickets WHERE resolved_at IS NOT NULL GROUP BY ALL"""

REOPENED_TICKETS_SQL = f"""WITH {TICKETS_CTE}
SELECT s.ticket_key, max(s.updated_at) AS last_resolved_at, t.status AS current_status, t.updated_at AS reopened_at
FROM snapshots s JOIN tickets t USING (ticket_key)
WHERE s.status = 'Resolved' AND t.status IS DISTINCT FROM 'Resolved'
GROUP BY s.ticket_key, t.status, t.updated_at"""

ISSUE_PAGE_QUARANTINE_SQL = """SELECT page_id, search, fetched_at, status_code,
  CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
       WHEN body IS NULL THEN 'missing_body'
       ELSE 'malformed' END AS reason
FROM issue_pages
WHERE status_code IS DISTINCT FROM 200 OR body IS NULL OR NOT json_valid(body)
   OR json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.issues') <> 'ARRAY', true)"""

SHORT_ISSUE_PAGES_SQL = f"""WITH {SNAPSHOTS_CTE},
counted AS (
  SELECT page_id, search, fetched_at,
         greatest(least(CAST(body->>'$.maxResults' AS BIGINT),
                        CAST(body->>'$.total' AS BIGINT) - CAST(body->>'$.startAt' AS BIGINT)), 0) AS expected,
         json_array_length(body, '$.issues')::BIGINT AS landed,
         body->>'$.maxResults' IS NOT NULL AND body->>'$.total' IS NOT NULL AND body->>'$.startAt' IS NOT NULL AS known
  FROM issue_pages
  WHERE page_id IN (SELECT page_id FROM usable_pages))
SELECT page_id, search, fetched_at, expected, landed FROM counted WHERE known AND landed < expected"""

TIME_TO_RESOLVE_CURVE_SQL = f"""WITH {TICKETS_CTE},
watched AS (
  SELECT channel, created_at, TIMESTAMPTZ '2025-12-01 00:00:00-05' AS until,
         coalesce(resolved_at < TIMESTAMPTZ '2025-12-01 00:00:00-05', false) AS closed, resolved_at
  FROM tickets WHERE project = '10000' AND channel IS NOT NULL AND created_at < TIMESTAMPTZ '2025-12-01 00:00:00-05'),
aged AS (
  SELECT channel, closed, epoch_us(CASE WHEN closed THEN resolved_at ELSE until END) - epoch_us(created_at) AS age
  FROM watched WHERE NOT closed OR resolved_at >= created_at),
steps AS (
  SELECT channel, age, count(*) FILTER (WHERE closed) AS resolved,
         sum(count(*)) OVER (PARTITION BY channel ORDER BY age DESC) AS as_old, count(*) AS n
  FROM aged GROUP BY channel, age)
SELECT channel, hours::INT AS hours,
       coalesce(product(1 - resolved / as_old) FILTER (WHERE age <= hours * 3600000000), 1) AS share_open,
       coalesce(sum(n) FILTER (WHERE age > hours * 3600000000), 0)::BIGINT AS at_risk
FROM steps CROSS JOIN (SELECT unnest([1, 4, 8, 24, 72, 168, 720]) AS hours) GROUP BY channel, hours"""

SCAN_ISSUE_PAGES_SQL =f"WITH {SNAPSHOTS_CTE}\nSELECT * FROM snapshots"

STATUS_TIMELINE_SQL = f"""WITH {SNAPSHOTS_CTE},
observed AS (
  SELECT * FROM (
    SELECT ticket_key, updated_at, status, fetched_at, page_id,
           row_number() OVER (PARTITION BY ticket_key, updated_at, status ORDER BY fetched_at, page_id) AS rn
    FROM snapshots WHERE updated_at IS NOT NULL)
  WHERE rn = 1),
ordered AS (
  SELECT *, lag(status) OVER w AS from_status, row_number() OVER w AS pos
  FROM observed WINDOW w AS (PARTITION BY ticket_key ORDER BY updated_at, fetched_at, page_id)),
changes AS (SELECT * FROM ordered WHERE pos = 1 OR status IS DISTINCT FROM from_status)
SELECT ticket_key, row_number() OVER (PARTITION BY ticket_key ORDER BY updated_at, fetched_at, page_id)::INT AS seq,
       from_status, status AS to_status, updated_at AS changed_at
FROM changes"""

# Merging later pages into the table built from earlier ones gives the table built from all pages.
UPSERT_TICKETS_INCREMENTAL_SQL = CURRENT_TICKETS_SQL


def _forecast_sql(cutoff: str, weeks: int = 8, days: int = 7) -> str:
    return f"""{TICKETS_CTE},
history AS (
  SELECT channel, isodow(created_at {LOCAL})::INT AS weekday, count(*) AS tickets FROM tickets
  WHERE project = '10000'
    AND (created_at {LOCAL})::DATE >= DATE '{cutoff}' - INTERVAL {weeks * 7} DAY
    AND (created_at {LOCAL})::DATE < DATE '{cutoff}'
  GROUP BY ALL),
horizon AS (
  SELECT c.channel, d::DATE AS forecast_date, isodow(d)::INT AS weekday
  FROM (SELECT DISTINCT channel FROM history) c
  CROSS JOIN range(DATE '{cutoff}', DATE '{cutoff}' + INTERVAL {days} DAY, INTERVAL 1 DAY) r(d)),
forecast AS (
  SELECT h.channel, h.forecast_date, h.weekday, coalesce(s.tickets, 0) / {float(weeks)} AS expected_tickets,
         {weeks} AS history_weeks
  FROM horizon h LEFT JOIN history s ON h.channel IS NOT DISTINCT FROM s.channel AND h.weekday = s.weekday)"""


TICKET_VOLUME_FORECAST_SQL = f"WITH {_forecast_sql('2025-12-01')}\nSELECT * FROM forecast"

TICKET_FORECAST_ACCURACY_SQL = f"""WITH {_forecast_sql('2025-11-24')},
actual AS (
  SELECT channel, (created_at {LOCAL})::DATE AS forecast_date, count(*) AS n FROM tickets
  WHERE project = '10000' AND (created_at {LOCAL})::DATE >= DATE '2025-11-24'
    AND (created_at {LOCAL})::DATE < DATE '2025-12-01'
  GROUP BY ALL),
paired AS (
  SELECT coalesce(f.channel, a.channel) AS channel, coalesce(f.expected_tickets, 0) AS expected_tickets, coalesce(a.n, 0) AS actual FROM forecast f
  FULL JOIN actual a ON f.channel IS NOT DISTINCT FROM a.channel AND f.forecast_date = a.forecast_date)
SELECT channel, 7 AS days, sum(actual)::BIGINT AS actual_tickets, sum(expected_tickets) AS forecast_tickets,
       sum(abs(expected_tickets - actual)) / 7 AS mean_abs_error, sum(expected_tickets) - sum(actual) AS total_error
FROM paired GROUP BY channel"""
