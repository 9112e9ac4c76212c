"""The daily ticket reports and the hourly demand matrix, for one day or a range of days."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SETTINGS, ReportSettings
from deskpulse.functions.time import date_spine
from deskpulse.operators import contacts, scorecard, unresolved, volume
from deskpulse.operators.tickets import daily_cohort as cohort_of_day
from deskpulse.operators.tickets import range_cohort
from deskpulse.plans import inputs
from deskpulse.plans.inputs import CALLS_CTE, METRIC_ROWS_CTE, QUEUE_DIRECTORY_CTE, TICKETS_CTE
from deskpulse.plans.publish import job_output, of_project, publish_day, publish_days


def _cohort(spark: SparkSession, landing_dir: str, settings: ReportSettings) -> DataFrame:
    return cohort_of_day(inputs.tickets(spark, landing_dir, settings), settings.project, settings.report_day, settings.zone)


def _backfill_cohort(spark: SparkSession, landing_dir: str, settings: ReportSettings) -> DataFrame:
    return range_cohort(
        inputs.tickets(spark, landing_dir, settings), settings.project, settings.backfill_start, settings.backfill_end, settings.zone
    )


def _scorecard(cohort: DataFrame, settings: ReportSettings, keys, ordered: bool) -> DataFrame:
    return scorecard.agent_scorecard(
        cohort, keys, settings.resolved_status, settings.green_from, settings.amber_from, ordered=ordered
    )


def scorecard_order() -> list:
    """Highest close ratio first, then assignee."""
    return [F.desc("close_ratio_pct"), F.col("assignee")]


def agent_scorecard(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """The scorecard of the report day's new tickets, written for the day."""
    out_dir = job_output(spark, landing_dir, out_dir)
    card = _scorecard(_cohort(spark, landing_dir, settings), settings, ["assignee"], ordered=False)
    return publish_day(card, of_project("agent_scorecard", settings.project), settings.report_day, out_dir, order=scorecard_order())


def agent_scorecard_by_project(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The report day's scorecard for every project at once, by project and assignee."""
    tickets = inputs.tickets(spark, landing_dir, settings)
    cohort = range_cohort(tickets, None, settings.report_day, settings.report_day + timedelta(days=1), settings.zone)
    return _scorecard(cohort, settings, ["project", "assignee"], ordered=False)


def agent_scorecard_daily(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """The scorecard for every local day of the backfill range, written by report date."""
    out_dir = job_output(spark, landing_dir, out_dir)
    card = _scorecard(_backfill_cohort(spark, landing_dir, settings), settings, ["report_date", "assignee"], ordered=False)
    return publish_days(card, of_project("agent_scorecard", settings.project), settings.backfill_start, settings.backfill_end, out_dir)


def agent_scorecard_weekly(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The scorecard per assignee and week (starting Monday) of local creation dates in the backfill range."""
    cohort = _backfill_cohort(spark, landing_dir, settings)
    weekly = cohort.withColumn("week_start", F.date_sub(F.col("report_date"), F.weekday(F.col("report_date"))))
    return _scorecard(weekly, settings, ["week_start", "assignee"], ordered=False)


def unresolved_by_channel(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """The report day's unresolved new tickets per channel, written for the day."""
    out_dir = job_output(spark, landing_dir, out_dir)
    table = unresolved.unresolved_by_channel(_cohort(spark, landing_dir, settings), settings.resolved_status, ordered=False)
    return publish_day(
        table, of_project("unresolved_by_channel", settings.project), settings.report_day, out_dir, order=[F.desc("unresolved_count"), F.col("channel")]
    )


def unresolved_by_channel_daily(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Unresolved new tickets per channel for every local day of the backfill range, written by report date."""
    out_dir = job_output(spark, landing_dir, out_dir)
    table = unresolved.unresolved_by_channel(
        _backfill_cohort(spark, landing_dir, settings), settings.resolved_status, by=("report_date",), ordered=False
    )
    return publish_days(table, of_project("unresolved_by_channel", settings.project), settings.backfill_start, settings.backfill_end, out_dir)


def unresolved_details(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """The report day's unresolved tickets, exported for the day."""
    out_dir = job_output(spark, landing_dir, out_dir)
    rows = unresolved.unresolved_details(_cohort(spark, landing_dir, settings), settings.resolved_status)
    return publish_day(rows, of_project("unresolved_details", settings.project), settings.report_day, out_dir)


def unresolved_details_export(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Unresolved tickets of each day of the export range, written by report date and read back."""
    out_dir = job_output(spark, landing_dir, out_dir)
    cohort = range_cohort(
        inputs.tickets(spark, landing_dir, settings), settings.project, settings.export_start, settings.export_end, settings.zone
    )
    rows = unresolved.unresolved_details(cohort, settings.resolved_status, by=("report_date",))
    return publish_days(rows, of_project("unresolved_details", settings.project), settings.export_start, settings.export_end, out_dir)


def tickets_by_channel_hour(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The report day's new Email, Portal and Live Chat tickets per local creation hour."""
    return volume.tickets_by_channel_hour(_cohort(spark, landing_dir, settings), settings.ticket_channels, settings.zone)


def _phone_hours(spark: SparkSession, landing_dir: str, settings: ReportSettings) -> DataFrame:
    return contacts.phone_by_hour(
        inputs.calls(spark, landing_dir),
        inputs.reported_queues(spark, landing_dir, settings),
        settings.report_day,
        settings.zone,
        settings.excluded_queue_names,
    )


def _phone_hours_from_metrics(spark: SparkSession, landing_dir: str, settings: ReportSettings) -> DataFrame:
    return contacts.phone_by_hour_from_metrics(
        inputs.contact_metrics(spark, landing_dir),
        inputs.reported_queues(spark, landing_dir, settings),
        settings.report_day,
        settings.zone,
        settings.excluded_queue_names,
    )


def channel_hour_grid(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Long-form demand grid: ticket channels present plus Phone, all 24 hours, zero-filled."""
    return volume.channel_hour_grid(
        tickets_by_channel_hour(spark, landing_dir, settings), _phone_hours(spark, landing_dir, settings), settings.phone_channel
    )


def hourly_volume(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """The channel by hour-band matrix of the report day, written for the day."""
    out_dir = job_output(spark, landing_dir, out_dir)
    matrix = volume.fold_and_pivot(channel_hour_grid(spark, landing_dir, settings))
    return publish_day(matrix, of_project("hourly_volume", settings.project), settings.report_day, out_dir, order=volume.channel_order(settings.phone_channel))


def hourly_volume_from_metrics(spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The matrix with the Phone row taken from the landed metric pages."""
    return volume.hourly_volume(
        tickets_by_channel_hour(spark, landing_dir, settings),
        _phone_hours_from_metrics(spark, landing_dir, settings),
        settings.phone_channel,
    )


def hourly_volume_daily(
    spark: SparkSession, landing_dir: str, settings: ReportSettings = DEFAULT_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """The matrix for every local day of the backfill range, written by report date."""
    out_dir = job_output(spark, landing_dir, out_dir)
    ticket_hours = volume.tickets_by_channel_hour(
        _backfill_cohort(spark, landing_dir, settings), settings.ticket_channels, settings.zone, by=["report_date"]
    )
    phone_hours = contacts.phone_by_day_hour(
        inputs.calls(spark, landing_dir),
        inputs.reported_queues(spark, landing_dir, settings),
        settings.backfill_start,
        settings.backfill_end,
        settings.zone,
        settings.excluded_queue_names,
    )
    days = date_spine(spark, settings.backfill_start, settings.backfill_end, "report_date")
    matrix = volume.hourly_volume_daily(ticket_hours, phone_hours, days, settings.phone_channel)
    return publish_days(matrix, of_project("hourly_volume", settings.project), settings.backfill_start, settings.backfill_end, out_dir)


# DuckDB SQL cross-checks over the landed tables (default settings).

LOCAL = "AT TIME ZONE 'America/New_York'"
_COHORT_CTE = f"""{TICKETS_CTE},
cohort AS (SELECT * FROM tickets WHERE project = '10000' AND (created_at {LOCAL})::DATE = DATE '2025-06-10')"""

AGENT_SCORECARD_SQL = f"""WITH {_COHORT_CTE},
agg AS (
  SELECT assignee, count(ticket_key) AS tickets_created,
         count(ticket_key) FILTER (WHERE status = 'Resolved') AS tickets_closed,
         avg((epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9)
           FILTER (WHERE status = 'Resolved' AND resolved_at IS NOT NULL AND created_at IS NOT NULL) AS mean_ttr
  FROM cohort WHERE assignee IS NOT NULL GROUP BY assignee),
scored AS (
  SELECT assignee, tickets_created::BIGINT AS tickets_created, tickets_closed::BIGINT AS tickets_closed,
         round_even(mean_ttr * 100, 0) / 100 AS avg_ttr_hours,
         round_even((tickets_closed::DOUBLE / tickets_created) * 100 * 100, 0) / 100 AS close_ratio_pct
  FROM agg)
SELECT *, CAST(close_ratio_pct AS VARCHAR) || '%' AS close_ratio_text,
       CASE WHEN close_ratio_pct >= 90 THEN 'green' WHEN close_ratio_pct >= 75 THEN 'amber' ELSE 'red' END AS band
FROM scored ORDER BY close_ratio_pct DESC, assignee"""

UNRESOLVED_BY_CHANNEL_SQL = f"""WITH {_COHORT_CTE}
SELECT channel, count(*)::BIGINT AS unresolved_count FROM cohort
WHERE status IS DISTINCT FROM 'Resolved' AND channel IS NOT NULL
GROUP BY channel ORDER BY unresolved_count DESC, channel"""

UNRESOLVED_DETAILS_SQL = f"""WITH {_COHORT_CTE}
SELECT ticket_key, channel, created_at, updated_at, resolved_at, assignee, t1_transfer_date, status, organization,
       component, (epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9 AS ttr_hours
FROM cohort WHERE status IS DISTINCT FROM 'Resolved'"""

TICKETS_BY_CHANNEL_HOUR_SQL = f"""WITH {_COHORT_CTE}
SELECT channel, hour(created_at {LOCAL})::INT AS hour, count(*)::BIGINT AS tickets FROM cohort
WHERE channel IN ('Email', 'Portal', 'Live Chat') GROUP BY ALL"""

_PHONE_HOURS_CTE = f"""{CALLS_CTE}, {QUEUE_DIRECTORY_CTE},
hourly AS (
  SELECT to_timestamp(floor(epoch(queued_at) / 3600) * 3600) AS window_start, queue_id, count(*) AS n
  FROM calls GROUP BY ALL),
phone_hours AS (
  SELECT hour(window_start {LOCAL})::INT AS hour, sum(n)::BIGINT AS calls
  FROM hourly JOIN standard_queues USING (queue_id)
  WHERE (window_start {LOCAL})::DATE = DATE '2025-06-10'
    AND (queue_name IS NULL OR queue_name NOT IN ('Training Sandbox', 'Chat Overflow - Offshore', 'Chat Overflow - Onshore'))
  GROUP BY 1)"""

_GRID_CTE = f"""{_COHORT_CTE}, {_PHONE_HOURS_CTE},
ticket_hours AS (
  SELECT channel, hour(created_at {LOCAL})::INT AS hour, count(*) AS v FROM cohort
  WHERE channel IN ('Email', 'Portal', 'Live Chat') GROUP BY ALL),
long_form AS (SELECT channel, hour, v FROM ticket_hours UNION ALL SELECT 'Phone', hour, calls FROM phone_hours),
channels AS (SELECT DISTINCT channel FROM ticket_hours UNION SELECT 'Phone'),
grid AS (
  SELECT c.channel, h.hour::INT AS hour, coalesce(sum(l.v), 0)::BIGINT AS volume
  FROM channels c CROSS JOIN range(24) h(hour) LEFT JOIN long_form l ON l.channel = c.channel AND l.hour = h.hour
  GROUP BY ALL)"""

CHANNEL_HOUR_GRID_SQL = f"WITH {_GRID_CTE}\nSELECT * FROM grid"

def _band_columns(value: str) -> str:
    """The 14 matrix columns as filtered sums of ``value`` over the local ``hour``."""
    bands = [("hour <= 6", "h12am_6am")]
    bands += [(f"hour = {h}", f"h{(h % 12) or 12}{'am' if h < 12 else 'pm'}") for h in range(7, 19)]
    bands += [("hour >= 19", "h7pm_11pm")]
    return ", ".join(f"coalesce(sum({value}) FILTER (WHERE {cond}), 0)::BIGINT AS {name}" for cond, name in bands)


HOURLY_VOLUME_SQL = f"""WITH {_GRID_CTE}
SELECT channel, {_band_columns("volume")} FROM grid GROUP BY channel ORDER BY channel = 'Phone', channel"""

UNRESOLVED_BY_CHANNEL_DAILY_SQL = f"""WITH {TICKETS_CTE}
SELECT (created_at {LOCAL})::DATE AS report_date, channel, count(*)::BIGINT AS unresolved_count FROM tickets
WHERE project = '10000' AND status IS DISTINCT FROM 'Resolved' AND channel IS NOT NULL
  AND (created_at {LOCAL})::DATE >= DATE '2025-03-01' AND (created_at {LOCAL})::DATE < DATE '2025-12-01'
GROUP BY ALL"""

AGENT_SCORECARD_BY_PROJECT_SQL = f"""WITH {TICKETS_CTE},
agg AS (
  SELECT project, assignee, count(ticket_key) AS tickets_created,
         count(ticket_key) FILTER (WHERE status = 'Resolved') AS tickets_closed,
         avg((epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9)
           FILTER (WHERE status = 'Resolved' AND resolved_at IS NOT NULL AND created_at IS NOT NULL) AS mean_ttr
  FROM tickets
  WHERE project IS NOT NULL AND assignee IS NOT NULL AND (created_at {LOCAL})::DATE = DATE '2025-06-10'
  GROUP BY ALL),
scored AS (
  SELECT project, assignee, tickets_created::BIGINT AS tickets_created, tickets_closed::BIGINT AS tickets_closed,
         round_even(mean_ttr * 100, 0) / 100 AS avg_ttr_hours,
         round_even((tickets_closed::DOUBLE / tickets_created) * 100 * 100, 0) / 100 AS close_ratio_pct
  FROM agg)
SELECT *, CAST(close_ratio_pct AS VARCHAR) || '%' AS close_ratio_text,
       CASE WHEN close_ratio_pct >= 90 THEN 'green' WHEN close_ratio_pct >= 75 THEN 'amber' ELSE 'red' END AS band
FROM scored"""

AGENT_SCORECARD_DAILY_SQL = f"""WITH {TICKETS_CTE},
cohort AS (SELECT *, (created_at {LOCAL})::DATE AS report_date FROM tickets
           WHERE project = '10000' AND (created_at {LOCAL})::DATE >= DATE '2025-03-01'
             AND (created_at {LOCAL})::DATE < DATE '2025-12-01'),
agg AS (
  SELECT report_date, assignee, count(ticket_key) AS tickets_created,
         count(ticket_key) FILTER (WHERE status = 'Resolved') AS tickets_closed,
         avg((epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9)
           FILTER (WHERE status = 'Resolved' AND resolved_at IS NOT NULL) AS mean_ttr
  FROM cohort WHERE assignee IS NOT NULL GROUP BY ALL),
scored AS (
  SELECT report_date, assignee, tickets_created::BIGINT AS tickets_created, tickets_closed::BIGINT AS tickets_closed,
         round_even(mean_ttr * 100, 0) / 100 AS avg_ttr_hours,
         round_even((tickets_closed::DOUBLE / tickets_created) * 100 * 100, 0) / 100 AS close_ratio_pct
  FROM agg)
SELECT *, CAST(close_ratio_pct AS VARCHAR) || '%' AS close_ratio_text,
       CASE WHEN close_ratio_pct >= 90 THEN 'green' WHEN close_ratio_pct >= 75 THEN 'amber' ELSE 'red' END AS band
FROM scored"""

UNRESOLVED_DETAILS_EXPORT_SQL = f"""WITH {TICKETS_CTE}
SELECT (created_at {LOCAL})::DATE AS report_date, ticket_key, channel, created_at, updated_at, resolved_at, assignee,
       t1_transfer_date, status, organization, component, (epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9 AS ttr_hours
FROM tickets
WHERE project = '10000' AND status IS DISTINCT FROM 'Resolved'
  AND (created_at {LOCAL})::DATE >= DATE '2025-06-01' AND (created_at {LOCAL})::DATE < DATE '2025-07-01'"""

HOURLY_VOLUME_DAILY_SQL = f"""WITH {TICKETS_CTE}, {CALLS_CTE}, {QUEUE_DIRECTORY_CTE},
days AS (SELECT d::DATE AS report_date FROM range(DATE '2025-03-01', DATE '2025-12-01', INTERVAL 1 DAY) t(d)),
ticket_hours AS (
  SELECT (created_at {LOCAL})::DATE AS report_date, channel, hour(created_at {LOCAL}) AS hour, count(*) AS v
  FROM tickets WHERE project = '10000' AND channel IN ('Email', 'Portal', 'Live Chat') GROUP BY ALL),
hourly AS (
  SELECT to_timestamp(floor(epoch(queued_at) / 3600) * 3600) AS window_start, queue_id, count(*) AS n
  FROM calls GROUP BY ALL),
phone_hours AS (
  SELECT (window_start {LOCAL})::DATE AS report_date, hour(window_start {LOCAL}) AS hour, sum(n) AS v
  FROM hourly JOIN standard_queues USING (queue_id)
  WHERE queue_name IS NULL OR queue_name NOT IN ('Training Sandbox', 'Chat Overflow - Offshore', 'Chat Overflow - Onshore')
  GROUP BY ALL),
long_form AS (
  SELECT t.* FROM ticket_hours t JOIN days USING (report_date)
  UNION ALL
  SELECT d.report_date, 'Phone', p.hour, p.v FROM days d LEFT JOIN phone_hours p USING (report_date))
SELECT report_date, channel, {_band_columns("v")}
FROM long_form GROUP BY report_date, channel"""

# The hour-band matrix with the Phone row from the landed metric pages.
HOURLY_VOLUME_FROM_METRICS_SQL = f"""WITH {_COHORT_CTE}, {QUEUE_DIRECTORY_CTE}, {METRIC_ROWS_CTE},
ticket_hours AS (
  SELECT channel, hour(created_at {LOCAL})::INT AS hour, count(*) AS v FROM cohort
  WHERE channel IN ('Email', 'Portal', 'Live Chat') GROUP BY ALL),
phone_hours AS (
  SELECT hour(interval_start {LOCAL})::INT AS hour, CAST(trunc(coalesce(sum(m.contacts_queued), 0)) AS BIGINT) AS calls
  FROM contact_metrics m JOIN standard_queues s USING (queue_id)
  WHERE (interval_start {LOCAL})::DATE = DATE '2025-06-10'
    AND (s.queue_name IS NULL OR s.queue_name NOT IN ('Training Sandbox', 'Chat Overflow - Offshore', 'Chat Overflow - Onshore'))
  GROUP BY 1),
long_form AS (SELECT channel, hour, v FROM ticket_hours UNION ALL SELECT 'Phone', hour, calls FROM phone_hours),
channels AS (SELECT DISTINCT channel FROM ticket_hours UNION SELECT 'Phone'),
grid AS (
  SELECT c.channel, h.hour::INT AS hour, coalesce(sum(l.v), 0)::BIGINT AS volume
  FROM channels c CROSS JOIN range(24) h(hour) LEFT JOIN long_form l ON l.channel = c.channel AND l.hour = h.hour
  GROUP BY ALL)
SELECT channel, {_band_columns("volume")} FROM grid GROUP BY channel ORDER BY channel = 'Phone', channel"""

AGENT_SCORECARD_WEEKLY_SQL = f"""WITH {TICKETS_CTE},
cohort AS (SELECT *, date_trunc('week', (created_at {LOCAL})::DATE)::DATE AS week_start FROM tickets
           WHERE project = '10000' AND (created_at {LOCAL})::DATE >= DATE '2025-03-01'
             AND (created_at {LOCAL})::DATE < DATE '2025-12-01'),
agg AS (
  SELECT week_start, assignee, count(ticket_key) AS tickets_created,
         count(ticket_key) FILTER (WHERE status = 'Resolved') AS tickets_closed,
         avg((epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9)
           FILTER (WHERE status = 'Resolved' AND resolved_at IS NOT NULL) AS mean_ttr
  FROM cohort WHERE assignee IS NOT NULL GROUP BY ALL),
scored AS (
  SELECT week_start, assignee, tickets_created::BIGINT AS tickets_created, tickets_closed::BIGINT AS tickets_closed,
         round_even(mean_ttr * 100, 0) / 100 AS avg_ttr_hours,
         round_even((tickets_closed::DOUBLE / tickets_created) * 100 * 100, 0) / 100 AS close_ratio_pct
  FROM agg)
SELECT *, CAST(close_ratio_pct AS VARCHAR) || '%' AS close_ratio_text,
       CASE WHEN close_ratio_pct >= 90 THEN 'green' WHEN close_ratio_pct >= 75 THEN 'amber' ELSE 'red' END AS band
FROM scored"""
