"""Canonical inputs built from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.config import ReportSettings
from deskpulse.sources import directories, issues, metrics
from deskpulse.sources.landing import read_landed
from deskpulse.plans.ticket_table import stored_tickets


def queue_directory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The queue directory: one row per queue id of every type."""
    return directories.scan_queue_directory(read_landed(spark, landing_dir, "queue_pages"))


def reported_queues(spark: SparkSession, landing_dir: str, settings: ReportSettings) -> DataFrame:
    """Queues whose calls are reported (queue_id, queue_name)."""
    return directories.queues_of_type(queue_directory(spark, landing_dir), settings.queue_types)


def agent_directory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The agent directory: one row per agent id."""
    return directories.scan_agent_directory(read_landed(spark, landing_dir, "user_pages"))


def calls(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The call feed as landed; aggregates count distinct contacts, so copies count once."""
    return read_landed(spark, landing_dir, "queued_calls")


def contact_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed metric pages, each read once, as one row per metric result."""
    return metrics.scan_contact_metrics(read_landed(spark, landing_dir, "metric_pages"))


def parsed_issue_pages(spark: SparkSession, landing_dir: str, settings: ReportSettings) -> DataFrame:
    """Issue pages with their parsed body and the reason a page is unusable."""
    return issues.parse_pages(read_landed(spark, landing_dir, "issue_pages"), settings.fields)


def snapshots(spark: SparkSession, landing_dir: str, settings: ReportSettings) -> DataFrame:
    """One snapshot row per issue entry of every usable page."""
    return issues.snapshots(parsed_issue_pages(spark, landing_dir, settings), settings.fields)


def tickets(spark: SparkSession, landing_dir: str, settings: ReportSettings, out_dir: str | None = None) -> DataFrame:
    """The current ticket table: the latest snapshot of each ticket key, from the stored table."""
    return stored_tickets(spark, landing_dir, settings.fields, out_dir).select(*issues.TICKET_COLUMNS)


# DuckDB SQL restating the canonical inputs over the landed tables (registered as
# views under their names); the job modules build their SQL cross-checks on these.
ISSUE_TIMESTAMP_REGEX = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}"


def _issue_ts(path: str) -> str:
    text = f"issue->>'{path}'"
    return (
        f"CASE WHEN regexp_full_match({text}, '{ISSUE_TIMESTAMP_REGEX}') "
        f"THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%S.%g%z') END"
    )


SNAPSHOTS_CTE = f"""
usable_pages AS (
  SELECT page_id, fetched_at, body FROM issue_pages
  WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.issues') = 'ARRAY'
),
issue_entries AS (
  SELECT page_id, fetched_at, unnest(CAST(json_extract(body, '$.issues') AS JSON[])) AS issue FROM usable_pages
),
snapshots AS (
  SELECT page_id, fetched_at,
    issue->>'$.key' AS ticket_key,
    issue->>'$.fields.project.id' AS project,
    issue->>'$.fields.customfield_10035.value' AS channel,
    {_issue_ts('$.fields.created')} AS created_at,
    {_issue_ts('$.fields.updated')} AS updated_at,
    {_issue_ts('$.fields.resolutiondate')} AS resolved_at,
    issue->>'$.fields.assignee.displayName' AS assignee,
    issue->>'$.fields.customfield_10300' AS t1_transfer_date,
    issue->>'$.fields.status.name' AS status,
    issue->>'$.fields.customfield_10002[0].name' AS organization,
    issue->>'$.fields.components[0].name' AS component
  FROM issue_entries WHERE issue->>'$.key' IS NOT NULL
)"""

TICKETS_CTE = f"""{SNAPSHOTS_CTE},
tickets AS (
  SELECT ticket_key, project, channel, created_at, updated_at, resolved_at, assignee, t1_transfer_date,
         status, organization, component
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_key
          ORDER BY updated_at DESC NULLS LAST, fetched_at DESC, page_id DESC) AS rn FROM snapshots)
  WHERE rn = 1
)"""

CALLS_CTE = """
calls AS (SELECT DISTINCT contact_id, queued_at, queue_id, agent_id, channel, landed_at FROM queued_calls)"""

QUEUE_DIRECTORY_CTE = """
queue_directory AS (
  SELECT queue_id, queue_name, queue_arn, queue_type FROM (
    SELECT e.Id AS queue_id, e."Name" AS queue_name, e.Arn AS queue_arn, e.QueueType AS queue_type,
           row_number() OVER (PARTITION BY e.Id ORDER BY listed_at DESC, page_no DESC) AS rn
    FROM (SELECT listed_at, page_no, unnest(queue_summary_list) AS e FROM queue_pages)
    WHERE e.Id IS NOT NULL)
  WHERE rn = 1
),
standard_queues AS (SELECT queue_id, queue_name FROM queue_directory WHERE queue_type = 'STANDARD')"""

AGENT_DIRECTORY_CTE = """
agent_directory AS (
  SELECT agent_id, username FROM (
    SELECT e.Id AS agent_id, e.Username AS username,
           row_number() OVER (PARTITION BY e.Id ORDER BY listed_at DESC, page_id DESC) AS rn
    FROM (SELECT listed_at, page_id, unnest(user_summary_list) AS e FROM user_pages)
    WHERE e.Id IS NOT NULL)
  WHERE rn = 1
)"""

METRIC_ROWS_CTE = """
metric_landings AS (
  SELECT DISTINCT start_time, end_time, page_token, next_token,
         list_transform(metric_results,
                        lambda r: {'dims': list_sort(map_entries(r.Dimensions)), 'collections': r.Collections}) AS results
  FROM metric_pages),
metric_entries AS (SELECT start_time, unnest(results) AS r FROM metric_landings),
contact_metrics AS (
  SELECT to_timestamp(start_time) AS interval_start,
         map_from_entries(r.dims)['QUEUE'] AS queue_id,
         map_from_entries(r.dims)['AGENT'] AS agent_id,
         r.collections[1].Value AS contacts_queued
  FROM metric_entries)"""

CURRENT_TICKETS_SQL = f"WITH {TICKETS_CTE}\nSELECT * FROM tickets"
SCAN_QUEUE_DIRECTORY_SQL = f"WITH {QUEUE_DIRECTORY_CTE}\nSELECT * FROM queue_directory"
STANDARD_QUEUES_SQL = f"WITH {QUEUE_DIRECTORY_CTE}\nSELECT * FROM standard_queues"
SCAN_AGENT_DIRECTORY_SQL = f"WITH {AGENT_DIRECTORY_CTE}\nSELECT * FROM agent_directory"
INGEST_QUEUED_CALLS_SQL = f"WITH {CALLS_CTE}\nSELECT * FROM calls"
