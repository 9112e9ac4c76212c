"""Reading the landed source tables.

A landing folder holds one table per source, as Parquet (``<name>.parquet``,
the default) or as JSON lines (``<name>.json``, one page per line), chosen by the
session setting ``deskpulse.landing.format``.  JSON is read with the declared
schema below, never inferred, and a malformed line fails the job instead of
losing its record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("queue_pages", "user_pages", "metric_pages", "issue_pages", "queued_calls", "ticket_changes", "directory_listings")
FORMAT_SETTING = "deskpulse.landing.format"

# Declared schemas of the landed tables.
LANDED_SCHEMAS = {
    "queue_pages": (
        "page_no int, listed_at timestamp, requested_types string, "
        "queue_summary_list array<struct<Id: string, Arn: string, Name: string, QueueType: string>>"
    ),
    "user_pages": "page_id bigint, listed_at timestamp, user_summary_list array<struct<Id: string, Username: string>>",
    "metric_pages": (
        "page_id bigint, start_time bigint, end_time bigint, page_token string, next_token string, landed_at timestamp, "
        "metric_results array<struct<Dimensions: map<string, string>, Collections: array<struct<Value: double>>>>"
    ),
    "issue_pages": "page_id bigint, search string, start_at int, fetched_at timestamp, status_code int, body string",
    "queued_calls": (
        "contact_id bigint, queued_at timestamp, queue_id string, agent_id string, channel string, landed_at timestamp"
    ),
    "ticket_changes": "change_id bigint, ticket_key string, changed_at timestamp, field string, from_value string, to_value string",
    "directory_listings": "page_id bigint, listed_at timestamp, kind string, entries array<struct<Id: string, Name: string>>",
}


def read_landed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``landing_dir`` in the session's landing format."""
    fmt = spark.conf.get(FORMAT_SETTING, "parquet")
    path = f"{landing_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "json":
        return spark.read.schema(LANDED_SCHEMAS[name]).option("mode", "FAILFAST").json(path)
    return spark.read.parquet(path)
