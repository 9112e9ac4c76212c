"""Issue-tracker search pages.

A landed page carries the search text, the offset, the HTTP status and the raw
JSON body.  Usable pages (status 200 and a JSON object holding an ``issues``
array) flatten into one snapshot row per issue entry; the others are quarantined
with a reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.config import FieldMap
from deskpulse.functions.time import parse_issue_timestamp

TICKET_COLUMNS = (
    "ticket_key",
    "project",
    "channel",
    "created_at",
    "updated_at",
    "resolved_at",
    "assignee",
    "t1_transfer_date",
    "status",
    "organization",
    "component",
)
SNAPSHOT_COLUMNS = ("page_id", "fetched_at", *TICKET_COLUMNS)


def body_schema(fields: FieldMap = FieldMap()) -> str:
    """DDL of the parts of a search response that are read."""
    issue_fields = (
        "project: STRUCT<id: STRING>, created: STRING, updated: STRING, resolutiondate: STRING, "
        "status: STRUCT<name: STRING>, assignee: STRUCT<displayName: STRING>, "
        "components: ARRAY<STRUCT<name: STRING>>, "
        f"{fields.channel}: STRUCT<value: STRING>, "
        f"{fields.organizations}: ARRAY<STRUCT<name: STRING>>, "
        f"{fields.t1_transfer_date}: STRING"
    )
    return (
        "startAt: BIGINT, maxResults: BIGINT, total: BIGINT, "
        f"issues: ARRAY<STRUCT<key: STRING, fields: STRUCT<{issue_fields}>>>"
    )


def parse_body(body: Column, fields: FieldMap = FieldMap()) -> Column:
    """The parsed search response; null unless the body is exactly one JSON object.

    The parser alone would ignore text after the object.  As the only element of
    an array, such text, or a second object, shows.
    """
    entries = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"ARRAY<STRUCT<{body_schema(fields)}>>")
    return F.get(F.transform(F.array(entries), lambda found: F.when(F.size(found) == 1, F.get(found, 0))), 0)


def parse_pages(issue_pages: DataFrame, fields: FieldMap = FieldMap()) -> DataFrame:
    """Pages with the parsed body in ``doc`` and ``reason`` (null when the page is usable)."""
    doc = parse_body(F.col("body"), fields)
    parsed = issue_pages.select("page_id", "search", "start_at", "fetched_at", "status_code", "body", doc.alias("doc"))
    reason = (
        F.when(F.col("status_code").isNull() | (F.col("status_code") != 200), F.lit("http_error"))
        .when(F.col("body").isNull(), F.lit("missing_body"))
        .when(F.col("doc.issues").isNull(), F.lit("malformed"))
    )
    return parsed.withColumn("reason", reason)


def _rows_where(parsed: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """Rows of ``parsed`` meeting a condition on the parsed body, parsing each body once.

    A plain filter on the parsed body would be pushed below the parse
    and run ``from_json`` a second time; generating the
    kept rows from a conditional one-element array keeps the parse in one place.
    """
    kept = F.explode_outer(F.when(condition, F.array(F.struct(*columns))))
    return parsed.select(kept.alias("row")).where(F.col("row").isNotNull()).select("row.*")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Unusable pages with their reason."""
    columns = [F.col(c) for c in ("page_id", "search", "fetched_at", "status_code", "reason")]
    return _rows_where(parsed, F.col("reason").isNotNull(), columns)


def issue_page_quarantine(issue_pages: DataFrame) -> DataFrame:
    """Unusable pages with the reason they cannot be used."""
    return quarantine(parse_pages(issue_pages))


def _first_name(arr: Column) -> Column:
    return F.get(arr, 0).getField("name")


def snapshots(parsed: DataFrame, fields: FieldMap = FieldMap()) -> DataFrame:
    """One flat snapshot row per issue entry with a key, on every usable page.

    The usable test sits inside the exploded expression, and rows are filtered
    only after the explode: a filter on the parsed body would be pushed below the
    parse and run ``from_json`` again.
    """
    usable_issues = F.when(F.col("reason").isNull(), F.col("doc.issues"))
    entries = parsed.select("page_id", "fetched_at", F.explode_outer(usable_issues).alias("issue"))
    f = F.col("issue.fields")
    return entries.where(F.col("issue.key").isNotNull()).select(
        "page_id",
        "fetched_at",
        F.col("issue.key").alias("ticket_key"),
        f["project"]["id"].alias("project"),
        f[fields.channel]["value"].alias("channel"),
        parse_issue_timestamp(f["created"]).alias("created_at"),
        parse_issue_timestamp(f["updated"]).alias("updated_at"),
        parse_issue_timestamp(f["resolutiondate"]).alias("resolved_at"),
        f["assignee"]["displayName"].alias("assignee"),
        f[fields.t1_transfer_date].alias("t1_transfer_date"),
        f["status"]["name"].alias("status"),
        _first_name(f[fields.organizations]).alias("organization"),
        _first_name(f["components"]).alias("component"),
    )


def scan_issue_pages(issue_pages: DataFrame, fields: FieldMap = FieldMap()) -> DataFrame:
    """Usable issue pages to one flat snapshot row per issue entry."""
    return snapshots(parse_pages(issue_pages, fields), fields)


def short_pages(parsed: DataFrame) -> DataFrame:
    """Usable pages holding fewer issues than the response's own counts imply."""
    doc = F.col("doc")
    counts_known = doc["maxResults"].isNotNull() & doc["total"].isNotNull() & doc["startAt"].isNotNull()
    expected = F.greatest(F.least(doc["maxResults"], doc["total"] - doc["startAt"]), F.lit(0))
    landed = F.size(doc["issues"]).cast("long")
    columns = [F.col("page_id"), F.col("search"), F.col("fetched_at"), expected.alias("expected"), landed.alias("landed")]
    return _rows_where(parsed, F.col("reason").isNull() & counts_known & (landed < expected), columns)


def short_issue_pages(issue_pages: DataFrame) -> DataFrame:
    """Usable pages holding fewer issues than their own counts imply."""
    return short_pages(parse_pages(issue_pages))
