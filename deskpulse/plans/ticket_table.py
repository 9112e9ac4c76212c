"""The stored ticket table that every ticket report reads.

It is brought up to date first: only page files that landed since the last
version are parsed, and their snapshots are merged into the table by ticket key.
Tickets whose page files have been archived since stay in it.

Tickets lie in buckets by the hash of their key.  A version writes only the buckets
that new snapshots fall into, and a list that says for each bucket which version
has its rows.  Nothing that is written ever changes, so a report still reading an
older version is not disturbed.  A version counts once it is in the list of
finished versions, which is written last: a run that stops earlier leaves nothing
that later runs read.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import FieldMap
from deskpulse.operators.tickets import latest_snapshots
from deskpulse.plans.publish import job_output
from deskpulse.sources import issues
from deskpulse.sources.landing import read_landed
from deskpulse.sources.sinks import read_table, write_table

VERSION_SCHEMA = "number int, folder string"
BUCKET_SCHEMA = "bucket int, buckets int, path string"
SNAPSHOTS_PER_BUCKET = 1_000_000
FILE_SCHEMA = "path string, size bigint, modified bigint"
# The ticket columns plus the rank of each row's snapshot, so that later pages can be merged.
TICKET_SCHEMA = (
    "ticket_key string, project string, channel string, created_at timestamp, updated_at timestamp, "
    "resolved_at timestamp, assignee string, t1_transfer_date string, status string, organization string, "
    "component string, fetched_at timestamp, page_id bigint"
)


def _landed_files(pages: DataFrame) -> set[Row]:
    """The files that hold the pages: path, size and time of the last change.  No page column is read."""
    about = F.col("_metadata")
    columns = [about["file_path"].alias("path"), about["file_size"].alias("size"), F.unix_micros(about["file_modification_time"]).alias("modified")]
    return set(pages.select(*columns).distinct().collect())


def _last_version(spark: SparkSession, root: str) -> Row | None:
    try:
        return read_table(spark, f"{root}/finished", VERSION_SCHEMA).orderBy(F.desc("number"), F.desc("folder")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _table_root(spark: SparkSession, landing_dir: str, fields: FieldMap, out_dir: str | None) -> str:
    return f"{job_output(spark, landing_dir, out_dir)}/ticket_table/{hashlib.sha1(repr(fields).encode()).hexdigest()[:10]}"


def _in_bucket(snapshots: DataFrame, buckets: int) -> DataFrame:
    return snapshots.withColumn("bucket", F.pmod(F.xxhash64("ticket_key"), F.lit(buckets)).cast("int"))


def _read_buckets(spark: SparkSession, stored: list[Row]) -> DataFrame:
    """The tickets of some buckets, wherever they were written."""
    if not stored:
        return spark.createDataFrame([], TICKET_SCHEMA)
    return spark.read.schema(TICKET_SCHEMA).parquet(*[row.path for row in stored])


def _write_buckets(snapshots: DataFrame, before: list[Row], folder: str) -> list[Row]:
    """Merge snapshots into the buckets of ``before`` that they belong to; returns where every bucket lies now."""
    spark = snapshots.sparkSession
    buckets = before[0].buckets if before else snapshots.count() // SNAPSHOTS_PER_BUCKET + 1
    fresh = _in_bucket(snapshots, buckets)
    touched = {row.bucket for row in fresh.select("bucket").distinct().collect()}
    merged = latest_snapshots(snapshots.unionByName(_read_buckets(spark, [row for row in before if row.bucket in touched])))
    # In order of creation, reports on a day skip most of each file.
    rows = _in_bucket(merged, buckets).repartition(max(len(touched), 1), "bucket").sortWithinPartitions("bucket", "created_at")
    rows.write.partitionBy("bucket").parquet(f"{folder}/tickets")
    written = [Row(bucket=bucket, buckets=buckets, path=f"{folder}/tickets/bucket={bucket}") for bucket in sorted(touched)]
    return [row for row in before if row.bucket not in touched] + written


def stored_tickets(spark: SparkSession, landing_dir: str, fields: FieldMap, out_dir: str | None = None) -> DataFrame:
    """The ticket table with every landed page merged in, read from its latest version.

    A landing that changed in place (a merged file was rewritten, or none of them
    is left) is another landing, and the table is built anew from all its pages.
    """
    root = _table_root(spark, landing_dir, fields, out_dir)
    pages = read_landed(spark, landing_dir, "issue_pages")
    last, landed = _last_version(spark, root), _landed_files(pages)
    merged = set(read_table(spark, f"{root}/{last.folder}/files", FILE_SCHEMA).collect()) if last else set()
    before = read_table(spark, f"{root}/{last.folder}/buckets", BUCKET_SCHEMA).collect() if last else []
    if last and landed <= merged and (landed or not merged):
        return _read_buckets(spark, before)

    new = landed - merged
    rewritten = {file.path for file in merged} & {file.path for file in new}
    grows = bool(landed & merged) and not rewritten
    folder = f"version-{uuid.uuid4().hex}"
    if grows:
        pages = pages.where(F.col("_metadata.file_path").isin([file.path for file in new]))
    parsed = issues.parse_pages(pages, fields).drop("body")
    # Bodies are parsed once; the quarantine and the tickets read the parsed pages.
    write_table(parsed, f"{root}/{folder}/pages")
    parsed = read_table(spark, f"{root}/{folder}/pages", parsed.schema)
    write_table(issues.quarantine(parsed), f"{root}/{folder}/quarantine")
    stored = _write_buckets(issues.snapshots(parsed, fields), before if grows else [], f"{root}/{folder}")
    write_table(spark.createDataFrame(stored, BUCKET_SCHEMA).coalesce(1), f"{root}/{folder}/buckets")
    kept = merged | new if grows else landed
    write_table(spark.createDataFrame(list(kept), FILE_SCHEMA), f"{root}/{folder}/files")
    finished = spark.createDataFrame([(last.number + 1 if last else 1, folder)], VERSION_SCHEMA)
    finished.write.mode("append").parquet(f"{root}/finished")
    return _read_buckets(spark, stored)


def expired_buckets(spark: SparkSession, landing_dir: str, fields: FieldMap, out_dir: str | None = None, keep: int = 2) -> list[str]:
    """Folders of ticket rows that none of the last ``keep`` versions reads.

    Once no report runs on an older version, they may be deleted; this function
    deletes nothing.
    """
    root = _table_root(spark, landing_dir, fields, out_dir)
    if _last_version(spark, root) is None:
        return []
    versions = read_table(spark, f"{root}/finished", VERSION_SCHEMA).orderBy(F.desc("number"), F.desc("folder")).collect()
    paths = [{row.path for row in read_table(spark, f"{root}/{version.folder}/buckets", BUCKET_SCHEMA).collect()} for version in versions]
    return sorted(set().union(*paths[keep:]) - set().union(*paths[:keep]))
