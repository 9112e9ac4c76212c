"""Writing job outputs and reading them back.

Reading the written table back cuts the lineage: what a job returns no longer
depends on recomputing its inputs if an executor is lost.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.session import output_path
from deskpulse.sources.sinks import read_table, write_partitions, write_table


def landing_key(landing_dir: str) -> str:
    """A folder name for the outputs of one landing: its base name and a short digest of its path."""
    clean = landing_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9._-]", "_", clean.rsplit("/", 1)[-1]) or "landing"
    return f"{base}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def job_output(spark: SparkSession, landing_dir: str, out_dir: str | None) -> str:
    """``out_dir`` when given, else the landing's own folder under the session's output folder.

    Outputs of different landings never share a table, so a date that one landing
    lacks can never show another landing's rows.
    """
    return out_dir.rstrip("/") if out_dir else output_path(spark, landing_key(landing_dir))


def table_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Folder of the table ``name`` under ``out_dir`` (or the session's output folder)."""
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else output_path(spark, name)


def publish_table(df: DataFrame, name: str, out_dir: str | None = None, order: Sequence[Column] = ()) -> DataFrame:
    """Replace the table ``name`` with ``df``; return it read back."""
    spark = df.sparkSession
    path = table_path(spark, name, out_dir)
    schema = df.schema
    write_table(df, path)
    back = read_table(spark, path, schema=schema)
    return back.orderBy(*order) if order else back


def partition_path(table: str, day: date) -> str:
    """Folder of one report date of a table."""
    return f"{table}/report_date={day.isoformat()}"


def publish_day(df: DataFrame, name: str, day: date, out_dir: str | None = None, order: Sequence[Column] = ()) -> DataFrame:
    """Replace the ``report_date = day`` partition of table ``name`` with ``df``; return it read back.

    The partition folder is overwritten as a whole, so a rerun leaves exactly the
    new rows, also when the day has none.
    """
    spark = df.sparkSession
    path = partition_path(table_path(spark, name, out_dir), day)
    schema = df.schema
    write_table(df, path)
    back = read_table(spark, path, schema=schema)
    return back.orderBy(*order) if order else back


def _stored_days(table: DataFrame, start: date, end: date) -> set[date]:
    """The report dates in [start, end) that have rows: at most one value a day of the range."""
    days = table.where((F.col("report_date") >= F.lit(start)) & (F.col("report_date") < F.lit(end))).select("report_date").distinct()
    return {row["report_date"] for row in days.collect()}


def publish_days(df: DataFrame, name: str, start: date, end: date, out_dir: str | None = None) -> DataFrame:
    """Replace every report date in [start, end) of table ``name`` with the rows of ``df``; return them read back.

    Dates that had rows before and have none now are overwritten with nothing,
    so a rerun leaves exactly the new rows.
    """
    spark = df.sparkSession
    path = table_path(spark, name, out_dir)
    try:
        before = _stored_days(read_table(spark, path, schema=df.schema), start, end)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        before = set()
    if before:
        df = df.persist()
        for day in sorted(before - _stored_days(df, start, end)):
            write_table(df.drop("report_date").limit(0), partition_path(path, day))
    write_partitions(df, path, ["report_date"])
    if before:
        df.unpersist()
    back = read_table(spark, path, schema=df.schema)
    return back.where((F.col("report_date") >= F.lit(start)) & (F.col("report_date") < F.lit(end))).select(*df.columns)


def of_project(name: str, project: str) -> str:
    """The table ``name`` of one project, so that runs for different projects never replace each other's rows."""
    return f"{name}/project={project}"
