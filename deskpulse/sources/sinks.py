"""Writing result tables.

Whole tables are replaced; partitioned tables replace only the partitions being
written (dynamic partition overwrite), so reruns of a day or range are idempotent
and other days stay untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A header row, quotes doubled inside quoted text and no trimming: what spreadsheets read back unchanged.
FORMAT_OPTIONS = {"csv": {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}}


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").format(fmt).options(**FORMAT_OPTIONS.get(fmt, {})).save(path)


def write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str] = ("report_date",), fmt: str = "parquet", clustered: bool = False
) -> None:
    """Replace only the partitions present in ``df``.

    Rows are clustered by the partition columns first, so that a partition is
    written as few files; adaptive execution splits a large one over several
    tasks.  Rows that are ``clustered`` already are written as they stand.
    """
    rows = df if clustered else df.hint("rebalance", *partition_by)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).format(fmt)
    writer.options(**FORMAT_OPTIONS.get(fmt, {})).save(path)


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None, fmt: str = "parquet") -> DataFrame:
    """A written table; with ``schema`` (a StructType or DDL) the columns come back in that order and type."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_report(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None) -> None:
    """Export a report table, by partition when ``partition_by`` is given."""
    if partition_by:
        write_partitions(df, path, partition_by, fmt)
    else:
        write_table(df, path, fmt)
