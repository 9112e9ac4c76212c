"""What the operators share: document keys, text normalisation and durable intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.session import checkpoint_root, output_root

# The white space of line and word rules: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"

BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
DEFAULT_BATCH_ROWS = "10000"
TEXT_BATCH_ROWS = 500


def whole_text(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_id``, ``_sum`` (hash of the text), ``_text`` and ``_rest`` (a struct of all other columns) of each document.

    ``_id`` and ``_sum`` together name a document: rows repeated in full share
    their results, and rows that only share an id, or have none, stay apart.
    """
    rest = F.struct(*[docs[name] for name in docs.columns if name != text_col]).alias("_rest")
    return docs.select(F.col(id_col).alias("_id"), whole_text(F.col(text_col)).alias("_text"), rest).withColumn("_sum", F.xxhash64("_text"))


def keyed_with(docs: DataFrame, id_col: str, text_col: str, other_col: str) -> DataFrame:
    """``keyed`` with one more column as the text ``_with``; null is the empty text there."""
    return docs.select(F.col(id_col).alias("_id"), whole_text(F.col(text_col)).alias("_text"), whole_text(F.col(other_col).cast("string")).alias("_with")).withColumn(
        "_sum", F.xxhash64("_text")
    )


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the document keys; null ids match each other."""
    return left["_id"].eqNullSafe(right["_id"]) & (left["_sum"] == right["_sum"])


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and nothing else; ``lower`` alone would change other letters too."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def line_key(line: Column) -> Column:
    """What makes two lines the same: white space at both ends and the case of A-Z do not count."""
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


def bound(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with ``value`` computed once, however often the result names it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` narrow rows; else the planner shuffles it."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def text_groups(texts: list[str], characters: int = 1 << 19) -> Iterator[list[str]]:
    """The texts in groups of about ``characters``, to bound what is computed on at a time; a longer text is a group of its own."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > characters:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def bound_text_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches small enough for long texts, unless the session sets a size of its own.

    Spark's default counts rows only up to ten thousand, which may be any number of bytes.
    """
    if spark.conf.get(BATCH_ROWS_SETTING) == DEFAULT_BATCH_ROWS:
        spark.conf.set(BATCH_ROWS_SETTING, str(TEXT_BATCH_ROWS))


def run_folder(spark: SparkSession) -> str:
    """A new folder for one run's intermediate tables, where every executor reaches it."""
    return f"{checkpoint_root(spark) or output_root(spark)}/llm-runs/{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: later steps restart from the files, not from the start."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
