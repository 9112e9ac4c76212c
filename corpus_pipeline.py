"""Turns raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept.  ``run`` writes
every stage's result as Parquet and reads it back, so a failure never goes back
further than one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import decontamination, language_id, line_dedup, near_dedup, packing
from deskpulse.llm.common import bound_text_batches, run_folder, stored


def _documents(df: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns again, from ``rest`` and ``text``; ``n_chars`` follows the text."""
    docs = df.select("rest.*", "text")
    return (docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in columns else docs).select(*columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, with ``lang`` filled in where it was missing; texts without letters go.

    The languages are learned from the documents that have ``lang``.  Without any,
    no language can be told apart from another, and every document stays as it is.
    """
    bound_text_batches(spark)
    model = language_id.fit_languages(docs)
    if model is None:
        return docs
    found = docs.withColumn("_found", language_id.predict_language(F.col("text"), model)["lang"]).where(F.col("_found") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "_found")).select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more documents have."""
    bound_text_batches(spark)
    return _documents(line_dedup.without_shared_lines(docs), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-copies, the one with the smallest id."""
    bound_text_batches(spark)
    return near_dedup.without_near_copies(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten words in a row of a benchmark item."""
    bound_text_batches(spark)
    found = decontamination.benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _documents(found.where("n_hit = 0"), docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    bound_text_batches(spark)
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("lines", own_lines),
    ("near_copies", one_of_each),
    ("benchmarks", no_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a landing folder; returns the packed pieces."""
    folder, docs = run_folder(spark), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), folder, name)
    return docs
