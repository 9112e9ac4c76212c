"""The operators applied to the tables of a landing folder, with production settings.

Every query reads whole tables and returns one row for each document, page or
piece, with digests in place of long texts.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import byte_bpe, clusters, decontamination, html_text, language_id, line_dedup, near_dedup, packing, quality_rules, ranked_search, secret_scan, suffix_dedup, token_counts
from deskpulse.llm.common import bound_text_batches, whole_text
from deskpulse.plans.publish import job_output

MODEL_CONTEXT = 4096  # tokens that fit a model's context


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bound_text_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and whether it is too long for a model's context."""
    cache = f"{job_output(spark, folder, None)}/token_counts"
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > MODEL_CONTEXT)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because ten or more documents have them, and the digest of what stays."""
    cleaned = line_dedup.without_shared_lines(_table(spark, folder, "documents"), min_docs=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; those held out from training are marked."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit_languages(docs.where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), language_id.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens, by kind."""
    docs = _table(spark, folder, "documents")
    random_model = secret_scan.fit_markov(secret_scan.random_strings(spark))
    ordinary_model = secret_scan.fit_markov(secret_scan.ordinary_identifiers(spark).union(secret_scan.ordinary_tokens(docs)))
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), random_model, ordinary_model).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    texts = _table(spark, folder, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length(whole_text(F.col("text"))).cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents packed into training sequences, with a checksum of each piece's ids."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    ids = packing.id_type(sum(map(len, packing.byte_vocabulary(tokenizer))))

    @F.pandas_udf("bigint")
    def checksum(pieces: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.frombuffer(piece, dtype=ids).astype("<u4").tobytes()) for piece in pieces], dtype="int64")

    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", checksum("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, in runs of ten words."""
    found = decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document passes the quality rules, with the figures behind the verdict."""
    judged = quality_rules.judge_documents(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-copies that each document belongs to, named by its smallest document id."""
    return near_dedup.near_copies(_table(spark, folder, "documents")).select("doc_id", "class_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of 200 bytes that occur again, and the digest of what stays."""
    cleaned = suffix_dedup.without_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of the bytes that they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = _table(spark, folder, "documents").select("doc_id", byte_bpe.encode_texts(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of eight centroids for each embedding, with its distance and the sums of distances."""
    found = clusters.cluster_vectors(_table(spark, folder, "embeddings"), id_col="vec_id", vector_col="embedding")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=10)
