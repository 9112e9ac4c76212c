"""Token counts with a cache of counts by content digest.

The cache is a table of (content digest, tokenizer digest, count).  A run joins
the digests of its documents to the cache, encodes one copy of each text that is
missing, appends the new counts and reads every count from the cache.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from deskpulse.llm.common import whole_text

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens bigint"
ENCODE_ROWS = 64


def content_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes; null counts as the empty text."""
    return F.unhex(F.sha2(whole_text(text), 256))


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; an empty table before the first run."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def _encoder(model: bytes):
    """Counts the tokens of each text of each batch, a few texts at a time."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = batch["text"].tolist()
            counts = [len(ids) for i in range(0, len(texts), ENCODE_ROWS) for ids in pieces.encode(texts[i : i + ENCODE_ROWS], num_threads=1)]
            yield pd.DataFrame({"content": batch["content"], "n_tokens": pd.Series(counts, dtype="int64")})

    return count


def count_tokens(docs: DataFrame, model_path: str, cache_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row, whole texts, no begin or end tokens.

    ``model_path`` is a SentencePiece model file that the calling process can
    read; its bytes travel to the executors, and their digest keeps the counts
    of different tokenizers apart in the cache.  A null text has 0 bytes and the
    count of the empty text.  Repeated rows come back as often as they came in,
    null ids included.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    model = Path(model_path).read_bytes()
    version = hashlib.sha256(model).hexdigest()
    digests = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(whole_text(F.col(text_col))).cast("long").alias("n_bytes"), content_digest(F.col(text_col)).alias("content"))
    known = read_cache(spark, cache_path).where(F.col("tokenizer") == version)
    # One document stands for each missing text; it is found among narrow rows, so a text with many copies is no hot key.
    missing = digests.join(known, "content", "left_anti").groupBy("content").agg(F.min("doc_id").alias("copy"))
    texts = docs.select(F.col(id_col).alias("id"), whole_text(F.col(text_col)).alias("text"), content_digest(F.col(text_col)).alias("digest"))
    chosen = texts.join(missing.hint("shuffle_hash"), (F.col("digest") == F.col("content")) & F.col("id").eqNullSafe(F.col("copy"))).select("content", "text")
    counted = chosen.mapInPandas(_encoder(model), "content binary, n_tokens bigint").distinct()
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path)
    # Two runs at a time may both have counted a text.
    counts = read_cache(spark, cache_path).where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return digests.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
