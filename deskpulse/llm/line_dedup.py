"""Removes lines that many documents share.

Lines travel as digests, range-partitioned by (digest, document) and sorted by
document and position, so that one pass over each partition sees the documents
of a line one after another.  A very common line spreads over several
partitions; only the lines cut by a partition's edge need their parts added up.
The result is a compressed bitmap of kept lines for each document that loses
any, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from deskpulse.llm.common import keyed, line_key, run_folder, same_document, stored


def _document_counts(min_docs: int):
    """From sorted (line, doc) rows, the number of documents of each line.

    A line that lies wholly inside the partition is left out when it is in too
    few documents.  The first and the last line may go on in the next partition,
    so their counts always come out, to be added up.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, held_docs, last_doc, first = None, 0, None, True
        for batch in batches:
            if not len(batch):
                continue
            lines, docs = batch["line"].to_numpy(), batch["doc"].to_numpy()
            line_starts = np.r_[lines[0] != held, lines[1:] != lines[:-1]]
            doc_starts = line_starts | np.r_[docs[0] != last_doc, docs[1:] != docs[:-1]]
            starts = np.flatnonzero(np.r_[True, line_starts[1:]])
            names, counts = lines[starts], np.add.reduceat(doc_starts.astype(np.int64), starts)
            if not line_starts[0]:
                counts[0] += held_docs
            elif held is not None:
                names, counts = np.array([held, *names], dtype=object), np.r_[held_docs, counts]
            keep = counts[:-1] >= min_docs
            if first and len(keep):
                keep[0], first = True, False
            yield pd.DataFrame({"line": names[:-1][keep], "n_docs": counts[:-1][keep]})
            held, held_docs, last_doc = names[-1], int(counts[-1]), docs[-1]
        if held is not None:
            yield pd.DataFrame({"line": [held], "n_docs": [held_docs]})

    return count


@F.pandas_udf(BinaryType())
def _bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
    def pack(n: int, positions: np.ndarray) -> bytes:
        keep = np.ones(n, dtype=bool)
        keep[np.asarray(positions, dtype=np.int64)] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([pack(n, p) for n, p in zip(n_lines, dropped)], dtype=object)


@F.pandas_udf(StringType())
def _apply(text: pd.Series, keep: pd.Series) -> pd.Series:
    def kept(lines: list[str], bitmap: bytes) -> str:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8), count=len(lines))
        return "\n".join([line for line, bit in zip(lines, bits.tolist()) if bit])

    return pd.Series([t if b is None else kept(t.split("\n"), b) for t, b in zip(text, keep)], dtype=object)


def shared_line_bitmaps(docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``_id``, ``_sum``, ``n_dropped`` and ``keep`` for each document with lines found in ``min_docs`` or more documents.

    ``keep`` is a zlib-compressed bitmap, one bit a line, first line first.
    Empty lines and lines of white space are never dropped.  Rows repeated in
    full are one document.
    """
    split = keyed(docs, id_col, text_col).select("_id", "_sum", F.split("_text", "\n").alias("lines"))
    keys = split.select("_id", "_sum", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("pos", "line")).withColumn("line", line_key(F.col("line")))
    # Sampling the ranges, counting and looking up all read the digests, so the texts are split once and the digests stored.
    lines = stored(keys.where("line != ''").withColumn("line", F.unhex(F.md5("line"))), run_folder(docs.sparkSession), "lines")
    ordered = lines.select("line", F.xxhash64("_id", "_sum").alias("doc"), "pos").repartitionByRange("line", "doc").sortWithinPartitions("line", "doc", "pos")
    common = (
        ordered.select("line", "doc")
        .mapInPandas(_document_counts(min_docs), "line binary, n_docs bigint")
        .groupBy("line")
        .agg(F.sum("n_docs").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
        .select("line")
    )
    dropped = lines.join(common, "line", "left_semi").groupBy("_id", "_sum").agg(F.first("n_lines").alias("n_lines"), F.collect_set("pos").alias("dropped"))
    return dropped.select("_id", "_sum", F.size("dropped").cast("long").alias("n_dropped"), _bitmap("n_lines", "dropped").alias("keep"))


def without_shared_lines(docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` without the shared lines, ``n_lines`` before, ``n_dropped`` and ``rest``, one row for each input row.

    ``rest`` is a struct of the row's other columns.
    A null text is one empty line and stays an empty text.  The remaining lines
    keep their order and their own spelling.  An empty table gives an empty result.
    """
    texts = keyed(docs, id_col, text_col)
    bitmaps = shared_line_bitmaps(docs, min_docs, id_col, text_col)
    joined = texts.join(bitmaps.hint("shuffle_hash"), same_document(texts, bitmaps), "left")
    return joined.select(
        texts["_id"].alias("doc_id"),
        _apply("_text", "keep").alias("text"),
        (F.regexp_count("_text", F.lit("\n")) + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        texts["_rest"].alias("rest"),
    )
