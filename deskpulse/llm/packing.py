"""Packs tokenised documents into training sequences with little padding.

Documents are cut into pieces of at most one window.  How many pieces there are
of each length is all that the packing plan needs, so the plan has the same size
for any corpus.  It follows the minimum bin slack rule: the longest piece left
opens a window, and a subset-sum over the lengths left, held as a bitset, picks
the multiset that fills the rest closest to capacity.  Each choice is repeated
as often as the counts allow.  When no choice fills a window, the pieces left are
laid end to end and cut at the windows' edges.  The last, partial window is cut
into powers of two, which need no padding.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from deskpulse.llm.common import run_folder, stored, whole_text

BYTE_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks and special tokens of a byte-level BPE tokenizer file (JSON).

    Byte-level files write each byte as one printable character: printable
    Latin-1 bytes as themselves, the others as the characters from U+0100 on.
    """
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in tokenizer["model"]["vocab"].items() if token not in special}
    return ranks, special


def encode_ids(text: Column, tokenizer_path: str, end_id: int) -> Column:
    """Token ids of each whole text and ``end_id``, as little-endian numbers of ``id_type`` bytes, in one binary value.

    The fast encoder gives up on runs of about a million white-space characters;
    such texts are encoded by the tokenizer file's own library.
    """
    ranks, special = byte_vocabulary(tokenizer_path)
    dtype, definition = id_type(len(ranks) + len(special)), Path(tokenizer_path).read_text(encoding="utf-8")

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        import tiktoken
        from tokenizers import Tokenizer

        encoding = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens=special)

        def ids(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                return np.array(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids)

        return pd.Series([np.append(ids(text), end_id).astype(dtype).tobytes() for text in texts], dtype=object)

    return encode(text)


def id_type(vocabulary: int) -> str:
    """The narrowest type that holds every id."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


@dataclass(frozen=True)
class Placement:
    """Where the pieces of one length go: those numbered ``first`` to ``first + count`` in order, ``each`` a window.

    The i-th of them begins at token ``at + i // each * stride + i % each * length`` of all sequences laid end to end.
    """

    length: int
    first: int
    count: int
    each: int
    at: int
    stride: int


def fullest(counts: dict[int, int], room: int) -> Counter:
    """The multiset of lengths whose sum comes closest to ``room`` without passing it, long pieces first."""
    sums, steps = 1, []  # bit i of sums: i can be filled
    mask = (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        left, take = min(counts[length], room // length), 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= sums << length * take & mask
            left, take = left - take, take * 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


def packing_plan(counts: dict[int, int], window: int = 1024) -> list[Placement]:
    """Placements of all pieces, given how many there are of each length.

    Windows that whole pieces fill come first.  Lengths that cannot open such a
    window come last, end to end, to be cut where a window ends.
    """
    left, loose, placed, plan, at = dict(counts), [], Counter(), [], 0
    while left:
        longest = max(left)
        rest = {length: n - (length == longest) for length, n in left.items() if n > (length == longest)}
        chosen = fullest(rest, window - longest) + Counter([longest])
        if sum(length * n for length, n in chosen.items()) < window:
            loose.append((longest, left.pop(longest)))
            continue
        times, offset = min(left[length] // n for length, n in chosen.items()), at
        for length, n in sorted(chosen.items(), reverse=True):
            plan.append(Placement(length, placed[length], n * times, n, offset, window))
            placed[length] += n * times
            offset += length * n
            left[length] -= n * times
        at += times * window
        left = {length: n for length, n in left.items() if n}
    for length, n in loose:
        plan.append(Placement(length, placed[length], n, n, at, 0))
        at += length * n
    return plan


def _place(length: Column, number: Column, plan: list[Placement], total: int, window: int) -> Column:
    """Where each piece lies: an array of (skip, size, sequence_id, offset), more than one where it is cut."""
    by_length: dict[int, list[Placement]] = {}
    for placement in plan:
        by_length.setdefault(placement.length, []).append(placement)
    firsts = {size: np.array([p.first for p in placements]) for size, placements in by_length.items()}
    rest = total % window
    powers = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    edges = (total - rest + np.cumsum([0, *powers])).tolist()

    def parts(size: int, number: int) -> list[dict[str, int]]:
        p = by_length[size][np.searchsorted(firsts[size], number, side="right") - 1]
        turn, place = divmod(number - p.first, p.each)
        begin = at = p.at + turn * p.stride + place * size
        found = []
        while at < begin + size:
            sequence, start, end = at // window, at // window * window, (at // window + 1) * window
            if at >= edges[0]:
                i = bisect_right(edges, at) - 1
                sequence, start, end = edges[0] // window + i, edges[i], edges[i + 1]
            end = min(end, begin + size)
            found.append({"skip": at - begin, "size": end - at, "sequence_id": sequence, "offset": at - start})
            at = end
        return found

    @F.pandas_udf("array<struct<skip: bigint, size: bigint, sequence_id: bigint, offset: bigint>>")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([parts(s, n) for s, n in zip(lengths.tolist(), numbers.tolist())], dtype=object)

    return place(length, number)


def pack(docs: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents in sequences of at most ``window`` tokens, a power of two.

    One row a piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids`` (little-endian numbers, see ``id_type``), ``doc_tokens``
    (with the closing ``end_id``), ``sequence_id`` and ``offset`` in the sequence.
    Every sequence is full but the last few, whose lengths are powers of two.  A
    null text is empty and gives a piece with ``end_id`` alone.  An empty table
    gives an empty result.  The tokenizer file is read by the calling process.
    """
    spark = docs.sparkSession
    width = np.dtype(id_type(sum(map(len, byte_vocabulary(tokenizer_path))))).itemsize
    encoded = docs.select(F.col(id_col).alias("doc_id"), encode_ids(whole_text(F.col(text_col)), tokenizer_path, end_id).alias("ids"))
    sized = encoded.withColumn("doc_tokens", (F.octet_length("ids") / width).cast("long"))
    cut = sized.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(window).cast("long"))))
    pieces = stored(
        cut.select(
            "doc_id",
            "start",
            F.least(F.col("doc_tokens") - F.col("start"), F.lit(window)).alias("length"),
            "doc_tokens",
            F.substring("ids", (F.col("start") * width + 1).cast("int"), F.lit(window * width)).alias("ids"),
        ),
        run_folder(spark),
        "pieces",
    )
    # Pieces of one length are numbered in parts, as one length may have most of them.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    sizes = dealt.groupBy("length", "part").count()
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = sizes.select("length", "part", (F.sum("count").over(W.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    within = F.row_number().over(W.partitionBy("length", "part").orderBy("doc_id", "start")) - 1
    numbered = dealt.withColumn("within", within).join(before, ["length", "part"]).withColumn("number", F.col("before") + F.col("within"))
    total = sum(length * n for length, n in counts.items())
    placed = numbered.select("*", F.inline(_place(F.col("length"), F.col("number"), packing_plan(counts, window), total, window)))
    return placed.select(
        "doc_id",
        (F.col("start") + F.col("skip")).alias("start"),
        F.col("size").alias("length"),
        F.substring("ids", (F.col("skip") * width + 1).cast("int"), (F.col("size") * width).cast("int")).alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
