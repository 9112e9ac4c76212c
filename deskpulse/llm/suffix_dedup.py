"""Removes passages that occur more than once in the corpus, by sorting suffixes.

A suffix counts up to the passage length.  To sort suffixes on many machines,
each goes to the group of its anchor: the run of ``GRAM`` bytes with the smallest
hash in its first ``length`` bytes.  Equal passages have equal anchors in the same
place, and neighbouring suffixes mostly share theirs, so they travel together as
one fragment.  Anchors that occur once end here.

Each group's suffixes are then sorted deep-shallow: multikey quicksort on
eight-byte characters to a shallow depth, and blind tries for those that still
agree, which branch only where suffixes differ.  Suffixes that end in the same
leaf are passages that occur again.

A passage that very many documents share meets different text at its edges in each
of them, so the anchors there have fragments without end.  Their suffixes are not
gathered to be sorted but counted by hash, in as many tasks as there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from deskpulse.llm.common import run_folder, stored, whole_text
from deskpulse.llm.shingles import INVERSES, POWERS, STRETCH, mix

GRAM = 32
SHALLOW = 24  # bytes sorted by multikey quicksort, a multiple of 8
BYTE_LIMITS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)  # numbers below the i-th have their highest byte at i or lower
LARGEST_GROUP = 10_000  # fragments of an anchor that may be sorted together
SORTED_BYTES = 1 << 21  # fragments sorted at a time, if no group is larger


def _characters(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number whose order is theirs."""
    return np.ndarray((len(data) - 7,), dtype=">u8", buffer=data, strides=(1,))


def fragments(data: bytes, length: int) -> np.ndarray:
    """Rows (start, run, anchor, key, digest) of one stretch of text of at most ``STRETCH`` bytes.

    A fragment holds ``run`` suffixes from ``start`` on, whose common anchor lies
    ``anchor`` bytes further and has the hash ``key``.
    """
    n, width = len(data), length - GRAM + 1
    if n < length:
        return np.zeros((5, 0), dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)
    words = _characters(raw).astype(np.uint64)
    hashes = np.zeros(n - GRAM + 1, dtype=np.uint64)
    for part in range(0, GRAM, 8):
        hashes = mix(hashes + words[part : part + len(hashes)])
    place_bits = np.uint64(STRETCH.bit_length())
    ranked = hashes >> place_bits << place_bits | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    suffixes = n - length + 1
    anchors = (np.minimum(behind[:suffixes], ahead[width - 1 : width - 1 + suffixes]) & np.uint64((1 << int(place_bits)) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    runs, anchor = np.diff(np.r_[starts, suffixes]), anchors[starts]
    sums = np.r_[np.uint64(0), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * POWERS[:n])]
    digest = mix((sums[starts + runs + length - 1] - sums[starts]) * INVERSES[starts])
    return np.stack([starts, runs, anchor - starts, hashes[anchor].view(np.int64), digest.view(np.int64)])


FRAGMENT = "doc bigint, sum bigint, start bigint, run bigint, anchor bigint, key bigint, digest bigint"


def _cut(length: int):
    """Fragments of each text; long texts are cut in stretches that overlap by all but one byte of a passage."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owner = [], []
            for row, text in enumerate(batch.column("text")):
                data = text.as_py().encode()
                for begin in range(0, max(1, len(data) - length + 1), STRETCH - length + 1):
                    rows = fragments(data[begin : begin + STRETCH], length)
                    rows[0] += begin
                    found.append(rows)
                    owner.append(np.full(rows.shape[1], row))
            if found:
                rows, owner = np.concatenate(found, axis=1), pa.array(np.concatenate(owner))
                names = [part.split()[0] for part in FRAGMENT.split(", ")]
                yield pa.RecordBatch.from_arrays([batch.column("doc").take(owner), batch.column("sum").take(owner), *map(pa.array, rows)], names=names)

    return cut


def repeated_suffixes(data: np.ndarray, places: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes at ``places`` agree with another one of their group in ``length`` bytes.

    ``data`` goes on for at least seven bytes after the last suffix's ``length``.
    """
    characters, repeated = _characters(data), np.zeros(len(places), dtype=bool)

    def agree(a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
        """The differing bits of the characters at ``depth``; what lies beyond ``length`` does not count."""
        beyond = np.uint64(8 * max(0, depth + 8 - length))
        return (characters[a + depth].astype(np.uint64) ^ characters[b + depth].astype(np.uint64)) >> beyond << beyond

    # Multikey quicksort: order by one character at a time within the groups that agree so far, and drop those left alone.
    left, node = np.arange(len(places)), groups
    for depth in range(0, min(SHALLOW, length // 8 * 8), 8):
        character = characters[places[left] + depth].astype(np.uint64)
        order = np.lexsort((character, node))
        left, node, character = left[order], node[order], character[order]
        new = np.r_[True, (node[1:] != node[:-1]) | (character[1:] != character[:-1])][: len(left)]
        shared = ~(new & np.r_[new[1:], True][: len(left)])
        left, node = left[shared], np.cumsum(new)[shared]
    # Blind tries, a level at a time: each node's first suffix is compared in full, the others branch off where they differ from it.
    while len(left):
        first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        leader = np.repeat(first, np.diff(np.r_[first, len(left)]))
        branch = np.full(len(left), -1, dtype=np.int64)  # first differing byte and its value
        same = np.arange(len(left))
        for depth in range(SHALLOW if length >= SHALLOW else length // 8 * 8, length, 8):
            difference = agree(places[left[same]], places[left[leader[same]]], depth)
            apart = difference != 0
            if apart.any():
                byte = depth + 7 - np.searchsorted(BYTE_LIMITS, difference[apart], side="right")
                branch[same[apart]] = byte * 256 + data[places[left[same[apart]]] + byte]
                same = same[~apart]
        repeated[left[same]] = True
        alone = np.bincount(leader[same], minlength=len(left))[first] == 1  # only the leader agrees with itself
        repeated[left[first[alone]]] = False
        rest = np.flatnonzero(branch >= 0)
        order = rest[np.lexsort((branch[rest], node[rest]))]
        new = np.r_[True, (node[order][1:] != node[order][:-1]) | (branch[order][1:] != branch[order][:-1])][: len(order)]
        shared = ~(new & np.r_[new[1:], True][: len(order)])
        left, node = left[order[shared]], np.cumsum(new)[shared]
    return repeated


def _ranges(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Ranges of repeated suffixes of the fragments of whole anchor groups."""
    sizes = rows["run"].to_numpy() + length - 1
    data = np.frombuffer(b"".join(rows["bytes"]) + bytes(8), dtype=np.uint8)
    begins, runs = np.cumsum(np.r_[0, sizes])[:-1], rows["run"].to_numpy()
    owner = np.repeat(np.arange(len(rows)), runs)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(np.r_[0, runs])[:-1], runs)
    group = np.unique(rows["key"].to_numpy(), return_inverse=True)[1]
    marks = repeated_suffixes(data, begins[owner] + within, group[owner] * length + rows["anchor"].to_numpy()[owner] - within, length)
    marks |= rows["many"].to_numpy()[owner]
    edges = np.flatnonzero(np.r_[True, (marks[1:] != marks[:-1]) | (owner[1:] != owner[:-1])])
    ends = np.r_[edges[1:], len(marks)]
    edges, ends = edges[marks[edges]], ends[marks[edges]]
    return pd.DataFrame({"key": rows["key"].to_numpy()[owner[edges]], "digest": rows["digest"].to_numpy()[owner[edges]], "first": within[edges], "last": within[ends - 1]})


def _sort(length: int):
    """Sorts the suffixes of rows that come ordered by anchor, several whole groups at a time."""

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            size += int(batch["run"].sum()) + length * len(batch)
            if size >= SORTED_BYTES:
                rows = pd.concat(held)
                whole = (rows["key"] != rows["key"].iloc[-1]).to_numpy()
                if whole.any():
                    yield from _in_parts(rows[whole], length)
                rows = rows[~whole]
                held, size = [rows], int(rows["run"].sum()) + length * len(rows)
        if held:
            yield from _in_parts(pd.concat(held), length)

    return sort


def _in_parts(rows: pd.DataFrame, length: int) -> Iterator[pd.DataFrame]:
    """Ranges of ``rows``, cut between groups so that about ``SORTED_BYTES`` are sorted at a time."""
    keys = rows["key"].to_numpy()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    part = np.cumsum(rows["run"].to_numpy() + length)[starts] // SORTED_BYTES
    cuts = starts[np.flatnonzero(np.r_[False, part[1:] != part[:-1]])]
    for begin, end in zip(np.r_[0, cuts], np.r_[cuts, len(rows)]):
        yield _ranges(rows.iloc[begin:end], length)


def _counted(loaded: DataFrame, length: int) -> DataFrame:
    """Ranges of repeated suffixes, like those of ``_sort``, without gathering an anchor's fragments."""
    at = F.col("at")
    suffix = F.substring("bytes", at + 1, F.lit(length))
    identity = ["key", "distance", "hash", "other_hash"]
    suffixes = loaded.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("run").cast("int") - 1))).select(
        "key", "digest", "many", "at", (F.col("anchor") - at).alias("distance"), F.xxhash64(suffix).alias("hash"), F.hash(suffix).alias("other_hash")
    )
    repeated = suffixes.groupBy(*identity).agg((F.max("many") | (F.count("*") > 1)).alias("repeated")).where("repeated")
    places = suffixes.join(repeated, identity, "left_semi").groupBy("key", "digest").agg(F.collect_set("at").alias("places"))
    edges = [F.array_sort(F.filter("places", lambda place: ~F.array_contains("places", place + step))).alias(name) for name, step in (("first", -1), ("last", 1))]
    ranges = places.select("key", "digest", *edges).select("key", "digest", F.inline(F.arrays_zip("first", "last")))
    return ranges.select("key", "digest", F.col("first").cast("long"), F.col("last").cast("long"))


def _without(length: int):
    @F.pandas_udf("kept binary, n_removed bigint, n_spans bigint")
    def remove(text: pd.Series, copied: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for t, again, ranges in zip(text, copied, found):
            data = t.encode()
            if again and len(data) >= length:
                rows.append((b"", len(data), 1))
                continue
            kept, at, spans = [], 0, 0
            for r in sorted(ranges, key=lambda r: r["begin"]) if ranges is not None else ():
                if r["begin"] > at or not spans:
                    kept.append(data[at : r["begin"]])
                    spans += 1
                at = max(at, r["end"])
            kept = b"".join([*kept, data[at:]])
            rows.append((kept, len(data) - len(kept), spans))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return remove


def without_repeated_passages(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (binary), ``n_removed`` and ``n_spans`` for every row.

    Every byte goes that lies in a string of ``length`` bytes found anywhere
    else, in another document or the same one, overlaps included; no copy stays.
    Rows repeated in full are copies of each other.  ``kept`` may begin or end
    inside a character.  Null and shorter texts stay as they are, null as the
    empty text.  An empty table gives an empty result.
    """
    folder = run_folder(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(F.col(text_col)).alias("text")).withColumn("sum", F.xxhash64("text")).withColumn("doc", F.xxhash64("doc_id", "sum"))
    cut = stored(texts.select("doc", "sum", "text").mapInArrow(_cut(length), FRAGMENT), folder, "fragments")
    # Copies of a text are one occurrence here; they are removed whole at the end.
    occurrence = F.xxhash64("sum", "start")
    anchors = cut.groupBy("key").agg(F.min(occurrence).alias("low"), F.max(occurrence).alias("high"), (F.count("*") > LARGEST_GROUP).alias("large"))
    shared = stored(cut.join(anchors.where("low != high").select("key", "large"), "key"), folder, "shared")
    kinds = shared.groupBy("key", "large", "digest").agg(F.min(F.struct("doc", "sum", "start", "run", "anchor")).alias("at"), (F.min(occurrence) != F.max(occurrence)).alias("many"))
    # The fragments of large groups are not counted together.
    alike = W.partitionBy("key", F.when(F.col("large"), F.col("digest")))
    kinds = stored(kinds.select("key", "large", "digest", "at.*", "many", F.count("*").over(alike).alias("kinds")), folder, "kinds")
    by_doc = texts.repartition("doc", "sum")

    def loaded(fragments: DataFrame) -> DataFrame:
        wanted = fragments.groupBy("doc", "sum").agg(F.collect_set(F.struct("key", "digest", "start", "run", "anchor", "many")).alias("wanted"))
        pieces = by_doc.join(wanted.hint("shuffle_hash"), ["doc", "sum"]).select(F.col("text").cast("binary").alias("data"), F.explode("wanted").alias("w"))
        return pieces.select("w.*", F.substring("data", (F.col("w.start") + 1).cast("int"), (F.col("w.run") + length - 1).cast("int")).alias("bytes")).drop("start")

    small, large = kinds.where("not large and kinds > 1"), kinds.where("large")
    sorted_ones = loaded(small).repartition("key").sortWithinPartitions("key").mapInPandas(_sort(length), "key bigint, digest bigint, first bigint, last bigint")
    if not large.isEmpty():
        sorted_ones = sorted_ones.union(_counted(stored(loaded(large), folder, "large"), length))
    whole = kinds.where("not large and kinds = 1 and many").select("key", "digest", F.lit(0).cast("long").alias("first"), (F.col("run") - 1).alias("last"))
    ranges = stored(sorted_ones.union(whole), folder, "ranges")
    found = shared.join(ranges, ["key", "digest"]).select("doc", "sum", F.struct((F.col("start") + F.col("first")).alias("begin"), (F.col("start") + F.col("last") + length).alias("end")).alias("range"))
    by_text = found.groupBy("doc", "sum").agg(F.collect_set("range").alias("found"))
    copies = texts.groupBy("sum").agg((F.count("*") > 1).alias("copied")).where("copied")
    copied = texts.select("doc", "sum").join(copies, "sum").distinct()
    marks = by_text.join(copied, ["doc", "sum"], "full").select("doc", "sum", "found", F.coalesce("copied", F.lit(False)).alias("copied"))
    joined = texts.join(marks.hint("shuffle_hash"), ["doc", "sum"], "left")
    result = joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), _without(length)("text", F.coalesce("copied", F.lit(False)), "found").alias("r"))
    return result.select("doc_id", "n_bytes", "r.*")
