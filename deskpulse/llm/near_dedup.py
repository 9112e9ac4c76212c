"""Groups near-copies of documents by weighted Jaccard similarity of their five-word shingles.

A shingle weighs its frequency in the text times its inverse document frequency.
Improved consistent weighted sampling draws one shingle from each of many bins of
a text, so that two texts draw alike as often as they are alike.  Runs of draws
form bands; texts that share a band are candidates, and every link is verified
on the texts' whole shingle weights.

Within a band's bucket texts are first compared with the one that shares most
buckets with others, and those that this does not place with their neighbours in
the order of the following bands.  That joins most texts of a large bucket in one
class.  Every two texts of a bucket that are still in different classes are then
compared with each other, so no link between texts that share a band is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from deskpulse.llm.common import broadcast_if_small, keyed, run_folder, same_document, stored, text_groups, whole_text
from deskpulse.llm.components import components
from deskpulse.llm.shingles import MASK, MULTIPLIER, mix, shingles

BANDS, ROWS = 25, 5
CELLS = 1 << 16  # document frequencies are counted in as many hashed cells
COMMON_SHARE = 0.1  # shingles in a smaller share of the documents weigh in full
EMPTY = np.uint64(MASK)
BLOCK = 256  # texts of a bucket compared with as many others at a time
COLUMNS = 4096  # shingles that a comparison of two blocks holds at a time


def _cell_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts of the partition each cell occurs, and under cell -1 the number of texts; each row counts for its ``share``."""
    total, n = np.zeros(CELLS), 0.0
    for batch in batches:
        shares, begin = batch["share"].to_numpy(), 0
        for texts in text_groups(batch["_text"].tolist()):
            hashes, text = shingles(texts)
            found = np.unique(text * CELLS + (hashes % np.uint64(CELLS)).astype(np.int64))
            total += np.bincount(found % CELLS, shares[begin + found // CELLS], minlength=CELLS)
            begin += len(texts)
        n += shares.sum()
    yield pd.DataFrame({"cell": np.r_[-1, np.arange(CELLS)], "n": np.r_[n, total]})


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each cell, 1 for shingles in up to ``COMMON_SHARE`` of the different texts and less beyond.

    The copies of a text share one count, so how often a text was copied does not matter.
    """
    copies = texts.groupBy("_sum").agg(F.count("*").alias("copies")).where("copies > 1")
    shared = texts.select("_sum", "_text").join(broadcast_if_small(copies), "_sum", "left").select("_text", (1 / F.coalesce("copies", F.lit(1))).alias("share"))
    found = shared.mapInPandas(_cell_counts, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas().set_index("cell")["n"].round()  # whole numbers but for float errors
    counts = found.reindex(range(CELLS), fill_value=0).to_numpy()
    share = (counts + 1) / (found.get(-1, 0) + 2)
    return np.clip(np.log(share) / np.log(COMMON_SHARE), 0.01, 1.0)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands, and how often it occurs."""
    order = np.argsort(keys)
    new = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    return order[new], np.diff(np.r_[new, len(keys)])


def signatures(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """One drawn shingle for each text and bin; texts without words have none.

    A bin that no shingle of the text falls into takes over the draw of the next one.
    """
    bins = BANDS * ROWS
    hashes, text = shingles(texts)
    if not len(hashes):
        return np.full((len(texts), bins), EMPTY)
    place, times = _distinct(hashes + mix(text.astype(np.uint64)))
    text, hashes = text[place], hashes[place]
    weight = np.log(times * weights[(hashes % np.uint64(CELLS)).astype(np.int64)])
    seeds = [_uniform(mix(hashes + np.uint64(MULTIPLIER * k & MASK))) for k in range(1, 6)]
    rate, scale, shift = -np.log(seeds[0] * seeds[1]), -np.log(seeds[2] * seeds[3]), seeds[4]
    level = np.floor(weight / rate + shift)
    rank = np.log(scale) - rate * (level - shift) - rate
    order = ((np.clip(rank, -60, 60) + 60) / 120 * (1 << 32)).astype(np.uint64) << np.uint64(31)
    drawn = order | mix(hashes ^ level.astype(np.int64).view(np.uint64)) >> np.uint64(33)
    draws = np.full(len(texts) * bins, EMPTY)
    np.minimum.at(draws, text * bins + (hashes >> np.uint64(32)).astype(np.int64) % bins, drawn)
    draws = draws.reshape(len(texts), bins)
    twice = np.hstack([draws, draws])
    following = np.where(twice == EMPTY, 2 * bins, np.arange(2 * bins))
    following = np.minimum.accumulate(following[:, ::-1], axis=1)[:, ::-1][:, :bins]
    return np.take_along_axis(np.hstack([twice, np.full((len(texts), 1), EMPTY)]), following, axis=1)


def band_keys(text: Column, weights: np.ndarray) -> Column:
    """An array with one key for each band of a text; empty for a text without words."""

    @F.pandas_udf("array<bigint>")
    def keys(texts: pd.Series) -> pd.Series:
        found: list[np.ndarray] = []
        for group in text_groups(texts.tolist()):
            draws = signatures(group, weights)
            bands = np.zeros((len(group), BANDS), dtype=np.uint64)
            for row in range(ROWS):
                bands = mix(bands + draws[:, row::ROWS])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            found += [band if draw != EMPTY else band[:0] for band, draw in zip(bands, draws[:, 0])]
        return pd.Series(found, dtype=object)

    return keys(text)


@F.pandas_udf(BinaryType())
def _shingle_set(texts: pd.Series) -> pd.Series:
    """The low halves of a text's shingle hashes, sorted, with repeats."""
    found: list[bytes] = []
    for group in text_groups(texts.tolist()):
        hashes, text = shingles(group)
        cuts = np.searchsorted(text, np.arange(1, len(group)))
        found += [np.sort(part.astype(np.uint32)).tobytes() for part in np.split(hashes, cuts)]
    return pd.Series(found, dtype=object)


def weighted_jaccard(a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> float:
    """Sum of the smaller over sum of the larger weights of two sorted shingle lists with repeats."""
    (kinds_a, n_a), (kinds_b, n_b) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    common, at_a, at_b = np.intersect1d(kinds_a, kinds_b, assume_unique=True, return_indices=True)
    shared = (np.minimum(n_a[at_a], n_b[at_b]) * weights[common % CELLS]).sum()
    both = weights[a % CELLS].sum() + weights[b % CELLS].sum()
    return float(shared / (both - shared)) if both else 1.0


def _verified(pairs: DataFrame, sets: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least ``threshold`` alike."""

    @F.pandas_udf("double")
    def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([weighted_jaccard(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), weights) for x, y in zip(a, b)], dtype="float64")

    left, right = sets.select(F.col("_sum").alias("a"), F.col("shingles").alias("a_set")), sets.select(F.col("_sum").alias("b"), F.col("shingles").alias("b_set"))
    return pairs.join(left, "a").join(right, "b").where(similarity("a_set", "b_set") >= threshold).select("a", "b")


def _linked_classes(rows: pd.DataFrame, weights: np.ndarray, threshold: float) -> pd.DataFrame:
    """Which classes the strays among ``rows`` are linked to: every stray is compared with every other row."""
    sets = [np.frombuffer(x, np.uint32) for x in rows["shingles"]]
    sizes = np.array([len(x) for x in sets])
    owner, kinds = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    new = np.flatnonzero(np.r_[True, (kinds[1:] != kinds[:-1]) | (owner[1:] != owner[:-1])])
    times = np.arange(len(kinds)) - np.repeat(new, np.diff(np.r_[new, len(kinds)]))  # a text's second copy of a shingle only meets other second copies
    value = weights[kinds % CELLS]
    total = np.bincount(owner, value, minlength=len(sets))
    stray = rows["stray"].to_numpy()
    number = np.cumsum(stray) - 1
    number[~stray] = np.cumsum(~stray)[~stray] - 1
    column = np.unique(kinds.astype(np.uint64) | times.astype(np.uint64) << np.uint64(32), return_inverse=True)[1]
    of_stray = stray[owner]
    both = (np.bincount(column[of_stray], minlength=column.max() + 1) > 0) & (np.bincount(column[~of_stray], minlength=column.max() + 1) > 0)
    column, met = (np.cumsum(both) - 1)[column], both[column]
    shared = np.zeros((int(stray.sum()), int((~stray).sum())))
    for begin in range(0, int(both.sum()), COLUMNS):
        here = met & (column >= begin) & (column < begin + COLUMNS)
        left, right = np.zeros((shared.shape[0], COLUMNS)), np.zeros((shared.shape[1], COLUMNS))
        one, other = here & of_stray, here & ~of_stray
        left[number[owner[one]], column[one] - begin] = value[one]
        right[number[owner[other]], column[other] - begin] = 1
        shared += left @ right.T
    a, b = np.nonzero(shared >= threshold * (total[stray][:, None] + total[~stray] - shared))
    classes = rows["class"].to_numpy()
    found = pd.DataFrame({"a": classes[stray][a], "b": classes[~stray][b]})
    return found[found["a"] != found["b"]].drop_duplicates()


def _links_between(members: DataFrame, places: DataFrame, sets: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """Links (a, b) between classes whose texts share a bucket.

    Texts outside a bucket's largest class are its strays and meet all texts of
    the bucket; the others are one class already.  Large buckets are compared in
    blocks of about ``BLOCK`` strays and ``BLOCK`` texts, each of them on its own.
    A bucket of two texts has been compared before.
    """
    placed = members.select("key", "_sum").distinct().join(places.withColumnRenamed("node", "_sum"), "_sum", "left").select("key", "_sum", F.coalesce("component", "_sum").alias("class"))
    classes = placed.groupBy("key", "class").agg(F.count("*").alias("n"))
    buckets = classes.groupBy("key").agg(F.max(F.struct("n", "class")).alias("largest"), F.sum("n").alias("n")).where("n > 2 and largest.n < n")
    blocks = buckets.select("key", F.col("largest.class").alias("largest"), F.ceil(F.col("n") / BLOCK).alias("wide"), F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).alias("high"))
    mixed = placed.join(blocks, "key")

    def dealt(rows: DataFrame, stray: bool, own: str, others: str) -> DataFrame:
        """Each row once for every block of the other side."""
        return rows.select("key", "_sum", "class", F.lit(stray).alias("stray"), F.pmod(F.xxhash64("_sum"), own).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).alias(others))

    met = dealt(mixed.where("class != largest"), True, "high", "wide").unionByName(dealt(mixed, False, "wide", "high")).join(sets, "_sum")
    place = ["key", "high", "wide"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            for _, rows in batch.groupby(place, sort=False):
                if held and (held[0][place].iloc[0] != rows[place].iloc[0]).any():
                    yield from compared(pd.concat(held))
                    held = []
                held.append(rows)
        if held:
            yield from compared(pd.concat(held))

    def compared(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if rows["stray"].nunique() == 2:
            yield _linked_classes(rows, weights, threshold)

    return met.repartition(*place).sortWithinPartitions(*place).mapInPandas(compare, "a bigint, b bigint").distinct()


def near_copies(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``_sum`` (hash of the text), ``component`` (a number for the class) and ``class_id`` of every row.

    Texts linked by a similarity of ``threshold`` or more, directly or through
    others, are one class, named by its smallest document id; equal texts always
    are.  Case, white space and punctuation do not count.  A text of fewer than
    five words is one shingle; null, empty and wordless texts are classes by
    equality alone.  An empty table gives an empty result.
    """
    folder = run_folder(docs.sparkSession)
    texts = keyed(docs, id_col, text_col)
    weights = shingle_weights(texts)
    keys = texts.select("_sum", band_keys(F.col("_text"), weights).alias("keys"))
    banded = stored(keys.where(F.size("keys") > 0), folder, "bands")

    def after(n: int) -> Column:
        return F.get("keys", (F.col("band") + n) % BANDS)

    exploded = banded.select("_sum", "keys", F.posexplode("keys").alias("band", "key"))
    rows = exploded.select("_sum", "key", after(1).alias("next"), after(2).alias("then"))
    # Buckets with two different texts; copies of one text count once.
    shared = rows.groupBy("key").agg(F.min("_sum").alias("low"), F.max("_sum").alias("high")).where("low != high").select("key")
    members = stored(rows.join(shared, "key", "left_semi").distinct(), folder, "members")
    sizes = members.groupBy("key").agg(F.count("*").alias("n"))
    company = members.join(sizes, "key").groupBy("_sum").agg(F.sum("n").alias("n"))
    leaders = members.join(company, "_sum").groupBy("key").agg(F.max(F.struct("n", "_sum"))["_sum"].alias("leader"))
    nodes = members.select("_sum").distinct()
    chosen = texts.select("_sum", "_text").join(broadcast_if_small(nodes), "_sum", "left_semi")
    sets = stored(chosen.select("_sum", _shingle_set("_text").alias("shingles")).groupBy("_sum").agg(F.first("shingles").alias("shingles")), folder, "sets")
    pairs = members.join(leaders, "key").select(F.col("_sum").alias("a"), F.col("leader").alias("b")).where("a != b").distinct()
    to_leaders = stored(_verified(pairs, sets, weights, threshold), folder, "to-leaders")
    placed = to_leaders.union(to_leaders.select("b", "b")).groupBy("a").agg(F.min("b").alias("leader"))
    neighbours = members.select("_sum", F.lag("_sum").over(W.partitionBy("key", "next").orderBy("then", "_sum")).alias("other")).where("other is not null")
    ordered = neighbours.select(F.least("_sum", "other").alias("a"), F.greatest("_sum", "other").alias("b")).distinct()
    known = ordered.join(placed.withColumnRenamed("leader", "a_leader"), "a", "left").join(placed.select(F.col("a").alias("b"), F.col("leader").alias("b_leader")), "b", "left")
    open_pairs = known.where(~F.col("a_leader").eqNullSafe(F.col("b_leader")) | F.col("a_leader").isNull()).select("a", "b")
    links = stored(to_leaders.union(_verified(open_pairs, sets, weights, threshold)), folder, "links")
    rest = _links_between(members, components(links, f"{folder}/first"), sets, weights, threshold)
    places = components(links.union(rest), f"{folder}/all")
    named = texts.select("_id", "_sum").join(places, F.col("_sum") == F.col("node"), "left").select("_id", "_sum", F.coalesce("component", "_sum").alias("component"))
    names = named.groupBy("component").agg(F.min("_id").alias("class_id"))
    return named.join(names, "component").select(F.col("_id").alias("doc_id"), "_sum", "component", "class_id")


def without_near_copies(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row of each class of near-copies with the smallest document id, in the columns of ``docs``.

    Of rows repeated in full one stays; a null text stays null.
    """
    first = near_copies(docs, threshold, id_col, text_col).groupBy("component").agg(F.min(F.struct("doc_id", "_sum")).alias("first")).select(F.col("first.doc_id").alias("_id"), "first._sum")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("_id"), F.xxhash64(whole_text(F.col(text_col))).alias("_sum"))
    kept = rows.join(first.hint("shuffle_hash"), same_document(rows, first), "left_semi")
    return kept.dropDuplicates(["_id", "_sum"]).select("row.*")
