"""Finds the documents that match a query text best, by the words they share.

Documents are indexed where they lie: a task turns a run of documents into
posting lists, each with the impact of its word on each document's score.  Sparse
tables over the lists answer at once which document of an interval has the
largest impact.  The sum of these answers limits the score of every document in
the interval, so the search opens the most promising interval first, scores the
document with the largest impact, and splits the interval there.  It ends when no
interval left can hold a document better than the ones found.

Each task hands on its best documents only, and the best of those are the result.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from deskpulse.llm.common import run_folder, stored, whole_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SEGMENT_POSTINGS = 1_000_000  # what one index in memory holds at most, but for a longer last document
OPENED_AT_ONCE = 8  # intervals of each query
NO_ID = (1 << 63) - 1  # stands for a null id, after all others
BROADCAST_BYTES = 32 << 20
BLOCK_WORDS = 200_000  # words of the queries that are searched at a time


def _word_counts(text: str) -> Counter:
    # Lower case of bytes changes A-Z only.
    return Counter(WORD.findall(text.encode().lower().decode()))


def count_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``length`` (words with repeats), ``words`` (different ones) and ``counts`` of each text."""
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, length bigint, words array<string>, counts array<int>"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_word_counts(text) for text in batch["text"]]
            columns = {"length": [sum(c.values()) for c in found], "words": [list(c) for c in found], "counts": [list(c.values()) for c in found]}
            yield pd.DataFrame({"id": batch["id"]} | {name: pd.Series(values, index=batch.index, dtype="int64" if name == "length" else object) for name, values in columns.items()})

    return docs.select(F.col(id_col).alias("id"), whole_text(F.col(text_col)).alias("text")).mapInPandas(count, schema)


@dataclass(frozen=True)
class Corpus:
    """What a document's score needs to know about all documents: how many have words, and how many words they have."""

    n_docs: int
    n_words: int

    def impacts(self, weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Scores of words that occur ``counts`` times in documents of ``lengths`` words."""
        relative = np.array([25 + 75 * n * self.n_docs // self.n_words for n in lengths.tolist()], dtype=np.int64)
        return weights * (1_000_000_000 * counts // (1000 * counts + 8 * relative))


@dataclass(frozen=True)
class Queries:
    """Some queries, each with the numbers of its words and how often it has them; and the words with their weights."""

    names: list[tuple]
    words: list[np.ndarray]
    times: list[np.ndarray]
    numbers: dict[str, int]
    weights: np.ndarray


class Segment:
    """Posting lists of some documents, one after the other, with sparse tables of their largest impacts.

    ``docs`` and ``impacts`` are the postings, those of word w from ``bounds[w]`` to
    ``bounds[w + 1]``; ``highest[j][p]`` is the place of the first largest impact
    among the 2^j postings from p on.
    """

    def __init__(self, words: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int, n_words: int) -> None:
        order = np.lexsort((docs, words))
        self.n_docs, self.docs, self.impacts = n_docs, docs[order], impacts[order]
        self.keys = words[order].astype(np.int64) * n_docs + self.docs
        self.bounds = np.searchsorted(words[order], np.arange(n_words + 1))
        self.highest = [np.arange(len(docs), dtype=np.int32)]
        longest, width = int(np.diff(self.bounds).max(initial=0)), 1
        while 2 * width <= longest:
            left, right = self.highest[-1][:-width], self.highest[-1][width:]
            self.highest.append(np.where(self.impacts[left] >= self.impacts[right], left, right))
            width *= 2

    def peaks(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The place of the first largest impact from ``low`` up to ``high``, for each pair."""
        found = np.empty(len(low), dtype=np.int32)
        level = np.frexp((high - low).astype(float))[1] - 1
        for j in np.unique(level):
            at = np.flatnonzero(level == j)
            left, right = self.highest[j][low[at]], self.highest[j][high[at] - (1 << j)]
            found[at] = np.where(self.impacts[left] >= self.impacts[right], left, right)
        return found


@dataclass(frozen=True)
class Intervals:
    """Document intervals of some queries, with the words that have postings there.

    Interval i belongs to query ``query[i]`` and goes from ``start[i]`` up to
    ``end[i]``.  Its words, with their postings ``low`` up to ``high``, are those from ``first[i]`` on.
    """

    query: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    words: np.ndarray
    times: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.query)), np.diff(self.first, append=len(self.words)))

    @classmethod
    def of(cls, query: np.ndarray, start: np.ndarray, end: np.ndarray, owner: np.ndarray, *postings: np.ndarray) -> Intervals:
        """Intervals given the owner of each word; words without postings, and intervals without words, go."""
        words, times, low, high = (array[postings[2] < postings[3]] for array in postings)
        kept, first = np.unique(owner[postings[2] < postings[3]], return_index=True)
        return cls(query[kept], start[kept], end[kept], first, words, times, low, high)


class Search:
    """The best documents of one segment for some queries: for each, a heap of document intervals, best limit first."""

    def __init__(self, segment: Segment, ids: np.ndarray, queries: Queries, best: list[list[tuple[int, int]]], top: int) -> None:
        """``best`` holds the ``top`` pairs (score, -id) of each query so far, as heaps; ``ids`` are the segment's, ascending."""
        self.segment, self.ids, self.best, self.top = segment, ids.tolist(), best, top
        self.open: list[list[tuple]] = [[] for _ in best]
        n, words = len(best), np.concatenate(queries.words)
        owner = np.repeat(np.arange(n), [len(own) for own in queries.words])
        everything = np.zeros(n, dtype=np.int64), np.full(n, segment.n_docs)
        self._add(Intervals.of(np.arange(n), *everything, owner, words, np.concatenate(queries.times), segment.bounds[words], segment.bounds[words + 1]))

    def _add(self, parts: Intervals) -> None:
        """Put the intervals that may hold better documents in their heaps, with their limits and the documents to split at."""
        if not len(parts.query):
            return
        segment, owner = self.segment, parts.owners()
        peaks = segment.peaks(parts.low, parts.high)
        impacts = segment.impacts[peaks] * parts.times
        limits = np.add.reduceat(impacts, parts.first)
        largest = np.flatnonzero(impacts == np.maximum.reduceat(impacts, parts.first)[owner])
        split = segment.docs[peaks[largest[np.unique(owner[largest], return_index=True)[1]]]]
        ends = [*parts.first[1:].tolist(), len(parts.words)]
        about = zip(parts.query.tolist(), limits.tolist(), parts.start.tolist(), parts.end.tolist(), split.tolist(), parts.first.tolist(), ends)
        for query, limit, start, end, doc, first, last in about:
            if self._may_improve(query, limit, start):
                postings = [array[first:last] for array in (parts.words, parts.times, parts.low, parts.high)]
                heapq.heappush(self.open[query], (-limit, start, end, doc, postings))

    def _may_improve(self, query: int, limit: int, start: int) -> bool:
        """Whether a document from ``start`` on with the score ``limit`` would be among the best."""
        best = self.best[query]
        return limit > 0 and (len(best) < self.top or (limit, -self.ids[start]) > best[0])

    def _found(self, query: int, score: int, doc: int) -> None:
        if self._may_improve(query, score, doc):
            keep = heapq.heappush if len(self.best[query]) < self.top else heapq.heapreplace
            keep(self.best[query], (score, -self.ids[doc]))

    def run(self) -> None:
        """Open the most promising interval of each query, again and again, until none can improve the result."""
        segment = self.segment
        while True:
            opened = []
            for query, heap in enumerate(self.open):
                for _ in range(min(OPENED_AT_ONCE, len(heap))):
                    limit, start, *interval = heapq.heappop(heap)
                    if not self._may_improve(query, -limit, start):
                        heap.clear()  # what is left has lower limits, or equal ones and higher ids
                        break
                    opened.append((query, start, *interval))
            if not opened:
                return
            query, start, end, doc, postings = zip(*opened)
            query, start, end, doc = map(np.array, (query, start, end, doc))
            owner = np.repeat(np.arange(len(opened)), [len(own[0]) for own in postings])
            words, times, low, high = map(np.concatenate, zip(*postings))
            at = np.searchsorted(segment.keys, words * segment.n_docs + doc[owner])
            place = np.minimum(at, len(segment.docs) - 1)
            hit = (at < high) & (segment.docs[place] == doc[owner])
            scores = np.add.reduceat(segment.impacts[place] * times * hit, np.unique(owner, return_index=True)[1])
            for found in zip(query.tolist(), scores.tolist(), doc.tolist()):
                self._found(*found)
            self._add(Intervals.of(query, start, doc, owner, words, times, low, at))
            self._add(Intervals.of(query, doc + 1, end, owner, words, times, at + hit, high))


def _segments(batches: Iterator[pd.DataFrame], queries: Queries, corpus: Corpus) -> Iterator[tuple[Segment, np.ndarray]]:
    """Indexes of the batches' documents, with the documents' ids in ascending order; null ids come last."""
    held: list[tuple[np.ndarray, ...]] = []

    def index() -> tuple[Segment, np.ndarray]:
        ids, sizes, lengths, words, counts = map(np.concatenate, zip(*held))
        held.clear()
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), dtype=np.int64)
        place[order] = np.arange(len(ids))
        docs, lengths = np.repeat(place, sizes), np.repeat(lengths, sizes)
        known = words >= 0
        words, docs, counts, lengths = words[known], docs[known], counts[known], lengths[known]
        return Segment(words, docs, corpus.impacts(queries.weights[words], counts, lengths), len(ids), len(queries.weights)), ids[order]

    total = 0
    for batch in batches:
        sizes = batch["words"].map(len).to_numpy(dtype=np.int64)
        words = np.fromiter((queries.numbers.get(word, -1) for words in batch["words"] for word in words), dtype=np.int64, count=sizes.sum())
        counts = np.concatenate([*batch["counts"], np.empty(0)]).astype(np.int64)
        held.append((batch["id"].fillna(NO_ID).to_numpy(dtype=np.int64), sizes, batch["length"].to_numpy(dtype=np.int64), words, counts))
        total += int((words >= 0).sum())
        if total >= SEGMENT_POSTINGS:
            yield index()
            total = 0
    if held:
        yield index()


def _finder(queries: Queries, corpus: Corpus, top: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The ``top`` documents for each query among those that one task reads."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries.names]
        for segment, ids in _segments(batches if queries.names else iter(()), queries, corpus):
            Search(segment, ids, queries, best, top).run()
        rows = [(*name, None if id == -NO_ID else -id, score) for name, found in zip(queries.names, best) for score, id in found]
        yield pd.DataFrame(rows, columns=["item_id", "item", "doc_id", "score"], dtype=object)

    return find


def search(
    docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0).

    Words are runs of letters and digits, A-Z in lower case; a null text has none.
    Scores are BM25 (k1 = 1.2 without the usual factor, b = 0.75) in whole numbers, and
    equal ones are ordered by id.  Document ids are whole numbers; documents
    without one come last among equals.  Repeated rows of ``docs`` are documents
    of their own, repeated rows of ``items`` one item.  Items without words, or
    whose words no document has, have no rows; so has an empty table.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession)
    counted = stored(count_words(docs, id_col, text_col), folder, "documents")
    corpus = counted.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    item_words = count_words(items.select(item_col, item_text_col).distinct(), item_col, item_text_col)
    named = item_words.select(F.col("id").alias("item_id"), F.xxhash64("words", "counts").alias("item"), F.inline(F.arrays_zip("words", "counts")).alias("word", "times"))
    asked = stored(named, folder, "items")
    words = asked.select("word").distinct()
    n_words, n_bytes = words.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("word")), F.lit(0))).first()
    if n_words + n_bytes < BROADCAST_BYTES:
        words = F.broadcast(words)
    seen = counted.select(F.explode("words").alias("word")).join(words, "word").groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    n_docs, total = corpus[0], corpus[1] or 0
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("docs") + 1))).cast("bigint")
    weighted = stored(asked.join(seen, "word").select("item_id", "item", "word", "times", weight.alias("weight")), folder, "weighted")

    found_schema = f"item_id {asked.schema['item_id'].dataType.simpleString()}, item bigint, doc_id bigint, score bigint"
    blocks = weighted.count() // BLOCK_WORDS + 1
    for block in range(blocks):
        part = weighted.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(blocks)) == block).toPandas()
        queries = _queries(part)
        counted.mapInPandas(_finder(queries, Corpus(n_docs, total), top), found_schema).write.mode("append").parquet(f"{folder}/found")
    found = spark.read.schema(found_schema).parquet(f"{folder}/found")
    order = W.partitionBy("item_id", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _queries(rows: pd.DataFrame) -> Queries:
    """Queries from rows of ``item_id``, ``item``, ``word``, ``times`` and ``weight``."""
    numbers, first = pd.factorize(rows["word"])[0], ~rows["word"].duplicated()
    names, words, times = [], [], []
    for _, own in rows.assign(number=numbers).groupby(["item_id", "item"], dropna=False, sort=False):
        name = own["item_id"].iloc[0]
        names.append((None if pd.isna(name) else name, int(own["item"].iloc[0])))
        words.append(own["number"].to_numpy(dtype=np.int64))
        times.append(own["times"].to_numpy(dtype=np.int64))
    return Queries(names, words, times, {word: i for i, word in enumerate(rows["word"][first])}, rows["weight"][first].to_numpy(dtype=np.int64))
