"""Clusters vectors around centroids, comparing only vectors that may have changed sides.

Vectors stay in blocks where they were read.  Each block keeps one heap of its
vectors for each cluster, ordered by gap: how much nearer the own centroid is
than the next one.  A move of the centroids shrinks all gaps of a cluster by at
most the same length, so those lengths are added up once for each cluster, and a
vector is taken from the heap, and compared with every centroid again, only when
the sum has used up its gap.  All else is exact arithmetic on whole numbers:
results depend neither on the order of the rows nor on how they are spread.

The driver sees only the centroids and the sums that they are made of.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import run_folder, stored

BLOCK_VECTORS = 512


def _whole_numbers(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """``id`` and ``vector`` (whole numbers, floor of ``scale`` times each component) of the vectors that can be compared.

    Vectors of another length or with a null or non-finite component are left
    out, and so are those with a component so large (over 10^5 for 64
    components) that squared distances exceed 64 bits.
    """
    largest = isqrt((1 << 63) // dims) // 2 / scale
    vector = F.col(vector_col)
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < largest, F.lit(False)))
    # A conditional, because the optimizer may run a cast before a filter.
    numbers = F.when((F.size(vector) == dims) & fine, _whole_numbers(vector, scale))
    return df.select(F.col(id_col).alias("id"), numbers.alias("vector")).where(F.col("vector").isNotNull())


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest digests of ``seed:id``; equal ids are ordered by their components."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = vectors.select(digest.alias("digest"), "vector").orderBy(F.col("digest").asc_nulls_last(), "vector").limit(k)
    return np.array([row["vector"] for row in chosen.collect()], dtype=np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one column for each centroid."""
    found = np.empty((len(vectors), len(centroids)), dtype=np.int64)
    for i, centroid in enumerate(centroids):
        apart = vectors - centroid
        found[:, i] = np.einsum("ij,ij->i", apart, apart)
    return found


class Block:
    """Vectors with their clusters, heaps and sums.

    The heaps lie one after the other in ``heap`` (rows) and ``expiry`` (when the
    row's gap is used up), each in ascending order, which is an order that a heap
    may have; what has expired is then the beginning of each.
    """

    FIELDS = {"vectors": "<i4", "cluster": "<i4", "heap": "<i4", "expiry": "<f8", "heap_sizes": "<i4"}

    def __init__(self, vectors: np.ndarray, k: int) -> None:
        n = len(vectors)
        self.vectors, self.cluster = vectors, np.zeros(n, dtype=np.int32)
        self.heap, self.expiry = np.arange(n, dtype=np.int32), np.full(n, -np.inf)
        self.heap_sizes = np.array([n] + [0] * (k - 1), dtype=np.int32)
        self.totals = np.zeros((k, vectors.shape[1] + 1), dtype=np.int64)
        self.totals[0] = [*vectors.sum(axis=0), n]

    def assign(self, centroids: np.ndarray, drift: np.ndarray) -> None:
        """Compare the vectors whose gaps are used up with all centroids."""
        ends = np.cumsum(self.heap_sizes)
        starts = ends - self.heap_sizes
        cuts = [a + np.searchsorted(self.expiry[a:b], used, side="right") for a, b, used in zip(starts, ends, drift)]
        popped = np.concatenate([self.heap[a:cut] for a, cut in zip(starts, cuts)])
        if not len(popped):
            return
        vectors, before = self.vectors[popped], self.cluster[popped]
        distances = squared_distances(vectors, centroids)
        nearest = distances.argmin(axis=1).astype(np.int32)
        changed = nearest != before
        if changed.any():
            counted = np.column_stack([vectors[changed], np.ones(changed.sum(), dtype=np.int64)])
            np.subtract.at(self.totals, before[changed], counted)
            np.add.at(self.totals, nearest[changed], counted)
        self.cluster[popped] = nearest
        if len(centroids) > 1:
            own, other = np.sqrt(np.partition(distances, 1, axis=1)[:, :2].astype(float)).T
            # Rounding must never make a gap longer than it is.
            expiry = other - own + drift[nearest] - 1e-9 * (other + own + drift[nearest] + 1)
        else:
            expiry = np.full(len(popped), np.inf)
        heaps, expiries = [], []
        for i, (cut, end) in enumerate(zip(cuts, ends)):
            came = nearest == i
            heap, due = np.r_[self.heap[cut:end], popped[came]], np.r_[self.expiry[cut:end], expiry[came]]
            order = np.argsort(due, kind="stable")
            heaps.append(heap[order])
            expiries.append(due[order])
        self.heap, self.expiry = np.concatenate(heaps), np.concatenate(expiries)
        self.heap_sizes = np.array([len(heap) for heap in heaps], dtype=np.int32)


def _read_blocks(batch: pa.RecordBatch, k: int, dims: int) -> Iterator[Block]:
    columns = {name: batch.column(name) for name in (*Block.FIELDS, "totals")}
    for row in range(batch.num_rows):
        block = Block.__new__(Block)
        for name, dtype in Block.FIELDS.items():
            setattr(block, name, np.frombuffer(columns[name][row].as_buffer(), dtype=dtype).copy())
        block.vectors = block.vectors.astype(np.int64).reshape(-1, dims)
        block.totals = columns["totals"][row].values.to_numpy().reshape(k, dims + 1).copy()
        yield block


def _written(block: Block, ids: pa.Array) -> pa.RecordBatch:
    arrays = {"ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)}
    arrays |= {name: pa.array([getattr(block, name).astype(dtype).tobytes()], pa.binary()) for name, dtype in Block.FIELDS.items()}
    arrays["totals"] = pa.array([block.totals.ravel()], pa.list_(pa.int64()))
    return pa.RecordBatch.from_pydict(arrays)


def _start(k: int, dims: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Vectors to blocks in which every vector is due for comparison."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)
                yield _written(Block(vectors, k), part.column("id"))

    return run


def _step(centroids: np.ndarray, drift: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks with every vector in the cluster of its nearest centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(_read_blocks(batch, *centroids.shape)):
                block.assign(centroids, drift)
                yield _written(block, batch.column("ids")[row].values)

    return run


def _results(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each vector of the blocks: id, cluster and squared distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(_read_blocks(batch, *centroids.shape)):
                apart = block.vectors - centroids[block.cluster]
                distance = np.einsum("ij,ij->i", apart, apart)
                yield pa.RecordBatch.from_pydict({"id": batch.column("ids")[row].values, "cluster": pa.array(block.cluster), "distance": pa.array(distance)})

    return run


def next_centroids(centroids: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Means of the clusters, rounded down; empty clusters keep their centroid.  ``totals`` ends with the counts."""
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def _moved(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each cluster, by how much its vectors' gaps have shrunk at most."""
    moves = np.sqrt(((after - before).astype(float) ** 2).sum(axis=1))
    others = [np.delete(moves, i).max(initial=0.0) for i in range(len(moves))]
    return (moves + others) * (1 + 1e-9)


def cluster_vectors(
    df: DataFrame, k: int = 8, iterations: int = 10, seed: int = 3, dims: int = 64, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """The cluster of each usable vector (see ``usable_vectors``) after ``iterations`` moves of ``k`` centroids.

    Columns: the id under its own name, ``cluster`` (from 0; of equally near
    centroids the first), ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), ``centroid`` (whole numbers).
    The centroids start at the vectors that ``first_centroids`` picks.  Repeated
    rows each count and each come back.  With fewer usable vectors than ``k``
    there are as many centroids as vectors; without any, the result is empty.
    """
    vectors = usable_vectors(df, id_col, vector_col, dims, scale)
    centroids = first_centroids(vectors, k, seed)
    id_type = vectors.schema["id"].dataType.simpleString()
    result = f"id {id_type}, cluster int, distance bigint"
    if not len(centroids):
        found, inertia = vectors.sparkSession.createDataFrame([], result), []
    else:
        k, drift = len(centroids), np.zeros(len(centroids))
        schema = f"ids array<{id_type}>, {', '.join(f'{name} binary' for name in Block.FIELDS)}, totals array<bigint>"
        blocks = vectors.mapInArrow(_start(k, dims), schema)
        held: list[DataFrame] = []
        for turn in range(iterations + 1):
            # Blocks never leave their partition: a lost one is made again from its own part of the input.
            blocks = blocks.mapInArrow(_step(centroids, drift), schema).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(blocks)
            if turn == iterations:
                break
            sums = blocks.select(F.posexplode("totals").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect()
            totals = np.zeros(k * (dims + 1), dtype=np.int64)
            totals[[row["at"] for row in sums]] = [row["value"] for row in sums]
            after = next_centroids(centroids, totals.reshape(k, dims + 1))
            for old in held[:-1]:
                old.unpersist()
            held = held[-1:]
            if (after == centroids).all():
                break
            drift, centroids = drift + _moved(centroids, after), after
        found = stored(blocks.mapInArrow(_results(centroids), result), run_folder(vectors.sparkSession), "clusters")
        for old in held:
            old.unpersist()
        inertia = found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()
    by_cluster = {row["cluster"]: row["total"] for row in inertia}
    about = F.array(*[F.struct(F.lit(by_cluster.get(i, 0)).cast("bigint").alias("inertia"), F.array(*[F.lit(int(x)) for x in c]).cast("array<bigint>").alias("centroid")) for i, c in enumerate(centroids)])
    if not len(centroids):
        about = F.array().cast("array<struct<inertia: bigint, centroid: array<bigint>>>")
    own = F.get(about, F.col("cluster"))
    return found.select(
        F.col("id").alias(id_col),
        "cluster",
        "distance",
        own["inertia"].alias("cluster_inertia"),
        F.lit(sum(by_cluster.values())).cast("bigint").alias("inertia"),
        own["centroid"].alias("centroid"),
    )
