"""Exact k-means over integer vectors that rescans only vectors which may have moved.

A vector stays in its cluster for as long as its centroid is surely the nearest.
The gap between the second nearest centroid and its own shrinks by what the two
may have drifted. Per cluster, the vectors wait in a heap ordered by the summed
drift at which their gap is used up. A round pops those whose time has come,
measures them exactly and puts them back; all others are not looked at.

The vectors are packed into blocks and written once, bucketed by block, so that
each round only moves the heaps, and only sums of vectors that changed cluster
are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import new_run

#: Components must be under this once scaled, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: What rounding can add to a gap, relative to the distances it is made of.
_SLACK = 1e-9

_POINTS = "ids binary, points binary"
_STATE = "block long, clusters binary, waiting binary, expires binary, change array<long>"
_FOUND = "vec_id long, cluster int, distance long"


def _measured(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of every point to every centroid, as exact integers."""
    found = np.empty((len(points), len(centroids)), np.int64)
    for i, centroid in enumerate(centroids):
        apart = points - centroid
        found[:, i] = np.einsum("ij,ij->i", apart, apart)
    return found


class Heaps:
    """The cluster of each vector of a block, and a heap of (drift at which it expires, vector) per cluster."""

    def __init__(self, clusters: np.ndarray, heaps: list[list[tuple[float, int]]]):
        self.clusters, self.heaps = clusters, heaps

    @classmethod
    def new(cls, size: int, k: int) -> Heaps:
        """All vectors wait to be measured for the first time."""
        return cls(np.full(size, -1, np.int32), [[(-np.inf, i) for i in range(size)], *([] for _ in range(k - 1))])

    @classmethod
    def unpack(cls, clusters: bytes, waiting: bytes, expires: bytes, k: int) -> Heaps:
        own = np.frombuffer(clusters, np.int32).copy()
        entries = list(zip(np.frombuffer(expires).tolist(), np.frombuffer(waiting, np.int32).tolist(), strict=True))
        ends = np.cumsum(np.bincount(own, minlength=k)).tolist()
        return cls(own, [entries[a:b] for a, b in zip([0, *ends], ends, strict=False)])

    def pack(self) -> tuple[bytes, bytes, bytes]:
        entries = [entry for heap in self.heaps for entry in heap]
        return self.clusters.tobytes(), np.array([i for _, i in entries], np.int32).tobytes(), np.array([e for e, _ in entries], np.float64).tobytes()

    def reassign(self, points: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Measure the vectors whose gap is used up; per cluster, what that adds to its sum and count."""
        due = []
        for heap, limit in zip(self.heaps, drift.tolist(), strict=True):
            while heap and heap[0][0] <= limit:
                due.append(heappop(heap)[1])
        change = np.zeros((len(centroids), points.shape[1] + 1), np.int64)
        if not due:
            return change
        rows = np.array(due)
        squares = _measured(points[rows], centroids)
        nearest = squares.argmin(1)  # the first of equals
        own = np.sqrt(squares[np.arange(len(rows)), nearest])
        squares[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
        other = np.sqrt(squares.min(1)) if len(centroids) > 1 else np.full(len(rows), np.inf)
        expires = drift[nearest] + (other - own) - _SLACK * (own + np.where(np.isinf(other), 0, other) + drift[nearest] + 1)
        for entry, cluster in zip(zip(expires.tolist(), due, strict=True), nearest.tolist(), strict=True):
            heappush(self.heaps[cluster], entry)
        moved = self.clusters[rows] != nearest
        counted = np.concatenate([points[rows[moved]], np.ones((moved.sum(), 1), np.int64)], 1)
        np.add.at(change, nearest[moved], counted)
        before = self.clusters[rows[moved]]
        np.subtract.at(change, before[before >= 0], counted[before >= 0])
        self.clusters[rows] = nearest
        return change


def _usable(vectors: DataFrame, components: int) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where("vec_id is not null").where((F.size("embedding") == components) & finite)


def _whole(numbers: np.ndarray, scale: int) -> np.ndarray:
    points = np.floor(numbers * scale)
    if np.abs(points).max(initial=0) >= LARGEST:
        raise ValueError(f"components must be under {LARGEST / scale}")
    return points.astype(np.int64)


def _packed(vectors: DataFrame, scale: int) -> DataFrame:
    """The vectors as integers, packed with their ids in blocks of one Arrow batch."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _whole(batch["embedding"].flatten().to_numpy(zero_copy_only=False), scale)
                yield pa.record_batch([[batch["vec_id"].to_numpy().tobytes()], [points.astype(np.int32).tobytes()]], names=["ids", "points"])

    return vectors.mapInArrow(pack, _POINTS).withColumn("block", F.monotonically_increasing_id())


def _unpacked(batches: Iterator[pa.RecordBatch], components: int) -> Iterator[tuple[dict, np.ndarray]]:
    """Each block's row with its points."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i].as_py() for name in batch.schema.names}
            yield row, np.frombuffer(row["points"], np.int32).reshape(-1, components).astype(np.int64)


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, components: int = 64, scale: int = 1024, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """The cluster of every vector after ``rounds`` rounds of k-means, and the centroids.

    ``vectors`` has an integer ``vec_id`` and ``embedding``, an array of numbers;
    other columns are ignored. Only vectors of exactly ``components`` numbers, none
    null or infinite, take part; so do repeated ones, each for itself. Rows without
    an id are left out, as nothing could name them. Numbers become
    ``floor(scale * x)``, so all distances and means are exact.

    The ``k`` vectors whose ``seed`` and id have the smallest SHA-256 are the first
    centroids (fewer, if there are fewer vectors). Each round gives every vector to
    its nearest centroid, the first of equally near ones, and then moves each
    centroid to the rounded-down mean of its vectors; one without vectors stays.
    Returns ``vec_id``, ``cluster`` and ``distance`` (squared), measured after the
    last move. Without vectors, both results are empty.
    """
    spark = vectors.sparkSession
    run = new_run(spark, "clusters")
    usable = _usable(vectors, components)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = usable.select(order.alias("order"), "embedding").orderBy("order", "embedding").limit(k).collect()
    if not starts:
        return spark.createDataFrame([], _FOUND), []
    centroids = _whole(np.array([r.embedding for r in starts]), scale)
    k = len(centroids)
    drift, totals = np.zeros(k), np.zeros((k, components + 1), np.int64)

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _packed(usable, scale).write.bucketBy(buckets, "block").saveAsTable(run.table("points"))
    blocks = spark.table(run.table("points"))

    def moved(known: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
        def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, points in _unpacked(batches, components):
                heaps = Heaps.unpack(row["clusters"], row["waiting"], row["expires"], k) if "clusters" in row else Heaps.new(len(points), k)
                change = heaps.reassign(points, centroids, drift)
                yield pa.record_batch([[row["block"]], *([x] for x in heaps.pack()), pa.array([change.ravel()], pa.list_(pa.int64()))], names=["block", "clusters", "waiting", "expires", "change"])

        return known.mapInArrow(reassign, _STATE)

    known = blocks
    for number in range(rounds + 1):
        folder = run.folder(f"heaps-{number}")
        moved(known, centroids, drift).write.parquet(folder)
        state = spark.read.schema(_STATE).parquet(folder)
        known = blocks.join(state.drop("change"), "block")
        if number == rounds:
            break
        changes = state.select(F.posexplode("change").alias("place", "change")).groupBy("place").agg(F.sum("change").alias("change"))
        for r in changes.collect():  # one row for each cluster and component
            totals.flat[r.place] += r.change
        counts = totals[:, -1:]
        means = np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)
        way = np.sqrt(((means - centroids) ** 2).sum(1))
        centroids, drift = means, drift + way + [np.delete(way, i).max(initial=0) for i in range(k)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, points in _unpacked(batches, components):
            own = np.frombuffer(row["clusters"], np.int32)
            apart = points - centroids[own]
            yield pa.record_batch([np.frombuffer(row["ids"], np.int64), own, np.einsum("ij,ij->i", apart, apart)], names=["vec_id", "cluster", "distance"])

    return known.mapInArrow(measure, _FOUND), centroids.tolist()
