"""Centroid clusters with exact results, rescanning only vectors whose bounds have run out."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonal.llm.common import Scratch
from tonal.llm.whole_vectors import added_up, moved_centres, squared_distances, unpacked, whole_vectors

#: Guards the bounds, which are kept in floating point, against rounding.
MARGIN = 1e-9


def rescan(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row (ties: the smaller number), and how much farther the next one is."""
    far = squared_distances(rows, centroids)
    nearest = far.argmin(axis=1)
    if len(centroids) == 1:
        return nearest, np.full(len(rows), np.inf)
    two = np.sqrt(np.partition(far, 1, axis=1)[:, :2].astype(np.float64))
    return nearest, two[:, 1] - two[:, 0]


def expired(cluster: np.ndarray, until: np.ndarray, drift: np.ndarray) -> list[int]:
    """The rows whose bound has run out: each cluster's heap gives them up first."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in drift]
    for row, (c, key) in enumerate(zip(cluster.tolist(), until.tolist())):
        heaps[c].append((key, row))
    out = []
    for heap, gone in zip(heaps, drift.tolist()):
        heapq.heapify(heap)
        while heap and heap[0][0] <= gone + MARGIN * (1 + gone):
            out.append(heapq.heappop(heap)[1])
    return out


def assign(table: DataFrame, centroids: np.ndarray, drift: np.ndarray, first: bool) -> DataFrame:
    """Give every vector its nearest centroid.

    ``until`` is a vector's gap between its nearest and next centroid plus its cluster's drift at that time: while
    the cluster's drift stays below it, no other centroid can have come nearer.  A task's last row holds in ``change``
    what its moved vectors add to each cluster's sums and count.
    """
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((k, size + 1), np.int64)
        schema = None
        for batch in batches:
            rows = unpacked(batch.column("vector"), "<i4", size)
            if first:
                cluster, until = np.zeros(len(rows), np.int64), np.zeros(len(rows))
                due = np.arange(len(rows))
            else:
                cluster, until = np.array(batch.column("cluster"), np.int64), np.array(batch.column("until"))
                due = np.array(expired(cluster, until, drift), np.int64)
            if len(due):
                nearest, gap = rescan(rows[due], centroids)
                moved = due if first else due[nearest != cluster[due]]
                ones = np.hstack([rows[moved].astype(np.int64), np.ones((len(moved), 1), np.int64)])
                if not first:
                    np.subtract.at(change, cluster[moved], ones)
                cluster[due], until[due] = nearest, gap + drift[nearest]
                np.add.at(change, cluster[moved], ones)
            distance = ((rows - centroids[cluster]) ** 2).sum(axis=1)
            out = pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(cluster, pa.int32()), pa.array(until), pa.array(distance),
                 pa.nulls(len(rows), pa.list_(pa.int64()))], names=["id", "vector", "cluster", "until", "distance", "change"])
            schema = out.schema
            yield out
        if schema is not None:
            yield pa.RecordBatch.from_arrays([pa.nulls(1, f.type) for f in schema][:-1]
                                             + [pa.array([change.ravel()], pa.list_(pa.int64()))], schema=schema)

    kind = table.schema["id"].dataType.simpleString()
    return table.mapInArrow(run, f"id {kind}, vector binary, cluster int, until double, distance long, change array<long>")


def cluster_vectors(vectors: DataFrame, scratch: Scratch, k: int = 16, rounds: int = 3, scale: int = 64, size: int = 64,
                    seed: int = 1, id_column: str = "vec_id", column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Cluster all vectors around ``k`` centroids in whole numbers, so that reruns agree to the last digit.

    Vectors with exactly ``size`` finite components take part; others are left out (see
    :func:`tonal.llm.whole_vectors.whole_vectors` for very large ones).  Centroids start as the vectors whose
    ``seed:id`` has the smallest SHA-256.  Each of ``rounds`` rounds assigns every vector to its nearest centroid (ties:
    the smaller number) and moves each centroid to the floor of its vectors' mean; then vectors are assigned
    once more.  Returns ``id, cluster, distance`` (squared) per vector, and the final centroids.

    Moving centroids narrow the gap between a vector's nearest and next centroid by no more than their drift.
    A heap for each cluster, kept over a batch of rows, gives up the vectors whose gap may have closed; only those are
    compared with the centroids again.  State is one table row per vector, stored after each pass, and only ``k`` sums come
    to the driver.  Fewer vectors than ``k`` give fewer centroids; an empty table gives none.  Repeated ids count as
    separate vectors.
    """
    table = scratch.save(whole_vectors(vectors, scale, size, id_column, column), "whole")
    start = table.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "vector").limit(k)
    centroids = np.array([np.frombuffer(r.vector, "<i4") for r in start.select("vector").collect()], np.int64).reshape(-1, size)
    if not len(centroids):
        return table.selectExpr("id", "0 as cluster", "0L as distance"), centroids
    drift = np.zeros(len(centroids))
    sums = np.zeros((len(centroids), size + 1), object)
    for turn in range(rounds + 1):
        before, table = table, scratch.save(assign(table, centroids, drift, first=turn == 0), "assigned")
        scratch.drop(before)
        if turn < rounds:
            sums += added_up(table, "change", sums.size).reshape(sums.shape)
            after = moved_centres(centroids, sums[:, :-1], sums[:, -1])
            step = np.sqrt(((after - centroids) ** 2).sum(axis=1).astype(np.float64))
            others = np.array([np.delete(step, c).max(initial=0) for c in range(len(step))])
            drift, centroids = drift + step + others, after
        table = table.where("change is null")
    return table.select("id", "cluster", "distance"), centroids
