"""Exact top-k search by inner product over sorted lists that are only read in order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonal.llm.common import Scratch
from tonal.llm.vectors import groups, usable

BLOCK = "block long, size int, ids binary, data binary"


def blocks(vectors: DataFrame, scale: int, rows: int) -> DataFrame:
    """Up to ``rows`` vectors of one length per row, as whole numbers ``floor(scale * x)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in groups(batches, 1):
            ids = np.asarray(part.column(0).cast(pa.int64()))
            whole = np.floor(scale * matrix)
            for start in range(0, len(ids), rows):
                piece = ids[start:start + rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(piece[0])]), pa.array([matrix.shape[1]], pa.int32()), pa.array([piece.tobytes()], pa.binary()),
                     pa.array([whole[start:start + rows].tobytes()], pa.binary())], names=["block", "size", "ids", "data"])

    return vectors.mapInArrow(run, BLOCK)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int):
    """``(query row, candidate row, score)`` of each query's ``k`` best candidates in a block, and ties.

    There is one list per dimension, sorted by value; a query reads it from the end that raises its
    score.  After each stretch, what a candidate has shown gives a sum, and what the lists can
    still give bounds it from both sides.  A query stops once ``k`` candidates are surely no worse
    than any other can become; only those that can still qualify are read to the end.
    """
    n, dims = data.shape
    order = np.sort(data, axis=0)
    rank = np.empty_like(data)
    np.put_along_axis(rank, np.argsort(data, axis=0, kind="stable"), np.arange(n, dtype=float)[:, None], axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    open_rows = np.arange(len(queries))
    found = []
    depth = max(k + 1, n // 8)
    while len(open_rows):
        depth = min(depth, n)
        high, low = rank >= n - depth, rank < depth  # what each list has shown from either end
        q_up, q_down = up[open_rows], down[open_rows]
        seen = (data * high) @ q_up.T + (data * low) @ q_down.T
        if depth < n:
            most = (~high * order[n - depth]) @ q_up.T + (~low * order[depth - 1]) @ q_down.T
            least = (~high * order[0]) @ q_up.T + (~low * order[-1]) @ q_down.T
        else:
            most = least = 0
        upper, lower = seen + most, seen + least
        own = ids[:, None] == query_ids[open_rows]
        upper[own] = lower[own] = -np.inf
        bar = np.partition(lower, max(0, n - k), axis=0)[max(0, n - k)]
        able = (upper >= bar) & ~own
        done = (able.sum(axis=0) <= 4 * k) if depth < n else np.ones(len(open_rows), bool)
        row, at = np.nonzero(able[:, done])
        which = open_rows[done][at]
        found.append((which, row, np.einsum("ij,ij->i", queries[which], data[row])))  # reads the rest of their lists
        open_rows = open_rows[~done]
        depth *= 4
    return [np.concatenate(x) for x in zip(*found)]


def top_matches(vectors: DataFrame, queries: DataFrame, scratch: Scratch, k: int = 20, scale: int = 64,
                id_column: str = "vec_id", column: str = "embedding", block_rows: int = 4096,
                query_rows: int = 512) -> DataFrame:
    """Each query's ``k`` best other vectors: ``query_id, rank`` (from 1), the id and ``score``.

    ``queries`` are rows of ``vectors``.  Components count as ``floor(scale * x)``, so scores are whole
    numbers and exact; ties go to the smaller id.  Vectors that are null, empty or hold null or
    non-finite components take no part; only vectors of equal length are compared.  Repeated ids
    are separate candidates, except that a query never matches its own id.  With fewer
    candidates than ``k`` all are returned.

    Blocks of queries meet blocks of candidates, and each meeting returns ``k`` rows per query.
    """
    stored = scratch.save(blocks(usable(vectors, id_column, column), scale, block_rows), "blocks").withColumn(
        "part", F.monotonically_increasing_id())
    parts = scratch.save(stored, "parts")
    asked = scratch.save(blocks(usable(queries, id_column, column), scale, query_rows), "queries")
    places = parts.groupBy("size").agg(F.collect_list("part").alias("parts"))  # one number per block
    meetings = (asked.join(places, "size").select(F.explode("parts").alias("part"), F.col("ids").alias("query_ids"),
                                                  F.col("data").alias("query_data"))
                .join(parts, "part").select("size", "query_ids", "query_data", "ids", "data")
                .repartition(F.xxhash64("query_ids", "ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, q_ids, q, ids, data = (c[row].as_py() for c in batch.columns)
                q_ids, ids = np.frombuffer(q_ids, np.int64), np.frombuffer(ids, np.int64)
                which, at, score = best_of_block(np.frombuffer(q).reshape(-1, size), q_ids, np.frombuffer(data).reshape(-1, size), ids, k)
                order = np.lexsort([ids[at], -score, which])
                which, at, score = which[order], at[order], score[order]
                keep = np.arange(len(which)) - np.searchsorted(which, which) < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[keep]) for x in (q_ids[which], ids[at], score.astype(np.int64))], names=["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (meetings.mapInArrow(run, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
