"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonal.llm.common import Scratch
from tonal.llm.whole_vectors import added_up, moved_centres, packed, squared_distances, unpacked, whole_vectors


class Balls:
    """The entries of one codebook, each with the other entries in order of distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        far = squared_distances(entries, entries)
        np.fill_diagonal(far, -1)
        self.near = np.argsort(far, axis=1, kind="stable")[:, 1:]
        self.far = np.take_along_axis(far, self.near, axis=1)

    def nearest(self, parts: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part (ties: the lower number) and its squared distance, given its last entry.

        An entry and its parts form a ball.  Only entries within twice its radius are neighbours.  Parts closer to
        their entry than half the way to the first neighbour are its stable core and keep it.  The others lie in rings
        between the half ways to one neighbour and the next, and meet only the neighbours inside their ring.
        """
        distance = ((parts - self.entries[entry]) ** 2).sum(axis=1)
        order = np.argsort(entry, kind="stable")
        starts = np.searchsorted(entry[order], np.arange(len(self.entries) + 1))
        rivals = np.zeros(len(parts), np.int64)
        for ball, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            if a < b:
                members = order[a:b]
                reach = 4 * distance[members]
                neighbours = self.far[ball, :np.searchsorted(self.far[ball], reach.max(), "right")]
                rivals[members] = np.searchsorted(neighbours, reach, "right")
        ring = np.flatnonzero(rivals)
        best = entry.copy()
        if len(ring):
            n = rivals[ring]
            first = np.cumsum(n) - n
            row = np.repeat(ring, n)
            rival = self.near[entry[row], np.arange(len(row)) - np.repeat(first, n)]
            count = len(self.entries)
            key = ((parts[row] - self.entries[rival]) ** 2).sum(axis=1) * count + rival
            found = np.minimum(np.minimum.reduceat(key, first), distance[ring] * count + entry[ring])
            best[ring], distance[ring] = found % count, found // count
        return best, distance


def encode(table: DataFrame, books: np.ndarray, first: bool) -> DataFrame:
    """Give every part its nearest entry.  A task's last row holds each entry's sums and count in ``sums``."""
    n_parts, count, width = books.shape
    kept = [c for c in table.columns if c not in ("vector", "code", "error", "sums")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balls = [Balls(book) for book in books]
        sums = np.zeros((n_parts, count, width + 1), np.int64)
        schema = None
        for batch in batches:
            rows = unpacked(batch.column("vector"), "<i4", n_parts * width).astype(np.int64)
            last = None if first else unpacked(batch.column("code"), "u1", n_parts)
            code, error = np.zeros((len(rows), n_parts), "u1"), np.zeros(len(rows), np.int64)
            for p, ball in enumerate(balls):
                parts = rows[:, p * width:(p + 1) * width]
                if first:
                    far = squared_distances(parts, ball.entries)
                    entry, distance = far.argmin(axis=1), far.min(axis=1)
                else:
                    entry, distance = ball.nearest(parts, last[:, p].astype(np.int64))
                code[:, p] = entry
                error += distance
                for c in range(width):  # exact: sums of one batch stay far below 2**53
                    sums[p, :, c] += np.bincount(entry, parts[:, c], count).astype(np.int64)
                sums[p, :, width] += np.bincount(entry, minlength=count)
            out = pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), batch.column("vector"), packed(code), pa.array(error),
                 pa.nulls(len(rows), pa.list_(pa.int64()))], names=[*kept, "vector", "code", "error", "sums"])
            schema = out.schema
            yield out
        if schema is not None:
            yield pa.RecordBatch.from_arrays([pa.nulls(1, f.type) for f in schema][:-1]
                                             + [pa.array([sums.ravel()], pa.list_(pa.int64()))], schema=schema)

    kinds = ", ".join(f"`{c}` {table.schema[c].dataType.simpleString()}" for c in kept)
    return table.mapInArrow(run, f"{kinds}, vector binary, code binary, error long, sums array<long>")


def encode_vectors(vectors: DataFrame, scratch: Scratch, n_parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                   id_column: str = "vec_id", column: str = "embedding", keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Compress all vectors to ``n_parts`` bytes each, with codebooks learned from all of them.

    A vector is cut into equal consecutive parts, and each part position has a codebook of up to 256 entries.  It starts
    as that part of the smallest ids.  Each of ``rounds`` rounds gives every part its nearest entry (ties: the lower
    number) and moves each entry to the floor of its parts' mean; then parts are assigned once more.  All numbers are
    whole, so reruns agree to the last digit.  Returns ``id``, the columns ``keep``, ``code`` (an entry number for each
    part) and ``error`` (squared distances, summed) per vector, and the final codebooks.

    All vectors must have the length of the first usable one, a multiple of ``n_parts``.  Rows of another length are left
    out like null vectors and those with non-finite components.  Fewer vectors than ``entries`` give smaller codebooks; an
    empty table gives none.  Repeated ids count as separate vectors.
    """
    usable_sizes = vectors.where(F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
                                 & (F.size(column) > 0) & (F.size(column) % n_parts == 0))
    sized = usable_sizes.agg(F.min_by(F.size(column), F.struct(id_column, F.size(column)))).first()[0] or n_parts
    table = scratch.save(whole_vectors(vectors, scale, sized, id_column, column, *keep), "whole")
    start = table.orderBy("id", "vector").limit(entries).select("vector").collect()
    books = np.array([np.frombuffer(r.vector, "<i4") for r in start], np.int64).reshape(len(start), n_parts, sized // n_parts).transpose(1, 0, 2)
    if not start:
        return table.select("id", *keep, F.col("vector").alias("code"), F.lit(0).cast("long").alias("error")), books
    for turn in range(rounds + 1):
        before, table = table, scratch.save(encode(table, books, first=turn == 0), "coded")
        scratch.drop(before)
        if turn < rounds:
            shape = (*books.shape[:2], books.shape[2] + 1)
            sums = added_up(table, "sums", int(np.prod(shape))).reshape(shape)
            books = np.array([moved_centres(book, s[:, :-1], s[:, -1]) for book, s in zip(books, sums)])
        table = table.where("sums is null")
    return table.select("id", *keep, "code", "error"), books
