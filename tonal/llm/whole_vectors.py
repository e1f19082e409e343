"""Vectors as rows of whole numbers, one table row per vector, with exact distances and sums."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonal.llm.vectors import groups, usable

#: Whole components stay below this size, so that squared distances of up to 8192 components fit in 64 bits.
LIMIT = 1 << 24


def whole_vectors(vectors: DataFrame, scale: int, size: int, id_column: str, column: str, *keep: str) -> DataFrame:
    """``id, vector`` and the columns ``keep`` of the rows with ``size`` finite components.

    A component ``x`` becomes ``floor(scale * x)``, packed as little-endian 32-bit numbers.  Rows with a component
    of ``LIMIT / scale`` or more in size are left out like those with non-finite ones.
    """
    with_keep = vectors.select(F.struct(F.col(id_column).alias("id"), *keep).alias("row"), column)
    plain = usable(with_keep, "row", column).where(
        (F.size("vector") == size) & F.forall("vector", lambda x: F.abs(x) < LIMIT / scale))

    def pack(batches):
        for part, matrix in groups(batches, 1):
            yield pa.RecordBatch.from_arrays([part.column(0), packed(np.floor(matrix * scale).astype("<i4"))], names=["row", "vector"])

    return (plain.mapInArrow(pack, f"row {plain.schema['id'].dataType.simpleString()}, vector binary")
            .select("row.*", "vector"))


def packed(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    width = matrix.shape[1] * matrix.itemsize
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(matrix))])


def unpacked(column: pa.Array, kind: str, width: int) -> np.ndarray:
    """The matrix behind a column made by :func:`packed`."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows to centres: in floating point where no sum can lose a digit."""
    peak = int(max(np.abs(rows).max(initial=0), np.abs(centres).max(initial=0)))
    kind = np.float64 if 4 * rows.shape[1] * peak * peak < 1 << 53 else np.int64
    rows, centres = rows.astype(kind), centres.astype(kind)
    return ((rows * rows).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres * centres).sum(axis=1)).astype(np.int64)


def added_up(table: DataFrame, column: str, size: int) -> np.ndarray:
    """Elementwise sums of an array column with ``size`` elements, as unbounded whole numbers."""
    sums = (table.where(F.col(column).isNotNull()).select(F.posexplode(column).alias("place", "n"))
            .groupBy("place").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).where("n <> 0"))
    total = np.zeros(size, object)
    for place, n in sums.collect():
        total[place] = int(n)
    return total


def moved_centres(centres: np.ndarray, sums: np.ndarray, counts: Iterable[int]) -> np.ndarray:
    """The floor of each centre's mean; a centre without members stays."""
    return np.array([[int(s) // int(n) for s in row] if n else old for old, row, n in zip(centres, sums, counts)],
                    np.int64).reshape(centres.shape)
