"""Read embedding columns as arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """``id, vector`` (doubles) of the rows whose vector is not empty and holds finite numbers only."""
    value = F.col(column).cast("array<double>")
    fine = F.forall(value, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return vectors.select(F.col(id_column).alias("id"), value.alias("vector")).where(fine & (F.size("vector") > 0))


def groups(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of a batch by the length of their vectors, with the vectors as a matrix."""
    for batch in batches:
        sizes = np.asarray(batch.column(column).value_lengths())
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            yield part, np.asarray(part.column(column).flatten(), np.float64).reshape(-1, int(size))
