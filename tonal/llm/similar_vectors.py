"""Near-duplicate embeddings by cross-polytope hashing with multiprobe buckets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonal.llm.common import Scratch, components
from tonal.llm.vectors import groups, usable

TABLES, PROBES = 10, 4


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the number of columns is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
        x = x.reshape(len(x), n)
    return x / np.sqrt(n)


def bucket_codes(unit: np.ndarray) -> np.ndarray:
    """``TABLES * PROBES`` bucket numbers per unit vector.

    A table turns the vectors twice, by random signs and three Hadamard transforms each, and takes
    the nearest of the signed axes.  The pair of axes names the bucket.  Further probes replace
    an axis by the second nearest where that loses least.
    """
    size = 1 << max(1, int(unit.shape[1] - 1).bit_length())
    padded = np.zeros((len(unit), size))
    padded[:, :unit.shape[1]] = unit
    random = np.random.default_rng(size)
    rows = np.arange(len(unit))
    codes = []
    for table in range(TABLES):
        near = []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], size))
            both = np.hstack([turned, -turned])
            first = both.argmax(axis=1)
            top = both[rows, first]
            both[rows, first] = -np.inf
            second = both.argmax(axis=1)
            near.append((first, second, top - both[rows, second]))
        (a, a2, a_loss), (b, b2, b_loss) = near
        probes = np.stack([a * 2 * size + b, a2 * 2 * size + b, a * 2 * size + b2, a2 * 2 * size + b2], axis=1)
        loss = np.stack([np.zeros(len(unit)), a_loss, b_loss, a_loss + b_loss], axis=1)
        kept = np.take_along_axis(probes, loss.argsort(axis=1)[:, :PROBES], axis=1)
        codes.append(kept + table * 4 * size * size)
    return np.hstack(codes).astype(np.int64)


def local_groups(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row that the links reach from each of ``n`` rows."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, left, before[right])
        np.minimum.at(label, right, before[left])
        label = label[label]
        if (label == before).all():
            return label


def similar_vectors(vectors: DataFrame, scratch: Scratch, least: float = 0.95, id_column: str = "vec_id",
                    column: str = "embedding", block_rows: int = 1024) -> DataFrame:
    """Links between vectors whose cosine is at least ``least``, computed in double precision.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other vectors linked directly),
    ``component`` (the smallest id that links reach) and ``kept`` (whether it is that id).  Vectors
    that are null, empty, zero or hold null or non-finite components link with nothing, nor do
    vectors of different lengths.  Rows that repeat an id count as one vector.

    Every vector is posted in its bucket and the next nearest ones of each table.  A crowded bucket
    is split into blocks of about ``block_rows``, and every two blocks meet in a task of their own.  A pair that
    shares several buckets counts in the first one only.  Tasks return counts and, for the
    groups they see, one link per vector, never all pairs.
    """
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in groups(batches, 1):
            largest = np.abs(matrix).max(axis=1)
            fine = largest > 0
            matrix = matrix[fine] / largest[fine][:, None]
            unit = matrix / np.sqrt((matrix * matrix).sum(axis=1))[:, None]
            codes = np.sort(bucket_codes(unit), axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).filter(pa.array(fine)), pa.array([u.tobytes() for u in unit], pa.binary()),
                 pa.array(list(codes), pa.list_(pa.int64()))], names=["id", "unit", "codes"])

    plain = usable(vectors, id_column, column).dropDuplicates(["id"])
    posted = scratch.save(plain.mapInArrow(post, "id long, unit binary, codes array<long>"), "posted")
    entries = posted.select("id", F.length("unit").alias("size"), F.explode("codes").alias("code"))
    crowds = scratch.save(entries.groupBy("size", "code").agg(F.count("*").alias("n")).where("n > 1")
                          .select("size", "code", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")), "crowds")
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    spread = (entries.join(crowds, ["size", "code"]).withColumn("mine", mine)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "size", "code", "mine", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")))
    # small buckets share tasks; each meeting of two blocks of a crowded one is a group of its own
    shares = max(64, int(scratch.spark.conf.get("spark.sql.shuffle.partitions")) * 2)
    group = F.when((F.col("high") == 0), F.pmod(F.xxhash64("code"), F.lit(shares))).otherwise(F.xxhash64("code", "low", "high"))
    meetings = spread.withColumn("task", group).join(posted, "id")

    def link(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "ascending"), ("code", "ascending"), ("low", "ascending"), ("high", "ascending")])
        ids, mine = np.asarray(table["id"]), np.asarray(table["mine"])
        meeting = np.stack([np.asarray(table[c]) for c in ("size", "code", "low", "high")])
        starts = np.append(np.flatnonzero(np.append(True, (np.diff(meeting) != 0).any(axis=0))), len(ids))
        units, codes = table["unit"].combine_chunks(), table["codes"].combine_chunks()
        codes = np.asarray(codes.flatten()).reshape(len(ids), -1)
        lefts, rights = [], []
        for a, b in zip(starts[:-1], starts[1:]):
            unit = np.frombuffer(b"".join(units[a:b].to_pylist())).reshape(b - a, -1)
            near = np.triu(unit @ unit.T >= least - 1e-12, 1)
            if meeting[2, a] != meeting[3, a]:
                near &= mine[a:b, None] != mine[None, a:b]
            left, right = np.nonzero(near)
            exact = np.einsum("ij,ij->i", unit[left], unit[right]) >= least
            lefts.append(left[exact] + a)
            rights.append(right[exact] + a)
        left, right = np.concatenate(lefts), np.concatenate(rights)
        here = meeting[1][left]
        first = np.ones(len(left), bool)
        for start in range(0, len(left), 100_000):
            part = slice(start, start + 100_000)
            x, y = codes[left[part]], codes[right[part]]
            for table in range(TABLES):  # sorted codes keep a table's probes together
                probes = slice(table * PROBES, (table + 1) * PROBES)
                same = (x[:, probes, None] == y[:, None, probes]) & (x[:, probes, None] < here[part][:, None, None])
                first[part] &= ~same.any(axis=(1, 2))
        left, right = left[first], right[first]
        names, row = np.unique(ids, return_inverse=True)
        counts = np.bincount(row[left], minlength=len(names)) + np.bincount(row[right], minlength=len(names))
        root = names[local_groups(len(names), row[left], row[right])]
        some = counts > 0
        return pa.table({"id": names[some], "links": counts[some], "root": root[some]})

    found = scratch.save(meetings.groupBy("task").applyInArrow(link, "id long, links long, root long"), "found")
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    joined = counts.join(components(scratch, found.select(F.col("id").alias("a"), F.col("root").alias("b"))), "id")
    own = F.col(id_column)
    return vectors.select(own).join(joined, own == F.col("id"), "left").select(
        own, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", own).alias("component"),
        (F.coalesce("component", own) == own).alias("kept"))
