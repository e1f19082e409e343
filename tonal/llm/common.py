"""Helpers shared by the training-data operators: stored tables, texts as byte arrays, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.session import run_dir, ship_package

#: One word: everything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Code of a byte after lower-casing A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Whether a byte is ASCII white space (space, tab to carriage return).
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

ODD = np.uint64(0x9E3779B97F4A7C15)


class Scratch:
    """Tables that one run writes to the shared folder, so that a lost executor costs only
    the tasks since the last written table."""

    def __init__(self, spark: SparkSession, label: str):
        ship_package(spark)
        self.spark = spark
        self.folder = run_dir(spark, label)
        self.made: list[str] = []
        self.count = 0

    def save(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count:03}-{name}"
        clean = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = self.spark.conf.get(clean)
        self.spark.conf.set(clean, "true")  # the written table replaces the shuffles behind it
        try:
            df.write.options(**options).parquet(path)
        finally:
            self.spark.conf.set(clean, before)
        self.made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df: DataFrame) -> None:
        """Delete a table that this run saved and no longer reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        files = df.inputFiles()
        for path in [p for p in self.made if any(f"{p.split(':')[-1].lstrip('/')}/" in f for f in files)]:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
            self.made.remove(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; null is the empty text."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd multiplier modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int = 0x2545F4914F6CDD1D):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, step in (("up", self.base), ("down", self.inverse)):
                powers = np.full(size, step, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up, self.down


POWERS = Powers()


def prefix_codes(data: np.ndarray, powers: Powers = POWERS) -> np.ndarray:
    """``sums`` such that bytes ``a:b`` have the code ``(sums[b] - sums[a]) * down[a]``."""
    up, _ = powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return sums


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of one text."""
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = ~BLANK[data]
    turns = np.diff(solid)
    return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)


def word_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code of each word of one text, in order."""
    start, end = words(data)
    sums = prefix_codes(data)
    _, down = POWERS.reach(len(data) + 1)
    return mix((sums[end] - sums[start]) * down[start])


def between_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The links ``(a, b)`` between different labels ``(id, component)``, with each end replaced by its label."""
    for side in "ab":
        links = links.join(labels.select(F.col("id").alias(side), F.col("component").alias(f"to_{side}")), side)
    return links.where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct()


def components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: one row ``(id, component)`` per linked
    id, ``component`` being the smallest id that links reach.

    Each round points every id at its smallest neighbour and follows these pointers to their
    ends.  Ids with the same end are merged, and only links between merged ids are left for the
    next round, so most links are read once.  Two rounds at least halve the ids.  Tables are
    stored after each step, so nothing is collected and lost executors repeat one step at most.
    """
    links = scratch.save(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    rounds = []
    while not rounds or not links.isEmpty():
        both = links.select(F.col("a").alias("id"), "b").union(links.select("b", "a"))
        labels = scratch.save(both.groupBy("id").agg(F.min("b").alias("low"))
                              .select("id", F.least("id", "low").alias("component")), "labels")
        changed = True
        while changed:
            jump = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
            after = scratch.save(labels.join(jump, "component").select(
                "id", F.col("further").alias("component"), F.col("component").alias("old")), "labels")
            changed = not after.where("component <> old").isEmpty()
            scratch.drop(labels)
            labels = after.select("id", "component")
        rounds.append(labels)
        links = scratch.save(between_labels(links, labels), "edges")
    found = rounds.pop()
    while rounds:
        found = (rounds.pop().join(found.select(F.col("id").alias("component"), F.col("component").alias("further")), "component", "left")
                 .select("id", F.coalesce("further", "component").alias("component")))
    return found
