"""Small building blocks shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: list, order: list[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``.

    ``row_number() = 1`` directly above the window lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so a hot key (a rolling live-blog link
    sighted on every poll) is reduced to one row per map task before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back (cuts lineage).

    Reliable checkpoints survive the loss of the executors that computed them, unlike
    cached or locally checkpointed data.
    """
    return df.checkpoint(eager=True)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours as a double, exact to the microsecond, for naive times."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)


def assign_sequence(df: DataFrame, start: int, name: str, stored: bool = False) -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` in a distributed way (no global sort).

    The numbering must not change if a task is recomputed, so the rows are
    checkpointed with their partition id and position first (``stored=True`` says
    ``df`` is already read from stored files, whose partitions and row order are
    fixed).  The per-partition row counts (one small row per partition) give each
    partition its offset.
    """
    spark = df.sparkSession
    tagged = df.withColumn("_part", F.spark_partition_id()) \
        .withColumn("_pos", F.monotonically_increasing_id())
    if not stored:
        tagged = materialize(tagged)
    counts = sorted(tuple(r) for r in tagged.groupBy("_part")
                    .agg(F.count(F.lit(1)), F.min("_pos")).collect())
    offsets, total = [], 0
    for part, n, first in counts:
        offsets.append((part, total - first))
        total += n
    table = spark.createDataFrame(offsets, "_part int, _shift bigint")
    return (tagged.join(F.broadcast(table), "_part")
            .withColumn(name, F.lit(start) + F.col("_pos") + F.col("_shift") + 1)
            .drop("_part", "_pos", "_shift"))
