"""Mix sources to target weights with hash thresholds, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonal.llm.common import WORD, Scratch

COARSE, FINE = 1 << 12, 1 << 30


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, target``: the words each source is to give.

    Sources in code-point order (null last) weigh ``weights``, repeating, and share ``share``
    times all words.  No target exceeds ``most`` times its source; the excess goes to the
    others by weight.  With sources ordered by limit over weight, those at their limit come
    first, and the level ``target / weight`` of the rest is the largest that any split of
    that order gives.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = total.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))
    weighed = weighed.withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = ((share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def _threshold(histogram: DataFrame, bucket: str, budget: str) -> DataFrame:
    """The bucket of each source in which the running sum passes its budget, and the sum before it."""
    run = Window.partitionBy("source").orderBy(bucket)
    return (histogram.withColumn("upto", F.sum("n").over(run))
            .where(F.col("upto") > F.col(budget))
            .groupBy("source").agg(F.min_by(F.struct(F.col(bucket).alias("cut"), (F.col("upto") - F.col("n")).alias("under"),
                                                     F.col("n").alias("last")), bucket).alias("at"))
            .select("source", "at.*"))


def mix_sources(docs: DataFrame, scratch: Scratch, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, id_column: str = "doc_id") -> DataFrame:
    """How often the mix takes each document.

    Returns per row of ``docs``: the id, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words wanted of its source) and ``copies``, 0 to ``most``.  A source gives all
    its documents as often as its target holds them whole, and once more those whose hash
    lies below a threshold.  The threshold comes from sums of words by hash bucket; only the
    bucket that the budget ends in is summed again in finer buckets.  No document is sorted.

    A null text has size 0; a null source is a source of its own; repeated ids share a hash and
    are taken alike; an empty table gives an empty result.  Other columns are not read.
    """
    code = F.xxhash64(F.lit(7), F.col(id_column).cast("string"))
    sizes = scratch.save(docs.select(
        F.col(id_column).alias("id"), "source", word_count(F.col("text")).alias("size"),
        F.pmod(code, F.lit(COARSE)).alias("coarse"),
        F.pmod(F.shiftright(code, 20), F.lit(FINE)).alias("fine")), "sizes")
    targets = scratch.save(source_targets(sizes, weights, share, most)
                           .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                           .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "targets")

    def with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        right = right.withColumnRenamed("source", "its_source")
        return left.join(right, F.col("source").eqNullSafe(F.col("its_source")), how).drop("its_source")

    coarse = with_source(sizes.groupBy("source", "coarse").agg(F.sum("size").alias("n")), targets.select("source", "rest"))
    first = scratch.save(with_source(targets, _threshold(coarse, "coarse", "rest"), "left")
                         .withColumn("left_over", F.col("rest") - F.col("under")).drop("last"), "first")
    boundary = (with_source(sizes, first.select("source", "cut", "left_over")).where("coarse = cut")
                .groupBy("source", "fine").agg(F.sum("size").alias("n"), F.first("left_over").alias("left_over")))
    second = (_threshold(boundary, "fine", "left_over")
              .select("source", F.col("cut").alias("fine_cut"), F.col("under").alias("fine_under"), "last"))
    cuts = scratch.save(with_source(first, second, "left").withColumn(
        # the bucket that passes the budget is taken if that ends nearer to it
        "fine_cut", F.col("fine_cut") + F.when(
            F.col("fine_under") + F.col("last") - F.col("left_over") < F.col("left_over") - F.col("fine_under"), 1)
        .otherwise(0)).select("source", "source_size", "target", "whole", "cut", "fine_cut"), "cuts")
    again = (F.col("coarse") < F.col("cut")) | ((F.col("coarse") == F.col("cut")) & (F.col("fine") < F.col("fine_cut")))
    return with_source(sizes, cuts).select(
        F.col("id").alias(id_column), "source", "size", "source_size", "target",
        (F.col("whole") + F.when((F.col("whole") < most) & again, 1).otherwise(0)).cast("int").alias("copies"))
