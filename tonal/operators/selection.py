"""Exact order statistics without sorting a group or holding it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a value that each pass settles, so a histogram has at most 2**17 buckets a group.
STEP = 17


def exact_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """``group, median`` of whole numbers from 0 to 2**51: the middle one, or the mean of the two middle ones.

    Each pass counts the values by their next ``STEP`` bits, among those that share the bits settled so far, and keeps
    the bucket that holds the wanted rank.  Counting shuffles one row per bucket and task, however large a group is.
    ``values`` is read three times, so store it first if it is dear.  NULL values don't count.
    """
    known = values.filter(F.col(value).isNotNull()).select(F.col(group).alias("g"), F.col(value).cast("long").alias("v"))
    sizes = known.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    middle = F.array_distinct(F.array(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1))
    wanted = sizes.select("g", F.explode(middle).alias("place")).select("g", "place", F.col("place").alias("rank"), F.lit(0).cast("long").alias("bits"))
    for shift in (2 * STEP, STEP, 0):
        # only values that agree with a wanted one so far are counted further
        settled = wanted.select(F.col("g").alias("its_g"), F.col("bits").alias("settled")).distinct()
        same = F.col("g").eqNullSafe(F.col("its_g")) & (F.shiftright("v", shift + STEP) == F.col("settled"))
        counts = known.join(settled, same, "left_semi").groupBy("g", F.shiftright("v", shift).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
        upto = F.sum("n").over(Window.partitionBy("g", F.shiftright("bucket", STEP)).orderBy("bucket"))
        runs = counts.withColumn("upto", upto).select(F.col("g").alias("its_g"), "bucket", "upto", "n")
        inside = (F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("n"))
        wanted = (wanted.join(runs, F.col("g").eqNullSafe(F.col("its_g")) & (F.shiftright("bucket", STEP) == F.col("bits")) & inside)
                  .select("g", "place", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"), F.col("bucket").alias("bits")))
    return wanted.groupBy(F.col("g").alias(group)).agg(F.avg("bits").alias("median"))
