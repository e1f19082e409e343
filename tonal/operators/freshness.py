"""Source freshness: how old each outlet's newest raw article is.

Publication time is measured, not load time.  ``pass`` up to ``warn_after_hours``,
``warn`` up to ``error_after_hours``, ``error`` above that or when the outlet has no
dated row at all.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonal.operators.common import hours_between


def _status(age: Column) -> Column:
    return (F.when(age.isNull(), F.lit("error"))
            .when(age <= F.col("warn_after_hours"), F.lit("pass"))
            .when(age <= F.col("error_after_hours"), F.lit("warn"))
            .otherwise(F.lit("error")))


def active_outlets(outlets: DataFrame) -> DataFrame:
    return outlets.filter(F.col("active")).select("source", "warn_after_hours", "error_after_hours")


def source_freshness(raw: DataFrame, outlets: DataFrame, as_of: datetime) -> DataFrame:
    """One row per active outlet: newest publication time, its age at ``as_of``, status."""
    newest = raw.groupBy("source").agg(F.max("timestamp").alias("newest"))
    age = hours_between(F.col("newest"), F.lit(as_of).cast("timestamp_ntz"))
    # The outlet list is configuration (one row per outlet), so broadcasting it is safe.
    return (F.broadcast(active_outlets(outlets)).join(newest, "source", "left")
            .select("source", "newest", age.alias("age_hours"), _status(age).alias("status")))


def freshness_by_load(raw: DataFrame, outlets: DataFrame) -> DataFrame:
    """Replay the freshness gate at every load: ``as_of`` is the load's last append time
    and ``newest`` covers the outlet's rows of that load and all earlier ones."""
    loads = raw.groupBy("batch_id").agg(F.max("loaded_at").alias("as_of"))
    per_load = raw.groupBy("source", "batch_id").agg(F.max("timestamp").alias("load_max"))
    # Every (load, active outlet) pair: loads grow with time, outlets are configuration.
    grid = _outlet_grid(loads, active_outlets(outlets))
    upto = Window.partitionBy("source").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    j = grid.join(per_load, ["source", "batch_id"], "left").withColumn(
        "newest", F.max("load_max").over(upto))
    age = hours_between(F.col("newest"), F.col("as_of"))
    return j.select("batch_id", "source", "as_of", "newest", age.alias("age_hours"),
                    _status(age).alias("status"))


def _outlet_grid(loads: DataFrame, outlets: DataFrame) -> DataFrame:
    """Pair every load with every active outlet.

    The outlet configuration is a handful of rows; it is attached to each load as a
    literal array and exploded, so no join is needed to form the pairs.
    """
    rows = [tuple(r) for r in outlets.collect()]
    configs = F.array(*[F.struct(F.lit(s).alias("source"), F.lit(w).alias("warn_after_hours"),
                                 F.lit(e).alias("error_after_hours")) for s, w, e in rows])
    return loads.select("batch_id", "as_of", F.inline(configs)) if rows else \
        loads.select("batch_id", "as_of", F.lit(None).cast("string").alias("source"),
                     F.lit(None).cast("int").alias("warn_after_hours"),
                     F.lit(None).cast("int").alias("error_after_hours")).limit(0)
