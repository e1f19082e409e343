"""How published daily tone figures changed after their first report.

Every load is followed by a daily report.  A scored article counts in the reports of all loads between the one that
put it into bronze (or, if later, the one that first knew its score) and the one that replaced it.  So the first
and the latest figures of a day follow from where those spans begin and which are still open, and no report has to be
rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def load_periods(raw: DataFrame) -> DataFrame:
    """``batch_id, opens, closes``: scores stored in this time first count in that load's report.

    A period closes when the next load begins.  The first one has no start and the last one no end.  There is one
    row per load, so the windows over all of them stay small.
    """
    begun = raw.groupBy("batch_id").agg(F.min("loaded_at").alias("begins"))
    order = Window.orderBy("batch_id")
    closes = begun.select("batch_id", F.lead("begins").over(order).alias("closes"))
    return closes.select("batch_id", F.max("closes").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("opens"), "closes")


def dated_scores(scores: DataFrame, periods: DataFrame) -> DataFrame:
    """``link, sentiment_score, known_from``: stored scores with the load whose report first counts them.

    Scores meet the periods of their own day, so none is compared with every load.
    """
    edge = periods.agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"),
                       F.min_by("closes", "batch_id").cast("string").alias("first_closes")).first()
    days = periods.filter(F.col("closes") > F.col("opens")).select(
        "batch_id", "opens", "closes", F.explode(F.sequence(F.to_date("opens"), F.to_date("closes"))).alias("day"))
    at = F.col("scored_at")
    outside = F.when(at < F.lit(edge.first_closes).cast("timestamp_ntz"), F.lit(edge["first"])).otherwise(F.lit(edge["last"]))
    return (scores.join(days, (F.to_date(at) == F.col("day")) & (at >= F.col("opens")) & (at < F.col("closes")), "left")
            .select("link", "sentiment_score", F.coalesce("batch_id", outside).cast("bigint").alias("known_from")))


def run_scores(stored: DataFrame, periods: DataFrame) -> DataFrame:
    """The same for scores stored by scoring runs: run r follows load r, or the next one if there is no load r.

    Scores of runs after the last load are in no report yet.
    """
    loads = periods.select(F.col("batch_id").alias("run_id"), "batch_id")
    runs = stored.select("run_id").distinct().select("run_id", F.lit(None).cast("bigint").alias("batch_id"))
    following = Window.orderBy("run_id").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    reported = loads.unionByName(runs).select("run_id", F.min("batch_id").over(following).alias("known_from")).distinct()
    return stored.join(reported.filter(F.col("known_from").isNotNull()), "run_id").select("link", "sentiment_score", "known_from")


def restated_days(versions: DataFrame, scores: DataFrame) -> DataFrame:
    """Per outlet and publication day: its figures in the first report that has it and in the latest one.

    ``versions`` are the spans of :func:`tonal.operators.bronze.version_spans`, ``scores`` has ``link``,
    ``sentiment_score`` and ``known_from``.  A link scored twice counts twice, as in the report.  A day that
    has left the report has 0 articles and no tone there.
    """
    start = F.greatest("from_batch", "known_from")
    counted = (versions.select("source", "link", F.to_date("timestamp").alias("article_date"), "from_batch", "to_batch").join(scores, "link")
               .filter(F.col("to_batch").isNull() | (start < F.col("to_batch"))))
    stands = F.col("to_batch").isNull()
    by_start = counted.groupBy("source", "article_date", start.alias("start")).agg(
        F.count(F.lit(1)).alias("articles"), F.avg("sentiment_score").alias("tone"),
        F.count_if(stands).alias("standing"), F.sum(F.when(stands, F.col("sentiment_score"))).alias("standing_sum"))
    return by_start.groupBy("source", "article_date").agg(
        F.min("start").alias("first_batch"), F.min_by("articles", "start").alias("first_articles"), F.min_by("tone", "start").alias("first_avg"),
        F.sum("standing").alias("last_articles"), F.try_divide(F.sum("standing_sum"), F.sum("standing")).alias("last_avg"))
