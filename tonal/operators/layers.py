"""Silver and gold: the unified article table and the tone reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonal.operators.bronze import newest_first
from tonal.operators.common import newest_per_key, union_all
from tonal.schemas import ARTICLE_COLUMNS, GOLD_ARTICLE_COLUMNS


def silver_articles(*bronze: DataFrame, upserted: bool = False) -> DataFrame:
    """Union the outlets' bronze rows and keep the newest row per (link, source).

    A link carried by two outlets keeps a row under each.  Rows with NULL fields are
    kept; the quality checks report them.  ``upserted`` says that bronze already holds each (link, source) once, as
    the incremental load leaves it: then only rows without a link are compared, and bodies move no further.
    """
    unioned = union_all([b.select(*ARTICLE_COLUMNS, "ingest_seq") for b in bronze])
    if upserted:
        return unioned.filter(F.col("link").isNotNull()).select(*ARTICLE_COLUMNS).unionByName(
            silver_articles(unioned.filter(F.col("link").isNull())))
    return newest_per_key(unioned, ["link", "source"], newest_first()).select(*ARTICLE_COLUMNS)


def articles_scored(silver: DataFrame, scores: DataFrame) -> DataFrame:
    """Attach stored scores to silver articles by exactly equal link.

    Unscored articles drop out; a link scored twice fans out to two rows; scores are
    passed through unchanged, out-of-range values included.
    """
    return (silver.join(scores.select("link", "sentiment_score", "scored_at"), "link", "inner")
            .select(*GOLD_ARTICLE_COLUMNS))


def daily_tone(gold_articles: DataFrame) -> DataFrame:
    """Mean tone and row count per outlet and publication day, newest day first.

    Undated articles form their own NULL-date group.
    """
    return (gold_articles.groupBy("source", F.to_date("timestamp").alias("article_date"))
            .agg(F.avg("sentiment_score").alias("avg_sentiment_score"),
                 F.count(F.lit(1)).alias("total_articles"))
            .orderBy(F.col("article_date").desc_nulls_first(), F.col("source").asc()))


def total_tone(gold_articles: DataFrame) -> DataFrame:
    """Mean tone and row count per outlet, weighted by article (not by day)."""
    return (gold_articles.groupBy("source")
            .agg(F.avg("sentiment_score").alias("avg_sentiment_score"),
                 F.count(F.lit(1)).alias("total_articles")))


def reconcile(daily: DataFrame, total: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Check that daily figures add up to the per-outlet totals."""
    d = daily.groupBy("source").agg(
        F.sum("total_articles").alias("daily_articles"),
        (F.sum(F.col("avg_sentiment_score") * F.col("total_articles"))
         / F.sum("total_articles")).alias("weighted_mean"))
    t = total.select("source", "total_articles", F.col("avg_sentiment_score").alias("total_mean"))
    j = d.join(t, "source", "full")
    close = (F.abs(F.col("weighted_mean") - F.col("total_mean"))
             <= F.lit(rel_tol) * F.greatest(F.abs("weighted_mean"), F.abs("total_mean"), F.lit(1e-300)))
    same_mean = close | (F.col("weighted_mean").isNull() & F.col("total_mean").isNull()
                         & F.col("daily_articles").isNotNull() & F.col("total_articles").isNotNull())
    consistent = F.coalesce((F.col("daily_articles") == F.col("total_articles")) & same_mean,
                            F.lit(False))
    return j.select("source", "daily_articles", "total_articles", "weighted_mean", "total_mean",
                    consistent.alias("consistent"))


def cross_outlet_links(silver: DataFrame) -> DataFrame:
    """Links carried by two or more outlets; they break link uniqueness."""
    return (silver.filter(F.col("link").isNotNull())
            .groupBy("link")
            .agg(F.count_distinct("source").alias("outlets"),
                 F.sort_array(F.collect_set("source")).alias("sources"))
            .filter(F.col("outlets") >= 2))


def tone_trend(daily: DataFrame, days: int = 7) -> DataFrame:
    """Per outlet and publication day: the tone over the trailing ``days`` days,
    weighted by article (the days' summed scores over their summed counts), with the
    number of articles in the window.  Days without articles count as empty."""
    from pyspark.sql import Window
    dated = daily.filter(F.col("article_date").isNotNull()).withColumn(
        "day_number", F.unix_date("article_date"))
    window = Window.partitionBy("source").orderBy("day_number").rangeBetween(-(days - 1), 0)
    weighted = F.col("avg_sentiment_score") * F.col("total_articles")
    return dated.select(
        "source", "article_date", "total_articles",
        (F.sum(weighted).over(window) / F.sum("total_articles").over(window)).alias("trend_score"),
        F.sum("total_articles").over(window).alias("window_articles"))


def score_extremes_weekly(gold_articles: DataFrame) -> DataFrame:
    """Per outlet and publication week (Monday start): scored rows and the shares at
    exactly -1, 0 and 1, a sign of a scorer collapsing to a few answers."""
    week = F.to_date(F.date_trunc("week", F.col("timestamp")))
    n = F.count(F.lit(1))
    return (gold_articles.filter(F.col("timestamp").isNotNull())
            .groupBy("source", week.alias("week_start"))
            .agg(n.alias("scored"),
                 (F.count_if(F.col("sentiment_score") == -1.0) / n).alias("share_minus_one"),
                 (F.count_if(F.col("sentiment_score") == 0.0) / n).alias("share_zero"),
                 (F.count_if(F.col("sentiment_score") == 1.0) / n).alias("share_plus_one")))
