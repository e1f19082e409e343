"""Profiles of the raw sightings and the scored articles.

All are single aggregations with map-side partial aggregation, so a link that is
re-sighted on every poll (a third of the rows, say) is pre-aggregated in every task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonal.operators.common import hours_between




def load_counts(raw: DataFrame) -> DataFrame:
    """Per (load, outlet): rows, distinct links, undated rows, first and last append."""
    return raw.groupBy("batch_id", "source").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("link").alias("distinct_links"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamps"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))


def article_versions(raw: DataFrame) -> DataFrame:
    """Per (outlet, link): sightings, versions (distinct headline and time, NULL counting
    as a value), distinct headlines, publication span and load span."""
    return raw.filter(F.col("link").isNotNull()).groupBy("source", "link").agg(
        F.count("*").alias("sightings"),
        F.count_distinct(F.struct("headline", "timestamp")).alias("versions"),
        F.count_distinct("headline").alias("distinct_headlines"),
        F.min("timestamp").alias("first_published"),
        F.max("timestamp").alias("last_published"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"))


def outlet_daily_volume(raw: DataFrame) -> DataFrame:
    """Per (outlet, publication day): sightings, distinct links, empty bodies, first load."""
    return raw.groupBy("source", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("sightings"),
        F.count_distinct("link").alias("distinct_links"),
        F.count_if(F.col("body").isNull()).alias("null_bodies"),
        F.min("batch_id").alias("first_batch"))


def approx_distinct_links_daily(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (outlet, day): exact sightings and a HyperLogLog++ estimate of distinct links.

    The sketch has a fixed size per group whatever the number of links, so the
    estimate costs no shuffle of the links themselves.
    """
    return raw.filter(F.col("timestamp").isNotNull()).groupBy(
        "source", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("sightings"),
        F.approx_count_distinct("link", rsd).alias("approx_links"))


def approx_score_quantiles(gold_articles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per outlet: exact row count and approximate median and 90th percentile of tone.

    ``percentile_approx`` keeps a bounded quantile summary per group; its rank error is
    at most 1/accuracy and every reported value occurs in the data.
    """
    q = F.percentile_approx("sentiment_score", [0.5, 0.9], accuracy)
    return gold_articles.groupBy("source").agg(F.count("*").alias("n"), q.alias("q")).select(
        "source", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def top_resighted_links(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` links with the most sightings, ties broken by link in byte order.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of at most
    ``k`` rows per task; the rank is numbered over those ``k`` rows only.
    """
    per_link = raw.filter(F.col("link").isNotNull()).groupBy("link").agg(
        F.count("*").alias("sightings"),
        F.count_distinct("source").alias("outlets"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"))
    top = per_link.orderBy(F.col("sightings").desc(), F.col("link").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(F.col("sightings").desc(), F.col("link").asc())))
    return ranked.select(F.col("rank").cast("int"), "link", "sightings", "outlets",
                         "first_batch", "last_batch")


def repeated_sightings(raw: DataFrame) -> DataFrame:
    """Groups of rows appended more than once in one load, identical apart from
    ``ingest_seq`` and ``loaded_at`` (NULL equal to NULL).  Bodies are compared by their
    SHA-256 digest, so they are not shuffled."""
    keys = ["batch_id", "source", "headline", "link", F.sha2("body", 256).alias("body_digest"), "timestamp"]
    return (raw.groupBy(*keys)
            .agg(F.min("ingest_seq").alias("first_ingest_seq"), F.count("*").alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("first_ingest_seq", "batch_id", "source", "link", "timestamp", "copies"))


def future_dated_rows(raw: DataFrame) -> DataFrame:
    """Rows published after they were loaded, and by how many hours."""
    return (raw.filter(F.col("timestamp") > F.col("loaded_at"))
            .select("ingest_seq", "source", "link", "timestamp", "loaded_at",
                    hours_between(F.col("loaded_at"), F.col("timestamp")).alias("ahead_hours")))


def canonical_link(link):
    """The link without scheme difference, query, fragment or one trailing slash.

    A leading ``http://`` becomes ``https://``; everything from the first ``?`` or
    ``#`` goes; then one trailing ``/`` goes.  Case is kept.
    """
    c = F.regexp_replace(link, r"^http://", "https://")
    c = F.regexp_replace(c, r"(?s)[?#].*\z", "")
    return F.regexp_replace(c, r"/\z", "")


def link_variants(raw: DataFrame) -> DataFrame:
    """Canonical links reached by two or more distinct link strings.

    Sightings are first reduced to one row per distinct link string, so the
    per-canonical step sees each variant once however often it was sighted.
    """
    per_link = raw.filter(F.col("link").isNotNull()).groupBy("link").agg(
        F.count("*").alias("sightings"), F.collect_set("source").alias("sources"))
    return (per_link.groupBy(canonical_link(F.col("link")).alias("canonical"))
            .agg(F.sort_array(F.collect_list("link")).alias("variants"),
                 F.sum("sightings").alias("sightings"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("sources")))).cast("bigint")
                 .alias("outlets"))
            .filter(F.size("variants") >= 2))
