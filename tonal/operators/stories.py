"""What headlines say: the tone that goes with their words, and stories that several outlets carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonal.operators.selection import exact_medians


def words(text: Column) -> Column:
    """The distinct runs of letters and decimal digits of a text, lower-cased."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)")), F.lower))


def word_tone(gold_articles: DataFrame) -> DataFrame:
    """Per outlet and headline word: the rows whose headline has it, and their mean tone."""
    return (gold_articles.select("source", "sentiment_score", F.explode(words(F.col("headline"))).alias("word"))
            .groupBy("source", "word").agg(F.count(F.lit(1)).alias("articles"), F.avg("sentiment_score").alias("avg_sentiment_score")))


def same_story(silver: DataFrame, scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs of scored articles of different outlets and one date whose headlines share ``threshold`` of their words.

    An article's tone is the mean of all its link's scores.  Articles without a score, headline word or timestamp
    take no part.

    Two sets that overlap enough also share one of each one's rarest words, as many as may be missing from the other
    and one more.  So articles only meet under those, and a word that every headline of the day has makes no pairs by
    itself.  A pair is compared once, under the first such word.
    """
    tone = scores.groupBy("link").agg(F.avg("sentiment_score").alias("tone"))
    articles = (silver.select("source", "link", F.to_date("timestamp").alias("article_date"), words(F.col("headline")).alias("words"))
                .filter(F.col("article_date").isNotNull() & (F.size("words") > 0)).join(tone, "link"))
    posted = articles.select("article_date", "source", "link", F.explode("words").alias("word"))
    common = posted.groupBy("article_date", "word").agg(F.count(F.lit(1)).alias("n"))
    rarest = (posted.join(common, ["article_date", "word"]).groupBy("source", "link")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("n", "word"))), lambda w: w["word"]).alias("rarest")))
    size = F.size("rarest")
    needed = F.ceil(threshold * size - 1e-9)
    keyed = articles.join(rarest, ["source", "link"]).withColumn("rarest", F.slice("rarest", F.lit(1), (size - needed + 1).cast("int")))

    def side(name: str) -> DataFrame:
        return keyed.select("article_date", F.explode("rarest").alias("word"),
                            *[F.col(c).alias(f"{c}_{name}") for c in ("source", "link", "words", "rarest", "tone")])

    shared = F.size(F.array_intersect("words_a", "words_b"))
    small, large = F.least(F.size("words_a"), F.size("words_b")), F.greatest(F.size("words_a"), F.size("words_b"))
    similarity = shared / (F.size("words_a") + F.size("words_b") - shared)
    return (side("a").join(side("b"), ["article_date", "word"])
            .filter((F.col("source_a") < F.col("source_b")) & (small >= threshold * large - 1e-9)
                    & (F.col("word") == F.array_intersect("rarest_a", "rarest_b")[0]))
            .withColumn("similarity", similarity).filter(F.col("similarity") >= threshold)
            .select("source_a", "link_a", "source_b", "link_b", "article_date", "similarity", "tone_a", "tone_b"))


def revised_after_scoring(silver: DataFrame, raw: DataFrame, scores: DataFrame) -> DataFrame:
    """``source, gap`` (microseconds) of silver articles revised after their link's last score.

    An article counts if raw holds an earlier version of it; without one it is a first publication dated ahead.
    """
    scored = scores.groupBy("link").agg(F.max("scored_at").alias("scored_at"))
    first = raw.groupBy("source", "link").agg(F.min("timestamp").alias("first_version"))
    return (silver.select("source", "link", "timestamp").join(scored, "link").join(first, ["source", "link"])
            .filter((F.col("timestamp") > F.col("scored_at")) & (F.col("first_version") < F.col("timestamp")))
            .select("source", F.timestamp_diff("MICROSECOND", F.col("scored_at"), F.col("timestamp")).alias("gap")))


def revision_gaps(gaps: DataFrame) -> DataFrame:
    """Per outlet: revised articles with the mean, exact median and greatest gap in hours."""
    hour = F.lit(3_600_000_000.0)
    totals = gaps.groupBy("source").agg(F.count(F.lit(1)).alias("revised_articles"), (F.avg("gap") / hour).alias("avg_gap_hours"),
                                        (F.max("gap") / hour).alias("max_gap_hours"))
    return totals.join(exact_medians(gaps, "source", "gap"), "source").select(
        "source", "revised_articles", "avg_gap_hours", (F.col("median") / hour).alias("median_gap_hours"), "max_gap_hours")
