"""Scoring: which articles need a tone score, the model call, and replay of runs.

Scores are keyed on ``link`` alone: a link is scored once, and a revised article keeps
its first score.  A failed call or an unusable reply stores nothing, so the link is
simply still unscored at the next run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonal.functions.scores import build_prompt, clamp_score, parse_score
from tonal.operators.common import newest_per_key

# Instruction sent with every article; the reply must be one number.
TONE_INSTRUCTION = (
    "You rate the tone of a news article towards its subject. Answer with one number "
    "between -1 and 1: -1 is strongly critical, 0 is neutral, 1 is strongly favourable. "
    "Reply with the number only."
)

REPLY_SCHEMA = "link string, response string, error string"


def unscored_articles(silver: DataFrame, scores: DataFrame | None) -> DataFrame:
    """Silver rows whose link has no stored score; a missing score table means none.

    Any stored score counts, whatever its value.  NULL links are always unscored.
    """
    if scores is None:
        return silver
    return silver.join(scores.select("link"), "link", "left_anti").select(*silver.columns)


def scoring_requests(unscored: DataFrame, body_chars: int = 500) -> DataFrame:
    """One model input per distinct non-NULL link (first outlet by name when shared)."""
    one = newest_per_key(unscored.filter(F.col("link").isNotNull()), ["link"],
                         [F.col("source").asc()])
    return one.select("link", "source",
                      build_prompt(F.col("headline"), F.col("body"), body_chars).alias("prompt"))


def score_articles(requests: DataFrame, client_factory: Callable[[], Callable[[str, str], str]],
                   parallelism: int | None = None,
                   instruction: str = TONE_INSTRUCTION) -> DataFrame:
    """Send each request's prompt to the tone model; return its raw reply or error.

    ``client_factory`` is called once per task and returns ``call(instruction, prompt)
    -> reply text``.  A call that raises gives a row with ``error`` set, so one bad
    article never stops the run.  ``parallelism`` sets how many tasks call the model
    at once.  Only ``link`` and ``prompt`` cross into Python.
    """

    def call_model(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = client_factory()
        for pdf in batches:
            responses, errors = [], []
            for prompt in pdf["prompt"]:
                try:
                    responses.append(None if prompt is None else str(call(instruction, prompt)))
                    errors.append(None if prompt is not None else "empty prompt")
                except Exception as exc:  # one failed article must not stop the run
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"link": pdf["link"], "response": responses, "error": errors})

    df = requests.select("link", "prompt")
    if parallelism:
        df = df.repartition(parallelism)
    return df.mapInPandas(call_model, REPLY_SCHEMA)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Each reply read as one number (``parsed``) and limited to [-1, 1] (``clamped``)."""
    parsed = parse_score(F.col("response"))
    return replies.select("*", parsed.alias("parsed")).select(
        *replies.columns, "parsed", clamp_score(F.col("parsed")).alias("clamped")
    ).withColumn("ok", F.col("clamped").isNotNull())


def reject_reasons(parsed: DataFrame) -> DataFrame:
    """Replies that gave no usable number, with the reason and its detail."""
    failed = F.col("error").isNotNull() | F.col("response").isNull()
    return (parsed.filter(~F.col("ok"))
            .select("*", F.when(failed, F.lit("call_failed")).otherwise(F.lit("unparsable")).alias("reason"),
                    F.when(failed, F.col("error")).otherwise(F.col("response")).alias("detail")))


def replay_runs(replies: DataFrame, scores: DataFrame | None) -> DataFrame:
    """Scores stored by replaying scoring runs in ascending ``run_id``.

    A link counts as scored once it has a stored score or one stored by an earlier
    run; within a run the lowest ``reply_id`` with a usable value wins.  Because a
    stored link ignores all later replies, the stored reply for a link is simply its
    first usable one by (run_id, reply_id) among links without a prior score.
    ``scored_at`` is one value per run: the run's latest request time.
    """
    parsed = parse_replies(replies)
    usable = parsed.filter(F.col("ok"))
    if scores is not None:
        usable = usable.join(scores.select("link"), "link", "left_anti")
    first = newest_per_key(usable, ["link"], [F.col("run_id").asc(), F.col("reply_id").asc()])
    run_time = replies.groupBy("run_id").agg(F.max("requested_at").alias("scored_at"))
    return (first.join(run_time, "run_id")
            .select("link", "run_id", "reply_id", F.col("clamped").alias("sentiment_score"),
                    "scored_at", "parsed"))


def run_summary(replies: DataFrame, stored: DataFrame) -> DataFrame:
    """Per run: calls, stored scores, failures, unparsable, ignored and clamped replies."""
    flagged = reject_reasons_all(parse_replies(replies)).join(
        stored.select("reply_id", F.lit(True).alias("stored")), "reply_id", "left")
    is_stored = F.coalesce(F.col("stored"), F.lit(False))
    return flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(is_stored).alias("stored"),
        F.count_if(F.col("reason") == "call_failed").alias("call_failed"),
        F.count_if(F.col("reason") == "unparsable").alias("unparsable"),
        F.count_if(F.col("ok") & ~is_stored).alias("ignored"),
        F.count_if(is_stored & ((F.col("parsed") < -1.0) | (F.col("parsed") > 1.0))).alias("clamped"),
        F.count_distinct("link").alias("distinct_links"),
    )


def reject_reasons_all(parsed: DataFrame) -> DataFrame:
    """Every parsed reply with ``reason`` set for the unusable ones (NULL otherwise)."""
    failed = F.col("error").isNotNull() | F.col("response").isNull()
    return parsed.withColumn(
        "reason", F.when(F.col("ok"), F.lit(None).cast("string"))
        .when(failed, F.lit("call_failed")).otherwise(F.lit("unparsable")))


def score_coverage(silver: DataFrame, scores: DataFrame) -> DataFrame:
    """Per outlet: silver articles, how many have a stored score, and the share."""
    scored_links = scores.select("link").distinct().withColumn("has_score", F.lit(True))
    flagged = silver.join(scored_links, "link", "left")
    has = F.coalesce(F.col("has_score"), F.lit(False))
    return (flagged.groupBy("source")
            .agg(F.count(F.lit(1)).alias("articles"), F.count_if(has).alias("scored"))
            .select("source", "articles", "scored",
                    (F.col("articles") - F.col("scored")).alias("unscored"),
                    (F.col("scored") / F.col("articles")).cast("double").alias("coverage")))


def stale_scores(silver: DataFrame, scores: DataFrame) -> DataFrame:
    """Scored articles whose silver version is newer than the stored score."""
    return (silver.join(scores, "link", "inner")
            .filter(F.col("timestamp") > F.col("scored_at"))
            .select("link", "source", "headline", "timestamp", "scored_at", "sentiment_score"))
