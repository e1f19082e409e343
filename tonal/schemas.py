"""Declared schemas of every table the engine reads or writes.

Times are naive UTC (``timestamp_ntz``); ids are 64-bit.  Declaring the schema on
read skips inference and pins the types the operators expect.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OUTLETS = _struct(("source", S), ("kind", S), ("endpoint", S), ("warn_after_hours", I),
                  ("error_after_hours", I), ("active", B))

RAW_ARTICLES = _struct(("ingest_seq", L), ("batch_id", L), ("loaded_at", TS), ("source", S),
                       ("headline", S), ("link", S), ("body", S), ("timestamp", TS))

PAYLOADS = _struct(("payload_id", L), ("request_id", L), ("source", S), ("batch_id", L),
                   ("page", I), ("attempt", I), ("status", I), ("fetched_at", TS),
                   ("payload", S))

LINK_RESOLUTIONS = _struct(("feed_link", S), ("status", B), ("decoded_url", S),
                           ("resolved_at", TS))

ARTICLE_PAGES = _struct(("page_id", L), ("url", S), ("fetched_at", TS), ("http_status", I),
                        ("html", S))

MODEL_REPLIES = _struct(("reply_id", L), ("run_id", L), ("link", S), ("requested_at", TS),
                        ("response", S), ("error", S))

ARTICLE_SCORES = _struct(("link", S), ("sentiment_score", D), ("scored_at", TS))

INPUT_TABLES: dict[str, T.StructType] = {
    "outlets": OUTLETS,
    "raw_articles": RAW_ARTICLES,
    "payloads": PAYLOADS,
    "past_payloads": PAYLOADS,
    "link_resolutions": LINK_RESOLUTIONS,
    "article_pages": ARTICLE_PAGES,
    "model_replies": MODEL_REPLIES,
    "article_scores": ARTICLE_SCORES,
}

# Layer columns, in their stored order.
ARTICLE_COLUMNS = ["headline", "link", "body", "timestamp", "source"]
BRONZE_COLUMNS = ARTICLE_COLUMNS + ["batch_id", "ingest_seq"]
SCORE_COLUMNS = ["link", "sentiment_score", "scored_at"]
GOLD_ARTICLE_COLUMNS = ["link", "headline", "body", "source", "timestamp", "sentiment_score",
                        "scored_at"]
# Canonical rows produced by the extractors, keyed by (payload_id, item_pos).
EXTRACT_COLUMNS = ["payload_id", "item_pos", "batch_id", "headline", "link", "body",
                   "timestamp", "source"]
REJECT_COLUMNS = ["payload_id", "item_pos", "source", "batch_id", "reason", "raw_text"]

SCORES = ARTICLE_SCORES
BRONZE = _struct(("headline", S), ("link", S), ("body", S), ("timestamp", TS), ("source", S),
                 ("batch_id", L), ("ingest_seq", L))

# The outlets a report may name; anything else is a data-quality failure.
ACCEPTED_SOURCES = ("bbc", "cnn", "foxnews", "guardian", "npr", "nytimes")
