"""Edge cases of single operators, on small rows built here."""

from __future__ import annotations

from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tonal.functions.scores import build_prompt, clamp_score, parse_score
from tonal.operators import bronze as B
from tonal.operators import freshness, layers, quality
from tonal.schemas import RAW_ARTICLES
from tonal.session import configure

T0 = datetime(2024, 1, 1, 10, 0, 0)


def raw_rows(spark, rows):
    """rows: (ingest_seq, batch_id, source, link, timestamp[, headline])"""
    full = [(seq, batch, T0, src, (rest[0] if rest else f"h{seq}"), link, "b", ts)
            for seq, batch, src, link, ts, *rest in rows]
    return spark.createDataFrame(full, RAW_ARTICLES)


def keyed(df):
    return {(r.source, r.link): r.ingest_seq for r in df.collect()}


def test_newest_row_per_link(spark):
    raw = raw_rows(spark, [(1, 1, "bbc", "a", T0 - timedelta(hours=1)), (2, 1, "bbc", "a", T0),
                           (3, 1, "bbc", "b", T0), (4, 1, "bbc", "b", T0),
                           (5, 1, "bbc", "c", T0), (6, 1, "bbc", "c", None)])
    assert keyed(B.full_refresh(raw)) == {("bbc", "a"): 2, ("bbc", "b"): 4, ("bbc", "c"): 6}


def test_strict_watermark_and_upsert(spark):
    raw = raw_rows(spark, [
        (1, 1, "bbc", "a", T0), (2, 1, "bbc", "k", T0 - timedelta(hours=2)),
        (3, 2, "bbc", "x", T0 - timedelta(minutes=1)), (4, 2, "bbc", "y", T0),
        (5, 2, "bbc", "z", T0 + timedelta(minutes=1)), (6, 2, "bbc", "k", T0 + timedelta(hours=1)),
        (7, 2, "npr", "n", T0 - timedelta(hours=2)), (8, 2, "bbc", "w", None)])
    got = keyed(B.apply_loads(raw))
    # Only rows after the 10:00 watermark load for bbc; a known link is replaced whole;
    # npr has no watermark yet, so its row loads; undated rows fail a watermark.
    assert got == {("bbc", "a"): 1, ("bbc", "k"): 6, ("bbc", "z"): 5, ("npr", "n"): 7}
    late = {r.ingest_seq: r.new_link for r in B.late_rows(raw).collect()}
    assert late == {3: True, 4: True, 8: True}


def test_undated_winner_does_not_set_the_watermark(spark):
    # First load: link x is sighted undated and dated; the undated row wins, so bronze
    # holds no dated row and the next load still has no watermark.
    raw = raw_rows(spark, [(1, 1, "b", "x", None), (2, 1, "b", "x", T0), (3, 2, "b", None, None)])
    assert sorted(keyed(B.apply_loads(raw)).values()) == [1, 3]
    assert B.late_rows(raw).count() == 0


def test_loop_of_loads_equals_one_replay(spark, tmp_path):
    from tonal.plans.store import BronzeTable
    rows, seq = [], 0
    for batch in range(1, 5):
        for i in range(6):
            seq += 1
            ts = None if i == 5 and batch == 1 else T0 + timedelta(hours=batch * 2 - i)
            link = None if i == 4 else f"l{i % 3}"
            rows.append((seq, batch, ["bbc", "npr"][i % 2], link, ts, f"h{batch}"))
    raw = raw_rows(spark, rows)
    table = BronzeTable(spark, str(tmp_path / "loop"))
    assert table.apply_each(raw) == [1, 2, 3, 4]
    looped = sorted((tuple(r) for r in table.read().collect()), key=repr)
    assert looped == sorted((tuple(r) for r in B.apply_loads(raw).collect()), key=repr)
    assert table.apply(raw) == []
    assert sorted((tuple(r) for r in table.read().collect()), key=repr) == looped


def test_reply_parsing(spark):
    replies = ["0.5", "-0.3\n", "+.5", "1e-1", "1.5", "-2", " 0.25 ", "Score: 0.5", "0,5",
               "0.5f", "nan", "inf", "", None, "1_0", "0x1p-1", "−0.3", "1."]
    df = spark.createDataFrame([(r,) for r in replies], "r string")
    got = [r[0] for r in df.select(clamp_score(parse_score(F.col("r")))).collect()]
    assert got == [0.5, -0.3, 0.5, 0.1, 1.0, -1.0, 0.25] + [None] * 10 + [1.0]


def test_prompt(spark):
    df = spark.createDataFrame([("H", "\U0001F600" * 501), (None, None)], "h string, b string")
    got = [r[0] for r in df.select(build_prompt(F.col("h"), F.col("b"))).collect()]
    assert got == ["Headline: H\n\nBody: " + "\U0001F600" * 500, "Headline: None\n\nBody: None"]


def test_checks(spark):
    df = spark.createDataFrame([(-1.0,), (1.0,), (1.01,), (None,), (0.0,)], "x double")
    assert sorted(r.x for r in quality.between(df, "x", -1.0, 1.0).collect()) == [1.01]
    assert sorted(r.x for r in quality.positive(df, "x").collect()) == [-1.0, 0.0]
    checks = quality.with_status(quality.TableChecks("t", df).not_null("x").between("x", -1, 1)
                                 .positive("x").unique("x").results())
    got = {(r.check_name): (r.failures, r.status) for r in checks.collect()}
    assert got == {"not_null": (1, "fail"), "between": (1, "fail"), "positive": (2, "fail"),
                   "unique": (0, "pass")}


def test_freshness_ages(spark):
    as_of = datetime(2024, 1, 3, 0, 0, 0)
    ages = {"a": 24, "b": 24 + 1 / 3600, "c": 48, "d": 48 + 1 / 3600}
    raw = raw_rows(spark, [(i, 1, s, "l", as_of - timedelta(hours=h)) for i, (s, h) in enumerate(ages.items())])
    outlets = spark.createDataFrame([(s, "rss", "u", 24, 48, True) for s in list(ages) + ["e"]]
                                    + [("old", "rss", "u", 24, 48, False)],
                                    "source string, kind string, endpoint string, warn_after_hours int, error_after_hours int, active boolean")
    got = {r.source: r.status for r in freshness.source_freshness(raw, outlets, as_of).collect()}
    assert got == {"a": "pass", "b": "warn", "c": "warn", "d": "error", "e": "error"}


def test_total_is_weighted_by_article(spark):
    gold = spark.createDataFrame([("bbc", T0, 1.0), ("bbc", T0, 1.0), ("bbc", T0, 1.0),
                                  ("bbc", T0 + timedelta(days=1), -1.0)],
                                 "source string, timestamp timestamp_ntz, sentiment_score double")
    (row,) = layers.total_tone(gold).collect()
    assert (row.avg_sentiment_score, row.total_articles) == (0.5, 4)
    assert all(r.consistent for r in layers.reconcile(layers.daily_tone(gold), layers.total_tone(gold)).collect())


def test_missing_score_table_means_all_unscored(spark, tmp_path):
    import os

    from tests.conftest import data_dir
    from tonal.plans import jobs
    # A landed folder with raw sightings but no score table yet (a first run).
    os.symlink(os.path.join(data_dir("sf0.001"), "raw_articles.parquet"),
               tmp_path / "raw_articles.parquet")
    silver = jobs.silver_articles(spark, str(tmp_path))
    unscored = jobs.unscored_articles(spark, str(tmp_path))
    assert unscored.count() == silver.count() > 0


def test_fetch_retries_rate_limits_then_gives_up(spark):
    from tonal.sources import fetch

    def transport_factory():
        # A made-up server: one URL answers 429 once, another always answers 429.
        calls = {}

        def get(url):
            calls[url] = calls.get(url, 0) + 1
            if "always" in url:
                return 429, "slow down"
            if "once" in url and calls[url] == 1:
                return 429, "slow down"
            return 200, "<rss/>"
        return get

    requests = spark.createDataFrame(
        [(1, "bbc", 5, "https://a.example/once", False), (2, "npr", 5, "https://b.example/always", False)],
        "request_id bigint, source string, batch_id bigint, url string, paged boolean")
    got = fetch.fetch_payloads(requests, transport_factory, max_attempts=3, backoff_seconds=0).collect()
    by_request = {}
    for r in got:
        by_request.setdefault(r.request_id, []).append((r.attempt, r.status))
    assert sorted(by_request[1]) == [(1, 429), (2, 200)]
    assert sorted(by_request[2]) == [(1, 429), (2, 429), (3, 429)]
    outcome = {r.request_id: (r.attempts, r.rate_limited, r.final_status, r.ok)
               for r in fetch.outcomes(fetch.land(fetch.fetch_payloads(
                   requests, transport_factory, max_attempts=3, backoff_seconds=0))).collect()}
    assert outcome == {1: (2, 1, 200, True), 2: (3, 3, 429, False)}


def test_model_failures_stay_per_article(spark):
    from tonal.operators import scoring

    def client_factory():
        # A made-up model that fails for one article and answers the rest.
        def call(instruction, prompt):
            if "boom" in prompt:
                raise RuntimeError("model unavailable")
            return " 0.25 "
        return call

    requests = spark.createDataFrame([("a", "bbc", "Headline: ok"), ("b", "bbc", "Headline: boom")],
                                     "link string, source string, prompt string")
    replies = {r.link: (r.response, r.error) for r in
               scoring.score_articles(requests, client_factory, parallelism=2).collect()}
    assert replies == {"a": (" 0.25 ", None), "b": (None, "RuntimeError: model unavailable")}


def test_malformed_payloads_are_rejected(spark):
    from tonal.sources import payloads as P
    # made-up responses: text after the document, single quotes, text after the feed, and one good of each
    item = '{"response": {"results": [{"webTitle": "T", "webUrl": "u", "webPublicationDate": "2026-03-02T06:00:00Z"}]}}'
    feed = "<rss><channel><item><title>T</title><link>u</link><pubDate>Mon, 02 Mar 2026 06:00:00 GMT</pubDate></item></channel></rss>"
    texts = [("guardian", item), ("guardian", item + " junk"), ("guardian", item.replace('"', "'")),
             ("bbc", feed + "\n<!-- end -->"), ("bbc", feed + "<junk")]
    rows = [(i, i, s, 1, 1, 1, 200, t) for i, (s, t) in enumerate(texts)]
    frame = spark.createDataFrame(rows, "payload_id long, request_id long, source string, batch_id long, page int, "
                                        "attempt int, status int, payload string")
    found = [P.extract_guardian(frame), P.extract_rss(frame)]
    assert [sorted(r.payload_id for r in f.rows.collect()) for f in found] == [[0], [3]]
    assert [sorted(r.payload_id for r in f.rejects.collect()) for f in found] == [[1, 2], [4]]


def test_loads_through_separate_tables_add_up(spark, tmp_path):
    import pytest

    from tonal.plans.store import BronzeTable
    from tonal.schemas import RAW_ARTICLES
    from datetime import datetime

    def load(n):
        day = datetime(2026, 3, n, 6)
        values = dict(ingest_seq=n, batch_id=n, loaded_at=day, source="bbc", headline="h", link=f"l{n}", body="b", timestamp=day)
        return spark.createDataFrame([tuple(values[f] for f in RAW_ARTICLES.fieldNames())], RAW_ARTICLES)

    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.store.link./bronze", f"file://{tmp_path}")
    root = "viewfs://store/bronze/news"
    assert BronzeTable(spark, root).apply(load(1)) == [1]
    assert BronzeTable(spark, root).apply(load(3)) == [3]
    assert sorted(r.link for r in BronzeTable(spark, root).read().collect()) == ["l1", "l3"]
    with pytest.raises(ValueError):
        BronzeTable(spark, root).apply(load(2))
    assert not list((tmp_path / "news" / "_staging").glob("*"))


def test_python_gets_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    pages = configure(spark).range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("html"))
    found = [r.size for r in pages.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 30_000_000 and max(found) < 6_000_000
