"""Bronze as a log of changes, its history, recovery of missing and lost articles, and page requests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tests.conftest import data_dir
from tonal.operators.bronze import apply_loads
from tonal.operators.selection import exact_medians
from tonal.operators.stories import same_story
from tonal.plans.store import ArticleHistory, BronzeTable, LayerStore, RawTable
from tonal.schemas import RAW_ARTICLES
from tonal.sources import fetch, pages
from tonal.sources.tables import Inputs

DAY = datetime(2026, 1, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def raw_rows(spark, *rows):
    """Raw rows from ``(ingest_seq, load, link, day)``; the headline tells them apart."""
    return spark.createDataFrame([(seq, load, DAY, "bbc", f"h{seq}", link, None, None if day is None else DAY + timedelta(days=day))
                                  for seq, load, link, day in rows], RAW_ARTICLES)


def test_each_load_writes_only_its_rows(spark, tmp_path):
    first = [(i, 1, f"l{i}", i / 100) for i in range(50)]
    later = [(100, 2, "l3", 2), (101, 2, "new", 3), (102, 3, "l3", 4), (103, 3, None, 5), (104, 4, "late", 1), (105, 5, None, 6)]
    raw = raw_rows(spark, *first, *later)
    table = BronzeTable(spark, str(tmp_path))
    assert table.apply_each(raw) == [1, 2, 3, 4, 5]
    assert [e.rows for e in sorted(table.log(), key=lambda e: e.version) if e.entry in ("whole", "change")] == [50, 2, 2, 0, 1]
    assert rows_of(table.read()) == rows_of(apply_loads(raw))
    assert rows_of(table.read(version=2)) == rows_of(apply_loads(raw.filter("batch_id <= 2")))
    assert {(r.link, r.ingest_seq, r.change) for r in table.changes_since(1).collect()} == {
        ("l3", 102, "revised"), ("new", 101, "new"), (None, 103, "new"), (None, 105, "new")}
    assert table.apply(raw) == [] and table.version() == 5 and not table.superseded()


def test_many_changes_make_a_new_whole_version(spark, tmp_path):
    raw = raw_rows(spark, *[(10 * load + i, load, f"l{i}", load + i / 10) for load in range(1, 5) for i in range(4)])
    table = BronzeTable(spark, str(tmp_path), merge_share=1.5)
    table.apply_each(raw)
    assert [e.version for e in sorted(table.log(), key=lambda e: e.version) if e.entry == "whole"] == [1, 4]
    assert rows_of(table.read()) == rows_of(apply_loads(raw)) and len(table.superseded()) == 3
    assert {r.change for r in table.changes_since(1).collect()} == {"revised"} and table.changes_since(2).count() == 4


def test_rows_added_to_an_applied_load_are_not_ignored(spark, tmp_path):
    rows = [(1, 1, "a", 1), (2, 1, "b", 9), (3, 2, "c", 10)]
    table = BronzeTable(spark, str(tmp_path))
    table.apply(raw_rows(spark, *rows))
    added = raw_rows(spark, *rows, (4, 1, "a", 3), (5, 1, "a", 2), (6, 1, "b", 8), (7, 1, "lost", 0), (8, 3, "d", 11))
    with pytest.raises(ValueError, match="changed"):
        table.apply(added)
    assert table.apply(added, recover=True) == [3]
    assert {r.link: r.ingest_seq for r in table.read().collect()} == {"a": 4, "b": 2, "c": 3, "lost": 7, "d": 8}
    assert table.apply(added) == []
    whole_load = added.union(raw_rows(spark, (9, 0, "a", 4), (10, 0, "b", 1)))
    assert table.apply(whole_load, recover=True) == [] and table.applied() == [0, 1, 2, 3]
    assert {r.link: r.ingest_seq for r in table.read().collect()} == {"a": 9, "b": 2, "c": 3, "lost": 7, "d": 8}
    with pytest.raises(ValueError, match="lost or changed"):
        table.apply(raw_rows(spark, *rows[1:]), recover=True)


def test_history_grows_by_load(spark, tmp_path):
    raw = Inputs(spark, data_dir("odd")).raw_articles.filter("batch_id <= 4")
    at_once, by_load = ArticleHistory(spark, f"{tmp_path}/a"), ArticleHistory(spark, f"{tmp_path}/b")
    at_once.apply(raw)
    by_load.apply_each(raw)
    assert by_load.apply(raw) == []
    assert rows_of(at_once.read()) == rows_of(by_load.read())
    standing = by_load.read().filter("to_batch is null").select("ingest_seq")
    assert rows_of(standing) == rows_of(apply_loads(raw).select("ingest_seq"))


def stores(spark, folder, root):
    return RawTable(spark, root, base=Inputs(spark, folder).raw_articles), BronzeTable(spark, root), LayerStore(spark, root)


def test_exact_medians(spark):
    rng = random.Random(1)
    groups = {g: [rng.choice([0, 5, rng.randrange(2 ** rng.randint(1, 50))]) for _ in range(n)] for g, n in (("a", 1), ("b", 2), ("c", 301), (None, 88))}
    frame = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, v long")
    want = {g: (sorted(vs)[(len(vs) - 1) // 2] + sorted(vs)[len(vs) // 2]) / 2 for g, vs in groups.items()}
    assert {r.g: r["median"] for r in exact_medians(frame, "g", "v").collect()} == want


@pytest.mark.parametrize("threshold", [0.3, 0.5, 2 / 3, 1.0])
def test_stories_equal_all_pairs(spark, threshold):
    rng = random.Random(2)
    rows = [(rng.choice("abc"), f"l{i}", DAY + timedelta(hours=rng.randint(0, 47)), " ".join(["Common", *rng.sample("uvwxyz", rng.randint(0, 5))]), 0.5)
            for i in range(150)]
    found = same_story(spark.createDataFrame(rows, "source string, link string, timestamp timestamp_ntz, headline string, x double"),
                       spark.createDataFrame([(r[1], 0.5) for r in rows], "link string, sentiment_score double"), threshold)
    words = {r[1]: set(r[3].lower().split()) for r in rows}
    want = sorted((a[1], b[1]) for a in rows for b in rows if a[0] < b[0] and a[2].date() == b[2].date()
                  and len(words[a[1]] & words[b[1]]) >= threshold * len(words[a[1]] | words[b[1]]) - 1e-9)
    assert sorted((r.link_a, r.link_b) for r in found.collect()) == want and want


def test_pages_are_requested_until_they_are_stored(spark, tmp_path):
    urls = spark.createDataFrame([(1, "http://x/a"), (1, "http://x/b"), (1, "http://y/c"), (2, "http://x/a"), (2, "http://x/b"), (3, "http://x/b")],
                                 "batch_id long, url string")
    up = str(tmp_path / "up")

    def transport():
        import os

        def get(url):
            if url.endswith("c"):
                raise TimeoutError("no answer")
            return (200, f"<p>{url}") if url.endswith("a") or os.path.exists(up) else (404, None)
        return get

    table = pages.PageTable(spark, str(tmp_path / "store"))
    assert table.land(urls.filter("batch_id = 1"), transport) == [1]
    open(up, "w").close()
    assert table.land(urls, transport) == [2, 3] and table.land(urls, transport) == []
    assert rows_of(table.read().select("batch_id", "url", "http_status")) == [
        (1, "http://x/a", 200), (1, "http://x/b", 404), (1, "http://y/c", 599), (2, "http://x/b", 200)]


def test_feeds_are_read_once_for_all_loads(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    urls = spark.createDataFrame([(load, f"http://x/{load}") for load in range(5)], "batch_id long, url string")
    table = pages.PageTable(spark, str(tmp_path / "store"))
    assert table.land(urls.mapInArrow(count, urls.schema), lambda: lambda url: (200, url)) == [0, 1, 2, 3, 4]
    assert read.value == 5 and table.read().count() == 5


def test_keys_are_added_when_a_request_is_sent(spark):
    outlets = spark.createDataFrame([("g", "json_api", "http://g/s?q=a", True), ("n", "json_api_paged", "http://n/s", True), ("r", "rss", "http://r", True)],
                                    "source string, kind string, endpoint string, active boolean")

    def transport():  # answers with the URL it was asked for; the keys below are made up for the test
        return lambda url: (200, url)

    sent = fetch.fetch_payloads(fetch.plan_requests(outlets, 1), fetch.with_keys(transport, {"http://g": "k1", "http://n": "k2"}),
                                count_documents=lambda text: int("page=2" not in text), backoff_seconds=0.0).collect()
    assert sorted((r.url, r.payload) for r in sent) == [
        ("http://g/s?q=a&show-fields=trailText", "http://g/s?q=a&show-fields=trailText&api-key=k1"),
        *[(f"http://n/s?page={p}", f"http://n/s?page={p}&api-key=k2") for p in range(3)], ("http://r", "http://r")]
