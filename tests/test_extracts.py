"""An extract run over a transport made up for the test: paging, retries, failures and what reaches the raw table."""

import json

from tonal.plans.extracts import run_extracts
from tonal.plans.store import RawTable
from tonal.schemas import ARTICLE_PAGES, LINK_RESOLUTIONS
from tonal.session import run_dir


def page(*names):
    return json.dumps({"response": {"docs": [
        {"headline": {"main": n}, "web_url": n, "pub_date": "2026-04-01T00:00:00Z", "abstract": n, "lead_paragraph": None} for n in names]}})


def feed(name):
    return f"<rss><channel><item><title>{name}</title><link>{name}</link><pubDate>Mon, 1 Jan 2024 10:00:00 GMT</pubDate></item></channel></rss>"


ANSWERS = {  # each URL's answers, try by try
    "http://n/1?page=0": [(429, "later"), (200, page("a", "b"))], "http://n/1?page=1": [(200, '{"response": {"docs": NaN}}')],
    "http://n/1?page=2": [(500, None), (None, None), (200, page("c"))], "http://n/1?page=3": [(200, page())],
    "http://n/2?page=0": [(200, page("d"))], "http://n/2?page=1": [(503, "")] * 9,
    "http://n/3?page=0": [(200, page("e", "f", "g", "h"))],
    "http://b/": [(404, None), (200, feed("i"))], "http://p/": [(200, "<rss><channel>")]}


def transport():
    tries = {}

    def get(url):
        tries[url] = tries.get(url, 0) + 1
        return ANSWERS[url][tries[url] - 1]
    return get


def no_transport():
    raise AssertionError("a landed run is not requested again")


def test_extract_run(spark):
    requests = spark.createDataFrame(
        [(1, "nytimes", 9, "http://n/1?page=0", True), (2, "nytimes", 9, "http://n/2?page=0", True), (3, "nytimes", 9, "http://n/3?page=0", True),
         (4, "bbc", 9, "http://b/", False), (5, "npr", 9, "http://p/", False)],
        "request_id bigint, source string, batch_id bigint, url string, paged boolean")
    raw = RawTable(spark, run_dir(spark, "test-extracts"))
    others = spark.createDataFrame([], LINK_RESOLUTIONS), spark.createDataFrame([], ARTICLE_PAGES)
    log = run_extracts(requests, transport, raw, "run", *others, target=4, backoff_seconds=0)
    expected = [
        (1, 0, 1, 429, 0), (1, 0, 2, 200, 2), (1, 1, 1, 200, 0), (1, 2, 1, 500, 0), (1, 2, 2, None, 0), (1, 2, 3, 200, 1), (1, 3, 1, 200, 0),
        (2, 0, 1, 200, 0), *((2, 1, n, 503, 0) for n in range(1, 5)), (3, 0, 1, 200, 4),
        (4, 1, 1, 404, 0), (4, 1, 2, 200, 1), (5, 1, 1, 200, 0)]

    def tries(rows):
        return sorted(((r.request_id, r.page, r.attempt, r.status, r.articles) for r in rows.collect()), key=lambda r: r[:3])

    assert tries(log) == expected
    assert sorted(r.link for r in raw.read().collect()) == list("abcefghi")
    again = run_extracts(requests, no_transport, raw, "run", *others, target=4)
    assert tries(again) == expected and raw.read().count() == 8
