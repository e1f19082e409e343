"""Extractors against a plain Python reading of the same rules, and unit cases."""

from __future__ import annotations

from datetime import datetime

import pytest
from tonal.sources import payloads as P


def _set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_feed_edge_cases(spark):
    # Feeds made up for the test: an empty channel, an item without description,
    # a cut-off feed, an undeclared entity, escaped HTML in a description.
    feeds = [
        "<rss><channel></channel></rss>",
        "<rss><channel><item><title> T </title><link>l</link><pubDate>Mon, 1 Jan 2024 10:00:00 GMT</pubDate></item></channel></rss>",
        "<rss><channel><item><title>cut",
        "<rss><channel><item><title>a&nbsp;b</title></item></channel></rss>",
        "<rss><channel><item><title>x</title><description>a &amp;amp; b &lt;b&gt;</description><pubDate>1 Jan 2024 10:00:00 UT</pubDate></item></channel></rss>",
        None,
    ]
    rows = [(i, i, "bbc", 1, 1, 1, 200, datetime(2024, 1, 1), f) for i, f in enumerate(feeds)]
    payloads = spark.createDataFrame(rows, "payload_id bigint, request_id bigint, source string, batch_id bigint, page int, attempt int, status int, fetched_at timestamp_ntz, payload string")
    out = P.extract_rss(payloads)
    got = {r.payload_id: (r.headline, r.body) for r in out.rows.collect()}
    assert got == {1: (" T ", None), 4: ("x", "a & b <b>")}
    rejected = sorted(r.payload_id for r in out.rejects.collect())
    assert rejected == [2, 3, 5]


def test_paged_first_n(spark):
    import json

    def page(n):
        return json.dumps({"response": {"docs": [{"web_url": f"u{i}", "abstract": "a",
                                                  "pub_date": "2024-01-01T00:00:00Z"} for i in range(n)]}})
    sizes = [10, 10, 0, 10]
    rows = [(p, 7, "nytimes", 1, p, 1, 200, datetime(2024, 1, 1), page(n)) for p, n in enumerate(sizes)]
    payloads = spark.createDataFrame(rows, "payload_id bigint, request_id bigint, source string, batch_id bigint, page int, attempt int, status int, fetched_at timestamp_ntz, payload string")
    assert P.first_documents(payloads, 100).count() == 20
    ranks = sorted(r.rank for r in P.first_documents(payloads, 15).collect())
    assert ranks == list(range(1, 16))


def test_body_fallback(spark):
    import json
    docs = [{"abstract": "a", "lead_paragraph": "b"}, {"abstract": "\t", "lead_paragraph": "b"},
            {"abstract": None, "lead_paragraph": "b"}, {"abstract": "", "lead_paragraph": ""},
            {"abstract": "", "lead_paragraph": None}]
    for d in docs:
        d["pub_date"] = "2024-01-01T00:00:00Z"
    payload = json.dumps({"response": {"docs": docs}})
    empty = json.dumps({"response": {"docs": []}})
    rows = [(1, 1, "nytimes", 1, 0, 1, 200, datetime(2024, 1, 1), payload),
            (2, 1, "nytimes", 1, 1, 1, 200, datetime(2024, 1, 1), empty)]
    payloads = spark.createDataFrame(rows, "payload_id bigint, request_id bigint, source string, batch_id bigint, page int, attempt int, status int, fetched_at timestamp_ntz, payload string")
    got = sorted((r.item_pos, r.body) for r in P.extract_nytimes(payloads).rows.collect())
    # A blank abstract falls back to the lead; an absent lead gives a NULL body, which
    # is kept (only blank strings are dropped).
    assert got == [(0, "a"), (1, "b"), (2, None), (4, None)]


def test_text_that_is_not_one_json_document_is_a_reject(spark):
    good = '{"response": {"results": [{"webTitle": "T", "webUrl": "u", "webPublicationDate": "2026-01-01T00:00:00Z"}]}}'
    texts = [good, f" {good}\n", f"{good}] x", f"{good}] ]", f"{good}, {good}", f"{good} x", f"{good},", good[:-1], "NaN", "[]", "", None,
             good.replace('"T"', "NaN"), good + '] , [{"last":1}']  # made up for the test
    rows = [(i, i, "guardian", 1, 1, 1, 200, None, text) for i, text in enumerate(texts)]
    payloads = spark.createDataFrame(rows, "payload_id bigint, request_id bigint, source string, batch_id bigint, page int, attempt int, status int, fetched_at timestamp_ntz, payload string")
    out = P.extract_guardian(payloads)
    assert sorted(r.payload_id for r in out.rows.collect()) == [0, 1]
    assert sorted((r.payload_id, r.reason, r.raw_text) for r in out.rejects.collect()) == [
        (i, "unparsable_payload", texts[i]) for i in range(2, len(texts))]
    paged = P.extract_nytimes(payloads.replace("guardian", "nytimes", "source"))
    assert sorted(r.payload_id for r in paged.rejects.collect()) == list(range(len(texts)))
