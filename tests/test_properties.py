"""Property tests: the one-job replays equal a literal load-by-load (run-by-run) replay."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tonal.operators import bronze as B
from tonal.operators import scoring
from tonal.schemas import ARTICLE_SCORES, MODEL_REPLIES, RAW_ARTICLES

T0 = datetime(2024, 1, 1)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

raw_row = st.tuples(st.integers(1, 4), st.sampled_from(["a", "b"]),
                    st.sampled_from([None, "x", "y", "z"]),
                    st.one_of(st.none(), st.integers(0, 6)))


def literal_replay(rows):
    """Loads applied one by one, exactly as stated: per-outlet strict watermark, newest
    row per (outlet, link), whole-row upsert, NULL links inserted."""
    keyed, null_links = {}, []
    for load in sorted({r[1] for r in rows}):
        held = list(keyed.values()) + null_links
        batch = [r for r in rows if r[1] == load]
        marks = {}
        for src in {r[2] for r in batch}:
            times = [h[4] for h in held if h[2] == src and h[4] is not None]
            marks[src] = max(times) if times else None
        passing = [r for r in batch if marks[r[2]] is None or (r[4] is not None and r[4] > marks[r[2]])]
        best = {}
        for r in passing:
            rank = (r[4] is None, r[4] or datetime.min, r[0])
            if (r[2], r[3]) not in best or rank > best[(r[2], r[3])][0]:
                best[(r[2], r[3])] = (rank, r)
        for (src, link), (_, r) in best.items():
            if link is None:
                null_links.append(r)
            else:
                keyed[(src, link)] = r
    return sorted(r[0] for r in list(keyed.values()) + null_links)


@SETTINGS
@given(st.lists(raw_row, min_size=1, max_size=25))
def test_bronze_replay_equals_literal_replay(spark, rows):
    # (ingest_seq, batch_id, source, link, timestamp)
    full = [(i + 1, b, s, l, None if h is None else T0 + timedelta(hours=h)) for i, (b, s, l, h) in enumerate(rows)]
    df = spark.createDataFrame([(seq, b, T0, s, "h", l, "body", ts) for seq, b, s, l, ts in full], RAW_ARTICLES)
    expected = literal_replay(full)
    assert sorted(r.ingest_seq for r in B.apply_loads(df).collect()) == expected
    # The same loads in two steps, the second starting from the stored load cursor.
    first, rest = df.filter("batch_id <= 2"), df.filter("batch_id > 2")
    bronze = B.apply_loads(first)
    marks = B.advance_marks(first, None)
    if rest.count():
        bronze = B.upsert(bronze, B.load_winners(rest, start_marks=marks))
    assert sorted(r.ingest_seq for r in bronze.collect()) == expected


reply_row = st.tuples(st.integers(1, 4), st.sampled_from(["p", "q", "r", "s"]),
                      st.sampled_from(["0.5", "-2", "x", None, "1e0"]))


def literal_runs(replies, prior):
    scored, stored = set(prior), {}
    for run in sorted({r[1] for r in replies}):
        new = {}
        for reply_id, run_id, link, response in sorted(r for r in replies if r[1] == run):
            ok = response is not None and response != "x"
            if ok and link not in scored and link not in new:
                new[link] = reply_id
        scored |= set(new)
        stored.update(new)
    return stored


@SETTINGS
@given(st.lists(reply_row, min_size=1, max_size=20), st.sets(st.sampled_from(["p", "q", "r", "s"]), max_size=2))
def test_score_replay_equals_literal_runs(spark, rows, prior):
    replies = [(i + 1, run, link, resp) for i, (run, link, resp) in enumerate(rows)]
    df = spark.createDataFrame([(rid, run, link, T0, resp, None if resp else "failed")
                                for rid, run, link, resp in replies], MODEL_REPLIES)
    scores = spark.createDataFrame([(link, 0.0, T0) for link in prior], ARTICLE_SCORES)
    got = {r.link: r.reply_id for r in scoring.replay_runs(df, scores).collect()}
    assert got == literal_runs(replies, prior)
