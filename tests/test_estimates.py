"""Sketch-based estimates against exact answers computed with DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, duck
from tonal.plans import expected_sql as X
from tonal.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_links_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = dict(((s, d), (n, k)) for s, d, n, k in duck(folder).execute(
        "SELECT source, CAST(timestamp AS DATE), count(*), count(DISTINCT link) FROM raw_articles "
        "WHERE timestamp IS NOT NULL GROUP BY ALL").fetchall())
    got = jobs.approx_distinct_links_daily(spark, folder).collect()
    assert len(got) == len(exact)
    close = 0
    for r in got:
        n, k = exact[(r.source, r.day)]
        assert r.sightings == n
        close += abs(r.approx_links - k) <= 0.05 * k
    assert close >= 0.99 * len(got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_bracket_their_targets(spark, scale):
    folder = data_dir(scale)
    scores = {}
    for source, score in duck(folder).execute(
            f"SELECT source, sentiment_score FROM ({X.GOLD_ARTICLES_SCORED})").fetchall():
        scores.setdefault(source, []).append(score)
    got = jobs.approx_score_quantiles(spark, folder).collect()
    assert {r.source for r in got} == set(scores)
    for r in got:
        values = [v for v in scores[r.source] if v is not None]
        assert r.n == len(scores[r.source])
        for v, target in ((r.p50, 0.5), (r.p90, 0.9)):
            assert v in values
            below = sum(x < v for x in values) / len(values)
            at_or_below = sum(x <= v for x in values) / len(values)
            assert below - 0.01 <= target <= at_or_below + 0.01
