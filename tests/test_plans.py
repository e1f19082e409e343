"""Plan shape: core layers stay in the JVM and deduplication limits before shuffling."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tonal.operators import bronze as B
from tonal.operators import layers, profiles, quality
from tonal.plans import jobs
from tonal.session import configure
from tonal.sources.tables import Inputs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python(spark):
    configure(spark)
    i = Inputs(spark, data_dir("sf0.01"))
    raw, scores = i.raw_articles, i.article_scores
    bronze = B.apply_loads(raw)
    silver = layers.silver_articles(bronze)
    gold = layers.articles_scored(silver, scores)
    frames = [bronze, silver, gold, layers.daily_tone(gold), layers.total_tone(gold),
              B.late_rows(raw), profiles.article_versions(raw), profiles.link_variants(raw),
              profiles.top_resighted_links(raw), quality.bronze_silver_suite(bronze, silver)]
    for df in frames:
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text, text[:2000]


def test_newest_row_is_limited_before_the_shuffle(spark):
    configure(spark)
    raw = Inputs(spark, data_dir("sf0.01")).raw_articles
    text = plan(B.load_winners(raw))
    assert "WindowGroupLimit" in text and "Partial" in text
    partial = text.index("Partial")
    assert text.rfind("Exchange hashpartitioning(source", 0, partial) != -1


@pytest.mark.parametrize("name", [
    "dq_not_null", "dq_unique", "dq_accepted_values", "dq_relationships", "dq_between", "dq_positive", "source_watermarks",
    "incremental_full_diff", "cross_outlet_links", "score_coverage", "stale_scores"])
def test_reports_write_no_layer_and_read_no_bodies(spark, name, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("a report wrote a table")

    monkeypatch.setattr(jobs.LayerStore, "write", refuse)
    monkeypatch.setattr(jobs.BronzeTable, "apply", refuse)
    assert "body#" not in plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
