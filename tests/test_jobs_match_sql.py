"""Each job equals its SQL statement on the scale-0.01 tables and on the odd tables
(NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tonal.plans import expected_sql as X
from tonal.plans import jobs

CASES = {
    "bronze_full_refresh": X.BRONZE_FULL_REFRESH,
    "bronze_incremental": X.BRONZE_INCREMENTAL,
    "bronze_watermark": X.BRONZE_WATERMARK,
    "source_watermarks": X.SOURCE_WATERMARKS,
    "late_rows": X.LATE_ROWS,
    "incremental_full_diff": X.INCREMENTAL_FULL_DIFF,
    "silver_articles": X.SILVER_ARTICLES,
    "gold_articles_scored": X.GOLD_ARTICLES_SCORED,
    "gold_daily": X.GOLD_DAILY,
    "gold_total": X.GOLD_TOTAL,
    "gold_reconcile": X.GOLD_RECONCILE,
    "cross_outlet_links": X.CROSS_OUTLET_LINKS,
    "load_counts": X.LOAD_COUNTS,
    "article_versions": X.ARTICLE_VERSIONS,
    "outlet_daily_volume": X.OUTLET_DAILY_VOLUME,
    "top_resighted_links": X.TOP_RESIGHTED_LINKS,
    "repeated_sightings": X.REPEATED_SIGHTINGS,
    "future_dated_rows": X.FUTURE_DATED_ROWS,
    "link_variants": X.LINK_VARIANTS,
    "source_freshness": X.SOURCE_FRESHNESS,
    "freshness_by_load": X.FRESHNESS_BY_LOAD,
    "dq_not_null": X.DQ_NOT_NULL,
    "dq_unique": X.DQ_UNIQUE,
    "dq_accepted_values": X.DQ_ACCEPTED_VALUES,
    "dq_relationships": X.DQ_RELATIONSHIPS,
    "dq_between": X.DQ_BETWEEN,
    "dq_positive": X.DQ_POSITIVE,
    "unscored_articles": X.UNSCORED_ARTICLES,
    "scoring_requests": X.SCORING_REQUESTS,
    "parse_replies": X.PARSE_REPLIES,
    "score_rejects": X.SCORE_REJECTS,
    "score_coverage": X.SCORE_COVERAGE,
    "stale_scores": X.STALE_SCORES,
    "score_incremental": X.SCORE_INCREMENTAL,
    "scoring_run_summary": X.SCORING_RUN_SUMMARY,
    "gold_daily_after_scoring": X.GOLD_DAILY_AFTER_SCORING,
    "resolve_links": X.RESOLVE_LINKS,
    "fetch_outcomes": X.FETCH_OUTCOMES,
    "dq_suite": X.DQ_SUITE,
    "outlet_tone_trend": X.OUTLET_TONE_TREND,
    "score_drift": X.SCORE_DRIFT,
    "paged_first_n": X.PAGED_FIRST_N,
    "ingest_guardian": X.INGEST_GUARDIAN,
    "ingest_nytimes": X.INGEST_NYTIMES,
    "headline_word_tone": X.HEADLINE_WORD_TONE,
    "same_story_tone": X.SAME_STORY_TONE,
    "revision_tone_gap": X.REVISION_TONE_GAP,
    "article_history": X.ARTICLE_HISTORY,
    "request_plan": X.REQUEST_PLAN,
    "gold_restatements": X.GOLD_RESTATEMENTS,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder), CASES[name])
