"""Named jobs over a folder of landed tables.

Each public function takes ``(spark, folder)``, where ``folder`` holds the landed
tables as ``<name>.parquet``, runs one job and returns its result as a DataFrame.  Jobs
that maintain a stored layer write it under a fresh folder inside the cluster's shared
checkpoint folder and return the stored result read back.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.operators import bronze as B
from tonal.operators import freshness, layers, profiles, quality, restatements, scoring, stories
from tonal.operators.common import materialize
from tonal.functions import html as H
from tonal.plans import recovery
from tonal.plans.store import ArticleHistory, BronzeTable, LayerStore, RawTable, ScoreTable
from tonal.sources import fetch
from tonal.sources import payloads as P
from tonal.schemas import EXTRACT_COLUMNS, SCORE_COLUMNS
from tonal.session import configure, run_dir
from tonal.sources.tables import Inputs, read_optional

# The load checked by ``bronze_watermark`` and the instant ``source_freshness`` is
# measured at, unless a caller passes others.
DEFAULT_CHECK_LOAD = 31
DEFAULT_AS_OF = datetime(2026, 4, 30, 12, 0, 0)


class Run:
    """One job run: the landed inputs and a fresh folder for the layers it writes.

    ``bronze``, ``silver`` and ``gold_articles`` store their layer.  The ``_rows`` properties
    are the same rows unwritten, for reports that need few columns of them.
    """

    def __init__(self, spark: SparkSession, folder: str, label: str = "run",
                 root: str | None = None):
        self.spark = configure(spark)
        self.inputs = Inputs(spark, folder)
        self.root = root or run_dir(spark, label)
        self.layers = LayerStore(spark, self.root)
        self.bronze_table = BronzeTable(spark, self.root)

    @cached_property
    def raw(self) -> DataFrame:
        return self.inputs.raw_articles

    @cached_property
    def scores(self) -> DataFrame:
        return self.inputs.article_scores.select(*SCORE_COLUMNS)

    @cached_property
    def scores_if_any(self) -> DataFrame | None:
        """The stored scores, or None when no score table exists yet (a first run)."""
        table = read_optional(self.spark, self.inputs.folder, "article_scores")
        return None if table is None else table.select(*SCORE_COLUMNS)

    @cached_property
    def bronze(self) -> DataFrame:
        """Bronze after every load of raw, applied incrementally."""
        self.bronze_table.apply(self.raw)
        return self.bronze_table.read()

    @cached_property
    def silver(self) -> DataFrame:
        return self.layers.write("silver", layers.silver_articles(self.bronze, upserted=True))

    @cached_property
    def bronze_rows(self) -> DataFrame:
        return B.apply_loads(self.raw)

    @cached_property
    def silver_rows(self) -> DataFrame:
        return layers.silver_articles(self.bronze_rows, upserted=True)

    @cached_property
    def gold_rows(self) -> DataFrame:
        return layers.articles_scored(self.silver_rows, self.scores)

    def gold(self, scores: DataFrame | None = None) -> DataFrame:
        """Rebuild the gold articles table; both gold reports read this stored result."""
        return self.layers.write("gold_articles_scored",
                                 layers.articles_scored(self.silver, self.scores if scores is None else scores))

    @cached_property
    def gold_articles(self) -> DataFrame:
        return self.gold()

    @cached_property
    def gold_daily(self) -> DataFrame:
        return self.layers.write("gold_daily", layers.daily_tone(self.gold_articles)).orderBy(
            F.col("article_date").desc_nulls_first(), "source")

    @cached_property
    def gold_total(self) -> DataFrame:
        return self.layers.write("gold_total", layers.total_tone(self.gold_articles))


# --- bronze ------------------------------------------------------------------------

def bronze_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """First load of all raw sightings into bronze, overwritten whole."""
    run = Run(spark, folder, "bronze-full")
    return run.layers.write("bronze", B.full_refresh(run.raw), partition_by="source")


def bronze_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every daily load into bronze (watermark, newest row, upsert)."""
    return Run(spark, folder, "bronze-incremental").bronze


def bronze_watermark(spark: SparkSession, folder: str, batch_id: int = DEFAULT_CHECK_LOAD) -> DataFrame:
    """Rows of one load that pass the watermark left by the loads before it."""
    return B.rows_passing_load(Run(spark, folder, "watermark").raw, batch_id)


def source_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Each outlet's load cursor in bronze, and its bronze row count."""
    return B.watermark_report(Run(spark, folder, "watermarks").bronze_rows)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sightings the incremental replay drops as late."""
    return B.late_rows(Run(spark, folder, "late").raw)


def incremental_full_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Articles lost or left stale by late data: incremental bronze against a full refresh."""
    run = Run(spark, folder, "diff")
    return B.incremental_vs_full(B.full_refresh(run.raw), run.bronze_rows)


# --- silver and gold ---------------------------------------------------------------

def silver_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The silver table: all outlets' bronze rows, newest per (link, outlet)."""
    return Run(spark, folder, "silver").silver


def gold_articles_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Silver articles with their stored scores attached."""
    return Run(spark, folder, "gold").gold_articles


def gold_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Average tone and count per outlet and day, newest day first."""
    return Run(spark, folder, "gold").gold_daily


def gold_total(spark: SparkSession, folder: str) -> DataFrame:
    """Average tone and count per outlet."""
    return Run(spark, folder, "gold").gold_total


def gold_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Do the daily figures add up to the per-outlet totals?"""
    run = Run(spark, folder, "gold")
    return layers.reconcile(run.gold_daily, run.gold_total)


def cross_outlet_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links carried by more than one outlet in silver."""
    return layers.cross_outlet_links(Run(spark, folder, "silver").silver_rows)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of stored tone per outlet."""
    return profiles.approx_score_quantiles(Run(spark, folder, "gold").gold_rows)


# --- raw profiles ------------------------------------------------------------------

def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct links, undated rows and append times per load and outlet."""
    return profiles.load_counts(Run(spark, folder, "profile").raw)


def article_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings and revisions per outlet and link."""
    return profiles.article_versions(Run(spark, folder, "profile").raw)


def outlet_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings, distinct links and empty bodies per outlet and day."""
    return profiles.outlet_daily_volume(Run(spark, folder, "profile").raw)


def approx_distinct_links_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct links per outlet and day."""
    return profiles.approx_distinct_links_daily(Run(spark, folder, "profile").raw)


def top_resighted_links(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most re-sighted links."""
    return profiles.top_resighted_links(Run(spark, folder, "profile").raw)


def repeated_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings appended more than once in one load."""
    return profiles.repeated_sightings(Run(spark, folder, "profile").raw)


def future_dated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows published after they were loaded."""
    return profiles.future_dated_rows(Run(spark, folder, "profile").raw)


def link_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Link strings naming the same article apart from scheme, query, fragment or slash."""
    return profiles.link_variants(Run(spark, folder, "profile").raw)


# --- freshness ---------------------------------------------------------------------

def source_freshness(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Freshness status per active outlet at ``as_of``."""
    run = Run(spark, folder, "freshness")
    return freshness.source_freshness(run.raw, run.inputs.outlets, as_of)


def freshness_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """The freshness gate replayed at every load."""
    run = Run(spark, folder, "freshness")
    return freshness.freshness_by_load(run.raw, run.inputs.outlets)


# --- quality checks ----------------------------------------------------------------

def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows with NULL link, headline, source or timestamp."""
    return quality.not_null(Run(spark, folder, "dq").bronze_rows,
                            ["link", "headline", "source", "timestamp"],
                            ["ingest_seq", "source", "link"])


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Links that repeat in the gold articles table."""
    return quality.unique(Run(spark, folder, "dq").gold_rows, "link")


def dq_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Outlet labels in silver outside the accepted outlets."""
    return quality.accepted_values(Run(spark, folder, "dq").silver_rows, "source")


def dq_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Stored scores whose link has no silver article."""
    run = Run(spark, folder, "dq")
    return quality.relationships(run.scores, run.silver_rows, "link").select(*SCORE_COLUMNS)


def dq_between(spark: SparkSession, folder: str) -> DataFrame:
    """Gold article scores outside [-1, 1]."""
    return quality.between(Run(spark, folder, "dq").gold_rows, "sentiment_score", -1.0, 1.0) \
        .select("link", "source", "sentiment_score")


def dq_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Gold daily rows whose article count is not positive."""
    return quality.positive(layers.daily_tone(Run(spark, folder, "dq").gold_rows), "total_articles") \
        .select("source", "article_date", "total_articles")


def dq_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared check per layer, with failures and status per check."""
    run = Run(spark, folder, "dq")
    return quality.with_status(quality.union_all([
        quality.bronze_silver_suite(run.bronze, run.silver),
        quality.gold_suite(run.silver, run.gold_articles, run.gold_daily, run.gold_total),
    ]))


# --- scoring -----------------------------------------------------------------------

def unscored_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Silver articles whose link has no stored score (all of them before any score
    table exists)."""
    run = Run(spark, folder, "scoring")
    return scoring.unscored_articles(run.silver, run.scores_if_any)


def scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The model input for each distinct unscored link."""
    run = Run(spark, folder, "scoring")
    return scoring.scoring_requests(scoring.unscored_articles(run.silver, run.scores_if_any))


def parse_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded model reply read as a number and clamped, or rejected."""
    replies = Run(spark, folder, "scoring").inputs.model_replies
    return scoring.parse_replies(replies).select("reply_id", "run_id", "link", "parsed",
                                                 "clamped", "ok")


def score_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Model calls that gave no usable score, with the reason."""
    replies = Run(spark, folder, "scoring").inputs.model_replies
    return scoring.reject_reasons(scoring.parse_replies(replies)).select(
        "reply_id", "run_id", "link", "reason", "detail")


def score_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet: silver articles with a stored score, and the share."""
    run = Run(spark, folder, "scoring")
    return scoring.score_coverage(run.silver_rows, run.scores)


def stale_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scored articles whose silver version is newer than the score."""
    run = Run(spark, folder, "scoring")
    return scoring.stale_scores(run.silver_rows, run.scores)


def _replayed_scores(run: Run) -> ScoreTable:
    """The score table after replaying every recorded scoring run."""
    table = ScoreTable(run.spark, f"{run.root}/score_table", prior=run.scores)
    table.apply(run.inputs.model_replies)
    return table


def score_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Scores stored by replaying the recorded scoring runs: one per unscored link."""
    table = _replayed_scores(Run(spark, folder, "scoring"))
    return table.run_rows().select("link", "run_id", "reply_id", "sentiment_score", "scored_at")


def scoring_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per scoring run: calls, stored scores, failures, unparsable, ignored and clamped."""
    run = Run(spark, folder, "scoring")
    table = _replayed_scores(run)
    return scoring.run_summary(run.inputs.model_replies, table.run_rows())


def gold_daily_after_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Daily tone per outlet once the replayed runs' scores are stored."""
    run = Run(spark, folder, "scoring")
    table = _replayed_scores(run)
    gold = run.gold(table.scores())
    return run.layers.write("gold_daily", layers.daily_tone(gold))


# --- ingest --------------------------------------------------------------------------

def _append(run: Run, out: P.Extract, commit: str) -> DataFrame:
    """Append an extract to the run's raw table (over the landed raw rows)."""
    table = RawTable(run.spark, run.root, base=run.raw)
    return table.append(out.outcome, commit)


def ingest_guardian(spark: SparkSession, folder: str) -> DataFrame:
    """Guardian search responses to raw rows, appended to the raw table."""
    run = Run(spark, folder, "ingest")
    return _append(run, P.extract_guardian(run.inputs.payloads), "guardian") \
        .select(*EXTRACT_COLUMNS)


def ingest_nytimes(spark: SparkSession, folder: str) -> DataFrame:
    """Paged NYT search responses to raw rows, appended to the raw table."""
    run = Run(spark, folder, "ingest")
    return _append(run, P.extract_nytimes(run.inputs.payloads), "nytimes") \
        .select(*EXTRACT_COLUMNS)


def ingest_rss(spark: SparkSession, folder: str) -> DataFrame:
    """RSS feeds to raw rows, appended to the raw table."""
    run = Run(spark, folder, "ingest")
    return _append(run, P.extract_rss(run.inputs.payloads), "rss").select(*EXTRACT_COLUMNS)


def ingest_aggregator(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregator items to full-text raw rows, appended to the raw table."""
    run = Run(spark, folder, "ingest")
    i = run.inputs
    out = P.extract_aggregator(i.payloads, i.link_resolutions, i.article_pages)
    return _append(run, out, "aggregator").select(*EXTRACT_COLUMNS)


def ingest_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One extract of all outlets appended to the raw table, with new ``ingest_seq``s."""
    run = Run(spark, folder, "ingest")
    i = run.inputs
    out = P.extract_all(i.payloads, i.link_resolutions, i.article_pages)
    return _append(run, out, "all").select(*EXTRACT_COLUMNS, "ingest_seq")


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads and items that could not become article rows, with the reason."""
    i = Run(spark, folder, "ingest").inputs
    return P.extract_all(i.payloads, i.link_resolutions, i.article_pages).rejects


def normalize_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every publication-date text in the fetched payloads, read as naive UTC."""
    return P.publication_dates(Run(spark, folder, "ingest").inputs.payloads)


def paged_first_n(spark: SparkSession, folder: str, target: int = 100) -> DataFrame:
    """The first documents of each paged NYT request."""
    docs = P.first_documents(Run(spark, folder, "ingest").inputs.payloads, target)
    return docs.select("request_id", "rank", "page", "item_pos", "payload_id",
                       F.col("doc.web_url").alias("web_url"))


def html_unescape(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bodies whose HTML character references decode to different text."""
    raw = Run(spark, folder, "ingest").raw.filter(F.col("body").isNotNull())
    decoded = raw.select("ingest_seq", "source", "body", H.html_unescape(F.col("body")).alias("decoded"))
    return decoded.filter(F.col("decoded") != F.col("body"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every downloaded page with status 200 and HTML."""
    return P.page_texts(Run(spark, folder, "ingest").inputs.article_pages)


def resolve_links(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregator feed links with their publisher URL."""
    return P.resolve_links(Run(spark, folder, "ingest").inputs.link_resolutions)


def aggregator_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: aggregator items through resolution, download, extraction and dating."""
    i = Run(spark, folder, "ingest").inputs
    return P.aggregator_funnel(i.payloads, i.link_resolutions, i.article_pages)


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested page: attempts, rate-limited attempts, final status and timing."""
    return fetch.outcomes(Run(spark, folder, "ingest").inputs.payloads)


# --- further reports ---------------------------------------------------------------

def outlet_tone_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day article-weighted tone per outlet and day, from the daily gold report."""
    return layers.tone_trend(Run(spark, folder, "gold").gold_daily)


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly share of stored scores at exactly -1, 0 and 1 per outlet."""
    return layers.score_extremes_weekly(Run(spark, folder, "gold").gold_articles)


def headline_word_tone(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet and headline word: how many scored articles have it, and their mean tone."""
    return stories.word_tone(Run(spark, folder, "gold").gold_rows)


def same_story_tone(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Scored articles of different outlets on one story, with the tone of each."""
    run = Run(spark, folder, "stories")
    return stories.same_story(run.silver_rows, run.scores, threshold)


def revision_tone_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet: how long after their last score scored articles were revised."""
    run = Run(spark, folder, "revisions")
    return stories.revision_gaps(materialize(stories.revised_after_scoring(run.silver_rows, run.raw, run.scores)))


def gold_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each daily tone figure as first reported and as it stands in the latest report."""
    run = Run(spark, folder, "restatements")
    periods = materialize(restatements.load_periods(run.raw))
    scores = restatements.dated_scores(run.scores, periods).unionByName(
        restatements.run_scores(scoring.replay_runs(run.inputs.model_replies, run.scores), periods))
    return restatements.restated_days(B.version_spans(B.load_versions(run.raw)), scores)


# --- history and recovery ------------------------------------------------------------

def article_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of an article that bronze ever held, with the loads between which it stood."""
    run = Run(spark, folder, "history")
    history = ArticleHistory(run.spark, run.root)
    history.apply(run.raw)
    return history.read()


def catch_up_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all landed loads that raw lacks, and list the articles that changed."""
    run = Run(spark, folder, "catch-up")
    i = run.inputs
    return recovery.catch_up(RawTable(run.spark, run.root, base=run.raw), run.bronze_table, run.layers,
                             i.payloads, i.link_resolutions, i.article_pages)


def recover_lost_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Bring articles of kept responses that never reached raw into all layers, and list those that changed bronze."""
    run = Run(spark, folder, "recovery")
    return recovery.recover_lost(RawTable(run.spark, run.root, base=run.raw), run.bronze_table, run.layers, run.inputs.past_payloads)


def landing_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Article sightings that raw holds more or less often than the kept responses of the same loads."""
    run = Run(spark, folder, "reconcile")
    return recovery.reconcile_landing(run.inputs.past_payloads, run.raw)


def request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The first request of each active outlet, without keys."""
    return fetch.request_plan(Run(spark, folder, "fetch").inputs.outlets)
