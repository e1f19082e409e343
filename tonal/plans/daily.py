"""One full daily run, and a tone-model client for an OpenAI-style HTTP endpoint.

The run: request each outlet's articles and the publisher pages they need, ingest all landed payloads into raw, gate on source freshness, load bronze, rebuild
silver, gate on bronze and silver checks, score each new link once, rebuild gold, gate
on gold checks.  A failed gate stops the run before the next stage (so no model calls
are paid for bad data); the returned report says which stages ran and why it stopped.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.operators import freshness, layers, quality, scoring
from tonal.operators.common import assign_sequence, materialize
from tonal.plans.store import BronzeTable, LayerStore, RawTable, ScoreTable
from tonal.schemas import PAYLOADS
from tonal.session import configure, path_exists
from tonal.sources import fetch
from tonal.sources import payloads as P
from tonal.sources.pages import PageTable, item_urls
from tonal.sources.tables import Inputs

REPORT_SCHEMA = "stage string, status string, rows bigint, detail string"


def chat_completions_client(url: str, api_key: str, model: str, timeout: float = 60.0
                            ) -> Callable[[], Callable[[str, str], str]]:
    """A client factory for an OpenAI-style ``/chat/completions`` endpoint."""

    def factory() -> Callable[[str, str], str]:
        def call(instruction: str, prompt: str) -> str:
            body = json.dumps({"model": model, "messages": [
                {"role": "system", "content": instruction},
                {"role": "user", "content": prompt}]}).encode()
            req = urllib.request.Request(url, data=body, headers={
                "Content-Type": "application/json", "Authorization": f"Bearer {api_key}"})
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                answer = json.load(resp)
            return answer["choices"][0]["message"]["content"]
        return call

    return factory


def score_new_articles(silver: DataFrame, table: ScoreTable, client_factory, run_id: int,
                       run_ts: datetime, parallelism: int | None = None) -> DataFrame:
    """Call the model for each distinct unscored link and store the run.

    The replies are persisted by :meth:`ScoreTable.apply` before they are split into
    scores and rejects.  Returns the scores this run stored.
    """
    requests = scoring.scoring_requests(scoring.unscored_articles(silver, table.scores()))
    replies = materialize(scoring.score_articles(requests, client_factory, parallelism))
    numbered = assign_sequence(replies, run_id << 40, "reply_id", stored=True)
    table.apply(numbered.select(
        "reply_id", F.lit(run_id).cast("bigint").alias("run_id"), "link",
        F.lit(run_ts).cast("timestamp_ntz").alias("requested_at"), "response", "error"))
    return table.run_rows([run_id])


def fetch_load(spark: SparkSession, inputs: Inputs, root: str, batch_id: int, transport_factory, **pacing) -> tuple[DataFrame, DataFrame]:
    """Send load ``batch_id``'s requests, land every answer under ``root``, then request the pages its items need.

    Returns all landed payloads and all downloaded pages, the given ones included.  A load that has landed is not
    requested again, so a run that failed later can start anew.  ``pacing`` goes to
    :func:`tonal.sources.fetch.fetch_payloads`.
    """
    landed = f"{root.rstrip('/')}/landed"
    if not path_exists(spark, f"{landed}/load={batch_id}/_SUCCESS"):
        highest = [inputs.payloads.agg(F.max("payload_id")).first()[0] or 0]
        if path_exists(spark, landed):
            highest.append(spark.read.schema(PAYLOADS).parquet(f"{landed}/*").agg(F.max("payload_id")).first()[0] or 0)
        attempts = fetch.fetch_payloads(fetch.plan_requests(inputs.outlets, batch_id), transport_factory, **pacing)
        fetch.land(attempts, max(highest)).write.mode("overwrite").parquet(f"{landed}/load={batch_id}")
    payloads = inputs.payloads.unionByName(spark.read.schema(PAYLOADS).parquet(f"{landed}/*"))
    pages = PageTable(spark, root)
    pages.land(item_urls(payloads.filter(F.col("batch_id") == batch_id), inputs.link_resolutions), transport_factory)
    return payloads, inputs.article_pages.unionByName(pages.as_pages())


def daily_run(spark: SparkSession, folder: str, root: str, client_factory, run_id: int,
              as_of: datetime | None = None, enforce_gates: bool = True,
              parallelism: int | None = None, transport_factory=None, **pacing) -> DataFrame:
    """Run every stage once over the landed tables in ``folder``, keeping state under
    ``root``; returns ``stage, status, rows, detail`` per stage reached.

    With a ``transport_factory`` (see :func:`fetch_load`), the run first fetches load ``run_id``; without one, it takes
    what has landed.  Payloads that land late, for a load already applied, are ingested by the next run, and their
    articles enter bronze without a watermark.

    ``as_of`` is the instant freshness is measured at (default: the newest fetch time
    of the landed payloads).  With ``enforce_gates`` False every stage runs and the
    report still records each gate's failures.
    """
    configure(spark)
    inputs = Inputs(spark, folder)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    report: list[tuple] = []

    def done() -> DataFrame:
        return spark.createDataFrame(report, REPORT_SCHEMA)

    def gate(stage: str, results: DataFrame) -> bool:
        rows = [tuple(r) for r in quality.with_status(results).collect()]
        failed = [f"{t}.{c}:{k}={n}" for t, c, k, n, _ in rows if n]
        report.append((stage, "fail" if failed else "pass", len(rows), "; ".join(failed)))
        return not failed or not enforce_gates

    payloads, pages = inputs.payloads, inputs.article_pages
    if transport_factory is not None:
        payloads, pages = fetch_load(spark, inputs, root, run_id, transport_factory, **pacing)
        report.append(("fetch", "done", payloads.filter(F.col("batch_id") == run_id).count(), ""))

    raw = RawTable(spark, root, base=inputs.raw_articles)
    commit = f"daily-{run_id}"
    todo = raw.not_ingested(payloads, commit)
    appended = raw.append(P.extract_all(todo, inputs.link_resolutions, pages).outcome, commit=commit, loaded_at=now, payloads=todo)
    report.append(("ingest", "done", appended.count(), ""))

    if as_of is None:
        # The run's clock is the time its payloads were fetched.
        as_of = payloads.agg(F.max("fetched_at")).first()[0] or now
    fresh = freshness.source_freshness(raw.read(), inputs.outlets, as_of).collect()
    errors = [f"{r.source}:{r.status}" for r in fresh if r.status == "error"]
    report.append(("freshness", "fail" if errors else "pass", len(fresh), "; ".join(errors)))
    if errors and enforce_gates:
        return done()

    bronze_table = BronzeTable(spark, root)
    applied = bronze_table.apply(raw.read(), recover=True)
    bronze = bronze_table.read()
    report.append(("bronze", "done", len(applied), f"loads {applied[:1]}..{applied[-1:]}"))
    store = LayerStore(spark, root)
    silver = store.write("silver", layers.silver_articles(bronze, upserted=True))
    if not gate("bronze_silver_checks", quality.bronze_silver_suite(bronze, silver)):
        return done()

    scores = ScoreTable(spark, f"{root}/score_table", prior=inputs.article_scores)
    stored = score_new_articles(silver, scores, client_factory, run_id, now, parallelism)
    report.append(("scoring", "done", stored.count(), ""))

    gold = store.write("gold_articles_scored", layers.articles_scored(silver, scores.scores()))
    daily = store.write("gold_daily", layers.daily_tone(gold))
    total = store.write("gold_total", layers.total_tone(gold))
    report.append(("gold", "done", daily.count(), ""))
    gate("gold_checks", quality.gold_suite(silver, gold, daily, total))
    return done()
