"""Extracts from the requests on: send, retry, land every answer, and append the articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonal.plans.store import RawTable
from tonal.schemas import PAYLOADS
from tonal.session import path_exists
from tonal.sources import fetch
from tonal.sources import payloads as P

EXTRACT = ["batch_id", "source", "request_id"]


def failed_extracts(landed: DataFrame) -> DataFrame:
    """The extracts with a page that no try settled."""
    settled = F.coalesce(F.max(F.col("status") == 200), F.lit(False))
    return landed.groupBy(*EXTRACT, "page").agg(settled.alias("settled")).filter(~F.col("settled")).select(*EXTRACT).distinct()


def run_extracts(requests: DataFrame, transport_factory, raw: RawTable, commit: str, resolutions: DataFrame, pages: DataFrame,
                 tries: int = 4, target: int = 100, first_payload_id: int = 0, **pacing) -> DataFrame:
    """Send ``requests``, append the articles of their answers to ``raw``, and return a log with one row per try.

    ``requests`` are as :func:`tonal.sources.fetch.plan_requests` makes them.  A page is tried up to ``tries`` times until it
    answers with status 200.  An extract with a page that never does adds no articles, and the others go on.
    ``articles`` is what a try's answer added to the raw table.

    Every answer lands under the raw table's folder before it is read.  A commit that has landed is not requested
    again, so a run that failed later can start anew.  ``pacing`` goes to :func:`tonal.sources.fetch.fetch_payloads`.
    """
    spark, path = requests.sparkSession, f"{raw.root}/extracts/{commit}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        attempts = fetch.fetch_payloads(requests, transport_factory, max_attempts=tries, target=target, again=fetch.not_answered,
                                        count_documents=fetch.readable_documents, **pacing)
        fetch.land(attempts, first_payload_id).write.mode("overwrite").parquet(path)
    landed = spark.read.schema(PAYLOADS).parquet(path)
    answers = landed.join(failed_extracts(landed), EXTRACT, "left_anti").select(*landed.columns)
    added = raw.append(P.extract_all(answers, resolutions, pages, target).outcome, commit)
    counts = added.groupBy("payload_id").agg(F.count(F.lit(1)).cast("int").alias("articles"))
    return landed.join(counts, "payload_id", "left").select(
        *EXTRACT, "page", "attempt", "status", F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"))
