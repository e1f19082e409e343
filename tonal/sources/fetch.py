"""Fetching planned request URLs and summarising the attempts.

The HTTP transport is injected: ``transport_factory()`` is called once per task and
returns ``get(url) -> (status, text)``.  Requests are spread over tasks by host, so
each host is paced by one task; a 429 answer is retried after a back-off up to a bounded
number of attempts, and every attempt lands as its own payload row.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import urlencode

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTEMPT_SCHEMA = ("request_id bigint, source string, batch_id bigint, page int, attempt int, "
                  "status int, fetched_at timestamp_ntz, payload string, url string")
RATE_LIMITED = 429


#: Parameters of each outlet kind's first request, in order.
PARAMETERS = {
    "json_api": ["show-fields=trailText"],
    "json_api_paged": ["page=0"],
    "aggregator": ["hl=en-US", "gl=US", "ceid=US:en"],
}
#: Kinds that take an API key, which the sender adds as this parameter.
KEYED_KINDS, KEY_PARAMETER = ("json_api", "json_api_paged"), "api-key"


def request_plan(outlets: DataFrame) -> DataFrame:
    """``source, url, needs_key``: the first request of each active outlet, without its key.

    Keys never enter a table: :func:`with_keys` adds them when a request is sent.
    """
    extra = F.lit("")
    for kind, parameters in PARAMETERS.items():
        extra = F.when(F.col("kind") == kind, F.lit("&".join(parameters))).otherwise(extra)
    joint = F.when(F.contains("endpoint", F.lit("?")), "&").otherwise("?")
    url = F.when(extra == "", F.col("endpoint")).otherwise(F.concat("endpoint", joint, extra))
    return outlets.filter(F.col("active")).select("source", url.alias("url"), F.col("kind").isin(*KEYED_KINDS).alias("needs_key"))


def with_keys(transport_factory: Callable[[], Callable[[str], tuple]], keys: dict[str, str]) -> Callable[[], Callable[[str], tuple]]:
    """A transport that adds an API key to each URL that starts with one of ``keys`` (endpoint to key).

    What lands is the URL as planned, so neither tables nor logs hold a key.
    """
    def factory() -> Callable[[str], tuple]:
        get = transport_factory()

        def send(url: str) -> tuple:
            key = next((k for endpoint, k in keys.items() if url.startswith(endpoint)), None)
            return get(url if key is None else f"{url}{'&' if '?' in url else '?'}{urlencode({KEY_PARAMETER: key})}")
        return send
    return factory


def plan_requests(outlets: DataFrame, batch_id: int) -> DataFrame:
    """One request per active outlet for load ``batch_id``: ``request_id, source,
    batch_id, url, paged``.  Paged APIs are fetched page by page from page 0."""
    paged = outlets.filter(F.col("active")).select("source", (F.col("kind") == "json_api_paged").alias("paged"))
    return request_plan(outlets).join(paged, "source").select(
        F.xxhash64("source", F.lit(batch_id)).alias("request_id"), "source",
        F.lit(batch_id).cast("bigint").alias("batch_id"), "url", "paged")


def page_url(url: str, page: int) -> str:
    """The URL of another page of a paged request that was planned for page 0."""
    return re.sub(r"([?&]page=)0(?=&|$)", rf"\g<1>{page}", url)


def json_documents(text: str) -> int:
    """How many documents a JSON search response holds; 0 for anything else."""
    try:
        return len(json.loads(text)["response"]["docs"])
    except (ValueError, KeyError, TypeError):
        return 0


def readable_documents(text: str) -> int | None:
    """The same, but None for a page that is not JSON with a list of documents."""
    def no_number(name: str) -> None:
        raise ValueError(name)

    try:
        documents = json.loads(text, parse_constant=no_number)["response"]["docs"]
    except (ValueError, KeyError, TypeError):
        return None
    return len(documents) if isinstance(documents, list) else None


def rate_limited(status: int | None) -> bool:
    return status == RATE_LIMITED


def not_answered(status: int | None) -> bool:
    return status != 200


def fetch_payloads(requests: DataFrame, transport_factory: Callable[[], Callable[[str], tuple]],
                   max_attempts: int = 5, backoff_seconds: float = 60.0,
                   pace_seconds: float = 0.0, target: int = 100,
                   count_documents: Callable[[str], int | None] = json_documents,
                   tasks: int | None = None, again: Callable[[int | None], bool] = rate_limited,
                   max_pages: int = 1000) -> DataFrame:
    """Fetch every planned request, landing one row per HTTP attempt, each handed on at once.

    A paged request is fetched page by page until its pages hold ``target`` documents, as
    ``count_documents(text)`` counts them, or a page has none; after a page that it can't read (None)
    the next one follows, up to ``max_pages``, so that a service that answers nonsense is left at some time.
    A page is tried at most ``max_attempts`` times while ``again(status)`` holds, by default after a 429; any
    other error ends the request.  After a 429 a retry waits ``backoff_seconds``.  A transport may give the status None
    for no answer.
    ``pace_seconds`` is slept after every attempt (per host, since a host's requests
    run in one task).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = transport_factory()
        names = [c.split()[0] for c in ATTEMPT_SCHEMA.split(", ")]
        for pdf in batches:
            for req in pdf.itertuples(index=False):
                held = 0
                pages = range(max_pages) if req.paged else [1]
                for page in pages:
                    url = page_url(req.url, page) if req.paged else req.url
                    status, text = None, None
                    for attempt in range(1, max_attempts + 1):
                        fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
                        try:
                            status, text = get(url)
                        except Exception as exc:  # a network error is one failed attempt
                            status, text = 599, f"{type(exc).__name__}: {exc}"
                        yield pd.DataFrame([(req.request_id, req.source, req.batch_id, page, attempt,
                                             None if status is None else int(status), fetched_at, text, url)], columns=names)
                        if pace_seconds:
                            time.sleep(pace_seconds)
                        if not again(status):
                            break
                        if status == RATE_LIMITED and attempt < max_attempts and backoff_seconds:
                            time.sleep(backoff_seconds)
                    found = count_documents(text) if req.paged and status == 200 else 0
                    if found is None:
                        continue
                    held += found
                    if not found or held >= target:
                        break

    planned = requests.withColumn("host", F.regexp_extract("url", r"^[a-z]+://([^/?#]+)", 1))
    planned = planned.repartition(tasks, "host") if tasks else planned.repartition("host")
    return planned.drop("host").mapInPandas(run, ATTEMPT_SCHEMA)


def land(attempts: DataFrame, first_payload_id: int = 0) -> DataFrame:
    """Fetch attempts as payload rows with a ``payload_id`` (columns of ``payloads``)."""
    from tonal.operators.common import assign_sequence
    return assign_sequence(attempts, first_payload_id, "payload_id").select(
        "payload_id", "request_id", "source", "batch_id", "page", "attempt", "status",
        "fetched_at", "payload")


def outcomes(payloads: DataFrame) -> DataFrame:
    """Per (request_id, page): attempts, 429s, final status (highest attempt, ties to the
    highest payload_id), whether any attempt succeeded, and the fetch time span."""
    return payloads.groupBy("request_id", "page").agg(
        F.first("source").alias("source"),
        F.first("batch_id").alias("batch_id"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == RATE_LIMITED).alias("rate_limited"),
        F.max_by("status", F.struct("attempt", "payload_id")).alias("final_status"),
        F.max(F.col("status") == 200).alias("ok"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))
