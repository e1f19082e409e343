"""Downloaded publisher pages, stored by the load that requested them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonal.operators.common import materialize
from tonal.session import path_exists
from tonal.sources import payloads as P

STORED_PAGES = T.StructType([T.StructField("url", T.StringType()), T.StructField("http_status", T.IntegerType()),
                             T.StructField("html", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
                             T.StructField("batch_id", T.LongType())])


def item_urls(payloads: DataFrame, resolutions: DataFrame) -> DataFrame:
    """``batch_id, url``: each distinct publisher URL that a load's aggregator items resolve to."""
    items = P.rss_items(P.parse_rss(payloads, P.AGGREGATOR_SOURCES)).filter("link is not null").select("batch_id", "link").distinct()
    resolved = P.resolve_links(resolutions).select(F.col("feed_link").alias("link"), F.col("decoded_url").alias("url"))
    return items.join(resolved, "link").select("batch_id", "url").distinct()


def request_pages(urls: DataFrame, transport_factory: Callable[[], Callable[[str], tuple]], tasks: int | None = None) -> DataFrame:
    """``url, http_status, html`` of every URL, requested once.

    ``transport_factory()`` is called once per task and returns ``get(url) -> (status, text)``; a failure there is
    status 599.  A host's pages are requested by one task, one after another, and each answer is handed on at once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = transport_factory()
        for batch in batches:
            for url in batch.column(0).to_pylist():
                try:
                    status, html = get(url)
                except Exception:  # a page that can't be had doesn't stop the others
                    status, html = 599, None
                yield pa.RecordBatch.from_arrays([pa.array([url], pa.string()), pa.array([status], pa.int32()), pa.array([html], pa.string())],
                                                 names=["url", "http_status", "html"])

    host = F.regexp_extract("url", r"^[A-Za-z]+://([^/?#]+)", 1)
    spread = urls.select("url").repartition(tasks, host) if tasks else urls.select("url").repartition(host)
    return spread.sortWithinPartitions("url").mapInArrow(run, "url string, http_status int, html string")


class PageTable:
    """Every answer to a page request, under ``<root>/pages/batch_id=<load>``.

    A load requests the URLs of its items that no earlier load got with status 200, so failed pages are requested
    again and stored ones never.  A load whose folder is complete is not requested again; one that was cut off starts
    anew.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/pages"

    def _done(self, load: int) -> bool:
        return path_exists(self.spark, f"{self.path}/batch_id={load}/_SUCCESS")

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], STORED_PAGES)
        return self.spark.read.schema(STORED_PAGES).parquet(self.path)

    def as_pages(self) -> DataFrame:
        """The stored answers with the columns of ``article_pages``."""
        return self.read().select(F.xxhash64("url", "batch_id").alias("page_id"), "url", "fetched_at", "http_status", "html")

    def land(self, urls: DataFrame, transport_factory: Callable[[], Callable[[str], tuple]], tasks: int | None = None) -> list[int]:
        """Request what the loads of ``urls`` (``batch_id, url``) still lack, in ascending order; returns the loads done now."""
        urls = materialize(urls)  # each load reads its own, and the feeds are parsed once for all
        todo = [b for b in sorted(r[0] for r in urls.select("batch_id").distinct().collect()) if not self._done(b)]
        for load in todo:
            held = self.read().filter((F.col("http_status") == 200) & (F.col("batch_id") < load)).select("url")
            wanted = urls.filter(F.col("batch_id") == load).join(held, "url", "left_anti")
            (request_pages(wanted, transport_factory, tasks).withColumn("fetched_at", F.localtimestamp())
             .write.mode("overwrite").parquet(f"{self.path}/batch_id={load}"))
        return todo
