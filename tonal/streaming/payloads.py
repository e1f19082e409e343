"""Ingest landed payloads continuously: a stream of payload rows to raw article rows.

Each micro-batch (``epoch``) is handled by :meth:`PayloadStreamIngest.apply`:

* Guardian, RSS and aggregator payloads are extracted at once (link resolutions and
  downloaded pages are static lookups).
* NYT pages wait in a pending table until their request's first empty page has
  arrived, since the first-N rule applies per request; :meth:`flush` takes the rest
  when the input ends.  Pages that arrive for a request already taken add no rows, but
  an unparsable one is still quarantined.
* Accepted rows are appended to the raw table and rejects to its quarantine as commit
  ``stream-<epoch>``.

Every write of an epoch overwrites only that epoch's partitions, and requests taken by
an epoch are recorded under the same epoch, so a micro-batch replayed after a failure
(same epoch id, same rows) lands its rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tonal.operators.common import union_all
from tonal.plans.store import RawTable
from tonal.schemas import PAYLOADS
from tonal.session import path_exists
from tonal.sources import payloads as P

FINAL_EPOCH = 2**62
PENDING = T.StructType(PAYLOADS.fields + [T.StructField("epoch", T.LongType())])


class PayloadStreamIngest:
    def __init__(self, spark: SparkSession, root: str, raw: RawTable, resolutions: DataFrame,
                 pages: DataFrame, nytimes_target: int = 100):
        self.spark, self.root, self.raw = spark, root.rstrip("/"), raw
        self.resolutions, self.pages, self.target = resolutions, pages, nytimes_target
        self.pending_path = f"{self.root}/_nytimes_pending"
        self.taken_path = f"{self.root}/_nytimes_taken"

    def _read(self, path: str, schema) -> DataFrame | None:
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(schema).parquet(path)

    def _taken_before(self, epoch: int) -> DataFrame | None:
        taken = self._read(self.taken_path, "request_id bigint, epoch bigint")
        return None if taken is None else taken.filter(F.col("epoch") < epoch).select("request_id")

    def _process(self, epoch: int, batch: DataFrame, flush: bool) -> None:
        dynamic = {"partitionOverwriteMode": "dynamic"}
        nyt = batch.filter(F.col("source") == "nytimes")
        if not flush:
            (nyt.withColumn("epoch", F.lit(epoch).cast("bigint")).write.options(**dynamic)
             .mode("overwrite").partitionBy("epoch").parquet(self.pending_path))
        pending = self._read(self.pending_path, PENDING)
        pending = pending.filter(F.col("epoch") <= epoch).drop("epoch") if pending is not None \
            else nyt.limit(0)
        taken = self._taken_before(epoch)
        open_rows = pending if taken is None else pending.join(taken, "request_id", "left_anti")
        if flush:
            ready = open_rows.select("request_id").distinct()
        else:
            ready = (P.parse_nytimes(open_rows).filter(F.size("items") == 0)
                     .select("request_id").distinct())
        ready = ready.cache()
        parts = [P.extract_guardian(batch).outcome, P.extract_rss(batch).outcome,
                 P.extract_aggregator(batch, self.resolutions, self.pages).outcome,
                 P.extract_nytimes(open_rows.join(ready, "request_id", "left_semi"), self.target).outcome]
        if taken is not None:
            late = nyt.join(taken, "request_id", "left_semi")
            parts.append(P.extract_nytimes(late, 0).outcome)  # its unreadable pages only
        outcome = union_all([p.select(*P.OUTCOME_COLUMNS) for p in parts])
        self.raw.append(outcome, commit=f"stream-{epoch:020d}")
        (ready.withColumn("epoch", F.lit(epoch).cast("bigint")).write.options(**dynamic)
         .mode("overwrite").partitionBy("epoch").parquet(self.taken_path))
        ready.unpersist()

    def apply(self, batch: DataFrame, epoch: int) -> None:
        """Ingest one micro-batch of payload rows."""
        self._process(epoch, batch, flush=False)

    def flush(self) -> None:
        """Take every NYT request still waiting (the input has ended)."""
        self._process(FINAL_EPOCH, self.spark.createDataFrame([], PAYLOADS), flush=True)


def read_payload_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Payload rows landed as Parquet files under ``landing``, read oldest file first."""
    return (spark.readStream.schema(PAYLOADS)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))


def start_payload_stream(stream: DataFrame, ingest: PayloadStreamIngest, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream that ingests every arriving payload micro-batch."""
    writer = (stream.writeStream.foreachBatch(lambda df, epoch: ingest.apply(df, epoch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
