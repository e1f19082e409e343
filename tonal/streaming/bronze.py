"""Maintain bronze from raw rows arriving as a stream.

Each micro-batch is handed to :meth:`tonal.plans.store.BronzeTable.apply`, which
applies the loads it contains in ascending order with the per-outlet watermark and
records them.  Lateness is judged per outlet against bronze, never against one global
event-time mark, so Spark's ``withWatermark`` is not used.

Restarts are safe twice over: the stream's checkpoint resumes at the first
unprocessed micro-batch, and a micro-batch replayed after a failure finds its loads
already recorded (or staged) and applies nothing twice.  Each micro-batch must carry
whole loads, as a landing folder with one file per load and ``maxFilesPerTrigger=1``
gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonal.plans.store import BronzeTable
from tonal.schemas import RAW_ARTICLES


def read_raw_stream(spark: SparkSession, landing: str, loads_per_trigger: int = 1) -> DataFrame:
    """Raw rows landed as Parquet files under ``landing``, one file per load."""
    return (spark.readStream.schema(RAW_ARTICLES)
            .option("maxFilesPerTrigger", loads_per_trigger).parquet(landing))


def start_bronze_stream(raw_stream: DataFrame, bronze: BronzeTable, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream that applies every arriving load to ``bronze``."""

    def apply_loads(batch: DataFrame, epoch_id: int) -> None:
        bronze.apply(batch)

    writer = (raw_stream.writeStream.foreachBatch(apply_loads)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
