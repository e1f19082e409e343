"""Prepare a corpus for training: drop poor texts, near copies and repeated passages, mix sources, pack.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)`` and returns a table; all but
the last return the columns of ``documents``.  ``run`` stores each stage's result before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.llm import mixing, near_duplicates, packing, quality, repeated_passages
from tonal.llm.common import Scratch, read_table
from tonal.llm.queries import vocabulary_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject (score of at least 0.5)."""
    model = quality.learn_quality(docs, read_table(spark, folder, "labels"))
    whole = F.struct(*[F.col(c) for c in docs.columns]).alias("row")  # so that no column clashes with the score
    return quality.score_quality(docs, model, [whole]).where("score >= 0.5").select("row.*")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    kept = near_duplicates.near_duplicates(docs, Scratch(spark, "copies")).where("kept").select(F.col("doc_id").alias("its_id"))
    return docs.join(kept, F.col("doc_id") == F.col("its_id"), "left_semi")


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages that stand earlier; a text of which nothing is left goes.

    Cuts are made between characters: bytes of a character that is only partly removed go as well.
    """
    spans = repeated_passages.repeated_spans(docs, Scratch(spark, "repeats")).select(F.col("id").alias("its_id"), "spans")
    whole = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    data, cut = F.col("row.text").cast("binary"), F.col("spans").isNotNull()
    rest = repeated_passages.without(data, repeated_passages.whole_characters(data, F.col("spans"))).cast("string")
    found = (docs.select(whole).join(spans, F.col("row.doc_id") == F.col("its_id"), "left")
             .withColumn("rest", F.when(cut, rest)).where(~cut | (F.length("rest") > 0)))
    n_chars = F.length("rest").cast(docs.schema["n_chars"].dataType)
    return found.select(F.when(cut, F.col("row").withField("text", F.col("rest")).withField("n_chars", n_chars))
                        .otherwise(F.col("row")).alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    copies = mixing.mix_sources(docs, Scratch(spark, "mix")).select(F.col("doc_id").alias("its_id"), "copies").distinct()
    return (docs.join(copies.where("copies > 0"), F.col("doc_id") == F.col("its_id"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the documents in their training windows."""
    return packing.pack_documents(docs, Scratch(spark, "pack"), vocabulary_path())


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_copies),
    ("repeated passages", drop_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
