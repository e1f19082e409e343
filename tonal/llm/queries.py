"""The operators over whole tables, with production parameters.

Each query takes ``(spark, folder)``; ``folder`` holds ``documents.parquet``, ``labels.parquet`` and
``embeddings.parquet``, or the tables that a query names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.llm import (clusters, language, language_model, license_evidence, licenses, mixing, near_duplicates, packing, quality,
                       repeated_passages, similar_vectors, token_files, top_matches, vector_codes)
from tonal.llm.common import Scratch, read_table


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def fold(parts: int) -> Column:
    """The part of a document that its id decides, to hold rows out of learning."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    profiles = language.learn_profiles(docs.where(fold(4) != 2))
    return language.identify(docs, profiles, [F.col("doc_id"), (fold(4) == 2).alias("held_out")])


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is, by a model learned from nine tenths of them."""
    scored = language_model.score_texts(read_table(spark, folder, "documents"), fold(10) != 0, Scratch(spark, "model"))
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or holds."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"), licenses.known_licenses(spark),
                                  Scratch(spark, "licenses"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What speaks for each licence of ``license_texts`` in each text of ``licensed_documents``."""
    return license_evidence.license_evidence(read_table(spark, folder, "licensed_documents"), read_table(spark, folder, "license_texts"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of three quarters of them."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.learn_quality(docs, labels.where(fold(4) != 2))
    scored = quality.score_quality(docs, model, [F.col("doc_id"), (fold(4) == 2).alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"), Scratch(spark, "near"))
    return found.withColumnRenamed("component", "component_id")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many embeddings each one is close to, and the group that such links form."""
    found = similar_vectors.similar_vectors(read_table(spark, folder, "embeddings"), Scratch(spark, "vectors"))
    return found.withColumnRenamed("component", "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_matches.top_matches(vectors, vectors.where(F.col("vec_id") % 20 == 0), Scratch(spark, "top"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that stand earlier."""
    found = repeated_passages.repeated_passages(read_table(spark, folder, "documents"), Scratch(spark, "repeats"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2, 1, repeating."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"), Scratch(spark, "mix"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, with its place in windows of up to 1024 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), Scratch(spark, "pack"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "window", "step_group")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document, written to files in order of ``doc_id`` and read back."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"), Scratch(spark, "tokens"),
                                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_files(files, tasks=max(1, files.count())).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding among 16, with how far its vectors lie from their centroid."""
    found, centroids = clusters.cluster_vectors(read_table(spark, folder, "embeddings"), Scratch(spark, "clusters"))
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(i, sums.get(i, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for i, c in enumerate(centroids.tolist())]
    per_cluster = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as 16 bytes, with what the codes lose in all and for each label."""
    found, books = vector_codes.encode_vectors(read_table(spark, folder, "embeddings"), Scratch(spark, "codes"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    per_label = found.groupBy(F.col("label").alias("its_label")).agg(F.sum("error").alias("label_error"))
    return found.join(per_label, F.col("label").eqNullSafe(F.col("its_label"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
