"""The corpus pipeline over small made-up tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, quality int, spans int, row string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n))


def made_up_documents():
    """Good prose, bad texts of signs, near copies of one text, and one passage in several good texts."""
    rng = random.Random(3)
    passage, copied = words(rng, 60), words(rng, 150)
    rows = []
    for i in range(120):
        text = words(rng, 150)
        if i % 4 == 1:
            text = "#$ 77 !! " * 90 + words(rng, 3)
        elif i % 4 == 2 and i < 40:
            text = copied + " " + words(rng, 2)
        elif i % 4 == 3 and i < 40:
            text = words(rng, 50) + " \ufffd" + words(rng, 1) + "é " + passage + " é" + words(rng, 50)
        rows.append((i, text, "en", "ab"[i % 2], len(text), 1.5, 7, i, "x"))
    return rows + [(900, None, None, None, None, None, None, None, None), (901, "", "en", "a", 0, None, None, None, None)], passage


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows, _ = made_up_documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int(r[0] % 4 != 1), 0) for r in rows if r[0] < 120]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    _, passage = made_up_documents()
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality"](spark, docs, folder)
    assert good.columns == docs.columns
    ids = {r.doc_id for r in good.collect()}
    assert {i for i in ids if i < 120} == {i for i in range(120) if i % 4 != 1}
    good = docs.where(F.col("doc_id").isin([i for i in ids if i < 120] + [900, 901]))
    single = stages["near copies"](spark, good, folder)
    left = {r.doc_id for r in single.collect()}
    assert {r.doc_id for r in good.collect()} - left == {i for i in range(40) if i % 4 == 2} - {2}
    cut = {r.doc_id: r for r in stages["repeated passages"](spark, single, folder).collect()}
    assert set(cut) == left and cut[900].text is None and cut[901].text == ""
    before = {r.doc_id: r for r in single.collect()}
    with_passage = [i for i in range(40) if i % 4 == 3]
    assert [i for i in with_passage if passage in cut[i].text] == with_passage[:1]
    assert all("\ufffd" in cut[i].text and cut[i].n_chars == len(cut[i].text) for i in with_passage)
    assert all(cut[i] == before[i] for i in cut if i not in with_passage[1:])
    mixed = stages["source mix"](spark, single, folder)
    assert mixed.columns == docs.columns and mixed.count() > single.count()


def test_whole_pipeline_and_empty_table(spark, folder, tmp_path):
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.where("length < 1").count() == 0 and pieces.count() > 80
    os.symlink(f"{folder}/labels.parquet", f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{folder}/documents.parquet").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
