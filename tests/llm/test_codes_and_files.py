"""Clusters, vector codes and token files against plain versions over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from tonal.llm import clusters, token_files, vector_codes
from tonal.llm.common import Scratch

#: Rows that no operator on vectors may use: null, empty, null or non-finite components, another length, too large.
UNUSABLE = [None, [], [float("nan")] * 8, [float("inf")] * 8, [None] * 8, [1.0] * 5, [1e30] * 8]


def made_up_vectors(n: int, seed: int) -> list[tuple[int, list[float], str | None, str]]:
    """Vectors around a few points, with exact copies and ties."""
    rng = np.random.default_rng(seed)
    points = rng.normal(scale=0.4, size=(9, 8))
    rows = [(int(i), (points[rng.integers(9)] + rng.normal(scale=0.1, size=8)).round(2).tolist(), [None, "a", "b"][i % 3], "x")
            for i in rng.permutation(n)]
    return rows + [(n + i, rows[i][1], "a", "x") for i in range(n // 20)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, vector string").repartition(3)


def with_unusable(rows):
    return rows + [(-1 - i, v, "a", "x") for i, v in enumerate(UNUSABLE)]


def floor_means(members, old):
    return members.sum(axis=0) // len(members) if len(members) else old


@pytest.mark.parametrize("n, k, scale", [(400, 7, 64), (400, 7, 3), (3, 7, 64)])
def test_clusters_equal_plain_rounds(spark, n, k, scale):
    rows = made_up_vectors(n, seed=n + scale)
    found, centroids = clusters.cluster_vectors(frame(spark, with_unusable(rows)), Scratch(spark, "test"), k=k, size=8, scale=scale, rounds=4)
    whole = {i: np.floor(scale * np.array(v)).astype(int) for i, v, *_ in rows}
    want = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def nearest():
        return {i: min((int(((v - c) ** 2).sum()), j) for j, c in enumerate(want)) for i, v in whole.items()}

    for _ in range(4):
        at = nearest()
        want = [floor_means(np.array([whole[i] for i in whole if at[i][1] == j]), c) for j, c in enumerate(want)]
    assert {r.id: (r.distance, r.cluster) for r in found.collect()} == nearest()
    assert centroids.tolist() == [c.tolist() for c in want]


def test_only_expired_vectors_leave_their_heap():
    cluster, until = np.array([0, 0, 1, 1, 0]), np.array([0.5, 3.0, 0.5, 9.0, 1.0])
    assert sorted(clusters.expired(cluster, until, np.array([1.0, 0.4]))) == [0, 4]


@pytest.mark.parametrize("n, scale", [(500, 256), (500, 4), (10, 256)])
def test_codes_equal_plain_rounds(spark, n, scale):
    rows = made_up_vectors(n, seed=n + scale)
    found, books = vector_codes.encode_vectors(frame(spark, with_unusable(rows)), Scratch(spark, "test"), n_parts=4, entries=16,
                                               rounds=3, scale=scale, keep=("label",))
    ids = sorted(r[0] for r in rows)
    given = {r[0]: r for r in rows}
    parts = np.floor(scale * np.array([given[i][1] for i in ids])).astype(int).reshape(len(ids), 4, 2)
    want = parts[:16].transpose(1, 0, 2).copy()
    for turn in range(4):
        far = ((parts[:, :, None] - want[None]) ** 2).sum(axis=3)
        code = far.argmin(axis=2)
        if turn < 3:
            want = np.array([[floor_means(parts[code[:, p] == e, p], want[p, e]) for e in range(want.shape[1])] for p in range(4)])
    assert books.tolist() == want.tolist()
    assert {r.id: (list(r.code), r.error, r.label) for r in found.collect()} == {
        i: (code[row].tolist(), int(far[row].min(axis=1).sum()), given[i][2]) for row, i in enumerate(ids)}


def test_no_vectors(spark):
    for rows in ([], with_unusable([])):
        table = frame(spark, rows)
        found, centroids = clusters.cluster_vectors(table, Scratch(spark, "test"), size=8)
        coded, books = vector_codes.encode_vectors(table, Scratch(spark, "test"), n_parts=4)
        assert found.count() == coded.count() == centroids.size == books.size == 0


def test_ascending_numbers_come_back():
    rng = random.Random(1)
    for _ in range(300):
        values = np.cumsum([rng.choice([0, 0, 1, 7, 10 ** rng.randint(0, 9)]) for _ in range(rng.randint(0, 900))], dtype=np.int64)
        packed = token_files.Ascending.of(values)
        a, b = sorted((rng.randint(0, len(values)), rng.randint(0, len(values))))
        assert packed.part(a, b).tolist() == values[a:b].tolist()
        assert all(packed[i] == values[i] for i in range(0, len(values), 97))


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert sum(map(len, token_files.Ascending.of(ends).sections())) < 1.7 * len(ends)


def test_token_files_hold_every_document(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "One two", "one  TWO", "it's 1234!! café é 中文中", "a <|endoftext|> b<|endoftext|>",
             "x\x1cy\x85z \x01 a\x01b \x01\x01", "J̌ İstanbul ΣΣ", "#" * 5000, "word " * 20000]
    texts += [" ".join(rng.choice(["sun", "Moon,", "déjà", "42", "(vu)"]) for _ in range(rng.randint(1, 300))) for _ in range(80)]
    rows = [(i * 7 - 30, t, "x") for i, t in enumerate(texts)] + [(5, "five", "y"), (5, "five again", "y"), (None, "no id", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    scratch = Scratch(spark, "test")
    files = token_files.write_token_files(docs, scratch, path, file_bytes=9000)
    found = token_files.read_token_files(files, tasks=3, batch_ids=500).orderBy("start").collect()
    plain = Tokenizer.from_file(path)
    want = sorted([(i is not None, i or 0, plain.encode(t or "", add_special_tokens=False).ids + [1]) for i, t, _ in rows])
    got = [(r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert sorted(got) == want and [g[:2] for g in got] == [w[:2] for w in want]
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    listed = files.orderBy("start").collect()
    assert len(listed) > 5 and sum(f.docs for f in listed) == len(rows)
    last = token_files.TokenFile(listed[-1].path)
    assert last.document(last.n_docs - 1).tolist() == want[-1][2]
    assert token_files.read_token_files(token_files.write_token_files(docs.where("false"), scratch, path), tasks=1).count() == 0
