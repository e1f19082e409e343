"""Each operator against a plain version over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonal.llm import (language, language_model, licenses, mixing, near_duplicates, packing, quality, queries,
                       repeated_passages, similar_vectors, top_matches)
from tonal.llm.common import Scratch, components
from tonal.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, n long, key string, size int"


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages, empty, blank and null texts."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    base, passage = prose(120), prose(40)
    near = [" ".join(w if i != k * 7 else "changed" for i, w in enumerate(base.split())) for k in range(12)]
    return ([None, "", " \t\n", "one", "One  two", "one two", base, base, *near, passage + "\n" + prose(60), prose(30) + "\n" + passage]
            + [prose(rng.randint(3, 200)) for _ in range(30)] + ["ab " * 200, prose(2500)])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else "ab"[i % 2], None if i % 7 == 0 else f"s{i % 3}", None, "x", 5, None, 1)
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def reached(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_suffix_array():
    rng = random.Random(1)
    for _ in range(3000):
        text = [rng.randint(0, rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 20))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffixes_of_long_texts_are_sorted_fast():
    rng = random.Random(4)
    text = [rng.randint(1, 60) for _ in range(200_000)] * 2
    start = time.process_time()
    found = np.array(suffix_array(text))
    assert time.process_time() - start < 1.5
    place = np.append(np.argsort(found), -1)
    here, after = found[:-1], found[1:]
    letters = np.array(text)
    assert np.all((letters[here] < letters[after]) | (letters[here] == letters[after]) & (place[here + 1] < place[after + 1]))


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randint(0, 200), rng.randint(0, 200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    found = {r.id: r.component for r in components(Scratch(spark, "test"), spark.createDataFrame(links, "a long, b long")).collect()}
    ids = {i for a, b in links for i in (a, b) if a != b}
    assert found == {i: c for i, c in reached({i for p in links for i in p}, links).items() if i in ids}


def test_repeated_passages(spark, docs):
    found = by_id(repeated_passages.repeated_passages(docs, Scratch(spark, "test"), block_bytes=2000, keep=("source",)))
    seen = set()
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        data = (row.text or "").encode()
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                covered[i:i + 100] = True
            seen.add(data[i:i + 100])
        got = found[row.doc_id]
        assert bytes(got.kept) == bytes(np.frombuffer(data, np.uint8)[~covered]), row.doc_id
        assert sum(s.end - s.start for s in got.spans) == covered.sum() and got.source == row.source


def test_near_duplicates(spark, docs):
    sets = {}
    for row in docs.collect():
        words = (row.text or "").encode().lower().split()
        width = min(5, len(words))
        sets[row.doc_id] = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(links) > 20
    label = reached(sets, links)
    found = by_id(near_duplicates.near_duplicates(docs, Scratch(spark, "test")))
    assert {i: (r.n_shingles, r.component, r.kept) for i, r in found.items()} == {
        i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_near_copies_meet_few_others(spark, monkeypatch):
    """Texts that are just too different from a large group of copies aren't compared with all of it."""
    rng = random.Random(5)
    base = [f"word{i}" for i in range(150)]  # made up, like all changes to it
    rows = [(0, " ".join(base))]
    for i in range(1, 301):
        text, pair = list(base), random.Random(i // 2)
        places = list(range(3, 148, 6))
        pair.shuffle(places)
        if i % 6 < 2:
            for at in places[:2]:
                text[at] = f"both{i // 2}"
            for at in rng.sample(places[2:], 4):
                text[at] = f"own{i}"
        else:
            for at in rng.sample(places, 1 + i % 3):
                text[at] = f"own{i}"
        rows.append((i, " ".join(text)))
    compared, confirmed = [], near_duplicates.confirmed
    monkeypatch.setattr(near_duplicates, "confirmed", lambda pairs, *rest: (compared.append(pairs.count()), confirmed(pairs, *rest))[1])
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), Scratch(spark, "test")))
    sets = {i: {tuple(text.split()[k:k + 5]) for k in range(146)} for i, text in rows}
    label = reached(sets, [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])])
    assert {i: r.component for i, r in found.items()} == label and len(set(label.values())) > 50
    assert compared[-1] < len(rows)


def test_near_copies_merge_by_new_links_only(spark, docs, monkeypatch):
    """Links found earlier aren't read again each time that more are found."""
    found, given, confirmed = [], [], near_duplicates.confirmed

    def confirm(*args):
        links = confirmed(*args)
        found.append(links.count())
        return links

    def merge(scratch, links):
        given.append(links.count())
        return components(scratch, links)

    monkeypatch.setattr(near_duplicates, "confirmed", confirm)
    monkeypatch.setattr(near_duplicates, "components", merge)
    near_duplicates.near_duplicates(docs, Scratch(spark, "test"))
    assert sum(found) > 10 and all(n <= new for n, new in zip(given, found, strict=True))


def test_text_probabilities(spark, docs):
    learn = F.col("doc_id") % 5 != 0
    found = by_id(language_model.score_texts(docs, learn, Scratch(spark, "test")))
    tokens = {r.doc_id: (r.text or "").encode().lower().split() + [None] for r in docs.collect()}
    counts = Counter(t for i, ts in tokens.items() if i % 5 for t in ts)
    total = sum(counts.values())
    for i, listed in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in listed)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(listed), sum(counts[t] > 0 for t in listed), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0


def test_text_probabilities_drop_their_largest_table(spark, docs):
    scratch = Scratch(spark, "test")
    assert language_model.score_texts(docs, F.lit(True), scratch).count() == docs.count()
    assert not [path for path in scratch.made if path.endswith("-asked")]


def test_words_before_a_word_count(spark):
    rng = random.Random(8)
    pairs = ["".join(rng.choice("abcdefgh") for _ in range(3)) + " " + "".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(40)]
    rows = [(i, " ".join(rng.choice(pairs) for _ in range(20))) for i in range(200)]
    mixed = [(i + 1000, " ".join(rng.sample(text.split(), 40))) for i, text in rows[160:]]
    found = by_id(language_model.score_texts(spark.createDataFrame(rows + mixed, "doc_id long, text string"), F.col("doc_id") < 160,
                                             Scratch(spark, "test")))
    assert all(found[i].base_score == pytest.approx(found[i + 1000].base_score) for i in range(160, 200))
    assert all(found[i].score > found[i + 1000].score + 5 for i in range(160, 200))


def test_texts_of_many_languages_are_scored_alike(spark, tmp_path):
    rng = random.Random(6)
    words = [["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40)] for _ in range(10)]
    rows = [(i, " ".join(rng.choice(words[i % 10]) for _ in range(30)), f"l{i % 10}") for i in range(2000)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.text_probabilities(spark, str(tmp_path)).where("held_out")
    means = [r.mean for r in found.groupBy(F.col("doc_id") % 10).agg(F.avg("score").alias("mean")).collect()]
    assert len(means) == 10 and max(means) - min(means) < 6


def test_byte_probabilities_add_up_to_one():
    grams, _ = language_model.spelled([b"abab", b"abc", b"b"])
    levels = [language_model.Level(grams, np.ones(len(grams)), k) for k in range(language_model.ORDER, -1, -1)]
    for context in np.unique(grams >> 8):
        every = context << 8 | np.arange(256)
        assert (10 ** language_model.log_probabilities(every, levels)).sum() == pytest.approx(1)


def test_packing_holds_every_token_once(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    rows = packing.pack_documents(docs, Scratch(spark, "test"), path).collect()
    for doc in docs.collect():
        ids = plain.encode(doc.text or "", add_special_tokens=False).ids + [0]
        pieces = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces]).tolist() == ids
        assert all(p.doc_tokens == len(ids) and p.length == len(p.ids) // 4 for p in pieces)
    windows: dict = {}
    for r in rows:
        windows.setdefault((r.sequence_id, r.window), []).append((r.offset, r.length))
    for (_, size), parts in windows.items():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= size
    assert sum(sum(n for _, n in parts) < size for (_, size), parts in windows.items()) <= 3  # one a batch


def test_packing_keeps_special_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    frame = spark.createDataFrame([(1, "a <|endoftext|> b")], "doc_id long, text string")
    piece, = packing.pack_documents(frame, Scratch(spark, "test"), path).collect()
    assert np.frombuffer(piece.ids, "<u4").tolist() == [64, 220, 50256, 275, 0]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.randint(0, 9)), rng.choice(["a", "b", "c", "d", None])) for i in range(4000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), Scratch(spark, "test")).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 2
    weights, left = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), 1.5 * sum(sizes.values())
    want, free = {}, set(weights)
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level > 2 * sizes[s]}
        for s in over or free:
            want[s] = 2 * sizes[s] if over else weights[s] * level
            left -= want[s]
        free -= over or free
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 20 for s in want)


def test_licenses(spark):
    notice = licenses.KNOWN[4][1]
    whole = "Copyright (c) 2020 Somebody\n\n" + licenses.KNOWN[-1][1].replace(" ", "\n", 3).upper()
    rows = [(1, f"text\n  {notice.upper()}!\nmore"), (2, whole), (3, None), (4, ""), (5, "Licenced under the MIT licence"), (6, "MIT")]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark),
                                         Scratch(spark, "test")))
    assert {i: (r.whole, r.licenses) for i, r in found.items()} == {
        1: (None, ["Apache-2.0"]), 2: ("MIT", ["MIT"]), 3: (None, []), 4: (None, []), 5: ("MIT", ["MIT"]), 6: (None, [])}


def test_full_licenses_in_their_usual_form(spark):
    mit, full = licenses.KNOWN[-1][1], dict(licenses.full_texts()[len(licenses.KNOWN):])
    holder = "Copyright (c) 2020 Somebody\n\n"  # made up for the test
    first, rest = mit.split("\n\n", 1)
    rows = [(1, "MIT License\n\n" + holder + mit), (2, "Some words.\n\n" + mit + "\n\nMore words."), (3, first + "\n\nOther.\n\n" + rest),
            (4, first), (4, rest), *((10 + i, "Before.\n\n" + holder + full[name] + "\n\nAfter.") for i, name in enumerate(licenses.FILES))]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark),
                                   Scratch(spark, "test")).collect()
    assert {r.doc_id: (r.whole, r.licenses) for r in found} == {
        1: ("MIT", ["MIT"]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []),
        **{10 + i: (None, [name]) for i, name in enumerate(licenses.FILES)}}


def test_languages_and_quality_on_held_out_texts(spark):
    rng = random.Random(4)
    parts = {"x": ["sch", "ung", "ein", "der"], "y": ["eau", "oui", "tre", "que"]}
    rows = [(i, "".join(rng.choice(parts[lang]) + rng.choice(["", " "]) for _ in range(60)) + ("!! ##" * 9 if i % 3 == 0 else ""),
             lang, i % 3 != 0) for i in range(240) for lang in ["xy"[i % 2]]]
    frame = spark.createDataFrame([(i, t, lang, int(good), None) for i, t, lang, good in rows] + [(998, None, None, None, 3), (999, "12", "x", None, 3)],
                                  "doc_id long, text string, lang string, quality int, n_chars long")
    profiles = language.learn_profiles(frame.where("doc_id < 150"))
    found = by_id(language.identify(frame, profiles, [F.col("doc_id")]))
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows) and found[998].lang_pred == found[999].lang_pred == "und"
    model = quality.learn_quality(frame.drop("quality"), frame.where("doc_id < 150").select("doc_id", "quality"))
    scores = by_id(quality.score_quality(frame, model, [F.col("doc_id")]))
    assert all((scores[i].score >= 0.7) == good for i, _, _, good in rows) and 0 <= scores[998].score <= 1


def made_up_vectors():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    near = np.repeat(base[:6], 8, axis=0) + rng.normal(scale=0.08, size=(48, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([base, near, base[:3], 2 * base[3:5]]))]
    return rows + [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0])]


def test_similar_vectors(spark):
    rows = made_up_vectors()
    fine = {i: np.array(v) for i, v in rows if i < 900}
    cosine = {(a, b): fine[a] @ fine[b] / np.linalg.norm(fine[a]) / np.linalg.norm(fine[b]) for a in fine for b in fine if a < b}
    links = [p for p, c in cosine.items() if c >= 0.95]
    n, label = Counter(i for p in links for i in p), reached([i for i, _ in rows], links)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = by_id(similar_vectors.similar_vectors(frame, Scratch(spark, "test"), block_rows=4), "vec_id")
    assert {i: (r.n_links, r.component, r.kept) for i, r in found.items()} == {i: (n[i], label[i], label[i] == i) for i, _ in rows}


def test_top_matches(spark):
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_matches.top_matches(frame, frame.where("vec_id % 10 = 0"), Scratch(spark, "test"), k=7, block_rows=25, query_rows=3)
    got = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(64 * np.array(v)) for i, v in rows if i < 903 and v}
    for q in [i for i in whole if i % 10 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        assert got.pop(q) == [(i, -score) for score, i in best]
    assert not got


def test_empty_tables(spark, docs):
    none, scratch = docs.where("false"), Scratch(spark, "test")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for result in (
            repeated_passages.repeated_passages(none, scratch), near_duplicates.near_duplicates(none, scratch),
            language_model.score_texts(none, F.lit(True), scratch), mixing.mix_sources(none, scratch),
            packing.pack_documents(none, scratch, path), similar_vectors.similar_vectors(vectors, scratch),
            licenses.scan_licenses(none, licenses.known_licenses(spark), scratch),
            top_matches.top_matches(vectors, vectors, scratch), language.identify(none, language.learn_profiles(none), [F.col("doc_id")])):
        assert result.count() == 0


def test_digest_of_kept_bytes(spark, docs):
    kept = repeated_passages.repeated_passages(docs.where("doc_id = 6"), Scratch(spark, "test")).select(F.sha2("kept", 256)).first()[0]
    assert kept == hashlib.sha256(docs.where("doc_id = 6").first().text.encode()).hexdigest()


def test_letters_that_never_repeat_have_a_language(spark):
    profiles = {"a": [ord("a")], "b": [ord("b")]}
    texts = ["".join(map(chr, range(0x4E00, 0x4E00 + 1000))), "a", "1 2 3", None, "\x01"]
    found = by_id(language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), profiles, [F.col("doc_id")]))
    assert [found[i].lang_pred for i in range(5)] == ["a", "a", "und", "und", "und"]


def test_packing_reads_very_long_white_space(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    plain = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    texts = ["a" + " " * 1_000_000 + "b  c", "a" + "\n" * 1_000_000 + "b", " " * 1_000_000 + "<|endoftext|> x" + " " * 20_000]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), Scratch(spark, "test"), path)
    rows = sorted(rows.collect(), key=lambda r: (r.doc_id, r.start))
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows if r.doc_id == i]).tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids + [0]


def test_quality_without_labels_is_even(spark, docs):
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    for none in (labels, labels.where("false")):
        model = quality.learn_quality(docs.withColumn("quality", F.lit(1)), none)
        assert {r.score for r in quality.score_quality(docs, model, [F.col("doc_id")]).collect()} == {0.5}
    assert quality.score_quality(docs.where("false"), model, [F.col("doc_id")]).count() == 0


def test_widened_spans_leave_whole_characters(spark):
    text = "a\ufffdé中😀z" * 2
    data = text.encode()
    frame = spark.createDataFrame([(a, b, text) for a in range(len(data)) for b in range(a + 1, len(data) + 1)], "a long, b long, text string")
    spans = F.array(F.struct(F.col("a").alias("start"), F.col("b").alias("end")))
    binary = F.col("text").cast("binary")
    left = repeated_passages.without(binary, repeated_passages.whole_characters(binary, spans)).cast("string")
    for r in frame.select("a", "b", left.alias("left")).collect():
        assert r.left == data[:r.a].decode(errors="ignore") + data[r.b:].decode(errors="ignore")
