"""Identify a text's language by comparing ranks of its most frequent n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
EDGE = 1


@cache
def letters() -> np.ndarray:
    """Whether a code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(text: str) -> np.ndarray:
    """The codes of all 1- to 3-grams of a text's lower-cased words, word edges included."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = letters()[points]
    chars = np.full(len(points) + 2, EDGE, np.int64)
    chars[1:-1][letter] = points[letter]
    inner = chars > EDGE
    chars = chars[inner | np.append(True, inner[:-1])]  # one edge between words
    pairs = chars[:-1] << 21 | chars[1:]
    return np.concatenate([chars[chars > EDGE], pairs, pairs[:-1] << 21 | chars[2:]])


def ranked(codes: np.ndarray, most: int) -> np.ndarray:
    """The most frequent codes, ties to the smaller code."""
    found, counts = np.unique(codes, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:most]]


def learn_profiles(docs: DataFrame, most: int = 400) -> dict[str, list[int]]:
    """Each language's ``most`` most frequent n-grams, in order, counted over all texts of ``docs``.

    Rows without a language or text teach nothing.  What reaches the driver is one bounded list
    per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[lang].append(np.unique_counts(grams(text)))
            for lang, parts in seen.items():
                codes, back = np.unique(np.concatenate([p.values for p in parts]), return_inverse=True)
                n = np.bincount(back, np.concatenate([p.counts for p in parts]), len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(n)], names=["lang", "gram", "n"])

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).collect()
    profiles: dict[str, list[int]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], keep: list[Column], most: int = 400) -> DataFrame:
    """``keep`` columns of every row with ``lang_pred`` and ``score``.

    The distance to a profile sums, over the text's ``most`` most frequent n-grams, how far the
    n-gram's rank is from its rank in the profile; one that the profile lacks counts ``most``.  The
    nearest language wins, ties to the first by name.  ``score`` is 1 for equal ranks and 0 if no
    n-gram is shared.  A text that is null or has no letters, and any text if ``profiles`` is
    empty, gives ``und`` and 0.  Rows are read one by one, so repeated rows get the same answer.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for name in names for g in profiles[name]], np.int64))
    ranks = np.full((len(names), len(known) + 1), -1, np.int64)
    for row, name in enumerate(names):
        ranks[row, np.searchsorted(known, np.array(profiles[name], np.int64))] = np.arange(len(profiles[name]))

    def nearest(text: str | None) -> tuple[str, float]:
        codes = grams(text or "")
        if not names or not (codes < 1 << 21).any():  # no single letter
            return UNKNOWN, 0.0
        top = ranked(codes, most)
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        theirs = ranks[:, at]
        apart = np.where(theirs < 0, most, np.abs(theirs - np.arange(len(top)))).sum(axis=1)
        best = int(apart.argmin())
        return names[best], max(0.0, 1 - float(apart[best]) / (most * len(top)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(text) for text in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array([f[0] for f in found], pa.string()),
                                      pa.array([f[1] for f in found], pa.float64())],
                names=batch.schema.names[:-1] + ["lang_pred", "score"])

    rows = docs.select(*keep, F.col("text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(predict, f"{kept}, lang_pred string, score double")
