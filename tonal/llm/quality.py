"""Score text quality with a factorisation machine over words, structure and metadata."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonal.llm.common import BLANK, LOWER, texts, word_codes

WORD_BITS, BINS = 18, 16
#: Kinds of bytes whose shares of a text are features.
KINDS = [np.isin(np.arange(256), np.frombuffer(group, np.uint8)) for group in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-", b"!?", b"#$%&*+/<=>@\\^_`|~()[]{}", b"\n")]
KINDS.append(np.arange(256) >= 128)
STATISTICS = len(KINDS) + 4


def features(text: bytes, metadata: tuple[float | None, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values: hashed words by damped count, scaled to length 1, then one bin for each
    statistic and each metadata value."""
    data = np.frombuffer(text, np.uint8)
    codes = word_codes(LOWER[data])
    found, counts = np.unique((codes >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    value = np.log1p(counts)
    value /= max(1e-9, float(np.sqrt(value @ value)))
    bytes_seen = np.bincount(data, minlength=256)
    size = max(1, len(data))
    lines = text.split(b"\n")
    shares = [bytes_seen[kind].sum() / size for kind in KINDS] + [len(found) / max(1, len(codes)), len(set(lines)) / len(lines)]
    sizes = [len(codes), (size - bytes_seen[BLANK].sum()) / max(1, len(codes))]
    bins = [int((BINS - 1) * share ** 0.5) for share in shares] + [min(BINS - 1, int(np.log2(1 + x))) for x in sizes]
    bins += [BINS - 1 if x is None or not x >= 0 else min(BINS - 2, int(np.log2(1 + x) / 2)) for x in metadata]
    at = (1 << WORD_BITS) + np.arange(len(bins)) * BINS + np.array(bins)
    return np.append(found, at).astype(np.int32), np.append(value, np.ones(len(bins))).astype(np.float32)


@dataclass
class Machine:
    """Bias, linear weights and factors.  The interactions of all pairs of features are half of
    (sum of factors) squared less the sum of squares, so a score is linear in their number."""
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, at: np.ndarray, x: np.ndarray) -> float:
        parts = self.factors[at] * x[:, None]
        total = parts.sum(axis=0)
        return float(self.bias + self.weights[at] @ x + 0.5 * (total @ total - (parts * parts).sum()))


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], size: int, rank: int = 8, epochs: int = 6, rate: float = 0.05,
        decay: float = 1e-5) -> Machine:
    """Logistic loss with steps scaled by past gradients, over batches in a fixed random order.

    Without rows, every score is 0.5."""
    if not rows:
        return Machine(0.0, np.zeros(size, np.float32), np.zeros((size, rank), np.float32))
    random = np.random.default_rng(0)
    model = Machine(0.0, np.zeros(size, np.float32), random.normal(0, 0.02, (size, rank)).astype(np.float32))
    past = np.full((size, rank + 1), 1e-3, np.float32)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(rows), 128):
            batch = [rows[i] for i in order[start:start + 128]]
            edges = np.cumsum([0] + [len(r[0]) for r in batch])
            at, x = np.concatenate([r[0] for r in batch]), np.concatenate([r[1] for r in batch])[:, None]
            parts = model.factors[at] * x
            total = np.add.reduceat(parts, edges[:-1])
            z = (model.bias + np.add.reduceat(model.weights[at] * x[:, 0], edges[:-1])
                 + 0.5 * ((total ** 2).sum(axis=1) - np.add.reduceat((parts ** 2).sum(axis=1), edges[:-1])))
            error = (sigmoid(z) - np.array([r[2] for r in batch])).astype(np.float32)
            each = np.repeat(np.arange(len(batch)), np.diff(edges))
            slope = error[each][:, None] * np.hstack([x, x * (total[each] - parts)])
            used, back = np.unique(at, return_inverse=True)
            gradient = np.zeros((len(used), rank + 1), np.float32)
            np.add.at(gradient, back, slope)
            gradient[:, 0] += decay * model.weights[used]
            gradient[:, 1:] += decay * model.factors[used]
            past[used] += gradient ** 2
            step = rate * gradient / np.sqrt(past[used])
            model.weights[used] -= step[:, 0]
            model.factors[used] -= step[:, 1:]
            model.bias -= rate * float(error.mean())
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("n_chars",), max_rows: int = 5_000,
                  id_column: str = "doc_id") -> Machine:
    """Fit on the labelled documents, at most ``max_rows`` of them: those whose ids hash lowest.

    ``labels`` has the id and ``quality`` (1 good, 0 bad, null not labelled).  Without labelled rows
    every text scores 0.5.  An id with several labels or documents teaches each pair.
    """
    chosen = (labels.where(F.col("quality").isNotNull()).select(F.col(id_column).alias("its_id"), "quality")
              .orderBy(F.xxhash64("its_id"), "quality").limit(max_rows))
    known = docs.select(F.col(id_column).alias("id"), *[F.col(m).cast("double").alias(f"its_{m}") for m in metadata],
                        F.col("text").alias("its_text"))  # other columns can't clash with the labels'
    rows = known.join(F.broadcast(chosen), F.col("id") == F.col("its_id")).select(
        "quality", *[f"its_{m}" for m in metadata], "its_text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = zip(*[c.to_pylist() for c in batch.columns[1:-1]]) if metadata else iter([()] * batch.num_rows)
            found = [features(text, m) for text, m in zip(texts(batch.columns[-1]), known)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int32()), pa.array([f[0].tobytes() for f in found], pa.binary()),
                 pa.array([f[1].tobytes() for f in found], pa.binary())], names=["label", "at", "x"])

    taught = [(np.frombuffer(r["at"], np.int32), np.frombuffer(r["x"], np.float32), r["label"])
              for r in rows.mapInArrow(extract, "label int, at binary, x binary").collect()]
    taught.sort(key=lambda r: (r[0].tobytes(), r[2]))
    return fit(taught, (1 << WORD_BITS) + BINS * (STATISTICS + len(metadata)))


def score_quality(docs: DataFrame, model: Machine, keep: list[Column], metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """``keep`` columns of every row with ``score``, from 0 to 1; higher: more likely good.

    A null text scores as an empty one, null or negative metadata as unknown.  Rows are scored one
    by one, so repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last = batch.num_columns - 1
            first = last - len(metadata)
            known = zip(*[c.to_pylist() for c in batch.columns[first:last]]) if metadata else iter([()] * batch.num_rows)
            scores = [float(sigmoid(shared.value.margin(*features(text, m)))) for text, m in zip(texts(batch.column(last)), known)]
            yield pa.RecordBatch.from_arrays(batch.columns[:first] + [pa.array(scores, pa.float64())],
                                             names=batch.schema.names[:first] + ["score"])

    kept = docs.select(*keep).schema
    rows = docs.select(*keep, *[F.col(m).cast("double").alias(f"_{m}") for m in metadata], F.col("text").alias("_text"))
    return rows.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", score double")
