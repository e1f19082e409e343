"""Log probabilities of texts by partial matching over a trie of byte contexts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonal.llm.common import Scratch, mix, texts

ORDER = 6
SHARED_ORDER = 2  # contexts up to this length go to every task: at most 256 ** 3 counts
FREQUENT, FREQUENT_BYTES = 1 << 16, 32
TURNS = 4  # a quarter of the questions or answers is shuffled at a time, so that disks never hold all of them twice
BLOCK_BYTES, RUN_BYTES = 1 << 24, 1 << 21  # texts that share one look-up of their contexts, and those worked on at once


def tokens(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def spelled(listed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``grams, text``: each byte of each text and of the line end behind it, below its ``ORDER`` bytes of
    context, as one number; before a text stand line ends only."""
    data = np.frombuffer(b"\n" + b"".join(b"\n" * ORDER + t + b"\n" for t in listed), np.uint8)
    sizes = np.array([len(t) + 1 for t in listed], np.int64)
    owner = np.repeat(np.arange(len(listed), dtype=np.int32), sizes)
    eights = np.ndarray(max(0, len(data) - 7), ">u8", data, strides=(1,)).astype(np.int64)  # eight bytes from each place on
    eights &= (1 << 8 * (ORDER + 1)) - 1
    return eights[np.arange(len(owner), dtype=np.int32) + ORDER * owner], owner


def runs(sizes: np.ndarray) -> Iterator[slice]:
    """Neighbouring texts whose sizes add up to about ``RUN_BYTES``."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // RUN_BYTES)) + 1
    for start, end in zip([0, *edges], [*edges, len(sizes)]):
        yield slice(int(start), int(end))


def add_equal(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and the sum of the counts of each."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    return codes[first], np.add.reduceat(counts[order], first, dtype=counts.dtype) if len(first) else counts


def packed(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which compress better."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def joined(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """The numbers packed in the rows of a column, one after another."""
    return np.concatenate([np.zeros(0, kind), *(unpacked(data, kind) for data in column.to_pylist())])


class Level:
    """The contexts of one length: how often each byte follows, and totals and kinds per context."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        seen = counts > 0
        self.grams, back = np.unique(grams[seen] & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        self.counts = np.bincount(back, counts[seen], len(self.grams))
        self.contexts, self.owner = np.unique(self.grams >> 8, return_inverse=True)
        self.totals = np.bincount(self.owner, self.counts, len(self.contexts))
        self.kinds = np.bincount(self.owner, minlength=len(self.contexts)).astype(float)
        self.order = order

    @staticmethod
    def find(keys: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        if not len(keys):
            return [np.zeros(len(wanted)) for _ in values]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return [np.where(keys[at] == wanted, v[at], 0.0) for v in values]


def log_probabilities(grams: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 of the probability of each gram's last byte after its context.

    From the longest context down: a byte seen there has its share of the counts less one half; the
    halves are the chance of all others, and the next shorter context then leaves out the bytes
    that the longer one has seen.  At the end all other bytes are alike.
    """
    result, open_rows = np.zeros(len(grams)), np.ones(len(grams), bool)
    kinds_above = excluded = np.zeros(len(grams))
    for level, shorter in zip(levels, levels[1:] + [None]):
        context = (grams >> 8) & ((1 << 8 * level.order) - 1)
        total, kinds = Level.find(level.contexts, context, level.totals, level.kinds)
        count, = Level.find(level.grams, grams & ((1 << 8 * (level.order + 1)) - 1), level.counts)
        fresh = kinds - kinds_above
        whole = total - excluded
        hit = open_rows & (count > 0)
        result[hit] += np.log10((count[hit] - 0.5) / whole[hit])
        open_rows &= ~hit
        escape = open_rows & (fresh > 0)
        result[escape] += np.log10(0.5 * fresh[escape] / whole[escape])
        kinds_above = kinds
        if shorter is not None:
            below, = Level.find(shorter.grams, level.grams & ((1 << 8 * (shorter.order + 1)) - 1), shorter.counts)
            excluded, = Level.find(level.contexts, context, np.bincount(level.owner, below, len(level.contexts)))
    result[open_rows] -= np.log10(np.maximum(1.0, 256 - kinds_above[open_rows]))
    return result


def score_texts(docs: DataFrame, learn: Column, scratch: Scratch, id_column: str = "doc_id") -> DataFrame:
    """Score every text by a model learned from the rows for which ``learn`` holds.

    A text is its words in lower case with one space between them, then an end.  Returns per row of
    ``docs``: the id, ``learned``, ``n_tokens``, ``n_known`` (tokens that the learned rows have),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts) and ``score`` (log10
    probability by partial matching).

    The trie holds every byte of all learned texts below up to ``ORDER`` bytes of context, which reach
    over the borders of words, and gives each byte of a text its probability.  Texts are taken in
    blocks: a block asks once for each distinct byte with its context, the questions of all blocks are
    answered by the part of the trie that holds the context, and the answers meet the block's texts.

    For the word counts the most frequent words, a fixed number, go to every task, and the rest of each
    text meets its words in a join.

    A null text is empty: one end.  If nothing is learned, all bytes are alike.  Repeated rows are
    scored and learned from one by one.
    """
    id_kind = docs.schema[id_column].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        block, filled = row, 0
        for batch in batches:
            plain = [b" ".join(tokens(text)) for text in texts(batch.column(2))]
            blocks = []
            for text in plain:
                if filled > BLOCK_BYTES:
                    block, filled = block + 1, 0
                filled += len(text) + 1
                blocks.append(block)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(range(row, row + len(plain)), pa.int64()), pa.array(blocks, pa.int64()),
                 pa.array([len(t) + 1 for t in plain], pa.int64()), pa.array(plain, pa.binary())],
                names=[id_column, "learned", "row", "block", "size", "plain"])
            row += len(plain)

    placed = scratch.save(docs.select(id_column, F.coalesce(learn, F.lit(False)).alias("learned"), "text").mapInArrow(
        place, f"`{id_column}` {id_kind}, learned boolean, row long, block long, size long, plain binary"), "placed", compression="zstd")
    size, ends = placed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count_if("learned")).first()
    parts = max(64, size >> 24)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            other: set = set()
            for learned, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (seen if learned else other).update(text.split())
            seen.update(dict.fromkeys(other.difference(seen), 0))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                             names=["word", "n"])

    words = scratch.save(placed.select("learned", "plain").mapInArrow(count, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "words")
    found = words.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    total, kinds = (found[0] or 0) + ends, found[1] + (ends > 0)

    def questions(block: int, grams: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        codes, n = add_equal(np.concatenate(grams), np.concatenate(counts))
        ending = (codes >> 8) & ((1 << 8 * (SHARED_ORDER + 1)) - 1)  # keeps longer contexts together
        part = (mix(ending.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(1, parts))
        short = add_equal(codes[n > 0] & ((1 << 8 * (SHARED_ORDER + 1)) - 1), n[n > 0])
        asked = [short, *zip(np.split(codes[order], edges), np.split(n[order], edges))]
        return pa.RecordBatch.from_arrays([
            pa.array([block] * len(asked), pa.int64()), pa.array(range(-1, parts), pa.int64()),
            pa.array([packed(c) for c, _ in asked], pa.binary()), pa.array([packed(k) for _, k in asked], pa.binary())],
            names=["block", "part", "grams", "n"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, grams, counts = None, [], []
        for batch in batches:
            blocks, learned = np.asarray(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            plain = batch.column(3).to_pylist()
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                if grams and block != blocks[start]:
                    yield questions(block, grams, counts)
                    grams, counts = [], []
                block = int(blocks[start])
                for run in runs(np.asarray(batch.column(2))[start:end]):
                    codes, text = spelled(plain[start:end][run])
                    codes, n = np.unique(codes << 1 | learned[start:end][run][text], return_counts=True)
                    grams.append(codes >> 1)
                    counts.append((n * (codes & 1)).astype(np.int32))
                    if len(grams) == 4:  # keeps few repeats in memory
                        grams, counts = ([x] for x in add_equal(np.concatenate(grams), np.concatenate(counts)))
        if grams:
            yield questions(block, grams, counts)

    asked = scratch.save(placed.select("block", "learned", "size", "plain").mapInArrow(
        ask, "block long, part long, grams binary, n binary"), "asked", compression="zstd")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, n = add_equal(joined(batch.column(0), np.int64), joined(batch.column(1), np.int32).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], names=["gram", "n"])

    table = asked.where("part = -1").select("grams", "n").mapInArrow(unpack, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n")).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        [Level(np.asarray(table["gram"]), np.asarray(table["n"]), order) for order in range(SHARED_ORDER, -1, -1)])

    def answer(batch: pa.Table) -> pa.Table:
        codes, n = add_equal(joined(batch["grams"], np.int64), joined(batch["n"], np.int32).astype(np.int64))
        levels = [Level(codes, n, order) for order in range(ORDER, SHARED_ORDER, -1)] + shared.value
        log_p = log_probabilities(codes, levels).astype(np.float32)
        each = [packed(log_p[np.searchsorted(codes, unpacked(g, np.int64))]) for g in batch["grams"].to_pylist()]
        return pa.table({"block": batch["block"], "grams": batch["grams"], "log_p": pa.array(each, pa.binary())})

    answered = [scratch.save(asked.where(f"part >= 0 and part % {TURNS} = {turn}").groupBy("part").applyInArrow(
        answer, "block long, grams binary, log_p binary"), "answers", compression="zstd") for turn in range(TURNS)]
    answers = reduce(DataFrame.union, answered)
    scratch.drop(asked)

    end = docs.sparkSession.range(1).select(F.lit(b"").alias("word"), F.lit(ends).cast("long").alias("n"))  # an empty word
    often = words.union(end).where(F.length("word") <= FREQUENT_BYTES).orderBy(
        F.desc(F.length("word") == 0), F.desc("n"), "word").limit(FREQUENT)
    spread = total + 0.1 * (kinds + 1)
    table = often.toArrow()
    n = np.asarray(table["n"])
    values = np.column_stack([n > 0, np.log10((n + 0.1) / spread)])
    known = docs.sparkSession.sparkContext.broadcast(({w: i for i, w in enumerate(table["word"].to_pylist())}, values))

    def look_up(batch: pa.Table, chances: pa.Table) -> pa.Table:
        place, values = known.value
        codes, log_p = pa.array(joined(chances["grams"], np.int64)), joined(chances["log_p"], np.float32)
        plain, score = batch["plain"].to_pylist(), []
        for run in runs(np.asarray(batch["size"]) // 2):  # fewer, as each sets up the look-up anew
            grams, text = spelled(plain[run])
            at = pc.index_in(pa.array(grams), value_set=codes).to_numpy()
            score.append(np.bincount(text, log_p[at], run.stop - run.start))
        out: list[tuple] = []
        for text in plain:
            listed = text.split()
            at, repeats, rest = [place[b""]], [1], []
            for word, times in Counter(listed).items():
                if (i := place.get(word)) is not None:
                    at.append(i)
                    repeats.append(times)
                else:
                    rest.append({"word": word, "times": times})
            hits, base = (np.array(repeats) @ values[at]).tolist()
            out.append((len(listed) + 1, int(hits), base, rest))
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())])))
        return pa.table([batch[id_column], batch["learned"], batch["row"], pa.array(np.concatenate(score)),
                         *[pa.array([o[i] for o in out], k) for i, k in enumerate(kinds)]],
                        names=[id_column, "learned", "row", "score", "n_tokens", "hits", "base", "rest"])

    def of_turn(rows: DataFrame, turn: int) -> DataFrame:
        return rows.where(F.pmod(F.xxhash64("block"), F.lit(TURNS)) == turn)

    partly = reduce(DataFrame.union, [scratch.save(
        of_turn(placed, turn).groupBy("block").cogroup(of_turn(answers, turn).groupBy("block")).applyInArrow(
            look_up, f"`{id_column}` {id_kind}, learned boolean, row long, score double, n_tokens long, hits long, base double, "
                     "rest array<struct<word: binary, times: long>>"), "partly") for turn in range(TURNS)])
    times = F.col("times")
    rest = (partly.select("row", F.inline("rest")).join(words, "word").groupBy("row").agg(
        F.sum(times * (F.col("n") > 0).cast("long")).alias("more_hits"),
        F.sum(times * F.log10((F.col("n") + 0.1) / spread)).alias("more_base")))
    none = F.lit(0)
    return partly.drop("rest").join(rest, "row", "left").select(
        id_column, "learned", "n_tokens", (F.col("hits") + F.coalesce("more_hits", none)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", none)).alias("base_score"),
        "score")
