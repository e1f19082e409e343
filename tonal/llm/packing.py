"""Pack tokenized documents into windows of several lengths."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame

from tonal.llm.common import Scratch

#: Where the byte-level vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens that stand for a whole string wherever a text holds it.
SPECIAL = {"<|endoftext|>": 50256}

#: Runs of white space that are too long for the tokenizer's pattern to step back from.
LONG_BLANK = re.compile(r"[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{9999,}")

PIECES = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "window int, step_group long")


class Tokenizer:
    """The byte-level tokenizer of a vocabulary file of ranks, for texts of any kind."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=SPECIAL)

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        """Merges a text's bytes without splitting it first."""
        return tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        """The ids of a text.

        Behind very long white space the splitting pattern gives up.  There it would part the white space from what
        follows, but for a last space, which goes to the next word; so such a text is cut there first.
        """
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            parts, done = [], 0
            for blank in LONG_BLANK.finditer(text):
                alone = blank.end() == len(text) or text.startswith(tuple(SPECIAL), blank.end())
                stop = blank.end() - (not alone)
                parts += [self.encoding.encode_to_numpy(text[done:blank.start()], allowed_special="all"),
                          self.unsplit.encode_to_numpy(text[blank.start():stop])]
                done = stop
            return np.concatenate([*parts, self.encoding.encode_to_numpy(text[done:], allowed_special="all")])


class Pool:
    """Pieces of documents by length, with the longest that fits found by one bit operation."""

    def __init__(self):
        self.stacks: dict[int, list[tuple[int, int]]] = {}
        self.lengths = 0

    def add(self, length: int, piece: tuple[int, int]) -> None:
        self.stacks.setdefault(length, []).append(piece)
        self.lengths |= 1 << length

    def take(self, length: int) -> tuple[int, int]:
        piece = self.stacks[length].pop()
        if not self.stacks[length]:
            self.lengths ^= 1 << length
        return piece

    def longest(self, most: int) -> int:
        """Length of the longest piece of at most ``most`` tokens, 0 if none."""
        return max(0, (self.lengths & ((1 << (most + 1)) - 1)).bit_length() - 1)

    def shortest(self) -> int:
        return (self.lengths & -self.lengths).bit_length() - 1


def pack(lengths: list[int], tiers: tuple[int, ...]) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Windows ``(tier, [(document, start, length), ...])`` that hold every token once.

    A document gives whole windows of the longest tier; its rest goes to the shortest tier
    that holds it.  Tiers are packed from the longest down: each rest opens a window, and the
    gap takes the longest pieces of shorter rests that fit, then a part of the shortest.
    Only the last window of all can stay short of its tier.
    """
    top, pool = tiers[-1], Pool()
    for doc, n in enumerate(lengths):
        for start in range(0, n - top + 1, top):
            yield top, [(doc, start, top)]
        if n % top:
            pool.add(n % top, (doc, n - n % top))
    while pool.lengths:
        length = pool.longest(top)
        tier = next(t for t in tiers if t >= length)
        doc, start = pool.take(length)
        window, gap = [(doc, start, length)], tier - length
        while gap and pool.lengths:
            if length := pool.longest(gap):
                doc, start = pool.take(length)
            else:
                whole = pool.shortest()
                doc, start = pool.take(whole)
                length = gap
                pool.add(whole - gap, (doc, start + gap))
            window.append((doc, start, length))
            gap -= length
        yield tier, window


def pack_documents(docs: DataFrame, scratch: Scratch, vocabulary: str, tiers: tuple[int, ...] = (128, 256, 512, 1024),
                   step_tokens: int = 16384, end_id: int = 0, id_column: str = "doc_id") -> DataFrame:
    """Cut and pack all documents into token windows of the lengths ``tiers`` (powers of two).

    ``vocabulary`` is the path of a byte-level vocabulary as ranks.  A document's tokens are
    the ids of its text, then ``end_id``; a null text is empty, so it has one token.  Returns
    per piece: the id, ``start`` and ``length`` in its document, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` of its window, ``window`` (the tier) and
    ``step_group``.  The windows of a step group have one length and hold ``step_tokens`` tokens
    together, so that training steps cost the same.

    Each batch of rows is packed where it is read: no shuffle, and memory is bounded by a batch.
    A batch leaves at most one window short of its tier; the reader pads it.  Repeated ids are
    packed as separate documents.  Other columns are not read.
    """
    scratch.spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").split("/")[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(SparkFiles.get(name))
        sequence = group = TaskContext.get().partitionId() << 36
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = [np.append(tokenizer.ids(text or ""), end_id).astype("<u4")
                   for text in batch.column(1).to_pylist()]
            rows: dict[str, list] = {k: [] for k in ("doc", "start", "length", "ids", "total", "sequence", "offset",
                                                     "window", "group")}
            filled = dict.fromkeys(tiers, step_tokens)
            groups = dict.fromkeys(tiers, group)
            for tier, window in pack([len(x) for x in ids], tiers):
                if filled[tier] + tier > step_tokens:
                    group += 1
                    groups[tier], filled[tier] = group, 0
                filled[tier] += tier
                sequence += 1
                offset = 0
                for doc, start, length in window:
                    for key, value in zip(rows, (doc, start, length, ids[doc][start:start + length].tobytes(),
                                                 len(ids[doc]), sequence, offset, tier, groups[tier])):
                        rows[key].append(value)
                    offset += length
            doc = rows.pop("doc")
            kinds = {"ids": pa.binary(), "window": pa.int32()}
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc, pa.int64()))]
                + [pa.array(v, kinds.get(k, pa.int64())) for k, v in rows.items()],
                names=[id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step_group"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(run, f"`{id_column}` {kind}, {PIECES}")
