"""Token ids of documents in flat binary files, with document boundaries in near-minimal space.

A file holds, one after another:

* the ids of all its documents, little-endian unsigned numbers of 2 or 4 bytes;
* where each document ends, as an :class:`Ascending` sequence of its ``low``, ``high`` and ``marks``;
* the documents' own ids, in ascending order, as a second one, counted from the first id;
* a footer of fixed size (``FOOTER``), which gives the size of every section.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonal.llm.common import Scratch, texts

MAGIC = b"TONALIDS"
#: Bytes per id; documents; ids; documents without an id of their own (they come first); first document id; then
#: the width of low bits and the byte sizes of low, high and marks for both sequences; the magic.
FOOTER = struct.Struct("<qqqqq4q4q8s")

#: Every this many set bits, ``marks`` notes the place of one.
STRETCH = 256


class Ascending:
    """Whole numbers that never fall, in near-minimal space (Elias-Fano), read by position.

    The lowest ``width`` bits of each number stand packed in ``low``.  What is left of number ``i`` says where the i-th
    set bit of ``high`` stands: at that value plus ``i``.  ``marks`` holds the place of every 256th set bit in 32 bits, so
    that finding any of them reads a short stretch only.
    """

    def __init__(self, count: int, width: int, low: bytes, high: bytes, marks: bytes):
        self.count, self.width = count, width
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.marks = np.frombuffer(marks, "<u4")

    @classmethod
    def of(cls, values: np.ndarray) -> Ascending:
        values = values.astype(np.uint64)
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        places = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        return cls(n, width, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), places[::STRETCH].astype("<u4").tobytes())

    def sections(self) -> tuple[bytes, bytes, bytes]:
        return self.low.tobytes(), self.high.tobytes(), self.marks.tobytes()

    def part(self, start: int, stop: int) -> np.ndarray:
        """Numbers ``start:stop``."""
        if start >= stop:
            return np.zeros(0, np.int64)
        first, after = start // STRETCH, (stop - 1) // STRETCH + 1
        begin = int(self.marks[first]) // 8
        end = int(self.marks[after]) // 8 + 1 if after < len(self.marks) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[begin:end], bitorder="little")) + begin * 8
        skip = start - first * STRETCH + int((ones < self.marks[first]).sum())
        values = ones[skip:skip + stop - start] - np.arange(start, stop)
        a, b = start * self.width, stop * self.width
        bits = np.unpackbits(self.low[a // 8:(b + 7) // 8], bitorder="little")[a % 8:a % 8 + b - a]
        return (values << self.width) + bits.reshape(stop - start, self.width) @ (1 << np.arange(self.width, dtype=np.int64))

    def __getitem__(self, place: int) -> int:
        return int(self.part(place, place + 1)[0])


class WordIds(dict):
    """Token ids of words as bytes, for a tokenizer that drops white space and joins nothing across it, so that a
    text's ids are those of its words.  Each distinct word is tokenized once, until about ``most`` bytes are held."""

    MARK = "\x01"

    def __init__(self, path: str, most: int = 160_000_000):
        from tokenizers import Tokenizer
        self.tokenizer, self.lower = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.most, self.held = most, 0
        self.mark, = self.encode(self.tokenizer, self.MARK)
        # where normalizing does no more to ASCII words than lower-casing them, they can go without
        ascii = "".join(map(chr, range(32, 127)))
        if self.tokenizer.normalizer and self.tokenizer.normalizer.normalize_str(ascii) == ascii.lower():
            self.lower.normalizer = None
        else:
            self.lower = None

    def encode(self, tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def learn(self, tokenizer, keys: list[bytes], words: list[str]) -> None:
        """Tokenize new words together, which takes half the time, with a mark between them."""
        ids = self.encode(tokenizer, f" {self.MARK} ".join(words))
        cuts = np.flatnonzero(ids == self.mark).tolist()
        data, size = ids.tobytes(), ids.itemsize
        for key, start, stop in zip(keys, [0, *(c + 1 for c in cuts)], [*cuts, len(ids)]):
            self[key] = data[start * size:stop * size]
        self.held += sum(map(len, keys)) + len(data) + 200 * len(keys)

    def of_text(self, text: bytes) -> bytes:
        words = text.split()
        ids = list(map(self.get, words))
        if None not in ids:
            return b"".join(ids)
        ascii, other = [], []
        for word in {w for w, known in zip(words, ids) if known is None}:
            if not word.isalnum() and self.MARK.encode() in word:
                self[word] = self.encode(self.tokenizer, word.decode()).tobytes()
            else:
                (ascii if self.lower and word.isascii() else other).append(word)
        if ascii:
            self.learn(self.lower, ascii, b" ".join(ascii).lower().decode().split(" "))
        if other:
            self.learn(self.tokenizer, other, [w.decode() for w in other])
        ids = b"".join(map(self.__getitem__, words))
        if self.held > self.most:
            self.clear()
            self.held = 0
        return ids


@cache
def word_ids(path: str) -> WordIds:
    """One for each worker process, kept for its next tasks."""
    return WordIds(path)


class Writer:
    """Writes one file: documents first, boundaries and footer on closing."""

    def __init__(self, folder: str, id_bytes: int):
        system, path = FileSystem.from_uri(folder)
        system.create_dir(path)
        self.path = f"{folder}/{uuid.uuid4().hex}.ids"
        self.stream = system.open_output_stream(FileSystem.from_uri(self.path)[1])
        self.id_bytes, self.docs, self.ends, self.n = id_bytes, [], [], 0

    def add(self, doc: int | None, ids: bytes) -> None:
        self.stream.write(ids)
        self.n += len(ids) // self.id_bytes
        self.docs.append(doc)
        self.ends.append(self.n)

    def close(self) -> dict:
        named = np.array([d for d in self.docs if d is not None], np.int64)
        first = int(named[0]) if len(named) else 0
        sequences = [Ascending.of(np.array(self.ends)), Ascending.of(named - first)]
        for sequence in sequences:
            for section in sequence.sections():
                self.stream.write(section)
        sizes = [x for s in sequences for x in (s.width, *map(len, s.sections()))]
        self.stream.write(FOOTER.pack(self.id_bytes, len(self.docs), self.n, len(self.docs) - len(named), first, *sizes, MAGIC))
        self.stream.close()
        return {"path": self.path, "first_doc": first if len(named) else None, "docs": len(self.docs), "ids": self.n}


class TokenFile:
    """Reads one file; any document's ids come from two boundaries and one range of bytes."""

    def __init__(self, path: str):
        system, plain = FileSystem.from_uri(path)
        self.file = system.open_input_file(plain)
        end = self.file.size() - FOOTER.size
        self.id_bytes, self.n_docs, self.n_ids, self.unnamed, self.first, *sizes, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, end))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a file of token ids")
        at, sequences = self.n_ids * self.id_bytes, []
        for count, (width, *lengths) in ((self.n_docs, sizes[:4]), (self.n_docs - self.unnamed, sizes[4:])):
            sections = []
            for length in lengths:
                sections.append(self.file.read_at(length, at))
                at += length
            sequences.append(Ascending(count, width, *sections))
        self.ends, self.names = sequences

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Where documents ``start:stop`` begin, and where the last of them ends."""
        ends = self.ends.part(max(start - 1, 0), stop)
        return ends if start else np.append(0, ends)

    def doc_ids(self, start: int, stop: int) -> list[int | None]:
        none = max(0, min(stop, self.unnamed) - start)
        return [None] * none + (self.names.part(start + none - self.unnamed, stop - self.unnamed) + self.first).tolist()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The token ids at places ``start:stop`` of the file."""
        data = self.file.read_at((stop - start) * self.id_bytes, start * self.id_bytes)
        return np.frombuffer(data, f"<u{self.id_bytes}").astype("<u4")

    def document(self, place: int) -> np.ndarray:
        start, stop = self.bounds(place, place + 1).tolist()
        return self.ids(start, stop)


def write_token_files(docs: DataFrame, scratch: Scratch, tokenizer: str, end_id: int = 1, file_bytes: int = 1 << 26,
                      id_column: str = "doc_id") -> DataFrame:
    """Tokenize all documents and write their ids in ascending order of their (whole-number) id.

    ``tokenizer`` is the path of a file of the ``tokenizers`` library whose tokens never span white space and which drops
    it.  A document's ids are those of its text, then ``end_id``; a null text is empty.  Documents without an id come
    first; those that repeat one stand side by side.  Other columns are not read.

    Returns one row per file of about ``file_bytes``: ``path, first_doc, docs, ids`` and ``start``, the ids in all files
    before it.  A task that runs again writes new files, and only the files of the attempt that counts are listed.
    """
    scratch.spark.sparkContext.addFile(tokenizer)
    name = tokenizer.rstrip("/").split("/")[-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(SparkFiles.get(name))
        end = np.array([end_id], words.kind).tobytes()
        for batch in batches:
            ids = [words.of_text(text) + end for text in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([len(end)] * len(ids), pa.int32())], names=["id", "ids", "size", "id_bytes"])

    encoded = scratch.save(docs.select(F.col(id_column).cast("long").alias("id"), "text")
                           .mapInArrow(encode, "id long, ids binary, size long, id_bytes int"), "encoded", compression="zstd")
    total = encoded.agg(F.sum("size")).first()[0] or 0
    folder = f"{scratch.folder}/files"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, file, done = 0, None, []
        for batch in batches:
            width = batch.column(3)[0].as_py() if batch.num_rows else 0
            for doc, ids in zip(batch.column(0), batch.column(1)):
                file = file or Writer(folder, width)
                file.add(doc.as_py(), ids.as_py())
                if file.n * width >= file_bytes:
                    done.append(file.close() | {"number": number})
                    number, file = number + 1, None
        if file:
            done.append(file.close() | {"number": number})
        if done:
            yield pa.RecordBatch.from_pylist(done, pa.schema([("path", pa.string()), ("first_doc", pa.int64()), ("docs", pa.int64()),
                                                              ("ids", pa.int64()), ("number", pa.int32())]))

    order = F.col("id").asc_nulls_first()
    files = scratch.save(encoded.repartitionByRange(1 + total // file_bytes, order).sortWithinPartitions(order, "ids")
                         .mapInArrow(write, "path string, first_doc long, docs long, ids long, number int"), "listed")
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0))).drop("number")


def read_token_files(files: DataFrame, tasks: int, batch_ids: int = 1 << 22, id_column: str = "doc_id") -> DataFrame:
    """Every document of the listed files: its id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit).  Files are spread over ``tasks`` tasks; one reads about ``batch_ids`` ids at a time."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, offset in (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
            file, place = TokenFile(path), 0
            while place < file.n_docs:
                bounds = file.bounds(place, min(place + 4096, file.n_docs))
                n = max(1, int(np.searchsorted(bounds, bounds[0] + batch_ids, "right")) - 1)
                bounds = bounds[:n + 1]
                ids = file.ids(int(bounds[0]), int(bounds[-1]))
                cuts = bounds - bounds[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids(place, place + n), pa.int64()), pa.array(bounds[:-1] + offset), pa.array(np.diff(bounds)),
                     pa.array([ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    names=[id_column, "start", "n_tokens", "ids"])
                place += n

    return (files.select("path", "start").repartitionByRange(tasks, "start")
            .mapInArrow(read, f"`{id_column}` long, start long, n_tokens long, ids binary"))
