"""Remove passages that stand earlier in the corpus, byte for byte, with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonal.llm.common import Powers, Scratch, mix, prefix_codes, texts
from tonal.llm.suffixes import suffix_array

#: Bytes of the grams that choose where texts are compared.
GRAM = 40
#: Parts in which the strings of different blocks meet, one after another, so that only one part is shuffled at a time.
PARTS = 4
#: Bytes of passages that one task sorts.
TASK_BYTES = 1 << 22
SECOND = Powers(0x5851F42D4C957F2D)


def least_grams(codes: np.ndarray, width: int) -> np.ndarray:
    """For each stretch of ``width`` grams, the position of the one with the least code."""
    bits = np.uint64(max(24, len(codes).bit_length()))
    least = (codes >> bits << bits) | np.arange(len(codes), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = width - reach
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def stretches(text: bytes, length: int, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """``gram, content, low, high``: runs of strings of ``length`` bytes that hold the same least gram.

    Equal strings hold equal grams in equal places, wherever they stand.  ``gram`` is its code,
    ``content`` the code of all bytes from the first string of the run to the end of the last.
    """
    data = np.frombuffer(text, np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int32, np.int32))
    sums = prefix_codes(data)
    _, down = prefix_codes.__defaults__[0].reach(len(data) + 1)
    grams = mix((sums[gram:] - sums[:-gram]) * down[:len(data) - gram + 1])
    at = least_grams(grams, length - gram + 1)
    low = np.flatnonzero(np.append(True, np.diff(at) != 0))
    high = np.append(low[1:], len(at)) - 1
    shape = ((high - low) * length + at[low] - low).astype(np.uint64)
    content = mix((sums[high + length] - sums[low]) * down[low] ^ mix(shape))
    return grams[at[low]].view(np.int64), content.view(np.int64), low.astype(np.int32), high.astype(np.int32)


def joined_spans(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans ``low:high`` in order, with those that touch or overlap made one."""
    order = np.argsort(low, kind="stable")
    low, high = low[order], np.maximum.accumulate(high[order]) if len(high) else high
    new = np.append(True, low[1:] > high[:-1])[:len(low)]
    return low[new], high[np.append(new[1:], True)[:len(high)]]


def window_classes(passages: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    """The distinct strings of ``length`` bytes in some passages ``(id, start, bytes)``.

    Returns ``first, second`` (a 128-bit code), ``id, start`` of each string's earliest place, then
    ``id, low, high`` of the spans that all later places cover.
    """
    data = np.concatenate([np.append(np.frombuffer(p[2], np.uint8).astype(np.int16) + 1, 0) for p in passages])
    sizes = np.array([len(p[2]) + 1 for p in passages])
    edges = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(passages)), sizes)
    inside = np.arange(len(data)) - edges[owner]
    order = np.array(suffix_array(data))
    order = order[inside[order] <= sizes[owner[order]] - 1 - length]
    # neighbours are compared eight bytes at a time; no string holds the end of a passage
    eight = np.zeros(max(0, len(data) - 7), np.uint64)
    for i in range(8):
        eight = eight << np.uint64(8) | (data[i:i + len(eight)] - 1).astype(np.uint8)
    fresh = np.ones(len(order), bool)
    fresh[1:] = False
    for i in [*range(0, length - 8, 8), length - 8]:
        here = eight[order + i]
        fresh[1:] |= here[1:] != here[:-1]
    ids, starts = np.array([p[0] for p in passages])[owner[order]], np.array([p[1] for p in passages])[owner[order]] + inside[order]
    kind = np.cumsum(fresh)
    by_place = np.lexsort([starts, ids, kind])
    earliest = np.append(True, np.diff(kind[by_place]) != 0)[:len(by_place)]
    first, later = by_place[earliest], by_place[~earliest]
    codes = []
    for powers in (prefix_codes.__defaults__[0], SECOND):
        sums = prefix_codes(data, powers)
        at = order[first]
        codes.append(mix((sums[at + length] - sums[at]) * powers.reach(len(data) + 1)[1][at]).view(np.int64))
    later = later[np.lexsort([starts[later], ids[later]])]
    again, at = ids[later], starts[later]
    new = np.append(True, (np.diff(again) != 0) | (np.diff(at) > length))[:len(at)]
    return *codes, ids[first], starts[first], again[new], at[new], at[np.append(new[1:], True)[:len(at)]] + length


def without(data: Column, spans: Column) -> Column:
    """Binary data without the bytes in ``spans`` (in order, apart)."""
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(data).cast("long")))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    return F.when(F.size(spans) > 0, F.array_join(pieces, "").cast("binary")).otherwise(data)


def whole_characters(data: Column, spans: Column) -> Column:
    """The spans, widened to the characters of UTF-8 data that they cut."""
    def inside(at: Column) -> Column:
        byte = F.substring(data, (at + 1).cast("int"), F.lit(1))
        return (byte >= F.lit(b"\x80")) & (byte < F.lit(b"\xc0"))

    def moved(at: Column, step: int) -> Column:
        steps = F.lit(0)
        for n in (2, 1, 0):
            steps = F.when(inside(at + n * step), steps + 1).otherwise(F.lit(0))
        return at + step * steps

    return F.transform(spans, lambda s: F.struct(moved(s["start"], -1).alias("start"), moved(s["end"], 1).alias("end")))


def repeated_spans(docs: DataFrame, scratch: Scratch, length: int = 100, block_bytes: int = 1 << 16,
                   id_column: str = "doc_id") -> DataFrame:
    """``id, spans``: the bytes (``start, end`` in UTF-8) that a string of ``length`` bytes covers which also starts earlier.

    Earlier is a smaller id, or the same document and an earlier start.  Strings are judged on the input and never cross
    documents.  Spans stand in order and apart; documents without one have no row.

    Each document is cut into runs of strings around content-chosen grams.  A run whose whole content
    stands earlier is removed as it is.  Where one gram stands in different contents, which is at
    the ends of repeated passages, strings around a longer gram that stands nowhere else are left out.
    Suffix arrays over blocks of the rest find the repeated strings, and the earliest place of each
    is settled between blocks by its 128-bit code.

    Null texts are empty.  Rows that repeat an id and its text are one document, so they don't remove
    each other; an id must not name two texts.  Only the ids' order matters; they are whole numbers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(text, length) for text in texts(batch.column(1))]
            ids = np.repeat(np.asarray(batch.column(0).cast(pa.int64())), [len(f[0]) for f in found])
            columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, int)] * 4
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64())] + [
                pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                names=["id", "gram", "content", "low", "high"])

    number = F.col(id_column).cast("long").alias("id")
    plain = docs.select(number, "text")
    runs = scratch.save(plain.mapInArrow(cut, "id long, gram long, content long, low int, high int"), "runs")
    again = scratch.save(runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "again")
    hits = scratch.save(runs.join(again, "gram"), "hits")
    scratch.drop(runs)
    contents = scratch.save(hits.groupBy("gram", "content").agg(F.min(F.struct("id", "low", "high")).alias("first")), "contents")
    copies = hits.join(contents.select("gram", "content", "first"), ["gram", "content"]).where(
        "id <> first.id or low <> first.low").select("id", "low", F.col("high") + length, F.lit(False))
    varied = contents.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    differing = contents.join(varied, "gram").select("first.id", "first.low", F.col("first.high") + length, F.lit(True))
    marks = scratch.save(copies.union(differing).toDF("id", "low", "high", "open"), "marks")
    for table in (again, hits, contents):
        scratch.drop(table)

    def by_document(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, start, text, spans in zip(*(batch.column(i).to_pylist() for i in (0, 1)), texts(batch.column(2)), batch.column(3)):
                low, high = joined_spans(*(np.asarray(spans.values.field(i)) for i in (0, 1)))
                rows += [(doc, int(a), text[a - start:b - start]) for a, b in zip(low, high)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(
                (pa.int64(), pa.int64(), pa.binary()))], names=["id", "start", "passage"])

    def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.asarray(batch.column(1))
            found = [stretches(text, length, max(GRAM, 4 * length // 5)) for text in texts(batch.column(2))]
            sizes = [len(f[0]) for f in found]
            gram, _, low, high = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, int)] * 4
            begin = np.repeat(starts, sizes)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.asarray(batch.column(0)), sizes), pa.int64()), pa.array(begin, pa.int64()), pa.array(gram, pa.int64()),
                pa.array(begin + low, pa.int32()), pa.array(begin + high + length, pa.int32())], names=["id", "start", "gram", "low", "high"])

    cut_out = "id long, start long, passage binary"
    ends = scratch.save(plain.join(by_document(marks.where("open")), "id").dropDuplicates(["id"])
                        .select("id", F.lit(0).cast("long").alias("start"), "text", "spans").mapInArrow(extract, cut_out), "ends")
    runs = scratch.save(ends.mapInArrow(cut_passages, "id long, start long, gram long, low int, high int"), "end_runs")
    again = runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    spans = runs.join(again, "gram").groupBy("id", "start").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    passages = scratch.save(ends.join(spans, ["id", "start"]).select("id", "start", "passage", "spans")
                            .mapInArrow(extract, cut_out), "passages")
    for table in (ends, runs):
        scratch.drop(table)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(block):
            first, second, ids, starts, later, low, high = window_classes(block, length)
            none = pa.nulls(len(later), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(first), none]), pa.concat_arrays([pa.array(second), none]),
                 pa.array(np.append(ids, later), pa.int64()), pa.array(np.append(starts, low), pa.int32()),
                 pa.array(np.append(starts + length, high), pa.int32())], names=["first", "second", "id", "low", "high"])

        block, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= block_bytes and row[0] != block[-1][0]:  # a document's passages stay together
                    yield result(block)
                    block, size = [], 0
                block.append(row)
                size += len(row[2])
        if block:
            yield result(block)

    tasks = 1 + (passages.agg(F.sum(F.length("passage"))).first()[0] or 0) // TASK_BYTES
    strings = scratch.save(passages.repartition(tasks, "id").sortWithinPartitions("id", "start").mapInArrow(
        settle, "first long, second long, id long, low int, high int"), "strings")
    scratch.drop(passages)
    place = ["id", "low", "high"]
    removed = marks.where("not open").select(place).union(strings.where("first is null").select(place))
    for part in range(PARTS):
        known = strings.where(F.pmod("first", F.lit(PARTS)) == part)
        earliest = scratch.save(known.groupBy("first", "second").agg(F.min("id").alias("at"), F.count("*").alias("n"))
                                .where("n > 1").select("first", "second", "at"), "earliest")
        removed = removed.union(scratch.save(known.join(earliest, ["first", "second"]).where("id <> at").select(place), "late"))
        scratch.drop(earliest)

    def join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [joined_spans(*(np.asarray(spans.values.field(i)) for i in (0, 1))) for spans in batch.column(1)]
            spans = [[{"start": int(a), "end": int(b)} for a, b in zip(low, high)] for low, high in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["id", "spans"])

    removed = scratch.save(by_document(removed).mapInArrow(join_spans, "id long, spans array<struct<start: long, end: long>>"),
                           "removed")
    for table in (marks, strings):
        scratch.drop(table)
    return removed


def repeated_passages(docs: DataFrame, scratch: Scratch, length: int = 100, block_bytes: int = 1 << 16,
                      id_column: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Texts without the passages that :func:`repeated_spans` finds.

    Returns per row of ``docs`` the id, ``n_bytes`` (UTF-8), ``spans`` and ``kept`` (the other bytes), and the columns
    ``keep`` as they are.  Texts don't leave the JVM in this last step.
    """
    removed = repeated_spans(docs, scratch, length, block_bytes, id_column).withColumnRenamed("id", "its_id")
    row = F.struct(*[F.col(c) for c in (id_column, "text", *keep)]).alias("row")
    found = docs.select(row).join(removed, F.col(f"row.{id_column}").cast("long") == F.col("its_id"), "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(removed.schema["spans"].dataType)))
    data = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    return found.select(f"row.{id_column}", F.length(data).cast("long").alias("n_bytes"), "spans",
                        without(data, F.col("spans")).alias("kept"), *[F.col(f"row.{c}").alias(c) for c in keep])
