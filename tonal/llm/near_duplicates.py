"""Near-duplicate documents by an inverted join of MinHash coordinates, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonal.llm.common import LOWER, ODD, Scratch, between_labels, components, mix, texts, word_codes

COORDINATES = 64
#: Equal coordinates that a pair needs.  With similarity 0.75 it has 48 on average, and fewer than 33 about once in
#: 50,000 pairs.
MATCHES = 33
MULTIPLIERS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * ODD) | np.uint64(1)


def shingles(text: bytes, width: int) -> np.ndarray:
    """The distinct codes of ``width`` words in a row (of all words, if there are fewer), sorted."""
    codes = word_codes(LOWER[np.frombuffer(text, np.uint8)])
    if not len(codes):
        return codes
    width = min(width, len(codes))
    rows = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        rows = rows * ODD + codes[i:len(codes) - width + 1 + i]
    return np.unique(mix(rows))


def signatures(docs: DataFrame, id_column: str, width: int) -> DataFrame:
    """``id, n_shingles, same`` (a 128-bit digest of the set) and ``signature``, its least values."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, width) for text in texts(batch.column(1))]
            least = [np.array([(s * m).min() for m in MULTIPLIERS]) >> np.uint64(32) if len(s) else None for s in sets]
            same = [s.sum().tobytes() + mix(s ^ ODD).sum().tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.binary()),
                 pa.array([None if x is None else x.astype(np.uint32).view(np.int32) for x in least],
                          pa.list_(pa.int32()))],
                names=["id", "n_shingles", "same", "signature"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(
        sign, f"id {kind}, n_shingles long, same binary, signature array<int>")


def shingle_sets(docs: DataFrame, id_column: str, width: int) -> DataFrame:
    """``id, members``: each set's codes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [shingles(text, width).view(np.int64) for text in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(members, pa.list_(pa.int64()))],
                                             names=["id", "members"])

    return docs.select(id_column, "text").mapInArrow(
        run, f"id {docs.schema[id_column].dataType.simpleString()}, members array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets overlap enough; signatures are compared before sets move."""
    equal = F.aggregate(F.zip_with("sign_a", "sign_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)

    def with_sides(rows: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            rows = rows.join(sets.select(F.col("id").alias(side), *[F.col(c).alias(f"{c[:4]}_{side}") for c in columns]), side)
        return rows

    likely = with_sides(pairs, "signature", "n_shingles").where(
        (equal >= MATCHES) & (100 * F.least("n_sh_a", "n_sh_b") >= percent * F.greatest("n_sh_a", "n_sh_b"))).select("a", "b")

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([x.values.to_numpy() for x in batch.column(i)] for i in (2, 3))
            both = [len(np.intersect1d(x, y)) for x, y in zip(left, right)]
            keep = [100 * n >= percent * (len(x) + len(y) - n) for n, x, y in zip(both, left, right)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    kind = sets.schema["id"].dataType.simpleString()
    return with_sides(likely, "members").select("a", "b", "memb_a", "memb_b").mapInArrow(overlap, f"a {kind}, b {kind}")


def first_shared(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``id, n, met, component, key, size, its_size``: the shingles at which sets of different groups can first meet.

    All sets list their shingles in one order, rare ones first.  From the first shingle (``key``) that two sets share,
    they share at most what is left of either (``met``).  So a shingle is listed only for partners of the sizes
    (``its_size``, in steps of five percent) for which that is enough.  Copies of one text have most of their shingles
    in common, but those stand last and are rarely listed.
    """
    def step(size: Column) -> Column:
        return F.floor(20 * F.log(size)).cast("int")

    own = Window.partitionBy("id")
    members = sets.join(groups, "id").select("id", F.col("n_shingles").alias("n"), "component", F.explode("members").alias("key"))
    held = members.groupBy("key").agg(F.count("*").alias("sets"), F.min("component").alias("low"), F.max("component").alias("high"))
    listed = (members.join(held.where("sets > 1"), "key")
              .withColumn("met", F.count("*").over(own) + 1 - F.row_number().over(own.orderBy("sets", "key")))
              .where((F.col("low") != F.col("high")) & (100 * F.col("met") >= percent * F.col("n"))))
    least, most = F.ceil(percent * F.col("n") / 100), F.floor(((100 + percent) * F.col("met") - percent * F.col("n")) / percent)
    return listed.where(least <= most).select("id", "n", "met", "component", "key", step(F.col("n")).alias("size"),
                                              F.explode(F.sequence(step(least), step(most))).alias("its_size"))


def near_duplicates(docs: DataFrame, scratch: Scratch, percent: int = 75, width: int = 5, pivot_rounds: int = 3,
                    id_column: str = "doc_id") -> DataFrame:
    """Groups of documents linked by shingle sets of which ``percent`` of the union is shared.

    Returns one row per id: the id, ``n_shingles``, ``component`` (the smallest id that links
    reach) and ``kept`` (whether it is that id).  Texts with equal sets share one representative.
    Every representative is posted under each coordinate and its value; those that share fewer
    than ``MATCHES`` coordinates with anyone drop out.  Two sets with that many equal coordinates
    share one among the ``COORDINATES - MATCHES + 1`` rarest of each, so the longer posting lists
    are skipped.  A set of which too much occurs nowhere else drops out too.  Of each list, every
    member is first compared with one pivot, at first the set that is most like all others, so a
    large group of copies costs a few pairs per member.  Links found merge whole groups and aren't
    read again.  Then only members of different groups are left to compare.  They are if they share
    one of their rarest shingles, as every link does.

    Null texts and texts without words have no shingles and link with nothing.  Rows that repeat
    an id count once (the smallest digest wins).  An empty table gives an empty result.
    """
    signed = scratch.save(signatures(docs, id_column, width), "signed")
    first = signed.where("n_shingles > 0").groupBy("same").agg(F.min("id").alias("id"), F.first("signature").alias("signature"),
                                                              F.first("n_shingles").alias("n_shingles"))
    firsts = scratch.save(first, "firsts")
    posted = firsts.select("id", F.posexplode("signature").alias("at", "value")).select(
        "id", F.shiftleft(F.col("at").cast("long"), 32).bitwiseOR(
            F.col("value").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("key"))
    met = scratch.save(posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "met")
    met_posts = scratch.save(posted.join(met, "key"), "met_posts")
    own = Window.partitionBy("id")
    ranked = (met_posts.withColumn("shared", F.count("*").over(own)).withColumn("common", F.sum("n").over(own)).where(F.col("shared") >= MATCHES)
              .withColumn("place", COORDINATES - F.col("shared") + F.row_number().over(own.orderBy("n", "key"))))
    posts = scratch.save(ranked.where(F.col("place") <= COORDINATES - MATCHES + 1).select("id", "key", "common"), "posts")
    busy = scratch.save(posts.select("id").distinct(), "busy")
    sets = scratch.save(shingle_sets(docs, id_column, width).join(busy, "id")
                        .join(firsts.select("id", "n_shingles", "signature"), "id"), "sets")
    scratch.drop(met_posts)
    lonely = (sets.select("id", F.explode("members").alias("member")).groupBy("member")
              .agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1").groupBy("id").agg(F.count("*").alias("own")))
    able = (sets.select("id", "n_shingles").join(lonely, "id", "left")
            .select("id", F.col("n_shingles").alias("n"), (F.col("n_shingles") - F.coalesce("own", F.lit(0))).alias("met")))
    able = scratch.save(able.where(100 * F.col("met") >= percent * F.col("n")), "able")
    posts = scratch.save(posts.join(able, "id"), "able_posts")
    other = ["key", F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("met").alias("met_b"), F.col("component").alias("its")]
    # what both sets share is at most what each shares with anyone
    possible = (100 + percent) * F.least("met", "met_b") >= percent * (F.col("n") + F.col("n_b"))

    groups = able.select("id", F.col("id").alias("component"))
    for turn in range(pivot_rounds + 1):
        placed = scratch.save(posts.join(groups, "id"), "placed")
        # few pivots for all, then one for each list that still holds two groups
        order = F.struct(-F.col("common"), "id") if turn == 0 else F.xxhash64("id", "key", F.lit(turn))
        chosen = placed.groupBy("key").agg(F.min_by(F.struct("id", "n", "met", "component"), order).alias("pivot"),
                                           F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        if turn < pivot_rounds:
            chosen = scratch.save(chosen.select("key", "pivot.*").select(*other), "chosen")
            pairs = placed.join(chosen, "key").where("component <> its").where(possible)
        else:
            open_sets = placed.join(chosen.select("key"), "key").select("id", "component").distinct()
            placed = scratch.save(first_shared(sets, scratch.save(open_sets, "open"), percent), "shared")
            sizes = placed.groupBy("key", "component").count()
            main = scratch.save(sizes.groupBy("key").agg(F.max_by("component", "count").alias("main"), F.count("*").alias("n"))
                                .where("n > 1").select("key", "main"), "main")
            apart = scratch.save(placed.join(main, "key").where("component <> main")
                                 .select(*other, "main", F.col("size").alias("its_size"), F.col("its_size").alias("size")), "apart")
            pairs = (placed.join(apart, ["key", "size", "its_size"]).where("component <> its and (component = main or id < b)")
                     .where(possible))
        pairs = scratch.save(pairs.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct(), "pairs")
        found = scratch.save(confirmed(pairs, sets, percent), "links")
        joined = components(scratch, between_labels(found, groups)).select(F.col("id").alias("component"), F.col("component").alias("its"))
        groups = scratch.save(groups.join(joined, "component", "left").select(
            "id", F.coalesce("its", "component").alias("component")), "groups")

    reached = firsts.select("same", "id").join(groups, "id", "left").select(
        "same", F.coalesce("component", "id").alias("component"))
    alone = signed.where("n_shingles = 0").withColumn("component", F.col("id"))
    ids = (signed.where("n_shingles > 0").join(reached, "same").select("id", "n_shingles", "component")
           .union(alone.select("id", "n_shingles", "component")))
    return ids.select(F.col("id").alias(id_column), "n_shingles", "component", (F.col("id") == F.col("component")).alias("kept"))
