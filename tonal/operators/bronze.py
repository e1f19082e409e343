"""Bronze: one row per (outlet, link), loaded from raw sightings.

Semantics of a load (applied per outlet, batch by batch in ascending ``batch_id``):

* **Watermark.**  If bronze holds a non-NULL timestamp for the outlet, only rows with a
  timestamp strictly greater than the greatest one pass; NULL timestamps fail.  An
  outlet without one (first load) passes all its rows.
* **Newest row per link** among the passing rows: a NULL timestamp ranks first, then
  the latest timestamp, then the highest ``ingest_seq``.
* **Upsert.**  A kept row replaces the bronze row with the same (source, link) whole;
  NULL links never match, so they are inserted.

Replaying many loads does not need one job per load.  Per outlet, let ``m_all(b)``
be the newest timestamp among load ``b``'s rows and ``m_clean(b)`` the newest among
rows whose (outlet, link) group in that load has no undated row.  While an outlet has no
watermark, all its rows pass and an undated row wins its link, so the load leaves
``m_clean(b)`` as the watermark (NULL while that is NULL).  Once a watermark ``W``
exists, only rows newer than ``W`` pass, none of them undated, and each link keeps its
newest passing row, so the load leaves ``max(W, m_all(b))``.  Both are running
aggregates over the small per-(outlet, load) table, so the watermark in force at every
load is known up front, and a whole replay is one filter plus one "last load wins"
deduplication: the final row for a link comes from the latest load in which it passed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonal.operators.common import newest_per_key
from tonal.schemas import ARTICLE_COLUMNS, BRONZE_COLUMNS

def newest_first() -> list[Column]:
    """Row order of "newest": NULL timestamp first, then the latest, ties to the latest append."""
    return [F.col("timestamp").desc_nulls_first(), F.col("ingest_seq").desc()]


def full_refresh(raw: DataFrame) -> DataFrame:
    """A first load of all raw sightings: the newest row per (source, link).

    NULL links form one group per outlet.  No watermark applies.
    """
    return newest_per_key(raw, ["source", "link"], newest_first()).select(*BRONZE_COLUMNS)


def outlet_watermarks(bronze: DataFrame) -> DataFrame:
    """The load cursor per outlet: greatest non-NULL timestamp held in bronze."""
    return bronze.groupBy("source").agg(F.max("timestamp").alias("watermark"))


def _load_maxima(raw: DataFrame) -> DataFrame:
    """Per (source, batch_id): ``m_all`` (newest timestamp) and ``m_clean`` (newest among
    rows whose (source, link) group in that load has no undated row)."""
    groups = raw.groupBy("source", "batch_id", "link").agg(
        F.max("timestamp").alias("newest"), F.bool_or(F.col("timestamp").isNull()).alias("undated"))
    return groups.groupBy("source", "batch_id").agg(
        F.max("newest").alias("m_all"), F.max(F.when(~F.col("undated"), F.col("newest"))).alias("m_clean"))


def load_watermarks(raw: DataFrame, bronze: DataFrame | None = None,
                    start_marks: DataFrame | None = None) -> DataFrame:
    """The watermark in force when each (source, batch_id) of ``raw`` is applied
    (``watermark``), and the one it leaves behind (``after``).

    The starting state is ``start_marks`` (``source, watermark``: the stored load
    cursor) or, failing that, the watermarks of ``bronze``; None for both means an
    empty bronze.  One row per (source, batch_id) present in ``raw``; a watermark is
    NULL while the outlet has no dated row in bronze.
    """
    per_batch = _load_maxima(raw)
    if start_marks is None and bronze is not None:
        start_marks = outlet_watermarks(bronze)
    if start_marks is not None:
        per_batch = per_batch.join(
            start_marks.select("source", F.col("watermark").alias("start_mark")), "source", "left")
    else:
        per_batch = per_batch.withColumn("start_mark", F.lit(None).cast("timestamp_ntz"))
    outlet = Window.partitionBy("source")
    ordered = outlet.orderBy("batch_id")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = F.col("batch_id")
    # Without a starting mark: the first load with a clean dated row sets it.
    first = F.min(F.when(F.col("m_clean").isNotNull(), b)).over(outlet)
    marked = per_batch.withColumn("first_mark_load", first)
    base = F.max(F.when(b == F.col("first_mark_load"), F.col("m_clean"))).over(outlet)
    later = F.when(b > F.col("first_mark_load"), F.col("m_all"))
    fresh_before = F.when(b > F.col("first_mark_load"),
                          F.greatest(F.col("base"), F.max(later).over(before)))
    fresh_after = F.when(b >= F.col("first_mark_load"),
                         F.greatest(F.col("base"), F.max(later).over(upto)))
    with_start = F.col("start_mark").isNotNull()
    return (marked.withColumn("base", base)
            .select("source", "batch_id",
                    F.when(with_start, F.greatest("start_mark", F.max("m_all").over(before)))
                    .otherwise(fresh_before).alias("watermark"),
                    F.when(with_start, F.greatest("start_mark", F.max("m_all").over(upto)))
                    .otherwise(fresh_after).alias("after")))


def advance_marks(raw: DataFrame, start_marks: DataFrame | None) -> DataFrame:
    """The load cursor after applying ``raw``: per outlet, the watermark its last
    applied load leaves (outlets absent from ``raw`` keep their stored mark)."""
    marks = load_watermarks(raw, start_marks=start_marks)
    last = newest_per_key(marks, ["source"], [F.col("batch_id").desc()]).select(
        "source", F.col("after").alias("new_mark"), F.lit(True).alias("loaded"))
    if start_marks is None:
        return last.select("source", F.col("new_mark").alias("watermark"))
    return (start_marks.join(last, "source", "full")
            .select("source", F.when(F.col("loaded"), F.col("new_mark"))
                    .otherwise(F.col("watermark")).alias("watermark")))


def passes(ts: Column, watermark: Column) -> Column:
    """The strict watermark test; NULL timestamps never pass a watermark."""
    return watermark.isNull() | F.coalesce(ts > watermark, F.lit(False))


def with_watermarks(raw: DataFrame, bronze: DataFrame | None = None,
                    start_marks: DataFrame | None = None) -> DataFrame:
    """Raw rows with the watermark their batch is applied against."""
    marks = (load_watermarks(raw, bronze, start_marks).drop("after"))
    return raw.join(marks, ["source", "batch_id"], "left")


def load_versions(raw: DataFrame, bronze: DataFrame | None = None,
                  start_marks: DataFrame | None = None) -> DataFrame:
    """Every row that a replay of ``raw`` puts into bronze, whether it stays there or not: per
    load and (source, link), the newest passing row."""
    marked = with_watermarks(raw, bronze, start_marks)
    passing = marked.filter(passes(F.col("timestamp"), F.col("watermark")))
    return newest_per_key(passing, ["source", "link", "batch_id"], newest_first()).select(*BRONZE_COLUMNS)


def version_spans(versions: DataFrame) -> DataFrame:
    """The rows of :func:`load_versions` with the loads between which they stood: ``from_batch`` put
    a row into bronze, ``to_batch`` replaced it (NULL while it still stands).  Rows without a link
    are never replaced."""
    following = F.lead("batch_id").over(Window.partitionBy("source", "link", F.when(F.col("link").isNull(), F.col("batch_id")))
                                        .orderBy("batch_id"))
    return versions.select("ingest_seq", *ARTICLE_COLUMNS, F.col("batch_id").alias("from_batch"), following.alias("to_batch"))


def load_winners(raw: DataFrame, bronze: DataFrame | None = None,
                 start_marks: DataFrame | None = None) -> DataFrame:
    """The rows a replay of ``raw`` leaves in bronze: per (source, link), the newest
    passing row of the latest load in which the link passed.  NULL links never match,
    so each load keeps its own newest NULL-link row per outlet."""
    marked = with_watermarks(raw, bronze, start_marks)
    passing = marked.filter(passes(F.col("timestamp"), F.col("watermark")))
    null_link_load = F.when(F.col("link").isNull(), F.col("batch_id"))
    return newest_per_key(
        passing, ["source", "link", null_link_load],
        [F.col("batch_id").desc()] + newest_first(),
    ).select(*BRONZE_COLUMNS)


def recovered_rows(rows: DataFrame, bronze: DataFrame) -> DataFrame:
    """The rows among late additions that belong into bronze, judged without a watermark.

    Per (source, link), the one with the latest timestamp counts (ties: the latest append).  It
    enters if bronze lacks the link or holds an older version; an undated version is never older.
    Rows without a link match nothing, so all of them enter.
    """
    own = F.when(F.col("link").isNull(), F.col("ingest_seq"))
    newest = newest_per_key(rows, ["source", "link", own], [F.col("timestamp").desc_nulls_last(), F.col("ingest_seq").desc()])
    held = bronze.filter(F.col("link").isNotNull()).select("source", "link", F.col("timestamp").alias("_held"), F.lit(True).alias("_known"))
    return (newest.join(held, ["source", "link"], "left")
            .filter(F.col("_known").isNull() | (F.col("timestamp") > F.col("_held"))).select(*BRONZE_COLUMNS))


def upsert(bronze: DataFrame, winners: DataFrame) -> DataFrame:
    """Replace bronze rows by (source, link) whole and insert the rest (NULL links
    never match)."""
    kept = bronze.select(*BRONZE_COLUMNS).join(
        winners.select("source", "link"), ["source", "link"], "left_anti")
    return kept.unionByName(winners).select(*BRONZE_COLUMNS)


def apply_loads(raw: DataFrame, bronze: DataFrame | None = None) -> DataFrame:
    """Bronze after applying every batch of ``raw`` in ascending order to ``bronze``.

    ``bronze`` None means an empty bronze.  Late rows stay dropped, so the result can
    hold fewer or older rows than :func:`full_refresh`.
    """
    winners = load_winners(raw, bronze)
    return winners if bronze is None else upsert(bronze, winners)


def rows_passing_load(raw: DataFrame, batch_id: int) -> DataFrame:
    """Rows of one load that pass the per-outlet watermark left by the loads before it.

    Repeated rows all appear; choosing the newest row is a later step.  Only loads up
    to ``batch_id`` are read.
    """
    upto = raw.filter(F.col("batch_id") <= batch_id)
    marks = (load_watermarks(upto).filter(F.col("batch_id") == batch_id)
                              .select("source", "watermark"))
    rows = raw.filter(F.col("batch_id") == batch_id)
    return (rows.join(marks, "source", "left")
            .filter(passes(F.col("timestamp"), F.col("watermark")))
            .select("ingest_seq", "source", "link", "timestamp", "watermark"))


def late_rows(raw: DataFrame) -> DataFrame:
    """Raw sightings an incremental replay drops as late.

    A row of batch ``b`` is late when its outlet had a watermark before ``b`` and the
    row's timestamp is NULL or not strictly greater.  ``new_link`` tells a lost article
    (bronze never held that (source, link) before ``b``) from a repeat.  NULL links never
    match a bronze row, so they count as new.

    The flag is the same for all rows of a link in one load, so it is found and joined by (source, link, batch_id):
    a link that is sighted in every load never meets in one task.
    """
    marked = with_watermarks(raw)
    ok = passes(F.col("timestamp"), F.col("watermark"))
    keys = ["source", "link", "batch_id"]
    in_load = marked.filter(F.col("link").isNotNull()).groupBy(*keys).agg(F.bool_or(ok).alias("loaded"), F.bool_or(~ok).alias("late"))
    first = F.min(F.when(F.col("loaded"), F.col("batch_id"))).over(Window.partitionBy("source", "link"))
    first_loaded = in_load.withColumn("first_batch", first).filter("late").select(*keys, "first_batch")
    return (marked.filter(~ok).join(first_loaded, keys, "left")
            .select("ingest_seq", "batch_id", "source", "link", "timestamp", "watermark",
                    (F.col("first_batch").isNull() | (F.col("first_batch") >= F.col("batch_id")))
                    .alias("new_link")))


def incremental_vs_full(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """(source, link) pairs where an incremental bronze differs from a full refresh.

    ``missing``: only in the full refresh; ``stale``: in both with a different row.
    Links compare exactly and NULL links compare equal within an outlet.
    """
    f = full.select("source", "link", F.col("ingest_seq").alias("full_ingest_seq"),
                    F.col("timestamp").alias("full_timestamp"))
    i = incremental.select(F.col("source").alias("i_source"), F.col("link").alias("i_link"),
                           F.col("ingest_seq").alias("incr_ingest_seq"),
                           F.col("timestamp").alias("incr_timestamp"))
    cond = (f["source"] == i["i_source"]) & f["link"].eqNullSafe(i["i_link"])
    joined = f.join(i, cond, "left")
    # An outlet's NULL-link group keeps one row per load incrementally; compare its
    # newest one with the full refresh's single row.
    joined = newest_per_key(joined, ["source", "link"],
                            [F.col("incr_timestamp").desc_nulls_first(),
                             F.col("incr_ingest_seq").desc()])
    kind = (F.when(F.col("incr_ingest_seq").isNull(), F.lit("missing"))
            .when(F.col("incr_ingest_seq") != F.col("full_ingest_seq"), F.lit("stale")))
    return (joined.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select("source", "link", "kind", "full_ingest_seq", "incr_ingest_seq",
                    "full_timestamp", "incr_timestamp"))


def watermark_report(bronze: DataFrame) -> DataFrame:
    """Per outlet in bronze: its watermark and row count."""
    return bronze.groupBy("source").agg(F.max("timestamp").alias("watermark"),
                                        F.count(F.lit(1)).alias("bronze_rows"))
