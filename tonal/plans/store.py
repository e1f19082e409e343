"""Stored tables under one root folder: layers that are rebuilt, bronze that is upserted.

Layout (all Parquet)::

    <root>/bronze/version=<n>/source=<outlet>/   what each version of bronze inserted or replaced
    <root>/_bronze_log/                          its complete versions and applied loads
    <root>/silver/, gold_articles_scored/, gold_daily/, gold_total/, ...

Writes go to folders this store owns.  Rebuilt layers are overwritten whole; bronze only grows by changes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonal.operators.bronze import advance_marks, load_versions, load_winners, recovered_rows, upsert, version_spans
from tonal.operators.scoring import parse_replies, reject_reasons, replay_runs
from tonal.operators.common import assign_sequence, materialize, newest_per_key, union_all
from tonal.schemas import BRONZE, BRONZE_COLUMNS, MODEL_REPLIES, RAW_ARTICLES, SCORE_COLUMNS
from tonal.session import path_exists

# Entries of one version: what it holds ("whole" or "change", with its rows), each applied load ("load"), and the
# watermark of each outlet after it ("mark").
BRONZE_LOG = T.StructType([T.StructField(n, t) for n, t in (
    ("version", T.LongType()), ("entry", T.StringType()), ("rows", T.LongType()), ("batch_id", T.LongType()),
    ("max_seq", T.LongType()), ("digest", T.LongType()), ("source", T.StringType()), ("watermark", T.TimestampNTZType()),
    ("written_at", T.TimestampNTZType()))])
# Rows appended to the raw table (partition columns last) and per-commit counts.
APPENDED_RAW = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("item_pos", T.IntegerType()),
    T.StructField("batch_id", T.LongType()), T.StructField("headline", T.StringType()),
    T.StructField("link", T.StringType()), T.StructField("body", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()), T.StructField("ingest_seq", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("source", T.StringType()),
    T.StructField("ingest_commit", T.StringType())])
COMMIT_COUNTS = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("batch_id", T.LongType()),
    T.StructField("rows", T.LongType()), T.StructField("max_seq", T.LongType()),
    T.StructField("ingest_commit", T.StringType())])
MARKS = T.StructType([T.StructField("source", T.StringType()),
                      T.StructField("watermark", T.TimestampNTZType())])
STORED_SCORES = T.StructType([
    T.StructField("link", T.StringType()), T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()), T.StructField("reply_id", T.LongType()),
    T.StructField("run_id", T.LongType())])


class LayerStore:
    """Rebuilt tables: each write overwrites the table and returns it read back."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and read it back (cutting lineage)."""
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name)).select(*df.columns)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(self.path(name))

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df.select(*columns) if columns else df


class BronzeTable:
    """The bronze layer as a log of changes.

    Each :meth:`apply` writes only the rows its loads put into bronze, as one version::

        <root>/bronze/version=<n>/source=<outlet>/   rows inserted or replaced by version n
        <root>/_bronze_log/                          what each version holds, once it is complete

    Readers take the newest version of each (source, link).  So a small load writes a small file,
    however much history its outlets have.  When the changes since the last whole version exceed ``merge_share``
    of its rows, all rows are written as a new whole version, from which reading then starts.  Earlier versions
    are left in place for readers that still use them; :meth:`superseded` names their folders.

    A version counts once its log entries exist, and they are written last, as one file.  A crash before that leaves
    the loads pending, and the retry overwrites the same version's folder.  The log also keeps the
    load cursor (the watermark of each outlet), so a load never scans bronze to find it, and the row count, the highest
    ``ingest_seq`` and a digest of each load, so that rows added to a load later are noticed.
    """

    name = "bronze"

    def __init__(self, spark: SparkSession, root: str, merge_share: float = 0.3):
        self.spark, self.root, self.merge_share = spark, root.rstrip("/"), merge_share
        self.path = f"{self.root}/{self.name}"
        self.log_path = f"{self.root}/_{self.name}_log"
        self._log: list | None = None

    # --- the log: a few small rows per load ---

    def log(self) -> list:
        if self._log is None:
            self._log = (self.spark.read.schema(BRONZE_LOG).parquet(self.log_path).collect()
                         if path_exists(self.spark, self.log_path) else [])
        return self._log

    def version(self) -> int:
        """The newest complete version; 0 for an empty table."""
        return max((e.version for e in self.log()), default=0)

    def applied(self) -> list[int]:
        """Applied loads, ascending."""
        return sorted({e.batch_id for e in self.log() if e.entry == "load"})

    def marks(self) -> DataFrame | None:
        """The load cursor: ``source, watermark`` as the last applied load left it."""
        last = max((e.version for e in self.log() if e.entry == "mark"), default=None)
        if last is None:
            return None
        return self.spark.createDataFrame([(e.source, e.watermark) for e in self.log() if e.entry == "mark" and e.version == last], MARKS)

    def _commit(self, version: int, entries: list[dict]) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = [tuple({"version": version, "written_at": now, **e}.get(f) for f in BRONZE_LOG.fieldNames()) for e in entries]
        self.spark.createDataFrame(rows, BRONZE_LOG).coalesce(1).write.mode("append").parquet(self.log_path)
        self._log = None

    # --- reading ---

    def exists(self) -> bool:
        return bool(self.log())

    def _versions(self, first: int, last: int) -> DataFrame:
        complete = sorted({e.version for e in self.log() if first <= e.version <= last})
        return self.spark.read.schema(T.StructType(BRONZE.fields + [T.StructField("version", T.LongType())])) \
            .parquet(self.path).filter(F.col("version").isin(complete))

    def _newest(self, first: int, last: int) -> DataFrame:
        """Per (source, link) the row of the newest version between two; rows without a link all stay."""
        own = F.when(F.col("link").isNull(), F.col("ingest_seq"))
        return newest_per_key(self._versions(first, last), ["source", "link", own], [F.col("version").desc()])

    def read(self, version: int | None = None) -> DataFrame:
        """Bronze as it stood after ``version`` (default: now).

        The last whole version is read without a shuffle of its bodies unless the changes since are too large to
        broadcast.
        """
        last = self.version() if version is None else version
        whole = max((e.version for e in self.log() if e.entry == "whole" and e.version <= last), default=0)
        if not whole:
            return self.spark.createDataFrame([], BRONZE)
        base = self._versions(whole, whole).select(*BRONZE_COLUMNS)
        if not any(whole < e.version <= last for e in self.log()):
            return base
        return upsert(base, self._newest(whole + 1, last).select(*BRONZE_COLUMNS))

    def changes_since(self, version: int) -> DataFrame:
        """The rows that later versions inserted or replaced, as they stand now, with ``change``: ``new`` if bronze
        lacked the (source, link) after ``version``, else ``revised``."""
        merged = [e.version for e in self.log() if e.entry == "whole" and e.version > max(version, 1)]
        changed = self._newest(version + 1, self.version()) if not merged else newest_per_key(
            self._versions(version + 1, self.version()).filter(~F.col("version").isin(merged)),
            ["source", "link", F.when(F.col("link").isNull(), F.col("ingest_seq"))], [F.col("version").desc()])
        held = self.read(version).filter(F.col("link").isNotNull()).select("source", "link", F.lit("revised").alias("change"))
        return changed.join(held, ["source", "link"], "left").select(*BRONZE_COLUMNS, F.coalesce("change", F.lit("new")).alias("change"))

    def superseded(self) -> list[str]:
        """Folders of the versions that reading the table no longer needs."""
        whole = max((e.version for e in self.log() if e.entry == "whole"), default=0)
        return [f"{self.path}/version={v}" for v in sorted({e.version for e in self.log()}) if v < whole]

    # --- writing ---

    def _write(self, version: int, rows: DataFrame) -> int:
        """Write one version's rows, counting them on the way."""
        counted = Observation()
        (rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").partitionBy("source")
         .parquet(f"{self.path}/version={version}"))
        return counted.get["rows"]

    def _merge_if_due(self) -> None:
        log = self.log()
        whole, size = max((e.version, e.rows) for e in log if e.entry == "whole")
        changes = sum(e.rows for e in log if e.entry == "change" and e.version > whole)
        if changes > self.merge_share * size:
            version = self.version() + 1
            self._commit(version, [{"entry": "whole", "rows": self._write(version, self.read())}])

    def _new_rows(self, batch: DataFrame, start: DataFrame | None) -> DataFrame:
        return load_winners(batch, start_marks=start)

    @staticmethod
    def _numbers(raw: DataFrame) -> dict:
        """Each load in numbers that don't depend on the order of its rows."""
        return {r.batch_id: r for r in raw.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows"), F.max("ingest_seq").alias("max_seq"),
            F.bit_xor(F.xxhash64("ingest_seq")).alias("digest")).collect()}

    def pending(self, raw: DataFrame) -> list[int]:
        """The loads of ``raw`` that are not applied yet, ascending."""
        return self._seen(raw)[1]

    def _seen(self, raw: DataFrame) -> tuple[dict, list[int], list[int]]:
        """Every load of ``raw`` in numbers, those not applied yet, and the applied ones that have changed since."""
        seen = self._numbers(raw)
        known = {e.batch_id: e for e in sorted((e for e in self.log() if e.entry == "load"), key=lambda e: e.version)}
        todo = sorted(set(seen) - set(known))
        changed = sorted(b for b in set(seen) & set(known) if (seen[b].rows, seen[b].digest) != (known[b].rows, known[b].digest))
        return seen, todo, changed

    def apply(self, raw: DataFrame, loads: list[int] | None = None, recover: bool = False) -> list[int]:
        """Apply the given loads (default: every load of ``raw``) that are not applied yet, in ascending order, as one job.

        A load older than one already applied is an error: the watermark of its time is gone.  So is an applied load
        that has changed since.  With ``recover``, the rows that came too late enter by :meth:`recover` instead.  Finding
        this out reads only ``batch_id`` and ``ingest_seq``; the other columns are read for the pending loads alone.
        """
        if loads is not None:
            raw = raw.filter(F.col("batch_id").isin(loads))
        seen, todo, changed = self._seen(raw)
        newest = max(self.applied(), default=None)
        late = [b for b in todo if newest is not None and b < newest]
        todo = todo[len(late):]
        if late and not recover:
            raise ValueError(f"load {late[0]} arrived after load {newest} was applied")
        if changed and not recover:
            raise ValueError(f"loads {changed} have changed since they were applied")
        if late:
            self.recover(raw.filter(F.col("batch_id").isin(late)), [{"entry": "load", **seen[b].asDict()} for b in late])
        if changed:
            self._recover_added(raw.filter(F.col("batch_id").isin(changed)), [seen[b] for b in changed])
        if not todo:
            return []
        batch, start, version = raw.filter(F.col("batch_id").isin(todo)), self.marks(), self.version() + 1
        rows = self._write(version, self._new_rows(batch, start))
        marks = advance_marks(batch, start).collect()
        self._commit(version, [{"entry": "whole" if version == 1 else "change", "rows": rows},
                               *[{"entry": "load", **seen[b].asDict()} for b in todo],
                               *[{"entry": "mark", **m.asDict()} for m in marks]])
        self._merge_if_due()
        return todo

    def _recover_added(self, raw: DataFrame, seen: list) -> None:
        known = {e.batch_id: e for e in sorted((e for e in self.log() if e.entry == "load"), key=lambda e: e.version)}
        limits = self.spark.createDataFrame([(s.batch_id, known[s.batch_id].max_seq) for s in seen], "batch_id bigint, _limit bigint")
        added = raw.join(F.broadcast(limits), "batch_id").filter(F.col("ingest_seq") > F.col("_limit")).drop("_limit")
        found = self._numbers(added)
        for s in seen:
            old, new = known[s.batch_id], found.get(s.batch_id)
            if new is None or (s.rows, s.digest) != (old.rows + new.rows, old.digest ^ new.digest):
                raise ValueError(f"load {s.batch_id} lost or changed rows since it was applied")
        self.recover(added, [{"entry": "load", **s.asDict()} for s in seen])

    def recover(self, rows: DataFrame, entries: list[dict] | None = None) -> None:
        """Bring rows of applied loads into bronze that were added too late for their watermark
        (see :func:`tonal.operators.bronze.recovered_rows`)."""
        version = self.version() + 1
        written = self._write(version, recovered_rows(rows, self.read()))
        self._commit(version, [{"entry": "change", "rows": written}, *(entries or [])])
        self._merge_if_due()

    def apply_each(self, raw: DataFrame) -> list[int]:
        """Apply pending loads one at a time, as a daily schedule would."""
        return [b for load in self.pending(raw) for b in self.apply(raw, [load])]


class ArticleHistory(BronzeTable):
    """Every version of an article that bronze ever held, stored by the same protocol: each load adds the rows it put
    into bronze, and what replaced them follows on reading.  Nothing is merged or rewritten."""

    name = "history"

    def _new_rows(self, batch: DataFrame, start: DataFrame | None) -> DataFrame:
        return load_versions(batch, start_marks=start)

    def _merge_if_due(self) -> None:
        pass

    def recover(self, rows: DataFrame, entries: list[dict] | None = None) -> None:
        raise ValueError("the history only takes whole loads")

    def read(self, version: int | None = None) -> DataFrame:
        last = self.version() if version is None else version
        if not last:
            return version_spans(self.spark.createDataFrame([], BRONZE))
        return version_spans(self._versions(1, last).select(*BRONZE_COLUMNS))


class ScoreTable:
    """Stored tone scores with the raw replies and rejects of every scoring run.

    Layout under ``root``::

        replies/run_id=<r>/   every reply of run r, persisted before it is split
        scores/run_id=<r>/    the scores run r stored (no folder when it stored none)
        rejects/run_id=<r>/   the replies of run r that gave no usable number
        _score_runs/          one row per applied run

    Each run writes only its own partitions, with overwrite semantics, so a retried run
    lands the same rows once.  ``prior`` is a score table kept elsewhere (for example
    the scores of runs before this store existed); it is read, never written.
    """

    def __init__(self, spark: SparkSession, root: str, prior: DataFrame | None = None):
        self.spark, self.root, self.prior = spark, root.rstrip("/"), prior
        self.scores_path = f"{self.root}/scores"
        self.replies_path = f"{self.root}/replies"
        self.rejects_path = f"{self.root}/rejects"
        self.log_path = f"{self.root}/_score_runs"

    def stored(self) -> DataFrame | None:
        """Scores stored by this table's runs: link, sentiment_score, scored_at, run_id, reply_id."""
        if not path_exists(self.spark, self.scores_path):
            return None
        return self.spark.read.schema(STORED_SCORES).parquet(self.scores_path)

    def scores(self) -> DataFrame | None:
        """All known scores (prior and stored); None when no score table exists yet."""
        parts = [p.select(*SCORE_COLUMNS) for p in (self.prior, self.stored()) if p is not None]
        if not parts:
            return None
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def applied(self) -> list[int]:
        if not path_exists(self.spark, self.log_path):
            return []
        return sorted(r[0] for r in self.spark.read.parquet(self.log_path)
                      .select("run_id").distinct().collect())

    def apply(self, replies: DataFrame) -> list[int]:
        """Apply the scoring runs in ``replies`` (columns of ``model_replies``).

        Runs already applied are skipped; the rest must come after them.  All pending
        runs are applied in one job (see :func:`tonal.operators.scoring.replay_runs`).
        """
        done = set(self.applied())
        runs = sorted(r[0] for r in replies.select("run_id").distinct().collect())
        todo = [r for r in runs if r not in done]
        if not todo:
            return []
        if done and todo[0] < max(done):
            raise ValueError(f"run {todo[0]} arrived after run {max(done)} was applied")
        dynamic = {"partitionOverwriteMode": "dynamic"}
        # 1. Persist the replies first: the model is not repeatable, so scores and
        #    rejects are split from the stored copy, never from a recomputation.
        (replies.filter(F.col("run_id").isin(todo)).write.options(**dynamic).mode("overwrite")
         .partitionBy("run_id").parquet(self.replies_path))
        kept = self.spark.read.schema(MODEL_REPLIES).parquet(self.replies_path) \
            .filter(F.col("run_id").isin(todo))
        # 2. Split.
        parsed = parse_replies(kept)
        (reject_reasons(parsed).select("reply_id", "run_id", "link", "reason", "detail")
         .write.options(**dynamic).mode("overwrite").partitionBy("run_id")
         .parquet(self.rejects_path))
        new = replay_runs(kept, self.scores())
        # 3. partitionBy writes a folder only for runs that stored a score.
        (new.select("link", "sentiment_score", "scored_at", "reply_id", "run_id")
         .write.options(**dynamic).mode("overwrite").partitionBy("run_id")
         .parquet(self.scores_path))
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(r, now) for r in todo], "run_id bigint, applied_at timestamp_ntz") \
            .write.mode("append").parquet(self.log_path)
        return todo

    def run_rows(self, runs: list[int] | None = None) -> DataFrame:
        """The scores stored by the given runs (all runs by default)."""
        stored = self.stored()
        if stored is None:
            return self.spark.createDataFrame([], STORED_SCORES)
        return stored if runs is None else stored.filter(F.col("run_id").isin(runs))


class RawTable:
    """The raw article table: every sighting, appended per load.

    Appended rows live under ``<root>/raw`` partitioned by ``source`` and by the
    ``ingest_commit`` that wrote them.  An append overwrites only its own commit's
    partitions, so retrying a failed or repeated append lands the rows once.  ``base``
    is an existing raw table kept elsewhere (read, never written).  Rejected payloads
    and items go to ``<root>/quarantine`` and per-(outlet, load) row counts to
    ``<root>/load_counts``, both per commit.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark, self.root, self.base = spark, root.rstrip("/"), base
        self.path = f"{self.root}/raw"
        self.quarantine_path = f"{self.root}/quarantine"
        self.counts_path = f"{self.root}/load_counts"
        self.read_path = f"{self.root}/payloads_read"

    def appended(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        return self.spark.read.schema(APPENDED_RAW).parquet(self.path)

    def read(self) -> DataFrame:
        parts = [p.select(*RAW_ARTICLES.fieldNames()) for p in (self.base, self.appended())
                 if p is not None]
        if not parts:
            return self.spark.createDataFrame([], RAW_ARTICLES)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def not_ingested(self, payloads: DataFrame, commit: str) -> DataFrame:
        """The payloads of requests of which no commit but ``commit`` has read every payload.

        A request is read as a whole, since the first documents of a paged one are counted over its pages.  So a page
        that lands late brings its request back, and :meth:`append` leaves out the articles it gave before.
        """
        if not path_exists(self.spark, self.read_path):
            return payloads
        known = self.spark.read.parquet(self.read_path).filter(F.col("ingest_commit") != commit).select("payload_id")
        fresh = payloads.select("payload_id", "request_id").join(known, "payload_id", "left_anti").select("request_id").distinct()
        return payloads.join(fresh, "request_id", "left_semi").select(*payloads.columns)

    def _held_elsewhere(self, commit: str) -> DataFrame | None:
        """``payload_id, item_pos`` of everything that other commits took from payloads."""
        held = [self.spark.read.parquet(path).filter(F.col("ingest_commit") != commit).select("payload_id", "item_pos")
                for path in (self.path, self.quarantine_path) if path_exists(self.spark, path)]
        return union_all(held) if held else None

    def last_seq(self, exclude_commit: str | None = None) -> int:
        """Greatest ``ingest_seq`` held, ignoring the rows of ``exclude_commit``.

        Each commit records its greatest sequence number with its row counts, so once
        anything was appended this reads one small row per commit; only the first
        append scans the base table's ``ingest_seq`` column.
        """
        # Dynamic partition overwrites leave no _SUCCESS marker at the table root.
        if path_exists(self.spark, self.counts_path):
            counts = self.spark.read.schema(COMMIT_COUNTS).parquet(self.counts_path)
            if exclude_commit is not None:
                counts = counts.filter(F.col("ingest_commit") != exclude_commit)
            top = counts.agg(F.max("max_seq")).first()[0]
            if top is not None:
                return int(top)
        if self.base is None:
            return 0
        top = self.base.agg(F.max("ingest_seq")).first()[0]
        return int(top) if top is not None else 0

    def append(self, outcome: DataFrame, commit: str, loaded_at: datetime | None = None,
               payloads: DataFrame | None = None) -> DataFrame:
        """Append an extract outcome as commit ``commit``: accepted rows (``reason``
        NULL) go to the raw table, rejects to the quarantine.

        The outcome is computed once and stored before it is split.  Each accepted row
        gets a new ``ingest_seq`` above every one already held and ``loaded_at`` = the
        append time.  Returns the appended rows.

        ``payloads`` are those the outcome was read from.  Given them, articles that another commit took from the same
        payloads are left out, and the payloads count as read from then on.
        """
        loaded_at = loaded_at or datetime.now(timezone.utc).replace(tzinfo=None)
        held = None if payloads is None else self._held_elsewhere(commit)
        if held is not None:
            known = held.select(F.col("payload_id").alias("_payload"), F.coalesce("item_pos", F.lit(-1)).alias("_item"))
            outcome = outcome.join(known, (F.col("payload_id") == F.col("_payload")) & (F.coalesce("item_pos", F.lit(-1)) == F.col("_item")), "left_anti")
        stored = materialize(outcome)
        rows = stored.filter(F.col("reason").isNull()).drop("reason", "raw_text")
        start = self.last_seq(exclude_commit=commit)
        # In the order the articles were received, so that the later of two equal timestamps is known.
        numbered = assign_sequence(rows.orderBy("payload_id", "item_pos"), start, "ingest_seq").select(
            *rows.columns, "ingest_seq",
            F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
            F.lit(commit).alias("ingest_commit"))
        dynamic = {"partitionOverwriteMode": "dynamic"}
        (numbered.write.options(**dynamic).mode("overwrite")
         .partitionBy("source", "ingest_commit").parquet(self.path))
        written = self.appended().filter(F.col("ingest_commit") == commit)
        (written.groupBy("source", "batch_id")
         .agg(F.count(F.lit(1)).alias("rows"), F.max("ingest_seq").alias("max_seq"))
         .withColumn("ingest_commit", F.lit(commit))
         .write.options(**dynamic).mode("overwrite").partitionBy("ingest_commit")
         .parquet(self.counts_path))
        (stored.filter(F.col("reason").isNotNull())
         .select("payload_id", "item_pos", "source", "batch_id", "reason", "raw_text")
         .withColumn("ingest_commit", F.lit(commit))
         .write.options(**dynamic).mode("overwrite").partitionBy("ingest_commit")
         .parquet(self.quarantine_path))
        if payloads is not None:
            (payloads.select("payload_id", F.lit(commit).alias("ingest_commit")).write.options(**dynamic).mode("overwrite")
             .partitionBy("ingest_commit").parquet(self.read_path))
        return written.drop("ingest_commit")
