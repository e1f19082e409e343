"""Data-quality checks.  Each check returns its violating rows and passes when empty.

The suite fuses every row-level check of a table into one aggregate pass and reports
``(table_name, column_name, check_name, failures, status)`` per check; a gate raises
when any check fails so that later stages never run on bad data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonal.operators.common import union_all
from tonal.schemas import ACCEPTED_SOURCES


class CheckFailed(RuntimeError):
    """Raised by a gate when a check finds violations."""

    def __init__(self, stage: str, failures: list[tuple]):
        self.stage = stage
        self.failures = failures
        super().__init__(f"{stage}: {len(failures)} check(s) failed: {failures[:10]}")


# --- single checks -----------------------------------------------------------------

def not_null(df: DataFrame, columns: list[str], report: list[str]) -> DataFrame:
    """One row per (checked column, row) whose value is NULL."""
    return union_all([
        df.filter(F.col(c).isNull()).select(F.lit(c).alias("column_name"), *report)
        for c in columns
    ])


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring in more than one row, with its count."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))


def accepted_values(df: DataFrame, column: str, values=ACCEPTED_SOURCES) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its row count."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))


def relationships(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Child rows whose non-NULL key has no equal key in the parent."""
    return (child.filter(F.col(column).isNotNull())
            .join(parent.select(column).filter(F.col(column).isNotNull()), column, "left_anti"))


def between(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value lies outside the closed range [lo, hi]; NULL passes."""
    return df.filter((F.col(column) < lo) | (F.col(column) > hi))


def positive(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is zero or negative; NULL passes."""
    return df.filter(F.col(column) <= 0)


# --- fused suite -------------------------------------------------------------------

class TableChecks:
    """Declared checks of one table.

    Row checks (not_null, between, positive, accepted) become ``count_if`` columns of
    a single aggregate; ``unique`` and ``relationships`` need a grouping or a join and
    are counted separately.  ``accepted`` and ``unique`` count distinct offending
    values, the others count rows.
    """

    def __init__(self, name: str, df: DataFrame):
        self.name, self.df = name, df
        self.row_checks: list[tuple[str, str, Column, str]] = []
        self.other: list[DataFrame] = []

    def _row(self, column: str, check: str, bad: Column, mode: str = "rows"):
        self.row_checks.append((column, check, bad, mode))
        return self

    def not_null(self, *columns: str):
        for c in columns:
            self._row(c, "not_null", F.col(c).isNull())
        return self

    def between(self, column: str, lo: float, hi: float):
        return self._row(column, "between", (F.col(column) < lo) | (F.col(column) > hi))

    def positive(self, column: str):
        return self._row(column, "positive", F.col(column) <= 0)

    def accepted(self, column: str, values=ACCEPTED_SOURCES):
        bad = F.col(column).isNotNull() & ~F.col(column).isin(list(values))
        return self._row(column, "accepted_values", bad, mode="distinct")

    def unique(self, column: str, within: list[str] | None = None):
        keys = (within or []) + [column]
        dupes = (self.df.filter(F.col(column).isNotNull()).groupBy(*keys)
                 .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))
        self.other.append(self._count(column, "unique", dupes))
        return self

    def relationship(self, column: str, parent: DataFrame):
        orphans = relationships(self.df, parent, column)
        self.other.append(self._count(column, "relationships", orphans))
        return self

    def _count(self, column: str, check: str, violations: DataFrame) -> DataFrame:
        return violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(self.name).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(check).alias("check_name"), "failures")

    def results(self) -> DataFrame:
        frames = list(self.other)
        if self.row_checks:
            aggs = []
            for i, (column, check, bad, mode) in enumerate(self.row_checks):
                if mode == "distinct":
                    aggs.append(F.count_distinct(F.when(bad, F.col(column))).alias(f"c{i}"))
                else:
                    aggs.append(F.count_if(bad).alias(f"c{i}"))
            fused = self.df.agg(*aggs)
            rows = F.array(*[
                F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
                         F.col(f"c{i}").cast("bigint").alias("failures"))
                for i, (column, check, _, _) in enumerate(self.row_checks)])
            frames.insert(0, fused.select(F.inline(rows)).select(
                F.lit(self.name).alias("table_name"), "column_name", "check_name", "failures"))
        return union_all(frames)


def with_status(results: DataFrame) -> DataFrame:
    return results.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def article_checks(name: str, df: DataFrame, unique_within: list[str] | None = None) -> TableChecks:
    """The checks shared by bronze, silver and gold articles."""
    return TableChecks(name, df).not_null("link", "headline", "source", "timestamp") \
        .unique("link", within=unique_within)


def bronze_silver_suite(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Checks run before scoring: bronze (unique link per outlet) and silver."""
    return union_all([
        article_checks("bronze", bronze, unique_within=["source"]).results(),
        article_checks("silver", silver).accepted("source").results(),
    ])


def gold_suite(silver: DataFrame, gold_articles: DataFrame, daily: DataFrame,
               total: DataFrame) -> DataFrame:
    """Checks run after gold is rebuilt."""
    return union_all([
        article_checks("gold_articles_scored", gold_articles).not_null("sentiment_score")
        .accepted("source").relationship("link", silver)
        .between("sentiment_score", -1.0, 1.0).results(),
        TableChecks("gold_daily", daily)
        .not_null("source", "article_date", "avg_sentiment_score", "total_articles")
        .accepted("source").between("avg_sentiment_score", -1.0, 1.0)
        .positive("total_articles").results(),
        TableChecks("gold_total", total)
        .not_null("source", "avg_sentiment_score", "total_articles").unique("source")
        .accepted("source").between("avg_sentiment_score", -1.0, 1.0)
        .positive("total_articles").results(),
    ])


def gate(stage: str, results: DataFrame) -> list[tuple]:
    """Collect a suite's per-check rows (one per check, a bounded list) and raise
    :class:`CheckFailed` when any check has failures."""
    rows = [tuple(r) for r in with_status(results).collect()]
    failed = [r for r in rows if r[3] != 0]
    if failed:
        raise CheckFailed(stage, failed)
    return rows
