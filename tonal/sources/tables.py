"""Read the landed input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonal.schemas import INPUT_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table from ``folder/<name>.parquet``, typed by its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(folder, name))


def read_optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """A landed table, or None when it does not exist (yet).

    Only absence is tolerated: any other failure to read the table is raised.
    """
    from tonal.session import path_exists
    path = table_path(folder, name)
    return read_table(spark, folder, name) if path_exists(spark, path) else None


class Inputs:
    """The landed tables of one folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
