"""Helpers for creating DataFrames and controlling their execution."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.sources.folders import Folder


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with `schema`. The limit lets the optimiser prune it from plans."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not Folder(spark, path).exists():
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(path)


def materialize_small_table(df: DataFrame) -> DataFrame:
    """Collect a small table (one row per day or month) so that later plans embed its rows."""
    return df.sparkSession.createDataFrame(df.toArrow())


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of a block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def with_pushdown_barrier(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown, so each is evaluated once.

    Spark pushes a filter below a plain projection by inlining the expression at each reference. It
    can't push one below a generator, and a single-row generator has negligible overhead.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select("*", F.inline(F.array(row)))


def repartition_across_cores(frame: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` across all cores before a step that is expensive for its input size."""
    spark = frame.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), key
    )
