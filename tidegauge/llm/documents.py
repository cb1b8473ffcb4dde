"""Helpers for reading document tables and adding columns regardless of their existing schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidegauge.dataset import table_path
from tidegauge.llm.memory import limit_arrow_batch_size, release_memory
from tidegauge.llm.words import iter_batch_slices

SLICE_BYTES = 1 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def document_key() -> Column:
    """Return a null-safe join key that distinguishes documents even with null or duplicate IDs."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership using the CRC-32 of `doc_id` as a string. Null IDs are in no fold."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return remainder.eqNullSafe(fold)


def nest_input_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unnest_input_columns(df: DataFrame, *names: str) -> DataFrame:
    """Flatten the `row` struct and append the named columns, replacing any of the same name."""
    input_names = df.schema["row"].dataType.names
    input_columns = (
        F.col("row")[name].alias(name)
        for name in input_names
        if name.lower() not in names
    )
    return df.select(*input_columns, *names)


def with_text_metrics(
    docs: DataFrame,
    compute_metrics: Callable[[pa.Array], Mapping[str, object]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by calling `compute_metrics` on bounded slices of whole texts.

    Only the texts are sent to the Python workers, as bytes, and no shuffle is needed.
    """
    limit_arrow_batch_size(docs.sparkSession)
    metrics_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(metrics_schema)

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        release_memory()
        slice_metrics = (
            compute_metrics(texts[row_slice])
            for row_slice in iter_batch_slices(texts, slice_bytes)
        )
        batches = (
            pa.record_batch(dict(metrics), pa.schema(arrow_type))
            for metrics in slice_metrics
        )
        structs = [batch.to_struct_array() for batch in batches]
        return pa.concat_arrays([pa.array([], arrow_type), *structs])

    metrics_col = F.arrow_udf(compute_batch_metrics, metrics_schema)(text_bytes())
    # Filters are not pushed below a generator, so they cannot cause the UDF to be evaluated twice.
    metrics_df = nest_input_columns(docs, measured=metrics_col).select(
        "row", F.inline(F.array("measured"))
    )
    return unnest_input_columns(metrics_df, *metrics_schema.names)
