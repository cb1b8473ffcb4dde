"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns, including extra ones, and every stage returns an empty result
for empty input. `sf_dir` is the directory containing the `documents` and `benchmark` tables.

The stages share a long-lived session, so each starts by releasing memory freed by earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.decontamination import drop_contaminated
from tidegauge.llm.documents import (
    nest_input_columns,
    read_corpus_table,
    unnest_input_columns,
)
from tidegauge.llm.jaccard import drop_near_duplicates
from tidegauge.llm.language import identify_languages, train_language_model
from tidegauge.llm.memory import release_session_memory
from tidegauge.llm.packing import build_sequences, tokenize_and_split, pack_pieces
from tidegauge.llm.secrets import redact_secrets
from tidegauge.llm.vocabularies import vocabulary_path
from tidegauge.runtime import materialise

MIN_LANGUAGE_SCORE = 0.65
MAX_BITS_PER_BYTE = 8.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the labelled documents and drop texts in unrecognised languages.

    A text is dropped if it is null, has no letters, scores below the confidence threshold, or cannot
    be compressed by the best-matching language's model. The filter ignores a document's own label,
    present or not. If no document is labelled, no language is known and the result is empty.
    """
    release_session_memory(spark)
    texts_df = nest_input_columns(docs, text=F.col("text"))
    predictions_df = identify_languages(texts_df, train_language_model(docs))
    is_confident = F.col("score") >= MIN_LANGUAGE_SCORE
    return unnest_input_columns(
        predictions_df.filter(
            is_confident & (F.col("bits_per_byte") <= MAX_BITS_PER_BYTE)
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest `doc_id` per group.

    Exact duplicates, near-duplicates and repeated rows all count as duplicates.
    """
    release_session_memory(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    release_session_memory(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars` for changed texts, keeping all rows."""
    release_session_memory(spark)
    redacted_df = redact_secrets(nest_input_columns(docs, text=F.col("text")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_n_chars = F.when(F.col("text") != F.col("row.text"), F.length("text"))
        row = row.withField("n_chars", updated_n_chars.otherwise(F.col("row.n_chars")))
    return unnest_input_columns(redacted_df.select(row.alias("row")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, treating null text as empty, and pack the pieces into training sequences.

    Returns one row per sequence, as `build_sequences` does. The `pieces` column maps each document
    span to its position in the sequence's token `ids`.
    """
    release_session_memory(spark)
    pieces_df = tokenize_and_split(docs, vocabulary_path("word_bpe_49k.json"))
    packed_df = pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")))
    return build_sequences(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32", "offset"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_overlaps),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
