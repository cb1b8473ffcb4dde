"""Benchmark decontamination with spaced seeds (Ma, Tromp and Li, 2002), using only Spark built-ins.

A document is contaminated if a window of its words matches a window of a benchmark item up to a
few substitutions. Hashing whole windows would miss such near-duplicates. A *mask* selects the words
to hash, and the masks are chosen so that, for any substitution positions, at least one mask fits
in the window and avoids them all (Kucherov, Noé and Roytberg, 2005). Candidates are found by
joining on the hash, and the windows around each hit are then verified word by word, so the result
is the same as an exhaustive comparison of all windows.

Words are lowercased runs of letters, marks and digits, and are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.documents import (
    nest_input_columns,
    document_key,
    read_corpus_table,
    unnest_input_columns,
)
from tidegauge.runtime import TempTables, materialise

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Texts are split into overlapping segments of this many word positions to bound the row size.
SEGMENT_WORDS = 256


@dataclass(frozen=True)
class SeedSettings:
    """Window length, allowed substitutions and seed masks. A `1` in a mask marks a hashed word.

    At most about `max_broadcast_seeds` hashes are broadcast at a time. A larger benchmark takes
    several passes over the corpus.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    max_broadcast_seeds: int = 10_000_000

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks would miss substitutions at the places {substituted}"
                )

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def _compute_seeds(texts: DataFrame, settings: SeedSettings) -> DataFrame:
    """Compute a `seed` hash per `mask` and word position of each `text`, keyed by `source`."""
    reach, window = settings.reach, settings.window
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    padded = F.concat(F.array_repeat(F.lit(0).cast("long"), reach), word_hashes)
    hashed = texts.select("source", F.explode(F.array(padded)).alias("words"))
    segments = hashed.selectExpr(
        "source",
        "words",
        f"explode(sequence(0, greatest(size(words) - {reach + 1}, 0), {SEGMENT_WORDS})) AS skipped",
    ).selectExpr(
        "source",
        "skipped",
        f"size(words) - {reach} AS length",
        f"slice(words, skipped + 1, {reach + SEGMENT_WORDS + window}) AS segment",
    )
    last_position = f"greatest(least(length - skipped, {SEGMENT_WORDS}) - 1, 0)"
    positions = segments.selectExpr(
        "*", f"explode(sequence(0, {last_position})) AS place"
    )
    seeds = []
    for mask_index, mask in enumerate(settings.masks):
        offsets = [reach + offset for offset, bit in enumerate(mask) if bit == "1"]
        seed_words = (F.get("segment", F.col("place") + offset) for offset in offsets)
        seeds.append(F.xxhash64(F.lit(mask_index), *seed_words))
    return positions.select("*", F.posexplode(F.array(*seeds)).alias("mask", "seed"))


def _with_context(seeds: DataFrame, side: str, settings: SeedSettings) -> DataFrame:
    return seeds.selectExpr(
        "seed",
        "mask",
        f"source AS {side}",
        f"skipped + place AS {side}_position",
        f"length AS {side}_length",
        f"slice(segment, place + 1, {settings.reach + settings.window}) AS {side}_words",
    )


def _verify_windows(hits: DataFrame, settings: SeedSettings) -> DataFrame:
    """Return the windows around each hit that fit in both texts and meet the substitution limit."""
    candidates = hits.selectExpr(
        "*", f"least(item_length, {settings.window}) AS width"
    ).selectExpr("*", "explode(sequence(0, width - span)) AS back")
    for side in ("document", "item"):
        candidates = candidates.withColumn(
            f"{side}_start", F.expr(f"{side}_position - back")
        )
        candidates = candidates.filter(
            f"{side}_start BETWEEN 0 AND {side}_length - width"
        )
    hamming_distance = " + ".join(
        f"int({offset} < width AND get(document_words, {index} - back) <> get(item_words, {index} - back))"
        for offset, index in enumerate(
            range(settings.reach, settings.reach + settings.window)
        )
    )
    max_distance = f"if(width = {settings.window}, {settings.substitutions}, 0)"
    return candidates.selectExpr("*", f"{hamming_distance} AS changed").filter(
        f"changed <= {max_distance}"
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Return one row per overlapping pair of `document` (`doc_id` and `text_hash`) and `item_id`.

    `n_windows` is the number of matched item windows, and `substitutions` is the number of changed
    words in the closest match. The matches lie between the document's word positions `first_word`
    and `end_word` (zero-based, end exclusive).

    An item shorter than a window must match exactly and in full. An item shorter than every mask
    could occur by chance, so it never matches; nor do null or empty texts. Duplicate rows count
    once on either side, and null IDs are treated like any other ID.
    """
    documents = docs.select(document_key().alias("source"), "text")
    span = F.get(F.lit([len(mask) for mask in settings.masks]), "mask")
    item_seeds = _compute_seeds(
        benchmark.selectExpr("item_id AS source", "text").distinct(), settings
    )
    item_seeds = _with_context(item_seeds, "item", settings).withColumn("span", span)
    item_seeds = item_seeds.filter(
        f"item_position + span <= item_length AND span <= {settings.window}"
    )
    with TempTables(docs.sparkSession, "seeds") as temp_tables:
        item_seeds = temp_tables.write(item_seeds)
        num_passes = max(
            1, math.ceil(item_seeds.count() / settings.max_broadcast_seeds)
        )
        hits = []
        for pass_index in range(num_passes):
            pass_seeds = (
                item_seeds.select("seed")
                .filter(F.pmod("seed", F.lit(num_passes)) == pass_index)
                .distinct()
            )
            matched_seeds = _compute_seeds(documents, settings).join(
                F.broadcast(pass_seeds), "seed"
            )
            hits.append(
                temp_tables.write(_with_context(matched_seeds, "document", settings))
            )
        candidate_pairs = reduce(DataFrame.union, hits).join(
            item_seeds, ["seed", "mask"]
        )
        windows = _verify_windows(candidate_pairs, settings)
        overlaps = windows.groupBy("document", F.col("item").alias("item_id")).agg(
            F.count_distinct("item_start").alias("n_windows"),
            F.min("changed").alias("substitutions"),
            F.min("document_start").alias("first_word"),
            F.max(F.expr("document_start + width")).alias("end_word"),
        )
        return materialise(overlaps, "overlaps")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Add a `contaminated` flag and overlap statistics to each row, based on `find_overlaps`.

    `n_items` and `n_windows` are totals over all items. `item_id` is the item with the most matched
    windows, with ties broken by the smallest ID. Existing columns with these names are replaced.
    """
    best_match = F.min(F.struct((-F.col("n_windows")).alias("rank"), "item_id"))
    totals = (
        find_overlaps(docs, benchmark, settings)
        .groupBy("document")
        .agg(
            F.count("*").alias("n_items"),
            F.sum("n_windows").alias("n_windows"),
            best_match["item_id"].alias("item_id"),
        )
    )
    keyed_docs = nest_input_columns(docs, document=document_key())
    joined = keyed_docs.join(materialise(totals, "contaminated"), "document", "left")
    flagged = joined.withColumn("contaminated", F.isnotnull("n_items"))
    filled = flagged.fillna(0, ["n_items", "n_windows"])
    return unnest_input_columns(
        filled, "contaminated", "n_items", "n_windows", "item_id"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Drop the rows that `find_overlaps` matches, leaving the others unchanged."""
    contaminated_keys = find_overlaps(docs, benchmark, settings).select("document")
    return unnest_input_columns(
        nest_input_columns(docs, document=document_key()).join(
            contaminated_keys, "document", "left_anti"
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that match a benchmark item's 13-word window with up to two substitutions."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return flag_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")
