"""An exact Jaccard self-join on word shingles (PPJoin+; Xiao, Wang, Lin and Yu, 2008).

Each set is sorted by ascending shingle frequency. Two similar sets must share a shingle within
short prefixes of that order, so only prefixes are joined. The length and positional filters run
inside the join, the suffix filter runs before verification, and no pair is verified twice.
Identical sets are deduplicated first. Shingles unique to one document count towards the set size
but are not stored.

A document's set holds its distinct `width`-word n-grams, with A-Z lowercased, as 56-bit hashes.
A shorter text is a single shingle. A null text, or one without words, has none and never matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.llm.arrays import (
    lengths_to_bounds,
    expand_ranges,
    lexicographic_argsort,
    mix64,
    mark_run_starts,
    segment_sums,
)
from tidegauge.llm.blocks import (
    LARGE_ROW_PARQUET_OPTIONS,
    unpack_text_block,
    map_by_target,
    get_num_ranges,
    pack_text_blocks,
    total_size,
    deserialize_payloads,
)
from tidegauge.llm.counting import BYTES_PER_WORD, count_hashes_in_corpus
from tidegauge.llm.documents import (
    nest_input_columns,
    document_key,
    read_corpus_table,
    text_bytes,
    unnest_input_columns,
)
from tidegauge.llm.words import hash_lowercase_words, hash_ngrams
from tidegauge.operators.graph import connected_components
from tidegauge.operators.skew import with_group_totals, with_lookup
from tidegauge.runtime import TempTables, materialise

SUFFIX_FILTER_DEPTH = 2

# Shingles are sorted by document frequency, bucketed on a log scale, and then by hash.
_STEPS_PER_DOUBLING = 3

_DOCUMENT_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_SETS_SCHEMA = (
    "serial BIGINT, document STRUCT<doc_id: BIGINT, text_hash: BIGINT>, digest BINARY, "
    "size BIGINT, shared ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class JaccardSettings:
    """Shingle width and match threshold: sets match if 100 * intersection >= `percent` * union."""

    width: int = 5
    percent: int = 75


def _compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs as two arrays, sorted by hash."""
    word_hashes, bounds = hash_lowercase_words(texts)
    word_counts = np.diff(bounds)
    hashes = []
    text_ids = []
    for length in range(1, width + 1):
        selected = np.flatnonzero(np.minimum(word_counts, width) == length)
        n_windows = word_counts[selected] - length + 1
        hashes.append(
            hash_ngrams(word_hashes, expand_ranges(bounds[selected], n_windows), length)
            << 8
        )
        text_ids.append(np.repeat(selected, n_windows))
    hashes = np.concatenate(hashes)
    text_ids = np.concatenate(text_ids)
    order = lexicographic_argsort(hashes)
    hashes, text_ids = hashes[order], text_ids[order]
    is_first = mark_run_starts(hashes, text_ids)
    return hashes[is_first], text_ids[is_first]


def _compute_set_digests(
    hashes: np.ndarray, text_ids: np.ndarray, serials: np.ndarray
) -> pa.Array:
    """Return a 128-bit digest per set. Identical sets share one, but each empty set's is unique."""
    halves = np.zeros((2, len(serials)), np.uint64)
    np.add.at(halves[0], text_ids, mix64(hashes))
    np.add.at(halves[1], text_ids, mix64(~hashes))
    is_empty = ~halves.any(axis=0)
    halves[0, is_empty] = serials[is_empty]
    return pa.array([digest.tobytes() for digest in halves.T], pa.binary())


def _compute_rarity_scores(
    shingles: np.ndarray, bounds: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Score each set 0-255 by the log count of shingles under half its median shingle frequency."""
    n_shared = np.diff(bounds)
    freq_buckets = shingles >> 56
    medians = freq_buckets[np.repeat(bounds[:-1] + n_shared // 2, n_shared)]
    n_rare = sizes - segment_sums(freq_buckets >= medians - _STEPS_PER_DOUBLING, bounds)
    return np.ceil(8 * np.log2(1 + n_rare)).astype(np.int64)


def _build_ordered_sets(
    docs: DataFrame, settings: JaccardSettings, temp_tables: TempTables
) -> DataFrame:
    """Build each row's set: its `size` and the shingles `shared` with other rows, rarest first.

    `shared` is empty if there are too few for a match. The high bits of the unique `serial` hold the
    set's rarity score, so the most typical set in a group of near-duplicates has the lowest value.
    """

    def count_shingles(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, _ = _compute_shingles(rows["text"], settings.width)
        run_starts = np.flatnonzero(mark_run_starts(hashes))
        return hashes[run_starts], np.diff(run_starts, append=len(hashes))

    def build_block_sets(
        block_id: int, _: list[int], payloads: list[bytes]
    ) -> pa.Table:
        rows = unpack_text_block(payloads[0])
        hashes, text_ids = _compute_shingles(rows["text"], settings.width)
        serials = block_id << 23 | np.arange(len(rows))
        sizes = np.bincount(text_ids, None, len(rows))
        digests = _compute_set_digests(hashes, text_ids, serials)

        (counts,), _ = (
            deserialize_payloads(payloads[1:]) if len(hashes) else ([text_ids], None)
        )
        doc_freq = counts[np.cumsum(mark_run_starts(hashes)) - 1]
        n_shared = np.bincount(text_ids[doc_freq > 1], None, len(rows))
        n_shared[100 * n_shared < settings.percent * sizes] = 0
        keep_mask = (doc_freq > 1) & (n_shared[text_ids] > 0)
        freq_buckets = np.ceil(
            _STEPS_PER_DOUBLING * np.log2(doc_freq[keep_mask])
        ).astype(np.int64)
        shingles = freq_buckets << 56 | (hashes[keep_mask] >> 8).view(np.int64)
        shingles = shingles[lexicographic_argsort(text_ids[keep_mask], shingles)]
        bounds = lengths_to_bounds(n_shared)
        columns = {
            "serial": _compute_rarity_scores(shingles, bounds, sizes) << 55 | serials,
            "document": rows["document"].cast(_DOCUMENT_KEY_TYPE),
            "digest": digests,
            "size": sizes,
            "shared": pa.ListArray.from_arrays(bounds.astype(np.int32), shingles),
        }
        return pa.table(columns)

    texts_df = docs.select(document_key().alias("document"), text_bytes().alias("text"))
    blocks = temp_tables.write(pack_text_blocks(texts_df), **LARGE_ROW_PARQUET_OPTIONS)
    n_ranges = get_num_ranges(total_size(blocks) / BYTES_PER_WORD)
    frequencies = temp_tables.write(
        count_hashes_in_corpus(blocks, count_shingles, n_ranges),
        **LARGE_ROW_PARQUET_OPTIONS,
    )
    sets = temp_tables.write(
        map_by_target([blocks, frequencies], build_block_sets, _SETS_SCHEMA),
        **LARGE_ROW_PARQUET_OPTIONS,
    )
    temp_tables.release(blocks, frequencies)
    return sets


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate the sets that could match by `digest`, using the lowest `serial` as `set_id`."""
    first_values = (F.first(name).alias(name) for name in ("size", "shared"))
    matchable = sets.filter(F.size("shared") > 0)
    return matchable.groupBy("digest").agg(
        F.min("serial").alias("set_id"), *first_values
    )


def _explode_prefixes(distinct: DataFrame, percent: int) -> DataFrame:
    """Return one row per set and prefix `shingle`. `rest` counts the shingles from that one on."""
    min_overlap = F.expr(f"({percent} * size + 99) div 100")
    prefix = F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int"))
    with_prefix = distinct.withColumns({"rest": F.size("shared"), "prefix": prefix})
    exploded = with_prefix.select("*", F.posexplode("prefix").alias("place", "shingle"))
    return exploded.selectExpr("shingle", "set_id", "size", "rest - place AS rest")


def _passes_candidate_filters(percent: int) -> Column:
    """Check the length and positional filters, assuming the joined shingle is the first in common."""
    sizes = F.col("size"), F.col("other_size")
    passes_length = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    max_overlap = F.least("rest", "other_rest").cast("long")
    return passes_length & (
        (100 + percent) * max_overlap >= percent * (sizes[0] + sizes[1])
    )


def _to_candidate_pairs(joined: DataFrame, percent: int) -> DataFrame:
    filtered = joined.filter(
        _passes_candidate_filters(percent) & (F.col("set_id") != F.col("other_id"))
    )
    return filtered.selectExpr(
        "least(set_id, other_id) a", "greatest(set_id, other_id) b"
    ).distinct()


def _generate_candidates(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return all pairs of sets from different `group`s that pass the filters on a common shingle.

    The smaller set of a pair needs only its shorter indexing prefix. Each set is first checked
    against per-group bounds, so it is never joined to the members of its own group.
    """
    slack = (100 + percent) * F.col("rest").cast("long") - percent * F.col("size")
    indexed = prefixes.filter(slack >= percent * F.col("size")).withColumnRenamed(
        "group", "met"
    )
    group_bounds = indexed.groupBy("shingle", "met").agg(
        F.min("size").alias("least_size"), F.max(slack).alias("most_spare")
    )
    probes = prefixes.join(group_bounds, "shingle").filter(
        (F.col("group") != F.col("met"))
        & (F.col("least_size") <= F.col("size"))
        & (slack >= percent * F.col("least_size"))
        & (F.col("most_spare") >= percent * F.col("size"))
    )
    members = indexed.selectExpr(
        "shingle",
        "met",
        "set_id AS other_id",
        "size AS other_size",
        "rest AS other_rest",
    )
    joined = probes.join(members, ["shingle", "met"]).filter("other_size <= size")
    return _to_candidate_pairs(joined, percent)


def symmetric_difference_lower_bound(
    one: np.ndarray, other: np.ndarray, depth: int
) -> int:
    """Return a lower bound on the symmetric difference size of two sorted sets (suffix filter)."""
    if not (depth and len(one) and len(other)):
        return abs(len(one) - len(other))
    middle = len(one) // 2
    split = int(other.searchsorted(one[middle]))
    found = int(split < len(other) and other[split] == one[middle])
    left_bound = symmetric_difference_lower_bound(
        one[:middle], other[:split], depth - 1
    )
    return (
        left_bound
        + 1
        - found
        + symmetric_difference_lower_bound(
            one[middle + 1 :], other[split + found :], depth - 1
        )
    )


def _intersection_size(one: np.ndarray, other: np.ndarray) -> int:
    if not len(other):
        return 0
    return int(
        np.count_nonzero(other.take(other.searchsorted(one), mode="clip") == one)
    )


def intersection_size_if_at_least(
    one: np.ndarray, other: np.ndarray, min_overlap: int
) -> int | None:
    """Return the intersection size of two sorted sets, or None if it is below `min_overlap`."""
    if min(len(one), len(other)) < min_overlap:
        return None
    prefix_end = min(one[-min_overlap], other[-min_overlap])
    splits = one.searchsorted(prefix_end, "right"), other.searchsorted(
        prefix_end, "right"
    )
    overlap = _intersection_size(one[: splits[0]], other[: splits[1]])
    suffixes = one[splits[0] :], other[splits[1] :]
    max_difference = sum(map(len, suffixes)) - 2 * (min_overlap - overlap)
    if (
        symmetric_difference_lower_bound(*suffixes, SUFFIX_FILTER_DEPTH)
        > max_difference
    ):
        return None
    overlap += _intersection_size(*suffixes)
    return overlap if overlap >= min_overlap else None


def _verified(pairs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Return the pairs (`a`, `b`) that meet the threshold, with their `jaccard` similarity."""

    def compute_overlap(
        one: pa.ListScalar, other: pa.ListScalar, min_overlap: pa.Scalar
    ) -> int | None:
        return intersection_size_if_at_least(
            one.values.to_numpy(), other.values.to_numpy(), min_overlap.as_py()
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlaps = map(
                compute_overlap, batch["a_shared"], batch["b_shared"], batch["needed"]
            )
            overlap_array = pa.array(overlaps, pa.int64())
            yield batch.select(["a", "b", "sizes"]).append_column(
                "overlap", overlap_array
            ).drop_null()

    for side, other_side in ("ab", "ba"):
        sets = distinct.select("set_id", "size", "shared").toDF(
            side, f"{side}_size", f"{side}_shared"
        )
        pairs = with_lookup(pairs, sets, side, spread_by=other_side)
    min_overlap_expr = f"({percent} * (a_size + b_size) + {percent + 99}) div {percent + 100} AS needed"
    candidates = pairs.selectExpr(
        "a", "b", "a_size + b_size AS sizes", min_overlap_expr, "a_shared", "b_shared"
    )
    matches = candidates.mapInArrow(
        verify_batches, "a BIGINT, b BIGINT, sizes BIGINT, overlap BIGINT"
    )
    return matches.selectExpr("a", "b", "overlap / (sizes - overlap) AS jaccard")


def _relabel_groups(groups: DataFrame, labels: DataFrame) -> DataFrame:
    joined = with_lookup(
        groups, labels.toDF("group", "component"), "group", spread_by="set_id"
    )
    return joined.withColumn("group", F.coalesce("component", "group")).drop(
        "component"
    )


def _find_linked_groups(
    distinct: DataFrame, percent: int, temp_tables: TempTables
) -> DataFrame:
    """Return the connected component (`group`) of each distinct set, keyed by `digest`.

    Each set is first verified against the representative (most typical set) of each of its prefix
    shingles. This connects any number of near-duplicates with about one pair each. The full join
    then only has to find matches between sets that are not yet connected.
    """
    representative_aggs = {
        f"other_{name}": F.min_by(column, "set_id")
        for name, column in {"id": "set_id", "size": "size", "rest": "rest"}.items()
    }
    aggs = representative_aggs | {"sets": F.count("*")}
    with_representative = with_group_totals(
        _explode_prefixes(distinct, percent), "shingle", aggs, spread_by="set_id"
    )
    with_representative = temp_tables.write(
        with_representative.filter("sets > 1").drop("sets")
    )
    seed_pairs = temp_tables.write(_to_candidate_pairs(with_representative, percent))
    groups = distinct.selectExpr("digest", "set_id", "set_id AS group")
    labels = connected_components(_verified(seed_pairs, distinct, percent))
    groups = temp_tables.write(_relabel_groups(groups, labels))

    prefixes = with_representative.select("shingle", "set_id", "size", "rest").join(
        groups.drop("digest"), "set_id"
    )
    remaining_pairs = temp_tables.write(
        _generate_candidates(prefixes, percent).join(
            seed_pairs, ["a", "b"], "left_anti"
        )
    )
    labels = connected_components(
        _to_group_edges(_verified(remaining_pairs, distinct, percent), groups)
    )
    return _relabel_groups(groups, labels).select("digest", "group")


def _to_group_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    for side in "ab":
        edges = edges.join(
            groups.select("set_id", "group").toDF(side, f"{side}_group"), side
        )
    return edges.selectExpr("a_group AS a", "b_group AS b")


def _assign_components(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each row's `document` key, set `size`, and the `first` document of its component."""
    with TempTables(docs.sparkSession, "jaccard") as temp_tables:
        sets = _build_ordered_sets(docs, settings, temp_tables)
        distinct = temp_tables.write(
            _deduplicate_sets(sets), **LARGE_ROW_PARQUET_OPTIONS
        )
        groups = _find_linked_groups(distinct, settings.percent, temp_tables)
        members = with_lookup(sets.drop("shared"), groups, "digest", spread_by="serial")
        component = F.coalesce(F.col("group").cast("string"), F.hex("digest"))
        members = temp_tables.write(
            members.withColumn("component", component).drop("digest", "group")
        )
        sort_key = F.struct(F.isnull("document.doc_id").alias("is_unnamed"), "document")
        with_first = with_group_totals(
            members, "component", {"lowest": F.min(sort_key)}, spread_by="serial"
        )
        return materialise(
            with_first.selectExpr("document", "size", "lowest.document AS first"),
            "copies",
        )


def near_duplicate_components(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each input row.

    `component_id` is the smallest `doc_id` in the row's connected component, including its own.
    Duplicate rows are treated like any other duplicate text. Rows with a null id are matched too,
    and a component with only such rows has a null id. Other columns are ignored.
    """
    return _assign_components(docs, settings).selectExpr(
        "document.doc_id AS doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component, preserving all columns.

    Null ids sort last, and a hash of the text breaks ties. Rows with the same id and text are
    deduplicated. Texts without words never match, so they are kept.
    """
    # Casting the key to a string lets the window and the join share one shuffle of the documents.
    canonical_docs = _assign_components(docs, settings).filter("document = first")
    keys = canonical_docs.select(
        F.col("document").cast("string").alias("key")
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    numbered = nest_input_columns(docs, key=document_key().cast("string")).withColumn(
        "repeat", row_number
    )
    return unnest_input_columns(
        numbered.filter(F.col("repeat") == 1).join(keys, "key", "left_semi")
    )


def find_similar_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return all matching pairs of distinct sets: `doc_id`, the greater `other_id` and `jaccard`.

    Each set is identified by its smallest document id. A group of near-duplicates produces a
    quadratic number of pairs, so use `near_duplicate_components` if only the groups are needed.
    """
    with TempTables(docs.sparkSession, "jaccard") as temp_tables:
        sets = _build_ordered_sets(docs, settings, temp_tables)
        distinct = temp_tables.write(
            _deduplicate_sets(sets), **LARGE_ROW_PARQUET_OPTIONS
        )
        prefixes = _explode_prefixes(distinct, settings.percent).withColumn(
            "group", F.col("set_id")
        )
        pairs = temp_tables.write(_generate_candidates(prefixes, settings.percent))
        matches = _verified(pairs, distinct, settings.percent)
        doc_ids = (
            sets.groupBy("digest")
            .agg(F.min("serial"), F.min("document.doc_id"))
            .drop("digest")
        )
        doc_pairs = matches.join(doc_ids.toDF("a", "one"), "a").join(
            doc_ids.toDF("b", "other"), "b"
        )
        id_exprs = "least(one, other) AS doc_id", "greatest(one, other) AS other_id"
        return materialise(doc_pairs.selectExpr(*id_exprs, "jaccard"), "pairs")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return near_duplicate_components(read_corpus_table(spark, data_dir))
