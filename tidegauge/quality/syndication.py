"""Detect outlets that publish largely the same news, using an exact set-similarity join.

A wire story can appear in thousands of outlets, so a self-join on every item is infeasible. Prefix
filtering avoids it: two similar outlets overlap so much that they must share some of their rarer
items (Bayardo, Ma and Srikant, 2007). Outlets are joined on those items only, and the few candidate
pairs with enough matches are then verified against their full item sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, read_table
from tidegauge.frames import with_pushdown_barrier
from tidegauge.functions.text import outlet_of
from tidegauge.operators.skew import with_group_totals, with_lookup
from tidegauge.runtime import TempTables, materialise

# Skip only this fraction of the common items that prefix filtering could skip. With the longer
# prefix, a candidate pair must match on several items instead of one, which is rare by chance.
SKIPPED_FRACTION = 0.9

# Rank items in frequency buckets to avoid sorting all of an outlet's items in a single task.
_BUCKETS_PER_FREQUENCY = 64
_ROUNDING_TOLERANCE = 1e-9


def extract_outlet_items(feed: DataFrame) -> DataFrame:
    """Return the distinct (`outlet`, `item`) pairs, where an item is an event date and location."""
    with_outlet = with_pushdown_barrier(feed, outlet=outlet_of(F.col("source_url")))
    outlet_items = (
        with_outlet.select("outlet", "sqldate", "action_geo").dropna().distinct()
    )
    return outlet_items.selectExpr("outlet", "struct(sqldate, action_geo) AS item")


def _order_items_by_rarity(
    items: DataFrame, min_items: int, temp_tables: TempTables
) -> DataFrame:
    """Rank items by frequency and return the shared items of outlets with at least `min_items`.

    `size` is the outlet's total item count, and `rest` counts its items of equal or higher rank.
    """
    hashed = items.select("outlet", F.xxhash64("item").alias("item"))
    counted = with_group_totals(
        hashed, "item", {"carriers": F.count("*")}, spread_by="outlet"
    )
    base_rank = F.ceil(4 * F.log2("carriers")) * _BUCKETS_PER_FREQUENCY
    rank = base_rank + F.pmod("item", F.lit(_BUCKETS_PER_FREQUENCY))
    ranked = temp_tables.write(counted.withColumn("rank", rank))
    outlet_window = Window.partitionBy("outlet")
    buckets = ranked.groupBy("outlet", "rank").count()
    buckets = buckets.select(
        F.struct("outlet", "rank").alias("class"),
        F.sum("count").over(outlet_window).alias("size"),
        F.sum("count").over(outlet_window.orderBy(F.desc("rank"))).alias("rest"),
    )
    shared = ranked.filter("carriers > 1").withColumn(
        "class", F.struct("outlet", "rank")
    )
    with_sizes = with_lookup(shared, buckets, "class", spread_by="item")
    eligible = with_sizes.filter(F.col("size") >= min_items)
    return temp_tables.write(eligible.select("item", "outlet", "size", "rest"))


def find_candidate_pairs(
    items: DataFrame, threshold: float, min_items: int
) -> DataFrame:
    """Return the outlet pairs that pass the prefix and size filters, with their item counts."""
    overlap_ratio = threshold / (1 + threshold)
    skip_ratios = {
        "a": SKIPPED_FRACTION * threshold,
        "b": SKIPPED_FRACTION * 2 * overlap_ratio,
    }
    size_a, size_b = F.col("size_a"), F.col("size_b")
    with TempTables(items.sparkSession, "outlets") as temp_tables:
        ordered = _order_items_by_rarity(items, min_items, temp_tables)
        larger_prefixes, smaller_prefixes = (
            ordered.filter(F.col("rest") > ratio * F.col("size"))
            .drop("rest")
            .toDF("item", f"outlet_{side}", f"size_{side}")
            for side, ratio in skip_ratios.items()
        )
        max_suffix_overlap = F.greatest(
            skip_ratios["a"] * size_a, skip_ratios["b"] * size_b
        )
        min_overlap = F.ceil(overlap_ratio * (size_a + size_b) - _ROUNDING_TOLERANCE)
        pairs = (
            with_lookup(larger_prefixes, smaller_prefixes, "item", spread_by="outlet_a")
            .filter("size_b < size_a OR size_b = size_a AND outlet_b < outlet_a")
            .filter(size_b >= threshold * size_a - _ROUNDING_TOLERANCE)
            .groupBy("outlet_a", "outlet_b", "size_a", "size_b")
            .count()
            .filter(F.col("count") + max_suffix_overlap >= min_overlap)
        )
        return materialise(pairs.drop("count"), "candidates")


def find_similar_outlets(
    feed: DataFrame, threshold: float = 0.5, min_items: int = 5
) -> DataFrame:
    """Return all outlet pairs whose item sets have a Jaccard similarity of at least `threshold`."""
    items = materialise(extract_outlet_items(feed), "items")
    pair_columns = ["outlet_a", "outlet_b", "sizes"]
    pair_members = find_candidate_pairs(items, threshold, min_items).selectExpr(
        "least(outlet_a, outlet_b) AS outlet_a",
        "greatest(outlet_a, outlet_b) AS outlet_b",
        "size_a + size_b AS sizes",
        "explode(array(outlet_a, outlet_b)) AS outlet",
    )
    scored_pairs = (
        with_lookup(items, pair_members, "outlet", spread_by="item")
        .dropna(subset=pair_columns)
        .groupBy(*pair_columns, "item")
        .agg((F.count("*") == 2).alias("in_both"))
        .groupBy(*pair_columns)
        .agg(F.count_if("in_both").alias("shared_items"))
        .withColumn("similarity", F.expr("shared_items / (sizes - shared_items)"))
    )
    return scored_pairs.filter(F.col("similarity") >= threshold).drop("sizes")


def syndicated_outlets(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find pairs of outlets that publish largely the same news and so inflate report counts."""
    return find_similar_outlets(read_table(spark, data_dir, "feed_reports"))
