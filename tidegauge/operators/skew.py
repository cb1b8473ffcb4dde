"""Per-group operators that tolerate data skew.

One incident, outlet or month may hold a third of all rows, and a window or a plain join on such a
key would send them all to one task. These operators salt large groups with a hash of the row's
identifier. The hash is deterministic, so a retried task assigns rows to the same salt buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024

# At most `MAX_LARGE_GROUPS` groups are treated as skewed, which bounds the broadcast size. Any
# group left out by the cap holds less than 1 / `MAX_LARGE_GROUPS` of the rows and is not salted.
LARGE_GROUP_ROWS = 500
MAX_LARGE_GROUPS = 4096

# Lookup rows are replicated to every salt bucket, so target this bucket size to limit replication.
_LOOKUP_ROWS_PER_BUCKET = 50


def _salt_bucket(
    spread_by: str, num_buckets: Column | int = NUM_SALT_BUCKETS
) -> Column:
    return F.pmod(F.xxhash64(spread_by), F.lit(num_buckets))


def _aggregate_skewed_groups(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    group_stats = rows.groupBy(key).agg(F.count("*").alias("large_size"), *aggregates)
    skewed_groups = group_stats.filter(F.col("large_size") >= LARGE_GROUP_ROWS)
    return F.broadcast(
        skewed_groups.orderBy(F.desc("large_size"), key).limit(MAX_LARGE_GROUPS)
    )


def with_group_totals(
    rows: DataFrame, key: str, totals: Mapping[str, Column], *, spread_by: str
) -> DataFrame:
    """Add group-level aggregates to each row. The key must not be null.

    Skewed groups are pre-aggregated and their totals broadcast. All others use a window. `rows`
    is scanned twice.
    """
    totals_struct = F.struct(
        *(total.alias(name) for name, total in totals.items())
    ).alias("large_totals")
    is_skewed = F.isnotnull("large_size")
    joined = rows.join(_aggregate_skewed_groups(rows, key, totals_struct), key, "left")
    salted = joined.withColumn("slice", F.when(is_skewed, _salt_bucket(spread_by)))
    group_window = Window.partitionBy(key, "slice")
    return salted.withColumns(
        {
            name: F.when(is_skewed, F.col("large_totals")[name]).otherwise(
                total.over(group_window)
            )
            for name, total in totals.items()
        }
    ).drop("large_size", "large_totals", "slice")


def with_lookup(
    rows: DataFrame, table: DataFrame, key: str, *, spread_by: str
) -> DataFrame:
    """Left-join a lookup table of any size, replicating its rows across salts for skewed keys.

    `rows` is scanned twice.
    """
    skewed_groups = _aggregate_skewed_groups(rows, key)
    required_buckets = F.ceil(
        F.coalesce("large_size", F.lit(1)) / _LOOKUP_ROWS_PER_BUCKET
    )
    num_buckets = F.least(required_buckets, F.lit(NUM_SALT_BUCKETS))
    row_salt = _salt_bucket(
        spread_by, F.when(F.isnull(key), NUM_SALT_BUCKETS).otherwise(num_buckets)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    salted = rows.join(skewed_groups, key, "left").withColumn("slice", row_salt)
    replicated = table.join(skewed_groups, key, "left").withColumn("slice", all_salts)
    return salted.join(replicated, [key, "slice"], "left").drop("large_size", "slice")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    *,
    amount: Column,
    spread_by: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, with `row_no` and the group's sum of `amount`.

    Each salt bucket emits its own top rows and subtotal, so the input is scanned once. The sum is
    returned as `group_total`.
    """

    def take_top_n(
        df: DataFrame, partition_cols: Sequence[str], sum_col: Column
    ) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(*order)
        total_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = df.withColumns(
            {
                "row_no": F.row_number().over(rank_window),
                "group_total": F.sum(sum_col).over(total_window),
            }
        )
        return ranked.filter(F.col("row_no") <= limit)

    top_per_bucket = take_top_n(
        rows.withColumn("slice", _salt_bucket(spread_by)), [*keys, "slice"], amount
    )
    subtotals = top_per_bucket.withColumn(
        "subtotal", F.when(F.col("row_no") == 1, F.col("group_total"))
    )
    return take_top_n(subtotals, keys, F.col("subtotal")).drop("slice", "subtotal")
