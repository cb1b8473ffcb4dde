"""Migrate from another tool: import its history, and reconcile its index against a rebuild."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.plans.updates import publish_index
from tidegauge.settings import DEFAULT_SETTINGS, Settings
from tidegauge.sources.imports import read_external_ledger, read_external_store
from tidegauge.sources.published import read_index
from tidegauge.sources.state import StateFolder

_REPORTED_COLUMNS = {
    "events": "conflict_events",
    "mentions": "total_mentions",
    "index": "index_value",
    "category": "category",
}


@dataclass(frozen=True)
class ForeignFile:
    """A table written by another tool. `names` maps its column names to the internal ones."""

    path: str
    names: Mapping[str, str] = field(default_factory=dict)


def import_external_state(
    state: StateFolder,
    store: ForeignFile,
    ledger: ForeignFile,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Replace the state with an external Parquet store and CSV ledger, then publish the index.

    The store may contain reports or merged events. It is copied, so the source files are not
    modified and daily updates do not depend on them.
    """
    state.replace(
        read_external_store(state.spark, store.path, store.names),
        read_external_ledger(state.spark, ledger.path, ledger.names),
    )
    publish_index(state, settings)


def reconcile_external_index(state: StateFolder, index: ForeignFile) -> DataFrame:
    """Reconcile an external index CSV with the state's index. Code columns are optional."""
    published = read_index(state.spark, index.path, index.names, fill_codes=False)
    return reconcile(published, state.index.read())


def reconcile(
    published: DataFrame, rebuilt: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Full-outer-join two indices by month, returning their main metrics and an `agrees` flag.

    A month agrees if it is in both indices and all shared columns match. Comparisons are null-safe,
    and doubles may differ by `tolerance`, absolute or relative.
    """

    def column_matches(name: str, dtype: str) -> Column:
        published_col = F.col(f"published.{name}")
        rebuilt_col = F.col(f"rebuilt.{name}")
        if dtype != "double":
            return published_col.eqNullSafe(rebuilt_col)
        max_diff = tolerance * F.greatest(F.lit(1.0), F.abs(rebuilt_col))
        return F.coalesce(
            F.abs(published_col - rebuilt_col) <= max_diff,
            published_col.eqNullSafe(rebuilt_col),
        )

    comparisons = (
        column_matches(name, dtype)
        for name, dtype in rebuilt.dtypes
        if name in published.columns
    )
    join_condition = F.col("published.month") == F.col("rebuilt.month")
    joined = published.alias("published").join(
        rebuilt.alias("rebuilt"), join_condition, "full"
    )
    return joined.select(
        F.coalesce("published.month", "rebuilt.month").alias("month"),
        *(
            F.col(f"{side}.{column}").alias(f"{side}_{name}")
            for side in ("published", "rebuilt")
            for name, column in _REPORTED_COLUMNS.items()
        ),
        reduce(and_, comparisons).alias("agrees"),
    )
