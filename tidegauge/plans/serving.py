"""Serving layer: build every dashboard panel from the published index file.

Serving needs neither the store nor the ledger, so it can run elsewhere and at any time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidegauge.dataset import DataDir, History, create_state_from_history, read_table
from tidegauge.frames import materialize_small_table
from tidegauge.plans import dashboard
from tidegauge.plans.updates import DAILY_RUN, run_update
from tidegauge.settings import DEFAULT_INDEX, IndexSettings, RunWindow
from tidegauge.sources.feeds import ArchiveFeed
from tidegauge.sources.published import read_index


class DashboardPanels(NamedTuple):
    """The dashboard's tables. All are per view except `code_series`, which no setting affects."""

    headline: DataFrame
    series: DataFrame
    components: DataFrame
    category_runs: DataFrame
    code_series: DataFrame
    details: DataFrame
    overview: DataFrame

    def write(self, folder: str) -> None:
        """Write each panel as Parquet to a new subfolder named after it."""
        for name, panel in self._asdict().items():
            panel.write.parquet(f"{folder}/{name}")


def serve_panels(
    views: DataFrame, index_file: str, settings: IndexSettings = DEFAULT_INDEX
) -> DashboardPanels:
    """Build each view's panels from an index file, read once so later updates don't affect them.

    A missing file raises `NoIndex`. An empty file is logged and yields empty panels.
    """
    index = materialize_small_table(read_index(views.sparkSession, index_file))
    return DashboardPanels(
        headline=dashboard.view_headlines(views, index, settings),
        series=dashboard.view_series(views, index, settings),
        components=dashboard.view_components(views, index, settings),
        category_runs=dashboard.view_category_runs(views, index, settings),
        code_series=dashboard.published_code_series(index),
        details=dashboard.view_details(views, index, settings),
        overview=dashboard.view_overview(views, index, settings),
    )


def refresh_dashboard(
    spark: SparkSession, data_dir: DataDir, window: RunWindow = DAILY_RUN
) -> DataFrame:
    """Run the daily update, and return each view's overview from the newly published index."""
    state = create_state_from_history(spark, data_dir)
    settings = History(spark, data_dir).settings
    run_update(
        ArchiveFeed(read_table(spark, data_dir, "feed_archives")),
        state,
        window,
        settings,
    )
    views = read_table(spark, data_dir, "view_requests")
    return serve_panels(views, state.index.file, settings.index).overview
