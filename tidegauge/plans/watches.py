"""Monthly indices per watch profile, with event counts for each configured root code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, create_job_folder, read_table
from tidegauge.operators.index import (
    CODE_PREFIX,
    combine_rollups,
    build_index_from_rates,
    normalise,
    roll_up,
)
from tidegauge.operators.ledger import monthly_feed_volume
from tidegauge.operators.profiles import PROFILE_SERIES, score_profile_events
from tidegauge.runtime import TempTables, materialise
from tidegauge.sources.published import INDEX_TYPES, format_csv_fields

_METRIC_COLUMNS = [name for name in INDEX_TYPES if not name.startswith(CODE_PREFIX)]


def build_profile_indices_with_codes(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build each profile's index with a `codes` array of monthly totals per configured root code.

    The totals are event counts and summed severities. Codes are deduplicated and sorted ascending,
    but not normalised. A code with no events in a month gets zeros. An event whose reports have
    different codes is counted under the first report's code.
    """

    def get_code_totals(code: Column) -> Column:
        totals = F.try_element_at("by_code", code)
        return F.struct(
            code.alias("root_code"),
            F.coalesce(totals["conflict_events"], F.lit(0)).alias("events"),
            F.coalesce(totals["weighted_events"], F.lit(0.0)).alias("weighted_events"),
        )

    configured_codes = F.sort_array(F.array_distinct(F.array_compact("root_codes")))
    map_entry = F.struct("root_code", F.struct("conflict_events", "weighted_events"))
    events = score_profile_events(feed, profiles)
    with TempTables(feed.sparkSession, "watches") as temp_tables:
        code_rollups = temp_tables.write(
            roll_up(events, [*PROFILE_SERIES, "root_code"])
        )
        monthly_totals = combine_rollups(code_rollups, PROFILE_SERIES)
        rates = normalise(monthly_totals, monthly_feed_volume(feed), PROFILE_SERIES)
        totals_by_code = code_rollups.groupBy("profile_id", "month").agg(
            F.map_from_entries(F.collect_list(map_entry)).alias("by_code")
        )
        indices = (
            build_index_from_rates(
                rates, series=PROFILE_SERIES, base_year=F.col("base_year")
            )
            .join(totals_by_code, ["profile_id", "month"], "left")
            .join(
                profiles.select("profile_id", configured_codes.alias("codes")),
                "profile_id",
            )
            .select(
                "profile_id",
                *_METRIC_COLUMNS,
                F.transform("codes", get_code_totals).alias("codes"),
            )
        )
        return materialise(indices, "watches")


def publish_profile_indices(indices: DataFrame, path: str) -> None:
    """Write the output of `build_profile_indices_with_codes` as one CSV per `profile_id` partition.

    Count columns differ between profiles, so each header is written as an ordinary text row. This
    lets a single job write any number of profiles.
    """
    code_column_names = F.transform(
        "codes.root_code",
        lambda code: format_csv_fields(F.concat(F.lit(CODE_PREFIX), code)),
    )
    header_line = F.concat_ws(",", F.lit(",".join(_METRIC_COLUMNS)), code_column_names)
    data_line = F.concat_ws(
        ",",
        format_csv_fields(*_METRIC_COLUMNS),
        F.col("codes.events").cast("array<string>"),
    )
    header_rows = indices.select("profile_id", header_line.alias("line")).distinct()
    data_rows = indices.select("profile_id", "month", data_line.alias("line"))
    lines = data_rows.unionByName(header_rows, allowMissingColumns=True).repartition(
        "profile_id"
    )
    sorted_lines = lines.sortWithinPartitions("profile_id", F.asc_nulls_first("month"))
    sorted_lines.drop("month").write.partitionBy("profile_id").text(path)


def watch_code_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Publish each profile's index with its configured root codes and return the counts by code."""
    indices = build_profile_indices_with_codes(
        read_table(spark, data_dir, "feed_reports"),
        read_table(spark, data_dir, "watch_profiles"),
    )
    publish_profile_indices(
        indices, f"{create_job_folder(spark, data_dir, 'watches')}/indices"
    )
    return indices.select("profile_id", "month", F.inline("codes"))
