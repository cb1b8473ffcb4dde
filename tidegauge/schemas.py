"""Schemas of the feed files and input tables."""

from pyspark.sql.types import StringType, StructField, StructType

# A feed line has 58 string fields. FIELD_NAMES maps the zero-based positions we use to their names.
FEED_FIELD_COUNT = 58
FIELD_NAMES = {
    1: "sqldate",
    7: "a1_country",
    17: "a2_country",
    26: "event_code",
    28: "root_code",
    30: "goldstein",
    31: "num_mentions",
    50: "action_geo",
    53: "action_lat",
    54: "action_long",
    57: "source_url",
}
REPORT_FIELDS = tuple(FIELD_NAMES.values())
FEED_LINE_SCHEMA = StructType(
    [
        StructField(FIELD_NAMES.get(position, f"field_{position}"), StringType())
        for position in range(FEED_FIELD_COUNT)
    ]
)

# Deduplication key: reports that match on these fields describe the same event.
EVENT_KEY = ("sqldate", "a1_country", "a2_country", "event_code", "action_geo")

_MEASURE_TYPES = {"goldstein": "DOUBLE", "num_mentions": "BIGINT"}
TEXT_REPORT_SCHEMA = ", ".join(f"{name} STRING" for name in REPORT_FIELDS)
TYPED_REPORT_SCHEMA = ", ".join(
    f"{name} {_MEASURE_TYPES.get(name, 'STRING')}" for name in REPORT_FIELDS
)

INPUT_TABLES = {
    "feed_reports": f"row_seq BIGINT, file_date DATE, {TEXT_REPORT_SCHEMA}",
    "feed_lines": "line_id BIGINT, file_name STRING, line STRING",
    "feed_archives": "archive_id BIGINT, file_name STRING, landed_at TIMESTAMP, content BINARY",
    "event_store": f"row_seq BIGINT, file_date DATE, {TYPED_REPORT_SCHEMA}",
    "day_ledger": "entry_seq BIGINT, file_date DATE, total_events BIGINT, status STRING",
    "view_requests": (
        "view_id BIGINT, as_of DATE, start_date DATE, end_date DATE, "
        "w_weighted DOUBLE, w_count DOUBLE, w_goldstein DOUBLE"
    ),
    "watch_profiles": (
        "profile_id BIGINT, focal STRING, counterparts ARRAY<STRING>, keywords ARRAY<STRING>, "
        "root_codes ARRAY<STRING>, severities ARRAY<STRUCT<root_code: STRING, severity: DOUBLE>>, "
        "max_lag_days INT, base_year INT"
    ),
    "relevance_labels": "row_seq BIGINT, reviewer STRING, relevant BOOLEAN",
}
