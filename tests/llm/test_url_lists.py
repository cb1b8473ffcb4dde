"""Tests for URL blocklists. All sites and list entries are dummy values."""

import random

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from tidegauge.llm.url_lists import ACTIONS, apply_blocklist, build_validity_intervals

HOSTS = [
    "example.com",
    "a.example.com",
    "b.a.example.com",
    "notexample.com",
    "example.org",
]
PATHS = ["", "/x", "/x/y", "/xy"]


def make_timestamped_df(spark, rows, schema, timestamp_col):
    """Create a DataFrame, converting the last column from hours since the epoch to a timestamp."""
    df = spark.createDataFrame(rows, f"{schema}, {timestamp_col} INT")
    return df.withColumn(
        timestamp_col, F.timestamp_seconds(F.col(timestamp_col) * 3600)
    )


def make_entries_df(spark, rows):
    return make_timestamped_df(
        spark, rows, "rule STRING, action STRING", "effective_at"
    )


def collect_block_decisions(spark, captures, entries):
    input_dfs = make_timestamped_df(
        spark, captures, "url STRING", "fetched_at"
    ), make_entries_df(spark, entries)
    decisions_df = apply_blocklist(
        *(with_conflicting_columns(df, "blocked", "day") for df in input_dfs)
    )
    hours_expr = "int(unix_seconds(fetched_at) / 3600)"
    return decisions_df.selectExpr("url", hours_expr, "blocked", "rule").collect()


def test_applies_rules_as_of_fetch_time(spark):
    rng = random.Random(0)
    rules = [host + path for host in HOSTS for path in PATHS]
    hours = rng.choices(range(-70, 70), k=200)
    entries = [(rng.choice(rules), rng.choice(ACTIONS), hour) for hour in hours]
    captures = [(rng.choice(rules), rng.randint(-100, 100)) for _ in range(2000)]

    def expected_decision(url, hour):
        host, _, path = f"{url}/".partition("/")
        matching_rules = []
        for rule in rules:
            domain, _, prefix = f"{rule}/".partition("/")
            history = [
                (ts, ACTIONS.index(act))
                for r, act, ts in entries
                if r == rule and ts <= hour
            ]
            action = ACTIONS[max(history)[1]] if history else "remove"
            if (
                f".{host}".endswith(f".{domain}")
                and path.startswith(prefix)
                and action != "remove"
            ):
                matching_rules.append(
                    (len(domain), len(prefix), action == "block", rule)
                )
        return max(matching_rules)[2:] if matching_rules else (False, None)

    expected = [(*capture, *expected_decision(*capture)) for capture in captures]
    assert_same_rows(collect_block_decisions(spark, captures, entries), expected)


def test_handles_edge_case_urls_and_entries(spark):
    entries = [
        ("HTTP://Example.COM./x/", " Block", 0),
        ("[::1]", "block", 0),
        (None, "block", 0),
    ]
    entries += [
        ("example.org", "frown", 0),
        ("example.org", "block", None),
        ("/x", None, 0),
    ]
    expected = [
        ("https://user@WWW.example.com:8080/x?q=/y#z", 0, True, "example.com/x"),
        (" //example.com//x/" + "deep/" * 5000, 5, True, "example.com/x"),
        ("http://[::1]:80/", 1, True, "[::1]"),
        ("https://example.com/x", -1, False, None),
        ("https://example.com/X", 1, False, None),
        ("https://example.org/?to=me@example.com/x", 1, False, None),
        ("https://example.com/x", None, False, None),
        *((url, 1, False, None) for url in (None, "", "just words", "http:///x")),
    ]
    assert_same_rows(
        collect_block_decisions(spark, [row[:2] for row in expected], entries), expected
    )


def test_validity_interval_ends_at_next_entry(spark):
    rows = [
        ("a", "block", 1),
        ("a", "allow", 2),
        ("a", "remove", 50),
        ("a", "allow", 99),
    ]
    intervals_df = build_validity_intervals(
        make_entries_df(spark, [*rows, *rows, ("a", "block", 99)])
    )
    hours_exprs = (
        f"int(unix_seconds({name}) / 3600)" for name in ("valid_from", "valid_to")
    )
    expected = [("block", 1, 2), ("allow", 2, 50), ("block", 99, None)]
    assert_same_rows(
        intervals_df.selectExpr("action", *hours_exprs).collect(), expected
    )


def test_handles_empty_tables(spark):
    assert collect_block_decisions(spark, [], [("example.com", "block", 0)]) == []
    assert collect_block_decisions(spark, [("example.com", 1)], []) == [
        ("example.com", 1, False, None)
    ]
