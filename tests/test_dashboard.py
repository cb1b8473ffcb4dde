import logging

import pytest
from pytest import approx

from tests.builders import collect_column, day, make_df
from tidegauge.plans.dashboard import (
    format_for_display,
    view_category_runs,
    view_components,
    view_details,
    view_headlines,
    view_series,
)
from tidegauge.sources.published import INDEX_TYPES, read_index

# Columns are out of order, most code columns are absent, and April is missing.
INDEX_CSV = """\
idx_count,idx_weighted,idx_goldstein,month,conflict_events,weighted_events,avg_goldstein,\
total_mentions,feed_total,events_per_100k,weighted_per_100k,goldstein_inv,index_value,\
index_smooth,category,code_19
200,225,100,2019-01-01,2,1234.25,-7.125,8,100000,2,4.5,7,192.5,192.5,Severe,1
0,0,,2019-02-01,0,0,,0,100000,0,0,,,192.5,Severe,0
100,100,100,2019-05-01,2,4,-7,8,200000,1,2,7,100,93.75,Medium,0
100,75,100,2019-03-01,1,1.5,-7,4,100000,1,1.5,7,87.5,140,Low,0
"""


@pytest.fixture
def read_csv(spark, tmp_path):
    def read(text):
        (tmp_path / "index.csv").write_text(text)
        return read_index(spark, str(tmp_path / "index.csv"))

    return read


@pytest.fixture
def visit(spark, read_csv):
    """Return a factory that builds the dashboard function arguments for one view request."""
    index_df = read_csv(INDEX_CSV)

    def make_view_args(
        start=None, end=None, weights=(0.5, 0.3, 0.2), as_of="2019-06-01"
    ):
        row = (1, day(as_of), start and day(start), end and day(end), *weights)
        return make_df(spark, "view_requests", [row]), index_df

    return make_view_args


def test_read_index_resolves_columns_by_name(read_csv):
    index_df = read_csv(INDEX_CSV)
    assert index_df.dtypes == [
        (name, dtype.lower()) for name, dtype in INDEX_TYPES.items()
    ]
    assert collect_column(index_df, "code_19") == [1, 0, 0, 0]
    assert collect_column(index_df, "code_13") == [0, 0, 0, 0]


@pytest.mark.parametrize("text", ["", INDEX_CSV.splitlines()[0]])
def test_read_index_warns_when_empty(read_csv, caplog, text):
    with caplog.at_level(logging.WARNING, "tidegauge"):
        assert read_csv(text).columns == list(INDEX_TYPES)
    assert "is empty" in caplog.text


def test_read_index_rejects_missing_component_columns(read_csv):
    with pytest.raises(ValueError, match="idx_count"):
        read_csv("month\n2019-01-01\n")


def test_proportional_weights_reproduce_published_values(visit):
    series_df = view_series(*visit(weights=(1.0, 0.6, 0.4)))
    assert collect_column(series_df, "index_smooth", "month") == approx(
        [192.5, 192.5, 140, 93.75]
    )
    assert tuple(series_df.select("p25", "p75", "p90").first()) == approx(
        (93.75, 146.25, 174)
    )


def test_zero_weights_make_every_month_severe(visit):
    series_df = view_series(*visit(weights=(0.0, 0.0, 0.0)))
    assert collect_column(series_df, "index_value", "month") == [0, None, 0, 0]
    assert set(collect_column(series_df, "category")) == {"Severe"}


@pytest.mark.parametrize(
    ("start", "end", "months"),
    [
        ("2019-01-02", "2019-05-01", [2, 3, 5]),
        ("2019-03-01", None, [1, 2, 3, 5]),
        ("2019-03-02", "2019-04-30", []),
        ("2019-05-01", "2019-01-01", []),
    ],
)
def test_date_range_filters_on_month_start(visit, start, end, months):
    selected_months = collect_column(view_series(*visit(start, end)), "month", "month")
    assert [month.month for month in selected_months] == months
    assert view_headlines(*visit(start, end)).count() == min(len(months), 1)


def test_headlines_combine_selected_range_and_full_history(visit):
    unfiltered = view_headlines(*visit()).first()
    assert (unfiltered.delta, unfiltered.latest_category, unfiltered.latest_events) == (
        -46.25,
        "Medium",
        2,
    )
    march = view_headlines(*visit("2019-03-01", "2019-03-31")).first()
    assert (march.latest_smooth, march.delta) == (140, 0)
    assert (march.peak_month, march.data_through) == (
        day("2019-01-01"),
        day("2019-05-01"),
    )


@pytest.mark.parametrize(
    ("as_of", "stale"), [("2019-06-15", False), ("2019-06-16", True)]
)
def test_data_is_stale_over_45_days_after_latest_month_start(visit, as_of, stale):
    assert view_headlines(*visit(as_of=as_of)).first().stale is stale


def test_components_are_smoothed_within_date_range(visit):
    components_df = view_components(*visit("2019-03-01", "2019-12-31"))
    weighted_df = components_df.filter("component = 'idx_weighted'")
    assert collect_column(weighted_df, "smoothed", "month") == [75, 87.5]


def test_category_run_ends_at_next_run_start(visit):
    runs = view_category_runs(*visit()).orderBy("run_start").collect()
    assert [
        (run.run_start.month, run.run_end.month, run.category, run.months)
        for run in runs
    ] == [
        (1, 3, "Severe", 2),
        (3, 5, "Low", 1),
        (5, 5, "Medium", 1),
    ]


def test_format_for_display_rounds_half_to_even_and_preserves_nulls(visit):
    *_, february, january = (
        format_for_display(view_details(*visit())).orderBy("row_no").collect()
    )
    assert january[4:9] == ("1234.2", "-7.12", "2.00", "192.5", "192.5")
    assert (february.avg_goldstein, february.index_value) == (None, None)


def test_format_for_display_formats_headline_metrics(visit):
    formatted = format_for_display(view_headlines(*visit())).first()
    assert formatted[1:8] == (
        "May 2019",
        "93.8",
        "-46.2",
        "Medium",
        "2",
        "192.5",
        "Jan 2019",
    )
    assert (
        format_for_display(view_headlines(*visit("2019-01-01", "2019-01-01")))
        .first()
        .delta
        == "+0.0"
    )
