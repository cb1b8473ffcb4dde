from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import collect_column, day, make_df
from tidegauge.functions.arrays import sorted_quantile
from tidegauge.functions.dates import is_in_days
from tidegauge.functions.parsing import (
    parse_day,
    parse_file_day,
    parse_mentions,
    parse_number,
)
from tidegauge.functions.text import contains_any, is_article_url, loosen, outlet_of
from tidegauge.operators.calendar import calendar_days


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Yield a helper that applies a column function to strings and returns {input: result}.

    Parametrized to run with ANSI mode on and off.
    """

    def apply_column_func(column_func, texts):
        df = make_df(spark, "text STRING", [(text,) for text in texts])
        return dict(df.select("text", column_func(F.col("text"))).collect())

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield apply_column_func
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_number_accepts_only_finite_ascii_decimals(evaluate):
    valid = {
        "-7": -7.0,
        " +1.5 ": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "-5E-1": -0.5,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        ".",
        "x",
        "NaN",
        "inf",
        "1e999",
        "1,200",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "٣",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(parse_number, expected) == expected


def test_parse_mentions_truncates_and_defaults_to_one(evaluate):
    expected = {"0": 0, "2.9": 2, "-2.9": -2, "1e1": 10, "many": 1, "1e30": 1, None: 1}
    assert evaluate(parse_mentions, expected) == expected


def test_parse_day_accepts_only_valid_yyyymmdd_dates(evaluate):
    valid = {"20240229": date(2024, 2, 29), "09991231": date(999, 12, 31)}
    invalid = [
        "20230229",
        "20241301",
        "2024011",
        "202401011",
        "20240101 ",
        "00000101",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(parse_day, expected) == expected


def test_parse_file_day_requires_exact_file_name_match(evaluate):
    invalid = [
        "20240105.csv.tmp",
        "20240105.CSV",
        "x20240105.csv",
        "20240132.csv",
        ".csv",
    ]
    expected = {"20240105.csv": date(2024, 1, 5)} | dict.fromkeys(invalid)
    assert evaluate(lambda name: parse_file_day(name, ".csv"), expected) == expected


def test_outlet_of_extracts_host_and_strips_one_www_prefix(evaluate):
    expected = {
        "HTTPS://WWW.News.Example:8080/a": "news.example",
        "http://www.www.a.example?b": "www.a.example",
        "http://wwwa.example#b": "wwwa.example",
        "https://www./a": None,
        "https:///a": None,
        "see https://a.example": None,
        None: None,
    }
    assert evaluate(outlet_of, expected) == expected


def test_is_article_url_rejects_home_pages_and_non_urls(evaluate):
    expected = {
        "HTTP://a.example/b": True,
        "http://a.example/": False,
        "radio/transcript": False,
    }
    assert evaluate(is_article_url, expected) == expected


def test_contains_any_matches_keywords_literally(evaluate):
    keywords = ["S. China", "(general)", "it's \\ ${odd}"]
    expected = {
        "s. china": True,
        "sx china": False,
        "general": False,
        "it's \\ ${odd}": True,
    }
    assert evaluate(lambda text: contains_any(text, keywords), expected) == expected
    assert evaluate(lambda text: contains_any(text, []), ["a", None]) == {
        "a": False,
        None: False,
    }


def test_consecutive_separators_collapse_to_single_space(evaluate):
    expected = {"a-_+%20  b": "a b", "a%2fb.c": "a%2fb.c"}
    assert evaluate(loosen, expected) == expected


@pytest.mark.parametrize(
    "chosen", [[], [3], [1, 2, 3, 7, 9], [10, 2, 2, 1], range(1, 31, 2)]
)
def test_is_in_days_matches_exactly_the_given_dates(spark, chosen):
    days = [date(2024, 1, day_of_month) for day_of_month in chosen]
    calendar_df = calendar_days(spark, day("2023-12-25"), day("2024-02-20"))
    assert collect_column(
        calendar_df.filter(is_in_days("file_date", days)), "file_date"
    ) == sorted(set(days))


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=12), st.floats(0, 1))
def test_sorted_quantile_interpolates_linearly(spark, values, quantile):
    df = make_df(spark, "ascending ARRAY<DOUBLE>", [(sorted(values),)])
    result = df.select(sorted_quantile(F.col("ascending"), quantile)).first()[0]
    assert result == pytest.approx(np.quantile(values, quantile), abs=1e-6)
