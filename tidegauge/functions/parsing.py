"""Strict parsers for the feed's text fields. Invalid text gives null, with or without ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept "NaN", "Infinity", "1d" and hexadecimal.
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{8}\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null so that they don't propagate into averages."""
    return F.when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal, with optional sign, point, exponent and surrounding spaces."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_mentions(text: Column) -> Column:
    """Parse a mention count, truncating any fraction. Unparseable values default to 1."""
    return F.coalesce(parse_number(text).try_cast("bigint"), F.lit(1))


def parse_day(text: Column) -> Column:
    """Parse a valid date of exactly eight digits in yyyyMMdd format."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def parse_file_day(file_name: Column, suffix: str) -> Column:
    """Parse the date from a file name of exactly yyyyMMdd plus `suffix`; null for other names."""
    has_suffix = F.substr(file_name, F.lit(9)) == suffix
    return F.when(has_suffix, parse_day(file_name.substr(1, 8)))


def is_country_code(text: Column) -> Column:
    return text.rlike(r"^[A-Z]{3}\z")
