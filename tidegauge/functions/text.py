"""Keyword matching and source URL parsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATOR_PATTERN = r"(?:[ \u00a0_+-]|%20)++"


def search_text() -> Column:
    """Concatenate a report's place and URL into lower-case text for keyword matching."""
    blank = F.lit("")
    place = F.coalesce("action_geo", blank)
    url = F.coalesce("source_url", blank)
    return F.lower(F.concat(place, F.lit(" "), url))


def contains_any(lowercase_text: Column, keywords: Iterable[str]) -> Column:
    """Check whether lower-case text contains any keyword as a literal substring.

    Plain substring searches are several times faster than one regular expression. Each search
    evaluates the text, so pass a column rather than an expensive expression.
    """
    has_match = F.when(lowercase_text.isNull(), False)
    for keyword in dict.fromkeys(keyword.lower() for keyword in keywords):
        has_match = has_match.when(F.contains(lowercase_text, F.lit(keyword)), True)
    return has_match.otherwise(False)


def loosen(text: Column) -> Column:
    """Normalise each run of word separators in URLs and names to a single space."""
    return F.regexp_replace(text, _SEPARATOR_PATTERN, " ")


def distinct_words(lowercase_text: Column, min_letters: int) -> Column:
    """Extract the distinct a-z tokens that are at least `min_letters` long."""
    tokens = F.regexp_extract_all(lowercase_text, F.lit(f"[a-z]{{{min_letters},}}"), 0)
    return F.array_distinct(tokens)


def is_web_url(url: Column) -> Column:
    return url.rlike("^(?i:https?)://")


def is_article_url(url: Column) -> Column:
    """Check whether a web URL has a path beyond the site root."""
    return url.rlike("(?s)^(?i:https?)://[^/]*+/.")


def outlet_of(url: Column) -> Column:
    """Extract a web URL's lower-case host without a leading "www.", or null if there is none."""
    host = F.regexp_extract_all(url, F.lit(r"^(?i:https?://(?:www\.)?+)([^/:?#]+)"), 1)
    return F.lower(F.get(host, 0))


def url_path(url: Column) -> Column:
    """Extract a URL's path, without the query or fragment. Non-URL text is treated as a path."""
    return F.regexp_extract(url, "^(?i:https?://[^/?#]*+)?([^?#]*)", 1)
