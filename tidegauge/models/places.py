"""Canonicalise place names. The place is part of the event key, so variant spellings split events.

Spellings are resolved in two steps. First they are normalised for case, accents, character width,
punctuation, common abbreviations and filler words. Then a rare normalised name is mapped to a much
more common one if they differ by a single typo. Neither removing a filler nor correcting a typo
may merge names whose coordinates are far apart.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, History, read_table
from tidegauge.functions.parsing import parse_number
from tidegauge.operators.events import score_events
from tidegauge.operators.index import build_index
from tidegauge.operators.skew import with_group_totals, with_lookup
from tidegauge.plans.updates import compare_indices
from tidegauge.runtime import materialise, register_pickle_by_value

register_pickle_by_value(__name__)

# Abbreviations in place names, and geocoder suffixes that don't indicate a different place.
ABBREVIATIONS = {
    "1st": "first",
    "2nd": "second",
    "3rd": "third",
    "e": "east",
    "isl": "island",
    "mt": "mount",
    "n": "north",
    "s": "south",
    "w": "west",
}
FILLER_SUFFIXES = ("approx", "general", "waters")

# A name counts as a typo only if it is long, much rarer than its correction, and located near it.
TYPO_MIN_LENGTH = 8
TYPO_FREQUENCY_RATIO = 5
MAX_DISTANCE_DEGREES = 0.5

_ACCENT_OR_APOSTROPHE = r"[\u0300-\u036f'\u2019]"
_SEPARATORS = r"[\p{C}\p{P}\p{S}\p{Z}]+"
_FILLER_SUFFIX_PATTERN = rf"(?: (?:{'|'.join(FILLER_SUFFIXES)}))+\z"


def _normalise_unicode(spellings: pa.Array) -> pa.Array:
    """Apply NFKD normalisation and case folding, which Spark lacks. Nulls are skipped at no cost."""
    non_null = spellings.drop_null().to_pylist()
    normalised = [
        unicodedata.normalize("NFKD", spelling).casefold() for spelling in non_null
    ]
    return pc.replace_with_mask(
        spellings, spellings.is_valid(), pa.array(normalised, spellings.type)
    )


def with_normalised_names(spellings: DataFrame) -> DataFrame:
    """Add `full_name`, the normalised `action_geo`, and `name`, the same without filler suffixes."""
    spelling = F.col("action_geo")
    non_ascii = F.when(F.length(spelling) < F.octet_length(spelling), spelling)
    casefolded = F.coalesce(
        F.arrow_udf(_normalise_unicode, "STRING")(non_ascii), F.lower(spelling)
    )
    words = F.split(
        F.regexp_replace(casefolded, _ACCENT_OR_APOSTROPHE, ""), _SEPARATORS
    )
    expansions = F.map_from_arrays(
        F.lit(list(ABBREVIATIONS)), F.lit(list(ABBREVIATIONS.values()))
    )
    expanded_words = F.transform(words, lambda word: F.coalesce(expansions[word], word))
    normalised = spellings.withColumn(
        "full_name", F.trim(F.array_join(expanded_words, " "))
    )
    full_name = F.coalesce(F.nullif("full_name", F.lit("")), spelling)
    name = F.regexp_replace(full_name, _FILLER_SUFFIX_PATTERN, "")
    return normalised.withColumns({"full_name": full_name, "name": name})


def _aggregate_spellings(reports: DataFrame) -> DataFrame:
    """Return each spelling with its report count, most common position and normalised `name`."""
    lat = parse_number(F.col("action_lat"))
    long = parse_number(F.col("action_long"))
    position = F.when(
        (F.abs(lat) <= 90) & (F.abs(long) <= 180),
        F.struct("count", lat.alias("lat"), long.alias("long")),
    )
    by_location = reports.filter("action_geo IS NOT NULL").groupBy(
        "action_geo", "action_lat", "action_long"
    )
    spellings = (
        by_location.count()
        .groupBy("action_geo")
        .agg(F.sum("count").alias("reports"), F.max(position).alias("position"))
    )
    return with_normalised_names(spellings)


def _is_far_apart(left: Column, right: Column) -> Column:
    """Return whether both positions are known and more than `MAX_DISTANCE_DEGREES` apart."""
    long_diff = F.abs(left["long"] - right["long"])
    distance = F.hypot(left["lat"] - right["lat"], F.least(long_diff, 360 - long_diff))
    return F.coalesce(distance > MAX_DISTANCE_DEGREES, F.lit(False))


def _disambiguate_names(spellings: DataFrame) -> DataFrame:
    """Restore the filler suffix of names located far from their base name, and add `name_id`."""
    reference = F.when(
        F.isnotnull("position"), F.struct(F.expr("name = full_name"), "position")
    )
    with_reference = with_group_totals(
        spellings, "name", {"usual": F.max(reference)}, spread_by="action_geo"
    )
    is_different_place = _is_far_apart(F.col("position"), F.col("usual.position"))
    name = F.when(is_different_place, F.col("full_name")).otherwise(F.col("name"))
    return with_reference.withColumns({"name": name, "name_id": F.xxhash64(name)}).drop(
        "usual"
    )


def _find_typos(spellings: DataFrame) -> DataFrame:
    """Map each `name_id` that is a typo to the id of its `intended` name.

    Uses symmetric deletion: names one typo apart match after deleting at most one character from
    each. A name is compared only with the most common name per deletion variant, never all pairs.
    """
    names = spellings.groupBy("name_id", "name").agg(
        F.sum("reports").alias("reports"), F.max("position").alias("position")
    )
    deletion_variants = (
        names.filter(F.length("name") >= TYPO_MIN_LENGTH)
        .withColumn("at", F.expr("explode(sequence(1, length(name) + 1))"))
        .filter("substr(name, at, 1) NOT BETWEEN '0' AND '9'")
        .withColumn("form", F.xxhash64(F.overlay("name", F.lit(""), "at", 1)))
    )
    most_common = F.max(F.struct("reports", "name_id", "position")).over(
        Window.partitionBy("form")
    )
    is_rarer = F.col("reports") * TYPO_FREQUENCY_RATIO <= F.col("model.reports")
    typos = deletion_variants.withColumn("model", most_common).filter(
        is_rarer & ~_is_far_apart(F.col("position"), F.col("model.position"))
    )
    return typos.groupBy("name_id").agg(F.max("model")["name_id"].alias("intended"))


def _resolve_typo_chains(typos: DataFrame) -> DataFrame:
    """Resolve chained typos to their final name. Each iteration halves the length of all chains."""
    while True:
        typos = materialise(typos, "slips")
        chained = typos.join(typos.toDF("intended", "further"), "intended", "left")
        if chained.filter("further IS NOT NULL").isEmpty():
            return typos
        typos = chained.selectExpr("name_id", "coalesce(further, intended) AS intended")


def build_place_aliases(reports: DataFrame) -> DataFrame:
    """Return one row per spelling, with its place's most reported spelling as `canonical_geo`."""
    spellings = materialise(_aggregate_spellings(reports), "spellings")
    spellings = materialise(_disambiguate_names(spellings), "names")
    with_place = spellings.join(
        _resolve_typo_chains(_find_typos(spellings)), "name_id", "left"
    ).withColumn("place", F.coalesce("intended", "name_id"))
    sort_key = F.struct(F.isnotnull("intended"), -F.col("reports"), "action_geo")
    place_aggs = {
        "canonical_geo": F.min_by("action_geo", sort_key),
        "place_reports": F.sum("reports"),
        "place_spellings": F.count("*"),
    }
    match_kind = (
        F.when(F.col("action_geo") == F.col("canonical_geo"), "canonical")
        .when(F.isnull("intended"), "variant")
        .otherwise("slip")
    )
    resolved = with_group_totals(
        materialise(with_place, "places"), "place", place_aggs, spread_by="action_geo"
    )
    return resolved.select(
        "action_geo",
        "canonical_geo",
        match_kind.alias("match_kind"),
        "reports",
        "place_reports",
        "place_spellings",
    )


def with_canonical_places(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace `action_geo` with its canonical spelling, so variants merge into a single event."""
    replacements = aliases.filter("action_geo <> canonical_geo").select(
        "action_geo", "canonical_geo"
    )
    joined = with_lookup(reports, replacements, "action_geo", spread_by="row_seq")
    canonical = F.coalesce("canonical_geo", "action_geo")
    return joined.withColumn("action_geo", canonical).select(*reports.columns)


def resolve_place_aliases(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve the variant spellings of each place, in the feed and the store, to a single name."""
    tables = (
        read_table(spark, data_dir, "feed_reports"),
        History(spark, data_dir).reports(),
    )
    feed, store = (
        table.select("action_geo", "action_lat", "action_long") for table in tables
    )
    return build_place_aliases(feed.union(store))


def place_alias_effect(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the index before and after canonicalising the stored place names."""
    history = History(spark, data_dir)
    canonical_reports = with_canonical_places(
        history.reports(), build_place_aliases(history.reports())
    )
    canonical_index = build_index(
        score_events(canonical_reports), history.monthly_volume()
    )
    return compare_indices(history.index(), canonical_index)
