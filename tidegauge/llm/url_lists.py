"""Judging web captures by a block list as it stood when they were fetched, in built-in functions.

Domains change hands and lists are corrected, so today's list says little about an old capture. A
list is kept as dated entries instead: from `effective_at` on, a `rule` has the `action` block or
allow, or is taken off the list by remove. A rule is a domain, which covers its subdomains, and may
go on with whole path segments. Scheme, user, port, query, fragment and the host's case don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.llm.documents import nest_input_columns, unnest_input_columns
from tidegauge.operators.skew import with_lookup
from tidegauge.runtime import TempTables, materialise

# Of several entries for one rule and instant, the one whose action comes last here holds.
ACTIONS = ("remove", "allow", "block")

# The captures that one rule covers on one day are dealt over so many tasks.
NUM_SALT_BUCKETS = 256

_SCHEME_AND_USER = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
_URL = _SCHEME_AND_USER + r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_MICROS_PER_DAY = 86_400_000_000


def _parse_url(url: str) -> dict[str, Column]:
    host = F.lower(F.regexp_extract(url, _URL, 1))
    path = F.rtrim(F.regexp_extract(url, _URL, 2))
    return {
        "labels": F.array_remove(F.split(host, r"\."), ""),
        "segments": F.array_remove(F.split(path, "/"), ""),
    }


def _format_rule(labels: Column | str, segments: Column | str) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _epoch_day(instant: str) -> Column:
    return F.expr(f"unix_micros({instant}) div {_MICROS_PER_DAY}")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn entries into (`rule`, `action`, `valid_from`, `valid_to`), with rules in one spelling.

    An entry holds from its instant up to, but not at, the rule's next entry; `valid_to` is null if
    there is none. Entries without a host, a time or a known action are ignored, repeated ones count
    once, and at one instant block beats allow, which beats remove.
    """
    strength = F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action")))
    parsed = entries.select(
        *(part.alias(name) for name, part in _parse_url("rule").items()),
        F.col("effective_at").try_cast("timestamp").alias("valid_from"),
        strength.cast("int").alias("strength"),
    ).filter("size(labels) > 0 AND valid_from IS NOT NULL AND strength > 0")
    changes = (
        parsed.groupBy(_format_rule("labels", "segments").alias("rule"), "valid_from")
        .agg(F.element_at(F.lit(list(ACTIONS)), F.max("strength")).alias("action"))
        .withColumn("day", _epoch_day("valid_from"))
    )
    # The next entry is sought within the day and then among days, so no task gets a whole history.
    days = changes.groupBy("rule", "day").agg(F.min("valid_from").alias("opening"))
    next_opening = F.lead("opening").over(Window.partitionBy("rule").orderBy("day"))
    next_that_day = F.lead("valid_from").over(
        Window.partitionBy("rule", "day").orderBy("valid_from")
    )
    closed = changes.join(
        days.withColumn("opening", next_opening), ["rule", "day"]
    ).select(
        "rule",
        "action",
        "valid_from",
        F.coalesce(next_that_day, "opening").alias("valid_to"),
    )
    return closed.filter(F.col("action") != "remove")


def _match_candidate_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each capture with every rule that covers its URL and was ever on the list."""
    parts = _parse_url("rule")
    longest = (F.coalesce(F.max(F.size(part)), F.lit(1)) for part in parts.values())
    max_labels, max_segments = intervals.agg(*longest).first()
    candidates = (
        captures.withColumns(_parse_url("url"))
        .filter("size(labels) > 0 AND instant IS NOT NULL")
        .selectExpr(
            "*", f"explode(sequence(1, least(size(labels), {max_labels}))) AS height"
        )
        .selectExpr(
            "*", f"explode(sequence(0, least(size(segments), {max_segments}))) AS depth"
        )
    )
    domain = F.slice("labels", -F.col("height"), F.col("height"))
    rule = _format_rule(domain, F.slice("segments", 1, F.col("depth"))).alias("rule")
    keyed = candidates.select("capture", "instant", "height", "depth", rule)
    return keyed.join(intervals.select("rule"), "rule", "left_semi")


def _join_active_entries(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """The as-of join: the probes at whose instant an `entry` of their rule holds, with that entry.

    Probes and intervals are merged in time order within cells of a rule, a day and a slice, and an
    interval is copied only into the cells that it overlaps and that hold a probe.
    """
    cell = ["rule", "day", "slice"]
    probes = probes.withColumns(
        {
            "day": _epoch_day("instant"),
            "slice": F.pmod(F.xxhash64("capture"), F.lit(NUM_SALT_BUCKETS)),
        }
    )
    probed = probes.groupBy("rule", "day").agg(F.collect_set("slice").alias("slices"))
    overlaps = F.col("day").between(
        _epoch_day("valid_from"), F.coalesce(_epoch_day("valid_to"), "day")
    )
    openings = (
        intervals.join(probed, "rule")
        .filter(overlaps)
        .withColumn("slice", F.explode("slices"))
        .selectExpr(
            *cell,
            "valid_from instant",
            "struct(rule, action, valid_from, valid_to) entry",
        )
    )
    in_time = Window.partitionBy(*cell).orderBy("instant", F.isnull("entry"))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = probes.unionByName(openings, allowMissingColumns=True)
    latest = merged.withColumn("entry", F.last("entry", ignorenulls=True).over(so_far))
    matched = latest.filter("capture IS NOT NULL AND entry IS NOT NULL")
    return matched.filter("entry.valid_to IS NULL OR instant < entry.valid_to")


def apply_blocklist(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add whether each row's `url` was `blocked` at its `fetched_at`, and the entry that decided.

    That entry is given as `rule`, `action`, `valid_from` and `valid_to`. Of the entries that held,
    the one with the longest domain and then the longest path decides, so an allowed part of a
    blocked site passes. A capture that no entry covered, or that lacks a host or a time, is not
    blocked and has nulls there. Every row stays, and columns of these names are replaced.
    """
    instant = F.col("fetched_at").try_cast("timestamp")
    key = F.unhex(
        F.md5(F.concat(F.unix_micros(instant).cast("string"), F.lit(" "), "url"))
    )
    rows = nest_input_columns(captures, capture=key, url=F.col("url"), instant=instant)
    with TempTables(captures.sparkSession, "lists") as scratch:
        intervals = scratch.write(build_validity_intervals(entries))
        probes = scratch.write(
            _match_candidate_rules(rows.drop("row").distinct(), intervals)
        )
        decisive = F.max_by(
            "entry", F.shiftleft(F.col("height").cast("long"), 32) + F.col("depth")
        )
        active = _join_active_entries(probes, intervals)
        verdicts = active.groupBy("capture").agg(decisive.alias("entry"))
        verdicts = materialise(verdicts.select("capture", "entry.*"), "verdicts")
    rows = rows.select(
        "row", "capture", F.monotonically_increasing_id().alias("serial")
    )
    judged = with_lookup(rows, verdicts, "capture", spread_by="serial")
    blocked = judged.withColumn("blocked", F.col("action").eqNullSafe("block"))
    return unnest_input_columns(
        blocked, "blocked", "rule", "action", "valid_from", "valid_to"
    )
