"""Tests for line parsing, archive extraction and file reading. All corrupt inputs are synthetic."""

import zipfile

import pytest

from tests.builders import (
    make_archive,
    collect_column,
    day,
    make_df,
    line,
    make_report,
    make_zip_bytes,
)
from tidegauge.plans.ingest import unpack_to_folder
from tidegauge.quality.lines import validate_and_quarantine_lines
from tidegauge.sources import archives
from tidegauge.sources.archives import (
    extract_archive_lines,
    decompress_archive,
    read_archive_files,
    summarise_archive_statuses,
)
from tidegauge.sources.lines import parse_lines, read_line_files

VALID_LINE = line(make_report())


def make_lines_df(spark, raw_lines, file_name="20190302.export.CSV"):
    return make_df(
        spark,
        "feed_lines",
        [{"file_name": file_name, "line": text} for text in raw_lines],
    )


def test_parses_quoted_fields_and_null_tokens(spark):
    expected_by_input = {
        '"Reef\t""Outer"""': 'Reef\t"Outer"',
        'The "Outer" Bar': 'The "Outer" Bar',
        '""""': '"',
        " NA": " NA",
        "NA": None,
        '"null"': None,
        '""': None,
        "#N/A N/A": None,
        f'"{"long, " * 20_000}"': "long, " * 20_000,
    }
    parsed_df = parse_lines(
        make_lines_df(
            spark, [line(make_report(action_geo=text)) for text in expected_by_input]
        )
    )
    assert collect_column(parsed_df, "action_geo") == list(expected_by_input.values())
    assert set(collect_column(parsed_df, "source_url")) == {"https://example.org/a"}


def test_parser_keeps_malformed_lines_and_drops_blank_lines(spark):
    raw_lines = [
        f"{VALID_LINE}\r",
        f"{VALID_LINE}\tsurplus",
        "1\t20190302",
        "\t",
        '1\t"open',
        "",
        "  ",
        " \r",
    ]
    parsed_df = parse_lines(make_lines_df(spark, raw_lines))
    assert collect_column(parsed_df, "line_id") == [1, 2, 3, 4, 5]
    assert (
        collect_column(parsed_df, "source_url")
        == ["https://example.org/a"] * 2 + [None] * 3
    )


def test_every_line_is_either_valid_or_quarantined(spark, tmp_path):
    reason_by_line = {
        VALID_LINE: None,
        line(make_report(action_geo='"a\tb"', goldstein="NaN")): None,
        " ": "blank",
        VALID_LINE.rpartition("\t")[0]: "too_few_fields",
        f"{VALID_LINE}\t": "too_many_fields",
        line(make_report(sqldate=None, goldstein="x")): "bad_date",
        line(make_report(goldstein="-7,5", num_mentions="x")): "bad_score",
        line(make_report(num_mentions="many")): "bad_mentions",
    }
    lines_df = make_lines_df(spark, reason_by_line)
    valid_df, quarantined_df = validate_and_quarantine_lines(
        lines_df.union(lines_df), str(tmp_path / "sorted")
    )
    assert collect_column(valid_df, "action_geo") == ["Spratly Islands", "a\tb"]
    assert collect_column(quarantined_df, "line") == list(reason_by_line)[2:]
    assert collect_column(quarantined_df, "reason") == list(reason_by_line.values())[2:]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"<html>Not found</html>",
        make_zip_bytes(),
        make_zip_bytes(VALID_LINE)[:-10],
        make_zip_bytes(VALID_LINE.encode() + b"\n\xff"),
        make_zip_bytes(VALID_LINE, compression=zipfile.ZIP_STORED).replace(
            b"Spratly", b"Sprotly"
        ),
    ],
    ids=["empty", "error page", "no member", "cut off", "not UTF-8", "wrong checksum"],
)
def test_corrupt_archive_is_unreadable_and_yields_no_data(content):
    assert decompress_archive(content) == ("unreadable", ())


def test_unpack_extracts_reports_and_writes_archive_statuses(spark, tmp_path):
    rows = [
        make_archive(
            "2019-03-02",
            content=make_zip_bytes(
                f"{VALID_LINE}\n\n \r\n{VALID_LINE}", "second member"
            ),
        ),
        make_archive("2019-03-02", content=make_zip_bytes("")),
        make_archive("2019-03-03", content=b"broken"),
        make_archive("2019-03-04", content=None),
        make_archive(
            "2019-03-05", make_report(), file_name="20190305.export.CSV.zip.tmp"
        ),
    ]
    reports_df = unpack_to_folder(make_df(spark, "feed_archives", rows), str(tmp_path))
    assert sorted(reports_df.select("archive_id", "line_no").collect()) == [
        (1, 1),
        (1, 4),
    ]
    statuses_df = spark.read.csv(str(tmp_path / "receipts"), header=True)
    assert collect_column(statuses_df, "outcome") == [
        "read",
        "read",
        "unreadable",
        "failed",
    ]
    assert collect_column(statuses_df, "feed_rows") == ["2", "0", "0", "0"]


def test_extraction_is_atomic_when_archive_exceeds_buffer(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_BYTES", 7)
    monkeypatch.setattr(archives, "HELD_BLOCKS", 2)
    raw_lines = [f"礁礁 {line_no}" if line_no % 3 else "" for line_no in range(1, 50)]
    payload = "\n".join(raw_lines).encode()
    rows = [
        make_archive("2019-03-02", content=make_zip_bytes(member))
        for member in (payload, payload + b"\xff")
    ]
    lines_df = extract_archive_lines(make_df(spark, "feed_archives", rows)).dropna()
    expected = [(1, line_no, text) for line_no, text in enumerate(raw_lines, 1) if text]
    assert (
        sorted(lines_df.select("archive_id", "line_no", "line").collect()) == expected
    )


def test_archives_are_discovered_recursively(spark, tmp_path):
    for directory in (tmp_path, tmp_path / "late"):
        directory.mkdir(exist_ok=True)
        (directory / "20190302.export.CSV.zip").write_bytes(make_zip_bytes(VALID_LINE))
    (tmp_path / "notes.txt").write_text("not an archive")
    statuses_df = summarise_archive_statuses(
        extract_archive_lines(read_archive_files(spark, str(tmp_path)))
    )
    assert (
        statuses_df.drop("archive_id").collect() == [(day("2019-03-02"), "read", 1)] * 2
    )


def test_line_order_is_preserved_across_partitions(spark, tmp_path):
    for file_date in ("20190301", "20190302", "20190303"):
        (tmp_path / f"{file_date}.export.CSV").write_text(
            "\n".join(map(str, range(3000)))
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        lines_df = read_line_files(
            spark, str(tmp_path), [day("2019-03-01"), day("2019-03-03")]
        )
        assert lines_df.rdd.getNumPartitions() > 4
        assert collect_column(lines_df, "line") == list(map(str, range(3000))) * 2
        assert lines_df.select("line_id").distinct().count() == 6000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
