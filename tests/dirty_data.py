"""Generate a small dataset dense in edge cases. All data, including the corruption, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from tests.builders import make_archive, line, make_report, write_tables, make_zip_bytes

PLACES = [
    "Spratly Islands",
    "Spratly Islands",
    "SPRATLY ISLANDS ",
    "Taiwan Strait",
    "Senkaku, East China Sea",
    "South China Sea",
    "Reed_Bank",
    "Off South China",
    'The "Outer" Bar, Natuna',
    "Récif (general)",
    "Inland",
    "",
    None,
]
URLS = [
    "https://www.one.example/world/patrol-convoy-{}",
    "HTTP://WWW.ONE.EXAMPLE:8080/second%20thomas-trawler-nets-{}.html",
    "https://two.example/nine-dash-patrol-{}?from=feed",
    "https://www.www.three.example/taiwan--strait+{}#top",
    "https://two.example/",
    "https://two.example?{}",
    "https://www./paracel{}",
    "http:///{}",
    "sea bulletin",
    "",
    None,
]
POSITIONS = [
    ("10.0", "114.0"),
    ("10.1", "114.1"),
    ("10.26", "114.26"),
    ("-0.01", "179.95"),
    ("0", "-179.95"),
    ("89.95", "10"),
    ("90", "-180"),
    (" 1e1 ", "+114."),
    ("91", "114"),
    ("10N", "114"),
    (None, "114"),
]
DIRTY_TEXT_VALUES = {
    "sqldate": [
        "20240230",
        "2024031",
        "20240301 ",
        "00000101",
        "+2024031",
        "20240301\n",
        "",
        None,
    ],
    "a1_country": ["chn", " CHN", "PHL", "CHN\n", "", None],
    "a2_country": ["CHN", "??", None],
    "event_code": ["---", "", None],
    "root_code": ["04", "12", "20", " 13", "19.0", "", None],
    "goldstein": [
        "x",
        "NaN",
        "-Infinity",
        "1e999",
        "-7,5",
        " -.5 ",
        "5d",
        "0x10",
        "\t3",
        "",
        None,
    ],
    "num_mentions": ["0", "2.9", "-2.9", "1e1", "many", "1,200", "٣", "", None],
}
DIRTY_STORED_VALUES = {
    "sqldate": ["2019031", "20190230", "20240301", "20181105", "15000101", "23000101"],
    "a1_country": ["XYZ", "CHN", ""],
    "event_code": ["", None],
    "root_code": ["20", " 13", "13"],
    "goldstein": [math.nan, math.inf, None, None, 4.5],
    "num_mentions": [None, 0],
}


def _random_report(
    rng: random.Random, file_date: date, dirty_values: dict, **measures: object
) -> dict:
    actors = ["CHN", rng.choice(["PHL", "PHL", "TWN", "USA", "FRA"])]
    rng.shuffle(actors)
    lat, long = rng.choice(POSITIONS)
    url = rng.choice(URLS)
    event_date = file_date - timedelta(
        rng.choice([0, 0, 0, 0, 1, 7, 8, 30, 31, 60, 61, -1])
    )
    fields = make_report(
        file_date,
        sqldate=f"{event_date:%Y%m%d}",
        a1_country=actors[0],
        a2_country=actors[1],
        root_code=rng.choice(["13", "17", "19", "19"]),
        action_geo=rng.choice(PLACES),
        action_lat=lat,
        action_long=long,
        source_url=url and url.format(rng.randrange(150)),
        **measures,
    )
    return fields | {
        name: rng.choice(dirty_values[name])
        for name in dirty_values
        if rng.random() < 0.08
    }


def _random_text_report(rng: random.Random, file_date: date) -> dict:
    score = f"{rng.uniform(-10, -1):.3f}"
    mentions = str(rng.randint(1, 9))
    return _random_report(
        rng, file_date, DIRTY_TEXT_VALUES, goldstein=score, num_mentions=mentions
    )


def _random_dirty_line(rng: random.Random, file_date: date) -> str:
    fields = _random_text_report(rng, file_date)
    if rng.random() < 0.2:
        fields["action_geo"] = rng.choice(
            ['"Spratly\t""Bar"""', '"NA"', '""', "#N/A N/A", " NA"]
        )
    text = line(fields).replace("\n", "")
    return rng.choice(
        [text] * 8 + [f"{text}\r", f"{text}\t", text[:40], "", "  \r", "\t"]
    )


def _random_clustered_days(
    rng: random.Random, start_date: date, end_date: date, n_clusters: int
) -> list[date]:
    starts = [
        start_date + timedelta(rng.randrange((end_date - start_date).days - 8))
        for _ in range(n_clusters)
    ]
    return [start + timedelta(offset) for start in starts for offset in (0, 0, 0, 1, 8)]


def _assign_random_ids(
    rng: random.Random, id_column: str, rows: list[dict]
) -> list[dict]:
    base_ids = rng.sample(range(-len(rows), 3 * len(rows)), len(rows))
    return [row | {id_column: base_id * 2**33} for row, base_id in zip(rows, base_ids)]


def _generate_archives(rng: random.Random) -> list[dict]:
    days = [
        date(2023, 12, 30) + timedelta(offset) for offset in range(41) if offset != 9
    ]
    rows = [
        make_archive("2024-01-12", content=b"<html>"),
        make_archive("2024-02-05", content=None),
    ]
    for file_date in days + days[::3]:
        text = "\n".join(
            _random_dirty_line(rng, file_date) for _ in range(rng.randrange(25))
        )
        content = rng.choice(
            [make_zip_bytes(text)] * 6
            + [make_zip_bytes(text)[:-30], make_zip_bytes(text, "other"), b""]
        )
        rows.append(make_archive(file_date, content=content))
    return _assign_random_ids(rng, "archive_id", rows)


def _generate_ledger(rng: random.Random) -> list[dict]:
    all_days = (date(2019, 1, 1) + timedelta(offset) for offset in range(1826))
    days = [
        file_date
        for file_date in all_days
        if f"{file_date:%Y%m}" != "202005" and rng.random() < 0.99
    ]
    rows = [
        {
            "file_date": file_date,
            "total_events": rng.choice([0, *rng.sample(range(900, 1100), 20)]),
            "status": rng.choice(
                ["ok"] * 30 + ["missing", "OK", " ok", 'said "no", twice']
            ),
        }
        for file_date in days + days[::20]
    ]
    return _assign_random_ids(rng, "entry_seq", rows)


def _generate_profiles() -> list[tuple]:
    severities = [
        (None, 9.0),
        ("13", None),
        ("13", 5.0),
        None,
        ("19", 4.0),
        ("19", 7.0),
    ]
    keywords = [None, "RÉCIF (", "SPRATLY", "spratly", "t.iwan"]
    return [
        (
            1,
            "CHN",
            ["PHL", None, "PHL"],
            keywords,
            ["19", None, "19", "13"],
            severities,
            60,
            2024,
        ),
        (2, "CHN", ["CHN"], [""], ["17", "20"], [], 0, 1999),
        (
            3,
            "PHL",
            ["CHN"],
            ["china sea", "strait"],
            ["13", "17", "19"],
            severities,
            365,
            2025,
        ),
        (4, "CHN", [], ["spratly"], ["19"], [], 60, 2024),
        (5, "CHN", ["PHL"], [], ["19"], [], 60, 2024),
        (6, "CHN", ["PHL"], ["spratly"], [], [], -1, 2024),
    ]


def write_dirty_tables(folder: object, seed: int = 1) -> str:
    rng = random.Random(seed)
    leftover_days = [date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 8)] * 2
    feed_days = _random_clustered_days(rng, date(2023, 12, 1), date(2025, 12, 20), 30)
    feed_days += [
        date(2024, 1, 1),
        date(2020, 5, 5),
        date(2025, 12, 29),
        date(2025, 12, 31),
    ]
    store_days = (
        _random_clustered_days(rng, date(2019, 1, 1), date(2023, 12, 31), 35)
        + leftover_days
    )

    feed_rows = [_random_text_report(rng, rng.choice(feed_days)) for _ in range(3000)]
    feed_rows = _assign_random_ids(rng, "row_seq", feed_rows + feed_rows[:200])
    store_rows = [
        _random_report(
            rng,
            file_date,
            DIRTY_STORED_VALUES,
            goldstein=rng.uniform(-10, -1),
            num_mentions=index % 7,
        )
        for index, file_date in enumerate(rng.choices(store_days, k=3000))
    ]
    name_templates = ["{:%Y%m%d}.export.CSV"] * 20 + [
        "{:%Y%m%d}.export.csv",
        "20240230.export.CSV",
        "",
    ]
    lines = [
        (
            index,
            rng.choice(name_templates).format(file_date),
            _random_dirty_line(rng, file_date),
        )
        for index, file_date in enumerate(rng.choices(feed_days, k=800))
    ]
    date_bounds = [
        None,
        date(2018, 1, 1),
        date(2019, 1, 2),
        date(2021, 6, 1),
        date(2030, 1, 1),
    ]
    view_requests = [
        (index, date(2024, 1, index % 31 + 1), *rng.choices(date_bounds, k=2))
        + tuple(rng.choices([0.0, 0.0, 0.35, 1.0], k=3))
        for index in range(60)
    ]
    labelled_ids = [row["row_seq"] for row in feed_rows[:900]] + [1]
    labels = [
        (rng.choice(labelled_ids), rng.choice("ab"), rng.random() < 0.4)
        for _ in range(1800)
    ]
    return write_tables(
        folder,
        feed_reports=feed_rows,
        feed_lines=lines + lines[::9],
        feed_archives=_generate_archives(rng),
        event_store=_assign_random_ids(rng, "row_seq", store_rows + store_rows[:200]),
        day_ledger=_generate_ledger(rng),
        view_requests=view_requests,
        watch_profiles=_generate_profiles(),
        relevance_labels=labels,
    )
