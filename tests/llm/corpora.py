"""Small test corpora. All texts, ids and credentials in these tests are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES_BY_LANG = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung ber ach keit pf tz ü ö ä ß".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ща".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "12 34 ... !!",
    "Ünï ÇÖDÉ joined too 日本語 𠜎🙂 \x00 nul \x1c \x85",
    "line\nline\n\n \n \nline\r\nline",
    "x" * 5000,
    "ab " * 700,
]


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANG[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(text, *positions):
    """Return the text with the words at the given positions replaced."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"changed{position}x{len(positions)}"
    return " ".join(words)


def make_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) rows."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def edge_case_rows():
    """Return rows with edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    duplicate_row = (100, generate_text(100, 60))
    rows = [
        duplicate_row,
        duplicate_row,
        (100, generate_text(101, 60)),
        (None, generate_text(102, 60)),
        (None, None),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), (-5, generate_text(103, 30_000)), *rows]


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with the operators' output and internal columns."""
    internal_columns = "row serial size digest document payload target row_no length draw group".split()
    extra_columns = sorted({*internal_columns, *names, "odd.name"})
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_columns))


def read_input_rows(data_dir, table="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return sorted(zip(*arrow_table.to_pydict().values()))
