"""Reference SQL definitions of the queries, in DuckDB's dialect.

They favour readability over performance, and the tests check each query against its definition.
Each definition is in the `sql` folder next to the code it describes. `{{name}}` includes another
definition in parentheses, and `{{name old=new}}` includes it with a whole-word substitution.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)([^{}]*)\}\}")
_COMMENT_PATTERN = re.compile(r"^--.*\n", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str, /, **replacements: str) -> str:
    """Load the named SQL definition and expand its includes. Table names match the input files."""
    sql = _INCLUDE_PATTERN.sub(
        _expand_include,
        _COMMENT_PATTERN.sub("", _SQL_FILES[name].read_text(encoding="utf-8")),
    )
    return re.sub(r"\w+", lambda word: replacements.get(word[0], word[0]), sql).strip()


def _expand_include(match: re.Match) -> str:
    replacements = dict(pair.split("=") for pair in match[2].split())
    return f"({load_sql_definition(match[1], **replacements)})"
