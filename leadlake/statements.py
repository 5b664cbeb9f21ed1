"""Reference SQL for the queries, written for DuckDB.

Each query that can be expressed in SQL has a ``.sql`` file next to it. These files favour clarity
over performance, and the tests compare the Spark results against them. A ``{{name}}`` placeholder
expands to the statement of that name as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_SUBQUERY_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return name in _find_sql_files()


def render_statement(name: str) -> str:
    """Return the named SQL statement with all subquery placeholders recursively expanded."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _SUBQUERY_PATTERN.sub(lambda match: f"(\n{render_statement(match[1])})", sql)
