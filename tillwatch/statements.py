"""Reference SQL statements for the queries, in DuckDB's dialect.

``NAME.sql`` is stored next to the code of the query with that name and defines its result as
simply as possible, with no regard for scale. The tests compare each query with its statement.
Inside a statement, ``${other}`` expands to ``other.sql`` as a subquery.
"""

import functools
import re
from pathlib import Path


def has_statement(name: str) -> bool:
    return name in _files()


def load_statement(name: str) -> str:
    """Load a statement with its placeholders expanded. It queries views named after the tables."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)


@functools.cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
