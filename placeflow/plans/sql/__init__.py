"""DuckDB SQL reference queries for the plans' outputs, run over views named after the input tables.

The queries are meant for validation and are not designed to scale. A ``-- uses: a, b`` header on the
first line lists the other SQL files that a query depends on.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``NAME.sql`` as a self-contained statement that includes its dependencies."""
    return prepend_ctes(_read_sql_file(name))


def prepend_ctes(query: str) -> str:
    """Prepend the query's dependencies as common table expressions."""
    ctes = [
        f"{name} AS (\n{load_statement(name)})" for name in _parse_dependencies(query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _parse_dependencies(query: str) -> list[str]:
    match = re.match(r"\s*-- uses: (.*)", query)
    return match[1].split(", ") if match else []
