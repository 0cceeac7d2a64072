"""Reference queries for the entry points, written in plain DuckDB SQL and not tuned for scale.

Each file is named after its entry point and references the input tables by name. It may also
reference the CTEs in shared/ as tables. Tests compare the Spark output against these queries.
For results that are not fully deterministic, such as model or sketch output, the SQL covers
only the deterministic part.
"""

import re
from functools import cache
from importlib.resources import files


def list_sql_queries() -> list[str]:
    """Return the names of entry points whose full result has a reference query."""
    return sorted(_read_sql_files(""))


def build_statement(name: str) -> str:
    """Build the complete SQL statement for an entry point."""
    return prepend_ctes(_read_sql_files("")[name])


def prepend_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query depends on, directly or transitively."""
    shared_sql, ctes = _read_sql_files("shared"), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in shared_sql and name not in ctes:
                collect_dependencies(shared_sql[name])
                ctes[name] = f"{name} AS (\n{shared_sql[name]})"

    collect_dependencies(query)
    definitions = ",\n".join(ctes.values())
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if ctes else query


@cache
def _read_sql_files(directory: str) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__package__).joinpath(directory).iterdir()
        if file.name.endswith(".sql")
    }
