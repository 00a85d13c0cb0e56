"""Reference SQL queries for validating job results against an independent engine.

Each package has a ``sql`` directory of DuckDB queries over the input tables. A query can declare
dependencies on its first line with ``-- uses: a, b as c`` and read their results as tables.
Generated surrogate keys cannot be reproduced in SQL, so the queries omit those columns.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_expected_sql(name: str) -> str:
    """Load the query in ``<name>.sql``, inlining its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_query(query_name: str) -> str:
        sql = _files()[query_name].read_text(encoding="utf-8")
        if not sql.startswith(_USES_DIRECTIVE):
            return sql
        directive, _, query = sql.partition("\n")
        for dependency in directive.removeprefix(_USES_DIRECTIVE).split(","):
            dependency_name, _, alias = dependency.strip().partition(" as ")
            ctes.setdefault(alias or dependency_name, resolve_query(dependency_name))
        return query

    query = resolve_query(name)
    if not ctes:
        return query
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
