"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each file in ``sql/`` references the input tables by name and declares any dependencies on other
files in a ``-- uses:`` line. A ``{{name}}`` placeholder expands to another file's full statement,
so that it can be applied to redefined inputs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_sql_definition(name: str) -> str:
    """Load the named SQL file as a single statement, with all its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _add_cte(name, ctes)
    cte_clauses = (
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return "WITH " + ",\n".join(cte_clauses) + f"\nSELECT * FROM {name}"


def _add_cte(name: str, ctes: dict[str, str]) -> None:
    sql = (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            _add_cte(dependency, ctes)
    ctes.setdefault(
        name, re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql_definition(match[1]), sql)
    )
