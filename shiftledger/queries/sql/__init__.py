"""Reference implementations of the queries in DuckDB SQL over the input tables, not optimized for scale.

A SQL file can reference any other file by name as if it were a table.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for table_name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if (
            table_name not in resolved
            and files(__name__).joinpath(f"{table_name}.sql").is_file()
        ):
            _resolve_dependencies(table_name, resolved)
    resolved[name] = sql
    return resolved


def build_standalone_sql(name: str) -> str:
    """Build a self-contained statement for the named SQL file, inlining its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
