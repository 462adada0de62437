"""Reference DuckDB SQL for the queries, which the tests use to compute expected results.

Each statement lives in a ``sql`` folder next to its query and can reference any other by name, like a view.
A ``-- Raw tables: prefix_*`` directive substitutes the statements with that prefix for the raw tables.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_RAW_TABLES_PREFIX_PATTERN = re.compile(r"^-- Raw tables: (\w+)\*$", re.MULTILINE)


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def statement(name: str) -> str:
    """Build a self-contained statement over the raw tables, with all dependencies inlined as CTEs."""
    sql_by_name = definitions()
    if prefix_match := _RAW_TABLES_PREFIX_PATTERN.search(sql_by_name[name]):
        table_overrides = {
            view.removeprefix(prefix_match[1]): view
            for view in sql_by_name
            if view.startswith(prefix_match[1])
        }
        sql_by_name = sql_by_name | {
            table: f"SELECT * FROM {view}" for table, view in table_overrides.items()
        }
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = [
            relation
            for relation in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
            if relation in sql_by_name
        ]
        pending += [
            relation
            for relation in dependencies[current]
            if relation not in dependencies
        ]
    ctes = ",\n".join(
        f"{view} AS (\n{sql_by_name[view]}\n)"
        for view in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
