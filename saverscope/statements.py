"""Reference SQL implementations of the queries, which the tests run in DuckDB.

Each statement lives in a `sql` directory next to the code it describes and is written for clarity
rather than scale. Statements declare dependencies in `-- uses:` lines, where `a as b` substitutes
statement `a` for input table `b` in all subsequent statements.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all reference SQL statements."""
    return set(_load_sql_files())


def build_sql_query(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies inlined as CTEs."""
    query = f"SELECT * FROM {name}"
    for reference in reversed(_resolve_dependencies(name)):
        statement, _, alias = reference.partition(" as ")
        query = f"WITH {alias or statement} AS (\n{_load_sql_files()[statement]})\nSELECT * FROM ({query})"
    return query


def _resolve_dependencies(reference: str) -> list[str]:
    sql = _load_sql_files()[reference.partition(" as ")[0]]
    direct_deps = [
        dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(ref for dep in direct_deps for ref in _resolve_dependencies(dep)),
                reference,
            ]
        )
    )


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("**/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
