"""Reference DuckDB SQL queries that the tests use to validate each job's output.

Each query is stored next to its job as `<name>.sql`. A query declares its dependencies on the first
line as `-- uses: a, b` and references them as tables.
"""

import re
from functools import cache
from pathlib import Path


def has_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _find_sql_files()


def job_sql(name: str) -> str:
    """Build a self-contained query for `name` that reads from views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})"
        for cte_name, query in sql_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def sql_steps(name: str) -> dict[str, str]:
    """Return the query for `name` and its transitive dependencies, in topological order."""
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.*)", query)
    statements: dict[str, str] = {}
    for dependency in uses_match[1].split(", ") if uses_match else ():
        statements |= sql_steps(dependency)
    return statements | {name: query}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
