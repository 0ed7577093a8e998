"""DuckDB reference queries for testing job output.

Each job has a `<job>.sql` file next to its code that computes the expected result as simply as
possible, without regard for scale. It expects the input tables as views of the same name. A
`-- uses: a, b` directive includes other SQL files as common table expressions (CTEs). A
`-- reads: table = c` directive replaces that table with the output of file c, in both the job's
query and its dependencies.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_query(name: str) -> bool:
    return name in _SQL_FILES


def build_query(name: str) -> str:
    """Build a self-contained query with its dependencies and table overrides included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _parse_directive(cte_name, "uses"):
            add_cte(dependency)
        ctes.setdefault(cte_name, _read_sql(cte_name))

    add_cte(name)
    query = f"WITH RECURSIVE\n{_format_ctes(ctes)}\nSELECT * FROM {name}"
    if table_overrides := dict(
        entry.split(" = ") for entry in _parse_directive(name, "reads")
    ):
        override_ctes = _format_ctes(
            {cte_name: build_query(cte_name) for cte_name in table_overrides.values()}
        )
        alias_ctes = _format_ctes(
            {table: f"FROM {cte_name}" for table, cte_name in table_overrides.items()}
        )
        return f"WITH {override_ctes}\nFROM (WITH {alias_ctes}\nFROM ({query}))"
    return query


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _parse_directive(name: str, directive: str) -> list[str]:
    return [
        entry
        for line in re.findall(f"(?m)^-- {directive}: (.*)", _read_sql(name))
        for entry in line.split(", ")
    ]


def _format_ctes(queries: dict[str, str]) -> str:
    return ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in queries.items()
    )
