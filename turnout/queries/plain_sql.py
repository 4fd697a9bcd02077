"""Reference implementations of the queries in plain DuckDB SQL, used as an independent test oracle.

Each ``.sql`` file contains one SELECT that references source tables and other files by name. A
``-- with A as B`` directive replaces references to file B with file A throughout a statement, and ``{A}``
inlines file A as a subquery that is unaffected by the enclosing statement's directives. The SQL is
deliberately naive, with self-joins where Spark uses window functions. It hardcodes the default settings
and assumes no null patient IDs, which the library treats as one additional patient.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_TABLE_OVERRIDE_PATTERN = re.compile(r"^-- with (\w+) as (\w+)$", re.MULTILINE)
_SUBQUERY_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


def _build_statement(name: str, sql_by_name: dict[str, str]) -> str:
    bodies, ctes = dict(sql_by_name), {}

    def add_cte(cte_name: str) -> None:
        for replacement, original in _TABLE_OVERRIDE_PATTERN.findall(bodies[cte_name]):
            bodies[original] = f"SELECT * FROM {replacement}"
        for dependency in _TABLE_REFERENCE_PATTERN.findall(bodies[cte_name]):
            if dependency in bodies and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{bodies[cte_name]}\n)"

    add_cte(name)
    statement = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
    return _SUBQUERY_PLACEHOLDER_PATTERN.sub(
        lambda match: f"({_build_statement(match[1], sql_by_name)})", statement
    )


def load_statements(*folders: Path) -> dict[str, str]:
    """Load each SQL file as a complete statement, with its dependencies included as CTEs."""
    sql_by_name = {
        path.stem: path.read_text().strip()
        for folder in folders
        for path in sorted(folder.rglob("*.sql"))
    }
    return {name: _build_statement(name, sql_by_name) for name in sql_by_name}
