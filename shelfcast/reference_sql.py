"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

Each file is in a ``sql`` directory next to its query's module. The SQL follows the definitions as directly as possible
without regard for scalability, so the tests use it to verify the Spark plans. A file can declare dependencies on other
files with ``-- uses: a, b`` on its first line. Files whose names begin with an underscore are shared CTEs.
"""

from __future__ import annotations

from importlib.resources import files

_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("plans", "jobs", "streaming")
    for file in (files("shelfcast") / package / "sql").iterdir()
}
_USES_DIRECTIVE = "-- uses:"


def list_reference_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(name for name in _FILES if not name.startswith("_"))


def _collect_sql_steps(name: str, ctes: dict[str, str]) -> dict[str, str]:
    """Recursively add a file's SQL to ``ctes``, dependencies first."""
    if name not in ctes:
        sql = _FILES[name].read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                _collect_sql_steps(dependency.strip(), ctes)
        ctes[name] = sql
    return ctes


def reference_sql(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _collect_sql_steps(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
