"""Reference DuckDB SQL used to independently verify query results.

``<query>.sql`` is stored next to the query's code. A first line of ``-- uses: a, b`` declares
dependencies on other statements, such as those in ``shared/``, which it can read as tables.
"""

from __future__ import annotations

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def list_sql_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def build_expected_sql(name: str) -> str:
    """Build a self-contained SQL statement with all of its dependencies inlined as CTEs."""
    files, statements = list_sql_files(), {}

    def add_with_dependencies(statement_name: str) -> None:
        sql = files[statement_name].read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            dependencies, _, sql = sql.removeprefix(_DEPENDENCY_PREFIX).partition("\n")
            for dependency in dependencies.split(","):
                add_with_dependencies(dependency.strip())
        statements.setdefault(statement_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
