"""DuckDB reference SQL for independently validating the results of some corpus queries."""

from pathlib import Path


def expected_sql(query_name: str) -> str:
    """Load the reference SQL for the named query function. It reads a ``documents`` table."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
