"""Helpers for comparing query results with expected rows, ignoring row order."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quarterbook.plans.expected import build_expected_sql


def collect_rows(df: DataFrame) -> list[tuple]:
    return [_to_nested_tuple(row) for row in df.collect()]


def assert_rows(actual: DataFrame | pa.Table | Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets. Only floats are compared with a tolerance."""
    actual = actual.to_pylist() if isinstance(actual, pa.Table) else actual
    actual = (
        collect_rows(actual)
        if isinstance(actual, DataFrame)
        else map(_to_nested_tuple, actual)
    )
    actual_counts = Counter(actual)
    expected_counts = Counter(map(_to_nested_tuple, expected))
    unexpected = sorted((actual_counts - expected_counts).elements(), key=_row_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_row_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for left, right in zip(unexpected, missing):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"


def run_sql(query_name: str, data_dir: str, **table_overrides: pa.Table) -> pa.Table:
    """Run a query's reference SQL in DuckDB over ``data_dir``, with optional table overrides."""
    statement = build_expected_sql(query_name)
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if f" {path.stem}" in statement:
                connection.register(
                    path.stem, table_overrides.get(path.stem, pq.read_table(path))
                )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that column names, types and rows match the reference SQL run on the same tables."""
    expected = run_sql(query_name, data_dir)
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.num_fields or actual_field.type == expected_field.type
        ), f"{actual_field} != {expected_field}"
    assert_rows(actual.to_pylist(), expected.to_pylist())


def find_plan_paths_to_root(plans: Iterable[str], node_pattern: str) -> list[list[str]]:
    """Return the path from each plan node matching ``node_pattern`` up to the root, inclusive."""
    paths = []
    for plan in plans:
        nodes_by_depth: dict[int, str] = {}
        for line in plan.splitlines():
            node = re.sub(r"^[ :+-]*(\*\(\d+\) )?", "", line)
            depth = len(line) - len(line.lstrip(" :+-"))
            nodes_by_depth = {
                level: parent
                for level, parent in nodes_by_depth.items()
                if level < depth
            } | {depth: node}
            if re.match(node_pattern, node):
                paths.append(list(nodes_by_depth.values())[::-1])
    return paths


def _to_nested_tuple(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuple, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
