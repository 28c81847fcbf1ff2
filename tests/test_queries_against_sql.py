"""Test that queries with reference SQL match its results on sample and edge-case tables."""

import pytest

from quarterbook.plans.expected import list_sql_files
from tests.compare import find_plan_paths_to_root

QUERIES_WITH_SQL = [
    pytest.param(name, marks=pytest.mark.query(name))
    for name, path in list_sql_files().items()
    if path.parent.name != "shared"
]


def test_plans_avoid_cartesian_products_nested_loop_joins_and_row_udfs(module_plans):
    assert not find_plan_paths_to_root(
        module_plans, r"\w*(Cartesian|NestedLoop|BatchEvalPython)"
    )
