"""Check that every query with a reference SQL definition returns the same result as that SQL."""

import pytest

from feedloom.catalog import QUERIES
from feedloom.definitions import sql_for
from tests.helpers import assert_same_rows, physical_plan, sql_table


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if sql_for(query)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = sql_table(data_dir, sql_for(QUERIES[name]))

    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert operator not in physical_plan(result_df)
