"""Check that every named query with a reference SQL file matches that SQL's result in DuckDB."""

from pathlib import Path

import pytest

from ratemill import plans
from ratemill.plans.catalog import named_queries
from tests.helpers import assert_same_rows, run_reference_sql

STATEMENTS = {file.stem for file in Path(plans.__file__).parent.glob("*/*.sql")}


@pytest.mark.parametrize("name", sorted(STATEMENTS & named_queries().keys()))
def test_query_matches_reference_sql(spark, name, data_dir):
    actual = named_queries()[name](spark, data_dir)
    expected = run_reference_sql(name, data_dir)
    assert actual.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
