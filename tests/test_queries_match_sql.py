"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from linework.plans import runs
from linework.plans.sql import reference_sql

from tests.compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale)
    df = getattr(runs, name)(spark, tables_dir)
    assert_same(df, SQL[name], tables_dir)
