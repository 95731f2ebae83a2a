"""Every job that has a SQL statement of its result agrees with it, computed by DuckDB."""

import pytest
from compare import assert_same
from conftest import DATA_DIR

from ledgerline.plans import find_job, result_sql, result_sql_names


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", result_sql_names())
def test_job_matches_result_sql(spark, name, data):
    source = str(DATA_DIR / data)
    df = find_job(name)(spark, source)
    assert_same(df, source, result_sql(name))
