"""Each job's Spark result equals the SQL statement of what it returns."""

import pytest
from conftest import data_dir, duck_for
from frames import assert_same_rows

from pitfolio.plans import jobs
from pitfolio.plans.duckdb_sql import SQL_BY_JOB

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL_BY_JOB))
def test_job_matches_sql(spark, name, folder):
    d = data_dir(folder)
    actual = getattr(jobs, name)(spark, d).toPandas()
    expected = duck_for(d).sql(SQL_BY_JOB[name]).df()
    expected = expected[list(actual.columns)]
    assert_same_rows(actual, expected)
    spark.catalog.clearCache()
