"""Backtest and selection jobs against their SQL on the larger tables, where the calendar spans every month."""

import pytest
from conftest import data_dir, duck_for
from frames import assert_same_rows

from pitfolio.plans import jobs
from pitfolio.plans.duckdb_sql import SQL_BY_JOB

NAMES = [
    "equal_weight_backtest",
    "match_universe",
    "momentum",
    "top_n_per_cluster",
    "return_metrics",
    "market_beta",
    "rolling_sharpe",
    "drawdown_curves",
    "clean_ratios",
    "momentum_deciles",
    "long_short_spread",
    "portfolio_sharpe",
    "rolling_asset_beta",
    "weight_validation",
    "ratio_return_correlation",
]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_full_calendar(spark, name):
    d = data_dir("sf0.1")
    actual = getattr(jobs, name)(spark, d).toPandas()
    expected = duck_for(d).sql(SQL_BY_JOB[name]).df()
    expected = expected[list(actual.columns)]
    assert_same_rows(actual, expected)
    spark.catalog.clearCache()
