"""Allocation rules written in pandas: same weights as their DataFrame form, and clear errors."""

import pandas as pd
import pytest
from conftest import data_dir
from frames import assert_same_rows

from pitfolio.operators.pit import whole_rows
from pitfolio.plans import backtest, jobs
from pitfolio.plans.panel import load_panel


@pytest.fixture(scope="module")
def panel(spark):
    return load_panel(spark, data_dir("odd"), backfill=True)


def test_long_lookbacks_do_not_copy_whole_rows_for_every_date(panel):
    buys = backtest.schedule(panel, 12)
    rows = whole_rows(panel.prices, backtest.date_map(panel, buys, 12), backtest.eligible(panel, buys, 12))
    assert 0 < rows.count() <= 5 * panel.prices.count()
    assert rows.selectExpr("max(size(buy_dates))").first()[0] == 4


def test_rules_are_backtested_side_by_side(spark):
    found = jobs.user_rule_backtest(spark, data_dir("odd")).toPandas()
    market = backtest.equal_weight_returns(load_panel(spark, data_dir("odd"), backfill=True)).toPandas()
    own = found[found["rule"] == "entire_market"]
    assert_same_rows(own[["date", "ret", "wealth", "drawdown"]].reset_index(drop=True), market)
    calm = found[found["rule"] == "low_volatility"]
    assert len(calm) == len(own) - 11 and (calm["positions"] > 0).all()
