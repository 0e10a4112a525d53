"""Values on plain but awkward input: total losses, constant returns, equal vectors, deep lookbacks."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pitfolio.operators import analytics, calendar, features, selection, timeseries
from pitfolio.plans import backtest, jobs
from pitfolio.plans.panel import load_panel


def test_a_total_loss_in_the_first_month_has_no_drawdown_after_it(spark):
    rows = spark.createDataFrame([(1, 1, -1.0), (1, 2, 0.5), (2, 1, 0.0), (2, 2, -0.5)], "permno long, date int, ret double")
    found = {r["permno"]: (r["max_drawdown"], r["final_wealth"]) for r in analytics.asset_drawdowns(rows).collect()}
    assert found == {1: (0.0, 0.0), 2: (-0.5, 0.5)}
    curve = timeseries.drawdown_curves(spark.createDataFrame([("a", 1, 0.0)], "series string, date int, wealth double"))
    assert curve.first()["drawdown"] == 0.0


def test_constant_returns_have_zero_volatility_and_no_sharpe(spark):
    months = [(1, a, lag, 0.3) for a in (1, 2, 3) for lag in (1, 2, 3)]
    lookback = spark.createDataFrame(months, "buy_date int, permno long, lag int, ret double")
    ranked = spark.createDataFrame(
        [(1, a, 1, 7, 0.3, [0.3] * 3) for a in (1, 2, 3)],
        "buy_date int, permno long, rank int, mask long, mean_ret double, rets array<double>",
    )
    row = selection.portfolio_sharpe(ranked, lookback, 1).first()
    assert (row["assets"], row["vol"], row["sharpe"]) == (3, 0.0, None)
    assert selection.greedy_depth_of(ranked).first()["sharpe"] is None


def test_equal_vectors_have_no_components(spark):
    points = spark.createDataFrame([(1, [0.1, 0.7])] * 3 + [(2, [0.1, 0.7]), (2, [0.3, 0.7])], "buy_date int, features array<double>")
    fits = {r["buy_date"]: r["components"] for r in features.pca_fit(points, 2).collect()}
    assert fits[1] is None and fits[2] is not None


def test_lookback_longer_than_the_month_mask_is_an_error(spark):
    months = spark.range(100).select(F.col("id").cast("int").alias("idx"), F.expr("add_months(date'2000-01-31', cast(id as int))").alias("date"))
    buys = months.filter("idx = 90").select("idx", F.col("date").alias("buy_date"))
    assert calendar.lookback_dates(months, buys, 63).count() == 63
    with pytest.raises(Exception, match="at most 63 months"):
        calendar.lookback_dates(months, buys, 64).collect()


def test_every_rebalance_date_has_a_component_row(spark):
    folder = data_dir("sf0.01")
    buys = backtest.schedule(load_panel(spark, folder), jobs.CLUSTER_N, 1, jobs.CLUSTER_F)
    found = {r["buy_date"]: r["components"] for r in jobs.pca_by_date(spark, folder).collect()}
    assert sorted(found) == sorted(r["buy_date"] for r in buys.collect())


def test_two_folders_cleaned_in_turn_stay_readable(spark):
    first = jobs.clean_prices(spark, data_dir("sf0.001"))
    rows = first.count()
    jobs.clean_prices(spark, data_dir("odd"))
    assert first.select(F.sum("ret"), F.count("*")).first()[1] == rows
    assert jobs.clean_prices(spark, data_dir("sf0.001")).count() == rows
