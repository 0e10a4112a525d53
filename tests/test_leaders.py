"""Leaders of many settings chosen together, against the plans for one setting.  All values are made up for the tests."""

import random

from panels import write_raw
from pyspark.sql import functions as F

from pitfolio.operators import portfolio
from pitfolio.plans import backtest, tuning
from pitfolio.plans.panel import load_panel


def _panel(spark):
    rng = random.Random(8)
    months = [(2015 + i // 12, i % 12 + 1) for i in range(14)]
    keys = [(p, y, m) for p in range(1, 31) for y, m in months if rng.random() > 0.03]
    prices = [(p, y, m, "C" if rng.random() < 0.04 else f"{rng.gauss(0.01, 0.08):.4f}", p % 4) for p, y, m in keys]
    return load_panel(spark, write_raw(prices, [(p, y, m, rng.uniform(0.1, 3)) for p, y, m in keys]))


def _weights(df) -> dict:
    return {(r.buy_date, r.permno): round(r.weight, 12) for r in df.collect()}


def test_an_asset_stands_once_per_date_whatever_the_lookbacks(spark):
    assets = tuning.longest_lookbacks(_panel(spark), 4)
    assert assets.count() == assets.select("buy_date", "permno").distinct().count() > 0
    assert {r[0] for r in assets.select(F.size("rets")).distinct().collect()} == {1, 2, 3, 4}


def test_sector_leaders_of_all_lookbacks_equal_single_plans(spark):
    panel = _panel(spark)
    assets = tuning.longest_lookbacks(panel, 4)
    runs = panel.calendar.select(F.col("date").alias("buy_date"), F.explode(F.array(F.lit(2), F.lit(4))).alias("n"))
    found = tuning.leader_weights(assets, runs).checkpoint()
    for n in (2, 4):
        assert _weights(found.filter(F.col("n") == n)) == _weights(backtest.sector_momentum(panel, n)[2])


def _no_positions(*args):
    raise AssertionError("a search makes no row per position")


def _earned(rets) -> dict:
    return {r.date: round(r.ret, 12) for r in rets.collect()}


def test_searches_add_up_returns_without_rows_per_position(spark, monkeypatch):
    panel = _panel(spark)
    trials = spark.createDataFrame([(1, 2, 3, 0.5, 4), (2, 4, 1, 0.9, 2)], "trial_id int, n int, f int, v double, k int")
    sectors = {t.trial_id: _earned(backtest.sector_momentum_returns(panel, t.n, 1, t.f)) for t in trials.collect()}
    clusters = {t.trial_id: _earned(backtest.cluster_momentum_returns(panel, t.n, t.f, t.v, t.k)) for t in trials.collect()}
    monkeypatch.setattr(portfolio, "position_months", _no_positions)
    by_sector = tuning.sector_sweep_returns(panel, trials).join(trials, ["n", "f"]).checkpoint()
    by_cluster = tuning.cluster_sweep_returns(panel, trials).checkpoint()
    for trial in (1, 2):
        assert _earned(by_sector.filter(F.col("trial_id") == trial)) == sectors[trial]
        assert _earned(by_cluster.filter(F.col("trial_id") == trial)) == clusters[trial]
