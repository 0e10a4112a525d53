"""Studies of the built-in strategies against runs of their own on small made-up panels."""

import datetime
import os
import random

import pandas as pd
import pytest
from panels import write_raw
from pyspark.sql import functions as F

from pitfolio.operators import cleaning
from pitfolio.plans import backtest, studies
from pitfolio.plans.panel import load_panel


@pytest.fixture(scope="module")
def panel(spark):
    """Two years of made-up returns, a third of them restated or loaded months late."""
    rng = random.Random(8)
    months = [(y, m) for y in (2016, 2017) for m in range(1, 13)]
    prices = [(p, y, m, f"{rng.gauss(0.01, 0.08):.4f}", p % 3) for p in range(1, 13) for y, m in months]
    folder = write_raw(prices, [(p, y, m, rng.uniform(0.1, 3)) for p in range(1, 13) for y, m in months])
    path = os.path.join(folder, "raw_prices.parquet")
    rows = pd.read_parquet(path)
    later = rows.sample(frac=0.2, random_state=1).assign(ret="0.3", loaded_at=lambda r: r.loaded_at + pd.Timedelta(days=70))
    rows.loc[rows.sample(frac=0.1, random_state=2).index, "loaded_at"] += pd.Timedelta(days=50)
    pd.concat([rows, later]).astype({"loaded_at": "datetime64[us]"}).to_parquet(path, index=False)
    return load_panel(spark, folder)


def test_known_assets_equal_a_panel_that_ends_on_the_buy_date(panel):
    buys = backtest.schedule(panel, 3)
    cols = ["permno", "rets", "sic2"]
    known = studies.known_universe(panel, buys, 3).select("buy_date", *cols).toPandas()
    final = backtest.eligible(panel, buys, 3).count()
    assert 0 < len(known) < final
    for day in (datetime.date(2016, 8, 31), datetime.date(2017, 5, 31)):
        then = load_panel(panel.spark, panel.data_dir)
        loaded = panel.raw_prices.filter(F.col("loaded_at") < F.lit(str(day + datetime.timedelta(days=1))).cast("timestamp_ntz"))
        then.prices = cleaning.clean_returns(loaded)
        expected = backtest.eligible(then, buys.filter(F.col("buy_date") == day), 3).select(*cols).toPandas()
        order = lambda df: df[cols].sort_values("permno", ignore_index=True).map(lambda v: list(v) if hasattr(v, "__len__") else v)
        pd.testing.assert_frame_equal(order(known[known.buy_date == day]), order(expected))


def test_gap_is_the_difference_of_both_runs(panel):
    found = studies.as_known_backtest(panel).toPandas().sort_values("date", ignore_index=True)
    final = backtest.sector_momentum_returns(panel).toPandas().sort_values("date", ignore_index=True)
    assert found.final_ret.tolist() == pytest.approx(final.ret.tolist()) and found.final_wealth.tolist() == pytest.approx(final.wealth.tolist())
    assert found.gap.tolist() == pytest.approx((found.final_ret - found.known_ret).tolist()) and found.gap.abs().max() > 0


def test_orders_lead_from_the_last_but_one_portfolio_to_the_last(panel):
    _, weights = backtest.cluster_momentum(panel, 3, 4, 0.9, 3)
    held = weights.toPandas().pivot(index="permno", columns="buy_date", values="weight").fillna(0)
    old, new = sorted(held.columns)[-2:]
    held = held[(held[old] > 0) | (held[new] > 0)]
    rows = {r.permno: r for r in studies.rebalance_orders(panel, 3, 4, 0.9, 3).collect()}
    assert set(rows) == set(held.index) and {r.buy_date for r in rows.values()} == {new}
    for permno, r in rows.items():
        assert (r.old_weight, r.new_weight) == (pytest.approx(held[old][permno]), pytest.approx(held[new][permno]))
        assert (r.trade, r.ticker, r.comnam) == (pytest.approx(r.new_weight - r.old_weight), f"T{permno}", f"CO {permno}")


def test_leaving_out_a_ratio_changes_only_its_own_run(panel):
    rows = {r.left_out: r for r in studies.ratio_importance(panel, 3, 4, 0.9, 3).collect()}
    whole = backtest.cluster_momentum_returns(panel, 3, 4, 0.9, 3).toPandas().ret
    assert set(rows) == {"none", "sic2", *panel.kept} and {r.months for r in rows.values()} == {len(whole)}
    assert rows["none"].sharpe == pytest.approx(12**0.5 * whole.mean() / whole.std(), abs=6e-4) and rows["none"].change == 0
    # All ratios of a row are equal here, so leaving out one does what leaving out another does.
    assert len({round(rows[c].sharpe, 2) for c in panel.kept}) == 1


@pytest.mark.parametrize("block", [studies.POOL_BLOCK, 3])
def test_random_portfolios_hold_each_asset_equally_often(spark, monkeypatch, block):
    monkeypatch.setattr(studies, "POOL_BLOCK", block)
    day, n, held = datetime.date(2020, 1, 31), 8, 3
    # Asset i earns 1 in month i alone, so a month's return shows whether it is held.
    months = [datetime.date(2020, 2 + i, 28) for i in range(n)]
    pool = spark.createDataFrame([(day, i) for i in range(n)], "buy_date date, permno long")
    positions = spark.createDataFrame([(day, held)], "buy_date date, positions long")
    hold = spark.createDataFrame([(day, m) for m in months], "buy_date date, date date")
    prices = spark.createDataFrame([(i, m, 1.0) for i, m in enumerate(months)], "permno long, date date, ret double")
    found = studies.random_returns(pool, positions, hold, prices, 3000).toPandas().pivot(index="run", columns="date", values="ret")
    assert found.shape == (3000, n) and found.sum(axis=1).tolist() == pytest.approx([1.0] * 3000)
    assert ((found > 0).mean() - held / n).abs().max() < 0.04
    together = ((found[months[0]] > 0) & (found[months[1]] > 0)).mean()
    assert together == pytest.approx(held * (held - 1) / n / (n - 1), abs=0.03)


def test_luck_has_every_period(panel):
    rows = {r.period: r for r in studies.luck_test(panel, 3, 4, 0.9, 3, runs=200).collect()}
    own = backtest.cluster_momentum_returns(panel, 3, 4, 0.9, 3).toPandas().ret
    assert rows["full"].months == len(own) == rows["train"].months + rows["test"].months
    assert rows["full"].sharpe == pytest.approx(12**0.5 * own.mean() / own.std()) and all(0 <= r.luck <= 1 for r in rows.values())
