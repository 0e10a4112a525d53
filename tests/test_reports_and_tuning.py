"""Strategy reports, stored panels, the walk-forward check and trading costs against plain pandas versions."""

import math
import os
import random

import pandas as pd
import pytest
from panels import write_raw

from pitfolio.plans import backtest, jobs, reports, tuning
from pitfolio.plans.panel import StoredPanel, load_panel

TRIALS = [(1, 2, 1, 0.5, 3), (2, 3, 2, 0.9, 2), (3, 2, 3, 0.2, 4)]


@pytest.fixture(scope="module")
def folder():
    """Three years of made-up returns; one asset has a gap."""
    rng = random.Random(4)
    months = [(y, m) for y in (2015, 2016, 2017) for m in range(1, 13)]
    prices = [(p, y, m, f"{rng.gauss(0.01, 0.08):.4f}", p % 3) for p in range(1, 13) for y, m in months if (p, y, m) != (4, 2016, 5)]
    ratios = [(p, y, m, rng.uniform(0.1, 3)) for p in range(1, 13) for y, m in months]
    weights = [("Mine ", "2016-06-30", 1, 0.5), ("Mine ", "2017-03-31", 2, None), ("Mine ", "2017-06-30", 2, 1.0), ("once", "2016-06-30", 1, 1.0)]
    return write_raw(prices, ratios, weights=weights, trials=TRIALS)


def _score(rets: pd.Series):
    if len(rets) < 2 or rets.std() == 0:
        return None
    return round(math.sqrt(12) * rets.mean() / rets.std(), 3)


def test_walk_forward_trades_what_was_best_before(spark, folder):
    panel = load_panel(spark, folder)
    runs = {t: backtest.cluster_momentum_returns(panel, n, f, v, k).toPandas() for t, n, f, v, k in TRIALS}
    expected = {}
    for year in (2016, 2017):
        scores = {t: _score(r.ret[[d.year < year for d in r.date]]) for t, r in runs.items()}
        best = min((t for t in scores if scores[t] is not None), key=lambda t: (-scores[t], t))
        expected |= {r.date: (best, scores[best], r.ret) for r in runs[best].itertuples() if r.date.year == year}
    rows = tuning.walk_forward(panel, panel.trials).orderBy("date").collect()
    assert [r.date for r in rows] == sorted(expected)
    wealth = 1.0
    for r in rows:
        trial, score, ret = expected[r.date]
        wealth *= 1 + ret
        assert (r.trial_id, r.train_sharpe) == (trial, pytest.approx(score, abs=1e-9))
        assert (r.ret, r.wealth) == (pytest.approx(ret), pytest.approx(wealth))


def test_frequency_costs_count_every_trade(spark, folder):
    panel = load_panel(spark, folder)
    market = jobs.market_returns(spark, folder).toPandas().set_index("date").market_ret
    rows = {r.f: r for r in tuning.frequency_costs(panel, 2, 0.5, 3, longest=2).collect()}
    for f in (1, 2):
        buys, weights = backtest.cluster_momentum(panel, 2, f, 0.5, 3)
        held = weights.toPandas().pivot(index="buy_date", columns="permno", values="weight").fillna(0)
        days = [r.buy_date for r in reports.rebalance_positions(buys, weights).collect()]
        held = held.reindex(sorted(days), fill_value=0)
        turnover = (held - held.shift(fill_value=0)).abs().sum().sum() / 2
        rets = backtest.cluster_momentum_returns(panel, 2, f, 0.5, 3).toPandas().set_index("date").ret
        excess = (rets - market.reindex(rets.index)).sum()
        assert (rows[f].months, rows[f].turnover) == (len(rets), pytest.approx(turnover))
        assert rows[f].breakeven_cost == pytest.approx(excess / turnover)


def test_cluster_holdout_reports_the_best_trial(spark, folder):
    panel = load_panel(spark, folder)
    run = lambda p, best: backtest.cluster_momentum_returns(p, best.n, best.f, best.v, best.k)
    rows = {r.period: r for r in tuning.holdout_validation(panel, panel.trials, "2017", tuning.cluster_parameter_sweep, run).collect()}
    scores = {r.trial_id: r.sharpe for r in tuning.cluster_parameter_sweep(panel.cut("2017"), panel.trials).collect()}
    assert set(rows) == {"train", "test", "full"} and {r.trial_id for r in rows.values()} == {max(scores, key=scores.get)}
    assert rows["train"].sharpe == max(scores.values()) and rows["test"].months == 12


def test_backtest_from_stored_tables_equals_raw(spark, folder, tmp_path):
    panel = load_panel(spark, folder)
    for name in ("prices", "ratios"):
        getattr(panel, name).write.parquet(str(tmp_path / name))
    stored = StoredPanel(*(spark.read.parquet(str(tmp_path / name)) for name in ("prices", "ratios")))
    runs = [backtest.sector_momentum_returns(p, 3, 1, 2).toPandas().sort_values("date", ignore_index=True) for p in (panel, stored)]
    pd.testing.assert_frame_equal(*runs)
    assert not any(os.path.basename(folder) in f for f in stored.prices.inputFiles() + stored.ratios.inputFiles())


def test_user_strategies_have_every_period(spark, folder):
    rows = {(r.strategy, r.period): r for r in jobs.user_strategy_holdout(spark, folder).collect()}
    # Six months to the end of 2016, three more of that holding, and three in which nothing is held.
    assert [rows["Mine ", p].months for p in ("train", "test", "full")] == [6, 6, 12]
    assert [rows["once", p].months for p in ("train", "test", "full")] == [0, 0, 0] and rows["once", "full"].mean is None
