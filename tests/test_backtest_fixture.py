"""Equal-weight backtest and report statistics on a hand-computed six-month panel."""

import math

import pytest
from panels import write_raw

from pitfolio.plans import jobs

# Three assets, month ends of 2020.  Asset 3 has no March row; asset 2's April return is missing.
RETURNS = {
    1: [".10", ".20", "-.40", "0", ".10", "-.20"],
    2: ["0", "-.10", ".10", "C", ".30", ".10"],
    3: ["-.10", ".05", None, ".20", "-.10", "-.20"],
}


@pytest.fixture(scope="module")
def folder():
    prices, ratios = [], []
    for permno, rets in RETURNS.items():
        for m, r in enumerate(rets, start=1):
            if r is not None:
                prices.append((permno, 2020, m, r, 10 * permno))
            ratios.append((permno, 2020, m, 1.0))
    return write_raw(prices, ratios)


def test_portfolio_returns_wealth_and_drawdown(spark, folder):
    rows = jobs.equal_weight_backtest(spark, folder).orderBy("date").collect()
    assert [r.date.month for r in rows] == [3, 4, 5, 6]
    expected = [(-0.10, 0.9, 0.0), (0.2 / 3, 0.96, 0.0), (0.20, 1.152, 0.0), (-0.10, 1.0368, -0.10)]
    for r, (ret, wealth, dd) in zip(rows, expected):
        assert r.ret == pytest.approx(ret, abs=1e-12)
        assert r.wealth == pytest.approx(wealth, abs=1e-12)
        assert r.drawdown == pytest.approx(dd, abs=1e-12)


def test_return_metrics_are_bias_corrected(spark, folder):
    m = {r.series: r for r in jobs.return_metrics(spark, folder).collect()}
    s, mk = m["strategy"], m["market"]
    assert (s.mean, s.std, s.sharpe, s.skew, s.kurtosis) == (0.017, 0.145, 0.397, 0.676, -2.233)
    assert (mk.mean, mk.std, mk.sharpe, mk.skew, mk.kurtosis) == (0.0, 0.105, 0.0, -0.585, -1.55)


def test_beta_uses_all_market_dates(spark, folder):
    (row,) = jobs.market_beta(spark, folder).collect()
    assert row.beta == 1.591 and row.dates == 4


def test_rolling_sharpe_window(spark, folder):
    from pitfolio.operators.timeseries import rolling_sharpe
    from pitfolio.plans.jobs import baseline_series
    from pitfolio.plans.panel import load_panel

    series = baseline_series(load_panel(spark, folder)).filter("series = 'strategy'")
    rows = rolling_sharpe(series, 3).orderBy("date").collect()
    got = [r.sharpe for r in rows]
    assert got[0] is None and got[1] is None
    assert got[2] == pytest.approx(0.640184, abs=1e-6) and got[3] == pytest.approx(0.640184, abs=1e-6)


def test_drawdown_never_positive_and_first_loss_shows_none(spark, folder):
    rows = jobs.drawdown_curves(spark, folder).collect()
    assert all(r.drawdown <= 0 for r in rows)
    first = {}
    for r in sorted(rows, key=lambda r: r.date):
        first.setdefault(r.series, r)
    assert all(math.isclose(r.drawdown, 0.0) for r in first.values())


def test_positions_in_report(spark, folder):
    rep = {r.series: r for r in jobs.performance_report(spark, folder).collect()}
    assert (rep["strategy"].min_positions, rep["strategy"].max_positions) == (2, 3)
    assert rep["market"].beta is None and rep["strategy"].final_wealth == pytest.approx(1.0368)
