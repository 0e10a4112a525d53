"""Momentum ranking, pairwise Sharpe by mask classes and the greedy depth."""

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitfolio.operators.pit import complete_history
from pitfolio.operators.selection import depth_sharpe, depth_weights, greedy_depth, rank_in_cluster

BUY = datetime.date(2020, 4, 30)
DATES = [datetime.date(2020, 1, 31), datetime.date(2020, 2, 29), datetime.date(2020, 3, 31)]


def _lookback(spark, rets: dict, sectors: dict | None = None):
    rows = []
    for permno, rs in rets.items():
        for i, r in enumerate(rs):
            rows.append((BUY, permno, DATES[i], 3 - i, 3, r))
    lb = spark.createDataFrame(rows, "buy_date date, permno long, date date, lag int, depth int, ret double")
    elig = complete_history(lb)
    sec = spark.createDataFrame([(p, (sectors or {}).get(p, 1)) for p in rets], "permno long, sic2 int")
    return lb, elig.join(sec, "permno")


def test_greedy_depth_stops_at_first_non_improvement(spark):
    # Returns chosen so that depth 2 beats depth 1 and depth 3 does not beat depth 2.
    rets = {1: [0.20, 0.00, 0.10], 2: [0.00, 0.10, 0.05], 3: [0.09, -0.03, 0.03], 4: [-0.05, 0.07, 0.01]}
    lb, elig = _lookback(spark, rets)
    ranked = rank_in_cluster(elig)
    sharpes = {r.depth: r.sharpe for r in depth_sharpe(ranked, lb).collect()}
    assert sharpes[1] == pytest.approx(1.0) and sharpes[2] == pytest.approx(3.0)
    assert sharpes[3] == pytest.approx(1.636364, abs=1e-6) and sharpes[4] == pytest.approx(3.8)
    depths = greedy_depth(depth_sharpe(ranked, lb))
    w = {r.permno: r.weight for r in depth_weights(ranked, depths).collect()}
    assert w == {1: 0.5, 2: 0.5}


def _pairwise_sharpe(mat):
    means = np.nanmean(mat, axis=0)
    n = mat.shape[1]
    total = 0.0
    for a in range(n):
        for b in range(n):
            ok = ~np.isnan(mat[:, a]) & ~np.isnan(mat[:, b])
            if ok.sum() < 2:
                return None
            total += np.cov(mat[ok, a], mat[ok, b])[0, 1]
    if total <= 0:
        return None
    return np.nanmean(means) / (np.sqrt(total) / n)


def test_mask_class_sharpe_equals_pairwise_covariance(spark):
    rnd = random.Random(7)
    rets = {}
    for p in range(1, 13):
        rs = [round(rnd.uniform(-0.1, 0.1), 4) for _ in range(3)]
        if p in (4, 9):
            rs[rnd.randrange(3)] = None
        rets[p] = rs
    sectors = {p: 1 + p % 3 for p in rets}
    lb, elig = _lookback(spark, rets, sectors)
    ranked = rank_in_cluster(elig)
    r = ranked.select("permno", "rank").toPandas().set_index("permno")["rank"].to_dict()
    got = {row.depth: row.sharpe for row in depth_sharpe(ranked, lb).collect()}
    for d in got:
        chosen = [p for p in rets if r[p] <= d]
        mat = np.array([[np.nan if rets[p][i] is None else rets[p][i] for p in chosen] for i in range(3)])
        want = _pairwise_sharpe(mat)
        if want is None:
            assert got[d] is None
        else:
            assert got[d] == pytest.approx(want, rel=1e-9)


def test_ties_rank_by_smaller_id(spark):
    lb, elig = _lookback(spark, {5: [0.1, 0.1, 0.1], 3: [0.1, 0.1, 0.1], 9: [0.2, 0.0, 0.0]})
    ranks = {r.permno: r["rank"] for r in rank_in_cluster(elig).collect()}
    assert ranks[3] < ranks[5]


def test_momentum_skips_nulls_and_minus_one_gives_zero(spark):
    lb, elig = _lookback(spark, {1: [None, None, None], 2: [-1.0, 0.5, 0.5]})
    m = {r.permno: (r.momentum, r.priced) for r in elig.collect()}
    assert m[1] == (1.0, 0) and m[2][0] == 0.0


def test_greedy_walk_equals_the_sharpe_of_every_depth(spark):
    from pitfolio.operators import selection as se

    rnd = random.Random(21)
    rows = []
    for b in range(40):
        buy = datetime.date(2000 + b // 12, b % 12 + 1, 28)
        for p in range(1, rnd.randint(3, 25)):
            for lag in (1, 2, 3):
                r = None if rnd.random() < 0.06 else round(rnd.uniform(-0.1, 0.12), 4)
                rows.append((buy, p, datetime.date(1999, lag, 28), lag, 3, r))
    lb = spark.createDataFrame(rows, "buy_date date, permno long, date date, lag int, depth int, ret double")
    elig = complete_history(lb).withColumn("sic2", (F.col("permno") % 4).cast("int"))
    ranked = rank_in_cluster(elig).checkpoint()
    task = {r.buy_date: (r.depth, r.assets, r.sharpe) for r in se.greedy_depth_of(ranked).collect()}
    plan = {r.buy_date: (r.depth, r.assets, r.sharpe) for r in se.greedy_depth(se.depth_sharpe(ranked, lb)).collect()}
    assert task.keys() == plan.keys() and len(task) == 40
    for key in task:
        (d1, a1, s1), (d2, a2, s2) = task[key], plan[key]
        assert (d1, a1) == (d2, a2), key
        assert (s1 is None) == (s2 is None) and (s1 is None or s1 == pytest.approx(s2, rel=1e-9)), key


def test_greedy_walk_fixture(spark):
    from pitfolio.operators.selection import greedy_depth_of

    rets = {1: [0.20, 0.00, 0.10], 2: [0.00, 0.10, 0.05], 3: [0.09, -0.03, 0.03], 4: [-0.05, 0.07, 0.01]}
    lb, elig = _lookback(spark, rets)
    ranked = rank_in_cluster(elig)
    (row,) = greedy_depth_of(ranked).collect()
    assert (row.depth, row.assets) == (2, 2) and row.sharpe == pytest.approx(3.0)
