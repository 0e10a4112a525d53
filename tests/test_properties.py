"""Round trips and invariants: TSV ingest, no look-ahead, sweep rows equal single runs."""

import datetime
import os
import random
import tempfile

import pandas as pd
import pytest
from conftest import data_dir
from panels import write_raw
from pyspark.sql import functions as F

from pitfolio.plans import backtest, jobs, tuning
from pitfolio.plans.panel import load_panel
from pitfolio.sources.raw import read_raw_prices


def test_tsv_round_trip_keeps_text_as_delivered(spark):
    src = read_raw_prices(spark, os.path.join(data_dir("odd"), "raw_prices.parquet"))
    pdf = src.toPandas()
    for c in ["sic2", "year", "month", "shrout"]:
        pdf[c] = pdf[c].astype("Int64")
    folder = tempfile.mkdtemp(prefix="pitfolio-test-tsv-")
    path = os.path.join(folder, "prices.tsv")
    pdf.to_csv(path, sep="\t", index=False, date_format="%Y-%m-%d %H:%M:%S.%f")
    back = read_raw_prices(spark, path).toPandas()
    assert len(back) == len(pdf)
    a = pdf.sort_values(["permno", "loaded_at", "comnam"], na_position="first").reset_index(drop=True)
    b = back.sort_values(["permno", "loaded_at", "comnam"], na_position="first").reset_index(drop=True)
    for c in ["permno", "sic2", "prc", "shrout", "vol"]:
        assert a[c].astype("Float64").equals(b[c].astype("Float64")), c
    assert (a["loaded_at"] == b["loaded_at"]).all()
    padded = a["ret"].fillna("").str.startswith(" ")
    assert (b.loc[padded, "ret"] == a.loc[padded, "ret"]).all()


def _panel_rows(seed: int, months: int = 14, assets: int = 9):
    rnd = random.Random(seed)
    prices, ratios = [], []
    for p in range(1, assets + 1):
        for i in range(months):
            y, m = 2019 + i // 12, i % 12 + 1
            if rnd.random() < 0.1:
                continue
            r = "C" if rnd.random() < 0.05 else f"{rnd.uniform(-0.2, 0.2):.4f}"
            prices.append((p, y, m, r, 10 + p % 3))
            ratios.append((p, y, m, rnd.uniform(0.5, 2)))
    return prices, ratios


def test_weights_at_t_ignore_data_from_t_on(spark):
    prices, ratios = _panel_rows(11)
    cut = (2019, 9)
    later = [(p, y, m, "0.9", s) if (y, m) >= cut else (p, y, m, r, s) for p, y, m, r, s in prices]
    w1 = jobs.sector_momentum_weights(spark, write_raw(prices, ratios)).toPandas()
    w2 = jobs.sector_momentum_weights(spark, write_raw(later, ratios)).toPandas()
    t = pd.Timestamp(datetime.date(*cut, 30)).date()
    a = w1[w1.buy_date <= t].sort_values(["buy_date", "permno"]).reset_index(drop=True)
    b = w2[w2.buy_date <= t].sort_values(["buy_date", "permno"]).reset_index(drop=True)
    assert len(a) > 0
    pd.testing.assert_frame_equal(a, b)


def test_equal_weights_sum_to_one(spark):
    prices, ratios = _panel_rows(5)
    w = jobs.equal_weight_universe(spark, write_raw(prices, ratios))
    sums = w.groupBy("buy_date").agg(F.sum("weight").alias("s")).collect()
    assert sums and all(abs(r.s - 1) < 1e-12 for r in sums)


def test_sweep_rows_equal_single_runs(spark):
    prices, ratios = _panel_rows(3, months=20)
    trials = [(1, 2, 1, 0.5, 3), (2, 3, 2, 0.1, 2), (3, 2, 1, 0.9, 1), (4, 4, 3, 0.2, 5)]
    folder = write_raw(prices, ratios, trials=trials)
    panel = load_panel(spark, folder)
    sweep = {r.trial_id: r for r in tuning.sector_parameter_sweep(panel, panel.trials).collect()}
    assert sweep[1].sharpe == sweep[3].sharpe and sweep[1].months == sweep[3].months
    for tid, n, f, _, _ in trials:
        single = backtest.sector_momentum_returns(panel, n, 1, f)
        score = tuning.sharpe_score(single.withColumn("k", F.lit(1)), ["k"]).collect()
        months = score[0].months if score else 0
        sharpe = score[0].sharpe if score else None
        assert (sweep[tid].months, sweep[tid].sharpe) == (months, sharpe), tid


def test_keyed_plan_equals_single_plan_per_lookback(spark):
    prices, ratios = _panel_rows(17, months=24, assets=30)
    panel = load_panel(spark, write_raw(prices, ratios))
    ns = spark.createDataFrame([(2,), (4,)], "n int")
    depths, _ = backtest.momentum_weights(tuning.shared_lookback_universe(panel, ns, 2, 4), keys=["n"])
    for n in (2, 4):
        _, single, _ = backtest.sector_momentum(panel, n, 1, 1)
        a = depths.filter(F.col("n") == n).drop("n").toPandas().sort_values("buy_date").reset_index(drop=True)
        b = single.toPandas().sort_values("buy_date").reset_index(drop=True)
        assert len(a) == len(b) > 0
        assert a[["buy_date", "depth", "assets"]].equals(b[["buy_date", "depth", "assets"]])


def test_cluster_sweep_rows_equal_single_runs(spark):
    prices, ratios = _panel_rows(23, months=18, assets=24)
    trials = [(1, 2, 1, 0.5, 3), (2, 3, 2, 0.9, 2), (3, 2, 3, 0.2, 4)]
    folder = write_raw(prices, ratios, trials=trials)
    panel = load_panel(spark, folder)
    sweep = {r.trial_id: r for r in tuning.cluster_parameter_sweep(panel, panel.trials).collect()}
    for tid, n, f, v, k in trials:
        single = backtest.cluster_momentum_returns(panel, n, f, v, k)
        score = tuning.sharpe_score(single.withColumn("key", F.lit(1)), ["key"]).collect()
        months = score[0].months if score else 0
        sharpe = score[0].sharpe if score else None
        assert (sweep[tid].months, sweep[tid].sharpe) == (months, sharpe), tid
