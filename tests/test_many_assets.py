"""Panels that outgrow a limit: every ratio dropped, more assets than a pivot looks up, streams that touch many months."""

import datetime
import os

import pytest
from panels import write_raw

from pitfolio.operators import analytics
from pitfolio.plans.panel import load_panel, table_file
from pitfolio.streaming.ingest import current_market, start_price_ingest


@pytest.fixture(scope="module")
def folder():
    """Made-up rows of 12 assets in five months."""
    keys = [(p, 2015, m) for p in range(1, 13) for m in range(1, 6)]
    return write_raw([(p, y, m, f"0.{p:02d}", 1) for p, y, m in keys], [(*k, 1.0) for k in keys])


def test_no_kept_ratio_gives_no_scores(spark, folder):
    panel = load_panel(spark, folder)
    scores = analytics.ratio_zscores(panel.ratios, [])
    assert scores.columns == ["permno", "date", "feature", "value", "z"] and scores.collect() == []


def test_no_kept_ratio_gives_no_correlations(spark, folder):
    panel = load_panel(spark, folder)
    found = analytics.ratio_return_correlation(panel.prices, panel.ratios, [])
    assert found.columns == ["date", "feature", "pairs", "ic"] and found.collect() == []


def test_return_matrix_has_every_asset_beyond_the_pivot_limit(spark, folder):
    before = spark.conf.get("spark.sql.pivotMaxValues")
    spark.conf.set("spark.sql.pivotMaxValues", "3")
    try:
        matrix = analytics.return_matrix(load_panel(spark, folder).prices)
    finally:
        spark.conf.set("spark.sql.pivotMaxValues", before)
    assert matrix.columns == ["date", *map(str, range(1, 13))] and {r["12"] for r in matrix.collect()} == {0.12}


def test_a_batch_writes_one_file_per_month(spark, folder, tmp_path):
    spark.read.parquet(table_file(folder, "raw_prices")).repartition(4).write.parquet(str(tmp_path / "landing"))
    for query in start_price_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "checkpoint")):
        query.awaitTermination()
    files = lambda table: [f for _, _, names in os.walk(tmp_path / "store" / table) for f in names if f.endswith(".parquet")]
    assert (len(files("price_changes")), len(files("market_changes"))) == (1, 1)
    market = {r.date: (r.assets, r.priced) for r in current_market(spark, str(tmp_path / "store")).collect()}
    assert len(market) == 5 and market[datetime.date(2015, 2, 28)] == (12, 12)
