"""Named jobs over a folder of raw tables: each takes ``(spark, data_dir)``.

These are the entry points a scheduler or notebook calls.  Each reads the
raw files in ``data_dir`` (``raw_prices``, ``raw_ratios``, ``target_weights``,
``trials``), builds the clean panel and returns a DataFrame.  Jobs that must
store a table write it under the session's shared table store (see
:func:`pitfolio.sources.store.workspace`) and return what they read back.
Defaults follow the workflow's standard settings: cutoff ``'2023'``,
missing-value limit 20,000, a 3-month lookback for selection studies.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitfolio.operators import analytics, cleaning, metrics, timeseries, weights
from pitfolio.operators import calendar as cal
from pitfolio.operators import pit
from pitfolio.operators.portfolio import equal_weights, market_returns as market_mean
from pitfolio.operators import selection
from pitfolio.plans import backtest, reports, rules
from pitfolio.plans.panel import Panel, StoredPanel, load_panel
from pitfolio.sources.store import read_store, table_path, write_store

# Lookback and frequency of the selection studies (momentum, ranks, depth).
STUDY_N_PRICES = 3
STUDY_N_RATIOS = 1
STUDY_FREQUENCY = 1


def _stored(df: DataFrame, spark: SparkSession, data_dir: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table and read it back; the next run on the same data folder writes a new version."""
    return _stored_together({name: df}, spark, data_dir, name, {name: partition_by or []})[0]


def _stored_together(
    tables: dict[str, DataFrame], spark: SparkSession, data_dir: str, name: str, partition_by: dict[str, list[str]] | None = None
) -> list[DataFrame]:
    """Write several tables as one version and read them back."""
    path = table_path(spark, f"{name}/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}")
    write_store(spark, path, tables, partition_by)
    return read_store(spark, path, *tables)


# ---------------------------------------------------------------- ingest and cleaning

def scan_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw return file exactly as delivered, read with its declared schema."""
    return load_panel(spark, data_dir).raw_prices


def month_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw date text of every return row and its month-end date (null when invalid)."""
    raw = load_panel(spark, data_dir).raw_prices
    return raw.select("permno", F.col("date").alias("date_text"), cleaning.month_end("date").alias("date"))


def parse_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw return text of every row and its numeric value (null for codes and junk)."""
    raw = load_panel(spark, data_dir).raw_prices
    return raw.select("permno", F.col("ret").alias("ret_text"), cleaning.parse_return("ret").alias("ret"))


def sparse_column_profile(spark: SparkSession, data_dir: str, max_na: int = cleaning.DEFAULT_MAX_NA) -> DataFrame:
    """Nulls per ratio column over valid-date rows, and whether the column is kept under ``max_na``."""
    prof = cleaning.ratio_null_counts(load_panel(spark, data_dir).raw_ratios)
    return prof.select("column", "nulls", "rows", (F.col("nulls") <= max_na).alias("kept"))


def complete_ratio_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the ratio rows with a value in every kept column (repeats kept, no cutoff)."""
    panel = load_panel(spark, data_dir)
    return cleaning.complete_ratio_rows(panel.raw_ratios, panel.kept).select("permno", "date")


def time_cutoff(spark: SparkSession, data_dir: str, max_time: str = "2017") -> DataFrame:
    """Clean prices up to a training cutoff (``'2017'`` keeps December 2016 and before)."""
    prices = cleaning.clean_prices(load_panel(spark, data_dir).raw_prices, None)
    return cleaning.time_cutoff(prices, max_time).select("permno", "date", "ret")


def first_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's earliest non-null sector code in the return file."""
    return cleaning.first_sector(load_panel(spark, data_dir).raw_prices)


def attach_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratio keys with the asset's sector; assets never priced drop out."""
    panel = load_panel(spark, data_dir)
    unique = cleaning.unique_ratio_rows(cleaning.complete_ratio_rows(panel.raw_ratios, panel.kept), panel.kept)
    return cleaning.attach_sector(unique, cleaning.first_sector(panel.raw_prices)).select("permno", "date", "sic2")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset-months delivered more than once, with row, version and return counts."""
    return cleaning.duplicate_key_report(load_panel(spark, data_dir).raw_prices)


def _quarantine(panel: Panel) -> DataFrame:
    return cleaning.price_quarantine(panel.raw_prices).unionByName(
        cleaning.ratio_quarantine(panel.raw_ratios, panel.kept)
    )


def bad_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows refused by cleaning with source and reason, written to the quarantine table."""
    return _stored(_quarantine(load_panel(spark, data_dir)), spark, data_dir, "quarantine")


def panel_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean prices partitioned by year (replacing the earlier copy) and read them back."""
    prices = cleaning.clean_prices(load_panel(spark, data_dir).raw_prices, None)
    stored = _stored(prices.select("permno", "date", "ret", F.year("date").alias("year")), spark, data_dir, "panel_prices", ["year"])
    return stored.select("permno", "date", "ret", F.col("year").cast("int"))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: rows, late rows, worst load lag in days and restated asset-months."""
    return cleaning.late_row_report(load_panel(spark, data_dir).raw_prices)


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the clean prices table, and apart from it the refused rows; returns the clean rows."""
    panel = load_panel(spark, data_dir)
    _stored(cleaning.price_quarantine(panel.raw_prices), spark, data_dir, "quarantine_prices")
    return _stored(panel.prices_full, spark, data_dir, "clean_prices")


def clean_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the clean ratios table (columns fixed by the null profile) and the refused rows; returns the clean rows."""
    panel = load_panel(spark, data_dir)
    _stored(cleaning.ratio_quarantine(panel.raw_ratios, panel.kept), spark, data_dir, "quarantine_ratios")
    return _stored(panel.ratios, spark, data_dir, "clean_ratios").select(*panel.ratios.columns)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cleaning job: store clean prices, clean ratios (by year) and the quarantine; report each table."""
    panel = load_panel(spark, data_dir)
    tables = {"prices": panel.prices_full, "ratios": panel.ratios.withColumn("year", F.year("date")), "quarantine": _quarantine(panel)}
    prices, ratios, quarantine = _stored_together(tables, spark, data_dir, "clean_panel", {"ratios": ["year"]})
    q = quarantine.groupBy("source").agg(F.count(F.lit(1)).alias("quarantined"))

    def summary(df: DataFrame, table: str, source: str, features: int) -> DataFrame:
        s = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("permno").alias("assets"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        ).select(F.lit(table).alias("table"), "*", F.lit(features).alias("feature_columns"), F.lit(source).alias("source"))
        return s

    both = summary(prices, "prices", "raw_prices", 0).unionByName(summary(ratios, "ratios", "raw_ratios", len(panel.kept)))
    out = both.join(q, "source", "left")
    return out.select(
        "table", "rows", "assets", "first_date", "last_date", F.col("feature_columns").cast("int"),
        F.coalesce("quarantined", F.lit(0).cast("long")).alias("quarantined"),
    )


def price_merge_audit(spark: SparkSession, data_dir: str, cut: str = "2010-01-01 00:00:00") -> DataFrame:
    """Merge the raw rows loaded from ``cut`` on into the table built before it; audit each touched key."""
    raw = load_panel(spark, data_dir).raw_prices
    at = F.lit(cut).cast("timestamp_ntz")
    existing = cleaning.clean_prices(raw.filter(F.col("loaded_at") < at), None)
    batch = raw.filter(F.col("loaded_at") >= at)
    merged = _stored(cleaning.merge_price_rows(existing, batch), spark, data_dir, "merged_prices")
    keys = cleaning.parse_price_rows(batch).filter(F.col("date").isNotNull()).select("permno", "date").distinct()
    old = existing.select("permno", "date", F.col("ret").alias("old_ret"), F.lit(True).alias("had"))
    new = merged.select("permno", "date", F.col("ret").alias("new_ret"), F.col("loaded_at").alias("new_loaded_at"))
    out = keys.join(old, ["permno", "date"], "left").join(new, ["permno", "date"], "left")
    action = F.when(F.col("had").isNull(), "insert").otherwise("update")
    changed = F.when(F.col("had").isNull(), F.lit(False)).otherwise(~F.col("old_ret").eqNullSafe(F.col("new_ret")))
    return out.select("permno", "date", action.alias("action"), "old_ret", "new_ret", "new_loaded_at", changed.alias("ret_changed"))


# ---------------------------------------------------------------- calendar and point in time

def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct clean ratio dates with their 0-based positions."""
    return load_panel(spark, data_dir).calendar.select("date", "idx")


def rebalance_dates(spark: SparkSession, data_dir: str, n_prices: int = 9, n_ratios: int = 1, frequency: int = 7) -> DataFrame:
    """Rebalance dates of one setting (by default the tuned 9-month lookback, every 7 months)."""
    return backtest.schedule(load_panel(spark, data_dir), n_prices, n_ratios, frequency).select("buy_date", "idx")


def holding_periods(spark: SparkSession, data_dir: str, n_prices: int = 9, n_ratios: int = 1, frequency: int = 7) -> DataFrame:
    """Each rebalance date with the next one as its sell date; the last rebalance is dropped."""
    buys = backtest.schedule(load_panel(spark, data_dir), n_prices, n_ratios, frequency)
    return cal.holding_periods(buys).select("buy_date", "sell_date")


def _study(panel: Panel, n_prices: int = STUDY_N_PRICES) -> DataFrame:
    return backtest.schedule(panel, n_prices, STUDY_N_RATIOS, STUDY_FREQUENCY)


def lookback_join(spark: SparkSession, data_dir: str, n: int = STUDY_N_PRICES) -> DataFrame:
    """Clean price rows on the ``n`` calendar dates before each rebalance date."""
    panel = load_panel(spark, data_dir)
    return pit.lookback_join(panel.prices, backtest.date_map(panel, _study(panel, n), n)).select("buy_date", "permno", "date", "ret")


def complete_history(spark: SparkSession, data_dir: str, n: int = STUDY_N_PRICES) -> DataFrame:
    """Assets with a price row on every lookback date of each rebalance date."""
    panel = load_panel(spark, data_dir)
    held = pit.histories(panel.prices, panel.ratios, panel.calendar, n).filter(F.size("lookback") == n)
    held = held.withColumn("idx", F.col("idx") + 1).join(_study(panel, n), "idx")
    return held.select("buy_date", "permno", F.size("lookback").cast("long").alias("rows"))


def match_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets with complete price and ratio history at each rebalance date."""
    panel = load_panel(spark, data_dir)
    return backtest.eligible(panel, _study(panel), STUDY_N_PRICES, STUDY_N_RATIOS).select("buy_date", "permno")


def point_in_time_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price rows (with the latest ratio date and sector) a strategy may see at each rebalance date."""
    panel = load_panel(spark, data_dir)
    _, seen, _ = backtest.snapshot(panel, _study(panel), STUDY_N_PRICES, STUDY_N_RATIOS)
    return seen.select("buy_date", "permno", "date", "ret", "ratio_date", "sic2")


def return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean returns as a wide table: one row per date, one column per asset."""
    return analytics.return_matrix(load_panel(spark, data_dir).prices)


def return_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean returns as a matrix in blocks of neighbouring asset ids, for any number of assets."""
    return analytics.return_blocks(load_panel(spark, data_dir).prices)


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: assets with returns, with ratios, and with both."""
    panel = load_panel(spark, data_dir)
    return analytics.panel_coverage(panel.prices, panel.ratios)


def asset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's history span and the months missing inside it."""
    return analytics.asset_gaps(load_panel(spark, data_dir).prices)


# ---------------------------------------------------------------- backtests and reports

def equal_weight_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold every eligible asset equally, rebalanced monthly: ``date, ret, wealth, drawdown``."""
    return backtest.equal_weight_returns(load_panel(spark, data_dir))


def equal_weight_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight ``1/N`` on every eligible asset at each monthly rebalance."""
    panel = load_panel(spark, data_dir)
    buys = backtest.schedule(panel, 1, 1, 1)
    return equal_weights(backtest.eligible(panel, buys, 1, 1))


def market_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market benchmark: mean of all non-null returns per month."""
    return market_mean(load_panel(spark, data_dir).prices).select("date", "market_ret", "assets")


def baseline_returns(panel: Panel) -> DataFrame:
    """The baseline backtest of ``panel``, built once per panel and persisted (reports reuse it)."""
    if "baseline" not in panel.memo:
        from pyspark import StorageLevel

        panel.memo["baseline"] = backtest.equal_weight_returns(panel).persist(StorageLevel.MEMORY_AND_DISK)
    return panel.memo["baseline"]


def baseline_series(panel: Panel) -> DataFrame:
    """``series, date, ret`` for the baseline strategy ('strategy') and the market ('market')."""
    strat = baseline_returns(panel).select(F.lit("strategy").alias("series"), "date", "ret")
    market = market_mean(panel.prices).select(F.lit("market").alias("series"), "date", F.col("market_ret").alias("ret"))
    return strat.unionByName(market)


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of one unit for the baseline strategy and the market."""
    return timeseries.cumulative_returns(baseline_series(load_panel(spark, data_dir)))


def rolling_sharpe(spark: SparkSession, data_dir: str, window: int = 12) -> DataFrame:
    """Rolling ``window``-month Sharpe ratio of the baseline strategy and the market."""
    return timeseries.rolling_sharpe(baseline_series(load_panel(spark, data_dir)), window)


def drawdown_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawdown from the running peak of wealth for the baseline strategy and the market."""
    series = baseline_series(load_panel(spark, data_dir))
    return timeseries.drawdown_curves(timeseries.cumulative_returns(series))


def return_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, deviation, Sharpe, skew and kurtosis of the baseline strategy and the market (3 places)."""
    return metrics.return_metrics(baseline_series(load_panel(spark, data_dir)))


def _beta(panel: Panel) -> DataFrame:
    strat = baseline_returns(panel).select("date", "ret")
    return metrics.market_beta(strat, market_mean(panel.prices))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta of the baseline strategy to the market."""
    return _beta(load_panel(spark, data_dir)).select(F.lit("strategy").alias("series"), "dates", "beta")


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategy beside market: metrics, beta, final wealth, worst drawdown and position counts."""
    panel = load_panel(spark, data_dir)
    positions = backtest.equal_weight_positions(panel).withColumn("series", F.lit("strategy"))
    return reports.strategy_report(reports.series_curves(baseline_series(panel)), market_mean(panel.prices), positions)


def _built_in(panel: Panel) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Rebalance dates and weights of the momentum strategies with their standard settings."""
    buys, _, weights = backtest.sector_momentum(panel, STUDY_N_PRICES, STUDY_N_RATIOS, STUDY_FREQUENCY)
    return {
        "sector_momentum": (buys, weights),
        "cluster_momentum": backtest.cluster_momentum(panel, CLUSTER_N, CLUSTER_F, CLUSTER_V, CLUSTER_K),
    }


def _positions(strategies: dict[str, tuple[DataFrame, DataFrame]], name: str) -> DataFrame:
    """Positions per rebalance of several strategies, named in the column ``name``."""
    each = [reports.rebalance_positions(*s).select(F.lit(k).alias(name), "*") for k, s in strategies.items()]
    return reduce(DataFrame.unionByName, each)


def momentum_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector and cluster momentum beside the market; also stores the monthly curves behind the report."""
    panel = load_panel(spark, data_dir, backfill=True)
    market = market_mean(panel.prices)
    strategies = {k: (buys, w.select("buy_date", "permno", "weight").checkpoint()) for k, (buys, w) in _built_in(panel).items()}
    series = market.select(F.lit("market").alias("series"), "date", F.col("market_ret").alias("ret"))
    for name, (buys, w) in strategies.items():
        series = series.unionByName(backtest.backtest_returns(panel, w, buys).select(F.lit(name).alias("series"), "date", "ret"))
    curves = _stored(reports.series_curves(series), spark, data_dir, "momentum_curves")
    return reports.strategy_report(curves, market, _positions(strategies, "series"))


def backtest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets that each built-in strategy holds from every rebalance on, and until when."""
    panel = load_panel(spark, data_dir, backfill=True)
    buys = backtest.schedule(panel, 1, 1, 1)
    baseline = {"equal_weight": (buys, equal_weights(backtest.eligible(panel, buys, 1, 1)))}
    return _positions(baseline | _built_in(panel), "strategy")


def stored_panel_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean once, store the clean tables, and run two backtests that read only those."""
    raw = load_panel(spark, data_dir, backfill=True)
    panel = StoredPanel(*_stored_together({"prices": raw.prices, "ratios": raw.ratios}, spark, data_dir, "backtest_panel"))
    runs = {
        "equal_weight": backtest.equal_weight_returns(panel),
        "sector_momentum": backtest.sector_momentum_returns(panel, 9, 1, 7),
    }
    return reduce(DataFrame.unionByName, [r.select(F.lit(k).alias("strategy"), "*") for k, r in runs.items()])


def benchmark_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-everything backtest against the plain market mean, per month and in wealth."""
    from pyspark.sql import Window

    panel = load_panel(spark, data_dir)
    strat = baseline_returns(panel).select("date", F.col("ret").alias("strategy_ret"), F.col("wealth").alias("strategy_wealth"))
    market = market_mean(panel.prices).select("date", "market_ret")
    j = strat.join(market, "date", "left")
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = j.withColumn("market_wealth", F.product(F.col("market_ret") + 1).over(w))
    return j.select(
        "date", "strategy_ret", "market_ret", (F.col("strategy_ret") - F.col("market_ret")).alias("diff"),
        "strategy_wealth", "market_wealth", (F.col("strategy_wealth") - F.col("market_wealth")).alias("wealth_gap"),
    )


def asset_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst peak-to-trough loss and final growth of every asset."""
    return analytics.asset_drawdowns(load_panel(spark, data_dir).prices)


def sector_momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of sector momentum (3-month lookback, monthly): ``date, ret, wealth, drawdown``."""
    return backtest.sector_momentum_returns(load_panel(spark, data_dir), STUDY_N_PRICES, STUDY_N_RATIOS, STUDY_FREQUENCY)


def apply_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an allocation rule (sector momentum here) on every rebalance date's snapshot at once."""
    panel = load_panel(spark, data_dir)
    w, _ = backtest.rolling_backtest(panel, backtest.sector_momentum_rule, STUDY_N_PRICES, STUDY_N_RATIOS, STUDY_FREQUENCY)
    return w


def user_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest two rules written in pandas for one date at a time: the whole market, and calm assets first."""
    panel = load_panel(spark, data_dir, backfill=True)
    market = rules.rule_backtest(panel, "entire_market", rules.entire_market)
    return market.unionByName(rules.rule_backtest(panel, "low_volatility", rules.low_volatility, n_prices=12))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a rule (sector momentum) at every rebalance date and compound its returns."""
    panel = load_panel(spark, data_dir)
    _, rets = backtest.rolling_backtest(panel, backtest.sector_momentum_rule, STUDY_N_PRICES, STUDY_N_RATIOS, STUDY_FREQUENCY)
    return rets.select("date", "ret", "wealth", "drawdown")


# ---------------------------------------------------------------- selection studies

def _momentum_ranks(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    panel = load_panel(spark, data_dir)
    buys = backtest.schedule(panel, STUDY_N_PRICES, STUDY_N_RATIOS, STUDY_FREQUENCY)
    return backtest.momentum_ranks(panel, buys, STUDY_N_PRICES, STUDY_N_RATIOS)


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross lookback return of every eligible asset at each rebalance date."""
    elig = _momentum_ranks(spark, data_dir)["elig"]
    return elig.select("buy_date", "permno", "momentum", F.col("rows").alias("months"), "priced")


def top_n_per_cluster(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` highest-momentum assets of each sector at each rebalance date."""
    top = selection.top_n_per_cluster(_momentum_ranks(spark, data_dir)["ranked"], n)
    return top.select("buy_date", "sic2", "permno", "momentum", F.col("rank").cast("int"))


def return_covariance(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Pairwise lookback covariance among each sector's ``n`` leaders."""
    plan = _momentum_ranks(spark, data_dir)
    return selection.return_covariance(selection.top_n_per_cluster(plan["ranked"], n), plan["lookback"])


def portfolio_sharpe(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Lookback Sharpe ratio of the equal-weight portfolio of each sector's ``n`` leaders."""
    plan = _momentum_ranks(spark, data_dir)
    return selection.portfolio_sharpe(plan["ranked"], plan["lookback"], n)


def greedy_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many leaders per sector to hold: deepen while the lookback Sharpe strictly rises."""
    _, depths, _ = backtest.sector_momentum(load_panel(spark, data_dir), STUDY_N_PRICES, STUDY_N_RATIOS, STUDY_FREQUENCY)
    return depths.select("buy_date", F.col("depth").cast("int"), "assets", "sharpe")


def sector_momentum_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal weights on the sector leaders down to the greedy depth."""
    _, _, w = backtest.sector_momentum(load_panel(spark, data_dir), STUDY_N_PRICES, STUDY_N_RATIOS, STUDY_FREQUENCY)
    return w.select("buy_date", "permno", "sic2", "weight")


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten momentum groups per monthly rebalance and each group's return over the next month."""
    from pyspark.sql import Window

    panel = load_panel(spark, data_dir)
    buys = backtest.schedule(panel, STUDY_N_PRICES, STUDY_N_RATIOS, STUDY_FREQUENCY)
    elig = backtest.eligible(panel, buys, STUDY_N_PRICES, STUDY_N_RATIOS)
    periods = cal.holding_periods(buys).select("buy_date", "sell_date")
    w = Window.partitionBy("buy_date").orderBy(F.round("momentum", 10), "permno")
    tiles = elig.join(periods, "buy_date").withColumn("decile", F.ntile(10).over(w))
    nxt = panel.prices.select("permno", F.col("date").alias("sell_date"), F.col("ret").alias("next_ret"))
    tiles = tiles.join(nxt, ["permno", "sell_date"], "left")
    return tiles.groupBy("buy_date", "decile").agg(
        F.count(F.lit(1)).alias("assets"),
        F.avg("momentum").alias("mean_momentum"),
        F.avg("next_ret").alias("mean_ret"),
    ).select("buy_date", F.col("decile").cast("int"), "assets", "mean_momentum", "mean_ret")


def long_short_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top minus bottom momentum decile return per month, and its compounded growth."""
    from pyspark.sql import Window

    d = momentum_deciles(spark, data_dir)
    hi = d.filter(F.col("decile") == 10).select("buy_date", F.col("mean_ret").alias("hi"))
    lo = d.filter(F.col("decile") == 1).select("buy_date", F.col("mean_ret").alias("lo"))
    s = hi.join(lo, "buy_date").filter(F.col("hi").isNotNull() & F.col("lo").isNotNull())
    s = s.select("buy_date", (F.col("hi") - F.col("lo")).alias("spread"))
    w = Window.orderBy("buy_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return s.withColumn("wealth", F.product(F.col("spread") + 1).over(w))


# ---------------------------------------------------------------- panel analytics

def sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight monthly return of every sector with its asset counts."""
    panel = load_panel(spark, data_dir)
    return analytics.sector_returns(panel.prices, cleaning.first_sector(panel.raw_prices))


def sector_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics by sector and year, with sector subtotals and a grand total."""
    panel = load_panel(spark, data_dir)
    return analytics.sector_year_rollup(panel.prices, cleaning.first_sector(panel.raw_prices))


def ratio_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept ratio standardised across assets within each month."""
    panel = load_panel(spark, data_dir)
    return analytics.ratio_zscores(panel.ratios, panel.kept)


def rolling_asset_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's market beta over a trailing 36-month window."""
    panel = load_panel(spark, data_dir)
    return analytics.rolling_asset_beta(panel.prices, market_mean(panel.prices))


def asset_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-asset count, mean, deviation, extremes and annualised Sharpe."""
    return analytics.asset_return_stats(load_panel(spark, data_dir).prices)


def ratio_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sectional correlation of each ratio with next month's return, per month."""
    panel = load_panel(spark, data_dir)
    return analytics.ratio_return_correlation(panel.prices, panel.ratios, panel.kept)


def asof_ratio_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each return row with the asset's latest earlier ratio row and its staleness."""
    panel = load_panel(spark, data_dir)
    return analytics.asof_ratio_join(panel.prices, panel.ratios)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cross-sectional return quantiles per month."""
    return analytics.approx_return_quantiles(load_panel(spark, data_dir).prices)


def approx_distinct_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct priced assets per sector and year."""
    panel = load_panel(spark, data_dir)
    return analytics.approx_distinct_assets(panel.prices, cleaning.first_sector(panel.raw_prices))


# ---------------------------------------------------------------- user strategies

def holding_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """User target weights expanded into position-months with returns."""
    panel = load_panel(spark, data_dir)
    return weights.holding_returns(panel.target_weights, panel.prices, panel.price_dates)


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly return of each user strategy from its target weights."""
    panel = load_panel(spark, data_dir)
    return weights.strategy_returns(panel.target_weights, panel.prices, panel.price_dates)


def holdings_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions, longs and shorts per strategy and rebalance date."""
    return weights.holdings_count(load_panel(spark, data_dir).target_weights)


def weight_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of user target weights per strategy and date."""
    panel = load_panel(spark, data_dir)
    return weights.weight_validation(panel.target_weights, panel.prices)


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading needed at each rebalance of each user strategy."""
    return weights.portfolio_turnover(load_panel(spark, data_dir).target_weights)


def _user_series(panel: Panel) -> DataFrame:
    rets = weights.strategy_returns(panel.target_weights, panel.prices, panel.price_dates)
    return rets.select(F.col("strategy").alias("series"), "date", "ret")


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All user strategies and the market on common, unrounded metrics."""
    panel = load_panel(spark, data_dir)
    market = market_mean(panel.prices)
    series = _user_series(panel).unionByName(
        market.select(F.lit("market").alias("series"), "date", F.col("market_ret").alias("ret"))
    )
    m = metrics.moments(series).select("series", "months", "mean", "std", "sharpe")
    beta = metrics.market_beta(_user_series(panel), market, keys=["series"], places=None).select("series", "beta")
    wealth = timeseries.cumulative_returns(series)
    dd = timeseries.drawdown_curves(wealth).groupBy("series").agg(F.min("drawdown").alias("max_drawdown"))
    final = series.groupBy("series").agg(F.product(F.col("ret") + 1).alias("final_wealth"))
    out = m.join(beta, "series", "left").join(dd, "series", "left").join(final, "series", "left")
    beta_col = F.when(F.col("series") != "market", F.col("beta"))
    return out.select("series", "months", "mean", "std", "sharpe", beta_col.alias("beta"), "max_drawdown", "final_wealth")


def user_strategy_holdout(spark: SparkSession, data_dir: str, cutoff: str = "2017") -> DataFrame:
    """Metrics of each user strategy before the cutoff (train), from it on (test) and over its whole life (full).

    Every strategy has a row per period, even without months.  The market's variance behind beta is
    that of the months before the cutoff for ``train``, and of all months otherwise.
    """
    panel = load_panel(spark, data_dir)
    keys, early = ["strategy", "period"], F.col("date") < F.lit(cutoff).cast("date")
    rets = weights.strategy_returns(panel.target_weights, panel.prices, panel.price_dates)
    split = F.array(F.when(early, "train").otherwise("test"), F.lit("full"))
    rets = rets.select("strategy", F.explode(split).alias("period"), "date", "ret")
    market, train = market_mean(panel.prices), F.col("period") == "train"
    beta = metrics.market_beta(rets.filter(train), market.filter(early), keys).unionByName(
        metrics.market_beta(rets.filter(~train), market, keys)
    )
    names = panel.target_weights.select("strategy").distinct()
    periods = names.select("strategy", F.explode(F.array(*map(F.lit, ("train", "test", "full")))).alias("period"))
    out = periods.join(metrics.return_metrics(rets, keys), keys, "left").join(beta.drop("dates"), keys, "left")
    return out.fillna(0, ["months"])


def yearly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year compounded returns of the baseline, the market and each user strategy, plus totals."""
    panel = load_panel(spark, data_dir)
    series = baseline_series(panel).unionByName(_user_series(panel)).withColumn("year", F.year("date"))
    agg = series.rollup("series", "year").agg(
        F.grouping_id().alias("gid"),
        (F.coalesce(F.product(F.col("ret") + 1), F.lit(1.0)) - 1).alias("ret"),
        F.count("ret").alias("months"),
    )
    return agg.filter(F.col("gid") < 3).select("series", F.col("year").cast("int"), "ret", "months")


# ---------------------------------------------------------------- clustering

# Settings of the first cluster momentum run: 3-month lookback, monthly, 90 % variance, 15 clusters.
CLUSTER_N, CLUSTER_F, CLUSTER_V, CLUSTER_K = 3, 1, 0.9, 15
# Lookback, variance share and clusters of the tuned strategy.
TUNED_CLUSTER = 9, 0.11384586984345649, 25
# Months between its rebalances.
TUNED_FREQUENCY = 7


def normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean ratio row's feature vector (kept ratios, then sector) scaled to unit length."""
    from pitfolio.operators.features import normalize_features as normalize

    panel = load_panel(spark, data_dir)
    return normalize(panel.ratios, panel.kept)


def pca_by_date(spark: SparkSession, data_dir: str, variance: float = CLUSTER_V) -> DataFrame:
    """Per rebalance date: assets, feature length, components kept for the variance share, share kept."""
    from pitfolio.operators.features import components_kept, pca_fit, variance_kept

    panel = load_panel(spark, data_dir)
    buys = backtest.schedule(panel, CLUSTER_N, 1, CLUSTER_F)
    elig = backtest.eligible(panel, buys, CLUSTER_N, 1)
    dims = len(panel.kept) + 1
    fit = pca_fit(backtest.ratio_points(panel, elig), dims, ["buy_date"])
    m = components_kept(variance)
    fit = buys.select("buy_date").join(fit, "buy_date", "left").withColumn("assets", F.coalesce("assets", F.lit(0).cast("long")))
    return fit.select(
        "buy_date", "assets", F.lit(dims).alias("dims"), m.alias("components"),
        F.when(m.isNotNull(), variance_kept(m)).alias("variance_kept"),
    )


def kmeans_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rebalance date: k-means cluster of every eligible asset on its reduced ratio vector."""
    panel = load_panel(spark, data_dir)
    buys = backtest.schedule(panel, CLUSTER_N, 1, CLUSTER_F)
    elig = backtest.eligible(panel, buys, CLUSTER_N, 1)
    return backtest.kmeans_clusters(panel, CLUSTER_V, CLUSTER_K)(elig)


def cluster_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the cluster momentum strategy: k-means clusters, momentum leaders to the greedy depth."""
    _, w = backtest.cluster_momentum(load_panel(spark, data_dir), CLUSTER_N, CLUSTER_F, CLUSTER_V, CLUSTER_K)
    return w.select("buy_date", "permno", "cluster", "weight")


def cluster_momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of the cluster momentum strategy on all assets, those added later included: ``date, ret, wealth, drawdown``."""
    return backtest.cluster_momentum_returns(load_panel(spark, data_dir, backfill=True), CLUSTER_N, CLUSTER_F, CLUSTER_V, CLUSTER_K)


# ---------------------------------------------------------------- parameter search

def sector_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trial's lookback and frequency for sector momentum, all trials in one plan."""
    from pitfolio.plans import tuning

    panel = load_panel(spark, data_dir)
    return tuning.sector_parameter_sweep(panel, panel.trials)


def best_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning trial of the sector momentum search."""
    from pitfolio.plans import tuning

    panel = load_panel(spark, data_dir)
    return tuning.best_trial(tuning.sector_parameter_sweep(panel, panel.trials), panel.trials)


def holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune sector momentum before 2017, then evaluate the winner on train, test and full periods."""
    from pitfolio.plans import tuning

    panel = load_panel(spark, data_dir)
    return tuning.holdout_validation(panel, panel.trials, "2017").drop("n", "f", "v", "k")


def cluster_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune cluster momentum before 2017, then evaluate the winner on train, test and full periods."""
    from pitfolio.plans import tuning

    panel = load_panel(spark, data_dir, backfill=True)
    run = lambda p, best: backtest.cluster_momentum_returns(p, best.n, best.f, best.v, best.k)
    return tuning.holdout_validation(panel, panel.trials, "2017", tuning.cluster_parameter_sweep, run)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade cluster momentum each year with the setting that was best on all earlier months."""
    from pitfolio.plans import tuning

    panel = load_panel(spark, data_dir, backfill=True)
    return tuning.walk_forward(panel, panel.trials)


def trading_frequency_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover, Sharpe and break-even cost of the tuned cluster momentum for rebalances every 1 to 12 months."""
    from pitfolio.plans import tuning

    return tuning.frequency_costs(load_panel(spark, data_dir, backfill=True), *TUNED_CLUSTER)


def as_known_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector momentum on final returns beside the same rule on the rows that were loaded by each buy date."""
    from pitfolio.plans import studies

    return studies.as_known_backtest(load_panel(spark, data_dir, backfill=True), STUDY_N_PRICES)


def luck_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial and tuned cluster momentum against random portfolios of the same sizes on the same dates."""
    from pitfolio.plans import studies

    panel, (n, variance, k) = load_panel(spark, data_dir, backfill=True), TUNED_CLUSTER
    runs = {"initial": (CLUSTER_N, CLUSTER_F, CLUSTER_V, CLUSTER_K), "tuned": (n, TUNED_FREQUENCY, variance, k)}
    return reduce(DataFrame.unionByName, [studies.luck_test(panel, *r).select(F.lit(name).alias("setting"), "*") for name, r in runs.items()])


def ratio_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned cluster momentum without each ratio in turn: how its Sharpe ratio changes."""
    from pitfolio.plans import studies

    n, variance, k = TUNED_CLUSTER
    return studies.ratio_importance(load_panel(spark, data_dir, backfill=True), n, TUNED_FREQUENCY, variance, k)


def rebalance_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What tuned cluster momentum buys and sells at its latest rebalance."""
    from pitfolio.plans import studies

    n, variance, k = TUNED_CLUSTER
    return studies.rebalance_orders(load_panel(spark, data_dir, backfill=True), n, TUNED_FREQUENCY, variance, k)


def cluster_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trial of lookback, frequency, variance share and cluster count for cluster momentum."""
    from pitfolio.plans import tuning

    panel = load_panel(spark, data_dir)
    return tuning.cluster_parameter_sweep(panel, panel.trials)
