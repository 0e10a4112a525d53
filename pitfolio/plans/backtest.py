"""Backtests as one plan over all rebalance dates.

No rebalance date reads the result of an earlier one, so the date loop of a
classic backtester becomes a ``buy_date`` key: eligibility, selection and
returns for every date are computed together with joins and aggregates.
A parameter sweep adds trial keys (``n``, ``f``) the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitfolio.operators.calendar import (
    bounded_broadcast,
    holding_dates,
    holding_periods,
    lookback_dates,
    price_date_positions,
    rebalance_dates,
)
from pitfolio.operators.pit import lookback_join, snapshot_prices, snapshot_ratios, universe
from pitfolio.operators.portfolio import equal_weights, portfolio_returns, with_wealth
from pitfolio.operators.selection import depth_weights, greedy_depth_of, rank_in_cluster
from pitfolio.plans.panel import Panel

# Longest lookback or holding span accepted by the sweeps, in months.
MAX_SWEEP_DEPTH = 12


def schedule(panel: Panel, n_prices: int = 1, n_ratios: int = 1, frequency: int = 1) -> DataFrame:
    """Rebalance dates ``buy_date, idx`` of one setting (final date included)."""
    return rebalance_dates(panel.calendar, n_prices, n_ratios, frequency)


def date_map(panel: Panel, buys: DataFrame, depth: int | str, keys: Sequence[str] = (), depth_bound: int = MAX_SWEEP_DEPTH, key_bound: int = 1) -> DataFrame:
    """Lookback map of ``buys``, broadcast when its size bound (months x depth x keys) is small."""
    bound = panel.months * (depth if isinstance(depth, int) else depth_bound) * key_bound
    return bounded_broadcast(lookback_dates(panel.calendar, buys, depth, keys), bound)


def eligible(panel: Panel, buys: DataFrame, n_prices: int = 1, n_ratios: int = 1) -> DataFrame:
    """Universe per buy date: complete price and ratio history, with momentum and sector."""
    small = lambda df: bounded_broadcast(df, panel.months)
    return universe(panel.prices, panel.ratios, small(panel.calendar), small(buys), n_prices, n_ratios)


def snapshot(
    panel: Panel,
    buys: DataFrame,
    n_prices: int = 1,
    n_ratios: int = 1,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What a strategy may see at every buy date: ``(universe, price rows, ratio rows)``."""
    elig = eligible(panel, buys, n_prices, n_ratios)
    prices_seen = snapshot_prices(elig, date_map(panel, buys, n_prices))
    return elig, prices_seen, snapshot_ratios(panel.ratios, date_map(panel, buys, n_ratios), elig)


def holding_calendar(panel: Panel, buys: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Price months of each holding period: ``keys..., buy_date, sell_date, date``."""
    periods = holding_periods(buys, keys)
    positions = price_date_positions(panel.calendar, panel.price_dates)
    return holding_dates(periods, positions, keys)


def backtest_returns(
    panel: Panel,
    weights: DataFrame,
    buys: DataFrame,
    keys: Sequence[str] = (),
    weight_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Monthly ``date, ret, wealth, drawdown`` of holding ``weights`` between rebalances."""
    hold = holding_calendar(panel, buys, keys)
    rets = portfolio_returns(weights, hold, panel.prices, keys if weight_keys is None else weight_keys, keys)
    return with_wealth(rets, keys)


Rule = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


def rolling_backtest(
    panel: Panel,
    rule: Rule,
    n_prices: int = 1,
    n_ratios: int = 1,
    frequency: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Apply an allocation rule at every rebalance date and compound its returns.

    ``rule(universe, price_rows, ratio_rows)`` receives the point-in-time
    snapshot of all dates at once and returns ``buy_date, permno, weight``.
    Returns ``(weights, returns)``.
    """
    buys = schedule(panel, n_prices, n_ratios, frequency)
    elig, prices_seen, ratios_seen = snapshot(panel, buys, n_prices, n_ratios)
    weights = rule(elig, prices_seen, ratios_seen).select("buy_date", "permno", "weight")
    return weights, backtest_returns(panel, weights, buys)


def whole_market_rule(elig: DataFrame, prices_seen: DataFrame, ratios_seen: DataFrame) -> DataFrame:
    """Equal weight on every eligible asset: the baseline that holds the whole market."""
    return equal_weights(elig)


def equal_weight_returns(panel: Panel) -> DataFrame:
    """Baseline backtest: every eligible asset equally, rebalanced monthly (n_prices = n_ratios = 1)."""
    _, rets = rolling_backtest(panel, whole_market_rule, 1, 1, 1)
    return rets.select("date", "ret", "wealth", "drawdown")


def equal_weight_positions(panel: Panel) -> DataFrame:
    """Number of assets held at each rebalance of the baseline backtest (held ones only)."""
    buys = schedule(panel, 1, 1, 1)
    periods = holding_periods(buys)
    elig = eligible(panel, buys, 1, 1)
    counts = elig.groupBy("buy_date").agg(F.count(F.lit(1)).alias("positions"))
    return periods.select("buy_date").join(counts, "buy_date", "left").select(
        "buy_date", F.coalesce(F.col("positions"), F.lit(0).cast("long")).alias("positions")
    )


def momentum_ranks(panel: Panel, buys: DataFrame, n_prices: int, n_ratios: int = 1) -> dict[str, DataFrame]:
    """Eligible assets ranked by momentum within their sector: tables ``elig``, ``lookback`` and ``ranked``."""
    elig = eligible(panel, buys, n_prices, n_ratios)
    return {"elig": elig, "lookback": lookback_join(panel.prices, date_map(panel, buys, n_prices)), "ranked": rank_in_cluster(elig)}


def momentum_weights(elig: DataFrame, cluster: str = "sic2", keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Momentum leaders of each cluster down to the greedy depth: ``(depths, weights)``.

    ``elig`` has one row per ``keys..., buy_date, permno`` with its lookback
    statistics and the column ``cluster``; a sweep adds its parameters as keys.
    """
    ranked = rank_in_cluster(elig, cluster, keys).persist(StorageLevel.MEMORY_AND_DISK)
    depths = greedy_depth_of(ranked, keys)
    return depths, depth_weights(ranked, depths, cluster, keys)


def sector_momentum(panel: Panel, n_prices: int = 3, n_ratios: int = 1, frequency: int = 1) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sector momentum for one setting: ``(buys, depths, weights)``."""
    buys = schedule(panel, n_prices, n_ratios, frequency)
    return buys, *momentum_weights(eligible(panel, buys, n_prices, n_ratios))


def sector_momentum_returns(panel: Panel, n_prices: int = 3, n_ratios: int = 1, frequency: int = 1) -> DataFrame:
    """Backtest of sector momentum: ``date, ret, wealth, drawdown``."""
    buys, _, weights = sector_momentum(panel, n_prices, n_ratios, frequency)
    return backtest_returns(panel, weights.select("buy_date", "permno", "weight"), buys).select(
        "date", "ret", "wealth", "drawdown"
    )


def sector_momentum_rule(elig: DataFrame, prices_seen: DataFrame, ratios_seen: DataFrame) -> DataFrame:
    """Allocation rule: sector momentum leaders to the greedy depth, from the snapshot alone."""
    return momentum_weights(elig)[1]


def ratio_points(panel: Panel, elig: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unit-length ratio vectors of the eligible assets on each buy date's ratio date."""
    from pitfolio.operators.features import normalize_features

    feats = normalize_features(panel.ratios, panel.kept).withColumnRenamed("date", "ratio_date")
    return elig.select(*keys, "buy_date", "permno", "ratio_date").join(feats, ["permno", "ratio_date"])


def kmeans_clusters(panel: Panel, variance: float, k: int) -> Callable[[DataFrame], DataFrame]:
    """Cluster rule: normalise, reduce by PCA to the variance share, then k-means, per buy date."""
    from pitfolio.operators.features import reduce_and_cluster

    def rule(elig: DataFrame) -> DataFrame:
        runs = elig.select("buy_date").distinct().withColumns({"v": F.lit(variance), "k": F.lit(k)})
        return reduce_and_cluster(ratio_points(panel, elig), runs, len(panel.kept) + 1).drop("v", "k")

    return rule


def cluster_momentum(
    panel: Panel, n_prices: int = 3, frequency: int = 1, variance: float = 0.9, k: int = 15
) -> tuple[DataFrame, DataFrame]:
    """Cluster momentum for one setting, with clusters from per-date k-means: ``(buys, weights)``."""
    buys = schedule(panel, n_prices, 1, frequency)
    return buys, cluster_weights(panel, buys, n_prices, variance, k)[1]


def cluster_weights(panel: Panel, buys: DataFrame, n_prices: int, variance: float, k: int) -> tuple[DataFrame, DataFrame]:
    """Clustered assets of the given buy dates, and the weights of their momentum leaders: ``(assets, weights)``."""
    # Clustering reads the universe several times.
    elig = eligible(panel, buys, n_prices, 1).checkpoint()
    elig = elig.join(kmeans_clusters(panel, variance, k)(elig), ["buy_date", "permno"])
    return elig, momentum_weights(elig, "cluster")[1]


def cluster_momentum_returns(
    panel: Panel, n_prices: int = 3, frequency: int = 1, variance: float = 0.9, k: int = 15
) -> DataFrame:
    """Backtest of cluster momentum: ``date, ret, wealth, drawdown``."""
    buys, weights = cluster_momentum(panel, n_prices, frequency, variance, k)
    return backtest_returns(panel, weights.select("buy_date", "permno", "weight"), buys).select(
        "date", "ret", "wealth", "drawdown"
    )
