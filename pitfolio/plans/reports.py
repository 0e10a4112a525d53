"""Reports of any set of strategies beside the market.

A strategy is a series of monthly returns and its positions per rebalance,
however both came about; all of them are reported in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitfolio.operators import metrics, timeseries
from pitfolio.operators.calendar import holding_periods


def rebalance_positions(buys: DataFrame, weights: DataFrame) -> DataFrame:
    """Assets given a weight at each rebalance that has a sell date: ``buy_date, sell_date, positions``."""
    counts = weights.groupBy("buy_date").agg(F.count(F.lit(1)).alias("positions"))
    held = holding_periods(buys).select("buy_date", "sell_date").join(counts, "buy_date", "left")
    return held.withColumn("positions", F.coalesce("positions", F.lit(0).cast("long")))


def series_curves(series: DataFrame, window: int = 12) -> DataFrame:
    """Monthly curves of each series: ``series, date, ret, wealth, drawdown, rolling_sharpe``."""
    keys = ["series", "date"]
    wealth = timeseries.cumulative_returns(series)
    falls = timeseries.drawdown_curves(wealth).select(*keys, "drawdown")
    rolling = timeseries.rolling_sharpe(series, window).withColumnRenamed("sharpe", "rolling_sharpe")
    return series.select(*keys, "ret").join(wealth, keys).join(falls, keys, "left").join(rolling, keys)


def strategy_report(curves: DataFrame, market: DataFrame, positions: DataFrame) -> DataFrame:
    """Metrics, beta, final wealth, worst drawdown and position counts of each series.

    ``curves`` comes from :func:`series_curves` and may hold the market itself;
    ``positions`` is ``series, buy_date, positions``.  A series without positions
    is no strategy: its beta and position counts are null.
    """
    held = positions.groupBy("series").agg(F.min("positions").alias("min_positions"), F.max("positions").alias("max_positions"))
    ends = curves.groupBy("series").agg(
        F.product(F.col("ret") + 1).alias("final_wealth"), F.min("drawdown").alias("max_drawdown")
    )
    traded = curves.join(held, "series", "left_semi")
    beta = metrics.market_beta(traded, market, keys=["series"]).drop("dates")
    out = metrics.return_metrics(curves).join(ends, "series").join(beta, "series", "left").join(held, "series", "left")
    return out.select(
        "series", "months", "mean", "std", "sharpe", "skew", "kurtosis", "beta",
        "final_wealth", "max_drawdown", "min_positions", "max_positions",
    )
