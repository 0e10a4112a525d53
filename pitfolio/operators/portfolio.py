"""Weights to portfolio returns.

Weights are held unchanged from a buy date until its sell date (no drift,
no costs).  A position-month is a weight row times a price date in its
holding period; the portfolio return of a month is ``sum(weight * ret)``
with missing or null returns adding zero and no rescaling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitfolio.functions.stats import fall_from


def equal_weights(elig: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Weight ``1 / N`` on each eligible asset of a buy date (the whole-market rule)."""
    counts = elig.groupBy(*keys, "buy_date").agg(F.count(F.lit(1)).alias("N"))
    return (
        elig.select(*keys, "buy_date", "permno")
        .join(counts, [*keys, "buy_date"])
        .select(*keys, "buy_date", "permno", (F.lit(1.0) / F.col("N")).alias("weight"))
    )


def market_returns(prices: DataFrame) -> DataFrame:
    """Plain mean of all non-null returns per date, over every priced asset."""
    return prices.groupBy("date").agg(
        F.avg("ret").alias("market_ret"),
        F.count(F.lit(1)).alias("assets"),
    )


def position_months(weights: DataFrame, hold: DataFrame, prices: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every held asset in every price month of its holding period, with its return (null if none)."""
    pos = weights.join(hold.select(*keys, "buy_date", "date"), [*keys, "buy_date"], "inner")
    return pos.join(prices.select("permno", "date", "ret"), ["permno", "date"], "left")


def weighted_returns(weights: DataFrame, hold: DataFrame, prices: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``sum(weight * ret)`` per (keys, buy_date, date) over the requested holding dates."""
    pos = position_months(weights, hold, prices, keys)
    return pos.groupBy(*keys, "buy_date", "date").agg(
        F.sum(F.col("weight") * F.coalesce(F.col("ret"), F.lit(0.0))).alias("ret")
    )


def portfolio_returns(
    weights: DataFrame,
    hold: DataFrame,
    prices: DataFrame,
    weight_keys: Sequence[str] = (),
    series_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Monthly portfolio return for each series: ``series_keys..., date, ret``.

    ``hold`` (from :func:`pitfolio.operators.calendar.holding_dates`) fixes the
    months; a month whose period holds nothing earns 0.  ``weight_keys`` key
    the weights and may be a subset of ``series_keys`` (a sweep reuses one
    selection for every rebalance frequency).
    """
    series_keys = list(weight_keys if series_keys is None else series_keys)
    wanted = hold.select(*weight_keys, "buy_date", "date").distinct()
    sums = weighted_returns(weights, wanted, prices, weight_keys)
    joined = hold.join(sums, [*weight_keys, "buy_date", "date"], "left")
    return joined.select(*series_keys, "date", F.coalesce(F.col("ret"), F.lit(0.0)).alias("ret"))


def with_wealth(returns: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``wealth`` (running product of ``1 + ret``) and ``drawdown`` from its running peak."""
    w = (Window.partitionBy(*keys) if keys else Window).orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = returns.withColumn("wealth", F.product(F.col("ret") + 1).over(w))
    peak = F.max("wealth").over(w)
    return out.withColumn("drawdown", fall_from("wealth", peak))
