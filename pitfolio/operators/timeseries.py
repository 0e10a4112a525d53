"""Running and sliding statistics of return series.

A return series is ``(series, date, ret)``.  Windows are partitioned by the
series key and ordered by date, so each task holds one series' months.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitfolio.functions.stats import fall_from, safe_div


def _running(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def cumulative_returns(returns: DataFrame, keys: Sequence[str] = ("series",)) -> DataFrame:
    """Growth of one unit: running product of ``1 + ret`` skipping nulls; null on a null-return row."""
    growth = F.product(F.col("ret") + 1).over(_running(keys))
    return returns.select(*keys, "date", F.when(F.col("ret").isNotNull(), growth).alias("wealth"))


def drawdown_curves(wealth: DataFrame, keys: Sequence[str] = ("series",)) -> DataFrame:
    """Drawdown from the running peak; the peak starts at the first wealth value, not at 1."""
    present = wealth.filter(F.col("wealth").isNotNull())
    peak = F.max("wealth").over(_running(keys))
    out = present.withColumn("peak", peak)
    return out.select(*keys, "date", "wealth", "peak", fall_from("wealth", "peak").alias("drawdown"))


def rolling_sharpe(returns: DataFrame, window: int = 12, keys: Sequence[str] = ("series",)) -> DataFrame:
    """``sqrt(window) * mean / std`` over each row and the ``window - 1`` rows before it.

    Null until the frame holds ``window`` rows, when any of them is null, or
    when the deviation is zero.  No risk-free rate.
    """
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(1 - window, Window.currentRow)
    full = (F.count(F.lit(1)).over(w) == window) & (F.count("ret").over(w) == window)
    sharpe = F.lit(math.sqrt(window)) * safe_div(F.avg("ret").over(w), F.stddev_samp("ret").over(w))
    return returns.select(*keys, "date", F.when(full, sharpe).alias("sharpe"))
