"""The decision calendar, rebalance schedules and date maps.

Every interval in the workflow is a count of calendar positions, so the
range conditions of a backtest ("the n dates before t", "months after the
buy date up to the sell date") become equi-joins on a position column.
Calendar-derived tables hold one row per month (times a lookback depth or a
trial key), so they are bounded by the length of the history, never by the
number of assets; :func:`bounded_broadcast` broadcasts them only when that
bound is known and small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest calendar-derived table that is broadcast instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, row_bound: int | None) -> DataFrame:
    """Broadcast ``df`` when its proven row bound is within the limit; otherwise leave it to a shuffle join."""
    if row_bound is not None and row_bound <= BROADCAST_ROW_LIMIT:
        return F.broadcast(df)
    return df


def _as_col(v: int | str | Column) -> Column:
    if isinstance(v, Column):
        return v
    return F.lit(v) if isinstance(v, int) else F.col(v)


def check_depth(**params: int) -> None:
    """Lookback depths and frequencies are counts of months and must be at least 1."""
    for name, value in params.items():
        if isinstance(value, int) and value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")


def trading_calendar(ratios: DataFrame) -> DataFrame:
    """Sorted distinct ratio dates with their 0-based position ``idx``.

    The global window sees one row per month only (after ``distinct``).
    """
    dates = ratios.select("date").distinct()
    return dates.select("date", (F.row_number().over(Window.orderBy("date")) - 1).cast("int").alias("idx"))


def rebalance_dates(
    calendar: DataFrame,
    n_prices: int | str = 1,
    n_ratios: int | str = 1,
    frequency: int | str = 1,
) -> DataFrame:
    """Calendar dates from position ``w = max(n_prices, n_ratios)`` on, every ``frequency``-th.

    Parameters may be ints or names of columns already on ``calendar`` (one
    row per trial and date), which is how a parameter sweep runs every
    setting in one plan.  The final date is included.
    """
    check_depth(n_prices=n_prices, n_ratios=n_ratios, frequency=frequency)
    w = F.greatest(_as_col(n_prices), _as_col(n_ratios))
    f = _as_col(frequency)
    cond = (F.col("idx") >= w) & (((F.col("idx") - w) % f) == 0)
    return calendar.filter(cond).withColumnRenamed("date", "buy_date")


def holding_periods(buys: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pair each buy date with the next one as its sell date; the last buy date is dropped.

    Keeps ``buy_idx`` and ``sell_idx`` (calendar positions) for the position maps.
    """
    w = Window.partitionBy(*keys).orderBy("buy_date") if keys else Window.orderBy("buy_date")
    paired = buys.select(
        *keys,
        "buy_date",
        F.col("idx").alias("buy_idx"),
        F.lead("buy_date").over(w).alias("sell_date"),
        F.lead("idx").over(w).alias("sell_idx"),
    )
    return paired.filter(F.col("sell_date").isNotNull())


#: Months with a return are the bits of a 64-bit number.
MAX_LOOKBACK = 63


def lookback_dates(
    calendar: DataFrame,
    buys: DataFrame,
    depth: int | str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """For each buy date, the ``depth`` calendar dates strictly before it.

    Returns ``keys..., buy_date, date, lag, depth`` with ``lag`` 1 for the
    date just before the buy date.  ``depth`` may be a column of ``buys``; more than
    :data:`MAX_LOOKBACK` months are an error.
    """
    d = _as_col(depth)
    too_deep = F.raise_error(F.lit(f"a lookback holds at most {MAX_LOOKBACK} months")).cast("int")
    d = F.when(d > MAX_LOOKBACK, too_deep).otherwise(d)
    exploded = buys.select(
        *keys,
        "buy_date",
        F.col("idx").alias("buy_idx"),
        d.alias("depth"),
        F.explode(F.sequence(F.col("idx") - d, F.col("idx") - 1)).alias("idx"),
    )
    return exploded.join(calendar, "idx").select(
        *keys, "buy_date", "date", (F.col("buy_idx") - F.col("idx")).cast("int").alias("lag"), "depth"
    )


def price_date_positions(calendar: DataFrame, price_dates: DataFrame) -> DataFrame:
    """Each distinct price date with ``prev_idx``: position of the latest calendar date strictly before it.

    An as-of lookup done as one running ``max`` over the merged, sorted list of
    calendar and price dates (both one row per month).  A price date falling
    on a calendar date belongs to the period that ends there, so price rows
    sort before calendar rows on ties.
    """
    marks = calendar.select("date", F.col("idx"), F.lit(1).alias("kind")).unionByName(
        price_dates.select("date", F.lit(None).cast("int").alias("idx"), F.lit(0).alias("kind"))
    )
    w = Window.orderBy("date", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        marks.withColumn("prev_idx", F.max("idx").over(w))
        .filter((F.col("kind") == 0) & F.col("prev_idx").isNotNull())
        .select("date", "prev_idx")
    )


def holding_dates(periods: DataFrame, positions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct price dates ``d`` with ``buy_date < d <= sell_date``, one row per (keys, date).

    ``periods`` comes from :func:`holding_periods`; ``positions`` from
    :func:`price_date_positions`.  Periods are expanded into calendar
    positions and matched by equality, so no range join is needed.
    """
    spans = periods.select(
        *keys,
        "buy_date",
        "sell_date",
        F.explode(F.sequence(F.col("buy_idx"), F.col("sell_idx") - 1)).alias("prev_idx"),
    )
    return spans.join(positions, "prev_idx").select(*keys, "buy_date", "sell_date", "date")
