"""Point-in-time universes and snapshots for every rebalance date at once.

The decision date is a key column.  Each asset's rows meet once, ordered by their place in the
calendar, and a frame over the last months gives completeness, momentum and sector for every
buy date.  Nothing dated on or after a buy date can reach that date's rows,
because the frame ends on the date before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookback_join(prices: DataFrame, date_map: DataFrame) -> DataFrame:
    """Price rows on each buy date's lookback dates: ``keys..., buy_date, permno, date, lag, depth, ret``.

    ``date_map`` comes from :func:`pitfolio.operators.calendar.lookback_dates`.
    Price rows on dates outside the calendar never match.
    """
    return prices.select("permno", "date", "ret").join(date_map, "date")


def complete_history(lookback: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Assets with a row on every lookback date of a buy date (a null return still counts).

    Returns ``keys..., buy_date, permno, rows, priced, momentum, mean_ret, mask``
    where ``momentum`` is the gross return ``prod(1 + ret)`` over non-null
    returns (1 when all are null), ``mean_ret`` the mean non-null return and
    ``mask`` has bit ``lag - 1`` set where the return is non-null; ``rets``
    holds the lookback returns by lag (at most the lookback depth, so the
    array is bounded).
    """
    agg = lookback.groupBy(*keys, "buy_date", "permno").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("ret").alias("priced"),
        F.coalesce(F.product(F.col("ret") + 1), F.lit(1.0)).alias("momentum"),
        F.avg("ret").alias("mean_ret"),
        F.sum(F.when(F.col("ret").isNotNull(), F.expr("shiftleft(cast(1 as bigint), lag - 1)"))).alias("mask"),
        F.max("depth").alias("depth"),
        F.array_sort(F.collect_list(F.struct("lag", "ret"))).alias("lb"),
    )
    agg = agg.withColumn("rets", F.transform("lb", lambda s: s["ret"])).drop("lb")
    return agg.filter(F.col("rows") == F.col("depth")).drop("depth").withColumn(
        "mask", F.coalesce(F.col("mask"), F.lit(0).cast("long"))
    )


def histories(prices: DataFrame, ratios: DataFrame, calendar: DataFrame, n_prices: int, n_ratios: int = 1) -> DataFrame:
    """What each asset's last months hold, for every month in which it has a price row.

    ``calendar`` has ``date`` and ``idx``.  One shuffle by asset brings its rows together, each of them
    once; a frame over the calendar positions then holds the last ``n_prices`` months, however long the lookback is.

    ``ret`` may have any type.  Returns ``permno``, ``idx``, ``lookback`` (price rows of these months, latest first, as ``idx`` and
    ``ret``), ``ratio_rows`` (of the last ``n_ratios`` months), and ``ratio_date`` and ``sic2`` of the month's own ratio row.
    """
    price = prices.select("permno", "date", "ret", F.lit(None).cast("int").alias("sic2"), F.lit(True).alias("is_price"))
    ratio = ratios.select("permno", "date", F.lit(None).cast(prices.schema["ret"].dataType).alias("ret"), F.col("sic2").cast("int").alias("sic2"), F.lit(False).alias("is_price"))
    rows = price.unionByName(ratio).join(calendar, "date")
    last = lambda months: Window.partitionBy("permno").orderBy("idx").rangeBetween(1 - months, 0)
    seen = F.collect_list(F.when(F.col("is_price"), F.struct((-F.col("idx")).alias("back"), "ret"))).over(last(n_prices))
    found = rows.select(
        "permno", "idx", "is_price", seen.alias("seen"),
        F.count_if(~F.col("is_price")).over(last(n_ratios)).alias("ratio_rows"),
        F.max(F.when(~F.col("is_price"), F.col("date"))).over(last(1)).alias("ratio_date"),
        F.max("sic2").over(last(1)).alias("sic2"),
    )
    lookback = F.transform(F.array_sort("seen"), lambda s: F.struct((-s["back"]).alias("idx"), s["ret"].alias("ret")))
    return found.filter("is_price").select("permno", "idx", lookback.alias("lookback"), "ratio_rows", "ratio_date", "sic2")


def lookback_measures(rets: Column) -> list[Column]:
    """``rows``, ``priced``, ``momentum``, ``mean_ret``, ``mask`` and ``rets`` of an array of lookback returns, latest first.

    As in :func:`complete_history`.
    """
    present = F.filter(rets, lambda r: r.isNotNull())
    bits = F.transform(rets, lambda r, i: F.when(r.isNotNull(), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(0))
    return [
        F.size(rets).cast("long").alias("rows"),
        F.size(present).cast("long").alias("priced"),
        F.aggregate(present, F.lit(1.0), lambda total, r: total * (r + 1)).alias("momentum"),
        F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda total, r: total + r) / F.size(present)).alias("mean_ret"),
        F.aggregate(bits, F.lit(0).cast("long"), lambda total, b: total + b).alias("mask"),
        rets.alias("rets"),
    ]


def universe(prices: DataFrame, ratios: DataFrame, calendar: DataFrame, buys: DataFrame, n_prices: int = 1, n_ratios: int = 1) -> DataFrame:
    """Assets with a price row on each of the ``n_prices`` calendar dates before a buy date and a ratio row on each of the last ``n_ratios``.

    ``buys`` has ``buy_date`` and ``idx``.  Returns ``buy_date, permno, rows, priced, momentum, mean_ret, mask, rets,
    sic2, ratio_date``; the last two are of the latest ratio row.
    """
    held = histories(prices, ratios, calendar, n_prices, n_ratios)
    held = held.filter((F.size("lookback") == n_prices) & (F.col("ratio_rows") == n_ratios)).withColumn("idx", F.col("idx") + 1)
    return held.join(buys.select("buy_date", "idx"), "idx").select(
        "buy_date", "permno", *lookback_measures(F.col("lookback.ret")), "sic2", "ratio_date"
    )


def snapshot_prices(elig: DataFrame, price_map: DataFrame) -> DataFrame:
    """The lookback price rows a strategy may see at each buy date (universe assets only)."""
    each = elig.select("buy_date", "permno", "ratio_date", "sic2", F.posexplode("rets").alias("lag", "ret")).withColumn("lag", F.col("lag") + 1)
    return each.join(price_map, ["buy_date", "lag"]).select("buy_date", "permno", "date", "lag", "depth", "ret", "ratio_date", "sic2")


#: Months whose buy dates share one copy of the rows that they look back on.
SHARED_MONTHS = 4


def whole_rows(table: DataFrame, date_map: DataFrame, elig: DataFrame) -> DataFrame:
    """All columns of the universe assets' rows on each buy date's lookback dates.

    A row stands once per ``block`` of neighbouring buy dates, with those that see it as ``buy_dates``, so long lookbacks don't copy it each time.
    """
    wanted = elig.select("buy_date", "permno").join(date_map.select("buy_date", "date"), "buy_date")
    block = F.floor((12 * F.year("buy_date") + F.month("buy_date")) / SHARED_MONTHS).alias("block")
    seen = wanted.repartition("permno", "date").groupBy("permno", "date", block).agg(F.collect_list("buy_date").alias("buy_dates"))
    return table.join(seen, ["permno", "date"]).select("block", "buy_dates", *table.columns)


def snapshot_ratios(ratios: DataFrame, ratio_map: DataFrame, elig: DataFrame) -> DataFrame:
    """The lookback ratio rows a strategy may see at each buy date (universe assets only)."""
    return ratios.join(ratio_map.drop("depth"), "date").join(elig.select("buy_date", "permno"), ["buy_date", "permno"], "left_semi")
