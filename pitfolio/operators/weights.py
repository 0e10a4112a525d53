"""User target weights: validation, holding periods, returns and turnover.

User strategies rebalance on their own dates, which need not be calendar
dates, so a holding period ``(buy_date, sell_date]`` is expanded into the
month ends it contains and matched to price dates by equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitfolio.operators.analytics import next_month_end


def clean_weights(target: DataFrame) -> DataFrame:
    """Non-null weights, identical rows once, weights of one (strategy, buy_date, permno) summed."""
    rows = target.filter(F.col("weight").isNotNull()).distinct()
    return rows.groupBy("strategy", "buy_date", "permno").agg(F.sum("weight").alias("weight"))


def strategy_periods(target: DataFrame) -> DataFrame:
    """Each strategy's rebalance dates paired with the next one; the last is dropped."""
    dates = target.select("strategy", "buy_date").distinct()
    w = Window.partitionBy("strategy").orderBy("buy_date")
    return dates.withColumn("sell_date", F.lead("buy_date").over(w)).filter(F.col("sell_date").isNotNull())


def period_month_ends(periods: DataFrame, price_dates: DataFrame) -> DataFrame:
    """Price dates ``d`` with ``buy_date < d <= sell_date``: ``strategy, buy_date, sell_date, date``."""
    first = F.when(F.last_day("buy_date") > F.col("buy_date"), F.last_day("buy_date")).otherwise(next_month_end("buy_date"))
    span = F.months_between(F.last_day("sell_date"), first).cast("int")
    months = periods.select(
        "strategy", "buy_date", "sell_date", first.alias("first"), F.explode(F.sequence(F.lit(0), F.greatest(span, F.lit(-1)))).alias("i")
    )
    months = months.select("strategy", "buy_date", "sell_date", F.last_day(F.add_months("first", F.col("i"))).alias("date"))
    months = months.filter(F.col("date") <= F.col("sell_date"))
    return months.join(price_dates, "date").select("strategy", "buy_date", "sell_date", "date")


def holding_returns(target: DataFrame, prices: DataFrame, price_dates: DataFrame) -> DataFrame:
    """Position-months: each weight row in each price month of its period, with the asset's return."""
    hold = period_month_ends(strategy_periods(target), price_dates)
    pos = clean_weights(target).join(hold.select("strategy", "buy_date", "date"), ["strategy", "buy_date"])
    return pos.join(prices.select("permno", "date", "ret"), ["permno", "date"], "left").select(
        "strategy", "buy_date", "permno", "date", "weight", "ret"
    )


def strategy_returns(target: DataFrame, prices: DataFrame, price_dates: DataFrame) -> DataFrame:
    """Monthly return of each user strategy: ``sum(weight * ret)``, missing returns adding 0."""
    hold = period_month_ends(strategy_periods(target), price_dates).select("strategy", "date")
    pos = holding_returns(target, prices, price_dates)
    sums = pos.groupBy("strategy", "date").agg(F.sum(F.col("weight") * F.coalesce(F.col("ret"), F.lit(0.0))).alias("ret"))
    return hold.join(sums, ["strategy", "date"], "left").select(
        "strategy", "date", F.coalesce(F.col("ret"), F.lit(0.0)).alias("ret")
    )


def holdings_count(target: DataFrame) -> DataFrame:
    """Positions, longs and shorts per strategy and rebalance date (0 where nothing is held)."""
    dates = target.select("strategy", "buy_date").distinct()
    w = clean_weights(target)
    counts = w.groupBy("strategy", "buy_date").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("weight") > 0).alias("long"),
        F.count_if(F.col("weight") < 0).alias("short"),
    )
    zero = F.lit(0).cast("long")
    return dates.join(counts, ["strategy", "buy_date"], "left").select(
        "strategy", "buy_date",
        F.coalesce("positions", zero).alias("positions"),
        F.coalesce("long", zero).alias("long"),
        F.coalesce("short", zero).alias("short"),
    )


def weight_validation(target: DataFrame, prices: DataFrame) -> DataFrame:
    """Per strategy and date: repeated rows, null weights, total, shorts, unknown and unpriced ids.

    The total counts as 1 when it is within 1e-6 of 1; the deviation is
    rounded to 9 places first, so summation order cannot flip a total that
    sits on the boundary.
    """
    raw = target.groupBy("strategy", "buy_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("weight").isNull()).alias("null_weights"),
    )
    distinct = target.distinct()
    dist = distinct.groupBy("strategy", "buy_date").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight_sum"),
        F.count_if(F.col("weight") < 0).alias("negative"),
    )
    ids = target.select("strategy", "buy_date", "permno").distinct()
    known = prices.select("permno").distinct().withColumn("known", F.lit(True))
    nxt = prices.select("permno", F.col("date").alias("next_date")).withColumn("priced_next", F.lit(True))
    flags = (
        ids.join(known, "permno", "left")
        .withColumn("next_date", next_month_end("buy_date"))
        .join(nxt, ["permno", "next_date"], "left")
        .groupBy("strategy", "buy_date")
        .agg(
            F.count_if(F.col("known").isNull()).alias("unknown_ids"),
            F.count_if(F.col("priced_next").isNull()).alias("unpriced_next"),
        )
    )
    out = raw.join(dist, ["strategy", "buy_date"]).join(flags, ["strategy", "buy_date"])
    valid = (
        (F.col("null_weights") == 0)
        & (F.col("repeated_rows") == 0)
        & (F.col("unknown_ids") == 0)
        & F.round("weight_sum", 9).between(0.999999, 1.000001)
    )
    out = out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
    return out.select(
        "strategy", "buy_date", "rows", "repeated_rows", "null_weights", "weight_sum", "negative",
        "unknown_ids", "unpriced_next", valid.alias("valid"),
    )


def portfolio_turnover(target: DataFrame) -> DataFrame:
    """Half the summed absolute weight change from the previous target, with added and dropped ids."""
    dates = target.select("strategy", "buy_date").distinct()
    w = Window.partitionBy("strategy").orderBy("buy_date")
    nxt = dates.withColumn("next_buy", F.lead("buy_date").over(w))
    cur = clean_weights(target)
    prev = cur.join(nxt, ["strategy", "buy_date"]).filter(F.col("next_buy").isNotNull()).select(
        "strategy", F.col("next_buy").alias("buy_date"), "permno", F.col("weight").alias("old")
    )
    both = cur.join(prev, ["strategy", "buy_date", "permno"], "full_outer")
    agg = both.groupBy("strategy", "buy_date").agg(
        (F.sum(F.abs(F.coalesce("weight", F.lit(0.0)) - F.coalesce("old", F.lit(0.0)))) / 2).alias("turnover"),
        F.count_if(F.col("weight").isNotNull() & F.col("old").isNull()).alias("added"),
        F.count_if(F.col("weight").isNull() & F.col("old").isNotNull()).alias("dropped"),
    )
    zero = F.lit(0).cast("long")
    return dates.join(agg, ["strategy", "buy_date"], "left").select(
        "strategy", "buy_date",
        F.coalesce("turnover", F.lit(0.0)).alias("turnover"),
        F.coalesce("added", zero).alias("added"),
        F.coalesce("dropped", zero).alias("dropped"),
    )
