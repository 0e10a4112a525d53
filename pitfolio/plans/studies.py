"""Studies of the built-in strategies: what late data hides, whether skill beats luck, which ratios help, what to trade now."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitfolio.functions.parsing import month_end, parse_return
from pitfolio.functions.stats import safe_div
from pitfolio.operators import cleaning
from pitfolio.operators.features import normalize_features, reduce_and_cluster
from pitfolio.operators.metrics import SQRT12, market_beta
from pitfolio.operators.pit import histories, lookback_measures
from pitfolio.operators.portfolio import market_returns, position_months
from pitfolio.plans import backtest
from pitfolio.plans.panel import Panel
from pitfolio.plans.tuning import sharpe_score

# ---------------------------------------------------------------- returns as they were known


def known_returns(panel: Panel, n: int) -> DataFrame:
    """``permno, date, ret``, where ``ret[i]`` is what was known of the return ``i + 1`` calendar dates later.

    Only raw rows loaded by the end of that day count, and of these the latest load wins.  An entry is a
    structure with the return, or null if no row had come yet.  The versions of an asset-month meet once, whatever ``n`` is.
    """
    ahead = Window.orderBy("date")
    days = panel.calendar.select("date", *[F.lead("date", i + 1).over(ahead).alias(f"day{i}") for i in range(n)])
    rows = panel.raw_prices.select("permno", month_end("date").alias("date"), parse_return("ret").alias("ret"), "loaded_at")
    rows = cleaning.time_cutoff(rows, panel.max_time) if panel.max_time else rows.filter(F.col("date").isNotNull())
    version = F.struct("loaded_at", F.col("ret").isNotNull().alias("has_ret"), "ret")
    in_time = lambda i: F.col("loaded_at") < F.date_add(f"day{i}", 1).cast("timestamp_ntz")
    latest = [F.max(F.when(in_time(i), version)) for i in range(n)]
    found = rows.join(backtest.bounded_broadcast(days, panel.months), "date").groupBy("permno", "date").agg(F.array(*latest).alias("known"))
    return found.select("permno", "date", F.transform("known", lambda k: F.when(k.isNotNull(), F.struct(k["ret"].alias("ret")))).alias("ret"))


def known_universe(panel: Panel, buys: DataFrame, n: int) -> DataFrame:
    """:func:`pitfolio.plans.backtest.eligible` as it stood on each buy date: an asset needs a row loaded by then for every month."""
    small = lambda df: backtest.bounded_broadcast(df, panel.months)
    held = histories(known_returns(panel, n), panel.ratios, small(panel.calendar), n).filter((F.size("lookback") == n) & (F.col("ratio_rows") == 1))
    seen = held.withColumn("seen", F.transform("lookback", lambda month, i: F.get(month["ret"], i))).filter(F.forall("seen", lambda s: s.isNotNull()))
    seen = seen.withColumn("idx", F.col("idx") + 1).join(small(buys.select("buy_date", "idx")), "idx")
    return seen.select("buy_date", "permno", *lookback_measures(F.col("seen.ret")), "sic2", "ratio_date")


def as_known_backtest(panel: Panel, n: int = 3) -> DataFrame:
    """Sector momentum chosen from the final returns beside the same rule on what was loaded by each buy date.

    Both earn the final returns, so ``gap`` is what late and restated rows add to the backtest.
    """
    buys = backtest.schedule(panel, n)
    runs = {"final": backtest.eligible(panel, buys, n), "known": known_universe(panel, buys, n)}
    earned = []
    for name, elig in runs.items():
        weights = backtest.momentum_weights(elig)[1].select("buy_date", "permno", "weight")
        rets = backtest.backtest_returns(panel, weights, buys)
        earned.append(rets.select(F.col("date").alias("date"), F.col("ret").alias(f"{name}_ret"), F.col("wealth").alias(f"{name}_wealth")))
    gap = (F.col("final_ret") - F.col("known_ret")).alias("gap")
    return earned[0].join(earned[1], "date").select("date", "final_ret", "known_ret", gap, "final_wealth", "known_wealth")


# ---------------------------------------------------------------- orders


def rebalance_orders(panel: Panel, n: int, frequency: int, variance: float, k: int) -> DataFrame:
    """What cluster momentum buys and sells at its latest rebalance; only the last two dates are worked out."""
    buys = backtest.schedule(panel, n, 1, frequency)
    # One row per month.
    dated = buys.select("buy_date", "idx", F.row_number().over(Window.orderBy(F.desc("buy_date"))).alias("turn"))
    last = dated.filter("turn <= 2").withColumn("latest", F.max("buy_date").over(Window.partitionBy())).checkpoint()
    _, weights = backtest.cluster_weights(panel, last.select("buy_date", "idx"), n, variance, k)
    weight = lambda turn: F.coalesce(F.sum(F.when(F.col("turn") == turn, F.col("weight"))), F.lit(0.0))
    trades = weights.join(last.drop("idx"), "buy_date").groupBy("permno", "latest")
    trades = trades.agg(weight(2).alias("old_weight"), weight(1).alias("new_weight")).checkpoint()
    rows = panel.prices_full.join(trades.select("permno", "latest"), "permno").filter(F.col("date") <= F.col("latest"))
    names = rows.groupBy("permno").agg(F.max(F.struct("date", "ticker", "comnam")).alias("name"))
    return trades.join(names, "permno", "left").select(
        F.col("latest").alias("buy_date"), "permno", "name.ticker", "name.comnam", "old_weight", "new_weight",
        (F.col("new_weight") - F.col("old_weight")).alias("trade"),
    )


# ---------------------------------------------------------------- ratios left out


def ratio_importance(panel: Panel, n: int, frequency: int, variance: float, k: int) -> DataFrame:
    """Cluster momentum with all features (``none``) and without each of them, all runs in one plan.

    A feature that is left out counts as 0 before vectors are scaled, which adds nothing to any distance.
    """
    features = [*panel.kept, "sic2"]
    names = F.explode(F.array(*map(F.lit, ["none", *features]))).alias("left_out")
    buys = backtest.schedule(panel, n, 1, frequency)
    elig = backtest.eligible(panel, buys, n).checkpoint()
    rows = panel.ratios.join(elig.select("buy_date", "permno", F.col("ratio_date").alias("date")), ["permno", "date"])
    rows = rows.filter(F.col("sic2").isNotNull()).select("*", names)
    rows = rows.withColumns({c: F.when(F.col("left_out") == c, 0.0).otherwise(F.col(c)) for c in features})
    keys = ["left_out", "buy_date"]
    points = normalize_features(rows, panel.kept, keys=keys)
    runs = buys.select(names, "buy_date").withColumns({"v": F.lit(variance), "k": F.lit(k)})
    labels = reduce_and_cluster(points, runs, len(features), keys).drop("v", "k")
    _, weights = backtest.momentum_weights(elig.join(labels, ["buy_date", "permno"]), "cluster", ["left_out"])
    rets = backtest.backtest_returns(panel, weights.drop("cluster"), buys.select("*", names), ["left_out"]).checkpoint()
    scores = panel.spark.range(1).select(names).join(sharpe_score(rets, ["left_out"]), "left_out", "left")
    beta = market_beta(rets, market_returns(panel.prices), ["left_out"]).drop("dates")
    whole = F.max(F.when(F.col("left_out") == "none", F.col("sharpe"))).over(Window.partitionBy())
    scores = scores.fillna(0, ["months"]).withColumn("change", F.col("sharpe") - whole)
    return scores.join(beta, "left_out", "left").select("left_out", "months", "sharpe", "change", "beta")


# ---------------------------------------------------------------- luck

#: Assets of one buy date that one task draws from.
POOL_BLOCK = 2_000


def _draw(runs: int, seed: int):
    """Sum up the returns of the assets that each run draws from one block of a buy date's pool."""

    def totals(block: pd.DataFrame) -> pd.DataFrame:
        first = block.iloc[0]
        day, own = pd.Timestamp(first["buy_date"]).toordinal(), int(first["block"])
        rets = np.vstack(block.sort_values("permno")["rets"])
        # Every block of a date makes the same split of each run's assets among the blocks, and reads off its own share.
        split = np.random.default_rng([seed, day]).multivariate_hypergeometric(first["sizes"], int(first["positions"]), size=runs)
        order = np.random.default_rng([seed, day, own + 1]).random((runs, len(rets))).argsort(axis=1).argsort(axis=1)
        drawn = (order < split[:, [own]]) @ rets
        return pd.DataFrame({"buy_date": first["buy_date"], "run": np.arange(runs), "totals": list(drawn)})

    return totals


def random_returns(pool: DataFrame, positions: DataFrame, hold: DataFrame, prices: DataFrame, runs: int, seed: int = 1) -> DataFrame:
    """Monthly returns ``run, date, ret`` of portfolios drawn at random from each buy date's ``pool``.

    A run holds ``positions`` assets of the pool from a buy date on, equally weighted, every set equally
    likely.  A large pool is dealt into blocks, so no task sees all of it.  ``hold`` has the months of each holding period.
    """
    months = position_months(pool.select("buy_date", "permno"), hold, prices)
    rets = F.array_sort(F.collect_list(F.struct("date", F.coalesce("ret", F.lit(0.0)).alias("ret"))))
    assets = months.groupBy("buy_date", "permno").agg(rets.alias("months")).select("buy_date", "permno", "months.ret")
    assets = assets.withColumnRenamed("ret", "rets").checkpoint()
    parts = assets.groupBy("buy_date").agg(F.ceil(F.count(F.lit(1)) / POOL_BLOCK).alias("parts"))
    dealt = assets.join(parts, "buy_date").withColumn("block", F.pmod(F.xxhash64("permno"), F.col("parts")).cast("int"))
    sizes = dealt.groupBy("buy_date", "parts", "block").agg(F.count(F.lit(1)).alias("size")).groupBy("buy_date", "parts")
    sizes = sizes.agg(F.map_from_entries(F.collect_list(F.struct("block", "size"))).alias("held"))
    size = lambda i: F.coalesce(F.try_element_at("held", i.cast("int")), F.lit(0).cast("long"))
    sizes = sizes.select("buy_date", F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), size).alias("sizes"))
    dealt = dealt.join(sizes, "buy_date").join(positions, "buy_date")
    drawn = dealt.groupBy("buy_date", "block").applyInPandas(_draw(runs, seed), "buy_date date, run int, totals array<double>")
    dates = hold.groupBy("buy_date").agg(F.array_sort(F.collect_list("date")).alias("dates"))
    each = drawn.join(dates, "buy_date").select("buy_date", "run", F.explode(F.arrays_zip("dates", "totals")).alias("month"))
    sums = each.groupBy("buy_date", "run", F.col("month.dates").alias("date")).agg(F.sum("month.totals").alias("total"))
    sums = sums.join(positions, "buy_date").select("run", "date", (F.col("total") / F.col("positions")).alias("ret"))
    # Months in which nothing is held earn 0 in every run.
    every = hold.select("date", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    return every.join(sums, ["run", "date"], "left").fillna(0.0, ["ret"])


def _sharpe_by_period(returns: DataFrame, cutoff: str, keys: Sequence[str] = ()) -> DataFrame:
    """``months`` and annualised Sharpe ratio before the cutoff, from it on, and over all months."""
    part: Column = F.when(F.col("date") < F.lit(cutoff).cast("date"), "train").otherwise("test")
    each = returns.select(*keys, F.explode(F.array(part, F.lit("full"))).alias("period"), "ret")
    found = each.groupBy(*keys, "period").agg(F.count("ret").alias("months"), F.avg("ret").alias("mean"), F.stddev_samp("ret").alias("std"))
    return found.select(*keys, "period", "months", (F.lit(SQRT12) * safe_div("mean", F.nullif("std", F.lit(0.0)))).alias("sharpe"))


def luck_test(panel: Panel, n: int, frequency: int, variance: float, k: int, runs: int = 2_000, cutoff: str = "2017") -> DataFrame:
    """Cluster momentum beside ``runs`` random portfolios of the same sizes, drawn from the assets clustered on the same dates.

    ``luck`` is the share of random portfolios that did at least as well.
    """
    buys = backtest.schedule(panel, n, 1, frequency)
    pool, weights = backtest.cluster_weights(panel, buys, n, variance, k)
    weights = weights.select("buy_date", "permno", "weight").checkpoint()
    positions = weights.groupBy("buy_date").agg(F.count(F.lit(1)).alias("positions"))
    hold = backtest.holding_calendar(panel, buys).select("buy_date", "date").checkpoint()
    own = _sharpe_by_period(backtest.backtest_returns(panel, weights, buys), cutoff)
    drawn = _sharpe_by_period(random_returns(pool, positions, hold, panel.prices, runs), cutoff, ["run"]).filter("sharpe is not null")
    drawn = drawn.select("period", F.col("sharpe").alias("random"))
    periods = panel.spark.range(1).select(F.explode(F.array(*map(F.lit, ("train", "test", "full")))).alias("period"))
    both = periods.join(own, "period", "left").join(drawn, "period", "left").fillna(0, ["months"])
    as_good = (F.round("random", 10) >= F.round("sharpe", 10)).cast("double")
    return both.groupBy("period", "months", "sharpe").agg(F.avg("random").alias("random_sharpe"), F.avg(as_good).alias("luck"))
