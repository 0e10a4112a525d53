"""Parameter searches and out-of-sample validation as single plans.

A sweep does not loop over trials.  The trial parameters become key
columns: sector momentum selection depends only on the lookback ``n`` and
the buy date, so it is computed once per distinct ``n`` for every calendar
date; a rebalance frequency ``f`` only picks which of those dates are buy
dates and how long each is held.  The number of Spark jobs therefore does
not grow with the number of trials.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from pitfolio.functions.stats import safe_div
from pitfolio.operators import metrics
from pitfolio.operators.calendar import check_depth, holding_periods, lookback_dates, rebalance_dates
from pitfolio.operators.features import clusterings, normalize_features, reduced
from pitfolio.operators.pit import histories, lookback_measures
from pitfolio.operators.portfolio import market_returns
from pitfolio.operators.selection import leaders_of
from pitfolio.operators.weights import portfolio_turnover
from pitfolio.plans import backtest
from pitfolio.plans.panel import Panel

SQRT12 = math.sqrt(12.0)


def _trial_bounds(trials: DataFrame) -> tuple[int, int]:
    """Smallest and largest lookback (one tiny row)."""
    n_min, n_max, f_min = (int(v) if v is not None else 1 for v in trials.agg(F.min("n"), F.max("n"), F.min("f")).first())
    check_depth(n=n_min, f=f_min)
    return n_min, n_max


def sharpe_score(returns: DataFrame, keys: list[str]) -> DataFrame:
    """``months`` and the annualised Sharpe ratio rounded to 3 places (null below 2 rows or zero deviation)."""
    agg = returns.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("months"), F.avg("ret").alias("mu"), F.stddev_samp("ret").alias("sd")
    )
    sharpe = F.when((F.col("months") >= 2) & (F.col("sd") != 0), F.bround(F.lit(SQRT12) * F.col("mu") / F.col("sd"), 3))
    return agg.select(*keys, "months", sharpe.alias("sharpe"))


def longest_lookbacks(panel: Panel, n_max: int) -> DataFrame:
    """Assets of every buy date, once each, with the returns of all months that they can look back on without a gap.

    Returns ``buy_date, permno, rets, sic2, ratio_date``; ``rets`` are at most ``n_max`` returns, latest first.  An asset is
    eligible for every lookback up to their number, so shorter lookbacks need no rows of their own.
    """
    calendar = backtest.bounded_broadcast(panel.calendar, panel.months)
    held = histories(panel.prices, panel.ratios, calendar, n_max).filter("ratio_rows = 1").withColumn("idx", F.col("idx") + 1)
    held = held.join(backtest.bounded_broadcast(panel.calendar.withColumnRenamed("date", "buy_date"), panel.months), "idx")
    unbroken = F.filter("lookback", lambda row, i: row["idx"] + i + 1 == F.col("idx"))
    return held.select("buy_date", "permno", unbroken["ret"].alias("rets"), "sic2", "ratio_date")


def shared_lookback_universe(panel: Panel, ns: DataFrame, n_min: int, n_max: int) -> DataFrame:
    """Eligible assets for every lookback ``n`` in ``ns``, a row each: the columns of :func:`backtest.eligible`, keyed by ``n``."""
    keyed = longest_lookbacks(panel, n_max).withColumn("n", F.explode(F.sequence(F.lit(n_min), F.lit(n_max)))).join(ns, "n", "left_semi")
    keyed = keyed.filter(F.size("rets") >= F.col("n"))
    return keyed.select("n", "buy_date", "permno", *lookback_measures(F.slice("rets", 1, F.col("n"))), "sic2", "ratio_date")


LEADERS = "n int, v double, k int, buy_date date, permnos array<long>"


def _chosen(ids: np.ndarray, rets: np.ndarray, months: np.ndarray, traits: np.ndarray, settings: pd.DataFrame) -> Iterator[tuple]:
    """``n, v, k`` and the momentum leaders of one buy date for each of its settings.

    Assets stand in the order of their ids; ``months`` is how far each can look back.  Those with a row of features in ``traits``
    are clustered under every ``v`` and ``k``; otherwise their sectors are the clusters.
    """
    for n, group in settings.groupby("n"):
        held = months >= n
        if held.any():
            choose, own = leaders_of(ids[held], rets[held, :n]), traits[held]
            for v, k, label in clusterings(*reduced(own), group) if own.ndim == 2 else [(None, None, own)]:
                yield n, v, k, choose(label)


def _date_leaders(assets: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
    """Momentum leaders of one buy date for each of its settings."""
    found, assets = [], assets.sort_values("permno")
    if len(assets) and len(runs):
        months = assets["rets"].str.len().to_numpy()
        rets = np.full((len(assets), months.max()), np.nan)
        rets[np.arange(months.max()) < months[:, None]] = np.concatenate(assets["rets"].to_list())
        traits = np.vstack(assets["features"]) if "features" in assets else assets["sic2"].to_numpy()
        chosen = _chosen(assets["permno"].to_numpy(), rets, months, traits, runs)
        found = [[n, v, k, runs["buy_date"].iloc[0], leaders] for n, v, k, leaders in chosen]
    return pd.DataFrame(found, columns=["n", "v", "k", "buy_date", "permnos"])


def leader_weights(assets: DataFrame, runs: DataFrame) -> DataFrame:
    """Equal weights of the momentum leaders for every setting of every buy date: ``n, v, k, buy_date, permno, weight``.

    ``assets`` comes from :func:`longest_lookbacks`, with ``features`` if the assets are to be clustered by them and else by sector;
    ``runs`` has ``buy_date, n``, and with features ``v, k``.  A buy date's assets meet once, in one task, for all its settings, and only
    the leaders leave it.  One date's assets must fit a task; 100,000 take about 100 MB.
    """
    chosen = assets.groupBy("buy_date").cogroup(runs.groupBy("buy_date")).applyInPandas(_date_leaders, LEADERS)
    return chosen.select("n", "v", "k", "buy_date", F.explode("permnos").alias("permno"), (F.lit(1.0) / F.size("permnos")).alias("weight"))


#: Buy dates that one task works through.  Their lookbacks and holding periods overlap, so it gets each return once for all of them.
BLOCK = 12
#: Dates are numbers of days inside the tasks.
EARNED = pa.schema({"n": pa.int32(), "v": pa.float64(), "k": pa.int32(), "buy_date": pa.int32(), "date": pa.int32(), "ret": pa.float64()})


def _block_returns(rows: pa.Table, dates: pa.Table) -> pa.Table:
    """Returns that the leaders of every setting earn from each buy date of a block on (see :func:`leader_returns`)."""
    priced, rated = rows.filter(pc.is_null(rows["trait"])), rows.filter(pc.is_valid(rows["trait"]))
    ids, asset = np.unique(priced["permno"].to_numpy(), return_inverse=True)
    days, month = np.unique(priced["date"].to_numpy(), return_inverse=True)
    # The last column stands for dates without any price.
    rets, known = np.full((len(ids), len(days) + 1), np.nan), np.zeros((len(ids), len(days) + 1), dtype=bool)
    rets[asset, month], known[asset, month] = priced["ret"].to_numpy(), True
    place = {day: i for i, day in enumerate(days.tolist())}
    columns = lambda wanted: [place.get(day, len(days)) for day in wanted]

    traits = rated["trait"].combine_chunks()
    traits = traits.flatten().to_numpy().reshape(len(traits), -1) if pa.types.is_list(traits.type) and len(traits) else traits.to_numpy(zero_copy_only=False)
    rated_ids, rated_days = rated["permno"].to_numpy(), rated["date"].to_numpy()
    found = [EARNED.empty_table()]
    for day in dates.to_pylist():
        now = np.flatnonzero((rated_days == day["seen"][0]) & np.isin(rated_ids, ids))
        now = now[rated_ids[now].argsort()]
        at, seen, held = np.searchsorted(ids, rated_ids[now]), columns(day["seen"]), columns(day["held"])
        months = np.logical_and.accumulate(known[at][:, seen], axis=1).sum(axis=1)
        earned = np.nan_to_num(rets[at][:, held])
        runs = list(_chosen(np.arange(len(at)), rets[at][:, seen], months, traits[now], pd.DataFrame(day["settings"])))
        if runs:
            n, v, k, leaders = zip(*runs, strict=True)
            setting = pd.DataFrame({"n": n, "v": v, "k": k, "buy_date": day["buy_date"]}).loc[np.repeat(np.arange(len(runs)), len(held))]
            total = np.concatenate([earned[own].mean(axis=0) for own in leaders])
            found.append(pa.Table.from_pandas(setting.assign(date=np.tile(day["held"], len(runs)), ret=total), EARNED, preserve_index=False))
    return pa.concat_tables(found)


def leader_returns(panel: Panel, runs: DataFrame, hold: DataFrame, n_max: int, traits: DataFrame) -> DataFrame:
    """What equal weights of the momentum leaders earn, for every setting of every buy date: ``n, v, k, buy_date, date, ret``.

    ``runs`` has ``buy_date, idx, n, v, k`` and ``hold`` the months of all holding periods.  ``traits`` has for every ratio row
    ``permno, date, trait``: features to cluster the assets by, or their sector.

    Leaders are chosen and their returns added up in one task, so neither positions nor weights are ever shuffled.  A task
    gets the rows of :data:`BLOCK` buy dates, which must fit it.
    """
    day = F.unix_date
    dates = runs.groupBy("buy_date", "idx").agg(F.collect_set(F.struct("n", "v", "k")).alias("settings"))
    seen = lookback_dates(panel.calendar, dates.select("buy_date", "idx"), n_max).groupBy("buy_date")
    seen = seen.agg(F.transform(F.array_sort(F.collect_list(F.struct("lag", "date"))), lambda s: day(s["date"])).alias("seen"))
    held = hold.groupBy("buy_date").agg(F.array_sort(F.collect_set(day("date"))).alias("held"))
    dates = dates.join(seen, "buy_date").join(held, "buy_date")
    dates = dates.select(F.floor(F.col("idx") / BLOCK).cast("int").alias("block"), day("buy_date").alias("buy_date"), "seen", "held", "settings").checkpoint()

    # A few rows per month.  The alias tells the blocks of the rows from those of the dates.
    near = lambda days: F.broadcast(dates.select(F.col("block").alias("block"), F.explode(days).alias("day")).distinct().withColumn("date", F.date_from_unix_date("day")))
    kind = traits.schema["trait"].dataType
    prices = panel.prices.join(near(F.concat("seen", "held")), "date").select("block", "permno", F.col("day").alias("date"), "ret", F.lit(None).cast(kind).alias("trait"))
    rated = traits.join(near(F.slice("seen", 1, 1)), "date").select("block", "permno", F.col("day").alias("date"), F.lit(None).cast("double").alias("ret"), "trait")
    rows = prices.unionByName(rated)
    found = rows.groupBy("block").cogroup(dates.groupBy("block")).applyInArrow(_block_returns, "n int, v double, k int, buy_date int, date int, ret double")
    return found.withColumns({c: F.date_from_unix_date(c) for c in ("buy_date", "date")})


def sector_sweep_returns(panel: Panel, trials: DataFrame) -> DataFrame:
    """Monthly returns ``n, f, date, ret`` of sector momentum for every distinct (n, f) of ``trials``."""
    n_min, n_max = _trial_bounds(trials)
    nf = trials.select("n", "f").distinct()
    keyed = panel.calendar.select("date", "idx", F.explode(F.sequence(F.lit(n_min), F.lit(n_max))).alias("n"))
    buys = rebalance_dates(keyed.join(nf, "n"), "n", 1, "f").checkpoint()
    hold = backtest.holding_calendar(panel, buys, ["n", "f"]).checkpoint()
    runs = buys.withColumns({"v": F.lit(None).cast("double"), "k": F.lit(None).cast("int")})
    sectors = panel.ratios.select("permno", "date", F.col("sic2").cast("int").alias("trait")).filter("trait is not null")
    rets = leader_returns(panel, runs, hold, n_max, sectors).drop("v", "k")
    return hold.join(rets, ["n", "buy_date", "date"], "left").select("n", "f", "date", F.coalesce("ret", F.lit(0.0)).alias("ret"))


def sector_parameter_sweep(panel: Panel, trials: DataFrame) -> DataFrame:
    """Every trial scored by the rounded annualised Sharpe of its sector momentum backtest."""
    scores = sharpe_score(sector_sweep_returns(panel, trials), ["n", "f"])
    out = trials.select("trial_id", "n", "f").join(scores, ["n", "f"], "left")
    return out.select(
        "trial_id", "n", "f", F.coalesce("months", F.lit(0).cast("long")).alias("months"), "sharpe"
    )


def best_trial(scores: DataFrame, trials: DataFrame) -> DataFrame:
    """The highest-scoring trial (null scores last, ties to the smallest id) with its parameters."""
    ranked = scores.select("trial_id", "sharpe").join(trials, "trial_id")
    return ranked.orderBy(F.desc_nulls_last("sharpe"), F.asc("trial_id")).limit(1).select(
        "trial_id", "n", "f", "v", "k", "sharpe"
    )


def holdout_validation(
    panel: Panel,
    trials: DataFrame,
    cutoff: str = "2017",
    sweep: Callable[[Panel, DataFrame], DataFrame] = sector_parameter_sweep,
    run: Callable[[Panel, Row], DataFrame] = lambda panel, best: backtest.sector_momentum_returns(panel, best.n, 1, best.f),
) -> DataFrame:
    """Tune on data before ``cutoff``, then report the winner on the train, test and full periods (a row each, even without months).

    ``sweep(panel, trials)`` scores the trials and ``run(panel, best)`` backtests the best, by
    default with sector momentum.  The winning parameters are one collected row; everything else stays in Spark.
    """
    train = panel.cut(cutoff)
    best = best_trial(sweep(train, trials), trials).first()
    runs = {name: run(p, best).select(F.lit(name).alias("period"), "date", "ret") for name, p in (("train", train), ("full", panel))}
    late = runs["full"].filter(F.col("date") >= F.lit(cutoff).cast("date")).withColumn("period", F.lit("test"))
    parts = [
        metrics.return_metrics(rets, keys=["period"]).join(
            metrics.market_beta(rets, market_returns(p.prices), keys=["period"]).drop("dates"), "period", "left"
        )
        for rets, p in ((runs["train"], train), (late.unionByName(runs["full"]), panel))
    ]
    settings = [F.lit(best[c]).cast(trials.schema[c].dataType).alias(c) for c in ("trial_id", "n", "f", "v", "k")]
    periods = panel.spark.range(1).select(F.explode(F.array(*map(F.lit, ("train", "test", "full")))).alias("period"))
    found = periods.join(parts[0].unionByName(parts[1]), "period", "left").fillna(0, ["months"])
    return found.select("period", *settings, "months", "mean", "std", "sharpe", "skew", "kurtosis", "beta")


def cluster_buys(panel: Panel, trials: DataFrame) -> tuple[DataFrame, int]:
    """Rebalance dates ``trial_id, n, v, k, buy_date, idx`` of every trial, and the longest lookback."""
    n_min, n_max = _trial_bounds(trials)
    t = trials.select("trial_id", "n", "f", F.col("v").cast("double"), F.col("k").cast("int"))
    keyed = panel.calendar.select("date", "idx", F.explode(F.sequence(F.lit(n_min), F.lit(n_max))).alias("n"))
    return rebalance_dates(keyed.join(t, "n"), "n", 1, "f").checkpoint(), n_max


def cluster_sweep_returns(panel: Panel, trials: DataFrame) -> DataFrame:
    """Monthly returns ``trial_id, date, ret`` of cluster momentum for every trial of (n, f, v, k).

    A selection depends on the buy date, ``n``, ``v`` and ``k`` only, so trials that differ in their
    frequency share it, and all settings of one (n, buy date) share its components.
    """
    buys, n_max = cluster_buys(panel, trials)
    hold = backtest.holding_calendar(panel, buys, ["trial_id", "n", "v", "k"]).checkpoint()
    points = normalize_features(panel.ratios, panel.kept).select("permno", "date", F.col("features").alias("trait"))
    rets = leader_returns(panel, buys, hold, n_max, points)
    joined = hold.join(rets, ["n", "v", "k", "buy_date", "date"], "left")
    return joined.select("trial_id", "date", F.coalesce("ret", F.lit(0.0)).alias("ret"))


def cluster_sweep(panel: Panel, trials: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cluster momentum of a few trials of (n, f, v, k) with their positions: ``(buys, weights, returns)``, each keyed by ``trial_id``.

    Every trial's positions are rows of their own; :func:`cluster_sweep_returns` does without them.
    """
    buys, n_max = cluster_buys(panel, trials)
    assets = longest_lookbacks(panel, n_max)
    points = backtest.ratio_points(panel, assets, ["rets"])
    weights = leader_weights(points, buys.select("buy_date", "n", "v", "k").distinct())
    weights = buys.select("trial_id", "n", "v", "k", "buy_date").join(weights, ["n", "v", "k", "buy_date"])
    weights = weights.select("trial_id", "buy_date", "permno", "weight").checkpoint()
    buys = buys.select("trial_id", "buy_date", "idx")
    return buys, weights, backtest.backtest_returns(panel, weights, buys, keys=["trial_id"])


def cluster_parameter_sweep(panel: Panel, trials: DataFrame) -> DataFrame:
    """Every trial of (n, f, v, k) scored by the rounded Sharpe of its cluster momentum backtest."""
    scores = sharpe_score(cluster_sweep_returns(panel, trials), ["trial_id"])
    out = trials.select("trial_id", "n", "f", "v", "k").join(scores, "trial_id", "left")
    return out.select(
        "trial_id", "n", "f", "v", "k", F.coalesce("months", F.lit(0).cast("long")).alias("months"), "sharpe"
    )


def walk_forward(panel: Panel, trials: DataFrame) -> DataFrame:
    """Each year's returns of the trial that scored best on all earlier months, with the market beside them.

    Shows what tuning would have earned: no return of a year takes part in choosing that
    year's trial.  Years before any trial has a score are left out.
    """
    rets = cluster_sweep_returns(panel, trials).withColumn("year", F.year("date")).checkpoint()
    last = rets.agg(F.max("year")).scalar()
    earlier = rets.filter(F.col("year") < last).select(
        "trial_id", "ret", F.explode(F.sequence(F.col("year") + 1, last)).alias("year")
    )
    scores = sharpe_score(earlier, ["year", "trial_id"]).filter(F.col("sharpe").isNotNull())
    best = scores.groupBy("year").agg(F.max(F.struct("sharpe", (-F.col("trial_id")).alias("least"))).alias("best"))
    best = best.select("year", (-F.col("best.least")).alias("trial_id"), F.col("best.sharpe").alias("train_sharpe"))
    chosen = rets.join(best, ["year", "trial_id"]).join(market_returns(panel.prices).drop("assets"), "date", "left")
    growth = F.product(F.col("ret") + 1).over(Window.orderBy("date"))
    return chosen.select("date", "trial_id", "train_sharpe", "ret", growth.alias("wealth"), "market_ret")


def frequency_costs(panel: Panel, n: int, variance: float, k: int, longest: int = 12) -> DataFrame:
    """Turnover, Sharpe and break-even trading cost of cluster momentum for each rebalance frequency.

    The break-even cost is the lead over the market per unit traded; it is
    negative where there is no lead, and null where nothing was traded.
    """
    f = panel.spark.range(1, longest + 1).select(F.col("id").cast("int").alias("f"))
    trials = f.select(F.col("f").alias("trial_id"), F.lit(n).alias("n"), "f", F.lit(variance).alias("v"), F.lit(k).alias("k"))
    buys, weights, rets = cluster_sweep(panel, trials)
    rets = rets.checkpoint()
    # A date at which nothing is held sells all that was held before, so it is a target without weights.
    target = holding_periods(buys, ["trial_id"]).select("trial_id", "buy_date").join(weights, ["trial_id", "buy_date"], "left")
    traded = portfolio_turnover(target.withColumnRenamed("trial_id", "strategy")).groupBy(F.col("strategy").alias("f"))
    lead = F.col("ret") - F.coalesce("market_ret", F.lit(0.0))
    excess = rets.join(market_returns(panel.prices), "date", "left").groupBy(F.col("trial_id").alias("f")).agg(F.sum(lead).alias("excess"))
    scores = sharpe_score(rets, ["trial_id"]).withColumnRenamed("trial_id", "f")
    out = f.join(scores, "f", "left").join(traded.agg(F.sum("turnover").alias("turnover")), "f", "left").join(excess, "f", "left")
    out = out.fillna(0, ["months", "turnover", "excess"])
    return out.select(
        "f", "months", "sharpe", "turnover",
        safe_div(12 * F.col("turnover"), F.nullif("months", F.lit(0))).alias("yearly_turnover"),
        "excess",
        safe_div(F.col("excess"), F.nullif("turnover", F.lit(0.0))).alias("breakeven_cost"),
    )
