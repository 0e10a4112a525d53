"""Momentum ranking and the Sharpe-improving depth of a per-cluster selection.

The selection ``S(d)`` at depth ``d`` holds, for every cluster, its ``d``
best assets by lookback momentum.  Its lookback Sharpe ratio is
``mean / (sqrt(sum of pairwise covariances) / |S|)``, where each pair's
covariance uses only the months in which both returns are present.

Enumerating asset pairs would be quadratic in the number of assets.  Instead
assets are grouped by their *presence mask* (which lookback months have a
return).  For two mask classes A and B the pairs' covariances sum to an
expression in the per-month class totals ``X_A(t)`` and ``X_B(t)`` over the
shared months ``A & B``, so the total over all pairs needs only the class
totals.  Class totals at every depth are running sums over rank, so all
depths of all rebalance dates come out of one pass whose size is linear in
the number of assets (times the number of distinct masks, at most ``2^n``
for an ``n``-month lookback, usually a handful).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitfolio.functions.stats import safe_div

RANK_DECIMALS = 10


def rank_in_cluster(elig: DataFrame, cluster: str = "sic2", keys: Sequence[str] = ()) -> DataFrame:
    """Rank assets within ``(keys, buy_date, cluster)`` by momentum (rounded to 10 places), highest first.

    Ties go to the smaller ``permno``.  Assets without a cluster are left out.
    """
    w = Window.partitionBy(*keys, "buy_date", cluster).orderBy(
        F.desc(F.round("momentum", RANK_DECIMALS)), F.asc("permno")
    )
    return elig.filter(F.col(cluster).isNotNull()).withColumn("rank", F.row_number().over(w))


def top_n_per_cluster(ranked: DataFrame, n: int) -> DataFrame:
    """The ``n`` best assets of each cluster (all of a smaller cluster)."""
    return ranked.filter(F.col("rank") <= n)


def return_covariance(selected: DataFrame, lookback: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pairwise sample covariance of lookback returns among the selected assets of each buy date.

    One row per unordered pair ``permno_a <= permno_b`` (``a = b`` is the
    variance); ``shared`` counts months where both returns are present and
    ``cov`` is null below two.  The output is quadratic in the selection by
    definition, so use it for small selections (a few per cluster).
    """
    k = [*keys, "buy_date"]
    sel = selected.select(*k, "permno")
    rets = lookback.filter(F.col("ret").isNotNull()).join(sel, [*k, "permno"], "left_semi").select(*k, "permno", "date", "ret")
    a = rets.select(*k, F.col("permno").alias("permno_a"), "date", F.col("ret").alias("ra"))
    b = rets.select(*k, F.col("permno").alias("permno_b"), "date", F.col("ret").alias("rb"))
    stats = (
        a.join(b, [*k, "date"])
        .filter(F.col("permno_a") <= F.col("permno_b"))
        .groupBy(*k, "permno_a", "permno_b")
        .agg(F.count(F.lit(1)).alias("shared"), F.covar_samp("ra", "rb").alias("cov"))
    )
    pa = sel.select(*k, F.col("permno").alias("permno_a"))
    pb = sel.select(*k, F.col("permno").alias("permno_b"))
    pairs = pa.join(pb, k).filter(F.col("permno_a") <= F.col("permno_b"))
    out = pairs.join(stats, [*k, "permno_a", "permno_b"], "left")
    return out.select(
        *k,
        "permno_a",
        "permno_b",
        F.coalesce(F.col("shared"), F.lit(0).cast("long")).alias("shared"),
        F.when(F.col("shared") >= 2, F.col("cov")).alias("cov"),
    )


def depth_sharpe(
    ranked: DataFrame,
    lookback: DataFrame,
    keys: Sequence[str] = (),
    max_depth: int | None = None,
) -> DataFrame:
    """Lookback Sharpe of ``S(d)`` for every depth ``d`` from 1 to the largest cluster size.

    ``ranked`` has ``keys..., buy_date, permno, rank, mask, mean_ret`` (one
    row per ranked asset); ``lookback`` has the assets' lookback rows
    ``keys..., buy_date, permno, lag, ret``.  Returns
    ``keys..., buy_date, depth, assets, mean, vol, sharpe``; ``sharpe`` is
    null when a pair shares fewer than two months or the summed covariance
    is not positive, and so is ``vol``, except that it is 0 for a sum of 0.
    """
    k = [*keys, "buy_date"]
    r = ranked.select(*k, "permno", "rank", "mask", "mean_ret")

    # Depth range per buy date and the running count and mean over rank.
    per_rank = r.groupBy(*k, "rank").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("mean_ret").alias("smean"),
        F.count("mean_ret").alias("cmean"),
        F.min(F.when(F.bit_count("mask") < 2, F.col("rank"))).alias("bad_rank"),
    )
    wr = Window.partitionBy(*k).orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_depth = per_rank.select(
        *k,
        F.col("rank").alias("depth"),
        F.sum("cnt").over(wr).alias("assets"),
        safe_div(F.sum("smean").over(wr), F.sum("cmean").over(wr)).alias("mean"),
        F.min("bad_rank").over(wr).alias("bad_rank"),
    )
    if max_depth is not None:
        per_depth = per_depth.filter(F.col("depth") <= max_depth)
    top = r.groupBy(*k).agg(F.max("rank").alias("D"))
    if max_depth is not None:
        top = top.withColumn("D", F.least(F.col("D"), F.lit(max_depth)))

    # Per-month totals of each mask class at each rank, then running totals at each depth.
    # Each asset's returns count from its first one: covariances stay the same, and those of
    # constant returns are exactly 0 instead of rounding noise.
    first = F.first("ret").over(Window.partitionBy(*k, "permno").orderBy("lag"))
    rows = lookback.filter(F.col("ret").isNotNull()).join(r, [*k, "permno"])
    rows = rows.select(*k, "rank", "mask", "lag", (F.col("ret") - first).alias("ret"))
    cls = rows.groupBy(*k, F.col("rank").alias("depth"), "mask", "lag").agg(F.sum("ret").alias("s"))
    masks = r.filter(F.bit_count("mask") >= 2).groupBy(*k, "mask").agg(F.min("rank").alias("first_rank"))
    set_lags = F.expr("filter(sequence(1, cast(floor(log2(mask)) as int) + 1), l -> ((mask >> (l - 1)) & 1) = 1)")
    mask_lags = (
        masks.join(top, k)
        .filter(F.col("first_rank") <= F.col("D"))
        .select(*k, "mask", "first_rank", "D", F.explode(set_lags).alias("lag"))
    )
    grid = mask_lags.select(*k, "mask", "lag", F.explode(F.sequence("first_rank", "D")).alias("depth"))
    wd = Window.partitionBy(*k, "mask", "lag").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = grid.join(cls, [*k, "depth", "mask", "lag"], "left").withColumn(
        "X", F.sum(F.coalesce(F.col("s"), F.lit(0.0))).over(wd)
    )
    vec = totals.groupBy(*k, "depth", "mask").agg(F.map_from_entries(F.collect_list(F.struct("lag", "X"))).alias("x"))

    # Sum of pairwise covariances over ordered pairs of mask classes: the few
    # classes of one (buy date, depth) are gathered into an array and paired
    # with nested higher-order functions.  A null pair makes the sum null.
    classes = vec.groupBy(*k, "depth").agg(F.collect_list("x").alias("xs"))
    total = F.expr(
        "aggregate(xs, cast(0 as double), (acc, xa) -> acc + aggregate(xs, cast(0 as double), "
        "(acc2, xb) -> acc2 + " + _pair_cov_sql("xa", "xb") + "))"
    )
    q = classes.select(*k, "depth", total.alias("Q"), total.isNull().cast("int").alias("any_null"))

    out = per_depth.join(q, [*k, "depth"], "left")
    ok = (
        (F.col("bad_rank").isNull() | (F.col("depth") < F.col("bad_rank")))
        & (F.col("any_null") == 0)
        & (F.col("Q") >= 0)
    )
    vol = F.when(F.col("Q") >= 0, F.sqrt("Q") / F.col("assets"))
    return out.select(
        *k,
        F.col("depth").cast("int").alias("depth"),
        "assets",
        "mean",
        F.when(ok, vol).alias("vol"),
        F.when(ok & (F.col("Q") > 0), F.col("mean") / F.nullif(vol, F.lit(0.0))).alias("sharpe"),
    )


def _pair_cov_sql(xa: str, xb: str) -> str:
    """SQL for the summed covariance of two mask classes over their shared months (null below two)."""
    shared = f"filter(map_keys({xa}), l -> map_contains_key({xb}, l))"
    c = f"size({shared})"
    sab = f"aggregate({shared}, cast(0 as double), (s, l) -> s + {xa}[l] * {xb}[l])"
    sa = f"aggregate({shared}, cast(0 as double), (s, l) -> s + {xa}[l])"
    sb = f"aggregate({shared}, cast(0 as double), (s, l) -> s + {xb}[l])"
    return f"(case when {c} >= 2 then ({sab} - {sa} * {sb} / {c}) / ({c} - 1) end)"


def portfolio_sharpe(ranked: DataFrame, lookback: DataFrame, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """Lookback Sharpe of the equal-weight portfolio of each cluster's ``n`` best assets."""
    k = [*keys, "buy_date"]
    by_depth = depth_sharpe(ranked, lookback, keys, max_depth=n)
    last = by_depth.groupBy(*k).agg(F.max("depth").alias("depth"))
    return by_depth.join(last, [*k, "depth"]).select(*k, "assets", "mean", "vol", "sharpe")


def greedy_depth(sharpes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deepen from 1 while the next depth's Sharpe (rounded to 10 places) is strictly greater.

    A null on either side stops; the walk stops at the first failure, not at
    the best depth overall.  Returns ``keys..., buy_date, depth, assets, sharpe``.
    """
    k = [*keys, "buy_date"]
    w = Window.partitionBy(*k).orderBy("depth")
    better = F.coalesce(
        F.round(F.lead("sharpe").over(w), RANK_DECIMALS) > F.round("sharpe", RANK_DECIMALS), F.lit(False)
    )
    stop = F.min_by(F.struct("depth", "assets", "sharpe"), "depth")
    stops = sharpes.withColumn("better", better).filter(~F.col("better")).groupBy(*k).agg(stop.alias("s"))
    return stops.select(*k, "s.depth", "s.assets", "s.sharpe")


def depth_weights(ranked: DataFrame, depths: DataFrame, cluster: str = "sic2", keys: Sequence[str] = ()) -> DataFrame:
    """Equal weights ``1 / |S(depth)|`` on each cluster's leaders down to the chosen depth (long only)."""
    k = [*keys, "buy_date"]
    chosen = ranked.join(depths.select(*k, "depth", "assets"), k).filter(F.col("rank") <= F.col("depth"))
    return chosen.select(*k, "permno", cluster, (F.lit(1.0) / F.col("assets")).alias("weight"))


def momentum_selection(
    elig: DataFrame,
    lookback: DataFrame,
    cluster: str = "sic2",
    keys: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Rank, pick the greedy depth and weight: returns ``(depths, weights)``."""
    ranked = rank_in_cluster(elig, cluster, keys)
    depths = greedy_depth(depth_sharpe(ranked, lookback, keys), keys)
    return depths, depth_weights(ranked, depths, cluster, keys)


def walk_depths(present: np.ndarray, steps: Iterable[tuple]) -> tuple[int, int, float | None]:
    """Where the greedy depth stops: ``(depth, assets, sharpe)``.

    ``present`` tells for each presence mask which months it has.  ``steps`` gives for one depth after another the masks of its
    rows (by number), their returns summed up by month, and together their assets, mean returns and number of mean returns.  Uses the same
    mask-class sums as :func:`depth_sharpe`, and takes no more steps than the first one that does not improve.
    """
    totals, seen, running, stop = np.zeros(present.shape), np.zeros(len(present), dtype=bool), np.zeros(3), None
    for depth, (cls, sums, counts) in enumerate(steps, 1):
        np.add.at(totals, cls, sums)
        seen[cls] = True
        running += counts
        t, p = totals[seen], present[seen]
        shared = p[:, None, :] & p[None, :, :]
        months, sharpe = shared.sum(axis=2), None
        assets, mean_sum, means = running
        if (months >= 2).all():
            both = np.einsum("at,bt,abt->ab", t, t, shared)
            a, b = np.einsum("at,abt->ab", t, shared), np.einsum("bt,abt->ab", t, shared)
            cov = ((both - a * b / months) / (months - 1)).sum()
            sharpe = float(mean_sum / means / (np.sqrt(cov) / assets)) if cov > 0 else None
        if stop and (sharpe is None or not round(sharpe, RANK_DECIMALS) > round(stop[2], RANK_DECIMALS)):
            break
        stop = depth, int(assets), sharpe
        if sharpe is None:
            break
    return stop


def _months_of(masks: np.ndarray, months: int) -> np.ndarray:
    return (masks[:, None] >> np.arange(months)) & 1 == 1


def _walk_key(keys: list[str]):
    """Walk one buy date's greedy depth over its class rows (see :func:`greedy_depth_of`)."""

    def solve(g: pd.DataFrame) -> pd.DataFrame:
        g = g.sort_values(["rank", "mask"]).reset_index(drop=True)
        sums = np.array(g["sums"].tolist(), dtype=float)
        masks, cls = np.unique(g["mask"].to_numpy(), return_inverse=True)
        counts, ranks = g[["assets", "mean_sum", "means"]].to_numpy(), g["rank"].to_numpy()
        ends = np.flatnonzero(np.diff(ranks, append=ranks[-1] + 1)) + 1
        steps = ((cls[i:j], sums[i:j], counts[i:j].sum(axis=0)) for i, j in zip([0, *ends], ends))
        found = dict(zip(("depth", "assets", "sharpe"), walk_depths(_months_of(masks, sums.shape[1]), steps)))
        return pd.DataFrame([{k: g[k].iloc[0] for k in keys} | found])

    return solve


def leaders_of(permnos: np.ndarray, rets: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Choose one buy date's momentum leaders: gives a function from the assets' clusters to the ids of the leaders.

    ``permnos`` ascend; ``rets`` has a row per asset with its lookback returns, latest first, gaps NaN.  The leaders are those that
    :func:`rank_in_cluster`, :func:`greedy_depth_of` and :func:`depth_weights` find, but many clusterings of the same
    assets share the momentum and the sums behind it.
    """
    given = ~np.isnan(rets)
    momentum = np.ones(len(rets))
    for month in np.where(given, rets + 1, 1.0).T:
        momentum = momentum * month
    order = np.argsort(-np.floor(momentum * 10**RANK_DECIMALS + 0.5), kind="stable")
    priced = given.sum(axis=1)
    means = np.where(given, rets, 0.0).sum(axis=1) / np.maximum(priced, 1)
    counts = np.column_stack([np.ones(len(rets)), means, priced > 0])
    # Returns count from each asset's first one, as in depth_sharpe.
    first = rets[np.arange(len(rets)), given.argmax(axis=1)]
    sums = np.where(given, rets - first[:, None], 0.0)
    masks, cls = np.unique(given @ (1 << np.arange(rets.shape[1])), return_inverse=True)
    present = _months_of(masks, rets.shape[1])

    def choose(clusters: np.ndarray) -> np.ndarray:
        ranked = order[np.argsort(clusters[order], kind="stable")]
        sizes = np.unique(clusters, return_counts=True)[1]
        starts = np.cumsum(sizes) - sizes
        at = lambda depth: ranked[starts[sizes > depth] + depth]
        depth = walk_depths(present, ((cls[i], sums[i], counts[i].sum(axis=0)) for i in map(at, range(sizes.max()))))[0]
        return permnos[np.concatenate([at(d) for d in range(depth)])]

    return choose


def greedy_depth_of(ranked: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Greedy depth per buy date: ``keys..., buy_date, depth, assets, sharpe``.

    Gives what :func:`greedy_depth` of :func:`depth_sharpe` gives, without
    working out the depths below the stop.  Assets are first added up by rank
    and presence mask, so a buy date's walk (``applyInPandas``) gets a few rows
    per rank, as many ranks as its largest cluster has assets, and no row per
    asset.  One small job finds the longest lookback; persist ``ranked``.
    """
    k = [*keys, "buy_date"]
    months = ranked.agg(F.max(F.size("rets"))).first()[0] or 1
    # Returns count from each asset's first one, as in depth_sharpe.
    first = F.get(F.filter("rets", lambda r: r.isNotNull()), F.lit(0))
    shifted = ranked.select(*k, "rank", "mask", "mean_ret", F.transform("rets", lambda r: r - first).alias("x"))
    classes = shifted.groupBy(*k, "rank", "mask").agg(
        F.count(F.lit(1)).alias("assets"),
        F.coalesce(F.sum("mean_ret"), F.lit(0.0)).alias("mean_sum"),
        F.count("mean_ret").alias("means"),
        F.array(*[F.coalesce(F.sum(F.get("x", F.lit(i))), F.lit(0.0)) for i in range(months)]).alias("sums"),
    )
    key_fields = [f for f in ranked.schema.fields if f.name in k]
    found = [T.StructField("depth", T.IntegerType()), T.StructField("assets", T.LongType()), T.StructField("sharpe", T.DoubleType())]
    return classes.groupBy(*k).applyInPandas(_walk_key(k), T.StructType(key_fields + found))
