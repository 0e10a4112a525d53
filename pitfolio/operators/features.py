"""Ratio features, per-date principal components and per-date k-means.

Every rebalance date (and, in a sweep, every lookback) gets its own fit, so
fits are keyed by ``keys..., buy_date`` and all of them run in the same
Spark jobs:

* :func:`pca_fit` takes each key's means off its vectors and adds up their products (ordinary
  partial aggregates over any number of assets), then a small ``mapInPandas``
  step eigen-decomposes each key's ``d x d`` covariance, where ``d`` is the
  number of features.  Only those per-key moment rows reach Python.
* :func:`reduce_and_cluster` runs the same k-means for every key: in one task where
  the key's points fit it, and in rounds over all tasks where they don't.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def normalize_features(ratios: DataFrame, features: Sequence[str], sector: str = "sic2", keys: Sequence[str] = ()) -> DataFrame:
    """Scale each row's ratio vector (features, then the sector code) to unit length.

    Rows with a null sector are left out; an all-zero vector stays zero.
    Returns ``keys..., permno, date, features, norm``.
    """
    vec = F.array(*[F.col(c).cast("double") for c in features], F.col(sector).cast("double"))
    rows = ratios.filter(F.col(sector).isNotNull()).select(*keys, "permno", "date", vec.alias("v"))
    norm = F.sqrt(F.aggregate(F.col("v"), F.lit(0.0), lambda acc, x: acc + x * x))
    rows = rows.withColumn("norm", norm)
    scaled = F.when(F.col("norm") > 0, F.transform("v", lambda x: x / F.col("norm"))).otherwise(
        F.transform("v", lambda x: F.lit(0.0))
    )
    return rows.select(*keys, "permno", "date", scaled.alias("features"), "norm")


def principal(cov: np.ndarray) -> tuple[list[float], list[list[float]]] | tuple[None, None]:
    """Eigenvalues of a covariance matrix, greatest first, and their unit eigenvectors; nothing if all are 0."""
    w, v = np.linalg.eigh(cov)
    order = np.argsort(w)[::-1]
    w = np.clip(w[order], 0.0, None)
    v = v[:, order]
    # Fix each eigenvector's sign: its largest-magnitude loading is positive.
    pivot = np.argmax(np.abs(v), axis=0)
    v = v * np.sign(v[pivot, np.arange(len(v))])
    return (w.tolist(), v.T.tolist()) if w.sum() > 0 else (None, None)


def _eigen_batches(dims: int, key_cols: list[str]):
    def fit(batches):
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                n = int(rec.assets)
                s = np.asarray(rec.sx, dtype=float)
                sxx = np.zeros((dims, dims))
                iu = np.triu_indices(dims)
                sxx[iu] = np.asarray(rec.sxx, dtype=float)
                sxx = sxx + np.triu(sxx, 1).T
                # The sums are of centred values, so this takes off no more than the means' own rounding.
                rest = s / n
                vals, vecs = None, None
                if n >= 2 and rec.varied:
                    cov = (sxx - n * np.outer(rest, rest)) / (n - 1)
                    vals, vecs = principal(cov)
                row = {c: getattr(rec, c) for c in key_cols}
                row.update(assets=n, mean=(np.asarray(rec.mean) + rest).tolist(), eigenvalues=vals, components=vecs)
                out.append(row)
            yield pd.DataFrame(out, columns=[*key_cols, "assets", "mean", "eigenvalues", "components"])

    return fit


def pca_fit(points: DataFrame, dims: int, keys: Sequence[str] = ("buy_date",)) -> DataFrame:
    """Principal components of each key's feature vectors (centred, sample covariance, no whitening).

    ``points`` has ``keys..., features`` with arrays of length ``dims``.
    Returns ``keys..., assets, mean, eigenvalues, components``: eigenvalues
    descending, ``components[j]`` the ``j``-th unit eigenvector; both null
    below two points or for zero total variance.
    """
    keys = list(keys)
    x = F.col("features")
    # Equal vectors have no variance; their centred products would leave rounding noise.
    spread = [F.max(x[i]) > F.min(x[i]) for i in range(dims)]
    varied = F.coalesce(reduce(or_, spread), F.lit(False)).alias("varied")
    means = points.groupBy(*keys).agg(F.array(*[F.avg(x[i]) for i in range(dims)]).alias("mean"), varied)
    means = means.select(*[F.col(c).alias(c) for c in means.columns])
    centred = points.join(means, keys).select(*keys, "mean", "varied", *[(x[i] - F.col("mean")[i]).alias(f"x{i}") for i in range(dims)])
    sums = [F.sum(f"x{i}").alias(f"s{i}") for i in range(dims)]
    cross = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"c{i}_{j}") for i in range(dims) for j in range(i, dims)]
    shared = [F.first(c).alias(c) for c in ("mean", "varied")]
    packed = centred.groupBy(*keys).agg(F.count(F.lit(1)).alias("assets"), *shared, *sums, *cross).select(
        *keys,
        "assets",
        "mean",
        "varied",
        F.array(*[F.col(f"s{i}") for i in range(dims)]).alias("sx"),
        F.array(*[F.col(f"c{i}_{j}") for i in range(dims) for j in range(i, dims)]).alias("sxx"),
    )
    key_fields = [f for f in packed.schema.fields if f.name in keys]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("assets", T.LongType()),
            T.StructField("mean", T.ArrayType(T.DoubleType())),
            T.StructField("eigenvalues", T.ArrayType(T.DoubleType())),
            T.StructField("components", T.ArrayType(T.ArrayType(T.DoubleType()))),
        ]
    )
    return packed.mapInPandas(_eigen_batches(dims, keys), schema)


def components_kept(variance: float | str | Column) -> Column:
    """Fewest leading components whose cumulative variance share is strictly greater than ``variance``."""
    v = variance if isinstance(variance, Column) else (F.lit(float(variance)) if not isinstance(variance, str) else F.col(variance))
    total = F.aggregate("eigenvalues", F.lit(0.0), lambda a, b: a + b)
    cum = F.transform(
        "eigenvalues",
        lambda e, i: F.aggregate(F.slice("eigenvalues", 1, i + 1), F.lit(0.0), lambda a, b: a + b) / total,
    )
    m = F.size(F.filter(cum, lambda c: c <= v)) + 1
    return F.when(F.col("eigenvalues").isNotNull(), F.least(m, F.size("eigenvalues")))


def variance_kept(m: Column) -> Column:
    """Cumulative variance share of the first ``m`` components."""
    total = F.aggregate("eigenvalues", F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(F.slice("eigenvalues", 1, m), F.lit(0.0), lambda a, b: a + b) / total


#: Points of one key that one task clusters by itself.
SLICE_POINTS = 250_000
#: Most rounds of moving the centres.
ROUNDS = 300
#: Distances are compared at this many decimals, so rounding noise decides no tie.
DECIMALS = 10


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point (row) from every centre (column)."""
    squares = sum((x[:, [i]] - centres[:, i]) ** 2 for i in range(x.shape[1]))
    return np.round(np.sqrt(squares), DECIMALS)


def spread_out(x: np.ndarray, k: int) -> np.ndarray:
    """First centres of up to ``k`` clusters among centred points, which stand in the order of their ids.

    The first is the point farthest from the mean, each next one the point farthest from its nearest
    centre, until every point lies on one.  Those of fewer clusters are the first of these.
    """
    nearest, chosen = distances(x, np.zeros((1, x.shape[1])))[:, 0], []
    while len(chosen) < k and (not chosen or nearest.max() > 0):
        chosen.append(nearest.argmax())
        apart = distances(x, x[chosen[-1:]])[:, 0]
        nearest = np.minimum(nearest, apart) if len(chosen) > 1 else apart
    return x[chosen]


def lloyd(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labels and centres once no point changes its centre; a centre without points stays where it is.

    A point is compared with the centres again only when they have moved so far that another one can be nearer than its own.
    """
    centres, label, nearest = centres.copy(), None, np.zeros(len(x), dtype=np.int64)
    # How much farther than its own centre every other one is, at least.
    lead = np.zeros(len(x))
    for _ in range(ROUNDS):
        near = np.flatnonzero(lead <= 10 * 10.0**-DECIMALS)
        away = distances(x[near], centres)
        nearest[near] = own = away.argmin(axis=1)
        least = away[np.arange(len(near)), own]
        away[np.arange(len(near)), own] = np.inf
        lead[near] = away.min(axis=1) - least
        if label is not None and (nearest == label).all():
            break
        label, held, before = nearest.copy(), np.bincount(nearest, minlength=len(centres)), centres.copy()
        sums = np.column_stack([np.bincount(label, column, len(centres)) for column in x.T])
        centres[held > 0] = sums[held > 0] / held[held > 0, None]
        moved = np.sqrt(((centres - before) ** 2).sum(axis=1))
        lead -= moved[label] + moved.max()
    return label, centres


def reduced(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of the points on all principal components, and the cumulative variance shares; as :func:`pca_fit` has them.

    Points without variance all have the score 0.
    """
    centred = x - x.mean(axis=0)
    varied = len(x) > 1 and (x.max(axis=0) > x.min(axis=0)).any()
    values, vectors = principal(np.atleast_2d(np.cov(centred.T))) if varied else (None, None)
    if values is None:
        return np.zeros((len(x), 1)), np.ones(1)
    return centred @ np.array(vectors).T, np.cumsum(values) / np.sum(values)


def clusterings(scores: np.ndarray, share: np.ndarray, settings: pd.DataFrame) -> Iterator[tuple[float, int, np.ndarray]]:
    """Every setting ``v, k`` with the clusters of the points, which stand in the order of their ids.

    Clusters are numbered by their first point.
    """
    starts, solved = {}, {}
    for v, k in zip(settings["v"], settings["k"]):
        kept = min(int((share <= v).sum()) + 1, len(share))
        if kept not in starts:
            starts[kept] = spread_out(scores[:, :kept], int(settings["k"].max()))
        if (kept, k) not in solved:
            label, _ = lloyd(scores[:, :kept], starts[kept][: int(k)])
            _, first, label = np.unique(label, return_index=True, return_inverse=True)
            solved[kept, k] = first.argsort().argsort().astype(np.int32)[label]
        yield v, k, solved[kept, k]


def _cluster_key(keys: list[str]):
    """Reduce and cluster one key's points under every setting of that key."""
    columns = [*keys, "v", "k", "cluster", "members"]

    def solve(points: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
        if points.empty or runs.empty:
            return pd.DataFrame(columns=columns)
        points, fit, found = points.sort_values("permno"), runs.iloc[0], []
        ids, scores, share = points["permno"].to_numpy(), np.zeros((len(points), 1)), np.ones(1)
        if fit["eigenvalues"] is not None:
            scores = (np.vstack(points["features"]) - fit["mean"]) @ np.vstack(fit["components"]).T
            share = np.cumsum(fit["eigenvalues"]) / np.sum(fit["eigenvalues"])
        for v, k, label in clusterings(scores, share, runs):
            found += [[*[fit[key] for key in keys], v, k, cluster, ids[label == cluster]] for cluster in range(label.max() + 1)]
        return pd.DataFrame(found, columns=columns)

    return solve


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _nearest(centres: str) -> Column:
    """``distance`` and ``cluster`` of the centre nearest to ``x``; the earlier one of equals."""
    apart = lambda c: F.round(F.sqrt(_total(F.zip_with("x", c, lambda a, b: (a - b) * (a - b)))), DECIMALS)
    return F.array_min(F.transform(centres, lambda c, i: F.struct(apart(c).alias("distance"), i.alias("cluster"))))


def settle(points: DataFrame, runs: DataFrame, dims: int, keys: list[str]) -> DataFrame:
    """:func:`spread_out` and :func:`lloyd` for keys whose points no single task holds: ``keys..., v, k, permno, cluster``.

    ``runs`` has the settings of these keys with their components.  The points' scores are stored once.  Each round
    joins them with their setting's centres, at most ``k``, and only the centres are written.
    """
    setting = [*keys, "v", "k"]
    score = lambda component: _total(F.zip_with(F.zip_with("features", "mean", lambda x, m: x - m), component, lambda x, c: x * c))
    kept = F.coalesce(F.slice("components", 1, components_kept("v")), F.array().cast("array<array<double>>"))
    scored = points.join(runs, keys).select(*setting, "permno", F.transform(kept, score).alias("x")).checkpoint()

    # The mean of the points is 0; it is no centre, and makes way for the first one.
    centres = runs.select(*setting, F.array().cast("array<array<double>>").alias("centres"), F.lit(True).alias("going")).checkpoint()
    alone = F.round(F.sqrt(_total(F.transform("x", lambda a: a * a))), DECIMALS)
    while not centres.filter("going").isEmpty():
        away = F.when(F.size("centres") == 0, alone).otherwise(_nearest("centres")["distance"])
        seen = scored.join(centres.filter("going"), setting).select(*setting, F.struct(away.alias("away"), (-F.col("permno")).alias("id"), "x").alias("point"))
        farthest = seen.groupBy(*setting).agg(F.max("point").alias("point"))
        more = F.col("point").isNotNull() & ((F.size("centres") == 0) | (F.col("point.away") > 0))
        grown = F.when(more, F.concat("centres", F.array("point.x"))).otherwise(F.col("centres"))
        centres = centres.join(farthest, setting, "left").select(*setting, grown.alias("centres"), (more & (F.size(grown) < F.col("k"))).alias("going"))
        centres = centres.checkpoint()

    moving, settled = centres.select(*setting, "centres", F.lit(None).cast("array<array<double>>").alias("before")), []
    middle = F.array_compact(F.array(*[F.avg(F.get("x", F.lit(i))) for i in range(dims)])).alias("middle")
    for turn in range(ROUNDS):
        own, earlier = _nearest("centres")["cluster"], _nearest("before")["cluster"]
        seen = scored.join(moving, setting).select(*setting, "x", own.alias("cluster"), (~own.eqNullSafe(earlier)).alias("changed"))
        means = seen.groupBy(*setting, "cluster").agg(middle, F.max("changed").alias("changed")).groupBy(*setting)
        means = means.agg(F.map_from_entries(F.collect_list(F.struct("cluster", "middle"))).alias("means"), F.max("changed").alias("changed"))
        moved = moving.join(means, setting).withColumn("changed", F.col("changed") & F.lit(turn < ROUNDS - 1)).checkpoint()
        settled.append(moved.filter("not changed").select(*setting, "centres"))
        going = moved.filter("changed")
        if going.isEmpty():
            break
        after = F.transform("centres", lambda c, i: F.coalesce(F.try_element_at("means", i), c))
        moving = going.select(*setting, after.alias("centres"), F.col("centres").alias("before"))
    found = scored.join(reduce(DataFrame.unionByName, settled), setting)
    return found.select(*setting, "permno", _nearest("centres")["cluster"].alias("cluster"))


def reduce_and_cluster(points: DataFrame, runs: DataFrame, dims: int, keys: Sequence[str] = ("buy_date",)) -> DataFrame:
    """PCA to a variance share, then Euclidean k-means, per key and setting: ``keys..., v, k, permno, cluster``.

    ``points`` has ``keys..., permno, features`` (arrays of length ``dims``);
    ``runs`` has the distinct settings of each key: ``keys..., v, k``, the share of
    variance to exceed and the most clusters.  A key's components are fitted once
    for all its settings, and its points are never copied per setting.

    Every key gets the same k-means over all its points, from a start that depends on the points alone; keys above
    :data:`SLICE_POINTS` run it in rounds over all tasks (:func:`settle`).  Clusters are
    numbered 0, 1, ... by their smallest ``permno``.  The points of a key without variance, or a single one, are one cluster.
    """
    keys = list(keys)
    points = points.select(*keys, "permno", "features").checkpoint()
    fit = pca_fit(points, dims, keys).checkpoint()
    # Aliases, since both sides may come from one table.
    own = [F.col(c).alias(c) for c in keys]
    each = runs.select(*keys, F.col("v").cast("double"), F.col("k").cast("int")).join(fit, keys)
    each = each.select(*own, "v", "k", "assets", "mean", "eigenvalues", "components")
    large = F.col("assets") > SLICE_POINTS

    named = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema.fields if f.name in keys)
    whole = (
        points.join(fit.filter(~large).select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .cogroup(each.filter(~large).groupBy(*keys))
        .applyInPandas(_cluster_key(keys), f"{named}, v double, k int, cluster int, members array<long>")
        .select(*keys, "v", "k", F.explode("members").alias("permno"), "cluster")
    )
    if fit.filter(large).isEmpty():
        return whole
    found = settle(points, each.filter(large).checkpoint(), dims, keys)
    first = found.groupBy(*keys, "v", "k", "cluster").agg(F.min("permno").alias("first"))
    number = F.row_number().over(Window.partitionBy(*keys, "v", "k").orderBy("first")) - 1
    named = first.withColumn("number", number).drop("first")
    found = found.join(named, [*keys, "v", "k", "cluster"]).select(*keys, "v", "k", "permno", F.col("number").alias("cluster"))
    return whole.unionByName(found.select(*whole.columns))
