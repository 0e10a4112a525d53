"""PCA against NumPy, and k-means on planted clusters."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitfolio.operators import features as fe


def _points(spark, groups: dict):
    rows = []
    for key, arr in groups.items():
        for i, x in enumerate(arr):
            rows.append((key, 1000 + i, [float(v) for v in x]))
    return spark.createDataFrame(rows, "buy_date date, permno long, features array<double>")


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {datetime.date(2020, m, 28): rng.normal(size=(40, 5)) @ rng.normal(size=(5, 5)) for m in (1, 2)}
    fit = {r.buy_date: r for r in fe.pca_fit(_points(spark, groups), 5, ["buy_date"]).collect()}
    for key, x in groups.items():
        ev = np.sort(np.linalg.eigvalsh(np.cov(x.T)))[::-1]
        assert fit[key].eigenvalues == pytest.approx(ev.tolist(), rel=1e-8, abs=1e-10)
        share = np.cumsum(ev) / ev.sum()
        m = int(np.searchsorted(share, 0.9, side="right") + 1)
        kept = fe.pca_fit(_points(spark, {key: x}), 5, ["buy_date"]).select(fe.components_kept(0.9).alias("m")).first().m
        assert kept == m


def test_points_on_a_line_keep_one_component(spark):
    x = np.array([[t, 2 * t, -t] for t in np.linspace(0, 1, 10)])
    fit = fe.pca_fit(_points(spark, {datetime.date(2020, 1, 31): x}), 3, ["buy_date"])
    assert fit.select(fe.components_kept(0.99).alias("m")).first().m == 1


def _blobs():
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0], [10, 0], [0, 10]])
    return np.vstack([c + rng.normal(scale=0.3, size=(15, 2)) for c in centres])


def _clusters(spark, groups: dict, v: float, k: int) -> dict:
    points = _points(spark, groups)
    runs = points.select("buy_date", F.lit(v).alias("v"), F.lit(k).alias("k")).distinct()
    rows = fe.reduce_and_cluster(points, runs, len(next(iter(groups.values()))[0])).collect()
    return {(r.buy_date, r.permno): r.cluster for r in rows}


@pytest.mark.parametrize("slice_points", [fe.SLICE_POINTS, 12])
def test_planted_clusters_are_found_from_one_slice_or_many(spark, monkeypatch, slice_points):
    monkeypatch.setattr(fe, "SLICE_POINTS", slice_points)
    day = datetime.date(2020, 1, 31)
    assert _clusters(spark, {day: _blobs()}, 1.0, 3) == {(day, 1000 + i): i // 15 for i in range(45)}


def test_points_of_many_slices_settle_at_their_nearest_centres(spark, monkeypatch):
    monkeypatch.setattr(fe, "SLICE_POINTS", 60)
    x = np.random.default_rng(3).normal(size=(400, 2)) * [2, 1]
    day = datetime.date(2020, 1, 31)
    got = _clusters(spark, {day: x}, 1.0, 6)
    label = np.array([got[day, 1000 + i] for i in range(400)])
    centres = np.array([x[label == c].mean(axis=0) for c in range(label.max() + 1)])
    assert len(centres) == 6 and (((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1) == label).all()


def test_labels_do_not_depend_on_how_many_points_a_task_takes(spark, monkeypatch):
    rng = np.random.default_rng(13)
    groups = {datetime.date(2022, m, 28): rng.normal(size=(n, 3)) * [3, 2, 1] for m, n in ((1, 90), (2, 250))}
    together = _clusters(spark, groups, 0.99, 7)
    monkeypatch.setattr(fe, "SLICE_POINTS", 100)
    assert _clusters(spark, groups, 0.99, 7) == together


@pytest.mark.parametrize("slice_points", [fe.SLICE_POINTS, 0])
def test_few_points_get_a_cluster_each_and_equal_or_single_points_one(spark, monkeypatch, slice_points):
    monkeypatch.setattr(fe, "SLICE_POINTS", slice_points)
    days = [datetime.date(2020, m, 28) for m in (1, 2, 3)]
    got = _clusters(spark, {days[0]: np.array([[0.0], [5.0]]), days[1]: np.array([[2.0], [2.0]]), days[2]: np.array([[7.0]])}, 0.9, 15)
    assert got == {(days[0], 1000): 0, (days[0], 1001): 1, (days[1], 1000): 0, (days[1], 1001): 0, (days[2], 1000): 0}


def _plain_clusters(x, k):
    """Farthest-point start and moving centres, a point at a time."""
    far = lambda a, b: round(math.dist(a, b), 10)
    mean = x.mean(axis=0)
    centres = [max(x, key=lambda p: far(p, mean))]
    while len(centres) < k and max(min(far(p, c) for c in centres) for p in x) > 0:
        centres.append(max(x, key=lambda p: min(far(p, c) for c in centres)))
    label = None
    while True:
        now = [min(range(len(centres)), key=lambda c: far(p, centres[c])) for p in x]
        if now == label:
            order = list(dict.fromkeys(label))
            return [order.index(c) for c in label]
        label = now
        centres = [np.mean([p for p, own in zip(x, label) if own == c], axis=0) if c in label else old for c, old in enumerate(centres)]


@pytest.mark.parametrize("slice_points", [fe.SLICE_POINTS, 0])
def test_clusters_equal_a_plain_version(spark, monkeypatch, slice_points):
    monkeypatch.setattr(fe, "SLICE_POINTS", slice_points)
    rng, day = np.random.default_rng(21), datetime.date(2020, 1, 31)
    # Repeated points and points on a grid, so that distances tie.
    x = np.vstack([rng.normal(size=(40, 2)) * [4, 1], [[3, 3], [3, 3], [-3, 3], [3, -3], [-3, -3]]])
    assert _clusters(spark, {day: x}, 1.0, 6) == {(day, 1000 + i): c for i, c in enumerate(_plain_clusters(x, 6))}


def test_pca_of_values_that_lie_close_together(spark):
    x = 1 + np.random.default_rng(2).normal(scale=1e-7, size=(300, 3))
    fit = fe.pca_fit(_points(spark, {datetime.date(2020, 1, 31): x}), 3).first()
    assert fit.eigenvalues == pytest.approx(np.linalg.eigvalsh(np.cov((x - 1).T))[::-1].tolist(), rel=1e-6, abs=0)


def test_every_setting_of_a_key_equals_its_single_run(spark):
    rng = np.random.default_rng(9)
    groups = {datetime.date(2021, m, 28): rng.normal(size=(40, 6)) * [9, 5, 3, 1, 1, 1] for m in (1, 2)}
    settings = [(0.3, 4), (0.9, 4), (0.9, 7)]
    points = _points(spark, groups)
    days = points.select("buy_date").distinct()
    runs = days.crossJoin(spark.createDataFrame(settings, "v double, k int"))
    together = fe.reduce_and_cluster(points, runs, 6).collect()
    for v, k in settings:
        assert {(r.buy_date, r.permno): r.cluster for r in together if (r.v, r.k) == (v, k)} == _clusters(spark, groups, v, k)


def test_settled_labels_are_nearest_centres():
    x = np.random.default_rng(1).normal(size=(500, 3))
    label, centres = fe.lloyd(x, fe.spread_out(x - x.mean(axis=0), 8) + x.mean(axis=0))
    assert (((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1) == label).all()


def test_a_date_of_many_assets_is_clustered_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(fe, "settle", None)
    points = spark.range(30_000).selectExpr("date'2020-01-31' AS buy_date", "id AS permno", "array(double(id % 2), 0D) AS features")
    runs = spark.sql("SELECT date'2020-01-31' AS buy_date, 0.9D AS v, 2 AS k")
    found = fe.reduce_and_cluster(points, runs, 2).groupBy("cluster").count().collect()
    assert {r["cluster"]: r["count"] for r in found} == {0: 15_000, 1: 15_000}
