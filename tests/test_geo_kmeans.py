"""k-means fits, saved models and the ownership export against brute-force numpy."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitas.operators import kmeans
from civitas.plans import geo_jobs, ownership_jobs

FOLDERS = ["sf0.01", "odd"]


def _points(spark, data_dir):
    rows = geo_jobs.geo_points(spark, data_dir).select("lat", "lon").collect()
    return np.array([(r.lat, r.lon) for r in rows], dtype="float64")


def _nearest(pts, centers):
    d2 = ((pts[:, None, :] - np.asarray(centers)[None, :, :]) ** 2).sum(axis=2)
    return d2.argmin(axis=1), d2.min(axis=1)


def _lloyd(pts, start, max_iter=300):
    centers = start.copy()
    for _ in range(max_iter):
        cid, _ = _nearest(pts, centers)
        new = np.array([pts[cid == j].mean(axis=0) if (cid == j).any() else centers[j] for j in range(len(centers))])
        if np.allclose(new, centers, rtol=0, atol=1e-12):
            break
        centers = new
    return centers, _nearest(pts, centers)[1].sum()


def _best_known_cost(pts, k, restarts=60, seed=7):
    """Lowest cost over random and spread-out (k-means++) starts."""
    rng = np.random.default_rng(seed)
    best = np.inf
    for r in range(restarts):
        if r % 2:
            start = pts[rng.choice(len(pts), size=k, replace=False)]
        else:
            start = [pts[rng.integers(len(pts))]]
            for _ in range(k - 1):
                d2 = _nearest(pts, start)[1]
                start.append(pts[rng.choice(len(pts), p=d2 / d2.sum())] if d2.sum() > 0 else pts[rng.integers(len(pts))])
            start = np.array(start)
        best = min(best, _lloyd(pts, start)[1])
    return best


def _assert_fixed_point(pts, centers):
    cid, _ = _nearest(pts, centers)
    for j, c in enumerate(centers):
        if (cid == j).any():
            np.testing.assert_allclose(pts[cid == j].mean(axis=0), c, rtol=0, atol=1e-7)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cluster_fit_is_a_best_fixed_point(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pts = _points(spark, data_dir)
    rows = sorted(geo_jobs.geo_cluster_fit(spark, data_dir).collect(), key=lambda r: r.cluster_id)
    centers = np.array([(r.lat, r.lon) for r in rows])
    assert [r.cluster_id for r in rows] == list(range(len(rows)))
    assert [tuple(c) for c in centers] == sorted(tuple(c) for c in centers)
    _assert_fixed_point(pts, centers)
    cid, d2 = _nearest(pts, centers)
    assert [r.n_points for r in rows] == [int((cid == j).sum()) for j in range(len(rows))]
    assert d2.sum() <= _best_known_cost(pts, 2) * (1 + 1e-4)


def test_cost_sweep_is_near_best_known(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    pts = _points(spark, data_dir)
    rows = {r.k: r for r in geo_jobs.kmeans_k_sweep(spark, data_dir).collect()}
    assert sorted(rows) == list(range(2, 9))
    for k, row in rows.items():
        assert row.cost <= _best_known_cost(pts, k) * 1.02
        assert row.sum_distance > 0


def test_fit_on_made_up_points_finds_separated_groups(spark):
    # Made-up points: three tight groups, repeated points, and a lone far point.
    raw = [(0.0, 0.0), (0.0, 0.1), (0.1, 0.0), (0.0, 0.0)] + [(5.0, 5.0), (5.1, 5.0)] * 3 + [(10.0, -3.0)]
    df = spark.createDataFrame(raw, "lat double, lon double")
    fitted = kmeans.fit(df, k=3, runs=5, seed=3)
    pts = np.array(raw)
    centers = np.array([(la, lo) for _, la, lo in fitted.centers])
    _assert_fixed_point(pts, centers)
    assert fitted.n_points == len(raw)
    assert np.isclose(fitted.cost, _nearest(pts, centers)[1].sum())
    assert np.isclose(fitted.sum_distance, np.sqrt(_nearest(pts, centers)[1]).sum())
    assert np.isclose(fitted.cost, _best_known_cost(pts, 3))


def test_fit_with_fewer_distinct_points_than_centers(spark):
    # Made-up points: two distinct locations, asked for three centers.
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (2.0, 2.0)], "lat double, lon double")
    fitted = kmeans.fit(df, k=3, runs=2)
    assert fitted.cost == pytest.approx(0.0)
    assert kmeans.fit(df.limit(0), k=2) is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_reloaded_model_scores_points_by_nearest_center(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = geo_jobs.kmeans_model_reload(spark, data_dir).collect()
    points = {r.line_no: (r.lat, r.lon) for r in geo_jobs.geo_points(spark, data_dir).collect()}
    assert sorted(r.line_no for r in rows) == sorted(points)
    centers = {}
    for r in rows:
        centers.setdefault(r.cluster_id, (r.center_lat, r.center_lon))
        assert centers[r.cluster_id] == (r.center_lat, r.center_lon)
    ordered = [centers[j] for j in sorted(centers)]
    assert ordered == sorted(ordered)
    pts = np.array([points[r.line_no] for r in rows])
    cid, _ = _nearest(pts, ordered)
    assert [sorted(centers)[j] for j in cid] == [r.cluster_id for r in rows]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ownership_csv_round_trip_loses_nothing(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    cols = ["owner", "tax", "lat", "lon", "cluster_id"]
    written = sorted(tuple(r) for r in ownership_jobs._rows(spark, data_dir, geo_jobs.DEFAULT_MODEL_ID).select(*cols).collect())
    read = sorted(tuple(r) for r in ownership_jobs.ownership_csv_round_trip(spark, data_dir).collect())
    assert read == written


def test_ownership_profile_agrees_with_its_parts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    profile = {(r.section, r.key): (r.n, r.value) for r in ownership_jobs.ownership_profile(spark, data_dir).collect()}
    for r in ownership_jobs.cluster_tax_stats(spark, data_dir).collect():
        n, mean = profile[("cluster", str(r.cluster_id))]
        assert n == r.n_businesses and mean == pytest.approx(r.mean_tax)
    totals = ownership_jobs.ownership_totals(spark, data_dir).collect()[0]
    assert profile[("total", "businesses")][0] == totals.n_businesses
    assert profile[("total", "max_per_owner")][0] == totals.max_per_owner
    spread = ownership_jobs.distributed_owner_count(spark, data_dir).collect()[0]
    assert profile[("total", "distributed_owners")][0] == spread.n_distributed
    for r in ownership_jobs.portfolio_size_histogram(spark, data_dir).collect():
        n, mean = profile[("portfolio", str(r.n_businesses))]
        assert n == r.n_owners and mean == pytest.approx(r.mean_tax)


def test_partial_sums_combine_the_same_on_executors_and_driver(spark, monkeypatch):
    # Made-up points on a skewed grid, spread over several partitions.
    raw = [(float(i % 7), float((i * i) % 11)) for i in range(300)] + [(3.0, 3.0)] * 100
    df = spark.createDataFrame(raw, "lat double, lon double").repartition(5)
    on_driver = kmeans.fit(df, k=3, runs=4, seed=11)
    monkeypatch.setattr(kmeans, "_MAX_DRIVER_PARTIALS", 0)
    on_executors = kmeans.fit(df, k=3, runs=4, seed=11)
    assert on_driver.iterations == on_executors.iterations
    np.testing.assert_allclose([c[1:] for c in on_driver.centers], [c[1:] for c in on_executors.centers], rtol=1e-12)
    assert on_driver.cost == pytest.approx(on_executors.cost, rel=1e-12)


def test_model_separation_edges(spark):
    from civitas.operators import geo

    # Made-up points and models: model 1 has one center, model 2 two far-apart centers,
    # model 3 two copies of the same center location, model 9 a copied center row.
    points = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (10.0, 0.0)], "lat double, lon double")
    models = spark.createDataFrame(
        [(1, 0, 0.0, 0.0), (2, 0, 0.0, 0.0), (2, 1, 10.0, 0.0), (3, 0, 5.0, 5.0), (3, 1, 5.0, 5.0), (9, 0, 1.0, 1.0), (9, 0, 1.0, 1.0)],
        "model_id int, cluster_id int, lat double, lon double",
    )
    got = {r.model_id: r for r in geo.model_separation(points, models).collect()}
    assert got[1].k == 1 and got[1].n_points == 3 and got[1].mean_silhouette is None
    assert got[2].k == 2 and got[2].mean_silhouette == pytest.approx(1.0)
    assert got[3].mean_silhouette == pytest.approx(0.0)
    assert got[9].k == 1


def test_blocks_of_places_are_assigned_as_a_whole(spark):
    rng = random.Random(3)
    rows = [(rng.gauss(37 + i % 2, 0.2), rng.gauss(-122, 0.2), 1 + i % 3) for i in range(3000)] + [(float("inf"), 0.0, 1)]
    places = spark.createDataFrame(rows, "lat double, lon double, weight bigint").coalesce(1)
    places = places.sortWithinPartitions(kmeans._place_order(F.col("lat"), F.col("lon")))
    runs = {4: [(37.0, -122.0), (38.0, -122.0)], 7: [(37.1, -122.2), (37.2, -121.9), (38.0, -122.0)], 9: [(37.0, -122.0)]}
    expected = {}
    for run, centers in runs.items():
        for lat, lon, n in rows:
            away, near = min((math.hypot(lat - a, lon - b), i) for i, (a, b) in enumerate(centers))
            sums = expected.setdefault((run, near), [0.0] * 5)
            for i, value in enumerate((1, lat, lon, away**2, away)):
                sums[i] += n * value
    quick, whole = (kmeans._pass_stats(places, runs, distances=d) for d in (False, True))
    for (run, near), sums in expected.items():
        assert whole[run][near] == pytest.approx(sums) and quick[run][near][:4] == pytest.approx(sums[:4])
    # Distances of single places are left out where all of a block goes to one center.
    assert quick[4][1][4] < whole[4][1][4] / 2
