"""Fitted models: starts from all rows, any number of centers, save, load and assign."""

import os
import random

import pytest
from pyspark.sql import functions as F

from civitas.operators import geo, kmeans
from civitas.plans import geo_jobs, ownership_jobs
from civitas.session import fresh_work_path
from civitas.sources.ownership_csv import OWNERSHIP_SCHEMA, read_ownership_csv, write_ownership_csv


def test_starts_reach_every_part_of_an_ordered_table(spark):
    group = (F.col("id") / 4000).cast("int")
    points = spark.range(12_000, numPartitions=12).select((group * 10.0).alias("lat"), (F.col("id") * 1e-6).alias("lon"))
    starts = kmeans._initial_centers(kmeans._sample(points, 20), dict.fromkeys(range(20), 2), 20)
    assert {lat for centers in starts.values() for lat, _ in centers} == {0.0, 10.0, 20.0}


def test_many_centers_give_the_nearest_as_few_do(spark, monkeypatch):
    rng = random.Random(4)
    centers = [(i, rng.random(), rng.random()) for i in range(5000)]
    spots = [(i, rng.random(), rng.random()) for i in range(20)]
    points = spark.createDataFrame(spots, "line_no int, lat double, lon double")
    got = {r.line_no: r.cluster_id for r in geo.assign_points(points, centers).collect()}
    assert got == {i: min(centers, key=lambda c: ((c[1] - lat) ** 2 + (c[2] - lon) ** 2, c[0]))[0] for i, lat, lon in spots}
    few = geo.assign_points(points, centers[:50]).collect()
    monkeypatch.setattr(geo, "WRITTEN_OUT_CENTERS", 10)
    assert geo.assign_points(points, centers[:50]).collect() == few


def test_separation_of_more_models_than_one_pass_takes(spark, monkeypatch):
    rng = random.Random(5)
    models = spark.createDataFrame(
        [(m, c, rng.random(), rng.random()) for m, k in ((1, 3), (2, 4500), (3, 2), (4, 1)) for c in range(k)], "model_id int, cluster_id int, lat double, lon double"
    )
    points = spark.createDataFrame([(rng.random(), rng.random()) for _ in range(15)], "lat double, lon double")
    got = {r.model_id: r for r in geo.model_separation(points, models).collect()}
    assert {m: (r.k, r.n_points) for m, r in got.items()} == {1: (3, 15), 2: (4500, 15), 3: (2, 15), 4: (1, 15)}
    monkeypatch.setattr(geo, "CENTERS_PER_PASS", 1_000_000)
    small = geo.model_separation(points, models.where("model_id != 2")).collect()
    assert all(r.mean_silhouette == pytest.approx(got[r.model_id].mean_silhouette) for r in small)


def test_assignment_uses_a_model_that_a_fit_saved(spark, sf001):
    path = fresh_work_path(spark, "tests", "models")
    first = geo_jobs.geo_cluster_fit(spark, sf001, runs=3, model_id=7, save_at=path).collect()
    geo_jobs.geo_cluster_fit(spark, sf001, runs=2, model_id=8, save_at=path)
    assert geo_jobs.saved_centers(spark, sf001, 7, path) == [(r.cluster_id, r.lat, r.lon) for r in first]
    assert len(geo_jobs.saved_centers(spark, sf001, 8, path)) == 2
    rows = ownership_jobs.ownership_assign(spark, sf001, model_id=7, fitted_at=path, tax_field=7)  # the zip code
    assert {r.cluster_id for r in rows.select("cluster_id").distinct().collect()} == {0, 1}
    assert rows.where("tax IS NULL").isEmpty()


def test_refit_profile_keeps_other_models(spark, sf001):
    got = ownership_jobs.cluster_refit_profile(spark, sf001, k=3, runs=4)
    rows = got.orderBy("cluster_id").collect()
    assert [(r.model_id, r.cluster_id) for r in rows] == [(5, 0), (5, 1), (5, 2)]
    own = ownership_jobs._rows(spark, sf001, 5, fitted_at=ownership_jobs.result_path(spark, sf001, "models", "all"))
    want = {r.cluster_id: (r.n_businesses, r.total_tax) for r in ownership_jobs.ownership.cluster_tax_stats(own).collect()}
    assert {r.cluster_id: (r.n_businesses, r.total_tax) for r in rows} == want
    path = ownership_jobs.result_path(spark, sf001, "models", "all")
    for model in (1, 2, 3, 4):
        assert geo_jobs.saved_centers(spark, sf001, model, path) == geo_jobs.saved_centers(spark, sf001, model)
    points = geo.assign_points(geo_jobs.geo_points(spark, sf001), [(r.cluster_id, r.lat, r.lon) for r in rows])
    for r in points.groupBy("cluster_id").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon")).collect():
        assert (r.lat, r.lon) == pytest.approx((rows[r.cluster_id].lat, rows[r.cluster_id].lon), abs=1e-6)


def test_profile_sections_agree_with_their_jobs(spark, sf001):
    rows = {(r.section, r.key): (r.n, r.value) for r in ownership_jobs.ownership_profile(spark, os.path.join(sf001)).collect()}
    for r in ownership_jobs.cluster_tax_stats(spark, sf001).collect():
        assert rows["cluster", str(r.cluster_id)] == (r.n_businesses, pytest.approx(r.mean_tax))
    totals, spread = ownership_jobs.ownership_totals(spark, sf001).first(), ownership_jobs.distributed_owner_count(spark, sf001).first()
    assert [rows["total", k][0] for k in ("businesses", "max_per_owner", "owners", "distributed_owners")] == [*totals, spread.n_owners, spread.n_distributed]
    for r in ownership_jobs.portfolio_size_histogram(spark, sf001).collect():
        assert rows["portfolio", str(r.n_businesses)] == (r.n_owners, pytest.approx(r.mean_tax))


def test_odd_owners_survive_the_export(spark):
    owners = ["\\N", "", " edge ", 'a "b", c', '"', "é漢", "NULL", "\\", ","]
    rows = [(o, i, i / 3, -1.5, i) for i, o in enumerate(owners)]
    path = fresh_work_path(spark, "tests", "owners")
    write_ownership_csv(spark.createDataFrame(rows, OWNERSHIP_SCHEMA), path)
    assert sorted(tuple(r) for r in read_ownership_csv(spark, path).collect()) == sorted(rows)
