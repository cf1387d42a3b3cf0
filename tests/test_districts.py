"""Dense districts equal a plain search over all pairs of points."""

import os

import numpy as np
import pytest

from civitas.operators import districts
from civitas.plans import geo_jobs


def all_pairs(points, radius, density):
    """Districts of ``(line_no, lat, lon)`` rows by comparing every point with every other."""
    points = sorted(points)
    if not points:
        return []
    at = np.array([p[1:] for p in points], dtype=float)
    away = np.round(np.sqrt((at[:, None, 0] - at[None, :, 0]) ** 2 + (at[:, None, 1] - at[None, :, 1]) ** 2), 10)
    near = away <= radius
    central = near.sum(axis=1) * density >= len(points)
    group = np.full(len(points), -1)
    for start in np.flatnonzero(central):
        if group[start] < 0:
            group[start], todo = start, [start]
            while todo:
                new = np.flatnonzero(near[todo.pop()] & central & (group < 0))
                group[new] = start
                todo.extend(new)
    for i in np.flatnonzero(~central):
        options = np.flatnonzero(near[i] & central)
        if len(options):
            group[i] = group[options[np.argmin(away[i][options])]]
    found = []
    for start in set(group[group >= 0].tolist()):
        inside = group == start
        found.append((-int(inside.sum()), points[start][0], int((inside & central).sum()), *at[inside].mean(axis=0)))
    return [(i + 1, -n, n_central, lat, lon) for i, (n, _, n_central, lat, lon) in enumerate(sorted(found))]


def check(df, expected):
    rows = sorted(tuple(r) for r in df.collect())
    assert [r[:3] for r in rows] == [e[:3] for e in expected]
    assert np.allclose([r[3:] for r in rows], [e[3:] for e in expected], rtol=0, atol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registry_districts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    points = [tuple(r) for r in geo_jobs.geo_points(spark, data_dir).collect()]
    expected = all_pairs(points, 0.002, 500)
    assert folder == "odd" or expected
    check(geo_jobs.trade_districts(spark, data_dir), expected)


@pytest.mark.parametrize("places", [20_000, 10])
def test_chains_ties_and_exact_distances(spark, monkeypatch, places):
    """Points on a lattice with many equal distances, some just at the radius, in coarse and fine cells."""
    monkeypatch.setattr(districts, "PLACES", places)
    rng = np.random.default_rng(5)
    lattice = rng.integers(-12, 12, size=(700, 2)) * 0.5
    chain = [(20 + i, 3.0) for i in range(12)] + [(20.0 + i, 3.5) for i in range(12)]
    crowd = rng.normal((-20, 5), 0.7, size=(60, 2))
    far = [(1e15, 2.0), (50.0, 50.0)]
    points = [(i, float(lat), float(lon)) for i, (lat, lon) in enumerate([*lattice, *chain, *chain, *chain, *crowd, *far])]
    df = spark.createDataFrame([*points, (999, None, 1.0)], "line_no bigint, lat double, lon double")
    for density in (40, 100):
        expected = all_pairs(points, 1.0, density)
        assert len(expected) > 1
        check(districts.dense_districts(df, 1.0, density), expected)


@pytest.mark.parametrize("group", [1_000_000, 300])
def test_places_settled_by_boxes_and_in_parts(spark, monkeypatch, group):
    """A crowded area across several tiles, with places settled by boxes and tiles dealt into parts."""
    monkeypatch.setattr(districts, "OPEN_PLACES", 0)
    monkeypatch.setattr(districts, "GROUP_PLACES", group)
    rng = np.random.default_rng(8)
    at = np.concatenate([rng.normal((0, 0), 1.5, size=(900, 2)), rng.normal((4.5, 3), 0.8, size=(500, 2)), rng.uniform(-6, 6, size=(300, 2))])
    points = [(i, float(lat), float(lon)) for i, (lat, lon) in enumerate(at.round(2))]
    expected = all_pairs(points, 1.0, 20)
    assert expected
    check(districts.dense_districts(spark.createDataFrame(points, "line_no bigint, lat double, lon double"), 1.0, 20), expected)


def test_cells_do_not_multiply_with_places(spark, monkeypatch):
    """A crowded area is cut into as many cells as a sparse one, so pairs of cells do not grow with the places."""
    asked = []
    real = districts._offsets
    monkeypatch.setattr(districts, "_offsets", lambda cells, slack: asked.append(cells) or real(cells, slack))
    monkeypatch.setattr(districts, "PLACES", 10)
    for n in (20, 2_000):
        points = [(i, (i % 50) / 25, (i // 50) / 20) for i in range(n)]
        districts.dense_districts(spark.createDataFrame(points, "line_no bigint, lat double, lon double"), 1.0, 5)
    assert asked[0] == asked[1]


def test_no_points(spark):
    assert districts.dense_districts(spark.createDataFrame([], "line_no bigint, lat double, lon double"), 0.002, 500).isEmpty()
