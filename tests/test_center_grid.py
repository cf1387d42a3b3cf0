"""Nearest centers found through the grid equal a comparison with every center."""

import numpy as np
import pytest

from civitas.operators.center_grid import CenterGrid
from civitas.operators.geo import assign_points

RNG = np.random.default_rng(3)
LATTICE = [(lat * 0.25, lon * 0.25) for lat in range(100) for lon in range(100)]
MODELS = {
    "lattice with ties": LATTICE,
    "crowded middle": RNG.normal(10, 1, size=(9_000, 2)).tolist() + RNG.uniform(0, 25, size=(1_000, 2)).tolist(),
    "copies": [(1.0, 2.0)] * 500 + [(3.0, 2.0)] * 500,
    "one line": [(5.0, i / 10) for i in range(300)],
}


@pytest.mark.parametrize("name", MODELS)
def test_equals_full_comparison(spark, name):
    places = np.array(MODELS[name])
    ids = RNG.permutation(len(places))
    order = np.argsort(ids)
    places, ids = places[order], ids[order]
    # Points on centers, halfway between them, anywhere, and far outside the grid.
    points = np.concatenate([np.array(LATTICE[::40]), np.array(LATTICE[::37]) + 0.125, RNG.uniform(-3, 30, size=(500, 2)), [(1e6, -1e6), (-90.0, 0.0)]])
    rows = [(i, float(lat), float(lon), "clash") for i, (lat, lon) in enumerate(points)]
    df = spark.createDataFrame(rows, "line_no bigint, lat double, lon double, id string")
    found = assign_points(df, [(int(i), float(lat), float(lon)) for i, (lat, lon) in zip(ids, places, strict=True)])
    assert found.columns == ["line_no", "lat", "lon", "id", "cluster_id", "distance"]
    got = {r.line_no: (r.cluster_id, r.distance) for r in found.collect()}
    assert len(got) == len(points)
    for i, point in enumerate(points):
        d2 = (point[0] - places[:, 0]) ** 2 + (point[1] - places[:, 1]) ** 2
        assert got[i] == (ids[np.argmin(d2)], np.sqrt(d2.min()))


@pytest.mark.parametrize(("name", "most"), [("lattice with ties", 30), ("crowded middle", 700)])
def test_few_distances(name, most):
    grid = CenterGrid([(i, *place) for i, place in enumerate(MODELS[name])])
    compared = [len(grid.cells[tuple(((np.array(p) - grid.corner) / grid.side * grid.per_side).astype(int))]) for p in MODELS[name]]
    assert np.mean(compared) < most
