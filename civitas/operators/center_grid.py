"""The centers that can be nearest to a point, listed for every cell of a grid.

With thousands of centers, nearly all are out of the question for a given point.  The grid over
the centers lists for each cell those that may be nearest to some place in it, so a point is
compared with about ten of evenly spread centers, and with a few hundred of ten thousand where
most of them crowd together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The grid is halved in both directions until it has a cell per center, or so many levels,
# or until its lists would hold more than LISTED centers together.
MAX_LEVELS = 8
LISTED = 2_000_000
# The cell of points outside the grid; its list holds every center.
OUTSIDE = -1
# Cells are taken to be a little larger than they are, against rounding at their edges.
SLACK = 1e-9

Center = tuple[int, float, float]


class CenterGrid:
    """Candidate centers per cell; of centers at one place only the one with the lowest id counts."""

    def __init__(self, centers: list[Center]):
        lowest: dict[tuple[float, float], int] = {}
        for cluster_id, lat, lon in sorted(centers):
            lowest.setdefault((lat, lon), cluster_id)
        self.ids = np.array(list(lowest.values()))
        self.places = np.array(list(lowest), dtype=float)
        low, high = self.places.min(axis=0), self.places.max(axis=0)
        extent = max(float((high - low).max()), 1e-6)
        # Half as wide again on each side, because points lie around the centers.
        self.corner, self.side = (low + high) / 2 - extent, 2 * extent
        self.per_side = 1
        self.cells = {(0, 0): np.arange(len(self.ids))}
        for _ in range(MAX_LEVELS):
            if self.per_side**2 >= len(self.ids):
                break
            finer = self._halved()
            if sum(map(len, finer.values())) > LISTED:
                break
            self.cells, self.per_side = finer, 2 * self.per_side

    def _halved(self) -> dict[tuple[int, int], np.ndarray]:
        half = self.side / self.per_side / 4
        found = {}
        for (x, y), candidates in self.cells.items():
            for cell in ((2 * x + i, 2 * y + j) for i in (0, 1) for j in (0, 1)):
                middle = self.corner + (2 * np.array(cell) + 1) * half
                away = np.abs(self.places[candidates] - middle)
                reach = half + SLACK * self.side
                least, most = (np.hypot(*np.maximum(away - reach, 0).T), np.hypot(*(away + reach).T))
                found[cell] = candidates[least <= most.min()]
        return found

    def cell(self, lat: Column, lon: Column) -> Column:
        """Number of the cell that holds a point."""
        x, y = ((value - F.lit(float(at))) / F.lit(self.side / self.per_side) for value, at in zip((lat, lon), self.corner, strict=True))
        inside = (x >= 0) & (x < self.per_side) & (y >= 0) & (y < self.per_side)
        return F.when(inside, F.floor(x) * self.per_side + F.floor(y)).otherwise(OUTSIDE).cast("int")

    def rows(self) -> Iterator[tuple[int, list[Center]]]:
        """``(cell, candidates)`` for every cell and for the points outside."""
        for number, candidates in [(OUTSIDE, np.arange(len(self.ids))), *((x * self.per_side + y, c) for (x, y), c in self.cells.items())]:
            yield number, [(int(self.ids[i]), *map(float, self.places[i])) for i in candidates]


def with_candidates(points: DataFrame, centers: list[Center], column: str) -> DataFrame:
    """``points`` plus an array of the ``(id, lat, lon)`` centers that may be nearest to each.

    The lists are sent to every task: ``LISTED`` centers at most, or all centers once or twice.
    """
    grid = CenterGrid(centers)
    lists = points.sparkSession.createDataFrame(list(grid.rows()), f"_cell int, `{column}` array<struct<id: int, lat: double, lon: double>>")
    return points.withColumn("_cell", grid.cell(F.col("lat"), F.col("lon"))).join(F.broadcast(lists), "_cell").drop("_cell")
