"""Dense areas of points: districts of any number and shape, found by density.

Points at one place are one row with their number.  Places are sorted into square cells so small
that all points of a cell are near each other, and most questions are settled for whole cells at
once: cells that lie near each other altogether are counted, linked or ruled out by their sums.
The number of cells depends on the area alone, not on how crowded it is.

Places of cells that this leaves open are looked up tile by tile.  There the other places lie
sorted in strips, so that those surely near one are counted as stretches, and only those at the
edge of the circle around it are compared one by one.  More places make for finer strips.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.operators.joins import small_side
from civitas.session import saved_copy

# Distances are compared after rounding to so many decimals.
DECIMALS = 10
# Cells along the radius, and cells along a tile.
CELLS, TILE = 4, 16
# Strips along the radius for up to PLACES places of a tile are as many as cells; their number grows with the square root of the places.
PLACES = 1_000
# Places that are looked up in one task at once, about; a tile with more is dealt into parts.
GROUP_PLACES = 1_000_000
# Places looked up together in a task, and pairs of places compared together.
ASKED, PAIRS = 20_000, 2_000_000
# Boxes along the radius.  They settle places together where cells leave more than OPEN_PLACES open.
BOXES, OPEN_PLACES = 32, 200_000
# Cells beyond this position cannot be told apart by doubles.
LAST_CELL = 2.0**50
LAST_BOXED = 2.0**36


def _distance(a: str, b: str) -> Column:
    dlat, dlon = F.col(f"{a}lat") - F.col(f"{b}lat"), F.col(f"{a}lon") - F.col(f"{b}lon")
    return F.round(F.sqrt(dlat * dlat + dlon * dlon), DECIMALS)


def _offsets(cells: int, slack: float) -> list[tuple[int, int, bool, float, float]]:
    """Steps to every cell that may hold a near place: ``(dx, dy, whole, least, most)``.

    ``least`` and ``most`` bound the distance of two places that far apart, in cells; ``whole``
    tells that all of them are near.
    """
    found = []
    for dx in range(-cells - 1, cells + 2):
        for dy in range(-cells - 1, cells + 2):
            least = math.hypot(max(abs(dx) - 1, 0), max(abs(dy) - 1, 0)) - slack
            most = math.hypot(abs(dx) + 1, abs(dy) + 1) + slack
            if least <= cells:
                found.append((dx, dy, most <= cells, least, most))
    return found


def _around(cells: DataFrame, steps: DataFrame, others: DataFrame) -> DataFrame:
    """Each of ``cells`` with all of ``others`` (columns ``ox``, ``oy`` and more) that may hold near places."""
    near = cells.join(F.broadcast(steps)).select("*", (F.col("x") + F.col("dx")).alias("ox"), (F.col("y") + F.col("dy")).alias("oy"))
    return near.drop("dx", "dy").join(small_side(others), ["ox", "oy"])


def _renamed(table: DataFrame) -> DataFrame:
    """``table`` as the other side of a comparison: each column behind an ``o``."""
    return table.toDF(*("o" + c for c in table.columns))


class _Strips:
    """Places of one tile, sorted by strips of equal latitude and by longitude within them."""

    def __init__(self, places: pd.DataFrame, radius: float):
        self.per_radius = math.ceil(CELLS * max(1.0, len(places) / PLACES) ** 0.5)
        self.height, self.radius = radius / self.per_radius, radius
        # Positions are taken from a corner of the tile, so that they are exact wherever it lies.
        self.corner = places["lat"].min(), places["lon"].min()
        self.width = 2 * (places["lon"].max() - self.corner[1]) + radius
        strip = np.floor((places["lat"].to_numpy() - self.corner[0]) / self.height)
        keys = strip + (places["lon"].to_numpy() - self.corner[1]) / self.width
        order = np.argsort(keys, kind="stable")
        self.keys, self.places = keys[order], places.iloc[order]
        self.lat, self.lon = self.places["lat"].to_numpy(), self.places["lon"].to_numpy()
        # Distances this much apart are surely told apart, after rounding as well.
        self.slack = 10.0**-DECIMALS + 1e-6 * self.height

    def at(self, strip: np.ndarray, lon: np.ndarray, side: str = "left") -> np.ndarray:
        """How many places come before ``lon`` (counted from the corner) in the given strip."""
        return np.searchsorted(self.keys, strip + np.clip(lon / self.width, -0.2, 0.7), side)

    def stretches(self, lat: np.ndarray, lon: np.ndarray, spread: float = 0.0) -> Iterator[tuple[np.ndarray, ...]]:
        """For each strip, where the places begin that may be near, those surely near, and where both end.

        They are near any point up to ``spread`` from the given one, or may be near one.
        """
        lat, lon, slack = lat - self.corner[0], lon - self.corner[1], spread + self.slack
        for strip, least, most in self.around(lat, spread):
            outer, inner = _chord(self.radius + slack, least), _chord(self.radius - slack, most) - self.slack
            start = self.at(strip, lon - outer - self.slack)
            end = np.where(outer < 0, start, self.at(strip, lon + outer + self.slack, "right"))
            first = np.where(inner < 0, start, self.at(strip, lon - inner))
            last = np.where(inner < 0, start, self.at(strip, lon + inner, "right"))
            yield start, first, last, end

    def around(self, lat: np.ndarray, spread: float = 0.0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each strip within the radius of ``lat``, with the least and greatest difference in latitude."""
        own = np.floor(lat / self.height)
        reach = self.per_radius + math.ceil(spread / self.height) + 1
        for step in range(-reach, reach + 1):
            low = (own + step) * self.height - lat
            yield own + step, np.maximum(np.maximum(low, -low - self.height), 0), np.maximum(-low, low + self.height)

    def compared(self, asked: pd.DataFrame, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Row in ``asked``, place and rounded distance for the places from ``start`` to ``end`` of each row, if near."""
        lat, lon = asked["lat"].to_numpy(), asked["lon"].to_numpy()
        rows = np.flatnonzero(end > start)
        sizes = (end - start)[rows]
        for some in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS)) + 1):
            n = sizes[some]
            row = np.repeat(rows[some], n)
            place = np.arange(n.sum()) + np.repeat(start[rows[some]] - np.cumsum(n) + n, n)
            away = np.round(np.sqrt((lat[row] - self.lat[place]) ** 2 + (lon[row] - self.lon[place]) ** 2), DECIMALS)
            near = away <= self.radius
            yield row[near], place[near], away[near]


def _chord(reach: np.ndarray | float, away: np.ndarray) -> np.ndarray:
    """Half the width of a circle at the given distance from its middle; below zero outside of it."""
    return np.where(away <= reach, np.sqrt(np.maximum(reach**2 - away**2, 0)), -1.0)


def _count(asked: pd.DataFrame, strips: _Strips) -> pd.DataFrame:
    """``asked`` with ``near``: how many points of the strips' places are near each."""
    n = strips.places["n"].to_numpy()
    upto, near = np.append(0, np.cumsum(n)), np.zeros(len(asked), dtype=np.int64)
    for start, first, last, end in strips.stretches(asked["lat"].to_numpy(), asked["lon"].to_numpy()):
        near += upto[last] - upto[first]
        for a, b in ((start, first), (last, end)):
            for row, place, _ in strips.compared(asked, a, b):
                near += np.bincount(row, n[place], len(asked)).astype(np.int64)
    return asked.assign(near=near)


def _bounds(asked: pd.DataFrame, strips: _Strips, spread: float) -> pd.DataFrame:
    """``asked`` with bounds, ``sure`` and ``possible``, of the points near any point up to ``spread`` from each."""
    upto = np.append(0, np.cumsum(strips.places["n"].to_numpy()))
    sure, possible = np.zeros((2, len(asked)), dtype=np.int64)
    for start, first, last, end in strips.stretches(asked["lat"].to_numpy(), asked["lon"].to_numpy(), spread):
        sure += upto[last] - upto[first]
        possible += upto[end] - upto[start]
    return asked.assign(sure=sure, possible=possible)


def _nearest(asked: pd.DataFrame, strips: _Strips) -> pd.DataFrame:
    """Those of ``asked`` with a place near, with the nearest one's distance ``away``, ``first`` and ``root``."""
    lat, lon = asked["lat"].to_numpy(), asked["lon"].to_numpy()
    from_corner = lat - strips.corner[0], lon - strips.corner[1]
    # The neighbours by longitude in each strip bound the distance of the nearest place.
    bound = np.full(len(asked), strips.radius)
    for strip, _, _ in strips.around(from_corner[0]):
        at = strips.at(strip, from_corner[1])
        for place in (np.maximum(at - 1, 0), np.minimum(at, len(strips.keys) - 1)):
            bound = np.minimum(bound, np.hypot(lat - strips.lat[place], lon - strips.lon[place]))
    first, root = strips.places["first"].to_numpy(), strips.places["root"].to_numpy()

    def best(row: np.ndarray, place: np.ndarray, away: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((first[place], away, row))
        order = order[np.diff(row[order], prepend=-1) > 0]
        return row[order], place[order], away[order]

    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for strip, least, _ in strips.around(from_corner[0]):
        reach = _chord(bound + strips.slack, least)
        start = strips.at(strip, from_corner[1] - reach - strips.slack)
        end = np.where(reach < 0, start, strips.at(strip, from_corner[1] + reach + strips.slack, "right"))
        found += [best(*pairs) for pairs in strips.compared(asked, start, end)]
    row, place, away = best(*map(np.concatenate, zip(*found, strict=True)))
    return pd.DataFrame({"lat": lat[row], "lon": lon[row], "away": away, "first": first[place], "root": root[place]})


def _by_tiles(asked: DataFrame, places: DataFrame, work: Callable[[pd.DataFrame, _Strips], pd.DataFrame], result: str, radius: float) -> DataFrame:
    """``work`` on the places ``asked`` and the ``places`` of each tile that may be near them.

    A place near a tile's edge is looked up in the tiles beyond it too, and gets a row from each.
    """
    tile = ["tx", "ty"]
    asked, places = asked.select("x", "y", "lat", "lon"), places.select("*", *(F.floor(F.col(c) / TILE).alias("t" + c) for c in "xy"))
    for c in "xy":
        asked = asked.withColumn("t" + c, F.explode(F.sequence(F.floor((F.col(c) - CELLS - 1) / TILE), F.floor((F.col(c) + CELLS + 1) / TILE))))
    sizes = asked.select(tile).union(places.select(tile)).groupBy(tile).agg(F.ceil(F.count(F.lit(1)) / GROUP_PLACES).alias("parts"))
    crowded = F.broadcast(sizes.where("parts > 1"))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """``table`` in parts, each of which meets every part of the other table."""
        parts = F.coalesce("parts", F.lit(1))
        table = table.join(crowded, tile, "left").withColumn(own, F.pmod(F.xxhash64("lat", "lon"), parts))
        return table.withColumn(other, F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts", "x", "y")

    def run(asked: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        asked = asked[["lat", "lon"]].sort_values(["lat", "lon"])
        if asked.empty or places.empty:
            return pd.DataFrame()
        strips = _Strips(places, radius)
        return pd.concat([work(asked[i : i + ASKED].reset_index(drop=True), strips) for i in range(0, len(asked), ASKED)])

    groups = [*tile, "a", "b"]
    return dealt(asked, "a", "b").groupBy(groups).cogroup(dealt(places, "b", "a").groupBy(groups)).applyInPandas(run, f"lat double, lon double, {result}")


def _central(places: DataFrame, steps: DataFrame, radius: float, least: float) -> DataFrame:
    """``places`` with ``central``: whether at least ``least`` points are near, those at the place included."""
    cells = saved_copy(places.groupBy("x", "y").agg(F.sum("n").alias("n")), "districts", "cells")
    near = _around(cells.select("x", "y"), steps, _renamed(cells)).groupBy("x", "y")
    sums = near.agg(F.sum(F.when(F.col("whole"), F.col("on")).otherwise(0)).alias("sure"), F.sum("on").alias("possible"))
    counted = places.join(saved_copy(sums, "districts", "sums"), ["x", "y"])
    others = places.select("x", "y", "lat", "lon", "n")

    def split(bounded: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Places settled by their bounds, and the open ones."""
        sure, possible = F.col("sure") >= least, F.col("possible") >= least
        settled = bounded.where(sure | ~possible).select(*places.columns, sure.alias("central"))
        return settled, saved_copy(bounded.where(~sure & possible).select(*places.columns), "districts", "open")

    settled, open_places = split(counted)
    if open_places.count() > OPEN_PLACES:
        # Boxes finer than cells settle most of them together.
        side = radius / BOXES
        # So far out that doubles are too coarse for boxes, each place is a box.
        fine = F.greatest(F.abs("x"), F.abs("y")) < LAST_BOXED
        middles = [F.when(fine, (F.floor(F.col(c) / side) + 0.5) * side).otherwise(F.col(c)).alias(f"box_{c}") for c in ("lat", "lon")]
        boxed = saved_copy(open_places.select("*", *middles), "districts", "boxed")
        boxes = saved_copy(boxed.groupBy(F.col("box_lat").alias("lat"), F.col("box_lon").alias("lon")).agg(F.min("x").alias("x"), F.min("y").alias("y")), "districts", "boxes")
        found = _by_tiles(boxes, others, lambda asked, strips: _bounds(asked, strips, 0.71 * side), "sure bigint, possible bigint", radius)
        bounds = found.groupBy(F.col("lat").alias("box_lat"), F.col("lon").alias("box_lon")).agg(F.sum("sure").alias("sure"), F.sum("possible").alias("possible"))
        more, open_places = split(boxed.join(saved_copy(bounds, "districts", "bounds"), ["box_lat", "box_lon"]))
        settled = settled.unionByName(more)
    found = _by_tiles(open_places, others, _count, "near bigint", radius)
    exact = open_places.join(found.groupBy("lat", "lon").agg(F.sum("near").alias("near")), ["lat", "lon"]).withColumn("central", F.col("near") >= least)
    return settled.unionByName(exact.select(*settled.columns))


def _roots(nodes: Iterable, links: Iterable[tuple]) -> dict:
    """For each node, one node that all those linked with it share."""
    above = {node: node for node in nodes}

    def top(node):
        while above[node] != node:
            above[node] = node = above[above[node]]
        return node

    for a, b in links:
        above[top(a)] = top(b)
    return {node: top(node) for node in above}


def _linked(central: DataFrame, steps: DataFrame, radius: float) -> DataFrame:
    """Central places with ``root``, a number shared by all that are linked.

    Cells are gathered into blocks that are just as surely near altogether.  A block with a central
    place lies next to one in ``density`` of all points, so there are at most about a hundred
    times ``density`` blocks, whatever the number of points, and the links between them can be
    followed in memory.  Blocks that whole cells leave apart are compared by the bounds of small
    boxes of places, and place by place only where these do not tell.
    """
    spark = central.sparkSession
    side = int(CELLS / math.sqrt(2))

    def block(x: str, y: str) -> Column:
        return F.struct(F.floor(F.col(x) / side).alias("x"), F.floor(F.col(y) / side).alias("y"))

    ahead = steps.where("dx > 0 OR (dx = 0 AND dy > 0)")
    near = _around(central.select("x", "y").distinct(), ahead, _renamed(central.select("x", "y").distinct()))
    pairs = saved_copy(near.select("x", "y", "ox", "oy", "whole", block("x", "y").alias("a"), block("ox", "oy").alias("b")), "districts", "pairs")
    blocks = [(r["b"]["x"], r["b"]["y"]) for r in central.select(block("x", "y").alias("b")).distinct().collect()]
    sure = pairs.where("whole AND a != b").select("a", "b").distinct().collect()
    roots = _roots(blocks, ((tuple(r["a"]), tuple(r["b"])) for r in sure))
    numbers = {root: i for i, root in enumerate(sorted(set(roots.values())))}

    known = F.broadcast(spark.createDataFrame([(node, numbers[root]) for node, root in roots.items()], "block struct<x: bigint, y: bigint>, root int"))
    apart = pairs.where("NOT whole").join(known.toDF("a", "a_root"), "a").join(known.toDF("b", "b_root"), "b").where("a_root != b_root")
    box = [F.floor(F.col(c) * BOXES / radius).alias(name) for c, name in (("lat", "bx"), ("lon", "by"))]
    places = central.select("x", "y", "lat", "lon", *box)
    bounds = [F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lon").alias("west"), F.max("lon").alias("east")]
    boxes = places.groupBy("x", "y", "bx", "by").agg(*bounds)
    facing = apart.select("x", "y", "ox", "oy", "a_root", "b_root").join(boxes, ["x", "y"]).join(_renamed(boxes), ["ox", "oy"])
    gaps = [F.greatest(F.lit(0.0), F.expr(f"o{low} - {high}"), F.expr(f"{low} - o{high}")) for low, high in (("south", "north"), ("west", "east"))]
    spans = [F.greatest(F.expr(f"o{high} - {low}"), F.expr(f"{high} - o{low}")) for low, high in (("south", "north"), ("west", "east"))]
    least, most = (F.round(F.sqrt(a * a + b * b), DECIMALS) for a, b in (gaps, spans))
    facing = facing.where(least <= radius).select("x", "y", "bx", "by", "ox", "oy", "obx", "oby", "a_root", "b_root", (most <= radius).alias("whole"))
    facing = saved_copy(facing, "districts", "facing")
    close = [tuple(r) for r in facing.where("whole").select("a_root", "b_root").distinct().collect()]
    known_close = F.broadcast(spark.createDataFrame(close, "a_root int, b_root int"))
    compared = facing.join(known_close, ["a_root", "b_root"], "left_anti").join(places, ["x", "y", "bx", "by"]).join(_renamed(places), ["ox", "oy", "obx", "oby"])
    close += compared.where(_distance("", "o") <= radius).select("a_root", "b_root").distinct().collect()
    last = _roots(numbers.values(), close)
    final = F.broadcast(spark.createDataFrame([(node, last[numbers[root]]) for node, root in roots.items()], known.schema))
    return central.withColumn("block", block("x", "y")).join(final, "block").drop("block")


def _joined(others: DataFrame, central: DataFrame, steps: DataFrame, radius: float) -> DataFrame:
    """``others`` that have a central place near, with the root of the nearest one.

    A cell as a whole joins the only district around it if all its places are surely near.
    """
    roots = central.select("x", "y", "root").distinct()
    around = _around(others.select("x", "y").distinct(), steps, _renamed(roots)).groupBy("x", "y")
    cells = saved_copy(around.agg(F.max("whole").alias("whole"), F.min("oroot").alias("root"), F.max("oroot").alias("other")), "districts", "around")
    reached = others.join(cells, ["x", "y"])
    settled = reached.where("whole AND root = other").drop("whole", "other")
    open_places = saved_copy(reached.where("NOT whole OR root != other").select(*others.columns), "districts", "open")
    found = _by_tiles(
        open_places,
        central.select("x", "y", "lat", "lon", "first", "root"),
        _nearest,
        "away double, first bigint, root int",
        radius,
    )
    best = found.groupBy("lat", "lon").agg(F.min(F.struct("away", "first", "root")).alias("best"))
    exact = open_places.join(best, ["lat", "lon"]).withColumn("root", F.col("best.root")).drop("best")
    return settled.unionByName(exact)


def dense_districts(points: DataFrame, radius: float, density: int) -> DataFrame:
    """(district, n_businesses, n_central, lat, lon) of the dense areas among ``(line_no, lat, lon)``.

    Two points are near each other up to ``radius`` degrees apart.  A point is central when at
    least one in ``density`` of all points is near it.  Central points near each other share a
    district, also through others; any other point joins the district of the nearest central
    point near it (ties: the smallest line number), or none.  Districts are numbered from 1, the
    largest first, ties by the smallest line number of a central point; ``lat`` and ``lon`` are
    the means of a district's points.  Without central points, as in an empty table, there are no
    rows.  Points without a place are ignored.
    """
    spark = points.sparkSession
    # Adding zero makes -0.0 and 0.0 one place.
    placed = points.dropna(subset=["lat", "lon"]).select("line_no", (F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon"))
    places = saved_copy(placed.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first")), "districts", "places")
    total = places.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    side = radius / CELLS
    offsets = _offsets(CELLS, 1e-6 + 10.0**-DECIMALS / side)
    steps = spark.createDataFrame(offsets, "dx bigint, dy bigint, whole boolean, least double, most double")
    in_cells = places.where((F.abs("lat") / side < LAST_CELL) & (F.abs("lon") / side < LAST_CELL))
    in_cells = in_cells.select("*", F.floor(F.col("lat") / side).alias("x"), F.floor(F.col("lon") / side).alias("y"))
    marked = saved_copy(_central(in_cells, steps, radius, total / density), "districts", "marked")

    central = marked.where("central")
    if central.isEmpty():
        return spark.createDataFrame([], "district int, n_businesses bigint, n_central bigint, lat double, lon double")
    central = saved_copy(_linked(central, steps, radius), "districts", "linked")
    members = central.unionByName(_joined(marked.where("NOT central"), central, steps, radius))
    n = F.sum("n")
    districts = members.groupBy("root").agg(
        n.alias("n_businesses"),
        F.sum(F.when(F.col("central"), F.col("n")).otherwise(0)).alias("n_central"),
        (F.sum(F.col("lat") * F.col("n")) / n).alias("lat"),
        (F.sum(F.col("lon") * F.col("n")) / n).alias("lon"),
        F.min(F.when(F.col("central"), F.col("first"))).alias("first"),
    )
    # Each district holds one in ``density`` of all points, so there are no more than ``density``.
    ranked = districts.agg(F.array_sort(F.collect_list(F.struct((-F.col("n_businesses")).alias("rank"), "first", "n_businesses", "n_central", "lat", "lon"))).alias("all"))
    return ranked.select(F.posexplode("all").alias("at", "d")).select((F.col("at") + 1).alias("district"), "d.n_businesses", "d.n_central", "d.lat", "d.lon")
