"""Euclidean k-means on business locations, many random restarts per pass over the data.

The job asks for random starts and the best of several runs.  Running the runs one after
another would read the points once per run and iteration; instead every iteration scores
all still-moving runs in one pass: each task assigns its points to the nearest center of
every run with vectorized numpy over Arrow batches and emits per-center partial sums.
When those partial rows (tasks x runs x k) are few the driver adds them up directly;
otherwise a shuffle aggregate combines them on the executors first, so only runs x k rows
reach the driver.  Several values of k can share the same passes the same way.

Equal locations are one point with a weight, and close ones lie next to each other in blocks.  A
block is assigned as a whole where one center is the nearest to all of it, so a pass computes the
distances of single places only along the borders between centers.  Random
starts are first refined on a bounded random sample of the businesses, where passes are cheap; runs
that meet there go on as one.  On all points, runs that fall behind for good are given up.

A run stops when no center moves farther than ``tol`` (a fixed point), or after
``max_iter`` updates.  A center that loses all its points keeps its place.  The winning
run is the settled one of least total squared distance, recomputed with its final centers; its
centers are numbered 0..k-1 by ascending (lat, lon).
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Center = tuple[float, float]


@dataclass
class KMeansFit:
    """Result of a fit: centers numbered by (lat, lon), and the error of those centers."""

    k: int
    centers: list[tuple[int, float, float]]
    cost: float
    sum_distance: float
    n_points: int
    iterations: int
    converged: bool
    run: int
    counts: dict[int, int] = field(default_factory=dict)


_STATS_SCHEMA = "run int, cid int, n long, slat double, slon double, sd2 double, sd double"

# Rows x (runs x k) cells scored at once inside a task, to bound task memory.
_CELLS_PER_CHUNK = 2_000_000


# Neighbouring places that are assigned together where one center is the nearest to all of them.
_BLOCK = 64


def _place_order(lat: Column, lon: Column) -> Column:
    """A number by which places sort so that those next to each other are close (Z-order)."""

    def spread(degrees: Column) -> Column:
        bits = F.floor((degrees + 180) * (1 << 16)).cast("bigint").bitwiseAND(0xFFFFFFFF)
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return spread(lat).bitwiseOR(F.shiftleft(spread(lon), 1))


def _partial_sums(groups, n_runs: int, kmax: int, distances: bool):
    """Per-partition partial sums for every run: the map side of one Lloyd iteration.

    ``groups`` holds (run rows, center lats, center lons) for runs with the same number of
    centers, so no distance is computed for padding when runs of several k share a pass.
    A block of places with the same nearest center is added as a whole; places are scored one by
    one where centers compete within a block, and everywhere if ``distances`` asks for the sums of
    unsquared distances.
    """

    def score(batches):
        import numpy as np
        import pandas as pd

        size = n_runs * kmax
        acc = np.zeros((5, size))

        def add(idx, *values):
            for i, value in enumerate(values):
                acc[i] += np.bincount(idx.ravel(), weights=value.ravel(), minlength=size)

        for pdf in batches:
            if pdf.empty:
                continue
            n_blocks = -(-len(pdf) // _BLOCK)
            # The last place fills up the last block, without any weight.
            at = np.minimum(np.arange(n_blocks * _BLOCK), len(pdf) - 1)
            lat_all, lon_all, weight_all = (pdf[c].to_numpy(dtype="float64")[at].reshape(n_blocks, _BLOCK) for c in ("lat", "lon", "weight"))
            weight_all.ravel()[len(pdf) :] = 0
            with np.errstate(invalid="ignore", over="ignore"):
                n = weight_all.sum(axis=1)
                mid_lat, mid_lon = (weight_all * lat_all).sum(axis=1) / n, (weight_all * lon_all).sum(axis=1) / n
                away = (lat_all - mid_lat[:, None]) ** 2 + (lon_all - mid_lon[:, None]) ** 2
                reach, spread = np.sqrt(away.max(axis=1)), (weight_all * away).sum(axis=1)
            for rows, center_lat, center_lon in groups:
                g, k = center_lat.shape
                for lo in range(0, n_blocks, max(1, _CELLS_PER_CHUNK // (g * k))):
                    part = slice(lo, lo + max(1, _CELLS_PER_CHUNK // (g * k)))
                    block, run = np.indices((len(n[part]), g)).reshape(2, -1) + np.array([[lo], [0]])
                    if not distances:
                        with np.errstate(invalid="ignore", over="ignore"):
                            d2 = (mid_lat[part, None, None] - center_lat) ** 2 + (mid_lon[part, None, None] - center_lon) ** 2
                            cid = d2.argmin(axis=2)
                            best = np.take_along_axis(d2, cid[:, :, None], axis=2)[:, :, 0]
                            np.put_along_axis(d2, cid[:, :, None], np.inf, axis=2)
                            # A little more than the triangle inequality asks for, against rounding; never true for NaN.
                            whole = np.sqrt(d2.min(axis=2)) - np.sqrt(best) > 2.001 * reach[part, None] + 1e-12
                        b, r = np.nonzero(whole)
                        w = n[part][b]
                        add(rows[r] * kmax + cid[b, r], w, w * mid_lat[part][b], w * mid_lon[part][b], w * best[b, r] + spread[part][b])
                        block, run = block[~whole.ravel()], run[~whole.ravel()]
                    step = max(1, _CELLS_PER_CHUNK // (_BLOCK * k))
                    for first in range(0, len(block), step):
                        b, r = block[first : first + step], run[first : first + step]
                        lat, lon, weight = lat_all[b], lon_all[b], weight_all[b]
                        with np.errstate(invalid="ignore", over="ignore"):
                            d2 = (lat[:, :, None] - center_lat[r][:, None]) ** 2 + (lon[:, :, None] - center_lon[r][:, None]) ** 2
                        # Infinite coordinates give NaN distances; they rank last, not first.
                        d2 = np.where(np.isnan(d2), np.inf, d2)
                        cid = d2.argmin(axis=2)
                        best = np.take_along_axis(d2, cid[:, :, None], axis=2)[:, :, 0]
                        real = weight > 0
                        idx, weight, best = ((rows[r] * kmax)[:, None] + cid)[real], weight[real], best[real]
                        add(idx, weight, weight * lat[real], weight * lon[real], weight * best, weight * np.sqrt(best))
        hit = np.nonzero(acc[0])[0]
        yield pd.DataFrame(
            {
                "run": (hit // kmax).astype("int32"),
                "cid": (hit % kmax).astype("int32"),
                "n": acc[0][hit].astype("int64"),
                "slat": acc[1][hit],
                "slon": acc[2][hit],
                "sd2": acc[3][hit],
                "sd": acc[4][hit],
            }
        )

    return score


# Per-task partial rows (tasks x runs x centers) small enough to add up on the driver
# directly; above this a shuffle aggregate combines them on the executors first.
_MAX_DRIVER_PARTIALS = 200_000


def _pass_stats(
    points: DataFrame, runs: dict[int, list[Center]], n_partitions: int | None = None, distances: bool = False
) -> dict[int, dict[int, tuple]]:
    """One pass: per run and nearest center, (n, sum_lat, sum_lon, sum_d2, sum_d).

    ``sum_d``, the sum of unsquared distances, is only complete if ``distances`` asks for it.

    Ties between equally near centers go to the lower center index.
    """
    import numpy as np

    order = sorted(runs)
    kmax = max(len(runs[r]) for r in order)
    by_k: dict[int, list[int]] = {}
    for i, r in enumerate(order):
        by_k.setdefault(len(runs[r]), []).append(i)
    groups = [
        (
            np.array(rows),
            np.array([[c[0] for c in runs[order[i]]] for i in rows], dtype="float64"),
            np.array([[c[1] for c in runs[order[i]]] for i in rows], dtype="float64"),
        )
        for _, rows in sorted(by_k.items())
    ]
    partial = points.mapInPandas(_partial_sums(groups, len(order), kmax, distances), _STATS_SCHEMA)
    parts = n_partitions if n_partitions is not None else points.rdd.getNumPartitions()
    if parts * len(order) * kmax > _MAX_DRIVER_PARTIALS:
        partial = partial.groupBy("run", "cid").agg(*[F.sum(c).alias(c) for c in ("n", "slat", "slon", "sd2", "sd")])
    sums = np.zeros((len(order), kmax, 5))
    for row in partial.collect():
        sums[int(row["run"]), int(row["cid"])] += (row["n"], row["slat"], row["slon"], row["sd2"], row["sd"])
    out: dict[int, dict[int, tuple]] = {r: {} for r in runs}
    for i, j in zip(*np.nonzero(sums[:, :, 0])):
        n, slat, slon, sd2, sd = sums[i, j]
        out[order[i]][int(j)] = (int(n), float(slat), float(slon), float(sd2), float(sd))
    return out


# Businesses on which starts are refined, at most, and center moves that count as none there.
_SAMPLE_ROWS = 4_000
_SAMPLE_TOL = 1e-6


def _sample(points: DataFrame, seed: int, rows: int = _SAMPLE_ROWS) -> list[Center]:
    """A bounded random sample of the businesses.

    It holds the rows with the smallest random numbers, so every row has the same chance wherever
    it is stored; each task sends on its own smallest ones only.
    """
    drawn = points.select("lat", "lon", F.rand(seed).alias("draw")).orderBy("draw").limit(rows).collect()
    return sorted((float(r["lat"]), float(r["lon"])) for r in drawn)


def _initial_centers(sample: list[Center], ks: dict[int, int], seed: int) -> dict[int, list[Center]]:
    """Random starts: for each run, k distinct locations of the sample."""
    pool = sorted(set(sample))
    return {run: random.Random(seed + run).sample(pool, min(k, len(pool))) for run, k in ks.items()} if pool else {}


def _refined(sample: list[Center], starts: dict[int, list[Center]], max_iter: int) -> dict[int, list[Center]]:
    """The starts after iterations on the sample alone; of runs that end alike the first is left."""
    import numpy as np

    places, weight = np.unique(np.array(sample), axis=0, return_counts=True)
    finite = np.isfinite(places).all(axis=1)
    places, weight, left = places[finite], weight[finite], {}
    for run, start in starts.items():
        centers = np.array(start)
        for _ in range(max_iter if np.isfinite(centers).all() else 0):
            nearest = ((places[:, None, :] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
            n = np.bincount(nearest, weights=weight, minlength=len(centers))
            sums = np.stack([np.bincount(nearest, weights=weight * places[:, i], minlength=len(centers)) for i in (0, 1)], axis=1)
            moved = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centers)
            shift, centers = np.abs(moved - centers).max(), moved
            if shift <= _SAMPLE_TOL:
                break
        ordered = sorted(map(tuple, centers.tolist()))
        left.setdefault(tuple((round(lat, 5), round(lon, 5)) for lat, lon in ordered), (run, ordered))
    return dict(left.values())


def fit_many(
    points: DataFrame,
    ks: list[int],
    runs: int = 20,
    max_iter: int = 100,
    tol: float = 1e-8,
    seed: int = 20,
) -> dict[int, KMeansFit]:
    """Best-of-``runs`` k-means for every k in ``ks``, sharing each pass over the points.

    ``points`` has columns lat and lon.  The points are cached for the iterations and
    released at the end.  Returns one fit per k (absent when there are no points).
    """
    if any(k < 1 for k in ks):
        raise ValueError("k must be at least 1")
    spark = points.sparkSession
    coords = points.select(F.col("lat").cast("double"), F.col("lon").cast("double"))
    places = coords.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("weight"))
    dealt = places.repartition(spark.sparkContext.defaultParallelism, "lat", "lon")
    cached = dealt.sortWithinPartitions(_place_order(F.col("lat"), F.col("lon"))).persist(StorageLevel.MEMORY_AND_DISK)
    n_partitions = cached.rdd.getNumPartitions()
    try:
        n_points = cached.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
        if n_points == 0:
            return {}
        run_k = {}
        for k in ks:
            for r in range(runs):
                run_k[len(run_k)] = k
        sample = _sample(coords, seed)
        centers = _refined(sample, _initial_centers(sample, run_k, seed), max_iter)
        moving = set(centers)
        iterations = {r: 0 for r in centers}
        costs: dict[int, float] = {}
        for _ in range(max_iter):
            if not moving:
                break
            stats = _pass_stats(cached, {r: centers[r] for r in sorted(moving)}, n_partitions)
            now = {r: sum(s[3] for s in stats[r].values()) for r in stats}
            gains, costs = {r: costs.get(r, math.inf) - cost for r, cost in now.items()}, costs | now
            least = {k: min(costs[r] for r in centers if run_k[r] == k) for k in {run_k[r] for r in centers}}
            for r in sorted(moving):
                # Gains shrink: at this pace even the most passes would not reach the best run.
                if costs[r] - least[run_k[r]] > max_iter * gains[r]:
                    moving.discard(r)
                    del centers[r]
                    continue
                old = centers[r]
                new = []
                for i, c in enumerate(old):
                    s = stats[r].get(i)
                    new.append((s[1] / s[0], s[2] / s[0]) if s and s[0] > 0 else c)
                shift = max(math.hypot(a[0] - b[0], a[1] - b[1]) for a, b in zip(old, new))
                centers[r] = new
                iterations[r] += 1
                if shift <= tol:
                    moving.discard(r)
        final = _pass_stats(cached, centers, n_partitions)
        # A run that settled beats one that was stopped, then the lower cost counts.
        rank = {r: (r in moving, sum(s[3] for s in final[r].values())) for r in centers}
        winners = {min((r for r in centers if run_k[r] == k), key=rank.get) for k in {run_k[r] for r in centers}}
        centers = {r: centers[r] for r in centers if r in winners}
        final = _pass_stats(cached, centers, n_partitions, distances=True)
    finally:
        cached.unpersist()

    best: dict[int, KMeansFit] = {}
    for r, cs in centers.items():
        k = run_k[r]
        cost = sum(s[3] for s in final[r].values())
        order = sorted(range(len(cs)), key=lambda i: cs[i])
        relabel = {old: new for new, old in enumerate(order)}
        best[k] = KMeansFit(
            k=k,
            centers=[(relabel[i], cs[i][0], cs[i][1]) for i in order],
            cost=cost,
            sum_distance=sum(s[4] for s in final[r].values()),
            n_points=n_points,
            iterations=iterations[r],
            converged=r not in moving,
            run=r,
            counts={relabel[i]: final[r].get(i, (0,))[0] for i in range(len(cs))},
        )
    return best


def fit(points: DataFrame, k: int = 2, runs: int = 20, max_iter: int = 100, tol: float = 1e-8, seed: int = 20) -> KMeansFit | None:
    """Best-of-``runs`` k-means with random starts; None when there are no points."""
    return fit_many(points, [k], runs=runs, max_iter=max_iter, tol=tol, seed=seed).get(k)


def relabel_by_position(centers: list[tuple[int, float, float]]) -> list[tuple[int, float, float]]:
    """Renumber centers 0..k-1 in ascending (lat, lon) order, whatever ids they had."""
    ordered = sorted(centers, key=lambda c: (c[1], c[2]))
    return [(i, c[1], c[2]) for i, c in enumerate(ordered)]
