"""Business locations: usable coordinates, quarantine reasons and nearest-center lookup.

A registry line yields a location when it has at least 19 comma pieces, its city field
contains the city name (case-sensitive), and both coordinate fields clean to finite
decimals (see ``functions.coords``).  Lines the location jobs cannot use get the first
reason they fail, in the order the checks are made.

Nearest-center assignment turns a model's centers into column expressions, so each point is
scored without shuffling points or calling Python; large models go through a grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.functions import coords
from civitas.functions import fields as fld
from civitas.operators.center_grid import with_candidates
from civitas.operators.registry import DEFAULT_CITY, in_city
from civitas.sources.registry import scan_registry

# Up to so many centers are written out one by one, which compiles to straight code; a larger
# set is one array that an expression runs over.
WRITTEN_OUT_CENTERS = 64
# Centers of saved models that one pass over the points scores.
CENTERS_PER_PASS = 2048

# Viewport of the city map: latitude and longitude bounds, lower-left corner first.
CITY_VIEWPORT = (37.0, -122.7, 37.9, -122.1)

# The one tile of zoom 0 holds the whole viewport; each further zoom halves the side.
TILE_METERS = 131072.0
MAX_ZOOM = 10


def geo_rows(lines: DataFrame, city_name: str = DEFAULT_CITY, fields: dict[str, int] | None = None) -> DataFrame:
    """(line_no, owner, class_code, lat, lon) for every in-city line with usable coordinates.

    ``fields`` adds columns: the raw text of the field at each named position.
    """
    fields = fields or {}
    candidates = lines.where(F.col("line").contains(city_name))
    reg = scan_registry(candidates, fields)
    parsed = reg.select(
        *fields,
        "line_no",
        "owner",
        "class_code",
        "city",
        "n_fields",
        coords.parse_coordinate(F.col("lat_raw")).alias("lat"),
        coords.parse_coordinate(F.col("lon_raw")).alias("lon"),
    )
    return parsed.where(
        (F.col("n_fields") >= fld.GEO_MIN_FIELDS)
        & in_city(F.col("city"), city_name)
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
    ).select("line_no", "owner", "class_code", "lat", "lon", *fields)


def geo_points(lines: DataFrame, city_name: str = DEFAULT_CITY) -> DataFrame:
    """(line_no, lat, lon) for every usable in-city registry line, copies included."""
    return geo_rows(lines, city_name).select("line_no", "lat", "lon")


def reject_reason(reg: DataFrame, city_name: str = DEFAULT_CITY) -> Column:
    """First failing check of a scanned registry row, NULL when the row is usable."""
    lat_ok = coords.is_decimal(coords.coordinate_text(F.col("lat_raw")))
    lon_ok = coords.is_decimal(coords.coordinate_text(F.col("lon_raw")))
    return (
        F.when(F.col("n_fields") < fld.GEO_MIN_FIELDS, F.lit("short"))
        .when(~in_city(F.col("city"), city_name), F.lit("not_in_city"))
        .when(~lat_ok, F.lit("bad_latitude"))
        .when(~lon_ok, F.lit("bad_longitude"))
        .when(~coords.is_digit_code(F.col("class_code")), F.lit("bad_class_code"))
    )


def registry_rejects(lines: DataFrame, city_name: str = DEFAULT_CITY) -> DataFrame:
    """(line_no, reason, line) for every line the location and ownership jobs cannot use."""
    return with_reason(lines, city_name).where(F.col("reason").isNotNull())


def with_reason(lines: DataFrame, city_name: str = DEFAULT_CITY) -> DataFrame:
    """(line_no, reason, line) for every line, with a NULL reason when the line is usable."""
    parts = fld.comma_pieces("line")
    reg = lines.select("line_no", "line", parts.alias("parts")).select(
        F.col("line_no").cast("bigint").alias("line_no"),
        "line",
        F.size("parts").alias("n_fields"),
        fld.piece(F.col("parts"), fld.CITY).alias("city"),
        fld.piece(F.col("parts"), fld.CLASS_CODE).alias("class_code"),
        fld.piece(F.col("parts"), fld.LATITUDE).alias("lat_raw"),
        fld.piece(F.col("parts"), fld.LONGITUDE).alias("lon_raw"),
    )
    return reg.select("line_no", reject_reason(reg, city_name).alias("reason"), "line")


def split_usable(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rejects, usable) views of the lines of ``with_reason``: quarantine rows and lines passed on."""
    return checked.where(F.col("reason").isNotNull()), checked.where(F.col("reason").isNull()).select("line_no", "line")


def collect_centers(centers: DataFrame) -> list[tuple[int, float, float]]:
    """The (cluster_id, lat, lon) rows of one model's centers, by id."""
    rows = centers.select("cluster_id", "lat", "lon").collect()
    return sorted((int(r["cluster_id"]), float(r["lat"]), float(r["lon"])) for r in rows)


def _away(lat: Column, lon: Column, center_lat: Column, center_lon: Column, cluster_id: Column) -> Column:
    dlat, dlon = lat - center_lat, lon - center_lon
    return F.struct((dlat * dlat + dlon * dlon).alias("d2"), cluster_id.cast("int").alias("cluster_id"))


def center_distances(lat: Column, lon: Column, centers: list[tuple[int, float, float]]) -> Column:
    """Array of (d2, cluster_id): the squared distance of a point to every center."""
    if len(centers) <= WRITTEN_OUT_CENTERS:
        return F.array(*[_away(lat, lon, F.lit(clat), F.lit(clon), F.lit(cid)) for cid, clat, clon in centers])
    ids, lats, lons = (F.lit(list(values)) for values in zip(*centers))
    return F.transform(F.arrays_zip(ids.alias("id"), lats.alias("lat"), lons.alias("lon")), lambda c: _away(lat, lon, c["lat"], c["lon"], c["id"]))


def nearest_center(lat: Column, lon: Column, centers: list[tuple[int, float, float]]) -> Column:
    """Struct (d2, cluster_id) of the nearest center; equal distances go to the lower id."""
    if not centers:
        return F.lit(None).cast("struct<d2:double,cluster_id:int>")
    return F.array_min(center_distances(lat, lon, centers))


def assign_points(points: DataFrame, centers: list[tuple[int, float, float]]) -> DataFrame:
    """``points`` plus cluster_id and Euclidean distance of the nearest center.

    With many centers, each point is compared only with those that a grid lists for its cell.
    """
    if len(centers) <= WRITTEN_OUT_CENTERS:
        tagged = points.withColumn("_best", nearest_center(F.col("lat"), F.col("lon"), centers))
    else:
        listed = with_candidates(points, centers, "_near")
        tagged = listed.withColumn("_best", F.array_min(F.transform("_near", lambda c: _away(F.col("lat"), F.col("lon"), c["lat"], c["lon"], c["id"]))))
    return tagged.select(
        *[F.col(c) for c in points.columns],
        F.col("_best.cluster_id").alias("cluster_id"),
        F.sqrt(F.col("_best.d2")).alias("distance"),
    )


def _silhouette(lat: Column, lon: Column, centers: list[tuple[int, float, float]]) -> Column:
    """Simplified silhouette of a point: (b - a) / max(a, b) for the nearest (a) and
    second-nearest (b) center distances; 0 when both are 0, NULL with a single center."""
    if len(centers) < 2:
        return F.lit(None).cast("double")
    ordered = F.array_sort(F.transform(center_distances(lat, lon, centers), lambda c: c["d2"]))
    a = F.sqrt(F.get(ordered, 0))
    b = F.sqrt(F.get(ordered, 1))
    return F.when(b > F.lit(0.0), (b - a) / b).otherwise(F.lit(0.0))


def model_separation(points: DataFrame, models: DataFrame) -> DataFrame:
    """(model_id, k, n_points, mean_silhouette) for every saved model, scored on ``points``.

    Each point's silhouette uses only its distances to the model's centers, so the cost is
    points x centers and no point pairs are formed.  Higher is better separated; it
    complements the clustering cost, which always falls as k grows.  One pass over the points
    scores as many models as hold ``CENTERS_PER_PASS`` centers together.
    """
    rows = (
        models.select(F.col("model_id").cast("int"), F.col("cluster_id").cast("int"), F.col("lat").cast("double"), F.col("lon").cast("double"))
        .dropDuplicates(["model_id", "cluster_id"])
        .collect()
    )
    by_model: dict[int, list[tuple[int, float, float]]] = {}
    for r in rows:
        by_model.setdefault(r["model_id"], []).append((r["cluster_id"], r["lat"], r["lon"]))
    passes: list[list[int]] = []
    room = 0
    for model in sorted(by_model):
        if room < len(by_model[model]):
            passes.append([])
            room = CENTERS_PER_PASS
        passes[-1].append(model)
        room -= len(by_model[model])
    catalog = points.sparkSession.createDataFrame(sorted((m, len(c)) for m, c in by_model.items()), "model_id int, k int")
    scored = points.select(F.lit(0).alias("model_id"), F.lit(0.0).alias("s")).limit(0)
    for chosen in passes:
        scores = F.array(
            *[F.struct(F.lit(m).alias("model_id"), _silhouette(F.col("lat"), F.col("lon"), sorted(by_model[m])).alias("s")) for m in chosen]
        )
        scored = scored.union(points.select(F.inline(scores)))
    per_model = scored.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_points"), F.avg("s").alias("mean_silhouette"))
    return catalog.join(F.broadcast(per_model), on="model_id", how="left").select(
        "model_id", "k", F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint").alias("n_points"), "mean_silhouette"
    )


def clustering_error(assigned: DataFrame) -> DataFrame:
    """(sum_distance, sum_squared_distance, n_points) of assigned points; zeros when empty."""
    return assigned.agg(
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("sum_distance"),
        F.coalesce(F.sum(F.col("distance") * F.col("distance")), F.lit(0.0)).alias("sum_squared_distance"),
        F.count(F.lit(1)).alias("n_points"),
    )


def map_layer(points: DataFrame, centers: DataFrame, viewport: tuple[float, float, float, float] = CITY_VIEWPORT) -> DataFrame:
    """Points and centers inside the viewport, with Miller-projected x and y in meters."""
    from civitas.functions.geo import miller_x, miller_y

    lat0, lon0, lat1, lon1 = viewport
    layer = points.select(F.lit("point").alias("kind"), F.col("line_no").cast("bigint").alias("ref_id"), "lat", "lon").unionByName(
        centers.select(F.lit("center").alias("kind"), F.col("cluster_id").cast("bigint").alias("ref_id"), "lat", "lon")
    )
    inside = layer.where(F.col("lat").between(lat0, lat1) & F.col("lon").between(lon0, lon1))
    return inside.select("kind", "ref_id", "lat", "lon", miller_x(F.col("lon"), lon0).alias("x"), miller_y(F.col("lat"), lat0).alias("y"))


def map_tiles(points: DataFrame, max_zoom: int = MAX_ZOOM, viewport: tuple[float, float, float, float] = CITY_VIEWPORT) -> DataFrame:
    """(zoom, tile_x, tile_y, n_businesses, lat, lon): points per square tile of the viewport's map.

    Tiles are numbered from the lower-left corner; ``lat`` and ``lon`` are the means of a tile's
    points.  Points are added up once, into the smallest tiles; the tiles of all other zooms are sums
    of those, so neither their number nor their work grows with the points.
    """
    layer = map_layer(points, points.sparkSession.createDataFrame([], "cluster_id bigint, lat double, lon double"), viewport)
    side = TILE_METERS / 2**max_zoom
    tile = [F.floor(F.col(c) / side).cast("int").alias(c) for c in ("x", "y")]
    finest = layer.select(*tile, "lat", "lon").groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"))
    zooms = F.explode(F.array(*(F.struct(F.lit(z).alias("zoom"), F.lit(2 ** (max_zoom - z)).alias("tiles")) for z in range(max_zoom + 1)))).alias("z")
    above = finest.select("*", zooms).select("z.zoom", F.floor(F.col("x") / F.col("z.tiles")).cast("int").alias("tile_x"), F.floor(F.col("y") / F.col("z.tiles")).cast("int").alias("tile_y"), "n", "lat", "lon")
    n = F.sum("n")
    return above.groupBy("zoom", "tile_x", "tile_y").agg(n.alias("n_businesses"), (F.sum("lat") / n).alias("lat"), (F.sum("lon") / n).alias("lon"))
