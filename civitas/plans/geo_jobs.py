"""Location jobs: clean points, k-means fits and saved models, assignment and map layers."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.functions import fields as fld
from civitas.operators import geo, kmeans
from civitas.operators.districts import dense_districts
from civitas.session import materialize, result_path
from civitas.sources.center_models import load_models, model_centers, save_centers
from civitas.sources.tables import read_table

# Default saved model for assignment jobs: the latest two-center model of the models table.
DEFAULT_MODEL_ID = 2
# Settings of the original clustering job.
FIT_K = 2
FIT_RUNS = 20
FIT_MAX_ITER = 100
FIT_TOL = 1e-8
FIT_SEED = 20
SWEEP_KS = list(range(2, 9))
# A trade district's businesses: near each other up to so many degrees, with one in DISTRICT_DENSITY near.
DISTRICT_RADIUS = 0.002
DISTRICT_DENSITY = 500


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_points(read_table(spark, data_dir, "registry_lines"))


def models_path(spark: SparkSession, data_dir: str) -> str:
    """Where models fitted to a data folder are saved unless the caller names another place."""
    return result_path(spark, data_dir, "models", "centers")


def saved_centers(
    spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID, fitted_at: str | None = None
) -> list[tuple[int, float, float]]:
    """Centers of a stored model, or of one that a fit saved at the path ``fitted_at``."""
    models = load_models(spark, fitted_at) if fitted_at else read_table(spark, data_dir, "center_models")
    return geo.collect_centers(model_centers(models, model_id))


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir)


def registry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of unusable lines with their first failing check, replaced on rerun."""
    rejects = materialize(geo.registry_rejects(read_table(spark, data_dir, "registry_lines")))
    rejects.write.mode("overwrite").parquet(result_path(spark, data_dir, "quarantine", "registry_rejects"))
    return rejects


def kmeans_assign(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    return geo.assign_points(_points(spark, data_dir), saved_centers(spark, data_dir, model_id))


def kmeans_error(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    return geo.clustering_error(kmeans_assign(spark, data_dir, model_id))


def model_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean simplified silhouette of the clean in-city locations for every saved model."""
    return geo.model_separation(_points(spark, data_dir), read_table(spark, data_dir, "center_models"))


def map_layer(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    models = read_table(spark, data_dir, "center_models")
    return geo.map_layer(_points(spark, data_dir), model_centers(models, model_id))


def map_tiles(spark: SparkSession, data_dir: str, max_zoom: int = geo.MAX_ZOOM) -> DataFrame:
    """Businesses per map tile of the city at every zoom level."""
    return geo.map_tiles(_points(spark, data_dir), max_zoom)


def trade_districts(spark: SparkSession, data_dir: str, radius: float = DISTRICT_RADIUS, density: int = DISTRICT_DENSITY) -> DataFrame:
    """Dense areas of business in the city, as many as there are and in any shape."""
    return dense_districts(_points(spark, data_dir), radius, density)


def fit_and_save(spark: SparkSession, points: DataFrame, model_path: str, model_id: int, runs: int, k: int = FIT_K) -> kmeans.KMeansFit:
    """Fit ``k`` centers to the points and save them, with a summary, in the models table at ``model_path``."""
    fitted = kmeans.fit(points, k, runs=runs, max_iter=FIT_MAX_ITER, tol=FIT_TOL, seed=FIT_SEED)
    if fitted is None:
        raise ValueError("no usable locations to cluster")
    save_centers(spark, fitted.centers, model_path, model_id)
    summary = {
        "model_id": model_id,
        "k": fitted.k,
        "sum_distance": fitted.sum_distance,
        "sum_squared_distance": fitted.cost,
        "n_points": fitted.n_points,
        "iterations": fitted.iterations,
        "converged": fitted.converged,
    }
    spark.createDataFrame([json.dumps(summary)], T.StringType()).coalesce(1).write.mode("overwrite").text(
        os.path.join(model_path + "-summaries", f"model_id={model_id}")
    )
    return fitted


def geo_cluster_fit(spark: SparkSession, data_dir: str, runs: int = FIT_RUNS, model_id: int = 1, save_at: str | None = None) -> DataFrame:
    """Fit the two-center model, save it, and list its centers with their point counts.

    The model is saved under ``model_id`` at ``save_at`` (by default ``models_path``), beside
    models of other ids; assignment jobs load it from there.  The error sums (unsquared and
    squared) are saved beside it as a summary.
    """
    fitted = fit_and_save(spark, _points(spark, data_dir), save_at or models_path(spark, data_dir), model_id, runs)
    rows = [(*center, fitted.counts[center[0]]) for center in fitted.centers]
    return spark.createDataFrame(rows, "cluster_id int, lat double, lon double, n_points bigint")


def kmeans_model_reload(spark: SparkSession, data_dir: str, runs: int = FIT_RUNS) -> DataFrame:
    """Fit and save a model, then load it back from storage and score every point."""
    points = _points(spark, data_dir)
    model_path = result_path(spark, data_dir, "models", "reload_check")
    fit_and_save(spark, points, model_path, 1, runs)
    stored = load_models(spark, model_path)
    loaded = kmeans.relabel_by_position(geo.collect_centers(model_centers(stored, 1)))
    assigned = geo.assign_points(points, loaded)
    centers = spark.createDataFrame(loaded, "cluster_id int, center_lat double, center_lon double")
    return assigned.join(F.broadcast(centers), on="cluster_id").select("line_no", "cluster_id", "center_lat", "center_lon")


def kmeans_k_sweep(spark: SparkSession, data_dir: str, runs: int = FIT_RUNS) -> DataFrame:
    """Best-of-runs cost for k = 2..8, all values of k sharing each pass over the points."""
    fits = kmeans.fit_many(_points(spark, data_dir), SWEEP_KS, runs=runs, max_iter=FIT_MAX_ITER, tol=FIT_TOL, seed=FIT_SEED)
    rows = [(k, fits[k].cost, fits[k].sum_distance) for k in sorted(fits)]
    return spark.createDataFrame(rows, "k int, cost double, sum_distance double")


def filed_tax_by_cluster(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Tax paid per cluster and year, from the filing in force of each location and year."""
    rows = geo.geo_rows(read_table(spark, data_dir, "registry_lines"), fields={"location_id": fld.LOCATION_ID})
    places = rows.groupBy("location_id").agg(F.max(F.struct("line_no", "lat", "lon")).alias("last")).select("location_id", "last.lat", "last.lon")
    placed = geo.assign_points(places, saved_centers(spark, data_dir, model_id))
    filings = read_table(spark, data_dir, "tax_filings").dropna(subset=["location_id", "tax_year", "tax_paid"])
    in_force = filings.groupBy("location_id", "tax_year").agg(F.max(F.struct("filed_at", "filing_id", "tax_paid")).alias("last"))
    paid = in_force.join(placed, "location_id").groupBy("cluster_id", "tax_year")
    sums = paid.agg(F.count(F.lit(1)).alias("n_places"), F.sum("last.tax_paid").cast("decimal(22,2)").alias("total_tax"))
    return sums.select("*", (F.col("total_tax").cast("double") / F.col("n_places")).alias("mean_tax"))
