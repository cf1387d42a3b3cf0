"""Ownership jobs: the clustered ownership export and the profiles computed from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions import fields as fld
from civitas.operators import geo, ownership
from civitas.plans.geo_jobs import DEFAULT_MODEL_ID, FIT_K, FIT_RUNS, fit_and_save, saved_centers
from civitas.session import fresh_work_path, materialize, result_path
from civitas.sources.center_models import copy_models
from civitas.sources.lookup import scan_class_lookup
from civitas.sources.ownership_csv import read_ownership_csv, write_ownership_csv
from civitas.sources.tables import read_table


def _rows(
    spark: SparkSession,
    data_dir: str,
    model_id: int,
    keep_class_code: bool = False,
    tax_field: int = fld.CLASS_CODE,
    fitted_at: str | None = None,
) -> DataFrame:
    geo_rows = geo.geo_rows(read_table(spark, data_dir, "registry_lines"), fields={"tax_text": tax_field})
    return ownership.ownership_rows(geo_rows, saved_centers(spark, data_dir, model_id, fitted_at), keep_class_code, "tax_text")


def ownership_assign(
    spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID, tax_field: int = fld.CLASS_CODE, fitted_at: str | None = None
) -> DataFrame:
    """Assign usable in-city businesses to a saved model and write the CSV export.

    ``fitted_at`` names the place where ``geo_cluster_fit`` saved the model; without it the
    model comes from the stored ones.  ``tax_field`` is the position of the field to average.
    """
    rows = materialize(_rows(spark, data_dir, model_id, tax_field=tax_field, fitted_at=fitted_at))
    write_ownership_csv(rows, result_path(spark, data_dir, "exports", "ownership"))
    return rows


def ownership_csv_round_trip(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Write the export to a new location and read it back with the declared schema."""
    path = fresh_work_path(spark, "exports", "ownership_round_trip")
    write_ownership_csv(_rows(spark, data_dir, model_id), path)
    return read_ownership_csv(spark, path)


def ownership_profile(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Write the export, read it back, and report every profile as one long table.

    Rows are (section, key, n, value): cluster tax means ('cluster', id, businesses, mean),
    totals ('total', 'businesses' | 'max_per_owner' | 'owners' | 'distributed_owners', n),
    and the portfolio histogram ('portfolio', size, owners, mean of mean tax).  The export is
    read once, into sums per owner and cluster that serve every section.
    """
    path = fresh_work_path(spark, "exports", "ownership_profile")
    write_ownership_csv(_rows(spark, data_dir, model_id), path)
    own = read_ownership_csv(spark, path).groupBy("owner", "cluster_id").agg(F.count(F.lit(1)).alias("n"), F.sum("tax").alias("tax"))
    own = materialize(own)
    mean = (F.sum("tax") / F.sum("n")).alias("value")
    clusters = own.groupBy("cluster_id").agg(F.sum("n").alias("n"), mean).select(
        F.lit("cluster").alias("section"), F.col("cluster_id").cast("string").alias("key"), "n", "value"
    )
    owners = own.groupBy("owner").agg(F.sum("n").alias("n"), mean, (F.count(F.lit(1)) > 1).alias("spread"))
    totals = {
        "businesses": F.coalesce(F.sum("n"), F.lit(0)),
        "max_per_owner": F.coalesce(F.max("n"), F.lit(0)),
        "owners": F.count(F.lit(1)),
        "distributed_owners": F.count_if("spread"),
    }
    total_rows = owners.agg(*[n.alias(key) for key, n in totals.items()]).select(
        F.lit("total").alias("section"), F.inline(F.array(*[F.struct(F.lit(key).alias("key"), F.col(key).alias("n")) for key in totals]))
    )
    histogram = owners.groupBy("n").agg(F.count(F.lit(1)).alias("n_owners"), F.avg("value").alias("value")).select(
        F.lit("portfolio").alias("section"), F.col("n").cast("string").alias("key"), F.col("n_owners").alias("n"), "value"
    )
    return clusters.unionByName(total_rows.withColumn("value", F.lit(None).cast("double"))).unionByName(histogram)


def cluster_refit_profile(spark: SparkSession, data_dir: str, k: int = FIT_K, model_id: int | None = None, runs: int = FIT_RUNS) -> DataFrame:
    """Fit centers, save them beside the stored models, assign with them, profile each cluster.

    The new model gets the id after the greatest stored one unless ``model_id`` is given; saving
    an id again replaces that model only.
    """
    stored = read_table(spark, data_dir, "center_models")
    path = result_path(spark, data_dir, "models", "all")
    if model_id is None:
        model_id = 1 + (stored.agg(F.max("model_id")).first()[0] or 0)
    copy_models(stored.where(F.col("model_id") != model_id), path)
    fit_and_save(spark, geo.geo_points(read_table(spark, data_dir, "registry_lines")), path, model_id, runs, k)
    centers = spark.createDataFrame(saved_centers(spark, data_dir, model_id, path), "cluster_id int, lat double, lon double")
    stats = ownership.cluster_tax_stats(_rows(spark, data_dir, model_id, fitted_at=path))
    return centers.join(F.broadcast(stats), "cluster_id", "left").select(  # one row per center
        F.lit(model_id).alias("model_id"),
        "cluster_id",
        "lat",
        "lon",
        F.coalesce("n_businesses", F.lit(0)).cast("bigint").alias("n_businesses"),
        F.coalesce("total_tax", F.lit(0)).cast("bigint").alias("total_tax"),
        "mean_tax",
    )


def cluster_tax_stats(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    return ownership.cluster_tax_stats(_rows(spark, data_dir, model_id))


def owner_tax_profile(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    return ownership.owner_tax_profile(_rows(spark, data_dir, model_id))


def owner_cluster_pivot(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    k = len(saved_centers(spark, data_dir, model_id))
    return ownership.owner_cluster_pivot(_rows(spark, data_dir, model_id), k)


def distributed_owner_count(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    return ownership.distributed_owner_count(_rows(spark, data_dir, model_id))


def ownership_totals(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    return ownership.ownership_totals(_rows(spark, data_dir, model_id))


def portfolio_size_histogram(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    return ownership.portfolio_size_histogram(_rows(spark, data_dir, model_id))


def owner_first_seen_ids(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    return ownership.owner_first_seen_ids(_rows(spark, data_dir, model_id))


def cluster_class_mix(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    lookup = scan_class_lookup(read_table(spark, data_dir, "class_lookup_lines"))
    return ownership.cluster_class_mix(_rows(spark, data_dir, model_id, keep_class_code=True), lookup)
