"""Saved k-means models, stored as one row per center.

A model is the set of rows (model_id, k, cluster_id, lat, lon, trained_at) with the
centers numbered 0 to k-1 in ascending (lat, lon) order.  Saving appends a model's rows to
the models table; loading picks one model's centers.  Exact duplicate rows of a center
are copies and collapse on load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CENTER_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.IntegerType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("trained_at", T.TimestampType()),
    ]
)


def model_centers(models: DataFrame, model_id: int) -> DataFrame:
    """Centers (cluster_id, lat, lon) of one saved model; copies of a center collapse."""
    return (
        models.where(F.col("model_id") == F.lit(model_id))
        .select(F.col("cluster_id").cast("int"), F.col("lat").cast("double"), F.col("lon").cast("double"))
        .dropDuplicates(["cluster_id"])
    )


def save_centers(
    spark: SparkSession,
    centers: list[tuple[int, float, float]],
    path: str,
    model_id: int,
    trained_at: dt.datetime | None = None,
) -> DataFrame:
    """Write a model's centers (cluster_id, lat, lon) as rows of the models table at ``path``.

    The model's rows go to their own ``model_id`` partition, so saving the same model
    again replaces it and other models stay untouched.
    """
    when = trained_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    k = len(centers)
    rows = [(int(model_id), k, int(c), float(la), float(lo), when) for c, la, lo in centers]
    df = spark.createDataFrame(rows, CENTER_MODEL_SCHEMA)
    copy_models(df, path)
    return df


def copy_models(models: DataFrame, path: str) -> None:
    """Write models into the models table at ``path``, replacing only those of the same ids."""
    models.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model_id").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """All saved models of a models table written by ``save_centers``."""
    return spark.read.parquet(path).select(*[f.name for f in CENTER_MODEL_SCHEMA.fields])
