"""Stream sources, triggers and the per-batch publishing pattern shared by the jobs."""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LINES_SCHEMA = "line_no bigint, line string"
REMOVALS_SCHEMA = "request_id bigint, doc_id string, requested_at timestamp"


# After so many batches of updates, the whole table is written anew for readers to start from.
COMPACT_EVERY = 20


def read_stream(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving Parquet files of ``source_dir`` as a stream.

    A batch takes all files that have arrived, or at most ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def batch_path(output: str, batch_id: int) -> str:
    return os.path.join(output, f"batch_id={batch_id}")


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Publish one micro-batch's rows; a replay of the same batch replaces them."""
    df.write.mode("overwrite").parquet(batch_path(output, batch_id))


def start(writer, checkpoint: str, run_once: bool) -> StreamingQuery:
    """Start a configured stream writer; ``run_once`` processes what has arrived, then stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_batches(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """All published batches of an output folder, with their batch_id (empty before any)."""
    full = schema + ", batch_id long"
    try:
        return spark.read.schema(full).parquet(output)
    except AnalysisException:
        return spark.createDataFrame([], full)


def latest_per_key(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value columns of each key as of the latest batch that updated it."""
    latest = [F.max_by(F.col(v), F.col("batch_id")).alias(v) for v in values]
    return batches.groupBy(*keys).agg(*latest)


def _batch_ids(df: DataFrame) -> list[int]:
    """Ids of the batch folders that hold rows of ``df``."""
    return sorted({int(m[1]) for f in df.inputFiles() if (m := re.search(r"/batch_id=(\d+)/", f))})


def read_updates(spark: SparkSession, output: str, schema: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The current row of every key of a table published by ``write_updates``.

    Reads the newest whole copy and the updates since, so the cost does not grow with the
    number of batches.  ``before`` leaves out that batch and later ones.
    """
    whole = read_batches(spark, os.path.join(output, "whole"), schema)
    updates = read_batches(spark, os.path.join(output, "updates"), schema)
    copies = [i for i in _batch_ids(whole) if before is None or i < before]
    since = copies[-1] if copies else -1
    current = whole.where(F.col("batch_id") == since).union(updates.where(F.col("batch_id") > since))
    if before is not None:
        current = current.where(F.col("batch_id") < before)
    return latest_per_key(current, keys, [c for c in current.columns if c not in (*keys, "batch_id")])


def write_updates(batch: DataFrame, output: str, batch_id: int, keys: list[str], compact_every: int = COMPACT_EVERY) -> None:
    """Publish the rows of a keyed table that a micro-batch changed.

    Every ``compact_every``-th batch also writes the whole table as it then is.
    """
    write_batch(batch, os.path.join(output, "updates"), batch_id)
    if (batch_id + 1) % compact_every == 0:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema)
        whole = read_updates(batch.sparkSession, output, schema, keys)
        write_batch(whole.select(*batch.columns), os.path.join(output, "whole"), batch_id)
