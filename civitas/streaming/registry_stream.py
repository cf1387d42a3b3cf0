"""Registry streams: class and owner counts, the quarantine, and live cluster assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civitas.operators import geo
from civitas.operators import registry as reg
from civitas.operators.joins import small_side
from civitas.sources.lookup import class_names
from civitas.streaming.common import LINES_SCHEMA, read_batches, read_stream, read_updates, start, write_batch, write_updates

OWNER_COUNTS_SCHEMA = "owner string, n_businesses long"
CLASS_COUNTS_SCHEMA = "class_code string, class_name string, n_businesses long"
FILINGS_SCHEMA = "filing_id long, location_id string, tax_year int, tax_paid decimal(12,2), filed_at timestamp"
LEDGER_SCHEMA = "location_id string, tax_year int, filing_id long, tax_paid decimal(12,2), filed_at timestamp, n_filings long"
LEDGER_KEYS = ["location_id", "tax_year"]
REJECTS_SCHEMA = "line_no long, reason string, line string"
USABLE_SCHEMA = "line_no long, line string"
ASSIGN_SCHEMA = "line_no long, lat double, lon double, cluster_id int, distance double"


def start_class_counts(
    spark: SparkSession,
    source_dir: str,
    lookup: DataFrame,
    checkpoint: str,
    output: str,
    run_once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Labeled in-city class counts; the whole (one row per class) table is republished per batch."""
    lines = read_stream(spark, source_dir, LINES_SCHEMA, files_per_batch)
    names = small_side(class_names(lookup))
    kept = reg.scan_in_city(lines).where(reg.class_in_range(F.col("class_code")))
    counts = kept.join(names, on="class_code", how="inner").groupBy("class_code", "class_name").agg(
        F.count(F.lit(1)).alias("n_businesses")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, checkpoint, run_once)


def current_class_counts(spark: SparkSession, output: str) -> DataFrame:
    """The class counts table as of the latest published batch."""
    batches = read_batches(spark, output, CLASS_COUNTS_SCHEMA)
    last = batches.agg(F.max("batch_id")).scalar()
    return batches.where(F.col("batch_id") == last).select("class_code", "class_name", "n_businesses")


def start_owner_counts(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    output: str,
    run_once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """In-city owner counts; each batch publishes only the owners whose count changed."""
    lines = read_stream(spark, source_dir, LINES_SCHEMA, files_per_batch)
    counts = reg.owner_counts(reg.scan_in_city(lines))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_updates(batch, output, batch_id, ["owner"])

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return start(writer, checkpoint, run_once)


def current_owner_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_updates(spark, output, OWNER_COUNTS_SCHEMA, ["owner"])


def start_tax_ledger(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    output: str,
    run_once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the filing in force per location and year: the latest filed, then the greatest id.

    The state holds one row per location and year, however late an amendment comes.  Filings
    without a location, year or amount do not enter.
    """
    filings = read_stream(spark, source_dir, FILINGS_SCHEMA, files_per_batch)
    entered = filings.where("location_id IS NOT NULL AND tax_year IS NOT NULL AND tax_paid IS NOT NULL")
    ledger = entered.groupBy("location_id", "tax_year").agg(
        F.max(F.struct("filed_at", "filing_id", "tax_paid")).alias("latest"), F.count(F.lit(1)).alias("n_filings")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("location_id", "tax_year", "latest.filing_id", "latest.tax_paid", "latest.filed_at", "n_filings")
        write_updates(rows, output, batch_id, LEDGER_KEYS)

    return start(ledger.writeStream.outputMode("update").foreachBatch(publish), checkpoint, run_once)


def current_tax_ledger(spark: SparkSession, output: str) -> DataFrame:
    """The ledger after the latest batch: one row per location and year."""
    columns = ["location_id", "tax_year", "filing_id", "tax_paid", "filed_at", "n_filings"]
    return read_updates(spark, output, LEDGER_SCHEMA, LEDGER_KEYS).select(*columns)


def start_registry_rejects(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    quarantine: str,
    usable: str,
    run_once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append rejected lines with their reason to ``quarantine``; pass usable lines to ``usable``."""
    lines = read_stream(spark, source_dir, LINES_SCHEMA, files_per_batch)

    def publish(batch: DataFrame, batch_id: int) -> None:
        checked = geo.with_reason(batch).persist()  # both tables are written from one check of each line
        try:
            rejects, passing = geo.split_usable(checked)
            write_batch(rejects, quarantine, batch_id)
            write_batch(passing, usable, batch_id)
        finally:
            checked.unpersist()

    return start(lines.writeStream.foreachBatch(publish), checkpoint, run_once)


def current_rejects(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_batches(spark, quarantine, REJECTS_SCHEMA).select("line_no", "reason", "line")


def start_geo_assign(
    spark: SparkSession,
    source_dir: str,
    centers: list[tuple[int, float, float]],
    checkpoint: str,
    output: str,
    run_once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append (line_no, lat, lon, cluster_id, distance) for each arriving usable location.

    The file sink records committed batches in its own log, so each line is written once
    across restarts.
    """
    lines = read_stream(spark, source_dir, LINES_SCHEMA, files_per_batch)
    assigned = geo.assign_points(geo.geo_points(lines), centers)
    writer = assigned.writeStream.format("parquet").option("path", output).outputMode("append")
    return start(writer, checkpoint, run_once)


def current_assignments(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(ASSIGN_SCHEMA).parquet(output)
