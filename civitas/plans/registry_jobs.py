"""Registry jobs over a data folder: owner, street and class rankings and their reports.

Each ``job(spark, data_dir)`` reads the stored tables of ``data_dir`` and returns a
DataFrame.  Jobs that publish a report write it under the session's work folder, replacing
the previous run's report, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions import fields as fld
from civitas.operators import activity, approx, parties, ranking
from civitas.operators import registry as reg
from civitas.operators.joins import small_side
from civitas.operators.registry_store import RegistryStore
from civitas.session import fresh_work_path, materialize, result_path
from civitas.sources.lookup import first_class_names, scan_class_lookup
from civitas.sources.registry import scan_registry, scan_registry_quoted
from civitas.sources.reports import write_text_report
from civitas.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_lines")


def _in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.scan_in_city(_lines(spark, data_dir))


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_class_lookup(read_table(spark, data_dir, "class_lookup_lines"))


def registry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_registry(_lines(spark, data_dir))


def registry_scan_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_registry_quoted(_lines(spark, data_dir))


def class_lookup_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lookup(spark, data_dir)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.class_counts(_in_city(spark, data_dir))


def class_counts_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.class_counts_labeled(_in_city(spark, data_dir), _lookup(spark, data_dir))


def class_counts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled class counts for every city spelling, so one pass serves every city."""
    return reg.class_counts_by_city(scan_registry(_lines(spark, data_dir)), _lookup(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, label and write one report line per class; returns the written report."""
    labeled = reg.class_counts_labeled(_in_city(spark, data_dir), _lookup(spark, data_dir))
    path = result_path(spark, data_dir, "reports", "class_report")
    write_text_report(reg.class_report_lines(labeled), path)
    return materialize(spark.read.text(path))


def class_top_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.class_top_owners(_in_city(spark, data_dir), _lookup(spark, data_dir))


def city_spelling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.city_spelling_profile(registry_scan(spark, data_dir))


def owner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.owner_counts(_in_city(spark, data_dir))


def owner_counts_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.owner_counts_all_cities(registry_scan(spark, data_dir))


def owner_counts_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.owner_counts_ordered(_in_city(spark, data_dir))


def street_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.street_counts(_in_city(spark, data_dir))


def top_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.top_owners(_in_city(spark, data_dir))


def top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.top_streets(_in_city(spark, data_dir))


def _ranked_report(spark: SparkSession, data_dir: str, counts: DataFrame, key: str, labels, name: str) -> DataFrame:
    marked = ranking.mark_ties_for_max(counts, "n_businesses").cache()
    try:
        lines = reg.ranked_report_lines(marked, key, labels)
        path = result_path(spark, data_dir, "reports", name)
        write_text_report(lines, path, order_by=["section", "sort_n", "sort_key"])
        return materialize(marked.select(key, "n_businesses", "is_top"))
    finally:
        marked.unpersist()


def top_owner_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every owner by ascending count, owners tied for the most marked, report written."""
    counts = reg.owner_counts(_in_city(spark, data_dir))
    return _ranked_report(spark, data_dir, counts, "owner", reg.OWNER_REPORT_LABELS, "top_owner_report")


def top_street_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every street by ascending count, the centers of trade marked, report written."""
    counts = reg.street_counts(_in_city(spark, data_dir))
    return _ranked_report(spark, data_dir, counts, "street", reg.STREET_REPORT_LABELS, "top_street_report")


def registry_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.duplicate_lines(_lines(spark, data_dir))


def approx_distinct_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct(_in_city(spark, data_dir), "owner", "n_owners")


def approx_street_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitters(_in_city(spark, data_dir).select("street"), "street", share=0.005)


def approx_portfolio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.portfolio_quantiles(reg.owner_counts(_in_city(spark, data_dir)))


def owner_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-city businesses per owner and per party of owners that share account numbers."""
    registry = scan_registry_quoted(_lines(spark, data_dir).where(F.col("line").contains(reg.DEFAULT_CITY)), {"account": fld.ACCOUNT})
    return parties.owner_parties(registry.where(reg.in_city(F.col("city"))))


def class_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-city businesses opened, closed and still open per class and year; copies count once."""
    lines = _lines(spark, data_dir).where(F.col("line").contains(reg.DEFAULT_CITY))
    # Copies have the same hash and the same fields, so no whole line is shuffled to find them.
    hashed = lines.select(F.xxhash64("line").alias("line_no"), "line")
    fields = scan_registry_quoted(hashed, {"start": fld.LOCATION_START, "end": fld.LOCATION_END})
    kept = fields.where(reg.in_city(F.col("city")) & reg.class_in_range(F.col("class_code")))
    businesses = kept.select("line_no", "class_code", "start", "end").distinct()
    names = first_class_names(read_table(spark, data_dir, "class_lookup_lines"))
    dated = businesses.join(small_side(names), "class_code").select(
        "class_code", "class_name", activity.written_date(F.col("start")).alias("opened_on"), activity.written_date(F.col("end")).alias("closed_on")
    )
    return activity.activity_by_year(dated.where("opened_on IS NOT NULL"))


def registry_incremental_load(spark: SparkSession, data_dir: str, loads: int = 3, path: str | None = None) -> DataFrame:
    """The registry taken in over several loads: every owner with a lasting id and its businesses.

    Each load holds every so many-th line, so later ones fill gaps between earlier lines.  ``path``
    names a store to go on with; by default it is a new one.
    """
    store = RegistryStore(spark, path or fresh_work_path(spark, "stores", "registry"))
    for i in range(loads):
        store.load(_lines(spark, data_dir).where(F.col("line_no") % loads == i), i + 1)
    return store.owners()


def unfiled_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner and tax year, places that were open and how many of them have no filing."""
    fields = {"location_id": fld.LOCATION_ID, "start": fld.LOCATION_START, "end": fld.LOCATION_END}
    places = scan_registry_quoted(_lines(spark, data_dir), fields).where(reg.in_city(F.col("city")))
    return activity.unfiled_taxes(places, read_table(spark, data_dir, "tax_filings"))
