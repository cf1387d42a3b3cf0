"""Helpers that compare a Spark query with its DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from civitas.plans import geo_jobs, ownership_jobs, registry_jobs, search_jobs
from civitas.plans.sql import oracle_queries

TABLES = ["registry_lines", "class_lookup_lines", "corpus_lines", "search_terms", "doc_removals", "tax_filings", "word_labels", "center_models"]
PLAN_MODULES = [registry_jobs, geo_jobs, ownership_jobs, search_jobs]


def plan_function(name: str):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        # Relative rounding, so large and small magnitudes compare alike.
        return float(f"{value:.{places}g}")
    return value


def normalize(rows, places: int = 10) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(spark, data_dir: str, name: str, places: int = 10):
    """(spark_columns, oracle_columns, only_in_spark, only_in_oracle) for one query."""
    df = plan_function(name)(spark, data_dir)
    spark_rows = [tuple(r) for r in df.collect()]
    cols, oracle_rows = duckdb_rows(data_dir, oracle_queries()[name])
    a, b = normalize(spark_rows, places), normalize(oracle_rows, places)
    return df.columns, cols, *without_close(a - b, b - a, places)


def without_close(a: Counter, b: Counter, places: int) -> tuple[Counter, Counter]:
    """Rows left after pairing those that differ by rounding only: half a unit may go up or down."""
    exact = {}
    for row in b.elements():
        exact.setdefault(tuple(v for v in row if not isinstance(v, float)), []).append(row)
    for row in list(a.elements()):
        for other in exact.get(tuple(v for v in row if not isinstance(v, float)), []):
            if b[other] > 0 and all(math.isclose(v, w, rel_tol=2 * 10.0 ** (1 - places)) for v, w in zip(row, other, strict=True) if isinstance(v, float)):
                a, b = a - Counter([row]), b - Counter([other])
                break
    return a, b
