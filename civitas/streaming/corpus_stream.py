"""Corpus streams: document frequencies, keyword matches and document removals.

Scores depend on N and df, which change with every arriving line, so the keyword stream
stores per-line term counts and running totals and scores them when read: earlier lines
are always scored with the current N and df.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civitas.functions.text import normalize_keyword, smoothed_idf, terms
from civitas.operators.joins import small_side
from civitas.operators.search import keyword_tf
from civitas.sources.corpus import scan_corpus
from civitas.streaming.common import (
    LINES_SCHEMA,
    REMOVALS_SCHEMA,
    latest_per_key,
    read_batches,
    read_stream,
    read_updates,
    start,
    write_batch,
    write_updates,
)

DOC_FREQ_SCHEMA = "kind string, term string, n long"
HITS_SCHEMA = "line_no long, doc_id string, tf long"
TOTALS_SCHEMA = "n_lines long, n_hits long"


def start_doc_freq(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    output: str,
    run_once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Running line count and per-term document frequencies in the state store.

    Each line contributes one ('lines', '') row and one ('term', t) row per distinct term,
    so a single keyed aggregation keeps N and every df.
    """
    docs = scan_corpus(read_stream(spark, source_dir, LINES_SCHEMA, files_per_batch))
    distinct_terms = F.coalesce(F.array_distinct(terms(F.col("text"))), F.array().cast("array<string>"))
    keys = F.concat(
        F.array(F.struct(F.lit("lines").alias("kind"), F.lit("").alias("term"))),
        F.transform(distinct_terms, lambda t: F.struct(F.lit("term").alias("kind"), t.alias("term"))),
    )
    counts = docs.select(F.explode(keys).alias("k")).groupBy("k.kind", "k.term").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_updates(batch, output, batch_id, ["kind", "term"])

    return start(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint, run_once)


def current_idf(spark: SparkSession, output: str) -> DataFrame:
    """(term, doc_freq, idf) from the latest counts: idf = ln((N + 1) / (df + 1))."""
    latest = read_updates(spark, output, DOC_FREQ_SCHEMA, ["kind", "term"])
    n_lines = latest.where(F.col("kind") == "lines").agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    df = latest.where(F.col("kind") == "term").select("term", F.col("n").alias("doc_freq"))
    return df.select("term", "doc_freq", smoothed_idf(n_lines, F.col("doc_freq")).alias("idf"))


def start_keyword_matches(
    spark: SparkSession,
    source_dir: str,
    keyword: str | None,
    checkpoint: str,
    output: str,
    run_once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Store keyword term counts of arriving lines and the running N and df per batch."""
    docs = scan_corpus(read_stream(spark, source_dir, LINES_SCHEMA, files_per_batch))
    kw = normalize_keyword(keyword)
    hits_out = os.path.join(output, "hits")
    totals_out = os.path.join(output, "totals")

    def publish(batch: DataFrame, batch_id: int) -> None:
        tf = keyword_tf(batch, kw).persist()
        try:
            write_batch(tf.where(F.col("tf") > 0), hits_out, batch_id)
            totals = tf.agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("tf") > 0).alias("n_hits"))
            write_batch(totals, totals_out, batch_id)
        finally:
            tf.unpersist()

    return start(docs.writeStream.foreachBatch(publish), checkpoint, run_once)


def current_keyword_matches(spark: SparkSession, output: str) -> DataFrame:
    """(line_no, doc_id, score) of every line received so far, scored with current N and df."""
    hits = read_batches(spark, os.path.join(output, "hits"), HITS_SCHEMA)
    totals = read_batches(spark, os.path.join(output, "totals"), TOTALS_SCHEMA)
    n_lines = totals.agg(F.coalesce(F.sum("n_lines"), F.lit(0))).scalar()
    n_hits = totals.agg(F.coalesce(F.sum("n_hits"), F.lit(0))).scalar()
    scored = hits.select("line_no", "doc_id", (F.col("tf") * smoothed_idf(n_lines, n_hits)).alias("score"))
    return scored.where(F.col("score") > 0)


# Buckets of the stored corpus; a batch of removal requests rewrites only its buckets.
REMOVAL_BUCKETS = 256
STORE_SCHEMA = "line_no long, line string, doc_id string, bucket int"
INDEX_SCHEMA = "bucket int, version long, n_lines long"


def _doc_bucket(doc_id, buckets: int):
    return F.pmod(F.xxhash64(doc_id), F.lit(buckets)).cast("int")


def _index(spark: SparkSession, output: str, before: int) -> dict[int, int]:
    """The version that holds each bucket with lines, as of the last change before ``before``."""
    changes = read_batches(spark, os.path.join(output, "index"), INDEX_SCHEMA).where(F.col("batch_id") < before)
    rows = latest_per_key(changes, ["bucket"], ["version", "n_lines"]).collect()  # one row per bucket
    return {r["bucket"]: r["version"] for r in rows if r["n_lines"]}


def _read_buckets(spark: SparkSession, output: str, index: dict[int, int]) -> DataFrame:
    """The stored lines of the given buckets, each from its version."""
    if not index:
        return spark.createDataFrame([], STORE_SCHEMA)
    folder = os.path.join(output, "corpus")
    paths = [os.path.join(folder, f"version={v}", f"bucket={b}") for b, v in sorted(index.items())]
    return spark.read.schema(STORE_SCHEMA).option("basePath", folder).parquet(*paths)


def _write_buckets(lines: DataFrame, output: str, version: int, touched: list[int]) -> None:
    """Store new contents for the ``touched`` buckets, then name them in the index.

    Older versions stay as they are, so a stop at any point leaves a complete store.
    """
    spark, path = lines.sparkSession, os.path.join(output, "corpus", f"version={version}")
    lines.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
    stored = spark.read.schema(STORE_SCHEMA).parquet(path).groupBy("bucket").count().collect()
    sizes = {r["bucket"]: r["count"] for r in stored}  # one row per bucket
    changes = spark.createDataFrame([(b, version, sizes.get(b, 0)) for b in touched], INDEX_SCHEMA)
    write_batch(changes.coalesce(1), os.path.join(output, "index"), version)


def store_corpus(corpus_lines: DataFrame, output: str, buckets: int = REMOVAL_BUCKETS) -> None:
    """Write the corpus to be cleaned as version 0 of the store, in buckets of document ids."""
    doc_id = F.substring_index(F.col("line"), "\t", 1)
    lines = corpus_lines.select(F.col("line_no").cast("bigint"), "line", doc_id.alias("doc_id"), _doc_bucket(doc_id, buckets).alias("bucket"))
    _write_buckets(lines, output, 0, list(range(buckets)))


def start_doc_removals(
    spark: SparkSession,
    corpus_lines: DataFrame,
    source_dir: str,
    checkpoint: str,
    output: str,
    run_once: bool = True,
    buckets: int = REMOVAL_BUCKETS,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Apply arriving removal requests to a stored, bucketed copy of the corpus.

    The copy is written on the first start.  Each batch records the requests it applied, reads
    only the buckets its ids fall in and writes them as a new version without the requested
    lines.  A replayed batch starts from the version before it and gives the same result.
    Request order does not matter.
    """
    requests = read_stream(spark, source_dir, REMOVALS_SCHEMA, files_per_batch)
    if not read_batches(spark, os.path.join(output, "index"), INDEX_SCHEMA).inputFiles():
        store_corpus(corpus_lines, output, buckets)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("request_id", "doc_id", "requested_at"), os.path.join(output, "applied"), batch_id)
        ids = batch.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
        wanted = {r["bucket"] for r in ids.select(_doc_bucket(F.col("doc_id"), buckets).alias("bucket")).distinct().collect()}
        version = batch_id + 1
        touched = {b: v for b, v in _index(spark, output, version).items() if b in wanted}
        if touched:
            remaining = _read_buckets(spark, output, touched).join(small_side(ids), on="doc_id", how="left_anti")
            _write_buckets(remaining.select("line_no", "line", "doc_id", "bucket"), output, version, sorted(touched))

    return start(requests.writeStream.foreachBatch(publish), checkpoint, run_once)


def current_corpus(spark: SparkSession, output: str) -> DataFrame:
    """The stored corpus after every applied request."""
    return _read_buckets(spark, output, _index(spark, output, 1 << 62)).select("line_no", "line")
