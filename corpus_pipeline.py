"""Prepare a document corpus for training: filter, deduplicate, decontaminate, tokenize.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and returns the
documents that stay, with the columns of ``documents``; the last returns them as tokens.
``run`` writes every step's result as Parquet under the session's work folder and reads it back
for the next one, so a lost executor never sets the run back by more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm import jobs
from civitas.llm.bpe import encode_documents
from civitas.llm.decontaminate import decontaminate
from civitas.llm.exact_dedup import DigestIndex, deduplicate
from civitas.llm.near_dedup import near_duplicate_groups
from civitas.llm.toxicity import THRESHOLD, fit_toxicity
from civitas.session import fresh_work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, learned from all labelled ones."""
    model = fit_toxicity(docs, jobs.read(spark, data_dir, "labels"))
    return model.score(docs, score_col="_toxicity").where(F.col("_toxicity") < THRESHOLD).select(*docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """A saved copy of ``docs`` with a number of its own for every row, as ``_row``."""
    path = fresh_work_path(spark, "corpus_pipeline", "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each distinct text: the one with the largest id, if any has one."""
    rows = _numbered(spark, docs)
    decisions = deduplicate(rows, DigestIndex(spark, fresh_work_path(spark, "exact_dedup", "index")), "_row")
    copies = decisions.join(rows.select("_row", "doc_id"), "_row")
    kept = copies.groupBy("keep_id").agg(F.max(F.struct("doc_id", "_row")).alias("last")).select("last._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id, if any has one."""
    rows = _numbered(spark, docs)
    copies = near_duplicate_groups(rows, "_row").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
    return rows.join(copies.groupBy("component_id").agg(first).select("first._row"), "_row", "left_semi").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages; those made up mostly of them are dropped."""
    return decontaminate(docs, jobs.read(spark, data_dir, "benchmark"), length_col="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, jobs.tokenizer_file()).select("doc_id", "n_tokens", "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of every document that all stages keep."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_work_path(spark, "corpus_pipeline", name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
