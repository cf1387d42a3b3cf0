"""The corpus operators applied to the tables of a data folder, as ``job(spark, data_dir)``.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn,
role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.bpe import encode_documents
from civitas.llm.decontaminate import benchmark_matches
from civitas.llm.exact_dedup import DigestIndex, deduplicate, text_digest
from civitas.llm.html_text import main_text
from civitas.llm.language import document_languages, fit_languages
from civitas.llm.lexical_search import ranked_search
from civitas.llm.licences import document_licences, fit_licences
from civitas.llm.near_dedup import near_duplicate_groups
from civitas.llm.packing import pack, token_pieces
from civitas.llm.periodic_runs import collapse_runs
from civitas.llm.template_lines import template_lines
from civitas.llm.toxicity import THRESHOLD, fit_toxicity
from civitas.llm.warc import read_archive, write_archive
from civitas.session import fresh_work_path
from civitas.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
# Pages carry no capture time; their records get this one.
CAPTURE_DATE = "2026-01-01T00:00:00Z"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, fixed by the CRC-32 of its id written as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays: the one with the largest id."""
    return deduplicate(read(spark, data_dir, "documents"), DigestIndex(spark, fresh_work_path(spark, "exact_dedup", "index")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles or more."""
    return near_duplicate_groups(read(spark, data_dir, "documents"), shingle_words=2)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, and of which items."""
    found = benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0]).alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        text_digest(F.array_join("items", ",")).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    encoded = encode_documents(read(spark, data_dir, "documents"), tokenizer_file())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), text_digest(F.col("decoded")).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 4) == 2).alias("held_out"))
    model = fit_toxicity(documents.where("NOT held_out"), read(spark, data_dir, "labels"))
    scored = model.score(documents)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as web records, read them back and tell what each record holds."""
    path = fresh_work_path(spark, "archives", "pages")
    write_archive(read(spark, data_dir, "pages"), path, CAPTURE_DATE)
    records = read_archive(spark, path)
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without the site's furniture."""
    return main_text(read(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def page_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the text lines that several of its pages share."""
    return template_lines(read(spark, data_dir, "pages"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, learned from two thirds of the labelled ones."""
    documents = read(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    found = document_languages(documents.select(F.struct("doc_id", "held_out").alias("row"), "text"), fit_languages(documents.where("NOT held_out")), "row")
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families that the notices in each document name."""
    documents = read(spark, data_dir, "documents")
    return document_licences(documents, fit_licences(documents))


def run_digests(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in each of ``documents``: their number, the longest, and digests.

    The longest run is the first of those with the greatest length; documents without runs have
    none.  ``runs_sha256`` covers a line ``start,length,period`` per run, ``collapsed_sha256`` the
    text without the repeats.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(documents).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("best.back")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.short")).alias("period"),
        F.expr("1000 * best.length div -best.short").alias("exponent_milli"),
        text_digest(F.array_join(lines, "")).alias("runs_sha256"),
        text_digest(F.col("text")).alias("collapsed_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in the training sequences, with a checksum of each piece."""
    pieces = token_pieces(read(spark, data_dir, "documents"), tokenizer_file(PACKING_TOKENIZER_FILE))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
