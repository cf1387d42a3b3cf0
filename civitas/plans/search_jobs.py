"""Corpus and keyword-search jobs over a data folder.

Single-keyword jobs take a ``keyword``; without one they search for the first stored
search keyword (lowest term_id), so a run always works on the data at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators import approx, corpus, search, tfidf
from civitas.operators.search_index import SearchIndex
from civitas.session import fresh_work_path, materialize
from civitas.sources.corpus import scan_corpus
from civitas.sources.tables import read_table

HASHED_TOP_K_FEATURES = 100_000
HASHED_MATCH_FEATURES = 100_000_000
TOP_K = 4

# Stands for a keyword that was not given; None is a keyword of its own that matches nothing.
FIRST_STORED = "\0first stored keyword"


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_corpus(read_table(spark, data_dir, "corpus_lines"))


def default_keyword(spark: SparkSession, data_dir: str) -> str | None:
    """The first stored non-NULL search keyword, or None when none is stored."""
    terms = read_table(spark, data_dir, "search_terms").where(F.col("keyword").isNotNull())
    first = terms.orderBy("term_id").select("keyword").limit(1).collect()
    return first[0]["keyword"] if first else None


def _keyword(spark: SparkSession, data_dir: str, keyword: str | None) -> str | None:
    return default_keyword(spark, data_dir) if keyword == FIRST_STORED else keyword


def corpus_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _docs(spark, data_dir)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.tokenize(_docs(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.term_frequencies(_docs(spark, data_dir))


def hashed_term_frequencies(spark: SparkSession, data_dir: str, num_features: int = HASHED_TOP_K_FEATURES) -> DataFrame:
    return tfidf.hashed_term_frequencies(_docs(spark, data_dir), num_features)


def inverse_document_frequency(spark: SparkSession, data_dir: str, min_doc_freq: int = 1) -> DataFrame:
    return tfidf.inverse_document_frequency(_docs(spark, data_dir), min_doc_freq)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.tfidf_weights(_docs(spark, data_dir))


def top_terms_by_doc_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.top_terms_by_doc_freq(_docs(spark, data_dir), 100)


def keyword_scores(spark: SparkSession, data_dir: str, keyword: str | None = FIRST_STORED, min_doc_freq: int = 1) -> DataFrame:
    return search.keyword_scores(_docs(spark, data_dir), _keyword(spark, data_dir, keyword), min_doc_freq=min_doc_freq)


def keyword_match_search(spark: SparkSession, data_dir: str, keyword: str | None = FIRST_STORED, min_doc_freq: int = 1) -> DataFrame:
    return search.keyword_matches(_docs(spark, data_dir), _keyword(spark, data_dir, keyword), min_doc_freq=min_doc_freq)


def keyword_match_hashed(spark: SparkSession, data_dir: str, keyword: str | None = FIRST_STORED, num_features: int = HASHED_MATCH_FEATURES) -> DataFrame:
    return search.keyword_matches(_docs(spark, data_dir), _keyword(spark, data_dir, keyword), num_features)


def keyword_best_doc(spark: SparkSession, data_dir: str, keyword: str | None = FIRST_STORED) -> DataFrame:
    return search.keyword_best_doc(_docs(spark, data_dir), _keyword(spark, data_dir, keyword))


def keyword_top_k(spark: SparkSession, data_dir: str, keyword: str | None = FIRST_STORED, k: int = TOP_K) -> DataFrame:
    return search.keyword_top_k(_docs(spark, data_dir), _keyword(spark, data_dir, keyword), k)


def keyword_top_k_hashed(spark: SparkSession, data_dir: str, keyword: str | None = FIRST_STORED, k: int = TOP_K, num_features: int = HASHED_TOP_K_FEATURES) -> DataFrame:
    return search.keyword_top_k(_docs(spark, data_dir), _keyword(spark, data_dir, keyword), k, num_features)


def keyword_top4_search(spark: SparkSession, data_dir: str, keyword: str | None = FIRST_STORED) -> DataFrame:
    """The four best lines for a keyword; the corpus without them goes to a new location."""
    lines = read_table(spark, data_dir, "corpus_lines")
    top = materialize(search.keyword_top_k(scan_corpus(lines), _keyword(spark, data_dir, keyword), TOP_K))
    remaining = lines.join(F.broadcast(top.select("line_no")), on="line_no", how="left_anti")
    remaining.select("line_no", "line").write.mode("overwrite").parquet(fresh_work_path(spark, "corpus", "without_top4"))
    return top


def keyword_batch_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.keyword_batch_matches(_docs(spark, data_dir), read_table(spark, data_dir, "search_terms"))


def keyword_batch_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.keyword_batch_top_k(_docs(spark, data_dir), read_table(spark, data_dir, "search_terms"), TOP_K)


def corpus_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.duplicate_doc_ids(_docs(spark, data_dir))


def corpus_remove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove requested documents and save the remaining corpus to a new location."""
    lines = read_table(spark, data_dir, "corpus_lines")
    remaining = corpus.remove_documents(lines, read_table(spark, data_dir, "doc_removals"))
    path = fresh_work_path(spark, "corpus", "after_removals")
    remaining.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_terms(_docs(spark, data_dir))


def multi_word_search(spark: SparkSession, data_dir: str, k: int = TOP_K, min_doc_freq: int = 1) -> DataFrame:
    """The documents closest to each stored search of one or several words."""
    return search.multi_word_search(_docs(spark, data_dir), read_table(spark, data_dir, "search_terms"), k, min_doc_freq)


def search_index_update(spark: SparkSession, data_dir: str, loads: int = 2, path: str | None = None) -> DataFrame:
    """Every stored keyword's matches, from an index that takes in lines and removals by turns.

    ``path`` names an index to go on with; by default it is a new one.
    """
    index = SearchIndex(spark, path or fresh_work_path(spark, "stores", "search_index"))
    lines, requests = read_table(spark, data_dir, "corpus_lines"), read_table(spark, data_dir, "doc_removals")
    for i in range(loads):
        index.add(lines.where(F.col("line_no") % loads == i))
        index.remove(requests.where(F.col("request_id") % loads == i))
    index.compact()
    return index.matches(read_table(spark, data_dir, "search_terms"))


def corpus_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that switch languages, with the share of each, from the labels on their words."""
    return corpus.language_shares(read_table(spark, data_dir, "word_labels"))
