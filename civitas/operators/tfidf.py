"""TF-IDF over the corpus as long tables: one row per (document line, term).

Each corpus line is a document, copies and repeated ids included.  Terms come from
``functions.text.terms``.  Storing only non-zero counts keeps the feature space exact
(terms never merge) without a dense vector per document; the hashed variant reproduces a
bounded feature space where colliding terms add up.

N (the number of lines, including lines without text) enters the formulas as a scalar
subquery, so it is computed once by the engine and never travels through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.functions.text import md5_bucket, smoothed_idf, terms
from civitas.operators.joins import fits_broadcast, small_side
from civitas.session import materialize


def line_count(docs: DataFrame) -> Column:
    """Number of corpus lines, as a scalar subquery column."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs")).scalar()


def tokenize(docs: DataFrame) -> DataFrame:
    """(line_no, pos, term) for every term of every document with text."""
    return docs.select("line_no", F.posexplode(terms(F.col("text"))).alias("pos", "term")).select(
        "line_no", F.col("pos").cast("int"), "term"
    )


def _counted(docs: DataFrame, keys: list[str], values: Column, name: str) -> DataFrame:
    """``keys``, ``name`` and ``tf``: how often each of the ``values`` occurs in each document.

    A document is counted where it is read, by sorting its own values, so no task holds more than
    one document's counts.  Only documents that share their line number are added up afterwards.
    """
    ordered = docs.select(*keys, F.sort_array(values).alias("_values"))
    # Equal values lie together, so a count is the way from one first occurrence to the next.
    firsts = F.filter(F.sequence(F.lit(0), F.size("_values") - 1), lambda i: (i == 0) | (F.get("_values", i) != F.get("_values", i - 1)))
    starts = ordered.where(F.size("_values") > 0).select(*keys, "_values", firsts.alias("_starts"))
    run = F.transform("_starts", lambda at, i: F.struct(F.get("_values", at).alias(name), (F.coalesce(F.get("_starts", i + 1), F.size("_values")) - at).cast("bigint").alias("tf")))
    counts = starts.select(*keys, F.inline(run))
    repeated = docs.groupBy("line_no").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col("line_no").alias("_line_no"))
    if repeated.isEmpty():
        return counts
    repeated, same = small_side(materialize(repeated)), F.col("line_no").eqNullSafe(F.col("_line_no"))
    added = counts.join(repeated, same, "left_semi").groupBy(*keys, name).agg(F.sum("tf").alias("tf"))
    return counts.join(repeated, same, "left_anti").unionByName(added)


def term_frequencies(docs: DataFrame) -> DataFrame:
    """(line_no, doc_id, term, tf): raw count of each exact term in each document."""
    return _counted(docs, ["line_no", "doc_id"], terms(F.col("text")), "term")


def hashed_term_frequencies(docs: DataFrame, num_features: int = 100_000) -> DataFrame:
    """(line_no, bucket, tf): term counts per document in ``num_features`` MD5 buckets."""
    return _counted(docs, ["line_no"], F.transform(terms(F.col("text")), lambda term: md5_bucket(term, num_features)), "bucket")


def document_frequencies(docs: DataFrame) -> DataFrame:
    """(term, doc_freq): number of lines containing each term at least once."""
    per_line = docs.select("line_no", F.explode(F.array_distinct(terms(F.col("text")))).alias("term"))
    return per_line.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def inverse_document_frequency(docs: DataFrame, min_doc_freq: int = 1) -> DataFrame:
    """(term, doc_freq, idf) with idf = ln((N + 1) / (doc_freq + 1)), 0 below min_doc_freq."""
    n_docs = line_count(docs)
    df = document_frequencies(docs)
    idf = F.when(F.col("doc_freq") >= F.lit(min_doc_freq), smoothed_idf(n_docs, F.col("doc_freq"))).otherwise(F.lit(0.0))
    return df.select("term", "doc_freq", idf.alias("idf"))


# Rows of one term that a single join task should take; a more common term is split.
ROWS_PER_SPLIT = 1_000_000


def tfidf_weights(docs: DataFrame, min_doc_freq: int = 1, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """(line_no, term, tfidf) = tf * idf for every document line and distinct term.

    A plain join on term would send every row of a stop word to one task.  Instead a term
    with more than ``rows_per_split`` lines is split: its term-frequency rows get a split
    id hashed from the line number, and its single idf row is repeated once per split, so
    the join spreads that term over ceil(doc_freq / rows_per_split) tasks.  At most
    (term-frequency rows) / ``rows_per_split`` terms can be split, so their list is small
    and is broadcast after a size check.
    """
    tf = term_frequencies(docs)
    idf = materialize(inverse_document_frequency(docs, min_doc_freq))
    weight = (F.col("tf") * F.col("idf")).alias("tfidf")
    n_splits = F.ceil(F.col("doc_freq") / F.lit(rows_per_split)).cast("int")
    split_terms = idf.where(F.col("doc_freq") > F.lit(rows_per_split)).select("term", n_splits.alias("n_splits"))
    if not fits_broadcast(split_terms):
        return tf.join(idf.select("term", "idf"), on="term", how="inner").select("line_no", "term", weight)
    splits = F.broadcast(split_terms)
    split_id = F.when(
        F.col("n_splits").isNotNull(), F.pmod(F.xxhash64(F.col("line_no")), F.col("n_splits").cast("bigint")).cast("int")
    ).otherwise(F.lit(0))
    tagged = tf.join(splits, on="term", how="left").select("line_no", "term", "tf", split_id.alias("split"))
    copies = F.when(F.col("n_splits").isNotNull(), F.sequence(F.lit(0), F.col("n_splits") - 1)).otherwise(F.array(F.lit(0)))
    spread_idf = idf.join(splits, on="term", how="left").select("term", "idf", F.explode(copies).alias("split"))
    return tagged.join(spread_idf, on=["term", "split"], how="inner").select("line_no", "term", weight)


def top_terms_by_doc_freq(docs: DataFrame, n: int = 100) -> DataFrame:
    """(rank, term, doc_freq) for the ``n`` terms in the most lines, ties by term."""
    from pyspark.sql import Window

    top = document_frequencies(docs).orderBy(F.col("doc_freq").desc(), F.col("term").asc()).limit(n)
    w = Window.orderBy(F.col("doc_freq").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "doc_freq")
