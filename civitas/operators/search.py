"""Keyword search by TF-IDF score.

For a keyword w (lower-cased, neither trimmed nor split) and a document line d:
tf = occurrences of w among d's terms, df = lines with tf > 0, N = all lines, and
score = tf * ln((N + 1) / (df + 1)).  A keyword with a space never equals a term, so it
matches nothing; an empty keyword matches the empty terms left by doubled spaces.

One keyword needs no token shuffle: tf is an array expression per line, and N and df are
scalar subqueries over the same projection.  A lower-cased text that does not contain the
keyword cannot hold it as a term, so that cheap test screens lines before splitting.
Rankings order by score descending, then doc_id descending as text ('9' before '10');
the line number settles lines that tie on both.

The hashed variants replace "term equals w" by "term falls in w's MD5 bucket", which
reproduces a bounded feature space where colliding terms share counts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.text import md5_bucket, normalize_keyword, smoothed_idf, terms
from civitas.operators.joins import small_side
from civitas.operators.ranking import top_k_per_group
from civitas.operators.tfidf import inverse_document_frequency, line_count, tfidf_weights
from civitas.session import materialize

# Stored keyword sets are broadcast to the token scan; larger sets are shuffled instead.
MAX_BROADCAST_KEYWORDS = 100_000



def rank_order() -> list[Column]:
    """Score descending, then doc_id descending as text, then line number."""
    return [F.col("score").desc(), F.col("doc_id").desc(), F.col("line_no").asc()]


def keyword_bucket(keyword: str, num_features: int) -> int:
    """MD5 bucket of a lower-cased keyword, equal to ``functions.text.md5_bucket``."""
    digest = hashlib.md5(keyword.encode("utf-8")).hexdigest()
    return int(digest[:8], 16) % num_features


def _term_count(text: Column, keyword: str | None, num_features: int | None) -> Column:
    """Occurrences of the keyword (or of its hash bucket) among the terms of ``text``."""
    if keyword is None:
        return F.lit(0).cast("bigint")
    words = terms(text)
    if num_features is None:
        # Terms minus the terms left after removing the keyword: compiled, no lambda.
        count = F.size(words) - F.size(F.array_remove(words, F.lit(keyword)))
    else:
        bucket = keyword_bucket(keyword, num_features)
        count = F.size(F.filter(words, lambda t: md5_bucket(t, num_features) == F.lit(bucket)))
    return F.coalesce(count, F.lit(0)).cast("bigint")


def _hashed_hits(docs: DataFrame, keyword: str, num_features: int) -> DataFrame:
    """(line_no, doc_id, tf) of lines holding terms in the keyword's bucket.

    Terms are exploded and hashed in generated code, and only terms in the bucket survive
    to the per-line count, so the shuffle carries one partial count per matching line.
    """
    bucket = keyword_bucket(keyword, num_features)
    tokens = docs.select("line_no", "doc_id", F.explode(terms(F.col("text"))).alias("term"))
    in_bucket = tokens.where(md5_bucket(F.col("term"), num_features) == F.lit(bucket))
    return in_bucket.groupBy("line_no", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def keyword_tf(docs: DataFrame, keyword: str | None, num_features: int | None = None) -> DataFrame:
    """(line_no, doc_id, tf) of the keyword in every document line."""
    kw = normalize_keyword(keyword)
    return docs.select("line_no", "doc_id", _term_count(F.col("text"), kw, num_features).alias("tf"))


def _with_scores(tf: DataFrame, n_docs: Column, min_doc_freq: int) -> DataFrame:
    df = tf.agg(F.count_if(F.col("tf") > 0).alias("df")).scalar()
    idf = F.when(df >= min_doc_freq, smoothed_idf(n_docs, df)).otherwise(0.0)
    return tf.select("line_no", "doc_id", (F.col("tf") * idf).cast("double").alias("score"))


def keyword_scores(docs: DataFrame, keyword: str | None, num_features: int | None = None, min_doc_freq: int = 1) -> DataFrame:
    """(line_no, doc_id, score) for every document line; 0.0 where the keyword is absent.

    A keyword found in fewer than ``min_doc_freq`` lines scores 0.0 everywhere.
    """
    return _with_scores(keyword_tf(docs, keyword, num_features), line_count(docs), min_doc_freq)


def keyword_matches(docs: DataFrame, keyword: str | None, num_features: int | None = None, min_doc_freq: int = 1) -> DataFrame:
    """(line_no, doc_id, score) of lines whose score is above 0."""
    kw = normalize_keyword(keyword)
    if kw is None:
        return docs.select("line_no", "doc_id", F.lit(0.0).alias("score")).limit(0)
    if num_features is None:
        candidates = docs.where(F.lower(F.col("text")).contains(F.lit(kw)))
        tf = candidates.select("line_no", "doc_id", _term_count(F.col("text"), kw, None).alias("tf")).where(F.col("tf") > 0)
    else:
        tf = _hashed_hits(docs, kw, num_features)
    # df and the scores both need the matching lines: count them once, keep them.
    scored = _with_scores(materialize(tf), line_count(docs), min_doc_freq)
    return scored.where(F.col("score") > 0)


def keyword_top_k(docs: DataFrame, keyword: str | None, k: int = 4, num_features: int | None = None) -> DataFrame:
    """(rank, line_no, doc_id, score) for ranks 1..min(k, N), zero scores filling in.

    Scores are never negative, so the answer is the k best positive scores, filled up
    with zero-score lines by greatest doc_id.  Both sides are cut to k rows before they
    meet: the first k lines in id order always hold enough lines without a positive
    score when fewer than k lines have one.
    """
    best = keyword_matches(docs, keyword, num_features).orderBy(*rank_order()).limit(k)
    fill = (
        docs.select("line_no", "doc_id", F.lit(0.0).alias("score"))
        .orderBy(F.col("doc_id").desc(), F.col("line_no").asc())
        .limit(k)
    )
    pool = best.unionByName(fill).groupBy("line_no", "doc_id").agg(F.max("score").alias("score"))
    top = pool.orderBy(*rank_order()).limit(k)
    w = Window.orderBy(*rank_order())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "line_no", "doc_id", "score")


def keyword_best_doc(docs: DataFrame, keyword: str | None, num_features: int | None = None) -> DataFrame:
    """(doc_id, score) of the single best line, even when every score is 0."""
    return keyword_top_k(docs, keyword, 1, num_features).select("doc_id", "score")


def _keyword_set(search_terms: DataFrame) -> DataFrame:
    return search_terms.where(F.col("keyword").isNotNull()).select(
        F.col("term_id").cast("bigint").alias("term_id"), F.lower(F.col("keyword")).alias("term")
    )


def _maybe_broadcast(keywords: DataFrame) -> DataFrame:
    return small_side(keywords, MAX_BROADCAST_KEYWORDS)


def _batch_hits(docs: DataFrame, keywords: DataFrame) -> DataFrame:
    """(term_id, line_no, doc_id, tf) for every stored keyword and line containing it."""
    tokens = docs.select("line_no", "doc_id", F.explode(terms(F.col("text"))).alias("term"))
    joined = tokens.join(_maybe_broadcast(keywords), on="term", how="inner")
    return joined.groupBy("term_id", "line_no", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def _batch_scored(docs: DataFrame, search_terms: DataFrame) -> DataFrame:
    # The hits give both the document frequencies and the scores: computed once, kept.
    hits = materialize(_batch_hits(docs, _keyword_set(search_terms)))
    dfs = hits.groupBy("term_id").agg(F.count(F.lit(1)).alias("df"))
    idf = smoothed_idf(line_count(docs), F.col("df"))
    return hits.join(_maybe_broadcast(dfs.select("term_id", idf.alias("idf"))), on="term_id").select(
        "term_id", "line_no", "doc_id", (F.col("tf") * F.col("idf")).cast("double").alias("score")
    )


def keyword_batch_matches(docs: DataFrame, search_terms: DataFrame) -> DataFrame:
    """(term_id, line_no, doc_id, score) for every stored keyword and matching line."""
    return _batch_scored(docs, search_terms).where(F.col("score") > 0)


def keyword_batch_top_k(docs: DataFrame, search_terms: DataFrame, k: int = 4) -> DataFrame:
    """(term_id, rank, line_no, doc_id, score): the k best lines for every stored keyword.

    Lines with a positive score are ranked per keyword (a partial group limit runs before
    the shuffle).  When a keyword has fewer than k of them, zero scores fill the ranks by
    greatest doc_id; those come from the 2k - 1 lines with the greatest ids overall, which
    always hold at least k lines without a positive score for such a keyword.
    """
    keywords = _keyword_set(search_terms)
    positive = _batch_scored(docs, search_terms).where(F.col("score") > 0)
    best_positive = top_k_per_group(positive, ["term_id"], rank_order(), k).drop("rank")
    by_id = docs.select("line_no", "doc_id").orderBy(F.col("doc_id").desc(), F.col("line_no").asc()).limit(max(1, 2 * k - 1))
    # At most 2k - 1 rows: attached to every keyword as a literal, without a join.
    fill_rows = by_id.collect()
    if fill_rows:
        fill = F.array(*[F.struct(F.lit(r["line_no"]).cast("bigint").alias("line_no"), F.lit(r["doc_id"]).cast("string").alias("doc_id")) for r in fill_rows])
        fillers = keywords.select("term_id", F.explode(fill).alias("f")).select(
            "term_id", F.col("f.line_no").alias("line_no"), F.col("f.doc_id").alias("doc_id"), F.lit(0.0).alias("score")
        )
    else:
        fillers = best_positive.limit(0)
    pool = best_positive.unionByName(fillers).groupBy("term_id", "line_no", "doc_id").agg(F.max("score").alias("score"))
    ranked = top_k_per_group(pool, ["term_id"], rank_order(), k)
    return ranked.select("term_id", F.col("rank").cast("int"), "line_no", "doc_id", "score")


def multi_word_search(docs: DataFrame, search_terms: DataFrame, k: int = 4, min_doc_freq: int = 1) -> DataFrame:
    """(term_id, rank, line_no, doc_id, score): the k lines closest to each stored search.

    Lines and searches are vectors of TF-IDF weights over their non-empty terms, and the score
    is the cosine between them, so neither length nor word order matters.
    """
    weights = materialize(tfidf_weights(docs, min_doc_freq).where("term != '' AND tfidf != 0"))
    idf = inverse_document_frequency(docs, min_doc_freq).select("term", "idf")
    words = _keyword_set(search_terms).select("term_id", F.explode(F.split("term", " ")).alias("term")).where("term != ''")
    wanted = words.groupBy("term_id", "term").agg(F.count(F.lit(1)).alias("tf")).join(idf, "term")
    wanted = materialize(wanted.select("term_id", "term", (F.col("tf") * F.col("idf")).alias("weight")).where("weight != 0"))
    search_length = wanted.groupBy("term_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("search_length"))
    met = weights.join(_maybe_broadcast(wanted), "term").groupBy("term_id", "line_no").agg(F.sum(F.col("tfidf") * F.col("weight")).alias("both"))
    line_length = weights.groupBy("line_no").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("line_length"))
    cosine = F.round(F.col("both") / (F.col("line_length") * F.col("search_length")), 6)
    scored = met.join(line_length, "line_no").join(_maybe_broadcast(search_length), "term_id").select("term_id", "line_no", cosine.alias("score"))
    named = scored.where("score > 0").join(docs.select("line_no", "doc_id"), "line_no")
    ranked = top_k_per_group(named, ["term_id"], rank_order(), k)
    return ranked.select("term_id", F.col("rank").cast("int"), "line_no", "doc_id", "score")
