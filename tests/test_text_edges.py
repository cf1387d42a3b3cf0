"""Tokenizing, TF-IDF and keyword ranking against brute-force Python on made-up lines."""

import math

from civitas.operators import search, tfidf
from civitas.plans import search_jobs
from civitas.sources.corpus import scan_corpus
from helpers import corpus_df

# Made-up corpus lines: doubled spaces, punctuation, case, a stray tab, missing text.
CORPUS = [
    "1\tnews\tData data, DATA",
    "2\tweb\tdata  science",
    "10\t\tscience",
    "9\tx\tall data here",
    "3\tonly-two-fields",
    "4\tsrc\t",
    "5\tsrc\tsplit\tacross tabs data",
    "9\tdup\tno match",
]


def _python_terms(line):
    parts = line.split("\t")
    return None if len(parts) < 3 else parts[2].lower().split(" ")


def _python_scores(keyword):
    kw = keyword.lower()
    docs = [(i + 1, line.split("\t")[0], _python_terms(line)) for i, line in enumerate(CORPUS)]
    tf = {ln: (t.count(kw) if t is not None else 0) for ln, _, t in docs}
    df = sum(1 for v in tf.values() if v > 0)
    idf = math.log((len(docs) + 1) / (df + 1))
    return {ln: (doc_id, tf[ln] * idf) for ln, doc_id, _ in docs}


def test_corpus_scan_and_tokens(spark):
    docs = scan_corpus(corpus_df(spark, CORPUS))
    rows = {r.line_no: (r.doc_id, r.text) for r in docs.collect()}
    assert rows[5] == ("3", None) and rows[6] == ("4", "") and rows[7] == ("5", "split")
    toks = tfidf.tokenize(docs).collect()
    by_line = {}
    for r in toks:
        by_line.setdefault(r.line_no, {})[r.pos] = r.term
    assert by_line[2] == {0: "data", 1: "", 2: "science"}
    assert by_line[6] == {0: ""}
    assert 5 not in by_line


def test_idf_counts_lines_without_text(spark):
    docs = scan_corpus(corpus_df(spark, CORPUS))
    idf = {r.term: (r.doc_freq, r.idf) for r in tfidf.inverse_document_frequency(docs).collect()}
    assert idf["data"][0] == 3
    assert math.isclose(idf["data"][1], math.log(9 / 4))
    assert "data," in idf


def test_keyword_scores_match_brute_force(spark):
    docs = scan_corpus(corpus_df(spark, CORPUS))
    for kw in ["DATA", "science", "", "data science", "absent"]:
        got = {r.line_no: (r.doc_id, r.score) for r in search.keyword_scores(docs, kw).collect()}
        want = _python_scores(kw)
        assert got.keys() == want.keys()
        for ln in want:
            assert got[ln][0] == want[ln][0] and math.isclose(got[ln][1], want[ln][1], abs_tol=1e-12)
        matches = {r.line_no for r in search.keyword_matches(docs, kw).collect()}
        assert matches == {ln for ln, (_, s) in want.items() if s > 0}


def test_null_keyword_scores_zero_and_matches_nothing(spark):
    docs = scan_corpus(corpus_df(spark, CORPUS))
    assert {r.score for r in search.keyword_scores(docs, None).collect()} == {0.0}
    assert search.keyword_matches(docs, None).count() == 0


def test_top_k_orders_by_score_then_id_as_text(spark):
    docs = scan_corpus(corpus_df(spark, CORPUS))
    rows = search.keyword_top_k(docs, "absent", 4).collect()
    assert [r.doc_id for r in rows] == ["9", "9", "5", "4"]
    assert [r.rank for r in rows] == [1, 2, 3, 4]
    best = search.keyword_best_doc(docs, "science").collect()
    want = max(((s, d) for d, s in _python_scores("science").values()))
    assert best[0].doc_id == want[1] and math.isclose(best[0].score, want[0], rel_tol=1e-12)


def test_batch_top_k_equals_single_keyword_runs(spark):
    docs = scan_corpus(corpus_df(spark, CORPUS))
    kws = spark.createDataFrame([(1, "data"), (2, "Science"), (3, None), (4, "nothing"), (5, "")], "term_id bigint, keyword string")
    batch = search.keyword_batch_top_k(docs, kws, 4).collect()
    for tid, kw in [(1, "data"), (2, "Science"), (4, "nothing"), (5, "")]:
        single = [(r.rank, r.line_no, r.score) for r in search.keyword_top_k(docs, kw, 4).collect()]
        mine = sorted((r.rank, r.line_no, r.score) for r in batch if r.term_id == tid)
        assert [(a, round(c, 9)) for a, _, c in mine] == [(a, round(c, 9)) for a, _, c in single]
        assert {b for _, b, _ in mine} == {b for _, b, _ in single}
    assert not [r for r in batch if r.term_id == 3]


def test_hashed_frequencies_with_one_bucket_count_all_terms(spark):
    docs = scan_corpus(corpus_df(spark, CORPUS))
    rows = {r.line_no: r.tf for r in tfidf.hashed_term_frequencies(docs, 1).collect()}
    assert rows[1] == 3 and rows[2] == 3 and rows[6] == 1


def test_keyword_bucket_agrees_with_column_hash(spark):
    from pyspark.sql import functions as F

    from civitas.functions.text import md5_bucket

    words = ["data", "chairkréx", "螳珎竜", ""]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r.w: r.b for r in df.select("w", md5_bucket(F.col("w"), 100000).alias("b")).collect()}
    assert got == {w: search.keyword_bucket(w, 100000) for w in words}


def test_tfidf_weights_same_with_and_without_split_terms(spark):
    docs = scan_corpus(corpus_df(spark, CORPUS))
    n = len(CORPUS)
    lines = {i + 1: _python_terms(line) for i, line in enumerate(CORPUS)}
    dfreq = {}
    for t in lines.values():
        for term in set(t or []):
            dfreq[term] = dfreq.get(term, 0) + 1
    want = {
        (ln, term): t.count(term) * math.log((n + 1) / (dfreq[term] + 1))
        for ln, t in lines.items()
        if t is not None
        for term in set(t)
    }
    # One row per split splits every repeated term; a million leaves every term whole.
    for rows_per_split in (1, 2, 1_000_000):
        got = {(r.line_no, r.term): r.tfidf for r in tfidf.tfidf_weights(docs, rows_per_split=rows_per_split).collect()}
        assert got.keys() == want.keys()
        assert all(math.isclose(got[k], want[k], rel_tol=1e-12, abs_tol=1e-15) for k in want)


def test_null_keyword_of_the_stored_jobs_matches_nothing(spark, sf001):
    assert search_jobs.keyword_match_search(spark, sf001, None).count() == 0
    scores = search_jobs.keyword_scores(spark, sf001, None)
    assert scores.count() > 0 and scores.where("score != 0").count() == 0
    assert search_jobs.keyword_scores(spark, sf001).where("score > 0").count() > 0


def test_keyword_below_the_least_document_frequency_scores_zero(spark):
    docs = scan_corpus(corpus_df(spark, CORPUS))
    assert search.keyword_matches(docs, "science", min_doc_freq=2).count() == 2
    assert search.keyword_matches(docs, "science", min_doc_freq=3).count() == 0


def test_terms_are_counted_where_documents_are_read(spark):
    rows = [(1, "a", "B b  c"), (2, "b", ""), (3, "c", None), (4, "d", "x")]
    docs = spark.createDataFrame(rows, "line_no bigint, doc_id string, text string")
    expected = {(1, "a", "b", 2), (1, "a", "", 1), (1, "a", "c", 1), (2, "b", "", 1), (4, "d", "x", 1)}
    counts = tfidf.term_frequencies(docs)
    assert {tuple(r) for r in counts.collect()} == expected
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    numberless = spark.createDataFrame([(None, None, "x y"), (None, None, "y")], docs.schema)
    twice = tfidf.term_frequencies(docs.union(docs).union(numberless))
    assert sorted(map(tuple, twice.collect()), key=str) == sorted([(*r[:3], 2 * r[3]) for r in expected] + [(None, None, "x", 1), (None, None, "y", 2)], key=str)
    assert sum(r.tf for r in tfidf.hashed_term_frequencies(docs, 1).collect()) == 6
