"""Ranked search against scores of all documents; texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from civitas.llm import lexical_search
from civitas.llm.lexical_search import ranked_search

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").encode().lower())


def all_scores(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found = set()
    for name, text in queries:
        scores = []
        for i, own in counts:
            if own:
                m = 10 + 90 * own.total() * n_docs // n_terms
                score = 0
                for t in set(terms(text)) & own.keys():
                    df = sum(t in c for _, c in counts)
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m))
                if score:
                    scores.append((-score, i))
        found |= {(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("block", [200_000, 300])
def test_equals_scores_of_all_documents(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
    rng = random.Random(block)

    def text(n):
        return rng.choice((" ", ", ", "-")).join(f"W{int(rng.paretovariate(0.6))}é" for _ in range(n))

    docs = [(i, text(rng.choice((1, 5, 40, 200)))) for i in range(400)] + [(1000, text(20_000))]
    docs += [(500 + i, docs[7][1]) for i in range(40)] + [(600, None), (601, ""), (602, "!?"), (603, "ÉCOLE école X_y 42")]
    queries = [(i, text(rng.randrange(1, 30))) for i in range(20)] + [(20, docs[7][1]), (21, None), (22, "..."), (23, "École x Y 42 42"), (24, "absent")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, "x") for i, t in queries], "item_id int, text string, rank string")
    assert {tuple(r) for r in ranked_search(frame, asked).collect()} == all_scores(docs, queries, 10)


def test_repeated_and_empty(spark):
    docs = spark.createDataFrame([(None, "fish"), (5, "fish"), (5, "fish"), (2, "bread"), (3, "soup")], "doc_id bigint, text string")
    asked = spark.createDataFrame([("a", "fish"), ("a", "bread")], "item_id string, text string")
    found = sorted((r.item_id, r["rank"], r.doc_id) for r in ranked_search(docs, asked).collect() if r.doc_id != 2)
    assert found == [("a", 1, 5), ("a", 2, 5), ("a", 3, None)]
    assert ranked_search(docs.limit(0), asked).count() == ranked_search(docs, asked.limit(0)).count() == 0


def test_small_batches(spark):
    """Documents met later have to beat the best ones so far."""
    texts = [f"common{i % 3} rare{i} " + "common1 " * (i % 7) for i in range(200)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    asked = [(0, "common1"), (1, "common0 rare17 rare3"), (2, "common2 common1")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        got = {tuple(r) for r in ranked_search(frame, spark.createDataFrame(asked, "item_id int, text string"), k=4).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == all_scores(list(enumerate(texts)), asked, 4)
