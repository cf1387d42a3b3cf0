"""The language model: exact forward-backward, held-out accuracy, mixed and odd texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitas.llm import language
from civitas.llm.language import document_languages, fit_languages, forward_backward, label_words


def test_pieces_equal_a_single_pass():
    rng = np.random.default_rng(0)
    scores, transitions, counts = rng.normal(size=(700, 3)), rng.normal(size=(3, 3)), np.array([1, 500, 64, 0, 128, 7])
    got, *_ = forward_backward(scores, counts, transitions)
    for start, n in zip(np.cumsum(counts) - counts, counts, strict=True):
        weight, step = np.exp(scores[start : start + n]), np.exp(transitions)
        before, after = np.ones((n, 3)), np.ones((n, 3))
        for t in range(n):
            before[t] = ((before[t - 1] if t else np.ones(3)) @ step) * weight[t]
            before[t] /= before[t].sum()
        for t in range(n - 2, -1, -1):
            after[t] = step @ (weight[t + 1] * after[t + 1])
            after[t] /= after[t].sum()
        both = before * after
        np.testing.assert_allclose(got[start : start + n], both / both.sum(axis=1, keepdims=True), atol=1e-9)


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.xxhash64("doc_id") % 3 == 0
    return fit_languages(documents.where(~held_out)), documents.where(held_out)


def test_held_out_accuracy(fitted):
    model, unseen = fitted
    rows = unseen.select("doc_id", "lang").join(document_languages(unseen, model), "doc_id").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.98 and rows.score.between(0, 1).all()


def test_text_that_switches_language(fitted):
    model, unseen = fitted
    parts = [" ".join(r.text.split()[:40]) for lang in ("en", "fr", "de") for r in unseen.where((F.col("lang") == lang) & (F.length("text") > 600)).limit(1).collect()]
    labels = [lang for lang, _ in label_words(model, " ".join(parts))]
    third = len(labels) // 3
    assert [max(set(labels[i * third : (i + 1) * third]), key=labels[i * third : (i + 1) * third].count) for i in range(3)] == ["en", "fr", "de"]


def test_odd_texts(spark, fitted):
    model, _ = fitted
    rows = [(1, None), (2, ""), (3, "12 € — ½ ² ① !"), (4, "x"), (5, "the " * 300_000), (5, "the " * 300_000)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id int, text string, lang_pred string")
    got = sorted(tuple(r) for r in document_languages(frame, model).collect())
    assert [g[:2] for g in got[:3]] == [(1, "und"), (2, "und"), (3, "und")] and len(got) == 6
    assert got[3][1] in model.languages and got[5][1] == "en"
    assert document_languages(frame.limit(0), model).count() == 0


def test_copies_do_not_swell_the_sample(spark, monkeypatch):
    """A thousand copies of one row count once; the texts are made up for the test."""
    monkeypatch.setattr(language, "fit_words", lambda texts, languages: sorted(zip(texts, languages, strict=True)))
    rows = [(1, "same text", "en")] * 1_000 + [(i, f"text {i}", "en") for i in range(2, 9)] + [(9, "texte", "fr")]
    found = fit_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"), max_documents=5)
    assert len(set(found)) == len(found) == 6


def test_no_labelled_text(spark):
    frame = spark.createDataFrame([(1, "some text", None)], "doc_id int, text string, lang string")
    assert [tuple(r) for r in document_languages(frame, fit_languages(frame)).collect()] == [(1, "und", 0.0)]
