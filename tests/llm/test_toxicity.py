"""Toxicity scores: held-out accuracy on the labelled documents, and odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from civitas.llm import toxicity
from civitas.llm.toxicity import THRESHOLD, fit_toxicity


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_held_out_accuracy_and_odd_rows(spark, tables):
    documents, labels = tables
    held_out = F.xxhash64("doc_id", F.lit("test")) % 4 == 0
    model = fit_toxicity(documents.where(~held_out), labels)
    scored = model.score(documents.where(held_out).drop("n_chars").withColumn("features", F.lit(1))).join(labels, "doc_id").toPandas()
    found = scored.score >= THRESHOLD
    assert scored.score.between(0, 1).all()
    assert found[scored.toxic == 1].mean() > 0.9
    assert found[scored.toxic == 0].mean() < 0.03
    odd = [(1, None), (2, ""), (3, "!!! 123"), (4, "漢字 " * 50_000), (4, "漢字 " * 50_000)]
    scores = {r.doc_id: r.score for r in model.score(spark.createDataFrame(odd, "doc_id int, text string")).collect()}
    assert scores[1] == scores[2] < THRESHOLD and all(0 <= s <= 1 for s in scores.values())
    assert model.score(spark.createDataFrame([], "text string")).count() == 0


def test_too_few_labels_give_their_share(spark, tables):
    documents, labels = tables
    assert fit_toxicity(documents.limit(0), labels).base == 0.0
    few = spark.createDataFrame([(0, 1), (1, 0), (2, None)], "doc_id int, toxic int")
    model = fit_toxicity(documents, few)
    assert model.trees is None and model.base == 0.5


def test_rare_toxic_documents_are_learned(spark):
    """One document in 100 is toxic, and most labels have no document; all texts are made up for the test."""
    text = "concat('you ', if(id % 100 = 0, 'horrid grumbleface ', 'pleasant neighbour '), 'number ', id)"
    documents = spark.range(20_000).selectExpr("id AS doc_id", f"{text} AS text")
    documents = documents.union(spark.range(3_000).selectExpr("0L", "'you horrid grumbleface number 0'"))  # copies count once
    labels = spark.range(200_000).selectExpr("id AS doc_id", "int(id < 20000 AND id % 100 = 0) AS toxic")
    model = fit_toxicity(documents, labels, max_documents=500)
    scores = {r.toxic: r for r in model.score(documents).join(labels, "doc_id").groupBy("toxic").agg(F.min("score").alias("least"), F.max("score").alias("most")).collect()}
    assert scores[1].least >= THRESHOLD > scores[0].most


def test_counts_are_handed_on_in_parts(spark, monkeypatch):
    texts = spark.createDataFrame([("fine words",), (None,), ("fine day",)], "text string").coalesce(1)
    whole = {r.entry: r.n for r in toxicity.entry_counts(texts).collect()}
    monkeypatch.setattr(toxicity, "COUNTED_ENTRIES", 1)
    assert {r.entry: r.n for r in toxicity.entry_counts(texts).collect()} == whole and whole["fine"] == 2 and whole[""] == 3
