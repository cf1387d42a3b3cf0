"""Licence notices found in documents."""

import os

import pytest

from civitas.llm.licences import document_licences, fit_licences


@pytest.fixture(scope="module")
def model(spark, data_root):
    return fit_licences(spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")))


def found(spark, model, rows):
    frame = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id int, text string, label string")
    return {r.doc_id: (r.licence, r.licences, r.n_notices) for r in document_licences(frame, model).collect()}


def test_families_and_odd_texts(spark, model):
    story = "The committee met on Tuesday to talk about the new bridge.\n"
    rows = [
        (1, story + "Released under the MIT License.\n" + story),
        (2, "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0"),
        (3, "This work is licensed under the GNU General Public License, version 3.\nReleased under the MIT License."),
        (4, story * 500),
        (5, None),
        (6, "\n\n..."),
        (7, "She got her driving license last year and released a dove in the work yard."),
    ]
    got = found(spark, model, rows)
    assert got[1] == ("mit", ["mit"], 1) and got[2] == ("apache", ["apache"], 1) and got[3] == ("gpl", ["mit", "gpl"], 2)
    assert all(got[i] == ("unknown", [], 0) for i in (4, 5, 6, 7))
    assert found(spark, model, []) == {}


def test_documents_with_known_notices(spark, model, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    rows = documents.join(document_licences(documents, model), "doc_id").select("text", "licence").toPandas()
    for phrase, family in {"GNU General Public": "gpl", "CC BY-NC 4.0": "cc-by-nc", "MIT License": "mit", "Apache License": "apache"}.items():
        assert (rows.licence[rows.text.str.contains(phrase, regex=False)] == family).all()
    plain = ~rows.text.str.contains("icense|Public|CC BY|rights reserved")
    assert (rows.licence[plain] == "unknown").mean() > 0.999


def test_runs_without_python_workers(spark, model):
    plan = document_licences(spark.createDataFrame([(1, "x")], "doc_id int, text string"), model)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
