"""The corpus pipeline keeps what it should, stage by stage."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_drop_copies(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        docs = spark.read.parquet(f"{path}/documents.parquet")
        columns, sizes = docs.columns, [docs.count()]
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, path)
            assert docs.columns == columns
            sizes.append(docs.count())
        assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]


def test_run_returns_tokens_of_distinct_texts(spark, data_root):
    rows = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert rows.decoded.is_unique and rows.doc_id.is_unique and (rows.n_tokens > 0).all()


def test_rows_without_or_with_repeated_ids(spark):
    """Each text stays once, whatever its rows' ids; the texts are made up for the test."""
    fish, bread = (" ".join(f"{word}{i}" for i in range(60)) for word in ("fish", "bread"))
    rows = [(None, "alone without an id"), (None, fish), (7, bread), (7, bread), (3, bread), (None, bread), (5, "other text"), (5, "same id"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    once = corpus_pipeline.drop_exact_copies(spark, docs, "")
    left = [(None, "alone without an id"), (None, fish), (7, bread), (5, "other text"), (5, "same id"), (None, None)]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(left, key=str)
    near = spark.createDataFrame([*left, (9, fish + " more"), (2, bread + " more"), (2, bread + " more")], docs.schema)
    kept = corpus_pipeline.drop_near_copies(spark, near, "")
    want = [(None, "alone without an id"), (9, fish + " more"), (2, bread + " more"), (5, "other text"), (5, "same id"), (None, None)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)
