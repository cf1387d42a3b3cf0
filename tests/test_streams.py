"""Stream jobs restarted from their checkpoint end where the batch jobs end."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from civitas.operators import corpus
from civitas.streaming import common, corpus_stream, registry_stream
from helpers import corpus_df, lines_df, registry_line

# Made-up corpus lines: a repeated id, ids that differ only by a leading zero, a line
# without a tab.
LINES = ["7\ta\tone", "7\tb\ttwo", "07\tc\tthree", "8\td\tfour", "9\te\tfive", "no tab at all"]


@pytest.mark.parametrize("buckets", [1, 4])
def test_removals_out_of_order_across_restarts(spark, buckets):
    root = tempfile.mkdtemp(prefix="civitas-stream-test-")
    incoming, checkpoint, output = (os.path.join(root, p) for p in ("incoming", "checkpoint", "output"))
    lines = corpus_df(spark, LINES)
    t = dt.datetime(2024, 1, 1)
    schema = "request_id bigint, doc_id string, requested_at timestamp"
    halves = [
        # Later requests first; one unknown id and one NULL id.
        [(3, "9", t + dt.timedelta(days=3)), (4, "404", t), (5, None, t)],
        [(1, "7", t), (2, "9", t + dt.timedelta(days=1)), (6, "no tab at all", t)],
    ]
    for half in halves:
        spark.createDataFrame(half, schema).write.mode("append").parquet(incoming)
        query = corpus_stream.start_doc_removals(spark, lines, incoming, checkpoint, output, buckets=buckets, files_per_batch=1)
        query.awaitTermination()
    got = sorted(tuple(r) for r in corpus_stream.current_corpus(spark, output).collect())
    requests = spark.createDataFrame(halves[0] + halves[1], schema)
    want = sorted(tuple(r) for r in corpus.remove_documents(lines, requests).collect())
    assert got == want == [(3, "07\tc\tthree"), (4, "8\td\tfour")]


def test_a_removal_batch_reads_and_rewrites_its_buckets_only(spark):
    root = tempfile.mkdtemp(prefix="civitas-stream-test-")
    incoming, output = os.path.join(root, "incoming"), os.path.join(root, "output")
    lines = corpus_df(spark, [f"{i}\tx\ttext {i}" for i in range(200)])
    spark.createDataFrame([(1, "17", dt.datetime(2024, 1, 1))], "request_id bigint, doc_id string, requested_at timestamp").write.parquet(incoming)
    corpus_stream.start_doc_removals(spark, lines, incoming, os.path.join(root, "checkpoint"), output, buckets=8).awaitTermination()
    versions = {v: os.listdir(os.path.join(output, "corpus", f"version={v}")) for v in (0, 1)}
    assert sum(name.startswith("bucket=") for name in versions[0]) == 8 and sum(name.startswith("bucket=") for name in versions[1]) == 1
    # A version that was begun but never named in the index does not count.
    lines.limit(1).selectExpr("line_no", "line", "'0' AS doc_id", "0 AS bucket").write.partitionBy("bucket").parquet(os.path.join(output, "corpus", "version=2"))
    assert corpus_stream.current_corpus(spark, output).count() == 199


def test_counts_stay_right_across_compactions_and_batch_sizes(spark, monkeypatch):
    monkeypatch.setattr(common.write_updates, "__defaults__", (3,))
    root = tempfile.mkdtemp(prefix="civitas-stream-test-")
    incoming = os.path.join(root, "incoming")
    lines = lines_df(spark, [registry_line(owner=f"Owner {i % 7}") for i in range(70)])
    lines.repartition(8).write.parquet(incoming)
    for name, files in (("one", 1), ("all", None)):
        output, checkpoint = os.path.join(root, name), os.path.join(root, name + "-checkpoint")
        query = registry_stream.start_owner_counts(spark, incoming, checkpoint, output, files_per_batch=files)
        query.awaitTermination()
        assert {tuple(r) for r in registry_stream.current_owner_counts(spark, output).collect()} == {(f"Owner {i}", 10) for i in range(7)}
        assert len(os.listdir(os.path.join(output, "updates"))) >= (8 if files else 1)
    assert {"batch_id=2", "batch_id=5"} <= set(os.listdir(os.path.join(root, "one", "whole")))


def test_lines_are_checked_once_for_both_tables(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="civitas-stream-test-")
    incoming, checkpoint, quarantine, usable = (os.path.join(root, p) for p in ("incoming", "checkpoint", "quarantine", "usable"))
    plans, write = [], registry_stream.write_batch

    def seen(df, output, batch_id):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, output, batch_id)

    monkeypatch.setattr(registry_stream, "write_batch", seen)
    good, far = registry_line(), registry_line(city="Oakland")
    halves = [[(1, good), (2, far), (3, ""), (3, "")], [(4, good), (5, registry_line(lat="3F")), (None, far), (6, None)]]
    for half in halves:
        spark.createDataFrame(half, "line_no bigint, line string").write.mode("append").parquet(incoming)
        registry_stream.start_registry_rejects(spark, incoming, checkpoint, quarantine, usable).awaitTermination()
    # Above the kept lines no plan splits or tests a line again.
    assert len(plans) == 4 and all("InMemoryRelation" in p and "split(" not in p.partition("InMemoryRelation")[0] for p in plans)
    rejects = Counter(map(tuple, registry_stream.current_rejects(spark, quarantine).collect()))
    assert rejects == Counter([(2, "not_in_city", far), (3, "short", ""), (3, "short", ""), (5, "bad_latitude", halves[1][1][1]), (None, "not_in_city", far)])
    passed = common.read_batches(spark, usable, registry_stream.USABLE_SCHEMA).select("line_no", "line")
    assert Counter(map(tuple, passed.collect())) == Counter([(1, good), (4, good), (6, None)])
