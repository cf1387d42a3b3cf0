"""Stores that take in lines load by load: repeated and reordered loads, removals and what a search reads."""

import os
import tempfile

from pyspark.sql import functions as F

from civitas.operators.registry_store import COUNTED, RegistryStore
from civitas.operators.search_index import SearchIndex
from helpers import corpus_df, lines_df, registry_line


def new_path():
    return os.path.join(tempfile.mkdtemp(prefix="civitas-store-test-"), "store")


def test_registry_loads_keep_ids_and_add_up(spark):
    lines = lines_df(spark, [registry_line(owner=o, street=s) for o, s in ("bx", "ay", "bx", "cx", "dy", "ax")] + ["", "short,line"])
    path = new_path()
    store = RegistryStore(spark, path)
    assert store.load(lines.where("line_no IN (2, 3, 6)"), 1) == 3
    before = {tuple(r) for r in store.owners().collect()}
    assert before == {("b", 1, 1, 1), ("c", 2, 1, 1)}
    version = store.store.version
    assert store.load(lines.where("line_no IN (2, 3)"), 2) == 0 and store.store.version == version
    store = RegistryStore(spark, path)  # a later session goes on with the same store
    assert store.load(lines, 3) == 5 and store.load(lines, 4) == 0
    assert {tuple(r) for r in store.owners().collect()} == {("b", 1, 1, 2), ("c", 2, 1, 1), ("a", 3, 3, 2), ("d", 4, 3, 1)}
    assert {tuple(r) for r in store.counts("street").collect()} == {("x", 4), ("y", 2)}
    assert store.store.read("lines").count() == 8 and set(COUNTED) == {"owner", "street", "class_code"}


def answers(index, spark):
    words = spark.createDataFrame([(1, "Fish"), (2, "bread"), (3, None), (4, "")], "term_id int, keyword string")
    return {(r.term_id, r.line_no, r.doc_id, round(r.score, 9)) for r in index.matches(words).collect()}


def test_index_does_not_depend_on_loads_or_order(spark):
    lines = corpus_df(spark, ["a\ts\tfish fish bread", "b\ts\tFish", "c\ts\tsoup  soup", "a\ts\tbread", "d\ts", "e\ts\tbread fish"])
    gone = spark.createDataFrame([(1, "b"), (2, None), (3, "nobody")], "request_id int, doc_id string")
    whole, path = SearchIndex(spark, new_path()), new_path()
    whole.add(lines)
    whole.remove(gone)
    want = answers(whole, spark)
    assert {r[:3] for r in want} == {(1, 1, "a"), (1, 6, "e"), (2, 1, "a"), (2, 4, "a"), (2, 6, "e"), (4, 3, "c")}
    parts = SearchIndex(spark, path)
    parts.remove(gone)
    for chosen in ("line_no > 3", "line_no = 2", "line_no < 4"):
        parts.add(lines.where(chosen))
    version = parts.store.version
    parts.add(lines)
    parts.remove(gone)
    assert parts.store.version == version and answers(parts, spark) == want
    whole.compact()
    assert answers(whole, spark) == want and whole.store.read("occurrences").where("doc_id = 'b'").count() == 0


def test_search_reads_its_terms_buckets_only(spark, sf001):
    index = SearchIndex(spark, new_path(), buckets=8)
    index.add(spark.read.parquet(os.path.join(sf001, "corpus_lines.parquet")))
    held = index.store.read("occurrences")
    one = held.where(index._bucket(F.lit("the")) == F.col("bucket"))
    assert "PartitionFilters: [isnotnull(bucket" in one._jdf.queryExecution().executedPlan().toString()
