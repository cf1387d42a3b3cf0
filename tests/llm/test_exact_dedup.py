"""Exact deduplication and its persistent digest index."""

import hashlib

from civitas.llm.exact_dedup import DigestIndex, deduplicate
from civitas.session import fresh_work_path

SCHEMA = "doc_id bigint, text string, digest string, kept int"


def decide(spark, rows, index=None):
    index = index or DigestIndex(spark, fresh_work_path(spark, "tests", "digests"), buckets=4)
    frame = spark.createDataFrame([(i, t, "clash", 7) for i, t in rows], SCHEMA)
    return {r.doc_id: r for r in deduplicate(frame, index).collect()}


def test_largest_id_of_equal_texts_stays(spark):
    got = decide(spark, [(1, "a"), (5, "a"), (3, "a"), (2, "A"), (4, None), (6, ""), (7, "a ")])
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {
        1: (5, 3, False),
        3: (5, 3, False),
        5: (5, 3, True),
        2: (2, 1, True),
        4: (6, 2, False),
        6: (6, 2, True),
        7: (7, 1, True),
    }
    assert got[4].text_sha256 == hashlib.sha256(b"").hexdigest()


def test_index_outlives_a_batch_and_a_repeated_batch_changes_nothing(spark):
    path = fresh_work_path(spark, "tests", "digests")
    index = DigestIndex(spark, path, buckets=4)
    first = decide(spark, [(1, "a"), (2, "b")], index)
    later = decide(spark, [(9, "a"), (10, "c")], DigestIndex(spark, path, buckets=4))
    assert (later[9].keep_id, later[9].kept, later[10].kept) == (1, False, True)
    assert decide(spark, [(1, "a"), (2, "b")], index) == first
    assert index.read().count() == 3


def test_index_side_of_the_anti_join_is_not_shuffled(spark):
    index = DigestIndex(spark, fresh_work_path(spark, "tests", "digests"), buckets=4)
    decide(spark, [(i, str(i)) for i in range(50)], index)
    new = spark.range(10).selectExpr("CAST(id AS string) AS digest")
    plan = new.hint("merge").join(index.read().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1


def test_empty_table(spark):
    assert decide(spark, []) == {}


def test_large_and_small_groups_equal_plain_grouping(spark):
    texts = {i: "copied" if i % 3 == 0 else f"text {i // 2}" for i in range(6000)} | {6000: "x" * 3_000_000}
    got = decide(spark, list(texts.items()))
    groups = {}
    for i, text in texts.items():
        groups.setdefault(text, []).append(i)
    expected = {i: (max(group), len(group), i == max(group), hashlib.sha256(text.encode()).hexdigest()) for text, group in groups.items() for i in group}
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in got.items()} == expected
