"""Text exports read by path, and text reports written for people."""

import glob
import os
import re
import tempfile

from civitas.plans import registry_jobs
from civitas.session import result_path
from civitas.sources.text_files import read_text_lines


def test_positions_follow_files_and_lines(spark):
    folder = tempfile.mkdtemp(prefix="civitas-text-test-")
    contents = {"a.txt": "one\n\n  two\t\r\nthree\rfour", "b.txt": "", "c.txt": "\n", "d.txt": "é,\"x\"\nlast\n"}
    contents["e.txt"] = "".join(f"line {i}\n" for i in range(30_000))
    for name, text in contents.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
            f.write(text)
    want = ["one", "", "  two\t", "three", "four", "", 'é,"x"', "last", *(f"line {i}" for i in range(30_000))]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # many blocks per file
    try:
        rows = read_text_lines(spark, folder)
        assert [(r.line_no, r.line) for r in rows.orderBy("line_no").collect()] == list(enumerate(want, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert read_text_lines(spark, os.path.join(folder, "d.txt")).count() == 2


def test_lines_keep_their_numbers_when_files_are_split_anew(spark):
    folder = tempfile.mkdtemp(prefix="civitas-text-test-")
    spark.range(30_000).selectExpr("concat('line ', id)").coalesce(1).write.mode("append").text(folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    seen = []
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        lines = read_text_lines(spark, folder)
        for size in ("20000", "70000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            seen.append({r.line: r.line_no for r in lines.select("line_no", "line").collect()})
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert seen == [{f"line {i}": i + 1 for i in range(30_000)}] * 3


def test_lines_are_counted_once(spark):
    folder = tempfile.mkdtemp(prefix="civitas-text-test-")
    for name, text in (("a.txt", "one\n\none\n"), ("b.txt", "two")):
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    lines = read_text_lines(spark, folder)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("ReadSchema: struct<[^>]*place:bigint", plan)) == 1  # no second scan of all lines to count them
    assert sorted(map(tuple, lines.collect())) == [(1, "one"), (2, ""), (3, "one"), (4, "two")]


def test_empty_files_have_no_lines(spark):
    folder = tempfile.mkdtemp(prefix="civitas-text-test-")
    open(os.path.join(folder, "a.txt"), "w").close()
    assert read_text_lines(spark, folder).collect() == []


def report(spark, data_dir, name):
    folder = result_path(spark, data_dir, "reports", name).removeprefix("file:")
    return [line.rstrip("\n") for part in sorted(glob.glob(f"{folder}/part-*")) for line in open(part, encoding="utf-8")]


def test_owner_and_street_reports_are_ordered_and_replaced(spark, sf001):
    for name, job, key, top in (
        ("top_owner_report", registry_jobs.top_owner_report, "owner", "most businesses, owner: "),
        ("top_street_report", registry_jobs.top_street_report, "street", "center of trade, street: "),
    ):
        for _ in range(2):  # the second run replaces the first report
            rows = sorted(job(spark, sf001).collect(), key=lambda r: (r.n_businesses, r[0]))
        want = [f"{key}: {r[0]}, businesses: {r.n_businesses}" for r in rows]
        want += [f"{top}{r[0]}, businesses: {r.n_businesses}" for r in rows if r.is_top]
        assert report(spark, sf001, name) == want
