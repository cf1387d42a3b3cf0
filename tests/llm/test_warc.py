"""The web archive: exact round trip of payloads and records, and exported WARC files."""

import glob
import gzip
import hashlib

import pytest

from civitas.llm.warc import export_warc_files, read_archive, write_archive
from civitas.session import fresh_work_path

LONG = "<p>é\r\n\r\n</p>" * 20
ROWS = [(7, "http://a/1", LONG), (3, "http://a/2?x y", LONG), (9, None, LONG), (1, "http://b", "short"), (2, "http://b", "short"), (4, "u", None), (5, "u", "")]


def archive(spark, rows):
    path = fresh_work_path(spark, "tests", "archive")
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "page_id bigint, url string, html string, digest string")
    write_archive(frame, path, "2026-01-01T00:00:00Z")
    return path


def test_round_trip(spark):
    path = archive(spark, ROWS)
    got = {r.record_id: r for r in read_archive(spark, path).collect()}
    assert {i: bytes(r.payload) for i, r in got.items()} == {i: (t or "").encode() for i, _, t in ROWS}
    assert all(r.payload_digest == hashlib.sha256(r.payload).hexdigest() and r.payload_bytes == len(r.payload) for r in got.values())
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.record_type == "revisit"} == {7: ("revisit", 3), 9: ("revisit", 3)}
    assert got[7].url == "http://a/1" and got[3].url == "http://a/2?x%20y" and got[9].url is None
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_exported_files_hold_every_record(spark):
    path = fresh_work_path(spark, "tests", "warc")
    export_warc_files(read_archive(spark, archive(spark, ROWS)), path)
    found = {}
    for name in glob.glob(f"{path.removeprefix('file:')}/part-*"):
        with gzip.open(name) as f:
            data = f.read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            size = int(fields["Content-Length"])
            assert head.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
            found[fields["WARC-Record-ID"]] = (fields["WARC-Type"], rest[:size].partition(b"\r\n\r\n")[2])
            data = rest[size + 4 :]
    assert len(found) == len(ROWS)
    assert found["<urn:x-record:3>"] == ("response", LONG.encode()) and found["<urn:x-record:7>"] == ("revisit", b"")


def test_damaged_payload_is_an_error(spark):
    path = archive(spark, ROWS)
    from pyspark.sql import functions as F

    broken = fresh_work_path(spark, "tests", "broken")
    spark.read.parquet(f"{path}/records").write.parquet(f"{broken}/records")
    spark.read.parquet(f"{path}/payloads").withColumn("payload", F.lit(b"other")).write.parquet(f"{broken}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, broken).select("payload_digest").collect()


def test_empty_table(spark):
    assert read_archive(spark, archive(spark, [])).count() == 0
