"""A content-addressed archive of web records.

Payload bytes are stored once per distinct payload, under their SHA-256 digest; the exact header
block of every record is stored on its own.  Joining the two by digest gives back each original
record byte for byte, and every payload is hashed again when it is read.

Records follow WARC 1.1.  Of records with equal payloads, the one with the smallest id is the
``response`` and the others ``revisit`` it; payloads under ``MIN_REVISIT_BYTES`` are not worth a
reference, so their records are all responses.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
RECORD_END = "\r\n\r\n"
_ID_PREFIX = "urn:x-record:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header_block(record_id: Column, url: Column, size: Column, digest: Column, refers_to: Column, date: str) -> Column:
    """The WARC header and the HTTP header of a record, up to where its payload starts."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(RECORD_END))
    block = F.length(http) + F.when(refers_to.isNull(), size).otherwise(0)
    # White space would break a header line or a URI.
    target = F.regexp_replace(url, r"\s", "%20")
    fields = [
        F.lit("WARC/1.1"),
        F.when(refers_to.isNull(), "WARC-Type: response").otherwise("WARC-Type: revisit"),
        F.concat(F.lit(f"WARC-Record-ID: <{_ID_PREFIX}"), record_id.cast("string"), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), digest),
        F.concat(F.lit(f"WARC-Refers-To: <{_ID_PREFIX}"), refers_to.cast("string"), F.lit(">")),
        F.when(refers_to.isNotNull(), f"WARC-Profile: {_PROFILE}"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block.cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit(RECORD_END), http)


def write_archive(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> None:
    """Archive one record per row of ``pages`` in the new folder ``path``.

    The payload is the text in UTF-8, empty for null.  A null URL leaves out the record's target.
    Rows repeated with the same id become records of the same id.  Other columns are ignored, and
    an empty table makes an empty archive.
    """
    payload = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Copies are reduced within each task before anything is shuffled.
    stored = rows.groupBy("digest").agg(F.min("id").alias("holder"), F.first("payload").alias("payload"))
    stored.withColumn("size", F.length("payload").cast("bigint")).write.parquet(os.path.join(path, "payloads"), compression="zstd")
    holders = pages.sparkSession.read.parquet(os.path.join(path, "payloads")).select("digest", "holder", "size")
    records = rows.select("id", "url", "digest").join(holders, "digest")
    refers_to = F.when((F.col("size") >= MIN_REVISIT_BYTES) & (F.col("id") != F.col("holder")), F.col("holder"))
    header = _header_block(F.col("id"), F.col("url"), F.col("size"), F.col("digest"), refers_to, date)
    records.select("digest", header.alias("header")).write.parquet(os.path.join(path, "records"), compression="zstd")


def _field(name: str, pattern: str) -> Column:
    found = F.regexp_extract("header", rf"\r\n{name}: {pattern}", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive, with its full payload whatever its type.

    Columns: ``record_id``, ``record_type``, ``refers_to``, ``url``, ``payload_digest``,
    ``payload_bytes``, ``header`` (the exact header block) and ``payload``.  A payload that does
    not match its digest is an error.  Columns that are not selected are not shuffled.
    """
    actual = F.sha2("payload", 256)
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    payloads = spark.read.parquet(os.path.join(path, "payloads")).select(
        F.when(actual == F.col("digest"), actual).otherwise(damaged.cast("string")).alias("digest"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        "payload",
    )
    records = spark.read.parquet(os.path.join(path, "records"))
    return records.join(payloads, "digest").select(
        _field("WARC-Record-ID", rf"<{_ID_PREFIX}(-?\d+)>").cast("bigint").alias("record_id"),
        _field("WARC-Type", r"(\w+)").alias("record_type"),
        _field("WARC-Refers-To", rf"<{_ID_PREFIX}(-?\d+)>").cast("bigint").alias("refers_to"),
        _field("WARC-Target-URI", r"([^\r]*)").alias("url"),
        F.col("digest").alias("payload_digest"),
        "payload_bytes",
        "header",
        "payload",
    )


def export_warc_files(records: DataFrame, path: str) -> None:
    """Write records as read by ``read_archive`` to gzipped WARC files in the new folder ``path``.

    Revisit records go out as they are defined, with a header and no payload.
    """
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    whole = F.concat(F.col("header").cast("binary"), body).cast("string")
    records.select(whole.alias("value")).write.text(path, compression="gzip", lineSep=RECORD_END)
