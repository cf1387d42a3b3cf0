"""A table is broadcast only if its rows and its bytes are few."""

from civitas.operators.joins import fits_broadcast


def test_rows_and_bytes_both_count(spark):
    rows = spark.range(100).selectExpr("id", "repeat('x', 1000) AS `long text`")
    assert fits_broadcast(rows)
    assert fits_broadcast(rows, max_rows=100) and not fits_broadcast(rows, max_rows=99)
    assert not fits_broadcast(rows, max_bytes=50_000)
    assert fits_broadcast(rows.limit(0), max_rows=0, max_bytes=0)
