"""Small table builders for edge tests."""

from __future__ import annotations


def registry_line(owner="Acme", street="1 Main St", city="San Francisco", code="7", lat="37.70", lon="-122.48", extra=()):
    """A 20-field registry line with the given values at their positions."""
    f = [""] * 20
    f[0], f[1], f[2], f[3], f[4], f[5] = "loc", "acct", owner, "Trade", street, city
    f[12], f[17], f[18], f[19] = code, lat, lon, "3"
    return ",".join(f + list(extra))


def lines_df(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no bigint, line string")


def lookup_df(spark, rows):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(rows)], "line_no bigint, line string")


def corpus_df(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no bigint, line string")


def quoted_fields(line):
    """The fields of a registry line where quotes protect commas, read character by character."""
    fields, at = [], 0
    while True:
        if line[at : at + 1] == '"':
            end = at + 1
            while end < len(line) and not (line[end] == '"' and line[end + 1 : end + 2] in ("", ",")):
                end += 1
            fields.append(line[at + 1 : end].replace('""', '"'))
            at = end + 1
        else:
            end = line.find(",", at)
            end = len(line) if end < 0 else end
            fields.append(line[at:end])
            at = end
        if at >= len(line):
            return fields
        at += 1
        if at == len(line):
            return [*fields, ""]


def table_rows(data_root, folder, table, columns):
    """Rows of a stored table as tuples, read without Spark."""
    import pyarrow.parquet as pq

    read = pq.read_table(f"{data_root}/{folder}/{table}.parquet", columns=columns).to_pydict()
    return list(zip(*read.values(), strict=True))
