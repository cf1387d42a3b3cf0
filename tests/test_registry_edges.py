"""Field positions, the city and class filters, ties and ordering on hand-built lines."""

from pyspark.sql import functions as F

from civitas.operators import ranking
from civitas.operators import registry as reg
from civitas.sources.lookup import scan_class_lookup
from civitas.sources.registry import scan_registry, scan_registry_quoted
from helpers import lines_df, lookup_df, registry_line


def test_scan_keeps_short_empty_and_header_lines(spark):
    lines = lines_df(spark, ["owner_name,x", "", "a,b,c", registry_line(), registry_line(extra=("x", "y"))])
    rows = {r.line_no: r for r in scan_registry(lines).collect()}
    assert rows[1].n_fields == 1 and rows[1].owner is None
    assert rows[2].owner == "c" and rows[2].street is None
    assert rows[3].n_fields == 20 and rows[3].lon_raw == "-122.48"
    assert rows[4].n_fields == 22


def test_quoted_comma_shifts_fields_by_default(spark):
    line = registry_line(owner='"Name, Inc"')
    plain = scan_registry(lines_df(spark, [line])).first()
    assert plain.owner == '"Name' and plain.street == "Trade" and plain.n_fields == 21


def test_quoted_scan_keeps_fields_in_place(spark):
    lines = [
        registry_line(owner='"Name, Inc"', lon='-122.4"'),
        registry_line(owner='"Say ""hi"" now, Co"'),
        'a,b,"open, never closed',
        ",",
        "",
    ]
    rows = {r.line_no: r for r in scan_registry_quoted(lines_df(spark, lines)).collect()}
    assert rows[0].owner == "Name, Inc" and rows[0].street == "1 Main St" and rows[0].n_fields == 20
    assert rows[0].lon_raw == '-122.4"'
    assert rows[1].owner == 'Say "hi" now, Co'
    assert rows[2].owner == "open, never closed" and rows[2].n_fields == 3
    assert rows[3].n_fields == 2 and rows[4].n_fields == 1


def test_lookup_keeps_leading_space_and_drops_after_second_dot(spark):
    lk = scan_class_lookup(lookup_df(spark, ["16. Misc. Nonprofit Parking", "3. Lodging, Rooms", "nodot"]))
    rows = {r.class_code: r.class_name for r in lk.collect()}
    assert rows == {"16": " Misc", "3": " Lodging, Rooms", "nodot": None}


def test_city_and_class_filters_compare_text(spark):
    codes = ["1", "16", "100", "2x", "14", "9", "0", "07", "17", "90", " 8", "n.a.", ""]
    lines = [registry_line(code=c) for c in codes]
    lines += [registry_line(code="7", city="South San Francisco"), registry_line(code="7", city="SAN FRANCISCO")]
    counts = {r.class_code: r.n_businesses for r in reg.class_counts(scan_registry(lines_df(spark, lines))).collect()}
    assert counts == {"1": 1, "16": 1, "100": 1, "2x": 1, "14": 1, "9": 1, "7": 1}


def test_labeled_counts_drop_codes_missing_from_lookup(spark):
    lines = lines_df(spark, [registry_line(code="14"), registry_line(code="7"), registry_line(code="7")])
    lookup = scan_class_lookup(lookup_df(spark, ["7. General", "13. Bulk"]))
    rows = reg.class_counts_labeled(scan_registry(lines), lookup).collect()
    assert [(r.class_code, r.class_name, r.n_businesses) for r in rows] == [("7", " General", 2)]


def test_all_tied_owners_are_returned_once(spark):
    lines = [registry_line(owner=o) for o in ["Acme", "Acme", "Bolt", "Bolt", "bolt", "Core", "Bolt "]]
    top = reg.top_owners(scan_registry(lines_df(spark, lines)))
    assert sorted((r.owner, r.n_businesses) for r in top.collect()) == [("Acme", 2), ("Bolt", 2)]


def test_no_in_city_lines_gives_no_top_rows(spark):
    lines = lines_df(spark, [registry_line(city="Oakland")])
    assert reg.top_streets(scan_registry(lines)).count() == 0
    marked = ranking.mark_ties_for_max(reg.owner_counts(scan_registry(lines)), "n_businesses")
    assert marked.count() == 0


def test_global_positions_match_a_full_sort(spark):
    rows = [(f"o{i % 37}", (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "owner string, n long").dropDuplicates(["owner", "n"])
    order = [F.col("n").asc(), F.col("owner").asc()]
    got = [(r.position, r.owner, r.n) for r in ranking.global_positions(df, order, partitions=5).orderBy("position").collect()]
    expected = sorted((r.n, r.owner) for r in df.collect())
    assert [p for p, _, _ in got] == list(range(1, len(expected) + 1))
    assert [(n, o) for _, o, n in got] == expected


def test_owner_counts_ordered_positions_follow_count_then_owner(spark):
    lines = [registry_line(owner=o) for o in ["b", "a", "a", "c", "c", "c", "d"]]
    rows = reg.owner_counts_ordered(scan_registry(lines_df(spark, lines))).orderBy("position").collect()
    assert [(r.position, r.owner, r.n_businesses) for r in rows] == [(1, "b", 1), (2, "d", 1), (3, "a", 2), (4, "c", 3)]


def test_duplicate_lines_compare_whole_text(spark):
    lines = lines_df(spark, ["x,y", "x,y", "X,y", "x,y "])
    rows = reg.duplicate_lines(lines).collect()
    assert [(r.line, r.n_copies, r.first_line_no) for r in rows] == [("x,y", 2, 0)]


def test_code_listed_twice_in_lookup_keeps_one_name(spark):
    from civitas.sources.lookup import class_names, scan_class_lookup

    # Made-up lookup: code 7 listed twice with different names.
    lookup = scan_class_lookup(lookup_df(spark, ["7. Retail", "7. Apparel", "8. Food"]))
    names = {r.class_code: r.class_name for r in class_names(lookup).collect()}
    assert names == {"7": " Apparel", "8": " Food"}
    counts = reg.class_counts_labeled(scan_registry(lines_df(spark, [registry_line(code="7")] * 2)), lookup).collect()
    assert [(r.class_code, r.class_name, r.n_businesses) for r in counts] == [("7", " Apparel", 2)]
