"""Jobs that read quoted registry fields, against plain Python over the same lines."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from civitas.operators import activity
from civitas.plans import registry_jobs
from civitas.sources.registry import scan_registry_quoted
from helpers import lines_df, quoted_fields, table_rows

FOLDERS = ["sf0.01", "odd"]
ODD_LINES = ["", ",", '"', '""', '"a', 'a"b"', '"a"b",c', '"a,""b""",', 'x,"y,z', '"",""', '"a" ,b', 'a,b,']


def test_odd_lines(spark):
    got = {r.line_no: r.n_fields for r in scan_registry_quoted(lines_df(spark, ODD_LINES)).collect()}
    assert got == {i: len(quoted_fields(line)) for i, line in enumerate(ODD_LINES)}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_every_line_reads_as_character_by_character(spark, data_root, folder):
    want = Counter()
    for line_no, line in table_rows(data_root, folder, "registry_lines", ["line_no", "line"]):
        fields = quoted_fields(line)
        want[line_no, *(fields[i] if i < len(fields) else None for i in (2, 4, 5, 12, 17, 18)), len(fields)] += 1
    got = Counter(tuple(r) for r in registry_jobs.registry_scan_quoted(spark, os.path.join(data_root, folder)).toLocalIterator())
    assert got == want


def in_city(data_root, folder):
    for (line,) in table_rows(data_root, folder, "registry_lines", ["line"]):
        fields = quoted_fields(line)
        if len(fields) > 5 and "San Francisco" in fields[5]:
            yield line, fields


@pytest.mark.parametrize("folder", FOLDERS)
def test_owner_parties(spark, data_root, folder):
    counts, holders = Counter(), defaultdict(set)
    for _, fields in in_city(data_root, folder):
        if fields[2]:
            counts[fields[2]] += 1
            if fields[1]:
                holders[fields[1]].add(fields[2])
    party = {owner: {owner} for owner in counts}
    for owners in holders.values():
        merged = set().union(*(party[o] for o in owners))
        for owner in merged:
            party[owner] = merged
    size = {owner: sum(counts[o] for o in group) for owner, group in party.items()}
    want = {(o, n, min(party[o], key=lambda x: (-counts[x], x)), size[o], size[o] == max(size.values())) for o, n in counts.items()}
    got = registry_jobs.owner_parties(spark, os.path.join(data_root, folder))
    assert got.columns == ["owner", "n_businesses", "main_owner", "party_businesses", "is_top"]
    assert {tuple(r) for r in got.collect()} == want and len(want) == got.count()


def day(text):
    for pattern, form in ((r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"), (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")):
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return dt.datetime.strptime(text, form).date()
            except ValueError:
                return None
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_class_activity_by_year(spark, data_root, folder):
    names = {}
    for _, line in sorted(table_rows(data_root, folder, "class_lookup_lines", ["line_no", "line"])):
        code, *rest = line.split(".")
        names.setdefault(code, rest[0] if rest else None)
    opened, closed = Counter(), Counter()
    for fields in dict(in_city(data_root, folder)).values():
        code = fields[12] if len(fields) > 12 else None
        if code in names and ("1" <= code <= "16" or "2" <= code <= "9") and (start := day(fields[10])):
            opened[code, start.year] += 1
            if (end := day(fields[11])) and end >= start:
                closed[code, end.year] += 1
    years = [y for _, y in [*opened, *closed]]
    want = set()
    for code in {c for c, _ in opened}:
        still = 0
        for year in range(min(years), max(years) + 1):
            still += opened[code, year] - closed[code, year]
            want.add((code, names[code], year, opened[code, year], closed[code, year], still))
    got = registry_jobs.class_activity_by_year(spark, os.path.join(data_root, folder))
    assert {tuple(r) for r in got.collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_unfiled_taxes(spark, data_root, folder):
    last = {}
    for line_no, line in sorted(table_rows(data_root, folder, "registry_lines", ["line_no", "line"])):
        fields = [*quoted_fields(line), *[""] * 12]
        if "San Francisco" in fields[5] and fields[0]:
            last[fields[0]] = fields
    filings = table_rows(data_root, folder, "tax_filings", ["location_id", "tax_year", "tax_paid"])
    filed = {(place, year) for place, year, paid in filings if paid is not None}
    due = Counter()
    for place, fields in last.items():
        if start := day(fields[10]):
            end = day(fields[11])
            for year in {y for _, y, _ in filings if y is not None}:
                if start.year <= year and not (end and start <= end and end.year < year):
                    due[fields[2], year, (place, year) in filed] += 1
    want = {(o, y, due[o, y, True] + due[o, y, False], due[o, y, False]) for o, y, _ in due}
    got = registry_jobs.unfiled_taxes(spark, os.path.join(data_root, folder))
    assert got.columns == ["owner", "tax_year", "n_due", "n_unfiled"]
    assert {tuple(r) for r in got.collect()} == want and want


def made_up_taxes(spark):
    places = [
        (1, "old owner", "a", "01/01/2010", None),  # a later line of the same location counts
        (2, "Ann", "a", "06/30/2016", ""),
        (3, "Ann", "b", "2015-01-01", "2016-01-01"),
        (4, None, "c", "01/01/2017", "01/01/2001"),  # closed before it opened: still open
        (5, "Bob", "d", "no date", None),
        (6, "Bob", "", "01/01/2010", None),
        (7, "Bob", None, "01/01/2010", None),
    ]
    filings = [("a", 2016, 1), ("a", 2016, 2), ("a", 2017, None), ("b", 2015, 0), ("b", 2017, 5), ("c", None, 5), (None, 2017, 5), ("", 2016, 5), ("x", 2015, 5)]
    return (
        spark.createDataFrame(places, "line_no bigint, owner string, location_id string, start string, end string"),
        spark.createDataFrame(filings, "location_id string, tax_year int, tax_paid int"),
    )


def test_unfiled_taxes_with_missing_and_repeated_values(spark):
    places, filings = made_up_taxes(spark)
    want = [("Ann", 2015, 1, 0), ("Ann", 2016, 2, 1), ("Ann", 2017, 1, 1), (None, 2017, 1, 1)]
    for one, other in ((places, filings), (places.union(places), filings.union(filings))):
        assert Counter(tuple(r) for r in activity.unfiled_taxes(one, other).collect()) == Counter(want)
    assert activity.unfiled_taxes(places, filings.limit(0)).count() == activity.unfiled_taxes(places.limit(0), filings).count() == 0


def test_due_years_are_shuffled_only_to_count_them(spark):
    plan = activity.unfiled_taxes(*made_up_taxes(spark))._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert [re.sub(r"#\d+", "", keys) for keys in dealt if "tax_year" in keys] == ["owner, tax_year"]
