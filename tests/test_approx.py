"""Sketch estimates stay inside their stated error bounds against exact counts."""

import os
from collections import Counter

import pytest

from civitas.plans import registry_jobs, search_jobs
from civitas.sources.corpus import scan_corpus
from civitas.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def _in_city(spark, data_dir):
    return [tuple(r) for r in registry_jobs._in_city(spark, data_dir).select("owner", "street").collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_owners_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = len({owner for owner, _ in _in_city(spark, data_dir)})
    est = registry_jobs.approx_distinct_owners(spark, data_dir).collect()[0].n_owners
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_street_heavy_hitters_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = _in_city(spark, data_dir)
    m = len(rows)
    exact = Counter(street for _, street in rows)
    got = {r.street: r.n_businesses for r in registry_jobs.approx_street_heavy_hitters(spark, data_dir).collect()}
    for street, n in exact.items():
        if n >= 0.005 * m:
            assert street in got
        if n < 0.0025 * m:
            assert street not in got
    for street, est in got.items():
        assert abs(est - exact[street]) <= 0.0025 * m


@pytest.mark.parametrize("folder", FOLDERS)
def test_portfolio_quantile_ranks(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    sizes = sorted(Counter(owner for owner, _ in _in_city(spark, data_dir)).values())
    o = len(sizes)
    got = {r.q: r.size for r in registry_jobs.approx_portfolio_quantiles(spark, data_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 1.0]
    assert got[1.0] == sizes[-1]
    for q in (0.5, 0.9, 0.99):
        # Some rank holding this size must lie within 0.01 * O of q * O.
        ranks = [i + 1 for i, s in enumerate(sizes) if s == got[q]]
        assert ranks and min(abs(r - q * o) for r in ranks) <= 0.01 * o + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_terms_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    docs = scan_corpus(read_table(spark, data_dir, "corpus_lines")).collect()
    exact = len({t for d in docs if d.text is not None for t in d.text.lower().split(" ")})
    est = search_jobs.approx_distinct_terms(spark, data_dir).collect()[0][0]
    assert abs(est - exact) <= 0.05 * exact
