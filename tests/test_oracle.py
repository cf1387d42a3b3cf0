"""Every query with a DuckDB statement returns exactly the statement's rows."""

import os

import pytest

import oracle
from civitas.plans.sql import oracle_queries

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    spark_cols, oracle_cols, extra, missing = oracle.compare(spark, data_dir, name)
    assert spark_cols == list(oracle_cols)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
