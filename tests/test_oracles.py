"""Every query with an expected-result statement returns exactly the rows DuckDB computes."""

from __future__ import annotations

import os

import pytest

from marquee.plans import queries
from marquee.plans.expected_sql import ORACLES
from tests.compare import assert_same_rows, duckdb_over

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_expected_rows(spark, folder, name):
    df = getattr(queries, name)(spark, folder)
    n = assert_same_rows(df, duckdb_over(folder), ORACLES[name])
    if not folder.endswith("odd"):
        assert n > 0
