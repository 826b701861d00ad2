"""Each report with reference SQL gives the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from pvlens.plans import reports
from pvlens.plans.sql import available, reference_sql
from tests.frames import assert_same_rows, duckdb_over


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, small_dir, odd_dir, name, which):
    tables_dir = small_dir if which == "small" else odd_dir
    got = getattr(reports, name)(spark, tables_dir)
    want = duckdb_over(tables_dir).execute(reference_sql(name)).df()
    assert sorted(want.columns) == sorted(got.columns)
    assert_same_rows(got, want)
