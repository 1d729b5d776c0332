"""Every exactly defined report equals its DuckDB statement."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tillroll.plans import catalog
from tillroll.plans.catalog_sql import REPORT_SQL

SPARK_ONLY_JOBS: set[str] = set()
NAMES = sorted(n for n in REPORT_SQL if n not in SPARK_ONLY_JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_small(spark, sf_small, name):
    assert_same(getattr(catalog, name)(spark, sf_small), REPORT_SQL[name], sf_small)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_odd(spark, odd_tables, name):
    assert_same(getattr(catalog, name)(spark, odd_tables), REPORT_SQL[name], odd_tables)
