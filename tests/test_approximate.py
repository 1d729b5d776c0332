"""Approximate reports stay within their stated error of a brute-force exact answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators import approximate, metrics
from tillroll.plans import catalog


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def clean(spark, request):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return catalog.clean_lines(spark, folder).cache()


def _within(estimate: int, exact: int, rel: float = 0.02) -> bool:
    return abs(estimate - exact) <= rel * exact


def test_distinct_counts_within_two_percent(clean):
    est = approximate.approx_distinct_counts(clean).first()
    exact = metrics.kpi_summary(clean).first()
    for col in ("n_orders", "n_customers", "n_products"):
        assert _within(est[col], exact[col]), col


def test_monthly_customers_within_two_percent(clean):
    est = {(r["year"], r["month"]): r["n_customers"] for r in approximate.approx_monthly_customers(clean).collect()}
    exact = {(r["year"], r["month"]): r["n_customers"] for r in metrics.monthly_kpis(clean).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert _within(est[k], v), k


def test_order_value_quantiles_rank_error(clean):
    values = sorted(float(r["revenue"]) for r in metrics.invoice_totals(clean).select("revenue").collect())
    n = len(values)
    for row in approximate.approx_order_value_quantiles(clean).collect():
        q, v = row["quantile"], row["order_value"]
        at_most = sum(1 for x in values if x <= v)
        at_least = sum(1 for x in values if x >= v)
        assert at_most >= (q - 0.01) * n and at_least >= (1 - q - 0.01) * n, q


def test_frequent_products_thresholds(clean):
    units = {r["stock_code"]: r["units"] for r in clean.groupBy("stock_code").agg(F.sum("quantity").alias("units")).collect()}
    total = sum(units.values())
    got = {r["stock_code"]: r["units"] for r in approximate.frequent_products(clean).collect()}
    for code, u in units.items():
        if u >= 0.01 * total:
            assert code in got
        if u < 0.005 * total:
            assert code not in got
    for code, u in got.items():
        assert abs(u - units[code]) <= 0.001 * total
