"""Hand-checkable lines covering every cleaning rule, and the shape of the plans."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tillroll.operators import approximate, cleaning, metrics, profiling
from tillroll.schema import RAW_SCHEMA

NAN = float("nan")

# Made-up invoice lines, one per rule: a repeat, a price with three decimals, an
# unpadded date, a price that rounds to 0.00, a cancellation, zero quantity, zero and
# NaN prices, an anonymous sale, junk date text with a line break in the description,
# and a null invoice number with padded description.
EDGE_ROWS = [
    ("1001", "A1", "MUG", 2, "2020-12-31 23:59:59", 2.5, 1.0, "Northland"),
    ("1001", "A1", "MUG", 2, "2020-12-31 23:59:59", 2.5, 1.0, "Northland"),
    ("1001", "B2", '7" FRAME, RED', 3, "2020-12-31 23:59:59", 1.005, 1.0, "Northland"),
    ("1002", "A1", "MUG LARGE", 2, "2021-1-1 0:00:00", 2.5, 2.0, "Southland"),
    ("1002", "C3", None, 4, "2021-01-01 00:00:00", 0.001, 2.0, "Southland"),
    ("C1003", "A1", "MUG", -2, "2021-01-02 09:00:00", 2.5, 1.0, "Northland"),
    ("1004", "A1", "MUG", 0, "2021-01-03 09:00:00", 2.5, 1.0, "Northland"),
    ("1004", "A1", "MUG", 1, "2021-01-03 09:00:00", 0.0, 1.0, "Northland"),
    ("1004", "A1", "MUG", 1, "2021-01-03 09:00:00", NAN, 1.0, "Northland"),
    ("1005", "A1", "MUG", 1, "2021-01-04 09:00:00", 2.5, None, "Northland"),
    ("1006", "D4", "two\nlines", 1, "junk", 10.0, 3.0, None),
    (None, "D4", " pad ", 1, "2021-01-15 12:00:00", 1.0, 3.0, "Northland"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(EDGE_ROWS, RAW_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_sales(raw)


def test_clean_rows_and_totals(clean):
    rows = {(r["invoice_no"], r["stock_code"], r["description"]): r for r in clean.collect()}
    assert len(rows) == 6
    assert rows[("1001", "B2", '7" FRAME, RED')]["line_total"] == Decimal("3.02")
    assert rows[("1002", "C3", None)]["line_total"] == Decimal("0.00")
    assert rows[("1006", "D4", "two\nlines")]["invoice_date"] is None
    assert rows[("1002", "A1", "MUG LARGE")]["month"] == 1
    assert rows[(None, "D4", " pad ")]["customer_id"] == 3


def test_kpis(clean):
    k = metrics.kpi_summary(clean).first()
    assert k["total_revenue"] == Decimal("24.02")
    assert (k["n_orders"], k["n_customers"], k["n_products"]) == (4, 3, 4)
    assert k["avg_order_value"] == Decimal("6.01")  # 6.005 rounds up
    assert k["avg_order_units"] == Decimal("3.3")  # 3.25 rounds up
    assert metrics.code_description_pairs(clean).first().asDict() == {"n_pairs": 6, "n_codes": 4}


def test_breakdowns_keep_null_groups(clean):
    by_month = {(r["year"], r["month"]): r["revenue"] for r in metrics.monthly_revenue(clean).collect()}
    assert by_month == {(None, None): Decimal("10.00"), (2020, 12): Decimal("8.02"), (2021, 1): Decimal("6.00")}
    by_country = {r["country"]: r["revenue"] for r in metrics.revenue_by_country(clean, None).collect()}
    assert by_country == {None: Decimal("10.00"), "Northland": Decimal("9.02"), "Southland": Decimal("5.00")}
    ranks = [r["country"] for r in metrics.revenue_by_country(clean, 10).orderBy("rank").collect()]
    assert ranks == [None, "Northland", "Southland"]


def test_ranking_ties_break_on_keys(clean):
    top = metrics.top_products_by_revenue(clean, 2).orderBy("rank").collect()
    assert [(r["stock_code"], r["description"]) for r in top] == [("D4", "two\nlines"), ("A1", "MUG")]


def test_rejected_reasons(raw):
    reasons = sorted(r["reason"] for r in cleaning.rejected_lines(raw).collect())
    assert reasons == ["bad_price", "bad_price", "bad_quantity", "bad_quantity", "duplicate", "no_customer"]


def test_funnel_and_profile(raw):
    f = cleaning.cleaning_funnel(raw).first().asDict()
    assert f == {"raw_rows": 12, "after_customer": 11, "after_quantity": 9, "after_price": 7, "clean_rows": 6}
    nulls = profiling.null_counts(raw).first().asDict()
    assert nulls["customer_id"] == 1 and nulls["unit_price"] == 0 and nulls["invoice_no"] == 1


def test_empty_input(spark):
    empty = cleaning.clean_sales(spark.createDataFrame([], RAW_SCHEMA))
    k = metrics.kpi_summary(empty).first()
    assert (k["n_orders"], k["n_customers"], k["n_products"]) == (0, 0, 0)
    assert k["total_revenue"] is None and k["avg_order_value"] is None and k["avg_order_units"] is None
    assert approximate.approx_order_value_quantiles(empty).count() == 0
    assert approximate.approx_distinct_counts(empty).first().asDict() == {"n_orders": 0, "n_customers": 0, "n_products": 0}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_run_as_top_k_without_python(clean):
    plan = _plan(metrics.top_customers(clean, 10))
    assert "TakeOrderedAndProject" in plan
    for df in (metrics.kpi_summary(clean), metrics.country_kpis(clean), cleaning.rejected_lines(clean.limit(0))):
        p = _plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_share_plans_its_total_once(clean):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        metrics.country_revenue_share(clean).explain("formatted")
    assert out.getvalue().count("Subquery:") == 1


def test_full_ranking_matches_a_single_window(spark, sf_small):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tillroll.operators.ranking import ranking_order, top_ranked
    from tillroll.plans import catalog

    per_code = catalog.clean_lines(spark, sf_small).groupBy("stock_code").agg(metrics.units().alias("units"))
    spread = per_code.repartition(5)
    ranked = top_ranked(spread, "units", ["stock_code"], None)
    order = ranking_order("units", ["stock_code"])
    expected = per_code.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    got = {(r["stock_code"], r["rank"]) for r in ranked.collect()}
    assert got == {(r["stock_code"], r["rank"]) for r in expected.collect()}
    assert sorted(r for _, r in got) == list(range(1, len(got) + 1))


def test_duplicate_copies_are_regenerated_in_chunks(spark):
    # Made-up lines: one line repeated ten times, another twice, one once.
    rows = [("1", "A", "X", 1, "2024-01-01 00:00:00", 1.0, 7.0, "Y")] * 10
    rows += [("2", "B", None, 2, None, 2.0, 8.0, None)] * 2 + [("3", "C", "Z", 1, "bad", 3.0, 9.0, "Y")]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    out = cleaning.rejected_lines(raw, copy_chunk=3)
    dups = sorted((r["invoice_no"], r["reason"]) for r in out.collect())
    assert dups == [("1", "duplicate")] * 9 + [("2", "duplicate")]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
