"""Column expressions: exact half-away-from-zero ratios, date parsing, id typing, totals."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tillroll.functions.columns import customer_id_as_int, line_total, parse_invoice_date, rounded_ratio


def _expected(num: Decimal, den: int, scale: int, multiplier: int = 1) -> Decimal | None:
    """multiplier * num / den rounded half away from zero, by Python's decimal module."""
    if den == 0:
        return None
    from decimal import localcontext

    with localcontext() as ctx:
        ctx.prec = 80
        q = Decimal(multiplier) * num / Decimal(den)
        return q.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def test_rounded_ratio_matches_decimal_half_up(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        cents = rng.choice([rng.randint(-10**6, 10**6), rng.randint(-10**24, 10**24), 2 * rng.randint(0, 999) + 1])
        den = rng.choice([rng.randint(1, 9), rng.randint(1, 10**9), 2, 4, 8, -3, 0])
        rows.append((Decimal(cents).scaleb(-2), den))
    rows += [(Decimal("24.02"), 4), (Decimal("-24.02"), 4), (Decimal("0.05"), 10), (Decimal("-0.05"), 10), (None, 3)]
    df = spark.createDataFrame(rows, "num decimal(28,2), den bigint")
    got = df.select("num", "den", rounded_ratio("num", "den", 2).alias("r")).collect()
    for r in got:
        want = None if r["num"] is None else _expected(r["num"], r["den"], 2)
        assert r["r"] == want, (r["num"], r["den"], r["r"], want)


def test_rounded_ratio_ties_and_percentages(spark):
    df = spark.createDataFrame([(Decimal("6.005") * 4, 4, 13, 4)], "num decimal(28,3), den bigint, u bigint, n bigint")
    row = df.select(
        rounded_ratio(F.col("num").cast("decimal(28,2)"), "den", 2).alias("aov"),
        rounded_ratio("u", "n", 1, numerator_scale=0, result_type="decimal(28,1)").alias("units"),
        rounded_ratio(F.lit(Decimal("1.25")), F.lit(Decimal("8.00")), 2, numerator_scale=2, denominator_scale=2,
                      multiplier=100).alias("pct"),
    ).first()
    assert row["aov"] == Decimal("6.01") and row["units"] == Decimal("3.3") and row["pct"] == Decimal("15.63")


def test_invoice_dates_accept_only_the_documented_form(spark):
    cases = {
        "2024-1-5 8:26:00": "2024-01-05 08:26:00",
        "2024-01-05 08:26:0": "2024-01-05 08:26:00",
        "2024-02-29 23:59:59": "2024-02-29 23:59:59",
        "2024-02-30 10:00:00": None,
        "2023-02-29 10:00:00": None,
        "12/1/2024 8:26": None,
        "2024-01-05": None,
        "2024-01-05T08:26:00": None,
        " 2024-01-05 08:26:00": None,
        "2024-01-05 08:26:00.5": None,
        "2024-1-5 24:00:00": None,
        "n/a": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    for r in df.select("s", parse_invoice_date("s").cast("string").alias("t")).collect():
        assert r["t"] == cases[r["s"]], r["s"]


def test_customer_ids_and_line_totals(spark):
    df = spark.createDataFrame(
        [(1000289.0, 3, 1.005), (-3.9, 4, 0.001), (float("nan"), 1, float("nan")), (3e10, 2**31 - 1, 1e9), (None, None, 2.5)],
        "c double, q int, p double",
    )
    rows = df.select(customer_id_as_int("c").alias("c"), line_total("q", "p").alias("t")).collect()
    assert [r["c"] for r in rows] == [1000289, -3, None, None, None]
    assert [r["t"] for r in rows] == [Decimal("3.02"), Decimal("0.00"), None, None, None]


def test_no_units_cost_nothing_at_any_finite_price(spark):
    prices = [1e17, -1e300, 2.5, float("inf"), float("nan"), None]
    df = spark.createDataFrame([(0, p) for p in prices] + [(1, 1e17)], "q int, p double")
    assert [r.t for r in df.select(line_total("q", "p").alias("t")).collect()] == [0, 0, 0, None, None, None, None]
