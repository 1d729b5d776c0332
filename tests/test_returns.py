"""Matching cancellations with purchases against a plain search, however the lines are split."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, returns
from tillroll.schema import RAW_SCHEMA


def invented_lines(seed: int, n: int) -> list[tuple]:
    """Purchases and cancellations of few products, most of them by one customer."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        back = rng.random() < 0.4
        day = f"2024-0{rng.randint(1, 9)}-{rng.randint(1, 28):02} 10:00:00"
        customer = rng.choice([7.0, 7.0, 7.0, 8.0, None, float("nan")])
        units = rng.choice([1, 2, 3, 8, 40]) * (-1 if back else 1)
        rows.append((f"{'C' if back else ''}{i}", rng.choice(["A", "A", "a", None]), None, units, rng.choice([day, day, day, ""]), 2.5, customer, "x"))
    return rows


@pytest.mark.parametrize("partitions", ["1", "3", "40"])
def test_matches_equal_a_plain_search(spark, scratch, partitions):
    raw = spark.createDataFrame(invented_lines(int(partitions), 400), RAW_SCHEMA)
    clean, cancelled = cleaning.clean_sales(raw), returns.cancellation_lines(raw)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        matched = returns.match_cancellations(clean, cancelled, scratch).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    bought = clean.collect()
    assert len(matched) == cancelled.count()
    for line in matched:
        fits = [
            (p.invoice_date, p.quantity, p.invoice_no)
            for p in bought
            if None not in (line.customer_id, line.stock_code, line.invoice_date, p.invoice_date)
            and (p.customer_id, p.stock_code) == (line.customer_id, line.stock_code)
            and p.invoice_date <= line.invoice_date
            and p.quantity >= -line.quantity
        ]
        found = line.purchase and (line.purchase.invoice_date, line.purchase.quantity, line.purchase.invoice_no)
        assert found == max(fits, default=None), line


def test_returns_without_purchases_lower_nothing(spark, scratch):
    raw = spark.createDataFrame([("C1", "A", None, -2, "2024-01-02 00:00:00", 1.5, 7.0, None)], RAW_SCHEMA)
    summary = returns.cancellation_summary(returns.cancellation_lines(raw.union(raw)))
    assert [tuple(map(str, r)) for r in summary.collect()] == [("None", "2024", "1", "1", "2", "3.00")]
    clean = cleaning.clean_sales(raw)
    matched = returns.match_cancellations(clean, returns.cancellation_lines(raw), scratch)
    assert matched.where(F.col("purchase").isNull()).count() == 1
    assert returns.net_monthly_revenue(clean, matched).count() == 0
