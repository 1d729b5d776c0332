"""One very large order, and scores of customers with equal values."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators import baskets, customers


def test_one_order_with_every_product_adds_few_pairs(spark):
    """Only products that many orders hold are paired, so rare ones cost nothing."""
    small = [(str(i), code) for i in range(150) for code in "AB"]
    lines = spark.createDataFrame([*small, (None, "A"), (None, None)], "invoice_no string, stock_code string")
    huge = spark.range(100_000).select(F.lit("huge").alias("invoice_no"), F.concat(F.lit("p"), "id").alias("stock_code"))
    found = baskets.products_bought_together(lines.union(huge).union(lines)).collect()
    assert sorted((r.stock_code, r.other_code, r.n_orders) for r in found) == [("A", "B", 150), ("B", "A", 150)]
    assert found[0].lift == found[1].lift
    assert {r.stock_code: r.confidence for r in found} == {"A": 150 / 151, "B": 1.0}


def test_scores_follow_the_share_of_smaller_values(spark):
    for values in ([None, 1, 1, 1, 2, 3, 3, 9], [4] * 7, [None], [None, None, 5], list(range(23)), []):
        rows = [(i, None, v, None) for i, v in enumerate(values)]
        stats = spark.createDataFrame(rows, "customer_id int, last_purchase timestamp_ntz, n_orders long, revenue decimal(28,2)")
        got = {r.customer_id: (r.recency_score, r.frequency_score) for r in customers.customer_value_scores(stats).collect()}
        keys = [-1 if v is None else v for v in values]
        assert got == {i: (1, 1 + 5 * sum(o < k for o in keys) // len(keys)) for i, k in enumerate(keys)}
