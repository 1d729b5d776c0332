"""Approximate aggregates for dashboards over very large line tables.

Distinct counts use Apache DataSketches HyperLogLog sketches (``hll_sketch_agg``), kept
as one binary value per group, merged map-side and a few tens of kilobytes whatever the
data size. (``approx_count_distinct`` at this accuracy would spread its registers over
thousands of aggregation-buffer fields, which makes generated code too large.) Quantiles use Spark's
Greenwald-Khanna summaries (``percentile_approx``). A null key is one more value, as in
the exact counts, and is added exactly rather than estimated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.metrics import invoice_totals, units

# log2 of the number of sketch buckets. 16 gives a relative standard error of about
# 0.4%, which keeps estimates well inside 2% of the exact values (about five standard
# errors); small cardinalities are counted exactly.
DEFAULT_LG_K = 16
DEFAULT_QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy; the rank error is at most 1/accuracy of the row count.
DEFAULT_ACCURACY = 10000


def approx_distinct(col: str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct values of ``col``.

    A null and an empty text, which the sketch skips, count as one value each.
    """
    has_null = F.max(F.col(col).isNull().cast("int")) + F.coalesce(
        F.max((F.col(col).cast("string") == "").cast("int")), F.lit(0)
    )
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0))
    return (estimate + F.coalesce(has_null, F.lit(0))).cast("bigint")


def approx_distinct_counts(clean: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct orders, customers and products, as one row."""
    return clean.agg(
        approx_distinct("invoice_no", lg_k).alias("n_orders"),
        approx_distinct("customer_id", lg_k).alias("n_customers"),
        approx_distinct("stock_code", lg_k).alias("n_products"),
    )


def approx_monthly_customers(clean: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct customers per calendar month (unparsed dates: null month)."""
    return clean.groupBy("year", "month").agg(approx_distinct("customer_id", lg_k).alias("n_customers"))


def approx_order_value_quantiles(
    clean: DataFrame,
    quantiles: Sequence[float] = DEFAULT_QUANTILES,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of order value (revenue per invoice), one row per quantile."""
    qs = [float(q) for q in quantiles]
    values = invoice_totals(clean).select(F.col("revenue").cast("double").alias("v"))
    summary = values.agg(F.percentile_approx("v", F.array(*[F.lit(q) for q in qs]), accuracy).alias("vs"))
    return summary.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("vs").alias("v")))
    ).select(F.col("col.q").alias("quantile"), F.col("col.v").alias("order_value"))


def frequent_products(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Stock codes carrying at least ``share`` of all units sold, with their units.

    The per-code sums are exact: one grouped aggregation combined map-side, whose output
    has one row per code. The threshold compares against the total of those sums,
    evaluated once as a scalar subquery.
    """
    per_code = clean.groupBy("stock_code").agg(units().alias("units"))
    total = per_code.agg(F.sum("units")).scalar()
    return per_code.where(F.col("units") >= F.lit(share) * total)
