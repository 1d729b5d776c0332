"""Comparing customers by when, how often and for how much they buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import rounded_ratio
from tillroll.operators.ranking import number_sorted_rows
from tillroll.plans.workspace import checkpoint_root
from tillroll.schema import SHARE_TYPE

LEVELS = 5


def _level(values: DataFrame, measure: str, n: int, levels: int) -> Column:
    """1 to ``levels``: 1 plus the whole part of ``levels`` times the share of smaller values.

    That share passes j / ``levels`` where the value exceeds the one at place j * n / ``levels``
    of all sorted values. So the few values at these places decide, and equal values never
    part. Nulls come first.
    """
    places = [-(-j * n // levels) for j in range(1, levels)]
    ranked = number_sorted_rows(values.select(measure), [F.col(measure).asc_nulls_first()])
    bounds = {r["rank"]: r[measure] for r in ranked.where(F.col("rank").isin(places)).collect()}
    level = F.lit(1)
    for place in places:
        bound = bounds[place]
        above = F.col(measure).isNotNull() if bound is None else F.coalesce(F.col(measure) > F.lit(bound), F.lit(False))
        level += above.cast("int")
    return level


def customer_value_scores(order_stats: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Rate the last purchase, orders and revenue of each customer against all others.

    ``order_stats`` is the result of ``metrics.customer_order_stats``. Scores run from 1, the
    lowest, to ``levels``; equal values have equal scores.
    """
    checkpoint_root(order_stats.sparkSession)
    stats = order_stats.select("customer_id", "last_purchase", "n_orders", "revenue").checkpoint()
    n = stats.count()
    scores = {"last_purchase": "recency_score", "n_orders": "frequency_score", "revenue": "revenue_score"}
    if not n:
        return stats.withColumns({score: F.lit(1) for score in scores.values()})
    return stats.withColumns({score: _level(stats, measure, n, levels) for measure, score in scores.items()})


def customer_retention(clean: DataFrame) -> DataFrame:
    """How many customers of each first month buy again so many months later.

    ``retained_pct`` is their share of all customers with that first month. Lines without a
    date do not count; lines without a customer are one customer. Each customer has at most
    one row for each month by the time rows are compared.
    """
    month = (F.year("invoice_date") * 12 + F.month("invoice_date") - 1).alias("month")
    active = clean.where("invoice_date is not null").select("customer_id", month).distinct()
    first = active.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    counts = first.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count("*").alias("n_customers"))
    of_all = F.max("n_customers").over(Window.partitionBy("first"))
    return counts.withColumn("all", of_all).select(
        F.floor(F.col("first") / 12).cast("int").alias("first_year"),
        (F.col("first") % 12 + 1).alias("first_month"),
        "months_later",
        "n_customers",
        rounded_ratio("n_customers", "all", 2, numerator_scale=0, multiplier=100).cast(SHARE_TYPE).alias("retained_pct"),
    )
