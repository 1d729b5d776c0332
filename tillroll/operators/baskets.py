"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.workspace import checkpoint_root


def products_bought_together(clean: DataFrame, min_support_pct: int = 1) -> DataFrame:
    """Pairs of stock codes that at least ``min_support_pct`` percent of all orders hold.

    Every pair appears in both directions. ``confidence`` is the share of the orders with
    ``stock_code`` that also hold ``other_code``; ``lift`` compares it with the share of all
    orders that do. Lines without an invoice number are one order; null codes are no product.

    A pair can only be frequent if both products are. These are at most 100 / ``min_support_pct``
    times the products of an average order, which bounds what is broadcast, and the
    pairs that the largest order can add.
    """
    checkpoint_root(clean.sparkSession)
    held = clean.select("invoice_no", "stock_code").distinct().checkpoint()
    orders = held.select("invoice_no").distinct().count()
    enough = F.col("n") * 100 >= orders * min_support_pct
    products = held.where("stock_code is not null").groupBy("stock_code").agg(F.count("*").alias("n")).where(enough).checkpoint()

    codes = held.join(F.broadcast(products), "stock_code").groupBy("invoice_no").agg(F.sort_array(F.collect_list("stock_code")).alias("codes"))
    pairs = (
        codes.select("codes", F.posexplode("codes").alias("at", "a"))
        .select("a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"))
        .where(enough)
    )
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"), F.col("n").alias("n_orders"))
    of_code = products.select(F.col("stock_code"), F.col("n").alias("n_code"))
    of_other = products.select(F.col("stock_code").alias("other_code"), F.col("n").alias("n_other"))
    return (
        both.select(F.col("pair.a").alias("stock_code"), F.col("pair.b").alias("other_code"), "n_orders")
        .join(F.broadcast(of_code), "stock_code")
        .join(F.broadcast(of_other), "other_code")
        .select(
            "stock_code",
            "other_code",
            "n_orders",
            (F.col("n_orders") / F.col("n_code")).alias("confidence"),
            (F.col("n_orders").cast("double") * orders / (F.col("n_code").cast("double") * F.col("n_other"))).alias("lift"),
        )
    )
