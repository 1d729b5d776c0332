"""Clean lines that may be entry errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTITY_FACTOR = 100
PRICE_FACTOR = 10


def suspect_lines(clean: DataFrame, quantity_factor: int = QUANTITY_FACTOR, price_factor: int = PRICE_FACTOR) -> DataFrame:
    """Lines whose units or price are far from the product's usual, with the reason.

    The usual values are the medians over all lines of the stock code, null being one
    product: the smallest value that at least half of the lines do not exceed. A line is
    suspect with more than ``quantity_factor`` times the usual units, or with a price more
    than ``price_factor`` times above or below the usual one. Prices are compared by their
    decimal values to 4 places; one too large for that is above every usual price that fits.

    Medians come from counts of distinct values, merged in each task before they move.
    """
    usual = clean.groupBy(F.col("stock_code").alias("usual_of")).agg(
        F.expr("percentile_disc(0.5) within group (order by quantity)").cast("int").alias("usual_quantity"),
        F.expr("percentile_disc(0.5) within group (order by unit_price)").alias("usual_price"),
    )
    price, usual_price = (F.col(c).try_cast("decimal(20,4)") for c in ("unit_price", "usual_price"))
    many = F.col("quantity").cast("long") > F.col("usual_quantity").cast("long") * quantity_factor
    apart = (price > usual_price * price_factor) | (price * price_factor < usual_price) | (price.isNull() & usual_price.isNotNull())
    apart = F.coalesce(apart, F.lit(False))
    reason = F.when(many & apart, "both").when(many, "quantity").when(apart, "price")
    return (
        clean.join(usual, F.col("stock_code").eqNullSafe(F.col("usual_of")))
        .withColumn("reason", reason)
        .where("reason is not null")
        .select(
            *("invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price"),
            *("customer_id", "country", "usual_quantity", "usual_price", "reason"),
        )
    )
