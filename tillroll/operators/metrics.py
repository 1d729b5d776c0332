"""Breakdowns, rankings and KPIs over the clean sales table.

Revenue always means the exact decimal sum of the already rounded line totals. Distinct
counts follow the shop's definition: a null key (a null invoice number, say) counts as
one more value. Each function is a lazy ``clean -> DataFrame`` transform; grouped
aggregations use Spark's partial aggregation, so hot keys such as the home country or a
best-selling product are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import rounded_ratio
from tillroll.operators.ranking import top_ranked
from tillroll.schema import MONEY_TYPE, SHARE_TYPE, UNITS_AVG_TYPE

HOME_COUNTRY = "United Kingdom"


def revenue() -> Column:
    """Exact sum of line totals, decimal(28,2)."""
    return F.sum("line_total").cast(MONEY_TYPE)


def units() -> Column:
    """Sum of quantity, bigint."""
    return F.sum("quantity").cast("bigint")


def distinct_count(*cols: str) -> Column:
    """Exact number of distinct values of ``cols``, a null counting as one value."""
    return F.count_distinct(F.struct(*cols))


def order_value(revenue_col: Column | str, orders_col: Column | str) -> Column:
    """Revenue over orders, rounded half away from zero to 2 places."""
    return rounded_ratio(revenue_col, orders_col, 2, numerator_scale=2, denominator_scale=0)


def order_units(units_col: Column | str, orders_col: Column | str) -> Column:
    """Units over orders, rounded half away from zero to 1 place."""
    return rounded_ratio(
        units_col, orders_col, 1, numerator_scale=0, denominator_scale=0, result_type="decimal(28,1)"
    )


def percentage(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole for two money amounts, 2 places, null when whole is 0."""
    return rounded_ratio(
        part, whole, 2, numerator_scale=2, denominator_scale=2, multiplier=100,
        result_type="decimal(5,2)",
    ).cast(SHARE_TYPE)


# Product rankings and summaries -------------------------------------------------------


def product_sales_summary(clean: DataFrame) -> DataFrame:
    """Lines, units and revenue per product (stock code with description), every product."""
    return clean.groupBy("stock_code", "description").agg(
        F.count(F.lit(1)).alias("n_lines"), units().alias("units"), revenue().alias("revenue")
    )


def top_products_by_quantity(clean: DataFrame, n: int | None = 10) -> DataFrame:
    """Products ranked by units sold; ties by stock code, then description."""
    per_product = clean.groupBy("stock_code", "description").agg(units().alias("units"))
    return top_ranked(per_product, "units", ["stock_code", "description"], n)


def top_products_by_revenue(clean: DataFrame, n: int | None = 10) -> DataFrame:
    """Products ranked by revenue; ties by stock code, then description."""
    per_product = clean.groupBy("stock_code", "description").agg(revenue().alias("revenue"))
    return top_ranked(per_product, "revenue", ["stock_code", "description"], n)


def code_description_pairs(clean: DataFrame) -> DataFrame:
    """Distinct (stock code, description) pairs against distinct stock codes."""
    return clean.agg(
        distinct_count("stock_code", "description").alias("n_pairs"),
        distinct_count("stock_code").alias("n_codes"),
    )


def description_variants(clean: DataFrame) -> DataFrame:
    """Stock codes sold under two or more descriptions, with those descriptions.

    Descriptions compare as exact text and a null description is one of them. The list
    is ascending by code point with null last. The pairs are made distinct first, so a
    code's group holds one row per description, not one per line.
    """
    pairs = clean.select("stock_code", "description").distinct()
    sort_key = F.struct(F.col("description").isNull().alias("is_null"), F.col("description").alias("d"))
    return (
        pairs.groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("n_descriptions"), F.collect_list(sort_key).alias("_ds"))
        .where(F.col("n_descriptions") >= 2)
        .select(
            "stock_code",
            "n_descriptions",
            F.transform(F.array_sort("_ds"), lambda s: s["d"]).alias("descriptions"),
        )
    )


# Country, month and customer breakdowns ------------------------------------------------


def revenue_by_country(clean: DataFrame, n: int | None = 10) -> DataFrame:
    """Countries (raw text, null its own group) ranked by revenue."""
    per_country = clean.groupBy("country").agg(revenue().alias("revenue"))
    return top_ranked(per_country, "revenue", ["country"], n)


def revenue_by_foreign_country(
    clean: DataFrame, home: str = HOME_COUNTRY, n: int | None = 10
) -> DataFrame:
    """Country ranking without the home market; lines with a null country stay."""
    return revenue_by_country(clean.where(~F.col("country").eqNullSafe(F.lit(home))), n)


def country_revenue_share(clean: DataFrame) -> DataFrame:
    """Each country's revenue and its percentage of total revenue (2 places)."""
    per_country = clean.groupBy("country").agg(revenue().alias("revenue"))
    # The total is bound to a column once, so the rounding below, which reads it
    # several times, does not plan the subquery several times.
    total = per_country.agg(F.sum("revenue").cast(MONEY_TYPE)).scalar()
    return (
        per_country.withColumn("_total", total)
        .withColumn("share_pct", percentage("revenue", "_total"))
        .drop("_total")
    )


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per calendar month in date order; unparsed dates form a null month."""
    return (
        clean.groupBy("year", "month")
        .agg(revenue().alias("revenue"))
        .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
    )


def best_month(clean: DataFrame) -> DataFrame:
    """The dated month with the highest revenue; on a tie the earliest."""
    months = clean.where(F.col("year").isNotNull()).groupBy("year", "month").agg(
        revenue().alias("revenue")
    )
    return months.orderBy(F.col("revenue").desc(), "year", "month").limit(1)


def country_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per (country, year, month)."""
    return clean.groupBy("country", "year", "month").agg(revenue().alias("revenue"))


def revenue_rollup(clean: DataFrame) -> DataFrame:
    """Revenue by month, yearly subtotals and a grand total, with a ``level`` column."""
    gid = F.grouping_id("year", "month")
    return (
        clean.rollup("year", "month")
        .agg(revenue().alias("revenue"), gid.alias("_gid"))
        .select(
            F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year")
            .otherwise("all").alias("level"),
            "year",
            "month",
            "revenue",
        )
    )


def top_customers(clean: DataFrame, n: int | None = 10) -> DataFrame:
    """Customers (integer id) ranked by revenue; ties by customer id."""
    per_customer = clean.groupBy("customer_id").agg(revenue().alias("revenue"))
    return top_ranked(per_customer, "revenue", ["customer_id"], n)


def customer_order_stats(clean: DataFrame) -> DataFrame:
    """Per customer: orders, units, revenue, first and last purchase."""
    return clean.groupBy("customer_id").agg(
        distinct_count("invoice_no").alias("n_orders"),
        units().alias("units"),
        revenue().alias("revenue"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )


def customer_concentration(clean: DataFrame, n: int = 10) -> DataFrame:
    """Share of revenue brought by the ``n`` biggest customers, as one row."""
    per_customer = clean.groupBy("customer_id").agg(revenue().alias("revenue"))
    top_revenue = (
        top_ranked(per_customer, "revenue", ["customer_id"], n)
        .agg(F.sum("revenue").cast(MONEY_TYPE))
        .scalar()
    )
    return (
        per_customer.agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("revenue").cast(MONEY_TYPE).alias("total_revenue"),
        )
        .withColumn("top_revenue", top_revenue)
        .withColumn("top_share_pct", percentage("top_revenue", "total_revenue"))
        .select("n_customers", "top_revenue", "total_revenue", "top_share_pct")
    )


def invoice_totals(clean: DataFrame) -> DataFrame:
    """Lines, units and revenue of every order (one row per invoice number)."""
    return clean.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("n_lines"), units().alias("units"), revenue().alias("revenue")
    )


def country_kpis(clean: DataFrame) -> DataFrame:
    """Revenue, orders, customers and average order value per country."""
    return clean.groupBy("country").agg(
        revenue().alias("revenue"),
        distinct_count("invoice_no").alias("n_orders"),
        distinct_count("customer_id").alias("n_customers"),
    ).withColumn("avg_order_value", order_value("revenue", "n_orders"))


def monthly_kpis(clean: DataFrame) -> DataFrame:
    """Revenue, orders, customers, products and average order value per month."""
    return clean.groupBy("year", "month").agg(
        revenue().alias("revenue"),
        distinct_count("invoice_no").alias("n_orders"),
        distinct_count("customer_id").alias("n_customers"),
        distinct_count("stock_code").alias("n_products"),
    ).withColumn("avg_order_value", order_value("revenue", "n_orders"))


# Headline KPIs --------------------------------------------------------------------------


def total_revenue(clean: DataFrame) -> DataFrame:
    """Total revenue of the clean lines; null for no lines."""
    return clean.agg(revenue().alias("total_revenue"))


def order_count(clean: DataFrame) -> DataFrame:
    """Distinct invoice numbers (a null number is one order)."""
    return clean.agg(distinct_count("invoice_no").alias("n_orders"))


def customer_count(clean: DataFrame) -> DataFrame:
    """Distinct integer customer ids (a null id is one more)."""
    return clean.agg(distinct_count("customer_id").alias("n_customers"))


def product_count(clean: DataFrame) -> DataFrame:
    """Distinct stock codes as exact text, descriptions ignored."""
    return clean.agg(distinct_count("stock_code").alias("n_products"))


def average_order_value(clean: DataFrame) -> DataFrame:
    """Mean revenue per order, 2 places: total revenue over distinct orders."""
    totals = clean.agg(revenue().alias("_revenue"), distinct_count("invoice_no").alias("_orders"))
    return totals.select(order_value("_revenue", "_orders").alias("avg_order_value"))


def average_order_units(clean: DataFrame) -> DataFrame:
    """Mean units per order, 1 place: total units over distinct orders."""
    totals = clean.agg(units().alias("_units"), distinct_count("invoice_no").alias("_orders"))
    return totals.select(order_units("_units", "_orders").cast(UNITS_AVG_TYPE).alias("avg_order_units"))


KPI_COLUMNS = [
    "total_revenue",
    "n_orders",
    "n_customers",
    "n_products",
    "avg_order_value",
    "avg_order_units",
]


def kpi_summary(clean: DataFrame) -> DataFrame:
    """The six headline KPIs in one row, from one aggregation over the clean lines.

    Averages are total revenue (or units) over orders; with no lines the counts are 0
    and the money and averages null.
    """
    return (
        clean.agg(
            revenue().alias("total_revenue"),
            distinct_count("invoice_no").alias("n_orders"),
            distinct_count("customer_id").alias("n_customers"),
            distinct_count("stock_code").alias("n_products"),
            units().alias("_units"),
        )
        .withColumn("avg_order_value", order_value("total_revenue", "n_orders"))
        .withColumn("avg_order_units", order_units("_units", "n_orders").cast(UNITS_AVG_TYPE))
        .select(*KPI_COLUMNS)
    )
