"""What the reports of ``catalog`` return, stated as DuckDB SQL.

Each constant states what one report returns, over the raw tables registered as views
under their table names (``invoice_lines``). Tests run these statements in DuckDB and
compare them with the Spark reports, so the two engines check each other. The clean
sales table is spelled out once, as a common table expression shared by the reports.
"""

# DuckDB's isnan() misses some NaN bit patterns; the text form of every NaN ends in "nan".
def _is_nan(c: str) -> str:
    return f"(CAST({c} AS VARCHAR) LIKE '%nan')"


RAW = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

# Accepted invoice date text, year-month-day hour:minute:second with 1- or 2-digit fields.
DATE_PARSE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} "
    "[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)

CUSTOMER_INT = (
    "CASE WHEN " + _is_nan("{c}") + " OR {c} >= 2147483648 OR {c} <= -2147483649 THEN NULL "
    "ELSE CAST(trunc({c}) AS INTEGER) END"
)

LINE_TOTAL = (
    "CASE WHEN quantity = 0 AND abs(unit_price) < 'inf'::DOUBLE THEN CAST(0 AS DECIMAL(18,2)) ELSE "
    "TRY_CAST(round(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(20,4)), 2) "
    "AS DECIMAL(18,2)) END"
)

# NaN payloads differ bit for bit; one NaN value keeps them equal for DISTINCT.
NAN_SAFE_RAW = (
    "invoice_no, stock_code, description, quantity, invoice_date, "
    f"CASE WHEN {_is_nan('unit_price')} THEN 'NaN'::DOUBLE ELSE unit_price END AS unit_price, "
    f"CASE WHEN {_is_nan('customer_id')} THEN 'NaN'::DOUBLE ELSE customer_id END AS customer_id, country"
)

VALID_FILTER = f"customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT {_is_nan('unit_price')}"

CLEAN_SALES_CTE = f"""
WITH valid_lines AS (
    SELECT DISTINCT {NAN_SAFE_RAW} FROM invoice_lines WHERE {VALID_FILTER}
),
clean_sales AS (
    SELECT invoice_no, stock_code, description, quantity,
           CAST({DATE_PARSE.format(c='invoice_date')} AS TIMESTAMP) AS invoice_date,
           unit_price,
           {CUSTOMER_INT.format(c='customer_id')} AS customer_id,
           country,
           {LINE_TOTAL} AS line_total
    FROM valid_lines
),
clean AS (
    SELECT *, CAST(month(invoice_date) AS INTEGER) AS month,
           CAST(year(invoice_date) AS INTEGER) AS year
    FROM clean_sales
)
"""


def _distinct(c: str) -> str:
    """Distinct count in which a null is one more value."""
    return f"(count(DISTINCT {c}) + coalesce(max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END), 0))"


def _half_up(num_units: str, den: str, places_scale: str) -> str:
    """round-half-away-from-zero(num_units / den) as an integer count of units."""
    return (
        f"(sign({num_units}) * sign({den}) * "
        f"((2 * abs({num_units}) + abs({den})) // (2 * abs({den}))))"
    )


def _order_value(rev: str, n: str) -> str:
    cents = f"CAST({rev} * 100 AS HUGEINT)"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({_half_up(cents, n, '')} AS DECIMAL(38,0)) "
        f"* 0.01::DECIMAL(3,2) AS DECIMAL(28,2)) END"
    )


def _order_units(units: str, n: str) -> str:
    tenths = f"CAST({units} AS HUGEINT) * 10"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({_half_up(tenths, n, '')} AS DECIMAL(38,0)) "
        f"* 0.1::DECIMAL(2,1) AS DECIMAL(28,1)) END"
    )


def _share(part: str, whole: str) -> str:
    top = f"CAST({part} * 100 AS HUGEINT) * 10000"
    bottom = f"CAST({whole} * 100 AS HUGEINT)"
    return (
        f"CASE WHEN {whole} = 0 OR {whole} IS NULL THEN NULL ELSE CAST(CAST({_half_up(top, bottom, '')} "
        f"AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(5,2)) END"
    )


REVENUE = "CAST(sum(line_total) AS DECIMAL(28,2))"
UNITS = "CAST(sum(quantity) AS BIGINT)"

RAW_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows FROM invoice_lines"

NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}" for c in RAW.split(", ")
) + " FROM invoice_lines"

PREVIEW_ROWS_SQL = (
    f"SELECT {RAW} FROM invoice_lines ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in RAW.split(", "))
    + " LIMIT 5"
)

DROP_ANONYMOUS_SQL = f"SELECT {RAW} FROM invoice_lines WHERE customer_id IS NOT NULL"
DROP_RETURNS_SQL = f"SELECT {RAW} FROM invoice_lines WHERE quantity > 0"
DROP_UNPRICED_SQL = f"SELECT {RAW} FROM invoice_lines WHERE unit_price > 0 AND NOT {_is_nan('unit_price')}"
DROP_DUPLICATE_LINES_SQL = f"SELECT DISTINCT {NAN_SAFE_RAW} FROM invoice_lines"

CAST_CUSTOMER_ID_SQL = (
    "SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, "
    f"{CUSTOMER_INT.format(c='customer_id')} AS customer_id, country FROM invoice_lines"
)

LINE_TOTALS_SQL = f"SELECT {RAW}, {LINE_TOTAL} AS line_total FROM invoice_lines"

PARSE_INVOICE_DATES_SQL = (
    "SELECT invoice_no, stock_code, description, quantity, "
    f"CAST({DATE_PARSE.format(c='invoice_date')} AS TIMESTAMP) AS invoice_date, "
    "unit_price, customer_id, country FROM invoice_lines"
)

YEAR_MONTH_COLUMNS_SQL = (
    f"SELECT *, CAST(month(invoice_date) AS INTEGER) AS month, "
    f"CAST(year(invoice_date) AS INTEGER) AS year FROM ({PARSE_INVOICE_DATES_SQL})"
)

CLEAN_SALES_SQL = CLEAN_SALES_CTE + "SELECT * FROM clean"

CLEANING_FUNNEL_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL) AS BIGINT) AS after_customer,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND quantity > 0) AS BIGINT) AS after_quantity,
       CAST(count(*) FILTER (WHERE {VALID_FILTER}) AS BIGINT) AS after_price,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {NAN_SAFE_RAW} FROM invoice_lines
         WHERE {VALID_FILTER})) AS clean_rows
FROM invoice_lines
"""

REJECTED_LINES_SQL = f"""
WITH tagged AS (
    SELECT {NAN_SAFE_RAW},
           CASE WHEN customer_id IS NULL THEN 'no_customer'
                WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                WHEN unit_price IS NULL OR {_is_nan('unit_price')} OR unit_price <= 0 THEN 'bad_price'
           END AS reason
    FROM invoice_lines
),
copies AS (
    SELECT *, row_number() OVER (PARTITION BY {RAW}) AS copy_no FROM tagged WHERE reason IS NULL
)
SELECT {RAW}, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT {RAW}, 'duplicate' AS reason FROM copies WHERE copy_no > 1
"""


def _ranked(select_keys: str, measure_expr: str, measure: str, keys: list[str], n: int | None,
            where: str = "") -> str:
    order = f"{measure} DESC, " + ", ".join(f"{k} ASC NULLS LAST" for k in keys)
    limit = f"WHERE rank <= {n}" if n is not None else ""
    return (
        CLEAN_SALES_CTE
        + f", grouped AS (SELECT {select_keys}, {measure_expr} AS {measure} FROM clean {where} "
        f"GROUP BY {select_keys}), "
        f"ranked AS (SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, "
        f"{select_keys}, {measure} FROM grouped) "
        f"SELECT * FROM ranked {limit}"
    )


TOP_PRODUCTS_BY_QUANTITY_SQL = _ranked("stock_code, description", UNITS, "units", ["stock_code", "description"], 10)
TOP_PRODUCTS_BY_REVENUE_SQL = _ranked("stock_code, description", REVENUE, "revenue", ["stock_code", "description"], 10)
REVENUE_BY_COUNTRY_SQL = _ranked("country", REVENUE, "revenue", ["country"], 10)
REVENUE_BY_FOREIGN_COUNTRY_SQL = _ranked(
    "country", REVENUE, "revenue", ["country"], 10,
    where="WHERE country IS DISTINCT FROM 'United Kingdom'",
)
TOP_CUSTOMERS_SQL = _ranked("customer_id", REVENUE, "revenue", ["customer_id"], 10)

PRODUCT_SALES_SUMMARY_SQL = CLEAN_SALES_CTE + f"""
SELECT stock_code, description, CAST(count(*) AS BIGINT) AS n_lines, {UNITS} AS units, {REVENUE} AS revenue
FROM clean GROUP BY stock_code, description
"""

CODE_DESCRIPTION_PAIRS_SQL = CLEAN_SALES_CTE + f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT stock_code, description FROM clean)) AS n_pairs,
       CAST({_distinct('stock_code')} AS BIGINT) AS n_codes
FROM clean
"""

DESCRIPTION_VARIANTS_SQL = CLEAN_SALES_CTE + """
SELECT stock_code, CAST(count(*) AS BIGINT) AS n_descriptions,
       list(description ORDER BY description ASC NULLS LAST) AS descriptions
FROM (SELECT DISTINCT stock_code, description FROM clean)
GROUP BY stock_code HAVING count(*) >= 2
"""

COUNTRY_REVENUE_SHARE_SQL = CLEAN_SALES_CTE + f"""
, per_country AS (SELECT country, {REVENUE} AS revenue FROM clean GROUP BY country)
SELECT country, revenue, {_share('revenue', '(SELECT sum(revenue) FROM per_country)')} AS share_pct
FROM per_country
"""

MONTHLY_REVENUE_SQL = CLEAN_SALES_CTE + f"""
SELECT year, month, {REVENUE} AS revenue FROM clean GROUP BY year, month
ORDER BY year ASC NULLS LAST, month ASC NULLS LAST
"""

BEST_MONTH_SQL = CLEAN_SALES_CTE + f"""
SELECT year, month, {REVENUE} AS revenue FROM clean WHERE year IS NOT NULL
GROUP BY year, month ORDER BY revenue DESC, year, month LIMIT 1
"""

COUNTRY_MONTHLY_REVENUE_SQL = CLEAN_SALES_CTE + f"""
SELECT country, year, month, {REVENUE} AS revenue FROM clean GROUP BY country, year, month
"""

REVENUE_ROLLUP_SQL = CLEAN_SALES_CTE + f"""
SELECT CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, month, {REVENUE} AS revenue
FROM clean GROUP BY ROLLUP (year, month)
"""

CUSTOMER_ORDER_STATS_SQL = CLEAN_SALES_CTE + f"""
SELECT customer_id, CAST({_distinct('invoice_no')} AS BIGINT) AS n_orders, {UNITS} AS units,
       {REVENUE} AS revenue, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
FROM clean GROUP BY customer_id
"""

CUSTOMER_CONCENTRATION_SQL = CLEAN_SALES_CTE + f"""
, per_customer AS (SELECT customer_id, {REVENUE} AS revenue FROM clean GROUP BY customer_id),
top AS (SELECT revenue FROM per_customer ORDER BY revenue DESC, customer_id ASC NULLS LAST LIMIT 10),
summary AS (
    SELECT CAST(count(*) AS BIGINT) AS n_customers,
           (SELECT CAST(sum(revenue) AS DECIMAL(28,2)) FROM top) AS top_revenue,
           CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue
    FROM per_customer
)
SELECT n_customers, top_revenue, total_revenue, {_share('top_revenue', 'total_revenue')} AS top_share_pct
FROM summary
"""

INVOICE_TOTALS_SQL = CLEAN_SALES_CTE + f"""
SELECT invoice_no, CAST(count(*) AS BIGINT) AS n_lines, {UNITS} AS units, {REVENUE} AS revenue
FROM clean GROUP BY invoice_no
"""

COUNTRY_KPIS_SQL = CLEAN_SALES_CTE + f"""
, per_country AS (
    SELECT country, {REVENUE} AS revenue, CAST({_distinct('invoice_no')} AS BIGINT) AS n_orders,
           CAST({_distinct('customer_id')} AS BIGINT) AS n_customers
    FROM clean GROUP BY country
)
SELECT *, {_order_value('revenue', 'n_orders')} AS avg_order_value FROM per_country
"""

MONTHLY_KPIS_SQL = CLEAN_SALES_CTE + f"""
, per_month AS (
    SELECT year, month, {REVENUE} AS revenue, CAST({_distinct('invoice_no')} AS BIGINT) AS n_orders,
           CAST({_distinct('customer_id')} AS BIGINT) AS n_customers,
           CAST({_distinct('stock_code')} AS BIGINT) AS n_products
    FROM clean GROUP BY year, month
)
SELECT *, {_order_value('revenue', 'n_orders')} AS avg_order_value FROM per_month
"""

TOTAL_REVENUE_SQL = CLEAN_SALES_CTE + f"SELECT {REVENUE} AS total_revenue FROM clean"
ORDER_COUNT_SQL = CLEAN_SALES_CTE + f"SELECT CAST({_distinct('invoice_no')} AS BIGINT) AS n_orders FROM clean"
CUSTOMER_COUNT_SQL = CLEAN_SALES_CTE + f"SELECT CAST({_distinct('customer_id')} AS BIGINT) AS n_customers FROM clean"
PRODUCT_COUNT_SQL = CLEAN_SALES_CTE + f"SELECT CAST({_distinct('stock_code')} AS BIGINT) AS n_products FROM clean"

KPI_SUMMARY_SQL = CLEAN_SALES_CTE + f"""
, totals AS (
    SELECT {REVENUE} AS total_revenue, CAST({_distinct('invoice_no')} AS BIGINT) AS n_orders,
           CAST({_distinct('customer_id')} AS BIGINT) AS n_customers,
           CAST({_distinct('stock_code')} AS BIGINT) AS n_products, {UNITS} AS units
    FROM clean
)
SELECT total_revenue, n_orders, n_customers, n_products,
       {_order_value('total_revenue', 'n_orders')} AS avg_order_value,
       {_order_units('units', 'n_orders')} AS avg_order_units
FROM totals
"""

AVERAGE_ORDER_VALUE_SQL = f"SELECT avg_order_value FROM ({KPI_SUMMARY_SQL})"
AVERAGE_ORDER_UNITS_SQL = f"SELECT avg_order_units FROM ({KPI_SUMMARY_SQL})"

# Report name -> its DuckDB statement, for every report whose result is fixed exactly.
CANCELLED_CTE = f"""
cancelled AS (
    SELECT *, year(invoice_time)::INTEGER AS year, month(invoice_time)::INTEGER AS month
    FROM (
        SELECT *, CAST({DATE_PARSE.format(c='invoice_date')} AS TIMESTAMP) AS invoice_time, {LINE_TOTAL} AS line_total,
               {CUSTOMER_INT.format(c='customer_id')} AS customer
        FROM (SELECT DISTINCT {NAN_SAFE_RAW} FROM invoice_lines WHERE starts_with(invoice_no, 'C') AND quantity < 0)
    )
)
"""

CANCELLATION_SUMMARY_SQL = f"""
WITH {CANCELLED_CTE}
SELECT country, year, month, count(DISTINCT invoice_no) AS n_invoices, CAST(-sum(quantity) AS BIGINT) AS units,
       CAST(-sum(line_total) AS DECIMAL(28,2)) AS cancelled_value
FROM cancelled GROUP BY country, year, month
"""

# Every cancellation with all purchases that it could reverse, of which the latest counts.
NET_SALES_JOB_SQL = f"""
{CLEAN_SALES_CTE}, {CANCELLED_CTE},
numbered AS (SELECT row_number() OVER () AS line, * FROM cancelled),
reversed AS (
    SELECT r.line, any_value(r.line_total) AS line_total, max(p.invoice_date) AS sold
    FROM numbered r JOIN clean p
      ON p.customer_id = r.customer AND p.stock_code = r.stock_code
     AND p.invoice_date <= r.invoice_time AND p.quantity >= -CAST(r.quantity AS BIGINT)
    GROUP BY r.line
),
returned AS (
    SELECT year(sold) AS year, month(sold) AS month, -sum(line_total) AS value FROM reversed GROUP BY ALL
),
months AS (SELECT year, month, sum(line_total) AS revenue FROM clean GROUP BY year, month)
SELECT m.year, m.month, CAST(m.revenue AS DECIMAL(28,2)) AS gross_revenue,
       CAST(coalesce(r.value, 0) AS DECIMAL(28,2)) AS returned_value,
       CAST(m.revenue - coalesce(r.value, 0) AS DECIMAL(28,2)) AS net_revenue
FROM months m LEFT JOIN returned r ON r.year = m.year AND r.month = m.month
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
{CLEAN_SALES_CTE},
held AS (SELECT DISTINCT coalesce(invoice_no, chr(0)) AS invoice_no, stock_code FROM clean),
orders AS (SELECT count(DISTINCT invoice_no) AS n FROM held),
products AS (SELECT stock_code, count(*) AS n FROM held GROUP BY stock_code),
pairs AS (
    SELECT a.stock_code, b.stock_code AS other_code, count(*) AS n
    FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY ALL
)
SELECT p.stock_code, other_code, p.n AS n_orders, p.n / a.n AS confidence, (p.n / a.n) / (b.n / o.n) AS lift
FROM pairs p JOIN products a ON a.stock_code = p.stock_code JOIN products b ON b.stock_code = other_code, orders o
WHERE 100 * p.n >= o.n
"""

CUSTOMER_VALUE_SCORES_SQL = f"""
{CLEAN_SALES_CTE},
stats AS (
    SELECT customer_id, max(invoice_date) AS last_purchase, count(DISTINCT coalesce(invoice_no, chr(0))) AS n_orders,
           CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue
    FROM clean GROUP BY customer_id
)
SELECT customer_id, last_purchase, n_orders, revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM stats
"""

CUSTOMER_RETENTION_SQL = f"""
{CLEAN_SALES_CTE},
active AS (
    SELECT DISTINCT coalesce(customer_id, -1) AS customer, 12 * year + month - 1 AS month FROM clean WHERE invoice_date IS NOT NULL
),
firsts AS (SELECT customer, min(month) AS first FROM active GROUP BY customer),
sizes AS (SELECT first, count(*) AS n FROM firsts GROUP BY first)
SELECT CAST(first // 12 AS INTEGER) AS first_year, CAST(first % 12 + 1 AS INTEGER) AS first_month,
       CAST(month - first AS INTEGER) AS months_later, count(*) AS n_customers,
       CAST(CAST((20000 * count(*) + any_value(s.n)) // (2 * any_value(s.n)) AS DECIMAL(7,0)) * 0.01 AS DECIMAL(5,2)) AS retained_pct
FROM active JOIN firsts USING (customer) JOIN sizes s USING (first) GROUP BY first, month
"""

SUSPECT_LINES_SQL = f"""
{CLEAN_SALES_CTE},
usual AS (
    SELECT stock_code, quantile_disc(quantity, 0.5) AS usual_quantity, quantile_disc(unit_price, 0.5) AS usual_price
    FROM clean GROUP BY stock_code
),
judged AS (
    SELECT c.*, usual_quantity, usual_price, quantity > 100 * CAST(usual_quantity AS BIGINT) AS many,
           CAST(unit_price AS DECIMAL(20,4)) > 10 * CAST(usual_price AS DECIMAL(20,4))
           OR 10 * CAST(unit_price AS DECIMAL(20,4)) < CAST(usual_price AS DECIMAL(20,4)) AS apart
    FROM clean c JOIN usual u ON c.stock_code IS NOT DISTINCT FROM u.stock_code
)
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       usual_quantity, usual_price, CASE WHEN many AND apart THEN 'both' WHEN many THEN 'quantity' ELSE 'price' END AS reason
FROM judged WHERE many OR apart
"""

REPORT_SQL = {
    "suspect_lines": SUSPECT_LINES_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_value_scores": CUSTOMER_VALUE_SCORES_SQL,
    "cancellation_summary": CANCELLATION_SUMMARY_SQL,
    "net_sales_job": NET_SALES_JOB_SQL,
    "raw_row_count": RAW_ROW_COUNT_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "drop_anonymous": DROP_ANONYMOUS_SQL,
    "drop_returns": DROP_RETURNS_SQL,
    "drop_unpriced": DROP_UNPRICED_SQL,
    "drop_duplicate_lines": DROP_DUPLICATE_LINES_SQL,
    "cast_customer_id": CAST_CUSTOMER_ID_SQL,
    "line_totals": LINE_TOTALS_SQL,
    "parse_invoice_dates": PARSE_INVOICE_DATES_SQL,
    "year_month_columns": YEAR_MONTH_COLUMNS_SQL,
    "clean_sales": CLEAN_SALES_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "rejected_lines": REJECTED_LINES_SQL,
    "top_products_by_quantity": TOP_PRODUCTS_BY_QUANTITY_SQL,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
    "product_sales_summary": PRODUCT_SALES_SUMMARY_SQL,
    "code_description_pairs": CODE_DESCRIPTION_PAIRS_SQL,
    "description_variants": DESCRIPTION_VARIANTS_SQL,
    "revenue_by_country": REVENUE_BY_COUNTRY_SQL,
    "revenue_by_foreign_country": REVENUE_BY_FOREIGN_COUNTRY_SQL,
    "country_revenue_share": COUNTRY_REVENUE_SHARE_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "best_month": BEST_MONTH_SQL,
    "country_monthly_revenue": COUNTRY_MONTHLY_REVENUE_SQL,
    "revenue_rollup": REVENUE_ROLLUP_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "customer_order_stats": CUSTOMER_ORDER_STATS_SQL,
    "customer_concentration": CUSTOMER_CONCENTRATION_SQL,
    "invoice_totals": INVOICE_TOTALS_SQL,
    "country_kpis": COUNTRY_KPIS_SQL,
    "monthly_kpis": MONTHLY_KPIS_SQL,
    "total_revenue": TOTAL_REVENUE_SQL,
    "order_count": ORDER_COUNT_SQL,
    "customer_count": CUSTOMER_COUNT_SQL,
    "product_count": PRODUCT_COUNT_SQL,
    "average_order_value": AVERAGE_ORDER_VALUE_SQL,
    "average_order_units": AVERAGE_ORDER_UNITS_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
}

STORE_CLEAN_PARQUET_SQL = CLEAN_SALES_SQL

SALES_BATCH_JOB_SQL = f"""
WITH kpis AS ({KPI_SUMMARY_SQL}),
counts AS (
    SELECT (SELECT CAST(count(*) AS BIGINT) FROM invoice_lines) AS raw_rows,
           (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {NAN_SAFE_RAW} FROM invoice_lines
             WHERE {VALID_FILTER})) AS clean_rows
)
SELECT raw_rows, clean_rows, clean_rows AS stored_rows, kpis.* FROM counts, kpis
"""

REPORT_SQL.update(
    {
        "store_clean_parquet": STORE_CLEAN_PARQUET_SQL,
        "sales_batch_job": SALES_BATCH_JOB_SQL,
    }
)
