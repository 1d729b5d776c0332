"""What the feed jobs return, stated as DuckDB SQL over the view ``line_feed``.

The statements describe the result after the whole feed has been processed: the first
message (smallest offset) of every distinct JSON-object payload is accepted, and the
accepted lines are cleaned like the batch table except that, among identical lines,
the one with the smallest offset stays. The batch report statements of
``catalog_sql`` are reused over these clean feed lines.
"""

from tillroll.plans import catalog_sql as batch

_OBJECT = "(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)"


def _text(key: str) -> str:
    return f"CASE WHEN json_type(payload, '$.{key}') = 'VARCHAR' THEN json_extract_string(payload, '$.{key}') END"


def _integer(key: str) -> str:
    return (
        f"CASE WHEN json_type(payload, '$.{key}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(payload, '$.{key}') AS INTEGER) END"
    )


def _number(key: str) -> str:
    return (
        f"CASE WHEN json_type(payload, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(json_extract(payload, '$.{key}') AS DOUBLE) END"
    )


FEED_MESSAGES_CTE = f"""
WITH messages AS (
    SELECT msg_offset, arrival_time, event_time, payload, {_OBJECT} AS is_object FROM line_feed
),
objects AS (
    SELECT *, min(msg_offset) OVER (PARTITION BY payload) AS kept_offset FROM messages WHERE is_object
),
accepted AS (
    SELECT msg_offset, arrival_time, event_time,
           {_text('InvoiceNo')} AS invoice_no, {_text('StockCode')} AS stock_code,
           {_text('Description')} AS description, {_integer('Quantity')} AS quantity,
           {_text('InvoiceDate')} AS invoice_date, {_number('UnitPrice')} AS unit_price,
           {_number('CustomerID')} AS customer_id, {_text('Country')} AS country
    FROM objects WHERE msg_offset = kept_offset
)
"""

STREAM_INGEST_JOB_SQL = FEED_MESSAGES_CTE + f"SELECT msg_offset, arrival_time, {batch.RAW} FROM accepted"

FEED_QUARANTINE_SQL = FEED_MESSAGES_CTE + "SELECT msg_offset, arrival_time, payload FROM messages WHERE NOT is_object"

FEED_REDELIVERIES_SQL = FEED_MESSAGES_CTE + "SELECT msg_offset, kept_offset FROM objects WHERE msg_offset <> kept_offset"

STREAM_LATE_LINES_SQL = FEED_MESSAGES_CTE + """
SELECT msg_offset, event_time, arrival_time,
       CAST(floor(epoch(arrival_time) - epoch(event_time)) AS BIGINT) AS delay_seconds
FROM accepted
WHERE event_time IS NOT NULL AND arrival_time > event_time + INTERVAL 24 HOUR
"""

FEED_CLEAN_CTE = FEED_MESSAGES_CTE + f""",
valid_lines AS (
    SELECT msg_offset, {batch.NAN_SAFE_RAW} FROM accepted WHERE {batch.VALID_FILTER}
    QUALIFY row_number() OVER (PARTITION BY {batch.RAW} ORDER BY msg_offset) = 1
),
clean_sales AS (
    SELECT msg_offset, invoice_no, stock_code, description, quantity,
           CAST({batch.DATE_PARSE.format(c='invoice_date')} AS TIMESTAMP) AS invoice_date,
           unit_price,
           {batch.CUSTOMER_INT.format(c='customer_id')} AS customer_id,
           country,
           {batch.LINE_TOTAL} AS line_total
    FROM valid_lines
),
clean AS (
    SELECT *, CAST(month(invoice_date) AS INTEGER) AS month,
           CAST(year(invoice_date) AS INTEGER) AS year
    FROM clean_sales
)
"""


def over_feed(batch_sql: str) -> str:
    """A batch report statement evaluated over the clean feed lines instead."""
    assert batch_sql.startswith(batch.CLEAN_SALES_CTE)
    return FEED_CLEAN_CTE + batch_sql[len(batch.CLEAN_SALES_CTE):]


STREAM_CLEAN_LINES_SQL = FEED_CLEAN_CTE + "SELECT * FROM clean"
STREAM_MONTHLY_REVENUE_SQL = over_feed(batch.MONTHLY_REVENUE_SQL)
STREAM_TOP_CUSTOMERS_SQL = over_feed(batch.TOP_CUSTOMERS_SQL)
STREAM_TOP_PRODUCTS_BY_REVENUE_SQL = over_feed(batch.TOP_PRODUCTS_BY_REVENUE_SQL)
STREAM_SALES_REPORT_JOB_SQL = over_feed(batch.KPI_SUMMARY_SQL)
STREAM_REVENUE_BY_COUNTRY_SQL = (
    "SELECT country, revenue, rank FROM ("
    + over_feed(batch._ranked("country", batch.REVENUE, "revenue", ["country"], None))
    + ")"
)

STREAM_CUSTOMER_VISITS_SQL = FEED_CLEAN_CTE + """,
apart AS (
    SELECT *, coalesce(invoice_date - lag(invoice_date) OVER customers > INTERVAL 24 HOUR, true)::INTEGER AS starts
    FROM clean WHERE invoice_date IS NOT NULL WINDOW customers AS (PARTITION BY customer_id ORDER BY invoice_date, msg_offset)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY invoice_date, msg_offset) AS visit FROM apart)
SELECT customer_id, min(invoice_date) AS visit_start, max(invoice_date) AS visit_end,
       count(DISTINCT coalesce(invoice_no, chr(0))) AS n_orders, CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue
FROM numbered GROUP BY customer_id, visit
"""

FEED_SQL = {
    "stream_customer_visits": STREAM_CUSTOMER_VISITS_SQL,
    "stream_ingest_job": STREAM_INGEST_JOB_SQL,
    "feed_quarantine": FEED_QUARANTINE_SQL,
    "feed_redeliveries": FEED_REDELIVERIES_SQL,
    "stream_late_lines": STREAM_LATE_LINES_SQL,
    "stream_clean_lines": STREAM_CLEAN_LINES_SQL,
    "stream_monthly_revenue": STREAM_MONTHLY_REVENUE_SQL,
    "stream_revenue_by_country": STREAM_REVENUE_BY_COUNTRY_SQL,
    "stream_top_customers": STREAM_TOP_CUSTOMERS_SQL,
    "stream_top_products_by_revenue": STREAM_TOP_PRODUCTS_BY_REVENUE_SQL,
    "stream_sales_report_job": STREAM_SALES_REPORT_JOB_SQL,
}
