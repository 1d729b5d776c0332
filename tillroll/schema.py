"""Column names and types of the raw and clean invoice-line tables."""

from pyspark.sql import types as T

# Column names of the raw table, in table order.
RAW_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

# Header names used by the shop's CSV and workbook exports, in the same order as RAW_COLUMNS.
SOURCE_HEADERS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

HEADER_TO_COLUMN = dict(zip(SOURCE_HEADERS, RAW_COLUMNS))
COLUMN_TO_HEADER = dict(zip(RAW_COLUMNS, SOURCE_HEADERS))

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

# Raw schema under the export header names, for reading CSV files written by the shop.
RAW_SOURCE_SCHEMA = T.StructType(
    [T.StructField(COLUMN_TO_HEADER[f.name], f.dataType) for f in RAW_SCHEMA.fields]
)

LINE_TOTAL_TYPE = T.DecimalType(18, 2)
MONEY_TYPE = T.DecimalType(28, 2)
UNITS_AVG_TYPE = T.DecimalType(28, 1)
SHARE_TYPE = T.DecimalType(5, 2)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("line_total", LINE_TOTAL_TYPE),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Messages of the web shop's line feed.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
    ]
)
