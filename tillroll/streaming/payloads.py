"""Reading feed payloads: JSON objects with the eight export keys.

Payloads are parsed into Spark's VARIANT type, which keeps each JSON value's own type,
so a value of the wrong JSON type (a number where text is expected, or text where a
number is expected) becomes null instead of being converted. Everything here is a
built-in expression and runs in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import COLUMN_TO_HEADER

# Closes the text around a payload; must not occur in one.
_END = "end-of-payload-5f1c9e"
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parsed_payload(payload: Column | str) -> Column:
    """The payload as a VARIANT of its eight keys; null unless it is one JSON object.

    It is read as the first member of a larger object, so anything but white space after
    it makes the text malformed. Of a key that occurs twice, the last value counts.
    """
    c = F.col(payload) if isinstance(payload, str) else payload
    keys = ", ".join(f"`{COLUMN_TO_HEADER[c]}` variant" for c in COLUMN_TO_HEADER)
    framed = F.concat(F.lit('{"payload":'), c, F.lit(f',"end":"{_END}"}}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "broken"}
    read = F.from_json(framed, f"payload struct<{keys}>, end string, broken string", strict)
    whole = read["broken"].isNull() & (read["end"] == _END)
    return F.when(whole & read["payload"].isNotNull(), F.to_variant_object(read["payload"]))


def is_json_object(v: Column) -> Column:
    """The parsed payload is one JSON object (not an array, a bare value or broken text)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _value(v: Column, key: str) -> Column:
    # A key name in a JSON path must be quoted when it is not a plain identifier.
    return F.try_variant_get(v, f"$['{key}']", "variant")


def _type_of(v: Column, key: str) -> Column:
    return F.schema_of_variant(_value(v, key))


def text_value(v: Column, key: str) -> Column:
    """The key's value when it is a JSON string, else null."""
    return F.when(_type_of(v, key) == "STRING", F.try_variant_get(v, f"$['{key}']", "string"))


def integer_value(v: Column, key: str) -> Column:
    """The key's value as an int when it is an integral JSON number that fits, else null."""
    t = _type_of(v, key)
    integral = t.isin(*_INTEGRAL) | t.rlike(r"^DECIMAL\([0-9]+,0\)$")
    return F.when(integral, F.try_variant_get(v, f"$['{key}']", "int"))


def number_value(v: Column, key: str) -> Column:
    """The key's value as a double when it is a JSON number, else null."""
    t = _type_of(v, key)
    numeric = t.isin(*_INTEGRAL) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    return F.when(numeric, F.try_variant_get(v, f"$['{key}']", "double"))


def raw_line_columns(v: Column) -> list[Column]:
    """The eight raw columns of a parsed payload, keys matched by exact name."""
    h = COLUMN_TO_HEADER
    return [
        text_value(v, h["invoice_no"]).alias("invoice_no"),
        text_value(v, h["stock_code"]).alias("stock_code"),
        text_value(v, h["description"]).alias("description"),
        integer_value(v, h["quantity"]).alias("quantity"),
        text_value(v, h["invoice_date"]).alias("invoice_date"),
        number_value(v, h["unit_price"]).alias("unit_price"),
        number_value(v, h["customer_id"]).alias("customer_id"),
        text_value(v, h["country"]).alias("country"),
    ]
