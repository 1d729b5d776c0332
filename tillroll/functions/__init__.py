"""Column expressions shared by the operators: parsing, typing and exact decimal rounding."""

from tillroll.functions.columns import (
    customer_id_as_int,
    line_total,
    parse_invoice_date,
    rounded_ratio,
)

__all__ = ["customer_id_as_int", "line_total", "parse_invoice_date", "rounded_ratio"]
