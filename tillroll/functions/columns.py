"""Column expressions for typing raw values and for exact decimal arithmetic.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation on the executors.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import LINE_TOTAL_TYPE

# Accepted invoice date text: 4-digit year, then one- or two-digit month, day, hour,
# minute and second, as in "2024-1-5 8:26:00".
INVOICE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_invoice_date(c: Column | str, fmt: str | None = None) -> Column:
    """Timestamp (no time zone) of invoice date text; null for any other form.

    Without ``fmt`` only ``year-month-day hour:minute:second`` text is accepted, with a
    4-digit year and one- or two-digit other fields. Impossible dates such as
    2024-02-30 and junk give null instead of failing the job. With ``fmt`` the text is
    parsed by that Spark datetime pattern, again giving null on failure.
    """
    c = _col(c)
    if fmt is not None:
        return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")
    return F.when(c.rlike(INVOICE_DATE_PATTERN), c.try_cast("timestamp_ntz"))


def customer_id_as_int(c: Column | str) -> Column:
    """Integer part of a float customer id, truncated toward zero.

    Null, NaN and values outside the int range give null.
    """
    return _col(c).try_cast("int")


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price, rounded half away from zero to pence.

    The price is first taken as its decimal value to 4 places, so the product is exact
    before the single rounding step (3 x 1.005 gives 3.02). Null when either input is
    null or NaN, or when the result does not fit decimal(18,2). No units cost nothing at any
    finite price.
    """
    quantity, unit_price = _col(quantity), _col(unit_price)
    total = F.round(quantity.cast("decimal(10,0)") * unit_price.try_cast("decimal(20,4)"), 2).try_cast(LINE_TOTAL_TYPE)
    return F.when((quantity == 0) & (F.abs(unit_price) < float("inf")), F.lit(0).cast(LINE_TOTAL_TYPE)).otherwise(total)


def _unscaled(c: Column, scale: int) -> Column:
    """The decimal ``c`` times 10**scale as an exact decimal(38,0)."""
    return (c * F.lit(Decimal(10) ** scale)).cast("decimal(38,0)")


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    scale: int,
    numerator_scale: int = 2,
    denominator_scale: int = 0,
    multiplier: int = 1,
    result_type: str | None = None,
) -> Column:
    """``multiplier * numerator / denominator`` rounded half away from zero to ``scale`` places.

    The quotient is taken on unscaled integers with an exact floor division, so no
    intermediate decimal rounding can move a value that sits on a rounding tie, whatever
    the size of the inputs. ``numerator_scale`` and ``denominator_scale`` are the decimal
    places the two inputs carry (0 for counts). Null when the denominator is zero or null.
    """
    num = _unscaled(_col(numerator).cast("decimal(38,%d)" % numerator_scale), numerator_scale)
    den = _unscaled(_col(denominator).cast("decimal(38,%d)" % denominator_scale), denominator_scale)
    # value = multiplier * (num / 10**ns) / (den / 10**ds), wanted in units of 10**-scale.
    shift = scale + denominator_scale - numerator_scale
    top = num * F.lit(multiplier)
    bottom = den
    if shift >= 0:
        top = top * F.lit(Decimal(10) ** shift)
    else:
        bottom = bottom * F.lit(Decimal(10) ** (-shift))
    top = top.cast("decimal(38,0)")
    bottom = bottom.cast("decimal(38,0)")
    # Half away from zero: floor((2|top| + |bottom|) / (2|bottom|)), with the sign restored.
    n = (F.abs(top) * 2 + F.abs(bottom)).cast("decimal(38,0)")
    d = (F.abs(bottom) * 2).cast("decimal(38,0)")
    whole = ((n - F.pmod(n, d)) / d).cast("decimal(38,0)")
    signed = F.when((top < 0) != (bottom < 0), -whole).otherwise(whole)
    value = signed * F.lit(Decimal(1).scaleb(-scale))
    return F.when(bottom != 0, value).cast(result_type or "decimal(28,%d)" % scale)
