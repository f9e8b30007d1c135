"""Null handling, finiteness checks and lenient number parsing that behave the same with and without ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    lower,
    nanvl,
    pmod,
    substring_index,
    when,
)

ColumnOrName = Column | str

# A decimal with an optional exponent. Spark's cast alone would also accept NaN, 1d and 0x1p3.
_DECIMAL_PATTERN = r"\A[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value = to_column(value)
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def nan_as_null(name: str) -> Column:
    """Replace NaN with null. The feeds use NaN for "missing", but Spark's means, sorts and ``coalesce`` do not."""
    return expr(f"nanvl(`{name}`, NULL)")


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value) < math.inf


def all_positive(*names: str) -> Column:
    """Check that every named column is finite and positive."""
    return expr(
        " AND ".join(f"`{name}` > 0 AND `{name}` < double('inf')" for name in names)
    )


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional exponent; return null for any other string."""
    text = to_column(text)
    value = text.try_cast("double")
    # Adding value * 0 turns an overflow to infinity into NaN and leaves finite values unchanged.
    return when(text.rlike(_DECIMAL_PATTERN), nanvl(value + value * 0, lit(None)))


def safe_long(value: ColumnOrName) -> Column:
    """Cast to long, truncating toward zero; return 0 if the value is null, non-numeric or overflows 64 bits."""
    text = to_column(value).cast("string")
    magnitude = F.abs(parse_number(text))
    # Truncate as a string or decimal, since a double loses integer precision above 2**53.
    decimal_text = when(
        lower(text).contains("e"), text.try_cast("decimal(38,19)").cast("string")
    ).otherwise(text)
    return coalesce(
        when(
            magnitude.between(1, 1e19),
            substring_index(decimal_text, ".", 1).try_cast("long"),
        ),
        lit(0),
    )
