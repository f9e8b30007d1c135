"""Column expressions that parse symbols and map them to directory names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, regexp_replace, substring, when, xxhash64

from spreadloom.functions.numbers import ColumnOrName, to_column


def base_currency(symbol: ColumnOrName = "symbol") -> Column:
    return substring(symbol, 1, 3)


def quote_currency(symbol: ColumnOrName = "symbol") -> Column:
    return substring(symbol, 4, 3)


def is_currency_pair(symbol: ColumnOrName = "symbol") -> Column:
    """Check that the symbol consists of two distinct three-letter uppercase currency codes."""
    return to_column(symbol).rlike(r"\A([A-Z]{3})(?!\1)[A-Z]{3}\z")


def symbol_folder(symbol: ColumnOrName = "symbol") -> Column:
    """Return a directory name that is unique to the symbol and safe on any file system.

    Short uppercase alphanumeric symbols such as ``EURUSD`` are used as is. All others, which may be empty,
    long, or differ only in case, get a sanitised prefix and a hash of the full symbol.
    """
    symbol = to_column(symbol)
    prefix = regexp_replace(substring(symbol, 1, 24), "[^A-Za-z0-9]", "_")
    return when(symbol.rlike(r"\A[A-Z0-9]{1,24}\z"), symbol).otherwise(
        concat_ws("-", prefix, F.hex(xxhash64(symbol)))
    )
