"""Column expressions that derive a bar's spread and volume and validate bars and quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, nanvl, when

from spreadloom.functions.numbers import ColumnOrName, to_column

BASIS_POINTS = 10_000


def scale_by_contract(spread: ColumnOrName) -> Column:
    """Convert a price difference to a cost per contract."""
    return col("contract") * to_column(spread)


def spread_proxy() -> Column:
    """Return the bar's scaled high-low range, used as a spread proxy when there are no ticks."""
    return scale_by_contract(expr("high - low"))


def spread_with_fallback(tick_spread: ColumnOrName = "spread_tick") -> Column:
    """Return the scaled tick spread, falling back to the proxy. Zero and negative tick spreads count as present."""
    null = lit(None)
    return coalesce(
        nanvl(scale_by_contract(tick_spread), null), nanvl(spread_proxy(), null)
    )


def volume_with_fallback(has_ticks: Column | None = None) -> Column:
    """Coalesce the bar's volume (even if 0), the minute's tick count and 0; return 0 where ``has_ticks`` is false."""
    volume = expr("coalesce(tick_volume, tick_count, 0L)")
    return volume if has_ticks is None else when(has_ticks, volume).otherwise(0)


def is_valid_quote() -> Column:
    """Check that a tick's bid and ask are finite, positive and not crossed."""
    return expr("bid > 0 AND bid <= ask AND ask < double('inf')")


def is_valid_bar() -> Column:
    """Check that a bar's OHLC prices are finite, positive and within its high-low range."""
    return expr(
        "low > 0 AND high < double('inf') AND open BETWEEN low AND high AND close BETWEEN low AND high"
    )


def quote_spread_bps() -> Column:
    """Return a quote's spread in basis points of its bid."""
    return expr(f"{BASIS_POINTS} * (ask - bid) / bid")


def log_return_bps(end: str, start: str) -> Column:
    """Compute the log return between two prices, in basis points."""
    return expr(f"{BASIS_POINTS} * ln(try_divide(`{end}`, `{start}`))")
