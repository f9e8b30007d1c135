"""Cross-feed reconciliation: measure how well one source can substitute for another."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from spreadloom.functions.spreads import scale_by_contract, spread_proxy
from spreadloom.functions.times import HOUR, MINUTE, period_index, utc_date
from spreadloom.operators.asof import asof_join
from spreadloom.operators.joins import join_contracts
from spreadloom.operators.minutes import minute_quote_width
from spreadloom.operators.pages import PageSpec
from spreadloom.schemas import MINUTE_GROUP_COLUMNS, MINUTE_KEY, PRICE_COLUMNS

# Minimum and maximum UTC offsets across all time zones, in hours.
EARLIEST_ZONE, LATEST_ZONE = -12, 14


def consolidate_bars(
    public: DataFrame, terminal: DataFrame, tolerance: float = 0.0001
) -> DataFrame:
    """Merge the valid bars of both feeds into one history, preferring the public feed.

    ``status`` indicates which feeds have the minute, and whether their closes agree within the relative ``tolerance``.
    """

    def pack_prices(bars: DataFrame, alias: str) -> DataFrame:
        return bars.select(*MINUTE_KEY, struct(*PRICE_COLUMNS).alias(alias))

    joined = pack_prices(public, "public").join(
        pack_prices(terminal, "terminal"), MINUTE_GROUP_COLUMNS, "full"
    )
    return joined.selectExpr(
        *MINUTE_KEY,
        *[
            f"coalesce(public.{column}, terminal.{column}) AS {column}"
            for column in PRICE_COLUMNS
        ],
        "terminal.close - public.close AS close_diff",
        f"""CASE WHEN terminal IS NULL THEN 'public_only'
                 WHEN public IS NULL THEN 'terminal_only'
                 WHEN abs(terminal.close - public.close) > {tolerance}D * public.close THEN 'differ'
                 ELSE 'agree' END AS status""",
    )


def estimate_clock_offsets(
    public: DataFrame, terminal: DataFrame, min_pairs: int = 5
) -> DataFrame:
    """Estimate the whole-hour offset that best aligns each symbol's terminal closes with its public closes.

    Bars are joined once, on minute of the hour within a two-day page, and the offset is derived from each
    pair. This shuffles a terminal bar at most twice instead of once per candidate offset.
    """

    def with_time_keys(bars: DataFrame) -> DataFrame:
        seconds_past_hour = expr("pmod(unix_seconds(minute), 3600) AS past_hour")
        return bars.select(
            "symbol",
            period_index("minute", HOUR).alias("hour_no"),
            seconds_past_hour,
            "close",
        )

    pages = PageSpec("hour_no", before=-EARLIEST_ZONE, after=LATEST_ZONE, size=48)
    paged = pages.split(with_time_keys(terminal)).withColumnsRenamed(
        {"hour_no": "terminal_hour", "close": "terminal_close"}
    )
    offset_errors = (
        pages.assign(with_time_keys(public))
        .join(paged, ["symbol", "page", "past_hour"])
        .selectExpr(
            "symbol",
            "int(terminal_hour - hour_no) AS offset_hours",
            "abs(terminal_close - close) / close AS error",
        )
        .where(f"offset_hours BETWEEN {EARLIEST_ZONE} AND {LATEST_ZONE}")
        .groupBy("symbol", "offset_hours")
        .agg(expr("count(*) AS matched_minutes"), expr("avg(error) AS mean_error"))
        .where(f"matched_minutes >= {min_pairs}")
    )
    best_offsets = offset_errors.groupBy("symbol").agg(
        expr(
            "min(struct(mean_error, abs(offset_hours), offset_hours, matched_minutes)) AS best"
        )
    )
    return best_offsets.select(
        "symbol", "best.offset_hours", "best.matched_minutes", "best.mean_error"
    )


def compute_proxy_error(
    bars: DataFrame, quotes: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compute the high-low proxy's error against the tick spread per symbol, over minutes that have both."""
    enriched = join_contracts(
        bars.join(minute_quote_width(quotes), MINUTE_GROUP_COLUMNS), instruments
    )
    spreads = enriched.select(
        "symbol",
        scale_by_contract("quote_width").alias("tick_spread"),
        spread_proxy().alias("proxy"),
    )
    return spreads.groupBy("symbol").agg(
        expr("count(*) AS minutes"),
        expr("avg(tick_spread) AS mean_tick_spread"),
        expr("avg(proxy) AS mean_proxy"),
        expr("avg(abs(proxy - tick_spread)) AS mean_abs_error"),
        expr("sqrt(avg(pow(proxy - tick_spread, 2))) AS root_mean_square_error"),
    )


def compare_quotes(
    primary: DataFrame, secondary: DataFrame, tolerance: timedelta = MINUTE
) -> DataFrame:
    """Compare secondary quotes with the prevailing primary quote using an as-of join, per symbol and day."""
    pairs = asof_join(secondary, primary.drop("vol"), "current", tolerance)
    return pairs.groupBy("symbol", utc_date("time").alias("tick_date")).agg(
        expr("count(*) AS quotes"),
        expr("count(current) AS matched"),
        expr("avg(abs(bid - current.bid)) AS mean_abs_bid_diff"),
        expr("avg(if(current IS NULL, NULL, ask - bid)) AS secondary_spread"),
        expr("avg(current.ask - current.bid) AS primary_spread"),
    )
