"""Quote activity per symbol: time coverage and frequent price bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spreadloom.functions.times import floor_minute, utc_month
from spreadloom.operators.joins import union_all
from spreadloom.schemas import MINUTE_KEY


def count_covered_seconds(primary: DataFrame, terminal: DataFrame) -> DataFrame:
    """Count distinct seconds with a tick in each feed and in either, per symbol and month ('all' for the total).

    Each minute's seconds are encoded as a 64-bit bitmap, which supports partial aggregation before the shuffle.
    This gives exact counts at the cost of a per-minute aggregation.
    """

    def encode_second_bitmask(ticks: DataFrame, output_col: str) -> DataFrame:
        bitmask = expr(
            f"shiftleft(1L, int(pmod(unix_seconds(time), 60))) AS {output_col}"
        )
        return ticks.select("symbol", floor_minute("time").alias("minute"), bitmask)

    minute_bitmaps = (
        union_all(
            [
                encode_second_bitmask(primary, "primary_bits"),
                encode_second_bitmask(terminal, "terminal_bits"),
            ]
        )
        .groupBy(*MINUTE_KEY)
        .agg(
            expr("count(*) AS ticks"),
            expr("coalesce(bit_or(primary_bits), 0) AS primary_bits"),
            expr("coalesce(bit_or(terminal_bits), 0) AS terminal_bits"),
        )
        .withColumn("tick_month", utc_month("minute"))
    )
    coverage = minute_bitmaps.groupingSets(
        [["symbol", "tick_month"], ["symbol"]], "symbol", "tick_month"
    ).agg(
        expr("sum(ticks) AS row_count"),
        expr("sum(bit_count(primary_bits)) AS primary_seconds"),
        expr("sum(bit_count(terminal_bits)) AS terminal_seconds"),
        expr("sum(bit_count(primary_bits | terminal_bits)) AS either_seconds"),
    )
    return coverage.fillna("all", "tick_month")


def find_frequent_price_bands(
    quotes: DataFrame, min_share: float = 0.01, bands_per_log: int = 1000
) -> DataFrame:
    """Return the price bands (about 0.1% wide by default) containing at least ``min_share`` of a symbol's quotes.

    Bands are logarithmic, so their cardinality stays low regardless of quote volume. Counts are exact.
    """
    deduplicated = quotes.selectExpr(
        "seq", "symbol", f"floor({bands_per_log} * ln(bid)) AS band"
    ).distinct()
    band_counts = deduplicated.groupBy("symbol", "band").agg(
        expr("count(*) AS band_quotes")
    )
    with_totals = band_counts.withColumn(
        "symbol_quotes", F.sum("band_quotes").over(Window.partitionBy("symbol"))
    )
    frequent_bands = with_totals.where(expr("band_quotes / symbol_quotes") >= min_share)
    return frequent_bands.selectExpr(
        "symbol",
        "band",
        f"exp(band / {bands_per_log}) AS band_low",
        "symbol_quotes",
        "band_quotes",
    )
