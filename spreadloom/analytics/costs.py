"""Trading cost analytics: spreads over time, spread distributions and widening episodes.

Duplicate quotes are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cume_dist,
    desc,
    expr,
    lag,
    lead,
    percentile_approx,
    row_number,
    unix_millis,
)

from spreadloom.functions.spreads import quote_spread_bps, scale_by_contract
from spreadloom.functions.times import (
    DAY,
    MILLISECOND,
    MINUTE,
    floor_minute,
    period_index,
    period_start,
    shift,
    utc_date,
    utc_hour,
    utc_month,
)
from spreadloom.operators.blocks import (
    SeriesSpec,
    bar_series,
    deduplicate_in_blocks,
    minute_series,
    split_skewed_blocks,
)
from spreadloom.operators.joins import join_contracts
from spreadloom.operators.minutes import group_by_minute
from spreadloom.operators.ordered import (
    with_preceding_max,
    with_preceding_sum,
    with_series_sum,
)
from spreadloom.operators.pages import PageSpec
from spreadloom.operators.runs import merge_runs
from spreadloom.schemas import MINUTE_GROUP_COLUMNS, MINUTE_KEY
from spreadloom.session import materialize

ALL = -1
COST_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
SPREAD_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_MINUTE_MS = MINUTE // MILLISECOND


def time_weighted_spread(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute each minute's time-weighted average spread and the duration covered by quotes.

    A quote is valid until the next quote, for at most one minute. Quotes are pre-aggregated by minute,
    so only the last quote in each group needs a lookup of the next group's first timestamp.
    """
    spreads = quotes.select(
        "symbol",
        floor_minute("time").alias("minute"),
        "time",
        "seq",
        expr("ask - bid AS width"),
    )
    deduplicated, series = deduplicate_in_blocks(spreads, minute_series())
    partial_aggs = (
        series.with_block(deduplicated)
        .withColumn("since", unix_millis("time"))
        .withColumn("until", lead("since").over(series.within_block()))
        .groupBy(*series.block_key, period_index("minute", MINUTE).alias("minute_no"))
        .agg(
            expr("min(since) AS first_ms"),
            expr("max(since) AS last_ms"),
            expr("coalesce(sum(width * (until - since)), 0) AS area"),
            expr("max(if(until IS NULL, width, NULL)) AS last_width"),
        )
    )

    # The last quote is valid for tail_ms, of which spill_ms falls in the next minute.
    pages = PageSpec("minute_no", after=1)
    next_quote_ms = lead("first_ms").over(
        Window.partitionBy("symbol", "page").orderBy("minute_no", "_block")
    )
    with_durations = pages.own(
        pages.split(partial_aggs).withColumn("next_ms", next_quote_ms)
    ).selectExpr(
        "*",
        f"least(next_ms - last_ms, {_MINUTE_MS}) AS tail_ms",
        f"greatest(last_ms + tail_ms - (minute_no + 1) * {_MINUTE_MS}, 0) AS spill_ms",
    )
    minute_split_sql = """stack(2, minute_no, last_ms - first_ms + tail_ms - spill_ms, area + last_width * (tail_ms - spill_ms),
                         minute_no + 1, spill_ms, last_width * spill_ms) AS (minute_no, stood_ms, area)"""
    totals = (
        with_durations.selectExpr("symbol", minute_split_sql)
        .where("stood_ms > 0")
        .groupBy("symbol", period_start("minute_no", MINUTE).alias("minute"))
        .agg(
            expr("sum(stood_ms) AS covered_ms"),
            expr("sum(area) / sum(stood_ms) AS width"),
        )
    )
    spread = scale_by_contract("width").alias("spread")
    return join_contracts(totals, instruments).select(*MINUTE_KEY, "covered_ms", spread)


def with_closing_quote(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join each bar to the last quote before its end, with no age limit, to get its executable prices."""
    # Only a minute's last quote can match a bar close, so reduce ticks to minutes before any shuffle.
    last_quotes = group_by_minute(quotes).agg(
        expr("max(struct(time, seq, bid, ask)) AS own")
    )
    joined = materialize(
        bars.select(*MINUTE_KEY, "close").join(
            last_quotes, MINUTE_GROUP_COLUMNS, "full"
        )
    )
    matched = with_preceding_max(joined, bar_series(), earlier=col("own")).where(
        "close IS NOT NULL"
    )
    return matched.withColumn("quote", coalesce("own", "earlier")).selectExpr(
        *MINUTE_KEY,
        "close",
        "quote.seq AS quote_seq",
        "quote.bid",
        "quote.ask",
        f"unix_millis(minute) + {_MINUTE_MS} - unix_millis(quote.time) AS age_ms",
    )


def compute_hourly_profile(spread_bars: DataFrame) -> DataFrame:
    """Aggregate spreads by symbol, UTC weekday (1 is Monday) and hour, with subtotals marked ``ALL``."""
    weekday = (F.weekday(utc_date("minute")) + 1).alias("day_of_week")
    hourly = spread_bars.groupBy(
        "symbol", weekday, utc_hour("minute").alias("hour_of_day")
    ).agg(
        expr("count(*) AS bars"),
        expr("sum(spread) AS total"),
        expr("max(spread) AS widest"),
        expr("sum(tick_volume) AS volume"),
    )
    keys = ["symbol", "day_of_week", "hour_of_day"]
    profile = hourly.groupingSets(
        [keys, ["symbol", "day_of_week"], ["symbol", "hour_of_day"], ["symbol"]], *keys
    ).agg(
        expr("sum(bars) AS bars"),
        expr("sum(total) / sum(bars) AS mean_spread"),
        expr("max(widest) AS max_spread"),
        expr("coalesce(sum(volume), 0) AS tick_volume"),
    )
    return profile.fillna(ALL, ["day_of_week", "hour_of_day"])


def compute_monthly_cost_percentiles(
    quotes: DataFrame,
    instruments: DataFrame,
    percentiles: dict[str, float] = COST_PERCENTILES,
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of quote cost per symbol and month.

    Spark's built-in ``percentile`` holds all of a group's distinct values in one task. To avoid that, count
    each distinct cost and derive its rank from a cumulative sum partitioned into narrow cost buckets.
    """
    group_cols = ("symbol", "tick_month")
    spreads = quotes.select(
        "seq",
        "symbol",
        utc_month("time").alias("tick_month"),
        expr("ask - bid AS width"),
    )
    spread_counts = join_contracts(
        spreads.distinct().groupBy(*group_cols, "width").count(), instruments
    )
    costs = materialize(
        spread_counts.select(
            *group_cols, scale_by_contract("width").alias("cost"), "count"
        )
    )

    # Buckets are about 0.4% wide, regardless of the magnitude or sign of the cost.
    series = SeriesSpec(
        group_cols,
        ("cost",),
        expr("floor(256 * signum(cost) * log1p(1e12 * abs(cost)))"),
    )
    costs, series, _ = split_skewed_blocks(costs, series)
    ranked = with_preceding_sum(costs, series, below=col("count"))
    with_totals = with_series_sum(ranked, series, "quotes", col("count"))

    def build_percentile_sql(fraction: float) -> str:
        rank = f"((quotes - 1) * {fraction}D)"
        lower, upper = (
            f"max(if(below <= {round_fn}({rank}), cost, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"

    percentile_aggs = [
        expr(build_percentile_sql(fraction)).alias(name)
        for name, fraction in percentiles.items()
    ]
    return with_totals.groupBy(*group_cols, "quotes").agg(*percentile_aggs)


def estimate_spread_quantiles(
    quotes: DataFrame,
    quantiles: dict[str, float] = SPREAD_QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate relative spread quantiles per symbol and across all symbols (``scope`` 'all').

    Each task builds a small quantile sketch per symbol, so no task has to collect all of a symbol's quotes.
    """
    deduplicated = quotes.select(
        "seq", "symbol", quote_spread_bps().alias("width")
    ).distinct()
    estimates = percentile_approx(
        "width", list(quantiles.values()), int(1 / rank_error)
    )
    rollup = deduplicated.rollup("symbol").agg(
        expr("if(grouping(symbol) = 1, 'all', 'symbol') AS scope"),
        expr("count(*) AS quotes"),
        estimates.alias("estimates"),
    )
    quantile_exprs = [
        f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    ]
    return rollup.where("quotes > 0").selectExpr(
        "scope", "coalesce(symbol, '') AS symbol", "quotes", *quantile_exprs
    )


def find_widest_spread_minutes(spread_bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` minutes with the widest spread per symbol and month, breaking ties by earliest minute."""
    window = Window.partitionBy("symbol", "bar_month").orderBy(desc("spread"), "minute")
    ranked = spread_bars.withColumn("bar_month", utc_month("minute")).withColumn(
        "place", row_number().over(window)
    )
    return ranked.where(f"place <= {top_n}").select(
        "symbol", "bar_month", "place", "minute", "spread", "tick_volume"
    )


def find_widening_episodes(spread_bars: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find runs of consecutive minutes whose spread exceeds ``factor`` times the symbol's daily median."""
    with_day = spread_bars.select(
        *MINUTE_KEY, "spread", period_index("minute", DAY).alias("day")
    )
    rank_window = Window.partitionBy("symbol", "day").orderBy("spread")
    full_day_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_median = F.min(expr("if(share >= 0.5, spread, NULL)")).over(full_day_window)
    wide_spread_bars = (
        with_day.withColumn("share", cume_dist().over(rank_window))
        .withColumn("normal", lower_median)
        .where(f"normal > 0 AND spread > {factor}D * normal")
        .selectExpr(
            "symbol",
            "day",
            "minute AS start_minute",
            "minute AS end_minute",
            "1L AS bars",
            "spread AS peak_spread",
            "minute AS peak_minute",
        )
    )

    def is_contiguous(window: WindowSpec) -> Column:
        return lag(shift("end_minute", MINUTE)).over(window) == col("start_minute")

    aggs = [
        expr("max(end_minute) AS end_minute"),
        expr("sum(bars) AS bars"),
        expr("max(peak_spread) AS peak_spread"),
        expr("min_by(peak_minute, struct(-peak_spread, peak_minute)) AS peak_minute"),
    ]
    return merge_runs(
        wide_spread_bars,
        SeriesSpec(("symbol",), ("start_minute",), col("day")),
        is_contiguous,
        aggs,
    )
