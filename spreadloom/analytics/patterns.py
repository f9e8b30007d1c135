"""Nearest-neighbour search over short price patterns.

Patterns are indexed in a grid whose resolution grows with the history. Each query pattern searches its own cell
first, then expands its search radius in steps. Each step tightens the upper bound on the neighbour distance, and
cells beyond that bound are pruned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, lag, lit, row_number

from spreadloom.functions.spreads import log_return_bps
from spreadloom.operators.blocks import bar_series
from spreadloom.operators.dedupe import keep_max_per_key
from spreadloom.operators.joins import broadcast_if_small
from spreadloom.operators.ordered import with_position
from spreadloom.operators.pages import PageSpec
from spreadloom.session import materialize, run_concurrently, get_shuffle_partitions

PATTERNS_PER_CELL = 8
# Squared search radius of each step, as a fraction of the current squared distance bound.
_STEPS = (0.0, 0.125, 1.0)
_QUANTILES = 120


@dataclass(frozen=True)
class Grid:
    """A grid index defined by the ascending bin edges of each pattern dimension."""

    borders: list[list[float]]

    @classmethod
    def fit(cls, patterns: DataFrame, length: int, cell_patterns: int) -> Grid:
        """Fit equal-frequency bins so that the average cell holds about ``cell_patterns`` patterns."""
        fractions = ", ".join(f"{index / _QUANTILES}D" for index in range(_QUANTILES))
        count, quantiles = patterns.selectExpr(
            "count(*)", f"percentile_approx(x0, array({fractions}), 1000)"
        ).first()
        bins = [1] * length
        while 2 * math.prod(bins) * cell_patterns <= count:
            bins[bins.index(min(bins))] += 1
        return cls(
            [
                sorted(
                    {quantiles[index * _QUANTILES // size] for index in range(1, size)}
                )
                for size in bins
            ]
        )

    def with_cell(self, patterns: DataFrame) -> DataFrame:
        cell_sql = "0L"
        for axis, edges in enumerate(self.borders):
            cell_sql = f"({cell_sql}) * {len(edges) + 1}" + "".join(
                f" + int(x{axis} >= {edge!r}D)" for edge in edges
            )
        return patterns.selectExpr("*", f"{cell_sql} AS cell")

    def cells_in_reach(self, queries: DataFrame) -> DataFrame:
        """Return one row per query pattern and ``cell`` within the query's squared search radius ``reach``.

        Cells are expanded one dimension at a time, and a branch is pruned as soon as it exceeds the radius.
        """
        cells = queries.selectExpr("*", "0L AS cell", "0D AS gap")
        for axis, edges in enumerate(self.borders):
            if not edges:
                continue
            limits = [
                "double('-inf')",
                *[f"{edge!r}D" for edge in edges],
                "double('inf')",
            ]
            bin_distances = ", ".join(
                f"greatest({low} - p{axis}, p{axis} - {high}, 0D)"
                for low, high in zip(limits, limits[1:])
            )
            cells = (
                cells.selectExpr(
                    "*", f"posexplode(array({bin_distances})) AS (bin, step)"
                )
                .selectExpr(
                    *queries.columns,
                    f"cell * {len(edges) + 1} + bin AS cell",
                    "gap + step * step AS gap",
                )
                .where("gap <= reach")
            )
        return cells.drop("gap")


def extract_price_patterns(bars: DataFrame, length: int) -> DataFrame:
    """For each bar, return the last ``length`` open-to-close log returns ``x0, x1, ...`` and their ``first_minute``."""
    pages = PageSpec(before=length - 1)
    window = pages.window()
    returns = with_position(
        bars.select("symbol", "minute", log_return_bps("close", "open").alias("move")),
        bar_series(),
    )
    lag_columns = {
        f"x{axis}": lag("move", length - 1 - axis).over(window)
        for axis in range(length)
    }
    lag_columns["first_minute"] = lag("minute", length - 1).over(window)
    return (
        pages.own(pages.split(returns).withColumns(lag_columns))
        .where("first_minute IS NOT NULL")
        .select("symbol", "minute", *lag_columns)
    )


def find_similar_patterns(
    bars: DataFrame,
    length: int = 8,
    matches: int = 10,
    cell_patterns: int = PATTERNS_PER_CELL,
    slack: float = 1.1,
) -> DataFrame:
    """For each symbol's latest pattern, find the nearest patterns of any symbol that ended before it began.

    The distance at each rank (``place``) is at most ``slack`` times the optimum. A slack of 1 gives an exact search.
    """
    coordinates = [f"x{axis}" for axis in range(length)]
    patterns = materialize(extract_price_patterns(bars, length))
    grid = Grid.fit(patterns, length, cell_patterns)

    # Keep only the earliest duplicates (e.g. from stale prices): they are eligible whenever later ones are.
    dedupe_window = Window.partitionBy(*coordinates).orderBy("minute", "symbol")
    earliest = patterns.withColumn("copy", row_number().over(dedupe_window)).where(
        f"copy <= {matches}"
    )
    history = grid.with_cell(
        earliest.selectExpr(
            "symbol AS match_symbol", "minute AS match_minute", *coordinates
        )
    )
    latest = grid.with_cell(keep_max_per_key(patterns, ["symbol"], ["minute"]))
    latest = latest.selectExpr(
        "symbol",
        "first_minute",
        "cell",
        *[f"x{axis} AS p{axis}" for axis in range(length)],
    )
    candidates, queries = run_concurrently(
        bars.sparkSession,
        lambda: materialize(history),
        lambda: broadcast_if_small(latest),
    )

    cells = materialize(
        candidates.groupBy("cell").agg(F.min("match_minute").alias("earliest"))
    )

    # Seed every query with a finite distance bound from the oldest patterns, which are eligible if any pattern is.
    oldest = (
        candidates.orderBy("match_minute", "match_symbol")
        .limit(matches)
        .selectExpr("*", "cell AS home")
    )
    seed_cells = array(
        *[lit(cell).cast("long") for cell in {row.cell for row in oldest.collect()}]
    ).cast("array<long>")
    pairs = (
        queries.drop("cell")
        .withColumn("home", explode(seed_cells))
        .join(broadcast(oldest), "home")
    )
    top_k = _select_top_matches(measure(pairs, length), matches)

    for fraction in _STEPS:
        top_k = materialize(top_k)
        bounds = top_k.where(f"place = {matches}").select(
            "symbol", (col("squared") * fraction / slack**2).alias("reach")
        )
        bounded = queries.drop("cell").join(bounds, "symbol")
        # The optimiser cannot estimate how many cells each query explodes into, so it must not broadcast this side.
        repartitioned = bounded.repartition(
            get_shuffle_partitions(bars.sparkSession), "symbol"
        )
        search_cells = (
            grid.cells_in_reach(repartitioned)
            .hint("merge")
            .join(cells, "cell")
            .where("earliest < first_minute")
        )
        distances = measure(search_cells.hint("merge").join(candidates, "cell"), length)
        top_k = _select_top_matches(
            top_k.drop("place")
            .union(_select_top_matches(distances, matches).drop("place"))
            .distinct(),
            matches,
        )
    return top_k.selectExpr(
        "symbol", "place", "match_symbol", "match_minute", "sqrt(squared) AS distance"
    )


def measure(pairs: DataFrame, length: int) -> DataFrame:
    """Compute the ``squared`` Euclidean distance for pairs whose candidate ends before the query pattern begins."""
    squared_sql = " + ".join(
        f"(x{axis} - p{axis}) * (x{axis} - p{axis})" for axis in range(length)
    )
    eligible = pairs.where("match_minute < first_minute")
    return eligible.selectExpr(
        "symbol", "match_symbol", "match_minute", f"{squared_sql} AS squared"
    )


def _select_top_matches(distances: DataFrame, matches: int) -> DataFrame:
    rank_window = Window.partitionBy("symbol").orderBy(
        "squared", "match_minute", "match_symbol"
    )
    return distances.withColumn("place", row_number().over(rank_window)).where(
        f"place <= {matches}"
    )
