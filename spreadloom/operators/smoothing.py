"""Distributed exponential smoothing over a whole series, without a sequential scan in a single task.

The recurrence ``y[i] = d * y[i-1] + u[i]`` is linear, so within a page it has the closed form
``y[i] = d**i * (d * y_before_page + sum(u[j] / d**j for j <= i))``: a running sum. The state carried between
pages is computed from one summary row per page. The recurrence is never truncated or restarted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, expr, lit

from spreadloom.operators.ordered import join_block_summaries
from spreadloom.operators.pages import PageSpec

# Natural logarithms of the maximum scale factor within a page, and of the full dynamic range of a double.
_LOG_HEADROOM = math.log(1e150)
_LOG_DOUBLE_RANGE = 1455


@dataclass(frozen=True)
class SmoothingSpec:
    """Smoothing parameters for the column ``value``, whose values begin at position ``first``.

    The result is seeded with the mean of the first ``seed`` values and is null before that. Each later
    value is weighted by the smoothing factor ``weight``.
    """

    value: str
    weight: float
    seed: int = 1
    first: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.weight < 1:
            raise ValueError("smoothing needs a period of at least 2")

    @classmethod
    def exponential(cls, value_col: str, periods: int) -> SmoothingSpec:
        """Create a spec for the standard exponential moving average, seeded with the first value."""
        return cls(value_col, 2 / (periods + 1))

    @classmethod
    def wilder(cls, value_col: str, periods: int, first: int) -> SmoothingSpec:
        """Create a spec for Wilder's moving average, seeded with the mean of the first ``periods`` values."""
        return cls(value_col, 1 / periods, seed=periods, first=first)

    @property
    def decay(self) -> float:
        return 1 - self.weight

    @property
    def start(self) -> int:
        """The position of the first result."""
        return self.first + self.seed - 1


def smoothing_pages(*specs: SmoothingSpec, before: int = 0) -> PageSpec:
    """Return a page spec with the largest size, up to the default, at which no spec's closed form can overflow."""
    max_page_size = min(_LOG_HEADROOM / -math.log(spec.decay) for spec in specs)
    return PageSpec(before=before, size=min(int(max_page_size), PageSpec.size))


def with_smoothed(
    paged_df: DataFrame, pages: PageSpec, **specs: SmoothingSpec
) -> DataFrame:
    """Add a smoothed column per named spec. ``paged_df`` must have ``position`` and ``page`` and no overlap rows."""
    terms = paged_df.withColumns(
        {name: _scaled_term(spec, pages) for name, spec in specs.items()}
    )
    page_totals = terms.groupBy("symbol", "page").agg(
        *[expr(f"sum({name}) AS {name}") for name in specs]
    )
    carry_df = page_totals.select(
        "symbol",
        "page",
        *[
            _page_carry(name, spec, pages).alias(f"_carried_{name}")
            for name, spec in specs.items()
        ],
    )
    cumulative_window = pages.window().rowsBetween(Window.unboundedPreceding, 0)

    def compute_smoothed(name: str, spec: SmoothingSpec) -> Column:
        scale = expr(
            f"if(position >= {spec.start}, pow({spec.decay!r}D, position % {pages.size}), NULL)"
        )
        return scale * (col(f"_carried_{name}") + F.sum(name).over(cumulative_window))

    joined_df = join_block_summaries(terms, carry_df, ["symbol", "page"])
    smoothed_df = joined_df.withColumns(
        {name: compute_smoothed(name, spec) for name, spec in specs.items()}
    )
    return smoothed_df.drop(*[f"_carried_{name}" for name in specs])


def _scaled_term(spec: SmoothingSpec, pages: PageSpec) -> Column:
    """Compute ``u[j] / d**j``. Seed values are scaled up so that, after decay, they sum to their mean."""
    decay_literal = f"{spec.decay!r}D"
    weight_expr = (
        f"if(position > {spec.start}, {spec.weight!r}D,"
        f" pow({decay_literal}, position - {spec.start}) / {spec.seed})"
    )
    return expr(
        f"if(position < {spec.first}, 0D, {spec.value} * {weight_expr} / pow({decay_literal}, position % {pages.size}))"
    )


def _page_carry(total_col: str, spec: SmoothingSpec, pages: PageSpec) -> Column:
    """Compute ``d * y_before_page`` from all preceding pages whose contribution does not underflow a double."""
    page_decay = spec.decay**pages.size
    lookback_pages = math.ceil(_LOG_DOUBLE_RANGE / -math.log(page_decay))
    lookback_window = (
        Window.partitionBy("symbol").orderBy("page").rowsBetween(-lookback_pages, -1)
    )
    page_totals = collect_list(total_col).over(lookback_window)
    return aggregate(
        page_totals, lit(0.0), lambda acc, page_total: (acc + page_total) * page_decay
    )
