"""Sliding windows over a long series, computed in pages of bounded size.

Each page covers a fixed range of an integer axis, such as row positions or minutes, plus overlap rows
copied from just outside that range. For the rows in range, a window over the page gives exactly the same
result as a window over the whole series.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, when

_STRIDE = 10


@dataclass(frozen=True)
class PageSpec:
    """Per-symbol pages of ``size`` steps along ``axis``, with a lookback of ``before`` and a lookahead of ``after``."""

    axis: str = "position"
    before: int = 0
    after: int = 0
    size: int = 4096

    def split(self, df: DataFrame) -> DataFrame:
        """Add ``page``, replicating each row to every page whose range or overlap includes it."""
        first_page = self._page(f"{self.axis} - {self.after}")
        last_page = self._page(f"{self.axis} + {self.before}")
        return df.selectExpr(
            "*", f"explode(sequence({first_page}, {last_page})) AS page"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``page`` each row belongs to, without creating overlap rows."""
        return df.selectExpr("*", f"{self._page(self.axis)} AS page")

    def own(self, df: DataFrame) -> DataFrame:
        """Drop the overlap rows once the windows have been computed."""
        return df.where(f"page = {self._page(self.axis)}")

    def window(self) -> WindowSpec:
        return Window.partitionBy("symbol", "page").orderBy(self.axis)

    def last_rows(self, num_rows: int) -> WindowSpec:
        """Return a window frame covering the current row and the preceding ``num_rows - 1`` rows."""
        return self.window().rowsBetween(1 - num_rows, 0)

    def value_at(self, value_col: Column | str, offset: int) -> Column:
        """Return the value exactly ``offset`` steps along the axis, or null if there is no such row."""
        return F.max(value_col).over(self.window().rangeBetween(offset, offset))

    def _page(self, axis_expr: str) -> str:
        return f"floor(({axis_expr}) / {self.size})"


def with_moving_means(
    paged_df: DataFrame, pages: PageSpec, value_col: str, lengths: Iterable[int]
) -> DataFrame:
    """Add a moving average ``mean_<n>`` for each window length n, null until n values exist.

    Spark recomputes a sliding frame's sum for every row. Building long sums from ten-row partial sums is an
    order of magnitude cheaper and, unlike subtracting running totals, loses no precision.
    """
    window = pages.window()

    def compute_mean(length: int) -> Column:
        num_strides, remainder = divmod(length, _STRIDE)
        partial_sums = [
            lag("_stride_sum", remainder + _STRIDE * index).over(window)
            for index in range(num_strides)
        ]
        if remainder:
            partial_sums.append(F.sum(value_col).over(pages.last_rows(remainder)))
        return when(
            expr(f"{pages.axis} >= {length - 1}"),
            sum(partial_sums[1:], partial_sums[0]) / length,
        )

    summed_df = paged_df.withColumn(
        "_stride_sum", F.sum(value_col).over(pages.last_rows(_STRIDE))
    )
    return summed_df.withColumns(
        {f"mean_{length}": compute_mean(length) for length in lengths}
    ).drop("_stride_sum")
