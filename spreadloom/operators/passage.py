"""First-passage search: find where a long series first leaves a band, starting from a given position.

The series is aggregated into a multi-level index in which each row holds the min and max of one page of the level
below. A search ascends until a row reaches one of its bounds, then descends into that row's page. It therefore scans
at most two pages per level, however distant the match is, and no task holds more than one page of the series.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from spreadloom.operators.joins import union_all
from spreadloom.session import materialize

PAGE_ROWS = 1 << 14


def first_passage(
    series_df: DataFrame, searches: DataFrame, page_size: int = PAGE_ROWS
) -> DataFrame:
    """Advance each search's ``position`` to the first row whose value is at most ``lower`` or at least ``upper``.

    ``series_df`` has ``symbol``, a contiguous zero-based ``position``, and one or more double columns. It is read
    several times, so materialize it first. Each search has a ``symbol`` and names the column to check in ``watches``.
    Its position becomes null if the series never leaves the band.
    """
    value_cols = [
        name for name in series_df.columns if name not in ("symbol", "position")
    ]
    min_max_cols = [
        f"{agg_name}_{name}" for name in value_cols for agg_name in ("min", "max")
    ]
    page_id = expr(f"position div {page_size}")
    levels = [
        series_df.select(
            "symbol", "position", *[col(name[4:]).alias(name) for name in min_max_cols]
        )
    ]
    max_position = series_df.agg(F.max("position")).first()[0] or 0
    while max_position >= page_size ** len(levels):
        pages = levels[-1].groupBy("symbol", page_id.alias("position"))
        levels.append(
            materialize(
                pages.agg(
                    *[expr(f"{name[:3]}({name}) AS {name}") for name in min_max_cols]
                )
            )
        )

    def search_level(level: DataFrame, pending: DataFrame) -> DataFrame:
        search_df = pending.withColumns({"_page": page_id, "_found": lit(False)})
        level_pages = level.withColumn("_page", page_id).groupBy("symbol", "_page")
        cogrouped = search_df.groupBy("symbol", "_page").cogroup(level_pages)
        schema = to_arrow_schema(search_df.schema)
        results = cogrouped.applyInArrow(
            lambda batch, page: _search_page(batch, page).cast(schema), search_df.schema
        )
        return materialize(results.drop("_page"))

    level_results, pending = [], searches
    for level in levels:
        level_results.append(search_level(level, pending))
        pending = (
            level_results[-1].where("NOT _found").withColumn("position", page_id + 1)
        )
    matches = level_results.pop().where("_found")
    for level in reversed(levels[:-1]):
        child_matches = search_level(
            level, matches.withColumn("position", col("position") * page_size)
        )
        matches = child_matches.unionByName(level_results.pop().where("_found"))
    return union_all([matches, pending.drop("position")]).drop("_found")


def _search_page(searches: pa.Table, page: pa.Table) -> pa.Table:
    """Search one page by binary lifting over a min/max sparse table. Unmatched searches keep their position."""
    if not len(searches) or not len(page):
        return searches
    page = page.sort_by("position")
    page_start = page["position"][0].as_py()
    starts, lower, upper, targets = (
        searches[name].to_numpy() for name in ("position", "lower", "upper", "watches")
    )
    offsets = starts - page_start
    for name in set(targets):
        sparse_table = [
            (page[f"min_{name}"].to_numpy(), page[f"max_{name}"].to_numpy())
        ]
        while (step := 1 << len(sparse_table) - 1) < len(sparse_table[-1][0]):
            mins, maxes = sparse_table[-1]
            sparse_table.append(
                (
                    np.minimum(mins[:-step], mins[step:]),
                    np.maximum(maxes[:-step], maxes[step:]),
                )
            )
        target_mask = targets == name
        for power, (mins, maxes) in reversed(list(enumerate(sparse_table))):
            in_band = (mins.take(offsets, mode="clip") > lower) & (
                maxes.take(offsets, mode="clip") < upper
            )
            offsets += (target_mask & in_band & (offsets < len(mins))) * (1 << power)
    found = offsets < len(page)
    results = {
        "position": pa.array(np.where(found, page_start + offsets, starts)),
        "_found": pa.array(found),
    }
    return pa.table(
        {name: results.get(name, searches[name]) for name in searches.column_names},
        searches.schema,
    )
