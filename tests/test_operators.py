"""Check the blockwise operators against plain loops, using blocks so small that most rows lie on a boundary."""

from __future__ import annotations

import random
from itertools import accumulate, groupby
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, timestamp_seconds

from spreadloom.functions.times import SECOND
from spreadloom.operators import blocks as block_cutting
from spreadloom.operators.asof import asof_join
from spreadloom.operators.blocks import (
    SeriesSpec,
    deduplicate_in_blocks,
    separate_skewed_blocks,
    tick_series,
)
from spreadloom.operators.components import connected_components
from spreadloom.operators.dedupe import keep_max_per_key
from spreadloom.operators.neighbours import filter_by_neighbours
from spreadloom.operators.ordered import (
    with_preceding_max,
    with_preceding_sum,
    with_position,
)
from spreadloom.operators.pages import PageSpec, with_moving_means
from spreadloom.operators.passage import first_passage
from spreadloom.operators.runs import merge_intervals, merge_runs
from spreadloom.operators.smoothing import SmoothingSpec, smoothing_pages, with_smoothed
from tests.support import assert_same_rows, timestamp_at, make_df, collect_sorted_rows


def make_small_block_series() -> SeriesSpec:
    return SeriesSpec(("symbol",), ("step",), expr("floor(step / 7)"))


def test_keep_max_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    df = make_df(
        spark,
        [("A", 1, 9), ("A", 2, None), ("A", None, 99), (None, 0, 0), (None, 0, 1)],
        "key string, rank int, value int",
    )
    assert collect_sorted_rows(keep_max_per_key(df, ["key"], ["rank"])) == [
        (None, 0, 1),
        ("A", 2, None),
    ]


def test_running_aggregates_span_empty_blocks_and_skip_nulls(spark):
    rng, rows, expected = random.Random(1), [], []
    for symbol in "AB":
        values = []
        for step in sorted(rng.sample(range(-100, 200), 60)):
            value, preceding_non_null = rng.choice([None, rng.randrange(-50, 50)]), [
                value for value in values if value is not None
            ]
            rows.append((symbol, step, value))
            expected.append(
                (
                    symbol,
                    step,
                    value,
                    max(preceding_non_null, default=None),
                    sum(preceding_non_null),
                    len(values),
                )
            )
            values.append(value)
    result = with_preceding_max(
        make_df(spark, rows, "symbol string, step long, value long"),
        make_small_block_series(),
        top=col("value"),
    )
    result = with_position(
        with_preceding_sum(result, make_small_block_series(), total=col("value")),
        make_small_block_series(),
    )
    assert_same_rows(result, expected)


def test_ticks_sharing_one_timestamp_are_split_into_balanced_blocks(spark):
    ticks = spark.range(60_000).selectExpr(
        "'A' AS symbol", "timestamp_millis(greatest(id, 30000)) AS time", "id AS seq"
    )
    deduplicated_df, series = deduplicate_in_blocks(ticks.union(ticks), tick_series())
    blocks = collect_sorted_rows(
        series.with_block(deduplicated_df)
        .groupBy("_block")
        .agg(F.min("seq"), F.max("seq"), count("*"))
    )
    assert (
        max(block[3] for block in blocks) < 6000
        and sum(block[3] for block in blocks) == 60_000
    )
    assert all(earlier[2] < later[1] for earlier, later in zip(blocks, blocks[1:]))
    assert (
        separate_skewed_blocks(
            ticks.withColumn("time", timestamp_seconds("seq")), tick_series()
        )[1]
        is None
    )


def test_only_skewed_hour_is_reshuffled(spark, monkeypatch):
    shuffled_row_counts = []
    original_split_evenly = block_cutting.split_evenly

    def split_evenly_spy(df, series):
        shuffled_row_counts.append(df.count())
        return original_split_evenly(df, series)

    monkeypatch.setattr(block_cutting, "split_evenly", split_evenly_spy)
    seconds_expr = (
        "CASE WHEN id < 18000 THEN 10 * id WHEN id < 38000 THEN 180000 ELSE 10 * id END"
    )
    ticks = spark.range(60_000).selectExpr(
        "'A' AS symbol", f"timestamp_seconds({seconds_expr}) AS time", "id AS seq"
    )
    numbered_df = with_position(
        *deduplicate_in_blocks(ticks.union(ticks), tick_series())
    )
    assert numbered_df.selectExpr("count(*)", "count_if(position = seq)").first() == (
        60_000,
        60_000,
    )
    assert shuffled_row_counts == [20_000]


@pytest.mark.parametrize("page_rows", [8, 1000])
def test_first_passage_is_found_at_any_distance(spark, page_rows):
    rng = random.Random(3)
    values = [(rng.gauss(0, 1), rng.gauss(0, 2)) for _ in range(256)]
    thresholds = [float(threshold) for threshold in range(8)] * 20
    search_rows = [
        ("A", rng.randrange(257), rng.choice("xy"), -threshold, threshold)
        for threshold in thresholds
    ]

    def find_first_crossing(start: int, column: str, threshold: float) -> int | None:
        return next(
            (
                position
                for position in range(start, 256)
                if abs(values[position]["xy".index(column)]) >= threshold
            ),
            None,
        )

    rows = [("A", position, *pair) for position, pair in enumerate(values)]
    series_df = make_df(spark, rows, "symbol string, position long, x double, y double")
    searches_df = make_df(
        spark,
        search_rows,
        "symbol string, position long, watches string, lower double, upper double",
    )
    expected = [
        ("A", find_first_crossing(start, column, upper), column, lower, upper)
        for _, start, column, lower, upper in search_rows
    ]
    assert_same_rows(first_passage(series_df, searches_df, page_rows), expected)


def test_neighbour_window_spans_short_and_empty_blocks(spark):
    steps = sorted(random.Random(5).sample(range(300), 90)) + list(range(300, 400))
    values = [random.Random(step).randrange(20) for step in steps]
    padded = [None, *values, None]
    df = make_df(
        spark,
        [("A", *pair) for pair in zip(steps, values)],
        "symbol string, step long, value int",
    )
    peaks = filter_by_neighbours(
        df, make_small_block_series(), "value", 1, expr("value = array_max(nearby)")
    )
    windows = {step: padded[index : index + 3] for index, step in enumerate(steps)}
    expected = {
        step: window
        for step, window in windows.items()
        if window[1] == max(value or 0 for value in window)
    }
    assert collect_sorted_rows(peaks.select("step", "nearby")) == list(expected.items())


@pytest.mark.parametrize("size", [4, 64])
def test_moving_averages_do_not_depend_on_page_size(spark, size):
    values = [random.Random(index).random() for index in range(100)]
    values[10] = 1e18
    pages = PageSpec(before=24, size=size)
    df = make_df(
        spark,
        [("A", *pair) for pair in enumerate(values)],
        "symbol string, position long, value double",
    )
    result = pages.own(with_moving_means(pages.split(df), pages, "value", (3, 10, 25)))
    expected = [
        (
            index,
            *[
                fmean(values[index + 1 - n : index + 1]) if index >= n - 1 else None
                for n in (3, 10, 25)
            ],
        )
        for index in range(100)
    ]
    assert_same_rows(
        result.select("position", "mean_3", "mean_10", "mean_25"), expected
    )


@pytest.mark.parametrize("size", [5, None])
def test_paged_smoothing_matches_sequential_recurrence(spark, size):
    values = [random.Random(index).uniform(-1e6, 1e6) for index in range(1000)]
    specs = {
        "quick": SmoothingSpec.exponential("value", 2),
        "slow": SmoothingSpec.exponential("value", 500),
        "wilder": SmoothingSpec.wilder("value", 14, first=3),
    }
    pages = PageSpec(size=size) if size else smoothing_pages(*specs.values())

    def smooth_sequentially(spec: SmoothingSpec) -> list:
        initial_mean = fmean(values[spec.first : spec.start + 1])
        return [None] * spec.start + list(
            accumulate(
                values[spec.start + 1 :],
                lambda mean, value: mean + (value - mean) * spec.weight,
                initial=initial_mean,
            )
        )

    df = make_df(
        spark,
        [("A", *pair) for pair in enumerate(values)],
        "symbol string, position long, value double",
    )
    result = with_smoothed(pages.assign(df), pages, **specs).select("position", *specs)
    assert_same_rows(
        result, zip(range(1000), *map(smooth_sequentially, specs.values()))
    )


def test_runs_merge_across_blocks_but_not_across_filtered_out_runs(spark):
    rng = random.Random(2)
    values = [
        value
        for _ in range(120)
        for value in [rng.randrange(2)] * rng.choice([1, 1, 1, 2, 3, 20])
    ]
    lengths = [len(list(run)) for _, run in groupby(values)]
    expected = [
        ("A", start, values[start], length)
        for start, length in zip(accumulate(lengths, initial=0), lengths)
        if length >= 3
    ]

    df = make_df(
        spark,
        [("A", *pair, 1) for pair in enumerate(values)],
        "symbol string, step long, value int, length long",
    )
    aggregations = [F.max("value").alias("value"), F.sum("length").alias("length")]
    runs = merge_runs(
        df,
        make_small_block_series(),
        lambda window: lag("value").over(window) == col("value"),
        aggregations,
        col("length") >= 3,
    )
    assert_same_rows(runs, expected)


def test_long_interval_merges_with_overlapping_intervals_in_later_blocks(spark):
    day_ranges = [(0, 50), (0, 1), (10, 11), (20, 21), (50, 52), (53, 54), (53, 54)]
    df = make_df(
        spark,
        [
            ("A", timestamp_at(days=start), timestamp_at(days=end), 1)
            for start, end in day_ranges
        ],
        "symbol string, since timestamp, until timestamp, size long",
    )
    assert collect_sorted_rows(merge_intervals(df, "since", "until", "size")) == [
        ("A", timestamp_at(), timestamp_at(days=52), 5),
        ("A", timestamp_at(days=53), timestamp_at(days=54), 2),
    ]


@pytest.mark.parametrize("tolerance", [None, 90 * SECOND])
def test_asof_join_finds_latest_event(spark, tolerance):
    rng = random.Random(3)
    events = [
        (rng.choice("AB"), timestamp_at(0, 30 * rng.randrange(10, 200)), seq)
        for seq in range(80)
    ]
    left_rows = [
        (symbol, timestamp_at(0, step / 4)) for symbol in "AC" for step in range(25_200)
    ]

    def find_latest_seq(symbol, time):
        candidates = [
            event[1:]
            for event in events
            if event[0] == symbol
            and event[1] <= time <= (event[1] + tolerance if tolerance else time)
        ]
        return max(candidates)[1] if candidates else None

    left_df = make_df(spark, left_rows, "symbol string, time timestamp")
    events_df = make_df(spark, events, "symbol string, time timestamp, seq long")
    result = asof_join(left_df, events_df, "event", tolerance).select(
        "symbol", "time", "event.seq"
    )
    assert_same_rows(result, [(*row, find_latest_seq(*row)) for row in left_rows])


def test_connected_components_of_long_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(50, leaf) for leaf in range(10, 20)],
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    nodes_by_root = {100: range(101, 200), 10: [*range(11, 20), 50], 1: [2, 3]}
    expected = [(node, root) for root, nodes in nodes_by_root.items() for node in nodes]
    assert_same_rows(
        connected_components(
            make_df(spark, edges, "one int, other int"), "one", "other"
        ),
        expected,
    )
