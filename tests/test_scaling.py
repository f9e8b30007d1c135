"""Tests for query plan and session properties that only matter at scale or on a cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, spark_partition_id

from spreadloom.menu import QUERIES
from spreadloom.operators import blocks, joins
from spreadloom.operators.blocks import (
    SeriesSpec,
    bar_series,
    deduplicate_in_blocks,
    tick_series,
)
from spreadloom.operators.ordered import with_position
from spreadloom.operators.runs import merge_runs
from spreadloom.session import read_once, new_scratch_path, get_checkpoint_dir
from spreadloom.sources.landing import LandingZone
from spreadloom.store.revisions import RevisedTable
from spreadloom.streaming.bars import LiveSpreadBars
from tests.support import (
    disable_partition_coalescing,
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_sorted_rows,
    session_setting,
)


def get_executed_plan(df: DataFrame, capsys) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    capsys.readouterr()
    df.explain()
    return re.sub(r"#\d+L?", "", capsys.readouterr().out.split("== Initial Plan ==")[0])


def test_time_range_is_pushed_down_and_ticks_are_preaggregated_before_single_shuffle(
    spark, sample_dir, capsys
):
    plan = get_executed_plan(
        QUERIES["primary_minute_summary"](spark, sample_dir).select(
            "symbol", "spread_tick"
        ),
        capsys,
    )
    assert "GreaterThanOrEqual(datetime,1704067200000)" in plan
    assert (
        "ReadSchema: struct<symbol:string,datetime:bigint,bid:double,ask:double>"
        in plan
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_sum"
    )


def test_string_time_filter_is_pushed_down_to_store_scan(spark, sample_dir, capsys):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = get_executed_plan(
            QUERIES["filter_time_range"](spark, sample_dir), capsys
        )
    assert (
        "GreaterThanOrEqual(time,2024.01.01 00:00:00), LessThanOrEqual(time,2025.01.31 00:00:00)"
        in plan
    )


def test_join_bars_ticks_adds_no_extra_shuffle(spark, sample_dir, capsys):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_executed_plan(QUERIES["join_bars_ticks"](spark, sample_dir), capsys)
    assert (
        re.findall(r"Exchange (\w+\(.*?), \d+\)", plan)
        == ["hashpartitioning(minute, symbol"] * 2
    )


def test_spread_bars_are_not_shuffled_by_symbol_alone(spark, sample_dir, capsys):
    # Only the instruments table fits under this broadcast threshold, as it would at scale.
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "40k"):
        plan = get_executed_plan(
            QUERIES["project_spread_bars"](spark, sample_dir), capsys
        )
    assert (
        re.findall(r" Exchange (\w+\(.*?), \d+\)", plan)
        == ["hashpartitioning(minute, symbol"] * 2
    )


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, monkeypatch, capsys, rows, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_executed_plan(
            spark.range(100).join(joins.broadcast_if_small(spark.range(rows)), "id"),
            capsys,
        )
    assert ("BroadcastExchange" in plan) == is_broadcast


@pytest.mark.parametrize(
    "name", ["tick_count_bars", "tick_spikes", "moving_average_bands"]
)
def test_ordered_query_final_plan_has_single_scan_and_runs_in_jvm(
    spark, sample_dir, capsys, name
):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir), capsys)
    assert plan.count("FileScan") == 1
    assert not re.search(
        "Python|Pandas|SinglePartition|Cartesian|NestedLoop|BroadcastExchange", plan
    )


def test_row_numbering_distributes_single_symbol_across_partitions(spark):
    bars = spark.range(600_000).selectExpr(
        "'A' AS symbol", "timestamp_seconds(60 * id) AS minute"
    )
    numbered_df = with_position(bars, bar_series())
    with disable_partition_coalescing(spark):
        partition_stats = (
            numbered_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("position"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < 200_000
    assert max(row[2] for row in partition_stats) == 599_999


def test_partition_count_scales_with_tick_count(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    ticks = session.range(1_200_000).selectExpr(
        "'A' AS symbol", "timestamp_seconds(id) AS time", "id AS seq"
    )
    deduplicated_df, _ = deduplicate_in_blocks(ticks, tick_series())
    partition_sizes_df = (
        deduplicated_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    sizes = [size for _, size in partition_sizes_df.collect()]
    assert max(sizes) < 600_000 and sum(sizes) == 1_200_000
    assert (
        get_executed_plan(partition_sizes_df, capsys).count(
            "Exchange hashpartitioning(_block"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["stale_quote_runs", "tick_count_bars", "time_weighted_spread"]
)
def test_smaller_partitions_preserve_results_and_add_no_shuffle(
    spark, awkward_dir, monkeypatch, capsys, name
):
    baseline_df = QUERIES[name](spark, awkward_dir)
    monkeypatch.setattr(
        blocks, "_TASK_ROWS", LandingZone(spark, awkward_dir).quotes().count() // 10
    )
    repartitioned_df = QUERIES[name](spark, awkward_dir)
    plan = get_executed_plan(repartitioned_df, capsys)
    assert "REPARTITION_BY_NUM" in plan
    assert plan.count(" Exchange") == get_executed_plan(baseline_df, capsys).count(
        " Exchange"
    )
    assert_same_rows(repartitioned_df, baseline_df)


def test_merge_runs_filters_single_row_runs_inside_block_before_aggregation(spark):
    df = spark.range(300).selectExpr(
        "'A' AS symbol",
        "id AS step",
        "if(id BETWEEN 99 AND 101, 99, id) AS value",
        "if(id = 50, 3L, 1L) AS length",
    )
    guarded_length_expr = "if(step IN (0, 50, 99, 100, 101, 199, 200, 299), length, raise_error('aggregated'))"
    runs = merge_runs(
        df,
        SeriesSpec(("symbol",), ("step",), expr("step div 100")),
        lambda window: lag("value").over(window) == col("value"),
        [expr("max(value) AS value"), expr(f"sum({guarded_length_expr}) AS length")],
        col("length") >= 3,
    )
    assert collect_sorted_rows(runs) == [("A", 50, 50, 3), ("A", 99, 99, 3)]


def test_live_spread_bars_read_prunes_intermediate_columns(spark, tmp_path, capsys):
    job = LiveSpreadBars(
        spark, str(tmp_path), make_df(spark, [], "symbol string, contract double")
    )
    job.table.log.folder.create()
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        job.read().explain()
    (read_schema,) = re.findall("ReadSchema: (.*)", capsys.readouterr().out)
    assert "spread:" in read_schema and not re.search("bar:|_sum:|_count:", read_schema)


def test_before_returns_each_prior_row_once_through_end_of_last_stored_day(
    spark, tmp_path, capsys
):
    schema = "symbol string, minute timestamp"
    table = RevisedTable(spark, str(tmp_path), schema, "minute")
    stored_rows = [("A", timestamp_at()), ("A", timestamp_at(1439, days=1))]
    keys_df = make_df(
        spark,
        [
            *stored_rows * 50,
            ("A", timestamp_at(days=2)),
            (None, timestamp_at()),
            ("A", None),
        ],
        schema,
    )
    assert collect_sorted_rows(table.before(0, keys_df)) == []
    table.revise(
        make_df(
            spark, [*stored_rows, ("B", timestamp_at()), (None, timestamp_at())], schema
        ),
        0,
    )
    assert (
        collect_sorted_rows(table.before(1, keys_df).select("symbol", "minute"))
        == stored_rows
    )
    # Keys are deduplicated within each partition before the shuffle.
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(table.before(1, keys_df), capsys)
    )


def test_read_once_persists_to_disk_only_and_unpersists_on_failure(spark):
    df = spark.range(17)
    with pytest.raises(InterruptedError), read_once(df):
        assert df.storageLevel.useDisk and not df.storageLevel.useMemory
        raise InterruptedError
    assert not df.storageLevel.useDisk


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
