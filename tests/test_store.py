from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spreadloom.operators.keys import UniqueKeyError
from spreadloom.schemas import SPREAD_BARS
from spreadloom.store import catalog, datasets, export, spread_store, tables
from spreadloom.store.spread_store import SpreadStore
from tests.support import (
    NAN,
    disable_partition_coalescing,
    timestamp_at,
    get_parquet_mtimes,
    make_df,
    collect_sorted_rows,
    write_table,
)

SCHEMA = SPREAD_BARS.simpleString()


def make_bar(
    symbol: str, minute: int | None, spread: float | None = 1.0, month: int = 1
) -> tuple:
    time = None if minute is None else f"2024.{month:02d}.01 00:{minute:02d}:00"
    return symbol, time, 1.0, 1.0, 1.0, 1.0, 1, spread


@pytest.fixture
def store(spark, tmp_path) -> SpreadStore:
    return SpreadStore(spark, str(tmp_path / "a store, with a comma"))


def test_load_inserts_only_new_keys_and_returns_counts(spark, store):
    store.append(make_df(spark, [make_bar("A", 0, 5.0), make_bar("B", 0)], SCHEMA))
    batch_df = make_df(
        spark, [make_bar("A", 0, 9.0), make_bar("A", 1), make_bar("B", 0)], SCHEMA
    )
    assert collect_sorted_rows(store.load(batch_df)) == [("A", 1), ("B", 0)]
    assert collect_sorted_rows(store.load(batch_df)) == [("A", 0), ("B", 0)]
    assert collect_sorted_rows(store.read()) == [
        make_bar("A", 0, 5.0),
        make_bar("A", 1),
        make_bar("B", 0),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [make_bar("A", 0), make_bar("A", 0, 2.0)],
        [make_bar("A", 0), make_bar("A", None)],
    ],
    ids=["repeated", "null"],
)
def test_batch_with_duplicate_or_null_key_is_rejected_before_write(spark, store, rows):
    batch_df = make_df(spark, rows, SCHEMA)
    for operation in (
        store.load,
        store.upsert,
        lambda bars: spread_store.check_keys(bars, strict=True),
    ):
        with pytest.raises(UniqueKeyError):
            operation(batch_df)
    assert not get_parquet_mtimes(store.path)


def test_append_ignores_uncommitted_files_from_killed_job(spark, store):
    uncommitted_file = (
        Path(store.path)
        / "_temporary/0/task_202401010000_0001_m_000000/symbol_folder=A/part-0.parquet"
    )
    write_table(uncommitted_file, "stored_bars", [make_bar("A", 0)])
    store.load(make_df(spark, [make_bar("A", 0)], SCHEMA))
    assert collect_sorted_rows(store.read()) == [make_bar("A", 0)]


def test_overwrite_and_upsert_do_not_modify_other_symbol_partitions(spark, store):
    store.append(make_df(spark, [make_bar("a", 0)], SCHEMA))
    mtimes_before = get_parquet_mtimes(store.path)
    store.overwrite(make_df(spark, [make_bar("A", 9)], SCHEMA))
    store.overwrite(make_df(spark, [make_bar("A", 0), make_bar("A", 1)], SCHEMA))
    actions_df = store.upsert(
        make_df(spark, [make_bar("A", 1, None), make_bar("A", 2)], SCHEMA)
    )

    assert [row[-1] for row in collect_sorted_rows(actions_df)] == [
        "replaced",
        "inserted",
    ]
    assert collect_sorted_rows(store.read()) == [
        make_bar("A", 0),
        make_bar("A", 1, None),
        make_bar("A", 2),
        make_bar("a", 0),
    ]
    assert mtimes_before.items() <= get_parquet_mtimes(store.path).items()


def test_compaction_recovers_from_interrupted_overwrite_without_data_loss(
    spark, store, monkeypatch
):
    store.append(
        make_df(
            spark,
            [
                make_bar("A", 0, NAN),
                make_bar("A", 0, 2.0),
                make_bar("A", None),
                make_bar("B", 0),
                make_bar("C", None),
            ],
            SCHEMA,
        )
    )

    def drop_partition_and_fail(*_):
        shutil.rmtree(Path(store.path) / "symbol_folder=A")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "overwrite_partitions", drop_partition_and_fail)
        store.compact()

    with pytest.warns(UserWarning, match="_staged/.* can be deleted"):
        SpreadStore(spark, store.path).compact()
    for _ in range(2):
        SpreadStore(spark, store.path).compact()
        assert collect_sorted_rows(store.read()) == [
            make_bar("A", 0, 2.0),
            make_bar("B", 0),
        ]
        assert collect_sorted_rows(spark.read.parquet(store.set_aside_path)) == [
            make_bar("A", None),
            make_bar("C", None),
        ]

    store.load(make_df(spark, [make_bar("A", 1)], SCHEMA))
    store.recover()
    assert store.read_symbol("A").count() == 2


def test_has_batch_raises_when_stream_batch_id_resets(spark, store):
    store.rewrite(make_df(spark, [make_bar("A", 0)], SCHEMA), batch_id=4)
    assert store.has_batch(4) and not store.has_batch(5)
    with pytest.raises(RuntimeError, match="lost its progress"):
        store.has_batch(0)


def test_repair_rewrites_only_symbols_with_invalid_rows(spark, store):
    store.append(make_df(spark, [make_bar("B", 0)], SCHEMA))
    mtimes_before = get_parquet_mtimes(store.path)
    store.append(
        make_df(
            spark, [make_bar("A", 0), make_bar("A", 0), make_bar("N", 0, NAN)], SCHEMA
        )
    )
    store.repair()
    assert collect_sorted_rows(store.read()) == [
        make_bar("A", 0),
        make_bar("B", 0),
        make_bar("N", 0, None),
    ]
    assert mtimes_before.items() <= get_parquet_mtimes(store.path).items()


@pytest.mark.parametrize("spans_at_most", [10, 1])
def test_read_near_prunes_partitions_not_in_batch(
    spark, store, monkeypatch, spans_at_most
):
    monkeypatch.setattr(tables, "MAX_SPANS", spans_at_most)
    store.append(
        make_df(
            spark,
            [
                make_bar(symbol, 0, month=month)
                for symbol in "ABC"
                for month in (1, 2, 3)
            ],
            SCHEMA,
        )
    )
    # Corrupt the files in partitions that should be pruned, so any attempt to read them fails.
    for partition_dir in ("symbol_folder=A/month=2024-02", "symbol_folder=C"):
        for file in get_parquet_mtimes(f"{store.path}/{partition_dir}"):
            file.write_text("not Parquet")
    batch_df = make_df(
        spark,
        [
            make_bar("A", 5),
            make_bar("B", 5),
            make_bar("D", 5),
            make_bar("A", 0, month=3),
        ],
        SCHEMA,
    )
    assert collect_sorted_rows(store.read_near(batch_df)) == [
        make_bar("A", 0),
        make_bar("A", 0, month=3),
        make_bar("B", 0),
    ]
    assert collect_sorted_rows(store.read_near(batch_df, along="time")) == [
        make_bar("A", 0, month=3)
    ]


def test_read_near_skips_intervening_hours_for_late_arriving_rows(spark, tmp_path):
    schema = "symbol string, time timestamp"
    table = tables.Table(spark, str(tmp_path), schema, tables.by_day("time"))
    table.append(
        make_df(spark, [("A", timestamp_at(60 * hour)) for hour in range(48)], schema)
    )
    incoming_rows = [
        ("A", timestamp_at(60)),
        ("A", timestamp_at(60 * 30)),
        ("A", timestamp_at(60 * 47)),
    ]
    assert (
        collect_sorted_rows(
            table.read_near(make_df(spark, incoming_rows, schema), along="time")
        )
        == incoming_rows
    )


def test_compaction_removes_symbol_with_only_null_times_from_store_and_catalog(
    spark, store
):
    store.append(
        make_df(
            spark, [make_bar("A", 0), make_bar("A", 0), make_bar("C", None)], SCHEMA
        )
    )
    catalog.register_table(store, "compacted_bars")
    assert spark.table("compacted_bars").count() == 3
    store.compact()
    assert collect_sorted_rows(
        spark.table("compacted_bars").select(*SPREAD_BARS.names)
    ) == [make_bar("A", 0)]
    assert spread_store.check_keys(store.read(), strict=True).count() == 0


def test_repair_revalidates_keys_only_after_unvalidated_append(
    spark, store, monkeypatch
):
    store.append(make_df(spark, [make_bar("A", 0)], SCHEMA))
    store.repair()
    store.load(make_df(spark, [make_bar("A", 1, NAN)], SCHEMA))
    with monkeypatch.context() as patch:
        patch.delattr(tables.Table, "read")
        store.repair()
    store.append(make_df(spark, [make_bar("A", 0)], SCHEMA))
    store.repair()
    assert collect_sorted_rows(store.read()) == [
        make_bar("A", 0),
        make_bar("A", 1, None),
    ]


def test_store_without_month_partitions_is_rejected(spark, tmp_path):
    write_table(
        tmp_path / "symbol_folder=A/part-0.parquet", "stored_bars", [make_bar("A", 0)]
    )
    with pytest.raises(ValueError, match="adopt"):
        SpreadStore(spark, str(tmp_path))


def test_export_is_sorted_across_part_files_and_overwrites_previous_export(
    spark, store, tmp_path
):
    path = str(tmp_path / "export")
    rows = (
        [make_bar("A", minute) for minute in range(59, -1, -1)]
        + [make_bar("A", 7)] * 200
        + [make_bar("A", None), make_bar("a", 0)]
    )
    store.append(make_df(spark, rows, SCHEMA))
    export.export_history(make_df(spark, [make_bar("A", 0, 99.0)], SCHEMA), path)
    with disable_partition_coalescing(spark):
        export.export_history(store.read(), path)

    files = sorted(Path(path, "symbol_folder=A").glob("*.parquet"))
    rows_per_file = [
        [tuple(row.values()) for row in pq.ParquetFile(file).read().to_pylist()]
        for file in files
    ]
    assert max(map(len, rows_per_file)) < 100
    assert sum(rows_per_file, []) == collect_sorted_rows(rows)[:-1]
    numbered_df = export.read_export_numbered(spark, path).where("symbol = 'A'")
    assert collect_sorted_rows(numbered_df) == [
        ("A", row_number, *row[1:])
        for row_number, row in enumerate(sum(rows_per_file, []), 1)
    ]


def test_append_or_create_keeps_duplicates_and_rejects_schema_mismatch(spark, tmp_path):
    path = str(tmp_path / "notes")
    schema = "name string, amount long"
    assert datasets.append_or_create(spark, [], path, schema).count() == 0
    datasets.append_or_create(spark, [("x", 1), ("y", 2)], path, schema)
    result = datasets.append_or_create(spark, [(1, "x")], path, ["amount", "name"])
    assert collect_sorted_rows(result) == [("x", 1), ("x", 1), ("y", 2)]
    with pytest.raises(ValueError, match="columns"):
        datasets.append_or_create(spark, [("x", 1.5)], path, ["name", "amount"])


def test_write_if_absent_writes_once_and_ignores_uncommitted_write(spark, tmp_path):
    (tmp_path / "_temporary/0").mkdir(parents=True)
    datasets.write_if_absent(spark, [("x", 1)], str(tmp_path), ["name", "amount"])
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert collect_sorted_rows(
        datasets.write_if_absent(spark, [(2.5,)], str(tmp_path), ["other"])
    ) == [("x", 1)]
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_registered_table_reflects_store_updates_but_snapshot_does_not(
    spark, store, tmp_path
):
    catalog.register_table(store, "live_view")
    assert spark.table("live_view").count() == 0
    store.append(make_df(spark, [make_bar("A", 0)], SCHEMA))
    catalog.create_table_from_dataset(store, "snapshot", str(tmp_path / "copy"))
    store.append(make_df(spark, [make_bar("B", 0)], SCHEMA))
    catalog.register_table(store, "live_view")

    assert spark.table("live_view").count() == 2
    assert collect_sorted_rows(
        catalog.create_table_from_dataset(store, "snapshot", str(tmp_path / "copy"))
    ) == [make_bar("A", 0)]
    reregistered_df = catalog.create_table_from_dataset(
        store, "snapshot_in_new_catalog", str(tmp_path / "copy")
    )
    assert collect_sorted_rows(reregistered_df) == [make_bar("A", 0)]
