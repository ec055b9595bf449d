"""Check that every table write mode is idempotent."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import timestamp_at, list_data_files, collect_rows, unreadable
from tickweave.jobs.setup import create_tables
from tickweave.sources.inputs import read_history
from tickweave.sources.tables import (
    HISTORICAL_DATA,
    MARKET_DATA,
    ChangelogTable,
    KeyedTable,
    Load,
    AppendOnlyTable,
    ResultTable,
    TableSpec,
)
from tickweave.sources.warehouse import Warehouse

NOTES_SPEC = TableSpec("notes", "key int, note string, part int", "part", key=("key",))
CANDLES_SCHEMA = "id string, timestamp timestamp, close double, ingestion_timestamp timestamp, partition_date date"


def candles(spark, *days, pair="A-USD"):
    return spark.createDataFrame(
        [
            (pair, timestamp_at(days=day), 1.0, None, timestamp_at(days=day).date())
            for day in days
        ],
        CANDLES_SCHEMA,
    )


def notes(spark, *rows):
    return spark.createDataFrame(list(rows), NOTES_SPEC.schema)


def test_append_is_idempotent_per_load(spark, warehouse):
    table = AppendOnlyTable(warehouse, HISTORICAL_DATA)
    for load_id in ("first", "second", "second"):
        table.append(candles(spark, 0, 1), Load(load_id))
    assert collect_rows(table.stored(), "load_id") == [
        ("first",),
        ("first",),
        ("second",),
        ("second",),
    ]
    assert table.read(["partition_date=2024-01-01"]).count() == 2
    assert (
        table.read().dtypes
        == candles(spark).dtypes
        == read_history(spark, warehouse.folder).dtypes
    )


def test_catalog_exposes_only_declared_columns(spark, warehouse):
    tables = create_tables(warehouse)
    assert [spark.table(table.name).columns for table in tables] == [
        table.schema.names for table in tables
    ]
    assert [len(table.schema) for table in tables] == [10, 5]


def test_retried_load_does_not_read_files_from_other_loads(spark, warehouse):
    table = AppendOnlyTable(warehouse, HISTORICAL_DATA)
    table.append(candles(spark, 0, 1), Load("first"))
    with unreadable(list_data_files(table)):
        assert [
            table.append(candles(spark, 1, 2), Load("second")) for _ in range(2)
        ] == [2, 0]


def test_retried_load_registers_partitions_in_catalog(spark, warehouse):
    table = AppendOnlyTable(warehouse, NOTES_SPEC)
    df = notes(spark, (1, "a", 0), (2, "b", None))
    table.append(df, Load("first"))
    spark.sql(
        f"ALTER TABLE {table.name} DROP PARTITION (part = 0), PARTITION (part = null)"
    )
    assert table.append(df, Load("first")) == 0
    assert collect_rows(spark.table(table.name)) == collect_rows(df)


def test_upsert_versions_increment_across_table_instances(spark, warehouse):
    for note in ("z", "y", "x"):
        ChangelogTable(warehouse, NOTES_SPEC).upsert(notes(spark, (1, note, 0)))
    assert collect_rows(
        ChangelogTable(warehouse, NOTES_SPEC).stored(), "version", "note"
    ) == [(1, "z"), (2, "y"), (3, "x")]


def test_dataset_keeps_initial_bucket_count(spark, warehouse):
    root = warehouse.folder.rpartition("/")[0]
    assert [
        Warehouse(spark, root, warehouse.dataset, num_buckets).id_buckets
        for num_buckets in (64, 2)
    ] == [64, 64]


def test_retry_completes_partial_load_and_preserves_duplicates(spark, warehouse):
    table = AppendOnlyTable(warehouse, HISTORICAL_DATA)
    table.append(candles(spark, 0), Load("cut-short", is_new=True))
    table.append(candles(spark, 0, 0, 0, 1), Load("cut-short"))
    assert collect_rows(table.read()) == collect_rows(candles(spark, 0, 0, 0, 1))


def test_orphaned_task_files_are_not_committed_by_next_load(spark, warehouse):
    table = AppendOnlyTable(warehouse, HISTORICAL_DATA)
    table.append(candles(spark, 0), Load("first"))
    (data_file,) = list_data_files(table)
    # Output from a completed task is staged here until the job commits.
    staging_dir = (
        data_file.parents[1]
        / "_temporary/0/task_202401010000_0001_m_000000"
        / data_file.parent.name
    )
    staging_dir.mkdir(parents=True)
    shutil.copy(data_file, staging_dir / "orphan.parquet")
    table.append(candles(spark, 1), Load("second"))
    assert collect_rows(table.read()) == collect_rows(candles(spark, 0, 1))


def test_create_tables_recovers_existing_data_files(spark, warehouse):
    AppendOnlyTable(warehouse, HISTORICAL_DATA).append(
        candles(spark, 0, 1), Load("first")
    )
    spark.sql(f"DROP TABLE {warehouse.qualified(HISTORICAL_DATA.name)}")
    reopened = Warehouse(spark, warehouse.folder.rpartition("/")[0], warehouse.dataset)
    assert [spark.table(table.name).count() for table in create_tables(reopened)] == [
        0,
        2,
    ]


def test_load_with_null_in_required_column_fails_atomically(spark, warehouse):
    table = AppendOnlyTable(warehouse, HISTORICAL_DATA)
    with pytest.raises(PySparkException, match="historical_data.id is required"):
        table.append(
            candles(spark, 0).union(candles(spark, 1, pair=None)), Load("first")
        )
    assert table.read().isEmpty()


def test_snapshot_files_are_clustered_by_currency(spark, warehouse):
    table = AppendOnlyTable(warehouse, MARKET_DATA)
    rows = [
        (
            "X",
            str(i * 7 % 10),
            str(i * 3 % 4),
            *[None] * 6,
            timestamp_at(days=i % 2).date(),
        )
        for i in range(99)
    ]
    table.append(spark.createDataFrame(rows, table.schema), Load("first"))
    assert len(list_data_files(table)) == 2
    for path in list_data_files(table):
        currencies = [
            (row["base_currency"], row["quote_currency"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert currencies == sorted(currencies)


def test_overwrite_removes_stale_partitions(spark, warehouse):
    table = ResultTable(warehouse, NOTES_SPEC)
    table.overwrite(notes(spark, (1, "old", 0), (2, "old", 1)))
    assert (
        collect_rows(table.overwrite(notes(spark, (3, "new", 1))))
        == collect_rows(spark.table(table.name))
        == [(3, "new", 1)]
    )


def test_upsert_does_not_rewrite_unaffected_partitions(spark, warehouse):
    table = KeyedTable(warehouse, NOTES_SPEC)
    table.upsert(notes(spark, (1, "old", 0), (2, "old", 0), (3, "old", 1)))
    unaffected_files = {
        path for path in list_data_files(table) if path.parent.name == "part=1"
    }
    table.upsert(notes(spark, (2, "new", 0), (4, "new", 2)))
    assert collect_rows(table.read()) == [
        (1, "old", 0),
        (2, "new", 0),
        (3, "old", 1),
        (4, "new", 2),
    ]
    assert unaffected_files and unaffected_files <= list_data_files(table)


def test_next_upsert_recovers_merge_interrupted_during_partition_swap(
    spark, warehouse, monkeypatch
):
    table = KeyedTable(warehouse, NOTES_SPEC)
    table.upsert(notes(spark, (1, "old", 0), (2, "old", 0)))

    def drop_partition_and_fail(rows, overwrite):
        for path in list_data_files(table):
            path.unlink()
        raise OSError("out of power")

    monkeypatch.setattr(table, "_insert", drop_partition_and_fail)
    with pytest.raises(OSError, match="out of power"):
        table.upsert(notes(spark, (2, "new", 0)))

    reopened = KeyedTable(warehouse, NOTES_SPEC)
    reopened.upsert(notes(spark, (3, "newer", 0)))
    assert collect_rows(reopened.read()) == [
        (1, "old", 0),
        (2, "new", 0),
        (3, "newer", 0),
    ]


def test_changelog_is_append_only_and_view_returns_latest_version(spark, warehouse):
    table = ChangelogTable(warehouse, NOTES_SPEC)
    table.upsert(notes(spark, (1, "old", 0), (2, "old", 0)))
    original_files = list_data_files(table)
    table.upsert(notes(spark, (2, None, 0)))
    assert original_files < list_data_files(table)
    assert (
        collect_rows(table.read())
        == collect_rows(spark.table(warehouse.qualified("notes")))
        == [(1, "old", 0), (2, None, 0)]
    )


def test_compaction_drops_superseded_versions_only_in_partitions_over_file_limit(
    spark, warehouse
):
    table = ChangelogTable(warehouse, NOTES_SPEC)
    assert table.compact() == []
    table.upsert(notes(spark, (1, "old", 0), (2, "old", None), (3, "old", 1)))
    table.upsert(notes(spark, (1, "new", 0), (2, "new", None)))
    assert set(table.compact(max_files=1)) == {
        "part=0",
        "part=__HIVE_DEFAULT_PARTITION__",
    }
    assert len(list_data_files(table)) == 3
    assert collect_rows(table.stored(), "key", "note") == [
        (1, "new"),
        (2, "new"),
        (3, "old"),
    ]
