"""Tests that upserts into a keyed table shuffle existing rows at most once."""

from tests.support import assert_same_rows, list_data_files, collect_rows
from tests.test_plans import final_plan
from tickweave.session import session_settings
from tickweave.sources import tables
from tickweave.sources.tables import KeyedTable, TableSpec

PRICES_SPEC = TableSpec(
    "prices", "id bigint, price bigint, part bigint", "part", key=("id",)
)


def test_upsert_shuffles_existing_rows_once(
    spark, warehouse, many_partitions, monkeypatch
):
    table = KeyedTable(warehouse, PRICES_SPEC)
    table.replace_partitions(
        spark.range(100).selectExpr("id", "1 AS price", "id % 3 AS part")
    )
    updates_df = spark.range(90, 110).selectExpr("id", "2 AS price", "id % 3 AS part")
    plans = []
    original_rewrite = table._rewrite
    original_arranged = table._arranged

    def capture_plan(df):
        plans.append(final_plan(df))
        return df

    monkeypatch.setattr(
        table, "_rewrite", lambda df: original_rewrite(capture_plan(df))
    )
    monkeypatch.setattr(
        table, "_arranged", lambda *args: capture_plan(original_arranged(*args))
    )
    table.upsert(updates_df)
    assert [plan.count("Exchange") for plan in plans] == [1, 0]
    assert collect_rows(table.read(), "id", "price") == [
        (key, 1 if key < 90 else 2) for key in range(110)
    ]


def test_upsert_shuffles_only_rows_in_updated_key_range(
    spark, warehouse, many_partitions, monkeypatch
):
    table = KeyedTable(warehouse, PRICES_SPEC)
    existing_df = spark.range(60_000).selectExpr(
        "nullif(id, 0) AS id", "1L AS price", "nullif(id % 2, 0) AS part"
    )
    table.replace_partitions(existing_df)
    shuffled_counts = []
    original_exchanged = tables._exchanged

    def count_and_exchange(df, *args):
        shuffled_counts.append(df.count())
        return original_exchanged(df, *args)

    monkeypatch.setattr(tables, "_exchanged", count_and_exchange)
    update_predicate = "id IN (100, 101, 108, 109)"
    updated_df = existing_df.selectExpr(
        "id", f"if({update_predicate}, 2, price) AS price", "part"
    )
    inserts_df = spark.createDataFrame(
        [(70_001, 3, 1), (None, 3, None)], PRICES_SPEC.schema
    )
    table.upsert(updated_df.filter(update_predicate).union(inserts_df))
    assert_same_rows(table.read(), updated_df.union(inserts_df))
    assert shuffled_counts == [10]


def test_repeated_upserts_keep_file_count_bounded(spark, warehouse):
    table = KeyedTable(warehouse, PRICES_SPEC)
    file_counts = []
    table.replace_partitions(
        spark.range(15_000).selectExpr("id", "1 AS price", "0 AS part")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        for key in range(3):
            table.upsert(
                spark.range(key, key + 1).selectExpr("id", "2 AS price", "0 AS part")
            )
            file_counts.append(len(list_data_files(table)))
    assert max(file_counts) <= 2
    assert collect_rows(table.read(), "id", "price") == [
        (key, 2 if key < 3 else 1) for key in range(15_000)
    ]
