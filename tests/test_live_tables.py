"""Tests that live tables converge to the same state regardless of batching, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    candle,
    publish_messages,
    list_data_files,
    messages,
    collect_rows,
    run_sql,
    unreadable,
)
from tickweave import schemas
from tickweave.sources.inputs import read_input
from tickweave.sources.tables import Load
from tickweave.streaming import sql
from tickweave.streaming.bursts import SendingBurstsJob
from tickweave.streaming.dedup import CandleDedupJob
from tickweave.streaming.live_activity import LiveActivity
from tickweave.streaming.live_candles import (
    LiveBeta,
    LiveDailyBars,
    LivePriceAlerts,
    LiveVolatility,
)
from tickweave.streaming.live_pairs import LivePriceIndex, LiveProducts
from tickweave.streaming.upserts import CandleUpsert, SnapshotUpsert, UpsertJob

EXPECTED_SQL_BY_JOB = {
    CandleUpsert: sql.UPSERT_CANDLES,
    SnapshotUpsert: sql.UPSERT_MARKET_SNAPSHOTS,
    CandleDedupJob: sql.STREAM_DEDUP_CANDLES,
    LiveProducts: sql.STREAM_CURRENT_PRODUCTS,
    LiveActivity: sql.STREAM_TRADING_ACTIVITY,
    LivePriceIndex: sql.STREAM_PRICE_INDEX,
    LiveDailyBars: sql.STREAM_DAILY_BARS,
    LiveVolatility: sql.STREAM_VOLATILITY,
    LiveBeta: sql.STREAM_BETA,
    LivePriceAlerts: sql.STREAM_PRICE_MOVE_ALERTS,
    SendingBurstsJob: sql.STREAM_BACKFILL_BURSTS,
}


def store(job, batch_id, *payloads):
    """Store one micro-batch and return the job's result. Message offsets increase with the batch ID."""
    batch_df = job.warehouse.spark.createDataFrame(
        messages(*payloads, first_offset=1000 * batch_id), schemas.MESSAGES
    )
    job.store(batch_df, Load(str(batch_id)))
    return job.result()


@pytest.mark.parametrize("job_class", EXPECTED_SQL_BY_JOB)
def test_result_matches_reference_sql_after_restarts_and_replay(
    spark, awkward_dir, warehouse, topics, job_class
):
    class FailAfterStoreJob(job_class):
        def store(self, batch_df, load_id):
            super().store(batch_df, load_id)
            raise OSError("stopped before progress was saved")

    topic = job_class.feed.topic(topics)
    rows = generate_edge_case_tables()[job_class.feed.input_table]
    publish_messages(topic, rows[:-60])
    job_class(warehouse).run(topic)
    if issubclass(job_class, UpsertJob):
        job_class(warehouse).merge_history(
            read_input(spark, awkward_dir, job_class.feed.table.name)
        )
    publish_messages(topic, rows[-60:-6])
    with pytest.raises(StreamingQueryException, match="before progress was saved"):
        FailAfterStoreJob(warehouse).run(topic)
    publish_messages(topic, rows[-6:])

    expected = run_sql(awkward_dir, EXPECTED_SQL_BY_JOB[job_class])
    assert_same_rows(
        job_class(warehouse).run(topic).select(expected.column_names), expected
    )


@pytest.mark.parametrize(
    "job_class",
    [CandleUpsert, LiveActivity, LiveVolatility, LivePriceAlerts, SendingBurstsJob],
)
def test_batch_without_valid_messages_is_a_no_op(warehouse, job_class):
    job = job_class(warehouse)
    rows_before = collect_rows(
        store(
            job,
            0,
            candle("A-USD", timestamp_at(), 1),
            candle("A-USD", timestamp_at(hours=1), 2),
        )
    )
    assert rows_before and collect_rows(store(job, 1, {})) == rows_before


def test_upsert_handles_out_of_range_date(warehouse):
    job = SnapshotUpsert(warehouse)
    for price in (1, 2):
        result_df = store(
            job,
            price,
            {
                "id": "A",
                "price": price,
                "ingestion_timestamp": "0001-01-01T00:00:00+02:00",
            },
        )
        assert collect_rows(result_df, "price") == [(price,)]


def test_upsert_rewrites_only_affected_date_partitions(warehouse):
    job = CandleUpsert(warehouse)
    store(job, 0, candle("A", timestamp_at(), 1), candle("A", timestamp_at(days=1), 1))
    files_before = list_data_files(job.table)
    assert collect_rows(
        store(job, 1, candle("A", timestamp_at(days=1), 2)), "close", "action"
    ) == [(1, "inserted"), (2, "inserted")]
    assert [
        path.parent.parent.name for path in files_before & list_data_files(job.table)
    ] == ["partition_date=2024-01-01"]


def test_upsert_of_existing_candles_rewrites_no_files(warehouse):
    job = CandleUpsert(warehouse)
    existing_candles = [candle("A", timestamp_at(days=day), 2) for day in range(3)]
    store(job, 0, *existing_candles)
    files_before = list_data_files(job.table)
    store(job, 1, *existing_candles, candle("A", timestamp_at(), 1))
    assert list_data_files(job.table) == files_before
    store(job, 2, candle("A", timestamp_at(hours=1), 1))
    assert list_data_files(job.table) > files_before


@pytest.mark.parametrize(
    "job_class",
    [
        CandleUpsert,
        CandleDedupJob,
        LiveDailyBars,
        LiveVolatility,
        LivePriceAlerts,
        LiveBeta,
        SendingBurstsJob,
    ],
)
def test_single_pair_backfill_does_not_read_other_buckets(warehouse, job_class):
    def make_year_of_candles(pair, close):
        return [
            candle(pair, timestamp_at(days=day, hours=hour), close + hour)
            for day in range(0, 365, 91)
            for hour in (0, 1)
        ]

    def list_job_files():
        return {path for table in job.tables() for path in list_data_files(table)}

    job = job_class(warehouse)
    store(
        job,
        0,
        *make_year_of_candles("A", 1),
        *(make_year_of_candles("BTC-USD", 1) if job_class is LiveBeta else ())
    )
    required_buckets = {path.parent.name for path in list_job_files()}
    store(
        job,
        1,
        *(payload for pair in "BCDEFGHI" for payload in make_year_of_candles(pair, 1))
    )
    files_before = list_job_files()
    with unreadable(
        path for path in files_before if path.parent.name not in required_buckets
    ):
        store(job, 2, *make_year_of_candles("A", 5))
    assert list_job_files() - files_before


def test_dedup_appends_new_versions_without_rewriting_files(warehouse):
    job = CandleDedupJob(warehouse)
    store(job, 0, candle("A", timestamp_at(), 1.5), candle("A", timestamp_at(), None))
    files_before = list_data_files(job.table)
    result_df = store(
        job,
        1,
        candle("A", timestamp_at(), "1.50"),
        candle("A", timestamp_at(), "n/a"),
        candle("A", timestamp_at(), 2),
    )
    assert collect_rows(result_df, "close") == [(None,), (1.5,), (2.0,)]
    assert files_before < list_data_files(job.table)


def test_revision_withdraws_alert_across_month_boundary(warehouse):
    job = LivePriceAlerts(warehouse)
    assert store(job, 0, candle("A", timestamp_at(), 110)).isEmpty()
    assert collect_rows(
        store(job, 1, candle("A", timestamp_at(hours=-1), 100)),
        "timestamp",
        "direction",
    ) == [(timestamp_at(), "up")]
    assert store(job, 2, candle("A", timestamp_at(hours=-1), 109)).isEmpty()
    assert collect_rows(job.table.read(), "withdrawn") == [(True,)]


def test_active_alert_is_not_duplicated(warehouse):
    job = LivePriceAlerts(warehouse)
    store(
        job, 0, candle("A", timestamp_at(), 100), candle("A", timestamp_at(hours=1), 90)
    )
    store(
        job,
        1,
        candle("A", timestamp_at(hours=1), 90),
        candle("A", timestamp_at(hours=2), 91),
    )
    assert collect_rows(job.table.stored(), "timestamp", "direction") == [
        (timestamp_at(hours=1), "down")
    ]


def test_late_benchmark_candle_updates_beta_of_other_pairs(warehouse):
    job = LiveBeta(warehouse, benchmark="M")
    pair_candles = [
        candle("A", timestamp_at(hours=hour), close)
        for hour, close in ((-1, 8), (0, 12), (1, 6))
    ]
    initial_df = store(
        job,
        0,
        *pair_candles,
        candle("M", timestamp_at(), 10),
        candle("M", timestamp_at(hours=1), 7.5)
    )
    assert collect_rows(initial_df, "beta") == [(None,), (None,)]
    corrected_df = store(job, 1, candle("M", timestamp_at(hours=-1), 8))
    assert collect_rows(corrected_df, "id", "matches", "beta") == [
        ("A", 2, 2.0),
        ("M", 2, 1.0),
    ]


def test_late_candle_updates_only_the_next_seven_rows(warehouse):
    job = LiveVolatility(warehouse)
    store(job, 0, *(candle("A", timestamp_at(weeks=3 * step), 1) for step in range(20)))
    versions_before = set(collect_rows(job.table.stored(), "timestamp", "version"))
    result_df = store(job, 1, candle("A", timestamp_at(weeks=16), 2))
    assert [
        price_range
        for _, price_range in collect_rows(result_df, "timestamp", "price_range_7d")
    ] == [0] * 6 + [100] * 8 + [0] * 7
    new_versions = (
        set(collect_rows(job.table.stored(), "timestamp", "version")) - versions_before
    )
    assert sorted(timestamp for timestamp, _ in new_versions) == [
        timestamp_at(weeks=week) for week in (16, *range(18, 37, 3))
    ]


def test_late_message_merges_two_bursts(spark, warehouse):
    job = SendingBurstsJob(warehouse)
    payload = messages(candle("A", timestamp_at(), 1))[0][-1]
    for load_id, minutes in (("first", (-30, 30)), ("second", (0,))):
        message_rows = [
            (0, 0, timestamp_at(minutes=minute), None, payload) for minute in minutes
        ]
        job.store(spark.createDataFrame(message_rows, schemas.MESSAGES), Load(load_id))
        assert job.result().count() == len(minutes)
    assert collect_rows(job.result()) == [
        (
            "A",
            timestamp_at(minutes=-30),
            timestamp_at(minutes=30),
            3,
            1,
            timestamp_at(),
            timestamp_at(),
        )
    ]
