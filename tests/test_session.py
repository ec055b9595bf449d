"""Tests for the shared scratch folder, session config restoration and concurrent execution."""

import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from tickweave.session import session_settings, ensure_shared_folder, run_concurrently
from tickweave.sources.files import drop_scratch_tables, new_scratch_path, stash


def test_scratch_path_is_under_shared_folder(spark):
    assert Path(new_scratch_path(spark)).parent == Path(ensure_shared_folder(spark))


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir():
    spark_context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    conf = {"spark.sql.warehouse.dir": "hdfs:/tables"}
    assert (
        ensure_shared_folder(SimpleNamespace(sparkContext=spark_context, conf=conf))
        == "hdfs:/tables/_scratch"
    )
    conf["spark.checkpoint.dir"] = "hdfs:/x/"
    assert (
        ensure_shared_folder(SimpleNamespace(sparkContext=spark_context, conf=conf))
        == "hdfs:/x"
    )


def test_drop_scratch_tables_only_drops_stashed_dataframes(spark):
    stashed_df = stash(spark.range(3))
    scratch_dir = Path(stashed_df.inputFiles()[0].removeprefix("file:")).parent
    drop_scratch_tables(spark.read.parquet(str(scratch_dir)))
    assert scratch_dir.exists()
    drop_scratch_tables(stashed_df)
    assert not scratch_dir.exists()


def test_writes_restore_session_settings(spark, warehouse):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        original_conf = spark.conf.getAll
        warehouse.overwrite_all(
            {name: spark.range(3) for name in ("first", "second", "third")}
        )
        assert spark.conf.getAll == original_conf


def test_steps_run_concurrently_and_propagate_exceptions(spark):
    barrier = threading.Barrier(2, timeout=60)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
