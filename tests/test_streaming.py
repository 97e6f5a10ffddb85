"""Tests for streaming queries across micro-batches, restarts and batch replays."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from ledgerloom.plans.ingest import build_ledger
from ledgerloom.plans.rules import store_rules
from ledgerloom.streaming.aggregates import LIVE_RESULTS, start_live_results
from ledgerloom.streaming.runner import STATE_PARTITIONS_SETTING, LandingZone
from tests import builders as build
from tests.builders import DEFAULT_RECEIVED_AT, sorted_rows, sale, write_files


@pytest.fixture
def landing(tmp_path):
    return LandingZone(
        write_files(tmp_path / "payments", {}),
        write_files(tmp_path / "settlements", {}),
    )


def day(offset_days, microseconds=0):
    return {
        "received_at": DEFAULT_RECEIVED_AT
        + timedelta(days=offset_days, microseconds=microseconds)
    }


def drop_last_checkpoint_commit(store, stream_name):
    """Delete the latest checkpoint commit to simulate a crash after the store commits but before Spark does."""
    commits_dir = (
        Path(store.root.removeprefix("file:")) / "_streams" / stream_name / "commits"
    )
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_stream_keeps_one_directory_per_partition_and_preserves_session_conf_across_restart(
    spark, store, landing, setting
):
    setting(STATE_PARTITIONS_SETTING, 1)
    single_file_landing = replace(landing, max_files_per_batch=1)
    original_conf = spark.conf.getAll
    for _ in range(2):
        payments = build.payments(
            spark, *(sale(f"order {i % 4}", "1") for i in range(20))
        ).coalesce(1)
        payments.write.option("maxRecordsPerFile", 1).parquet(
            landing.payments_dir, mode="append"
        )
        query = start_live_results(
            store, single_file_landing, build.simple_rules(spark)
        )
        assert spark.conf.getAll == original_conf
        query.awaitTermination()
    snapshot = store.snapshot()
    assert snapshot.batches[LIVE_RESULTS] == 39
    assert len(snapshot.folders(LIVE_RESULTS)) == len(snapshot.partitions(LIVE_RESULTS))
    assert (
        sorted_rows(snapshot.read(LIVE_RESULTS), "payment_amount", "payment_row_count")
        == [("10.00", 10)] * 4
    )
