"""Test that store jobs avoid unnecessary sorts, shuffles and writes, even with Spark's default configuration."""

import csv
import gzip
import re
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom.audits import changes
from ledgerloom.model import PAYMENT
from ledgerloom.operators.listing import consolidated_listing
from ledgerloom.plans import ingest, inquiries, publish, repairs
from ledgerloom.plans.partitions import BUCKETS_SETTING, ledger_partitioning
from ledgerloom.plans.rules import store_rules
from ledgerloom.plans.tables import LEDGER, MONTH_CLOSES, RESULTS
from ledgerloom.scale import joins
from ledgerloom.scale.joins import BROADCAST_LIMIT_SETTING
from tests import builders as build
from tests.builders import row_multiset, paid, posting, sorted_rows, sale
from tests.plans import scans_for_table, nonempty_shuffles, watched_scans, watched_steps
from tests.test_jobs import build_store, snapshot_tables

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture(autouse=True)
def default_writers(setting):
    setting(MAX_WRITERS_SETTING, 0)


@pytest.fixture
def payments(spark):
    return build.payments(
        spark,
        sale("A", "10"),
        sale("B", "?"),
        sale("A", "11", source_file="pay_r2.csv"),
    )


@pytest.fixture
def run(spark, tmp_path, payments):
    return build_store(spark, tmp_path / "store", payments, build.settlements(spark))


@pytest.fixture
def no_broadcasts(setting):
    def disable_broadcasts():
        setting(BROADCAST_LIMIT_SETTING, 0)
        setting("spark.sql.autoBroadcastJoinThreshold", -1)

    return disable_broadcasts


@contextmanager
def without_sorting_the_ledger(spark):
    with watched_steps(spark) as steps:
        yield
    assert steps and not [
        step
        for step in steps
        if re.match(r"Sort \[_partition#\d+ [A-Z ]+\]", step.description)
    ]
    assert spark.conf.get(MAX_WRITERS_SETTING) == "0"


def compression_codecs(store, table):
    folders = (
        Path(folder.removeprefix("file:")) for folder in store.snapshot().folders(table)
    )
    files = (file for folder in folders for file in folder.glob("*.parquet"))
    return {pq.read_metadata(file).row_group(0).column(0).compression for file in files}


def generate_sales(spark, count, order_id_expr="string(id)"):
    template = build.payments(spark, sale("", "10")).drop("source_line", "order_id")
    lines = spark.range(count, numPartitions=4).selectExpr(
        "id AS source_line", f"{order_id_expr} AS order_id"
    )
    return lines.crossJoin(template.hint("broadcast"))


def test_reingest_writes_same_compressed_ledger_without_sorting(spark, run, payments):
    initial_tables = snapshot_tables(run)
    with without_sorting_the_ledger(spark):
        ingest.build_ledger(run, payments, build.settlements(spark), strict=False)
    assert snapshot_tables(run) == initial_tables and compression_codecs(
        run, LEDGER
    ) == {"ZSTD"}


def test_reclassify_does_not_sort_ledger(spark, run):
    store_rules(
        run,
        build.rules(
            spark, build.rule(PAYMENT, "SALE", "product_sales", bucket="fixed")
        ),
    )
    with without_sorting_the_ledger(spark):
        ingest.reclassify(run)
    assert sorted_rows(run.read(LEDGER), "amount", "summary_field") == [
        ("10.00", "fixed"),
        ("11.00", "fixed"),
    ]


def test_money_movements_preaggregates_before_second_shuffle(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    before, after = (
        build.ledger(spark, *[paid("A", 1, bucket)] * 100)
        for bucket in ("goods", "fees")
    )
    with watched_steps(spark) as steps:
        movements = sorted_rows(
            changes.money_movements(changes.union_before_and_after(before, after)),
            "moved_in",
            "moved_out",
        )
    assert movements == [("0.00", "100.00"), ("100.00", "0.00")]
    assert sorted(step.rows for step in nonempty_shuffles(steps)) == [2, 200]


def test_large_audit_dump_shuffles_only_sample_and_compresses_output(
    spark, tmp_path, setting
):
    mismatched_settlements = build.settlements(
        spark, *(posting(str(order), "9") for order in range(20))
    )
    store = build_store(
        spark, tmp_path / "store", generate_sales(spark, 4_000), mismatched_settlements
    )
    plain_df = publish.export_audit_dump(store, str(tmp_path / "plain")).read(
        publish.LEDGER_SAMPLE
    )
    setting(BROADCAST_LIMIT_SETTING, 0)
    setting("spark.ledgerloom.plainCsvLimitKeys", 3_999)
    with watched_steps(spark) as steps:
        gzip_df = publish.export_audit_dump(store, str(tmp_path / "packed")).read(
            publish.LEDGER_SAMPLE
        )
    assert (
        row_multiset(gzip_df.toArrow()) == row_multiset(plain_df.toArrow())
        and gzip_df.filter("reason = 'finding'").count() == 40
    )
    assert max(step.rows for step in nonempty_shuffles(steps)) < 200
    assert [
        {Path(file).suffix for file in df.inputFiles()} for df in (plain_df, gzip_df)
    ] == [{".csv"}, {".gz"}]


def test_large_listing_is_compressed_and_preserves_order(spark, tmp_path, setting):
    store = build_store(
        spark, tmp_path / "store", generate_sales(spark, 10), build.settlements(spark)
    )
    setting("spark.ledgerloom.plainCsvLimitKeys", 9)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    report = publish.export_report(store, build.layout(spark), str(tmp_path / "report"))
    listing_rows = []
    for path in sorted((tmp_path / "report" / publish.LISTING).glob("*.csv.gz")):
        with gzip.open(path, "rt", newline="", encoding="utf-8") as file:
            listing_rows += (
                (int(row["listing_position"]), row["record_ref"])
                for row in csv.DictReader(file)
            )
    assert listing_rows == [(order + 1, str(order)) for order in range(10)]
    assert listing_rows == sorted_rows(
        report.read(publish.LISTING), "listing_position", "record_ref"
    )


@pytest.mark.parametrize(("count", "moved", "files"), [(20_000, 0, 4), (400, 400, 1)])
def test_staged_rows_are_shuffled_only_to_avoid_small_files(
    spark, tmp_path, count, moved, files
):
    with watched_steps(spark) as steps:
        store = build_store(
            spark, tmp_path, generate_sales(spark, count), build.settlements(spark)
        )
    assert (
        sum(
            step.rows
            for step in nonempty_shuffles(steps)
            if "_lane" in step.description
        )
        == moved
    )
    assert (store.read(LEDGER).count(), len(store.read(LEDGER).inputFiles())) == (
        count,
        files,
    )


def test_ledger_scan_partition_size_is_capped_regardless_of_session_config(
    spark, store, setting
):
    df = spark.range(40, numPartitions=40).selectExpr(
        "'pay.csv' AS source_file", "DATE'2024-01-10' AS received_at"
    )
    with store.change() as change:
        change.replace(LEDGER, df, ledger_partitioning(spark))
    setting("spark.sql.files.maxPartitionBytes", "1g")
    setting("spark.sql.files.minPartitionNum", 1)
    ledger = store.read(LEDGER)
    assert ledger.sparkSession is spark and ledger.count() == 40
    assert ledger.selectExpr("spark_partition_id()").distinct().count() == 3


def test_month_closes_are_stored_compressed(run):
    assert sorted_rows(inquiries.close_months(run), "record_ref", "movement") == [
        ("A", "new")
    ]
    assert compression_codecs(run, MONTH_CLOSES) == {"ZSTD"}


def test_reprocessing_does_not_sort_repaired_components(spark, run):
    corrections = build.create_df(
        spark,
        repairs.CORRECTION_SCHEMA,
        [(PAYMENT, "pay.csv", 3, "product_sales", "5")],
    )
    with without_sorting_the_ledger(spark):
        repairs.reprocess_repaired_rows(run, corrections)
    assert sorted_rows(run.read(RESULTS), "record_ref", "difference") == [
        ("A", "21.00"),
        ("B", "5.00"),
    ]


@pytest.mark.parametrize(("buckets", "moved"), [(2, [1_000]), (129, [1_000, 1_000])])
def test_results_are_reshuffled_only_for_high_bucket_counts(
    spark, tmp_path, setting, buckets, moved
):
    setting(BUCKETS_SETTING, buckets)
    with watched_steps(spark) as steps:
        store = build_store(
            spark, tmp_path, generate_sales(spark, 1_000), build.settlements(spark)
        )
    assert [
        step.rows
        for step in nonempty_shuffles(steps)
        if step.rows > 500 and "_lane" not in step.description
    ] == moved
    keys_per_file = [
        pq.read_table(file)["record_ref"].to_pylist()
        for file in (tmp_path / RESULTS).rglob("*.parquet")
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert sorted(int(key) for keys in keys_per_file for key in keys) == list(
        range(1_000)
    )


def test_lookup_listing_prunes_unused_columns(spark, run):
    with watched_scans(spark) as scans:
        pruned = consolidated_listing(
            run.read(LEDGER), attributes=inquiries.LOOKUP_FIELDS
        ).toArrow()
    assert {*inquiries.LOOKUP_FIELDS, "status", "difference"} < set(pruned.column_names)
    assert row_multiset(pruned) == row_multiset(
        consolidated_listing(run.read(LEDGER)).select(pruned.column_names).toArrow()
    )
    (scan,) = scans_for_table(scans, LEDGER)
    assert "order_id" in scan.description and not re.search(
        "description|sku|transaction_type", scan.description
    )


def test_carried_forward_keys_are_not_sorted_per_month(spark, tmp_path):
    store = build_store(
        spark, tmp_path, generate_sales(spark, 3), build.settlements(spark)
    )
    received_dates = spark.range(1, 13).selectExpr(
        "make_date(2024, int(id), 5) AS received_at"
    )
    with watched_steps(spark) as steps:
        closes = (
            inquiries.close_months(store, received_dates)
            .select("record_ref", "close_month")
            .collect()
        )
    assert closes == [
        (str(order), date(2024, month, 1))
        for order in range(3)
        for month in range(1, 13)
    ]
    assert not [
        step
        for step in steps
        if step.name == "Sort" and "close_month" in step.description
    ]


def test_large_reprocessing_shuffles_only_results_for_affected_keys(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    invalid_df = build.payments(
        spark, *(sale(order, "?", source_file="bad.csv") for order in ("0", "999"))
    )
    store = build_store(
        spark,
        tmp_path,
        generate_sales(spark, 4_000).unionByName(invalid_df),
        build.settlements(spark),
    )
    corrections = [(PAYMENT, "bad.csv", line, "product_sales", "5") for line in (2, 3)]
    monkeypatch.setattr(joins, "_MAX_PUSHED_VALUES", 1)
    no_broadcasts()
    with watched_steps(spark) as steps:
        result = repairs.reprocess_repaired_rows(
            store, build.create_df(spark, repairs.CORRECTION_SCHEMA, corrections)
        )
        reprocessed = sorted_rows(
            result.readmitted, "record_ref", "previous_difference", "difference"
        )
    assert reprocessed == [("0", "10.00", "15.00"), ("999", "10.00", "15.00")]
    assert max(step.rows for step in nonempty_shuffles(steps)) < 100
