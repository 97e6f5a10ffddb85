"""Test partition pruning and row group skipping in merges, retractions and lookups."""

import re
from datetime import datetime

import pytest

from ledgerloom import cli
from ledgerloom.model import PAYMENT, RECONCILED, SETTLEMENT
from ledgerloom.plans import inquiries
from ledgerloom.plans.ingest import build_ledger
from ledgerloom.plans.rules import store_rules
from ledgerloom.plans.tables import LEDGER, RESULTS
from ledgerloom.queries import differences
from ledgerloom.sources.published import DatasetPublisher
from ledgerloom.sources.store import Store
from tests import builders as build
from tests.builders import posting, sorted_rows, rule, sale
from tests.plans import scans_for_table, watched_scans

MONTHS = {1: "January", 2: "February", 3: "March"}


def sale_in_month(order, month, amount="10", **overrides):
    dates = {
        "release_date": f"5 {MONTHS[month]} 2024 1:00:00 pm GMT+0",
        "received_at": datetime(2024, month, 9),
    }
    return sale(
        order, amount, **{"source_file": f"pay{month}.csv", **dates, **overrides}
    )


def posted(order, month, received_in):
    return posting(
        order,
        "10",
        posted_date=f"5.{month}.2024",
        received_at=datetime(2024, received_in, 20),
    )


SALES = [
    sale_in_month(f"order {month}{number}", month)
    for month in MONTHS
    for number in range(8)
]


def build_store(spark, root, payments, settlements):
    store = Store(spark, str(root))
    rule_options = {"record_ref_template": "txn_ref+date"}
    rules = rule(PAYMENT, "SALE", "product_sales", **rule_options), rule(
        SETTLEMENT, "SALE", "PRICE", **rule_options
    )
    store_rules(store, build.rules(spark, *rules))
    build_ledger(store, payments, settlements, strict=False)
    return store


@pytest.fixture
def quarter(spark, tmp_path):
    return build_store(
        spark,
        tmp_path / "store",
        build.payments(spark, *SALES),
        build.settlements(spark),
    )


def partition_periods(partitions):
    return sorted({name.partition(".")[0] for name in partitions})


def changed_partitions(before, after, table):
    names = sorted({*before.partitions(table), *after.partitions(table)})
    return [
        name
        for name in names
        if before.folders(table, [name]) != after.folders(table, [name])
    ]


def partitions_read(scans, table):
    """Return the partitions named in the partition filter of each scan of the table."""
    filters = (
        re.search(r"PartitionFilters: \[(.*?)\]", scan.description)[1]
        for scan in scans_for_table(scans, table)
    )
    return {tuple(re.findall(r"2024-\d\d-\d\d(?:\.\d)?", text)) for text in filters}


def test_bloom_filters_let_lookups_skip_most_row_groups(spark, tmp_path, setting):
    count = 20_000
    template = build.payments(spark, sale_in_month("", 1)).drop(
        "source_line", "order_id"
    )
    payments = template.selectExpr(
        "*", f"explode(sequence(1L, {count})) AS source_line"
    )
    setting("parquet.block.row.count.limit", count // 40)
    hashed_payments = payments.selectExpr("*", "md5(string(source_line)) AS order_id")
    store = build_store(spark, tmp_path, hashed_payments, build.settlements(spark))
    order_id = store.read(LEDGER).filter("source_line = 12345").first().order_id

    def max_rows_scanned(query):
        with watched_scans(spark) as scans:
            assert sorted_rows(query(), "source_line") == [(12_345,)]
        return max(scan.rows for scan in scans_for_table(scans, LEDGER))

    def query_by_order():
        return inquiries.look_up_components(
            store, inquiries.build_lookup_requests(spark, orders=[order_id])
        )

    def query_by_key():
        return inquiries.trace(
            store, build.layout(spark), keys=[f"{order_id}+2024-01-05"]
        ).key_components

    assert (
        0 < max_rows_scanned(query_by_order) <= count / 10
        and 0 < max_rows_scanned(query_by_key) <= count / 10
    )
    setting("parquet.filter.bloom.enabled", "false")
    assert max_rows_scanned(query_by_key) > count / 2


def test_lookup_returns_all_components_with_raw_row_and_result(spark, tmp_path):
    payments = build.payments(
        spark,
        sale_in_month("A", 1, "10.009", total="0", settlement_id="S"),
        sale_in_month("a", 1, settlement_id="S"),
        sale_in_month("it's ${x}", 3, "0"),
        sale_in_month("A ", 2),
    )
    store = build_store(
        spark,
        tmp_path / "store",
        payments,
        build.settlements(spark, posted("A", 1, received_in=3)),
    )
    lookup_args = [
        "--order=A",
        "--order=A",
        "--order=it's ${x}",
        "--settlement=S",
        "--key=A+2024-01-05",
        "--key=unknown",
    ]
    with watched_scans(spark) as scans:
        assert (
            cli.main(
                [
                    "lookup",
                    f"--store={store.root}",
                    f"--output={tmp_path}",
                    *lookup_args,
                ],
                spark,
            )
            == 0
        )

    result_df = DatasetPublisher(spark, str(tmp_path)).read(cli.ANSWERS)
    assert sorted_rows(
        result_df,
        "lookup_value",
        "source_type",
        "source_line",
        "amount",
        "key_status",
        "key_difference",
    ) == [
        ("A", PAYMENT, 2, "0.00", None, None),
        ("A", PAYMENT, 2, "10.00", RECONCILED, "0.00"),
        ("A", SETTLEMENT, 2, "10.00", RECONCILED, "0.00"),
        ("A+2024-01-05", PAYMENT, 2, "10.00", RECONCILED, "0.00"),
        ("A+2024-01-05", SETTLEMENT, 2, "10.00", RECONCILED, "0.00"),
        ("S", PAYMENT, 2, "0.00", None, None),
        ("S", PAYMENT, 2, "10.00", RECONCILED, "0.00"),
        ("S", PAYMENT, 3, "10.00", "unreconciled_payment", "10.00"),
        ("it's ${x}", PAYMENT, 4, "0.00", None, None),
    ]
    assert (
        "\t10.009\t"
        in result_df.filter("lookup_value = 'S' AND source_line = 2").first().raw_row
    )
    assert not any(
        name.startswith("2024-02")
        for names in partitions_read(scans, RESULTS)
        for name in names
    )


def test_tracing_from_staged_rows_classifies_once(spark, sample_dir):
    with watched_scans(spark) as scans:
        assert differences.trace_to_source(spark, sample_dir).collect()
    classification_scan, lookup_scan = scans_for_table(scans, "payment_rows")
    assert (
        "order_city" not in classification_scan.description
        and "order_city" in lookup_scan.description
    )
