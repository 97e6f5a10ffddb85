"""Tests that check each audit's findings against small, hand-computed examples."""

from datetime import date, timedelta

from ledgerloom.audits import changes, feeds, open_items, repeats, variances
from ledgerloom.audits.rules import incomplete_keys, rule_defect_exposure
from ledgerloom.model import PAYMENT, PAYMENT_ONLY, SETTLEMENT
from ledgerloom.operators.components import build_payment_components
from ledgerloom.operators.reconcile import reconcile
from ledgerloom.sources.formats import SETTLEMENTS
from tests import builders as build
from tests.builders import (
    DEFAULT_RECEIVED_AT,
    paid,
    posting,
    sorted_rows,
    rule,
    sale,
    settled,
)


def test_infers_single_unparseable_amount_from_control_total(spark):
    payments = build.payments(
        spark,
        {"product_sales": "10", "other": "(2.50)", "total": "7.50"},
        {"product_sales": "10", "total": "$10"},
        {"product_sales": "?", "other": "?", "total": "1"},
        {"product_sales": "?"},
    )
    settlements = build.settlements(
        spark,
        {"total_amount": "9"},
        {"amount": "4"},
        {"amount": "$5"},
        {"amount": "?", "source_file": "unchecked"},
    )
    assert sorted_rows(
        feeds.infer_unparseable_amounts(payments, settlements),
        "source_file",
        "source_line",
        "implied_amount",
    ) == [
        ("pay.csv", 2, "-2.50"),
        ("pay.csv", 3, "10.00"),
        ("pay.csv", 4, None),
        ("pay.csv", 4, None),
        ("pay.csv", 5, None),
        ("stl.txt", 4, "5.00"),
        ("unchecked", 5, None),
    ]


def test_resent_file_diff_counts_each_duplicate_row_separately(spark):
    original = [posting("A", "1"), posting("A", "1"), posting("B", "2")]
    resent = [
        {**row, "source_file": "stl_r2.txt"}
        for row in (posting("A", "1"), posting("B", "2"), posting("C", "7"))
    ]
    assert sorted_rows(
        repeats.diff_resent_files(
            build.settlements(spark, *original, *resent), SETTLEMENTS
        )
    ) == [(SETTLEMENT, "stl.txt", "stl_r2.txt", 2, 1, 1, "1.00", "7.00")]


def test_deduplicates_across_overlapping_exports_but_not_within_a_file(spark):
    later_export = {
        "source_file": "a later.csv",
        "received_at": DEFAULT_RECEIVED_AT + timedelta(days=1),
    }
    payments = build.payments(
        spark,
        *(sale("twice", "1"), sale("twice", "1"), sale("twice", "1", **later_export)),
        *(
            sale("held", "2", transaction_status="Deferred"),
            sale("freed", "3", transaction_status="Deferred"),
        ),
        sale("freed", "3", transaction_status="Released", **later_export),
    )
    deduplicated, _ = repeats.drop_redelivered_rows(payments, build.settlements(spark))
    assert sorted_rows(deduplicated, "source_line", "order_id") == [
        (2, "twice"),
        (3, "twice"),
        (5, "held"),
        (7, "freed"),
    ]


def test_variance_bridge_causes_sum_to_total_difference(spark):
    ledger = build.ledger(
        spark,
        paid("held", 1, transaction_status="Deferred", settlement_id="missing"),
        paid("no file", 20, transaction_status="Released", settlement_id="missing"),
        paid("mystery", 300, transaction_status="Released", settlement_id="S"),
        settled("extra", 4000, settlement_id="S"),
        *(paid("moved", 50_000), settled("moved", 50_000, "tax")),
        *(paid("short", 600_001), settled("short", 1)),
    )
    bridge = open_items.statement_variance_bridge(
        ledger, build.layout(spark, {"net_buckets": ["goods"]})
    )
    assert sorted_rows(bridge, "difference", *open_items.VARIANCE_CAUSES) == [
        ("646321.00", "1.00", "20.00", "300.00", "-4000.00", "50000.00", "600000.00")
    ]


def test_open_item_aging_is_relative_to_latest_component_date(spark):
    latest_date = date(2024, 6, 1)
    aged_payments = [
        paid(str(age), age, txn_date=latest_date - timedelta(age))
        for age in (30, 31, 90, 91)
    ]
    ledger = build.ledger(
        spark,
        *aged_payments,
        paid("no date", -1),
        settled(None, 0, None, txn_date=latest_date),
    )
    assert sorted_rows(
        open_items.open_item_aging(ledger), "status", "age_band", "net_amount"
    ) == [
        (PAYMENT_ONLY, "0-30", "30.00"),
        (PAYMENT_ONLY, "31-60", "31.00"),
        (PAYMENT_ONLY, "61-90", "90.00"),
        (PAYMENT_ONLY, "91+", "91.00"),
        (PAYMENT_ONLY, "undated", "-1.00"),
    ]


def test_key_reconciled_across_orders_counts_toward_each_order(spark):
    ledger = build.ledger(
        spark,
        *(paid("fee", 1, order_id="A"), settled("fee", 1)),
        *(paid("item", 5, order_id="A"), paid("other item", 2, order_id="B")),
    )
    orders = open_items.order_reconciliation(ledger)
    assert sorted_rows(orders, "order_id", "reconciled_keys", "order_status") == [
        ("A", 1, "partial"),
        ("B", 0, "none"),
    ]


def test_pairs_equal_amounts_earliest_first_without_matching_sums(spark):
    ledger = build.ledger(
        spark,
        *(
            paid("k", 5),
            paid("k", 5),
            settled("k", 5, "tax"),
            paid("k", 3),
            settled("k", 1),
            settled("k", 2),
        ),
        *(paid("ties", 2), settled("ties", 1), settled("ties", 1)),
    )
    unpaired = variances.unpaired_amounts(ledger, reconcile(ledger))
    assert sorted_rows(unpaired, "source_line", "amount") == [
        (2, "5.00"),
        (4, "3.00"),
        (5, "1.00"),
        (6, "2.00"),
    ]


def test_amount_posted_in_another_settlement_is_carryover(spark):
    ledger = build.ledger(
        spark,
        *(paid("late", 5, settlement_id="S1"), settled("late", 5, settlement_id="S2")),
        *(
            paid("on time", 1, settlement_id="S1"),
            settled("on time", 1, settlement_id="S1"),
        ),
    )
    assert sorted_rows(variances.settlement_carryover(ledger)) == [
        ("S1", "S2", 1, "5.00", "5.00")
    ]


def test_template_defects_are_reported_with_affected_amounts(spark):
    rules = build.rules(
        spark,
        rule(
            PAYMENT,
            "FEE",
            "total",
            record_ref_template="shipment_id+sku+sku+entry_kind",
        ),
    )
    ledger = build.ledger(spark, paid("a", 1, sku="K"), paid("b", 2))
    assert sorted_rows(rule_defect_exposure(ledger, rules), "defect", "net_amount") == [
        ("repeated_token", "3.00"),
        ("stray_token", "3.00"),
    ]
    assert sorted_rows(
        incomplete_keys(ledger, rules),
        "placeholder",
        "routed_count",
        "component_count",
        "net_amount",
    ) == [
        ("shipment_id", 2, 2, "3.00"),
        ("sku", 2, 1, "2.00"),
    ]


def test_patch_affects_only_components_matched_by_its_rule_when_applied(spark):
    rules = build.rules(
        spark,
        rule(PAYMENT, "SALE", "product_sales"),
        rule(PAYMENT, "", "product_sales"),
    )
    patches = build.patches(
        spark,
        {"source_line": 3, "new_positive": "sundry"},
        {"source_line": 2, "new_template": "sku"},
        {"source_line": 2, "patch_kind": "delete"},
    )
    components = build_payment_components(
        build.payments(spark, sale("A", "4", sku="A"), sale("B", "-1", sku="K"))
    )
    assert sorted_rows(changes.patch_impact(components, rules, patches)) == [
        (1, "applied", 0, 0, "0.00"),
        (2, "applied", 1, 0, "0.00"),
        (3, "applied", 1, 1, "4.00"),
    ]
