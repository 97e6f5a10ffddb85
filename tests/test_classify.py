"""Tests for component extraction, rule matching, key templates, bucket routing and rule patches."""

from datetime import date

import pytest

from ledgerloom.model import PAYMENT, SETTLEMENT
from ledgerloom.operators.classify import classify
from ledgerloom.operators.components import (
    payload_field_expr,
    build_payment_components,
    build_settlement_components,
    unified_components,
)
from ledgerloom.operators.patches import (
    get_patch_outcomes,
    patch_rules,
    build_rule_versions,
)
from ledgerloom.operators.reconcile import ambiguity_log
from ledgerloom.scale.joins import BROADCAST_LIMIT_SETTING
from tests import builders as build
from tests.builders import sorted_rows, rule


def create_total_components(spark, *pairs):
    """Create one payment component with a total of 1 for each (transaction type, description) pair."""
    rows = (
        {"transaction_type": txn_type, "description": description, "total": "1"}
        for txn_type, description in pairs
    )
    return build_payment_components(build.payments(spark, *rows))


def matches(ledger):
    return [
        row[1:]
        for row in sorted_rows(
            ledger, "source_line", "matched_rule_id", "match_score", "match_ambiguous"
        )
    ]


def test_unpivots_amount_columns_of_valid_rows_into_components(spark):
    payments = build.payments(
        spark,
        {
            "product_sales": "1.5",
            "other": "",
            "total": "0",
            "sku": "",
            "release_date": "2 May 2024 1:00:00 am GMT+9",
        },
        {"product_sales": "1", "total": "n/a"},
    )
    settlements = build.settlements(
        spark, {"sku": " K ", "posted_date": "?"}, {"amount": "$1"}
    )
    components = unified_components(payments, settlements).selectExpr(
        "*", f"{payload_field_expr('sku')} AS raw_sku"
    )
    columns = (
        "source_type",
        "component_ordinal",
        "amount_field",
        "amount",
        "sku",
        "raw_sku",
        "txn_date",
    )
    assert sorted_rows(components, *columns) == [
        (PAYMENT, 0, "product_sales", "1.50", None, "", date(2024, 5, 1)),
        (PAYMENT, 9, "other", "0.00", None, "", date(2024, 5, 1)),
        (PAYMENT, 10, "total", "0.00", None, "", date(2024, 5, 1)),
        (SETTLEMENT, 0, None, "0.00", " K ", " K ", None),
    ]


@pytest.mark.parametrize("broadcast_limit", [10**6, 0])
def test_matches_most_specific_rule(spark, setting, broadcast_limit):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rules = build.rules(
        spark,
        rule(PAYMENT, "", "total"),
        rule(PAYMENT, "", "total", "LATE_FEE"),
        rule(PAYMENT, "SALE", "total", " Any ", bucket=""),
        rule(PAYMENT, "SALE", "total", "GIFT_CARD"),
        rule(PAYMENT, " ", "total"),
        rule(PAYMENT, "RETURN", "other"),
        rule(SETTLEMENT, "RETURN", "total"),
    )
    expected = {
        ("Sale", "gift-card"): (4, 3, False),
        ("sale", "gift card extra"): (3, 2, False),
        ("Sale", "Late fee"): (3, 2, False),
        ("Return", "Late fee"): (2, 1, False),
        ("Return", "any"): (1, 0, False),
        (None, None): (5, 2, False),
    }
    assert matches(classify(create_total_components(spark, *expected), rules)) == list(
        expected.values()
    )


def test_breaks_ties_by_lowest_source_line_without_duplicating_components(spark):
    rules = build.rules(
        spark,
        rule(PAYMENT, "SALE", "total", rule_id=2, source_line=10),
        rule(PAYMENT, "sale ", "TOTAL", "ANY", rule_id=11, source_line=9),
        rule(PAYMENT, "SALE", "total", "GIFT", rule_id=3, source_line=20),
        rule(PAYMENT, "UNUSED", "total", rule_id=4, source_line=21),
        rule(PAYMENT, "UNUSED", "total", rule_id=5, source_line=22),
    )
    ledger = classify(
        create_total_components(
            spark, ("Sale", "a"), ("Sale", "b"), ("Sale", "gift"), ("Return", "a")
        ),
        rules,
    )
    assert matches(ledger) == [
        (11, 2, True),
        (11, 2, True),
        (3, 3, False),
        (None, None, False),
    ]
    assert sorted_rows(ambiguity_log(ledger, rules)) == [
        (PAYMENT, "config_lines=[9 10]", "2,11", 11, 2)
    ]


def test_templates_substitute_values_verbatim_and_render_missing_values_as_empty(spark):
    expected = {
        "txn_ref+sku+date": "O+1+date+0026-07-01",
        "merchant_order_id+shipment_id+settlement_id": "M++ S",
        "STOCK RECOUNT+entry_kind+SKU+sku+sku+%s+": "STOCK RECOUNT+entry_kind+SKU+date+date+%s+",
        "description": "",
        "": "",
    }
    rules = build.rules(
        spark,
        *(
            rule(SETTLEMENT, "", str(i), record_ref_template=t)
            for i, t in enumerate(expected)
        ),
    )
    cells = {
        "order_id": "O+1",
        "sku": "date",
        "merchant_order_id": "M",
        "settlement_id": " S",
        "posted_date": "1.7.26",
    }
    settlements = build.settlements(
        spark, *({"amount_type": str(i), **cells} for i in range(len(expected) + 1))
    )
    keys = sorted_rows(
        classify(build_settlement_components(settlements), rules),
        "source_line",
        "record_ref",
    )
    assert [key for _, key in keys] == [*expected.values(), None]


def test_routes_to_bucket_by_sign_and_supports_reclassification(spark):
    payments = build.payments(
        spark, *({"order_id": "O", "total": amount} for amount in ("1", "-1", "0"))
    )
    rules = build.rules(
        spark,
        rule(
            PAYMENT,
            "",
            "total",
            summary_field_positive="in",
            summary_field_negative="out",
        ),
    )
    ledger = classify(build_payment_components(payments), rules)
    assert sorted_rows(ledger, "source_line", "summary_field") == [
        (2, "in"),
        (3, "out"),
        (4, None),
    ]
    assert sorted_rows(ledger, "record_ref") == [("O",)] * 3

    reclassified = classify(
        ledger,
        build.rules(spark, rule(PAYMENT, "", "total", summary_field_negative="")),
    )
    assert reclassified.columns == ledger.columns
    assert sorted_rows(reclassified, "source_line", "summary_field") == [
        (2, "goods"),
        (3, None),
        (4, None),
    ]


def test_empty_rule_set_leaves_components_unmatched(spark):
    assert matches(
        classify(create_total_components(spark, ("Sale", "a")), build.rules(spark))
    ) == [(None, None, False)]


def test_patches_apply_in_id_order_only_when_guards_pass(spark):
    rules = build.rules(
        spark,
        *(rule(PAYMENT, txn_type, "total") for txn_type in ("SALE", "RETURN", "FEE")),
    )
    patches = build.patches(
        spark,
        {
            "patch_id": 20,
            "source_line": 2,
            "expect_positive": "tax",
            "new_wildcard": "GIFT",
            "new_negative": "",
        },
        {
            "patch_id": 10,
            "source_line": 2,
            "expect_type": "SALE",
            "expect_exact": "total",
            "new_positive": "tax",
        },
        {
            "patch_id": 30,
            "source_line": 2,
            "expect_wildcard": "any",
            "new_template": "sku",
        },
        {"patch_id": 40, "source_line": 3, "patch_kind": "delete"},
        {"patch_id": 50, "source_line": 3, "new_template": "sku"},
        {
            "patch_id": 60,
            "source_line": 4,
            "patch_kind": "delete",
            "expect_type": "Fee",
        },
        {"patch_id": 70, "source_line": 4, "source_type": SETTLEMENT},
    )
    assert sorted_rows(patch_rules(rules, patches)) == [
        (PAYMENT, 1, 2, "SALE", "total", "GIFT", "txn_ref", "tax", ""),
        (PAYMENT, 3, 4, "FEE", "total", "any", "txn_ref", "goods", "goods"),
    ]
    assert dict(
        sorted_rows(get_patch_outcomes(build_rule_versions(rules, patches)))
    ) == {
        10: "applied",
        20: "applied",
        30: "guard_failed",
        40: "applied",
        50: "no_rule",
        60: "guard_failed",
        70: "no_rule",
    }
