"""Tests for audits that use sampling, approximate aggregations and edit distance."""

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from ledgerloom.audits.dates import (
    AGREEMENT_CLASSES,
    date_agreement,
    sampled_date_agreement,
)
from ledgerloom.audits.feeds import approx_source_cardinalities
from ledgerloom.audits.rules import dead_rule_near_misses
from ledgerloom.audits.variances import approx_difference_quantiles
from ledgerloom.model import PAYMENT, PAYMENT_ONLY, RECONCILED
from ledgerloom.operators.classify import classify
from ledgerloom.operators.components import build_payment_components
from ledgerloom.operators.reconcile import reconcile
from tests import builders as build
from tests.builders import sorted_rows, rule


def exact_shares(payments, settlements):
    counts = sorted_rows(
        date_agreement(payments, settlements),
        "candidate",
        "pair_count",
        *AGREEMENT_CLASSES,
    )
    return [
        [count / pair_count for count in class_counts]
        for _, pair_count, *class_counts in counts
    ]


def sampled_shares(payments, settlements):
    rows = sorted_rows(sampled_date_agreement(payments, settlements))
    return rows[0][1], [list(row[2:]) for row in rows]


def create_skewed_orders(spark, busy_rows, quiet_orders):
    """Create one hot order with pairs in every agreement class, and many orders with a single matching pair."""
    times = [
        "1 May 2024 1:00:00 am GMT+0",
        "1 May 2024 2:00:00 am GMT+0",
        "2 May 2024 1:00:00 am GMT+0",
        "?",
    ]
    order_ids = (
        ["busy"] * busy_rows + [f"quiet {i}" for i in range(quiet_orders)] + ["", None]
    )
    payments = (
        {
            "order_id": order_id,
            "date_time": times[2],
            "release_date": times[i % 4 if order_id == "busy" else 0],
        }
        for i, order_id in enumerate(order_ids)
    )
    settlements = (
        {"order_id": order_id, "posted_date_time": "01.05.2024 01:00:00 UTC"}
        for order_id in order_ids
    )
    return build.payments(spark, *payments), build.settlements(spark, *settlements)


def test_pair_sampling_is_uniform_and_deterministic_under_skew(spark):
    payments, settlements = create_skewed_orders(
        spark, busy_rows=100, quiet_orders=6_000
    )
    sample_size, shares = sampled_shares(payments, settlements)
    assert sample_size == 5_000
    for sampled, exact in zip(shares, exact_shares(payments, settlements), strict=True):
        assert sampled == pytest.approx(exact, abs=0.025)
    assert sampled_shares(payments.repartition(3), settlements.repartition(2)) == (
        sample_size,
        shares,
    )


def test_sample_includes_all_pairs_for_small_inputs(spark):
    payments, settlements = create_skewed_orders(spark, busy_rows=8, quiet_orders=16)
    assert sampled_shares(payments, settlements) == (
        80,
        [[0, 0, 1, 0], [0.4, 0.2, 0.2, 0.2]],
    )
    assert sampled_shares(payments, build.settlements(spark)) == (0, [[None] * 4] * 2)


def test_approx_cardinalities_are_within_three_percent(larger_ledger):
    period_expr = "explode(array(coalesce(left(string(txn_date), 7), 'undated'), 'all')) AS period"
    periods_df = larger_ledger.selectExpr(
        "source_type", period_expr, "record_ref", "order_id", "sku", "settlement_id"
    )
    groups = periods_df.toArrow().to_pandas().groupby(["source_type", "period"])
    assert sorted_rows(approx_source_cardinalities(larger_ledger)) == [
        (
            *group_key,
            len(rows),
            *(pytest.approx(count, rel=0.03) for count in rows.iloc[:, 2:].nunique()),
        )
        for group_key, rows in groups
    ]


def test_approx_quantiles_are_observed_differences_within_rank_tolerance(spark):
    diffs = {
        RECONCILED: [Decimal(n * n).scaleb(-2) for n in range(1, 30_001)],
        PAYMENT_ONLY: [Decimal("9999999999999999.99")],
    }
    rows = [
        (status, diff * (-1) ** i)
        for status in diffs
        for i, diff in enumerate([0, *diffs[status]])
    ]
    results = build.create_df(spark, "status string, difference decimal(28,2)", rows)
    for status, count, *quantiles, max_diff in approx_difference_quantiles(
        results
    ).collect():
        sorted_diffs = diffs.pop(status)
        assert (count, max_diff) == (len(sorted_diffs), sorted_diffs[-1])
        for level, diff in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                bisect_left(sorted_diffs, diff)
                < bisect_right(sorted_diffs, diff)
                == pytest.approx(level * count, abs=7)
            )
    assert not diffs


def test_dead_rule_near_misses_use_character_edit_distance_and_skip_exact_matches(
    spark,
):
    rules = build.rules(
        spark,
        rule(PAYMENT, "FEE", "total", "LOST_–_FOUND"),
        rule(PAYMENT, "", "total", "RENTS"),
        rule(PAYMENT, "FEE", "total", "RENT"),
        rule(PAYMENT, "FEE", "total", "NOTHING LIKE IT"),
        rule(PAYMENT, "SALE", "total", "LOST FOUNDS"),
        rule(PAYMENT, "FEE", "total"),
    )
    descriptions = ["Lost 😀 found", "Lost - found", "rent", "rente", "rentz", "Rentz"]
    payments = build.payments(
        spark,
        *(
            {"transaction_type": "Fee", "description": text, "total": "2"}
            for text in descriptions
        ),
    )
    assert sorted_rows(
        dead_rule_near_misses(
            classify(build_payment_components(payments), rules), rules
        )
    ) == [
        (PAYMENT, 1, "LOST_–_FOUND", "LOST_😀_FOUND", 1, 1, "2.00"),
        (PAYMENT, 2, "RENTS", "RENTZ", 1, 2, "4.00"),
    ]
