"""Tests for ingest statistics and the settlement roll-forward, with hand-calculated results."""

from datetime import date

from ledgerloom.audits.periods import (
    RELEASED_BUCKET,
    TAKEN_BUCKET,
    settlement_rollforward,
)
from ledgerloom.model import PAYMENT, SETTLEMENT
from ledgerloom.operators.classify import classify
from ledgerloom.operators.cleaning import compute_file_counts, compute_row_stats
from ledgerloom.operators.components import unified_components
from ledgerloom.operators.reconcile import compute_ingest_stats
from ledgerloom.plans.ingest import run_counts
from tests import builders as build
from tests.builders import paid, posting, sorted_rows, sale, settled
from tests.test_jobs import build_store

COUNT_COLUMNS = "source_rows rejected_rows component_count zero_count matched_count unmatched_count ambiguous_count".split()


def collect_ingest_stats(spark, payments, settlements):
    ledger = classify(
        unified_components(payments, settlements), build.simple_rules(spark)
    )
    return sorted_rows(
        compute_ingest_stats(
            compute_file_counts(compute_row_stats(payments, settlements)), ledger
        ),
        "source_type",
        *COUNT_COLUMNS,
    )


def test_computes_all_ingest_counts_for_both_sources(spark, tmp_path):
    """Rules match only a sale's product_sales and a posting's Price. The two product_sales rules are ambiguous."""
    payments = build.payments(
        spark,
        # Three components per row: an ambiguous match, an unmatched zero and an unmatched total.
        *[sale("A", "10", other="0", total="10")] * 2,
        # Two zero components: the blank parses as 0 and is still ambiguous, and "-0.009" is truncated to 0.
        sale("B", "", total="-0.009"),
        # Three unmatched components: no rule covers this transaction type.
        sale("C", "1", other="2", total="3", transaction_type="Refund"),
        # Multiple invalid amounts count as one rejected row. The next row's file has no amount columns.
        sale("D", "$4", other="n/a", total="4"),
        {"order_id": "E"},
    )
    settlements = build.settlements(
        spark,
        # A control row has no amount, so it produces an unmatched zero component.
        {"settlement_id": "S", "total_amount": "9"},
        *[posting("A", "10")] * 4,
        *[posting("B", "0")] * 2,
        posting("C", "(1)"),
        posting("C", "1e3", source_file="other.txt"),
    )
    expected = [(PAYMENT, 6, 1, 11, 4, 3, 8, 3), (SETTLEMENT, 9, 2, 7, 3, 6, 1, 0)]
    assert collect_ingest_stats(spark, payments, settlements) == expected
    stored_counts = run_counts(
        build_store(spark, tmp_path, payments, settlements)
    ).sources
    assert stored_counts == {
        source: dict(zip(COUNT_COLUMNS, counts)) for source, *counts in expected
    }


def test_empty_source_has_zero_counts(spark):
    actual = collect_ingest_stats(
        spark, build.payments(spark, sale("A", "?")), build.settlements(spark)
    )
    assert actual == [(PAYMENT, 1, 1, 0, 0, 0, 0, 0), (SETTLEMENT, 0, 0, 0, 0, 0, 0, 0)]


def test_rollforward_compares_each_settlement_with_previous(spark):
    """Seller x has settlements S9, S2 and S5 in that order, plus a payout for S0 with no date or settlement report."""

    def build_settlement_row(
        settlement_id, day, amount, bucket="goods", source_file="stl_x_1.txt"
    ):
        return settled(
            "k",
            amount,
            bucket,
            settlement_id=settlement_id,
            txn_date=date(2024, 1, day),
            source_file=source_file,
        )

    def build_payout_row(settlement_id, amount, description="PAID_OUT_TO_BANK"):
        payout_fields = {
            "amount_field": "total",
            "type_key": "PAYOUT",
            "wildcard_key": description,
        }
        return paid(
            "k",
            amount,
            None,
            settlement_id=settlement_id,
            source_file="pay_x_1.csv",
            **payout_fields,
        )

    ledger = build.ledger(
        spark,
        *(
            build_settlement_row("S9", 1, 100),
            build_settlement_row("S9", 30, -20, TAKEN_BUCKET),
            build_settlement_row("S9", 2, 1, None),
        ),
        *(
            build_settlement_row("S2", 10, 20, RELEASED_BUCKET),
            build_settlement_row("S2", 10, -50),
            build_settlement_row("S2", 10, -5, TAKEN_BUCKET),
        ),
        *(build_payout_row("S2", -81), build_payout_row("S2", -7, "FAILED")),
        *(
            build_settlement_row("S5", 20, 999, source_file="stl_x_5.txt"),
            build_settlement_row("S5", 20, 4, RELEASED_BUCKET, "stl_x_5_r2.txt"),
        ),
        build_payout_row("S0", -3),
        build_settlement_row("S9", 5, 8, source_file="nameless.txt"),
    )
    assert sorted_rows(
        settlement_rollforward(ledger, ledger.select("source_type", "source_file"))
    ) == [
        ("", "S9", None, "8.00", "0.00", "0.00", "0.00", None, None),
        ("x", "S0", "S5", None, None, None, "-3.00", None, "1.00"),
        ("x", "S2", "S9", "-35.00", "20.00", "-5.00", "-81.00", "0.00", "0.00"),
        ("x", "S5", "S2", "4.00", "4.00", "0.00", "0.00", "-1.00", "0.00"),
        ("x", "S9", None, "81.00", "0.00", "-20.00", "0.00", None, None),
    ]
