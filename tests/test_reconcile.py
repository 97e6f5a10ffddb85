"""Tests for reconciliation results, bucket totals, summary statements and listings."""

from datetime import date

from ledgerloom.model import (
    PAYMENT,
    PAYMENT_ONLY,
    RECONCILED,
    RESULT_COLUMNS,
    SETTLEMENT,
    SETTLEMENT_ONLY,
)
from ledgerloom.operators.listing import (
    bucket_pivot_listing,
    consolidated_listing,
    get_representative_rows,
)
from ledgerloom.operators.reconcile import (
    bucket_totals,
    reconcile,
    reconcile_by_bucket,
    count_keys_by_status,
)
from ledgerloom.operators.statement import statement_by_settlement, summary_statement
from tests import builders as build
from tests.builders import paid, sorted_rows, rule, settled


def two_section_layout(spark):
    return build.layout(
        spark,
        {"section_name": "In", "is_subtotal": True},
        {"section_name": "In", "net_buckets": ["goods"], "positive_buckets": ["mixed"]},
        {"section_name": "In"},
        {"section_name": "Out", "is_subtotal": True},
        {
            "section_name": "Out",
            "net_buckets": ["fees", "unused"],
            "negative_buckets": ["mixed"],
        },
        {"net_buckets": ["loose"], "is_subtotal": None, "positive_buckets": None},
    )


def test_status_depends_on_source_presence_not_amounts(spark):
    ledger = build.ledger(
        spark,
        *(paid("differs", 10), settled("differs", 4), settled("differs", 5)),
        *(
            paid("nets out", 5),
            paid("nets out", -5),
            settled("nets out", 0, bucket=None),
        ),
        *(
            settled("", -1),
            paid("unrouted", 3, bucket=None),
            paid(None, 7, bucket=None),
        ),
    )
    results = reconcile(ledger)
    assert sorted_rows(results) == [
        ("", "0.00", "-1.00", "1.00", 0, 1, SETTLEMENT_ONLY),
        ("differs", "10.00", "9.00", "1.00", 1, 2, RECONCILED),
        ("nets out", "0.00", "0.00", "0.00", 2, 0, PAYMENT_ONLY),
    ]
    assert sorted_rows(count_keys_by_status(results)) == [(1, 1, 1)]


def test_sums_are_exact_beyond_float_and_long_precision(spark):
    ledger = build.ledger(
        spark, *[paid("k", "9999999999999999.99")] * 20, settled("k", "0.01")
    )
    assert sorted_rows(reconcile(ledger), "difference") == [("199999999999999999.79",)]


def test_reports_bucket_differences_when_key_totals_match(spark):
    ledger = build.ledger(
        spark, paid("k", 10), settled("k", 9), settled("k", 1, bucket="tax")
    )
    assert sorted_rows(
        reconcile_by_bucket(ledger),
        "summary_field",
        "difference",
        "bucket_status",
        "key_status",
    ) == [
        ("goods", "1.00", RECONCILED, RECONCILED),
        ("tax", "-1.00", SETTLEMENT_ONLY, RECONCILED),
    ]


def test_bucket_totals_sum_positive_and_negative_amounts_separately(spark):
    ledger = build.ledger(
        spark,
        paid("a", 10),
        paid("a", -2.5),
        paid("b", 0.5),
        paid("b", 99, bucket=None),
    )
    assert sorted_rows(bucket_totals(ledger)) == [
        (PAYMENT, "goods", "10.50", "-2.50", 3)
    ]


def test_statement_lines_filter_by_sign_and_subtotals_sum_by_section(spark):
    ledger = build.ledger(
        spark,
        *(
            paid("k", 10),
            paid("k", -3),
            settled("k", 6),
            paid("k", 0.4, "mixed"),
            paid("k", -0.9, "mixed"),
        ),
        *(
            settled("k", -2, "fees"),
            paid("k", 100, "loose"),
            paid("k", 1000, "on no line"),
        ),
    )
    statement = summary_statement(bucket_totals(ledger), two_section_layout(spark))
    assert sorted_rows(
        statement, "line_no", "payments", "settlements", "difference"
    ) == [
        (1, "7.40", "6.00", "1.40"),
        (2, "7.40", "6.00", "1.40"),
        (3, "0.00", "0.00", "0.00"),
        (4, "-0.90", "-2.00", "1.10"),
        (5, "-0.90", "-2.00", "1.10"),
        (6, "100.00", "0.00", "100.00"),
    ]


def test_empty_ledger_returns_zero_counts_and_amounts(spark):
    ledger = build.ledger(spark)
    assert sorted_rows(count_keys_by_status(reconcile(ledger))) == [(0, 0, 0)]
    assert (
        sorted_rows(
            summary_statement(bucket_totals(ledger), two_section_layout(spark)),
            "difference",
        )
        == [("0.00",)] * 6
    )


def test_each_settlement_has_all_statement_lines_even_if_its_buckets_are_unmapped(
    spark,
):
    ledger = build.ledger(
        spark, paid("k", 5), settled("k", 1, "on no line", settlement_id="S")
    )
    lines = sorted_rows(
        statement_by_settlement(ledger, two_section_layout(spark)),
        "settlement_id",
        "line_no",
        "difference",
    )
    assert [line[:2] for line in lines] == [
        (settlement_id, line_no)
        for settlement_id in ("", "S")
        for line_no in range(1, 7)
    ]
    assert [line for line in lines if line[2] != "0.00"] == [
        ("", 1, "5.00"),
        ("", 2, "5.00"),
    ]


def test_representative_row_is_first_routed_component(spark):
    ledger = build.ledger(
        spark,
        paid("k", 1, bucket=None, source_file="a"),
        paid("k", 2, source_file="😀"),
        paid(
            "k",
            3,
            source_file="\N{FULLWIDTH TILDE}",
            source_line=9,
            component_ordinal=4,
        ),
        paid(
            "k",
            4,
            source_file="\N{FULLWIDTH TILDE}",
            source_line=9,
            component_ordinal=2,
        ),
        settled("k", 0, bucket=None),
    )
    assert sorted_rows(get_representative_rows(ledger), "source_type", "amount") == [
        (PAYMENT, "4.00"),
        (SETTLEMENT, "0.00"),
    ]


def test_payment_only_key_falls_back_to_settlement_attributes(spark):
    ledger = build.ledger(
        spark,
        paid("k", 5, sku="from payment", transaction_status="Deferred"),
        settled(
            "k",
            0,
            bucket=None,
            sku="ignored",
            order_id="O",
            amount_type="Price",
            txn_date=date(2024, 1, 2),
        ),
        paid("no result", 1, bucket=None),
    )
    (row,) = consolidated_listing(ledger).collect()
    assert (row.status, row.source, row.payment_transaction_status) == (
        PAYMENT_ONLY,
        "payment only",
        "Deferred",
    )
    assert (row.sku, row.order_id, row.txn_date) == ("from payment", "O", "2024-01-02")
    assert row.settlement_amount_type == "Price"
    assert None not in tuple(row)


def test_pivot_listing_has_three_columns_per_rule_bucket(spark):
    special_char_bucket = "it's `${spark.master}`"
    rules = build.rules(
        spark,
        rule(PAYMENT, "A", "total"),
        rule(PAYMENT, "B", "total", bucket=special_char_bucket),
    )
    ledger = build.ledger(
        spark,
        paid("k", 10),
        settled("k", 9),
        settled("k", 1, special_char_bucket),
        paid("p", 2),
    )
    listing = bucket_pivot_listing(ledger, rules)
    suffixes = ("payment", "settlement", "difference")
    assert listing.columns == [
        *RESULT_COLUMNS,
        *(f"{b}_{s}" for b in ("goods", special_char_bucket) for s in suffixes),
    ]
    assert sorted_rows(listing) == [
        (
            "k",
            "10.00",
            "10.00",
            "0.00",
            1,
            2,
            RECONCILED,
            "10.00",
            "9.00",
            "1.00",
            "0.00",
            "1.00",
            "-1.00",
        ),
        (
            "p",
            "2.00",
            "0.00",
            "2.00",
            1,
            0,
            PAYMENT_ONLY,
            "2.00",
            "0.00",
            "2.00",
            "0.00",
            "0.00",
            "0.00",
        ),
    ]


def test_pivot_listing_supports_high_bucket_cardinality(spark):
    rules = build.rules(
        spark, *(rule(PAYMENT, "SALE", "other", bucket=f"b{i}") for i in range(2_001))
    )
    assert (
        len(bucket_pivot_listing(build.ledger(spark), rules).columns)
        == len(RESULT_COLUMNS) + 3 * 2_001
    )


def test_statement_matches_real_totals_to_the_cent(spark):
    # One seller's monthly totals: (section, bucket, payment inflow, payment outflow, settlement inflow, settlement outflow).
    totals = [
        ("Sales", "goods", "607702.61", "0", "349102.67", "-193.90"),
        ("Sales", "shipping", "20658.21", "-341.93", "8875.84", "-674.88"),
        ("Sales", "reimbursements", "1668.36", "0", "679.69", "0"),
        ("Sales", "other", "33.19", "0", "11.97", "0"),
        ("Refunds", "refunded expenses", "526.76", "-71.06", "289.82", "-73.54"),
        ("Refunds", "refunded sales", "0", "-3900.61", "0", "-2031.37"),
        ("Expenses", "rebates", "0", "-25108.38", "0", "-11273.53"),
        ("Expenses", "fulfilment", "0", "-495.05", "0", "-0.41"),
        ("Expenses", "advertising", "0", "-1150.53", "0", "0"),
        ("Expenses", "fees", "0", "-217636.15", "0", "-132593.41"),
    ]
    row_builders = (paid, paid, settled, settled)
    rows = [
        build_row("k", amount, bucket)
        for _, bucket, *amounts in totals
        for build_row, amount in zip(row_builders, amounts)
    ]
    subtotals = (
        {"section_name": name, "is_subtotal": True}
        for name in ("Sales", "Refunds", "Expenses")
    )
    lines = (
        {"section_name": section, "net_buckets": [bucket]}
        for section, bucket, *_ in totals
    )
    statement = summary_statement(
        bucket_totals(build.ledger(spark, *rows)),
        build.layout(spark, *subtotals, *lines),
    )
    section_totals = statement.filter("is_subtotal")
    assert sorted_rows(section_totals, "line_no", "payments", "settlements") == [
        (1, "629720.44", "357801.39"),
        (2, "-3444.91", "-1815.09"),
        (3, "-244390.11", "-143867.35"),
    ]
    assert sorted_rows(
        section_totals.selectExpr("sum(payments)", "sum(settlements)")
    ) == [("381885.42", "212118.95")]
