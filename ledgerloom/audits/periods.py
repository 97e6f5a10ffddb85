"""Period roll-forwards: open keys from month to month, and balances from settlement to settlement."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.audits.repeats import find_superseded_files
from ledgerloom.functions.ledger import (
    IS_RECONCILED,
    IS_SETTLEMENT,
    SIDE_COUNTS,
    reconciliation_status,
)
from ledgerloom.functions.money import cast_to_total, or_zero, total
from ledgerloom.functions.sql import aliased, literal, literals, named
from ledgerloom.model import FILE_ID
from ledgerloom.operators.reconcile import compare_sides
from ledgerloom.scale.joins import LookupTable

ARRIVAL_MONTH = "trunc(CAST(received_at AS date), 'MONTH')"
RELEASED_BUCKET = "holdback_opening"
TAKEN_BUCKET = "holdback_closing"


def month_end_open_items(ledger: DataFrame, months: Sequence[date]) -> DataFrame:
    """For each month-end close, return the keys open at that close or the previous one, with their movement.

    A key is open while it is one-sided or its amounts differ. Its state is computed only for months with
    activity, then forward-filled until its next active month for as long as it is open.
    """
    months_array = (
        f"CAST(array({literals(map(date.isoformat, sorted(months)))}) AS array<date>)"
    )
    with_month = ledger.selectExpr(
        "*", f"int(array_position({months_array}, {ARRIVAL_MONTH})) AS month"
    )
    key_window = "OVER (PARTITION BY record_ref ORDER BY month)"
    state_exprs = aliased(
        status=reconciliation_status(
            *(f"sum({count_col}) {key_window}" for count_col in SIDE_COUNTS)
        ),
        closing_difference=cast_to_total(f"sum(difference) {key_window}"),
        until=f"lead(month, 1, {len(months) + 1}) {key_window} - 1",
    )
    changes = (
        compare_sides(with_month, ["record_ref", "month"])
        .selectExpr("* EXCEPT (status)", *state_exprs)
        .selectExpr("*", f"NOT {IS_RECONCILED} OR closing_difference != 0 AS is_open")
        .selectExpr("*", f"lag(is_open) {key_window} AS was_open")
        .selectExpr(
            "*",
            f"max(IF(is_open AND was_open IS NOT TRUE, month, NULL)) {key_window} AS since",
        )
        .filter("is_open OR was_open")
    )
    movement = """CASE
        WHEN NOT is_open THEN 'cleared' WHEN was_open OR close > month THEN 'carried'
        WHEN NOT was_open THEN 'reopened' ELSE 'new'
    END"""
    amount_exprs = aliased(
        opening_difference=cast_to_total(
            "closing_difference - IF(close = month, difference, 0)"
        ),
        payments_received=or_zero("IF(close = month, payment_amount, NULL)"),
        settlements_received=or_zero("IF(close = month, settlement_amount, NULL)"),
    )
    return changes.selectExpr(
        "*", "explode(sequence(month, IF(is_open, until, month))) AS close"
    ).selectExpr(
        f"element_at({months_array}, close) AS close_month",
        "record_ref",
        f"{movement} AS movement",
        "status",
        *amount_exprs,
        "closing_difference",
        f"element_at({months_array}, since) AS open_since",
    )


def settlement_rollforward(
    ledger: DataFrame,
    files: DataFrame,
    released_bucket: str = RELEASED_BUCKET,
    taken_bucket: str = TAKEN_BUCKET,
) -> DataFrame:
    """Check that each settlement releases the holdback and pays out the balance of the seller's previous settlement.

    The seller is the text between the first two underscores of the file name. A gap is null if either side is missing.
    Delivered ``files`` that were superseded by a resend are excluded.
    """
    is_payout = "amount_field = 'total' AND type_key = 'PAYOUT' AND startswith(wildcard_key, 'PAID_OUT')"

    def sum_settlement_amounts(condition: str) -> str:
        return cast_to_total(
            f"sum(IF({condition}, amount, 0)) FILTER (WHERE {IS_SETTLEMENT})"
        )

    agg_exprs = {
        "net_amount": sum_settlement_amounts("true"),
        "holdback_released": sum_settlement_amounts(
            f"summary_field = {literal(released_bucket)}"
        ),
        "holdback_taken": sum_settlement_amounts(
            f"summary_field = {literal(taken_bucket)}"
        ),
        "paid_out": total("amount", where=is_payout),
    }
    seller = named(seller="regexp_extract(source_file, '^[^_]*_([^_]*)_')")
    current_ledger = LookupTable(find_superseded_files(files), FILE_ID).join(
        ledger, "left_anti", spread_by=["source_line"]
    )
    settlements = current_ledger.filter("settlement_id IS NOT NULL").groupBy(
        *seller, "settlement_id"
    )
    seller_window = (
        "OVER (PARTITION BY seller ORDER BY first_date NULLS LAST, settlement_id)"
    )
    gap_exprs = aliased(
        holdback_gap=cast_to_total(
            f"holdback_released + lag(holdback_taken) {seller_window}"
        ),
        payout_gap=cast_to_total(
            f"paid_out + lag(IF(net_amount < 0, 0, net_amount)) {seller_window}"
        ),
    )
    return settlements.agg(*named(**agg_exprs, first_date="min(txn_date)")).selectExpr(
        "seller",
        "settlement_id",
        f"lag(settlement_id) {seller_window} AS previous_settlement",
        *agg_exprs,
        *gap_exprs,
    )
