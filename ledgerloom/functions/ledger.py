"""Shared predicates and aggregate expressions for ledger rows and reconciliation results."""

from ledgerloom.functions.money import cast_to_total, total
from ledgerloom.model import (
    PAYMENT,
    PAYMENT_ONLY,
    RECONCILED,
    SETTLEMENT,
    SETTLEMENT_ONLY,
)

IS_PAYMENT = f"(source_type = '{PAYMENT}')"
IS_SETTLEMENT = f"(source_type = '{SETTLEMENT}')"
IS_MATCHED = "(matched_rule_id IS NOT NULL)"

# Zero amounts (half of all components) never have a bucket. The redundant check lets Spark drop them before the rule joins.
IS_ROUTED = "(amount != 0 AND summary_field IS NOT NULL)"

IS_RECONCILED = f"(status = '{RECONCILED}')"
IS_MISMATCH = f"({IS_RECONCILED} AND difference != 0)"
KEY_IS_RECONCILED = f"(key_status = '{RECONCILED}')"

COUNT_AND_NET = {"component_count": "count(*)", "net_amount": total("amount")}
SIDE_AMOUNTS = {
    "payment_amount": total("amount", where=IS_PAYMENT),
    "settlement_amount": total("amount", where=IS_SETTLEMENT),
}
SIDE_COUNTS = {
    "payment_row_count": f"count_if({IS_PAYMENT})",
    "settlement_row_count": f"count_if({IS_SETTLEMENT})",
}
# The same sums and counts restricted to routed components, for groups that also contain unrouted ones.
ROUTED_SIDE_AMOUNTS = {
    "payment_amount": total(
        "amount", where=f"{IS_PAYMENT} AND summary_field IS NOT NULL"
    ),
    "settlement_amount": total(
        "amount", where=f"{IS_SETTLEMENT} AND summary_field IS NOT NULL"
    ),
    "payment_row_count": f"count(summary_field) FILTER (WHERE {IS_PAYMENT})",
    "settlement_row_count": f"count(summary_field) FILTER (WHERE {IS_SETTLEMENT})",
}
# Rollups of the same sums and counts over pre-aggregated rows.
SIDE_ROLLUPS = {
    **{name: total(name) for name in SIDE_AMOUNTS},
    **{name: f"sum({name})" for name in SIDE_COUNTS},
}

DIFFERENCE = cast_to_total("payment_amount - settlement_amount")


def reconciliation_status(
    payment_count: str = "payment_row_count",
    settlement_count: str = "settlement_row_count",
) -> str:
    """Derive the status from each side's routed component count. Amounts do not affect the status."""
    return f"""CASE
        WHEN {payment_count} > 0 AND {settlement_count} > 0 THEN '{RECONCILED}'
        WHEN {payment_count} > 0 THEN '{PAYMENT_ONLY}'
        WHEN {settlement_count} > 0 THEN '{SETTLEMENT_ONLY}'
    END"""
