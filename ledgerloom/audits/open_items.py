"""Breakdown, root-cause analysis and aging of open items (keys that appear in only one report)."""

from pyspark.sql import DataFrame

from ledgerloom.functions.ledger import (
    IS_PAYMENT,
    IS_RECONCILED,
    IS_SETTLEMENT,
    ROUTED_SIDE_AMOUNTS,
    SIDE_AMOUNTS,
    reconciliation_status,
)
from ledgerloom.functions.money import or_zero, total
from ledgerloom.functions.sql import literal, literals, named
from ledgerloom.model import (
    DEFERRED,
    PAYMENT,
    PAYMENT_ONLY,
    RECONCILED,
    RELEASED,
    SETTLEMENT,
    SETTLEMENT_ONLY,
)
from ledgerloom.operators.listing import get_one_sided_keys, representative_agg
from ledgerloom.operators.reconcile import (
    compare_sides,
    with_key_status,
    with_match_status,
)
from ledgerloom.operators.statement import (
    SLICE_ID,
    map_lines_to_slices,
    with_amount_sign,
)
from ledgerloom.scale.checkpoints import checkpoint, checkpoint_and_measure
from ledgerloom.scale.joins import LookupTable
from ledgerloom.scale.tasks import run_concurrently

PAYMENT_ONLY_CAUSES = ("deferred", "settlement_not_supplied", "unexplained")
VARIANCE_CAUSES = (
    *PAYMENT_ONLY_CAUSES,
    "settlement_only",
    "rebucketed",
    "amount_mismatch",
)

# Maximum age in days (inclusive) for each band; older keys fall into '91+'.
AGE_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90}

_CAUSE_EVIDENCE_COLUMNS = ("transaction_status", "settlement_id")


def unreconciled_breakdown(ledger: DataFrame) -> DataFrame:
    """Count and sum one-sided keys by the transaction type and bucket of their representative component."""
    group_cols = ["type_key", "summary_field"]
    grouped = get_one_sided_keys(ledger, group_cols).groupBy("status", *group_cols)
    return grouped.agg(*named(key_count="count(*)", net_amount=total("open_amount")))


def counterpart_probe(ledger: DataFrame) -> DataFrame:
    """Flag whether each one-sided key's order appears anywhere in the other report, with or without a key."""
    other_side = (
        f"IF(status = '{PAYMENT_ONLY}', '{SETTLEMENT}', '{PAYMENT}') AS source_type"
    )
    keys = get_one_sided_keys(ledger, ["order_id"]).selectExpr(
        "record_ref", "status", "order_id", other_side
    )
    source_orders = (
        ledger.filter("order_id IS NOT NULL")
        .selectExpr("source_type", "order_id", "true AS found")
        .distinct()
    )
    probe_keys, order_lookup = run_concurrently(
        ledger.sparkSession,
        lambda: checkpoint(keys),
        lambda: LookupTable(source_orders, ["source_type", "order_id"]),
    )
    joined = order_lookup.join(probe_keys, "left", spread_by=["record_ref"])
    return joined.selectExpr(
        "record_ref", "status", "order_id", "found IS NOT NULL AS order_on_other_side"
    )


def unreconciled_causes(ledger: DataFrame) -> DataFrame:
    """Aggregate payment-only keys by cause: deferred, released into a settlement that was not supplied, or unexplained."""
    keys = get_one_sided_keys(ledger, _CAUSE_EVIDENCE_COLUMNS).filter(
        f"status = '{PAYMENT_ONLY}'"
    )
    sums = {"key_count": "sum(key_count)", "payment_amount": total("payment_amount")}
    per_cause = _sum_by_cause(
        keys.selectExpr("*", "1 AS key_count"), ledger, by=[], sums=sums
    )
    all_causes = ledger.sparkSession.sql(
        f"SELECT explode(array({literals(PAYMENT_ONLY_CAUSES)})) AS cause"
    )
    return all_causes.join(per_cause, "cause", "left").selectExpr(
        "cause",
        "coalesce(key_count, 0) AS key_count",
        f"{or_zero('payment_amount')} AS payment_amount",
    )


def statement_variance_bridge(ledger: DataFrame, layout: DataFrame) -> DataFrame:
    """Attribute each statement line's difference, to the cent, to the ``VARIANCE_CAUSES`` of its underlying keys."""
    evidence_agg = representative_agg(_CAUSE_EVIDENCE_COLUMNS, where=IS_PAYMENT)
    slices = compare_sides(
        with_amount_sign(ledger), ["record_ref", *SLICE_ID], chosen=evidence_agg
    )
    enriched = with_key_status(slices).selectExpr(
        *SLICE_ID,
        "difference AS gap",
        "key_status AS status",
        "key_difference AS difference",
        "min(chosen) OVER (PARTITION BY record_ref) AS chosen",
    )
    variances = _sum_by_cause(
        enriched.selectExpr("*", "chosen.*"),
        ledger,
        by=SLICE_ID,
        sums={"gap": total("gap")},
    )
    cause_aggs = {
        cause: total("gap", where=f"cause = {literal(cause)}")
        for cause in VARIANCE_CAUSES
    }
    lines = (
        map_lines_to_slices(layout)
        .join(variances, SLICE_ID, "left")
        .groupBy("line_no", "line_label")
    )
    return lines.agg(*named(difference=total("gap"), **cause_aggs))


def open_item_aging(ledger: DataFrame) -> DataFrame:
    """Group one-sided keys into age bands by the days from their earliest date to the ledger's latest date.

    Unrouted components are kept as a single null-key group so that the same pass also finds the latest date.
    """
    keys = ledger.groupBy(
        *named(routed_ref="IF(summary_field IS NULL, NULL, record_ref)")
    ).agg(
        *named(
            **ROUTED_SIDE_AMOUNTS,
            first_day="min(unix_date(txn_date))",
            last_day="max(unix_date(txn_date))",
        )
    )
    amount_aggs = {
        "net_amount": total("payment_amount + settlement_amount"),
        "absolute_amount": total("abs(difference)"),
    }
    per_day = with_match_status(keys).groupBy("status", "first_day")
    per_day, metrics = checkpoint_and_measure(
        per_day.agg(
            *named(key_count="count(*)", **amount_aggs, last_day="max(last_day)")
        ),
        last_day="coalesce(max(last_day), 0)",
    )
    band_cases = " ".join(
        f"WHEN first_day >= {metrics['last_day'] - max_age} THEN '{band}'"
        for band, max_age in AGE_BANDS.items()
    )
    return (
        per_day.filter(f"NOT {IS_RECONCILED}")
        .groupBy(
            "status",
            *named(
                age_band=f"CASE WHEN first_day IS NULL THEN 'undated' {band_cases} ELSE '91+' END"
            ),
        )
        .agg(
            *named(
                key_count="sum(key_count)",
                **{name: total(name) for name in amount_aggs},
            )
        )
    )


def order_reconciliation(ledger: DataFrame) -> DataFrame:
    """Return each order's routed amounts and whether all, some or none of its keys reconciled.

    A key's status can usually be determined from its rows within one order. Only the few keys that reconcile
    across orders need a lookup.
    """
    per_key_order = checkpoint(compare_sides(ledger, ["record_ref", "order_id"]))
    keys = per_key_order.groupBy("record_ref").agg(
        *named(
            key_status=reconciliation_status(
                "sum(payment_row_count)", "sum(settlement_row_count)"
            ),
            crosses_orders=f"bool_or(NOT {IS_RECONCILED})",
        )
    )
    cross_order_keys = LookupTable(
        keys.filter(f"key_status = '{RECONCILED}' AND crosses_orders"), ["record_ref"]
    )
    agg_exprs = named(
        **{name: total(name) for name in (*SIDE_AMOUNTS, "difference")},
        key_count="count(*)",
        reconciled_keys=f"count_if({IS_RECONCILED} OR crosses_orders)",
    )
    order_status = "CASE reconciled_keys WHEN key_count THEN 'full' WHEN 0 THEN 'none' ELSE 'partial' END"
    flagged = cross_order_keys.join(
        per_key_order.filter("order_id IS NOT NULL"), "left", spread_by=["order_id"]
    )
    return (
        flagged.groupBy("order_id")
        .agg(*agg_exprs)
        .selectExpr("*", f"{order_status} AS order_status")
    )


def _sum_by_cause(
    df: DataFrame, ledger: DataFrame, by: list[str], sums: dict[str, str]
) -> DataFrame:
    """Aggregate rows by cause, derived from their key's ``status``, ``difference`` and evidence columns.

    Rows are pre-aggregated per settlement so that large settlements do not skew the join that
    checks whether each one was supplied.
    """
    provisional_cause_cols = named(
        cause=f"""CASE
            WHEN {IS_RECONCILED} THEN IF(difference = 0, 'rebucketed', 'amount_mismatch')
            WHEN status = '{SETTLEMENT_ONLY}' THEN 'settlement_only'
            WHEN transaction_status = '{DEFERRED}' THEN 'deferred'
            ELSE 'unexplained'
        END""",
        released_into=f"IF(status = '{PAYMENT_ONLY}' AND transaction_status = '{RELEASED}', settlement_id, NULL)",
    )
    supplied = (
        ledger.filter(IS_SETTLEMENT)
        .selectExpr("settlement_id AS released_into", "true AS supplied")
        .distinct()
    )
    final_cause = named(
        cause="IF(released_into IS NOT NULL AND supplied IS NULL, 'settlement_not_supplied', cause)"
    )
    per_settlement = df.groupBy(*provisional_cause_cols, *by).agg(*named(**sums))
    return (
        per_settlement.join(supplied, "released_into", "left")
        .groupBy(*final_cause, *by)
        .agg(*named(**sums))
    )
