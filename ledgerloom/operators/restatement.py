"""Restate payment columns that combine several settlement line types, such as a single column for all taxes.

A rule can route such a column to only one bucket, whereas the settlement report provides the breakdown. A *pool*
is one key's payment amount in such a column plus that key's corresponding settlement lines. If both sides match to
the cent, the pool is *tied* and the payment amount is reallocated to the settlement lines' buckets. Amounts only
move between buckets; the rules, the ledger and the settlement side are unchanged.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.functions.ledger import IS_PAYMENT, IS_SETTLEMENT
from ledgerloom.functions.money import total
from ledgerloom.functions.sql import aliased, literal, named
from ledgerloom.functions.text import canonical_key
from ledgerloom.model import PAYMENT
from ledgerloom.operators.reconcile import bucket_totals
from ledgerloom.operators.statement import summary_statement
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.sources.formats import PAYMENTS

Pools = Mapping[str, Sequence[str]]

# Maps each tax column of the payments report to the amount descriptions of the settlement lines it combines.
TAX_POOLS: Pools = {
    "sales_tax_collected": ("GOODSLEVY", "DELIVERYLEVY", "WRAPPINGLEVY", "LEVYRELIEF"),
    "low_value_goods": ("SMALLIMPORT_GOODS", "SMALLIMPORT_DELIVERY"),
}

_NET_AMOUNT = "positive_amount + negative_amount"


class Restatement(NamedTuple):
    """The per-bucket breakdown of each pool, and the summary statement before and after restatement."""

    restated_pools: DataFrame
    statement_before: DataFrame
    statement_after: DataFrame


def restate_pooled_columns(
    ledger: DataFrame, layout: DataFrame, pools: Pools = TAX_POOLS
) -> Restatement:
    """Restate tied pools in one ledger scan. Descriptions are compared in canonical form; the first matching pool wins.

    A pool's ``outcome`` is 'no_lines', 'tied' or 'differs'. Each pool has one row per bucket used by either side,
    with both sides' amounts and the payment amount allocated to that bucket as ``restated_amount``.
    """
    pooled_df = ledger.selectExpr(
        "* EXCEPT (amount_field)", f"{_pool_expr(pools)} AS amount_field"
    )
    keyed_df = pooled_df.selectExpr(
        "* EXCEPT (record_ref)",
        "IF(amount_field IS NULL, NULL, record_ref) AS record_ref",
    )
    # Unpooled amounts are aggregated by bucket only. A pool has at most two rows per bucket, regardless of its size.
    slices_df = checkpoint(
        _with_outcome(bucket_totals(keyed_df, by=["record_ref", "amount_field"]))
    )

    side_aggs = named(
        payment_amount=total(_NET_AMOUNT, where=IS_PAYMENT),
        settlement_amount=total(_NET_AMOUNT, where=IS_SETTLEMENT),
    )
    grouped = slices_df.filter("outcome IS NOT NULL").groupBy(
        "record_ref", "amount_field", "summary_field", "outcome"
    )
    restated_expr = (
        "IF(outcome = 'tied', settlement_amount, payment_amount) AS restated_amount"
    )

    tied_settlements_df = slices_df.filter(f"outcome = 'tied' AND {IS_SETTLEMENT}")
    restated_payments_df = tied_settlements_df.selectExpr(
        "* EXCEPT (source_type)", *aliased(source_type=literal(PAYMENT))
    )
    restated_df = slices_df.filter(
        f"NOT (outcome <=> 'tied' AND {IS_PAYMENT})"
    ).unionByName(restated_payments_df)
    return Restatement(
        grouped.agg(*side_aggs).selectExpr("*", restated_expr),
        *(_build_statement(df, layout) for df in (slices_df, restated_df)),
    )


def _pool_expr(pools: Pools) -> str:
    """Return a SQL expression for the pooled column a component belongs to, or null if there is none."""
    if (
        not pools
        or not all(pools.values())
        or pools.keys() - set(PAYMENTS.money_columns)
    ):
        raise ValueError(
            "pools must map money columns of the payments report to at least one kind of line each"
        )
    when_clauses = (
        f"WHEN IF({IS_PAYMENT}, amount_field = {literal(column)}, "
        f"wildcard_key IN ({', '.join(canonical_key(literal(description)) for description in descriptions)})) THEN {literal(column)}"
        for column, descriptions in pools.items()
    )
    return f"CASE {' '.join(when_clauses)} END"


def _with_outcome(slices_df: DataFrame) -> DataFrame:
    """Add each pool's ``outcome``. Settlement lines with no payment amount do not form a pool and get null."""
    pool_window = "OVER (PARTITION BY record_ref, amount_field)"
    outcome_expr = f"""CASE
        WHEN amount_field IS NULL OR NOT bool_or({IS_PAYMENT}) {pool_window} THEN NULL
        WHEN bool_and({IS_PAYMENT}) {pool_window} THEN 'no_lines'
        WHEN sum(IF({IS_PAYMENT}, 1, -1) * ({_NET_AMOUNT})) {pool_window} = 0 THEN 'tied'
        ELSE 'differs'
    END"""
    return slices_df.selectExpr("*", f"{outcome_expr} AS outcome")


def _build_statement(slices_df: DataFrame, layout: DataFrame) -> DataFrame:
    agg_exprs = named(
        positive_amount=total("positive_amount"),
        negative_amount=total("negative_amount"),
    )
    return summary_statement(
        slices_df.groupBy("source_type", "summary_field").agg(*agg_exprs), layout
    )
