"""Key-level audit listings: reconciliation results enriched with attributes of a representative component.

A key's *representative* on each side is its first component, with routed components sorted before unrouted
ones and then in ledger order. It is computed as a struct minimum, which supports map-side aggregation and runs
alongside the sums, so a listing needs one shuffle and no join regardless of how many components a key has.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.ledger import (
    IS_PAYMENT,
    IS_RECONCILED,
    IS_SETTLEMENT,
    ROUTED_SIDE_AMOUNTS,
    SIDE_AMOUNTS,
    SIDE_COUNTS,
    SIDE_ROLLUPS,
)
from ledgerloom.functions.money import ZERO
from ledgerloom.functions.sql import aliased, literal, literals, named, struct
from ledgerloom.functions.text import or_empty
from ledgerloom.functions.times import iso_date
from ledgerloom.model import (
    LEDGER_ORDER,
    PAYMENT_ONLY,
    RECONCILED,
    RESULT_COLUMNS,
    SETTLEMENT_ONLY,
    STATUSES,
)
from ledgerloom.operators.reconcile import compare_sides, with_match_status
from ledgerloom.scale.ordering import with_global_row_number

_SOURCE_LABELS = {
    RECONCILED: "payment+settlement",
    PAYMENT_ONLY: "payment only",
    SETTLEMENT_ONLY: "settlement only",
}
_PAYMENT_DETAILS = ("transaction_type", "description", "amount_field", "summary_field")
_SETTLEMENT_DETAILS = (
    "transaction_type",
    "amount_type",
    "amount_description",
    "summary_field",
)
_IDENTIFIERS = ("sku", "order_id", "settlement_id")


def representative_agg(columns: Sequence[str], where: str = "true") -> str:
    """Return a SQL aggregate for the representative row matching ``where``, as a struct of sort keys and ``columns``."""
    return f"min({struct('summary_field IS NULL AS is_unrouted', *LEDGER_ORDER, *columns)}) FILTER (WHERE {where})"


def get_representative_rows(ledger: DataFrame) -> DataFrame:
    """Return the representative component per key and side, including keys with no routed amounts."""
    detail_columns = (
        "transaction_type",
        "summary_field",
        "amount",
        "order_id",
        "sku",
        "settlement_id",
        "txn_date",
    )
    grouped = ledger.filter("record_ref IS NOT NULL").groupBy(
        "record_ref", "source_type"
    )
    return grouped.agg(*named(chosen=representative_agg(detail_columns))).selectExpr(
        "record_ref",
        "source_type",
        *(f"chosen.{name}" for name in (*LEDGER_ORDER, *detail_columns)),
    )


def build_enriched_results(ledger: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return results with ``columns`` from each key's first routed component (a one-sided key's representative)."""
    enriched_df = compare_sides(
        ledger, ["record_ref"], chosen=representative_agg(columns)
    )
    return enriched_df.selectExpr(
        *RESULT_COLUMNS, *(f"chosen.{name}" for name in columns)
    )


def get_one_sided_keys(ledger: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the one-sided rows of ``build_enriched_results``, with that side's amount as ``open_amount``."""
    one_sided_df = build_enriched_results(ledger, columns).filter(
        f"NOT {IS_RECONCILED}"
    )
    return one_sided_df.selectExpr(
        "*",
        "IF(payment_row_count > 0, payment_amount, settlement_amount) AS open_amount",
    )


def build_results_with_representatives(
    ledger: DataFrame, payment_columns: Sequence[str], settlement_columns: Sequence[str]
) -> DataFrame:
    """Return results with each side's representative in a ``payment`` or ``settlement`` struct, null if absent."""
    agg_exprs = named(
        **ROUTED_SIDE_AMOUNTS,
        payment=representative_agg(payment_columns, where=IS_PAYMENT),
        settlement=representative_agg(settlement_columns, where=IS_SETTLEMENT),
    )
    key_totals_df = (
        ledger.filter("record_ref IS NOT NULL").groupBy("record_ref").agg(*agg_exprs)
    )
    return with_match_status(key_totals_df).filter("status IS NOT NULL")


def consolidated_listing(
    ledger: DataFrame, attributes: Collection[str] | None = None
) -> DataFrame:
    """Return every result with the attributes of both sides' representatives. Null strings become ''.

    Identifiers and the date are coalesced, preferring the payment side. A one-sided key may still have
    attributes from the other side, taken from a zero-amount or unrouted component.

    Spark sorts and shuffles the whole representative struct even if few of its fields are used downstream.
    Pass ledger column names as ``attributes`` to prune the other attributes before aggregating.
    """

    def filter_requested(*names: str) -> list[str]:
        return [name for name in names if attributes is None or name in attributes]

    shared_columns = (*_IDENTIFIERS, "txn_date")
    results_df = build_results_with_representatives(
        ledger,
        filter_requested(*_PAYMENT_DETAILS, *shared_columns, "transaction_status"),
        filter_requested(*_SETTLEMENT_DETAILS, *shared_columns),
    )
    label_cases = " ".join(
        f"WHEN {literal(status)} THEN {literal(label)}"
        for status, label in _SOURCE_LABELS.items()
    )
    string_exprs = {
        "source": f"CASE status {label_cases} END",
        **{
            f"payment_{name}": f"payment.{name}"
            for name in filter_requested(*_PAYMENT_DETAILS)
        },
        **{
            f"settlement_{name}": f"settlement.{name}"
            for name in filter_requested(*_SETTLEMENT_DETAILS)
        },
        **{
            name: f"coalesce(payment.{name}, settlement.{name})"
            for name in filter_requested(*_IDENTIFIERS)
        },
        **{
            name: iso_date(f"coalesce(payment.{name}, settlement.{name})")
            for name in filter_requested("txn_date")
        },
    }
    return results_df.selectExpr(
        "record_ref",
        "status",
        *aliased(**{name: or_empty(expr) for name, expr in string_exprs.items()}),
        *SIDE_AMOUNTS,
        "difference",
        *SIDE_COUNTS,
        *aliased(
            **{
                f"payment_{name}": or_empty(f"payment.{name}")
                for name in filter_requested("transaction_status")
            }
        ),
    )


def sort_in_report_order(listing_df: DataFrame) -> DataFrame:
    """Sort by status (reconciled, payment only, settlement only), then key, and add ``listing_position``."""
    status_rank = f"array_position(array({literals(STATUSES)}), status)"
    return with_global_row_number(
        listing_df, [status_rank, "record_ref"], "listing_position"
    )


def bucket_pivot_listing(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Return every result with pivoted ``<bucket>_payment``, ``_settlement`` and ``_difference`` columns.

    The buckets come from the rules rather than the data, so the schema is stable across periods.
    """
    rule_buckets_df = rules.selectExpr(
        "explode(array(summary_field_positive, summary_field_negative)) AS bucket"
    )
    buckets = sorted(
        row.bucket
        for row in rule_buckets_df.filter("bucket != ''").distinct().collect()
    )

    measures = {
        "payment": "payment_amount",
        "settlement": "settlement_amount",
        "difference": "difference",
    }
    bucket_map_expr = f"map_from_entries(collect_list(struct(summary_field, array({', '.join(measures.values())}))))"
    bucket_values_expr = (
        f"coalesce(by_bucket[bucket], array_repeat({ZERO}, {len(measures)}))"
    )
    pivot_columns = [f"{bucket}_{suffix}" for bucket in buckets for suffix in measures]
    slices_df = compare_sides(ledger, ["record_ref", "summary_field"])
    return (
        with_match_status(
            slices_df.groupBy("record_ref").agg(
                *named(**SIDE_ROLLUPS, by_bucket=bucket_map_expr)
            )
        )
        .selectExpr(
            "*",
            f"flatten(transform(array({literals(buckets)}), bucket -> {bucket_values_expr})) AS cells",
        )
        .selectExpr(
            *RESULT_COLUMNS, *(f"cells[{index}]" for index in range(len(pivot_columns)))
        )
        .toDF(*RESULT_COLUMNS, *pivot_columns)
    )
