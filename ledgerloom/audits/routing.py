"""Check that every amount is routed to a bucket and a statement line exactly once, by a specific rule."""

from pyspark.sql import DataFrame

from ledgerloom.functions.ledger import (
    COUNT_AND_NET,
    IS_MATCHED,
    IS_PAYMENT,
    IS_ROUTED,
    IS_SETTLEMENT,
)
from ledgerloom.functions.money import ZERO, cast_to_total, total
from ledgerloom.functions.sql import named
from ledgerloom.operators.statement import SLICE_AMOUNT, SLICE_ID, map_lines_to_slices

_IS_TOTAL = "(amount_field = 'total')"


def routing_coverage(ledger: DataFrame) -> DataFrame:
    """Compare the sum of the total column with the amount routed to buckets, per payment type."""
    aggs = named(
        row_count="count(DISTINCT source_file, source_line)",
        stated_amount=total("amount", where=_IS_TOTAL),
        routed_amount=total("amount", where=IS_ROUTED),
    )
    per_type = ledger.filter(IS_PAYMENT).groupBy("type_key").agg(*aggs)
    return per_type.selectExpr(
        "*", f"{cast_to_total('stated_amount - routed_amount')} AS gap"
    )


def unmatched_components(ledger: DataFrame) -> DataFrame:
    """Summarize components that match no rule, by type and exact key. ``nonzero_count`` > 0 means unrouted amounts."""
    aggs = named(
        component_count="count(*)",
        nonzero_count="count_if(amount != 0)",
        net_amount=total("amount"),
        absolute_amount=total("abs(amount)"),
    )
    return (
        ledger.filter(f"NOT {IS_MATCHED}")
        .groupBy("source_type", "type_key", "exact_key")
        .agg(*aggs)
    )


def catch_all_leakage(ledger: DataFrame) -> DataFrame:
    """Summarize the transactions routed by a catch-all rule, one with both the fallback type and the wildcard."""
    catch_all_matches = ledger.filter(
        f"{IS_ROUTED} AND match_score = 0"
    ).withColumnRenamed("matched_rule_id", "rule_id")
    grouped = catch_all_matches.groupBy(
        "source_type", "rule_id", "type_key", "wildcard_key", "summary_field"
    )
    return grouped.agg(*named(**COUNT_AND_NET))


def double_counted_totals(ledger: DataFrame) -> DataFrame:
    """Return payment rows that are double counted because both their total and other amounts are routed."""
    total_columns = {
        "total_rule_id": "matched_rule_id",
        "total_bucket": "summary_field",
        "total_amount": "amount",
    }
    aggs = named(
        **{
            name: f"max({column}) FILTER (WHERE {_IS_TOTAL})"
            for name, column in total_columns.items()
        },
        other_routed_count=f"count_if(NOT {_IS_TOTAL})",
        other_routed_amount=total("amount", where=f"NOT {_IS_TOTAL}"),
    )
    per_row = (
        ledger.filter(f"{IS_PAYMENT} AND {IS_ROUTED}")
        .groupBy("source_file", "source_line")
        .agg(*aggs)
    )
    return per_row.filter("total_bucket IS NOT NULL AND other_routed_count > 0")


def layout_coverage(
    totals: DataFrame, rules: DataFrame, layout: DataFrame
) -> DataFrame:
    """Return rule target slices missing from the layout, with their ``bucket_totals``, and lines no rule targets."""
    unpivot_signs = "stack(2, summary_field_positive, 1, summary_field_negative, -1) AS (summary_field, amount_sign)"
    rule_slices = (
        rules.selectExpr(unpivot_signs).filter("summary_field != ''").distinct()
    )
    layout_slices = map_lines_to_slices(layout).filter("is_subtotal IS NOT TRUE")

    gap_keys = named(
        gap_kind="IF(amount_sign = 1, 'unshown_positive', 'unshown_negative')",
        subject="summary_field",
    )
    amount_aggs = named(
        payment_amount=total(SLICE_AMOUNT, where=IS_PAYMENT),
        settlement_amount=total(SLICE_AMOUNT, where=IS_SETTLEMENT),
    )
    unmapped_slices = (
        rule_slices.join(layout_slices, SLICE_ID, "left_anti")
        .join(totals, "summary_field", "left")
        .groupBy(*gap_keys)
        .agg(*amount_aggs)
    )
    unmapped_lines = layout.filter("is_subtotal IS NOT TRUE").join(
        layout_slices.join(rule_slices, SLICE_ID), "line_no", "left_anti"
    )
    return unmapped_slices.union(
        unmapped_lines.selectExpr("'unfed_line'", "string(line_no)", ZERO, ZERO)
    )
