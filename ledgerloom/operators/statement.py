"""Build the accounting statement by rolling bucket totals up into lines and section subtotals.

The layout is supplied as a DataFrame. A *slice* is a (bucket, sign) pair and each line maps to a list of slices,
so a single join and aggregation computes both detail lines and subtotals.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.ledger import IS_PAYMENT, IS_SETTLEMENT
from ledgerloom.functions.money import cast_to_total, or_zero, total
from ledgerloom.functions.sql import aliased, named
from ledgerloom.functions.text import or_empty
from ledgerloom.operators.reconcile import bucket_totals
from ledgerloom.scale.joins import LookupTable

LINE_COLUMNS = ("line_no", "line_label", "section_name", "is_subtotal")
SLICE_ID = ["summary_field", "amount_sign"]

# Selects the positive or negative bucket total according to the sign of the joined slice.
SLICE_AMOUNT = "IF(amount_sign = 1, positive_amount, negative_amount)"

_SIDE_TOTALS = {
    "payments": total(SLICE_AMOUNT, where=IS_PAYMENT),
    "settlements": total(SLICE_AMOUNT, where=IS_SETTLEMENT),
}
_DIFFERENCE = f"{cast_to_total('payments - settlements')} AS difference"


def with_amount_sign(ledger: DataFrame) -> DataFrame:
    """Add ``amount_sign``, which together with the bucket identifies a component's slice."""
    return ledger.selectExpr("*", "int(sign(amount)) AS amount_sign")


def map_lines_to_slices(layout: DataFrame) -> DataFrame:
    """Explode the layout into one row per occurrence of a slice (``summary_field``, ``amount_sign``) in a line.

    A subtotal includes the slices of all detail lines in its section. A line with no slices gets a null slice.
    """

    def build_slices_expr(buckets_column: str, sign: int) -> str:
        buckets_expr = f"flatten(array_compact(array(net_buckets, {buckets_column})))"
        return f"transform({buckets_expr}, bucket -> named_struct('summary_field', bucket, 'amount_sign', {sign}))"

    explode_expr = f"inline_outer(concat({build_slices_expr('positive_buckets', 1)}, {build_slices_expr('negative_buckets', -1)}))"
    detail_df = layout.filter("is_subtotal IS NOT TRUE").selectExpr(
        *LINE_COLUMNS, explode_expr
    )
    subtotals_df = layout.filter("is_subtotal").selectExpr(*LINE_COLUMNS)
    return detail_df.unionByName(
        subtotals_df.join(
            detail_df.selectExpr("section_name", *SLICE_ID), "section_name", "left"
        )
    )


def summary_statement(totals_df: DataFrame, layout: DataFrame) -> DataFrame:
    """Return every layout line with both sources' amounts from ``bucket_totals`` and their difference."""
    line_totals_df = (
        map_lines_to_slices(layout)
        .join(totals_df, "summary_field", "left")
        .groupBy(*LINE_COLUMNS)
        .agg(*named(**_SIDE_TOTALS))
    )
    return line_totals_df.selectExpr("*", _DIFFERENCE)


def statement_by_settlement(ledger: DataFrame, layout: DataFrame) -> DataFrame:
    """Build a full statement per settlement, including zero lines. Null settlement ids are grouped under ''."""
    normalized_df = ledger.selectExpr(
        "* EXCEPT (settlement_id)", f"{or_empty('settlement_id')} AS settlement_id"
    )
    slice_lookup = LookupTable(
        map_lines_to_slices(layout).selectExpr(
            "line_no", "summary_field", "amount_sign"
        ),
        ["summary_field"],
    )
    joined_df = slice_lookup.join(
        bucket_totals(normalized_df, by=["settlement_id"]),
        "left",
        spread_by=["settlement_id"],
    )
    line_totals_df = joined_df.groupBy("settlement_id", "line_no").agg(
        *named(**_SIDE_TOTALS)
    )

    # Only lines with amounts are shuffled. The rest are zero-filled per settlement from the full list of lines.
    map_entry_expr = (
        "IF(line_no IS NULL, NULL, struct(line_no, struct(payments, settlements)))"
    )
    statements_df = line_totals_df.groupBy("settlement_id").agg(
        *named(by_line=f"map_from_entries(collect_list({map_entry_expr}))")
    )
    all_lines = layout.selectExpr("collect_list(struct(line_no, line_label))").scalar()
    side_exprs = aliased(
        **{side: or_zero(f"by_line[line_no].{side}") for side in _SIDE_TOTALS}
    )
    return (
        statements_df.withColumn("all_lines", all_lines)
        .selectExpr("settlement_id", "by_line", "inline(all_lines)")
        .selectExpr("settlement_id", "line_no", "line_label", *side_exprs)
        .selectExpr("*", _DIFFERENCE)
    )
