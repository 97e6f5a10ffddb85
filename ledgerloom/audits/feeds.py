"""Internal consistency checks for each report, and coverage comparisons between the two."""

from pyspark.sql import DataFrame

from ledgerloom.functions.ledger import IS_PAYMENT, IS_SETTLEMENT, SIDE_AMOUNTS
from ledgerloom.functions.money import (
    all_valid_amounts,
    cast_to_total,
    or_zero,
    parse_amount,
    parse_valid_amount,
    total,
)
from ledgerloom.functions.sql import aliased, pushdown_barrier, literal, named
from ledgerloom.functions.text import empty_to_null, is_blank
from ledgerloom.functions.times import iso_date
from ledgerloom.model import ROW_ID
from ledgerloom.operators.cleaning import bad_cells
from ledgerloom.operators.components import amount_cells_expr
from ledgerloom.operators.statement import (
    SLICE_ID,
    map_lines_to_slices,
    with_amount_sign,
)
from ledgerloom.scale.joins import LookupTable
from ledgerloom.sources.formats import PAYMENTS, SETTLEMENTS, ReportFormat

# 2^14 registers give a standard error of under 1%, in a few kilobytes per sketch.
_SKETCH_BITS = 14

# Expressions over a payment row's ``amounts`` array: the stated total and the sum of the other amounts.
_TOTAL_INDEX = PAYMENTS.money_columns.index(PAYMENTS.whole_amount_column)
_STATED_TOTAL = f"amounts[{_TOTAL_INDEX}]"
_SUM_OF_PARTS = cast_to_total(
    " + ".join(
        f"coalesce(amounts[{i}], 0)"
        for i in range(len(PAYMENTS.money_columns))
        if i != _TOTAL_INDEX
    )
)

# The file total declared by a settlement row; null unless it is a control row with a parseable amount.
_DECLARED_AMOUNT = (
    f"IF({is_blank('total_amount')}, NULL, {parse_amount('total_amount')})"
)

_DATE_RANGE = {"first_date": "min(txn_date)", "last_date": "max(txn_date)"}
_MERGED_DATE_RANGE = {"first_date": "min(first_date)", "last_date": "max(last_date)"}


def find_row_checksum_mismatches(payments: DataFrame) -> DataFrame:
    """Return the parseable payment rows whose total differs from the sum of their other amounts."""
    amounts = pushdown_barrier(
        f"transform({amount_cells_expr(PAYMENTS)}, cell -> {parse_valid_amount('cell')})"
    )
    checksum_exprs = aliased(
        order_id=empty_to_null("order_id"),
        stated_total=_STATED_TOTAL,
        component_sum=_SUM_OF_PARTS,
    )
    return (
        payments.filter(all_valid_amounts(PAYMENTS.money_columns))
        .selectExpr("source_file", "source_line", "order_id", f"{amounts} AS amounts")
        .selectExpr("source_file", "source_line", *checksum_exprs)
        .selectExpr("*", f"{cast_to_total('stated_total - component_sum')} AS gap")
        .filter("gap != 0")
    )


def check_control_totals(
    settlements: DataFrame, ledger: DataFrame, layout: DataFrame
) -> DataFrame:
    """Compare each settlement's declared total with the sum of its lines and with its statement subtotals.

    A settlement can span several files, each with its own control row; their declared totals are summed.
    """
    declared = (
        settlements.filter("settlement_id != ''")
        .selectExpr("settlement_id", f"{_DECLARED_AMOUNT} AS declared")
        .groupBy("settlement_id")
        .agg(
            *named(
                control_rows="count(declared)",
                declared_total=cast_to_total("sum(declared)"),
            )
        )
    )

    subtotal_counts = (
        map_lines_to_slices(layout)
        .filter("is_subtotal")
        .groupBy(*SLICE_ID)
        .agg(*named(mentions="count(*)"))
    )
    slices = with_amount_sign(ledger.filter(IS_SETTLEMENT)).groupBy(
        "settlement_id", *SLICE_ID
    )
    slices = slices.agg(*named(amount=total("amount")))
    weighted = LookupTable(subtotal_counts, SLICE_ID).join(
        slices, "left", spread_by=["settlement_id"]
    )
    actual_totals = weighted.groupBy("settlement_id").agg(
        *named(lines=total("amount"), shown=total("amount * mentions"))
    )

    gap_exprs = aliased(
        line_gap=cast_to_total("line_total - declared_total"),
        statement_gap=cast_to_total("statement_total - declared_total"),
    )
    return (
        declared.join(actual_totals, "settlement_id", "left")
        .selectExpr(
            *declared.columns,
            *aliased(line_total=or_zero("lines"), statement_total=or_zero("shown")),
        )
        .selectExpr("*", *gap_exprs)
        .selectExpr(
            "*", "coalesce(line_gap = 0 AND statement_gap = 0, false) AS ties_out"
        )
    )


def infer_unparseable_amounts(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return every unparseable amount cell with the value implied by its report's checksum.

    The checksum is the row total for payments and the file's control rows for settlements. ``implied_amount``
    is null if the checksum is missing or covers more than one unparseable cell.
    """

    def explode_bad_cells(
        df: DataFrame, report: ReportFormat, implied_expr: str
    ) -> DataFrame:
        columns = aliased(
            source_type=literal(report.source_type),
            implied_amount=cast_to_total(implied_expr),
        )
        exploded = df.selectExpr(
            "source_file", "source_line", *columns, f"inline({bad_cells(report)})"
        )
        return exploded.selectExpr(
            *ROW_ID, "field_name", "raw_amount", "implied_amount"
        )

    bad_payments = payments.filter(
        f"NOT {all_valid_amounts(PAYMENTS.money_columns)}"
    ).selectExpr(
        "*",
        f"transform({amount_cells_expr(PAYMENTS)}, cell -> {parse_amount('cell')}) AS amounts",
    )
    missing_amount = f"coalesce({_STATED_TOTAL} - {_SUM_OF_PARTS}, {_SUM_OF_PARTS})"
    implied_by_row = f"IF(total IS NOT NULL AND size({bad_cells(PAYMENTS)}) = 1, {missing_amount}, NULL)"

    is_bad = f"NOT {all_valid_amounts(SETTLEMENTS.money_columns)}"
    per_file = settlements.groupBy("source_file").agg(
        *named(
            bad_rows=f"count_if({is_bad})",
            by_file=f"sum({_DECLARED_AMOUNT}) - {total(parse_amount('amount'))}",
        )
    )
    residuals = LookupTable(per_file.filter("bad_rows = 1"), ["source_file"])
    bad_settlements = residuals.join(
        settlements.filter(is_bad), "left", spread_by=["source_line"]
    )
    return explode_bad_cells(bad_payments, PAYMENTS, implied_by_row).union(
        explode_bad_cells(bad_settlements, SETTLEMENTS, "by_file")
    )


def source_profile(components: DataFrame) -> DataFrame:
    """Return exact distinct file, settlement and order counts and the date range for each source."""
    distinct_columns = {
        "file_count": "source_file",
        "settlement_count": "settlement_id",
        "order_count": "order_id",
    }
    count_aggs = {
        "component_count": "count(*)",
        "undated_count": "count_if(txn_date IS NULL)",
    }
    # Multiple distinct counts expand their input, so pre-aggregate to about one row per order first.
    preaggregated = components.groupBy("source_type", *distinct_columns.values()).agg(
        *named(**_DATE_RANGE, **count_aggs)
    )
    profile_aggs = named(
        **{
            alias: f"count(DISTINCT {column})"
            for alias, column in distinct_columns.items()
        },
        **_MERGED_DATE_RANGE,
        **{alias: f"sum({alias})" for alias in count_aggs},
    )
    return preaggregated.groupBy("source_type").agg(*profile_aggs)


def settlement_coverage(ledger: DataFrame) -> DataFrame:
    """Summarize every settlement in either report; 'payment only' means its settlement file was never supplied."""
    per_file = (
        ledger.filter("settlement_id IS NOT NULL")
        .groupBy("settlement_id", "source_type", "source_file")
        .agg(
            *named(
                amount=total("amount", where="summary_field IS NOT NULL"), **_DATE_RANGE
            )
        )
    )
    coverage_aggs = {
        "payment_files": f"count_if({IS_PAYMENT})",
        "settlement_files": f"count_if({IS_SETTLEMENT})",
        **SIDE_AMOUNTS,
        **_MERGED_DATE_RANGE,
    }
    presence = """CASE
        WHEN settlement_files = 0 THEN 'payment only' WHEN payment_files = 0 THEN 'settlement only' ELSE 'both'
    END"""
    settlements = per_file.groupBy("settlement_id").agg(*named(**coverage_aggs))
    return settlements.selectExpr(
        "settlement_id", f"{presence} AS presence", *coverage_aggs
    )


def approx_source_cardinalities(ledger: DataFrame) -> DataFrame:
    """Estimate distinct keys, orders, SKUs and settlements for each source, per month and overall.

    Only HyperLogLog sketches are shuffled; the monthly sketches are merged to produce period 'all'.
    """
    distinct_columns = {
        "key_estimate": "record_ref",
        "order_estimate": "order_id",
        "sku_estimate": "sku",
        "settlement_estimate": "settlement_id",
    }
    # Hash the values first because sketches ignore '', which is a valid key.
    sketches = {
        alias: f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS})"
        for alias, column in distinct_columns.items()
    }
    estimates = {
        alias: f"hll_sketch_estimate(hll_union_agg({alias}))"
        for alias in distinct_columns
    }
    return (
        ledger.groupBy("source_type", *named(month="trunc(txn_date, 'month')"))
        .agg(*named(rows="count(*)", **sketches))
        .selectExpr(
            "*",
            f"explode(array(coalesce(left({iso_date('month')}, 7), 'undated'), 'all')) AS period",
        )
        .groupBy("source_type", "period")
        .agg(*named(component_count="sum(rows)", **estimates))
    )
