"""Queries that analyze variances between the two reports and match records left unmatched by the key join."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.audits import evidence, open_items, periods, variances
from ledgerloom.functions.ledger import IS_MATCHED
from ledgerloom.learning import delays
from ledgerloom.matching import clusters, scoring, second_pass, splits
from ledgerloom.model import ROW_ID
from ledgerloom.operators.reconcile import reconcile
from ledgerloom.plans.publish import DIFFERING_KEYS, export_tables
from ledgerloom.queries.inputs import Inputs
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.scale.joins import LookupTable

DEFAULT_TRAINING_END = datetime(2024, 3, 1)


def amount_tie_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that amounts match for reconciled keys, and export the mismatches as CSV to ``output_dir``."""
    inputs = Inputs(spark, data_dir)
    results = checkpoint(inputs.results)
    mismatches = {DIFFERING_KEYS: variances.differing_keys(results)}
    export_tables(spark, mismatches, output_dir or inputs.new_folder("tie-out"))
    return variances.amount_tie_out(results)


def trace_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file, line and raw row of every amount in reconciled keys that have a variance."""
    inputs = Inputs(spark, data_dir)
    matched_df = checkpoint(
        inputs.ledger.filter(IS_MATCHED).selectExpr(*evidence.TRACED_COLUMNS)
    )
    variance_keys = LookupTable(
        variances.differing_keys(reconcile(matched_df)).select("record_ref"),
        ["record_ref"],
    )
    variance_df = variance_keys.join(matched_df, "left_semi", spread_by=ROW_ID)
    return evidence.trace_to_staged_rows(
        variance_df, inputs.payments, inputs.settlements
    )


def unpaired_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts with no equal amount in the other report, for reconciled keys that have a variance."""
    routed_df = checkpoint(
        variances.select_routed_amounts(Inputs(spark, data_dir).ledger)
    )
    return variances.unpaired_amounts(routed_df, reconcile(routed_df))


def bucket_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's totals, split by reconciliation status."""
    return variances.bucket_variance(Inputs(spark, data_dir).ledger)


def component_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each bucket of the reconciled keys by payment column and settlement line type."""
    return variances.component_drilldown(Inputs(spark, data_dir).ledger)


def misbucketed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bucket pairs where the two reports classify the same amount differently."""
    return variances.misbucketed_pairs(Inputs(spark, data_dir).ledger)


def unrouted_gap_explainer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rules whose unrouted amounts exactly account for the variance of reconciled keys."""
    return variances.unrouted_gap_explainer(Inputs(spark, data_dir).ledger)


def top_variances_per_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten keys with the largest variances in each settlement."""
    return variances.top_variances_per_settlement(Inputs(spark, data_dir).ledger)


def daily_settlement_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative variance between the reports by settlement and day."""
    return variances.daily_settlement_gap(Inputs(spark, data_dir).ledger)


def settlement_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciled amounts that were reported in one settlement but posted in another."""
    return variances.settlement_carryover(Inputs(spark, data_dir).ledger)


def approx_difference_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the per-key differences for each status."""
    return variances.approx_difference_quantiles(Inputs(spark, data_dir).results)


def statement_variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each statement line's variance by cause."""
    inputs = Inputs(spark, data_dir)
    return open_items.statement_variance_bridge(inputs.ledger, inputs.layout)


def unreconciled_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unmatched keys by transaction type and bucket."""
    return open_items.unreconciled_breakdown(Inputs(spark, data_dir).ledger)


def counterpart_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each unmatched key's order appears anywhere in the other report."""
    return open_items.counterpart_probe(Inputs(spark, data_dir).ledger)


def unreconciled_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment-only keys by cause."""
    return open_items.unreconciled_causes(Inputs(spark, data_dir).ledger)


def open_item_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unmatched keys by how long they have been open."""
    return open_items.open_item_aging(Inputs(spark, data_dir).ledger)


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all, some or none of each order's keys reconciled."""
    return open_items.order_reconciliation(Inputs(spark, data_dir).ledger)


def release_delay_forecast(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_TRAINING_END
) -> DataFrame:
    """Predict days to release for payments received on or after ``split_at``, training on the earlier payments."""
    return delays.release_delay_forecast(Inputs(spark, data_dir).payments, split_at)


def linked_order_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both reports' totals for each cluster of orders linked by shipment or merchant order."""
    return clusters.linked_order_clusters(Inputs(spark, data_dir).ledger)


def second_pass_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match keys one-to-one that were left unmatched by a shifted date or a mistyped order ID."""
    return second_pass.second_pass_matching(Inputs(spark, data_dir).ledger)


def split_amount_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of unmatched keys whose totals match because one report split or combined their amounts."""
    return splits.split_amount_matching(Inputs(spark, data_dir).ledger)


def score_leftover_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three candidate matches for each unmatched key, with the fields that agree."""
    return scoring.score_leftover_matches(Inputs(spark, data_dir).ledger)


def settlement_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each seller's holdback and balance forward across settlements, and report any discontinuities."""
    inputs = Inputs(spark, data_dir)
    return periods.settlement_rollforward(inputs.ledger, inputs.files)
