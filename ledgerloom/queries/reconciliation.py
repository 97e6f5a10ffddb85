"""Core reconciliation queries: rule matches, results, totals, statements and listings."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.audits.repeats import drop_redelivered_rows
from ledgerloom.model import COMPONENT_ID
from ledgerloom.operators import listing, restatement, statement
from ledgerloom.operators import reconcile as totals
from ledgerloom.operators.classify import classify
from ledgerloom.operators.cleaning import compute_file_counts, compute_row_stats
from ledgerloom.operators.components import unified_components
from ledgerloom.plans.publish import export_tables
from ledgerloom.plans.tables import AMBIGUITY_LOG, RESULTS
from ledgerloom.queries.inputs import Inputs


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most specific rule for each component, with its match score and whether it won a tie-break."""
    return Inputs(spark, data_dir).ledger.selectExpr(
        *COMPONENT_ID, "matched_rule_id", "match_score", "match_ambiguous"
    )


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the results table, with each key's match status and difference between the reports."""
    inputs = Inputs(spark, data_dir)
    return inputs.empty_store().replace(RESULTS, inputs.results)


def reconcile_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payment and settlement amounts per key and bucket."""
    return totals.reconcile_by_bucket(Inputs(spark, data_dir).ledger)


def reconcile_overlapping_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered transactions and return the reconciliation results."""
    inputs = Inputs(spark, data_dir)
    components = unified_components(
        *drop_redelivered_rows(inputs.payments, inputs.settlements)
    )
    return totals.reconcile(classify(components, inputs.rules))


def bucket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the positive and negative amounts per report and bucket."""
    return totals.bucket_totals(Inputs(spark, data_dir).ledger)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reconciled, payment-only and settlement-only keys."""
    return totals.count_keys_by_status(Inputs(spark, data_dir).results)


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-report counts of rows read and rejected, and of zero, matched, unmatched and ambiguous amounts."""
    inputs = Inputs(spark, data_dir)
    return totals.compute_ingest_stats(
        compute_file_counts(compute_row_stats(inputs.payments, inputs.settlements)),
        inputs.ledger,
    )


def ambiguity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ambiguity log: each set of tied rules, the selected rule and the occurrence count."""
    inputs = Inputs(spark, data_dir)
    return inputs.empty_store().replace(
        AMBIGUITY_LOG, totals.ambiguity_log(inputs.ledger, inputs.rules)
    )


def summary_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the accounting statement with both reports side by side."""
    inputs = Inputs(spark, data_dir)
    return statement.summary_statement(
        totals.bucket_totals(inputs.ledger), inputs.layout
    )


def restate_pooled_taxes(
    spark: SparkSession,
    data_dir: str,
    pools: restatement.Pools = restatement.TAX_POOLS,
    output_dir: str | None = None,
) -> DataFrame:
    """Allocate pooled tax columns to the buckets of their underlying settlement lines where both reports agree.

    Also exports the before/after statement as CSV to ``output_dir``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = restatement.restate_pooled_columns(
        inputs.ledger, inputs.layout, pools
    )._asdict()
    restated_df = outputs.pop("restated_pools")
    export_tables(spark, outputs, output_dir or inputs.new_folder("restatement"))
    return restated_df


def statement_by_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete statement for each settlement."""
    inputs = Inputs(spark, data_dir)
    return statement.statement_by_settlement(inputs.ledger, inputs.layout)


def representative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one representative component per key and report."""
    return listing.get_representative_rows(Inputs(spark, data_dir).ledger)


def consolidated_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each key with its reconciliation result and attributes from both reports."""
    return listing.consolidated_listing(Inputs(spark, data_dir).ledger)


def bucket_pivot_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the ledger to one row per key, with payment, settlement and difference columns for each bucket."""
    inputs = Inputs(spark, data_dir)
    return listing.bucket_pivot_listing(inputs.ledger, inputs.rules)
