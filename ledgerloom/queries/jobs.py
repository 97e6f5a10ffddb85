"""Table store jobs. Each starts from a new store and returns the data it wrote or published."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.audits.evidence import compare_runs
from ledgerloom.audits.feeds import infer_unparseable_amounts
from ledgerloom.functions.sql import timestamp_literal
from ledgerloom.model import AMOUNT_TYPE, COMPONENT_ID, LEDGER_COLUMNS
from ledgerloom.operators.listing import consolidated_listing
from ledgerloom.plans import (
    incremental,
    ingest,
    inquiries,
    publish,
    repairs,
    rules,
    workflows,
)
from ledgerloom.plans.tables import BUCKET_TOTALS, LEDGER, RESULTS, RULES
from ledgerloom.queries.inputs import Inputs
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.scale.tasks import run_concurrently
from ledgerloom.sources.store import Store

DEFAULT_DELIVERY_START = datetime(2024, 3, 1)


def load_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the two rule files and return the rules table."""
    inputs = Inputs(spark, data_dir)
    store = inputs.empty_store()
    rules.load_rule_files(store, *inputs.rule_folders())
    return store.read(RULES)


def patch_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rule patches and return the updated rules table."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store_with_rules()
    rules.patch_stored_rules(store, inputs.patches)
    return store.read(RULES)


def build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger and its derived tables from the staged rows, and return the ledger table."""
    return (
        Inputs(spark, data_dir)
        .store_with_ledger()
        .read(LEDGER)
        .selectExpr(*LEDGER_COLUMNS)
    )


def ingest_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw report files using the stored rules and return the results table."""
    inputs = Inputs(spark, data_dir)
    store, report_dirs = run_concurrently(
        spark, inputs.store_with_rules, inputs.report_folders
    )
    ingest.ingest_report_files(store, *report_dirs, strict=False)
    return store.read(RESULTS)


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the CSV report from the stored tables and read back its numbered listing."""
    inputs = Inputs(spark, data_dir)
    report = publish.export_report(
        inputs.store_with_ledger(), inputs.layout, inputs.new_folder("report")
    )
    return report.read(publish.LISTING)


def run_full_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from rule and report files, and return the published statement."""
    inputs = Inputs(spark, data_dir)
    (payment_rules_dir, settlement_rules_dir), (payments_dir, settlements_dir) = (
        run_concurrently(spark, inputs.rule_folders, inputs.report_folders)
    )
    report = workflows.run_full_reconciliation(
        inputs.empty_store(),
        payment_rules_path=payment_rules_dir,
        settlement_rules_path=settlement_rules_dir,
        payments_path=payments_dir,
        settlements_path=settlements_dir,
        layout=inputs.layout,
        output_dir=inputs.new_folder("report"),
        strict=False,
    )
    return report.read(publish.STATEMENT)


def patch_and_reclassify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch the rules, reclassify and return the results table, publishing a report before and after."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store_with_ledger()
    before_dir = inputs.new_folder("report-before")
    after_dir = inputs.new_folder("report-after")
    workflows.patch_and_reclassify(
        store, inputs.patches, inputs.layout, before_dir, after_dir
    )
    return store.read(RESULTS)


def merge_new_deliveries(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_DELIVERY_START
) -> DataFrame:
    """Merge rows received at or after ``since`` into a store built from earlier rows, and return all results."""
    inputs = Inputs(spark, data_dir)
    is_new, is_old = (
        f"received_at {comparison} {timestamp_literal(since)}"
        for comparison in (">=", "<")
    )
    store = inputs.store_with_rules()
    ingest.build_ledger(
        store,
        inputs.payments.filter(is_old),
        inputs.settlements.filter(is_old),
        strict=False,
    )
    changes_df = incremental.merge_delivery(
        store,
        inputs.payments.filter(is_new),
        inputs.settlements.filter(is_new),
        strict=False,
    )
    return incremental.results_with_actions(store.read(RESULTS), changes_df)


def retract_superseded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract files superseded by a resend and return the keys whose stored result changed."""
    return incremental.retract_superseded_files(
        Inputs(spark, data_dir).store_with_ledger()
    )


def readmit_repaired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair unparseable amounts from their checksums and return the components added to the stored run."""
    inputs = Inputs(spark, data_dir)
    inferred_df = infer_unparseable_amounts(inputs.payments, inputs.settlements)
    corrections = inferred_df.selectExpr(
        "*", f"try_cast(implied_amount AS {AMOUNT_TYPE}) AS amount"
    )
    return repairs.reprocess_repaired_rows(
        inputs.store_with_ledger(), corrections.dropna(subset="amount")
    ).readmitted


def lookup_stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up stored components for the key with the largest difference per status, its order and its settlement."""
    store = Inputs(spark, data_dir).store_with_ledger()
    listing = consolidated_listing(
        store.read(LEDGER), attributes=inquiries.LOOKUP_FIELDS
    )
    requests_df = checkpoint(inquiries.build_largest_difference_requests(listing))
    return inquiries.look_up_components(store, requests_df)


def compare_stored_runs(
    spark: SparkSession,
    data_dir: str,
    since: datetime = DEFAULT_DELIVERY_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the amounts added, removed or moved by resends, patches and rows received at or after ``since``.

    Also exports the before/after statement and the changed results as CSV to ``output_dir``.
    """
    inputs = Inputs(spark, data_dir)
    before_store = inputs.store_with_rules()
    after_store = inputs.empty_store()
    rules.store_rules(after_store, inputs.patched_rules)
    is_earlier = f"received_at < {timestamp_literal(since)}"
    earlier_dfs = inputs.payments.filter(is_earlier), inputs.settlements.filter(
        is_earlier
    )
    run_concurrently(
        spark,
        lambda: ingest.build_ledger(before_store, *earlier_dfs, strict=False),
        lambda: ingest.build_ledger(after_store, *inputs.current_rows, strict=False),
    )
    comparison = inquiries.compare_stored_runs(before_store, after_store, inputs.layout)
    side_outputs = {
        "statement_diff": comparison.statement_diff,
        "result_diff": comparison.result_diff,
    }
    publish.export_tables(
        spark, side_outputs, output_dir or inputs.new_folder("comparison")
    )
    return comparison.money_movements


def trace_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each statement figure of a stored run back to its keys and source rows."""
    inputs = Inputs(spark, data_dir)
    return inquiries.trace(inputs.store_with_ledger(), inputs.layout).line_trace


def month_end_open_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each month-end close and return its new, carried-forward, cleared and reopened keys."""
    inputs = Inputs(spark, data_dir)
    arrival_times_df = inputs.payments.select("received_at").union(
        inputs.settlements.select("received_at")
    )
    return inquiries.close_months(inputs.store_with_ledger(), arrival_times_df)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export an audit dump and return its ledger sample: all rows linked to a finding, plus 0.7% of the rest."""
    inputs = Inputs(spark, data_dir)
    dump = publish.export_audit_dump(
        inputs.store_with_ledger(), inputs.new_folder("dump")
    )
    return dump.read(publish.LEDGER_SAMPLE).selectExpr(
        *COMPONENT_ID,
        "reason",
        "amount",
        "record_ref",
        "matched_rule_id",
        "summary_field",
    )


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare table digests after the initial ingest, a rerun on the same store, and the rule patches."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store_with_ledger()
    runs = {"first": _read_tables_to_fingerprint(store)}
    ingest.build_ledger(store, inputs.payments, inputs.settlements, strict=False)
    runs["rerun"] = _read_tables_to_fingerprint(store)
    rules.patch_stored_rules(store, inputs.patches)
    ingest.reclassify(store)
    runs["patched"] = _read_tables_to_fingerprint(store)
    return compare_runs(runs)


def _read_tables_to_fingerprint(store: Store) -> dict[str, DataFrame]:
    snapshot = store.snapshot()
    return {
        LEDGER: snapshot.read(LEDGER).selectExpr(*LEDGER_COLUMNS),
        BUCKET_TOTALS: snapshot.read(BUCKET_TOTALS),
        RESULTS: snapshot.read(RESULTS),
    }
