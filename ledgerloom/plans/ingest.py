"""Build the stored ledger and its derived tables.

Each job replaces all of its tables in one atomic store transaction, so reruns are idempotent, even after an
interruption. In *strict* mode, an invalid amount fails the run before anything is written. Otherwise the row
is quarantined in the bad amounts table.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.classify import classify
from ledgerloom.operators.cleaning import (
    bad_amounts,
    compute_file_counts,
    report_bad_amounts,
    compute_row_stats,
)
from ledgerloom.operators.components import unified_components
from ledgerloom.operators.reconcile import (
    ambiguity_log,
    bucket_totals,
    compute_ingest_stats,
    reconcile,
    count_keys_by_status,
)
from ledgerloom.plans.partitions import (
    key_bucket_partitioning,
    period_partitioning,
    repartition_by_delivery,
    has_few_key_buckets,
    ledger_partitioning,
)
from ledgerloom.plans.tables import (
    AMBIGUITY_LOG,
    BAD_AMOUNTS,
    BUCKET_TOTALS,
    FILES,
    LEDGER,
    LEDGER_RULES,
    REPAIRS,
    RESULTS,
    RULES,
    WITHDRAWN_FILES,
)
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.scale.tasks import run_concurrently
from ledgerloom.sources.formats import FORMATS, ReportFormats
from ledgerloom.sources.reports import stage_reports
from ledgerloom.sources.store import Change, Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunCounts:
    """Ingest metrics: the ``compute_ingest_stats`` columns per source and the number of keys per status."""

    sources: dict[str, dict[str, int]]
    statuses: dict[str, int]


def ingest_report_files(
    store: Store,
    payments_path: str,
    settlements_path: str,
    strict: bool = True,
    formats: ReportFormats = FORMATS,
) -> RunCounts:
    """Run ``build_ledger`` on raw files, parsing them once. Each path is a report file or a directory of them."""
    payments, settlements = stage_report_files(
        store.spark, payments_path, settlements_path, formats
    )
    build_ledger(store, payments, settlements, strict)
    counts = run_counts(store)
    logger.info("ingested %s", counts)
    return counts


def stage_report_files(
    spark: SparkSession,
    payments_path: str,
    settlements_path: str,
    formats: ReportFormats = FORMATS,
) -> list[DataFrame]:
    """Parse raw files into staged payment and settlement rows, materialized so later passes do not reparse them."""
    return run_concurrently(
        spark,
        lambda: stage_reports(spark, payments_path, formats.payments),
        lambda: stage_reports(spark, settlements_path, formats.settlements),
    )


def build_ledger(
    store: Store, payments: DataFrame, settlements: DataFrame, strict: bool = True
) -> None:
    """Rebuild the ledger, bucket totals, ambiguity log and results from staged rows, using the stored rules."""
    with store.change() as transaction:
        transaction.copy(RULES, LEDGER_RULES)
        transaction.drop(LEDGER, FILES, BAD_AMOUNTS, REPAIRS, WITHDRAWN_FILES)
        _replace_derived_tables(
            transaction, append_rows(transaction, payments, settlements, strict)
        )


def reclassify(store: Store) -> None:
    """Reclassify the stored components using the stored rules, without rereading the reports."""
    with store.change() as transaction:
        transaction.copy(RULES, LEDGER_RULES)
        ledger = classify(transaction.read(LEDGER), transaction.read(LEDGER_RULES))
        _replace_derived_tables(
            transaction,
            transaction.replace(LEDGER, ledger, ledger_partitioning(store.spark)),
        )


def append_rows(
    transaction: Change, payments: DataFrame, settlements: DataFrame, strict: bool
) -> DataFrame:
    """Append staged rows to the ledger, files and bad amounts tables, and return the appended components."""

    def append_components() -> DataFrame:
        components = unified_components(
            *(
                repartition_by_delivery(transaction, df)
                for df in (payments, settlements)
            )
        )
        ledger = classify(components, transaction.read(LEDGER_RULES))
        return transaction.append(
            LEDGER, ledger, ledger_partitioning(transaction.store.spark)
        )

    def validate_and_record_files() -> None:
        _record_files_and_bad_amounts(transaction, payments, settlements, strict)

    if strict:
        validate_and_record_files()
        return append_components()
    appended_df, _ = run_concurrently(
        transaction.store.spark, append_components, validate_and_record_files
    )
    return appended_df


def run_counts(store: Store) -> RunCounts:
    """Compute ingest metrics for the store's current snapshot."""
    snapshot = store.snapshot()
    stats_rows, status_counts = run_concurrently(
        store.spark,
        compute_ingest_stats(snapshot.read(FILES), snapshot.read(LEDGER)).collect,
        count_keys_by_status(snapshot.read(RESULTS)).first,
    )
    source_stats = [row.asDict() for row in stats_rows]
    return RunCounts(
        {counts.pop("source_type"): counts for counts in source_stats},
        status_counts.asDict(),
    )


def _record_files_and_bad_amounts(
    transaction: Change, payments: DataFrame, settlements: DataFrame, strict: bool
) -> None:
    """Append to the files and bad amounts tables. Bad amounts are also logged, or raise an error in strict mode."""
    spark = transaction.store.spark
    row_stats_df = checkpoint(compute_row_stats(payments, settlements, keeps_rows=True))
    report_bad_amounts(bad_amounts(row_stats_df), strict)
    run_concurrently(
        spark,
        lambda: transaction.append(
            BAD_AMOUNTS,
            bad_amounts(row_stats_df, "set_aside.*"),
            period_partitioning(spark, "received_at"),
        ),
        lambda: transaction.append(
            FILES, compute_file_counts(row_stats_df, received_at="day")
        ),
    )


def _replace_derived_tables(transaction: Change, ledger: DataFrame) -> None:
    """Rebuild the results, bucket totals and ambiguity log from the written ledger.

    Each reads only the columns it needs, and only the results require a shuffle that grows with the ledger.
    """
    spark = transaction.store.spark
    run_concurrently(
        spark,
        lambda: transaction.replace(
            RESULTS,
            reconcile(ledger),
            key_bucket_partitioning(spark),
            in_place=has_few_key_buckets(ledger),
        ),
        lambda: transaction.replace(BUCKET_TOTALS, bucket_totals(ledger)),
        lambda: transaction.replace(
            AMBIGUITY_LOG, ambiguity_log(ledger, transaction.read(LEDGER_RULES))
        ),
    )
