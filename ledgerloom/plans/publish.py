"""CSV exports from the stored tables: the reconciliation report and the audit dump.

Each dataset is written to ``<output_dir>/<name>``, overwriting any previous version. The listing and the ledger sample
are gzip-compressed when the store has more result rows than ``spark.ledgerloom.plainCsvLimitKeys``.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.audits.evidence import DEFAULT_SAMPLE_RATE, audit_sample
from ledgerloom.model import LEDGER_COLUMNS
from ledgerloom.operators.listing import consolidated_listing, sort_in_report_order
from ledgerloom.operators.statement import summary_statement
from ledgerloom.plans.tables import (
    AMBIGUITY_LOG,
    BUCKET_TOTALS,
    LEDGER,
    LEDGER_RULES,
    RESULTS,
    RULES,
)
from ledgerloom.scale.tasks import run_concurrently
from ledgerloom.sources.published import DatasetPublisher
from ledgerloom.sources.store import Snapshot, Store

STATEMENT = "summary_statement"
LISTING = "consolidated_listing"
LEDGER_SAMPLE = "ledger_sample"
DIFFERING_KEYS = "differing_keys"

PLAIN_CSV_LIMIT_SETTING = "spark.ledgerloom.plainCsvLimitKeys"
# The spreadsheet row limit. Longer listings are consumed by programs, which can read gzip.
DEFAULT_PLAIN_CSV_LIMIT = 2**20


def export_report(store: Store, layout: DataFrame, output_dir: str) -> DatasetPublisher:
    """Export the statement in line order and the listing in report order, and return the publisher.

    The listing is written as multiple part files; reading them in file name order preserves the report order.
    """
    snapshot = store.snapshot()
    publisher = DatasetPublisher(store.spark, output_dir)
    statement = summary_statement(snapshot.read(BUCKET_TOTALS), layout)
    options = {"quoteAll": "true", "compression": _choose_compression_codec(snapshot)}
    with publisher.new_edition() as write:
        run_concurrently(
            store.spark,
            lambda: write(
                LISTING,
                sort_in_report_order(consolidated_listing(snapshot.read(LEDGER))),
                **options
            ),
            lambda: write(
                STATEMENT, statement.repartition(1).sortWithinPartitions("line_no")
            ),
        )
    return publisher


def export_audit_dump(
    store: Store, output_dir: str, sample_rate: float = DEFAULT_SAMPLE_RATE
) -> DatasetPublisher:
    """Export the full rules, totals, ambiguity log and results, plus an ``audit_sample`` of the ledger."""
    snapshot = store.snapshot()
    sample_df = audit_sample(snapshot.read(LEDGER), snapshot.read(RESULTS), sample_rate)
    datasets = {
        LEDGER_SAMPLE: sample_df.selectExpr("reason", *LEDGER_COLUMNS, "raw_payload"),
        RULES: snapshot.read(LEDGER_RULES),
        **{
            name: snapshot.read(name)
            for name in (BUCKET_TOTALS, AMBIGUITY_LOG, RESULTS)
        },
    }
    return export_tables(
        store.spark,
        datasets,
        output_dir,
        {LEDGER_SAMPLE: _choose_compression_codec(snapshot)},
    )


def export_tables(
    spark: SparkSession,
    datasets: Mapping[str, DataFrame],
    output_dir: str,
    codecs: Mapping[str, str] | None = None,
) -> DatasetPublisher:
    """Export datasets as CSV, keeping any others in ``output_dir``. ``codecs`` sets the compression per dataset."""
    publisher, codecs = DatasetPublisher(spark, output_dir), codecs or {}
    with publisher.new_edition() as write:
        writes = (
            partial(write, name, df, compression=codecs.get(name, "none"))
            for name, df in datasets.items()
        )
        run_concurrently(spark, *writes)
    return publisher


def _choose_compression_codec(snapshot: Snapshot) -> str:
    """Choose the compression codec for the largest CSV datasets based on the number of result rows."""
    limit = int(
        snapshot.store.spark.conf.get(
            PLAIN_CSV_LIMIT_SETTING, str(DEFAULT_PLAIN_CSV_LIMIT)
        )
    )
    return "gzip" if snapshot.read(RESULTS).count() > limit else "none"
