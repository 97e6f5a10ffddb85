"""Command-line interface to the batch jobs, for ``python -m ledgerloom`` and spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.audits.files import validate_report_files
from ledgerloom.operators.cleaning import BadAmountError
from ledgerloom.operators.restatement import TAX_POOLS, restate_pooled_columns
from ledgerloom.plans import (
    analyses,
    incremental,
    ingest,
    inquiries,
    partitions,
    publish,
    repairs,
    rules,
    workflows,
)
from ledgerloom.plans.tables import LEDGER
from ledgerloom.session import build_session
from ledgerloom.sources.formats import PAYMENTS, SETTLEMENTS, ReportFormats
from ledgerloom.sources.rule_files import RuleFileError
from ledgerloom.sources.store import MissingTableError, Store
from ledgerloom.sources.tables import LAYOUT_SCHEMA, PATCH_SCHEMA

logger = logging.getLogger(__name__)

FILE_VERDICTS = "file_verdicts"
ANSWERS = "answers"

_PATH_OPTIONS = {
    "store": "folder of the stored tables; created if absent",
    "earlier-store": "folder of the stored tables to compare with",
    "payment-rules": "CSV file of payment rules",
    "settlement-rules": "CSV file of settlement rules",
    "payments": "payments report file, or folder of them",
    "settlements": "settlement report file, or folder of them",
    "patches": "rule patches, as Parquet or as JSON lines (*.jsonl)",
    "corrections": "new values for bad amounts, as Parquet or as JSON lines (*.jsonl)",
    "layout": "statement layout, as Parquet or as JSON lines (*.jsonl)",
    "output": "folder to publish to",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code: 0 on success, 1 if the input was rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options)
    except (
        BadAmountError,
        MissingTableError,
        RuleFileError,
        repairs.CorrectionError,
        rules.PatchError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0


def _load_rules(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the stored rules from the payment and settlement rule files."""
    rules.load_rule_files(
        Store(spark, options.store), options.payment_rules, options.settlement_rules
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate each report file and export the results, without ingesting anything."""
    validation_results = validate_report_files(
        spark, options.payments, options.settlements, _build_report_formats(options)
    )
    _log_counts(
        publish.export_tables(
            spark, {FILE_VERDICTS: validation_results}, options.output
        ).read(FILE_VERDICTS),
        "verdict",
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the ledger and its derived tables from report files."""
    store = Store(spark, options.store)
    ingest.ingest_report_files(
        store,
        options.payments,
        options.settlements,
        options.strict,
        _build_report_formats(options),
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally merge report files into the stored tables."""
    payments, settlements = ingest.stage_report_files(
        spark, options.payments, options.settlements, _build_report_formats(options)
    )
    changes = incremental.merge_delivery(
        Store(spark, options.store), payments, settlements, options.strict
    )
    _log_counts(changes, "merge_action")


def _retract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Retract files that were superseded by a resend."""
    _log_counts(
        incremental.retract_superseded_files(Store(spark, options.store)),
        "merge_action",
    )


def _readmit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Correct invalid amounts, reprocess the quarantined rows, and export what was loaded and what remains."""
    corrections = _read_table(spark, options.corrections, repairs.CORRECTION_SCHEMA)
    result = repairs.reprocess_repaired_rows(Store(spark, options.store), corrections)
    publish.export_tables(spark, result._asdict(), options.output)


def _patch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Patch the stored rules; follow with reclassify or ingest."""
    patches = _read_table(spark, options.patches, PATCH_SCHEMA)
    _log_counts(
        rules.patch_stored_rules(Store(spark, options.store), patches), "outcome"
    )


def _reclassify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reclassify the stored ledger using the stored rules."""
    ingest.reclassify(Store(spark, options.store))


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the statement and the listing from the stored tables."""
    layout = _read_table(spark, options.layout, LAYOUT_SCHEMA)
    publish.export_report(Store(spark, options.store), layout, options.output)


def _dump(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the small tables and a sample of the ledger for auditors."""
    publish.export_audit_dump(Store(spark, options.store), options.output)


def _analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one analysis on the stored tables and export the result."""
    layout = (
        _read_table(spark, options.layout, LAYOUT_SCHEMA) if options.layout else None
    )
    findings = analyses.analyse(Store(spark, options.store), options.name, layout)
    publish.export_tables(spark, {options.name: findings}, options.output)


def _restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the statement before and after reallocating pooled payment columns to their settlement lines' buckets."""
    pools = {
        column: kinds.split(",")
        for column, kinds in (pool.split("=", 1) for pool in options.pool)
    }
    layout = _read_table(spark, options.layout, LAYOUT_SCHEMA)
    restatement = restate_pooled_columns(
        Store(spark, options.store).read(LEDGER), layout, pools or TAX_POOLS
    )
    publish.export_tables(spark, restatement._asdict(), options.output)


def _lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export all stored records for the given keys, orders or settlements."""
    requests = inquiries.build_lookup_requests(
        spark, options.key, options.order, options.settlement
    )
    matches = inquiries.look_up_components(
        Store(spark, options.store), requests, _build_report_formats(options)
    )
    publish.export_tables(spark, {ANSWERS: matches}, options.output)


def _trace(spark: SparkSession, options: argparse.Namespace) -> None:
    """Trace the statement, or selected lines or keys, back to the source rows and export them."""
    layout = _read_table(spark, options.layout, LAYOUT_SCHEMA)
    lineage = inquiries.trace(
        Store(spark, options.store),
        layout,
        options.line,
        options.key,
        _build_report_formats(options),
    )
    publish.export_tables(spark, lineage._asdict(), options.output)


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the store with an earlier one and export the changes and their causes."""
    stores = Store(spark, options.earlier_store), Store(spark, options.store)
    comparison = inquiries.compare_stored_runs(
        *stores, _read_table(spark, options.layout, LAYOUT_SCHEMA)
    )
    publish.export_tables(spark, comparison._asdict(), options.output)


def _close(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the open items for each month-end close."""
    _log_counts(inquiries.close_months(Store(spark, options.store)), "movement")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the fragmented partitions of the given tables and print the folders that are no longer referenced."""
    store = Store(spark, options.store)
    partitions.compact(store, *options.tables)
    for folder in store.unused_folders():
        print(folder)


def _rearrange(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repartition the stored tables using the current settings."""
    partitions.rearrange(Store(spark, options.store))


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the rules, ingest the report files and export the reconciliation report."""
    workflows.run_full_reconciliation(
        Store(spark, options.store),
        payment_rules_path=options.payment_rules,
        settlement_rules_path=options.settlement_rules,
        payments_path=options.payments,
        settlements_path=options.settlements,
        layout=_read_table(spark, options.layout, LAYOUT_SCHEMA),
        output_dir=options.output,
        strict=options.strict,
        formats=_build_report_formats(options),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Reconcile payment and settlement reports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for path_option in path_options:
            subparser.add_argument(
                f"--{path_option}",
                required=True,
                metavar="PATH",
                help=_PATH_OPTIONS[path_option],
            )
        return subparser

    rule_options = ("payment-rules", "settlement-rules")
    report_options = ("payments", "settlements")
    load_parsers = [
        add_command(
            "run", _run, "store", *rule_options, *report_options, "layout", "output"
        ),
        add_command("ingest", _ingest, "store", *report_options),
        add_command("merge", _merge, "store", *report_options),
    ]
    for load_parser in load_parsers:
        load_parser.add_argument(
            "--lenient",
            dest="strict",
            action="store_false",
            help="set rows with bad amounts aside",
        )
    trace_parser = add_command("trace", _trace, "store", "layout", "output")
    trace_parser.add_argument(
        "--line",
        action="append",
        default=[],
        type=int,
        help="number of a statement line",
    )
    lookup_parser = add_command("lookup", _lookup, "store", "output")
    lookup_parser.add_argument(
        "--order", action="append", default=[], help="an order id"
    )
    lookup_parser.add_argument(
        "--settlement", action="append", default=[], help="a settlement id"
    )
    for query_parser in (trace_parser, lookup_parser):
        query_parser.add_argument(
            "--key", action="append", default=[], help="a record_ref"
        )
    for command_parser in [
        *load_parsers,
        trace_parser,
        lookup_parser,
        add_command("validate", _validate, *report_options, "output"),
    ]:
        for option in ("--payment-header", "--settlement-header"):
            command_parser.add_argument(
                option,
                action="append",
                default=[],
                metavar="COLUMN=NAME",
                help="name in the files",
            )
    add_command("load-rules", _load_rules, "store", *rule_options)
    add_command("patch", _patch, "store", "patches")
    add_command("reclassify", _reclassify, "store")
    add_command("retract", _retract, "store")
    add_command("readmit", _readmit, "store", "corrections", "output")
    restate_parser = add_command("restate", _restate, "store", "layout", "output")
    restate_parser.add_argument(
        "--pool",
        action="append",
        default=[],
        metavar="COLUMN=KIND,...",
        help="default: the taxes",
    )
    add_command("report", _report, "store", "layout", "output")
    add_command("compare", _compare, "earlier-store", "store", "layout", "output")
    add_command("close", _close, "store")
    add_command("dump", _dump, "store", "output")
    add_command("compact", _compact, "store").add_argument(
        "tables", nargs="*", metavar="TABLE"
    )
    add_command("rearrange", _rearrange, "store")
    analyse_parser = add_command("analyse", _analyse, "store", "output")
    analyse_parser.add_argument(
        "name", choices=analyses.ANALYSES, metavar="NAME", help="one of: %(choices)s"
    )
    analyse_parser.add_argument(
        "--layout", metavar="PATH", help=_PATH_OPTIONS["layout"]
    )
    return parser


def _build_report_formats(options: argparse.Namespace) -> ReportFormats:
    return ReportFormats(
        PAYMENTS.with_headers(
            **dict(pair.split("=", 1) for pair in options.payment_header)
        ),
        SETTLEMENTS.with_headers(
            **dict(pair.split("=", 1) for pair in options.settlement_header)
        ),
    )


def _read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.load(
        path, "json" if path.endswith(".jsonl") else "parquet", schema, mode="FAILFAST"
    )


def _log_counts(df: DataFrame, column: str) -> None:
    """Log the row count for each value of a low-cardinality column."""
    logger.info("%s: %s", column, dict(df.groupBy(column).count().collect()))
