"""Queries that read and clean the reports, and run data quality checks within and across them."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.audits import dates, feeds, files, repeats
from ledgerloom.functions.sql import literal
from ledgerloom.model import COMPONENT_COLUMNS
from ledgerloom.operators import cleaning
from ledgerloom.queries.inputs import Inputs
from ledgerloom.sources.files import unpack_archive
from ledgerloom.sources.formats import PAYMENTS, SETTLEMENTS, ReportFormat
from ledgerloom.sources.reports import parse_file_texts, scan_reports, staged_rows


def scan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw payment files from a directory into string columns, with source file and record number."""
    return _scan(Inputs(spark, data_dir), PAYMENTS)


def scan_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw settlement files from a directory into string columns, with source file and record number."""
    return _scan(Inputs(spark, data_dir), SETTLEMENTS)


def validate_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file, reporting the line and field at which a strict run would fail."""
    inputs = Inputs(spark, data_dir)
    return files.validate_report_files(
        spark, *inputs.report_folders(), delivered=inputs.report_files
    )


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column in the raw files: whether it is in the known schema and how often it is populated."""
    inputs = Inputs(spark, data_dir)

    def profile_report(report: ReportFormat) -> DataFrame:
        return files.profile_payload_fields(
            staged_rows(
                parse_file_texts(_get_report_files(inputs, report), report), report
            ),
            report,
        )

    return profile_report(PAYMENTS).union(profile_report(SETTLEMENTS))


def clean_amounts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each amount as an exact decimal. Bad ones are flagged with file, line and field, or raise if ``strict``."""
    inputs = Inputs(spark, data_dir)
    if strict:
        _report_bad_amounts(inputs, strict)
    return cleaning.clean_amounts(inputs.payments, inputs.settlements)


def clean_release_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each payment's release time to UTC and derive the date used in join keys."""
    return cleaning.clean_release_times(Inputs(spark, data_dir).payments)


def clean_posted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each settlement row's posted date into a calendar date."""
    return cleaning.clean_posted_dates(Inputs(spark, data_dir).settlements)


def canonical_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw match value in the rows and rules to the normalized key used for comparison."""
    inputs = Inputs(spark, data_dir)
    return cleaning.canonical_keys(inputs.payments, inputs.settlements, inputs.rules)


def unified_components(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Combine both reports into one typed row per amount. Bad amounts are logged, or raise if ``strict``."""
    inputs = Inputs(spark, data_dir)
    _report_bad_amounts(inputs, strict)
    return inputs.components.selectExpr(*COMPONENT_COLUMNS)


def row_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment rows whose total does not equal the sum of their other amounts."""
    return feeds.find_row_checksum_mismatches(Inputs(spark, data_dir).payments)


def control_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each settlement's control total against its line items and its statement."""
    inputs = Inputs(spark, data_dir)
    return feeds.check_control_totals(
        inputs.settlements, inputs.settlement_ledger, inputs.layout
    )


def implied_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each unparseable amount from its row total or its file's control total."""
    inputs = Inputs(spark, data_dir)
    return feeds.infer_unparseable_amounts(inputs.payments, inputs.settlements)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each report's date coverage and its file, settlement and order counts."""
    return feeds.source_profile(Inputs(spark, data_dir).components)


def settlement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each settlement and the reports that contain it."""
    return feeds.settlement_coverage(Inputs(spark, data_dir).ledger)


def approx_source_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of keys, orders, SKUs and settlements per report and month."""
    return feeds.approx_source_cardinalities(Inputs(spark, data_dir).ledger)


def date_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each payment timestamp column matches the posting time, over all row pairs per order."""
    inputs = Inputs(spark, data_dir)
    return dates.date_agreement(inputs.payments, inputs.settlements)


def sampled_date_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each payment timestamp column matches the posting time, in 5,000 uniformly sampled pairs."""
    inputs = Inputs(spark, data_dir)
    return dates.sampled_date_agreement(inputs.payments, inputs.settlements)


def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows and the amount by which the duplicates inflate the totals."""
    inputs = Inputs(spark, data_dir)
    return repeats.find_duplicate_rows(inputs.payments, inputs.settlements)


def resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each resent file against the file it supersedes, reporting what is unchanged, removed and added."""
    inputs = Inputs(spark, data_dir)
    payment_diffs = repeats.diff_resent_files(inputs.payments, PAYMENTS)
    return payment_diffs.union(
        repeats.diff_resent_files(inputs.settlements, SETTLEMENTS)
    )


def deferred_release_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each deferred payment to its release row, if one exists."""
    return repeats.track_deferred_releases(Inputs(spark, data_dir).payments)


def _get_report_files(inputs: Inputs, report: ReportFormat) -> DataFrame:
    return inputs.report_files.filter(f"source_type = {literal(report.source_type)}")


def _scan(inputs: Inputs, report: ReportFormat) -> DataFrame:
    scratch_dir = inputs.new_folder("reports")
    unpack_archive(_get_report_files(inputs, report), scratch_dir)
    raw_df = scan_reports(inputs.spark, f"{scratch_dir}/{report.source_type}", report)
    return raw_df.selectExpr("source_file", "source_line", *report.columns)


def _report_bad_amounts(inputs: Inputs, strict: bool) -> None:
    row_stats = cleaning.compute_row_stats(inputs.payments, inputs.settlements)
    cleaning.report_bad_amounts(cleaning.bad_amounts(row_stats), strict)
