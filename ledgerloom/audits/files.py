"""Pre-load validation of raw report files."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import aliased, literal, literals, named, struct
from ledgerloom.operators.cleaning import bad_cells
from ledgerloom.sources.files import list_files
from ledgerloom.sources.formats import FORMATS, ReportFormat, ReportFormats
from ledgerloom.sources.reports import is_kept, column_exprs, read_records


def validate_report_files(
    spark: SparkSession,
    payments_path: str,
    settlements_path: str,
    formats: ReportFormats = FORMATS,
    delivered: DataFrame | None = None,
) -> DataFrame:
    """Return a verdict per file: 'ok', 'no_header', or 'bad_amount' with the first cell that would fail a strict run.

    Files are validated independently. Short rows are counted, but neither they nor unparseable dates fail validation.
    Scans skip empty files, so file names come from the ``delivered`` manifest (``source_type``,
    ``source_file``) if provided, and otherwise from Spark's directory listing.
    """
    payments = _validate_report(spark, payments_path, formats.payments, delivered)
    return payments.union(
        _validate_report(spark, settlements_path, formats.settlements, delivered)
    )


def profile_payload_fields(rows: DataFrame, report: ReportFormat) -> DataFrame:
    """Count files, rows and non-empty values per header name in scanned rows, to detect new and renamed columns."""
    cells = rows.selectExpr(
        "source_file", "explode_outer(payload) AS (header_name, cell)"
    )
    per_file = cells.groupBy("source_file", "header_name").agg(
        *named(rows="count(*)", filled="count_if(cell != '')")
    )
    count_aggs = {
        "file_count": "count(*)",
        "row_count": "sum(rows)",
        "filled_count": "sum(filled)",
    }
    return (
        per_file.groupBy("header_name")
        .agg(*named(**count_aggs))
        .selectExpr(
            f"{literal(report.source_type)} AS source_type",
            "header_name",
            f"header_name IN ({literals(report.headers.values())}) AS is_known",
            *count_aggs,
        )
    )


def _validate_report(
    spark: SparkSession, path: str, report: ReportFormat, delivered: DataFrame | None
) -> DataFrame:
    source_filter = f"source_type = {literal(report.source_type)}"
    file_names = (
        list_files(spark, path)
        if delivered is None
        else delivered.filter(source_filter).select("source_file")
    )
    cell_exprs = column_exprs(report)
    records = read_records(spark, path, report).selectExpr(
        "source_file",
        "source_line",
        f"{is_kept(report)} AS is_kept",
        "array_size(cells) < size(header) AS is_short",
        *aliased(**{name: cell_exprs[name] for name in report.money_columns}),
    )
    validation_aggs = named(
        data_rows="count_if(is_kept)",
        short_rows="count_if(is_short)",
        bad_amounts="sum(array_size(bad))",
        first_bad=f"min({struct('source_line', 'bad[0].field_name AS field_name')}) FILTER (WHERE bad IS NOT NULL)",
    )
    validated = records.selectExpr(
        "*", f"IF(is_kept, {bad_cells(report)}, NULL) AS bad"
    )
    verdict = "CASE WHEN data_rows IS NULL THEN 'no_header' WHEN bad_amounts > 0 THEN 'bad_amount' ELSE 'ok' END"
    return file_names.join(
        validated.groupBy("source_file").agg(*validation_aggs), "source_file", "left"
    ).selectExpr(
        "source_file",
        *aliased(source_type=literal(report.source_type), verdict=verdict),
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("data_rows", "short_rows", "bad_amounts")
        ),
        "first_bad.source_line AS first_bad_line",
        "first_bad.field_name AS first_bad_field",
    )
