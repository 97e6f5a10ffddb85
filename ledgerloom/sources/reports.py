"""Read raw payment and settlement files into staged rows: named string columns plus source file and record number.

Every file has its own header, so columns are resolved per file, by exact name and in any order. *Records* are the
intermediate format: one row per record after the header, with the file's ``header`` and the record's ``cells``.
A header-only file produces a single row whose ``cells`` are null.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import aliased, pushdown_barrier, literal, literals, named
from ledgerloom.scale.checkpoints import stored
from ledgerloom.scale.joins import LookupTable
from ledgerloom.sources.delimited import Dialect
from ledgerloom.sources.files import COMPRESSED_FILE_PATTERN, decode_binary_files
from ledgerloom.sources.formats import ReportFormat
from ledgerloom.sources.large_files import parse_large_files

WHOLE_FILE_LIMIT_SETTING = "spark.ledgerloom.wholeFileLimitBytes"
DEFAULT_WHOLE_FILE_LIMIT = 16 * 1024 * 1024

_RECORD_COLUMNS = (
    "source_file",
    "source_line",
    "received_at",
    "header",
    "places",
    "has_repeated_names",
)


def scan_reports(spark: SparkSession, path: str, report: ReportFormat) -> DataFrame:
    """Read a report file, or a folder of report files, as ``staged_rows``."""
    return staged_rows(read_records(spark, path, report), report)


def stage_reports(spark: SparkSession, path: str, report: ReportFormat) -> DataFrame:
    """Like ``scan_reports``, but materialized for reuse: each file is parsed and written to the shared folder once."""
    small_records, large_records = _read_records_by_file_size(spark, path, report)
    staged = stored(staged_rows(small_records, report))
    return (
        staged
        if large_records is None
        else staged.unionByName(staged_rows(large_records, report))
    )


def read_records(spark: SparkSession, path: str, report: ReportFormat) -> DataFrame:
    """Read the records of all files at the path, using each file's modification time as ``received_at``.

    A file up to ``spark.ledgerloom.wholeFileLimitBytes`` is parsed by a single task, with no shuffle.
    Larger files, and compressed files, whose uncompressed size is unknown, are read line by line.
    """
    small_records, large_records = _read_records_by_file_size(spark, path, report)
    return (
        small_records
        if large_records is None
        else small_records.unionByName(large_records)
    )


def is_small_plain_file(spark: SparkSession, size: str, path: str) -> str:
    """Return a SQL predicate for files that are uncompressed and small enough to be read whole by one task."""
    limit = int(spark.conf.get(WHOLE_FILE_LIMIT_SETTING, str(DEFAULT_WHOLE_FILE_LIMIT)))
    return (
        f"({size} <= {limit} AND {path} NOT RLIKE {literal(COMPRESSED_FILE_PATTERN)})"
    )


def parse_file_texts(files: DataFrame, report: ReportFormat) -> DataFrame:
    """Parse a batch or streaming DataFrame of ``source_file``, ``received_at`` and ``file_text`` into records."""
    dialect = Dialect(report.separator)
    header_line = f"int(array_position(transform(records, r -> {_is_header_candidate('r', report)}), true))"
    records = (
        files.selectExpr(
            "source_file",
            "received_at",
            f"{pushdown_barrier(dialect.records('file_text'))} AS records",
        )
        .selectExpr("*", f"{pushdown_barrier(header_line)} AS header_line")
        .filter("header_line > 0")
        .selectExpr(
            "*", f"{dialect.cells('element_at(records, header_line)')} AS header"
        )
    )
    explode_expr = "posexplode_outer(slice(records, header_line + 1, size(records))) AS (offset, record)"
    exploded = _with_column_positions(records, report).selectExpr(
        "* EXCEPT (records)", explode_expr
    )
    numbered = exploded.selectExpr(
        "*", "bigint(header_line + offset + 1) AS source_line"
    )
    return numbered.selectExpr(
        *_RECORD_COLUMNS, f"{pushdown_barrier(dialect.cells('record'))} AS cells"
    )


def read_large_file_records(
    spark: SparkSession,
    paths: list[str],
    report: ReportFormat,
    condition: str = "true",
    folder: str | None = None,
) -> DataFrame:
    """Read the records of files of any size, with the same result as reading each file whole."""
    records = parse_large_files(
        spark, paths, Dialect(report.separator), condition, folder
    )
    is_header_candidate = (
        f"first_cell = {_header_marker(report)}"
        if report.has_preamble
        else "source_line = 1"
    )
    header_aggs = named(
        header_line="min(source_line)", header="min_by(cells, source_line)"
    )
    headers = (
        records.filter(is_header_candidate).groupBy("source_file").agg(*header_aggs)
    )
    joined = LookupTable(_with_column_positions(headers, report), ["source_file"]).join(
        records, "inner", spread_by=["source_line"]
    )
    without_preamble = joined.filter("source_line >= header_line")
    return without_preamble.selectExpr(
        *_RECORD_COLUMNS, "IF(source_line > header_line, cells, NULL) AS cells"
    )


def staged_rows(records: DataFrame, report: ReportFormat) -> DataFrame:
    """Filter records with ``is_kept``, project them to the report's ``staged_schema`` and add a ``payload`` column.

    The payload maps every header name, known or not, to its raw cell. For duplicate names, the last column is used.
    """
    width = "least(size(header), size(cells))"
    names = f"slice(header, 1, {width})"
    distinct_names = f"array_distinct(slice(header, 1, {width}))"
    deduped_cells = f"transform({distinct_names}, name -> cells[{width} - int(array_position(reverse({names}), name))])"
    payload = f"""IF(
        has_repeated_names,
        map_from_arrays({distinct_names}, {deduped_cells}),
        map_from_arrays({names}, slice(cells, 1, {width}))
    )"""
    columns = aliased(**column_exprs(report), payload=payload)
    return records.filter(is_kept(report)).selectExpr(
        "source_file", "source_line", "received_at", *columns
    )


def column_exprs(report: ReportFormat) -> dict[str, str]:
    """Map each column to a SQL expression for its cell, null if the header lacks it or the record is too short."""
    return {
        name: f"get(cells, places[{index}])"
        for index, name in enumerate(report.headers)
    }


def is_kept(report: ReportFormat) -> str:
    """Return a SQL predicate for the records that become staged rows."""
    return (
        "(cells IS NOT NULL)"
        if report.keeps_short_rows
        else "(array_size(cells) >= size(header))"
    )


def _read_records_by_file_size(
    spark: SparkSession, path: str, report: ReportFormat
) -> tuple[DataFrame, DataFrame | None]:
    """Return the records of small files, and those of large or compressed files (``None`` if there are none)."""
    is_small = is_small_plain_file(
        spark, size="_metadata.file_size", path="_metadata.file_path"
    )
    files = spark.read.format("binaryFile").load(path)
    small_records = parse_file_texts(
        decode_binary_files(files.filter(is_small)), report
    )
    if files.filter(f"NOT {is_small}").isEmpty():
        return small_records, None
    return small_records, read_large_file_records(
        spark, [path], report, f"NOT {is_small}"
    )


def _header_marker(report: ReportFormat) -> str:
    """Return the first header cell as a SQL literal, used to locate the header after a preamble."""
    return literal(report.headers[report.columns[0]])


def _is_header_candidate(record: str, report: ReportFormat) -> str:
    if not report.has_preamble:
        return "true"
    marker = _header_marker(report)
    return f"IF(contains({record}, {marker}), {Dialect(report.separator).cells(record)}[0] = {marker}, false)"


def _with_column_positions(files: DataFrame, report: ReportFormat) -> DataFrame:
    """Resolve each column's index in the ``header`` once per file. A missing column gets a null index."""
    last_index = "size(header) - nullif(int(array_position(reverse(header), name)), 0)"
    return files.selectExpr(
        "*",
        f"transform(array({literals(report.headers.values())}), name -> {last_index}) AS places",
        "size(array_distinct(header)) < size(header) AS has_repeated_names",
    )
