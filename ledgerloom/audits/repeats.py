"""Detect and deduplicate redelivered transactions: duplicate rows, resent files and released deferrals."""

from pyspark.sql import DataFrame

from ledgerloom.functions.money import or_zero, parse_amount, total
from ledgerloom.functions.sql import literal, named, struct
from ledgerloom.functions.text import or_empty
from ledgerloom.functions.times import with_utc_time
from ledgerloom.model import ARRIVAL_ORDER, DEFERRED, FILE_ID, RELEASED
from ledgerloom.scale.joins import LookupTable
from ledgerloom.scale.tasks import run_concurrently
from ledgerloom.sources.formats import PAYMENTS, SETTLEMENTS, ReportFormat

# A resent file has the original file's name with this suffix inserted before the extension.
RESEND_SUFFIX = "_r2"

_ROW_ID_COLUMNS = ["source_file", "source_line"]
_IS_DEFERRED = f"(transaction_status <=> '{DEFERRED}')"
_IS_RELEASED = f"(transaction_status <=> '{RELEASED}')"

# Join key that matches a deferred row to its release.
_EVENT_KEY = {
    "event_order": "order_id",
    "event_sku": or_empty("sku"),
    "event_time": or_empty("date_time"),
}


def find_duplicate_rows(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return the first occurrence of each group of identical rows, with the excess amount its duplicates add."""

    def summarize_duplicates(df: DataFrame, report_format: ReportFormat) -> DataFrame:
        excess_amount = or_zero(
            f"(copy_count - 1) * {parse_amount('first_copy.row_amount')}"
        )
        return (
            _group_duplicates(df, report_format)
            .filter("copy_count > 1")
            .selectExpr(
                f"{literal(report_format.source_type)} AS source_type",
                "first_copy.source_file",
                "first_copy.source_line",
                "copy_count",
                "file_count",
                f"{excess_amount} AS excess_amount",
            )
        )

    return summarize_duplicates(payments, PAYMENTS).union(
        summarize_duplicates(settlements, SETTLEMENTS)
    )


def track_deferred_releases(payments: DataFrame) -> DataFrame:
    """Match each deferred payment row to its first release in arrival order, or flag it as unreleased."""
    deferred = payments.filter(_IS_DEFERRED).select("*", *named(**_EVENT_KEY))
    with_releases = _first_releases(payments).join(
        deferred, "left", spread_by=_ROW_ID_COLUMNS
    )
    return with_utc_time(
        with_releases, "release.release_date", "released_utc"
    ).selectExpr(
        *_ROW_ID_COLUMNS,
        f"{parse_amount('total')} AS held_amount",
        "release IS NOT NULL AS is_released",
        "release.source_file AS release_file",
        "release.source_line AS release_line",
        "CAST(released_utc AS date) AS released_on",
    )


def drop_redelivered_rows(
    payments: DataFrame, settlements: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate both reports across overlapping exports so that each transaction is counted once.

    Identical rows are kept only in the first file that contains them. Duplicates within that file are preserved,
    because a buyer can order the same item twice. A deferred row is dropped if it has a matching release.
    """
    deduped_payments, deduped_settlements, releases = run_concurrently(
        payments.sparkSession,
        lambda: _keep_first_file_rows(payments, PAYMENTS),
        lambda: _keep_first_file_rows(settlements, SETTLEMENTS),
        lambda: _first_releases(payments),
    )
    deferred = deduped_payments.filter(_IS_DEFERRED).select("*", *named(**_EVENT_KEY))
    unreleased = releases.join(deferred, "left_anti", spread_by=_ROW_ID_COLUMNS).drop(
        *_EVENT_KEY
    )
    return (
        deduped_payments.filter(f"NOT {_IS_DEFERRED}").unionByName(unreleased),
        deduped_settlements,
    )


def find_superseded_files(files: DataFrame) -> DataFrame:
    """Return the files (``source_type``, ``source_file``) whose ``resent_file`` is also in the input."""
    suffix_pattern = rf"r'{RESEND_SUFFIX}(?=\.[^.]*\z)'"
    file_ids = files.selectExpr(*FILE_ID).distinct()
    resent_files = file_ids.filter(f"source_file RLIKE {suffix_pattern}").selectExpr(
        "source_type",
        f"regexp_replace(source_file, {suffix_pattern}, '') AS source_file",
        "source_file AS resent_file",
    )
    return file_ids.join(resent_files, list(FILE_ID))


def diff_resent_files(df: DataFrame, report_format: ReportFormat) -> DataFrame:
    """Diff each superseded file against its resend: kept, withdrawn and added row counts, and the changed amounts.

    Review this before running ``retract_superseded_files``. Identical rows are matched one to one.
    """
    file_pairs = find_superseded_files(
        df.selectExpr(
            f"{literal(report_format.source_type)} AS source_type", "source_file"
        )
    )
    explode_versions = (
        "posexplode(array(source_file, resent_file)) AS (version, source_file)"
    )
    versions = file_pairs.selectExpr("struct(*) AS pair", explode_versions)
    versioned_rows = LookupTable(versions, ["source_file"]).join(
        df, "inner", spread_by=["source_line"]
    )
    digest_counts = (
        _with_digest(versioned_rows, report_format)
        .groupBy(
            "pair",
            "digest",
            *named(amount=parse_amount(report_format.whole_amount_column)),
        )
        .agg(*named(earlier="count_if(version = 0)", later="count_if(version = 1)"))
    )
    withdrawn_count = "greatest(earlier - later, 0)"
    added_count = "greatest(later - earlier, 0)"
    diff_aggs = {
        "kept_rows": "sum(least(earlier, later))",
        "withdrawn_rows": f"sum({withdrawn_count})",
        "added_rows": f"sum({added_count})",
        "withdrawn_amount": total(f"{withdrawn_count} * amount"),
        "added_amount": total(f"{added_count} * amount"),
    }
    return (
        digest_counts.groupBy("pair")
        .agg(*named(**diff_aggs))
        .selectExpr("pair.*", *diff_aggs)
    )


def _with_digest(df: DataFrame, report_format: ReportFormat) -> DataFrame:
    """Add a SHA-256 ``digest`` of the report columns, so comparisons shuffle 32 bytes instead of the full row."""
    return df.selectExpr(
        "*",
        f"unhex(sha2(to_json(array({', '.join(report_format.columns)})), 256)) AS digest",
    )


def _group_duplicates(df: DataFrame, report_format: ReportFormat) -> DataFrame:
    """Return one row per digest, with its first occurrence, row count and file count."""
    occurrence = struct(
        *ARRIVAL_ORDER, f"{report_format.whole_amount_column} AS row_amount"
    )
    per_file = _with_digest(df, report_format).groupBy("digest", "source_file")
    per_file = per_file.agg(
        *named(first_copy=f"min({occurrence})", copy_count="count(*)")
    )
    cross_file_aggs = named(
        first_copy="min(first_copy)",
        copy_count="sum(copy_count)",
        file_count="count(*)",
    )
    return per_file.groupBy("digest").agg(*cross_file_aggs)


def _keep_first_file_rows(df: DataFrame, report_format: ReportFormat) -> DataFrame:
    duplicates = _group_duplicates(df, report_format).filter("file_count > 1")
    first_files = LookupTable(
        duplicates.selectExpr("digest", "first_copy.source_file AS first_file"),
        ["digest"],
    )
    with_first_file = first_files.join(
        _with_digest(df, report_format), "left", spread_by=_ROW_ID_COLUMNS
    )
    return with_first_file.filter(
        "first_file IS NULL OR first_file = source_file"
    ).drop("digest", "first_file")


def _first_releases(payments: DataFrame) -> LookupTable:
    """Build a lookup of the first ``release`` of each deferred event. Few events are deferred, so it stays small."""
    events = payments.filter(
        f"order_id != '' AND ({_IS_DEFERRED} OR {_IS_RELEASED})"
    ).groupBy(*named(**_EVENT_KEY))
    aggs = named(
        release=f"min({struct(*ARRIVAL_ORDER, 'release_date')}) FILTER (WHERE {_IS_RELEASED})",
        was_deferred=f"bool_or({_IS_DEFERRED})",
    )
    return LookupTable(
        events.agg(*aggs)
        .filter("was_deferred AND release IS NOT NULL")
        .drop("was_deferred"),
        list(_EVENT_KEY),
    )
