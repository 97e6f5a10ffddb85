"""A folder of staged Parquet tables: report rows, raw files, rules, patches and the statement layout."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.model import PAYMENT, RULE_TEXT_COLUMNS, SETTLEMENT
from ledgerloom.sources.formats import PAYMENTS, SETTLEMENTS, ReportFormat

PATCH_SCHEMA = """
    patch_id bigint, source_type string, source_line bigint, patch_kind string,
    expect_type string, expect_exact string, expect_wildcard string, expect_positive string,
    new_wildcard string, new_template string, new_positive string, new_negative string
"""
LAYOUT_SCHEMA = """
    line_no bigint, line_label string, section_name string, is_subtotal boolean,
    net_buckets array<string>, positive_buckets array<string>, negative_buckets array<string>
"""
_ARCHIVE_SCHEMA = "source_type string, source_file string, file_text string"


@dataclass(frozen=True)
class StagedTables:
    """The tables at ``<folder>/<name>.parquet``. Schemas are explicit, so opening a table triggers no Spark job."""

    spark: SparkSession
    folder: str

    @cached_property
    def payments(self) -> DataFrame:
        """``payment_rows``: the payments report, split into cells but not cleaned."""
        return self._report_rows(PAYMENTS)

    @cached_property
    def settlements(self) -> DataFrame:
        """``settlement_rows``: the settlement report, split into cells but not cleaned."""
        return self._report_rows(SETTLEMENTS)

    @cached_property
    def rules(self) -> DataFrame:
        """The union of ``payment_rules`` and ``settlement_rules``, in their common schema."""
        return self.payment_rules.union(self.settlement_rules)

    @cached_property
    def payment_rules(self) -> DataFrame:
        """The mapping rules for the payments report."""
        return self._rules(
            PAYMENT, exact_value="amount_field", wildcard_value="description"
        )

    @cached_property
    def settlement_rules(self) -> DataFrame:
        """The mapping rules for the settlement report."""
        return self._rules(
            SETTLEMENT, exact_value="amount_type", wildcard_value="amount_description"
        )

    @cached_property
    def patches(self) -> DataFrame:
        """Conditional updates and deletes for the rules."""
        return self._read("rule_patches", PATCH_SCHEMA)

    @cached_property
    def layout(self) -> DataFrame:
        """The lines of the summary statement."""
        return self._read("statement_layout", LAYOUT_SCHEMA)

    @cached_property
    def report_files(self) -> DataFrame:
        """The archive of raw report files, one row per file."""
        return self._read(
            "report_files", f"{_ARCHIVE_SCHEMA}, received_at timestamp_ntz"
        )

    @cached_property
    def rule_files(self) -> DataFrame:
        """The next version of the rules, as one raw CSV file per report."""
        return self._read("rule_files", _ARCHIVE_SCHEMA)

    def _rules(self, source_type: str, **column_overrides: str) -> DataFrame:
        column_mapping = {
            name: column_overrides.get(name, name) for name in RULE_TEXT_COLUMNS
        }
        schema = ", ".join(
            [
                "rule_id bigint",
                "source_line bigint",
                *(f"{name} string" for name in column_mapping.values()),
            ]
        )
        alias_exprs = (
            f"{stored_name} AS {name}" for name, stored_name in column_mapping.items()
        )
        rules = self._read(f"{source_type}_rules", schema)
        return rules.selectExpr(
            f"'{source_type}' AS source_type", "rule_id", "source_line", *alias_exprs
        )

    def _report_rows(self, report: ReportFormat) -> DataFrame:
        return self._read(f"{report.source_type}_rows", report.staged_schema)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
