"""Read mapping rules from CSV files."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import aliased, literal
from ledgerloom.functions.text import or_empty
from ledgerloom.model import PAYMENT, RULE_COLUMNS, SETTLEMENT
from ledgerloom.scale.checkpoints import checkpoint_and_measure
from ledgerloom.scale.tasks import run_concurrently
from ledgerloom.sources.delimited import Dialect
from ledgerloom.sources.files import decode_binary_files

_RULE_ACTION_COLUMNS = (
    "record_ref_template",
    "summary_field_positive",
    "summary_field_negative",
)

# Column names by position. The second and third columns are swapped between the two files.
_COLUMNS_BY_SOURCE_TYPE = {
    PAYMENT: (
        "transaction_type",
        "wildcard_value",
        "exact_value",
        *_RULE_ACTION_COLUMNS,
    ),
    SETTLEMENT: (
        "transaction_type",
        "exact_value",
        "wildcard_value",
        *_RULE_ACTION_COLUMNS,
    ),
}


class RuleFileError(ValueError):
    """A rule file is empty or not valid CSV."""


def read_rule_files(
    spark: SparkSession, payment_rules_path: str, settlement_rules_path: str
) -> DataFrame:
    """Read the payment and settlement rules with ``read_rule_file`` and return their union."""
    payment_rules, settlement_rules = run_concurrently(
        spark,
        lambda: read_rule_file(spark, payment_rules_path, PAYMENT),
        lambda: read_rule_file(spark, settlement_rules_path, SETTLEMENT),
    )
    return payment_rules.union(settlement_rules)


def read_rule_file(spark: SparkSession, path: str, source_type: str) -> DataFrame:
    """Read the rules of a single file verbatim, filling missing cells with ''.

    The header is skipped. ``source_line`` is the record number, which patches use to identify a rule.
    Rules determine how amounts are routed, so unlike in reports, a stray or unclosed quote is an error.
    """
    dialect = Dialect(",")
    file_df = decode_binary_files(spark.read.format("binaryFile").load(path))
    is_malformed = rf"NOT {dialect.is_standard('record')} AND (place > 0 OR contains(record, '\n'))"
    records, metrics = checkpoint_and_measure(
        file_df.selectExpr(
            f"posexplode({dialect.records('file_text')}) AS (place, record)"
        ),
        headers="count_if(place = 0)",
        broken_line=f"min(IF({is_malformed}, place + 1, NULL))",
    )
    if metrics["headers"] != 1:
        raise RuleFileError(
            f"{path}: expected one rule file with a header, found {metrics['headers']}"
        )
    if metrics["broken_line"] is not None:
        raise RuleFileError(
            f"{path} line {metrics['broken_line']}: stray or unclosed quote"
        )

    parsed = records.filter("place > 0").selectExpr(
        "bigint(place) AS rule_id", f"{dialect.cells('record')} AS cells"
    )
    cell_exprs = {
        name: or_empty(f"get(cells, {index})")
        for index, name in enumerate(_COLUMNS_BY_SOURCE_TYPE[source_type])
    }
    columns = aliased(
        source_type=literal(source_type), source_line="rule_id + 1", **cell_exprs
    )
    return parsed.selectExpr("rule_id", *columns).selectExpr(*RULE_COLUMNS)
