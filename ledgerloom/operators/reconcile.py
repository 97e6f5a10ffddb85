"""Ledger aggregations: reconciliation results by key, totals by bucket, ambiguous rule matches and counts.

These use map-side partial aggregation, so even a skewed key or bucket with a third of all rows shuffles
only one row per task. ``reconcile`` and ``bucket_totals`` also accept a streaming ledger.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.ledger import (
    COUNT_AND_NET,
    DIFFERENCE,
    IS_MATCHED,
    IS_ROUTED,
    SIDE_AMOUNTS,
    SIDE_COUNTS,
    SIDE_ROLLUPS,
    reconciliation_status,
)
from ledgerloom.functions.money import total
from ledgerloom.functions.sql import aliased, literal, literals, named
from ledgerloom.model import RESULT_COLUMNS, SOURCES, STATUSES
from ledgerloom.operators.classify import with_match_keys
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.scale.joins import LookupTable

BUCKET_ID = ("source_type", "summary_field")
SIGN_TOTALS = {
    "positive_amount": total("amount", where="amount > 0"),
    "negative_amount": total("amount", where="amount < 0"),
    "record_count": "count(*)",
}


def reconcile(ledger: DataFrame) -> DataFrame:
    """Return each side's sum and count, the difference and the status for every key with routed amounts.

    A key is reconciled if both sides are present, regardless of the difference. A single aggregation over
    both reports avoids a many-to-many outer join.
    """
    return compare_sides(ledger, ["record_ref"]).selectExpr(*RESULT_COLUMNS)


def compare_sides(ledger: DataFrame, by: Sequence[str], **extra_aggs: str) -> DataFrame:
    """Group routed components by ``by`` and compute the result columns, plus any extra aggregates."""
    side_totals_df = (
        ledger.filter(IS_ROUTED)
        .groupBy(*by)
        .agg(*named(**SIDE_AMOUNTS, **SIDE_COUNTS, **extra_aggs))
    )
    return with_match_status(side_totals_df)


def with_match_status(side_totals_df: DataFrame) -> DataFrame:
    """Add ``difference`` and ``status`` to per-side sums and counts. The status is null if both sides are absent."""
    return side_totals_df.selectExpr(
        "*", *aliased(difference=DIFFERENCE, status=reconciliation_status())
    )


def with_key_status(slices_df: DataFrame) -> DataFrame:
    """Add key-level ``key_status`` and ``key_difference`` to slices (sub-key aggregates of per-side sums and counts).

    The slices must be grouped by a column whose cardinality is bounded by the rules, such as bucket or rule, so the
    window stays small even for hot keys. For slices grouped by free-form report text, use ``filter_slices_by_key_result``.
    """
    key_window = "OVER (PARTITION BY record_ref)"
    key_result_exprs = aliased(
        key_status=reconciliation_status(
            f"sum(payment_row_count) {key_window}",
            f"sum(settlement_row_count) {key_window}",
        ),
        key_difference=f"sum(payment_amount - settlement_amount) {key_window}",
    )
    return slices_df.selectExpr("*", *key_result_exprs)


def filter_slices_by_key_result(slices_df: DataFrame, condition: str) -> DataFrame:
    """Keep slices whose key-level result satisfies ``condition``. Supports any number of slices per key."""
    slices_df = checkpoint(slices_df)
    results_df = with_match_status(
        slices_df.groupBy("record_ref").agg(*named(**SIDE_ROLLUPS))
    )
    key_lookup = LookupTable(
        results_df.filter(condition).select("record_ref"), ["record_ref"]
    )
    return key_lookup.join(slices_df, "left_semi", spread_by=slices_df.columns)


def build_key_slices(ledger: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate matched, non-zero amounts by key, source, ``is_routed`` and ``by``, with per-side sums and counts."""
    matched_df = ledger.filter(f"amount != 0 AND {IS_MATCHED}")
    grouped = matched_df.groupBy(
        "record_ref", "source_type", *named(is_routed="summary_field IS NOT NULL"), *by
    )
    side_exprs = {
        f"{source}_{measure}": f"IF(source_type = '{source}' AND is_routed, {value}, 0)"
        for source in SOURCES
        for measure, value in (
            ("amount", "net_amount"),
            ("row_count", "component_count"),
        )
    }
    return grouped.agg(*named(**COUNT_AND_NET)).selectExpr("*", *aliased(**side_exprs))


def reconcile_by_bucket(ledger: DataFrame) -> DataFrame:
    """Reconcile per key and bucket, exposing amounts that match in total but are classified differently."""
    return with_key_status(
        compare_sides(ledger, ["record_ref", "summary_field"])
    ).selectExpr(
        "record_ref",
        "summary_field",
        *SIDE_AMOUNTS,
        "difference",
        "status AS bucket_status",
        "key_status",
    )


def bucket_totals(
    ledger: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Sum positive and negative routed amounts separately per source, bucket and any ``by`` columns."""
    return (
        ledger.filter(IS_ROUTED)
        .groupBy(*by, *BUCKET_ID)
        .agg(*named(**SIGN_TOTALS, **extra_aggs))
    )


def count_keys_by_status(results_df: DataFrame) -> DataFrame:
    """Return a single row with the number of keys in each status."""
    return results_df.agg(
        *named(
            **{status: f"count_if(status = {literal(status)})" for status in STATUSES}
        )
    )


def ambiguity_log(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each set of rules that tied for a component, with the chosen rule and the occurrence count."""
    source_lines_expr, rule_ids_expr = (
        f"CAST(sort_array(collect_list({name})) AS array<string>)"
        for name in ("source_line", "rule_id")
    )
    candidate_aggs = named(
        lookup_key=f"concat('config_lines=[', array_join({source_lines_expr}, ' '), ']')",
        candidate_rule_ids=f"array_join({rule_ids_expr}, ',')",
        chosen_rule_id="min(struct(source_line, rule_id)).rule_id",
    )
    rule_sets_df = (
        with_match_keys(rules).groupBy("source_type", "signature").agg(*candidate_aggs)
    )
    ambiguous_by_rule = ledger.filter("match_ambiguous").groupBy(
        "source_type", *named(chosen_rule_id="matched_rule_id")
    )
    return rule_sets_df.join(
        ambiguous_by_rule.agg(*named(occurrence_count="count(*)")),
        ["source_type", "chosen_rule_id"],
    ).selectExpr(
        "source_type",
        "lookup_key",
        "candidate_rule_ids",
        "chosen_rule_id",
        "occurrence_count",
    )


def compute_ingest_stats(files_df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ``compute_file_counts`` totals and component match counts per source, including empty sources."""
    row_counts = {
        "source_rows": "sum(source_rows)",
        "rejected_rows": "sum(rejected_rows)",
    }
    component_counts = {
        "component_count": "count(*)",
        "zero_count": "count_if(amount = 0)",
        "matched_count": f"count_if({IS_MATCHED})",
        "unmatched_count": f"count_if(NOT {IS_MATCHED})",
        "ambiguous_count": "count_if(match_ambiguous)",
    }
    return (
        files_df.sparkSession.sql(
            f"SELECT explode(array({literals(SOURCES)})) AS source_type"
        )
        .join(
            files_df.groupBy("source_type").agg(*named(**row_counts)),
            "source_type",
            "left",
        )
        .join(
            ledger.groupBy("source_type").agg(*named(**component_counts)),
            "source_type",
            "left",
        )
        .selectExpr(
            "source_type",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in [*row_counts, *component_counts]
            ),
        )
    )


def file_summary(ledger: DataFrame) -> DataFrame:
    """Return total, matched and routed component counts per file, with the routed amount and distinct key count."""
    agg_exprs = named(
        component_count="count(*)",
        matched_count="count(matched_rule_id)",
        routed_count="count(summary_field)",
        routed_amount=total("amount", where=IS_ROUTED),
        key_count=f"count(DISTINCT IF({IS_ROUTED}, record_ref, NULL))",
    )
    return ledger.groupBy("source_file", "source_type").agg(*agg_exprs)
