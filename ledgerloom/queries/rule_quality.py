"""Queries for rule coverage, rule quality and the impact of rule changes."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.audits import changes, routing, rules
from ledgerloom.learning import buckets, crosswalk, reroutes
from ledgerloom.operators.reconcile import bucket_totals, compare_sides
from ledgerloom.queries.inputs import Inputs
from ledgerloom.sources.rule_files import read_rule_files


def routing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per payment type, whether the full amount in the total column is routed to buckets."""
    return routing.routing_coverage(Inputs(spark, data_dir).payment_ledger)


def unmatched_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the component types that match no rule, with their total amounts."""
    return routing.unmatched_components(Inputs(spark, data_dir).ledger)


def catch_all_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction types that are routed only by a catch-all rule."""
    return routing.catch_all_leakage(Inputs(spark, data_dir).ledger)


def double_counted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment rows where both the total and its components are routed."""
    return routing.double_counted_totals(Inputs(spark, data_dir).payment_ledger)


def layout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts missing from the statement layout, and statement lines that no rule routes to."""
    inputs = Inputs(spark, data_dir)
    return routing.layout_coverage(
        bucket_totals(inputs.ledger), inputs.rules, inputs.layout
    )


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of components and total amount matched by each rule."""
    inputs = Inputs(spark, data_dir)
    return rules.rule_usage(inputs.ledger, inputs.rules)


def rule_defect_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed and duplicate rules, and the data each one affects."""
    inputs = Inputs(spark, data_dir)
    return rules.rule_defect_exposure(inputs.ledger, inputs.rules)


def sibling_routing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that route differently from most of their sibling rules."""
    inputs = Inputs(spark, data_dir)
    return rules.sibling_routing_outliers(inputs.ledger, inputs.rules)


def one_sided_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key templates used by only one report's rules, and the amounts they leave unreconciled."""
    inputs = Inputs(spark, data_dir)
    return rules.one_sided_templates(inputs.ledger, inputs.rules)


def incomplete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise amounts whose key has an empty segment, by rule and missing value."""
    inputs = Inputs(spark, data_dir)
    return rules.incomplete_keys(inputs.ledger, inputs.rules)


def dead_rule_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the data that nearly match each unused rule."""
    inputs = Inputs(spark, data_dir)
    return rules.dead_rule_near_misses(inputs.ledger, inputs.rules)


def statement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the statement before and after the rule patches."""
    inputs = Inputs(spark, data_dir)
    totals_df = bucket_totals(
        changes.classify_before_and_after(inputs.ledger, inputs.patched_rules),
        by=["is_after"],
    )
    return changes.statement_diff(totals_df, inputs.layout)


def result_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results that the rule patches add, remove or change."""
    inputs = Inputs(spark, data_dir)
    before_after_df = changes.classify_before_and_after(
        inputs.ledger, inputs.patched_rules
    )
    return changes.result_diff(
        compare_sides(before_after_df, ["record_ref", "is_after"])
    )


def patch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each patch applies and which amounts it reclassifies."""
    inputs = Inputs(spark, data_dir)
    return changes.patch_impact(inputs.components, inputs.rules, inputs.patches)


def rule_edition_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts that would change bucket or key under the next version of the rule files."""
    inputs = Inputs(spark, data_dir)
    return changes.rule_version_migration(
        inputs.ledger, read_rule_files(spark, *inputs.rule_folders())
    )


def key_template_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well item rows would reconcile under each of five candidate key templates."""
    inputs = Inputs(spark, data_dir)
    return changes.key_template_trial(inputs.ledger, inputs.rules)


def suggest_reroutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the payment rule reroutes that most reduce the bucket differences, best first."""
    return reroutes.suggest_reroutes(Inputs(spark, data_dir).ledger)


def suggest_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a bucket for each component type from how the rules route the other types."""
    return buckets.suggest_buckets(Inputs(spark, data_dir).ledger)


def component_crosswalk_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regression weights that show which settlement line types sum to each payment column."""
    return crosswalk.component_crosswalk_fit(Inputs(spark, data_dir).ledger)
