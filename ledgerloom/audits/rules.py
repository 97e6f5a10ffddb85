"""Detect defective, inconsistent and unused rules, and measure the data each one affects."""

from pyspark.sql import DataFrame

from ledgerloom.functions.ledger import COUNT_AND_NET, IS_ROUTED, KEY_IS_RECONCILED
from ledgerloom.functions.money import or_zero, total
from ledgerloom.functions.sql import aliased, literal, literals, named, struct
from ledgerloom.functions.templates import (
    PLACEHOLDER_COLUMNS,
    PLACEHOLDER_NAMES,
    template_tokens,
)
from ledgerloom.functions.text import canonical_key
from ledgerloom.model import MATCH_KEYS, PAYMENT, RULE_ID
from ledgerloom.operators.classify import (
    MATCH_ANY,
    WILDCARD_MATCH_SCORE,
    with_match_keys,
)
from ledgerloom.operators.reconcile import build_key_slices, with_key_status
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.scale.joins import LookupTable
from ledgerloom.sources.formats import PAYMENTS

_HAS_TARGET_BUCKET = "(summary_field_positive != '' OR summary_field_negative != '')"
_TOKENS = template_tokens("record_ref_template")
_USED_PLACEHOLDERS = f"filter({_TOKENS}, t -> array_contains({PLACEHOLDER_NAMES}, t))"
_FIELD_KEYS = literals(map(str.upper, PAYMENTS.money_columns))

# Maps each defect type to the SQL predicate that detects it.
_DEFECT_CHECKS = {
    "duplicate_key": "signature_count > 1",
    "empty_template": "record_ref_template = ''",
    "stray_token": f"exists(array_except({_TOKENS}, {PLACEHOLDER_NAMES}), t -> t RLIKE '[a-z]')",
    "repeated_token": f"size({_USED_PLACEHOLDERS}) > size(array_distinct({_USED_PLACEHOLDERS}))",
    "unknown_field": f"source_type = '{PAYMENT}' AND exact_key NOT IN ({_FIELD_KEYS})",
    "non_ascii_key": r"concat(transaction_type, exact_value, wildcard_value) RLIKE r'\P{ASCII}'",
}

# Separates the charge family (the stem) from the specific charge name in a wildcard value.
_STEM_DELIMITER = "'_-_'"


def rule_usage(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule with the counts and amounts of its matched components, or zeros if it never matches."""
    count_aggs = {
        "component_count": "count(*)",
        "nonzero_count": "count_if(amount != 0)",
        "routed_count": "count(summary_field)",
    }
    amount_aggs = {
        "net_amount": total("amount"),
        "routed_amount": total("amount", where=IS_ROUTED),
    }
    usage = (
        _with_matched_rule_as_id(ledger)
        .groupBy(*RULE_ID)
        .agg(*named(**count_aggs, **amount_aggs))
    )
    return rules.join(usage, list(RULE_ID), "left").selectExpr(
        *RULE_ID,
        "source_line",
        *aliased(
            **{name: f"coalesce({name}, 0)" for name in count_aggs},
            **{name: or_zero(name) for name in amount_aggs},
        ),
    )


def rule_defect_exposure(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per rule and defect, with its usage. Duplicates report the usage of the rule that takes precedence."""
    with_signature_stats = with_match_keys(rules).selectExpr(
        "*",
        "count(*) OVER (PARTITION BY signature) AS signature_count",
        "min_by(rule_id, source_line) OVER (PARTITION BY signature) AS winner_id",
    )
    defect_exprs = ", ".join(
        f"IF({condition}, {literal(defect)}, NULL)"
        for defect, condition in _DEFECT_CHECKS.items()
    )
    defects = with_signature_stats.selectExpr(
        *RULE_ID,
        "winner_id",
        f"explode(array_compact(array({defect_exprs}))) AS defect",
    )
    with_exposed_id = defects.selectExpr(
        "*", "IF(defect = 'duplicate_key', winner_id, rule_id) AS exposed_id"
    )
    usage = rule_usage(ledger, rules).withColumnRenamed("rule_id", "exposed_id")
    return with_exposed_id.join(usage, ["source_type", "exposed_id"]).selectExpr(
        *RULE_ID, "defect", *COUNT_AND_NET
    )


def sibling_routing_outliers(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Return routing rules whose buckets differ from the majority of rules with the same type, exact value and stem."""
    stem = f"IF(contains(wildcard_value, {_STEM_DELIMITER}), substring_index(wildcard_value, {_STEM_DELIMITER}, 1), '')"
    family_key = f"array(source_type, {', '.join(map(canonical_key, ['transaction_type', 'exact_value', 'stem']))})"
    routing = "struct(summary_field_positive AS usual_positive, summary_field_negative AS usual_negative)"
    outliers = (
        rules.filter(_HAS_TARGET_BUCKET)
        .selectExpr("*", *aliased(stem=stem, routing=routing))
        .selectExpr("*", f"{family_key} AS family")
        .selectExpr("*", "count(*) OVER (PARTITION BY family) AS family_size")
        .selectExpr("*", "count(*) OVER (PARTITION BY family, routing) AS votes")
        .selectExpr(
            "*", "max(struct(votes, routing)) OVER (PARTITION BY family) AS usual"
        )
        .filter("usual.votes * 2 > family_size AND routing != usual.routing")
    )
    return outliers.join(rule_usage(ledger, rules), list(RULE_ID)).selectExpr(
        *RULE_ID,
        "summary_field_positive",
        "summary_field_negative",
        "usual.routing.*",
        "family_size",
        *COUNT_AND_NET,
    )


def one_sided_templates(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Return key templates used by only one source type's routing rules, with their unreconciled amounts."""
    template_window = "OVER (PARTITION BY record_ref_template)"
    is_one_sided = f"min(source_type) {template_window} = max(source_type) {template_window} AS is_lone"
    one_sided_rules = (
        rules.filter(_HAS_TARGET_BUCKET)
        .selectExpr(*RULE_ID, "record_ref_template", is_one_sided)
        .filter("is_lone")
    )

    amount_aggs = {
        "routed_amount": total("net_amount"),
        "stranded_amount": total("net_amount", where=f"NOT {KEY_IS_RECONCILED}"),
    }
    slices = _with_matched_rule_as_id(
        with_key_status(
            build_key_slices(ledger.filter(IS_ROUTED), by=["matched_rule_id"])
        )
    )
    usage = slices.groupBy(*RULE_ID).agg(
        *named(routed_count="sum(component_count)", **amount_aggs)
    )
    template_aggs = named(
        rule_count="count(*)",
        routed_count="coalesce(sum(routed_count), 0)",
        **{name: total(name) for name in amount_aggs},
    )
    return (
        one_sided_rules.join(usage, list(RULE_ID), "left")
        .groupBy("source_type", "record_ref_template")
        .agg(*template_aggs)
    )


def incomplete_keys(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarize routed components whose key has an empty segment, per rule and template placeholder.

    An incomplete key either fails to join to its counterpart or groups unrelated amounts. If ``component_count``
    equals the rule's ``routed_count``, the report never provides the value and the rule needs a different template.
    """
    null_checks = {
        f"lacks_{name}": f"{column} IS NULL"
        for name, column in PLACEHOLDER_COLUMNS.items()
    }
    map_entries = ", ".join(
        f"{literal(name)}, lacks_{name}" for name in PLACEHOLDER_COLUMNS
    )
    aggs = named(
        routed_count="sum(component_count)",
        component_count="sum(IF(is_missing, component_count, 0))",
        net_amount=total("net_amount", where="is_missing"),
    )
    return (
        _with_matched_rule_as_id(ledger.filter(IS_ROUTED))
        .groupBy(*RULE_ID, *named(**null_checks))
        .agg(*named(**COUNT_AND_NET))
        .join(rules, list(RULE_ID))
        .selectExpr("*", f"explode(map({map_entries})) AS (placeholder, is_missing)")
        .filter(f"array_contains({_TOKENS}, placeholder)")
        .groupBy(*RULE_ID, "record_ref_template", "placeholder")
        .agg(*aggs)
        .filter("component_count > 0")
    )


def dead_rule_near_misses(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the closest fuzzy match in the ledger for each unused rule with a literal wildcard value.

    A candidate qualifies if its Levenshtein distance is at most half the length of the rule's key. Distances are
    computed once per rule and distinct candidate key, after pruning candidates by length.
    """
    match_stats = _with_matched_rule_as_id(ledger).groupBy(
        "source_type", *MATCH_KEYS, "rule_id", "match_score"
    )
    match_stats = checkpoint(match_stats.agg(*named(**COUNT_AND_NET)))
    literal_rules = with_match_keys(rules).filter(f"wildcard_key != {MATCH_ANY}")
    unused_rules = literal_rules.join(
        match_stats.selectExpr(*RULE_ID).distinct(), list(RULE_ID), "left_anti"
    ).selectExpr(
        *RULE_ID, "exact_key", "type_key AS rule_type", "wildcard_key AS rule_key"
    )

    without_literal_match = match_stats.filter(
        f"match_score IS NULL OR match_score & {WILDCARD_MATCH_SCORE} = 0"
    ).drop("rule_id")
    candidates = (
        LookupTable(unused_rules, ["source_type", "exact_key"])
        .join(without_literal_match, "inner", spread_by=["wildcard_key"])
        .filter(f"rule_type IN (type_key, {MATCH_ANY})")
        .filter("2 * abs(length(wildcard_key) - length(rule_key)) <= length(rule_key)")
        .groupBy(*RULE_ID, "rule_key", "wildcard_key")
        .agg(
            *named(
                component_count="sum(component_count)", net_amount=total("net_amount")
            )
        )
        .selectExpr("*", "levenshtein(rule_key, wildcard_key) AS edit_distance")
    )
    sort_key = struct(
        "edit_distance",
        "-component_count",
        "wildcard_key AS nearest_key",
        *COUNT_AND_NET,
    )
    near_misses = candidates.filter("2 * edit_distance <= length(rule_key)").groupBy(
        *RULE_ID, "rule_key"
    )
    return near_misses.agg(*named(nearest=f"min({sort_key})")).selectExpr(
        *RULE_ID,
        "rule_key",
        *(
            f"nearest.{name}"
            for name in ("nearest_key", "edit_distance", *COUNT_AND_NET)
        ),
    )


def _with_matched_rule_as_id(ledger: DataFrame) -> DataFrame:
    return ledger.withColumnRenamed("matched_rule_id", "rule_id")
