"""Assign each component its most specific matching rule, and derive its key and bucket from that rule.

A rule matches a component if their exact values are equal, its type is equal (2 points) or the fallback '',
and its wildcard value is equal (1 point) or 'any'. Each score therefore has exactly one join key, the
*signature*. Rules can tie only if their signatures are equal, and finding the best rule takes four equi-joins.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import aliased, struct
from ledgerloom.functions.templates import (
    PLACEHOLDER_VALUES,
    fill_template,
    placeholder_indices,
    template_tokens,
)
from ledgerloom.functions.text import canonical_key, empty_to_null, is_wildcard
from ledgerloom.model import ROW_ID
from ledgerloom.scale.joins import LookupTable

TYPE_MATCH_SCORE = 2
WILDCARD_MATCH_SCORE = 1
MATCH_SCORES = (3, 2, 1, 0)
RULE_MATCH_COLUMNS = tuple(f"fit_{score}" for score in MATCH_SCORES)

# Match-all sentinel for a rule's type_key or wildcard_key; canonical keys never contain a hyphen.
MATCH_ANY = "'-'"

# The rule's output fields, read by record_ref_for_rule and bucket_for_rule.
RULE_OUTPUT_EXPRS = aliased(
    tokens=template_tokens("record_ref_template"),
    slots=placeholder_indices("record_ref_template"),
    positive_bucket=empty_to_null("summary_field_positive"),
    negative_bucket=empty_to_null("summary_field_negative"),
)
KEY_VALUES_EXPR = f"{PLACEHOLDER_VALUES} AS key_values"

OUTCOME_COLUMNS = (
    "matched_rule_id",
    "match_score",
    "match_ambiguous",
    "record_ref",
    "summary_field",
)


def classify(components: DataFrame, rules: DataFrame) -> DataFrame:
    """Build the ledger: exactly one row per component, with its rule, key and bucket.

    Adds the ``OUTCOME_COLUMNS``, or replaces them if the input is already a ledger. Ties go to the rule with the
    lowest line number. Rules are deduplicated before the join, so a duplicate rule can never double-count an amount.
    ``components`` may be a streaming DataFrame; ``rules`` is read once, eagerly.
    """
    score_expr = f"IF(type_key = {MATCH_ANY}, 0, {TYPE_MATCH_SCORE}) + IF(wildcard_key = {MATCH_ANY}, 0, {WILDCARD_MATCH_SCORE})"
    ranked_rules = with_match_keys(rules).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY signature ORDER BY source_line, rule_id) AS place",
        "count(*) OVER (PARTITION BY signature) > 1 AS is_tied",
    )
    rule_struct = struct(
        "rule_id", f"{score_expr} AS score", "is_tied", *RULE_OUTPUT_EXPRS
    )
    rule_lookup = build_signature_lookup(
        ranked_rules.filter("place = 1").selectExpr(
            "signature", f"{rule_struct} AS fit"
        ),
        "size(fit.tokens)",
    )

    joined = join_by_score(
        components.drop(*OUTCOME_COLUMNS), rule_lookup, best_only=True
    )
    match_columns = ", ".join(RULE_MATCH_COLUMNS)
    outcome_exprs = aliased(
        matched_rule_id="rule.rule_id",
        match_score="rule.score",
        match_ambiguous="coalesce(rule.is_tied, false)",
        record_ref=record_ref_for_rule("rule", rule_lookup),
        summary_field=bucket_for_rule("rule"),
    )
    matched = joined.selectExpr(
        f"* EXCEPT ({match_columns})",
        f"coalesce({match_columns}) AS rule",
        KEY_VALUES_EXPR,
    )
    return matched.selectExpr("* EXCEPT (rule, key_values)", *outcome_exprs)


def with_match_keys(rules: DataFrame) -> DataFrame:
    """Add the ``MATCH_KEYS`` to the rules, along with the ``signature`` join key that combines them."""
    key_exprs = aliased(
        type_key=f"IF(transaction_type = '', {MATCH_ANY}, {canonical_key('transaction_type')})",
        exact_key=canonical_key("exact_value"),
        wildcard_key=f"IF({is_wildcard('wildcard_value')}, {MATCH_ANY}, {canonical_key('wildcard_value')})",
    )
    return rules.selectExpr("*", *key_exprs).selectExpr(
        "*", f"{_signature_expr(max(MATCH_SCORES))} AS signature"
    )


def build_signature_lookup(
    rules_by_signature: DataFrame, token_count: str
) -> LookupTable:
    """Build a lookup table with one ``fit`` per ``signature``, for ``join_by_score`` and ``record_ref_for_rule``."""
    return LookupTable(
        rules_by_signature, ["signature"], max_tokens=f"coalesce(max({token_count}), 1)"
    )


def join_by_score(
    components: DataFrame, rule_lookup: LookupTable, best_only: bool
) -> DataFrame:
    """Add the ``RULE_MATCH_COLUMNS``, one per score. With ``best_only``, columns after the first match are null."""
    for index, score in enumerate(MATCH_SCORES):
        signature = _signature_expr(score)
        if best_only and index:
            signature = f"IF(coalesce({', '.join(RULE_MATCH_COLUMNS[:index])}) IS NULL, {signature}, NULL)"
        joined = rule_lookup.join(
            components.selectExpr("*", f"{signature} AS signature"),
            "left",
            spread_by=ROW_ID,
        )
        components = joined.selectExpr(
            "* EXCEPT (signature, fit)", f"fit AS {RULE_MATCH_COLUMNS[index]}"
        )
    return components


def record_ref_for_rule(rule_column: str, rule_lookup: LookupTable) -> str:
    """Return SQL for the component's ``record_ref``, null if there is no rule. Requires the ``KEY_VALUES_EXPR`` column."""
    return fill_template(
        f"{rule_column}.tokens",
        f"{rule_column}.slots",
        "key_values",
        rule_lookup.measures["max_tokens"],
    )


def bucket_for_rule(rule_column: str) -> str:
    """Return SQL for the rule's bucket based on the amount's sign; null for a zero amount, no bucket or no rule."""
    return f"CASE WHEN amount > 0 THEN {rule_column}.positive_bucket WHEN amount < 0 THEN {rule_column}.negative_bucket END"


def _signature_expr(score: int) -> str:
    type_key = "type_key" if score & TYPE_MATCH_SCORE else MATCH_ANY
    wildcard_key = "wildcard_key" if score & WILDCARD_MATCH_SCORE else MATCH_ANY
    return f"concat_ws(' ', source_type, exact_key, {type_key}, {wildcard_key})"
