"""Apply conditional updates and deletes to mapping rules.

Patches are applied in ``patch_id`` order, each to the result of the previous ones. Patches to different
rules are independent, so they are grouped by rule and applied with a fold.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import aliased, named, struct
from ledgerloom.model import RULE_COLUMNS

APPLIED = "applied"
GUARD_FAILED = "guard_failed"
NO_RULE = "no_rule"

_PATCH_JOIN_KEYS = ["source_type", "source_line"]
_LATEST_VERSION = "element_at(history, -1)"

# Maps each updatable rule column to the patch column that holds its new value.
_UPDATE_COLUMNS = {
    "wildcard_value": "new_wildcard",
    "record_ref_template": "new_template",
    "summary_field_positive": "new_positive",
    "summary_field_negative": "new_negative",
}
# Maps each guard column to the expression it must equal. Null guards are skipped.
_GUARD_COLUMNS = {
    "expect_type": "transaction_type",
    "expect_exact": "exact_value",
    "expect_wildcard": f"{_LATEST_VERSION}.wildcard_value",
    "expect_positive": f"{_LATEST_VERSION}.summary_field_positive",
}


def patch_rules(rules: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply all patches and return the latest version of each remaining rule, preserving ids and source lines."""
    return (
        build_rule_versions(rules, patches)
        .filter("is_alive AND next_patch_id IS NULL")
        .selectExpr(*RULE_COLUMNS)
    )


def get_patch_outcomes(versions_df: DataFrame) -> DataFrame:
    """Return each patch's ``outcome`` (applied, guard_failed or no_rule) from ``build_rule_versions`` output."""
    return versions_df.filter("patch_id IS NOT NULL").selectExpr("patch_id", "outcome")


def build_rule_versions(rules: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the full version history of each rule.

    A version is valid from ``patch_id`` (null for the initial version) until ``next_patch_id`` (null for the latest).
    ``is_alive`` is false if the rule was deleted or never existed.
    """
    patch_struct = struct(
        "patch_id", "patch_kind", *_GUARD_COLUMNS, *_UPDATE_COLUMNS.values()
    )
    rule_patches_df = patches.groupBy(*_PATCH_JOIN_KEYS).agg(
        *named(patches=f"array_sort(collect_list({patch_struct}))")
    )

    initial_version = _version(
        "bigint(NULL)",
        "string(NULL)",
        "rule_id IS NOT NULL",
        {name: name for name in _UPDATE_COLUMNS},
    )
    current_values = {name: f"{_LATEST_VERSION}.{name}" for name in _UPDATE_COLUMNS}
    updated_values = {
        name: f"coalesce(p.{patch_column}, {_LATEST_VERSION}.{name})"
        for name, patch_column in _UPDATE_COLUMNS.items()
    }
    guard_fails = " OR ".join(
        f"p.{guard} != {expr}" for guard, expr in _GUARD_COLUMNS.items()
    )
    next_version = f"""CASE
        WHEN NOT {_LATEST_VERSION}.is_alive THEN {_version("p.patch_id", f"'{NO_RULE}'", "false", current_values)}
        WHEN {guard_fails} THEN {_version("p.patch_id", f"'{GUARD_FAILED}'", "true", current_values)}
        ELSE {_version("p.patch_id", f"'{APPLIED}'", "p.patch_kind IS DISTINCT FROM 'delete'", updated_values)}
    END"""
    history_expr = f"aggregate(coalesce(patches, array()), array({initial_version}), (history, p) -> history || array({next_version}))"
    return (
        rules.join(rule_patches_df, _PATCH_JOIN_KEYS, "full")
        .selectExpr(
            *_PATCH_JOIN_KEYS,
            "rule_id",
            "transaction_type",
            "exact_value",
            f"{history_expr} AS versions",
        )
        .selectExpr("*", "posexplode_outer(versions) AS (place, version)")
        .selectExpr(
            "*", "version.*", "get(versions, place + 1).patch_id AS next_patch_id"
        )
        .drop("versions", "place", "version")
    )


def _version(
    patch_id: str, outcome: str, is_alive: str, column_exprs: dict[str, str]
) -> str:
    return struct(
        *aliased(patch_id=patch_id, outcome=outcome, is_alive=is_alive, **column_exprs)
    )
