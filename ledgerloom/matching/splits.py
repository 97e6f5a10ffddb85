"""Match groups of unmatched keys where one report splits or combines amounts that the other does not.

*Unmatched* here means any key with a non-zero difference: a one-sided key, or a reconciled key with an amount mismatch.
A general subset-sum search would take exponential time and mostly find false positives.
Instead, unmatched keys are grouped by the columns that the parts of a split share, from the narrowest scope to the
widest, and a group is a match if its differences sum to exactly zero. This takes one aggregation per scope.

A group that contains an unrelated key does not net to zero. In that case, single keys are equi-joined on amount to
the subgroup totals of the other side, using either the full subgroup or the subgroup with any one key left out.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ledgerloom.functions.ledger import SIDE_AMOUNTS
from ledgerloom.functions.money import total
from ledgerloom.functions.sql import literal, literals, named, struct
from ledgerloom.model import RESULT_COLUMNS
from ledgerloom.operators.listing import build_enriched_results
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.scale.joins import LookupTable

# Scopes in evaluation order, each with its grouping columns.
DEFAULT_SCOPES = {
    "order item": ("order_id", "sku"),
    "order": ("order_id",),
    "settlement, day and bucket": ("settlement_id", "txn_date", "summary_field"),
    "settlement and bucket": ("settlement_id", "summary_field"),
}
# Additional columns that the parts of a split may share within a scope.
SUBGROUP_COLUMNS = {
    "side": "status",
    "rule": "matched_rule_id",
    "description": "wildcard_key",
    "shipment": "shipment_id",
    "day": "txn_date",
    "amount": "difference",
}

_MEMBER_COLUMNS = ("record_ref", "status", *SIDE_AMOUNTS)


def split_amount_matching(
    ledger: DataFrame, scopes: Mapping[str, Sequence[str]] = DEFAULT_SCOPES
) -> DataFrame:
    """Return one row per matched key, with its ``match_id`` (the group's smallest key) and the scope that matched.

    Every match has amounts from both reports and ties out exactly, and each key is in at most one match. A group of
    one-sided keys that only pair up one to one is not a split and is left to ``second_pass_matching``, but it is
    still removed so that it cannot affect a wider scope.
    """
    attribute_columns = sorted(
        set(SUBGROUP_COLUMNS.values()).union(*scopes.values()) - set(RESULT_COLUMNS)
    )
    unmatched = build_enriched_results(ledger, attribute_columns).filter(
        "difference != 0"
    )
    matches = []
    for scope, columns in scopes.items():
        unmatched = checkpoint(unmatched)
        balanced_groups = LookupTable(
            _find_balanced_groups(unmatched, columns), columns
        )
        members = balanced_groups.join(
            unmatched, "inner", spread_by=["record_ref"]
        ).filter("is_split")
        match_columns = (
            "match_id",
            f"{literal(scope)} AS matched_on",
            "key_count",
            "matched_amount",
        )
        matches.append(members.selectExpr(*match_columns, *_MEMBER_COLUMNS))
        unmatched = balanced_groups.join(
            unmatched, "left_anti", spread_by=["record_ref"]
        )
    return reduce(
        DataFrame.union, [*matches, _match_subgroups(checkpoint(unmatched), scopes)]
    )


def _find_balanced_groups(unmatched: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the groups whose differences sum to zero. Their keys pair up one to one if the signed amount hashes do too."""
    signed_hash = (
        "int(sign(difference)) * CAST(xxhash64(abs(difference)) AS decimal(20,0))"
    )
    is_two_sided = "payment_row_count > 0 AND settlement_row_count > 0"
    aggregates = named(
        match_id="min(record_ref)",
        key_count="count(*)",
        matched_amount=total("payment_amount"),
        is_split=f"sum({signed_hash}) != 0 OR bool_or({is_two_sided})",
        is_balanced="sum(difference) = 0 AND sum(payment_row_count) > 0 AND sum(settlement_row_count) > 0",
    )
    in_scope = unmatched.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in columns)
    )
    return (
        in_scope.groupBy(*columns)
        .agg(*aggregates)
        .filter("is_balanced")
        .drop("is_balanced")
    )


def _match_subgroups(
    unmatched: DataFrame, scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Match single keys to subgroups that offset their difference.

    Each key votes for its best proposal, preferring full subgroups and then narrower scopes. A proposal is accepted
    only if all of its keys vote for it.
    """
    encoded_scopes = (
        ", ".join(f"length(string({name})), ':', string({name})" for name in names)
        for names in scopes.values()
    )
    scope_key_exprs = ", ".join(
        f"concat('{index} ', {encoded})" for index, encoded in enumerate(encoded_scopes)
    )
    scoped = unmatched.selectExpr(
        "*", f"posexplode(array({scope_key_exprs})) AS (place, scope)"
    ).filter("scope IS NOT NULL")
    explode_subgroups_expr = f"posexplode(array({', '.join(f'string({name})' for name in SUBGROUP_COLUMNS.values())})) AS (kind, shared)"
    members = scoped.selectExpr(
        *_MEMBER_COLUMNS, "difference", "place", "scope", explode_subgroups_expr
    ).filter("shared IS NOT NULL")

    subgroup_key = ["place", "scope", "status", "kind", "shared"]
    proposals = LookupTable(
        _propose_matches(scoped, members, subgroup_key), subgroup_key
    )
    parts = proposals.join(members, "inner", spread_by=["record_ref"]).filter(
        "NOT record_ref <=> proposal.left_out"
    )
    targets = proposals.table.selectExpr(
        "proposal.whole AS record_ref", "proposal"
    ).join(unmatched, "record_ref")
    votes = parts.select(*_MEMBER_COLUMNS, "proposal").union(
        targets.select(*_MEMBER_COLUMNS, "proposal")
    )
    votes = checkpoint(
        votes.groupBy(*_MEMBER_COLUMNS).agg(*named(proposal="min(proposal)"))
    )

    aggregates = named(
        match_id="min(record_ref)",
        key_count="count(*)",
        matched_amount=total("payment_amount"),
    )
    accepted = LookupTable(
        votes.groupBy("proposal")
        .agg(*aggregates)
        .filter("key_count = proposal.parts + 1"),
        ["proposal"],
    )
    label_expr = f"""concat(
        array({literals(scopes)})[proposal.place], ', by ', array({literals(SUBGROUP_COLUMNS)})[proposal.kind],
        IF(proposal.is_partial, ', less one key', '')
    ) AS matched_on"""
    matched = accepted.join(votes, "inner", spread_by=["record_ref"])
    return matched.selectExpr(
        "match_id", label_expr, "key_count", "matched_amount", *_MEMBER_COLUMNS
    )


def _propose_matches(
    scoped: DataFrame, members: DataFrame, subgroup_key: list[str]
) -> DataFrame:
    """Return each subgroup's best ``proposal``: a key with a different status that two or more members offset exactly."""
    subgroup_totals = (
        members.groupBy(*subgroup_key)
        .agg(*named(parts="count(*)", sum=total("difference")))
        .filter("parts >= 2")
    )
    subgroup_totals = LookupTable(subgroup_totals, subgroup_key)
    leave_one_out = subgroup_totals.join(
        members, "inner", spread_by=["record_ref"]
    ).filter("parts >= 3")
    candidate_totals = subgroup_totals.table.selectExpr(
        "*", "string(NULL) AS left_out"
    ).union(
        leave_one_out.selectExpr(
            *subgroup_key, "parts - 1", "sum - difference", "record_ref"
        )
    )
    target_groups = scoped.groupBy(
        "scope", *named(sum="-difference", other_status="status")
    )
    joined = candidate_totals.join(
        checkpoint(target_groups.agg(*named(whole="min(record_ref)"))), ["scope", "sum"]
    )
    proposal_expr = struct(
        "left_out IS NOT NULL AS is_partial",
        *subgroup_key,
        "whole",
        "left_out",
        "parts",
    )
    return (
        joined.filter("status != other_status")
        .groupBy(*subgroup_key)
        .agg(*named(proposal=f"min({proposal_expr})"))
    )
