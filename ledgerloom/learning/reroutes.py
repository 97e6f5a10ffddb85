"""Suggest the payment rule reroutes that most reduce bucket differences within reconciled keys.

The *variance* is the absolute difference between payment and settlement amounts, summed over all reconciled keys
and buckets. A *move* reroutes all amounts of one payment rule to a single bucket used on the settlement side.
"""

from collections import Counter
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.ledger import IS_PAYMENT, IS_ROUTED, IS_SETTLEMENT
from ledgerloom.functions.money import ZERO, cast_to_total, total
from ledgerloom.functions.sql import literal, named
from ledgerloom.scale.checkpoints import checkpoint_and_measure
from ledgerloom.scale.tasks import run_concurrently

_TOTAL_ARROW_TYPE = pa.decimal128(28, 2)
_PROPOSAL_SCHEMA = pa.schema(
    {
        "round_no": pa.int32(),
        "rule_id": pa.int64(),
        "new_bucket": pa.string(),
        "moved_amount": _TOTAL_ARROW_TYPE,
        "variance_before": _TOTAL_ARROW_TYPE,
        "variance_after": _TOTAL_ARROW_TYPE,
    }
)


def suggest_reroutes(ledger: DataFrame) -> DataFrame:
    """Greedily select the best move, at most once per rule, until no move reduces the variance.

    The ledger is aggregated once to one row per key, and a single scan computes the cost of every possible move.
    After each move, only keys containing the moved rule are rescanned. A scan returns one cost per rule and bucket.
    """
    keys, metrics = checkpoint_and_measure(
        _collect_entries_by_key(ledger),
        variance=total(_array_sum(_bucket_differences_expr(), "abs(e.gap)")),
    )
    variance = metrics["variance"]
    (rule_amounts, target_buckets), costs = run_concurrently(
        ledger.sparkSession,
        partial(_get_rule_totals_and_targets, keys),
        partial(_compute_move_costs, keys, {}),
    )

    moves: dict[int, str] = {}
    proposals = []
    while remaining_rules := rule_amounts.keys() - moves.keys():
        delta, rule_id, bucket = min(
            (costs[r, None] + costs[r, b], r, b)
            for r in remaining_rules
            for b in target_buckets
        )
        if delta >= 0:
            break
        proposal = (
            len(moves) + 1,
            rule_id,
            bucket,
            rule_amounts[rule_id],
            variance,
            variance + delta,
        )
        proposals.append(dict(zip(_PROPOSAL_SCHEMA.names, proposal, strict=True)))
        variance += delta

        affected_df = keys.filter(f"array_contains(rule_totals.rule_id, {rule_id}L)")
        previous_moves = moves
        moves = {**moves, rule_id: bucket}
        old_costs, new_costs = run_concurrently(
            ledger.sparkSession,
            partial(_compute_move_costs, affected_df, previous_moves),
            partial(_compute_move_costs, affected_df, moves),
        )
        costs.subtract(old_costs)
        costs.update(new_costs)
    return ledger.sparkSession.createDataFrame(
        pa.Table.from_pylist(proposals, _PROPOSAL_SCHEMA)
    )


def _collect_entries_by_key(ledger: DataFrame) -> DataFrame:
    """Collect each reconciled key's ``entries`` (totals by rule and bucket) and ``rule_totals``.

    Both arrays are bounded in size by the rule set. Settlement amounts are negated and have a null ``rule_id``.
    """
    rule_total = f"struct(r AS rule_id, {_array_sum('filter(entries, e -> e.rule_id = r)', 'e.amount')} AS whole)"
    rule_totals = (
        f"transform(array_distinct(array_compact(entries.rule_id)), r -> {rule_total})"
    )
    return (
        ledger.filter(IS_ROUTED)
        .groupBy(
            "record_ref",
            *named(
                rule_id=f"IF({IS_PAYMENT}, matched_rule_id, NULL)",
                bucket="summary_field",
            ),
        )
        .agg(*named(amount=total(f"IF({IS_SETTLEMENT}, -amount, amount)")))
        .groupBy("record_ref")
        .agg(
            *named(
                entries="collect_list(struct(rule_id, bucket, amount))",
                payment_entries="count(rule_id)",
            )
        )
        .filter("payment_entries NOT IN (0, size(entries))")
        .selectExpr("entries", f"{rule_totals} AS rule_totals")
    )


def _get_rule_totals_and_targets(keys: DataFrame) -> tuple[Counter, list[str]]:
    """Return the total amount per payment rule and the buckets used on the settlement side."""
    totals_df = (
        keys.selectExpr("inline(entries)")
        .groupBy("rule_id", "bucket")
        .agg(*named(amount=total("amount")))
    )
    rule_amounts, target_buckets = Counter(), []
    for rule_id, bucket, amount in totals_df.collect():
        if rule_id is None:
            target_buckets.append(bucket)
        else:
            rule_amounts[rule_id] += amount
    return rule_amounts, target_buckets


def _compute_move_costs(keys: DataFrame, moves: dict[int, str]) -> Counter:
    """Compute the change in variance for each possible next move, expressed as the sum of two costs.

    ``(rule, None)`` is the cost of moving the rule's amounts to an empty bucket. ``(rule, bucket)`` is the reduction
    from offsetting that bucket's difference, which only applies to keys containing both the rule and the bucket.
    """
    map_args = ", ".join(
        f"{rule_id}L, {literal(bucket)}" for rule_id, bucket in moves.items()
    )
    bucket = f"coalesce(map({map_args})[e.rule_id], e.bucket)" if moves else "e.bucket"
    rerouted_entries = f"transform(entries, e -> struct(e.rule_id AS rule_id, {bucket} AS bucket, e.amount AS amount))"
    rule_amount_in_bucket = _array_sum(
        "filter(members, e -> e.rule_id = rule_id)", "e.amount"
    )
    rule_buckets_df = (
        keys.selectExpr(f"{rerouted_entries} AS entries", "rule_totals")
        .selectExpr(
            "rule_totals", f"posexplode({_bucket_differences_expr()}) AS (place, cell)"
        )
        .selectExpr("place", "cell.*", "inline(rule_totals)")
        .selectExpr("*", f"gap - {rule_amount_in_bucket} AS rest")
    )
    aggregations = named(
        leaving=total("abs(rest) - abs(gap) + IF(place = 0, abs(whole), 0)"),
        arriving=total("abs(rest + whole) - abs(rest) - abs(whole)"),
    )
    costs = Counter()
    for row in (
        rule_buckets_df.groupBy("rule_id", "bucket").agg(*aggregations).collect()
    ):
        costs[row.rule_id, None] += row.leaving
        costs[row.rule_id, row.bucket] += row.arriving
    return costs


def _bucket_differences_expr() -> str:
    """Group a key's entries by bucket, returning each bucket's entries (``members``) and their sum (``gap``)."""
    entries_by_bucket = "transform(array_distinct(entries.bucket), b -> filter(entries, e -> e.bucket = b))"
    bucket_struct = f"struct(members[0].bucket AS bucket, members AS members, {_array_sum('members', 'e.amount')} AS gap)"
    return f"transform({entries_by_bucket}, members -> {bucket_struct})"


def _array_sum(array: str, element_expr: str) -> str:
    return f"aggregate({array}, {ZERO}, (so_far, e) -> {cast_to_total(f'so_far + {element_expr}')})"
