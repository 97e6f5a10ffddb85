"""One-to-one matching of keys left unmatched by a shifted date or a mistyped order id.

A payment-only and a settlement-only key are candidates if they share a *pool* (settlement, sku and amount)
and are within a few days of each other. Pairs are accepted greedily: same order id first, then smallest day gap,
then by the two keys. This ranking runs as a series of *sweeps*, one per order condition and day gap. In each, payments
are processed in key order and take the first eligible unmatched settlement key, so candidate pairs are never materialized.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import aliased, named
from ledgerloom.operators.listing import get_one_sided_keys
from ledgerloom.scale.checkpoints import checkpoint, checkpoint_and_measure
from ledgerloom.scale.joins import LookupTable
from ledgerloom.scale.ordering import with_group_row_number
from ledgerloom.scale.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_MAX_DAY_GAP = 3
DEFAULT_KEYS_PER_TASK = 200_000

_PAIR_SCHEMA = "payment_ref string, settlement_ref string"
_PAIRS_PER_BATCH = 10_000
_QUEUE_KEY = ["pool", "day"]


class _SweepConfig(NamedTuple):
    same_order: bool
    gap: int


def second_pass_matching(
    ledger: DataFrame,
    max_day_gap: int = DEFAULT_MAX_DAY_GAP,
    task_keys: int = DEFAULT_KEYS_PER_TASK,
) -> DataFrame:
    """Return the matched pairs with their amount, the days from payment to settlement and whether the order ids match.

    A pool of up to ``task_keys`` keys is processed in one task. Larger pools are distributed one sweep at a time,
    with the same result.
    """
    one_sided = get_one_sided_keys(
        ledger, ["settlement_id", "sku", "order_id", "txn_date"]
    )
    attributes = aliased(
        pool="to_json(array(settlement_id, sku, string(open_amount)))",
        is_payment="payment_row_count > 0",
        day="unix_date(txn_date)",
    )
    eligible = one_sided.filter("settlement_id IS NOT NULL AND txn_date IS NOT NULL")
    keys = checkpoint(
        eligible.selectExpr("record_ref", "order_id", "open_amount", *attributes)
    )

    payments = keys.selectExpr(
        "record_ref AS payment_ref", "open_amount", "struct(day, order_id) AS payment"
    )
    settlements = keys.selectExpr(
        "record_ref AS settlement_ref", "struct(day, order_id) AS settlement"
    )
    pairs = (
        pair_keys(keys, max_day_gap, task_keys)
        .join(payments, "payment_ref")
        .join(settlements, "settlement_ref")
    )
    return pairs.selectExpr(
        "payment_ref",
        "settlement_ref",
        "open_amount AS matched_amount",
        "settlement.day - payment.day AS day_gap",
        "payment.order_id <=> settlement.order_id AS same_order",
    )


def pair_keys(keys: DataFrame, max_day_gap: int, task_keys: int) -> DataFrame:
    """Greedily pair keys with the columns ``record_ref``, ``pool``, ``is_payment``, ``order_id`` and ``day``."""
    sweeps = [
        _SweepConfig(same_order, gap)
        for same_order in (True, False)
        for gap in range(max_day_gap + 1)
    ]
    key_struct = "struct(is_payment, record_ref, order_id, day)"
    pool_stats = keys.groupBy("pool").agg(
        *named(pool_size="count(*)", payment_keys="count_if(is_payment)"),
        *named(
            lone=f"IF(count_if(is_payment) = 1, max({key_struct}), min({key_struct}))"
        ),
    )
    has_single_key_side = "least(payment_keys, pool_size - payment_keys) = 1"
    two_sided_pools = LookupTable(
        pool_stats.filter("payment_keys NOT IN (0, pool_size)"),
        ["pool"],
        largest=f"coalesce(max(IF({has_single_key_side}, 0, pool_size)), 0)",
    )
    pooled_keys = two_sided_pools.join(keys, "inner", spread_by=["record_ref"])
    pair_dfs = [
        _pair_single_key_pools(pooled_keys.filter(has_single_key_side), max_day_gap)
    ]
    pooled_keys = pooled_keys.filter(f"NOT {has_single_key_side}").select(
        *keys.columns, "pool_size"
    )
    if two_sided_pools.measures["largest"]:
        pair_dfs.append(
            _sweep_in_tasks(pooled_keys.filter(f"pool_size <= {task_keys}"), sweeps)
        )

    if two_sided_pools.measures["largest"] > task_keys:
        unmatched = pooled_keys.filter(f"pool_size > {task_keys}")
        for sweep in sweeps:
            unmatched = checkpoint(unmatched)
            pair_dfs.append(checkpoint(_sweep_large_pools(unmatched, sweep, task_keys)))
            matched_refs = pair_dfs[-1].selectExpr(
                "explode(array(payment_ref, settlement_ref)) AS record_ref"
            )
            unmatched = unmatched.join(matched_refs, "record_ref", "left_anti")
    return reduce(DataFrame.union, pair_dfs)


def _pair_single_key_pools(pooled_keys: DataFrame, max_day_gap: int) -> DataFrame:
    """Match pools with a single key (``lone``) on one side. They have at most one pair, so an aggregation suffices."""
    gap_expr = "abs(day - lone.day)"
    best_match_expr = f"min(struct(NOT order_id <=> lone.order_id, {gap_expr}, record_ref)).record_ref"
    candidates = pooled_keys.filter(
        f"is_payment != lone.is_payment AND {gap_expr} <= {max_day_gap}"
    )
    ref_columns = aliased(
        payment_ref="IF(is_payment, record_ref, best)",
        settlement_ref="IF(is_payment, best, record_ref)",
    )
    return (
        candidates.groupBy("lone")
        .agg(*named(best=best_match_expr))
        .select("lone.*", "best")
        .selectExpr(*ref_columns)
    )


def _sweep_large_pools(
    unmatched: DataFrame, sweep: _SweepConfig, task_keys: int
) -> DataFrame:
    """Run one sweep over pools of any size.

    Keys with the same side and day form a queue, and opposite-side queues ``sweep.gap`` days apart form a chain.
    Chains are independent. In a chain of up to three queues every payment is eligible for every settlement key,
    so the n-th payment is paired with the n-th settlement key.
    """
    pool_expr = "to_json(array(pool, order_id))" if sweep.same_order else "pool"
    keys = unmatched.selectExpr(
        f"{pool_expr} AS pool", "record_ref", "is_payment", "order_id", "day"
    )
    queues = keys.select(*_QUEUE_KEY, "is_payment").distinct()
    chains = LookupTable(
        _build_queue_chains(queues, sweep.gap),
        queues.columns,
        longest="coalesce(max(chain_length), 0)",
    )
    if chains.is_empty:
        return keys.selectExpr(
            "record_ref AS payment_ref", "record_ref AS settlement_ref"
        ).filter("false")
    chained_keys = checkpoint(
        chains.join(keys, "inner", ["record_ref"]).selectExpr(
            "chain AS pool", "* EXCEPT (pool)"
        )
    )

    ranked = with_group_row_number(
        chained_keys.filter("chain_length <= 3"),
        ["pool", "is_payment"],
        ["record_ref"],
        "rank",
    )
    ref_columns = named(
        payment_ref="max_by(record_ref, is_payment)",
        settlement_ref="min_by(record_ref, is_payment)",
    )
    pairs = (
        ranked.groupBy("pool", "rank")
        .agg(*ref_columns)
        .filter("payment_ref != settlement_ref")
        .drop("pool", "rank")
    )
    if chains.measures["longest"] <= 3:
        return pairs
    return pairs.union(
        _sweep_in_chunks(chained_keys.filter("chain_length > 3"), sweep, task_keys)
    )


def _build_queue_chains(queues: DataFrame, gap: int) -> DataFrame:
    """Assign each queue a ``chain`` id and length (gaps and islands), dropping queues with no neighbour."""
    partition_expr = (
        f"pmod(day + IF(is_payment, 0, {gap}), {2 * gap})" if gap else "day"
    )
    island_expr = f"day - {gap} * row_number() OVER (PARTITION BY pool, {partition_expr} ORDER BY day)"
    return (
        queues.selectExpr(
            "*",
            f"concat_ws(' ', string({partition_expr}), string({island_expr}), pool) AS chain",
        )
        .selectExpr("*", "count(*) OVER (PARTITION BY chain) AS chain_length")
        .filter("chain_length > 1")
    )


def _sweep_in_chunks(keys: DataFrame, sweep: _SweepConfig, task_keys: int) -> DataFrame:
    """Run one sweep over long chains, processing each chain's payments in order, ``task_keys`` at a time.

    Chunks run sequentially because a payment's choice between two queues depends on earlier payments. A chunk consumes
    at most one key from a queue per eligible payment, so only that prefix of the queue is sent to its task.
    """
    payments = with_group_row_number(
        keys.filter("is_payment"), ["pool"], ["record_ref"], "rank"
    )
    settlements = with_group_row_number(
        keys.filter("NOT is_payment"), _QUEUE_KEY, ["record_ref"], "rank"
    )
    payments, metrics = checkpoint_and_measure(payments, longest="max(rank)")
    candidate_days_expr = f"explode(array(day - {sweep.gap}, day + {sweep.gap})) AS day"

    pair_dfs = []
    for start in range(0, metrics["longest"], task_keys):
        settlements = checkpoint(settlements)
        chunk = payments.filter(f"rank > {start} AND rank <= {start + task_keys}")
        demand = (
            chunk.selectExpr("pool", candidate_days_expr)
            .groupBy(*_QUEUE_KEY)
            .agg(*named(demand="count(*)"))
        )
        queue_heads = settlements.groupBy(*_QUEUE_KEY).agg(*named(head="min(rank)"))
        queues = LookupTable(queue_heads.join(demand, _QUEUE_KEY), _QUEUE_KEY).join(
            settlements, "inner", spread_by=["record_ref"]
        )
        candidates = queues.filter("rank < head + demand").drop("head", "demand")
        pair_dfs.append(
            checkpoint(_sweep_in_tasks(chunk.unionByName(candidates), [sweep]))
        )
        settlements = settlements.join(
            pair_dfs[-1].selectExpr("settlement_ref AS record_ref"),
            "record_ref",
            "left_anti",
        )
    return reduce(DataFrame.union, pair_dfs)


def _sweep_in_tasks(keys: DataFrame, sweeps: Sequence[_SweepConfig]) -> DataFrame:
    """Run the sweeps on each pool. A task holds one pool in memory at a time, so the caller must bound the pool size."""

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        pairs = (
            pair
            for _, pool in groupby(rows, itemgetter("pool"))
            for pair in _sweep_pool(list(pool), sweeps)
        )
        while pair_batch := list(islice(pairs, _PAIRS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(pair_batch)

    partitioned = keys.selectExpr(
        "pool", "record_ref", "is_payment", "order_id", "day"
    ).repartition("pool")
    return partitioned.sortWithinPartitions("pool", "record_ref").mapInArrow(
        sweep_partition, _PAIR_SCHEMA
    )


def _sweep_pool(
    unmatched: list[dict], sweeps: Sequence[_SweepConfig]
) -> Iterator[dict]:
    """Yield the matched pairs within one pool. The input must be sorted by ``record_ref`` ascending."""
    for same_order, gap in sweeps:
        queues: dict[tuple, deque[str]] = defaultdict(deque)
        for key in unmatched:
            if not key["is_payment"]:
                queues[key["order_id"] if same_order else None, key["day"]].append(
                    key["record_ref"]
                )
        matched_refs = set()
        for key in filter(itemgetter("is_payment"), unmatched):
            order_id = key["order_id"] if same_order else None
            candidate_queues = [
                queue
                for offset in (-gap, gap)
                if (queue := queues.get((order_id, key["day"] + offset)))
            ]
            if candidate_queues:
                settlement_ref = min(candidate_queues, key=itemgetter(0)).popleft()
                matched_refs.update((key["record_ref"], settlement_ref))
                yield {
                    "payment_ref": key["record_ref"],
                    "settlement_ref": settlement_ref,
                }
        unmatched = [key for key in unmatched if key["record_ref"] not in matched_refs]
