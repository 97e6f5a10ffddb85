"""Alerts for keys whose counterpart does not arrive by the deadline.

A key opens when its first routed component is received. It is overdue once the stream's event time, the maximum
``received_at`` of any row, has passed its deadline with nothing received from the other report by then.

Open keys are kept in a store table rather than in per-key Python state. This allows map-side aggregation before
grouping by key, and lets keys become overdue without receiving new rows. Spark's state holds only each key's
cumulative component count, which distinguishes a new key from one that was already matched or alerted on.
A micro-batch therefore processes only its own keys and the open ones, regardless of the size of the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.ledger import IS_PAYMENT, IS_ROUTED
from ledgerloom.functions.money import total
from ledgerloom.functions.sql import named, timestamp_literal
from ledgerloom.model import PAYMENT, SETTLEMENT
from ledgerloom.operators.classify import classify
from ledgerloom.operators.components import unified_components
from ledgerloom.scale.checkpoints import checkpoint, checkpoint_and_measure
from ledgerloom.scale.joins import LookupTable
from ledgerloom.scale.tasks import run_concurrently
from ledgerloom.sources.store import Change, Store
from ledgerloom.streaming.runner import (
    LandingZone,
    create_rocksdb_session,
    start_stream,
)

OVERDUE_KEYS = "overdue_keys"
OPEN_KEYS = "open_keys"

DEFAULT_DEADLINE_DAYS = 30

_ALERT_COLUMNS = ("record_ref", "first_side", "opened_at", "open_amount")


def start_overdue_alerts(
    store: Store,
    landing: LandingZone,
    rules: DataFrame,
    deadline_days: int = DEFAULT_DEADLINE_DAYS,
) -> StreamingQuery:
    """Append one alert per overdue key to ``OVERDUE_KEYS``, with the total amount received by its deadline.

    Rows must arrive in ``received_at`` order. Every micro-batch consumes all available files in both folders,
    since a per-folder limit would let one report's event time run ahead of the other's.
    """
    if landing.max_files_per_batch:
        raise ValueError(
            "overdue alerts need both reports in step, so max_files_per_batch must not be set"
        )
    payments, settlements = landing.staged_rows(create_rocksdb_session(store.spark))
    routed = classify(unified_components(payments, settlements), rules).filter(
        IS_ROUTED
    )
    event_times = payments.select("received_at").union(
        settlements.select("received_at")
    )
    # Summing ``earlier`` over a batch (running count, minus one per new row) gives a key's prior component count.
    events = routed.selectExpr(
        "record_ref", "source_type", "received_at", "amount", "-1L AS earlier"
    )
    for extra_events in (
        routed.groupBy("record_ref").agg(*named(earlier="count(*)")),
        event_times,
    ):
        events = events.unionByName(extra_events, allowMissingColumns=True)
    return start_stream(
        store,
        OVERDUE_KEYS,
        events,
        lambda change, batch_df: _update_open_keys(change, batch_df, deadline_days),
        landing.interval,
    )


def _update_open_keys(change: Change, events: DataFrame, deadline_days: int) -> None:
    """Classify the open keys and the batch's new keys as matched, overdue or still open, and update both tables.

    An open key is treated as a single event with its accumulated amount, timestamped when the key opened.
    """
    events = events.selectExpr("*", "false AS is_open")
    if OPEN_KEYS in change:
        events = events.union(change.read(OPEN_KEYS).selectExpr("*", "0L", "true"))
    event_aggs = named(
        amount=total("amount"), earlier="sum(earlier)", is_open="bool_or(is_open)"
    )
    aggregated = events.groupBy("record_ref", "source_type", "received_at").agg(
        *event_aggs
    )
    aggregated, metrics = checkpoint_and_measure(aggregated, clock="max(received_at)")
    keyed_events = aggregated.filter("record_ref IS NOT NULL")

    deadline = f"opened_at + INTERVAL {deadline_days} DAYS"
    key_aggs = named(
        opened_at="min(received_at)", is_due="bool_or(is_open) OR sum(earlier) = 0"
    )
    open_key_lookup = LookupTable(
        keyed_events.groupBy("record_ref").agg(*key_aggs).filter("is_due"),
        ["record_ref"],
    )
    on_time_events = open_key_lookup.join(
        keyed_events, "inner", spread_by=["received_at"]
    ).filter(f"received_at <= {deadline}")
    key_states = on_time_events.groupBy("record_ref", "opened_at").agg(
        *named(
            first_side=f"IF(bool_or({IS_PAYMENT}), '{PAYMENT}', '{SETTLEMENT}')",
            open_amount=total("amount"),
            is_answered=f"bool_or({IS_PAYMENT}) AND bool_or(NOT {IS_PAYMENT})",
        )
    )
    key_states = checkpoint(
        key_states.selectExpr(
            "*", f"{deadline} < {timestamp_literal(metrics['clock'])} AS is_past"
        )
    )

    unmatched_keys = key_states.filter("NOT is_answered")
    run_concurrently(
        change.store.spark,
        lambda: change.append(
            OVERDUE_KEYS, unmatched_keys.filter("is_past").selectExpr(*_ALERT_COLUMNS)
        ),
        lambda: change.replace(
            OPEN_KEYS, unmatched_keys.filter("NOT is_past").selectExpr(*_ALERT_COLUMNS)
        ),
    )
