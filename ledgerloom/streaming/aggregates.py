"""Streaming totals, reconciliation results and rule alerts, updated as staged rows arrive.

Each query aggregates the ledger and maintains one table in the store. Changed rows are upserted, which rewrites
only their partitions; the running totals are small enough to be replaced in full on every micro-batch.
There is no watermark, because late amounts must always be counted. Rows with an invalid amount are excluded.
Rules are read when a stream starts and must not change across restarts; to change them, use a new store.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.ledger import (
    IS_MATCHED,
    IS_PAYMENT,
    IS_RECONCILED,
    IS_SETTLEMENT,
)
from ledgerloom.functions.money import total
from ledgerloom.functions.sql import named
from ledgerloom.model import RESULT_COLUMNS
from ledgerloom.operators.components import filter_dated_components
from ledgerloom.operators.reconcile import BUCKET_ID, bucket_totals, compare_sides
from ledgerloom.plans.partitions import key_bucket_partitioning, period_partitioning
from ledgerloom.session import clone_session
from ledgerloom.sources.store import WriteSpec, Change, Store
from ledgerloom.streaming.runner import (
    LandingZone,
    create_rocksdb_session,
    start_stream,
)

RUNNING_BUCKET_TOTALS = "running_bucket_totals"
DAILY_BUCKET_TOTALS = "daily_bucket_totals"
LIVE_RESULTS = "live_results"
RULE_ALERTS = "rule_alerts"

DEFAULT_LATE_AFTER_DAYS = 31

# State keyed by bucket, day or component type stays small at any data volume, so a few shuffle partitions suffice.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def start_running_bucket_totals(
    store: Store, landing: LandingZone, rules: DataFrame
) -> StreamingQuery:
    """Maintain ``RUNNING_BUCKET_TOTALS`` as the ``bucket_totals`` of all rows received so far."""

    def replace_totals(change: Change, batch_df: DataFrame) -> None:
        change.replace(RUNNING_BUCKET_TOTALS, batch_df)

    totals = bucket_totals(_read_small_state_ledger(store, landing, rules))
    return start_stream(
        store,
        RUNNING_BUCKET_TOTALS,
        totals,
        replace_totals,
        landing.interval,
        output_mode="complete",
    )


def start_daily_bucket_totals(
    store: Store,
    landing: LandingZone,
    rules: DataFrame,
    late_after_days: int = DEFAULT_LATE_AFTER_DAYS,
) -> StreamingQuery:
    """Maintain ``DAILY_BUCKET_TOTALS`` by transaction date. Late rows update their date and are also counted as late."""
    is_late = f"datediff(CAST(received_at AS date), txn_date) > {late_after_days}"
    totals = bucket_totals(
        filter_dated_components(_read_small_state_ledger(store, landing, rules)),
        by=["txn_date"],
        late_count=f"count_if({is_late})",
        late_amount=total("amount", where=is_late),
    )
    key_columns = ["txn_date", *BUCKET_ID]
    write_spec = period_partitioning(store.spark, "txn_date")
    return _start_upsert_stream(
        store, DAILY_BUCKET_TOTALS, totals, key_columns, landing, write_spec
    )


def start_live_results(
    store: Store, landing: LandingZone, rules: DataFrame
) -> StreamingQuery:
    """Maintain each key's result in ``LIVE_RESULTS``, with the arrival times of its first and second side."""
    compared = compare_sides(
        landing.ledger(create_rocksdb_session(store.spark), rules),
        ["record_ref"],
        first_payment=f"min(IF({IS_PAYMENT}, received_at, NULL))",
        first_settlement=f"min(IF({IS_SETTLEMENT}, received_at, NULL))",
    )
    results = compared.selectExpr(
        *RESULT_COLUMNS,
        "least(first_payment, first_settlement) AS opened_at",
        f"IF({IS_RECONCILED}, greatest(first_payment, first_settlement), NULL) AS reconciled_at",
    )
    return _start_upsert_stream(
        store,
        LIVE_RESULTS,
        results,
        ["record_ref"],
        landing,
        key_bucket_partitioning(store.spark),
    )


def start_rule_alerts(
    store: Store, landing: LandingZone, rules: DataFrame
) -> StreamingQuery:
    """Maintain ``RULE_ALERTS``: component types with an ambiguous rule match, or a nonzero amount and no match."""
    key_columns = ["alert_kind", "source_type", "type_key", "exact_key"]
    alert_aggs = named(
        occurrence_count="count(*)",
        net_amount=total("amount"),
        first_seen="min(received_at)",
        last_seen="max(received_at)",
    )
    alerts = (
        _read_small_state_ledger(store, landing, rules)
        .filter(f"match_ambiguous OR (NOT {IS_MATCHED} AND amount != 0)")
        .selectExpr("*", "IF(match_ambiguous, 'ambiguous', 'unmatched') AS alert_kind")
        .groupBy(*key_columns)
        .agg(*alert_aggs)
    )
    return _start_upsert_stream(store, RULE_ALERTS, alerts, key_columns, landing)


def _read_small_state_ledger(
    store: Store, landing: LandingZone, rules: DataFrame
) -> DataFrame:
    return landing.ledger(clone_session(store.spark, _SMALL_STATE_SETTINGS), rules)


def _start_upsert_stream(
    store: Store,
    table: str,
    df: DataFrame,
    key_columns: Sequence[str],
    landing: LandingZone,
    write_spec: WriteSpec | None = None,
) -> StreamingQuery:
    def upsert_batch(change: Change, batch_df: DataFrame) -> None:
        change.upsert(table, batch_df, key_columns, write_spec)

    return start_stream(store, table, df, upsert_batch, landing.interval)
