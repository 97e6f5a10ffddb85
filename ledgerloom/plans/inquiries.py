"""Queries over stored runs: lookups by key, order or settlement, statement lineage, diffs between two runs, and
month-end open items.

None of these queries rereads the source reports.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.audits import changes, evidence, periods
from ledgerloom.functions.sql import aliased, literal, named, struct
from ledgerloom.model import COMPONENT_ID, ROW_ID
from ledgerloom.plans.partitions import read_results_for_keys
from ledgerloom.plans.tables import BUCKET_TOTALS, LEDGER, MONTH_CLOSES, RESULTS
from ledgerloom.scale.joins import LookupTable
from ledgerloom.scale.tasks import run_concurrently
from ledgerloom.sources.formats import FORMATS, ReportFormats
from ledgerloom.sources.store import Store

LOOKUP_FIELDS = ("record_ref", "order_id", "settlement_id")


class RunComparison(NamedTuple):
    """Differences between two runs: amounts added, removed or moved, the statement diff and the changed results."""

    money_movements: DataFrame
    statement_diff: DataFrame
    result_diff: DataFrame


class Trace(NamedTuple):
    """The source rows behind statement lines, and all components (routed or not) of the requested keys."""

    line_trace: DataFrame
    key_components: DataFrame


def look_up_components(
    store: Store, requests_df: DataFrame, formats: ReportFormats = FORMATS
) -> DataFrame:
    """Return the components that exactly match each lookup request, with their key's result and raw source row.

    A request is a ``lookup_field`` (one of ``LOOKUP_FIELDS``) and a ``lookup_value``; requests are deduplicated. Up to
    1,000 values per field are pushed down to the Parquet reader, which skips row groups that do not contain them.
    """
    snapshot = store.snapshot()
    ledger = snapshot.read(LEDGER)

    def find_matches(field: str) -> DataFrame:
        values_df = (
            requests_df.filter(f"lookup_field = {literal(field)}")
            .selectExpr(f"lookup_value AS {field}")
            .distinct()
        )
        matches_df = LookupTable(values_df, [field]).matching(
            ledger, field, spread_by=ROW_ID
        )
        return matches_df.selectExpr(
            *aliased(lookup_field=literal(field), lookup_value=field), *ledger.columns
        )

    matches_df = reduce(
        DataFrame.union,
        run_concurrently(
            store.spark, *(partial(find_matches, field) for field in LOOKUP_FIELDS)
        ),
    )
    results_df = read_results_for_keys(
        snapshot,
        LookupTable(matches_df.select("record_ref").distinct(), ["record_ref"]),
    )
    key_status_df = results_df.selectExpr(
        "record_ref", *aliased(key_status="status", key_difference="difference")
    )
    enriched_df = LookupTable(key_status_df, ["record_ref"]).join(
        evidence.with_raw_row(matches_df, formats), "left", spread_by=ROW_ID
    )
    detail_columns = (
        "record_ref",
        "amount",
        "summary_field",
        "key_status",
        "key_difference",
        "raw_row",
    )
    return enriched_df.selectExpr(
        "lookup_field", "lookup_value", *COMPONENT_ID, *detail_columns
    )


def build_lookup_requests(
    spark: SparkSession,
    keys: Iterable[str] = (),
    orders: Iterable[str] = (),
    settlements: Iterable[str] = (),
) -> DataFrame:
    """Build requests for ``look_up_components`` from keys, order ids and settlement ids."""
    values_by_field = zip(LOOKUP_FIELDS, (keys, orders, settlements), strict=True)
    rows = [
        {"lookup_field": field, "lookup_value": value}
        for field, values in values_by_field
        for value in values
    ]
    schema = pa.schema({"lookup_field": pa.string(), "lookup_value": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def build_largest_difference_requests(listing_df: DataFrame) -> DataFrame:
    """Build lookup requests for the key, order and settlement of the largest absolute difference per status.

    Only keys with an order id are considered. Ties are broken by ascending key.
    """
    largest_diff_agg = named(
        largest=f"min({struct('-abs(difference) AS rank', *LOOKUP_FIELDS)})"
    )
    stack_args = ", ".join(
        f"{literal(field)}, largest.{field}" for field in LOOKUP_FIELDS
    )
    top_keys_df = (
        listing_df.filter("order_id != ''").groupBy("status").agg(*largest_diff_agg)
    )
    return top_keys_df.selectExpr(
        f"stack({len(LOOKUP_FIELDS)}, {stack_args}) AS (lookup_field, lookup_value)"
    )


def compare_stored_runs(
    before_store: Store, after_store: Store, layout: DataFrame
) -> RunComparison:
    """Diff two stored runs, which may differ in both their input rows and their rules."""
    snapshots = before_store.snapshot(), after_store.snapshot()
    ledgers_df, totals_df, results_df = (
        changes.union_before_and_after(
            *(snapshot.read(table) for snapshot in snapshots)
        )
        for table in (LEDGER, BUCKET_TOTALS, RESULTS)
    )
    movements_df = changes.money_movements(ledgers_df)
    return RunComparison(
        movements_df,
        changes.statement_diff(totals_df, layout),
        changes.result_diff(results_df),
    )


def trace(
    store: Store,
    layout: DataFrame,
    line_numbers: Sequence[int] = (),
    keys: Sequence[str] = (),
    formats: ReportFormats = FORMATS,
) -> Trace:
    """Trace statement lines back to their source rows, optionally filtered by ``line_numbers`` and ``keys``."""
    snapshot = store.snapshot()
    ledger = snapshot.read(LEDGER)
    key_lookup = LookupTable(
        build_lookup_requests(store.spark, set(keys)).selectExpr(
            "lookup_value AS record_ref"
        ),
        ["record_ref"],
    )
    key_components_df = key_lookup.matching(ledger, "record_ref", spread_by=ROW_ID)
    trace_inputs = (
        (key_components_df, read_results_for_keys(snapshot, key_lookup))
        if keys
        else (ledger, snapshot.read(RESULTS))
    )
    if line_numbers:
        layout = layout.filter(col("line_no").isin(list(line_numbers)))
    return Trace(
        evidence.trace_statement_lines(*trace_inputs, layout, formats),
        evidence.trace_to_source(key_components_df, formats),
    )


def close_months(store: Store, arrivals_df: DataFrame | None = None) -> DataFrame:
    """Persist and return the month-end open items for every ``received_at`` month in the ledger or ``arrivals_df``.

    Each close depends only on rows received by month end, so rerunning leaves earlier months unchanged.
    A key's monthly rows are stored adjacently, so items carried forward compress to almost no extra space.
    """
    ledger = store.read(LEDGER)
    timestamps_df = ledger.select("received_at")
    timestamps_df = (
        timestamps_df
        if arrivals_df is None
        else timestamps_df.union(arrivals_df.select("received_at"))
    )
    months = [
        month
        for (month,) in timestamps_df.selectExpr(periods.ARRIVAL_MONTH)
        .distinct()
        .collect()
    ]
    return store.replace(MONTH_CLOSES, periods.month_end_open_items(ledger, months))
