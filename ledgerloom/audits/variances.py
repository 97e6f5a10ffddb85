"""Locate and explain variances between payment and settlement amounts, mainly within reconciled keys."""

from pyspark.sql import DataFrame

from ledgerloom.functions.ledger import (
    IS_MISMATCH,
    IS_PAYMENT,
    IS_RECONCILED,
    IS_ROUTED,
    IS_SETTLEMENT,
    KEY_IS_RECONCILED,
    SIDE_AMOUNTS,
)
from ledgerloom.functions.money import cast_to_total, or_zero, total
from ledgerloom.functions.sql import named
from ledgerloom.functions.text import or_empty
from ledgerloom.model import COMPONENT_ID, LEDGER_ORDER
from ledgerloom.operators.components import filter_dated_components
from ledgerloom.operators.listing import build_results_with_representatives
from ledgerloom.operators.reconcile import (
    compare_sides,
    build_key_slices,
    reconcile_by_bucket,
    with_key_status,
    filter_slices_by_key_result,
)
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.scale.joins import LookupTable
from ledgerloom.scale.ordering import with_global_row_number

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def differing_keys(results: DataFrame) -> DataFrame:
    """Return results whose key exists on both sides with different amounts. No tolerance is applied."""
    return results.filter(IS_MISMATCH)


def amount_tie_out(results: DataFrame) -> DataFrame:
    """Return a one-row summary of both sides' totals and their differences across all reconciled keys."""
    aggs = named(
        reconciled_keys="count(*)",
        **{name: total(name) for name in SIDE_AMOUNTS},
        gap=total("difference"),
        differing_keys="count_if(difference != 0)",
        absolute_gap=total("abs(difference)"),
        largest_gap=or_zero("max(abs(difference))"),
    )
    return results.filter(IS_RECONCILED).agg(*aggs)


def bucket_variance(ledger: DataFrame) -> DataFrame:
    """Split each bucket's amounts by key status, to distinguish misrouted amounts from missing counterparts."""
    aggs = named(
        payment_reconciled=total("payment_amount", where=KEY_IS_RECONCILED),
        settlement_reconciled=total("settlement_amount", where=KEY_IS_RECONCILED),
        reconciled_gap=total("difference", where=KEY_IS_RECONCILED),
        payment_only=total("payment_amount", where=f"NOT {KEY_IS_RECONCILED}"),
        settlement_only=total("settlement_amount", where=f"NOT {KEY_IS_RECONCILED}"),
    )
    return reconcile_by_bucket(ledger).groupBy("summary_field").agg(*aggs)


def component_drilldown(ledger: DataFrame) -> DataFrame:
    """Aggregate reconciled keys by bucket and payment column or settlement line type. Unrouted amounts use bucket ''."""
    group_columns = ["type_key", "exact_key", "detail_key"]
    with_detail_key = ledger.selectExpr(
        "*", f"IF({IS_PAYMENT}, '', wildcard_key) AS detail_key"
    )
    return (
        filter_slices_by_key_result(
            build_key_slices(with_detail_key, by=["summary_field", *group_columns]),
            IS_RECONCILED,
        )
        .groupBy(
            *named(summary_field=or_empty("summary_field")),
            "source_type",
            *group_columns,
        )
        .agg(
            *named(
                component_count="sum(component_count)",
                key_count="count(*)",
                net_amount=total("net_amount"),
            )
        )
    )


def misbucketed_pairs(ledger: DataFrame) -> DataFrame:
    """Return pairs of buckets whose differences offset each other exactly within reconciled keys."""
    variances = reconcile_by_bucket(ledger).filter(
        f"{KEY_IS_RECONCILED} AND difference != 0"
    )
    # collect_list is safe here: the lists hold bucket names, so their size is bounded by the rule set.
    offsetting_buckets = variances.groupBy(
        "record_ref", *named(magnitude="abs(difference)")
    ).agg(
        *named(
            surpluses="collect_list(summary_field) FILTER (WHERE difference > 0)",
            shortfalls="collect_list(summary_field) FILTER (WHERE difference < 0)",
        )
    )
    aggs = named(
        key_count="count(*)",
        net_amount=total("IF(surplus < shortfall, magnitude, -magnitude)"),
        absolute_amount=total("magnitude"),
    )
    return (
        offsetting_buckets.selectExpr(
            "magnitude", "shortfalls", "explode(surpluses) AS surplus"
        )
        .selectExpr("magnitude", "surplus", "explode(shortfalls) AS shortfall")
        .groupBy(
            *named(
                bucket_a="least(surplus, shortfall)",
                bucket_b="greatest(surplus, shortfall)",
            )
        )
        .agg(*aggs)
    )


def unrouted_gap_explainer(ledger: DataFrame) -> DataFrame:
    """Return rules whose unrouted amount, if routed, would bring a reconciled key's difference to exactly 0."""
    offsets_difference = f"key_difference != 0 AND net_amount = IF({IS_PAYMENT}, -key_difference, key_difference)"
    with_unrouted_rule_id = ledger.selectExpr(
        "*", "IF(summary_field IS NULL, matched_rule_id, NULL) AS rule_id"
    )
    return (
        with_key_status(build_key_slices(with_unrouted_rule_id, by=["rule_id"]))
        .filter(f"NOT is_routed AND {KEY_IS_RECONCILED} AND {offsets_difference}")
        .groupBy("source_type", "rule_id")
        .agg(*named(keys_explained="count(*)", unrouted_amount=total("net_amount")))
    )


def select_routed_amounts(ledger: DataFrame) -> DataFrame:
    """Select each routed component's key, ID, bucket and amount, which is all the results and ``unpaired_amounts`` need."""
    return ledger.filter(IS_ROUTED).selectExpr(
        "record_ref", *COMPONENT_ID, "summary_field", "amount"
    )


def unpaired_amounts(ledger: DataFrame, results: DataFrame) -> DataFrame:
    """Return the routed components of ``differing_keys`` that remain after matching equal amounts one to one.

    If one side has more occurrences of an amount, its latest ones are left unmatched. Matching uses row numbers
    from a single distributed sort, so it scales to any number of components per key.
    """
    mismatched_keys = LookupTable(
        differing_keys(results).select("record_ref"), ["record_ref"]
    )
    routed = select_routed_amounts(ledger)
    components = checkpoint(
        mismatched_keys.join(routed, "left_semi", spread_by=COMPONENT_ID)
    )

    join_keys = ["record_ref", "amount"]
    numbered = with_global_row_number(
        components, [*join_keys, "source_type", *LEDGER_ORDER], "place"
    )
    pair_aggs = named(
        pairs=f"least(count_if({IS_PAYMENT}), count_if({IS_SETTLEMENT}))",
        payments_start=f"min(place) FILTER (WHERE {IS_PAYMENT})",
        settlements_start=f"min(place) FILTER (WHERE {IS_SETTLEMENT})",
    )
    pair_lookup = LookupTable(
        numbered.groupBy(*join_keys).agg(*pair_aggs).filter("pairs > 0"), join_keys
    )
    is_unpaired = f"pairs IS NULL OR place - IF({IS_PAYMENT}, payments_start, settlements_start) >= pairs"
    return (
        pair_lookup.join(numbered, "left", spread_by=["place"])
        .filter(is_unpaired)
        .selectExpr(*routed.columns)
    )


def top_variances_per_settlement(ledger: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` keys by absolute difference per settlement, with the settlement's total absolute variance.

    Each key is assigned to the same settlement as in the consolidated listing. The rank is computed separately from
    the sum so that Spark can limit each task to ``limit`` rows per settlement before the shuffle.
    """
    mismatches = build_results_with_representatives(
        ledger, ["settlement_id"], ["settlement_id"]
    ).filter("difference != 0")
    settlement_id = or_empty(
        "coalesce(payment.settlement_id, settlement.settlement_id)"
    )
    variances = checkpoint(
        mismatches.selectExpr(
            f"{settlement_id} AS settlement_id", "record_ref", "status", "difference"
        )
    )

    rank = "row_number() OVER (PARTITION BY settlement_id ORDER BY abs(difference) DESC, record_ref)"
    ranked = variances.selectExpr(
        "settlement_id",
        f"{rank} AS variance_rank",
        "record_ref",
        "status",
        "difference",
    )
    settlement_totals = variances.groupBy("settlement_id").agg(
        *named(settlement_absolute_gap=total("abs(difference)"))
    )
    return ranked.filter(f"variance_rank <= {limit}").join(
        settlement_totals, "settlement_id"
    )


def daily_settlement_gap(ledger: DataFrame) -> DataFrame:
    """Return both sides' routed amounts and their daily and cumulative difference, per settlement and day."""
    daily_totals = compare_sides(
        filter_dated_components(ledger).filter("settlement_id IS NOT NULL"),
        ["settlement_id", "txn_date"],
    )
    running_total = cast_to_total(
        "sum(difference) OVER (PARTITION BY settlement_id ORDER BY txn_date)"
    )
    return daily_totals.selectExpr(
        "settlement_id",
        "txn_date",
        *SIDE_AMOUNTS,
        "difference",
        f"{running_total} AS running_difference",
    )


def settlement_carryover(ledger: DataFrame) -> DataFrame:
    """Summarize reconciled amounts that the payments and settlement reports assign to different settlements.

    These net out in the overall statement but appear as a difference in each of the two settlements' statements.
    """
    results = build_results_with_representatives(
        ledger.filter(IS_ROUTED), ["settlement_id"], ["settlement_id"]
    )
    return (
        results.filter("payment.settlement_id != settlement.settlement_id")
        .groupBy(
            *named(
                announced_in="payment.settlement_id",
                posted_in="settlement.settlement_id",
            )
        )
        .agg(
            *named(key_count="count(*)", **{name: total(name) for name in SIDE_AMOUNTS})
        )
    )


def approx_difference_quantiles(results: DataFrame) -> DataFrame:
    """Estimate quantiles of the non-zero absolute differences per status, to separate rounding from material variances.

    Spark's quantile sketch uses floating point, so a second pass maps each estimate to an exact value in the data.
    """
    variances = checkpoint(
        results.filter("difference != 0").selectExpr("status", "abs(difference) AS gap")
    )
    probabilities = ", ".join(f"{probability}D" for probability in _QUANTILES.values())
    sketch = named(
        estimates=f"percentile_approx(double(gap), array({probabilities}), {_QUANTILE_ACCURACY})"
    )
    with_estimates = LookupTable(
        variances.groupBy("status").agg(*sketch), ["status"]
    ).join(variances, "inner", spread_by=["gap"])
    quantiles = {
        name: f"min(gap) FILTER (WHERE double(gap) >= estimates[{i}])"
        for i, name in enumerate(_QUANTILES)
    }
    return with_estimates.groupBy("status").agg(
        *named(key_count="count(*)", **quantiles, max_gap="max(gap)")
    )
