"""Impact analysis for actual or proposed changes to rules and key templates. Stored rules are never modified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.ledger import (
    IS_PAYMENT,
    IS_RECONCILED,
    IS_SETTLEMENT,
    SIDE_AMOUNTS,
    SIDE_COUNTS,
    SIDE_ROLLUPS,
)
from ledgerloom.functions.money import cast_to_total, or_zero, total
from ledgerloom.functions.sql import (
    aliased,
    pushdown_barrier,
    literal,
    literals,
    named,
    struct,
)
from ledgerloom.functions.templates import PLACEHOLDER_COLUMNS, fill_fixed_template
from ledgerloom.functions.text import or_empty
from ledgerloom.model import COMPONENT_ID, FILE_ID, ROW_ID, STATUSES
from ledgerloom.operators.classify import (
    RULE_MATCH_COLUMNS,
    KEY_VALUES_EXPR,
    RULE_OUTPUT_EXPRS,
    bucket_for_rule,
    build_signature_lookup,
    classify,
    join_by_score,
    record_ref_for_rule,
    with_match_keys,
)
from ledgerloom.operators.patches import get_patch_outcomes, build_rule_versions
from ledgerloom.operators.reconcile import compare_sides, with_match_status
from ledgerloom.operators.statement import SLICE_AMOUNT, map_lines_to_slices
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.scale.joins import LookupTable
from ledgerloom.scale.tasks import repartition_by_keys

ITEM_TEMPLATE = "txn_ref+sku+date"
ITEM_TEMPLATE_CANDIDATES = (
    "txn_ref",
    "txn_ref+sku",
    "txn_ref+sku+date",
    "txn_ref+sku+settlement_id",
    "txn_ref+sku+settlement_id+date",
)

_TIMELINE_CHUNK_LINES = 1_024


def classify_before_and_after(ledger: DataFrame, new_rules: DataFrame) -> DataFrame:
    """Emit each non-zero component twice in one pass: with its current key and bucket, and reclassified (``is_after``)."""
    before_exprs = aliased(
        key_before=pushdown_barrier("record_ref"), bucket_before="summary_field"
    )
    stack_expr = (
        "stack(2, false, key_before, bucket_before, true, record_ref, summary_field)"
    )
    reclassified = classify(
        ledger.filter("amount != 0").selectExpr("*", *before_exprs), new_rules
    )
    return reclassified.selectExpr(
        "source_type",
        "amount",
        f"{stack_expr} AS (is_after, record_ref, summary_field)",
    )


def union_before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union the same table from two runs, adding an ``is_after`` flag to distinguish them."""
    return before.selectExpr("*", "false AS is_after").unionByName(
        after.selectExpr("*", "true AS is_after")
    )


def statement_diff(totals: DataFrame, layout: DataFrame) -> DataFrame:
    """Compare two runs' bucket totals (flagged by ``is_after``) per statement line, with the change on each side."""
    agg_exprs, columns = {}, []
    for side, side_filter in (("payments", IS_PAYMENT), ("settlements", IS_SETTLEMENT)):
        agg_exprs[f"{side}_before"] = total(
            SLICE_AMOUNT, where=f"{side_filter} AND NOT is_after"
        )
        agg_exprs[f"{side}_after"] = total(
            SLICE_AMOUNT, where=f"{side_filter} AND is_after"
        )
        columns += (
            f"{side}_before",
            f"{side}_after",
            f"{cast_to_total(f'{side}_after - {side}_before')} AS {side}_change",
        )
    lines = (
        map_lines_to_slices(layout)
        .join(totals, "summary_field", "left")
        .groupBy("line_no", "line_label")
    )
    compared = lines.agg(*named(**agg_exprs)).selectExpr(
        "line_no", "line_label", *columns
    )
    return compared.selectExpr(
        "*", "payments_change != 0 OR settlements_change != 0 AS is_changed"
    )


def result_diff(results: DataFrame) -> DataFrame:
    """Return the keys added, removed or changed between two runs' results (flagged by ``is_after``)."""
    result = struct("status", *SIDE_AMOUNTS, *SIDE_COUNTS)
    return (
        results.groupBy("record_ref")
        .agg(
            *named(
                b=f"max({result}) FILTER (WHERE NOT is_after)",
                a=f"max({result}) FILTER (WHERE is_after)",
            )
        )
        .filter("a IS DISTINCT FROM b")
        .selectExpr(
            "record_ref",
            "CASE WHEN b IS NULL THEN 'added' WHEN a IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
            *aliased(status_before="b.status", status_after="a.status"),
            *aliased(
                payment_before="b.payment_amount", payment_after="a.payment_amount"
            ),
            *aliased(
                settlement_before="b.settlement_amount",
                settlement_after="a.settlement_amount",
            ),
        )
    )


def money_movements(ledgers: DataFrame) -> DataFrame:
    """Break down the changes between two ledgers (flagged by ``is_after``) per affected source, key and bucket.

    An amount is added or removed if its component is in only one ledger, and moved if its key or bucket changed.
    """
    assignment = "struct(record_ref, summary_field)"
    assignment_aggs = named(
        b=f"max({assignment}) FILTER (WHERE NOT is_after)",
        a=f"max({assignment}) FILTER (WHERE is_after)",
    )
    # Adjacent lines share a file and most keys, so co-locating them improves compression and partial aggregation.
    chunked = ledgers.filter("amount != 0").selectExpr(
        "*", f"source_line DIV {_TIMELINE_CHUNK_LINES} AS stretch"
    )
    components = (
        repartition_by_keys(chunked, *FILE_ID, "stretch")
        .groupBy(*COMPONENT_ID, "stretch", "amount")
        .agg(*assignment_aggs)
    )
    unpivoted = components.selectExpr(
        "source_type",
        "amount",
        "stack(2, false, b, a, true, a, b) AS (is_after, own, other)",
    )
    agg_exprs = named(
        amount_before=total("amount", where="NOT is_after"),
        added_amount=total("amount", where="is_after AND other IS NULL"),
        removed_amount=total("amount", where="NOT is_after AND other IS NULL"),
        moved_in=total("amount", where="is_after AND other != own"),
        moved_out=total("amount", where="NOT is_after AND other != own"),
        amount_after=total("amount", where="is_after"),
        is_changed="bool_or(other IS DISTINCT FROM own)",
    )
    routed = unpivoted.filter("own.summary_field IS NOT NULL").groupBy(
        "source_type", "own.record_ref", "own.summary_field"
    )
    return routed.agg(*agg_exprs).filter("is_changed").drop("is_changed")


def rule_version_migration(ledger: DataFrame, new_rules: DataFrame) -> DataFrame:
    """Sum the amounts whose bucket or key would change under new rules, by old and new bucket ('' for none)."""
    before_exprs = aliased(
        key_before=pushdown_barrier("record_ref"), bucket_before="summary_field"
    )
    reclassified = classify(
        ledger.filter("amount != 0").selectExpr("*", *before_exprs), new_rules
    ).selectExpr(
        "source_type",
        "amount",
        *aliased(
            bucket_before=or_empty("bucket_before"),
            bucket_after=or_empty("summary_field"),
        ),
        f"{pushdown_barrier('record_ref IS DISTINCT FROM key_before')} AS is_rekeyed",
    )
    agg_exprs = named(
        component_count="count(*)",
        rekeyed_count="count_if(is_rekeyed)",
        net_amount=total("amount"),
    )
    changed = reclassified.filter("is_rekeyed OR bucket_before != bucket_after")
    return changed.groupBy("source_type", "bucket_before", "bucket_after").agg(
        *agg_exprs
    )


def patch_impact(
    components: DataFrame, rules: DataFrame, patches: DataFrame
) -> DataFrame:
    """Return each patch's outcome, its rekeyed and rebucketed component counts, and the rebucketed amount.

    All patches are evaluated in a single pass. Each component is joined to every rule version that could
    match it, and is compared only for the patches that start or end one of those versions.
    """
    versions = checkpoint(build_rule_versions(rules, patches))
    timelines = _build_rule_timelines(versions)
    patch_ids = ", ".join(
        f"coalesce({match_col}.patch_ids, array())" for match_col in RULE_MATCH_COLUMNS
    )
    winning_versions = aliased(
        earlier=_winning_version_expr(
            has_begun="v.since < patch_id", has_ended="v.until < patch_id"
        ),
        later=_winning_version_expr(
            has_begun="v.since <= patch_id", has_ended="v.until <= patch_id"
        ),
    )
    compared = (
        join_by_score(components, timelines, best_only=False)
        .selectExpr("*", f"explode(array_distinct(concat({patch_ids}))) AS patch_id")
        .selectExpr("patch_id", "amount", KEY_VALUES_EXPR, *winning_versions)
    )
    is_rebucketed = (
        f"{bucket_for_rule('earlier')} IS DISTINCT FROM {bucket_for_rule('later')}"
    )
    impact_aggs = named(
        rekeyed=f"count_if({record_ref_for_rule('earlier', timelines)} IS DISTINCT FROM {record_ref_for_rule('later', timelines)})",
        rebucketed=f"count_if({is_rebucketed})",
        moved=total("amount", where=is_rebucketed),
    )
    per_patch = get_patch_outcomes(versions).join(
        compared.groupBy("patch_id").agg(*impact_aggs), "patch_id", "left"
    )
    return per_patch.selectExpr(
        "patch_id",
        "outcome",
        "coalesce(rekeyed, 0) AS rekeyed_count",
        "coalesce(rebucketed, 0) AS rebucketed_count",
        f"{or_zero('moved')} AS rebucketed_amount",
    )


def key_template_trial(
    ledger: DataFrame,
    rules: DataFrame,
    template: str = ITEM_TEMPLATE,
    candidates: Sequence[str] = ITEM_TEMPLATE_CANDIDATES,
) -> DataFrame:
    """Evaluate how well the components currently keyed by ``template`` would reconcile under each candidate.

    Components are pre-aggregated by every column that any candidate uses, so only the aggregates are rekeyed.
    """
    template_rules = rules.filter(f"record_ref_template = {literal(template)}")
    template_rules = template_rules.selectExpr(
        "source_type", "rule_id AS matched_rule_id"
    )
    components = LookupTable(template_rules, template_rules.columns).join(
        ledger, "left_semi", spread_by=ROW_ID
    )
    tokens = {token for candidate in candidates for token in candidate.split("+")}
    preaggregated = compare_sides(
        components,
        [column for token, column in PLACEHOLDER_COLUMNS.items() if token in tokens],
    )

    trial_keys = f"posexplode(array({', '.join(map(fill_fixed_template, candidates))})) AS (place, trial_key)"
    results = with_match_status(
        preaggregated.selectExpr("*", trial_keys)
        .groupBy("place", "trial_key")
        .agg(*named(**SIDE_ROLLUPS))
    )
    count_aggs = {
        **{status: f"count_if(status = {literal(status)})" for status in STATUSES},
        "tied_keys": f"count_if({IS_RECONCILED} AND difference = 0)",
    }
    scores = results.groupBy("place").agg(
        *named(**count_aggs, absolute_gap=total("abs(difference)"))
    )
    all_candidates = ledger.sparkSession.sql(
        f"SELECT posexplode(array({literals(candidates)})) AS (place, candidate_template)"
    )
    return all_candidates.join(scores, "place", "left").selectExpr(
        "candidate_template",
        *aliased(
            **{name: f"coalesce({name}, 0)" for name in count_aggs},
            absolute_gap=or_zero("absolute_gap"),
        ),
    )


def _build_rule_timelines(versions: DataFrame) -> LookupTable:
    """Map each signature to its rule ``versions``, sorted by source line, and the patches that start or end them."""
    version = struct(
        "source_line",
        "rule_id",
        "patch_id AS since",
        "next_patch_id AS until",
        *RULE_OUTPUT_EXPRS,
    )
    timeline = struct(
        f"array_sort(collect_list({version})) AS versions",
        "array_union(collect_set(patch_id), collect_set(next_patch_id)) AS patch_ids",
    )
    return build_signature_lookup(
        with_match_keys(versions.filter("is_alive"))
        .groupBy("signature")
        .agg(*named(fit=timeline)),
        token_count="array_max(transform(fit.versions, v -> size(v.tokens)))",
    )


def _winning_version_expr(has_begun: str, has_ended: str) -> str:
    """Build SQL that picks a component's first active rule version at a point in time, best match first."""
    is_active = f"coalesce({has_begun}, true) AND NOT coalesce({has_ended}, false)"
    return f"coalesce({', '.join(f'get(filter({match_col}.versions, v -> {is_active}), 0)' for match_col in RULE_MATCH_COLUMNS)})"
