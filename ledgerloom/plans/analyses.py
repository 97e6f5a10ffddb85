"""Run analyses against a table store. Each reads only the columns it needs from the already classified ledger."""

from pyspark.sql import DataFrame

from ledgerloom.audits import (
    changes,
    feeds,
    open_items,
    periods,
    routing,
    rules,
    variances,
)
from ledgerloom.learning import buckets, crosswalk, reroutes
from ledgerloom.matching import clusters, scoring, second_pass, splits
from ledgerloom.operators import listing, reconcile, statement
from ledgerloom.plans.tables import BUCKET_TOTALS, FILES, LEDGER, LEDGER_RULES, RESULTS
from ledgerloom.sources.store import MissingTableError, Store

_LAYOUT = "layout"

# Maps each analysis to its input tables, in argument order. Only the layout comes from outside the store.
_INPUTS = {
    reconcile.reconcile_by_bucket: [LEDGER],
    statement.statement_by_settlement: [LEDGER, _LAYOUT],
    listing.bucket_pivot_listing: [LEDGER, LEDGER_RULES],
    feeds.source_profile: [LEDGER],
    feeds.settlement_coverage: [LEDGER],
    feeds.approx_source_cardinalities: [LEDGER],
    variances.amount_tie_out: [RESULTS],
    variances.approx_difference_quantiles: [RESULTS],
    variances.bucket_variance: [LEDGER],
    variances.component_drilldown: [LEDGER],
    variances.misbucketed_pairs: [LEDGER],
    variances.unrouted_gap_explainer: [LEDGER],
    variances.unpaired_amounts: [LEDGER, RESULTS],
    variances.top_variances_per_settlement: [LEDGER],
    variances.daily_settlement_gap: [LEDGER],
    variances.settlement_carryover: [LEDGER],
    open_items.unreconciled_breakdown: [LEDGER],
    open_items.unreconciled_causes: [LEDGER],
    open_items.counterpart_probe: [LEDGER],
    open_items.open_item_aging: [LEDGER],
    open_items.order_reconciliation: [LEDGER],
    open_items.statement_variance_bridge: [LEDGER, _LAYOUT],
    periods.settlement_rollforward: [LEDGER, FILES],
    second_pass.second_pass_matching: [LEDGER],
    splits.split_amount_matching: [LEDGER],
    scoring.score_leftover_matches: [LEDGER],
    clusters.linked_order_clusters: [LEDGER],
    routing.routing_coverage: [LEDGER],
    routing.unmatched_components: [LEDGER],
    routing.catch_all_leakage: [LEDGER],
    routing.double_counted_totals: [LEDGER],
    routing.layout_coverage: [BUCKET_TOTALS, LEDGER_RULES, _LAYOUT],
    rules.rule_usage: [LEDGER, LEDGER_RULES],
    rules.rule_defect_exposure: [LEDGER, LEDGER_RULES],
    rules.sibling_routing_outliers: [LEDGER, LEDGER_RULES],
    rules.one_sided_templates: [LEDGER, LEDGER_RULES],
    rules.incomplete_keys: [LEDGER, LEDGER_RULES],
    rules.dead_rule_near_misses: [LEDGER, LEDGER_RULES],
    changes.key_template_trial: [LEDGER, LEDGER_RULES],
    reroutes.suggest_reroutes: [LEDGER],
    buckets.suggest_buckets: [LEDGER],
    crosswalk.component_crosswalk_fit: [LEDGER],
}
ANALYSES = {analysis.__name__: analysis for analysis in _INPUTS}


def analyse(store: Store, name: str, layout: DataFrame | None = None) -> DataFrame:
    """Run one of the ``ANALYSES`` on a consistent store snapshot, using the rules its ledger was classified with."""
    analysis = ANALYSES[name]
    snapshot = store.snapshot()
    if layout is None and _LAYOUT in _INPUTS[analysis]:
        raise MissingTableError(f"{name} needs a statement layout")
    return analysis(
        *(
            layout if table == _LAYOUT else snapshot.read(table)
            for table in _INPUTS[analysis]
        )
    )
