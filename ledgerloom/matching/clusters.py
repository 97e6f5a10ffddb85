"""Reconcile groups of orders linked by shipments or merchant orders.

Some charges are keyed by order on one side and by shipment on the other, so they have no common join key.
They do reconcile at the *cluster* level: the set of identifiers that ledger components link, directly or transitively.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.ledger import DIFFERENCE, ROUTED_SIDE_AMOUNTS, SIDE_AMOUNTS
from ledgerloom.functions.money import total
from ledgerloom.functions.sql import literal, named
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.scale.graphs import DEFAULT_UNION_FIND_MAX_EDGES, connected_components

# (ledger column, node id prefix, output count column) for each identifier type.
_IDENTIFIERS = (
    ("order_id", "order:", "order_count"),
    ("shipment_id", "shipment:", "shipment_count"),
    ("merchant_order_id", "merchant:", "merchant_order_count"),
)


def linked_order_clusters(
    ledger: DataFrame, finish_edges: int = DEFAULT_UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Return identifier counts and each side's routed total per cluster, keyed by the cluster's smallest identifier."""
    prefixed_ids = ", ".join(
        f"concat({literal(prefix)}, {column})" for column, prefix, _ in _IDENTIFIERS
    )
    edges = checkpoint(
        ledger.groupBy(*(column for column, _, _ in _IDENTIFIERS))
        .agg(*named(**{name: ROUTED_SIDE_AMOUNTS[name] for name in SIDE_AMOUNTS}))
        .selectExpr(
            f"coalesce({prefixed_ids}) AS anchor",
            f"explode(array({prefixed_ids})) AS node",
            *SIDE_AMOUNTS,
        )
        .filter("node IS NOT NULL")
    )
    # Attribute each ledger component's amounts to its first non-null identifier only, to avoid double counting.
    nodes = edges.groupBy("node").agg(
        *named(**{name: total(name, where="node = anchor") for name in SIDE_AMOUNTS})
    )
    labels = connected_components(
        edges.filter("node != anchor").selectExpr("anchor AS a", "node AS b"),
        finish_edges,
    )

    cluster_aggs = named(
        cluster_id="min(node)",
        **{
            count_column: f"count_if(startswith(node, {literal(prefix)}))"
            for _, prefix, count_column in _IDENTIFIERS
        },
        **{name: total(name) for name in SIDE_AMOUNTS},
    )
    clusters = (
        nodes.join(labels, "node", "left")
        .groupBy(*named(label="coalesce(label, node)"))
        .agg(*cluster_aggs)
    )
    return clusters.selectExpr("* EXCEPT (label)", f"{DIFFERENCE} AS difference")
