"""Connected components for graphs with string or long node IDs."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import named
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.scale.joins import LookupTable
from ledgerloom.scale.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Switch to single-task union-find once the contracted graph has at most this many edges.
DEFAULT_UNION_FIND_MAX_EDGES = 200_000

Node = str | int


def connected_components(
    edges: DataFrame,
    max_local_edges: int = DEFAULT_UNION_FIND_MAX_EDGES,
    level: int = 0,
) -> DataFrame:
    """Assign a ``label`` to each ``node`` of the edges ``a``-``b``. Nodes share a label only if they are connected.

    Each node is contracted into the node with the smallest hash among itself and its neighbours. Rehashing at
    each level shrinks the graph by a constant factor regardless of topology, so even a long chain needs only
    O(log n) levels (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    node_key, neighbour_key = (
        f"struct(xxhash64({name}, {level}) AS priority, {name} AS id)"
        for name in ("node", "neighbour")
    )
    parents = LookupTable(
        neighbours.groupBy("node").agg(
            *named(parent=f"min(least({node_key}, {neighbour_key})).id")
        ),
        ["node"],
    )

    with_src_parent = parents.join(
        edges.selectExpr("a AS node", "b"), "inner", spread_by=["b"]
    )
    with_both_parents = parents.join(
        with_src_parent.selectExpr("node AS a", "parent AS peer", "b AS node"),
        "inner",
        spread_by=["a"],
    )
    parent_edges = with_both_parents.filter("peer != parent").selectExpr(
        "least(peer, parent) AS a", "greatest(peer, parent) AS b"
    )
    contracted_edges = checkpoint(parent_edges.distinct())

    if contracted_edges.count() <= max_local_edges:
        schema = contracted_edges.toDF("node", "label").schema
        parent_labels = contracted_edges.repartition(1).mapInArrow(
            _label_by_union_find, schema
        )
    else:
        parent_labels = connected_components(
            contracted_edges, max_local_edges, level + 1
        )
    label_lookup = LookupTable(
        parent_labels.withColumnRenamed("node", "parent"), ["parent"]
    )
    return label_lookup.join(parents.table, "left", spread_by=["node"]).selectExpr(
        "node", "coalesce(label, parent) AS label"
    )


def _label_by_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[Node, Node] = {}

    def find_root(node: Node) -> Node:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            parents[find_root(a)] = find_root(b)
    if nodes := list(parents):
        yield pa.record_batch(
            {"node": nodes, "label": [find_root(node) for node in nodes]}
        )
