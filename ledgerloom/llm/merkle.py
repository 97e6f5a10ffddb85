"""A Merkle manifest of a dataset: one root digest, and for every document a proof that it is under that root.

A document's *leaf* is the SHA-256 of its fields, each written as ``-`` if null and else as its size in bytes, a colon
and its text. The leaves of one group, ordered by id, form a binary tree: two neighbours become the digest of their
hex digests, and a last node without a neighbour the digest of its own. The roots of the groups (*subroots*), null
first and then by their bytes, form the top tree in the same way.

Proofs come from pointer jumping (Wyllie, "The complexity of parallel computations", 1979). Every node holds the
*segment* of siblings between itself and an ancestor. Joining the nodes to themselves on that ancestor concatenates
two segments and doubles the distance, so a trillion documents take six joins. It is all SQL, and a group may be of
any size.

A null field differs from an empty one, and a null group is a group. Rows with equal or null ids are ordered by their
leaves, null ids first, and repeated rows are leaves of their own. Texts count in full whatever their length, other
columns are ignored, and no documents give no rows.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import (
    aliased,
    pushdown_barrier,
    identifier,
    literal,
    named,
    struct,
)
from ledgerloom.llm.frames import MaterializeFn, stored, working_tables
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.scale.joins import LookupTable
from ledgerloom.scale.ordering import with_global_row_number

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DEFAULT_GROUP = "lang"

# One shuffle gathers the 256 nodes below so many levels.
_LEVELS_PER_SHUFFLE = 8
# A node's id ends in its level, and in the top tree in its level plus this.
_MAX_HEIGHT = 64
# Up to this distance at most 16 nodes point at one ancestor, so a plain join cannot be skewed.
_MAX_UNSKEWED_DISTANCE = 4
_DIGEST_BYTES = 32


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Per document: ``doc_id``, its ``position`` from 1, ``leaf``, ``subroot``, ``root`` and its proof.

    The proof is ``siblings``, their raw digests from the leaf upwards, and ``sides``, a character per level: the
    sibling is on the ``L`` or on the ``R``, or ``-`` if there is none.
    """
    # Tagged like this, the null group sorts first and can be joined on.
    tagged = f"coalesce('+' || string({identifier(group)}), '')"
    hashed = documents.selectExpr(
        *aliased(doc_id="bigint(doc_id)", digest=leaf_digest(fields), tag=tagged)
    )
    with working_tables(documents.sparkSession) as keep:
        ordered = with_global_row_number(
            keep(hashed), ["tag", "doc_id", "digest"], "position"
        )
        groups = LookupTable(
            ordered.groupBy("tag").agg(*named(tree="min(position)", width="count(*)")),
            ["tag"],
        )
        leaves = groups.join(ordered, "inner", spread_by=["position"]).selectExpr(
            "*", "position - tree AS place"
        )
        lower = _build_forest(leaves, keep)

        subroots = with_global_row_number(keep(lower.roots), ["tree"], "number")
        subroots = LookupTable(
            subroots.withColumnRenamed("digest", "subroot"), ["tree"], count="count(*)"
        )
        top = aliased(
            tree="1L",
            width=f"{subroots.measures['count']}L",
            place="number - 1",
            digest="subroot",
        )
        upper = _build_forest(subroots.table.selectExpr(*top), keep)
        root = upper.roots.selectExpr("coalesce(max(digest), '')").first()[0]

        in_groups = subroots.join(lower.nodes, "inner", spread_by=["place"])
        pointers = _build_parent_pointers(
            in_groups, 0, above_root=_node_id("number", _MAX_HEIGHT)
        )
        pointers = keep(
            pointers.union(
                _build_parent_pointers(upper.nodes, _MAX_HEIGHT, above_root="NULL")
            )
        )
        proofs = _jump_to_root(pointers, lower.height + upper.height + 2, keep)
        entries = (
            subroots.join(leaves, "inner", spread_by=["position"])
            .hint("merge")
            .join(proofs, "position")
        )
        columns = aliased(leaf="digest", subroot="subroot", root=literal(root))
        return stored(
            entries.selectExpr("doc_id", "position", *columns, "sides", "siblings")
        )


def verify(
    documents: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    root: str | None = None,
) -> DataFrame:
    """The manifest's rows with the ``folded_root`` of their document as it is now, and whether that is ``verified``.

    The fold must give the trusted ``root``, by default the manifest's own. The ``finding`` is 'intact', 'changed',
    'missing' or 'bad_proof'; documents that the manifest lacks come as further rows, 'added'. An entry whose leaf is
    gone is folded from the smallest unlisted leaf with its id. A proof shows membership, so copies count as one.
    """
    found = documents.selectExpr(
        *aliased(doc_id="bigint(doc_id)", leaf=leaf_digest(fields), is_listed="false")
    )
    both = found.union(manifest.selectExpr("doc_id", "leaf", "true")).groupBy(
        "doc_id", "leaf"
    )
    sides = both.agg(
        *named(is_listed="bool_or(is_listed)", is_found="NOT bool_and(is_listed)")
    )
    # Only the differences go back to the manifest, so its proofs are not shuffled while those are few.
    differing = checkpoint(
        sides.filter("is_listed != is_found").selectExpr(
            "*", "coalesce(string(doc_id), '') AS id"
        )
    )
    strangers = differing.filter("is_found").selectExpr(
        "id", "doc_id", "leaf AS found_leaf"
    )
    stand_ins = LookupTable(
        strangers.groupBy("id").agg(*named(found_leaf="min(found_leaf)")), ["id"]
    )
    gone = stand_ins.join(differing.filter("is_listed"), "left", spread_by=["leaf"])
    gone = LookupTable(
        gone.selectExpr("leaf", "found_leaf", "true AS is_gone"), ["leaf"]
    )

    folded_root = f"{pushdown_barrier(root_from_proof('IF(is_gone, found_leaf, leaf)'))} AS folded_root"
    folded = gone.join(manifest, "left", spread_by=["position"]).selectExpr(
        "*", folded_root
    )
    verified = f"coalesce(folded_root = {literal(root) if root else 'root'}, false)"
    finding = f"""CASE
        WHEN is_gone THEN IF(found_leaf IS NULL, 'missing', 'changed') WHEN {verified} THEN 'intact' ELSE 'bad_proof'
    END"""
    verdict = aliased(verified=verified, finding=finding)
    listed = folded.selectExpr(
        *map(identifier, manifest.columns), "folded_root", *verdict
    )
    added = strangers.join(
        gone.table.select("found_leaf").distinct(), "found_leaf", "left_anti"
    )
    added = added.selectExpr("doc_id", *aliased(verified="false", finding="'added'"))
    return listed.unionByName(added, allowMissingColumns=True)


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> str:
    """A row's leaf. The sizes keep one field from passing for part of the next."""
    texts = (f"string({identifier(name)})" for name in fields)
    written = (
        f"coalesce(concat(octet_length({text}), ':', {text}), '-')" for text in texts
    )
    return _digest(*written)


def root_from_proof(leaf: str) -> str:
    """The root that a leaf gives with the ``sides`` and ``siblings`` of a proof; null for a null leaf."""
    sibling = f"lower(hex(substr(siblings, step.used + 1, {_DIGEST_BYTES})))"
    parent = _digest(
        f"IF(side = 'L', {sibling}, '')", "step.node", f"IF(side = 'R', {sibling}, '')"
    )
    start = struct(f"{leaf} AS node", "0 AS used")
    climb = struct(
        f"{parent} AS node", f"step.used + IF(side = '-', 0, {_DIGEST_BYTES}) AS used"
    )
    return f"aggregate(array_remove(split(sides, ''), ''), {start}, (step, side) -> {climb}).node"


class _MerkleForest(NamedTuple):
    """All ``nodes`` of some trees, the ``roots`` among them, and the ``height`` of the tallest.

    A ``tree`` is known by the position of its first leaf. A node has a ``place`` among the ``width`` nodes of its
    ``level``, and the digest of its ``sibling``.
    """

    nodes: DataFrame
    roots: DataFrame
    height: int


def _build_forest(leaves: DataFrame, keep: MaterializeFn) -> _MerkleForest:
    """Hash upwards until every tree has one node left. Each shuffle makes several levels."""
    height = (leaves.selectExpr("coalesce(max(width), 1)").first()[0] - 1).bit_length()
    tiers, lowest = [], leaves
    for level in range(0, height + 1, _LEVELS_PER_SHUFFLE):
        tier = keep(_build_tier(lowest, level))
        tiers.append(tier.filter(f"level < {level + _LEVELS_PER_SHUFFLE}"))
        lowest = tier.filter(f"level = {level + _LEVELS_PER_SHUFFLE}")
    nodes = reduce(DataFrame.union, tiers)
    return _MerkleForest(
        nodes, nodes.filter("width = 1").select("tree", "digest"), height
    )


def _build_tier(lowest: DataFrame, level: int) -> DataFrame:
    """The given nodes of one level and those of the next few above. A tree ends with its first level of one node.

    Only roots and the nodes that the next tier starts from keep their own ``digest``.
    """
    runs = lowest.groupBy(
        "tree", "width", *named(run=f"shiftright(place, {_LEVELS_PER_SHUFFLE})")
    )
    runs = runs.agg(
        *named(digests="sort_array(collect_list(struct(place, digest))).digest")
    )
    pair = _digest("rows[up][n]", "coalesce(get(rows[up], n + 1), '')")
    above = f"array_append(rows, transform(sequence(0, size(rows[up]) - 1, 2), n -> {pair}))"
    grown = f"(rows, up) -> IF(width > shiftleft(1, up), {above}, rows)"
    rows = f"aggregate(sequence(0, {_LEVELS_PER_SHUFFLE - 1}), array(digests), {grown})"
    levels = runs.selectExpr("tree", "width", "run", f"posexplode({rows}) AS (up, row)")
    nodes = (
        "transform(row, (digest, n) -> struct(n, digest, get(row, n ^ 1) AS sibling))"
    )
    columns = aliased(
        level=f"{level} + up",
        width="shiftright(width - 1, up) + 1",
        place=f"shiftleft(run, {_LEVELS_PER_SHUFFLE} - up) + n",
        digest=f"IF(up = {_LEVELS_PER_SHUFFLE} OR width <= shiftleft(1, up), digest, NULL)",
        sibling="unhex(sibling)",
    )
    return levels.selectExpr("* EXCEPT (row)", f"inline({nodes})").selectExpr(
        "tree", *columns
    )


def _build_parent_pointers(
    nodes: DataFrame, first_level: int, above_root: str
) -> DataFrame:
    """Each node with its parent as its ``ancestor``, and the segment of proof between the two."""
    level = f"{first_level} + level"
    parent = _node_id(
        "tree + shiftleft(shiftright(place, 1), level + 1)", f"{level} + 1"
    )
    return nodes.selectExpr(
        *aliased(
            id=_node_id("tree + shiftleft(place, level)", level),
            ancestor=f"IF(width = 1, {above_root}, {parent})",
            sides="CASE WHEN width = 1 THEN '' WHEN sibling IS NULL THEN '-' WHEN place % 2 = 1 THEN 'L' ELSE 'R' END",
            siblings="coalesce(sibling, X'')",
        )
    )


def _node_id(first_leaf: str, level: str | int) -> str:
    return f"({first_leaf}) * {2 * _MAX_HEIGHT} + {level}"


def _jump_to_root(pointers: DataFrame, hops: int, keep: MaterializeFn) -> DataFrame:
    """The whole proof of each leaf's ``position``, which lies at most so many hops below the end of all pointers.

    Once the pointers span a distance, only nodes at multiples of it are ever reached, and the others drop out.
    Groups differ in height, so that is not known of the top tree's nodes.
    """
    level, distance = f"id % {2 * _MAX_HEIGHT}", 1
    leaves, inner = pointers.filter(f"{level} = 0"), pointers.filter(f"{level} > 0")
    while distance < hops:
        reached = inner.selectExpr(
            "id AS ancestor",
            "ancestor AS next",
            "sides AS more_sides",
            "siblings AS more",
        )
        crowded = (
            LookupTable(reached, ["ancestor"])
            if distance > _MAX_UNSKEWED_DISTANCE
            else None
        )
        distance *= 2
        leaves, inner = (
            (
                crowded.join(nodes, "left", ["id"])
                if crowded
                else nodes.join(reached.hint("merge"), "ancestor", "left")
            )
            for nodes in (
                leaves,
                inner.filter(f"{level} % {distance} = 0 OR {level} >= {_MAX_HEIGHT}"),
            )
        )
        leaves = _extend_pointers(leaves)
        inner = keep(_extend_pointers(inner)) if distance < hops else None
    return leaves.selectExpr(
        f"id DIV {2 * _MAX_HEIGHT} AS position", "sides", "siblings"
    )


def _extend_pointers(joined: DataFrame) -> DataFrame:
    segment = aliased(
        sides="concat(sides, coalesce(more_sides, ''))",
        siblings="concat(siblings, coalesce(more, X''))",
    )
    return joined.selectExpr("id", "next AS ancestor", *segment)


def _digest(*texts: str) -> str:
    return f"sha2(concat({', '.join(texts)}), 256)"
