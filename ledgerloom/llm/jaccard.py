"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning (Rong et al., "Fast and scalable
distributed set similarity joins for big data analytics", 2017).

The global shingle order is partitioned into *fragments*, which split each document's set into *segments*. The overlap
of a pair is computed per fragment and then summed. Prefix and positional filters prune the candidate pairs without
introducing false negatives.

A document's set contains its distinct shingles of ``width`` words, or the whole text as one shingle if it is shorter.
Two documents are *linked* if their intersection is at least ``percent`` of their union (inclusive). A null or blank
text has an empty set and is never linked, even to another empty set. Repeated rows are treated as exact duplicates,
texts are never truncated, and empty input produces empty output.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import aliased, named
from ledgerloom.llm.frames import MaterializeFn, KeyedDocuments, stored, working_tables
from ledgerloom.llm.shingles import build_shingle_tokens
from ledgerloom.scale.graphs import connected_components
from ledgerloom.scale.joins import LookupTable, salted_join

DEFAULT_SHINGLE_WIDTH = 5
DEFAULT_THRESHOLD_PERCENT = 80

_FRAGMENTS = 8


class SimilarPairs(NamedTuple):
    """Join result: ``links`` between distinct sets, and ``copies`` mapping duplicate sets to their representative document."""

    links: DataFrame
    copies: DataFrame


def near_duplicate_groups(
    documents: DataFrame,
    width: int = DEFAULT_SHINGLE_WIDTH,
    percent: int = DEFAULT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each document.

    Each connected component of the similarity graph is identified by its smallest id (null only if all its ids are null).
    """
    clusters = _cluster_documents(KeyedDocuments(documents), width, percent)
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def near_duplicate_links(
    documents: DataFrame,
    width: int = DEFAULT_SHINGLE_WIDTH,
    percent: int = DEFAULT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return the columns of ``near_duplicate_groups`` plus ``n_links``, the number of other rows each row is linked to.

    This requires the full similarity join, which is quadratic in the number of distinct sets in a near-duplicate cluster.
    """
    with working_tables(documents.sparkSession) as materialize:
        fragment_join = _FragmentJoin(
            KeyedDocuments(documents), width, percent, materialize
        )
        links = materialize(fragment_join.all_links().select("a", "b"))
        link_counts = materialize(_count_links(links, fragment_join.copies))
        with_counts = _assign_components(fragment_join, links, materialize).join(
            link_counts, "key", "left"
        )
        return stored(
            with_counts.selectExpr(
                "* EXCEPT (key, first_key, n_links)", "coalesce(n_links, 0) AS n_links"
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = DEFAULT_SHINGLE_WIDTH,
    percent: int = DEFAULT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Deduplicate the documents, keeping the row with the smallest id in each connected component."""
    keyed_docs = KeyedDocuments(documents)
    return keyed_docs.join(
        _cluster_documents(keyed_docs, width, percent)
        .filter("key != first_key")
        .select("key"),
        "left_anti",
    )


def find_similar_pairs(
    documents: DataFrame,
    width: int = DEFAULT_SHINGLE_WIDTH,
    percent: int = DEFAULT_THRESHOLD_PERCENT,
) -> SimilarPairs:
    """Return all links as ``doc_id``, ``other_id``, ``overlap`` and ``jaccard``, with identical sets deduplicated.

    Identical sets are represented by their first document, which ``copies`` lists as the ``other_id`` of the rest. A
    near-duplicate cluster has a quadratic number of links; ``near_duplicate_groups`` avoids enumerating them.
    """
    keyed_docs = KeyedDocuments(documents)
    with working_tables(documents.sparkSession) as materialize:
        fragment_join = _FragmentJoin(keyed_docs, width, percent, materialize)
        links = stored(fragment_join.all_links())
        duplicates = stored(fragment_join.copies)

    def with_doc_ids(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(keyed_docs.texts.selectExpr("key AS b", "doc_id"), "b")
        pairs = pairs.join(
            keyed_docs.texts.selectExpr("key AS a", "doc_id AS other_id"), "a"
        )
        return pairs.selectExpr(
            "doc_id", "other_id", "* EXCEPT (doc_id, other_id, a, b)"
        )

    return SimilarPairs(with_doc_ids(links), with_doc_ids(duplicates))


def _cluster_documents(
    keyed_docs: KeyedDocuments, width: int, percent: int
) -> DataFrame:
    """Build initial clusters from star links in linear work, then merge them by checking only cross-cluster pairs."""
    with working_tables(keyed_docs.texts.sparkSession) as materialize:
        fragment_join = _FragmentJoin(keyed_docs, width, percent, materialize)
        star_links = materialize(
            fragment_join.links(fragment_join.star_pairs()).select("a", "b")
        )
        with_components = fragment_join.prefixes.join(
            connected_components(star_links).withColumnRenamed("node", "key"),
            "key",
            "left",
        )
        labelled_prefixes = materialize(
            with_components.selectExpr(
                "* EXCEPT (label)", "coalesce(label, key) AS label"
            )
        )
        cross_cluster_links = materialize(
            fragment_join.links(fragment_join.pairs_across(labelled_prefixes)).select(
                "a", "b"
            )
        )
        return stored(
            _assign_components(
                fragment_join, star_links.union(cross_cluster_links), materialize
            )
        )


def _assign_components(
    fragment_join: "_FragmentJoin", links: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    labels = connected_components(links.union(fragment_join.copies)).withColumnRenamed(
        "node", "key"
    )
    members = materialize(fragment_join.sizes.join(labels, "key", "left"))
    agg_exprs = named(first_key="min(key)", first_id="min(doc_id)", members="count(*)")
    components = LookupTable(
        members.filter("label IS NOT NULL").groupBy("label").agg(*agg_exprs), ["label"]
    )
    return components.join(members, "left", spread_by=["key"]).selectExpr(
        "key",
        "first_key",
        "doc_id",
        "size AS n_shingles",
        "coalesce(first_id, doc_id) AS component_id",
        "coalesce(members, 1) AS component_size",
    )


def _count_links(links: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Count each row's links: the other rows with an identical set, plus all rows of every set linked to its own."""
    duplicate_counts = LookupTable(
        duplicates.groupBy("a").agg(*named(n_links="count(*)")), ["a"]
    )
    directed_links = duplicate_counts.join(
        links.union(links.select("b", "a")), "left", spread_by=["b"]
    )
    partial_counts = directed_links.selectExpr(
        "b AS a", "1 + coalesce(n_links, 0) AS n_links"
    ).union(duplicate_counts.table)
    counts_by_set = LookupTable(
        partial_counts.groupBy("a").agg(*named(n_links="sum(n_links)")), ["a"]
    )
    counts_for_duplicates = counts_by_set.join(
        duplicates, "inner", spread_by=["b"]
    ).selectExpr("b AS key", "n_links")
    return counts_for_duplicates.union(counts_by_set.table)


class _FragmentJoin:
    """Prefixes and segments of the distinct sets that have enough shared tokens to reach the similarity threshold.

    A prefix row has a ``token``, the set's ``key`` and ``size``, and ``rest``, the suffix length from that token on.
    In a pair, ``a`` is the indexed side. Prefix joins are salted to handle skew from very common tokens.
    """

    def __init__(
        self,
        keyed_docs: KeyedDocuments,
        width: int,
        percent: int,
        materialize: MaterializeFn,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")
        self._percent, self._keep = percent, materialize
        is_candidate = f"size > 0 AND 100L * size(tokens) >= {percent} * size"
        digest_expr = "IF(size(tokens) = size, struct(xxhash64(tokens) AS low, xxhash64(1, tokens) AS high), NULL)"
        columns = aliased(
            digest=digest_expr, tokens=f"IF({is_candidate}, tokens, NULL)"
        )
        token_sets = materialize(
            build_shingle_tokens(keyed_docs.texts, width, materialize).selectExpr(
                "key", "size", *columns
            )
        )
        self.sizes = keyed_docs.texts.select("key", "doc_id").join(
            token_sets.select("key", "size"), "key"
        )
        token_sets = token_sets.filter("tokens IS NOT NULL")

        digests = token_sets.filter("digest IS NOT NULL").select("key", "digest")
        representatives = LookupTable(
            digests.groupBy("digest").agg(*named(a="min(key)")), ["digest"]
        )
        self.copies = materialize(
            representatives.join(digests, "inner", ["key"])
            .filter("key != a")
            .selectExpr("a", "key AS b")
        )
        token_sets = materialize(
            token_sets.drop("digest").join(
                self.copies.selectExpr("b AS key"), "key", "left_anti"
            )
        )

        prefix_expr = (
            f"slice(tokens, 1, int(size(tokens) - ({percent} * size + 99) DIV 100 + 1))"
        )
        prefix_tokens = token_sets.selectExpr(
            "key",
            "size",
            "size(tokens) AS shared",
            f"posexplode({prefix_expr}) AS (place, token)",
        )
        self.prefixes = prefix_tokens.selectExpr(
            "token", "key", "size", "shared - place AS rest"
        )
        self._segments = LookupTable(_segments(token_sets), ["key"])

    def star_pairs(self) -> DataFrame:
        """Pair each set with the star centre of each of its prefix tokens: the set in which that token appears earliest."""
        centre_expr = "min(struct(size - rest AS before, key, size))"
        centres = (
            self._indexed(self.prefixes)
            .groupBy("token")
            .agg(*named(centre=centre_expr))
        )
        columns = (
            "token",
            "centre.key AS a",
            "centre.size AS size_a",
            "centre.size - centre.before AS rest_a",
        )
        joined = salted_join(
            self.prefixes,
            self._keep(centres.selectExpr(*columns)),
            ["token"],
            "inner",
            ["key"],
        )
        return self._promising(joined.filter("a != key"))

    def pairs_across(self, prefixes: DataFrame) -> DataFrame:
        """Return all candidate pairs that differ in ``label``. Pairs within the same cluster are never generated."""
        side_a_columns = aliased(a="key", size_a="size", rest_a="rest", label_a="label")
        indexed_prefixes = self._indexed(prefixes).selectExpr("token", *side_a_columns)
        bound_exprs = named(size_a="min(size_a)", rest_a="max(rest_a)")
        cluster_bounds = self._keep(
            indexed_prefixes.groupBy("token", "label_a").agg(*bound_exprs)
        )
        probe_filter = f"label != label_a AND size_a <= size AND {self._suffices('least(rest, rest_a)', 'size + size_a')}"
        probes = (
            salted_join(prefixes, cluster_bounds, ["token"], "inner", ["key"])
            .filter(probe_filter)
            .drop("size_a", "rest_a")
        )
        joined = salted_join(
            indexed_prefixes, self._keep(probes), ["token", "label_a"], "inner", ["a"]
        )
        return self._promising(
            joined.filter("size_a < size OR size_a = size AND a < key")
        )

    def all_links(self) -> DataFrame:
        """Return every link between two distinct sets exactly once."""
        return self.links(
            self.pairs_across(self.prefixes.selectExpr("*", "key AS label"))
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs by summing their per-fragment overlaps, and return those that meet the threshold."""
        segments_a = self._segments.join(
            pairs.withColumnRenamed("a", "key"), "inner", spread_by=["b"]
        )
        segments_b = self._segments.table.selectExpr(
            "key AS b", "fragment", "segment AS segment_b"
        )
        partial_overlaps = segments_a.join(segments_b, ["b", "fragment"]).selectExpr(
            "key AS a",
            "b",
            "sizes",
            "size(array_intersect(segment, segment_b)) AS part",
        )
        overlaps = partial_overlaps.groupBy("a", "b", "sizes").agg(
            *named(overlap="sum(part)")
        )
        verified_pairs = overlaps.filter(self._suffices("overlap", "sizes"))
        return verified_pairs.selectExpr(
            "a", "b", "overlap", "overlap / (sizes - overlap) AS jaccard"
        )

    def _suffices(self, overlap_expr: str, total_size_expr: str) -> str:
        return f"{100 + self._percent}L * {overlap_expr} >= {self._percent} * ({total_size_expr})"

    def _indexed(self, prefixes: DataFrame) -> DataFrame:
        """Return the shorter indexing prefix, which must contain a set's first common token with any match at least as large."""
        return prefixes.filter(self._suffices("rest", "2 * size"))

    def _promising(self, joined: DataFrame) -> DataFrame:
        """Apply the positional filter: at the first token two sets share, the smaller ``rest`` bounds their overlap."""
        candidates = joined.filter(
            self._suffices("least(rest, rest_a)", "size + size_a")
        )
        return self._keep(
            candidates.selectExpr("a", "key AS b", "size + size_a AS sizes").distinct()
        )


def _segments(token_sets: DataFrame) -> DataFrame:
    """Split each set into its non-empty segments, using pivots that roughly balance the token count across fragments."""
    sample_token_expr = "tokens[int(pmod(xxhash64(key), size(tokens)))]"
    quantiles = ", ".join(str(i / _FRAGMENTS) for i in range(1, _FRAGMENTS))
    pivots = (
        token_sets.selectExpr(
            f"percentile_approx({sample_token_expr}, array({quantiles}), 100)"
        ).first()[0]
        or []
    )
    offset_exprs = ", ".join(
        [
            "0",
            *(f"size(filter(tokens, token -> token < {pivot}))" for pivot in pivots),
            "size(tokens)",
        ]
    )
    segments_expr = f"transform(sequence(0, {len(pivots)}), i -> slice(tokens, cuts[i] + 1, cuts[i + 1] - cuts[i]))"
    with_offsets = token_sets.selectExpr(
        "key", "tokens", f"array({offset_exprs}) AS cuts"
    )
    return with_offsets.selectExpr(
        "key", f"posexplode({segments_expr}) AS (fragment, segment)"
    ).filter("size(segment) > 0")
