"""Approximate nearest neighbour search by cosine similarity, using a permutation index (Amato and Savino,
"Approximate similarity search in metric spaces using inverted files", 2008).

Each vector is represented by an ordered list of its nearest pivots, and each pivot's posting list records the vector
with the pivot's rank in that list. The index is sharded by nearest pivot. A query probes the shards of its nearest
pivots, ranks their vectors by Spearman's footrule using the posting lists, and reranks the top candidates by exact
cosine similarity. Each shard is shuffled once regardless of the number of queries: its task keeps it in memory and
streams the queries through in batches.

The number of pivots to probe and the fraction to rerank depend on how clustered the vectors are. Both are calibrated
against brute-force search on the sample used to select the pivots. The index itself covers all rows.

Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or non-finite component.
Cosine similarity is undefined across dimensions, so each dimension has its own index. Within an index, rows are
deduplicated by id, keeping the lexicographically largest vector. Ties are broken by ascending id, other columns are
ignored, and empty input returns no rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, isnull, xxhash64

from ledgerloom.functions.sql import named
from ledgerloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from ledgerloom.llm.batches import Batches, binary_array, raw_bytes
from ledgerloom.llm.frames import stored

DEFAULT_PIVOTS = 512
DEFAULT_PREFIX = 64
DEFAULT_SAMPLE_SIZE = 4_096
DEFAULT_SHARD_SIZE = 4_096
# Target recall on the sample, applied separately to the probing and reranking steps.
DEFAULT_STEP_RECALL = 0.985

_CALIBRATION_QUERIES = 256
_CALIBRATION_NEIGHBOURS = 5
_MIN_RERANKED_PER_NEIGHBOUR = 8
_QUERIES_PER_BLOCK = 512
_ROWS_PER_BATCH = 1_024


def nearest_neighbours(
    vectors_df: DataFrame, queries_df: DataFrame, k: int
) -> DataFrame:
    """Build one index per distinct query dimension, run ``PermutationIndex.search`` on each and union the results."""
    dims = sorted(
        _filter_valid_vectors(queries_df)
        .selectExpr("collect_set(size(embedding))")
        .first()[0]
    ) or [0]
    indexes = (
        PermutationIndex.build(vectors_df.filter(f"size(embedding) = {dim}"))
        for dim in dims
    )
    return reduce(DataFrame.union, (index.search(queries_df, k) for index in indexes))


@dataclass(frozen=True)
class PermutationIndex:
    """Indexed ``entries``, unit-norm ``pivots``, each pivot's first and last shard, and calibrated search settings."""

    entries: DataFrame
    pivots: Broadcast
    pivot_shards: np.ndarray
    prefix: int
    visited_pivots: int
    reranked_share: float

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        pivots: int = DEFAULT_PIVOTS,
        prefix: int = DEFAULT_PREFIX,
        sample_size: int = DEFAULT_SAMPLE_SIZE,
        shard_size: int = DEFAULT_SHARD_SIZE,
        step_recall: float = DEFAULT_STEP_RECALL,
    ) -> "PermutationIndex":
        """Index (``vec_id``, ``embedding``) rows of the most common dimension by their ``prefix`` nearest pivots."""
        dim_counts_df = (
            _filter_valid_vectors(vectors_df)
            .groupBy(*named(length="size(embedding)"))
            .count()
        )
        dim, count = dim_counts_df.orderBy(desc("count"), "length").first() or (1, 0)
        valid_df = _prepare_vectors(vectors_df, dim)
        sample = (
            _sample_unit_vectors(valid_df, count, sample_size)
            if count
            else np.ones((1, 1), np.float32)
        )
        pivots_bc = vectors_df.sparkSession.sparkContext.broadcast(sample[:pivots])
        prefix = min(prefix, len(pivots_bc.value))

        schema = "vec_id bigint, embedding array<double>, first_pivot int, permutation binary"
        ranked_df = stored(
            valid_df.mapInArrow(
                partial(_compute_permutations, pivots=pivots_bc, prefix=prefix), schema
            )
        )
        sizes = np.zeros(len(pivots_bc.value), np.int64)
        for pivot, size in ranked_df.groupBy("first_pivot").count().collect():
            sizes[pivot] = size
        offsets = lengths_to_offsets(sizes)
        per_shard = max(
            1, math.ceil(offsets[-1] / max(1, math.ceil(offsets[-1] / shard_size)))
        )

        def assign_shard(first_pivots: pa.Array, ids: pa.Array) -> pa.Array:
            """Range-partition rows evenly by pivot offset plus id hash, so a skewed pivot spans multiple shards."""
            pivot_ids = first_pivots.to_numpy()
            return pa.array(
                (
                    offsets[pivot_ids]
                    + mix64(ids.to_numpy()).view(np.int64) % sizes[pivot_ids]
                )
                // per_shard
            )

        entries = ranked_df.withColumn(
            "shard", arrow_udf(assign_shard, "bigint")("first_pivot", "vec_id")
        )
        pivot_shards = (
            np.stack([offsets[:-1], np.maximum(offsets[1:] - 1, offsets[:-1])])
            // per_shard
        )
        return cls(
            entries,
            pivots_bc,
            pivot_shards,
            prefix,
            *_calibrate(sample, pivots_bc.value, prefix, step_recall),
        )

    def search(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Return the approximate top ``k`` neighbours of each query, excluding its own id.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine similarity).
        """
        valid_df = _prepare_vectors(queries_df, self.pivots.value.shape[1])
        route = partial(
            _route_queries,
            pivots=self.pivots,
            pivot_shards=self.pivot_shards,
            visited=self.visited_pivots,
        )
        probes_df = valid_df.mapInArrow(
            route, "vec_id bigint, embedding array<double>, shards array<bigint>"
        )
        probes_df = probes_df.selectExpr(
            "vec_id", "embedding", "explode(shards) AS shard"
        )
        union_df = self.entries.drop("first_pivot").unionByName(
            probes_df, allowMissingColumns=True
        )
        num_partitions = int(
            queries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sorted_df = union_df.repartition(num_partitions, "shard").sortWithinPartitions(
            "shard", isnull("permutation")
        )
        search = partial(
            _search_shards, pivots=self.pivots, share=self.reranked_share, k=k
        )
        candidates_df = sorted_df.mapInArrow(
            search, "query_id bigint, vec_id bigint, score double"
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return candidates_df.selectExpr(
            "query_id", rank_expr, "vec_id", "score"
        ).filter(f"rank <= {k}")


class InvertedFiles:
    """Posting lists mapping each pivot to the vectors whose prefix contains it, weighted by ``prefix - rank``."""

    def __init__(self, permutations: np.ndarray):
        self.size, self._prefix = permutations.shape
        order = np.argsort(permutations, axis=None, kind="stable")
        vector_rows, ranks = np.divmod(order, self._prefix)
        pivots = permutations.ravel()[order]
        weights = (self._prefix - ranks).astype(np.int32)
        self.postings = {
            pivots[start]: (
                vector_rows[start : start + length],
                weights[start : start + length],
            )
            for start, length in zip(*find_runs(pivots), strict=True)
        }

    def footrule(self, queries: "InvertedFiles") -> np.ndarray:
        """Return the query-by-vector Spearman footrule distances, ranking missing pivots just after the prefix.

        Distances are initialised to the value for disjoint prefixes, so only the postings of shared pivots are read.
        """
        distances = np.full(
            queries.size * self.size, self._prefix * (self._prefix + 1), np.int32
        )
        for pivot in queries.postings.keys() & self.postings.keys():
            (query_rows, query_weights), (vector_rows, weights) = (
                queries.postings[pivot],
                self.postings[pivot],
            )
            distances[
                (query_rows * self.size)[:, None] + vector_rows
            ] -= 2 * np.minimum(query_weights[:, None], weights)
        return distances.reshape(queries.size, self.size)


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    has_no_nulls = "array_size(array_compact(embedding)) = array_size(embedding)"
    return typed_df.filter(
        f"vec_id IS NOT NULL AND {max_abs} > 0 AND {max_abs} < double('inf') AND {has_no_nulls}"
    )


def _prepare_vectors(vectors_df: DataFrame, length: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors_df).filter(f"size(embedding) = {length}")
    return valid_df.groupBy("vec_id").agg(*named(embedding="max(embedding)"))


def _to_scaled_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Scale each embedding by a power of two, which preserves cosines exactly and prevents overflow when squaring."""
    values = pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _sample_unit_vectors(valid_df: DataFrame, count: int, size: int) -> np.ndarray:
    """Sample up to ``size`` distinct unit vectors deterministically by id hash."""
    candidates_df = (
        valid_df.filter(f"pmod(xxhash64(vec_id), {count}) < {2 * size}")
        if count > 2 * size
        else valid_df
    )
    rows = candidates_df.orderBy(xxhash64("vec_id")).limit(size).toArrow()
    vectors = _to_scaled_matrix(rows if len(rows) else valid_df.limit(size).toArrow())
    unit_vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    return unit_vectors[np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])]


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    return np.argsort(vectors.astype(np.float32) @ -pivots.T, axis=1)[:, :count].astype(
        np.int32
    )


def _calibrate(
    sample: np.ndarray, pivots: np.ndarray, prefix: int, recall: float
) -> tuple[int, float]:
    """Return the number of pivots to probe and the fraction to rerank that each achieve ``recall`` on the sample."""
    queries = np.arange(len(sample))[-_CALIBRATION_QUERIES:]
    neighbours = np.argsort(sample[queries] @ -sample.T, axis=1)[
        :, 1 : _CALIBRATION_NEIGHBOURS + 1
    ]
    if not neighbours.size:
        return len(pivots), 1.0
    permutations = _nearest_pivots(sample, pivots, len(pivots))
    probes = 1 + np.take_along_axis(
        np.argsort(permutations[queries], axis=1), permutations[neighbours, 0], axis=1
    )
    distances = InvertedFiles(permutations[:, :prefix]).footrule(
        InvertedFiles(permutations[queries, :prefix])
    )
    fractions = (
        distances[:, None, :]
        <= np.take_along_axis(distances, neighbours, axis=1)[:, :, None]
    ).mean(axis=2)
    return int(np.quantile(probes, recall, method="higher")), float(
        np.quantile(fractions, recall, method="higher")
    )


def _slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _compute_permutations(
    batches: Batches, pivots: Broadcast, prefix: int
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        nearest = _nearest_pivots(_to_scaled_matrix(batch), pivots.value, prefix)
        packed = binary_array(nearest, np.arange(len(batch) + 1))
        yield batch.append_column("first_pivot", pa.array(nearest[:, 0])).append_column(
            "permutation", packed
        )


def _route_queries(
    batches: Batches, pivots: Broadcast, pivot_shards: np.ndarray, visited: int
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        min_shards, max_shards = pivot_shards[
            :, _nearest_pivots(_to_scaled_matrix(batch), pivots.value, visited)
        ]
        shards = [
            np.unique(concat_ranges(lo, hi - lo + 1))
            for lo, hi in zip(min_shards, max_shards, strict=True)
        ]
        yield batch.append_column("shards", pa.array(shards, pa.list_(pa.int64())))


def _search_shards(
    batches: Batches, pivots: Broadcast, share: float, k: int
) -> Iterator[pa.RecordBatch]:
    """Search each shard. Rows must be sorted by shard, with index entries before queries (null ``permutation``)."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            group_keys = 2 * batch["shard"].to_numpy() + np.asarray(
                batch["permutation"].is_null()
            )
            for start, length in zip(*find_runs(group_keys), strict=True):
                for offset in range(start, start + length, _QUERIES_PER_BLOCK):
                    yield group_keys[start], batch[
                        offset : min(offset + _QUERIES_PER_BLOCK, start + length)
                    ]

    loaded_key, shard = None, None
    for group_key, group in groupby(iter_keyed_slices(), key=lambda item: item[0]):
        if group_key % 2 == 0:
            loaded_key, shard = group_key, _Shard(
                pa.Table.from_batches(rows for _, rows in group)
            )
        elif group_key - 1 == loaded_key:
            yield from (
                shard.search(queries, pivots.value, share, k) for _, queries in group
            )


class _Shard:
    """One shard's vectors and posting lists. Duplicate vectors are ranked once so they cannot displace candidates."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by("vec_id")
        vectors = _to_scaled_matrix(entries)
        _, unique_rows, groups = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), True, True
        )
        self._ids = entries["vec_id"].to_numpy()[np.argsort(groups, kind="stable")]
        self._copies = np.bincount(groups)
        self._starts = lengths_to_offsets(self._copies)
        self._vectors = vectors[unique_rows]
        self._norms = np.linalg.norm(self._vectors, axis=1)
        permutations = (
            raw_bytes(entries["permutation"].combine_chunks())[0]
            .view(np.int32)
            .reshape(len(entries), -1)
        )
        self._files = InvertedFiles(permutations[unique_rows])
        self._prefix = permutations.shape[1]

    def search(
        self, queries: pa.RecordBatch, pivots: np.ndarray, share: float, k: int
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` by cosine, reranking the ``share`` of vectors closest by footrule distance."""
        query_vectors = _to_scaled_matrix(queries)
        num_vectors = len(self._vectors)
        results = []
        distances = self._files.footrule(
            InvertedFiles(_nearest_pivots(query_vectors, pivots, self._prefix))
        )
        cutoff = min(
            max(math.ceil(share * num_vectors), _MIN_RERANKED_PER_NEIGHBOUR * k),
            num_vectors - 1,
        )
        for query_id, query, query_dists in zip(
            queries["vec_id"].to_numpy(), query_vectors, distances, strict=True
        ):
            candidates = np.flatnonzero(
                query_dists <= np.partition(query_dists, cutoff)[cutoff]
            )
            scores = (self._vectors[candidates] * query).sum(axis=1) / (
                self._norms[candidates] * np.linalg.norm(query)
            )
            id_counts = np.minimum(self._copies[candidates], k + 1)
            ids = self._ids[concat_ranges(self._starts[candidates], id_counts)]
            scores = scores[segment_ids(id_counts)]
            top_k = np.lexsort((ids, -scores))[: k + 1]
            top_k = top_k[ids[top_k] != query_id][:k]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
        return pa.record_batch(
            list(map(np.concatenate, zip(*results, strict=True))),
            ["query_id", "vec_id", "score"],
        )
