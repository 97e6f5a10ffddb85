"""Test the permutation index against brute-force nearest neighbour search."""

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.permutation_index import (
    InvertedFiles,
    PermutationIndex,
    nearest_neighbours,
)
from tests.llm.samples import table


def create_embeddings_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def recall(results, matrix, query_stride):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert all(
        row.score
        == pytest.approx(
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id], abs=1e-12
        )
        for row in results
    )
    true_neighbours = np.argsort(
        unit_vectors[::query_stride] @ -unit_vectors.T, axis=1
    )[:, 1:6]
    assert len(results) == true_neighbours.size
    return (
        sum(
            row.vec_id in true_neighbours[row.query_id // query_stride]
            for row in results
        )
        / true_neighbours.size
    )


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(1)
    permutations = np.array([rng.permutation(12) for _ in range(9)])
    ranks = np.minimum(np.argsort(permutations, axis=1), 5)
    distances = InvertedFiles(permutations[:, :5]).footrule(
        InvertedFiles(permutations[:3, :5])
    )
    assert (distances == np.abs(ranks[:3, None] - ranks).sum(axis=2)).all()


def test_recall_on_sample_vectors(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    matrix = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall(queries.nearest_neighbours(spark, data_dir).collect(), matrix, 50) >= 0.9
    )


def test_search_probes_few_shards_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(30, 24))[rng.integers(30, size=3_000)] + rng.normal(
        0, 0.3, (3_000, 24)
    )
    df = create_embeddings_df(spark, list(enumerate(matrix.tolist())))
    index = PermutationIndex.build(
        df, pivots=128, prefix=16, sample_size=1_000, shard_size=60
    )
    assert index.visited_pivots <= 32 and index.reranked_share < 0.1
    assert (
        recall(index.search(df.filter("vec_id % 25 = 0"), 5).collect(), matrix, 25)
        >= 0.9
    )


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    duplicates = [(n, [1.0, 0.0]) for n in range(99, 20, -1)]
    large_norm = (10, [2.0**900, 0.0])
    orthogonal = (11, [0.0, 1.0])
    df = create_embeddings_df(
        spark,
        [
            *enumerate(invalid_vectors),
            (None, [1.0, 0.0]),
            *duplicates,
            duplicates[-1],
            large_norm,
            orthogonal,
        ],
    )
    actual = (
        PermutationIndex.build(df, shard_size=30)
        .search(df.filter("vec_id <= 21"), 2)
        .collect()
    )
    expected = [
        (10, 1, 21, 1),
        (10, 2, 22, 1),
        (11, 1, 10, 0),
        (11, 2, 21, 0),
        (21, 1, 10, 1),
        (21, 2, 22, 1),
    ]
    assert sorted(map(tuple, actual)) == expected


def test_only_matches_vectors_of_same_dimension(spark):
    df = create_embeddings_df(
        spark, list(enumerate([[1, 0], [1, 1], [1, 2], [1, 0, 0], [0, 0, 2], [5]]))
    )
    actual = nearest_neighbours(df, df, 1).select("query_id", "vec_id").collect()
    assert dict(actual) == {0: 1, 1: 2, 2: 1, 3: 4, 4: 3}
    assert nearest_neighbours(df, create_embeddings_df(spark, []), 1).collect() == []


@pytest.mark.parametrize("count", [0, 1, 3])
def test_small_table_returns_all_candidates(spark, count):
    df = create_embeddings_df(spark, [(n, [1.0, n]) for n in range(count)])
    assert PermutationIndex.build(df).search(df, 5).count() == count * (count - 1)
