"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from ledgerloom.llm import jaccard, queries, shingles
from tests.llm.samples import documents, preserves_extra_columns, prose, words


def shingle_set(text, width=5):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def meets_jaccard_threshold(a, b, percent=80):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def components(rows):
    shingle_sets = [shingle_set(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if groups[i] is not groups[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j]
        ):
            groups[i] |= groups[j]
            for index in groups[j]:
                groups[index] = groups[i]
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], len(doc_set), min_id, len(group))
        for row, doc_set, min_id, group in zip(rows, shingle_sets, min_ids, groups)
    ]


def generate_near_duplicates(rng, num_clusters, num_variants):
    """Generate clusters in which each variant edits an earlier text, forming chains of pairs near the threshold."""
    texts = []
    for _ in range(num_clusters):
        cluster = [words(rng, rng.randint(20, 90))]
        for _ in range(num_variants):
            variant = list(rng.choice(cluster))
            position = rng.randrange(len(variant))
            variant[position : position + rng.randint(0, 2)] = words(
                rng, rng.randint(0, 2), "x y"
            )
            cluster.append(variant)
        texts += map(" ".join, cluster)
    return texts


def test_shingling_normalizes_only_ascii_case_and_whitespace():
    texts = [
        None,
        "",
        " \t\n",
        "a",
        "A  b\x0bc",
        "a b c d e",
        "a " * 9,
        "É é É é É é",
        "a\u00a0b c\x1cd e f g h",
    ]
    row_indices, _ = shingles.compute_shingle_sets(pa.array(texts), 5)
    assert Counter(row_indices.tolist()) == Counter(
        {i: len(shingle_set(text)) for i, text in enumerate(texts)}
    )


def test_groups_match_brute_force(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(shingles, "_SAMPLE_STEP", 2)
    monkeypatch.setattr(shingles, "_POSTINGS_PER_BUCKET", 20_000)
    rng = random.Random(1)
    base = words(rng, 14)
    long_doc = words(rng, 30_000)
    boilerplate = prose(rng, 30)
    at_threshold = [" ".join(base), " ".join(base[:12]), " ".join(base[3:])]
    edge_cases = [
        None,
        None,
        "",
        " ",
        "one two",
        "ONE\ttwo",
        "one two three",
        " ".join(long_doc),
        " ".join(long_doc[4_000:]),
    ]
    with_boilerplate = [
        f"{boilerplate} {prose(rng, rng.randint(0, 9))}" for _ in range(40)
    ]
    texts = (
        at_threshold
        + edge_cases
        + with_boilerplate
        + generate_near_duplicates(rng, 8, 25)
    )
    rows = list(zip(rng.sample(range(-50, 900), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], "another text under the same id"),
        (None, texts[-1]),
        (None, "no id at all"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.near_duplicates(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, result)) == Counter(components(rows))


def test_thousands_of_near_duplicates_with_same_prefix_form_one_group(spark):
    rng = random.Random(5)
    prefix = prose(rng, 120)
    rows = [
        (doc_id, f"{prefix} variant{doc_id}" if doc_id % 7 else prose(rng, 30))
        for doc_id in range(1, 4_000)
    ]
    result = (
        jaccard.near_duplicate_groups(documents(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert dict(result) == {doc_id: 1 if doc_id % 7 else doc_id for doc_id, _ in rows}


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = generate_near_duplicates(random.Random(2), 4, 15)
    sets = [shingle_set(text, 3) for text in texts]
    pairs_df, duplicates_df = jaccard.find_similar_pairs(
        documents(spark, list(enumerate(texts))), width=3, percent=70
    )
    canonical_ids = sorted({sets.index(doc_set) for doc_set in sets})
    expected = [
        (i, j, len(sets[i] & sets[j]))
        for i, j in combinations(canonical_ids, 2)
        if meets_jaccard_threshold(sets[i], sets[j], 70)
    ]
    assert (
        sorted((*sorted(row[:2]), row.overlap) for row in pairs_df.collect())
        == expected
    )
    assert dict(duplicates_df.collect()) == {
        i: sets.index(doc_set)
        for i, doc_set in enumerate(sets)
        if i not in canonical_ids
    }


def test_link_counts_within_groups_include_exact_duplicates(spark):
    texts = generate_near_duplicates(random.Random(4), 4, 15)
    rows = [
        *enumerate(texts + texts[::3] + texts[:4] + [None, "", "", "alone"]),
        (0, texts[0]),
        (None, texts[1]),
    ]
    sets = [shingle_set(text) for _, text in rows]
    link_counts = [
        sum(meets_jaccard_threshold(doc_set, other) for other in sets) - bool(doc_set)
        for doc_set in sets
    ]
    result = jaccard.near_duplicate_links(documents(spark, rows)).collect()
    assert Counter(map(tuple, result)) == Counter(
        (*row, count) for row, count in zip(components(rows), link_counts)
    )


def test_deduplication_keeps_lowest_id_per_group_and_all_columns(spark):
    text = prose(random.Random(3), 60)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (5, None),
        (6, None),
        (8, "different"),
    ]
    result = jaccard.drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in result) == [
        3,
        5,
        6,
        8,
    ] and preserves_extra_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert jaccard.near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard.near_duplicate_groups(documents(spark, []), percent=0)
