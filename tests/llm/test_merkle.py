"""Test the Merkle manifest against a plain Python reference that builds trees level by level."""

import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from ledgerloom.llm import merkle
from ledgerloom.scale.joins import BROADCAST_LIMIT_SETTING
from tests.llm.samples import prose, table


def create_corpus_df(spark, rows):
    string_type = pa.string()
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        source=string_type,
        lang=string_type,
        n_chars=pa.int64(),
        text=string_type,
    )


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(leaves):
    """Return the Merkle root and each leaf's inclusion proof (sibling hashes, bottom-up)."""
    nodes, proofs, level = leaves, [[] for _ in leaves], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            proof += nodes[(leaf_index >> level) ^ 1 :][:1]
        nodes, level = [
            digest(*nodes[n : n + 2]) for n in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def reference_manifest(rows):
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    subtrees = [tree(list(map(leaf_of, group))) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees])
    return Counter(
        (row[0], leaf_of(row), subroot, root, "".join(proof + subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    )


def assert_manifest_valid(spark, rows):
    manifest = (
        merkle.build_manifest(create_corpus_df(spark, rows))
        .selectExpr("*", f"{merkle.root_from_proof('leaf')} AS folded")
        .collect()
    )
    actual = Counter(
        (row.doc_id, row.leaf, row.subroot, row.root, row.siblings.hex())
        for row in manifest
    )
    assert actual == reference_manifest(rows)
    assert all(row.folded == row.root for row in manifest)
    assert sorted(row.position for row in manifest) == list(range(1, len(rows) + 1))


def test_leaves_roots_and_proofs_match_reference(spark):
    rng = random.Random(1)
    group_sizes = {None: 3, "": 1, "Z": 2, "de": 256, "en": 1_030, "fr": 257, "é": 7}
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    rows = [
        (n, "web", lang, n % 9, prose(rng, 3))
        for n, lang in zip(rng.sample(range(-99, 9_999), 2_000), langs)
    ]
    edge_cases = [
        (None, None, "en", None, None),
        (None, "", "en", 0, ""),
        (rows[9][0], "-", "de", -1, "😀" * 500_000),
    ]
    assert_manifest_valid(spark, rows + edge_cases + rows[-20:-10])


def test_handles_many_groups_with_broadcast_disabled(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, 0)
    assert_manifest_valid(
        spark,
        [
            (doc_id, "web", f"group {min(doc_id, 300)}", 1, "text")
            for doc_id in range(450)
        ],
    )


def test_single_document_leaf_is_root(spark):
    assert_manifest_valid(spark, [(5, "web", "en", 2, "hi")])


def test_empty_input_returns_no_rows(spark):
    assert (
        merkle.verify(
            create_corpus_df(spark, []),
            merkle.build_manifest(create_corpus_df(spark, [])),
        ).collect()
        == []
    )


@pytest.fixture(scope="module")
def listed(spark):
    rows = [
        (doc_id, "web", "en" if doc_id % 3 else None, 4, f"text {doc_id}")
        for doc_id in range(8)
    ]
    rows += [
        (7, "web", "en", 4, "the same id again"),
        (None, "web", "en", 4, "no id"),
        rows[0],
    ]
    return rows, merkle.build_manifest(create_corpus_df(spark, rows))


def test_verify_classifies_changed_missing_and_added_documents(spark, listed):
    rows, manifest = listed
    # Deliberately corrupt the data: shift a character between fields, edit two texts, delete one row and insert one.
    edits = {
        1: (1, "webe", "n", 4, "text 1"),
        8: (7, "web", "en", 4, "edited"),
        9: (None, "web", "en", 4, None),
    }
    modified_rows = [edits.get(i, row) for i, row in enumerate(rows) if i != 2] + [
        (20, "web", "en", 4, "new")
    ]
    results = merkle.verify(create_corpus_df(spark, modified_rows), manifest).collect()
    findings = Counter((row.doc_id, row.finding) for row in results if not row.verified)
    assert findings == Counter(
        [
            (1, "changed"),
            (7, "changed"),
            (None, "changed"),
            (2, "missing"),
            (20, "added"),
        ]
    )
    assert sorted(row.doc_id for row in results if row.finding == "intact") == [
        0,
        0,
        3,
        4,
        5,
        6,
        7,
    ]
    assert all(
        (row.folded_root is None) == (row.finding in ("missing", "added"))
        for row in results
    )


def test_verify_rejects_all_proofs_on_trusted_root_mismatch(spark, listed):
    rows, manifest = listed
    result_df = merkle.verify(
        create_corpus_df(spark, rows), manifest, root=digest("another dataset")
    )
    assert result_df.select("verified", "finding").distinct().collect() == [
        (False, "bad_proof")
    ]
