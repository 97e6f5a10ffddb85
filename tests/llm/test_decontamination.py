"""Tests for the q-gram filter against a brute-force alignment of every passage with every document."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import decontamination
from ledgerloom.llm.decontamination import (
    MatchConfig,
    detect_contamination,
    drop_contaminated,
)
from tests.llm.samples import documents, preserves_extra_columns, prose, table
from tests.plans import watched_scans


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def min_edit_distance(passage, text):
    code_points = np.array([ord(character) for character in text])
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for character in passage:
        costs = np.concatenate(
            (
                [costs[0] + 1],
                np.minimum(costs[:-1] + (code_points != ord(character)), costs[1:] + 1),
            )
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def edited(rng, text, num_edits):
    """Corrupt the text with random single-character deletions, substitutions and insertions."""
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "q", "q" + text[position]])
            + text[position + 1 :]
        )
    return text


def test_filter_has_no_false_negatives_or_false_positives(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 150)
    rng, config = random.Random(1), MatchConfig()
    items = [
        prose(rng, 90, syllables="ba ke li mo")[:size].strip()
        for size in (24, 40, 63, 64, 65, 100, 257, 450)
    ]
    texts = []
    for item in items * 9:
        start = rng.randrange(max(len(item) - 75, 1))
        leaked_passage = edited(
            rng, item[start : start + rng.randint(66, 90)], rng.randint(0, 9)
        )
        texts.append(
            " ".join(
                [
                    prose(rng, rng.randint(0, 3)),
                    leaked_passage,
                    prose(rng, rng.randint(0, 3)),
                ]
            )
        )
    texts = [re.sub(" +", " ", text).strip() for text in texts]

    expected = set()
    for item_id, item in enumerate(items):
        length = min(len(item), config.passage)
        starts = range(len(item) - length + 1)
        for doc_id, text in enumerate(texts):
            edits = min(
                min_edit_distance(item[start : start + length], text)
                for start in starts
            )
            if edits <= config.budget(length):
                expected.add((doc_id, item_id, edits))
    docs_df = documents(spark, list(enumerate(texts)))
    benchmark_df = benchmark(spark, list(enumerate(items)))
    result = detect_contamination(docs_df, benchmark_df, block_sections=6).collect()
    assert {
        (row.doc_id, match.item_id, match.edits)
        for row in result
        for match in row.matches
    } == expected
    assert 20 < len(expected) < len(texts)


def test_ignores_case_and_punctuation_and_handles_edge_case_rows(spark):
    rng = random.Random(2)
    item = prose(rng, 30, syllables="ba ké li")
    other_item = prose(rng, 30)[:64]
    filler = prose(rng, 80_000)
    benchmark_df = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, other_item),
            (2, None),
            (3, ""),
            (4, "too short"),
        ],
    )
    reformatted = item.upper().replace(" ", "!! ")
    texts = [
        None,
        "",
        "too short",
        other_item[:32],
        other_item[32:],
        reformatted,
        f"{filler} — {item}",
        other_item,
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (7, "clean under the same id"), (None, item)]
    )

    contaminated_rows = [
        row
        for row in detect_contamination(docs_df, benchmark_df).collect()
        if row.contaminated
    ]
    matches = {row.doc_id: list(map(tuple, row.matches)) for row in contaminated_rows}
    assert matches.keys() == {2, 5, 6, 7, None} and matches[7][0][0] is None
    assert matches[6] == [(1, len(filler) + 3, len(texts[6]), 0)]
    clean_rows = drop_contaminated(docs_df, benchmark_df, min_chars=1).collect()
    assert sorted(row.doc_id for row in clean_rows) == [
        0,
        1,
        3,
        4,
        7,
    ] and preserves_extra_columns(clean_rows)


def test_detects_verbatim_substring_at_every_offset(spark):
    item = "".join(random.Random(4).choices("abcdefghijklmnop", k=300))
    substrings = [
        item[start : start + size]
        for size in (57, 58, 64)
        for start in range(len(item) - size + 1)
    ]
    result = detect_contamination(
        documents(spark, list(enumerate(substrings))), benchmark(spark, [(1, item)])
    ).collect()
    expected = {
        doc_id: 64 - len(substring)
        for doc_id, substring in enumerate(substrings)
        if len(substring) >= 58
    }
    assert {
        row.doc_id: match.edits for row in result for match in row.matches
    } == expected


def test_short_items_match_exactly_as_whole_words(spark):
    benchmark_df = benchmark(
        spark, [(1, "Red fox?"), (2, "red fox"), (3, "é"), (4, "?!"), (5, "old hen")]
    )
    texts = [
        "A RED, fox!",
        "bred fox",
        "red foxes",
        "red fix",
        "red",
        "fox",
        "?!",
        "café",
        "old hen é",
    ]
    result = (
        detect_contamination(documents(spark, list(enumerate(texts))), benchmark_df)
        .filter("contaminated")
        .collect()
    )
    matches = {row.doc_id: list(map(tuple, row.matches)) for row in result}
    assert matches == {
        0: [(1, 2, 10, 0), (2, 2, 10, 0)],
        8: [(3, 8, 9, 0), (5, 0, 7, 0)],
    }


def test_short_items_allow_edits_up_to_error_rate(spark):
    rng = random.Random(5)
    items = [
        "".join(rng.choices("abcdefgh", k=size))
        for size in (10, 15, 19, 20, 23, 24, 30, 31, 32)
    ]
    texts = [f"x{edited(rng, item, rng.randint(0, 4))}y" for item in items * 12]
    distances = {
        (i, j): min_edit_distance(item, text)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
    }
    result = detect_contamination(
        documents(spark, list(enumerate(texts))),
        benchmark(spark, list(enumerate(items))),
    ).collect()
    expected = {
        pair: distance
        for pair, distance in distances.items()
        if distance <= len(items[pair[1]]) // 10
    }
    assert {
        (row.doc_id, match.item_id): match.edits
        for row in result
        for match in row.matches
    } == expected
    assert set(expected.values()) == {0, 1, 2, 3}


def test_single_word_match_is_reported_but_not_dropped(spark):
    docs_df = documents(spark, [(1, "The cat sat on the mat")])
    benchmark_df = benchmark(spark, [(1, "The.")])
    assert (
        detect_contamination(docs_df, benchmark_df).first().contaminated
        and drop_contaminated(docs_df, benchmark_df).count() == 1
    )


def test_large_benchmark_scans_document_text_once(spark, tmp_path):
    rng = random.Random(6)
    items = [rng.randbytes(150).hex() for _ in range(20_000)]
    rows = [(1, items[0][9:99]), (2, prose(rng, 50)), (3, items[-1][-70:])]
    documents(spark, rows).write.parquet(f"{tmp_path}/texts")
    with watched_scans(spark) as scans:
        result_df = detect_contamination(
            spark.read.parquet(f"{tmp_path}/texts"),
            benchmark(spark, list(enumerate(items))),
        )
        assert sorted(result_df.select("doc_id", "matches.item_id").collect()) == [
            (1, [0]),
            (2, []),
            (3, [19_999]),
        ]
    assert sum("text:string" in scan.description for scan in scans) == 1


def test_handles_empty_inputs(spark):
    text = prose(random.Random(3), 20)
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, [(1, text)])
        ).collect()
        == []
    )
    assert detect_contamination(
        documents(spark, [(1, text)]), benchmark(spark, [])
    ).collect() == [(1, False, [])]


def test_rejects_error_rate_above_qgram_lemma_bound():
    with pytest.raises(ValueError):
        MatchConfig(error_rate=0.2)
