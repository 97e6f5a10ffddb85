"""Test repeated substring removal against a brute-force count of all sliding windows."""

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa

from ledgerloom.llm import repeats
from ledgerloom.llm.suffix_arrays import SamplingConfig, build_suffix_array
from ledgerloom.llm.suffix_index import SuffixIndex
from tests.llm.samples import documents, preserves_extra_columns, prose


def brute_force_repeated_spans(texts, length):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    for data in encoded:
        spans = []
        for start in (
            i
            for i in range(len(data) - length + 1)
            if window_counts[data[i : i + length]] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start,
                    start + length,
                )
            )
        yield spans


def generate_overlapping_texts(rng, count, length):
    """Generate texts by joining substrings of one source, many slightly shorter or longer than ``length``."""
    source = prose(rng, length * 3)
    starts_per_text = (
        rng.sample(range(len(source)), rng.randint(1, 3)) for _ in range(count)
    )
    return [
        "|".join(
            source[start : start + rng.randint(length // 2, length * 3 // 2)]
            for start in starts
        )
        for starts in starts_per_text
    ]


def test_removes_exactly_the_repeated_bytes(spark):
    rng = random.Random(1)
    at_threshold = prose(rng, 80, syllables="a b c")[:200]
    below_threshold = prose(rng, 80, syllables="d e f")[:199]
    long_text = prose(rng, 25_000)
    halves = [f"<{below_threshold[:99]}", f"{below_threshold[99:]}>"]
    edge_cases = [
        f"<{at_threshold}>",
        f"({at_threshold})",
        f"<{below_threshold}>",
        f"({below_threshold})",
        f"é{at_threshold}é",
        f"©{at_threshold}è",
        *halves,
    ]
    periodic = [
        "a" * 200,
        "b" * 201,
        "x" + "cd" * 40_000 + "y",
        prose(rng, 12) * 9,
        prose(rng, 25) * 2,
    ]
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        *edge_cases,
        *periodic,
        long_text,
        long_text[65_300:65_700],
        *generate_overlapping_texts(rng, 40, 200),
    ]
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, at_threshold)]
    actual = repeats.cut_repeated_spans(documents(spark, rows), batches=3).collect()

    expected = Counter()
    for (doc_id, text), spans in zip(
        rows, brute_force_repeated_spans([text for _, text in rows], 200)
    ):
        remaining = bytearray((text or "").encode())
        original_size = len(remaining)
        for start, end in reversed(spans):
            del remaining[start:end]
        expected[doc_id, original_size, tuple(spans), bytes(remaining)] += 1
    assert (
        Counter(
            (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
        )
        == expected
    )


def test_levels_merge_like_binary_counter_and_skewed_prefixes_match_exactly(
    spark, tmp_path
):
    texts = [*generate_overlapping_texts(random.Random(2), 150, 40), "ab" * 90]
    df = spark.createDataFrame(
        pa.table({"key": range(len(texts)), "text": texts})
    ).coalesce(2)
    level_sizes = []
    for batch in range(5):
        index = SuffixIndex(
            spark,
            str(tmp_path),
            SamplingConfig(40, 8) if batch == 0 else None,
            buckets=2,
        )
        index.add(df.filter(f"key % 5 = {batch}"))
        level_sizes.append([size for size, _ in index.levels])
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert index.matches().count() == index.matches().distinct().count()

    actual = repeats.find_repeated_spans(index, df, max_group=8).collect()
    expected = {
        key: spans
        for key, spans in enumerate(brute_force_repeated_spans(texts, 40))
        if spans
    }
    assert {row.key: list(map(tuple, row.spans)) for row in actual} == expected

    (_, large_level), (_, small_level) = index.levels
    for merged_df in (
        index._merge_scan(small_level, [large_level]),
        index._merge([small_level, large_level]),
    ):
        assert (
            "Exchange" not in merged_df._jdf.queryExecution().executedPlan().toString()
        )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("suffixes")
    ]


def test_suffix_array_is_sorted_and_samples_few_suffixes_from_periodic_text():
    texts = ["z" * 500_000, *generate_overlapping_texts(random.Random(3), 30, 200)]
    suffixes = build_suffix_array(
        pa.record_batch({"key": range(len(texts)), "text": texts}), SamplingConfig()
    ).to_pylist()
    assert [row["head"] for row in suffixes] == sorted(row["head"] for row in suffixes)
    assert all(
        texts[row["key"]].encode().startswith(row["head"], row["start"] + row["lead"])
        for row in suffixes
    )
    assert all(
        row["copy"] == n
        for _, group in groupby(suffixes, lambda row: row["head"])
        for n, row in enumerate(group)
    )
    assert sum(row["key"] == 0 for row in suffixes) < 10


def test_removal_respects_character_boundaries_and_drops_emptied_documents(spark):
    shared_text = prose(random.Random(4), 60)
    rows = [
        (1, f"1é{shared_text}é2"),
        (2, f"3©{shared_text}è4"),
        (3, shared_text),
        (4, None),
        (5, ""),
        (6, "clean"),
    ]
    actual = repeats.remove_repeated_substrings(
        documents(spark, rows), batches=1
    ).collect()
    assert {row.doc_id: row.text for row in actual} == {
        1: "12",
        2: "34",
        4: None,
        5: "",
        6: "clean",
    }
    assert preserves_extra_columns(actual)


def test_empty_input_returns_no_rows(spark):
    assert repeats.cut_repeated_spans(documents(spark, []), batches=2).collect() == []
