"""Test spelling variant detection against a brute-force comparison of all word pairs."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest

from ledgerloom.llm import spelling
from tests.llm.samples import documents, table


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return (
        a != b
        and len(b) - len(a) <= 1
        and a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]
    )


def reference_variants(texts):
    tokens = (
        token for text in texts for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    neighbours = {
        word: sorted(
            (-n, other) for other, n in counts.items() if is_one_edit_apart(word, other)
        )
        for word in counts
    }
    forms = {
        word: candidates[0][1]
        for word, candidates in neighbours.items()
        if candidates and -candidates[0][0] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def test_variant_groups_match_brute_force(spark):
    rng = random.Random(1)
    similar_words = [
        "".join(rng.choices("abéÉ", k=rng.randint(4, 6))) for _ in range(700)
    ]
    same_suffix_words = [
        "".join(rng.choices("klmnop", k=rng.randint(3, 4))) + "ation"
        for _ in range(400)
    ]
    texts = [
        " ".join([word] * rng.choice([2, 3, 3, 6, 12, 25]))
        for word in similar_words + same_suffix_words
    ]
    variant_chain = [" ".join(["z" * (5 + step)] * 3 * 2**step) for step in range(10)]
    tie_text = "Hello, HELLO;hello9hellp hellp hellp " + "jello cello " * 6
    long_word = "".join(rng.choices("xy", k=150))
    texts += [
        *variant_chain,
        tie_text,
        None,
        "",
        "×÷×÷× ×÷×÷×ā×÷×÷×",
        f"{long_word} " * 6 + f"{long_word[:70]}{long_word[71:]} " * 3,
    ]
    rows = [*enumerate(texts), *[(None, "q" * 200_000)] * 3]
    actual = spelling.find_spelling_variants(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == reference_variants(text for _, text in rows)
    by_word = {row.word: row for row in actual}
    assert (by_word["hello"].form, by_word["zzzzz"].root) == ("cello", "z" * 14)


def test_returns_each_similar_pair_once_including_empty_string(spark):
    words = [
        "".join(letters)
        for length in range(7)
        for letters in product("a😀c", repeat=length)
    ]
    actual = spelling.find_similar_word_pairs(
        table(spark, [(word,) for word in [*words, None, "a"]], word=pa.string())
    ).collect()
    sorted_words = sorted(words, key=lambda word: (len(word), word))
    assert sorted(actual) == sorted(
        pair for pair in combinations(sorted_words, 2) if is_one_edit_apart(*pair)
    )


def test_shared_chunk_does_not_cause_quadratic_candidate_pairs(spark, monkeypatch):
    def count_pairs_and_verify(entries_df):
        block_sizes_df = entries_df.groupBy("size", "head", "tail").count()
        pair_counts.append(
            block_sizes_df.selectExpr("coalesce(sum(count * count), 0)").first()[0]
        )
        return original_verify(entries_df)

    rng = random.Random(2)
    pair_counts = []
    original_verify = spelling._verified
    monkeypatch.setattr(spelling, "_verified", count_pairs_and_verify)
    words = {
        "".join(rng.choices("abcdefghijklmnop", k=6)) + "lessly" for _ in range(5_000)
    }
    spelling.find_similar_word_pairs(
        table(spark, [(word,) for word in words], word=pa.string())
    )
    assert sum(pair_counts) < 20 * len(words)


def test_empty_input_returns_no_rows(spark):
    assert spelling.find_spelling_variants(documents(spark, [])).collect() == []


def test_dominance_must_be_greater_than_one(spark):
    with pytest.raises(ValueError):
        spelling.find_spelling_variants(documents(spark, []), dominance=1)
