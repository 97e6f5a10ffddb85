"""Tests for the maximum-entropy model: exact counts, normalization, gradients and improvement on held-out text."""

import math
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm import maxent
from ledgerloom.llm.arrays import GOLDEN_RATIO_64
from ledgerloom.llm.batches import hash_words
from ledgerloom.llm.softmax import (
    OUTCOMES,
    FEATURE_TEMPLATES,
    FactoredSoftmax,
    compute_tree_depth,
    compute_unigram_biases,
)
from tests.llm.samples import documents, words


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def softmax():
    rng = np.random.default_rng(1)
    biases = compute_unigram_biases(rng.integers(1, 50, OUTCOMES))
    shape = (compute_tree_depth(OUTCOMES), len(FEATURE_TEMPLATES), 8, 8)
    return FactoredSoftmax(biases, rng.normal(0, 0.3, shape).astype(np.float32))


def test_outcome_probabilities_sum_to_one_given_history(softmax):
    symbols = np.tile(np.uint32([5, 6, 7, 0]), OUTCOMES)
    outcomes = np.repeat(np.arange(OUTCOMES), 4)
    scores = softmax.log10_probabilities(symbols, outcomes, np.full(OUTCOMES, 4))
    assert (10 ** scores[3::4]).sum() == pytest.approx(1, abs=1e-5)


def test_observed_minus_expected_counts_match_numerical_gradient(softmax):
    rng = np.random.default_rng(2)
    batch = (
        rng.integers(0, 9, 60).astype(np.uint32),
        rng.integers(0, OUTCOMES, 60),
        np.array([25, 1, 34]),
    )
    counts = np.zeros((2, *softmax.weights.shape))
    direction = rng.normal(0, 0.01, softmax.weights.shape)
    softmax.add_counts(counts, *batch)
    model_plus, model_minus = (
        FactoredSoftmax(softmax.biases, np.float32(softmax.weights + sign * direction))
        for sign in (1, -1)
    )
    finite_difference = (
        (
            model_plus.log10_probabilities(*batch)
            - model_minus.log10_probabilities(*batch)
        ).sum()
        * math.log(10)
        / 2
    )
    assert ((counts[0] - counts[1]) * direction).sum() == pytest.approx(
        finite_difference, rel=0.01
    )


def test_counts_are_exact_and_word_order_is_learned(spark, monkeypatch):
    monkeypatch.setattr(maxent, "_FAN_IN", 2)
    rng = random.Random(3)
    phrases = [" ".join(words(rng, 4)) for _ in range(12)]
    texts = [" ".join(rng.choices(phrases, k=12) + words(rng, 3)) for _ in range(150)]
    shuffled = " ".join(rng.sample(texts[0].split(), 51))
    edge_cases = [
        None,
        "",
        " \n",
        "Ünï CASE case </s>",
        "x" * 5_000,
        " ".join(rng.choices(phrases, k=25_000)),
    ]
    rows = [
        (-1, texts[0]),
        (-2, shuffled),
        (None, "no id"),
        *enumerate(texts[1:] + edge_cases + edge_cases),
        (0, texts[1]),
    ]
    model_params = {"steps": 2, "row_bits": 8}
    result = maxent.score_documents(
        documents(spark, rows), col("doc_id") >= 0, **model_params
    ).collect()

    counts = Counter(token for _, text in rows[3:] for token in tokens(text))
    by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows)
    for i, (doc_id, text) in enumerate(rows):
        row, token_counts = by_id[doc_id], [counts[token] for token in tokens(text)]
        assert row[1:5] == (
            i < 3,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        unigram_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (
            row.base_score == pytest.approx(unigram_score, rel=1e-9)
            and -math.inf < row.score < 0
        )
    assert by_id[-1].base_score == pytest.approx(by_id[-2].base_score)
    assert by_id[-1].score - 20 > by_id[-1].base_score > by_id[-2].score


def test_context_disambiguates_rare_words_with_same_shape(spark):
    frequent_words = " ".join(f"w{i}" for i in range(OUTCOMES))
    texts = [frequent_words] * 21 + ["red abxz", "blue abyz"] * 20
    rows = [(-1, "red abxz"), (-2, "red abyz"), *enumerate(texts)]
    result_df = maxent.score_documents(
        documents(spark, rows), col("doc_id") >= 0, steps=1
    )
    unseen, seen = result_df.filter("held_out").orderBy("doc_id").collect()
    assert (
        seen.base_score == pytest.approx(unseen.base_score)
        and seen.score > unseen.score + 0.5
    )


def test_word_probabilities_in_large_class_sum_to_one_given_history():
    rng = np.random.default_rng(4)
    vocab_size = 5_000
    num_train_tokens = 20_000
    members = np.zeros(num_train_tokens + vocab_size + 1, maxent._MEMBER_DTYPE)
    members["word"] = np.concatenate(
        [np.arange(num_train_tokens) % vocab_size, np.arange(vocab_size + 1)]
    )
    members["history"][:num_train_tokens] = members["word"][:num_train_tokens]
    members["history"][num_train_tokens:], members["row"][num_train_tokens:] = (
        7,
        np.arange(vocab_size + 1) + 1,
    )
    members["history"] *= 1 + 2**21 + 2**42
    steps = np.concatenate(
        [rng.choice(4, num_train_tokens), np.full(vocab_size + 1, -1)]
    )
    token_batches = [
        {"task": 0, "step": n, "first_row": 0, "tokens": members[steps == n].tobytes()}
        for n in range(-1, 4)
    ]
    scores = maxent._score_class(pa.Table.from_pylist(token_batches))[
        "score"
    ].to_numpy()[: vocab_size + 1]
    assert (10**scores).sum() == pytest.approx(1, abs=1e-5) and scores.argmax() == 7


def test_shared_model_size_scales_with_corpus(spark):
    rows = [(word_id, 5, 100_000, 0) for word_id in range(40_000)]
    vocabulary = maxent._Vocabulary(
        spark.createDataFrame(
            rows, "word bigint, shape int, count bigint, others bigint"
        )
    )
    layout = maxent._OutcomeLayout(*vocabulary.layout.value)
    assert (
        len(layout.words) == len(rows)
        and vocabulary.masses.sum() == vocabulary.tokens + len(rows) + layout.classes
    )
    assert (
        maxent._choose_row_bits(10**6)
        < maxent._choose_row_bits(10**8)
        < maxent._choose_row_bits(10**10)
    )


def test_long_words_produce_distinct_histories(spark):
    first, second = (f"ab{letter * 70}z" for letter in "xy")
    rows = [
        (-1, f"{first} red"),
        (-2, f"{second} red"),
        *enumerate([f"{first} red", f"{second} blue"] * 20),
    ]
    result_df = maxent.score_documents(
        documents(spark, rows), col("doc_id") >= 0, steps=1
    )
    scores = dict(result_df.select("doc_id", "score").collect())
    assert scores[-1] > scores[-2] + 0.3


def reference_scores(masses, events, num_steps, table_size):
    """Train a dict-based factored softmax token by token and score each (step, history, outcome) event."""
    depth = compute_tree_depth(len(masses))
    weights = defaultdict(lambda: np.zeros(8))
    curvature = defaultdict(lambda: np.full(8, 4.0))
    unigram_probs = np.maximum(
        np.pad(masses / np.sum(masses), (0, 8**depth - len(masses))), 1e-20
    )
    priors = [
        unigram_probs.reshape(8**level, 8, -1).sum(axis=2) for level in range(depth)
    ]

    def walk_tree(history, outcome):
        for level in range(depth):
            parent, child = divmod(outcome // 8 ** (depth - 1 - level), 8)
            rows = []
            for template in FEATURE_TEMPLATES:
                feature = reduce(
                    lambda acc, lag: (acc + history[lag - 1])
                    * int(GOLDEN_RATIO_64)
                    % 2**64,
                    template,
                    0,
                )
                rows.append(
                    (
                        level,
                        template,
                        ((feature >> 32) + (parent + 8**level // 7) * 40_503)
                        % table_size,
                    )
                )
            unnormalized = priors[level][parent] * np.exp(
                sum(weights[row] for row in rows)
            )
            yield rows, unnormalized / unnormalized.sum(), child

    for step in range(num_steps):
        counts = defaultdict(lambda: np.zeros((2, 8)))
        for rows, predicted, child in (
            node
            for event_step, *event in events
            if event_step == step
            for node in walk_tree(*event)
        ):
            for row in rows:
                counts[row] += np.eye(8)[child], predicted
        for row, (observed, expected) in counts.items():
            curvature[row] += (observed + expected) / 2
            weights[row] += (observed - expected) / curvature[row] / 2
    return [
        sum(math.log10(predicted[child]) for _, predicted, child in walk_tree(*event))
        for _, *event in events
    ]


def test_scores_match_reference_trainer_when_class_is_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(maxent, "_SHAPES", 3)
    monkeypatch.setattr(maxent, "OUTCOMES", 64)
    monkeypatch.setattr(maxent, "_CLASS_TOKENS", 400)
    vocabularies = []
    vocabulary_cls = maxent._Vocabulary
    monkeypatch.setattr(
        maxent,
        "_Vocabulary",
        lambda counts: vocabularies.append(vocabulary_cls(counts)) or vocabularies[0],
    )
    rng = random.Random(5)
    known_words = words(rng, 400)
    texts = [
        " ".join(rng.choices(known_words, [1 / rank for rank in range(9, 409)], k=40))
        for _ in range(70)
    ]
    docs_df = documents(spark, [*enumerate(texts, -10), (-11, "unseen " * 1_000)])
    result_df = maxent.score_documents(docs_df, col("doc_id") >= 0, steps=3, row_bits=9)

    layout = maxent._OutcomeLayout(*vocabularies[0].layout.value)
    events = []
    classes = defaultdict(list)
    assert vocabularies[0].tasks.value.max() > 2
    for row in docs_df.selectExpr(
        "*", "IF(doc_id >= 0, pmod(xxhash64(doc_id, text), 3), -1) AS step"
    ).collect():
        doc_tokens = pa.array([*row.text.split(), "\n"])
        hashes = hash_words(doc_tokens)
        history = (0, 0, 0)
        for word, outcome in zip(
            hashes.tolist(),
            layout.outcomes(hashes, maxent._hash_word_shapes(doc_tokens)).tolist(),
        ):
            events.append((row.doc_id, row.step, history, outcome))
            classes[outcome] += [
                (row.doc_id, row.step, np.array(history, object) % 2**21, word)
            ]
            history = ((word + 1) % 2**32, *history[:2])
    models = [(vocabularies[0].masses, events, 2**9)]
    expected = Counter()
    for members in (
        members for outcome, members in classes.items() if outcome < layout.classes
    ):
        counts = Counter(word for _, step, _, word in members if step >= 0)
        ranks = {
            word: rank
            for rank, word in enumerate(
                sorted(counts, key=lambda word: (-counts[word], word))
            )
        }
        class_events = [
            (*member, ranks.get(word, len(ranks))) for *member, word in members
        ]
        table_size = max(1_024, 4 << counts.total().bit_length())
        models.append(
            ([counts[word] + 1 for word in ranks] + [1], class_events, table_size)
        )
    for masses, model_events, table_size in models:
        for (doc_id, *_), score in zip(
            model_events,
            reference_scores(
                masses, [event[1:] for event in model_events], 3, table_size
            ),
        ):
            expected[doc_id] += score
    assert dict(result_df.select("doc_id", "score").collect()) == pytest.approx(
        expected, rel=1e-5
    )


def test_all_tokens_are_unseen_without_training_data(spark):
    (row,) = maxent.score_documents(
        documents(spark, [(1, "a b")]), lit(False), steps=1, row_bits=4
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and -math.inf < row.score < 0


def test_empty_input_returns_no_rows(spark):
    assert (
        maxent.score_documents(
            documents(spark, []), lit(True), steps=1, row_bits=4
        ).collect()
        == []
    )
