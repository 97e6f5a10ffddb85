"""Tests for language identification on held-out, mixed-language and edge-case texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import language_id, queries
from ledgerloom.llm.language_id import LanguageMixture
from tests.llm.samples import documents, preserves_extra_columns, prose, table, words

SYLLABLES = {
    "aa": "ka ki ku ta ti tu",
    "bb": "bro dre gri sto ßel",
    "cc": "ло ми на ре ту",
}


def create_labelled_df(spark, rows):
    return table(spark, rows, text=pa.string(), lang=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (prose(rng, 200, syllables=syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(3)
    ]
    return LanguageMixture.fit(
        create_labelled_df(
            spark, [*rows, rows[0], (None, "aa"), ("123", "dd"), ("kaki", None)]
        )
    )


def test_predicts_language_of_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    result_df = queries.document_languages(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    held_out = result_df.filter("held_out").collect()
    assert (
        sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out) > 100
    )
    assert all(0 <= row.score <= 1 for row in held_out)


def test_estimates_proportions_and_ignores_single_foreign_word(spark, model):
    rng = random.Random(2)

    def mixed_text(**word_counts):
        return " ".join(
            prose(rng, count, syllables=SYLLABLES[lang])
            for lang, count in word_counts.items()
        )

    texts = [
        mixed_text(aa=70, cc=30),
        mixed_text(aa=20, bb=50, cc=30),
        mixed_text(bb=99, aa=1),
        mixed_text(aa=30_000, bb=70_000).upper(),
    ]
    result = sorted(model.identify(documents(spark, list(enumerate(texts)))).collect())
    expected = [{"aa": 0.7, "cc": 0.3}, {"aa": 0.2, "bb": 0.5, "cc": 0.3}, {"bb": 1}]
    assert [dict(row.languages) for row in result[:3]] == [
        pytest.approx(proportions, abs=0.01) for proportions in expected
    ]
    assert [row.lang_pred for row in result] == ["aa", "bb", "bb", "bb"]


def test_texts_without_letters_are_undetermined_and_unknown_languages_are_rejected(
    spark, model
):
    rejected = [(1, None), (2, ""), (3, "12 ?! ²"), (4, "漢字 だけ の 文")]
    docs_df = documents(spark, [*rejected, (5, "kaki"), (5, "kaki"), (None, "ло")])
    predictions = [
        (row.doc_id, row.lang_pred, row.score)
        for row in model.identify(docs_df).collect()
    ]
    assert predictions[:3] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
    assert predictions[3:] == [
        (4, "aa", 0),
        (5, "aa", 1),
        (5, "aa", 1),
        (None, "cc", 1),
    ]
    identified_rows = model.keep_identified(docs_df).collect()
    assert [row.doc_id for row in identified_rows] == [
        5,
        5,
        None,
    ] and preserves_extra_columns(identified_rows)


def test_breaks_ties_alphabetically(spark):
    tied_model = LanguageMixture.fit(
        create_labelled_df(spark, [("kaki tatu", "zz"), ("kaki tatu", "yy")])
    )
    assert (
        tied_model.identify(documents(spark, [(1, "kaki")])).first().lang_pred == "yy"
    )


def test_per_language_weights_are_independent_of_language_count(spark):
    rng = random.Random(3)
    rows = [
        (prose(rng, 30, syllables=" ".join(words(rng, 3))), f"lang {i:02}")
        for i in range(70)
    ]
    small_model, large_model = (
        LanguageMixture.fit(create_labelled_df(spark, rows[:count]))
        for count in (2, 70)
    )
    small_weights, large_weights = (
        dict(zip(*fitted.weights.value[0])) for fitted in (small_model, large_model)
    )
    result_df = large_model.identify(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(rows)])
    )
    assert small_weights == large_weights and [
        row.lang_pred for row in sorted(result_df.collect())
    ] == [lang for _, lang in rows]


def test_proportions_match_reference_expectation_maximisation():
    def run_em(likelihoods, word_counts, languages):
        proportions = dict.fromkeys(languages, 1 / len(languages))
        for _ in range(8):
            marginals = [
                sum(proportions[n] * word[n] for n in languages) for word in likelihoods
            ]
            word_stats = zip(likelihoods, word_counts, marginals)
            soft_counts = np.sum(
                [
                    [count * proportions[n] * word[n] / total for n in languages]
                    for word, count, total in word_stats
                ],
                0,
            )
            proportions = dict(zip(languages, soft_counts / sum(word_counts)))
        return proportions, word_counts @ np.log(
            [sum(proportions[n] * word[n] for n in languages) for word in likelihoods]
        )

    def select_languages(*document):
        proportions, best_log_likelihood = max(
            (run_em(*document, [n]) for n in range(4)), key=lambda fitted: fitted[1]
        )
        full_mixture, _ = run_em(*document, range(4))
        for candidate in sorted(
            full_mixture.keys() - proportions.keys(), key=full_mixture.get, reverse=True
        ):
            trial_proportions, log_likelihood = run_em(
                *document, [*proportions, candidate]
            )
            if log_likelihood - best_log_likelihood <= 16:
                break
            proportions, best_log_likelihood = trial_proportions, log_likelihood
        return [proportions.get(n, 0) for n in range(4)]

    rng = np.random.default_rng(4)
    lengths = np.arange(1, 30)
    likelihoods = rng.random((4, lengths.sum())) ** 3
    word_counts = rng.integers(1, 5, lengths.sum())
    result = language_id._select_languages(
        language_id._Evidence(likelihoods, word_counts, lengths), 16
    ).T
    split_indices = np.cumsum(lengths)[:-1]
    expected = list(
        map(
            select_languages,
            np.split(likelihoods.T, split_indices),
            np.split(word_counts, split_indices),
        )
    )
    assert result == pytest.approx(np.array(expected), abs=1e-4)
    assert set(np.count_nonzero(result, axis=1)) >= {1, 2, 3}


def test_handles_empty_inputs(spark, model):
    assert model.identify(documents(spark, [])).collect() == []
    assert (
        LanguageMixture.fit(create_labelled_df(spark, []))
        .identify(documents(spark, [(1, "kaki")]))
        .first()
        .lang_pred
        == "und"
    )
