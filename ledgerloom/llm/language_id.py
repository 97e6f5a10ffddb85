"""Language identification by mixture inference (Lui, Lau and Baldwin, "Automatic detection and language
identification of multilingual documents", 2014).

Each language is modelled as a distribution over hashed character n-grams, which gives every word a per-language
likelihood. A document is modelled as a mixture of languages over its words. Expectation-maximisation (EM) estimates
the proportions, and a language is added to a document only if it improves the log likelihood by more than a penalty.
An extra background component, uniform over all n-grams, absorbs words that match no trained language.

Null or empty texts, texts without letters, and all texts scored by an empty model are labelled ``und`` with score 0.
Ties resolve to the language that sorts first. Texts are never truncated, duplicate rows are counted and classified
individually, and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from ledgerloom.functions.sql import named
from ledgerloom.llm.arrays import lengths_to_offsets, segment_ids
from ledgerloom.llm.batches import (
    MEBIBYTE,
    SPACE,
    Batches,
    normalize_characters,
    list_array,
    split_batches,
    tokenize_words,
)
from ledgerloom.scale.checkpoints import checkpoint_and_measure

UNDETERMINED = "und"
# In nats. Exceeds the maximum contribution of one word, so a single name or loanword cannot add a language.
DEFAULT_PENALTY = 16.0
DEFAULT_MIN_SCORE = 0.5

_NGRAM_ORDERS = 4
_SLOT_BITS = 18
_SLOTS = 1 << _SLOT_BITS
# The model is broadcast and takes 8 bytes per observed (language, slot) pair, so larger models are rejected.
_MAX_WEIGHTS = 1 << 26
# A task flushes its partial counts once it has buffered this many languages.
_LANGUAGES_PER_BATCH = 32
_UNIFORM_SHARE = 0.05
_MIN_WORD_LIKELIHOOD = 1e-6
_EM_STEPS = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageMixture:
    """The trained ``languages``, each with its observed hash slots and their log odds against the uniform component."""

    languages: list[str]
    weights: Broadcast

    @classmethod
    def fit(cls, documents: DataFrame) -> "LanguageMixture":
        """Fit the model on the n-gram counts of all rows that have a ``text`` and a ``lang``."""
        labelled = documents.filter("lang IS NOT NULL").selectExpr(
            "string(lang) AS lang", "string(text) AS text"
        )
        partial_counts = labelled.mapInArrow(
            _count_ngrams, "lang string, slot bigint, n double"
        )
        counts = partial_counts.groupBy("lang", "slot").agg(*named(n="sum(n)"))
        profiles = counts.groupBy("lang").applyInArrow(
            _build_language_profile, "lang string, slots binary, odds binary"
        )
        profiles, metrics = checkpoint_and_measure(
            profiles, weights="coalesce(sum(length(odds)), 0) DIV 4"
        )
        if metrics["weights"] > _MAX_WEIGHTS:
            raise ValueError(
                f"a model of {metrics['weights']} weights is too large; is lang really a language?"
            )
        profile_rows = sorted(profiles.collect())
        weights = [
            (np.frombuffer(row.slots, np.int32), np.frombuffer(row.odds, np.float32))
            for row in profile_rows
        ]
        return cls(
            [row.lang for row in profile_rows],
            documents.sparkSession.sparkContext.broadcast(weights),
        )

    def identify(
        self, documents: DataFrame, penalty: float = DEFAULT_PENALTY
    ) -> DataFrame:
        """Return ``doc_id``, the primary language ``lang_pred``, its share as ``score``, and all ``languages``."""
        return documents.select(
            "doc_id", self._verdict(penalty).alias("verdict")
        ).select("doc_id", "verdict.*")

    def keep_identified(
        self, documents: DataFrame, min_score: float = DEFAULT_MIN_SCORE
    ) -> DataFrame:
        """Filter to documents in which one trained language accounts for at least ``min_score`` of the words."""
        return documents.filter(self._verdict(DEFAULT_PENALTY)["score"] >= min_score)

    def _verdict(self, penalty: float) -> Column:
        languages, weights = self.languages, self.weights

        def predict(texts: pa.Array) -> pa.Array:
            chunks = split_batches(
                [pa.record_batch({"text": texts})],
                "text",
                8 * MEBIBYTE // (len(languages) + 1),
            )
            return pa.concat_arrays(
                [
                    _predict_languages(chunk["text"], languages, weights.value, penalty)
                    for chunk in chunks
                ]
            )

        return arrow_udf(predict, _RESULT_SCHEMA)(expr("string(text)"))


def _ngram_slots(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of the n-gram at each order and start position, and the start offset of each word.

    Valid n-grams consist of letters, with an optional space at either end. All others map to sentinel slot ``_SLOTS``.
    """
    characters = normalize_characters(words, "LM", gap=1)
    code_points = np.maximum(characters.points, SPACE)
    is_letter = code_points > SPACE
    slots = np.empty((_NGRAM_ORDERS, len(code_points)), np.uint32)
    hashes = np.zeros_like(code_points)
    inner_all_letters = np.ones_like(is_letter)
    has_letter = ~inner_all_letters
    for offset in range(_NGRAM_ORDERS):
        hashes = (
            hashes ^ hashes >> 15 ^ np.roll(code_points, -offset)
        ) * _HASH_MULTIPLIER
        has_letter |= np.roll(is_letter, -offset)
        if offset > 1:
            inner_all_letters &= np.roll(is_letter, 1 - offset)
        slots[offset] = np.where(
            has_letter & inner_all_letters, hashes >> (32 - _SLOT_BITS), _SLOTS
        )
    return slots, characters.starts


def _count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            lang, counts = totals.popitem()
            seen_slots = np.flatnonzero(counts[:-1])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(seen_slots)),
                    "slot": seen_slots,
                    "n": counts[seen_slots],
                }
            )

    for batch in split_batches(batches, "text", 4 * MEBIBYTE):
        for lang in pc.unique(batch["lang"]).to_pylist():
            words = tokenize_words(batch["text"].filter(pc.equal(batch["lang"], lang)))
            slots, starts = _ngram_slots(words.distinct)
            if len(starts):
                frequencies = np.repeat(
                    np.bincount(words.ids).astype(float),
                    np.diff(starts, append=slots.shape[1]),
                )
                totals[lang] = totals.get(lang, 0) + sum(
                    np.bincount(row, frequencies, _SLOTS + 1) for row in slots
                )
            if len(totals) == _LANGUAGES_PER_BATCH:
                yield from flush()
    yield from flush()


def _build_language_profile(counts: pa.Table) -> pa.Table:
    slots = counts["slot"].to_numpy().astype(np.int32)
    frequencies = counts["n"].to_numpy()
    log_odds = np.log(
        (1 - _UNIFORM_SHARE) * _SLOTS * frequencies / frequencies.sum() + _UNIFORM_SHARE
    )
    return pa.table(
        {
            "lang": counts["lang"][:1],
            "slots": [slots.tobytes()],
            "odds": [np.float32(log_odds).tobytes()],
        }
    )


@dataclass(frozen=True)
class _Evidence:
    """EM inputs: each distinct word's component likelihoods and term frequency, and distinct words per document."""

    likelihoods: np.ndarray
    uses: np.ndarray
    lengths: np.ndarray

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values * self.uses, lengths_to_offsets(self.lengths)[:-1], axis=-1
        )

    def only(self, doc_mask: np.ndarray) -> "_Evidence":
        word_mask = np.repeat(doc_mask, self.lengths)
        return _Evidence(
            self.likelihoods.compress(word_mask, axis=1),
            self.uses[word_mask],
            self.lengths[doc_mask],
        )

    def maximise(self, component_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each document's enabled components and return its mixture proportions and log likelihood."""
        shares = (component_mask / component_mask.sum(axis=0)).astype(np.float32)
        for _ in range(_EM_STEPS):
            joint = self.likelihoods * np.repeat(shares, self.lengths, axis=1)
            shares = self.per_document(joint / joint.sum(axis=0))
            shares /= shares.sum(axis=0)
        marginal = (self.likelihoods * np.repeat(shares, self.lengths, axis=1)).sum(
            axis=0
        )
        return shares, self.per_document(np.log(marginal))


def _select_languages(evidence: _Evidence, penalty: float) -> np.ndarray:
    """Greedily add components to the best single one, largest full-mixture share first, while gain > ``penalty``."""
    single_scores = evidence.per_document(np.log(evidence.likelihoods))
    selected = np.arange(len(single_scores))[:, None] == single_scores.argmax(axis=0)
    shares = selected.astype(np.float32)
    best_scores = single_scores.max(axis=0)
    full_mixture, _ = evidence.maximise(np.ones_like(selected))
    active_docs = np.arange(len(best_scores))
    for candidates in np.argsort(
        np.where(selected, 1, -full_mixture), axis=0, kind="stable"
    )[:-1]:
        selected[candidates[active_docs], active_docs] = True
        trial_shares, trial_scores = evidence.maximise(selected[:, active_docs])
        improved = trial_scores - best_scores[active_docs] > penalty
        if not improved.any():
            break
        active_docs = active_docs[improved]
        evidence = evidence.only(improved)
        shares[:, active_docs], best_scores[active_docs] = (
            trial_shares[:, improved],
            trial_scores[improved],
        )
    return shares


def _predict_languages(
    texts: pa.Array, languages: list[str], weights: list[tuple], penalty: float
) -> pa.Array:
    words = tokenize_words(texts)
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    doc_word_keys, term_counts = np.unique(
        (segment_ids(words.counts) << 32 | words.ids)[has_letter[words.ids]],
        return_counts=True,
    )
    shares = np.zeros((len(texts), len(languages) + 1))
    primary_lang = np.full(len(texts), len(languages))
    if len(doc_word_keys) and languages:
        slots, starts = _ngram_slots(words.distinct)
        slots = slots.astype(np.intp)
        log_odds = np.zeros((len(languages) + 1, len(starts)), np.float32)
        profile = np.zeros(_SLOTS + 1, np.float32)
        for lang_index, (seen_slots, seen_log_odds) in enumerate(weights):
            profile[:-1] = np.log(_UNIFORM_SHARE)
            profile[seen_slots] = seen_log_odds
            log_odds[lang_index] = np.add.reduceat(
                profile.take(slots).mean(axis=0), starts
            )
        likelihoods = np.exp(
            np.maximum(
                log_odds - log_odds.max(axis=0),
                np.float32(np.log(_MIN_WORD_LIKELIHOOD)),
            )
        )

        word_ids, (rows, lengths) = doc_word_keys & 0xFFFFFFFF, np.unique(
            doc_word_keys >> 32, return_counts=True
        )
        evidence = _Evidence(
            likelihoods.take(word_ids, axis=1), term_counts.astype(np.float32), lengths
        )
        shares[rows, :-1] = _select_languages(evidence, penalty)[:-1].T
        fallback_lang = evidence.per_document(
            log_odds[:-1].take(word_ids, axis=1)
        ).argmax(axis=0)
        primary_lang[rows] = np.where(
            shares[rows].any(axis=1), shares[rows].argmax(axis=1), fallback_lang
        )

    labels = pa.array([*languages, UNDETERMINED])
    detected = pa.StructArray.from_arrays(
        [labels.take(np.nonzero(shares)[1]), shares[shares > 0]], ["lang", "share"]
    )
    columns = [
        labels.take(primary_lang),
        shares.max(axis=1),
        list_array(detected, np.count_nonzero(shares, axis=1)),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])
