"""Class-factored (hierarchical) softmax for the maximum-entropy language model, over sparse batches of hashed features.

Each *outcome* is a leaf in a tree of nested classes and is predicted one branch at a time. At each level, every
feature of the token's history is hashed together with the parent class to select one row of weights.
The tree depth grows with the number of outcomes, and each token costs ``FAN_OUT`` exponentials per level.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

from ledgerloom.llm.arrays import GOLDEN_RATIO_64, concat_ranges, find_runs

FAN_OUT = 8
# Number of outcomes in the model shared by all tasks, unless the corpus requires more.
OUTCOMES = FAN_OUT**4
# Lookback distances of the words in each feature: a bigram, a trigram and two skip-grams.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))
HISTORY_LENGTH = max(map(max, FEATURE_TEMPLATES))
PRIOR_PRECISION = 4.0

_BATCH_TOKENS = 4_096
_CLASS_STRIDE = 40_503
_MIN_PROBABILITY = 1e-20
_MIN_ROWS = 1_024
_ONE_HOT = np.eye(FAN_OUT, dtype=np.float32)
# Features of the same history are correlated, so each feature's Newton step is damped.
_DAMPING = 0.5


@dataclass(frozen=True)
class FactoredSoftmax:
    """Softmax parameters. ``biases`` holds the unigram features, one row per class in breadth-first order.

    ``weights`` holds the hashed features, one weight table per level and template.
    """

    biases: np.ndarray
    weights: Sequence[np.ndarray]

    def log10_probabilities(
        self, symbols: np.ndarray, outcomes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token's outcome given its history, for texts of the given lengths."""
        features = _hash_features(histories(symbols, lengths))
        probabilities = np.ones(len(symbols))
        for level in range(len(self.weights)):
            for batch, _, predicted, targets in self._choices(
                level, features, outcomes
            ):
                probabilities[batch] *= predicted.take(
                    FAN_OUT * np.arange(len(targets)) + targets
                )
        return np.log10(probabilities)

    def add_counts(
        self,
        counts: np.ndarray,
        symbols: np.ndarray,
        outcomes: np.ndarray,
        lengths: np.ndarray,
        first_level: int = 0,
    ) -> None:
        """Add each weight's observed and expected counts to ``counts[0]`` and ``[1]``. Their difference is the gradient.

        Levels share no weights, so ``counts`` may cover a subset of levels starting at ``first_level``.
        """
        features = _hash_features(histories(symbols, lengths))
        for level, (observed, expected) in enumerate(
            zip(*counts, strict=True), first_level
        ):
            for _, rows, predicted, targets in self._choices(level, features, outcomes):
                _accumulate_counts(observed, expected, rows, predicted, targets)

    def _choices(
        self, level: int, features: np.ndarray, outcomes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each batch's token slice, feature rows, predicted branch probabilities and target branches at ``level``."""
        parents, targets = _get_branches(outcomes, level, len(self.weights))
        for start in range(0, len(outcomes), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            rows = _rows(
                features[:, batch], parents[batch], self.weights[level].shape[1]
            )
            predicted = _predict(
                self.biases.take(parents[batch], axis=0), self.weights[level], rows
            )
            yield batch, rows, predicted, targets[batch]


def compute_tree_depth(num_outcomes: int) -> int:
    """Return the minimum tree depth that gives at least ``num_outcomes`` leaves."""
    return next(levels for levels in count() if FAN_OUT**levels >= num_outcomes)


def compute_unigram_biases(frequencies: np.ndarray) -> np.ndarray:
    """Compute biases that make each outcome's probability proportional to its frequency."""
    unigram_probs = np.pad(
        frequencies / frequencies.sum(),
        (0, FAN_OUT ** compute_tree_depth(len(frequencies)) - len(frequencies)),
    )
    node_probs = np.maximum(unigram_probs, _MIN_PROBABILITY)
    biases = [np.empty((0, FAN_OUT))]
    while len(node_probs) > 1:
        child_probs = node_probs.reshape(-1, FAN_OUT)
        node_probs = child_probs.sum(axis=1)
        biases.insert(0, np.log(child_probs / node_probs[:, None]))
    return np.vstack(biases, dtype=np.float32)


def histories(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the symbols preceding each token, one row per distance. Symbols are offset by 1; 0 pads the start of a text."""
    positions = concat_ranges(0, lengths)
    return np.stack(
        [
            np.roll(symbols + 1, distance) * (positions >= distance)
            for distance in range(1, HISTORY_LENGTH + 1)
        ]
    )


def apply_gradient_step(
    weights: np.ndarray,
    curvature: np.ndarray,
    observed: np.ndarray,
    expected: np.ndarray,
) -> None:
    """Apply one gradient step in place, dividing each weight's update by its curvature accumulated so far."""
    curvature += (observed + expected) / 2
    weights += _DAMPING * (observed - expected) / curvature


def fit_and_score(
    frequencies: np.ndarray,
    history: np.ndarray,
    outcomes: np.ndarray,
    steps: np.ndarray,
) -> np.ndarray:
    """Train a model within a single task and return the log10 probability of each token's outcome.

    Tokens must be ordered by their training step in ``steps``. Tokens with a negative step are only scored.
    Each template and level has at least four rows per training token, and one level is in memory at a time.

    Most rows are used by a single token. They are zero until that token's step and identical across templates
    afterwards, so they are folded into the token's scores and only shared rows are stored in tables.
    """
    batches = [
        slice(start, start + size)
        for start, size in zip(*find_runs(steps), strict=True)
        if steps[start] >= 0
    ]
    table_size = max(_MIN_ROWS, 4 << int(np.count_nonzero(steps >= 0)).bit_length())
    levels = compute_tree_depth(len(frequencies))
    biases = compute_unigram_biases(frequencies)
    features = _hash_features(history)
    probabilities = np.ones(len(outcomes))
    row_to_token = np.empty(table_size, np.int32)
    for level in range(levels):
        parents, targets = _get_branches(outcomes, level, levels)
        rows = np.stack(
            [
                _reindex_shared_rows(row, row_to_token)
                for row in _rows(features, parents, table_size)
            ]
        )
        weights = [np.zeros((row.max() + 1, FAN_OUT), np.float32) for row in rows]
        curvatures = [np.full_like(table, PRIOR_PRECISION) for table in weights]
        scores = biases.take(parents, axis=0)
        unshared_counts = (rows == 0).sum(axis=0, dtype=np.float32)
        for batch in batches:
            predicted = _predict(scores[batch].copy(), weights, rows[:, batch])
            for table, curvature, row in zip(
                weights, curvatures, rows[:, batch], strict=True
            ):
                token_indices = np.flatnonzero(row > 0)
                counts = np.zeros((2, 1, *table.shape), np.float32)
                _accumulate_counts(
                    *counts,
                    row[None, token_indices],
                    predicted.take(token_indices, axis=0),
                    targets[batch][token_indices],
                )
                apply_gradient_step(table, curvature, *counts[:, 0])
            unshared_weights = np.zeros_like(predicted)
            apply_gradient_step(
                unshared_weights,
                np.full_like(unshared_weights, PRIOR_PRECISION),
                _ONE_HOT.take(targets[batch], axis=0),
                predicted,
            )
            scores[batch] += unshared_weights * unshared_counts[batch, None]
        probabilities *= _predict(scores, weights, rows).take(
            FAN_OUT * np.arange(len(targets)) + targets
        )
    return np.log10(probabilities)


def _reindex_shared_rows(rows: np.ndarray, row_to_token: np.ndarray) -> np.ndarray:
    """Renumber the rows shared by multiple tokens from 1, and map all other rows to 0."""
    token_indices = np.arange(len(rows), dtype=np.int32)
    is_shared = np.zeros(len(rows), np.intp)
    row_to_token[rows] = token_indices
    representatives = row_to_token.take(rows).astype(np.intp)
    is_shared[representatives.compress(representatives != token_indices)] = 1
    return (np.cumsum(is_shared) * is_shared).take(representatives)


def _get_branches(
    outcomes: np.ndarray, level: int, levels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each outcome's parent class at ``level``, numbered breadth-first, and the branch taken from it."""
    nodes = outcomes.astype(np.int64) // FAN_OUT ** (levels - 1 - level)
    parents = nodes // FAN_OUT
    return parents + (FAN_OUT**level - 1) // (FAN_OUT - 1), nodes - parents * FAN_OUT


def _rows(features: np.ndarray, parents: np.ndarray, table_size: int) -> np.ndarray:
    return (features + parents * _CLASS_STRIDE) & (table_size - 1)


def _predict(
    scores: np.ndarray, tables: Iterable[np.ndarray], rows: np.ndarray
) -> np.ndarray:
    """Add the feature weights to the biases in ``scores`` and apply softmax in place, giving branch probabilities."""
    for table, row in zip(tables, rows, strict=True):
        scores += table.take(row, axis=0, mode="clip")
    np.exp(scores, out=scores)
    scores /= scores @ np.ones((FAN_OUT, FAN_OUT), np.float32)
    return scores


def _accumulate_counts(
    observed: np.ndarray,
    expected: np.ndarray,
    rows: np.ndarray,
    predicted: np.ndarray,
    targets: np.ndarray,
) -> None:
    # View the counts as complex numbers so each scatter-add updates two adjacent values at once.
    complex_dtype = np.result_type(expected, np.complex64)
    ones = np.ones(len(targets), observed.dtype)
    increments = np.ascontiguousarray(
        predicted.astype(expected.dtype, copy=False).view(complex_dtype).T
    )
    for observed_table, expected_table, row in zip(
        observed, expected, rows, strict=True
    ):
        np.add.at(observed_table.ravel(), row * FAN_OUT + targets, ones)
        for column, increment in zip(
            expected_table.view(complex_dtype).T, increments, strict=True
        ):
            np.add.at(column, row, increment)


def _hash_features(history: np.ndarray) -> np.ndarray:
    """Hash each feature template at each token. Symbols are already hashes, so multiplicative mixing is sufficient."""
    hashes = np.zeros((len(FEATURE_TEMPLATES), history.shape[1]), np.uint64)
    for template_hashes, distances in zip(hashes, FEATURE_TEMPLATES, strict=True):
        for distance in distances:
            template_hashes += history[distance - 1]
            template_hashes *= GOLDEN_RATIO_64
    hashes >>= 32
    return hashes.view(np.int64)
