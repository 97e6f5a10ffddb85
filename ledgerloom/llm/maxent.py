"""Text scoring with a hashed maximum-entropy language model (Mikolov et al., "Strategies for training large scale
neural network language models", 2011; word classes follow Goodman, 2001).

Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended per text. Every word is
identified by a 64-bit hash, regardless of its frequency or length. The most frequent words are outcomes of a shared
softmax. For any other word, the shared softmax predicts a class of similarly spelled words, and a per-class softmax
then predicts the word from the same history features. Every training word therefore has its own outcome, and each
class has one extra outcome for out-of-vocabulary words.

Training runs one epoch in a few steps. In each step, tasks compute the shared model's gradient over their partition
of that step's texts, and Spark tree-aggregates the partial gradients and applies them to a table of weight blocks.
The updated weights are bounded in size and are broadcast one level at a time.

A per-class model depends only on that class's tokens, so they are shuffled to a single task, which counts them, runs
the same training steps and scores them. The class's vocabulary and weights stay local to that task. A larger training
set produces more classes rather than larger ones. A class with many tokens to score is split across several tasks,
each of which trains an identical model.

A null or empty text consists of just its end token. Texts are never truncated, duplicate rows are counted and scored
individually, a null training condition is treated as false, and empty input produces empty output. Without training
texts, every token is out of vocabulary.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from ledgerloom.functions.sql import aliased, named
from ledgerloom.llm.arrays import (
    aligned_zeros,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from ledgerloom.llm.batches import (
    MEBIBYTE,
    Batches,
    TokenizedTexts,
    binary_array,
    raw_bytes,
    split_batches,
    tokenize_words,
    hash_words,
)
from ledgerloom.llm.frames import MaterializeFn, most_frequent, stored, working_tables
from ledgerloom.llm.softmax import (
    FAN_OUT,
    HISTORY_LENGTH,
    OUTCOMES,
    PRIOR_PRECISION,
    FEATURE_TEMPLATES,
    FactoredSoftmax,
    apply_gradient_step,
    fit_and_score,
    histories,
    compute_tree_depth,
    compute_unigram_biases,
)

DEFAULT_STEPS = 4

_END_TOKEN = "\n"
_SHAPES = 512
# Approximate per-task limit on a class's training tokens, and separately on its held-out tokens.
_CLASS_TOKENS = 120_000
# The shared weights take 128 bytes per row and level, so at most 32 MiB per level.
_MIN_ROW_BITS, _MAX_ROW_BITS = 14, 18
_MAX_TASK_TOKENS = 16_000_000
_OUTCOME_SLICE_BYTES = MEBIBYTE // 16
# Number of blocks each level's gradient is split into for aggregation.
_NUM_BLOCKS = 16
_FAN_IN = 64
_ENCODED_SCHEMA = (
    "doc_id bigint, step int, outcomes binary, members binary, n_tokens bigint"
)
_TERMS_SCHEMA = "row bigint, score double, log_counts double, unseen bigint"
_GRADIENT_SCHEMA = "level bigint, block bigint, counts binary"
_WEIGHTS_SCHEMA = "level bigint, block bigint, weights binary, curvature binary"
# Shuffle record for a class member token. The high bits of the row id are stored once per group of tokens sharing them.
# Each history word is truncated to the bits that fit, which is still more than the per-class tables can distinguish.
_MEMBER_DTYPE = np.dtype(
    [("word", np.uint64), ("history", np.uint64), ("row", np.uint16)]
)
_ROW_BITS = 16
_SYMBOL_MASK = (1 << 64 // HISTORY_LENGTH) - 1
_SYMBOL_SHIFTS = np.arange(HISTORY_LENGTH, dtype=np.uint64)[:, None] * (
    64 // HISTORY_LENGTH
)


def score_documents(
    documents: DataFrame,
    training: Column,
    steps: int = DEFAULT_STEPS,
    row_bits: int | None = None,
) -> DataFrame:
    """Train on the documents that match the ``training`` condition, then score all documents.

    Returns one row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, the log10 probabilities ``base_score`` (add-one unigram baseline) and ``score`` (the model),
    and ``perplexity``.

    The shared model has ``2 ** row_bits`` rows per feature template and level. By default, ``row_bits`` is derived
    from the number of training tokens.
    """
    step = when(
        training, expr(f"int(pmod(xxhash64(bigint(doc_id), string(text)), {steps}))")
    )
    texts = documents.select(
        *named(doc_id="bigint(doc_id)", text="string(text)"), step.alias("step")
    )
    with working_tables(documents.sparkSession) as materialize:
        partial_counts = texts.drop("doc_id").mapInArrow(
            _count_words, "word bigint, shape int, count bigint, others bigint"
        )
        counts = materialize(
            partial_counts.groupBy("word", "shape").agg(
                *named(count="sum(count)", others="sum(others)")
            )
        )
        vocabulary = _Vocabulary(counts)
        encoded = texts.mapInArrow(
            partial(_encode, layout=vocabulary.layout), _ENCODED_SCHEMA
        )
        encoded = materialize(
            encoded.selectExpr("*", "monotonically_increasing_id() AS row"), by=["step"]
        )

        class_terms = materialize(_sum_terms(_score_members(encoded, vocabulary)))
        row_bits = _choose_row_bits(vocabulary.tokens) if row_bits is None else row_bits
        model = _train(encoded, vocabulary, steps, row_bits, materialize)
        score_fn = partial(
            _score, layout=vocabulary.layout, biases=vocabulary.biases, model=model
        )
        shared_terms = encoded.mapInArrow(score_fn, _TERMS_SCHEMA)
        columns = aliased(
            held_out="step IS NULL",
            n_tokens="n_tokens",
            n_known="n_tokens - unseen",
            train_tokens=f"{vocabulary.tokens}L",
            base_score=f"log_counts - n_tokens * log10({vocabulary.tokens + vocabulary.words + 1})",
            score="score",
            perplexity="pow(10, -score / n_tokens)",
        )
        return stored(
            encoded.join(_sum_terms(shared_terms.union(class_terms)), "row").selectExpr(
                "doc_id", *columns
            )
        )


class _OutcomeLayout(NamedTuple):
    """Outcome ids of the shared model: each shape's classes, starting at its offset in ``firsts``, then the ``words``.

    Broadcast as a plain tuple so that workers can deserialize it without this package.
    """

    firsts: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @property
    def classes(self) -> int:
        return int(self.firsts[-1])

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.classes + len(self.words))

    def outcomes(self, words: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        classes = (
            self.firsts[shapes]
            + (words >> 32).astype(np.int64) % np.diff(self.firsts)[shapes]
        )
        ranks = (
            pc.index_in(words, value_set=pa.array(self.words)).fill_null(-1).to_numpy()
        )
        return np.where(ranks < 0, classes, self.classes + ranks).astype(self.dtype)


class _Vocabulary:
    """The outcome ``layout``, add-one smoothed counts (``masses``), ``biases``, and number of ``tasks`` per class."""

    def __init__(self, counts: DataFrame):
        train_counts = counts.filter("count > 0")
        shape_stats = (
            train_counts.groupBy("shape")
            .agg(*named(tokens="sum(count)", words="count(*)"))
            .collect()
        )
        self.tokens = sum(row.tokens for row in shape_stats)
        self.words = sum(row.words for row in shape_stats)

        # Reserve an outcome for every class, and for every word frequent enough to fill a class by itself.
        splits = self.tokens // _CLASS_TOKENS
        num_outcomes = max(
            OUTCOMES, FAN_OUT ** compute_tree_depth(_SHAPES + 2 * splits)
        )
        top_words = most_frequent(
            train_counts, num_outcomes - _SHAPES - splits
        ).sort_by([("count", "descending"), ("word", "ascending")])
        member_counts = np.zeros(_SHAPES, np.int64)
        for row in shape_stats:
            member_counts[row.shape] = row.tokens
        np.subtract.at(
            member_counts, top_words["shape"].to_numpy(), top_words["count"].to_numpy()
        )
        class_offsets = lengths_to_offsets(member_counts // _CLASS_TOKENS + 1)
        layout = _OutcomeLayout(
            class_offsets,
            top_words["word"].to_numpy().view(np.uint64),
            top_words["count"].to_numpy(),
        )

        sc = counts.sparkSession.sparkContext
        self.layout = sc.broadcast(tuple(layout))
        sums = counts.mapInArrow(
            partial(_count_outcomes, layout=self.layout),
            "outcome bigint, mass double, others double",
        )
        outcomes, masses, held_out_counts = map(
            np.asarray, sums.groupBy("outcome").sum("mass", "others").toArrow().columns
        )
        self.masses = np.bincount(outcomes, masses, num_outcomes) + (
            np.arange(num_outcomes) < layout.classes
        )
        self.biases = sc.broadcast(compute_unigram_biases(self.masses))
        self.tasks = sc.broadcast(
            np.bincount(outcomes, held_out_counts, num_outcomes).astype(np.int64)
            // _CLASS_TOKENS
            + 1
        )


def _choose_row_bits(tokens: int) -> int:
    """Scale rows like vocabulary size, with the square root of ``tokens``, as most templates have a feature per word."""
    return min(max(_MIN_ROW_BITS, tokens.bit_length() // 2 + 4), _MAX_ROW_BITS)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = tokenize_words(texts)
    ids = np.insert(words.ids, np.cumsum(words.counts), len(words.distinct))
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, pa.array([_END_TOKEN], words.distinct.type)]),
        ids,
        words.counts + 1,
    )


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's first two bytes and last byte, which are a good proxy for its language and punctuation."""
    data, offsets = raw_bytes(words)
    first, last = offsets[:-1], offsets[1:] - 1
    shape_keys = (
        data[first].astype(np.int32) << 16
        | data[np.minimum(first + 1, last)].astype(np.int32) << 8
        | data[last]
    )
    return (mix64(shape_keys) % _SHAPES).astype(np.int32)


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count each word's occurrences in training texts (``count``) and in held-out texts (``others``)."""
    for batch in split_batches(batches, "text", 12 * MEBIBYTE):
        words, ids, lengths = _tokenize(batch["text"])
        held_out_counts = np.bincount(
            ids[np.repeat(np.asarray(batch["step"].is_null()), lengths)],
            minlength=len(words),
        )
        counts = {
            "count": np.bincount(ids) - held_out_counts,
            "others": held_out_counts,
        }
        yield pa.record_batch(
            {
                "word": hash_words(words).view(np.int64),
                "shape": _hash_word_shapes(words),
                **counts,
            }
        )


def _count_outcomes(batches: Batches, layout: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outcomes = _OutcomeLayout(*layout.value).outcomes(
            batch["word"].to_numpy().view(np.uint64), batch["shape"].to_numpy()
        )
        counts, (distinct, inverse) = batch["count"].to_numpy(), np.unique(
            outcomes, return_inverse=True
        )
        sums = {
            "mass": np.bincount(inverse, counts + (counts > 0)),
            "others": np.bincount(inverse, batch["others"]),
        }
        yield pa.record_batch({"outcome": distinct.astype(np.int64), **sums})


def _encode(batches: Batches, layout: Broadcast) -> Iterator[pa.RecordBatch]:
    """Encode each text as its shared-model outcome ids, plus the hashes of the words that belong to a class."""
    layout = _OutcomeLayout(*layout.value)
    for batch in split_batches(batches, "text", 4 * MEBIBYTE):
        words, ids, lengths = _tokenize(batch["text"])
        hashes = hash_words(words)
        offsets = lengths_to_offsets(lengths)
        outcomes = layout.outcomes(hashes, _hash_word_shapes(words))[ids]
        members = np.flatnonzero(outcomes < layout.classes)
        packed = binary_array(outcomes, offsets), binary_array(
            hashes[ids[members]], np.searchsorted(members, offsets)
        )
        columns = {
            "outcomes": packed[0],
            "members": packed[1],
            "n_tokens": np.diff(offsets),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "step": batch["step"], **columns}
        )


def _decode_batch(
    batch: pa.RecordBatch, layout: _OutcomeLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens' history symbols (the low 32 bits of their hashes), their outcomes, and the text lengths."""
    data, offsets = raw_bytes(batch["outcomes"])
    outcomes = data.view(layout.dtype)
    symbols = np.pad(layout.words.astype(np.uint32), (layout.classes, 0)).take(outcomes)
    symbols[np.flatnonzero(outcomes < layout.classes)] = raw_bytes(batch["members"])[
        0
    ].view(np.uint64)
    return symbols, outcomes, np.diff(offsets) // outcomes.itemsize


def _sum_terms(terms: DataFrame) -> DataFrame:
    return terms.groupBy("row").agg(
        *named(**{name: f"sum({name})" for name in terms.columns[1:]})
    )


def _score_members(encoded: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Score words within their classes, returning partial terms to be summed by ``row``."""
    partition_fn = partial(
        _partition_members, layout=vocabulary.layout, tasks=vocabulary.tasks
    )
    token_groups = encoded.mapInArrow(
        partition_fn,
        "outcome bigint, task bigint, step int, first_row bigint, tokens binary",
    )
    return token_groups.groupBy("outcome", "task").applyInArrow(
        _score_class, _TERMS_SCHEMA
    )


def _partition_members(
    batches: Batches, layout: Broadcast, tasks: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Group tokens and their histories by class and step. Training tokens are replicated to every task of the class."""
    layout = _OutcomeLayout(*layout.value)
    for batch in split_batches(batches, "members", 4 * MEBIBYTE):
        symbols, outcomes, lengths = _decode_batch(batch, layout)
        rows = batch["row"].to_numpy()
        steps = batch["step"].fill_null(-1).to_numpy()
        run_ids = np.cumsum(
            (np.diff(rows >> _ROW_BITS, prepend=0) | np.diff(steps, prepend=0)) != 0
        )
        members = np.flatnonzero(outcomes < layout.classes)
        text_ids = segment_ids(lengths)[members]
        tokens = np.empty(len(members), _MEMBER_DTYPE)
        tokens["word"], tokens["row"] = (
            raw_bytes(batch["members"])[0].view(np.uint64),
            rows[text_ids],
        )
        history = histories(symbols, lengths).take(members, axis=1)
        tokens["history"] = ((history & _SYMBOL_MASK) << _SYMBOL_SHIFTS).sum(axis=0)

        order = np.argsort(outcomes[members], kind="stable")
        classes = outcomes[members][order].astype(np.int64)
        text_ids = text_ids[order]
        starts, sizes = find_runs(classes << 32 | run_ids[text_ids])
        classes = classes[starts]
        text_ids = text_ids[starts]
        num_tasks = tasks.value[classes]
        num_replicas = np.where(steps[text_ids] < 0, 1, num_tasks)
        task_ids = concat_ranges(
            np.where(
                steps[text_ids] < 0, mix64(rows[text_ids]).view(np.int64) % num_tasks, 0
            ),
            num_replicas,
        )
        packed = binary_array(
            tokens.view(f"V{_MEMBER_DTYPE.itemsize}").take(order),
            lengths_to_offsets(sizes),
        )
        first_rows = rows[text_ids] >> _ROW_BITS << _ROW_BITS
        token_groups = pa.record_batch(
            {
                "outcome": classes,
                "step": steps[text_ids],
                "first_row": first_rows,
                "tokens": packed,
            }
        )
        yield token_groups.take(segment_ids(num_replicas)).add_column(
            1, "task", task_ids
        )


def _score_class(parcels: pa.Table) -> pa.Table:
    """Fit one class's model and score its tokens. Outcomes are its training words by rank, then one for unseen words."""
    parcels = parcels.sort_by([("step", "ascending"), ("first_row", "ascending")])
    data, offsets = raw_bytes(parcels["tokens"].combine_chunks())
    tokens = data.view(_MEMBER_DTYPE)
    sizes = np.diff(offsets) // _MEMBER_DTYPE.itemsize
    steps, first_rows = (
        np.repeat(parcels[name].to_numpy(), sizes) for name in ("step", "first_row")
    )
    words, ids = np.unique(tokens["word"], return_inverse=True)
    counts = np.bincount(ids[steps >= 0], minlength=len(words))
    by_rank = np.argsort(-counts, kind="stable")
    num_known = np.count_nonzero(counts)
    outcomes = np.minimum(np.argsort(by_rank), num_known)[ids]
    history = tokens["history"] >> _SYMBOL_SHIFTS & _SYMBOL_MASK
    scores = fit_and_score(
        np.append(counts[by_rank[:num_known]] + 1, 1), history, outcomes, steps
    )
    terms = {
        "score": scores,
        "log_counts": np.log10(counts + 1)[ids],
        "unseen": np.int64(outcomes == num_known),
    }

    # Training tokens sort last and are replicated to every task of the class, so only task 0 emits them.
    output_slice = slice(
        np.count_nonzero(steps < 0) if parcels["task"][0].as_py() else None
    )
    rows = (first_rows + tokens["row"])[output_slice]
    starts, _ = find_runs(rows)
    return pa.table(
        {
            "row": rows[starts],
            **{
                name: np.add.reduceat(term[output_slice], starts)
                for name, term in terms.items()
            },
        }
    )


def _train(
    encoded: DataFrame,
    vocabulary: _Vocabulary,
    steps: int,
    row_bits: int,
    materialize: MaterializeFn,
) -> list[Broadcast]:
    """Train the shared model and return its weights as one broadcast variable per level."""
    sc = encoded.sparkSession.sparkContext
    levels = compute_tree_depth(len(vocabulary.masses))
    shape = (len(FEATURE_TEMPLATES), 1 << row_bits, FAN_OUT)
    # Each level has its own tasks. A task emits two counts per weight, so it needs as many tokens to amortize that cost.
    tokens_per_step = vocabulary.tokens // steps
    target_tasks = (
        max(sc.defaultParallelism // levels, tokens_per_step // _MAX_TASK_TOKENS) + 1
    )
    num_tasks = max(min(tokens_per_step // (2 * math.prod(shape)), target_tasks), 1)

    def broadcast_weights(blocks: DataFrame) -> Broadcast:
        weights = (
            blocks.select("block", "weights").toArrow().sort_by("block")["weights"]
        )
        return sc.broadcast(
            np.frombuffer(b"".join(weights.to_pylist()), np.float32).reshape(shape)
        )

    model, blocks = [sc.broadcast(np.zeros(shape, np.float32))] * levels, None
    for step in range(steps):
        texts = (
            encoded.filter(f"step = {step}")
            .select("outcomes", "members")
            .coalesce(num_tasks)
        )
        gradient_fn = partial(
            _compute_gradient_blocks,
            layout=vocabulary.layout,
            biases=vocabulary.biases,
            levels=levels,
        )
        level_gradients = [
            texts.mapInArrow(
                partial(gradient_fn, weights=weights, level=level), _GRADIENT_SCHEMA
            )
            for level, weights in enumerate(model)
        ]
        gradients = _tree_sum(
            reduce(DataFrame.union, level_gradients), levels * num_tasks
        )
        combined = (
            gradients
            if blocks is None
            else gradients.unionByName(blocks, allowMissingColumns=True)
        )
        blocks = materialize(
            combined.groupBy("level", "block").applyInArrow(
                _apply_gradient_step, _WEIGHTS_SCHEMA
            ),
            by=["level"],
        )
        for stale_broadcast in set(model):
            stale_broadcast.destroy()
        model = [
            broadcast_weights(blocks.filter(f"level = {level}"))
            for level in range(levels)
        ]
    return model


def _compute_gradient_blocks(
    batches: Batches,
    layout: Broadcast,
    biases: Broadcast,
    weights: Broadcast,
    level: int,
    levels: int,
) -> Iterator[pa.RecordBatch]:
    """Compute one level's gradient. The task receives and reads only that level's weights."""
    # A reused worker's memory pool still holds buffers freed by earlier tasks.
    pa.default_memory_pool().release_unused()
    tables = aligned_zeros(weights.value.shape)
    counts = aligned_zeros((2, 1, *weights.value.shape))
    tables[:] = weights.value
    softmax = FactoredSoftmax(biases.value, [tables] * levels)
    for batch in split_batches(batches, "outcomes", _OUTCOME_SLICE_BYTES):
        softmax.add_counts(
            counts,
            *_decode_batch(batch, _OutcomeLayout(*layout.value)),
            first_level=level,
        )
    for block, values in enumerate(counts.reshape(2, _NUM_BLOCKS, -1).swapaxes(0, 1)):
        yield pa.record_batch(
            {"level": [level], "block": [block], "counts": [values.tobytes()]}
        )


def _tree_sum(gradients: DataFrame, parts: int) -> DataFrame:
    """Tree-aggregate each block's gradients until few enough partial sums remain for a single task."""

    def sum_group(group: pa.Table) -> pa.Table:
        return group.drop_columns("counts")[:1].append_column(
            "counts", pa.array([_sum_vectors(group["counts"]).tobytes()])
        )

    gradients = gradients.selectExpr("bigint(spark_partition_id()) AS part", "*")
    while parts > _FAN_IN:
        parts = math.ceil(parts / _FAN_IN)
        groups = gradients.withColumn("part", expr(f"part DIV {_FAN_IN}")).groupBy(
            "level", "block", "part"
        )
        gradients = groups.applyInArrow(sum_group, f"part bigint, {_GRADIENT_SCHEMA}")
    return gradients


def _apply_gradient_step(block: pa.Table) -> pa.Table:
    """Apply one gradient update to a weight block. On the first step, the input has no weights row."""
    observed, expected = _sum_vectors(block["counts"]).reshape(2, -1)
    weights = np.zeros_like(observed)
    curvature = np.full_like(observed, PRIOR_PRECISION)
    if "weights" in block.column_names:
        weights = _sum_vectors(block["weights"])
        curvature = _sum_vectors(block["curvature"])
    apply_gradient_step(weights, curvature, observed, expected)
    key_columns = {name: block[name][:1] for name in ("level", "block")}
    return pa.table(
        {
            **key_columns,
            "weights": [weights.tobytes()],
            "curvature": [curvature.tobytes()],
        }
    )


def _sum_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    return sum(
        np.frombuffer(vector.as_buffer(), np.float32)
        for vector in vectors
        if vector.is_valid
    )


def _score(
    batches: Batches, layout: Broadcast, biases: Broadcast, model: list[Broadcast]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's log probability under the shared model, and the log counts of its words outside any class."""
    softmax = FactoredSoftmax(biases.value, [level.value for level in model])
    layout = _OutcomeLayout(*layout.value)
    log_counts = np.pad(np.log10(layout.counts + 1), (layout.classes, 0))
    for batch in split_batches(batches, "outcomes", _OUTCOME_SLICE_BYTES):
        symbols, outcomes, lengths = _decode_batch(batch, layout)
        terms = {
            "score": softmax.log10_probabilities(symbols, outcomes, lengths),
            "log_counts": log_counts[outcomes],
        }
        sums = {
            name: np.add.reduceat(term, lengths_to_offsets(lengths)[:-1])
            for name, term in terms.items()
        }
        yield pa.record_batch(
            {"row": batch["row"], **sums, "unseen": np.zeros_like(lengths)}
        )
