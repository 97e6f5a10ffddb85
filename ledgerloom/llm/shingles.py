"""Word shingles, globally ordered by ascending document frequency.

A shingle is identified by a 56-bit hash. Its *token* packs the log of its document frequency into the bits above
that hash, so sorting tokens as integers puts shingles in the global order.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from ledgerloom.llm.batches import (
    MEBIBYTE,
    Batches,
    binary_array,
    list_array,
    raw_bytes,
    split_batches,
    tokenize_words,
)
from ledgerloom.llm.frames import MaterializeFn, most_frequent

_HASH_BYTES = 7
_SLICE_BYTES = 4 * MEBIBYTE
_POSTINGS_PER_BUCKET = 1_000_000
_PACKED_SCHEMA = "bucket bigint, keys binary, values binary"

# Sample one in this many documents to detect very common shingles. The sample only affects the task count, which
# task receives those shingles, and their position in the global order; any order yields the same similar pairs.
_SAMPLE_STEP = 64
_MIN_SAMPLE_COUNT = 4
_MAX_COMMON_SHINGLES = 1_000_000


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct shingles, in row order. A text under ``width`` words is one shingle."""
    words = tokenize_words(texts)
    data, offsets = raw_bytes(words.distinct)
    multipliers = mix64(np.arange(np.diff(offsets).max(initial=0)))[
        concat_ranges(0, np.diff(offsets))
    ]
    word_hashes = mix64(
        np.add.reduceat(multipliers * (2 * data.astype(np.uint16) + 1), offsets[:-1])
    )

    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    text_offsets = lengths_to_offsets(lengths)
    padded = np.zeros(text_offsets[-1] + width, np.uint64)
    padded[concat_ranges(text_offsets[:-1], words.counts)] = word_hashes[words.ids]
    hashes = np.zeros(text_offsets[-1], np.uint64)
    for shift, multiplier in enumerate(mix64(np.arange(width)) | 1):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= multiplier

    counts = np.maximum(lengths - width + 1, 0)
    row_ids = segment_ids(counts)
    hashes = hashes[concat_ranges(text_offsets[:-1], counts)] >> (64 - 8 * _HASH_BYTES)
    dedup_keys = hashes ^ np.repeat(mix64(np.arange(len(counts))), counts)
    order = np.argsort(dedup_keys)
    distinct_indices = np.sort(order[find_runs(dedup_keys[order])[0]])
    return row_ids[distinct_indices], hashes[distinct_indices].view(np.int64)


def build_shingle_tokens(
    texts: DataFrame, width: int, materialize: MaterializeFn
) -> DataFrame:
    """Return each ``key`` with its shingle set ``size`` and the sorted ``tokens`` of shingles shared with another text.

    Only shared shingles can contribute to an overlap. Shingles are shuffled by hash and then by key, packed many to
    a row both times. Very common shingles are already known to be shared, so they are bucketed by key from the start.
    """
    sample_counts = materialize(_count_sampled_shingles(texts, width))
    sample_size = sample_counts.selectExpr("coalesce(sum(count), 0)").first()[0]
    sc = texts.sparkSession.sparkContext
    buckets = max(
        sample_size * _SAMPLE_STEP // _POSTINGS_PER_BUCKET, sc.defaultParallelism
    )
    common = most_frequent(
        sample_counts.filter(f"count >= {_MIN_SAMPLE_COUNT}"), _MAX_COMMON_SHINGLES
    ).sort_by("hash")
    with_sentinel = (
        np.append(common["hash"], np.iinfo(np.int64).max),
        np.append(common["count"], 0) * _SAMPLE_STEP,
    )
    common = sc.broadcast(with_sentinel)

    partition_fn = partial(
        _partition_shingles, width=width, buckets=buckets, common=common
    )
    postings = texts.select("key", "text").mapInArrow(
        partition_fn, f"{_PACKED_SCHEMA}, are_sizes boolean"
    )
    ranked = postings.groupBy("bucket").applyInArrow(
        lambda table: _rank_shared_shingles(table, buckets, common), _PACKED_SCHEMA
    )
    return ranked.groupBy("bucket").applyInArrow(
        _collect_tokens_by_key, "key bigint, size bigint, tokens array<bigint>"
    )


def _count_sampled_shingles(texts: DataFrame, width: int) -> DataFrame:
    def hash_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            yield pa.record_batch(
                {"hash": compute_shingle_sets(batch["text"], width)[1]}
            )

    sample = texts.filter(f"pmod(xxhash64(key), {_SAMPLE_STEP}) = 0").select("text")
    return sample.mapInArrow(hash_shingles, "hash bigint").groupBy("hash").count()


def _estimate_frequencies(hashes: np.ndarray, common: Broadcast) -> np.ndarray:
    common_hashes, frequencies = common.value
    indices = np.searchsorted(common_hashes, hashes)
    return np.where(common_hashes[indices] == hashes, frequencies[indices], 0)


def _partition_shingles(
    batches: Batches, width: int, buckets: int, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        row_ids, hashes = compute_shingle_sets(batch["text"], width)
        keys = batch["key"].to_numpy()
        key_buckets = mix64(keys).view(np.int64) % buckets
        target_buckets = np.where(
            _estimate_frequencies(hashes, common),
            key_buckets[row_ids],
            hashes % buckets,
        )
        sizes = np.bincount(row_ids, minlength=len(keys))
        for are_sizes, columns in (
            (False, (target_buckets, keys[row_ids], hashes)),
            (True, (key_buckets, keys, sizes)),
        ):
            packed = _pack_buckets(*columns, _HASH_BYTES)
            yield packed.append_column("are_sizes", pa.repeat(are_sizes, len(packed)))


def _rank_shared_shingles(
    bucket: pa.Table, buckets: int, common: Broadcast
) -> pa.Table:
    """Convert a bucket's shared shingles to tokens. Set sizes pass through unchanged, so they sort before any token."""
    size_keys, sizes = _unpack_bucket(bucket.filter(bucket["are_sizes"]), _HASH_BYTES)
    keys, hashes = _unpack_bucket(
        bucket.filter(pc.invert(bucket["are_sizes"])), _HASH_BYTES
    )
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts, counts = find_runs(hashes)
    estimates = _estimate_frequencies(hashes[starts], common)
    frequencies = np.repeat(np.where(estimates, estimates, counts), counts)
    shared_indices = np.flatnonzero(frequencies > 1)
    ranks = np.minimum(3 * np.log2(frequencies[shared_indices] + 0.5), 127).astype(
        np.int64
    )
    keys = np.concatenate([size_keys, keys[order[shared_indices]]])
    tokens = np.concatenate([sizes, ranks << 8 * _HASH_BYTES | hashes[shared_indices]])
    return pa.table(
        _pack_buckets(mix64(keys).view(np.int64) % buckets, keys, tokens, 8)
    )


def _collect_tokens_by_key(bucket: pa.Table) -> pa.Table:
    keys, tokens = _unpack_bucket(bucket, 8)
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    tokens = tokens[order]
    for key_tokens in np.split(tokens, starts[1:]):
        key_tokens.sort()
    token_lists = list_array(np.delete(tokens, starts), lengths - 1)
    return pa.table(
        {"key": keys[order[starts]], "size": tokens[starts], "tokens": token_lists}
    )


def _pack_buckets(
    buckets: np.ndarray, keys: np.ndarray, values: np.ndarray, value_bytes: int
) -> pa.RecordBatch:
    """Pack each bucket into one row holding its keys and the low ``value_bytes`` bytes of each value."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, lengths = find_runs(buckets[order])
    offsets = lengths_to_offsets(lengths)
    packed = binary_array(
        values[order].view(np.uint8).reshape(-1, 8)[:, :value_bytes], offsets
    )
    columns = {
        "bucket": buckets[order[starts]],
        "keys": binary_array(keys[order], offsets),
        "values": packed,
    }
    return pa.record_batch(columns)


def _unpack_bucket(bucket: pa.Table, value_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    keys, packed = (
        raw_bytes(bucket[name].combine_chunks())[0] for name in ("keys", "values")
    )
    values = np.pad(packed.reshape(-1, value_bytes), ((0, 0), (0, 8 - value_bytes)))
    return keys.view(np.int64), values.view(np.int64).ravel()
