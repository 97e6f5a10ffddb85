"""Convert Arrow text columns to bytes, words or characters for vectorized processing within a task."""

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from ledgerloom.llm.arrays import lengths_to_offsets, split_by_weight

Batches = Iterable[pa.RecordBatch]

MEBIBYTE = 1 << 20
SPACE = ord(" ")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: the vocabulary, a vocabulary index per occurrence, and a word count per text."""

    distinct: pa.Array
    ids: np.ndarray
    counts: np.ndarray


class NormalizedTexts(NamedTuple):
    """Concatenated code points, the position of each in its original text, and the start offset of each text."""

    points: np.ndarray
    places: np.ndarray
    starts: np.ndarray


def split_batches(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``max_bytes`` in ``column``, which bounds a task's memory usage."""
    for batch in batches:
        for row_slice in split_by_weight(byte_lengths(batch[column]), max_bytes):
            yield batch[row_slice]


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each range of elements into one binary value. Elements may be numbers of any width or matrix rows."""
    element_bytes = elements.itemsize * int(np.prod(elements.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * element_bytes),
        pa.py_buffer(elements.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(elements: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split the elements into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), elements
    )


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        word_lists.value_lengths().fill_null(0).to_numpy(),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64, len(words))


def normalize_characters(texts: pa.Array, categories: str, gap: int) -> NormalizedTexts:
    """Lowercase the texts and collapse each run of characters outside the Unicode ``categories`` to one space.

    ``gap`` zeros are inserted before each text and after the last. ``starts`` points to each text's leading padding.
    """
    strings = texts.fill_null("").to_pylist()
    padding = " " * gap
    code_points = np.frombuffer(
        padding.join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    lookup_table = np.zeros(int(code_points.max()) + 1, np.uint32)
    lookup_table[code_points] = SPACE
    for code_point in np.flatnonzero(lookup_table).tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup_table[code_point] = ord(chr(code_point).upper()[0].lower()[0])
    code_points = lookup_table[code_points]

    starts = lengths_to_offsets(
        np.array([len(string) + gap for string in strings], np.int64)
    )
    code_points[(starts[:, None] + np.arange(gap)).ravel()] = 0
    retained_indices = np.flatnonzero(
        (code_points != SPACE) | np.roll(code_points > SPACE, 1)
    )
    output_starts = np.searchsorted(retained_indices, starts)
    source_positions = retained_indices - np.repeat(
        starts + gap, np.diff(output_starts, append=len(retained_indices))
    )
    return NormalizedTexts(
        code_points[retained_indices], source_positions, output_starts[:-1]
    )
