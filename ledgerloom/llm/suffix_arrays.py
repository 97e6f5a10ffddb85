"""Executor-side routines that sample and sort suffixes, and verify candidate matches over the full window length.

A *window* is a substring of ``length`` bytes. Its *anchor* is its minimizer: a position chosen from its content
alone, early enough that a prefix of ``depth`` bytes (the *head*) fits inside the window. Identical windows therefore
have identical heads at the same offset, so a suffix array of only the anchored suffixes, about one in 85, finds
every repeated window (Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ledgerloom.llm.arrays import GOLDEN_RATIO_64, segment_ids, concat_ranges, find_runs
from ledgerloom.llm.batches import binary_array, raw_bytes

# Each suffix anchors ``windows`` consecutive windows of text ``key``. The first begins at byte ``start``, ``lead``
# bytes before the suffix. In periodic text, the next ``echo`` windows repeat them. ``copy`` numbers identical heads
# within one batch of texts and acts as a salt for hot heads. ``matched`` is true if the head has a known duplicate.
SUFFIX_SCHEMA = "head binary, copy int, matched boolean, key bigint, start int, lead int, windows int, echo int"

_TILE_SIZE = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SamplingConfig:
    """The ``length`` of the repeats to find and the suffix sort ``depth``. The depth affects only performance."""

    length: int = 200
    depth: int = 32

    def __post_init__(self) -> None:
        if not 8 <= self.depth <= self.length:
            raise ValueError("depth must be at least 8 and at most the length")

    @property
    def max_lead(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.length - self.depth

    @property
    def packed_suffix(self) -> str:
        """A SQL expression that packs a suffix's ``start``, ``lead`` and ``windows`` into one bigint."""
        return f"(start * {self.length}L + lead) * {self.length} + windows"


def build_suffix_array(
    texts: pa.RecordBatch, sampling: SamplingConfig
) -> pa.RecordBatch:
    """Return the anchored suffixes of a batch of (``key``, ``text``) rows, sorted by head."""
    data, offsets = raw_bytes(texts["text"])
    padded = np.pad(data, (0, _TILE_SIZE + 2 * sampling.length))
    anchors = [
        _find_anchors(padded, offsets, offset, sampling)
        for offset in range(0, len(data) + 1, _TILE_SIZE)
    ]
    starts, leads, windows, repeats = np.concatenate(anchors, axis=1)

    heads = sliding_window_view(padded, sampling.depth)[starts + leads]
    order = np.argsort(_as_strings(heads), kind="stable")
    _, run_lengths = find_runs(_as_strings(heads)[order])
    rows = np.searchsorted(offsets, starts, "right") - 1
    int_columns = {
        "start": starts - offsets[rows],
        "lead": leads,
        "windows": windows,
        "echo": repeats,
    }
    return pa.record_batch(
        {
            "head": binary_array(heads[order], np.arange(len(heads) + 1)),
            "copy": concat_ranges(0, run_lengths).astype(np.int32),
            "matched": np.repeat(run_lengths > 1, run_lengths) | (repeats[order] > 0),
            "key": texts["key"].take(rows[order]),
            **{
                name: values[order].astype(np.int32)
                for name, values in int_columns.items()
            },
        }
    )


def with_contexts(texts: pa.RecordBatch, sampling: SamplingConfig) -> pa.RecordBatch:
    """Explode each text's packed ``suffixes`` into rows, adding the bytes their windows span as ``context``."""
    data, offsets = raw_bytes(texts["text"])
    rows = segment_ids(texts["suffixes"].value_lengths().to_numpy())
    packed_positions, windows = np.divmod(
        texts["suffixes"].flatten().to_numpy(), sampling.length
    )
    starts, leads = np.divmod(packed_positions, sampling.length)
    content = data.tobytes()
    context_starts = offsets[rows] + starts
    bounds = zip(
        context_starts.tolist(),
        (context_starts + windows + sampling.length - 1).tolist(),
        strict=True,
    )
    contexts = pa.array([content[start:end] for start, end in bounds], pa.binary())
    int_columns = {
        "start": np.int32(starts),
        "lead": np.int32(leads),
        "windows": np.int32(windows),
    }
    return pa.record_batch(
        {"key": texts["key"].take(rows), **int_columns, "context": contexts}
    )


def find_repeated_windows(
    suffixes: pa.RecordBatch, sampling: SamplingConfig
) -> pa.RecordBatch:
    """Return the runs (``key``, ``start``, ``windows``) of windows that occur more than once in the suffixes' contexts.

    The text after each anchor and the reversed text before it are sorted separately. Two windows with the same lead
    are equal if and only if, in both sort orders, every longest common prefix (LCP) between them is at least as long
    as that side of the window.
    """
    data, offsets = raw_bytes(suffixes["context"])
    keys, starts, leads, windows = (
        suffixes[name].to_numpy() for name in ("key", "start", "lead", "windows")
    )
    strings = sliding_window_view(np.pad(data, sampling.length), sampling.length)
    right_ranks, right_lcp = _sort_with_lcp(
        strings[offsets[:-1] + leads + sampling.length]
    )
    left_ranks, left_lcp = _sort_with_lcp(strings[:, ::-1][offsets[:-1] + leads])

    is_repeated = np.zeros((len(keys), sampling.max_lead + 3), bool)
    min_leads = leads - windows + 1
    for lead in range(sampling.max_lead + 1):
        rows = np.flatnonzero((min_leads <= lead) & (lead <= leads))
        right_group_ids = np.cumsum(right_lcp < sampling.length - lead)[
            right_ranks[rows]
        ]
        group_ids = right_group_ids << 32 | np.cumsum(left_lcp < lead)[left_ranks[rows]]
        order = np.argsort(group_ids)
        duplicates = np.flatnonzero(np.diff(group_ids[order]) == 0)
        is_repeated[rows[order[duplicates]], lead + 1] = is_repeated[
            rows[order[duplicates + 1]], lead + 1
        ] = True

    rows, edges = np.nonzero(is_repeated[:, 1:] != is_repeated[:, :-1])
    rows = rows[::2]
    low = edges[::2]
    high = edges[1::2]
    run_starts = (starts[rows] + leads[rows] - high + 1).astype(np.int32)
    run_lengths = (high - low).astype(np.int32)
    return pa.record_batch(
        {"key": keys[rows], "start": run_starts, "windows": run_lengths}
    )


def _find_anchors(
    data: np.ndarray, offsets: np.ndarray, tile_start: int, sampling: SamplingConfig
) -> np.ndarray:
    """Return the ``start``, ``lead``, ``windows`` and ``echo`` of each anchor for the windows starting in one tile."""
    tile = data[tile_start : tile_start + _TILE_SIZE + 2 * sampling.length]
    grams = np.ndarray(_TILE_SIZE + sampling.max_lead, np.uint64, tile, strides=1)
    minimizers = (grams * GOLDEN_RATIO_64) & ~_POSITION_MASK | np.arange(
        len(grams), dtype=np.uint64
    )
    width = 1
    while width <= sampling.max_lead:
        step = min(width, sampling.max_lead + 1 - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    low, high = np.searchsorted(offsets, [tile_start, tile_start + _TILE_SIZE], "right")
    bounds = offsets[low - 1 : high + 1] - tile_start
    text_starts = np.maximum(bounds[:-1], 0)
    valid_starts = concat_ranges(
        text_starts,
        np.maximum(
            np.minimum(bounds[1:] - sampling.length + 1, _TILE_SIZE) - text_starts, 0
        ),
    )
    run_starts, windows = find_runs(minimizers[valid_starts])
    starts = valid_starts[run_starts]
    leads = (minimizers[starts] & _POSITION_MASK).view(np.int64) - starts

    candidates = 1 + np.flatnonzero(
        (np.diff(starts) == windows[1:])
        & (np.diff(windows) == 0)
        & (np.diff(leads) == 0)
    )
    strings = sliding_window_view(tile, sampling.length + sampling.max_lead)
    lcp = _common_prefix_lengths(
        strings[starts[candidates]], strings[starts[candidates - 1]]
    )
    retained = np.delete(
        np.arange(len(starts)),
        candidates[lcp >= windows[candidates] + sampling.length - 1],
    )
    return np.stack(
        [
            starts[retained] + tile_start,
            leads[retained],
            windows[retained],
            np.add.reduceat(windows, retained) - windows[retained],
        ]
    )


def _sort_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort rank of each byte row and the LCP array (each sorted row's common prefix with its predecessor)."""
    order = np.argsort(_as_strings(strings), kind="stable")
    sorted_strings = strings[order]
    return np.argsort(order), np.concatenate(
        ([0], _common_prefix_lengths(sorted_strings[1:], sorted_strings[:-1]))
    )


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = left != right
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), left.shape[1])


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
