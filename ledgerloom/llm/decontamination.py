"""Detect exact and approximate benchmark contamination in documents using a q-gram filter (Rasmussen, Stoye
and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length", 2006).

Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space. The *passages* of an
item are its sliding windows of ``passage`` characters, or the whole item if it is shorter. A document is
contaminated if it contains a passage within that passage's edit budget. An item that is too short to allow any edit
must match exactly, on word boundaries.

By the q-gram lemma, such a match shares at least ``length + 1 - q * (edits + 1)`` q-grams with the passage, all on
``edits + 1`` adjacent diagonals. Shared q-grams are counted in overlapping bands of diagonals, and only the bands
that reach this threshold are aligned. Items too short to have such a threshold are indexed with a smaller q, so the
filter has no false negatives.

Null and empty documents are never contaminated. Items without a letter or digit match nothing, duplicate items are
counted once, and a null ``item_id`` is reported as null. Matches never span documents, texts are never truncated,
duplicate document rows are evaluated independently, and an empty benchmark flags no documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import named
from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    split_by_weight,
    concat_ranges,
    find_runs,
)
from ledgerloom.llm.batches import (
    MEBIBYTE,
    SPACE,
    Batches,
    normalize_characters,
    split_batches,
)
from ledgerloom.llm.frames import KeyedDocuments
from ledgerloom.scale.ordering import with_global_row_number

# Sections per broadcast block: at most 17 million characters, or about 40,000 questions. Items are indexed as
# overlapping sections four passages long. A larger benchmark requires one scan of the documents per block.
DEFAULT_BLOCK_SECTIONS = 65_536
# Shorter items, such as "The.", also occur in clean documents. They are reported but never cause a document to be dropped.
DEFAULT_MIN_DROP_CHARS = 24

_PASSAGES_PER_SECTION = 4
_SLICE_BYTES = MEBIBYTE // 4
_HITS_AT_ONCE = 1_000_000
_BANDS_PER_BATCH = 2_000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATCH_SCHEMA = "key bigint, item_id bigint, start bigint, end bigint, edits bigint"


@dataclass(frozen=True)
class MatchConfig:
    """Approximate matching parameters. The defaults match about ten words with at most one edit per ten characters."""

    passage: int = 64
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        if (
            self.q < 1
            or self.error_rate < 0
            or self.longest_gram(self.passage) < self.q
        ):
            raise ValueError(
                "at this error rate a match need not hold any q-gram; lower q"
            )

    @property
    def stride(self) -> int:
        """Number of adjacent passages that can be pruned together by aligning their common substring."""
        return max(1, self.passage // 4)

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of this length."""
        return int(self.error_rate * length)

    def longest_gram(self, length: int) -> int:
        """Return the largest q for which any match within the edit budget leaves at least one q-gram intact."""
        return length // (self.budget(length) + 1)

    def q_for(self, length: int) -> int:
        """Return the q for a section: the configured q, a fallback valid for all shorter passages, or 0 for exact matching."""
        length = min(length, self.passage)
        if not self.budget(length) and length < self.passage:
            return 0
        if self.longest_gram(length) >= self.q:
            return self.q
        return min(
            self.longest_gram(n_chars)
            for n_chars in range(1, self.passage)
            if self.budget(n_chars)
        )


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_sections: int = DEFAULT_BLOCK_SECTIONS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag and ``matches``, with one match per benchmark item found.

    A match has the ``item_id``, the minimum ``edits`` over its passages, and the character span from the ``start`` of
    the first matched passage (accurate to within its edit distance) to the ``end`` of the last.
    """
    keyed_docs = KeyedDocuments(documents)
    passage_matches = _find_passage_matches(
        keyed_docs.texts,
        _build_benchmark_sections(benchmark, matching),
        matching,
        block_sections,
    )
    item_matches = passage_matches.groupBy("key", "item_id").agg(
        *named(start="min(start)", end="max(end)", edits="min(edits)")
    )
    doc_matches = item_matches.groupBy("key").agg(
        *named(matches="sort_array(collect_list(struct(item_id, start, end, edits)))")
    )
    joined = keyed_docs.texts.select("key", "doc_id").join(doc_matches, "key", "left")
    return joined.selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    min_chars: int = DEFAULT_MIN_DROP_CHARS,
) -> DataFrame:
    """Drop documents that match a passage of any benchmark item (``item_id``, ``text``) of at least ``min_chars``."""
    keyed_docs = KeyedDocuments(documents)
    sections = _build_benchmark_sections(benchmark, matching).filter(
        f"length(section) >= {min(min_chars, matching.passage)}"
    )
    passage_matches = _find_passage_matches(
        keyed_docs.texts, sections, matching, DEFAULT_BLOCK_SECTIONS
    )
    return keyed_docs.join(passage_matches.select("key").distinct(), "left_anti")


def _build_benchmark_sections(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    items = benchmark.selectExpr("bigint(item_id) AS item_id", "string(text) AS text")
    return items.mapInArrow(
        partial(_split_into_sections, matching=matching),
        "item_id bigint, section string",
    ).distinct()


def _find_passage_matches(
    texts: DataFrame, sections: DataFrame, matching: MatchConfig, block_sections: int
) -> DataFrame:
    numbered_sections = with_global_row_number(
        sections, ["item_id", "section"], "position"
    )
    block_matches = []
    for block_start in range(1, max(numbered_sections.count(), 1) + 1, block_sections):
        block = numbered_sections.filter(
            f"position >= {block_start} AND position < {block_start + block_sections}"
        ).toArrow()
        scan_fn = partial(
            _scan,
            block=texts.sparkSession.sparkContext.broadcast(block),
            matching=matching,
        )
        block_matches.append(
            texts.select("key", "text").mapInArrow(scan_fn, _MATCH_SCHEMA)
        )
    return reduce(DataFrame.union, block_matches)


def _split_into_sections(
    batches: Batches, matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Normalize items and split them into overlapping sections, so that every passage is fully contained in a section."""
    step = matching.stride * (
        (_PASSAGES_PER_SECTION - 1) * matching.passage // matching.stride
    )
    for batch in split_batches(batches, "text", MEBIBYTE):
        normalized = (
            normalize_characters(batch["text"], "LMN", gap=1)
            .points.tobytes()
            .decode("utf-32-le")
        )
        row_indices, sections = [], []
        for row_index, text in enumerate(map(str.strip, normalized.split("\0")[1:-1])):
            if text:
                for start in range(0, max(len(text) - matching.passage, 1), step):
                    row_indices.append(row_index)
                    sections.append(text[start : start + step + matching.passage])
        if row_indices:
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(row_indices), "section": sections}
            )


def _scan(
    batches: Batches, block: Broadcast, matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    gap = matching.budget(matching.passage) + 1
    indexes = []
    unique_lengths, inverse_indices = np.unique(
        pc.utf8_length(block.value["section"]), return_inverse=True
    )
    gram_sizes = np.array(
        [matching.q_for(length) for length in unique_lengths.tolist()]
    )[inverse_indices]
    for q in np.unique(gram_sizes).tolist():
        entries = block.value.filter(gram_sizes == q)
        sections = entries["section"].to_pylist()
        index = _QGramIndex(sections, matching, q) if q else _PhraseIndex(sections)
        indexes.append((entries["item_id"].combine_chunks(), index))
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        text = normalize_characters(batch["text"], "LMN", gap)
        for item_ids, index in indexes:
            for section_ids, length, end, edits in index.matches(text.points):
                if len(section_ids):
                    row_indices = np.searchsorted(text.starts, end - 1, "right") - 1
                    start = np.maximum(end - length, text.starts[row_indices] + gap)
                    span = {
                        "start": text.places[start],
                        "end": text.places[end - 1] + 1,
                        "edits": edits,
                    }
                    yield pa.record_batch(
                        {
                            "key": batch["key"].take(row_indices),
                            "item_id": item_ids.take(section_ids),
                            **span,
                        }
                    )


class _PhraseIndex:
    """Index of short items, grouped by length and sorted, for exact matching on word boundaries."""

    def __init__(self, phrases: list[str]):
        self._by_length = {}
        for length in set(map(len, phrases)):
            phrase_ids = sorted(
                (i for i, phrase in enumerate(phrases) if len(phrase) == length),
                key=phrases.__getitem__,
            )
            self._by_length[length] = np.array(
                [phrases[phrase_id] for phrase_id in phrase_ids]
            ), np.array(phrase_ids)

    def matches(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the phrase id, length, end offset and edit distance (always 0) of all matches, batched by phrase length."""
        is_separator = text <= SPACE
        word_starts = np.flatnonzero(is_separator[:-1] & ~is_separator[1:]) + 1
        for length, (phrases, phrase_ids) in self._by_length.items():
            starts = word_starts[is_separator.take(word_starts + length, mode="clip")]
            windows = (
                text.take(starts[:, None] + np.arange(length), mode="clip")
                .view(phrases.dtype)
                .ravel()
            )
            lower_bounds = np.searchsorted(phrases, windows)
            counts = np.searchsorted(phrases, windows, "right") - lower_bounds
            matched_ids = phrase_ids[concat_ranges(lower_bounds, counts)]
            ends = np.repeat(starts + length, counts)
            yield np.stack(
                [matched_ids, np.full_like(ends, length), ends, np.zeros_like(ends)]
            )


class _QGramIndex:
    """Inverted index of q-gram positions in a block of sections. Hash collisions only inflate the hit counts."""

    def __init__(self, sections: list[str], matching: MatchConfig, q: int):
        self._matching, self._q = matching, q
        self._points = np.frombuffer("".join(sections).encode("utf-32-le"), np.uint32)
        self._lengths = np.array([len(section) for section in sections])
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._passages = np.minimum(self._lengths, matching.passage)
        self._budgets = np.array(
            [matching.budget(length) for length in self._passages.tolist()]
        )
        self._bounds = self._passages + 1 - q * (self._budgets + 1)
        self.max_edits = matching.budget(matching.passage)
        # A band is two adjacent strips of diagonals. Each strip is wider than the maximum diagonal shift within a match.
        self._strip_bits = self.max_edits.bit_length()
        self._reach = _PASSAGES_PER_SECTION * matching.passage

        gram_counts = self._lengths - q + 1
        self._slot_bits = min(23, int(gram_counts.sum() * 16).bit_length())
        slots = self._slots(self._points)[concat_ranges(self._starts, gram_counts)]
        # Postings are bit-packed: adding a text position gives the section id in the high 32 bits and the shifted diagonal below.
        self._postings = (
            segment_ids(gram_counts) << 32 | self._reach - concat_ranges(0, gram_counts)
        )[np.argsort(slots)]
        self._firsts = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._occupied = np.diff(self._firsts) > 0

    def matches(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the section id, length, end offset and edit distance of all matching passages, in batches."""
        for section_ids, diagonals in self.promising_bands(text):
            yield from self.verify(text, section_ids, diagonals)

    def promising_bands(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the section id and lowest diagonal of the candidate bands that reach the q-gram threshold, in batches."""
        slots = self._slots(text)
        positions = np.flatnonzero(self._occupied.take(slots))
        slots = slots[positions].astype(np.intp)
        posting_starts = self._firsts[slots]
        counts = self._firsts[slots + 1] - posting_starts
        for chunk in split_by_weight(counts, _HITS_AT_ONCE):
            window = slice(
                chunk.start, chunk.stop + self._matching.passage + self.max_edits
            )
            hits = self._postings[
                concat_ranges(posting_starts[window], counts[window])
            ] + np.repeat(positions[window], counts[window])
            hits = np.sort(hits >> self._strip_bits)
            run_starts, hit_counts = find_runs(hits)
            strips = hits[run_starts]
            hit_counts[:-1] += hit_counts[1:] * (np.diff(strips) == 1)
            candidates = np.flatnonzero(hit_counts >= self._bounds.min())
            bands = strips[candidates] << self._strip_bits
            bands = bands[hit_counts[candidates] >= self._bounds[bands >> 32]]
            for batch_start in range(0, len(bands), _BANDS_PER_BATCH):
                band_batch = bands[batch_start : batch_start + _BANDS_PER_BATCH]
                yield band_batch >> 32, (band_batch & 0xFFFFFFFF) - self._reach

    def verify(
        self, text: np.ndarray, section_ids: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Align each band with its section's passages and yield the section id, length, end and edits of the matches.

        Each group of ``stride`` adjacent passages shares a substring, the *core*, whose edit distance is a lower bound
        for all of them. Cores are aligned first, and passages are aligned only if their core is within the edit budget.
        """
        stride = self._matching.stride
        max_offsets = (self._lengths - self._passages)[section_ids]
        counts = (max_offsets + stride - 1) // stride + 1
        core_bands = segment_ids(counts)
        core_offsets = concat_ranges(0, counts) * stride
        core_lengths = self._passages[section_ids] - (stride - 1) * (max_offsets > 0)
        matched_cores, _, _ = self._align(
            text,
            section_ids[core_bands],
            diagonals[core_bands],
            core_offsets,
            core_lengths[core_bands],
        )
        for batch_start in range(0, len(matched_cores), _BANDS_PER_BATCH):
            core_batch = matched_cores[batch_start : batch_start + _BANDS_PER_BATCH]
            min_offsets = np.maximum(core_offsets[core_batch] - stride + 1, 0)
            counts = (
                np.minimum(
                    core_offsets[core_batch], max_offsets[core_bands[core_batch]]
                )
                - min_offsets
                + 1
            )
            band_ids = np.repeat(core_bands[core_batch], counts)
            lengths = self._passages[section_ids[band_ids]]
            matched, ends, edits = self._align(
                text,
                section_ids[band_ids],
                diagonals[band_ids],
                concat_ranges(min_offsets, counts),
                lengths,
            )
            yield np.stack(
                [section_ids[band_ids[matched]], lengths[matched], ends, edits]
            )

    def _align(
        self,
        text: np.ndarray,
        section_ids: np.ndarray,
        diagonals: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute banded edit distances for section substrings. Return the index, end and edits of those within budget."""
        section_pos = self._starts[section_ids] + offsets
        text_pos = diagonals + offsets - self.max_edits
        band_offsets = np.arange(
            (2 << self._strip_bits) + 2 * self.max_edits, dtype=np.int32
        )[:, None]
        costs = np.zeros((len(band_offsets), len(section_ids)), np.int32)
        active = np.arange(len(section_ids))
        budgets = self._budgets[section_ids]
        matches, length = [], 0
        while len(active):
            mismatches = (
                text.take(text_pos + length + band_offsets, mode="clip")
                != self._points[section_pos + length]
            )
            next_costs = costs + mismatches
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            length += 1
            edits = costs.min(axis=0)
            within_budget = edits <= budgets[active]
            is_complete = lengths[active] == length
            if (is_match := within_budget & is_complete).any():
                ends = text_pos[is_match] + length + costs[:, is_match].argmin(axis=0)
                matches.append(np.stack([active[is_match], ends, edits[is_match]]))
            if not (still_active := within_budget & ~is_complete).all():
                active = active[still_active]
                section_pos = section_pos[still_active]
                text_pos = text_pos[still_active]
                costs = costs.compress(still_active, axis=1)
        return np.concatenate([np.empty((3, 0), np.int64), *matches], axis=1)

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(code_points) - self._q + 1, 0), np.uint32)
        for offset in range(self._q):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> (32 - self._slot_bits)
