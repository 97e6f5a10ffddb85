"""Composing a batch of texts with a compiled SentencePiece model, and taking the shortest paths.

No piece spans two bytes that are neighbours in none, so the lattice narrows to one state between them. Texts are
cut there, and each distinct *segment* is solved once. All segments advance together, one byte per step.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    split_by_weight,
    concat_ranges,
    find_runs,
)
from ledgerloom.llm.batches import binary_array, byte_lengths, list_array, raw_bytes
from ledgerloom.llm.piece_model import SPACE_MARK, PieceTables

_LATTICE_BYTES = 1 << 17
_MEMO_BITS = 20
# With fewer arcs than this leaving a position, a plain loop is faster than a step over arrays.
_MIN_ARCS_PER_STEP = 48


class _IntegerMap:
    """A hash table from integers to integers that looks up whole arrays; a missing key gives -1."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._bits = (4 * len(keys) + 1).bit_length()
        homes = _slots(keys, self._bits)
        order = np.argsort(homes)
        steps = np.arange(len(keys))
        slots = np.maximum.accumulate(homes[order] - steps) + steps
        self._keys, self._values = np.full(
            (2, (1 << self._bits) + len(keys) + 1), -1, np.int64
        )
        self._keys[slots], self._values[slots] = keys[order], values[order]

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = _slots(keys, self._bits)
        found = self._keys.take(slots)
        probing = np.flatnonzero((found != keys) & (found >= 0))
        while len(probing):
            slots[probing] += 1
            found = self._keys.take(slots[probing])
            probing = probing[(found != keys[probing]) & (found >= 0)]
        return self._values.take(slots)


class Transducer:
    """The cascade of normaliser, lexicon and merge filter, ready to be composed with inputs inside a task."""

    def __init__(self, tables: PieceTables):
        self._tables = tables
        self._transitions = _IntegerMap(*tables.transitions)
        self._merges = None if tables.merges is None else _IntegerMap(*tables.merges)
        self._memo = np.full(1 << _MEMO_BITS, -1, np.int64)
        self._first_byte_label = len(tables.ids) - 256
        arcs, targets = tables.transitions
        last_bytes = np.zeros(len(targets) + 1, np.int64)
        last_bytes[targets] = arcs & 0xFF
        self._joined = np.arange(1 << 16) & 0xC0 == 0x80
        self._joined[(last_bytes[arcs >> 8] << 8 | arcs & 0xFF)[arcs > 0xFF]] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """The piece ids of each text; none for null."""
        data, offsets = raw_bytes(self._normalise(texts.fill_null("")))
        is_cut = np.ones(len(data) + 1, bool)
        is_cut[1:-1] = ~self._joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        segments = binary_array(data, cuts).dictionary_encode()
        distinct = segments.dictionary
        paths = [
            self._shortest_paths(distinct[part])
            for part in split_by_weight(byte_lengths(distinct), _LATTICE_BYTES)
        ]
        pieces = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *paths]).take(
            segments.indices
        )
        ids = pieces.values.to_numpy()
        firsts = pieces.offsets.to_numpy()[np.searchsorted(cuts, offsets)]

        unknown = np.flatnonzero(ids == self._tables.unknown_id)
        continuing = np.setdiff1d(unknown[1:][np.diff(unknown) == 1], firsts)
        return list_array(
            np.delete(ids, continuing),
            np.diff(firsts - np.searchsorted(continuing, firsts)),
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        """Each step is a deterministic transducer, so composing it with a text just gives another text."""
        if self._tables.character_map:
            texts = _apply_character_map(texts, self._tables.character_map)
        if self._tables.squeeze_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                " " + SPACE_MARK,
            )
        if self._tables.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _compose(self, data: np.ndarray, remaining: np.ndarray) -> list[np.ndarray]:
        """Source, target and label of every arc of the lattice, whose states are places in the data."""
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        widths = np.diff(starts, append=len(data))
        arcs, has_piece = [], np.zeros(len(starts), bool)
        characters = np.arange(len(starts))
        sources = starts
        states = np.zeros_like(starts)
        length = 0
        while len(sources):
            states = self._transitions.get(states << 8 | data[sources + length])
            length += 1
            alive = np.flatnonzero(states >= 0)
            labels = self._tables.emitted[states[alive]]
            final = alive[labels >= 0]
            arcs.append((sources[final], sources[final] + length, labels[labels >= 0]))
            if length <= 4:
                has_piece[characters[final]] |= widths[characters[final]] == length
            alive = alive[remaining[sources[alive]] > length]
            characters = characters[alive]
            sources = sources[alive]
            states = states[alive]
        lone = concat_ranges(starts[~has_piece], widths[~has_piece])
        arcs.append(
            (lone, lone + 1, self._first_byte_label + data[lone].astype(np.int64))
        )
        return [np.concatenate(column) for column in zip(*arcs, strict=True)]

    def _shortest_paths(self, segments: pa.Array) -> pa.Array:
        """Relax the arcs in topological order, in the (min, +) semiring, and follow the best ones back.

        The merge filter leaves one way to reach a place, so its state is simply the label that arrived there.
        """
        data, offsets = raw_bytes(segments)
        lengths = np.diff(offsets)
        places = concat_ranges(0, lengths)
        sources, targets, labels = self._compose(
            data, np.repeat(lengths, lengths) - places
        )
        depths = places[sources].astype(np.min_scalar_type(lengths.max()))
        order = np.argsort(depths, kind="stable")
        sources, targets, labels = (
            np.where(depths > 0, sources, 0)[order],
            targets[order],
            labels[order],
        )

        costs = np.full(len(data) + 1, np.inf)
        previous = np.zeros(len(data) + 1, np.int64)
        costs[0], arrived = 0, np.full(len(data) + 1, self._first_byte_label)
        firsts, counts = find_runs(depths[order])
        wide = np.flatnonzero(counts >= _MIN_ARCS_PER_STEP).max(initial=-1) + 1
        for first, count in zip(
            firsts[:wide].tolist(), counts[:wide].tolist(), strict=True
        ):
            source, target, label = (
                column[first : first + count] for column in (sources, targets, labels)
            )
            cost = costs[source] + self._tables.weights[label]
            better = np.flatnonzero(cost < costs[target])
            better = better[self._may_follow(arrived[source[better]], label[better])]
            target = target[better]
            costs[target], previous[target], arrived[target] = (
                cost[better],
                source[better],
                label[better],
            )

        verdicts: dict[tuple[int, int], bool] = {}
        rest = (
            memoryview(column[counts[:wide].sum() :])
            for column in (sources, targets, labels)
        )
        cost_at, label_at, source_at, weight = map(
            memoryview, (costs, arrived, previous, self._tables.weights.copy())
        )
        for source, target, label in zip(*rest, strict=True):
            if (cost := cost_at[source] + weight[label]) < cost_at[target]:
                if (pair := (label_at[source], label)) not in verdicts:
                    verdicts[pair] = self._may_follow(*np.array(pair)[:, None])[0]
                if verdicts[pair]:
                    cost_at[target], source_at[target], label_at[target] = (
                        cost,
                        source,
                        label,
                    )

        path = _ancestors(offsets[1:], previous)
        return list_array(
            self._tables.ids[arrived[path]],
            np.diff(np.searchsorted(path, offsets, "right")),
        )

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The arcs of the merge filter, which are too many to compile: each is worked out on first use."""
        if self._merges is None:
            return np.ones(len(left), bool)
        pairs = left << 31 | right
        slots = _slots(pairs, _MEMO_BITS)
        entries = self._memo.take(slots)
        if len(missing := np.flatnonzero(entries >> 1 != pairs)):
            new, inverse = np.unique(pairs[missing], return_inverse=True)
            verdicts = new << 1 | self._stay_apart(*divmod(new, 1 << 31))
            self._memo[slots[missing]] = entries[missing] = verdicts[inverse]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay how both pieces are made, best merge first, and see if one across their border ever comes first."""
        histories = self._tables.histories
        scores = self._tables.scores
        apart = np.ones(len(left), bool)
        open_pairs = np.arange(len(left))
        left_steps, right_steps = np.zeros((2, len(left)), np.int64)
        while len(open_pairs):
            left_next, _, left_edge = histories[
                left[open_pairs], left_steps[open_pairs]
            ].T
            right_next, right_edge, _ = histories[
                right[open_pairs], right_steps[open_pairs]
            ].T
            across = scores[
                self._merges.get(left_edge.astype(np.int64) << 32 | right_edge)
            ]
            merged = (across > scores[left_next]) & (across >= scores[right_next])
            apart[open_pairs[merged]] = False
            left_first = scores[left_next] >= scores[right_next]
            left_steps[open_pairs] += left_first
            right_steps[open_pairs] += ~left_first
            open_pairs = open_pairs[~merged & ((left_next >= 0) | (right_next >= 0))]
        return apart


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - bits)).view(np.int64)


def _ancestors(ends: np.ndarray, previous: np.ndarray) -> np.ndarray:
    """The states on the way back from the ends to state 0, in order. The jumps double in length at each step."""
    path = ends
    while len(further := previous[path][previous[path] > 0]):
        path = np.concatenate([path, further])
        previous = previous[previous]
    return np.sort(path)


def _apply_character_map(texts: pa.Array, character_map: bytes) -> pa.Array:
    """Apply a model's rules, longest match first. They are stored as a double-array trie and a pool of outputs."""
    size = int.from_bytes(character_map[:4], "little")
    units = np.frombuffer(character_map, "<u4", size // 4, 4).astype(np.int64)
    pool = character_map[4 + size :]
    jumps = units >> 10 << (units >> 6 & 8)
    data, offsets = raw_bytes(texts)
    limits = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))
    ends, outputs = np.zeros((2, len(data)), np.int32)
    sources = np.flatnonzero(data & 0xC0 != 0x80)
    states = np.full(len(sources), jumps[0])
    length = 0
    while len(sources):
        states ^= data[sources + length]
        alive = units[states] & 0x800000FF == data[sources + length]
        sources = sources[alive]
        states = states[alive]
        length = length + 1
        final = units[states] & 0x100 > 0
        states = states ^ jumps[states]
        ends[sources[final]], outputs[sources[final]] = (
            sources[final] + length,
            units[states[final]] & 0x7FFFFFFF,
        )
        alive = sources + length < limits[sources]
        sources, states = sources[alive], states[alive]

    rewritten, content = [], data.tobytes()
    for done, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        parts = []
        for source in (done + np.flatnonzero(ends[done:end])).tolist():
            if source >= done:
                parts += (
                    content[done:source],
                    pool[outputs[source] : pool.index(0, outputs[source])],
                )
                done = ends[source]
        rewritten.append(b"".join([*parts, content[done:end]]))
    return pa.array(rewritten, pa.string())
