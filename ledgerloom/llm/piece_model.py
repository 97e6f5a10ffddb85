"""Parse a SentencePiece model file and compile it into lookup tables for three transducers.

* The *normaliser* applies the model's character normalisation rules, followed by its whitespace settings.
* The *lexicon* is a byte-level trie that emits a weighted piece at each final state, with byte fallback.
* For BPE models, the *merge filter* accepts only adjacent pieces that BPE would leave unmerged (Berglund and
  van der Merwe, "Formalizing BPE tokenization", 2023). BPE scores are ranks, so weights alone cannot express this.
"""

import struct
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceTables:
    """A compiled model. Labels are the piece ids followed by one label per fallback byte. Spaces are not escaped."""

    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool
    # Lexicon transitions from ``state * 256 + byte`` to the next state, and each state's output label (-1 if none).
    transitions: np.ndarray
    emitted: np.ndarray
    # Tropical weight and piece id for each label. Byte labels map to the unknown id if the model has no byte fallback.
    weights: np.ndarray
    ids: np.ndarray
    unknown_id: int
    # Decoded bytes for each piece id.
    surfaces: list[bytes]
    # BPE tables: a mapping from ``left << 32 | right`` to the merged piece, the scores, and each piece's merge history.
    # Each history step holds the next merged piece (-1 if none) and the current first and last symbols.
    merges: np.ndarray | None
    scores: np.ndarray
    histories: np.ndarray | None


def compile_model(model: bytes) -> PieceTables:
    """Compile a unigram or BPE model. Models with user-defined symbols or trailing space markers are rejected."""
    message = _parse_protobuf_fields(model)
    trainer, normaliser = (
        _parse_last_field_values(b"".join(message[field]))
        for field in (_TRAINER, _NORMALISER)
    )
    pieces = list(map(_parse_last_field_values, message[_PIECES]))
    piece_types = [piece.get(_TYPE, _NORMAL) for piece in pieces]
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    if (
        model_type not in (_UNIGRAM, _BPE)
        or trainer.get(_SPACE_AS_SUFFIX)
        or not normaliser.get(_ESCAPE_SPACES, 1)
    ):
        raise ValueError(
            "only unigram and BPE models with leading space marks are supported"
        )
    if _UNKNOWN not in piece_types or not set(piece_types) <= {
        _NORMAL,
        _UNKNOWN,
        _CONTROL,
        _BYTE,
    }:
        raise ValueError(
            "the model needs an unknown piece, and can have no user-defined or unused ones"
        )

    texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
    scores = np.array(
        [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    )
    vocabulary = {
        text: piece_id
        for piece_id, text in enumerate(texts)
        if piece_types[piece_id] == _NORMAL
    }
    unknown_id = piece_types.index(_UNKNOWN)
    ids = np.concatenate([np.arange(len(pieces)), np.full(256, unknown_id)]).astype(
        np.int32
    )
    surfaces = [
        text.encode() if piece_type == _NORMAL else b""
        for text, piece_type in zip(texts, piece_types, strict=True)
    ]
    surfaces[unknown_id] = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
    for piece_id in (
        piece_id
        for piece_id, piece_type in enumerate(piece_types)
        if piece_type == _BYTE
    ):
        surfaces[piece_id] = bytes.fromhex(texts[piece_id][3:5])
        ids[len(pieces) + surfaces[piece_id][0]] = piece_id

    merges = histories = None
    weights = -scores
    if model_type == _BPE:
        merges, histories, vocabulary = _build_merge_filter(vocabulary, scores.tolist())
        weights = np.zeros(len(pieces))
    is_char_start = np.arange(256) & 0xC0 != 0x80
    fallback_weights = (
        max(weights[list(vocabulary.values())], default=0) + _UNKNOWN_PENALTY
    ) * is_char_start
    transitions, emitted = _build_lexicon(vocabulary)
    return PieceTables(
        character_map=normaliser.get(_CHARACTER_MAP, b""),
        dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, 1)),
        squeeze_spaces=bool(normaliser.get(_SQUEEZE_SPACES, 1)),
        transitions=transitions,
        emitted=emitted,
        weights=np.concatenate([weights, fallback_weights]),
        ids=ids,
        unknown_id=unknown_id,
        surfaces=surfaces,
        merges=merges,
        scores=np.append(scores, -np.inf),
        histories=histories,
    )


def _build_lexicon(vocabulary: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    transitions: dict[int, int] = {}
    final_states = {}
    for text, piece_id in vocabulary.items():
        state = 0
        for byte in text.encode():
            state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
        final_states[state] = piece_id
    emitted = np.full(len(transitions) + 1, -1, np.int32)
    emitted[list(final_states)] = list(final_states.values())
    return _as_columns(transitions), emitted


def _build_merge_filter(
    vocabulary: dict[str, int], scores: list[float]
) -> tuple[np.ndarray, np.ndarray, dict[str, int]]:
    """Return the merge table, each piece's merge history, and the pieces BPE can reach from their own characters."""
    merges, reachable = {}, {}
    histories = np.full(
        (len(scores) + 256, max(map(len, vocabulary), default=1), 3), -1, np.int32
    )
    for text, piece_id in vocabulary.items():
        for split in range(1, len(text)):
            if text[:split] in vocabulary and text[split:] in vocabulary:
                merges[vocabulary[text[:split]] << 32 | vocabulary[text[split:]]] = (
                    piece_id
                )
        symbols = list(text)
        for step in range(len(text)):
            pair_ids = (
                vocabulary.get(left + right, -1)
                for left, right in zip(symbols, symbols[1:], strict=False)
            )
            candidates = [
                (-scores[merged_id], pos, merged_id)
                for pos, merged_id in enumerate(pair_ids)
                if merged_id >= 0
            ]
            _, pos, merged_id = min(candidates, default=(0, 0, -1))
            histories[piece_id, step] = (
                merged_id,
                vocabulary.get(symbols[0], -1),
                vocabulary.get(symbols[-1], -1),
            )
            if merged_id < 0:
                break
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols) == 1:
            reachable[text] = piece_id
    return _as_columns(merges), histories, reachable


def _as_columns(mapping: dict[int, int]) -> np.ndarray:
    return np.array([list(mapping), list(mapping.values())], np.int64)


def _parse_last_field_values(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(message).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number. Varints become ints; the rest stay raw bytes."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while message[offset] & 0x80:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
        offset += 1
        return value | message[offset - 1] << shift

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields
