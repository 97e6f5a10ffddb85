"""Byte-level BPE encoding and decoding that produces the same token ids as tiktoken for a given ranks file.

A regex splits each text into *pre-tokens*. For each chunk of rows, a task deduplicates the pre-tokens, merges them
using ``rank_queue``, and maps the ids back to every occurrence. The ranks are broadcast, and both directions are
narrow transformations with no shuffle. Special tokens are not supported and are encoded as ordinary text. Character
classes follow the ``regex`` package's Unicode version, so the newest characters may split differently than in tiktoken.

Null text encodes to null and vice versa; empty text encodes to an empty array. Among pairs of equal rank, the leftmost
merges first. Invalid UTF-8 is replaced with U+FFFD. Texts and pre-tokens are never truncated, rows are processed
independently, and empty input produces empty output. The output column replaces any existing column of the same name,
and all other columns pass through.
"""

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import aliased, identifier
from ledgerloom.llm.arrays import lengths_to_offsets, split_by_weight, concat_ranges
from ledgerloom.llm.batches import (
    MEBIBYTE,
    Batches,
    binary_array,
    byte_lengths,
    list_array,
    raw_bytes,
)
from ledgerloom.llm.codecs import read_tokenizer, with_mapped_column
from ledgerloom.llm.rank_queue import BpeMerger

DEFAULT_RANKS_NAME = "byte_bpe_50k.tiktoken"
# Split pattern for the default ranks: contractions, then letters, digits, other symbols and whitespace.
DEFAULT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 8 * MEBIBYTE
# Bytes of pre-tokens per merge queue. The queue entries use roughly 100 times this much memory.
_MERGE_BATCH_BYTES = MEBIBYTE // 4
_IDS_PER_BATCH = 100_000


class ByteBpe:
    """Byte-level BPE tokenizer loaded from a file of ``<base64 token> <rank>`` lines, by default in ``TOKENIZER_DIR``."""

    def __init__(
        self,
        spark: SparkSession,
        ranks_path: str | None = None,
        pattern: str = DEFAULT_PATTERN,
    ):
        if regex.compile(pattern).groups or regex.match(pattern, ""):
            raise ValueError(
                "the split pattern must have no capturing groups and no empty matches"
            )
        self._pattern = pattern
        self._ranks = spark.sparkContext.broadcast(
            parse_ranks(read_tokenizer(spark, ranks_path, DEFAULT_RANKS_NAME))
        )

    def encode(
        self, rows: DataFrame, text: str = "text", output: str = "token_ids"
    ) -> DataFrame:
        """Add a column with the token ids of each text."""
        ranks = self._ranks
        pattern = self._pattern
        source_expr = f"binary(string({identifier(text)}))"
        return with_mapped_column(
            rows,
            source_expr,
            output,
            "array<int>",
            lambda: Encoder(ranks.value, pattern).encode,
        )

    def decode(
        self, rows: DataFrame, ids: str = "token_ids", output: str = "decoded"
    ) -> DataFrame:
        """Add a column with the decoded bytes of each token id array, which may contain partial characters.

        Null or unknown ids decode to the bytes of U+FFFD.
        """
        ranks = self._ranks
        return with_mapped_column(
            rows, identifier(ids), output, "binary", lambda: Decoder(ranks.value).decode
        )

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and decode each document in one pass, returning ``doc_id``, ``packed_ids`` and ``decoded`` bytes.

        Ids are packed as little-endian uint32, the layout that trainers memory-map. Null text is treated as empty here.
        """
        ranks, pattern = self._ranks, self._pattern

        def encode_and_decode(batches: Batches) -> Iterator[pa.RecordBatch]:
            encoder = Encoder(ranks.value, pattern)
            decoder = Decoder(ranks.value)
            for batch in batches:
                doc_ids = batch["doc_id"]
                for ids in encoder.encode(batch["text"]):
                    packed = binary_array(
                        ids.flatten().to_numpy().astype("<u4"),
                        lengths_to_offsets(_lengths(ids)),
                    )
                    decoded = pa.concat_arrays(list(decoder.decode(ids)))
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids[: len(ids)],
                            "packed_ids": packed,
                            "decoded": decoded,
                        }
                    )
                    doc_ids = doc_ids[len(ids) :]

        texts = documents.selectExpr(
            *aliased(doc_id="bigint(doc_id)", text="binary(string(text))")
        )
        return texts.mapInArrow(
            encode_and_decode, "doc_id bigint, packed_ids binary, decoded binary"
        )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ranks file into a token-to-rank map, requiring all 256 single bytes and unique, non-negative ranks."""
    lines = (line.rpartition(b" ") for line in content.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("the ranks must cover all 256 single bytes")
    if len(set(ranks.values())) < len(ranks) or min(ranks.values()) < 0:
        raise ValueError("every token needs a rank of its own, from 0 up")
    return ranks


class Encoder:
    """Task-local encoder from text to token ids."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = DEFAULT_PATTERN):
        self._merger = BpeMerger(ranks)
        self._split = regex.compile(pattern).findall

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode binary texts, yielding their token id lists in chunks."""
        for chunk in split_by_weight(byte_lengths(texts), _SLICE_BYTES):
            pre_tokens, indices, text_offsets = self._pre_tokens(texts[chunk])
            merge_slices = split_by_weight(byte_lengths(pre_tokens), _MERGE_BATCH_BYTES)
            merged = [
                self._merger.encode(*raw_bytes(pre_tokens[merge_slice]))
                for merge_slice in merge_slices or [slice(0)]
            ]
            ids, counts = map(np.concatenate, zip(*merged, strict=True))
            id_offsets = lengths_to_offsets(counts)
            for rows in split_by_weight(np.diff(text_offsets), _IDS_PER_BATCH):
                bounds = text_offsets[rows.start : rows.stop + 1]
                batch_indices = indices[bounds[0] : bounds[-1]]
                tokens_per_text = np.diff(
                    lengths_to_offsets(counts[batch_indices])[bounds - bounds[0]]
                )
                yield list_array(
                    ids[
                        concat_ranges(id_offsets[batch_indices], counts[batch_indices])
                    ],
                    tokens_per_text,
                )

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, an index into them per occurrence, and each text's offset in the indices."""
        strings = ((text.as_py() or b"").decode(errors="replace") for text in texts)
        matches = [
            pa.array(self._split(string, concurrent=False), pa.large_string())
            for string in strings
        ]
        encoded = pa.concat_arrays(matches).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(np.array(list(map(len, matches)))),
        )


class Decoder:
    """Task-local decoder from token ids to bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._unknown = max(ranks.values()) + 1
        tokens_by_rank = ["\N{REPLACEMENT CHARACTER}".encode()] * (self._unknown + 1)
        for token, rank in ranks.items():
            tokens_by_rank[rank] = token
        self._spellings = pa.array(tokens_by_rank, pa.binary())

    def decode(self, id_lists: pa.Array) -> Iterator[pa.Array]:
        """Decode token id lists, yielding their bytes in chunks."""
        lengths = _lengths(id_lists)
        for chunk in split_by_weight(lengths, _IDS_PER_BATCH):
            ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
            token_bytes = self._spellings.take(
                np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
            )
            yield pc.binary_join(list_array(token_bytes, lengths[chunk]), b"")


def _lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()
