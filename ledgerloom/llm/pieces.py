"""SentencePiece encoding and decoding using a weighted finite-state transducer.

The model is compiled once and broadcast. Each text is composed with it, and the shortest path in the tropical
semiring determines the pieces. Encoding and decoding are both narrow transformations and require no shuffle.

Nulls propagate in both directions, and empty text encodes to an empty list. Ties between paths are broken in favour
of the longer last piece. Texts are never truncated, rows are processed independently, and empty input returns no
rows. The output column overwrites any existing column of the same name; all other columns pass through.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import aliased, identifier
from ledgerloom.llm.arrays import split_by_weight
from ledgerloom.llm.batches import (
    MEBIBYTE,
    Batches,
    byte_lengths,
    list_array,
    split_batches,
)
from ledgerloom.llm.codecs import propagate_nulls, read_tokenizer, with_mapped_column
from ledgerloom.llm.piece_lattice import Transducer
from ledgerloom.llm.piece_model import PieceTables, compile_model

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"

_SLICE_BYTES = 6 * MEBIBYTE
_IDS_PER_BATCH = 100_000
_VERIFIED_SCHEMA = (
    "doc_id bigint, piece_ids array<int>, n_pieces bigint, decodes_exactly boolean"
)
_ESCAPED_BYTE_RE = re.compile(r"[\udc80-\udcff]")


class PieceCodec:
    """A SentencePiece codec loaded from a driver-accessible file, defaulting to the model in ``TOKENIZER_DIR``."""

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        model = compile_model(read_tokenizer(spark, model_path, DEFAULT_MODEL_NAME))
        self._tables = spark.sparkContext.broadcast(vars(model))

    def encode(
        self, df: DataFrame, text_col: str = "text", output_col: str = "piece_ids"
    ) -> DataFrame:
        """Add a column with the piece ids of each text, without BOS or EOS tokens."""
        tables = self._tables

        def make_encoder() -> Callable[[pa.Array], Iterator[pa.Array]]:
            encode = Transducer(PieceTables(**tables.value)).encode
            return lambda texts: (
                encode(texts[chunk])
                for chunk in split_by_weight(byte_lengths(texts), _SLICE_BYTES)
            )

        return with_mapped_column(
            df,
            f"string({identifier(text_col)})",
            output_col,
            "array<int>",
            make_encoder,
        )

    def decode(
        self, df: DataFrame, ids_col: str = "piece_ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add a column with the decoded text of each list of ids.

        Control pieces are skipped, null or out-of-range ids decode as the unknown piece, and each fallback byte that
        is not valid UTF-8 becomes U+FFFD. A literal space marker in the original text decodes as a space.
        """
        tables = self._tables
        ids_expr = identifier(ids_col)
        return with_mapped_column(
            df,
            ids_expr,
            output_col,
            "string",
            lambda: Decoder(PieceTables(**tables.value)).decode,
        )

    def encode_and_verify(self, documents_df: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``piece_ids``, ``n_pieces`` and round-trip flag ``decodes_exactly``."""
        tables = self._tables

        def verify_round_trip(batches: Batches) -> Iterator[pa.RecordBatch]:
            transducer, decoder = (
                codec_cls(PieceTables(**tables.value))
                for codec_cls in (Transducer, Decoder)
            )
            for batch in split_batches(batches, "text", _SLICE_BYTES):
                ids = transducer.encode(batch["text"])
                is_exact = pc.equal(
                    pa.concat_arrays(decoder.decode(ids)), batch["text"]
                ).fill_null(True)
                columns = {
                    "piece_ids": propagate_nulls(ids, batch["text"]),
                    "n_pieces": ids.value_lengths().cast("int64"),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **columns, "decodes_exactly": is_exact}
                )

        texts_df = documents_df.selectExpr(
            *aliased(doc_id="bigint(doc_id)", text="string(text)")
        )
        return texts_df.mapInArrow(verify_round_trip, _VERIFIED_SCHEMA)


class Decoder:
    """A deterministic inverse transducer that maps ids to bytes and strips the dummy prefix from the first piece."""

    def __init__(self, tables: PieceTables):
        self._count = len(tables.surfaces)
        self._unknown_id = tables.unknown_id
        verbatim_ids = set(tables.ids[-256:].tolist()) | {tables.unknown_id}
        strip_leading_space = tables.dummy_prefix or tables.squeeze_spaces
        leading_surfaces = [
            (
                surface.removeprefix(b" ")
                if strip_leading_space and piece_id not in verbatim_ids
                else surface
            )
            for piece_id, surface in enumerate(tables.surfaces)
        ]
        self._surfaces = pa.array(tables.surfaces + leading_surfaces, pa.binary())
        self._is_visible = (
            byte_lengths(self._surfaces)[self._count if tables.squeeze_spaces else 0 :]
            > 0
        )

    def decode(self, id_lists: pa.Array) -> Iterator[pa.Array]:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        for chunk in split_by_weight(lengths, _IDS_PER_BATCH):
            ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
            ids = np.where((ids >= 0) & (ids < self._count), ids, self._unknown_id)
            ends = np.cumsum(lengths[chunk])
            positions = ends - lengths[chunk]
            while (is_active := positions < ends).any():
                positions = positions[is_active]
                ends = ends[is_active]
                ends = np.where(self._is_visible[ids[positions]], 0, ends)
                ids[positions] += self._count
                positions += 1
            joined = pc.binary_join(
                list_array(self._surfaces.take(ids), lengths[chunk]), b""
            )
            yield pa.array(map(_decode_utf8, joined.to_pylist()), pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_RE.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )
