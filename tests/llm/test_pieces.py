"""Test the transducer against the SentencePiece library, using a published model and small synthetic models."""

import os
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from ledgerloom.llm.piece_lattice import Transducer
from ledgerloom.llm.piece_model import compile_model
from ledgerloom.llm.pieces import DEFAULT_MODEL_NAME, Decoder, PieceCodec
from tests.llm.samples import documents, preserves_extra_columns

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "  two  spaces ",
    "tab\tand\r\nline",
    "▁mark",
    "<s> <0x41>",
]
EDGE_CASE_TEXTS += ["ﬁ ①\u3000e\u0301", "🦩𠀋\0", " " * 41]


@pytest.fixture(scope="module")
def published():
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_NAME).read_bytes()


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_proto_field(field_number, value):
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def build_small_model(rng, model_type, byte_fallback, normaliser_spec, extra=()):
    """Build a serialised model with a random vocabulary over three letters. BPE ranks are arbitrary and include ties."""
    candidates = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("▁abé", repeat=size)
    ]
    vocab = (
        candidates[:4]
        + rng.sample(candidates[4:20], 11)
        + rng.sample(candidates[20:], 120)
    )
    scores = [
        -rng.uniform(1, 9) if model_type == 1 else -float(rng.randrange(12))
        for _ in vocab
    ]
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *extra]
    pieces += [(f"<0x{byte:02X}>", 0.0, 6) for byte in range(256 * byte_fallback)]
    pieces += [(text, score, 1) for text, score in zip(vocab, scores)]
    entries = (
        encode_proto_field(1, text.encode())
        + encode_proto_field(2, score)
        + encode_proto_field(3, piece_type)
        for text, score, piece_type in pieces
    )
    serialised_pieces = b"".join(encode_proto_field(1, entry) for entry in entries)
    return (
        serialised_pieces
        + encode_proto_field(
            2, encode_proto_field(3, model_type) + encode_proto_field(35, byte_fallback)
        )
        + encode_proto_field(3, normaliser_spec)
    )


def assert_matches_sentencepiece(model, texts):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    tables = compile_model(model)
    expected = processor.encode(texts, num_threads=1)
    actual = Transducer(tables).encode(pa.array(texts))
    for actual_ids, expected_ids in zip(actual.to_pylist(), expected, strict=True):
        # In a unigram model, two orderings of the same pieces can tie on score.
        assert (
            actual_ids == expected_ids
            or tables.merges is None
            and sorted(actual_ids) == sorted(expected_ids)
        )
    assert pa.concat_arrays(Decoder(tables).decode(actual)).to_pylist() == [
        processor.decode(ids) for ids in expected
    ]


def test_published_bpe_model_matches_sentencepiece(published, sample_dir):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aeinrst  \n1.é漢🦩▁", k=rng.randrange(60)))
        for _ in range(500)
    ]
    corpus = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    assert_matches_sentencepiece(
        published,
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            *corpus,
            "a" * 50_001,
            "-=" * 9_000,
            Path(__file__).read_text(),
        ],
    )


@pytest.mark.parametrize(
    ("model_type", "fallback", "prefix", "squeeze"),
    list(product([1, 2], *[[0, 1]] * 3)),
)
def test_model_types_and_normaliser_options_match_sentencepiece(
    model_type, fallback, prefix, squeeze
):
    rng = random.Random(f"{model_type} {fallback} {prefix} {squeeze}")
    texts = [
        "".join(rng.choices("aaabbbéé  x漢", k=rng.randrange(25))) for _ in range(400)
    ]
    assert_matches_sentencepiece(
        build_small_model(
            rng,
            model_type,
            fallback,
            encode_proto_field(3, prefix) + encode_proto_field(4, squeeze),
        ),
        texts,
    )


def test_applies_precompiled_character_map():
    normaliser_spec = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_normalizer_spec()
    model = build_small_model(
        random.Random(2),
        2,
        1,
        normaliser_spec
        + encode_proto_field(3, 1)
        + encode_proto_field(4, 1)
        + encode_proto_field(5, 1),
    )
    assert_matches_sentencepiece(
        model, [*EDGE_CASE_TEXTS, "ＡＢ\u00a0Abe\u0301 ½ ㍿\u200b"]
    )


def test_rejects_model_with_user_defined_symbols():
    with pytest.raises(ValueError):
        compile_model(
            build_small_model(random.Random(3), 1, 0, b"", extra=[("<mask>", 0.0, 4)])
        )


def test_codec_encodes_and_decodes_dataframe_rows(spark, published):
    codec = PieceCodec(spark)
    processor = sentencepiece.SentencePieceProcessor(model_proto=published)
    rows = [
        (1, None),
        (2, ""),
        (3, "Grüße 🦩"),
        (3, "Grüße 🦩"),
        (None, "long text " * 200_000),
    ]
    actual = codec.decode(codec.encode(documents(spark, rows))).collect()
    assert [row.piece_ids for row in actual] == [
        None,
        *(processor.encode(text) for _, text in rows[1:]),
    ]
    assert [row.decoded for row in actual] == [
        text for _, text in rows
    ] and preserves_extra_columns(actual)

    verified = [
        tuple(row) for row in codec.encode_and_verify(documents(spark, rows)).collect()
    ]
    assert verified == [
        (row.doc_id, row.piece_ids, len(row.piece_ids or ()), True) for row in actual
    ]

    invalid_utf8_ids = [1, *processor.encode("a"), processor.piece_to_id("<0xC3>"), 2]
    ids_df = spark.createDataFrame(
        [(invalid_utf8_ids,), ([None, -1, 10**6],)], "piece_ids array<int>"
    )
    assert [row.decoded for row in codec.decode(ids_df).collect()] == [
        processor.decode(invalid_utf8_ids),
        processor.decode([0] * 3),
    ]
    assert codec.encode_and_verify(documents(spark, [])).collect() == []
