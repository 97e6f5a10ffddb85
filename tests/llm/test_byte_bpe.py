"""Tests for byte-level BPE against tiktoken and a brute-force reference implementation."""

import os
import random
import struct
import unicodedata
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import byte_bpe, queries
from ledgerloom.llm.byte_bpe import (
    DEFAULT_PATTERN,
    DEFAULT_RANKS_NAME,
    ByteBpe,
    Encoder,
    parse_ranks,
)
from ledgerloom.llm.rank_queue import RankQueue
from tests.llm.samples import documents, preserves_extra_columns, prose

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = [
    "",
    " ",
    "It's we'll  DON'T\n\n\t x ",
    "<|endoftext|>",
    "日本語 😀 é́ 12345",
    "\x00\x1c\x85  a",
]


def load_ranks(name=DEFAULT_RANKS_NAME):
    return parse_ranks(Path(os.environ["TOKENIZER_DIR"], name).read_bytes())


def tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "own", pat_str=DEFAULT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_texts(ranks, texts):
    chunks = Encoder(ranks).encode(pa.array([text.encode() for text in texts]))
    return [ids for chunk in chunks for ids in chunk.to_pylist()]


def brute_force_encode(ranks, word):
    parts = [word] if word in ranks else [bytes([byte]) for byte in word]
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def test_queue_yields_lowest_rank_and_position_with_pushes_during_drain():
    rng = random.Random(1)
    queue = RankQueue(300_000)
    pending = []

    def push_random_entry():
        pending.append(
            (
                rng.choice([0, 63, 64, 4_095, 4_096, 299_999, rng.randrange(300_000)]),
                rng.randrange(99),
            )
        )
        queue.push(*pending[-1])

    for _ in range(300):
        push_random_entry()
    for entry in queue.drain():
        assert entry == min(pending)
        pending.remove(entry)
        if rng.random() < 0.8:
            push_random_entry()
    assert not pending


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.lists(st.text("abc", min_size=1)),
)
def test_merges_match_brute_force_even_if_longer_token_ranks_first(tokens, words):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert encode_texts(ranks, ["a", *words])[1:] == [
        brute_force_encode(ranks, word.encode()) for word in words
    ]


@pytest.mark.parametrize("name", [DEFAULT_RANKS_NAME, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken(name, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_SLICE_BYTES", 5_000)
    rng, ranks = random.Random(2), load_ranks(name)
    assigned_chars = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    long_texts = [
        "a" * 9_001,
        "=" * 5_000,
        " " * 3_000 + "x",
        "".join(rng.choices("ACGT", k=20_000)),
        "7" * 4_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_texts,
        *(prose(rng, 200) for _ in range(20)),
        "".join(f"{char}'s " for char in assigned_chars[::3]),
    ]
    assert encode_texts(ranks, texts) == list(map(tiktoken_encoder(ranks), texts))


def test_round_trip_preserves_text_and_extra_columns(spark):
    long_word = "".join(random.Random(3).choices("etaoinshr", k=1_000_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, long_word]),
        (None, "twice"),
        (None, "twice"),
    ]
    codec = ByteBpe(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_NAME)
    )
    result = codec.decode(codec.encode(documents(spark, rows))).collect()
    assert [
        (row.doc_id, None if row.decoded is None else row.decoded.decode())
        for row in result
    ] == rows
    assert preserves_extra_columns(result)


def test_invalid_utf8_and_unknown_ids_decode_to_replacement_characters(spark):
    codec = ByteBpe(spark)
    invalid_df = spark.sql(
        "SELECT string(X'61FF') AS text, array(64, NULL, -1, 50256, 99999) AS ids"
    )
    result = codec.decode(
        codec.decode(codec.encode(invalid_df)), "ids", "unknown"
    ).first()
    assert (result.decoded.decode(), result.unknown.decode()) == ("a�", "a" + "�" * 4)


def test_query_digests_match_tiktoken(spark, tmp_path):
    rows = list(enumerate([None, *EDGE_CASE_TEXTS, prose(random.Random(4), 500)]))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    encode = tiktoken_encoder(load_ranks())
    expected = []
    for doc_id, text in rows:
        ids = encode(text or "")
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert (
        sorted(queries.byte_pair_encoding(spark, str(tmp_path)).collect()) == expected
    )


def test_empty_input_returns_no_rows(spark):
    codec = ByteBpe(spark)
    assert codec.decode(codec.encode(documents(spark, []))).collect() == []


def test_rejects_ranks_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        parse_ranks(b"YQ== 0\n")
