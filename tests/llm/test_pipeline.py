"""Test the pipeline end to end on a synthetic corpus with a case that exercises each stage."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from ledgerloom.llm.pieces import DEFAULT_MODEL_NAME
from ledgerloom.scale.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from tests.llm.samples import preserves_extra_columns, prose, table

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}


@pytest.mark.parametrize("broadcast_limit", [DEFAULT_BROADCAST_LIMIT, 0])
def test_applies_every_stage_and_keeps_clean_documents(
    spark, tmp_path, monkeypatch, setting, broadcast_limit
):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit or -1)
    rng = random.Random(1)
    clean, original, shared_passage, benchmark_item = (
        prose(rng, count) for count in (20_000, 200, 60, 20)
    )
    first_prefix = "1 " + prose(rng, 80) + "."
    second_prefix = "2 " + prose(rng, 80) + "!"
    contaminated = f"{prose(rng, 50)} {benchmark_item}"
    texts = [
        clean,
        original,
        original + " more",
        first_prefix + shared_passage,
        second_prefix + shared_passage,
        contaminated,
        None,
        "",
        "42",
    ]
    rows = [
        (n, text, "xx" if n % 2 else None, None, len(text) if text else None)
        for n, text in enumerate(texts)
    ]
    documents_df = table(spark, [*rows, rows[1]], **COLUMNS)
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_item]}),
        tmp_path / "benchmark.parquet",
    )

    stage_inputs = []

    def spy_on(stage):
        def wrapper(session, df, data_dir):
            assert df.dtypes == documents_df.dtypes
            stage_inputs.append(df.collect())
            return stage(session, df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()

    doc_ids_by_stage = [
        sorted(row.doc_id for row in input_rows) for input_rows in stage_inputs[1:]
    ]
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5],
        [0, 1, 3, 4, 5],
        [0, 1, 3, 4, 5],
        [0, 1, 3, 4],
    ]
    assert preserves_extra_columns(stage_inputs[-1]) and all(
        row.n_chars == len(row.text) for row in stage_inputs[-1]
    )
    processor = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
    )
    decoded = {row.doc_id: processor.decode(row.piece_ids) for row in encoded}
    assert decoded == {0: clean, 1: original, 3: first_prefix, 4: second_prefix}
    assert all(row.decodes_exactly for row in encoded)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_keep_null_and_empty_texts(spark, sample_dir, name):
    df = table(
        spark,
        [
            (n, text, None, None, None)
            for n, text in enumerate([None, None, "", "", "word"])
        ],
        **COLUMNS,
    )
    actual = dict(corpus_pipeline.STAGES)[name](spark, df, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == [0, 1, 2, 3, 4]


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], **COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], item_id=pa.int64(), text=pa.string()).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
