"""Corpus preprocessing pipeline: language ID, near-duplicate removal, substring dedup, decontamination, tokenization.

Each stage consumes the full output of the previous one, and all but the last preserve the input columns.
The first stage drops null and empty texts; later stages keep them if they receive any. Nulls in other columns and
extra columns of any name pass through. The second stage reduces duplicate rows to one. Texts are never
truncated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, octet_length

from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.frames import unique_column_name, stored
from ledgerloom.llm.jaccard import drop_near_duplicates
from ledgerloom.llm.language_id import LanguageMixture
from ledgerloom.llm.pieces import PieceCodec
from ledgerloom.llm.queries import read_table
from ledgerloom.llm.repeats import remove_repeated_substrings


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are at least 50% in one of the corpus's labeled languages."""
    return LanguageMixture.fit(docs).keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster linked by Jaccard similarity >= 0.8."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte substrings, update ``n_chars`` for shortened texts and drop those left empty."""
    bytes_before_col = unique_column_name(docs, "bytes_before")
    deduplicated = remove_repeated_substrings(
        docs.withColumn(bytes_before_col, octet_length("text"))
    )
    n_chars = expr(
        f"IF(octet_length(text) < {bytes_before_col}, length(text), n_chars)"
    )
    return deduplicated.withColumn("n_chars", n_chars).drop(bytes_before_col)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the SentencePiece ``piece_ids``, the token count and whether the text round-trips exactly."""
    return PieceCodec(spark).encode_and_verify(docs)


STAGES = [
    ("language_id", identify_languages),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
