"""Corpus operators exposed as ``(spark, data_dir)`` queries, each run on a full table in that directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.functions.sql import aliased
from ledgerloom.llm import (
    decontamination,
    jaccard,
    maxent,
    permutation_index,
    repeats,
    sharding,
    style_tree,
)
from ledgerloom.llm.byte_bpe import ByteBpe
from ledgerloom.llm.language_id import LanguageMixture
from ledgerloom.llm.pieces import PieceCodec
from ledgerloom.scale.checkpoints import create_scratch_dir

NUM_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold held out from training. False for a null ``doc_id``."""
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> 2")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted = style_tree.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a maximum-entropy language model trained on 6/7 of the corpus."""
    return maxent.score_documents(
        read_table(spark, data_dir, "documents"), training=~is_held_out(7)
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 24 shards balanced by row count and clustered by language, source and length, then list their contents."""
    sharded = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARD_DIMENSIONS, NUM_SHARDS
    )
    written = sharding.write_shards(
        sharded, f"{create_scratch_dir(spark, 'shards')}/documents"
    )
    content_exprs = aliased(
        size="coalesce(octet_length(text), 0) + 8L",
        text_crc32="crc32(coalesce(text, ''))",
        law="'rows'",
    )
    return written.selectExpr(
        "doc_id",
        *content_exprs,
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode back to the original text."""
    return PieceCodec(spark).encode_and_verify(read_table(spark, data_dir, "documents"))


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    digest_exprs = aliased(
        ids_sha256="sha2(packed_ids, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    encoded = ByteBpe(spark).round_trip(read_table(spark, data_dir, "documents"))
    return encoded.selectExpr(
        "doc_id", "length(packed_ids) DIV 4 AS n_tokens", *digest_exprs
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect documents that contain a benchmark passage, reporting the matched item and position."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(documents, benchmark)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 200-byte substrings, and a digest of the remainder."""
    return repeats.cut_repeated_spans(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector by cosine similarity, excluding the vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return permutation_index.nearest_neighbours(
        vectors, vectors.filter(f"vec_id % {QUERY_STRIDE} = 0"), NUM_NEIGHBOURS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages of each document with a model trained on the labels of 3/4 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    predictions = LanguageMixture.fit(documents.filter(~is_held_out(4))).identify(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out(4).alias("held_out"), "lang_pred", "score", "languages"
    )
