"""Exact substring deduplication: remove every byte of a long substring that also occurs elsewhere in the corpus.

Texts are compared as UTF-8 bytes. A repeat never crosses a document boundary, but may occur within one document and
overlap itself. All occurrences are removed, including the first, and repeats are detected on the input, not on the
remaining text. Null texts, empty texts and texts shorter than ``length`` are therefore unchanged, while duplicate
rows of at least that length lose all their text. Long texts are never truncated, and empty input yields no rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from ledgerloom.functions.sql import named
from ledgerloom.llm.arrays import segment_ids, find_runs
from ledgerloom.llm.batches import MEBIBYTE, Batches, list_array, split_batches
from ledgerloom.llm.frames import (
    MaterializeFn,
    KeyedDocuments,
    unique_column_name,
    freeing_shuffles,
    stored,
    working_tables,
)
from ledgerloom.llm.suffix_arrays import (
    SamplingConfig,
    find_repeated_windows,
    with_contexts,
)
from ledgerloom.llm.suffix_index import SuffixIndex
from ledgerloom.scale.checkpoints import shared_folder
from ledgerloom.scale.joins import LookupTable
from ledgerloom.sources.filesystem import Folder

DEFAULT_LENGTH = 200
DEFAULT_BATCHES = 4
# Maximum number of suffixes sharing a prefix (``head_hash``) that a task sorts in memory. Larger groups are split by window.
DEFAULT_MAX_GROUP = 50_000

_WINDOW_RUN_SCHEMA = "key bigint, start int, windows int"
_CONTEXT_SCHEMA = "key bigint, start int, lead int, windows int, context binary"
_SPAN_SCHEMA = "key bigint, spans array<struct<start: int, end: int>>"


def cut_repeated_spans(
    documents: DataFrame, length: int = DEFAULT_LENGTH, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` (end exclusive) and ``kept`` bytes."""
    keyed = KeyedDocuments(
        documents.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
    )
    return keyed.join(
        _find_spans_with_temp_index(keyed.texts, length, batches), "left"
    ).select(
        "doc_id",
        *named(n_bytes="bigint(octet_length(text))", spans="coalesce(spans, array())"),
        _bytes_outside_spans("spans", whole_characters=False).alias("kept"),
    )


def remove_repeated_substrings(
    documents: DataFrame, length: int = DEFAULT_LENGTH, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Remove repeated substrings from ``text``, along with any character split by a span boundary.

    Documents left empty by the removal are dropped.
    """
    keyed = KeyedDocuments(documents)
    spans_col = unique_column_name(documents, "spans")
    with_spans = keyed.join(
        _find_spans_with_temp_index(keyed.texts, length, batches).withColumnRenamed(
            "spans", spans_col
        ),
        "left",
    )
    deduplicated = with_spans.withColumn(
        "text", _bytes_outside_spans(spans_col, whole_characters=True).cast("string")
    )
    return deduplicated.filter(f"{spans_col} IS NULL OR text != ''").drop(spans_col)


def find_repeated_spans(
    index: SuffixIndex, texts: DataFrame, max_group: int = DEFAULT_MAX_GROUP
) -> DataFrame:
    """Return the ``key`` and maximal repeated byte ``spans`` of each indexed text that contains a repeat."""
    with working_tables(texts.sparkSession) as materialize:
        return _verify_matches(
            _flag_oversized_groups(index.matches(), max_group, materialize),
            texts,
            index.sampling,
        )


def _find_spans_with_temp_index(
    texts: DataFrame, length: int, batches: int
) -> DataFrame:
    """Like ``find_repeated_spans``, using a temporary index that is dropped once all batches have been matched."""
    spark = texts.sparkSession
    sampling = SamplingConfig(length, min(length, SamplingConfig.depth))
    with working_tables(spark) as materialize:
        with Folder(spark, shared_folder(spark)).working_subfolder(
            "suffixes"
        ) as folder, freeing_shuffles(spark):
            index = SuffixIndex(spark, folder, sampling)
            for batch_id in range(batches):
                index.add(texts.filter(f"pmod(xxhash64(key), {batches}) = {batch_id}"))
            matches = _flag_oversized_groups(
                index.matches(), DEFAULT_MAX_GROUP, materialize
            )
        return _verify_matches(matches, texts, sampling)


def _flag_oversized_groups(
    matches: DataFrame, max_group: int, materialize: MaterializeFn
) -> DataFrame:
    oversized_groups = LookupTable(
        matches.groupBy("head_hash").count().filter(f"count > {max_group}"),
        ["head_hash"],
    )
    with_counts = oversized_groups.join(matches, "left", spread_by=["key", "start"])
    return materialize(
        with_counts.selectExpr("* EXCEPT (count)", "count IS NOT NULL AS crowded")
    )


def _verify_matches(
    matches: DataFrame, texts: DataFrame, sampling: SamplingConfig
) -> DataFrame:
    """Verify prefix matches at full length. Runs of windows vote +1 if found or assumed repeated, and -1 if unique."""
    partitioned = _build_contexts(
        matches.filter("NOT crowded"), texts, sampling
    ).repartition("head_hash")
    verified = partitioned.sortWithinPartitions("head_hash").mapInArrow(
        partial(_compare_contexts, sampling=sampling), _WINDOW_RUN_SCHEMA
    )
    assumed_repeats = matches.filter("crowded OR echo > 0").selectExpr(
        "key", "start", "windows + echo AS windows"
    )
    votes = verified.union(assumed_repeats).selectExpr("*", "1 AS vote")
    if not (oversized := matches.filter("crowded")).isEmpty():
        votes = votes.union(
            _find_unique_windows(
                _build_contexts(oversized, texts, sampling), sampling
            ).selectExpr("*", "1", "-1")
        )
    votes_by_key = votes.groupBy("key").agg(
        *named(votes="collect_list(struct(start, windows, vote))")
    )
    spans = votes_by_key.mapInArrow(
        partial(_merge_votes_into_spans, length=sampling.length), _SPAN_SCHEMA
    )
    return stored(spans.filter("size(spans) > 0"))


def _build_contexts(
    matches: DataFrame, texts: DataFrame, sampling: SamplingConfig
) -> DataFrame:
    lookup = LookupTable(
        matches.groupBy("key").agg(
            *named(suffixes=f"collect_list({sampling.packed_suffix})")
        ),
        ["key"],
    )
    matched_texts = texts.select("key", "text").join(
        broadcast(lookup.table) if lookup.is_small else lookup.table, "key"
    )
    contexts = matched_texts.mapInArrow(
        lambda batches: (
            with_contexts(batch, sampling)
            for batch in split_batches(batches, "text", MEBIBYTE)
        ),
        _CONTEXT_SCHEMA,
    )
    return contexts.selectExpr(
        "*", f"xxhash64(substring(context, lead + 1, {sampling.depth})) AS head_hash"
    )


def _compare_contexts(
    batches: Batches, sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Run ``find_repeated_windows`` over batches sorted by ``head_hash``, splitting only at group boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(find_runs(batch["head_hash"].to_numpy())[0][-1])
        if last_group_start:
            yield find_repeated_windows(
                pa.concat_batches([*pending, batch[:last_group_start]]), sampling
            )
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield find_repeated_windows(pa.concat_batches(pending), sampling)


def _find_unique_windows(contexts: DataFrame, sampling: SamplingConfig) -> DataFrame:
    """Return ``key`` and ``start`` of windows that occur once. Uses only aggregations, so groups may be any size."""
    aggregations = named(copies="sum(copies)", key="min(key)", start="min(start)")
    distinct_contexts = (
        contexts.selectExpr("*", "1 AS copies")
        .groupBy("context", "windows")
        .agg(*aggregations)
    )
    digest_expr = f"unhex(left(sha2(substring(context, step + 1, {sampling.length}), 256), 32)) AS digest"
    windows = distinct_contexts.selectExpr(
        "*", "explode(sequence(0, windows - 1)) AS step"
    )
    digests = windows.selectExpr(digest_expr, "copies", "key", "start + step AS start")
    return (
        digests.groupBy("digest")
        .agg(*aggregations)
        .filter("copies = 1")
        .select("key", "start")
    )


def _merge_votes_into_spans(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """For each text, merge the windows with a positive vote total into maximal byte spans."""
    for batch in batches:
        starts, windows, votes = (
            field.to_numpy() for field in batch["votes"].flatten().flatten()
        )
        starts = segment_ids(batch["votes"].value_lengths().to_numpy()) << 32 | starts
        starts, ends = _find_covered_intervals(starts, starts + windows, votes)
        starts, ends = _find_covered_intervals(
            starts, ends + length - 1, np.ones_like(starts)
        )
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        counts = np.bincount(starts >> 32, minlength=len(batch))
        yield pa.record_batch({"key": batch["key"], "spans": list_array(spans, counts)})


def _find_covered_intervals(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal intervals where the total weight of the input intervals is positive."""
    endpoints, inverse = np.unique(np.concatenate([starts, ends]), return_inverse=True)
    is_covered = (
        np.cumsum(np.bincount(inverse, np.concatenate([weights, -weights]))) > 0
    )
    boundaries = endpoints[np.diff(is_covered, prepend=False)]
    return boundaries[::2], boundaries[1::2]


def _bytes_outside_spans(spans_col: str, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` that are not covered by the spans in ``spans_col``."""

    def remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(text),
        ]
        segments = (
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        return b"".join(
            segment.decode(errors="ignore").encode() if whole_characters else segment
            for segment in segments
        )

    def remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts, span_lists.to_pylist(), strict=True)
        return pa.array(
            [
                remove_spans(text.as_py(), spans) if spans else text.as_py()
                for text, spans in rows
            ],
            pa.binary(),
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return arrow_udf(remove_spans_batch, "binary").asNondeterministic()(
        expr("binary(text)"), spans_col
    )
