"""Skew-resistant joins between a large DataFrame and a lookup table with few rows per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ledgerloom.functions.sql import identifier, literal, literals, named
from ledgerloom.scale.checkpoints import checkpoint, checkpoint_and_measure

BROADCAST_LIMIT_SETTING = "spark.ledgerloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# After salting the 1,000 most frequent keys, no unsalted key holds more than about 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 1_024
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
# A stream cannot be sampled for hot keys in advance, so every key gets this many salt values.
_STREAM_SALTS = 16
_MAX_PUSHED_VALUES = 1_000
# Bloom filter size in 64-bit words. With ten million keys, the false positive rate is about 1 in 12.
_BLOOM_FILTER_WORDS = 2**20


class LookupTable:
    """A checkpointed lookup table that chooses its join strategy from its estimated size.

    Tables up to ``spark.ledgerloom.broadcastLimitBytes`` are broadcast, which avoids shuffling the other side.
    Larger tables use a shuffle join, with hot keys salted to spread their rows across tasks.
    Extra ``aggregates`` are computed in the same pass as the size estimate and exposed in ``measures``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **aggregates: str):
        self.keys = list(keys)
        self.table, self.measures = checkpoint_and_measure(
            table, size=_estimated_size_expr(table), **aggregates
        )
        broadcast_limit = int(
            table.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        self.is_small = self.measures["size"] <= broadcast_limit
        self.is_empty = self.measures["size"] == 0

    def join(self, rows: DataFrame, how: str, spread_by: Sequence[str]) -> DataFrame:
        """Return the equivalent of ``rows.join(table, keys, how)`` for an inner, left, semi or anti join.

        ``spread_by`` lists columns of ``rows`` that vary within a join key. Hashing them gives a deterministic
        salt, so a retried task sends each row to the same partition.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        if rows.isStreaming:
            salted_df = rows.selectExpr(
                "*", f"pmod(hash({', '.join(spread_by)}), {_STREAM_SALTS}) AS _salt"
            )
            replicated_df = self.table.selectExpr(
                "*", f"explode(sequence(0, {_STREAM_SALTS - 1})) AS _salt"
            )
            return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop(
                "_salt"
            )
        return salted_join(rows, self.table, self.keys, how, spread_by)

    def with_hint(self, rows: DataFrame, output: str) -> DataFrame:
        """Add a boolean column ``output`` that flags rows whose key may be in the table, without shuffling ``rows``.

        Broadcasts a Bloom filter of the keys, so there are a few false positives but no false negatives.
        The filter's size is bounded regardless of the table size.
        """
        key_hash = f"xxhash64({', '.join(self.keys)})"
        word_index = f"pmod(shiftright({key_hash}, 12), {_BLOOM_FILTER_WORDS})"
        bitmask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
        bloom_filter_df = self.table.groupBy(*named(_word=word_index)).agg(
            *named(_bits=f"bit_or({bitmask})")
        )
        joined_df = rows.selectExpr("*", f"{word_index} AS _word").join(
            broadcast(bloom_filter_df), "_word", "left"
        )
        return joined_df.selectExpr(
            "* EXCEPT (_word, _bits)", f"(_bits & {bitmask}) <=> {bitmask} AS {output}"
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible key matches and definite non-matches, without shuffling them."""
        if self.is_small:
            return self.join(rows, "left_semi", spread_by=()), self.join(
                rows, "left_anti", spread_by=()
            )
        flagged_df = self.with_hint(rows, "_is_likely")
        return flagged_df.filter("_is_likely").drop("_is_likely"), flagged_df.filter(
            "NOT _is_likely"
        ).drop("_is_likely")

    def matching(
        self, stored: DataFrame, clustered_by: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Semi join a Parquet table clustered by a string key, using predicate pushdown to skip most of its data.

        The pushed predicate is an IN list if there are few distinct values, and a min/max range otherwise.
        A range may not be selective, so rows also pass through the Bloom filter before any shuffle.
        """
        values = [
            row[0]
            for row in self.table.select(clustered_by)
            .distinct()
            .take(_MAX_PUSHED_VALUES + 1)
        ]
        if len(values) <= _MAX_PUSHED_VALUES:
            predicate = f"{clustered_by} IN ({literals(value for value in values if value is not None) or 'NULL'})"
        else:
            low, high = map(
                literal,
                self.table.selectExpr(
                    f"min({clustered_by})", f"max({clustered_by})"
                ).first(),
            )
            predicate = f"{clustered_by} >= {low} AND {clustered_by} <= {high}"
        filtered_df = stored.filter(predicate)
        return self.join(
            filtered_df if self.is_small else self.split(filtered_df)[0],
            "left_semi",
            spread_by,
        )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run the salted shuffle join of ``LookupTable``, for a table known to grow with ``rows``. Scans ``rows`` twice."""
    salted_df, replicated_df = with_salt(rows, table, keys, spread_by)
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_salt(
    rows: DataFrame, table: DataFrame, keys: list[str], spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a ``salted_join`` with their ``_salt`` column, for callers that reuse the shuffle."""
    hot_keys_df = broadcast(find_hot_keys(rows, keys))
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt_expr = f"pmod(hash({', '.join(spread_by)}), IF({has_null_key}, {_MAX_SALTS}, coalesce(_salts, 1)))"
    all_salts_expr = "explode(sequence(0, coalesce(_salts, 1) - 1))"
    salted_df = rows.join(hot_keys_df, keys, "left").selectExpr(
        "* EXCEPT (_salts)", f"{salt_expr} AS _salt"
    )
    replicated_df = table.join(hot_keys_df, keys, "left").selectExpr(
        "* EXCEPT (_salts)", f"{all_salts_expr} AS _salt"
    )
    return salted_df, replicated_df.hint("merge")


def find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most frequent keys and a salt count for each. Sampling affects only partitioning, not join results."""
    key_counts_df = (
        rows.select(keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(keys).count()
    )
    hot_keys_df = (
        key_counts_df.filter(f"count >= {_MIN_SAMPLED_ROWS}")
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return checkpoint(
        hot_keys_df.selectExpr(*keys, f"int(least(count, {_MAX_SALTS})) AS _salts")
    )


def _estimated_size_expr(table: DataFrame) -> str:
    """Build an aggregate expression that estimates the size of the rows in a hash table, in bytes."""
    size_exprs = [str(16 * (len(table.columns) + 1))]
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({identifier(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(
                f"coalesce(octet_length(to_json({identifier(field.name)})), 0)"
            )
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"
