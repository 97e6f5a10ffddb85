"""Suggest buckets for amounts that match no rule, using routed amounts as training data.

A *kind* is a combination of source, the three canonical match values and amount sign. The model is a decision
list (Yarowsky, 1994): each feature of a kind predicts the most common bucket among routed kinds with that
feature, and the most confident prediction is used. The model consists only of counts, so training is a single
aggregation, and a leave-one-out prediction for a routed kind only requires decrementing the counts.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.ledger import IS_MATCHED
from ledgerloom.functions.sql import literal, named, struct
from ledgerloom.model import MATCH_KEYS
from ledgerloom.operators.statement import with_amount_sign
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.scale.joins import LookupTable

KIND_COLUMNS = ("source_type", *MATCH_KEYS, "amount_sign")

# Column combinations used as features, each weighted by the maximum confidence it can produce.
# Broad features get lower weights so that thousands of product titles do not outweigh a few truly similar kinds.
_VALUE_FEATURE_WEIGHTS = {
    MATCH_KEYS: 1.0,
    ("type_key", "exact_key", "amount_sign"): 1.0,
    ("exact_key", "wildcard_key", "amount_sign"): 0.8,
    ("type_key", "exact_key"): 0.8,
    ("type_key", "amount_sign"): 0.7,
    ("exact_key", "amount_sign"): 0.7,
    ("source_type", "amount_sign"): 0.3,
    (): 0.2,
}
# Each word of the exact and wildcard values, paired with the sign, is also a feature, shared across both reports.
_WORD_FEATURE_WEIGHT = 0.7

# Pseudo-count added to the confidence denominator to discount features with very few examples.
_SMOOTHING = 0.5


def suggest_buckets(ledger: DataFrame) -> DataFrame:
    """Return each routed or unmatched kind with its ``known_bucket``, ``suggested_bucket`` and ``confidence``.

    Predictions are leave-one-out, so the results for routed kinds can be used to evaluate the model.
    """
    kinds_df = checkpoint(
        with_amount_sign(
            ledger.filter(
                f"amount != 0 AND (summary_field IS NOT NULL OR NOT {IS_MATCHED})"
            )
        )
        .groupBy(*KIND_COLUMNS, *named(known_bucket="summary_field"))
        .agg(*named(component_count="count(*)"))
    )
    kinds_df = kinds_df.selectExpr(
        "*", f"xxhash64({', '.join(KIND_COLUMNS)}) AS kind_id"
    )
    features_df = kinds_df.selectExpr(
        "kind_id", "known_bucket", f"inline({_features_expr()})"
    )
    candidates_df = LookupTable(_top_buckets_per_feature(features_df), ["clue"]).join(
        features_df, "inner", spread_by=["kind_id"]
    )

    def score(candidate: str) -> str:
        votes = f"{candidate}.votes - int({candidate}.bucket <=> known_bucket)"
        confidence = f"trust * ({votes}) / (examples - int(known_bucket IS NOT NULL) + {_SMOOTHING}D)"
        return struct(
            f"{confidence} AS confidence", f"{candidate}.bucket AS suggested_bucket"
        )

    best_df = candidates_df.groupBy("kind_id").agg(
        *named(best=f"max(greatest({score('leader')}, {score('runner_up')}))")
    )
    return kinds_df.join(
        best_df.filter("best.confidence > 0"), "kind_id", "left"
    ).selectExpr(
        *KIND_COLUMNS,
        "component_count",
        "known_bucket",
        "best.suggested_bucket",
        "best.confidence",
    )


def _features_expr() -> str:
    """Build a kind's feature array: ``clue`` is a 64-bit hash of column names and values, ``trust`` its weight."""

    def build_feature(columns: tuple[str, ...], weight: float) -> str:
        return struct(
            f"xxhash64({', '.join([literal(' '.join(columns)), *columns])}) AS clue",
            f"{weight}D AS trust",
        )

    words = r"array_distinct(regexp_extract_all(concat_ws(' ', exact_key, wildcard_key), r'[\p{L}\p{N}]+', 0))"
    value_features = f"array({', '.join(build_feature(columns, weight) for columns, weight in _VALUE_FEATURE_WEIGHTS.items())})"
    return f"concat({value_features}, transform({words}, word -> {build_feature(('word', 'amount_sign'), _WORD_FEATURE_WEIGHT)}))"


def _top_buckets_per_feature(features_df: DataFrame) -> DataFrame:
    """Return each feature's ``examples`` count and top two buckets; leave-one-out cannot put a third one ahead."""
    votes_df = (
        features_df.filter("known_bucket IS NOT NULL")
        .groupBy("clue", "known_bucket")
        .agg(*named(votes="count(*)"))
    )
    ranked_df = votes_df.groupBy("clue").agg(
        *named(
            examples="sum(votes)",
            ranking="sort_array(collect_list(struct(votes, known_bucket AS bucket)), false)",
        )
    )
    return ranked_df.selectExpr(
        "clue", "examples", "ranking[0] AS leader", "get(ranking, 1) AS runner_up"
    )
