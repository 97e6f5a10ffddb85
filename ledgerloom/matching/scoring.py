"""Rank candidate matches for one-sided keys that differ from their counterpart in several fields.

This is probabilistic record linkage (Fellegi and Sunter, 1969). Each field of a pair is compared as equal, near or
different. The m-probabilities (true matches) are estimated from the two sides of the reconciled keys, and the
u-probabilities (non-matches) from value frequencies. A pair's *match weight* is the sum of its field weights, in bits.

Values are *near* if they share a blocking key: a bin in one of two offset grids for amounts and dates, or two of
three segments for order ids. Keys are grouped into blocks by combinations of values and blocking keys, and each block
emits its first few keys as candidates for the opposite side. Blocks are split field by field, and only while they
exceed the candidate limit. This yields the exact top candidates for every key with work linear in the number of keys,
regardless of skew.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ledgerloom.functions.ledger import IS_RECONCILED, IS_ROUTED
from ledgerloom.functions.sql import aliased, literal, named, struct
from ledgerloom.model import SOURCES
from ledgerloom.operators.listing import build_results_with_representatives
from ledgerloom.scale.checkpoints import stored
from ledgerloom.scale.joins import LookupTable, find_hot_keys
from ledgerloom.scale.ordering import with_global_row_number
from ledgerloom.scale.tasks import run_concurrently, repartition_by_keys

DEFAULT_MAX_CANDIDATES = 3

_ATTRIBUTES = ("order_id", "sku", "settlement_id", "txn_date")
FIELDS = ("amount", *_ATTRIBUTES)
DIFFERENT, NEAR, EQUAL = range(3)
# A comparison *pattern* encodes each field's agreement level as one base-3 digit.
_PATTERN_COUNT = 3 ** len(FIELDS)
# The order does not affect the result. Putting the most selective fields first lets most blocks stop splitting early.
_SPLIT_ORDER = ("order_id", "sku", "settlement_id", "amount", "txn_date")

# Values within the tolerance are always near; values at least twice as far apart never are.
NEAR_TOLERANCE_CENTS = 5
NEAR_TOLERANCE_DAYS = 3

# Clamp the estimates: reconciled keys agree on their template fields by construction, but unmatched keys differ somewhere.
_MAX_EQUAL_PROBABILITY = 0.9
_MIN_NEAR_PROBABILITY = 0.07
_MIN_DIFFERENT_PROBABILITY = 0.03


@dataclass(frozen=True)
class LinkageModel:
    """Per-field (different, near, equal) weights in bits, and the match weight at which the match probability is 50%."""

    bits: dict[str, tuple[float, float, float]]
    even_odds: float


def score_leftover_matches(
    ledger: DataFrame, partners: int = DEFAULT_MAX_CANDIDATES
) -> DataFrame:
    """Fit a linkage model on the ledger and return the top ``partners`` opposite-side candidates per one-sided key."""
    profiles = stored(build_key_profiles(ledger))
    return rank_match_candidates(profiles, fit_linkage_model(profiles), partners)


def build_key_profiles(ledger: DataFrame) -> DataFrame:
    """Return each result's ``FIELDS`` as two string arrays, one for the ``payment`` side and one for ``settlement``."""

    def profile_expr(side: str) -> str:
        values = [f"{side}_amount", *(f"{side}.{name}" for name in _ATTRIBUTES)]
        return f"IF({side} IS NULL, NULL, array({', '.join(f'string({value})' for value in values)}))"

    results = build_results_with_representatives(
        ledger.filter(IS_ROUTED), _ATTRIBUTES, _ATTRIBUTES
    )
    return results.selectExpr(
        "record_ref",
        "status",
        *aliased(**{side: profile_expr(side) for side in SOURCES}),
    )


def fit_linkage_model(profiles: DataFrame) -> LinkageModel:
    """Estimate the field weights from the output of ``build_key_profiles``. Nulls never count as agreement."""
    side_profiles = profiles.selectExpr(
        "stack(2, true, payment, false, settlement) AS (is_payment, profile)"
    )
    pair_count = named(pairs="double(count_if(is_payment)) * count_if(NOT is_payment)")
    pairs_by_variant = (
        _explode_variants(side_profiles)
        .groupBy("variant", "value")
        .agg(*pair_count)
        .groupBy("variant")
        .sum("pairs")
    )
    variants = list(
        zip(
            _get_field_variants("payment"),
            _get_field_variants("settlement"),
            strict=True,
        )
    )
    agreement_exprs = (f"count_if({left[2]} = {right[2]})" for left, right in variants)
    counts = profiles.selectExpr(
        f"count_if({IS_RECONCILED})",
        "count(payment)",
        "count(settlement)",
        *agreement_exprs,
    )
    pair_counts, (reconciled_count, payment_count, settlement_count, *match_counts) = (
        run_concurrently(
            profiles.sparkSession,
            lambda: dict(pairs_by_variant.collect()),
            counts.first,
        )
    )

    def estimate_rates(
        variant_counts: list[float], total_pairs: float, field_index: int
    ) -> tuple[float, float]:
        """Return a field's smoothed equal and near rates. Equal values share every blocking key, so are subtracted."""
        equal_count, *block_counts = (
            count
            for count, (left, _) in zip(variant_counts, variants, strict=True)
            if left[0] == field_index
        )
        return (equal_count + 0.5) / (total_pairs + 2), (
            sum(block_counts) - len(block_counts) * equal_count + 0.5
        ) / (total_pairs + 2) * bool(block_counts)

    weights = {}
    non_match_counts = [
        pair_counts.get(variant, 0) - count
        for variant, count in enumerate(match_counts)
    ]
    for field_index, field in enumerate(FIELDS):
        u_equal, u_near = estimate_rates(
            non_match_counts,
            payment_count * settlement_count - reconciled_count,
            field_index,
        )
        m_equal, m_near = estimate_rates(match_counts, reconciled_count, field_index)
        m_equal = max(min(m_equal, _MAX_EQUAL_PROBABILITY), u_equal)
        m_near = m_near and max(m_near, _MIN_NEAR_PROBABILITY, u_near)
        different_ratio = max(1 - m_equal - m_near, _MIN_DIFFERENT_PROBABILITY) / max(
            1 - u_equal - u_near, _MIN_DIFFERENT_PROBABILITY
        )
        near_ratio = min(m_near / u_near, m_equal / u_equal) if m_near else 1
        weights[field] = (
            math.log2(different_ratio),
            math.log2(near_ratio),
            math.log2(m_equal / u_equal),
        )
    return LinkageModel(
        weights,
        even_odds=math.log2(
            max(payment_count, settlement_count) - reconciled_count + 1
        ),
    )


def rank_match_candidates(
    profiles: DataFrame, model: LinkageModel, partners: int = DEFAULT_MAX_CANDIDATES
) -> DataFrame:
    """Return the highest-weight candidates, with ``match_probability``, per one-sided key of ``build_key_profiles``.

    Ties are broken by key. A candidate that its block does not emit is preceded there by ``partners`` others of
    at least the same weight, so pruning it cannot change the result.
    """
    side_columns = aliased(
        is_payment="payment IS NOT NULL", profile="coalesce(payment, settlement)"
    )
    unmatched = profiles.filter(f"NOT {IS_RECONCILED}").selectExpr(
        "record_ref", "status", *side_columns
    )
    # Each key is replicated across many blocks, so replace it with an order-preserving integer surrogate key.
    numbered = with_global_row_number(unmatched, ["record_ref"], "key")
    candidates = repartition_by_keys(
        _generate_candidates(numbered.select("key", "is_payment", "profile"), partners),
        "key",
    )

    # A pair can appear in any block that requires no more agreement than it has, so its true pattern is the maximum.
    pairs = (
        candidates.selectExpr("key", "explode(offers) AS offer")
        .groupBy("key", *named(partner=f"offer DIV {_PATTERN_COUNT}"))
        .agg(*named(pattern=f"max(offer % {_PATTERN_COUNT})"))
    )
    levels = {
        field: f"int(pattern DIV {3**field_index} % 3)"
        for field_index, field in enumerate(FIELDS)
    }
    weight_exprs = (
        f"array({', '.join(f'{value!r}D' for value in model.bits[field])})[{levels[field]}]"
        for field in FIELDS
    )

    def fields_at_level_expr(level: int) -> str:
        return f"concat_ws(',', {', '.join(f'IF({levels[name]} = {level}, {literal(name)}, NULL)' for name in FIELDS)})"

    rank_expr = "row_number() OVER (PARTITION BY key ORDER BY match_weight DESC, partner) AS partner_rank"
    ranked = pairs.selectExpr(
        "*", f"round({' + '.join(weight_exprs)}, 6) AS match_weight"
    ).selectExpr("*", rank_expr)
    top_candidates = stored(ranked.filter(f"partner_rank <= {partners}"))
    ref_lookup = LookupTable(
        numbered.selectExpr("key AS partner", "record_ref AS partner_ref"), ["partner"]
    )
    enriched = ref_lookup.join(top_candidates, "inner", spread_by=["key"]).join(
        numbered, "key"
    )
    return enriched.selectExpr(
        "record_ref",
        "status",
        "partner_rank",
        "partner_ref",
        "match_weight",
        f"1 / (1 + pow(2, {model.even_odds!r}D - match_weight)) AS match_probability",
        *aliased(
            agreeing_fields=fields_at_level_expr(EQUAL),
            near_fields=fields_at_level_expr(NEAR),
        ),
    )


def _get_field_variants(profile_column: str) -> list[tuple[int, int, str]]:
    """Return (field index, agreement level, SQL expression) for each value and blocking key of a profile."""
    amount, order_id, _, _, txn_date = values = [
        f"{profile_column}[{field_index}]" for field_index in range(len(FIELDS))
    ]

    def bin_exprs(numeric_expr: str, tolerance: int) -> list[str]:
        return [
            f"string(floor(({numeric_expr} + {offset}) / {2 * tolerance}))"
            for offset in (0, tolerance)
        ]

    third_length = f"int(length({order_id}) / 3)"
    remaining_length = f"length({order_id}) - int(length({order_id}) / 3)"
    outer_thirds = (
        f"left({order_id}, {third_length}) || right({order_id}, {third_length})"
    )
    blocking_keys = {
        amount: bin_exprs(
            f"try_cast({amount} AS decimal(28, 2)) * 100", NEAR_TOLERANCE_CENTS
        ),
        order_id: [
            f"left({order_id}, {remaining_length})",
            f"right({order_id}, {remaining_length})",
            outer_thirds,
        ],
        txn_date: bin_exprs(
            f"unix_date(try_cast({txn_date} AS date))", NEAR_TOLERANCE_DAYS
        ),
    }
    return [
        (field_index, NEAR if variant_index else EQUAL, expr)
        for field_index, value in enumerate(values)
        for variant_index, expr in enumerate([value, *blocking_keys.get(value, [])])
    ]


def _explode_variants(side_profiles: DataFrame) -> DataFrame:
    """Explode each ``profile`` into one row per ``variant`` with a non-null ``value``."""
    explode_expr = f"posexplode(array({', '.join(expr for _, _, expr in _get_field_variants('profile'))})) AS (variant, value)"
    return side_profiles.selectExpr("* EXCEPT (profile)", explode_expr).filter(
        "value IS NOT NULL"
    )


def _generate_candidates(keys: DataFrame, partners: int) -> DataFrame:
    """Return ``offers`` per ``key`` and two-sided block, each packing a candidate key and a pattern into one integer."""
    remaining_fields = [FIELDS.index(field) for field in _SPLIT_ORDER]
    candidates = _match_within_blocks(
        keys.selectExpr("*", "'' AS shared", "0 AS pattern"), remaining_fields, partners
    )
    while remaining_fields:
        field_index, *remaining_fields = remaining_fields
        candidates = candidates.union(
            _match_within_blocks(
                _split(candidates.filter("is_crowded"), field_index, remaining_fields),
                remaining_fields,
                partners,
            )
        )
    return candidates.select("key", "offers")


def _split(
    members: DataFrame, field_index: int, remaining_fields: Sequence[int]
) -> DataFrame:
    """Split blocks on a field: one row per variant, with its value appended to ``shared`` and its level in ``pattern``."""
    sub_block_exprs = (
        struct(
            f"concat(shared, '{variant}:', length({expr}), ':', {expr}) AS shared",
            f"pattern + {level * 3**field_index} AS pattern",
        )
        for variant, (index, level, expr) in enumerate(_get_field_variants("profile"))
        if index == field_index
    )
    remaining_values = (
        f"profile[{index}]" if index in remaining_fields else "string(NULL)"
        for index in range(len(FIELDS))
    )
    exploded = members.selectExpr(
        "key", "is_payment", "profile", f"inline(array({', '.join(sub_block_exprs)}))"
    )
    return exploded.filter("shared IS NOT NULL").selectExpr(
        "* EXCEPT (profile)", f"array({', '.join(remaining_values)}) AS profile"
    )


def _match_within_blocks(
    members: DataFrame, remaining_fields: Sequence[int], partners: int
) -> DataFrame:
    """Add each block's candidates as ``offers``, keeping the columns needed to split a block that ``is_crowded``.

    Splitting any other block cannot produce new candidates, so its ``remaining_fields`` are compared directly.
    """
    variants = list(
        zip(
            _get_field_variants("profile"),
            _get_field_variants("other.profile"),
            strict=True,
        )
    )

    def pattern_term_expr(field_index: int) -> str:
        cases = (
            f"WHEN {left[2]} = {right[2]} THEN {left[1] * 3**field_index}"
            for left, right in variants
            if left[0] == field_index
        )
        return f"CASE {' '.join(cases)} ELSE {DIFFERENT} END"

    candidate_expr = f"other.key * {_PATTERN_COUNT} + pattern + IF(is_crowded, 0, {' + '.join(map(pattern_term_expr, remaining_fields)) or 0})"
    will_split = "is_crowded" if remaining_fields else "false"
    columns = aliased(
        offers=f"transform(others, other -> {candidate_expr})",
        **{
            name: f"IF({will_split}, {name}, NULL)"
            for name in ("shared", "pattern", "profile")
        },
    )
    return stored(
        _with_opposite_side_keys(members, partners).selectExpr(
            "key", "is_payment", "is_crowded", *columns
        )
    )


def _with_opposite_side_keys(members: DataFrame, partners: int) -> DataFrame:
    """Add each block's first ``partners`` opposite-side keys as ``others``, dropping members that have none.

    A block ``is_crowded`` if either side exceeds that limit. Skewed blocks get their first keys by broadcast join
    to avoid shuffling their members; the rest are shuffled once.
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY shared, is_payment ORDER BY key) AS place"
    )
    aggregates = {
        "payments": f"collect_list(IF(is_payment AND place <= {partners}, struct(key, profile), NULL))",
        "settlements": f"collect_list(IF(NOT is_payment AND place <= {partners}, struct(key, profile), NULL))",
        "is_crowded": f"bool_or(place > {partners})",
    }
    hot_keys = broadcast(find_hot_keys(members, ["shared"]))
    skewed, non_skewed = (
        members.join(hot_keys, "shared", how) for how in ("left_semi", "left_anti")
    )
    top_members = skewed.selectExpr("*", rank_expr).filter(f"place <= {partners + 1}")
    skewed = skewed.join(
        broadcast(top_members.groupBy("shared").agg(*named(**aggregates))), "shared"
    )
    window_exprs = (
        f"{aggregate} OVER (PARTITION BY shared) AS {name}"
        for name, aggregate in aggregates.items()
    )
    non_skewed = (
        repartition_by_keys(non_skewed, "shared")
        .selectExpr("*", rank_expr)
        .selectExpr("* EXCEPT (place)", *window_exprs)
    )
    combined = non_skewed.unionByName(skewed).selectExpr(
        "*", "IF(is_payment, settlements, payments) AS others"
    )
    return combined.filter("size(others) > 0")
