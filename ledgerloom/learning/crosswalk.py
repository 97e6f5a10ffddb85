"""Learn which kinds of settlement line sum to each payment column.

Using the keys that reconcile exactly, each payment column (a *field*) is regressed on the totals per line *kind*
by ridge regression with no intercept. A weight near 1 indicates that the kind maps to the field.

Kinds are often collinear, such as a price and its tax. Only the small penalty then makes the solution unique, and
in floating point it would be lost next to large sums. The sums are therefore exact, and the system is solved with
high-precision decimals.
"""

from collections import defaultdict
from decimal import Decimal, localcontext

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.ledger import IS_RECONCILED, IS_SETTLEMENT
from ledgerloom.functions.sql import literals, named
from ledgerloom.operators.reconcile import build_key_slices, filter_slices_by_key_result
from ledgerloom.scale.checkpoints import checkpoint, checkpoint_and_measure
from ledgerloom.scale.graphs import connected_components
from ledgerloom.scale.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_PENALTY = 0.01

# The product of two totals can overflow any decimal type, so cents are multiplied as four seven-digit limbs.
_LIMB_BASE = 10**7
_NUM_LIMBS = 4
_PRECISION_DIGITS = 160


def component_crosswalk_fit(
    ledger: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return the weight and co-occurring key count for each line kind and payment column, excluding the total.

    One aggregation reduces all keys to sparse normal equations, with one row per pair of kinds that share a key.
    Connected components of the kind co-occurrence graph are independent and are solved in separate tasks.
    """
    if not penalty > 0:
        raise ValueError(
            "the penalty must be positive, or proportional kinds would have no one solution"
        )
    terms_df, metrics = checkpoint_and_measure(
        _observed_terms(ledger), fields="collect_set(IF(is_kind, NULL, term))"
    )
    equations_df = checkpoint(_build_normal_equations(terms_df))
    components_df = connected_components(
        equations_df.filter("is_kind AND kind < term").selectExpr(
            "kind AS a", "term AS b"
        )
    )
    labeled_df = equations_df.join(
        components_df.withColumnRenamed("node", "kind"), "kind", "left"
    )
    weights = labeled_df.selectExpr("*", "coalesce(label, kind) AS family").groupBy(
        "family"
    )
    weights = weights.applyInArrow(
        lambda table: _solve(table, penalty), "kind string, term string, weight double"
    )

    fields_expr = (
        f"explode(CAST(array({literals(metrics['fields'])}) AS array<string>)) AS term"
    )
    pairs_df = equations_df.filter("kind = term").selectExpr("kind", fields_expr)
    pairs_df = pairs_df.join(equations_df, ["kind", "term"], "left").join(
        weights, ["kind", "term"], "left"
    )
    return pairs_df.selectExpr(
        "term AS amount_field",
        "substring_index(kind, ' ', 1) AS amount_type_key",
        "substring_index(kind, ' ', -1) AS amount_description_key",
        "coalesce(keys_together, 0) AS keys_together",
        "coalesce(weight, 0) AS weight",
    )


def _observed_terms(ledger: DataFrame) -> DataFrame:
    """Sum ``cents`` per exactly reconciled key and ``term``, which is a line kind (``is_kind``) or a field."""
    term_expr = f"IF({IS_SETTLEMENT}, concat_ws(' ', exact_key, wildcard_key), amount_field) AS term"
    return (
        filter_slices_by_key_result(
            build_key_slices(ledger.selectExpr("*", term_expr), by=["term"]),
            f"{IS_RECONCILED} AND difference = 0",
        )
        .filter("term != 'total'")
        .groupBy("record_ref", *named(is_kind=IS_SETTLEMENT), "term")
        .agg(*named(cents="CAST(sum(net_amount * 100) AS decimal(28, 0))"))
    )


def _build_normal_equations(terms_df: DataFrame) -> DataFrame:
    """Sum the products of each ``kind`` and ``term`` that share a key, as limbs with the least significant first."""
    limbs = ", ".join(
        f"cents % {_LIMB_BASE ** (i + 1)} DIV {_LIMB_BASE**i}"
        for i in range(_NUM_LIMBS)
    )
    products_by_limb = defaultdict(list)
    for i in range(_NUM_LIMBS):
        for j in range(_NUM_LIMBS):
            products_by_limb[i + j].append(f"kind_limbs[{i}] * limbs[{j}]")
    limb_sums = ", ".join(
        f"sum(CAST({' + '.join(products)} AS decimal(28, 0)))"
        for products in products_by_limb.values()
    )
    return (
        terms_df.groupBy("record_ref")
        .agg(
            *named(
                terms=f"collect_list(struct(is_kind, term, array({limbs}) AS limbs))"
            )
        )
        .selectExpr("terms", "explode(terms) AS x")
        .filter("x.is_kind")
        .selectExpr("x.term AS kind", "x.limbs AS kind_limbs", "inline(terms)")
        .groupBy("kind", "is_kind", "term")
        .agg(*named(product=f"array({limb_sums})", keys_together="count(*)"))
    )


def _solve(equations: pa.Table, penalty: float) -> pa.Table:
    """Solve for all fields at once by sparse Gaussian elimination, taking the sparsest rows first to limit fill-in."""
    with localcontext(prec=_PRECISION_DIGITS):
        matrix: dict[str, dict[str, Decimal]] = defaultdict(
            lambda: defaultdict(Decimal)
        )
        for entry in equations.to_pylist():
            product = sum(
                limb * _LIMB_BASE**i for i, limb in enumerate(entry["product"])
            )
            matrix[entry["kind"]][entry["term"]] = product / 100**2

        pivot_order = sorted(matrix, key=lambda kind: (len(matrix[kind]), kind))
        for kind in pivot_order:
            pivot = matrix[kind].pop(kind) + Decimal(penalty)
            matrix[kind] = {term: value / pivot for term, value in matrix[kind].items()}
            for target_row in (matrix[term] for term in matrix[kind] if term in matrix):
                factor = target_row.pop(kind)
                for term, value in matrix[kind].items():
                    target_row[term] -= factor * value

        weights: dict[str, dict[str, Decimal]] = {}
        for kind in reversed(pivot_order):
            kind_weights = defaultdict(
                Decimal,
                {
                    term: value
                    for term, value in matrix[kind].items()
                    if term not in matrix
                },
            )
            for solved_kind in matrix[kind].keys() & weights.keys():
                for field, weight in weights[solved_kind].items():
                    kind_weights[field] -= matrix[kind][solved_kind] * weight
            weights[kind] = kind_weights
    records = [
        (kind, field, float(weight))
        for kind, kind_weights in weights.items()
        for field, weight in kind_weights.items()
    ]
    row_type = pa.struct(
        {"kind": pa.string(), "term": pa.string(), "weight": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(records, row_type))
