"""Determine which of the two payment timestamp columns matches the settlement posting time and should be used in keys.

A *pair* is a payment row and a settlement row from the same order. The number of pairs grows quadratically with
an order's rows, so pairs are counted and sampled without materializing the join.
"""

import heapq
import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from ledgerloom.functions.sql import aliased, literal, named, struct
from ledgerloom.functions.times import parse_posted_time, with_utc_time
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.scale.ordering import with_group_row_number

CANDIDATE_DATE_COLUMNS = ("date_time", "release_date")
AGREEMENT_CLASSES = ("same_second", "same_day", "different_day", "unreadable")
DEFAULT_SAMPLE_SIZE = 5_000

_POSTED = "posted"
_TIME_COLUMNS = (*CANDIDATE_DATE_COLUMNS, _POSTED)


def date_agreement(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Count the pairs in each of the ``AGREEMENT_CLASSES`` for each candidate column."""
    return _count_pairs(_unpivot_timestamps(payments, settlements), "order_id")


def sampled_date_agreement(
    payments: DataFrame,
    settlements: DataFrame,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Estimate the ``AGREEMENT_CLASSES`` shares from a seeded, uniform sample of pairs without replacement.

    Each pair is modeled as having an exponentially distributed arrival time, and the earliest arrivals form the
    sample. An order's first arrival depends only on its pair count, so Spark can preselect at most
    ``sample_size`` orders, and only their rows are parsed and numbered.
    """
    orders = payments.selectExpr("order_id", "true AS is_payment").union(
        settlements.selectExpr("order_id", "false")
    )
    row_counts = named(
        payment_rows="count_if(is_payment)", settlement_rows="count_if(NOT is_payment)"
    )
    uniform = f"(shiftrightunsigned(xxhash64(order_id, {seed}), 12) + 0.5D) / {2**52}"
    earliest_orders = (
        orders.groupBy("order_id")
        .agg(*row_counts)
        .filter("order_id != '' AND payment_rows > 0 AND settlement_rows > 0")
        .selectExpr(
            "*", f"-ln({uniform}) / payment_rows / settlement_rows AS first_arrival"
        )
        .orderBy("first_arrival", "order_id")
        .take(sample_size)
    )
    schema = pa.schema(
        {
            "draw": pa.int64(),
            "order_id": pa.string(),
            "clock": pa.string(),
            "place": pa.int64(),
        }
    )
    sample_table = pa.Table.from_pylist(
        list(_sample_pairs(earliest_orders, sample_size, seed)), schema
    )
    draws = broadcast(payments.sparkSession.createDataFrame(sample_table))

    timestamps = checkpoint(
        _unpivot_timestamps(
            *(df.join(draws, "order_id", "left_semi") for df in (payments, settlements))
        )
    )
    numbered = with_group_row_number(
        timestamps, ["order_id", "clock"], ["source_file", "source_line"], "place"
    )
    counts = _count_pairs(numbered.join(draws, ["order_id", "clock", "place"]), "draw")
    share_exprs = (
        f"try_divide({name}, pair_count) AS {name}_share" for name in AGREEMENT_CLASSES
    )
    return counts.selectExpr("candidate", "pair_count AS sampled_pairs", *share_exprs)


def _unpivot_timestamps(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Unpivot rows that have an order id into one row per time column (``clock``); ``moment`` is null if unparseable."""
    id_columns = ("order_id", "source_file", "source_line")
    stack_args = ", ".join(
        f"{literal(name)}, {name}" for name in CANDIDATE_DATE_COLUMNS
    )
    raw_times = payments.filter("order_id != ''").selectExpr(
        *id_columns,
        f"stack({len(CANDIDATE_DATE_COLUMNS)}, {stack_args}) AS (clock, text)",
    )
    posted_exprs = aliased(
        clock=literal(_POSTED), moment=parse_posted_time("posted_date_time")
    )
    payment_times = with_utc_time(raw_times, "text", "moment").drop("text")
    return payment_times.union(
        settlements.filter("order_id != ''").selectExpr(*id_columns, *posted_exprs)
    )


def _count_pairs(timestamps: DataFrame, group_col: str) -> DataFrame:
    """Count pairs by multiplying each group's payment and settlement row counts per second, per day and overall."""
    per_second = timestamps.groupBy(group_col, "moment").agg(
        *named(**{c: f"count_if(clock = '{c}')" for c in _TIME_COLUMNS})
    )
    per_day = per_second.groupBy(group_col, *named(day="CAST(moment AS date)")).agg(
        *named(**{c: f"sum({c})" for c in _TIME_COLUMNS}),
        *named(
            **{
                f"{c}_in_second": f"sum({c} * {_POSTED})"
                for c in CANDIDATE_DATE_COLUMNS
            }
        ),
    )

    def sum_parseable(expr: str) -> str:
        return f"sum(IF(day IS NULL, 0, {expr}))"

    per_group = per_day.groupBy(group_col).agg(
        *named(pairs=f"sum({CANDIDATE_DATE_COLUMNS[0]}) * sum({_POSTED})"),
        *named(
            **{
                f"{c}_in_second": sum_parseable(f"{c}_in_second")
                for c in CANDIDATE_DATE_COLUMNS
            }
        ),
        *named(
            **{
                f"{c}_in_day": sum_parseable(f"{c} * {_POSTED}")
                for c in CANDIDATE_DATE_COLUMNS
            }
        ),
        *named(
            **{
                f"{c}_readable": f"{sum_parseable(c)} * {sum_parseable(_POSTED)}"
                for c in CANDIDATE_DATE_COLUMNS
            }
        ),
    )
    totals = per_group.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in per_group.columns[1:])
    )
    per_candidate = (
        struct(
            f"{literal(c)} AS candidate",
            "pairs AS pair_count",
            f"{c}_in_second AS same_second",
            f"{c}_in_day - {c}_in_second AS same_day",
            f"{c}_readable - {c}_in_day AS different_day",
            f"pairs - {c}_readable AS unreadable",
        )
        for c in CANDIDATE_DATE_COLUMNS
    )
    return totals.selectExpr(f"inline(array({', '.join(per_candidate)}))")


def _sample_pairs(orders: list[Row], sample_size: int, seed: int) -> Iterator[dict]:
    """Simulate the earliest pair arrivals and yield each sampled pair's row numbers within its order."""
    rng = random.Random(seed)
    arrivals = [(order.first_arrival, index) for index, order in enumerate(orders)]
    sampled_pairs: list[set[int]] = [set() for _ in orders]
    for draw in range(sample_size):
        if not arrivals:
            return
        arrival_time, index = heapq.heappop(arrivals)
        order = orders[index]
        pair_count = order.payment_rows * order.settlement_rows
        while (pair := rng.randrange(pair_count)) in sampled_pairs[index]:
            continue
        sampled_pairs[index].add(pair)
        if remaining := pair_count - len(sampled_pairs[index]):
            heapq.heappush(arrivals, (arrival_time + rng.expovariate(remaining), index))

        payment_index, settlement_index = divmod(pair, order.settlement_rows)
        for time_col in _TIME_COLUMNS:
            row_index = settlement_index if time_col == _POSTED else payment_index
            yield {
                "draw": draw,
                "order_id": order.order_id,
                "clock": time_col,
                "place": row_index + 1,
            }
