"""Predict how long a payment is held before release, to estimate when deferred amounts should settle.

The model is a hierarchy of medians. Payments are segmented by progressively more features, and each payment gets
the median delay of its most specific segment with enough examples. Medians minimize absolute error, are robust to
outlier dates and can be computed exactly from a histogram, so training is a deterministic aggregation.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import aliased, named, timestamp_literal
from ledgerloom.functions.text import canonical_key
from ledgerloom.functions.times import SECONDS_PER_DAY, with_utc_time
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.scale.joins import LookupTable

# Features available at transaction time, ordered from most to least predictive.
SEGMENT_COLUMNS = ("transaction_type", "fulfilment", "marketplace", "order_state")
MIN_EXAMPLES = 8

# Delays are rounded to whole hours to keep each segment's histogram small.
_HOURS_PER_DAY = 24


def release_delay_forecast(payments: DataFrame, split_at: datetime) -> DataFrame:
    """Train on rows received before ``split_at`` and predict delays for rows received at or after it.

    Rows with an unparseable ``date_time`` are excluded. ``actual_days`` is null for unreleased rows.
    """
    parsed_df = with_utc_time(
        with_utc_time(payments, "date_time", "acted"), "release_date", "released"
    )
    derived_columns = aliased(
        is_timed="acted IS NOT NULL",
        is_earlier=f"received_at < {timestamp_literal(split_at)}",
        actual_days=f"timestampdiff(SECOND, acted, released) / {SECONDS_PER_DAY}",
        traits=f"transform(array({', '.join(SEGMENT_COLUMNS)}), trait -> {canonical_key('trait')})",
    )
    features_df = checkpoint(
        parsed_df.selectExpr("source_file", "source_line", *derived_columns)
    ).filter("is_timed")
    model = LookupTable(
        _segment_medians(features_df.filter("is_earlier AND actual_days IS NOT NULL")),
        ["segment"],
    )

    forecast_df = features_df.filter("NOT is_earlier").selectExpr(
        "*", "double(NULL) AS predicted_days"
    )
    for depth in reversed(range(len(SEGMENT_COLUMNS) + 1)):
        probe_df = forecast_df.selectExpr(
            "*",
            f"IF(predicted_days IS NULL, {_segment_name_expr(depth)}, NULL) AS segment",
        )
        forecast_df = model.join(
            probe_df, "left", spread_by=["source_file", "source_line"]
        ).selectExpr(
            "* EXCEPT (segment, median_days, predicted_days)",
            "coalesce(predicted_days, median_days) AS predicted_days",
        )
    return forecast_df.selectExpr(
        "source_file", "source_line", "actual_days", "predicted_days"
    )


def _segment_medians(train_df: DataFrame) -> DataFrame:
    """Compute ``median_days`` for each ``segment`` with enough examples, always including the global segment."""
    hours = f"bigint(greatest(actual_days * {_HOURS_PER_DAY} + 0.5D, 0))"
    segments = f"explode(array({', '.join(_segment_name_expr(depth) for depth in range(len(SEGMENT_COLUMNS) + 1))}))"
    histograms_df = (
        train_df.selectExpr(*aliased(segment=segments, hours=hours))
        .groupBy("segment", "hours")
        .count()
    )
    medians_df = histograms_df.groupBy("segment").agg(
        *named(
            median_days=f"percentile(hours, 0.5D, count) / {_HOURS_PER_DAY}",
            examples="sum(count)",
        )
    )
    return medians_df.filter(f"examples >= {MIN_EXAMPLES} OR segment = '0'").drop(
        "examples"
    )


def _segment_name_expr(depth: int) -> str:
    """Build a row's segment name from its first ``depth`` features."""
    return f"concat_ws(' ', '{depth}', slice(traits, 1, {depth}))"
