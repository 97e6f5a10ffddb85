"""Test the models against brute-force reference implementations or on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from statistics import fmean, median

import numpy as np
import pytest

from ledgerloom.learning.buckets import suggest_buckets
from ledgerloom.learning.crosswalk import DEFAULT_PENALTY, component_crosswalk_fit
from ledgerloom.learning.delays import release_delay_forecast
from ledgerloom.learning.reroutes import suggest_reroutes
from ledgerloom.model import PAYMENT, SETTLEMENT, SOURCES
from tests import builders as build
from tests.builders import paid, sorted_rows, settled

SPLIT_TIME = datetime(2024, 3, 1)


def brute_force_reroutes(rows):
    sources_by_key = defaultdict(set)
    for row in rows:
        sources_by_key[row["record_ref"]].add(row["source_type"])
    payments, settlements = (
        [
            row
            for row in rows
            if row["source_type"] == source
            and len(sources_by_key[row["record_ref"]]) == 2
        ]
        for source in SOURCES
    )

    def total_abs_difference(reroutes):
        differences = Counter()
        for row in payments:
            differences[
                row["record_ref"],
                reroutes.get(row["matched_rule_id"], row["summary_field"]),
            ] += row["amount"]
        for row in settlements:
            differences[row["record_ref"], row["summary_field"]] -= row["amount"]
        return sum(map(abs, differences.values()))

    reroutes, suggestions = {}, []
    buckets = {row["summary_field"] for row in settlements}
    while (
        remaining_rules := {row["matched_rule_id"] for row in payments}
        - reroutes.keys()
    ):
        before = total_abs_difference(reroutes)
        after, rule_id, bucket = min(
            (total_abs_difference({**reroutes, r: b}), r, b)
            for r in remaining_rules
            for b in buckets
        )
        if after >= before:
            break
        reroutes[rule_id] = bucket
        rerouted_amount = sum(
            row["amount"] for row in payments if row["matched_rule_id"] == rule_id
        )
        suggestions.append(
            (
                len(reroutes),
                rule_id,
                bucket,
                *(f"{amount:.2f}" for amount in (rerouted_amount, before, after)),
            )
        )
    return suggestions


def test_suggested_reroutes_match_brute_force(spark):
    rng, rows = random.Random(1), []
    for _ in range(160):
        key = f"k{rng.randrange(30)}"
        amount = rng.choice([-3, -1, 1, 2])
        rule_id = rng.randrange(6)
        rows.append(
            paid(
                key, amount, f"b{(rule_id + (amount < 0)) % 5}", matched_rule_id=rule_id
            )
        )
        if rng.random() < 0.6:
            rows.append(
                settled(key, amount, f"b{rule_id % 3}", matched_rule_id=rule_id)
            )
    rows += [
        paid("one-sided", 50, "b4", matched_rule_id=9),
        settled("also one-sided", 50, "a"),
    ]
    expected = brute_force_reroutes(rows)
    assert len(expected) > 2
    assert sorted_rows(suggest_reroutes(build.ledger(spark, *rows))) == expected


def test_bucket_suggestions_do_not_leak_own_label(spark):
    def make_fee(description, bucket):
        return settled(
            "k" if bucket else None,
            -1,
            bucket,
            type_key="FEE",
            exact_key="RENT",
            wildcard_key=description,
        )

    ledger = build.ledger(
        spark,
        make_fee("BIN", "depot"),
        make_fee("PALLET", "depot"),
        make_fee("ODD", "unique"),
        make_fee("NEW", None),
    )
    suggestions = suggest_buckets(ledger).collect()
    assert {
        row.wildcard_key: row.suggested_bucket
        for row in suggestions
        if row.known_bucket != "depot"
    } == {
        "ODD": "depot",
        "NEW": "depot",
    }
    assert all(0 < row.confidence < 1 for row in suggestions)

    single_example_df = suggest_buckets(
        build.ledger(
            spark, make_fee("BIN", "depot"), paid(None, 1, None), paid("k", 1, None)
        )
    )
    assert sorted_rows(single_example_df, "source_type", "suggested_bucket") == [
        (PAYMENT, "depot"),
        (SETTLEMENT, None),
    ]


def test_bucket_suggestions_beat_majority_class_baseline_for_both_sources(
    larger_ledger,
):
    suggestions = (
        suggest_buckets(larger_ledger).filter("known_bucket IS NOT NULL").collect()
    )
    for source in SOURCES:
        examples = [row for row in suggestions if row.source_type == source]
        majority_count = max(Counter(row.known_bucket for row in examples).values())
        assert (
            sum(row.suggested_bucket == row.known_bucket for row in examples)
            > 1.3 * majority_count
        )


def test_crosswalk_weights_match_ridge_regression_solution(spark):
    rng, rows, observations = random.Random(2), [], []
    features = [("PRICE", ""), ("PRICE", "TAX"), ("SHIPPING", "TAX")]
    fields = ["product_sales", "sales_tax_collected"]
    for key in map(str, range(40)):
        line_amounts = [
            rng.randint(10, 99),
            rng.randint(0, 9),
            rng.choice([0, 0, 1, 2]),
        ]
        field_amounts = [line_amounts[0], line_amounts[1] + line_amounts[2]]
        observations.append((line_amounts, field_amounts))
        rows += [
            settled(key, a, exact_key=e, wildcard_key=w)
            for a, (e, w) in zip(line_amounts, features, strict=True)
            if a
        ]
        rows += [
            paid(key, amount, amount_field=field)
            for amount, field in zip(field_amounts, fields, strict=True)
            if amount
        ]
        rows.append(paid(key, sum(line_amounts), bucket=None, amount_field="total"))
    rows += [
        paid("differs", 1, amount_field="other"),
        settled("differs", 2, exact_key="UNSEEN"),
    ]

    x, y = (np.array(values, dtype=float) for values in zip(*observations, strict=True))
    weights = np.linalg.solve(
        x.T @ x + DEFAULT_PENALTY * np.eye(len(features)), x.T @ y
    )
    cooccurrences = (x != 0).T.astype(int) @ (y != 0)
    assert sorted_rows(component_crosswalk_fit(build.ledger(spark, *rows))) == [
        (field, *feature, cooccurrences[i, j], pytest.approx(weights[i, j], abs=1e-4))
        for j, field in enumerate(fields)
        for i, feature in enumerate(features)
    ]


def test_collinear_features_get_exact_weights_at_any_scale(spark):
    rows, expected = [], {}
    for scale in (Decimal("0.1"), Decimal(10**6), Decimal(10**14)):
        prices = [number * scale * (-1) ** number for number in range(1, 41)]
        for price in prices:
            key, line_amounts = f"{scale} {price}", {"A": price, "T": price / 10}
            rows += [
                settled(key, amount, exact_key=str(scale), wildcard_key=feature)
                for feature, amount in line_amounts.items()
            ]
            rows.append(paid(key, price + price / 10, amount_field="product_sales"))
        sum_of_squares = sum(Fraction(price) ** 2 for price in prices)
        weight = (
            Fraction(11, 10)
            * sum_of_squares
            / (Fraction(101, 100) * sum_of_squares + Fraction(1, 100))
        )
        expected |= {
            (str(scale), "A"): float(weight),
            (str(scale), "T"): float(weight / 10),
        }
    actual = component_crosswalk_fit(build.ledger(spark, *rows)).collect()
    assert {tuple(row[1:3]): row.weight for row in actual} == pytest.approx(
        expected, abs=1e-12
    )


def test_delay_forecast_does_not_clip_long_delays(spark):
    century_delay = {
        "date_time": "1 January 2000 1:00:00 am GMT+0",
        "release_date": "1 January 2100 1:00:00 am GMT+0",
    }
    payments = build.payments(
        spark, century_delay, {**century_delay, "received_at": SPLIT_TIME}
    )
    assert sorted_rows(
        release_delay_forecast(payments, SPLIT_TIME), "actual_days", "predicted_days"
    ) == [(36_525, 36_525)]


def test_delay_forecast_beats_median_baseline_on_held_out_rows(larger_sample):
    def forecast_released_rows(df, split_at):
        return (
            release_delay_forecast(df, split_at)
            .filter("actual_days IS NOT NULL")
            .collect()
        )

    train_rows = forecast_released_rows(
        larger_sample.payments.filter(f"received_at < '{SPLIT_TIME}'"), datetime.min
    )
    assert all(row.predicted_days is None for row in train_rows)
    median_days = median(row.actual_days for row in train_rows)

    test_rows = forecast_released_rows(larger_sample.payments, SPLIT_TIME)
    mean_abs_error = fmean(
        abs(row.actual_days - row.predicted_days) for row in test_rows
    )
    assert mean_abs_error < 0.4 * fmean(
        abs(row.actual_days - median_days) for row in test_rows
    )


def test_delay_forecast_handles_unseen_and_deferred_rows_and_is_non_negative(spark):
    base_row = {"date_time": "10 January 2024 1:00:00 am GMT+0"}
    payments = build.payments(
        spark,
        {**base_row, "release_date": "1 January 2024 1:00:00 am GMT+0"},
        {
            **base_row,
            "release_date": "11 January 2024 1:00:00 pm GMT+0",
            "received_at": SPLIT_TIME,
        },
        {**base_row, "transaction_type": "Unseen", "received_at": SPLIT_TIME},
        {"date_time": "unreadable", "received_at": SPLIT_TIME},
    )
    assert sorted_rows(release_delay_forecast(payments, SPLIT_TIME)) == [
        ("pay.csv", 3, 1.5, 0.0),
        ("pay.csv", 4, None, 0.0),
    ]
