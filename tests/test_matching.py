"""Tying out leftovers, checked against versions that simply try all pairs."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgerloom.functions.ledger import IS_RECONCILED
from ledgerloom.matching import scoring
from ledgerloom.matching.clusters import linked_order_clusters
from ledgerloom.matching.second_pass import second_pass_matching
from ledgerloom.matching.splits import split_amount_matching
from ledgerloom.model import PAYMENT, SETTLEMENT, SOURCES
from ledgerloom.scale.checkpoints import checkpoint
from tests import builders as build
from tests.builders import paid, sorted_rows, settled
from tests.plans import nonempty_shuffles, watched_steps

DAY = date(2024, 3, 1)


def random_unmatched_rows(seed, count, **choices):
    generator = random.Random(seed)
    rows = []
    for number in generator.sample(range(10 * count), count):
        values = {name: generator.choice(options) for name, options in choices.items()}
        rows.append(
            generator.choice([paid, settled])(
                f"{generator.choice('aZé😀')}{number}", **values
            )
        )
    return rows


def greedy_pairs(rows, max_day_gap):
    payments, settlements = (
        [r for r in rows if r["source_type"] == side and r["txn_date"]]
        for side in SOURCES
    )
    candidates = sorted(
        (
            p["order_id"] != s["order_id"],
            abs(gap),
            p["record_ref"],
            s["record_ref"],
            f"{p['amount']:.2f}",
            gap,
        )
        for p in payments
        for s in settlements
        if p["settlement_id"]
        and all(p[name] == s[name] for name in ("amount", "settlement_id", "sku"))
        if abs(gap := (s["txn_date"] - p["txn_date"]).days) <= max_day_gap
    )
    pairs, taken = [], set()
    for other_order, _, payment_ref, settlement_ref, amount, gap in candidates:
        if taken.isdisjoint((payment_ref, settlement_ref)):
            taken.update((payment_ref, settlement_ref))
            pairs.append((payment_ref, settlement_ref, amount, gap, not other_order))
    return sorted(pairs)


def test_second_pass_pairs_are_the_greedy_ones(spark):
    rows = random_unmatched_rows(
        seed=1,
        count=900,
        amount=[1, -1],
        settlement_id=["S", "T", None],
        sku=["K", "null", None],
        order_id=["A", "B", "C", None],
        txn_date=[None, *(DAY + timedelta(days) for days in range(15))],
    )
    assert sorted_rows(
        second_pass_matching(build.ledger(spark, *rows))
    ) == greedy_pairs(rows, max_day_gap=3)


def test_pools_too_large_for_one_task_give_the_same_pairs(spark):
    rows = random_unmatched_rows(
        seed=2,
        count=200,
        amount=[1] * 19 + [2],
        settlement_id=["S", "S", "alternating"],
        sku=[None],
        order_id=[*"ABCDE", None],
        txn_date=[DAY + timedelta(days) for days in range(20)],
    )
    for row in rows:
        # The sides take turns every second day, so that all payments compete through one long chain of days.
        if row["settlement_id"] == "alternating":
            days = row["txn_date"].day // 4 * 4 + (
                2 if row["source_type"] == PAYMENT else 0
            )
            row.update(txn_date=DAY + timedelta(days), order_id=row["record_ref"])
    pairs = second_pass_matching(
        build.ledger(spark, *rows), max_day_gap=2, task_keys=12
    )
    assert sorted_rows(pairs) == greedy_pairs(rows, max_day_gap=2)


def brute_force_clusters(rows):
    prefixes = {
        "order_id": "order:",
        "shipment_id": "shipment:",
        "merchant_order_id": "merchant:",
    }
    clusters = []
    for row in rows:
        identifiers, members = {
            prefix + row[name] for name, prefix in prefixes.items() if row.get(name)
        }, [row]
        for cluster in [cluster for cluster in clusters if cluster[0] & identifiers]:
            clusters.remove(cluster)
            identifiers, members = identifiers | cluster[0], members + cluster[1]
        if identifiers:
            clusters.append((identifiers, members))
    summaries = []
    for identifiers, members in clusters:
        counts = [
            sum(name.startswith(prefix) for name in identifiers)
            for prefix in prefixes.values()
        ]
        routed = [member for member in members if member["summary_field"]]
        sums = [
            sum(member["amount"] for member in routed if member["source_type"] == side)
            for side in SOURCES
        ]
        summaries.append(
            (
                min(identifiers),
                *counts,
                *(f"{amount:.2f}" for amount in (*sums, sums[0] - sums[1])),
            )
        )
    return sorted(summaries)


@pytest.mark.parametrize("finish_edges", [10_000, 10])
def test_clusters_follow_long_chains_and_large_hubs(spark, finish_edges):
    identifiers = [None] * 100 + [str(number) for number in range(200)]
    rows = random_unmatched_rows(
        seed=3,
        count=200,
        amount=[1, 2.5, -4],
        bucket=["goods", None],
        order_id=identifiers,
        shipment_id=identifiers,
        merchant_order_id=identifiers,
    )
    rows += [
        settled("k", 1, order_id=f"chain{n // 2}", shipment_id=f"chain{(n + 1) // 2}")
        for n in range(300)
    ]
    rows += [
        settled("k", 1, order_id=f"spoke{spoke}", merchant_order_id="hub")
        for spoke in range(100)
    ]
    assert sorted_rows(
        linked_order_clusters(build.ledger(spark, *rows), finish_edges)
    ) == brute_force_clusters(rows)


def test_split_and_pooled_money_is_matched_but_plain_pairs_and_near_misses_are_not(
    spark,
):
    same_day = {"settlement_id": "S", "txn_date": DAY, "bucket": "fees"}
    ledger = build.ledger(
        spark,
        *(
            paid("item", 10, order_id="A", sku="K"),
            settled("item", 7),
            settled("item, rest", 3, order_id="A", sku="K"),
        ),
        *(
            paid("order", 5, order_id="B"),
            *(settled(f"part {n}", n, order_id="B", sku=str(n)) for n in (1, 4)),
        ),
        *(
            paid("fee 1", -1, **same_day),
            paid("fee 2", -1, **same_day),
            settled("fees", -2, **same_day),
        ),
        *(
            paid("twin", 8, order_id="C", **same_day),
            settled("twin, later", 8, order_id="C"),
        ),
        *(
            paid("a cent off", 2.01, order_id="D"),
            *(settled(f"half {n}", 1, order_id="D") for n in (1, 2)),
        ),
        *(paid("sale", 6, order_id="E"), paid("its refund", -6, order_id="E")),
    )
    assert sorted_rows(
        split_amount_matching(ledger),
        "match_id",
        "matched_on",
        "matched_amount",
        "record_ref",
    ) == [
        *(
            ("fee 1", "settlement, day and bucket", "-2.00", key)
            for key in ("fee 1", "fee 2", "fees")
        ),
        *(("item", "order item", "10.00", key) for key in ("item", "item, rest")),
        *(("order", "order", "5.00", key) for key in ("order", "part 1", "part 4")),
    ]


def test_pooled_fees_are_found_beside_unrelated_leftovers(spark):
    def fees(settlement, side, *amounts, **more):
        shared = {
            "settlement_id": settlement,
            "txn_date": DAY,
            "bucket": "fees",
            **more,
        }
        return [side(f"{settlement}{amount}", amount, **shared) for amount in amounts]

    stray_payment = fees("A", paid, -1, -2, -77) + fees("A", settled, -3)
    stray_postings = fees("B", paid, -1, -2) + fees("B", settled, -3, -77, -78)
    other_wording = (
        fees("C", paid, -1, -2, wildcard_key="RENT")
        + fees("C", paid, -77, -78)
        + fees("C", settled, -3)
    )
    matches = split_amount_matching(
        build.ledger(spark, *stray_payment, *stray_postings, *other_wording)
    )
    ways = {"A": "side, less one key", "B": "side", "C": "description"}
    assert sorted_rows(
        matches, "match_id", "matched_on", "matched_amount", "record_ref"
    ) == [
        (
            f"{name}-1",
            f"settlement, day and bucket, by {way}",
            "-3.00",
            f"{name}-{amount}",
        )
        for name, way in ways.items()
        for amount in (1, 2, 3)
    ]


def test_every_split_in_the_sample_ties_out_and_no_key_is_used_twice(larger_ledger):
    members = split_amount_matching(larger_ledger).collect()
    matches = defaultdict(list)
    for member in members:
        matches[member.match_id].append(member)
    assert matches and len({member.record_ref for member in members}) == len(members)
    for keys in matches.values():
        assert len(keys) == keys[0].key_count > 1
        assert (
            sum(k.payment_amount for k in keys)
            == sum(k.settlement_amount for k in keys)
            == keys[0].matched_amount
        )


def agreement_level(field, a, b):
    if a is None or b is None or a == b:
        return scoring.EQUAL if a is not None and a == b else scoring.DIFFERENT

    def blocks(value):
        if field == "order_id":
            third = len(value) // 3
            return (
                value[: len(value) - third],
                value[third:],
                value[:third] + value[len(value) - third :],
            )
        number, reach = (
            (int(value * 100), 5)
            if field == "amount"
            else ((value - date(1970, 1, 1)).days, 3)
        )
        return number // (2 * reach), (number + reach) // (2 * reach)

    is_near = field in ("amount", "order_id", "txn_date") and any(
        x == y for x, y in zip(blocks(a), blocks(b))
    )
    return scoring.NEAR if is_near else scoring.DIFFERENT


def test_ranked_partners_are_exactly_the_best_of_all_pairs(spark):
    rows = random_unmatched_rows(
        seed=4,
        count=300,
        amount=[Decimal(cents).scaleb(-2) for cents in range(-25, 25, 2)],
        order_id=["123456", "123457", "1:3456", "129956", "777", "1", None],
        sku=["1", ":1", None],
        settlement_id=["S", "S", "T"],
        txn_date=[None, *(DAY + timedelta(days) for days in (0, 1, 4, 9, 90))],
    )
    weights = [
        (-1.0, 3.0, 5.0),
        (-1.0, 2.0, 4.0),
        (-1.0, 0.0, 2.0),
        (-1.0, 0.0, 0.0),
        (-2.0, 1.0, 1.0),
    ]
    model = scoring.LinkageModel(
        dict(zip(scoring.FIELDS, weights, strict=True)), even_odds=9.0
    )

    def compared(key, other):
        levels = {
            field: agreement_level(field, key[field], other[field])
            for field in scoring.FIELDS
        }
        names = (
            ",".join(name for name in levels if levels[name] == level)
            for level in (scoring.EQUAL, scoring.NEAR)
        )
        return (
            -sum(model.bits[field][level] for field, level in levels.items()),
            other["record_ref"],
            *names,
        )

    expected = []
    for key in rows:
        ranked = sorted(
            compared(key, other)
            for other in rows
            if other["source_type"] != key["source_type"]
        )
        expected += [
            (
                key["record_ref"],
                rank,
                partner,
                -weight,
                1 / (1 + 2 ** (9 + weight)),
                *fields,
            )
            for rank, (weight, partner, *fields) in enumerate(ranked[:3], 1)
        ]
    found = scoring.rank_match_candidates(
        scoring.build_key_profiles(build.ledger(spark, *rows)), model
    )
    assert sorted_rows(found.drop("status")) == sorted(expected)


def test_keys_that_agree_in_every_field_are_not_shuffled_for_every_combination_of_them(
    spark,
):
    def item(n):
        names = {name: f"{n:03}" * 3 for name in ("order_id", "sku", "settlement_id")}
        return {"amount": n + 1, "txn_date": DAY + timedelta(10 * n), **names}

    rows = [
        side(f"{side.__name__} {n}", **item(n))
        for n in range(100)
        for side in (paid, settled)
    ]
    model = scoring.LinkageModel(
        dict.fromkeys(scoring.FIELDS, (-1.0, 1.0, 2.0)), even_odds=0.0
    )
    with watched_steps(spark) as steps:
        ranked = scoring.rank_match_candidates(
            scoring.build_key_profiles(build.ledger(spark, *rows)), model
        ).collect()
    best = {
        row.record_ref: (row.partner_ref, row.match_weight)
        for row in ranked
        if row.partner_rank == 1
    }
    assert len(ranked) == 3 * len(rows) and all(
        best[f"paid {n}"] == (f"settled {n}", 10) for n in range(100)
    )
    assert 0 < sum(step.rows for step in nonempty_shuffles(steps)) < 60 * len(rows)


def test_a_partner_that_is_slightly_off_in_three_fields_ranks_above_strangers(spark):
    generator = random.Random(5)
    shared = {"sku": "K", "settlement_id": "S"}

    def item():
        order_id = f"{generator.getrandbits(48):012x}"
        day = DAY + timedelta(generator.randrange(20, 200))
        return {
            "amount": generator.randrange(20, 900),
            "order_id": order_id,
            "txn_date": day,
            **shared,
        }

    rows = [
        side(f"known {n}", **own)
        for n in range(40)
        for own in [item()]
        for side in (paid, settled)
    ]
    rows += [settled(f"a stranger {n}", **item()) for n in range(10)]
    rows += [paid("open", 10, order_id="501-2345-678", txn_date=DAY, **shared)]
    rows += [
        settled(
            "partner",
            10.01,
            order_id="501-2346-678",
            txn_date=DAY + timedelta(1),
            **shared,
        )
    ]
    ranked = scoring.score_leftover_matches(build.ledger(spark, *rows)).collect()
    best, second, _ = sorted(row for row in ranked if row.record_ref == "open")
    assert (best.partner_ref, best.near_fields) == (
        "partner",
        "amount,order_id,txn_date",
    )
    assert best.match_probability > 0.5 > second.match_probability
    assert len({row.record_ref for row in ranked}) == 12


def test_held_out_counterparts_are_found_although_order_and_date_differ(larger_ledger):
    keys = checkpoint(scoring.build_key_profiles(larger_ledger))
    is_agreeing_item = (
        f"{IS_RECONCILED} AND payment = settlement AND payment[2] IS NOT NULL"
    )
    is_held_out = f"{is_agreeing_item} AND pmod(hash(record_ref), 10) = 0"
    held_out = keys.filter(is_held_out)
    garbled = "array(settlement[0], settlement[1] || 'x', settlement[2], settlement[3], settlement[4] || 'x')"
    torn_apart = (
        keys.filter(f"NOT ({is_held_out})")
        .union(
            held_out.selectExpr(
                "'p:' || record_ref", f"'{PAYMENT} only'", "payment", "NULL"
            )
        )
        .union(
            held_out.selectExpr(
                "'s:' || record_ref", f"'{SETTLEMENT} only'", "NULL", garbled
            )
        )
    )
    ranked = scoring.rank_match_candidates(
        torn_apart, scoring.fit_linkage_model(torn_apart)
    )
    found = ranked.filter(
        "partner_rank = 1 AND record_ref = 'p:' || substr(partner_ref, 3)"
    ).count()
    assert found > 0.85 * held_out.count() > 100
