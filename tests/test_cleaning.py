"""Tests for amount parsing, timestamp parsing and text normalization. All malformed values are synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerloom.functions.sql import literal
from ledgerloom.functions.text import canonical_key, is_wildcard
from ledgerloom.functions.times import MONTHS, parse_posted_time
from ledgerloom.operators import cleaning
from tests import builders as build
from tests.builders import sorted_rows
from tests.messy_data import NO_BREAK_SPACE


def evaluate(spark, expression, texts):
    return dict(
        build.create_df(spark, "text string", [(t,) for t in texts])
        .selectExpr("text", expression)
        .collect()
    )


def amounts(spark, texts):
    settlements = build.settlements(spark, *({"amount": text} for text in texts))
    cleaned = sorted_rows(
        cleaning.clean_amounts(build.payments(spark), settlements),
        "source_line",
        "amount",
        "is_bad",
    )
    assert all(is_bad == (amount is None) for _, amount, is_bad in cleaned)
    return {text: amount for text, (_, amount, _) in zip(texts, cleaned, strict=True)}


def parse_release_times(spark, texts):
    cleaned = cleaning.clean_release_times(
        build.payments(spark, *({"release_date": text} for text in texts))
    )
    return dict(zip(texts, cleaned.orderBy("source_line").collect(), strict=True))


def test_amounts_parse_exactly_and_truncate_to_two_decimals(spark):
    expected = {
        "24.59": "24.59",
        "-3.52": "-3.52",
        "1.5": "1.50",
        "7.": "7.00",
        ".5": "0.50",
        "+2.00": "2.00",
        "-12,345.67": "-12345.67",
        "1,5": "15.00",
        "1.999": "1.99",
        "-1.999": "-1.99",
        f"{NO_BREAK_SPACE}4\t": "4.00",
        "9999999999999999.999": "9999999999999999.99",
        "0" * 50 + "1": "1.00",
        **dict.fromkeys(["", None, " ", "0", "-", ".", "-0.009"], "0.00"),
        **dict.fromkeys(
            [
                "12.ab",
                "4e2",
                "$5",
                "(5)",
                "1 0",
                ", 5",
                "--5",
                "1.2.3",
                "1|2",
                "٣",
                "1" + "0" * 16,
            ]
        ),
    }
    assert amounts(spark, list(expected)) == expected


def test_random_amounts_match_python_reference_parser(spark):
    def parse_amount(text):
        match = re.fullmatch(
            r"([+-]?)([0-9]*)(?:\.([0-9]*))?", text.strip().replace(",", "")
        )
        if not match or int(match[2] or 0) >= 10**16:
            return None
        cents = int(match[2] or 0) * 100 + int(f"{match[3] or ''}00"[:2])
        return str(Decimal(-cents if match[1] == "-" else cents).scaleb(-2))

    rng = random.Random(1)
    alphabet = "0123456789" * 3 + f"00,,..-+ {NO_BREAK_SPACE}|"
    texts = list(
        {"".join(rng.choices(alphabet, k=rng.randint(0, 20))) for _ in range(3000)}
    )
    assert amounts(spark, texts) == {text: parse_amount(text) for text in texts}


def test_release_times_convert_to_utc_and_roll_over(spark):
    expected = {
        "18 July 2026 6:10:51 am GMT+9": datetime(2026, 7, 17, 21, 10, 51),
        "1 July 2026 12:05:00 am GMT+9": datetime(2026, 6, 30, 15, 5),
        "1 July 2026 12:30:00 pm GMT-5": datetime(2026, 7, 1, 17, 30),
        f" 5{NO_BREAK_SPACE}dECEMBER  2023 10:02:26 PM GMT9\n": datetime(
            2023, 12, 5, 13, 2, 26
        ),
        "31 November 2023 13:60:-1 pm GMT+0": datetime(2023, 12, 2, 1, 59, 59),
        f"2 May 2024 {10**45 + 3}:04:05 pm GMT+{10**45}": datetime(
            2024, 5, 2, 15, 4, 5
        ),
        "10 October 1582 1:00:00 am GMT+0": datetime(1582, 10, 10, 1),
        "32 December 0 1:00:00 am GMT+0": datetime(1, 1, 1, 1),
        "31 December 9999 11:59:59 pm GMT+0": datetime(9999, 12, 31, 23, 59, 59),
    }
    cleaned = parse_release_times(spark, list(expected))
    assert {text: row.released_utc for text, row in cleaned.items()} == expected
    assert all(
        row.txn_date == row.released_utc.date() and not row.is_rejected
        for row in cleaned.values()
    )


def test_unparseable_release_times_are_null_and_rejected_unless_blank(spark):
    unparseable = [
        "not a date",
        "1 Aug 2024 1:00:00 pm GMT+1",
        "1 July 2024 1:00:00 GMT+1",
        "1 July 2024 1:00 pm GMT+1",
        "1 July 2024 1:00:00 pm GMT",
        "1 July 2024 1:00:00 pm gmt+1",
        "1 July 2024 1:00:00 pm GMT+9:30",
        "1 January 1 1:00:00 am GMT+2",
        f"{'9' * 15} July {'9' * 15} {'9' * 15}:{'9' * 15}:1 pm GMT-{'9' * 15}",
        f"1 July {'9' * 30} 1:00:00 pm GMT+1",
    ]
    cleaned = parse_release_times(spark, [*unparseable, "", NO_BREAK_SPACE, None])
    assert all(
        row.released_utc is None and row.txn_date is None for row in cleaned.values()
    )
    assert [text for text, row in cleaned.items() if row.is_rejected] == unparseable


def test_random_release_times_match_datetime_arithmetic(spark):
    rng = random.Random(2)
    expected = {}
    for _ in range(1000):
        year = rng.randint(3, 9997)
        month = rng.randint(1, 12)
        day, hour, minute, second, offset = (rng.randint(-20, 70) for _ in range(5))
        am_pm = rng.choice(["am", "pm"])
        utc_hours = (0 if hour == 12 else hour) + (12 if am_pm == "pm" else 0) - offset
        text = f"{day} {MONTHS[month - 1]} {year} {hour}:{minute}:{second} {am_pm} GMT{offset:+}"
        expected[text] = datetime(year, month, 1) + timedelta(
            days=day - 1, hours=utc_hours, minutes=minute, seconds=second
        )
    assert {
        text: row.released_utc
        for text, row in parse_release_times(spark, list(expected)).items()
    } == expected


def test_posted_dates_roll_over_months_before_days(spark):
    expected = {
        "17.07.2026": (date(2026, 7, 17), False),
        " 1.7.26 ": (date(26, 7, 1), False),
        "31.02.2024": (date(2024, 3, 2), False),
        "0.1.2024": (date(2023, 12, 31), False),
        "30.14.2023": (date(2024, 3, 1), False),
        "+1.-1.2024": (date(2023, 11, 1), False),
        "1.0.10000": (date(9999, 12, 1), False),
        "1.-11999999999975711.1000000000000000": (date(2024, 1, 1), False),
        f"{5 - 146_097 * 10**60}.3.{2024 + 400 * 10**60}": (date(2024, 3, 5), False),
        f"+{'0' * 50}7.8.2024": (date(2024, 8, 7), False),
        f"1.1.{2024 + 2**64}": (None, True),
        **dict.fromkeys(["", " ", None], (None, False)),
        **dict.fromkeys(
            ["2026-07-17", "1. 7.2026", "1.7", "1.7.2026.", "1.1.10000", "0.1.1"],
            (None, True),
        ),
    }
    cleaned = cleaning.clean_posted_dates(
        build.settlements(spark, *({"posted_date": text} for text in expected))
    )
    assert [
        row[1:]
        for row in sorted_rows(cleaned, "source_line", "txn_date", "is_rejected")
    ] == list(expected.values())


def test_posted_times_are_parsed_strictly(spark):
    unparseable = [
        "30.02.2024 10:00:00 UTC",
        "1.02.2024 10:00:00 UTC",
        "01.02.2024 24:00:00 UTC",
        "",
        None,
    ]
    unparseable += [
        "01.02.2024 10:00:60 UTC",
        "01.02.2024 10:00:00 UTC\n",
        "01.02.0000 10:00:00 UTC",
    ]
    expected = {
        "29.02.2024 23:59:59 UTC": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(unparseable),
    }
    assert evaluate(spark, parse_posted_time("text"), expected) == expected


def test_canonical_key_normalizes_only_case_and_separators(spark):
    expected = {
        "GoodsPrice": "GOODSPRICE",
        "Depot charge": "DEPOT_CHARGE",
        " a - b__c_": "A_B_C",
        f"{NO_BREAK_SPACE}a\tb\n": "A_B",
        f"a{NO_BREAK_SPACE}b": f"A{NO_BREAK_SPACE}B",
        "lost – found: é": "LOST_–_FOUND:_É",
        **dict.fromkeys(["", " - ", None], ""),
    }
    assert evaluate(spark, canonical_key("text"), expected) == expected


def test_only_the_word_any_is_a_wildcard(spark):
    expected = {
        "any": True,
        "ANY": True,
        " Any ": True,
        "": False,
        "anything": False,
        "any_": False,
    }
    assert evaluate(spark, is_wildcard("text"), expected) == expected


def test_sql_literal_round_trips_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "`tick`",
        '"',
        "a\nb",
        "100\\%",
        "-- /* ;",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_bad_amounts_are_reported_and_raise_only_in_strict_mode(spark, caplog):
    payments = build.payments(
        spark, {"total": "1"}, {"product_sales": "n/a", "other": "2", "total": "$5"}
    )
    row_stats = cleaning.compute_row_stats(
        payments, build.settlements(spark, {"amount": "(1)"}, {})
    )
    bad_amounts_df = cleaning.bad_amounts(row_stats)

    assert sorted_rows(
        bad_amounts_df, "source_file", "source_line", "field_name", "raw_amount"
    ) == [
        ("pay.csv", 3, "product_sales", "n/a"),
        ("pay.csv", 3, "total", "$5"),
        ("stl.txt", 2, "amount", "(1)"),
    ]
    assert sorted_rows(cleaning.compute_file_counts(row_stats)) == [
        ("payment", "pay.csv", 2, 1),
        ("settlement", "stl.txt", 2, 1),
    ]
    with pytest.raises(
        cleaning.BadAmountError,
        match="pay.csv line 3: cannot read 'n/a' in product_sales",
    ):
        cleaning.report_bad_amounts(bad_amounts_df, strict=True)
    cleaning.report_bad_amounts(bad_amounts_df, strict=False)
    assert "first of 3 bad amounts" in caplog.text
