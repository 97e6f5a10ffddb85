"""Parse report dates and timestamps as UTC, regardless of the session time zone.

Out-of-range fields roll over (31 November becomes 1 December). Spark's datetime patterns reject such values,
so they are computed with calendar arithmetic instead. Results outside the years 1 to 9999 are null.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import literals, struct, with_chained_columns

# Month names used in the payments report.
MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
SECONDS_PER_DAY = 86_400

# The Gregorian calendar repeats every 400 years, which is 4,800 months or 146,097 days.
_CYCLE_MONTHS = 4_800
_MEAN_MONTH_SECONDS = 146_097 * SECONDS_PER_DAY // _CYCLE_MONTHS
# Days are counted from the start of year 0, a leap year.
_FIRST_DAY = 366
_EPOCH_DAY = _FIRST_DAY + (date(1970, 1, 1) - date.min).days
_END_DAY = _FIRST_DAY + (date.max - date.min).days + 1

# Numbers of up to ten characters can be scaled and added without overflow.
_MAX_SHORT_NUMBER_LENGTH = 10
# Clamp for the running sum: at this magnitude, further digits can only move it further from zero.
_OUT_OF_RANGE = 10**15

_NUMBER_PATTERN = "[+-]?[0-9]++"
_SPACE_PATTERN = r"(?U:\s)"
_LOCAL_TIME_PATTERN = f"{_SPACE_PATTERN}+".join(
    [
        _NUMBER_PATTERN,
        f"(?i:{'|'.join(MONTHS)})",
        _NUMBER_PATTERN,
        f"{_NUMBER_PATTERN}:{_NUMBER_PATTERN}:{_NUMBER_PATTERN}",
        "(?i:am|pm)",
        f"GMT{_NUMBER_PATTERN}",
    ]
)
_POSTED_DATE_PATTERN = rf"{_NUMBER_PATTERN}\.{_NUMBER_PATTERN}\.{_NUMBER_PATTERN}"
_POSTED_TIME_PATTERN = (
    r"[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4} [0-9]{2}:[0-9]{2}:[0-5][0-9] UTC"
)


def with_utc_time(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Add a UTC ``timestamp_ntz`` column parsed from text like '5 December 2023 10:02:26 am GMT-5'; null if invalid."""
    day, year, hour, minute, second, offset = (
        f"_pieces[{i}]" for i in (0, 2, 3, 4, 5, 8)
    )
    month = f"string(array_position(array({literals(MONTHS)}), _pieces[1]))"
    half_days = f"int(_pieces[6] = 'pm') - int(try_cast({hour} AS int) <=> 12)"
    second_weights = {
        day: SECONDS_PER_DAY,
        hour: 3600,
        offset: -3600,
        minute: 60,
        second: 1,
    }
    return with_chained_columns(
        df,
        _pieces=f"regexp_extract_all(lower({_matching(text, _LOCAL_TIME_PATTERN)}), '[+-]?[0-9]+|[a-z]+', 0)",
        _sums=_weighted_sums({year: 12, month: 1}, second_weights),
        _seconds=f"{_exact_seconds('_sums')} + ({half_days}) * {SECONDS_PER_DAY // 2}",
        **{
            output_col: f"timestampadd(SECOND, _seconds % {SECONDS_PER_DAY}, CAST({_seconds_to_date('_seconds')} AS timestamp_ntz))"
        },
    )


def with_posted_date(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Add a date column parsed from a settlement's 'day.month.year' text; null if invalid."""
    day, month, year = (f"_pieces[{i}]" for i in range(3))
    return with_chained_columns(
        df,
        _pieces=rf"split({_matching(text, _POSTED_DATE_PATTERN)}, r'\.')",
        _sums=_weighted_sums({year: 12, month: 1}, {day: SECONDS_PER_DAY}),
        _seconds=_exact_seconds("_sums"),
        **{output_col: _seconds_to_date("_seconds")},
    )


def parse_posted_time(text: str) -> str:
    """Strictly parse a settlement's 'dd.MM.yyyy HH:mm:ss UTC' text as a ``timestamp_ntz``; null if invalid."""
    spans = [(7, 4), (4, 2), (1, 2), (12, 2), (15, 2), (18, 2)]
    parts = ", ".join(
        f"try_cast(substr({text}, {start}, {length}) AS int)" for start, length in spans
    )
    return rf"IF({text} RLIKE r'\A{_POSTED_TIME_PATTERN}\z', try_make_timestamp_ntz({parts}), NULL)"


def iso_date(date_expr: str) -> str:
    """Format a date as yyyy-MM-dd, avoiding the expensive formatter used by a cast or ``date_format``."""
    return f"concat(lpad(year({date_expr}), 4, '0'), '-', lpad(month({date_expr}), 2, '0'), '-', lpad(day({date_expr}), 2, '0'))"


def _matching(text: str, pattern: str) -> str:
    return rf"nullif(regexp_extract({text}, r'\A{_SPACE_PATTERN}*({pattern}){_SPACE_PATTERN}*\z', 1), '')"


def _weighted_sums(
    month_weights: dict[str, int], second_weights: dict[str, int]
) -> str:
    """Sum weighted datetime fields into a struct of ``seconds`` (using the mean month length) and ``months``.

    Long numbers may cancel each other out, so they are summed digit by digit to avoid overflow. ``months`` is
    reduced modulo the 400-year cycle.
    """
    seconds_per_unit = {
        field: weight * _MEAN_MONTH_SECONDS for field, weight in month_weights.items()
    } | second_weights

    def build_sums(
        to_value: Callable[[str], str], acc_seconds: str = "0", acc_months: str = "0"
    ) -> str:
        delta_seconds = " + ".join(
            f"{weight}L * {to_value(field)}"
            for field, weight in seconds_per_unit.items()
        )
        delta_months = " + ".join(
            f"{weight}L * {to_value(field)}" for field, weight in month_weights.items()
        )
        return struct(
            f"greatest(least({acc_seconds} + {delta_seconds}, {_OUT_OF_RANGE}), {-_OUT_OF_RANGE}) AS seconds",
            f"pmod({acc_months} + {delta_months}, {_CYCLE_MONTHS}) AS months",
        )

    def extract_signed_digit(field: str) -> str:
        return f"IF(startswith({field}, '-'), -1, 1) * greatest(ascii(substr({field}, -place, 1)) - 48, 0)"

    max_length = (
        f"greatest({', '.join(f'octet_length({field})' for field in seconds_per_unit)})"
    )
    merge_lambda = f"(sum, place) -> {build_sums(extract_signed_digit, '10 * sum.seconds', '10 * sum.months')}"
    digitwise_sums = f"aggregate(sequence({max_length}, 1), struct(0L AS seconds, 0L AS months), {merge_lambda})"
    return f"IF({max_length} > {_MAX_SHORT_NUMBER_LENGTH}, {digitwise_sums}, {build_sums('bigint({})'.format)})"


def _exact_seconds(sums: str) -> str:
    """Return seconds since the start of year 0, using mean month lengths for full cycles and actual ones after that."""
    months = f"int(pmod({sums}.months - 1, {_CYCLE_MONTHS}))"
    days = f"datediff(add_months(DATE'2000-01-01', {months}), DATE'2000-01-01')"
    return f"{sums}.seconds - {_MEAN_MONTH_SECONDS}L * ({months} + 1) + {SECONDS_PER_DAY}L * ({days} - 1)"


def _seconds_to_date(seconds: str) -> str:
    day = f"{seconds} DIV {SECONDS_PER_DAY}"
    return f"IF({day} >= {_FIRST_DAY} AND {day} < {_END_DAY}, date_from_unix_date(int({day} - {_EPOCH_DAY})), NULL)"
