"""Parse and sum monetary amounts as exact decimals, never as floats."""

from collections.abc import Sequence

from ledgerloom.functions.text import or_empty
from ledgerloom.model import AMOUNT_TYPE, TOTAL_TYPE

# Optional whitespace and sign, up to 16 significant integer digits and any decimals; commas are allowed anywhere inside.
_MONEY_PATTERN = r"\s*+,*+[+-]?+[0,]*+(?:[0-9],*+){0,16}+(?:\.[0-9,]*+)?+\s*+"
_PLAIN_MONEY_PATTERN = r"-?[0-9]{1,16}+(?:\.[0-9]{1,2}+)?"

ZERO = f"CAST(0 AS {TOTAL_TYPE})"


def all_valid_amounts(columns: Sequence[str]) -> str:
    """Check in a single regex pass that every column holds a valid amount string. Null and blank are valid."""
    joined = f"concat_ws('|', {', '.join(map(or_empty, columns))}, '')"
    return rf"({joined} RLIKE r'(?U)\A(?:0\||{_MONEY_PATTERN}\|){{{len(columns)}}}+\z')"


def parse_valid_amount(text: str) -> str:
    """Parse a string that passes ``all_valid_amounts``. Missing digits default to 0; extra decimals are truncated."""
    sign = f"IF(contains({text}, '-'), '-0', '0')"
    digits = rf"regexp_extract(regexp_replace({text}, '[^0-9.]+', ''), r'\A0*([0-9]*(?:\.[0-9][0-9]?)?)', 1)"
    normalized = rf"IF({text} RLIKE r'\A{_PLAIN_MONEY_PATTERN}\z', {text}, concat({sign}, {digits}))"
    return f"IF({text} = '0', CAST(0 AS {AMOUNT_TYPE}), try_cast({normalized} AS {AMOUNT_TYPE}))"


def parse_amount(text: str) -> str:
    """Parse an amount string, returning null if it is null or invalid (e.g. '$5', '(5)', '4e2')."""
    return f"IF({all_valid_amounts([text])}, {parse_valid_amount(text)}, NULL)"


def cast_to_total(amount: str) -> str:
    """Cast the amount to ``TOTAL_TYPE``."""
    return f"CAST({amount} AS {TOTAL_TYPE})"


def or_zero(amount: str) -> str:
    """Cast the amount to ``TOTAL_TYPE``, replacing null with 0."""
    return cast_to_total(f"coalesce({amount}, 0)")


def total(amount: str, where: str | None = None) -> str:
    """Sum the amounts, optionally filtered by the ``where`` predicate. An empty sum is 0 rather than null."""
    return or_zero(
        f"sum({amount})" if where is None else f"sum({amount}) FILTER (WHERE {where})"
    )
