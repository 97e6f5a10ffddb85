"""SQL expressions for trimming and normalizing report text. Whitespace means Unicode whitespace throughout."""


def or_empty(text: str) -> str:
    """Replace null with an empty string."""
    return f"coalesce({text}, '')"


def empty_to_null(text: str) -> str:
    """Replace an empty string with null."""
    return f"nullif({text}, '')"


def strip(text: str) -> str:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` only removes ASCII spaces."""
    return rf"regexp_extract({text}, r'(?Us)\S(?:.*\S)?', 0)"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or whitespace-only."""
    return rf"({or_empty(text)} NOT RLIKE r'(?U)\S')"


def canonical_key(text: str) -> str:
    """Normalize text into a comparison key: ``' a - b__c_'`` becomes ``'A_B_C'`` and null becomes ''.

    A key never contains a space, tab or ASCII hyphen, so callers can use those as delimiters.
    """
    return rf"""CASE
        WHEN {text} IS NULL THEN ''
        WHEN {text} RLIKE r'\A[A-Za-z0-9]*+\z' THEN upper({text})
        ELSE btrim(regexp_replace(upper({strip(text)}), r'[ \t_-]+', '_'), '_')
    END"""


def is_wildcard(text: str) -> str:
    """Check whether a rule value is the wildcard 'any', ignoring case and surrounding whitespace."""
    return rf"({text} RLIKE r'(?U)\A\s*[aA][nN][yY]\s*\z')"
