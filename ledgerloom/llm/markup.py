"""A linear-time HTML tokenizer that tolerates malformed markup."""

import html
import re
from collections.abc import Iterator

# Block-level elements, which delimit blocks of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol option p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches a comment, a declaration, an entire element whose content is not rendered as text, or a tag.
_MARKUP_RE = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_OVERLONG_CHARREF_RE = re.compile("&#[0-9]{1000,}+")
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def tokens(page: str) -> Iterator[tuple[str, str | None, str | None, str | None]]:
    """Yield ``(text, slash, name, attributes)`` per raw text run and the tag after it; tag fields are None if absent."""
    parts = _MARKUP_RE.split(page) + [None] * 4
    return zip(parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=True)


def parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict of lowercased names and values."""
    return {
        name: "".join(values) for name, *values in _ATTRIBUTE_RE.findall(text.lower())
    }


def unescape(text: str) -> str:
    """Decode HTML entities, tolerating numeric references that exceed Python's integer conversion limit."""
    return html.unescape(
        _OVERLONG_CHARREF_RE.sub("&#0", text) if "&#" in text else text
    )


def normalize_block_text(runs: list[str]) -> str:
    """Concatenate raw text runs, decoding entities and collapsing whitespace."""
    return " ".join("".join(map(unescape, runs)).split())
