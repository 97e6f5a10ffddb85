"""Parse an HTML page into an outline of container elements and text blocks, for merging into the site style tree.

Paragraphs, headings and list items without a class are assigned to their enclosing container, so an article is a
single content node regardless of how many of them it contains.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh64_intdigest

from ledgerloom.llm.markup import (
    BLOCK_TAGS,
    VOID_TAGS,
    parse_attributes,
    normalize_block_text,
    tokens,
)

# Semantic hints derived from an element's markup. FURNITURE marks boilerplate.
NO_HINT, FURNITURE, ARTICLE, MAIN = range(4)

# Tags, ARIA roles and class/id suffixes that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disclaimer footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar""".split()
)
# Generic class/id suffixes that do not indicate an element's purpose, such as "list" in "comment-list".
_FILLER_WORDS = frozenset(
    """area bar block body bottom box buttons container inner item items left links list outer posts right section
    slot thread top widget wrap wrapper""".split()
)
_LANDMARKS = {"article": ARTICLE, "main": MAIN}
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li option p pre tbody".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
_WORD_RE = re.compile("[a-z]+")
_CAMEL_CASE_BOUNDARY_RE = re.compile("(?<=[a-z])(?=[A-Z])")


class _ElementStyle(NamedTuple):
    label: str
    named: bool
    hint: int
    header: bool


@dataclass(slots=True)
class Element:
    """A page element. ``path`` identifies its site style tree node; ``parent`` indexes into ``Outline.elements``.

    ``named`` is true if it has a class or id. ``prose`` is true if it is a paragraph or heading, or contains the title.
    """

    path: int
    parent: int
    named: bool = False
    prose: bool = False
    hint: int = NO_HINT
    in_landmark: bool = False
    has_paragraphs: bool = False
    chars: int = 0
    link_chars: int = 0
    children: list[str] = field(default_factory=list)
    ordinals: dict[str, int] = field(default_factory=dict)


def digest(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash of the text, which fits in a signed long."""
    return xxh64_intdigest(text.encode(), seed) >> 1


class Outline:
    """A parsed page: ``elements`` with parents first, and ``blocks`` as (element index, text) in document order."""

    def __init__(self, site: str, html: str, hints: bool = True):
        self.elements = [Element(digest(site), -1)]
        self.blocks: list[tuple[int, str]] = []
        self._hints = hints
        self._open_tags = ["body"]
        self._open_elements = [0]
        self._open_counts: dict[str, int] = defaultdict(int)
        self._runs: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._inline_furniture = 0
        for text, slash, tag, attribute_text in tokens(html):
            if text and not self._inline_furniture:
                self._runs.append(text)
                self._link_chars += self._in_link and len(text)
            if tag:
                self._tag(tag.lower(), bool(slash), attribute_text)
        self._end_block()

    def _tag(self, tag: str, is_closing: bool, attribute_text: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
        elif tag == "br":
            self._runs.append(" ")
        elif tag == "a":
            self._in_link = not is_closing and "href" in attribute_text.lower()
        if tag in VOID_TAGS or tag in ("body", "html"):
            return
        if is_closing:
            self._in_link &= not is_block
            if self._open_counts[tag]:
                while self._close() != tag:
                    pass
        elif is_block or tag != "a" and not attribute_text.endswith("/"):
            style = _get_element_style(tag, attribute_text)
            self._open(
                tag,
                is_block,
                style if self._hints else style._replace(hint=NO_HINT, header=False),
            )

    def _open(self, tag: str, is_block: bool, style: _ElementStyle) -> None:
        if not (is_block or style.hint == FURNITURE or self._open_counts[tag]):
            return
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while is_block and (
            (last_tag := self._open_tags[-1]) == "p" or last_tag in tags_to_close
        ):
            self._close()
        index = self._open_elements[-1]
        parent = self.elements[index]
        parent.prose |= tag == "h1"
        if not is_block:
            self._inline_furniture += 1
        elif tag in _PROSE_TAGS and not (style.named or style.hint):
            parent.children.append(tag)
            parent.has_paragraphs = True
        else:
            parent.children.append(style.label)
            ordinal = parent.ordinals[style.label] = (
                parent.ordinals.get(style.label, 0) + 1
            )
            hint = FURNITURE if style.header and not parent.in_landmark else style.hint
            path = digest(style.label, parent.path + ordinal)
            in_landmark = parent.in_landmark or tag in _LANDMARKS
            self.elements.append(
                Element(path, index, style.named, tag in _PROSE_TAGS, hint, in_landmark)
            )
            index = len(self.elements) - 1
        self._open_tags.append(tag)
        self._open_counts[tag] += 1
        self._open_elements.append(index)

    def _close(self) -> str:
        self._open_elements.pop()
        tag = self._open_tags.pop()
        self._open_counts[tag] -= 1
        self._inline_furniture -= tag not in BLOCK_TAGS
        return tag

    def _end_block(self) -> None:
        if self._runs and (text := normalize_block_text(self._runs)):
            element = self.elements[self._open_elements[-1]]
            element.chars += len(text)
            element.link_chars += min(self._link_chars, len(text))
            self.blocks.append((self._open_elements[-1], text))
        self._runs, self._link_chars = [], 0


def _get_element_style(tag: str, attribute_text: str) -> _ElementStyle:
    """Derive an element's label and hints. Digits in class names and ids are ignored, as they vary between pages."""
    hint = FURNITURE if tag in _BOILERPLATE_TAGS else _LANDMARKS.get(tag, NO_HINT)
    if not attribute_text:
        return _ElementStyle(tag, False, hint, tag == "header")
    attrs = parse_attributes(_CAMEL_CASE_BOUNDARY_RE.sub("-", attribute_text))
    names = [
        _WORD_RE.findall(part)
        for part in f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    ]
    words = {word for parts in names for word in parts}
    # Classify each class/id by its last non-filler word: "cookie-notice" is boilerplate, but "related-work" is not.
    suffixes = {
        next((word for word in reversed(parts) if word not in _FILLER_WORDS), "")
        for parts in names
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if (
        is_hidden
        or attrs.get("role") in _BOILERPLATE_ROLES
        or tag in BLOCK_TAGS
        and suffixes & _BOILERPLATE_WORDS
    ):
        hint = FURNITURE
    is_header = (
        tag == "header"
        or "header" in suffixes
        and words.isdisjoint(("article", "entry", "post", "story"))
    )
    return _ElementStyle(
        ".".join([tag, *(names[0] if names else ())]), bool(words), hint, is_header
    )
