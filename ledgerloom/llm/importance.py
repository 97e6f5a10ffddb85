"""Classify the branches of a page as content or boilerplate, using node statistics from the site style tree.

The *core* is the node whose own text has the highest importance, and the *main branch* is the path from the root to it.
Any other branch is noise if it is template text or mostly links. It is also noise if it is far less important than the
core, unless it has a free-form layout or is inside a free-form part of the main branch. This distinguishes a rotating
advert from a short section.

Markup hints only resolve cases that entropy cannot: telling the article from the comments when both vary, and
classifying hosts with a single page. Hints never remove the main branch.
"""

from dataclasses import dataclass
from enum import Enum

from ledgerloom.llm.outlines import ARTICLE, FURNITURE, MAIN

# Decay applied, per additional style of a node, to the weight of its descendants relative to its own presentation.
_ATTENUATION = 0.9
# Minimum content importance for text that never varies, so that length decides on a site of duplicate pages.
_MIN_CONTENT = 0.01
# A branch is treated as template text if its content importance is below this fraction of the core's.
_TEMPLATE_THRESHOLD = 0.5
# Minimum presentation importance for a node's layout to count as free-form.
_FREE_FORM_THRESHOLD = 0.4
# When selecting the core, scores are multiplied by this inside a landmark and divided by it inside boilerplate elements.
_HINT_WEIGHT = 4.0


class _NodeRegion(Enum):
    """The page region of a node: a removed branch, the main branch above the article, or the article itself.

    A plain list or table in the core is *authored*: it is kept, including its links and fixed headings.
    """

    NOISE, FRAME, ARTICLE, AUTHORED = range(4)


@dataclass(slots=True)
class Branch:
    """Statistics for a node's own text or its whole subtree: characters per page and character-weighted score sums."""

    chars: float = 0.0
    link_chars: float = 0.0
    content: float = 0.0
    importance: float = 0.0
    has_paragraphs: bool = False

    def add(self, other: "Branch") -> None:
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.content += other.content
        self.importance += other.importance
        self.has_paragraphs |= other.has_paragraphs

    def is_varied(self, core: "Branch") -> bool:
        return (
            self.content * core.chars >= _TEMPLATE_THRESHOLD * core.content * self.chars
        )

    def is_links(self) -> bool:
        return 2 * self.link_chars > self.chars


def own_text(node: dict) -> Branch:
    """Score a node's own text. Its importance is its content importance times its length, excluding link text."""
    if not node["has_text"]:
        return Branch()
    chars = node["chars"] / node["text_pages"]
    link_chars = node["link_chars"] / node["text_pages"]
    content = max(node["content"], _MIN_CONTENT)
    return Branch(
        chars,
        link_chars,
        content * chars,
        content * (chars - link_chars),
        node["has_paragraphs"],
    )


def score_subtrees(nodes: list[dict]) -> list[Branch]:
    """Aggregate subtree importance bottom-up, boosting nodes whose presentation varies more than their content."""
    branches = list(map(own_text, nodes))
    for node, branch in zip(reversed(nodes), reversed(branches), strict=True):
        descendant_weight = _ATTENUATION ** (node["styles"] - 1)
        presentation_score = node["presentation"] * (branch.chars - branch.link_chars)
        branch.importance += (1 - descendant_weight) * max(
            presentation_score - branch.importance, 0
        )
        if node["parent"] >= 0:
            branches[node["parent"]].add(branch)
    return branches


def flag_content_nodes(nodes: list[dict], min_importance: float) -> list[bool]:
    """Return whether to keep each node's own text. ``nodes`` is one page layout, with parents before their children."""
    text_stats = list(map(own_text, nodes))
    branches = score_subtrees(nodes)
    core_scores = [
        stats.importance * weight
        for stats, weight in zip(text_stats, _hint_weights(nodes), strict=True)
    ]
    if not any(core_scores):
        return [False] * len(nodes)
    core_index = core_scores.index(max(core_scores))
    main_branch, index = set(), core_index
    while index >= 0:
        main_branch.add(index)
        index = nodes[index]["parent"]

    has_article_hint = any(nodes[index]["hint"] == ARTICLE for index in main_branch)
    regions: list[_NodeRegion] = []

    def classify_side_branch(node: dict, branch: Branch) -> _NodeRegion:
        parent_region = regions[node["parent"]]
        if parent_region == _NodeRegion.NOISE or node["hint"] == FURNITURE:
            return _NodeRegion.NOISE
        if parent_region == _NodeRegion.AUTHORED and not node["named"]:
            return _NodeRegion.AUTHORED
        if not branch.is_varied(text_stats[core_index]):
            return _NodeRegion.NOISE
        if node["parent"] == core_index > 0 and not node["named"]:
            return _NodeRegion.AUTHORED
        # A single page has no style variation, so use paragraphs as a proxy for free-form layout.
        is_free_form = (
            _is_free_form(node) or node["pages"] == 1 and branch.has_paragraphs
        )
        is_important = (
            is_free_form
            or branch.importance >= min_importance * branches[core_index].importance
        )
        is_sibling_content = is_important and (
            node["hint"] == ARTICLE or not has_article_hint
        )
        in_article = (
            parent_region != _NodeRegion.FRAME or node["prose"] or is_sibling_content
        )
        return (
            _NodeRegion.ARTICLE
            if in_article and not branch.is_links()
            else _NodeRegion.NOISE
        )

    for index, (node, branch) in enumerate(zip(nodes, branches, strict=True)):
        if index not in main_branch:
            regions.append(classify_side_branch(node, branch))
        elif (
            index == core_index
            or index
            and (_is_free_form(node) or node["hint"] == ARTICLE)
        ):
            regions.append(_NodeRegion.ARTICLE)
        else:
            regions.append(regions[node["parent"]] if index else _NodeRegion.FRAME)
    return [
        index == core_index
        or region == _NodeRegion.AUTHORED
        or (
            region != _NodeRegion.NOISE
            and stats.is_varied(text_stats[core_index])
            and not stats.is_links()
        )
        for index, (region, stats) in enumerate(zip(regions, text_stats, strict=True))
    ]


def _is_free_form(node: dict) -> bool:
    return node["pages"] > 1 and node["presentation"] >= _FREE_FORM_THRESHOLD


def _hint_weights(nodes: list[dict]) -> list[float]:
    """Return each node's weight for core selection, based on markup hints.

    Two kinds of boilerplate get zero weight, so that an advert cannot replace an empty or tiny article: elements
    without paragraphs, and nodes outside all landmarks when the page has a landmark that is not inside boilerplate.
    """
    boilerplate_depth = [0] * (len(nodes) + 1)
    in_landmark = [False] * (len(nodes) + 1)
    for index, node in enumerate(nodes):
        boilerplate_depth[index] = boilerplate_depth[node["parent"]] + (
            node["hint"] == FURNITURE
        )
        in_landmark[index] = in_landmark[node["parent"]] or node["hint"] in (
            ARTICLE,
            MAIN,
        )
    hints = list(zip(in_landmark[:-1], boilerplate_depth[:-1], strict=True))
    has_landmark, weights = (True, 0) in hints, []
    for node, (bonus, penalty) in zip(nodes, hints, strict=True):
        is_bare_boilerplate = node["hint"] == FURNITURE and not node["has_paragraphs"]
        is_outer_boilerplate = has_landmark and penalty and not bonus
        weights.append(
            0.0
            if is_bare_boilerplate or is_outer_boilerplate
            else _HINT_WEIGHT ** (bonus - penalty)
        )
    return weights
