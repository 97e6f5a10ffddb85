"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, "Eliminating noisy information in
web pages for data mining", 2003).

The DOM trees of each host are merged by element path. A node's *presentation importance* is the entropy of its
child sequences, and its *content importance* is one minus the entropy of its words' distribution across pages.
Boilerplate has the same structure and text on every page, so it scores low on both. The two scores are combined
bottom-up, weighted by text length, and subtrees with low ``importance`` are pruned from each page.

The tree is a table with one row per node, built by aggregation, so it scales to hosts of any size. A page that is
null, empty, or contains only links and boilerplate produces empty text. A page without a host is treated as its own
site, and a site of duplicate pages retains its article. Ties for the core node go to the first node. Pages are never
truncated, and each input row produces one output row, even with a null or duplicate id. Extra columns are ignored,
and empty input produces empty output.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.functions.sql import aliased, literal, named
from ledgerloom.llm.arrays import segment_ids, find_runs
from ledgerloom.llm.batches import (
    MEBIBYTE,
    Batches,
    list_array,
    split_batches,
    tokenize_words,
    hash_words,
)
from ledgerloom.llm.frames import stored, working_tables
from ledgerloom.llm.importance import flag_content_nodes
from ledgerloom.llm.outlines import Outline, digest
from ledgerloom.scale.joins import LookupTable

# Minimum importance, relative to the core node, to retain a fixed-structure subtree outside the article.
DEFAULT_MIN_IMPORTANCE = 0.4

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_SLICE_BYTES = 2 * MEBIBYTE
_PAGE_STATS_SCHEMA = """
    layout bigint,
    nodes array<struct<
        path: bigint, parent: int, named: boolean, prose: boolean, hint: tinyint, has_paragraphs: boolean,
        has_text: boolean
    >>,
    styles array<struct<path: bigint, style: bigint, chars: bigint, link_chars: bigint>>,
    texts array<struct<path: bigint, words: array<int>>>
"""
_BLOCKS_SCHEMA = "page_id bigint, url string, layout bigint, blocks array<struct<node: int, text: string>>"


def extract_main_text(
    pages: DataFrame, min_importance: float = DEFAULT_MIN_IMPORTANCE, hints: bool = True
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page's ``html``, with one block per line.

    If ``hints`` is false, tags, roles and names are ignored and only the style tree is used. Pages are parsed twice,
    once for the tree and once for the text, to avoid materializing them. Each distinct layout is classified once.
    """

    def classify_nodes(trees: pa.Array) -> pa.Array:
        return pa.array(
            [flag_content_nodes(tree.as_py(), min_importance) for tree in trees],
            pa.list_(pa.bool_()),
        )

    with working_tables(pages.sparkSession) as materialize:
        page_stats = materialize(
            _parse_pages(pages, hints, _compute_page_stats, _PAGE_STATS_SCHEMA)
        )
        layouts = page_stats.groupBy("layout").agg(*named(nodes="first(nodes)"))
        nodes = layouts.selectExpr(
            "layout", "posexplode(nodes) AS (place, node)"
        ).select("layout", "place", "node.*")
        scored = LookupTable(_merge(page_stats), ["path"]).join(
            nodes, "inner", spread_by=["layout"]
        )
        trees = scored.groupBy("layout").agg(
            *named(nodes="sort_array(collect_list(struct(place, * EXCEPT (place))))")
        )
        masks = trees.select(
            "layout", arrow_udf(classify_nodes, "array<boolean>")("nodes").alias("kept")
        )
        masks = LookupTable(masks, ["layout"])
    joined = masks.join(
        _parse_pages(pages, hints, _extract_blocks, _BLOCKS_SCHEMA),
        "inner",
        spread_by=["page_id", "url"],
    )
    return joined.selectExpr(
        "page_id",
        "url",
        r"array_join(filter(blocks, b -> kept[b.node]).text, '\n') AS text",
    )


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Build the merged style trees of all hosts, with one row per node.

    Each row has page, style and character counts, both entropies in nats, and ``presentation`` and ``content``
    importance scores from 0 to 1. A node that appears on only one page has maximum importance.
    """
    return _merge(
        stored(_parse_pages(pages, True, _compute_page_stats, _PAGE_STATS_SCHEMA))
    )


def _parse_pages(
    pages: DataFrame, hints: bool, extract_columns: Callable, schema: str
) -> DataFrame:
    def parse_batches(batches: Batches, fields: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", _SLICE_BYTES):
            rows = zip(
                batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True
            )
            outlines = [Outline(host or html, html, hints) for host, html in rows]
            nodes = [_extract_nodes(outline) for outline in outlines]
            columns = {"page_id": batch["page_id"], "url": batch["url"], "nodes": nodes}
            columns |= {
                "layout": [digest(repr(layout)) for layout in nodes],
                **extract_columns(outlines),
            }
            yield pa.record_batch(
                [pa.array(columns[field.name], field.type) for field in fields], fields
            )

    host = f"regexp_extract(lower(url), {literal(_HOST_PATTERN)})"
    columns = aliased(
        page_id="bigint(page_id)",
        url="string(url)",
        host=host,
        html="coalesce(string(html), '')",
    )
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pages.selectExpr(*columns).mapInArrow(
        partial(parse_batches, fields=fields), schema
    )


def _extract_nodes(outline: Outline) -> list[tuple]:
    return [
        (
            elem.path,
            elem.parent,
            elem.named,
            elem.prose,
            elem.hint,
            elem.has_paragraphs,
            elem.chars > 0,
        )
        for elem in outline.elements
    ]


def _extract_blocks(outlines: list[Outline]) -> dict[str, list]:
    return {"blocks": [outline.blocks for outline in outlines]}


def _compute_page_stats(outlines: list[Outline]) -> dict[str, list | pa.Array]:
    """Compute each page's per-node statistics: style hash, character counts and hashes of distinct words."""
    styles, paths, texts, text_counts = [], [], [], []
    for outline in outlines:
        elements, texts_by_path = outline.elements, defaultdict(list)
        styles.append(
            [
                (
                    elem.path,
                    digest(" ".join(elem.children)),
                    elem.chars,
                    elem.link_chars,
                )
                for elem in elements
            ]
        )
        for node, text in outline.blocks:
            texts_by_path[elements[node].path].append(text)
        paths += texts_by_path
        texts += map(" ".join, texts_by_path.values())
        text_counts.append(len(texts_by_path))
    words = tokenize_words(pa.array(texts, pa.string()))
    postings = np.sort(segment_ids(words.counts) << 32 | words.ids)
    postings = postings[find_runs(postings)[0]]
    hashes = hash_words(words.distinct).astype(np.int32)[postings & 0xFFFFFFFF]
    columns = [
        pa.array(paths, pa.int64()),
        list_array(hashes, np.bincount(postings >> 32, minlength=len(texts))),
    ]
    return {
        "styles": styles,
        "texts": list_array(
            pa.StructArray.from_arrays(columns, ["path", "words"]), text_counts
        ),
    }


def _merge(page_stats: DataFrame) -> DataFrame:
    """Aggregate page statistics into one row per node, with entropies and importance scores.

    A word found on n of a node's pages has entropy ln(n). The node's text entropy is the mean, weighted by n.
    """
    sums = {name: f"sum({name})" for name in ("text_pages", "chars", "link_chars")}
    styles = page_stats.selectExpr("inline(styles)").selectExpr(
        "*", "int(chars > 0) AS text_pages"
    )
    styles = styles.groupBy("path", "style").agg(*named(n="count(*)", **sums))
    style_aggs = named(
        pages="sum(n)",
        styles="count(*)",
        style_entropy="ln(sum(n)) - sum(n * ln(n)) / sum(n)",
    )
    words = page_stats.selectExpr("inline(texts)").selectExpr(
        "path", "explode(words) AS word"
    )
    words = words.groupBy("path", "word").agg(*named(n="count(*)"))
    text_entropies = words.groupBy("path").agg(
        *named(text_entropy="sum(n * ln(n)) / sum(n)")
    )
    importance_columns = aliased(
        presentation="IF(pages = 1, 1, style_entropy / ln(pages))",
        content="IF(text_pages = 1, 1, 1 - text_entropy / ln(text_pages))",
    )
    nodes = styles.groupBy("path").agg(*style_aggs, *named(**sums))
    return nodes.join(text_entropies, "path", "left").selectExpr(
        "*", *importance_columns
    )
