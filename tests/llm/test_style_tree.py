"""Test main-text extraction on synthetic sites with known article text."""

import html
import math
import os
import random
import re
from collections import Counter, defaultdict
from xml.etree import ElementTree

import pyarrow as pa
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.style_tree import extract_main_text, build_site_style_tree
from tests.llm.samples import prose, table

SEMANTIC_HTML = """<html><head><title>Title</title><style>p {}</style></head><body class="has-sidebar"><form>
<header><h1>Site name</h1></header><nav><a href="/">Home</a></nav><div id="cookie-notice">We use cookies</div>
<main><article><header><h1>Fish &amp; chips</h1></header><p>One  <b>bold</b>
word<br>and a <a href="/x" title="a>b">link</a>.<button>Like</button><p>1 < 2 &#233;<script>"</p>"</script>
<div class="ad">Buy now</div><ul><li>first<li>second</ul><!-- <p>hidden</p> --></article>
<section class="comments"><article><p>A reader writes</p></article></section></main>
<aside>Related</aside><footer>Imprint</footer></form>"""
SEMANTIC_HTML_TEXT = "Fish & chips\nOne bold word and a link.\n1 < 2 é\nfirst\nsecond"

# Each template generates a 12-page site. Only the {title}, {story} and {more} placeholders are article content.
SITE_TEMPLATES = {
    "a wrapper with a telling name": '<div class="content-sidebar-wrap"><article>{title}{story}</article></div>',
    "an article with a telling name": '<main><article class="post topic-social">{title}{story}</article></main>',
    "a form around everything": "<form><div>{fixed}</div><div>{title}{story}</div></form>",
    "a section with a telling name": '<article>{title}{story}<section id="related-work">{more}</section></article>',
    "sections alone": "<div><section>{title}{story}</section><section>{more}</section></div><div>{fixed}</div>",
    "many template siblings": "<div>{fixed}</div>" * 11
    + "<div>{title}{story}</div>"
    + "<div>{fixed}</div>" * 3,
    "comments after the article": '<article>{title}{story}</article><div id="commentList">{comments}</div>',
    "comments without a name": "<div><article>{title}{story}</article><div>{comments}</div></div>",
    "comments in the article": '<article>{title}{story}<div class="comments">{comments}</div></article>',
    "boxes that vary": "<div>{sentence}</div><div>{title}{story}</div><div>{fixed} {sentence}</div>",
    "a title apart": '<div class="top">{fixed}</div><div>{title}<div>{story}<div>Share this</div></div></div>',
}
OTHER_SITES = [
    "template without hints",
    "declared furniture",
    "another host",
    "one page",
    "copies",
    "no host",
    "huge",
]


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.fixture(scope="module")
def cases():
    """Map each site type to a list of (URL, HTML, expected main text) tuples, one per page."""
    rng = random.Random(1)
    tagline = prose(rng, 9)
    footer = prose(rng, 40)
    slogans = [prose(rng, 8), prose(rng, 8)]
    repeated_intro = prose(rng, 7)

    def build_plain_page(page_number):
        blocks = [repeated_intro, *(prose(rng, 30) for _ in range(rng.randint(2, 6)))]
        article = "".join(f"<p>{block}</p>" for block in blocks)
        related_links = "".join(
            f'<li><a href="/{n}">{prose(rng, 5)}</a>' for n in range(3)
        )
        body = f"<div><div>{slogans[page_number % 2]}</div><div>{article}</div><ul>{related_links}</ul></div>"
        page = f"<div>{tagline}</div>{body}<div>{footer} visitor {page_number}</div>"
        return (
            f"https://{'PLAIN' if page_number % 2 else 'plain'}.example.org:80/{page_number}",
            page,
            "\n".join(blocks),
        )

    def build_templated_page(host, template):
        counts = {
            "title": 1,
            "story": rng.randint(3, 6),
            "more": rng.randint(1, 4),
            "comments": rng.randint(2, 9),
        }
        blocks = {
            name: [prose(rng, 5 if name == "title" else 30) for _ in range(n)]
            for name, n in counts.items()
        }
        parts = {
            name: "".join(f"<p>{block}</p>" for block in part_blocks)
            for name, part_blocks in blocks.items()
        }
        text = "\n".join(
            block
            for name in re.findall("{(title|story|more)}", template)
            for block in blocks[name]
        )
        return (
            f"http://{host}.example.org",
            template.format(**parts, fixed=tagline, sentence=prose(rng, 12)),
            text,
        )

    shared_text = prose(rng, 50)
    long_article = [prose(rng, 20) for _ in range(10_000)]
    return {
        "template without hints": [
            build_plain_page(page_number) for page_number in range(12)
        ],
        **{
            kind: [build_templated_page(host, SITE_TEMPLATES[kind]) for _ in range(12)]
            for host, kind in enumerate(SITE_TEMPLATES)
        },
        "declared furniture": [
            ("http://one.example.org", SEMANTIC_HTML, SEMANTIC_HTML_TEXT)
        ],
        "another host": [
            ("http://other.example.org", f"<div>{tagline}</div>", tagline)
        ],
        "one page": [
            (
                None,
                f"<div>{tagline}</div><div><p>{shared_text}</div><div><p>PS</div><div>©</div>",
                f"{shared_text}\nPS",
            )
        ],
        "copies": [
            (
                "http://copy.example.org",
                f"<nav>{prose(rng, 4)}</nav><div>{shared_text}</div>",
                shared_text,
            )
        ]
        * 3,
        "tiny or no article": [
            (
                None,
                f'<div class="ad">{shared_text}</div><article>Hi</article><footer><p>{footer}</footer>',
                "Hi",
            ),
            (None, f"<aside><p>{shared_text}</aside><article></article>", ""),
            (None, f'<div class="ad">{shared_text}</div><footer>{footer}</footer>', ""),
            *(
                (
                    "http://twin.example.org",
                    f"<aside><p>{ad}</aside><main>Same</main>",
                    "Same",
                )
                for ad in slogans
            ),
        ],
        "no host": [
            (None, "<p>a</p>b", "a\nb"),
            ("not a url", "bare text", "bare text"),
        ],
        "no content": [
            ("http://plain.example.org", None, ""),
            (None, "", ""),
            (None, "<script>never closed", ""),
        ],
        "huge": [
            (
                "http://long.example.org",
                "".join(f"<p>{block}" for block in long_article),
                "\n".join(long_article),
            ),
            (
                "http://digits.example.org",
                f"a&#{'9' * 9_000};b",
                "a\N{REPLACEMENT CHARACTER}b",
            ),
            (
                "http://deep.example.org",
                "<div>x" * 5_000 + "<a <a " * 20_000,
                "\n".join("x" * 5_000),
            ),
        ],
    }


@pytest.fixture(scope="module")
def extracted(spark, cases):
    rows = [
        (case_index or None, url, page)
        for case_index, site in enumerate(cases.values())
        for url, page, _ in site
    ]
    return extract_main_text(pages(spark, rows)).collect()


@pytest.mark.parametrize(
    "kind", [*SITE_TEMPLATES, *OTHER_SITES, "no content", "tiny or no article"]
)
def test_extracts_article_from_each_page(cases, extracted, kind):
    actual = Counter(
        (row.url, row.text)
        for row in extracted
        if (row.page_id or 0) == list(cases).index(kind)
    )
    assert actual == Counter((url, text) for url, _, text in cases[kind])


def extract_article_text(page):
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_sample_page_text_matches_article_element(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for row in (
        queries.main_text(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "pages"), "page_id")
        .collect()
    ):
        assert row.text == extract_article_text(row.html)
        assert row.n_chars == len(row.text)


def test_extracts_sample_articles_without_hints(spark):
    pages_df = queries.read_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "pages"
    )
    actual = (
        extract_main_text(pages_df, hints=False).join(pages_df, "page_id").collect()
    )
    assert [
        row.page_id for row in actual if row.text != extract_article_text(row.html)
    ] == [] and len(actual) == pages_df.count()


def test_importance_scores_match_in_memory_reference(spark, cases):
    def merge_element(element, path):
        styles[path][tuple(child.tag for child in element)] += 1
        node_text = " ".join(
            [element.text or "", *(child.text for child in element.findall("p"))]
        )
        texts[path] += [set(node_text.lower().split())] if node_text.strip() else []
        for tag in ("div", "section"):
            for ordinal, child in enumerate(element.findall(tag)):
                merge_element(child, (*path, tag, ordinal))

    def compute_importances(path):
        page_count = styles[path].total()
        doc_freq = Counter(word for words in texts[path] for word in words)
        entropies = [
            math.log(doc_freq[word], len(texts[path]))
            for words in texts[path]
            for word in words
        ]
        presentation = -sum(
            n / page_count * math.log(n / page_count, page_count)
            for n in styles[path].values()
        )
        return presentation, 1 - sum(entropies) / len(entropies) if entropies else None

    def count_rounded_rows(rows):
        return Counter(
            tuple(value and round(value, 6) for value in row) for row in rows
        )

    rows = [
        (1, url, page)
        for kind in ("sections alone", "boxes that vary")
        for url, page, _ in cases[kind]
    ]
    styles = defaultdict(Counter)
    texts = defaultdict(list)
    for _, url, page in rows:
        merge_element(ElementTree.fromstring(f"<body>{page}</body>"), (url,))
    actual = (
        build_site_style_tree(pages(spark, rows))
        .select("presentation", "content")
        .collect()
    )
    assert count_rounded_rows(actual) == count_rounded_rows(
        map(compute_importances, styles)
    )


def test_computes_style_and_text_entropy(spark):
    rows = [
        (1, "http://a.example.org", f"<div>same</div><main>{body}</main>")
        for body in ("<p>x", "<p>y<p>y")
    ]
    nodes = (
        build_site_style_tree(pages(spark, rows))
        .filter("chars > 0")
        .orderBy("styles")
        .collect()
    )
    assert [(node.pages, node.styles) for node in nodes] == [(2, 1), (2, 2)]
    entropies = [
        value for node in nodes for value in (node.style_entropy, node.text_entropy)
    ]
    assert entropies == pytest.approx([0, 0.693, 0.693, 0], abs=1e-3)


def test_removes_boilerplate_at_any_nesting_depth(spark):
    article = prose(random.Random(2), 40)
    open_tags = "<div>" * 300
    close_tags = "</div>" * 300
    boilerplate_page = f'{open_tags}<nav>Menu</nav><p>{article}<button>Like</button></p><div class="ad">Buy now</div>'
    comments_page = f'<div><p>{article}</p><div class="comments">{open_tags}First reply{close_tags}Last reply</div></div>'
    actual = extract_main_text(
        pages(spark, [(1, None, boilerplate_page), (2, None, comments_page)])
    ).collect()
    assert [row.text for row in actual] == [article, article]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
