"""Tests for main text extraction, using synthetic sites with known article text."""

import html
import random
import re

import pytest

from cinetally.llm import queries
from cinetally.llm.page_layout import Page
from cinetally.llm.style_tree import extract_main_text, site_style_tree
from cinetally.llm.tables import read_corpus_table
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.data import create_df

DIV_LAYOUT_HTML = """<div><div>Welcome to the site</div><div>Home About Contact</div></div>{extra}
<div><div>{article}<div>Print this page</div></div><div>About us, the same everywhere</div></div>
<div><div>All rights reserved by the site's owners. Our terms apply.</div><div>{n} ms</div></div>"""

TABLE_LAYOUT_HTML = """<table><tr><td>Our site<td>Sign in<tr><td><a href=/1>{a}</a> <a href=/2>{b}</a>
<td>{article}<tr><td>Small print</table>"""

SEMANTIC_LAYOUT_HTML = """<title>{a}</title><body class="has-sidebar"><form><div class="page with-sidebar">
<header><h1>Site</h1><nav>{a}</nav></header><div id="cookieNotice">We use cookies {b}</div>
<main><article>{article}<div class="ad-slot">{a}</div><p class="share">{b}</p>
<script>document.write("<p>{a}</p>")</script><footer>{b}</footer></article>
<section id="comments"><article><p>{a} {b} {a} {b}</p></article><form>{a}</form></section></main>
<aside>{b}</aside><div class="k7">{a}</div><div hidden>{a}</div></div></form>"""


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows).repartition(3)
    )


def site(host, template, num_pages):
    """Generate a site's page rows and the expected article text keyed by URL."""
    rng, rows, articles = random.Random(host), [], {}
    for n in range(num_pages):
        blocks = [
            generate_text(rng, 5),
            *(generate_text(rng, 40) for _ in range(2 + n % 4)),
            "Free to reuse.",
        ]
        article = f"<h1>{blocks[0]}</h1>" + "".join(
            f"<p>{block}" for block in blocks[1:]
        )
        extra = '<div class="x">Only now and then</div>' * (n % 2)
        page = template.format(
            article=article,
            extra=extra,
            n=n,
            a=generate_text(rng, 4),
            b=generate_text(rng, 4),
        )
        rows.append((n, f"https://{host}/{n}", page))
        articles[rows[-1][1]] = "\n".join(blocks)
    return rows, articles


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t word<br>next<p>two", ["a bold word next", "two"]),
        ("&lt;p&gt; &amp;amp; &#233;&nbsp;&eacute; 1 < 2", ["<p> &amp; é é 1 < 2"]),
        ("<P title='a>b'>x<!-- <p>no --><STYLE>p{}</style >y<!-- open", ["xy"]),
        ("<div>a<div>b</div>c</span></div></div>d", ["a", "b", "c", "d"]),
        (
            "<p hidden>a<p>b<span style='display: none'><span>c</span>d</span>e<svg/>f",
            ["bef"],
        ),
        ("<ul><li>a<li>b</ul><select><option>c</select><script>open", ["a", "b"]),
        ("<div>" * 5000 + "deep" + "<a " * 5000, ["deep"]),
    ],
    ids=["inline", "references", "comments", "nesting", "hidden", "lists", "deep"],
)
def test_parses_text_blocks_from_malformed_html(source, blocks):
    assert [text for _, text in Page(0, source, frozenset()).blocks] == blocks


@pytest.mark.parametrize("broadcast_nodes", [1000, 0])
def test_entropy_alone_removes_template_boilerplate(
    spark, as_if_large, broadcast_nodes
):
    div_rows, div_articles = site("a.test", DIV_LAYOUT_HTML, 60)
    table_rows, table_articles = site("b.test", TABLE_LAYOUT_HTML, 3)
    result = extract_main_text(
        pages(spark, div_rows + table_rows),
        trust_markup=False,
        broadcast_nodes=broadcast_nodes,
    )
    assert_rows_equal(
        result.select("url", "text"), (div_articles | table_articles).items()
    )


def test_markup_hints_remove_page_specific_boilerplate(spark):
    (rows_a, articles_a), (rows_b, articles_b) = site(
        "a.test", SEMANTIC_LAYOUT_HTML, 8
    ), site("b.test", SEMANTIC_LAYOUT_HTML, 1)
    result = extract_main_text(pages(spark, rows_a + rows_b))
    assert_rows_equal(result.select("url", "text"), (articles_a | articles_b).items())


def test_importance_scores_match_hand_computed_values(spark):
    bodies = ["<nav>same</nav><main>one</main>", "<nav>same</nav><main>two</main>"]
    bodies += ["<main>three</main><nav>same</nav>", "<main>four</main><nav>same</nav>"]
    rows = [(n, f"HTTP://A.test:80/{n}", body) for n, body in enumerate(bodies)]
    tree_df = site_style_tree(pages(spark, rows)).select(
        "pages", "styles", "presentation", "content"
    )
    assert_rows_equal(tree_df, [(4, 2, 0.5, 1.0), (4, 1, 0.0, 0.0), (4, 1, 0.0, 1.0)])


@pytest.mark.parametrize("broadcast_nodes", [1000, -1])
def test_edge_case_rows(spark, broadcast_nodes):
    long_text = generate_text(random.Random(0), 300_000)
    cases = [
        (1, "http://a.test/", None, ""),
        (
            2,
            "http://a.test/",
            "<nav>Menu</nav><div class=ad>Buy</div><article></article>",
            "",
        ),
        (None, None, "no host 😀", "no host 😀"),
        (None, None, "no host 😀", "no host 😀"),
        (3, "http://copies.test/1", "<nav>Menu</nav><div>Copied</div>", "Copied"),
        (3, "http://copies.test/2", "<nav>Menu</nav><div>Copied</div>", "Copied"),
        (
            4,
            "http://ads.test/",
            "<div class=ad>One</div><article>Same</article>",
            "Same",
        ),
        (
            5,
            "http://ads.test/",
            "<div class=ad>Two</div><article>Same</article>",
            "Same",
        ),
        (7, "a", "<div class=with-sidebar><article>Wrapped</article></div>", "Wrapped"),
        (
            6,
            "://",
            f"<p>{long_text}</p><article><a href=/>Next story</a> …</article>",
            long_text,
        ),
    ]
    pages_df = pages(spark, [case[:3] for case in cases])
    result = extract_main_text(pages_df, broadcast_nodes=broadcast_nodes)
    assert_rows_equal(
        result, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )
    assert (
        extract_main_text(pages_df.limit(0), broadcast_nodes=broadcast_nodes).collect()
        == []
    )


def test_query_on_sample_pages(spark, medium_dir):
    expected = []
    for page in read_corpus_table(spark, medium_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(queries.html_extraction(spark, medium_dir), expected)
