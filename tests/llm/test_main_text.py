"""Test article extraction on synthetic pages with different layouts."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from lakeferry.llm.main_text import composite_density, extract_main_text, main_text
from lakeferry.llm.queries import page_texts
from tests.llm.corpus import to_multiset, given, generate_text
from tests.llm.pages import unmarked_page
from tests.support import data_folder, make_dataframe

BLOCKS = [
    "A headline",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 40),
]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE = f"<h1>{BLOCKS[0]}</h1>{PARAGRAPHS}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f"<article><p>{generate_text(n, 120)}</p></article>" for n in range(10, 16)
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>"
    f"<section id=comments>{COMMENTS}</section></main><aside>{generate_text(4)}</aside><footer>©</footer>",
    "unnamed": f"<div>{LINKS}</div><div>We use biscuits.</div><div><div>{ARTICLE}</div>"
    f"<div><h3>More</h3>{LINKS}</div></div><div>© 2020 <a href=/>Home</a></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{LINKS}<tr><td>All rights reserved</table>",
    "headline apart": f"<div>{LINKS}</div><div><h1>{BLOCKS[0]}</h1><div>{PARAGRAPHS}</div></div>",
    "own header": f"<article><header><h1>{BLOCKS[0]}</h1></header><div>{PARAGRAPHS}</div>"
    f"<div class='ad-slot'>{generate_text(5)}</div>{LINKS}<form>Join us</form></article>",
    "in two parts": f"<div>{LINKS}</div><div><div><h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}<p>Short.</div>"
    f"</div><div>{LINKS}</div><div><div><p>{BLOCKS[3]}<p>{BLOCKS[4]}</div></div>",
    "wrapped": f"<form><div class='sidebar-left'><div>{LINKS}</div><div>{ARTICLE}</div></div></form>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br> <br>'.join(BLOCKS)}</div>",
    "bare": ARTICLE,
}
FRAGMENTS = [
    *"<>/='\" &#;a9",
    "<p>",
    "</div>",
    "<a href>",
    "<!--",
    "<![",
    "<script>",
    "<td>",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    head = "<!DOCTYPE html><HEAD><title>T</title><script>a='</p>'</SCRIPT><style>p{}</style>"
    assert main_text(f"{head}<body>{LAYOUTS[layout]}").split("\n") == BLOCKS


def test_precision_and_recall_with_unmarked_boilerplate():
    n_extracted = n_expected = n_correct = 0
    for page, blocks in map(unmarked_page, range(1_000, 1_400)):
        extracted = Counter(main_text(page).split())
        expected = Counter(" ".join(blocks).split())
        n_extracted = n_extracted + extracted.total()
        n_expected = n_expected + expected.total()
        n_correct += (extracted & expected).total()
    assert n_correct >= 0.97 * n_extracted and n_correct >= 0.99 * n_expected


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p title='a>b'> caf&eacute;&#33;\n &lt;b&gt; <b>bo</b>ld<br>1 < 2 <a href=x>link</a>."
    assert (
        main_text(f"{page}<!-- <p>no --><p hidden>no") == "café! <b> bold 1 < 2 link."
    )


def test_links_lower_composite_density():
    assert composite_density(200, 0, 4, 0, 0.2) > 5 * composite_density(
        200, 180, 4, 3, 0.2
    )


def test_page_without_article_returns_empty_text():
    assert (
        main_text(f"<div>{LINKS}</div><div class=ad>Buy</div><footer>©</footer>") == ""
    )


@settings(max_examples=300, deadline=None, database=None)
@for_all(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_normalizes_whitespace_for_arbitrary_markup(page):
    assert not re.search(r"\s\s|\A\s|\s\Z", main_text(page))


def test_handles_edge_case_pages(spark):
    nested_html, malformed_html = (
        "<div>" * 30_000 + "deep",
        "<a b='" * 50_000 + "&#" + "9" * 5_000,
    )
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", nested_html),
        (2, "u", nested_html),
        (3, None, malformed_html),
    ]
    pages_df = make_dataframe(
        spark, {"page_id": "bigint", "url": "string", "html": "string"}, rows
    )
    expected = [
        (page_id, url, "deep" * (page == nested_html)) for page_id, url, page in rows
    ]
    assert to_multiset(
        extract_main_text(pages_df.selectExpr("*", "1 AS text"))
    ) == to_multiset(expected)


def test_query_returns_article_element_text(spark):
    expected = []
    for page_id, url, page in given("pages", "page_id", "url", "html", scale="sf0.1"):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, text_blocks))
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(page_texts(spark, data_folder("sf0.1"))) == to_multiset(expected)
