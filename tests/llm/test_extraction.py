"""Tests for main text extraction on synthetic HTML pages."""

import html
import math
import re

import pytest

from shelfmark.llm.extraction import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from shelfmark.llm.html_tree import Node
from shelfmark.llm.queries import html_extraction
from tests.comparison import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    run_corpus_sql,
    with_conflicting_columns,
)

FIRST_PARAGRAPH = "The tide came in over the flats, and the boats that had lain there since the morning lifted one by one."
SECOND_PARAGRAPH = "By evening the harbour was full again, and the pilots went home to their suppers without a word."
STORY = f"<h1>Tides</h1><p>{FIRST_PARAGRAPH}</p><p>So.</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"Tides {FIRST_PARAGRAPH} So. {SECOND_PARAGRAPH}"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{number}'>Section {number}</a>" for number in range(6))
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>I have lived by this harbour for forty years and have never once seen anything of the kind.</p>"
    * 9
)

PAGES = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><article>{STORY}</article><aside>{COMMENTS_HTML}</aside><footer>©",
    "named": f"<div id=topMenu>{LINKS}</div><div>{STORY}</div><div class='c comment-list'>{COMMENTS_HTML}</div>",
    "unmarked": f"<div>{LINKS}</div><div>Buy now</div><div><div>{STORY}</div><div>{LINKS}</div></div><div>© Us</div>",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td><a href=/>Home</a> | <a href=/a>About</a></table>",
    "flat": f"{LINKS}{STORY}<form><label>Your address<input></label><button>Send</button></form>",
    "wrapped": f"<form><div class=sidebar-left><div>{STORY}</div><div class=sidebar>{FIRST_PARAGRAPH}</div></div></form>",
    "inside": f"<article>{STORY}<div class=ad>Buy</div><div>{LINKS}</div><section id=comments><article>{COMMENTS_HTML}",
    "sections": f"<article><header><h1>Tides</h1></header><div><p>{FIRST_PARAGRAPH}<p>So.</div><div><p>{SECOND_PARAGRAPH}</div></article>",
    "unseen": f"<script>var a='</p>';</script><style>p{{}}</style><!-- {FIRST_PARAGRAPH} --><p hidden>{FIRST_PARAGRAPH}<main>{STORY}",
    "unmarked notice": f"<div>{SECOND_PARAGRAPH}</div><article>{STORY}</article>",
    "unmarked comments": f"<article>{STORY}</article><div><h3>Nine voices</h3>{COMMENTS_HTML}</div>",
    "outside main": f"<div>{COMMENTS_HTML}</div><main><div>{STORY}</div></main><div>{COMMENTS_HTML}</div>",
    "heading apart": f"<div>Buy now</div><div><h1>Tides</h1><div><p>{FIRST_PARAGRAPH}<p>So.<p>{SECOND_PARAGRAPH}</div></div>",
    "described": f"<article class='post has-comments'>{STORY}</article><div id=comments>{COMMENTS_HTML}</div>",
    "long menu": f"<div>{LINKS * 40}<div>{STORY.replace('boats', '<a href=/>boats</a>')}</div></div>",
    "notice inside": f"<article>{STORY}<div>Buy now</div></article>",
    "remarks inside": f"<article><div>{STORY}</div><div><div>Nice one</div><div>Me too</div></div></article>",
    "deep": "<div>" * 5_000 + STORY,
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html><head><title>Site</title></head><body>{PAGES[layout]}"
        )
        == TEXT
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>un<b>brok</b>en &amp;lt; &#233;&copy;\n\t x<br>y<p><b>z",
            "unbroken &lt; é© x y z",
        ),
        (
            "<p>See <a href=/a>this</a>, <a href=/b>that</a> and <a href=/c>it</a>.",
            "See this, that and it.",
        ),
        (
            "<div>be<script>x</script>fore<p>within</p>after</div>",
            "before within after",
        ),
        ("</div></b>1 < 2 <![odd]> still", "1 < 2 still"),
        (f"<nav>{LINKS}</nav><footer>©</footer>", ""),
        ("", ""),
    ],
)
def test_decodes_entities_and_joins_text_as_rendered(page, text):
    assert extract_page_text(page) == text


def test_keeps_dense_blocks_and_drops_low_density_block_between_them():
    dense_block = f"<div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>"
    assert extract_page_text(
        f"{dense_block}<div><p>Print</p><p><a href=/>Top</a></p></div>{dense_block}"
    ) == " ".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 2)


@pytest.mark.parametrize("around", ["{}", "<div>{}</div>", "<main>{}</main>"])
def test_keeps_body_text_in_sibling_of_title_and_teaser(around):
    page = f"<article><h1>Tides</h1><p>A day at sea.</p></article><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div>Buy</div>"
    assert (
        extract_page_text(around.format(page))
        == f"Tides A day at sea. {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{STORY}<div><table><tr><td>High<td>6</table></div></article>",
        f"<article><section>{STORY}</section><section><h2>High</h2><p>6</p></section></article>",
        f"<article><h1>Tides</h1><div>{FIRST_PARAGRAPH}</div><div>So.</div><div>{SECOND_PARAGRAPH}</div><div>High 6</div></article>",
    ],
)
def test_keeps_low_density_article_content(page):
    assert extract_page_text(page) == f"{TEXT} High 6"


def test_composite_density_matches_formula():
    body, node = Node("body", None), Node("div", None)
    body.chars, body.link_chars = 1_000, 250
    node.chars, node.link_chars, node.tags, node.link_tags = 200, 40, 8, 2
    expected = (
        200
        / 8
        * math.log(200 / 40 * 8 / 2)
        / math.log(math.log(200 / 160 * 40 + 0.25 * 200 + math.e))
    )
    assert composite_density(node, body) == pytest.approx(expected)


def test_extracts_text_from_edge_case_rows_without_shuffle(spark):
    rows = [
        (1, None, "old"),
        (None, "", None),
        *[(2, STORY, "old")] * 2,
        (3, f"<p>{FIRST_PARAGRAPH}" * 20_000, "old"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    expected = [
        (1, ""),
        (None, ""),
        (2, TEXT),
        (2, TEXT),
        (3, " ".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    assert_same_rows(
        collect_sorted_rows(extract_main_text(pages)),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )
    assert "Exchange" not in get_executed_plan(extract_main_text(pages))
    assert collect_sorted_rows(extract_main_text(pages.filter("page_id > 9"))) == []


def test_extracts_exact_article_text_from_every_sample_page(spark, sample):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in run_corpus_sql(sample, "FROM pages")
    ]
    assert_same_rows(
        collect_sorted_rows(html_extraction(spark, sample)),
        [(*row, len(row[2])) for row in expected],
    )
