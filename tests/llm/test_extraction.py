"""Tests for main text extraction from web pages. All pages are synthetic."""

import re
import time
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import LONG_TEXT, PAGES, generate_text, with_conflicting_columns
from tests.rows import values
from tickloom.llm.extraction import extract_main_text, extract_page_text

FIRST = generate_text(1)
SECOND = generate_text(2)
OTHER = generate_text(3)
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>Short.</p><h2>Part two</h2><p>{SECOND}</p><p>The end.</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\nPart two\n{SECOND}\nThe end."


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside><p>{OTHER}</aside><footer>x",
        f"<main><article>{ARTICLE_HTML}<div class='adSlot'>{OTHER}</div></article><div><p>{OTHER}</div></main>",
        f"<article>{ARTICLE_HTML}<section id=comments><article><p>{OTHER}</article></section><form>{OTHER}</form></article>",
        f"<body class='sidebar'><form><div class='has-sidebar' role=main>{ARTICLE_HTML}</div></form>",
        f"<div><ul>{MENU_HTML}</ul></div><div>Buy the best of it.</div><div>{ARTICLE_HTML}</div><div>&copy; 2024 Example</div>",
        f"<form><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}<div id=comments><article>{OTHER}</article></div></article></form>",
        f"<div>Skip</div><div class=sidebar-left><article>{ARTICLE_HTML}</article><aside><article><h1>Next</h1><p>{OTHER}",
        f"<aside><article><h1>Teaser</h1><p>{OTHER}</article></aside><div>{ARTICLE_HTML}</div>",
        f"<div>{ARTICLE_HTML}</div><div><h3>2 comments</h3><div><p>{OTHER}</p></div></div>",
        f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<td><div>{'cheap pills casino ' * 20}</div></table>",
        f"<div class='cookie-notice'><p>{OTHER}</div><div>{ARTICLE_HTML}<p hidden>x<p style='display: none'>y</div>",
        f"<article class='post comments-open'>{ARTICLE_HTML}</article><div class=comment-body><p>{OTHER * 9}</div>",
        f"<article class='post sponsored'>{ARTICLE_HTML}<div class=related-posts><p>{OTHER}</div></article><p>Imprint",
        f"<div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div><div class=sidebar><p>{OTHER}</div></div><p>Imprint",
        f"<form><ul>{MENU_HTML}</ul><div>{ARTICLE_HTML}</div><div id=user-comments><p>{OTHER * 9}</div></form>",
        f"<article>{ARTICLE_HTML}<div class=social-media>Follow us</div></article><div class=modal><h1>Hi</h1><p>{OTHER * 9}",
        f"<div id=cookie-law><p>{OTHER}</div><div>{ARTICLE_HTML}</div><div id=related-reading><p>{OTHER}</div>",
        f"<article>{ARTICLE_HTML}<div class=legal-notice><p>{OTHER}</div><div><b class=share-count>7</b></div></article>",
        f"<div>{ARTICLE_HTML}</div><div class=blog-sidebar><p>{OTHER * 9}</div>",
        f"<div><h1>Site</h1><p>Our motto</div><div class=sidebar-right><article>{ARTICLE_HTML}</article></div>",
        f"<article>{ARTICLE_HTML}<section><h2>Comments</h2><p>{OTHER}</section></article><article class=comment><p>{OTHER}",
        f"<article>{ARTICLE_HTML}<h2>3 responses</h2><p>{OTHER}</article>",
        f"<article>{ARTICLE_HTML}<h2>Responses</h2><ol><li><p>{OTHER}</ol></article>",
    ],
)
def test_removes_boilerplate_and_keeps_article(page):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><head><title>Tab</title></head>{page}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p> a \n\t b&nbsp;c </p>", "a b c"),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &copy &am", "<b> &amp; é😀 © &am"),
        (
            "<p>un<b>bro</b>ken <a href=/x>link</a> in a sentence",
            "unbroken link in a sentence",
        ),
        ("<p><b>one<br><p>two<br>lines<br> <br>three", "one\ntwo lines\nthree"),
        ("<p>a<script>var t='</p>';</script><!-- <p>no --><style>p{}</style>b", "ab"),
        ("<p title='a>b'>1 < 2 <span class=ad>buy</span></p>", "1 < 2"),
        ("<p>AAA | BBB | CCC " + "| DDD " * 50, "AAA | BBB | CCC" + " | DDD" * 50),
        (
            "<header><h1><a href=/>Title</a></h1><p>By someone</p></header><p>Body",
            "Title\nBody",
        ),
        (f"<p>Body<ul>{MENU_HTML}</ul><p>More", "Body\nMore"),
        ("<p>&#" + "9" * 5000 + ";&#000000000065;", "\ufffdA"),
    ],
)
def test_extracts_text_from_article_markup(markup, text):
    assert extract_page_text(f"<article>{markup}</article>") == text


@pytest.mark.parametrize(
    "markup, lines",
    [
        (
            f"<p>{FIRST}<section id=related-work><h2>Related work</h2><p>{SECOND}",
            [FIRST, "Related work", SECOND],
        ),
        (
            f"<p>{FIRST}<div id=social-policy><p>{SECOND}<p>So.</div>",
            [FIRST, SECOND, "So."],
        ),
        (f"<p>{FIRST}<h2>Responses</h2><p>{SECOND}", [FIRST, "Responses", SECOND]),
        (
            f"<header><h1>Title</h1><p>By someone<p>{FIRST}</header><p>{SECOND}",
            ["Title", FIRST, SECOND],
        ),
    ],
)
def test_keeps_prose_in_ambiguous_markup(markup, lines):
    assert extract_page_text(f"<article>{markup}</article>").split("\n") == lines


def test_keeps_ambiguous_section_without_article_tag():
    sections = f"<section id=intro><p>{FIRST}</section><section id=informed-consent><p>{SECOND}</section>"
    assert (
        extract_page_text(f"<ul>{MENU_HTML}</ul><div>{sections}</div>")
        == f"{FIRST}\n{SECOND}"
    )


@pytest.mark.parametrize(
    "wrapper",
    ["form", "div class=content-sidebar-wrap", "div id=ad-free", "article id=share"],
)
def test_extracts_wrapped_article_without_headline(wrapper):
    assert (
        extract_page_text(
            f"<div><h1><a href=/>Site</a></h1></div><{wrapper}><p>{FIRST}<p>{SECOND}"
        )
        == f"{FIRST}\n{SECOND}"
    )


@pytest.mark.parametrize(
    "sentence",
    ["Это обычное предложение из статьи", "Tavallinen lause uudesta artikkelista."],
)
def test_keeps_prose_in_unsupported_language_without_semantic_markup(sentence):
    lines = ["Title", " ".join([sentence] * 8), " ".join([sentence] * 3)]
    article = "<h1>{}</h1><div>{}</div><div>{}</div>".format(*lines)
    assert (
        extract_page_text(
            f"<ul>{MENU_HTML}</ul><div>{article}</div><div>{'cheap pills casino ' * 20}</div>"
        ).split("\n")
        == lines
    )


class ArticleLineParser(HTMLParser):
    """Extract the paragraphs and headings of a page's article element using the standard library parser."""

    def __init__(self, page):
        super().__init__()
        self.parts = []
        self.feed(page[page.index("<article>") : page.rindex("</article>")])
        self.close()
        self.lines = [" ".join(part.split()) for part in self.parts if part.split()]

    def handle_starttag(self, tag, attributes):
        self.parts += [""] * (tag in ("h1", "p"))

    def handle_data(self, data):
        self.parts[-1] += data


def test_extracts_dataset_articles_with_and_without_semantic_markup(data_root):
    pages = pq.read_table(f"{data_root}/sf0.1/pages.parquet")["html"].to_pylist()
    articles = [ArticleLineParser(page).lines for page in pages]
    assert [extract_page_text(page).split("\n") for page in pages] == articles
    structural_tag_pattern = re.compile(r"<(/?)(?:article|div|footer|nav)\b[^>]*>")
    plain_div_lines = [
        extract_page_text(structural_tag_pattern.sub(r"<\1div>", page)).split("\n")
        for page in pages
    ]
    assert sum(
        actual == expected for actual, expected in zip(plain_div_lines, articles)
    ) > 0.98 * len(pages)
    assert sum(
        set(actual) >= set(expected)
        for actual, expected in zip(plain_div_lines, articles)
    ) > 0.99 * len(pages)


def test_does_not_fall_back_to_comments_when_article_is_missing():
    assert (
        extract_page_text(
            f"<nav>{MENU_HTML}</nav><div class=comments><article><p>{OTHER}</article></div>"
        )
        == ""
    )


def test_ambiguous_block_inherits_label_from_neighbours():
    in_content = f"<p>{FIRST}<p>Maybe.<p>{SECOND}"
    in_menu = f"<ul>{MENU_HTML}<li>Maybe.{MENU_HTML}</ul><p>{FIRST}"
    assert (extract_page_text(in_content), extract_page_text(in_menu)) == (
        f"{FIRST}\nMaybe.\n{SECOND}",
        FIRST,
    )


@pytest.mark.parametrize("region", ["article", "main"])
@pytest.mark.parametrize(
    "clutter",
    [
        f"<div>{'cheap pills casino ' * 20}</div>",
        f"<div><div>{'cheap pills casino ' * 20}</div><div>Order now</div></div>",
        f"<ul>{MENU_HTML}<li>Maybe.{MENU_HTML}</ul>",
        f"<ul>{MENU_HTML}</ul><p>Maybe.</p><ul>{MENU_HTML}</ul>",
    ],
    ids=["spam", "beside spam", "inside a menu", "between menus"],
)
def test_removes_unlabelled_boilerplate_from_content_region(region, clutter):
    assert (
        extract_page_text(f"<{region}>{ARTICLE_HTML}{clutter}</{region}>")
        == ARTICLE_TEXT
    )
    assert (
        extract_page_text(f"<{region}>{clutter}{ARTICLE_HTML}</{region}>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            f"<h1>Title</h1><div>{'слово ' * 30}конец</div>",
            f"Title\n{'слово ' * 30}конец",
        ),
        (
            f"<p>{FIRST}<div class=ad>Buy</div><p>Short.<div class=ad>Buy</div>",
            f"{FIRST}\nShort.",
        ),
        (
            f"<p>{FIRST}<ul>{MENU_HTML}</ul><ul><li>Flour<li>Eggs</ul>",
            f"{FIRST}\nFlour\nEggs",
        ),
    ],
    ids=["unlisted language", "between adverts", "list after links"],
)
def test_keeps_ambiguous_text_in_content_region(markup, text):
    assert extract_page_text(f"<article>{markup}</article>") == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div </div> > <a href= \" ' <!-- --> <![ <script> <li> &# ; x <br> <article>".split()
        )
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_page_text(" ".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>x", "</p>", "<a b=' ", "<!--", "<", "<p>x", "<i ="]
)
def test_pathological_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(frame):
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", f"<nav>{MENU_HTML}"),
        *[(3, "u", "<p>😀")] * 2,
        (4, "u", f"<p>{LONG_TEXT}"),
    ]
    extracted = extract_main_text(
        with_conflicting_columns(frame(PAGES, rows), "text", "n_chars")
    )
    expected = [
        (None, "", 0),
        (1, "", 0),
        (2, "", 0),
        (3, "😀", 1),
        (3, "😀", 1),
        (4, LONG_TEXT, len(LONG_TEXT)),
    ]
    assert values(extracted, "page_id", "text", "n_chars") == expected
    assert extract_main_text(frame(PAGES, [])).collect() == []
