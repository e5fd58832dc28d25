"""Tests for HTML main text extraction. All pages are synthetic."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from depotlake.llm.html_text import (
    find_dense_spans,
    extract_main_text,
    extract_page_text,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents

FIRST_PARAGRAPH = "The harbour was rebuilt over three summers, and the first ferry left it again on a foggy morning in May."
SECOND_PARAGRAPH = "Since then the town has counted more visitors than in any year before, most of whom stay for one night."
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a> |</li>' for n in range(8))
    + "</ul>"
)


def test_dense_spans_start_and_end_at_text_density_changes():
    lengths = np.array([5, 0, 0, 0, 4, 90, 0, 0, 7, 0, 0, 0, 30, 30, 30, 0, 0, 0, 79])
    assert find_dense_spans(lengths, window=3, surge=80) == [slice(4, 9), slice(12, 15)]
    assert find_dense_spans(np.array([3, 0, 0, 0, 9]), window=3, surge=80) == [
        slice(4, 5)
    ]
    assert find_dense_spans(np.zeros(4, int), window=3, surge=80) == []


def test_removes_boilerplate_and_preserves_article():
    html = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{ margin: 0 }}</style>
        <script>var markup = "</p><p>no text";</script></head><body class="has-sidebar">
        <header><p>{SECOND_PARAGRAPH}</p></header><nav>{MENU_HTML}</nav><div class="cookieNotice">{FIRST_PARAGRAPH}</div><!-- <p>old</p> -->
        <article><header><h1>Fish &amp; ships</h1></header><p><b>{FIRST_PARAGRAPH}<br><p>Sh<i>or</i>t.</p>
        <div class="ad-slot"><p>Buy now</p></div><p hidden>Secret</p><p>See\n   <a href="/">this</a>,&#32;&lt;b&gt;</p>
        <form><label>Mail</label><input></form><p>End.</p><section id="comments"><article>{SECOND_PARAGRAPH}</article></section>
        </article><aside>{FIRST_PARAGRAPH}</aside><footer>&copy; Someone"""
    assert (
        extract_page_text(html)
        == f"Fish & ships {FIRST_PARAGRAPH} Short. See this, <b> End."
    )


def test_falls_back_to_text_density_without_semantic_markup():
    html = f"""<div class="a1"><div>Welcome, guest</div>{MENU_HTML}</div>
        <div class="a2"><div>Harbour news</div><div>{FIRST_PARAGRAPH}</div><div>Yes.</div><div>{SECOND_PARAGRAPH}</div><div>End.</div></div>
        <div class="a3">{MENU_HTML}<div>All rights reserved</div></div>"""
    assert (
        extract_page_text(html)
        == f"Harbour news {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH} End."
    )


@pytest.mark.parametrize(
    "article",
    [
        "<div class='k4'><h1>{}</h1><p>{}</p><p>{}</p><p>{}</p></div>",
        "<div id='k4'><h2>{}</h2><div>{}</div><div>{}</div><div>{}</div></div>",
        "<h1>{}</h1><div class='k4'><p>{}</p><p>{}</p><p>{}</p></div>",
        "<div class='k3'><h1>{}</h1><p>{}</p></div><div class='k4'><p>{}</p><p>{}</p></div>",
        "<div class='k4 first'><h1>{}</h1><p>{}</p><p>{}</p></div><div class='k4'><p>{}</p></div>",
        "<h1>{}</h1><section id='one'><p>{}</p><p>{}</p></section><section id='two'><p>{}</p></section>",
        "<div class='k4'><h1>{}</h1><div class='k5'><p>{}</p><p>{}</p></div><p>{}</p></div>",
        "<div class='k4'><h1>{}</h1><p>{}</p><p>{}</p><div class='k5'><p>{}</p></div></div>",
    ],
)
def test_excludes_text_in_unrelated_subtrees_regardless_of_class_name(article):
    unrelated_text = "Here are some words that have nothing to do with the article, although they fill a whole line."
    comments = f"<div class='k8'><div>A reader</div><p>{unrelated_text}</p></div>" * 4
    html = f"""<body><div class='k0'><h1>Site</h1>{MENU_HTML}</div><div class='k1'><p>{unrelated_text}</p></div>
        <div class='k2'>{article.format("Harbour news", FIRST_PARAGRAPH, SECOND_PARAGRAPH, FIRST_PARAGRAPH)}<div class='k7'>{comments}</div></div>
        <div class='k9'><h3>About us</h3><p>{unrelated_text}</p></div>"""
    assert (
        extract_page_text(html)
        == f"Harbour news {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {FIRST_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain words", "plain words"),
        (
            "<article><h1>Hi</h1><p>Ho.</p></article>"
            + f"<div>{FIRST_PARAGRAPH}</div>",
            "Hi Ho.",
        ),
        (
            f"<main><p>{FIRST_PARAGRAPH}</p>{MENU_HTML}<p>End.</p></main>",
            f"{FIRST_PARAGRAPH} End.",
        ),
        (
            f"<article><p>{FIRST_PARAGRAPH}<p><a href='/'>One link</a><p>End.</article>",
            f"{FIRST_PARAGRAPH} One link End.",
        ),
        (
            f"<article>Teaser</article><article>{FIRST_PARAGRAPH}</article>",
            FIRST_PARAGRAPH,
        ),
        (
            f"<div><h1>Hi</h1><p>{FIRST_PARAGRAPH}</p></div><article>Teaser</article>",
            f"Hi {FIRST_PARAGRAPH}",
        ),
        (
            f"<main><h1>Hi</h1><p>By us</p><article>{FIRST_PARAGRAPH}</article></main>",
            f"Hi {FIRST_PARAGRAPH}",
        ),
        (
            f"<form><div class='sidebar-left'><nav>Go</nav><h1>Hi</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}",
            f"Hi {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        ),
        (
            f"<header><h1>Site</h1></header><div class='cookies'>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</div>",
            "",
        ),
        ("<form><main><p>Inside</p></main></form>", "Inside"),
        (
            "<article><table><tr><td>a<td>b</table><pre><span class='comment'># c</span></pre></article>",
            "a b # c",
        ),
        ("<p>1 < 2<![odd]></p></div></b>", "1 < 2"),
        pytest.param(
            f"<div id='a'><h1>Hi</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div id='b'><ol>{f'<li>{FIRST_PARAGRAPH}' * 30}</ol></div>",
            f"Hi {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
            id="comments longer than the article",
        ),
        pytest.param(
            f"<section>{f'<p>{FIRST_PARAGRAPH}' * 9}</section><section><p>{SECOND_PARAGRAPH}</section><section>{f'<p>{FIRST_PARAGRAPH}' * 9}",
            " ".join(
                [*[FIRST_PARAGRAPH] * 9, SECOND_PARAGRAPH, *[FIRST_PARAGRAPH] * 9]
            ),
            id="short section between long ones",
        ),
        (MENU_HTML, ""),
        ("<script>never closed", ""),
        pytest.param("Start" + "<!--x>" * 200_000, "Start", id="endless comment"),
        pytest.param("Start" + "<a b" * 200_000, "Start", id="endless tag"),
    ],
)
def test_extracts_text_from_small_pages(html, text):
    assert extract_page_text(html) == text


@pytest.mark.parametrize(
    "html",
    [
        "<table><tr><td class='sidebar'><p>Offers<td><h2>Hi</h2><p>{}<p>{}</table>",
        "<table><tr class='nav'><td><b>Home<tr><td><h1>Hi</h1><p>{}<p>{}</table>",
        "<table><tr><td class='sidebar'><table><tr><td>Offers<td>More</table><td><h2>Hi</h2><p>{}<p>{}</table>",
        "<article><h1>Hi</h1><ul><li class='ad'><p>Buy<ul><li>this<li>that</ul><li><p>{}<li>{}</ul></article>",
        "<article><h1>Hi</h1><dl><dt class='ad'><i>Buy<dd>{}<dd>{}</dl></article>",
        "<article><a name='top'><h1>Hi</h1><p>{}</p><p>{}</p></article>",
        "<article><hgroup>Hi</hgroup>{}</br>{}<noframes>Get another browser</noframes></article>",
    ],
)
def test_preserves_text_in_malformed_markup(html):
    assert (
        extract_page_text(html.format(FIRST_PARAGRAPH, SECOND_PARAGRAPH))
        == f"Hi {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "names",
    [
        "class='comment content'",
        "id='sidebar' class='content'",
        "role='navigation' class='main'",
    ],
)
def test_removes_boilerplate_even_with_content_class(names):
    html = f"<main><div class='post comments-open'><p>{FIRST_PARAGRAPH}</p></div><div {names}><p>{SECOND_PARAGRAPH}</p></div></main>"
    assert extract_page_text(html) == FIRST_PARAGRAPH


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&;#!-[]/='\" a1",
                "<p>",
                "</p>",
                "<div",
                "<a>",
                "<![",
                "<article>",
                "&#x",
            ]
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extract_main_text_preserves_all_rows(spark):
    long_page = "<div>" * 5000 + f"<p>{FIRST_PARAGRAPH}</p>" * 5000
    pages = [
        (1, None),
        (2, ""),
        (3, "<p>Hi</p>"),
        (3, "<p>Hi</p>"),
        (None, "<p>Ho</p>"),
        (4, long_page),
    ]
    df = make_documents(
        spark,
        [(*page, "old") for page in pages],
        "page_id long, html string, text string",
    )
    expected_texts = ["", "", "Hi", "Hi", "Ho", " ".join([FIRST_PARAGRAPH] * 5000)]
    expected = [
        (page_id, text, "mine") for (page_id, _), text in zip(pages, expected_texts)
    ]
    assert_same_rows(extract_main_text(df).select("page_id", "text", "lines"), expected)
    assert extract_main_text(df.limit(0)).isEmpty()
