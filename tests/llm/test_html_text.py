import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import with_conflicting_columns
from txrisk.llm import queries
from txrisk.llm.html_text import extract_main_text, main_text

FIRST_PARAGRAPH = "The river rose overnight, and by morning the bridge, the mill and the road were closed."
SECOND_PARAGRAPH = (
    "Nobody was hurt, the council said, although several cellars will need pumping."
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = '<li><a href="/other">Another story, worth reading, from today</a>' * 9
FRAGMENTS = "<p>|</p>|<div>|</div>|<a href=x>|</a>|<li>|<![|<|>|&#|x|,".split("|")


def test_removes_boilerplate_around_and_within_article():
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head>
        <body class="comments-open"><header><h1>Daily Site</h1></header><nav>{LINKS_HTML}</nav>
        <div id="cookieBar"><p>We use cookies, lots, and lots, of them.</p></div>
        <div class="has-sidebar"><article><header><h1>Flood</h1><span>3 min</span></header>
        <p>{FIRST_PARAGRAPH}<script>write("</p>")</script></p><div class="ad-slot">Buy, buy, buy</div>
        <!-- note --><ul>{LINKS_HTML}</ul><p hidden>Unseen</p><p>{SECOND_PARAGRAPH}</p>
        <form><p>Sign up</p><input></form><section id="comments">{ARTICLE_HTML * 9}</section></article>
        <aside>{ARTICLE_HTML * 3}</aside></div><footer>&copy; Site</footer></body></html>"""
    assert main_text(page) == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def test_content_scoring_finds_article_without_semantic_markup():
    page = f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Printed in Town</div>"
    assert main_text(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def test_commas_increase_content_score():
    without_commas = ARTICLE_HTML.replace(",", "")
    assert (
        main_text(f"<div><div>{without_commas}</div></div><div>{ARTICLE_HTML}</div>")
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_keeps_high_scoring_or_prose_siblings():
    siblings = f"<div><div>{ARTICLE_HTML * 4}</div></div><div>Open daily</div><div>{ARTICLE_HTML * 2}</div>"
    page = f"<h1>Flood</h1>{siblings}<p>More follows.</p><p><a href='/'>Back to the start</a></p>"
    assert main_text(page) == " ".join(
        ["Flood", *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 6, "More follows."]
    )


def test_removes_unmarked_comments_and_teasers_next_to_article():
    comment = "<div><p>Well said, I think, and about time too, if you ask me.</p></div>"
    teaser = (
        "<article><h3><a href='/next'>Read next</a></h3><p>A dry summer.</p></article>"
    )
    page = f"<main><p>Closed today.</p><article>{ARTICLE_HTML}</article><div>{comment * 6}</div>{teaser}"
    assert main_text(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    assert main_text(f"<div>{ARTICLE_HTML * 2}</div><div>{teaser}</div>") == " ".join(
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 2
    )


@pytest.mark.parametrize(
    "wrapper", ["<div class='content-sidebar-wrap'>", "<form action='/'>"]
)
def test_extracts_article_inside_boilerplate_like_wrapper(wrapper):
    sidebar = "<div class='sidebar'><p>About us</p></div>"
    assert (
        main_text(f"{wrapper}<article>{ARTICLE_HTML}</article>{sidebar}")
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )
    assert main_text(sidebar) == ""


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;lt; b&#33; &quot;c&quot;</p>", 'a &lt; b! "c"'),
        ("<p> un<b>bro</b>ken \n\t line<br>next</p>", "unbroken line next"),
        (
            "<p><b>one<br><p>two<ul><li>three<li>four</ul>five",
            "one two three four five",
        ),
        ("<b><p>cross</b>ed</p>", "crossed"),
        (
            "<section><h2>A</h2><p>b</p></section><section><p>c, d, e</p></section>",
            "A b c, d, e",
        ),
        (
            "<p>See <a href='/x'>this</a> now.</p><table><tr><td>1<td>2</table>",
            "See this now. 1 2",
        ),
        ("<![if x]><p>word</p>", "word"),
    ],
)
def test_separates_blocks_and_normalizes_whitespace(markup, text):
    assert (
        main_text(f"<div class='ad'>{FIRST_PARAGRAPH}</div><article>{markup}</article>")
        == text
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unclosed", ["<a ", "<!--", '<p a="', "<script>", "</", "<b a=  "]
)
def test_unclosed_markup_is_parsed_in_one_pass(unclosed):
    assert main_text("<p>Before</p>" + unclosed * 100_000) == "Before"


def test_replaces_invalid_character_references():
    assert (
        main_text(f"<p>&#{'9' * 5_000};&#xD800;</p><svg/><p>x</p>") == "\ufffd\ufffd x"
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<article>" + ARTICLE_HTML * 4_000
    tied_html = "<div><div><p>one</p></div></div><div><div><p>two</p></div></div>"
    html_inputs = [
        None,
        "",
        f"<nav>{LINKS_HTML}</nav>",
        "bare text",
        "bare text",
        tied_html,
        nested_html,
        long_html,
    ]
    rows = [(None, markup, "old") for markup in html_inputs]
    pages_df = spark.createDataFrame(rows, "url string, html string, text string")
    texts = [
        row.text
        for row in extract_main_text(with_conflicting_columns(pages_df)).collect()
    ]
    assert texts[:-1] == ["", "", "", "bare text", "bare text", "one", "deep"]
    assert texts[-1] == " ".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 4_000)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_main_texts_query_returns_article_text(spark, small_data):
    html_by_id = dict(
        spark.read.parquet(f"{small_data}/pages.parquet")["page_id", "html"].collect()
    )
    rows = queries.page_main_texts(spark, small_data).collect()
    assert len(rows) == len(html_by_id)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>", html_by_id[row.page_id], re.DOTALL
        )[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (expected, len(expected))
