"""Tests for main text extraction from synthetic pages, with and without semantic markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm.html_blocks import Block
from tallyward.llm.html_text import (
    BlockRules,
    Label,
    classify_block,
    extract_main_text,
    extract_page_text,
)
from tallyward.llm.queries import page_main_texts
from tests.llm.support import collect_sorted, table
from tests.support import read_table_rows

SENTENCE = (
    "The river rose in the night, and by morning it was at the doors of the old mill."
)
LONG_PARAGRAPH = " ".join([SENTENCE] * 3)
COMMENT = LONG_PARAGRAPH.replace("river", "reader")
KEYWORDS = " ".join(["cheap flights hotels deals offers"] * 4)
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"


@pytest.mark.parametrize(
    ("text", "link_density", "label"),
    [
        (LONG_PARAGRAPH, 0.0, Label.GOOD),
        (LONG_PARAGRAPH, 0.6, Label.BAD),
        (SENTENCE, 0.0, Label.LIKELY),
        (KEYWORDS, 0.0, Label.BAD),
        ("Yes.", 0.0, Label.AMBIGUOUS),
        ("© 2020 The Mill", 0.0, Label.BAD),
    ],
)
def test_initial_block_classification(text, link_density, label):
    assert classify_block(Block(text, link_density, 0, 2), BlockRules()) is label


def test_unmarked_short_blocks_inherit_label_of_nearest_classified_block():
    page = (
        f"<div>Welcome</div>{MENU}<div>Tuesday</div>"
        f"<div><h2>Flood</h2><p>{LONG_PARAGRAPH}<p>It held.<p>{SENTENCE}<p>The end.</div>"
        f"<div>Buy now</div><div>{KEYWORDS}</div><p>Imprint</p>{MENU}"
    )
    assert extract_page_text(page).split("\n") == [
        "Flood",
        LONG_PARAGRAPH,
        "It held.",
        SENTENCE,
        "The end.",
    ]


def test_unmarked_page_keeps_list_within_prose_and_drops_advert_above_title():
    advert = SENTENCE.replace("river", "price")
    page = (
        f"{MENU}<div>{advert}</div><div><h1>Flood</h1><p>{LONG_PARAGRAPH}<p>{KEYWORDS}<p>{LONG_PARAGRAPH}"
        f"<p>© The Mill</div><div>{KEYWORDS}</div>"
    )
    assert extract_page_text(page).split("\n") == [
        "Flood",
        LONG_PARAGRAPH,
        KEYWORDS,
        LONG_PARAGRAPH,
    ]


def test_removes_boilerplate_that_resembles_prose():
    page = (
        f"<title>T</title><header><h1>Site</h1>{MENU}</header><div id=cookieNotice>{COMMENT}</div>"
        f"<main><article><header><h1>Flood</h1></header><p>{LONG_PARAGRAPH}</p><div class=ad>{COMMENT}</div>"
        f"<p>{KEYWORDS}</p><form><p>Sign up</p></form><p>Short.</p><h3>More</h3>{MENU}"
        f"<section class=comments><article><p>{COMMENT}</article></section></article>"
        f"<div><p>{COMMENT}</div></main><aside>{COMMENT}</aside><footer>{COMMENT}</footer>"
    )
    assert extract_page_text(page).split("\n") == [
        "Flood",
        LONG_PARAGRAPH,
        KEYWORDS,
        "Short.",
    ]


@pytest.mark.parametrize(
    "wrapper", ["form", "div class='has-sidebar'", "div class=sidebar-left"]
)
def test_full_page_wrapper_is_not_boilerplate(wrapper):
    page = f"<{wrapper}>{MENU}<article><h1>Flood</h1><p>{SENTENCE}</article>"
    assert extract_page_text(page) == f"Flood\n{SENTENCE}"


def test_topic_classes_and_ids_are_not_boilerplate_markers():
    page = (
        f"<article class='post tag-social category-cookies has-comments'><h1>Flood</h1>"
        f"<h2 id=side-effects>Side effects</h2><p>{SENTENCE}"
        f"<pre><code>rise() <span class=comment># by night</span></code></pre></article>"
        f"<div id=comments><p>{COMMENT}<p>{COMMENT}</div>"
    )
    assert extract_page_text(page).split("\n") == [
        "Flood",
        "Side effects",
        SENTENCE,
        "rise() # by night",
    ]


@pytest.mark.parametrize("container", ["div", "article"])
@pytest.mark.parametrize(
    "heading", ["Comments", "12 Kommentare", "Readers' comments (3)"]
)
def test_removes_unmarked_comments_from_heading_to_next_section(container, heading):
    page = (
        f"<{container}><h1>Flood</h1><p>{LONG_PARAGRAPH}<h2>{heading}</h2><p>{COMMENT}<h3>Sam</h3>"
        f"<p>{COMMENT}<h2>Comments from the mayor</h2><p>{LONG_PARAGRAPH}"
    )
    assert extract_page_text(page).split("\n") == [
        "Flood",
        LONG_PARAGRAPH,
        "Comments from the mayor",
        LONG_PARAGRAPH,
    ]


def test_comment_heading_before_prose_or_in_sidebar_does_not_truncate_article():
    page = f"<article><h1>Flood</h1><h2>Comment</h2><p>{LONG_PARAGRAPH}<aside><h3>Comments</aside><p>{LONG_PARAGRAPH}"
    assert extract_page_text(page).split("\n") == [
        "Flood",
        "Comment",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
    ]


def test_article_detection_by_class_requires_title_and_most_of_the_text():
    single_container_page = f"<p>{COMMENT}<div class=post><h1>Flood</h1><p>{LONG_PARAGRAPH}<p>{KEYWORDS}</div>"
    assert extract_page_text(single_container_page).split("\n") == [
        "Flood",
        LONG_PARAGRAPH,
        KEYWORDS,
    ]
    split_container_page = f"<div class=post-title><h1>Flood</h1></div><div class=post-body><p>{LONG_PARAGRAPH}</div>"
    assert extract_page_text(split_container_page).split("\n") == [
        "Flood",
        LONG_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<p> a &amp;amp; b&#33;\n\t&lt;p&gt;&nbsp;&eacute; </p>", "a &amp; b! <p> é"),
        ("<p>one<br>two<br> <br>three", "one two\nthree"),
        ("<P>un<B>closed<p>tags</i></div>", "unclosed\ntags"),
        ("<p>a<script>x = '</p>'</script>b<!-- <p>c --><style>p {}</style>", "ab"),
        (
            "<p>seen<span hidden>not</span><div style='display: none'><p>not</div>",
            "seen",
        ),
        ("<p>words with <a href=x>a link</a> inside", "words with a link inside"),
        ("<table><tr><td>1<td>2<tr><td>3</table>", "1\n2\n3"),
        ("<![strange[ x ]]><p>after", "after"),
    ],
)
def test_strips_markup_and_normalizes_whitespace(inside, text):
    assert extract_page_text(f"<article>{inside}</article>") == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> </a> <article> </article> <nav> <h1> <li> <td> <br> <svg> <p/> "
            "< > <! <![ <!-- &# &#x110000; &#xD800; word \x00".split()
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    extract_page_text("".join(fragments)).encode()


def test_handles_null_duplicate_and_very_long_pages(spark):
    long_page = "<article>" + "<div>" * 20_000 + f"<p>{SENTENCE}</span>" * 30_000
    rows = [
        (0, None, 1),
        (1, "", 1),
        (2, MENU, 1),
        *[(3, f"<p>😀 {LONG_PARAGRAPH}", 1)] * 2,
        (4, long_page, 1),
    ]
    pages_df = table(spark, "page_id long, html string, text int", rows)
    expected = [
        "",
        "",
        "",
        f"😀 {LONG_PARAGRAPH}",
        f"😀 {LONG_PARAGRAPH}",
        "\n".join([SENTENCE] * 30_000),
    ]
    actual = collect_sorted(extract_main_text(pages_df), "page_id")
    assert [(row["text"], row["n_chars"]) for row in actual] == [
        (text, len(text)) for text in expected
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def extract_article_text(page):
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(part).split())
        for part in re.split("<[^>]+>", article_html)
    )
    return "\n".join(filter(None, blocks))


def test_block_rules_extract_most_articles_exactly_without_semantic_markup(usual_dir):
    def strip_semantic_markup(page):
        return re.sub(r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", page)

    pages = [row["html"] for row in read_table_rows(usual_dir, "pages")]
    assert sum(
        extract_page_text(strip_semantic_markup(page)) == extract_article_text(page)
        for page in pages
    ) >= 0.9 * len(pages)


def test_page_main_texts_match_article_elements(spark, usual_dir):
    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_table_rows(usual_dir, "pages")
    }
    assert (
        dict(page_main_texts(spark, usual_dir).select("page_id", "text").collect())
        == expected
    )
