"""All pages in this module are synthetic test data, and some are deliberately malformed."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.html_blocks import parse_blocks
from clickloom.llm.html_text import FLOW_TAGS, extract_main_text, main_text, path_scores
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import random_text, with_clashing_columns

PARAGRAPHS = [
    f"{random_text(seed, 14)}, {random_text(seed + 10, 12)}. {random_text(seed + 20, 18)}."
    for seed in range(4)
]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
TEXT = " ".join(PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(30))
BOILERPLATE_TEXT = f"{random_text(50, 9)}."
USER_COMMENTS = "".join(
    f'<div class="c{seed}"><p>{random_text(seed, 30)}, really, {random_text(seed, 30)}!</p></div>'
    for seed in range(9)
)

LAYOUTS = {
    "semantic elements": (
        f"<header><h1>Site</h1><p>{BOILERPLATE_TEXT}</p></header><nav><ul>{LINKS}</ul></nav><main><article><h1>Title</h1>{BODY}"
        f"</article><section id='comments'>{USER_COMMENTS}</section></main><aside>{USER_COMMENTS}</aside><footer>{BOILERPLATE_TEXT}</footer>"
    ),
    "named divisions": (
        f'<div class="cookieNotice">{BOILERPLATE_TEXT}</div><div class="page has-sidebar"><div class="post"><h1>Title</h1>{BODY}'
        f'<div class="ad-slot">{BOILERPLATE_TEXT}</div><form><p>{BOILERPLATE_TEXT}</p></form></div><div class="comments">{USER_COMMENTS}</div></div>'
    ),
    "nothing declared": (
        f'<div class="a"><ul>{LINKS}</ul></div><div class="b"><p>{BOILERPLATE_TEXT}</p></div><div class="c"><h2>Title</h2>{BODY}'
        f'</div><div class="d"><h3>More</h3><p>{BOILERPLATE_TEXT}</p><p>{BOILERPLATE_TEXT}</p></div><div class="e">{BOILERPLATE_TEXT}</div>'
    ),
    "undeclared comments": f'<div class="x"><h1>Title</h1><div>{BODY}</div></div><div class="y">{USER_COMMENTS}</div>',
    "layout table": (
        f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{BODY}<td>{BOILERPLATE_TEXT}<tr><td colspan=3>{BOILERPLATE_TEXT}</table>"
    ),
    "bare divisions": f"<div>{BOILERPLATE_TEXT}</div><div><h1>Title</h1>{BODY}</div><div><p>{BOILERPLATE_TEXT}</p></div><div>{BOILERPLATE_TEXT}</div>",
    "page within a form": f"<form><div><h1>Title</h1>{BODY}</div><footer>{BOILERPLATE_TEXT}</footer></form>",
    "line breaks": f'<div class="a">{BOILERPLATE_TEXT}</div><div class="b">Title<br>{"<br><br>".join(PARAGRAPHS)}</div>',
    "divisions as paragraphs": f"<section><h2>Title</h2>{BODY.replace('p>', 'div>')}</section><div>{BOILERPLATE_TEXT}</div>",
    "summary beside the headline": (
        f'<div class="p"><div class="q"><h1>Title</h1>{BODY.replace("</p>", "</p></div><div>", 1)}</div></div>'
        f"<div><article><p>{BOILERPLATE_TEXT}</p></article></div>"
    ),
    "own header": f'<div><div class="post-header"><h1>Title</h1></div><div>{BODY}</div></div><div>{BOILERPLATE_TEXT}</div>',
    "lower headline": f"<div><h1>Site</h1></div><div><h2>Title</h2>{BODY}</div><div><p>{BOILERPLATE_TEXT}</p></div>",
    "wrapper named after its sidebar": (
        f'<div class="content-sidebar"><article><h2>Title</h2>{BODY}</article><div class="sidebar">{BOILERPLATE_TEXT}</div></div>'
    ),
    "comments as articles": (
        f'<article><h1>Title</h1>{BODY}<div id="comments">{USER_COMMENTS.replace("div", "article")}</div></article>'
    ),
    "wrapper with fewer words than its comments": (
        f'<div class="content-sidebar-wrap"><h1>Title</h1>{BODY}</div><div class="comments">{USER_COMMENTS}</div>'
    ),
    "state in a class": f'<div class="post comments-open"><h2>Title</h2>{BODY}</div><div>{BOILERPLATE_TEXT}</div>',
    "headline spelled in its id": f'<article><h1 id="a-social-history">Title</h1>{BODY}</article>',
    "no container": f"<div>{BOILERPLATE_TEXT}</div><h1>Title</h1>{BODY}<ul>{LINKS}</ul>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page) == f"Title {TEXT}"


INLINE_BOILERPLATE = {
    "inline advert": f'<ins class="adsbygoogle">{BOILERPLATE_TEXT}</ins>',
    "inline advert with an open paragraph": f'<span class="advert"><p>{BOILERPLATE_TEXT}</span>',
    "custom advert": f"<amp-ad>{BOILERPLATE_TEXT}</amp-ad>",
    "custom notice": f"<cookie-banner><p>{BOILERPLATE_TEXT}</cookie-banner>",
    "alert": f'<div role="alert">{BOILERPLATE_TEXT}</div>',
    "search box": f'<div role="search">{BOILERPLATE_TEXT}</div>',
    "labelled comments": f'<section aria-label="Reader comments">{USER_COMMENTS}</section>',
    "comments by microdata": f'<div itemscope itemtype="https://schema.org/Comment">{USER_COMMENTS}</div>',
    "share links": '<p><a class="share" href="/a">Share</a> <a class="share" href="/b"><b>Send</b></a></p>',
}


@pytest.mark.parametrize("insert", INLINE_BOILERPLATE)
def test_removes_boilerplate_between_paragraphs(insert):
    assert (
        main_text(
            f"<article>{BODY.replace('</p>', '</p>' + INLINE_BOILERPLATE[insert], 1)}</article>"
        )
        == TEXT
    )


EXTRA_TEXT = f"{random_text(60, 15)}, {random_text(61, 20)}."
SHARE_BOX = f'<div class="share-box">{BOILERPLATE_TEXT}</div>'
MISLEADING_NAMES = {
    "section": (
        f'<article>{BODY * 9}<section id="related-work"><h2>Related work</h2><p>{EXTRA_TEXT}</p>{SHARE_BOX}</section></article>',
        f"{' '.join([TEXT] * 9)} Related work {EXTRA_TEXT}",
    ),
    "heading": (
        f'<article>{BODY}<h2 id="social-impact">Impact</h2><p>{EXTRA_TEXT}</p></article>',
        f"{TEXT} Impact {EXTRA_TEXT}",
    ),
    "container": (
        f'<div><h1>Title</h1><div class="elementor-widget"><div class="elementor-widget-container">{BODY}{SHARE_BOX}'
        f"</div></div></div><div>{BOILERPLATE_TEXT}</div>",
        f"Title {TEXT}",
    ),
}


@pytest.mark.parametrize("case", MISLEADING_NAMES)
def test_keeps_article_text_with_boilerplate_like_class_or_id(case):
    page, expected = MISLEADING_NAMES[case]
    assert main_text(page) == expected


def test_removes_long_boilerplate_next_to_article():
    page = f'<div class="cookie-notice"><p>{EXTRA_TEXT}</p></div><div>{BODY}</div><div class="sidebar">{USER_COMMENTS}</div>'
    assert main_text(page) == TEXT


LONG_PARAGRAPH = f"<p>{EXTRA_TEXT} {random_text(62, 25)}, {random_text(63, 20)}.</p>"
SHORT_PARAGRAPH = f"<p>{PARAGRAPHS[0]}</p>"
BOILERPLATE_ATTRIBUTES = [
    *[
        f'class="{name}"'
        for name in (
            "cookie-banner",
            "newsletter-box",
            "sidebar",
            "footer",
            "banner",
            "notice",
        )
    ],
    *[
        f'class="{name}"'
        for name in ("related-posts", "social-share", "site-footer widget")
    ],
    *[
        f'role="{role}"'
        for role in ("dialog", "complementary", "contentinfo", "search")
    ],
    *[f'id="{name}"' for name in ("sidebar", "footer", "cookie-notice", "wp-comments")],
]


@pytest.mark.parametrize("tag", ["div", "section"])
@pytest.mark.parametrize("name", BOILERPLATE_ATTRIBUTES)
def test_removes_explicit_boilerplate_regardless_of_length_or_position(tag, name):
    boilerplate = f"<{tag} {name}>{LONG_PARAGRAPH * 3}</{tag}>"
    assert (
        main_text(
            f'<div id="page"><h1>Title</h1><div class="content">{BODY}</div>{boilerplate}</div>'
        )
        == f"Title {TEXT}"
    )
    assert (
        main_text(f"<article>{BODY}{boilerplate}</article>")
        == main_text(f"<main>{boilerplate}{BODY}</main>")
        == TEXT
    )
    assert (
        main_text(f"<article>{SHORT_PARAGRAPH}</article>{boilerplate}") == PARAGRAPHS[0]
    )
    assert (
        main_text(f'{boilerplate}<div class="post">{SHORT_PARAGRAPH}</div>')
        == PARAGRAPHS[0]
    )
    assert main_text(boilerplate) == ""


@pytest.mark.parametrize(
    "title", ["ad-hoc-networks", "the-reply", "cookie-recipes", "comments-in-python"]
)
def test_title_slug_id_is_not_treated_as_boilerplate(title):
    sections = [
        f'<section id="{title}"><h2>Part</h2><p>Brief.</p></section>',
        f'<h2 id="{title}">Part</h2><p>Brief.</p>',
    ]
    assert {
        main_text(f"<article>{BODY}{section}</article>") for section in sections
    } == {f"{TEXT} Part Brief."}


def test_keeps_linked_subheading_and_removes_linked_headline_list():
    teasers = "<div>" + '<h3><a href="/next">Read on</a></h3>' * 3 + "</div>"
    assert (
        main_text(
            f'<article>{BODY}<h2><a href="#s">Part</a></h2>{BODY}{teasers}</article>'
        )
        == f"{TEXT} Part {TEXT}"
    )


@pytest.mark.parametrize(
    "wrapper",
    ["<form>", '<form id="aspnetForm"><div>', '<div class="content-sidebar-wrap">'],
)
def test_extracts_wrapped_page_without_h1(wrapper):
    assert main_text(f"{wrapper}<h2>Title</h2>{BODY}") == f"Title {TEXT}"


def test_removes_form_that_is_not_a_page_wrapper():
    assert main_text(f"<form><h2>Sign in</h2>{LONG_PARAGRAPH}</form>") == ""
    assert (
        main_text(
            f"<article>{SHORT_PARAGRAPH}</article><form><h2>Write to us</h2>{LONG_PARAGRAPH * 3}</form>"
        )
        == PARAGRAPHS[0]
    )


def reference_path_scores(steps, blocks):
    """Score paths by propagating features, with decay, between all pairs. Assumes no classes, IDs, links or landmarks."""

    def path_to_root(path):
        return [path, *path_to_root(steps[path].parent)] if path else [0]

    def decay_factor(source, target):
        factor = 1
        for path in set(path_to_root(source)) - set(path_to_root(target)):
            is_flow = (
                steps[path].tag in FLOW_TAGS
                or steps[path].tag == "div"
                and len(texts_by_path.get(path, ())) > 1
            )
            factor *= 0.95 if is_flow else 0.2
        for path in set(path_to_root(target)) - set(path_to_root(source)):
            factor *= (
                0.2
                if steps[path].parent == 0 and steps[path].tag in ("div", "section")
                else 0.95
            )
        return factor

    texts_by_path = {
        path: [block.text for block in blocks if block.path == path]
        for path, *_ in blocks
    }
    features = {}
    for path, texts in texts_by_path.items():
        length = len("".join(texts)) + 1
        punctuation_count = len(re.findall("[.,]", "".join(texts))) + 1
        features[path] = (
            length,
            punctuation_count,
            length / len(texts),
            punctuation_count / len(texts),
        )
    return {
        target: math.prod(
            max(
                features[source][i] * decay_factor(source, target)
                for source in texts_by_path
            )
            for i in range(4)
        )
        ** 0.25
        for target in texts_by_path
    }


def element(tag, children):
    return f"<{tag}>{''.join(children)}</{tag}>"


@given(
    st.recursive(
        st.sampled_from(
            [BOILERPLATE_TEXT, "word", SHORT_PARAGRAPH, LONG_PARAGRAPH, "<h2>Part</h2>"]
        ),
        lambda inner: st.builds(
            element,
            st.sampled_from(["div", "section", "ul", "td"]),
            st.lists(inner, max_size=4),
        ),
    )
)
def test_path_scores_match_reference(page):
    steps, blocks = parse_blocks(page + LONG_PARAGRAPH)
    scores = {
        path: score for path, score in enumerate(path_scores(steps, blocks)) if score
    }
    assert scores == pytest.approx(reference_path_scores(steps, blocks))


def test_smoothing_keeps_short_blocks_within_the_article():
    short_blocks = "<h2>Part</h2><ul><li>one<li>two</ul><table><tr><td>3<td>4</table><blockquote><p>Said</blockquote>"
    page = f"<div class='a'>{BODY}{short_blocks}<p><a href='/x'>Link</a></div><div class='b'><p>Elsewhere</div>"
    assert main_text(page) == f"{TEXT} Part one two 3 4 Said Link"


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>Fish &amp;amp; ch<b>i</b>ps&#33; &lt;p&gt; &eacute;&#x1F600;</p>",
            "Fish &amp; chips! <p> é😀",
        ),
        ("<p>  a \n\t b<br>c </p><p> </p><p><b>d<p>e", "a b c d e"),
        (
            '<p>a<script>var t="</p>";</script><style>p{}</style><!-- <p>no --> b</p>',
            "a b",
        ),
        (
            "<p>a<span hidden>no</span><span style='display: none'>no</span>b<button>no</button></p>",
            "ab",
        ),
        ("<P TITLE='a > b'>1 < 2</P></div></b>", "1 < 2"),
        ("<p>cut off<a href='", "cut off"),
        ("<p>a<![odd]>b &#" + "9" * 5000 + ";", "ab �"),
        (
            "<p>a <span class='ad'>no</span> b <span class='related'>c</span></p>",
            "a b c",
        ),
        ("plain text", "plain text"),
        (f"<nav><ul>{LINKS}</ul></nav><footer>{BOILERPLATE_TEXT}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_parses_markup_like_a_browser(markup, text):
    assert main_text(markup) == text


MARKUP_FRAGMENTS = [
    *"<>&/!-='\"[ a",
    "<p>",
    "</p>",
    "<h1>",
    "<a href>",
    "<td>",
    "<svg>",
    "</div>",
    "<div>",
    "&#",
]


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_handles_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", BODY),
        (None, "u", BODY),
        (3, "u", BODY * 3000),
    ]
    pages = with_clashing_columns(spark.createDataFrame(rows, queries.SCHEMAS["pages"]))
    result_df = extract_main_text(pages.withColumn("text", pages.url))
    expected = [
        (1, ""),
        (2, ""),
        (None, TEXT),
        (None, TEXT),
        (3, " ".join([TEXT] * 3000)),
    ]
    assert_same_rows(rows_of(result_df.select("page_id", "text")), expected)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_extracts_articles_from_generated_pages(spark, larger_tables):
    expected = []
    for page_id, url, page in rows_of(
        queries.read_table(spark, larger_tables, "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(rows_of(queries.page_texts(spark, larger_tables)), expected)
