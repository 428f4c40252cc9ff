"""Tests for main text extraction. The HTML pages defined here are synthetic."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm.jobs import page_texts
from halfstar.llm.main_text import ScoredPage, extract_main_text
from tests.llm.plain_density import Node, reference_main_text
from tests.llm.support import prose, load_sample_table, words
from tests.support import to_multiset, frame, get_sample_dir

TEXT_BLOCKS = [prose(size, size) for size in (60, 3, 45, 80)]
FIRST, SECOND = (
    "".join(f"<p>{block}</p>" for block in half)
    for half in (TEXT_BLOCKS[:2], TEXT_BLOCKS[2:])
)
STORY = f"<h1>Title</h1>{FIRST}{SECOND}"
OTHER = prose(12, 1)
LINK_LIST_HTML = (
    "<ul>" + "".join(f"<li><a href='/'>{word}</a>" for word in words(30, 2)) + "</ul>"
)
COMMENTS_HTML = f"<p>{prose(400, 3)}</p>" * 2
TEXT = FIRST + SECOND
SUBTITLED = f"<h2>Title</h2>{FIRST}{SECOND}"
FORUM_POSTS = [
    f"<a href=u>user {i}</a> <time>2 May</time><p>{prose(70, 20 + i)}</p><a href=r>Svar</a>"
    for i in range(5)
]
THREAD, LISTED_THREAD = (
    "".join(f"<{tag}>{post}</{tag}>" for post in FORUM_POSTS) for tag in ("div", "li")
)

LAYOUTS = {
    "without any label": f"<div>{LINK_LIST_HTML}</div><div>{OTHER}</div><div>{STORY}</div><div>{OTHER}{LINK_LIST_HTML}</div>",
    "in a table": f"<table><tr><td>{LINK_LIST_HTML}<td>{STORY}<tr><td>{OTHER}</table>",
    "headline beside the text": f"{LINK_LIST_HTML}<div><h1>Title</h1><div>{FIRST}{SECOND}</div></div>",
    "split by links": f"{LINK_LIST_HTML}<div><div><h1>Title</h1>{FIRST}</div><div>{LINK_LIST_HTML}</div><div>{SECOND}</div></div>",
    "in sections": f"<main><section><h1>Title</h1>{FIRST}</section><section>{SECOND}</section></main>",
    "links inside": f"<div><h1>Title</h1>{FIRST}<div>More: {LINK_LIST_HTML}</div>{SECOND}</div>",
    "clutter inside": f"<article>{STORY}<div class='topAd'>{OTHER}</div><form>{OTHER}</form><p hidden>x</article>",
    "longer comments": f"<div>{STORY}</div><div id=comments>{f'<article><p>{prose(400, 3)}</article>' * 5}</div>",
    "misleading wrapper": f"<form><div class='has-sidebar'><div>{STORY}</div><aside>{OTHER}</aside></div></form>",
    "misleading name": f"<div class='post has-comments'>{STORY}</div><div class=comments>{prose(900, 3)}</div>",
    "two headers": f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header>{FIRST}{SECOND}</article>",
    "nothing else": f"<title>x</title><script>a = '</p><p>b'</script><!-- c --><style>d</style>{STORY}",
    "comments under a heading": f"<article>{STORY}</article><div><h3>2 Comments</h3>{COMMENTS_HTML}</div>",
    "comments as inner articles": f"<article>{STORY}<section><article>{COMMENTS_HTML}</article></section></article>",
    "comments as microdata": f"<div>{STORY}</div><div itemprop=comment>{COMMENTS_HTML}</div>",
    "text as an inner article": f"<article><article>{STORY}</article></article>",
    "story within a labelled article": f"<article><p>News</p><article>{STORY}</article></article>",
    "text after a lead": f"<article><h1>Title</h1><p>{TEXT_BLOCKS[0]}<article><p>{TEXT_BLOCKS[1]}{SECOND}</article></article>",
    "comments as untitled articles": f"<div>{STORY}</div><section>{f'<article>{COMMENTS_HTML}</article>' * 2}</section>",
    "headed teasers": f"<div>{STORY}</div><div>{f'<article><h1><a href=x>Next</a></h1><p>{OTHER}</article>' * 2}",
    "ending in an article": f"{LINK_LIST_HTML}<div><div><h1>Title</h1>{FIRST}<p>{TEXT_BLOCKS[2]}</div><article><p>{TEXT_BLOCKS[3]}",
    "article by its role": f"<div role=article>{STORY}</div><div id=thread>{COMMENTS_HTML}</div>",
    "header of a story": f"{LINK_LIST_HTML}<div class=post><header><h1>Title</h1></header><div>{TEXT}</div></div>",
    "named header of a story": f"{LINK_LIST_HTML}<div><div class=entry-header><h1>Title</h1></div><div>{TEXT}</div></div>",
    "header of a site in a wrapper": f"{LINK_LIST_HTML}<div><header><h1>Site</h1></header><div>{SUBTITLED}</div></div>",
    "linked headline": f"<article><header><h1><a href=/self>Title</a></h1></header>{TEXT}</article>",
    "linked headline after the site's": f"<h1>Site</h1><article><h1><a href=x>Title</a></h1>{TEXT}</article>{COMMENTS_HTML}",
    "anchored heading": f"<div><h1>Title</h1><p>{TEXT_BLOCKS[0]}<div><h2><a href=#b>{TEXT_BLOCKS[1]}</a></h2></div>{SECOND}",
    "folded section": f"<article><h1>Title</h1>{FIRST}<section hidden=until-found>{SECOND}</section></article>",
    "custom elements": f"<app-root><app-story>{STORY}</app-story><app-footer><div>{OTHER}</div></app-footer>",
    "widgets of several kinds": "<div><div class='widget w-title'><h1>Title</h1></div>"
    f"<div class='widget w-text first'>{FIRST}</div><div class='widget w-text'>{SECOND}</div></div>",
    "labelled advert": f"<article>{STORY}<div aria-label=Advertisement>{OTHER}</div></article>",
    "unclosed icon": f"<nav><a href='/'><svg><path d=x></a></nav><article>{STORY}</article>",
    "unclosed video": f"<article><div><video>{OTHER}</div>{STORY}</article>",
    "unclosed fallback": f"<noscript><object><p>{OTHER}</noscript><article>{STORY}</article>",
    "blocks in a fallback": f"<div>{STORY}<noscript><div><p>{OTHER}</div><p>{OTHER}</noscript></div>",
    "half-named text": f"<article><h1>Title</h1><div class='entry-content share-enabled'>{TEXT}</div></article>",
    "half-named article": f"<article class='post comments-open'>{SUBTITLED}</article><div>{COMMENTS_HTML}</div>",
    "half-named layout": f"<div class='layout sidebar-right'><article>{SUBTITLED}</article></div>",
    "half-named wrapper": f"<h1>Title</h1><div class='content-sidebar-wrap'>{TEXT}</div>",
    "wholly named text": f"<h1>Title</h1><div class=widget>{TEXT}</div><div class=ad>{OTHER}</div>",
    "named story and comments": f"<h1>Title</h1><div class=share-on>{TEXT}</div><div class=comments-area>{COMMENTS_HTML}",
    "text in several widgets": f"<h1>Title</h1><div class=text-widget>{FIRST}</div><div class=text-widget>{SECOND}",
    "longer sidebar first": f"<div class=sidebar-left>{COMMENTS_HTML}</div><div>{STORY}</div>",
    "section on market share": f"<article><h1>Title</h1>{FIRST}<section id=market-share>{SECOND}</section></article>",
    "section on related work": f"<div><h1>Title</h1>{FIRST}<section id=related-work>{SECOND}</section></div>",
    "section of comments": f"<article>{STORY}<section id=comments-section>{COMMENTS_HTML}</section></article>",
    "unknown comment box": f"<article>{STORY}</article><div id=disqus_thread>{COMMENTS_HTML}</div>",
    "counted comments": f"<article>{SUBTITLED}</article><h2>3 Responses</h2>{COMMENTS_HTML}",
    "counted comments without an article": f"<div>{STORY}</div><div><h2>Reacties (2)</h2>{COMMENTS_HTML}</div>",
    "comments that end the article": f"<article>{STORY}<h2>Comments</h2>{COMMENTS_HTML}</article>",
    "short first part": f"<div><h1>Title</h1><p>{TEXT_BLOCKS[0]}</div><div>{LINK_LIST_HTML}</div><div><p>{TEXT_BLOCKS[1]}{SECOND}</div>",
    "bare footer": f"{STORY}<div>{OTHER}</div>",
    "copyright notice": f"<div>{STORY}</div><div><p>&copy; {OTHER}</p></div>",
    "titled box beside": f"<div class=left>{STORY}</div><div class=right><h3>About</h3><p>{OTHER}</p></div>",
    "teasers first": f"{f'<article><h2><a href=x>More</a></h2><p>{OTHER}</article>' * 3}<div>{STORY}</div>",
    "headline above the article": f"<h1>Title</h1><article>{TEXT}</article>",
    "unclosed menu": f"<nav>{LINK_LIST_HTML}<article>{STORY}</article>",
    "longer text beside the main element": f"<main>{STORY}</main><div class=rail>{COMMENTS_HTML}</div>",
    "longer text before the main role": f"<div><div>{COMMENTS_HTML}</div><div role=main>{STORY}</div></div>",
    "headline above the main element": f"<h1>Title</h1><main>{TEXT}</main><div>{COMMENTS_HTML}</div>",
    "empty main element": f"<main></main><div>{STORY}</div>",
    "hidden main element": f"<main hidden>{COMMENTS_HTML}</main><div>{SUBTITLED}</div>",
    "article beside the main element": f"<article>{STORY}</article><main>{COMMENTS_HTML}</main>",
    "unnamed thread": f"<div>{STORY}</div><div>{THREAD}</div>",
    "unnamed thread in a list": f"<div>{STORY}<h2>Ord</h2><ol>{LISTED_THREAD}</ol></div>",
    "unnamed thread in the article": f"<article>{STORY}<section><h2>Ord</h2>{THREAD}</section></article>",
    "form without its tag": f"<article><h1>Title</h1>{FIRST}<div><p>{OTHER}</p><input></div>{SECOND}</article>",
    "prompt": f"<div>{STORY}</div><div><p>{prose(50, 9)}</p><button>Yes</button><button>No</button></div>",
}


@pytest.mark.parametrize(
    "menu", ["", f"<nav>{LINK_LIST_HTML}</nav>"], ids=["alone", "with a menu"]
)
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout, menu):
    assert ScoredPage(menu + LAYOUTS[layout]).main_text().split("\n") == [
        "Title",
        *TEXT_BLOCKS,
    ]


def test_keeps_short_second_region_that_meets_threshold():
    source = f"{LINK_LIST_HTML}<div>{STORY}</div><div>{LINK_LIST_HTML}</div><div><p>{OTHER}</p></div>"
    assert ScoredPage(source).main_text().split("\n") == ["Title", *TEXT_BLOCKS, OTHER]


def test_boilerplate_names_inside_article_drop_only_small_or_trailing_elements():
    code = "<pre>x = 1 <span class=comment># one</span></pre>"
    sections = f"<div id=cookies><h2>Cookies</h2><p>{OTHER}</p></div><div class=market-share>{SECOND}{SECOND}</div>"
    source = f"<article>{STORY}<div class=ad-slot><p>{OTHER}</div>{code}{sections}{TEXT}<div class=comment-list>{COMMENTS_HTML}"
    middle_lines = ["x = 1 # one", "Cookies", OTHER, *TEXT_BLOCKS[2:] * 2]
    assert ScoredPage(source).main_text().split("\n") == [
        "Title",
        *TEXT_BLOCKS,
        *middle_lines,
        *TEXT_BLOCKS,
    ]


@pytest.mark.parametrize("box", ["div", "article"])
def test_prefers_short_article_over_long_comments(box):
    source = f"<{box}><h1>Title</h1><p>{TEXT_BLOCKS[1]}</p><div id=comments>{COMMENTS_HTML}</div></{box}>"
    assert ScoredPage(source).main_text() == f"Title\n{TEXT_BLOCKS[1]}"


@pytest.mark.parametrize(
    "opening, entry",
    [
        ("", "<div><a href=u>reader</a><p>{}</p><a href=r>Reply</a></div>"),
        (TEXT, "<div><h2><a href=x>Thing</a></h2><p>{}</p><a href=x>Buy</a></div>"),
        (
            TEXT,
            "<div><a href=x><time>10:00</time></a><p>{}</p><button>Send</button></div>",
        ),
        (TEXT, "<li><a href=x>Term</a><p>{} <a href=x>source</a></p></li>"),
        (TEXT, "<div><pre>{}</pre><button>Copy</button></div>"),
        (TEXT, "<div><button>Question</button><p>{}</p></div>"),
        (TEXT, "<li><input type=checkbox>{}</li>"),
    ],
    ids=[
        "forum",
        "list of things",
        "live report",
        "glossary",
        "code",
        "questions",
        "checklist",
    ],
)
def test_keeps_content_that_resembles_comments_or_forms(opening, entry):
    texts = [prose(20, 30 + i) for i in range(4)]
    extracted = ScoredPage(
        f"{LINK_LIST_HTML}<div><h1>Title</h1>{opening}{''.join(map(entry.format, texts))}</div>"
    ).main_text()
    assert all(text in extracted for text in texts)


def test_boilerplate_only_page_returns_empty_text():
    assert (
        ScoredPage(
            f"{LINK_LIST_HTML}<div class=cookie-bar>{OTHER}</div><div class=ad>{OTHER}</div>"
        ).main_text()
        == ""
    )


@pytest.mark.parametrize("seed", range(200))
def test_unlabelled_pages_match_text_density_reference(seed):
    rng = random.Random(seed)

    def make_text(min_words, max_words):
        return prose(rng.randint(min_words, max_words), rng.randrange(10**6))

    def make_link_list():
        return Node(
            "ul",
            [
                Node("li", [Node("a", [make_text(1, 3)])])
                for _ in range(rng.randint(3, 30))
            ],
        )

    def wrap_in_div(*children):
        return (
            wrap_in_div(Node("div", children))
            if rng.random() < 0.3
            else Node("div", children)
        )

    def make_paragraphs(count, min_words, max_words):
        inline_link = [" ", Node("a", [make_text(1, 2)])]
        return [
            Node(
                "p",
                [make_text(min_words, max_words), *inline_link * (rng.random() < 0.2)],
            )
            for _ in range(count)
        ]

    article = [
        *make_paragraphs(rng.randint(5, 9), 60, 120),
        wrap_in_div(make_link_list()),
    ]
    rng.shuffle(article)
    extra_sections = [
        wrap_in_div(*make_paragraphs(rng.randint(1, 2), 1, rng.choice([2, 40])))
        for _ in range(rng.randrange(3))
    ]
    sections = [
        wrap_in_div(*article),
        wrap_in_div(make_link_list()),
        wrap_in_div(*make_paragraphs(1, 1, 5), make_link_list()),
        *extra_sections,
    ]
    page = Node("body", rng.sample(sections, len(sections)))
    assert ScoredPage(page.html()).main_text() == reference_main_text(page)


@pytest.mark.parametrize(
    "start",
    ["<form>", "<div class='page has-sidebar'>", "<article class='post tag-social'>"],
)
def test_keeps_wrapper_content_without_h1(start):
    source = f"{start}<h2 id=related-work>Title</h2>{FIRST}{SECOND}"
    assert ScoredPage(source).main_text().split("\n") == ["Title", *TEXT_BLOCKS]


def test_short_article_excludes_surrounding_text():
    notes = f"<div>{OTHER}</div>" * 3
    assert (
        ScoredPage(
            f"{LINK_LIST_HTML}<article><h1>Title</h1><p>{TEXT_BLOCKS[0]}</article>{notes}"
        ).main_text()
        == f"Title\n{TEXT_BLOCKS[0]}"
    )


def test_normalizes_markup_character_references_and_whitespace():
    source = "<article><p> a<b>b</b>\n <a href=x>c</a>&nbsp;&lt;&#233;&amp;lt;<br>d<br> <br>e<p><i>f<ul><li>g<li>h"
    assert ScoredPage(source).main_text() == "ab c <é&lt; d\ne\nf\ng\nh"


@pytest.mark.parametrize(
    "section", ["<![if !IE]>", "<![CDATA[x]]>", "<![unknown]>", "<![<>", "<![ ]>"]
)
def test_marked_sections_are_parsed_as_comments(section):
    assert (
        ScoredPage(f"<article><p>before {section}after</p></article>").main_text()
        == "before after"
    )


def test_decodes_very_long_numeric_character_references():
    source = f"<p>&#{'0' * 5000}65; &#{'9' * 5000};"
    assert ScoredPage(source).main_text() == "A \N{REPLACEMENT CHARACTER}"


@given(
    st.lists(
        st.sampled_from(
            "<|</|>|/>|p|a href|div|li|td|h1|main|input|button|svg|body|![|&#| ".split(
                "|"
            )
        )
    )
)
def test_arbitrary_markup_parses_without_blank_lines(fragments):
    assert "\n\n" not in ScoredPage("".join(fragments)).main_text()


def test_job_returns_exact_article_text(spark):
    expected = Counter()
    for page_id, url, source in load_sample_table("pages", "sf0.01").itertuples(
        index=False
    ):
        parts = re.split(
            "<[^>]*>", source.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected[page_id, url, text, len(text)] += 1
    assert to_multiset(page_texts(spark, get_sample_dir("sf0.01"))) == expected


def test_edge_case_rows(spark):
    expected = [
        (None, ""),
        ("", ""),
        (f"{LINK_LIST_HTML}<footer>{OTHER}</footer>", ""),
        *[("plain  text", "plain text")] * 2,
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>line</p>" * 30_000, "\n".join(["line"] * 30_000)),
        (
            f"<article>{'<p>one' * 9}</article><article>{'<p>two' * 9}</article>",
            "\n".join(["one"] * 9),
        ),
    ]
    pages_df = frame(spark, [row[:1] for row in expected], "html STRING").withColumn(
        "text", F.lit(1)
    )
    assert to_multiset(extract_main_text(pages_df)) == Counter(expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []
