"""Tests for main text extraction, using synthetic sites and deliberately malformed HTML."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spreadloom.llm import queries
from spreadloom.llm.corpus import read_corpus_table
from spreadloom.llm.markup import parse_page
from spreadloom.llm.wrappers import (
    Node,
    extract_main_text,
    extract_articles,
    match_trees,
)
from tests.llm.support import make_documents, random_text
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <h1> <nav> <b> </b> <li> <td> <svg> <! &# x".split()
)
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>{body}"
    "<div class='ad'>{advert}</div><section id='comments'>{comments}</section></article></main>"
    "<footer>{legal}</footer>",
    "meaningless classes": "<div class='qa'>{menu}</div><div class='qb'>{advert}</div><div class='qc'><h1>{title}</h1>"
    "<div class='qd'>{body}<div class='qe'>Please subscribe!</div><ul>{teasers}</ul></div>"
    "<div class='qf'>{comments}</div></div><div class='qg'><p>{legal}</p></div>",
    "bare divs": "<div>{menu}</div>{optional}<div><p>{legal}</p></div>"
    "<div><h1>{title}</h1>{body}<p>Please subscribe!</p></div><div>{comments}</div>",
    "rotating notice": "<div class='has-comments'><div class='entry-header'><h1>{title}</h1></div>{body}"
    "<div class='qx'>{notice}</div></div><footer>{legal}</footer>",
    "table": "<table><tr><td>{menu}<p>{legal}<td><h1>{title}</h1>{body}<td>{advert}</table>",
    "wrapped": "<form><div class='page sidebar-left'><div><h1>{title}</h1>{body}</div>"
    "<div class='sidebar'>{advert}</div></div></form>",
    "a div per paragraph": "<div>{menu}</div><div><h1>{title}</h1>{boxed_body}<div>{advert}</div><div>{comments}</div>"
    "</div><div><p>{advert}</p></div>",
    "a div per block": "<div><div><p>{advert}</p></div><div><h1>{title}</h1></div>{boxed_body}</div>",
    "lesser headline": "<div><h1>Site</h1></div><div class='qa'><h2>{title}</h2><div class='qb'>{body}</div></div>",
    "site name beside the article": "<div><h1>Site</h1><div><h2>{title}</h2>{body}</div><div><p>{advert}</div></div>",
    "announced comments": "<article><header><h2>{title}</h2></header>{body}"
    "<section class='qa'><h3>Comments (9)</h3>{comments}</section></article>",
}


def make_site(layout: str, n_pages: int) -> tuple[list[str], list[str]]:
    """Return HTML pages and their expected articles. Legal boilerplate and comments are each longer than an article."""
    pages, articles = [], []
    for page_no in range(n_pages):
        title, *paragraphs = [
            random_text(5 if i == 0 else 25, 100 * page_no + i)
            for i in range(3 + page_no % 3)
        ]
        parts = {
            "title": title,
            "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            "boxed_body": "".join(
                f"<div><p>{paragraph}</p></div>" for paragraph in paragraphs
            ),
            "menu": "<ul><li><a href='/'>Home</a><li><a href='/about'>About</a></ul>",
            "optional": "<div><span>Sale today</span></div>" * (page_no % 2),
            "advert": random_text(12, -page_no - 1),
            "notice": random_text(12, -50 - page_no % 3),
            "legal": random_text(150, -99),
            "teasers": "".join(
                f"<li><a href='/{i}'>{random_text(6, 100 * page_no + 50 + i)}</a>"
                for i in range(4)
            ),
            "comments": "".join(
                f"<div class='zz'><p>{random_text(20, 100 * page_no + 70 + i)}</p></div>"
                for i in range(9)
            ),
        }
        pages.append(
            f"<html><head><title>{title}</title></head><body>{LAYOUTS[layout].format(**parts)}"
        )
        articles.append("\n".join([title, *paragraphs]))
    return pages, articles


def extract_main_texts(*pages: str) -> list[str]:
    return extract_articles([parse_page(page) for page in pages])


def test_tree_matching_preserves_order_and_ancestry():
    def make_tree(label: str, *children: Node) -> Node:
        return Node(label, list(children))

    left = make_tree(
        "r",
        make_tree("a", make_tree("x")),
        make_tree("b", make_tree("x"), make_tree("y")),
        make_tree("c"),
    )
    right = make_tree(
        "r",
        make_tree("b", make_tree("x"), make_tree("y")),
        make_tree("a", make_tree("x")),
        make_tree("d", make_tree("c")),
    )
    assert match_trees(left, right) == (4, ((1, 0, ((0, 0, ()), (1, 1, ()))),))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_separates_article_from_boilerplate_and_dynamic_content(layout):
    pages, articles = make_site(layout, 8)
    assert extract_main_texts(*pages) == articles


@pytest.mark.parametrize(
    "part", ["<ul><li>{}</ul>", "<section><p>{}</section>", "<table><tr><td>{}</table>"]
)
def test_extracts_full_article_not_just_longest_block(part):
    long_text = random_text(200, 1)
    page = (
        f"<div>notice</div><div><p>first</p>{part.format(long_text)}<p>last</p></div>"
    )
    assert extract_main_texts(page) == [f"first\n{long_text}\nlast"]


def test_preserves_article_section_about_comments():
    page = "<article><p>Syntax.</p><section><h2>Comments</h2><p>They start with a hash.</p></section></article>"
    assert extract_main_texts(page) == ["Syntax.\nComments\nThey start with a hash."]


def test_extracts_full_article_split_by_advert():
    first = random_text(80, 1)
    second = random_text(20, 2)
    page = f"<main><h1>Title</h1><div><p>{first}</div><div class='ad'>Buy</div><div><h2>More</h2><p>{second}</div>"
    assert extract_main_texts(page) == [f"Title\n{first}\nMore\n{second}"]


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    pages, articles = make_site("bare divs", 8)
    assert (
        extract_main_texts(*pages)[0] == articles[0] != extract_main_texts(pages[0])[0]
    )


def test_article_in_duplicate_pages_is_not_treated_as_boilerplate():
    [page], [article] = make_site("semantic", 1)
    assert (
        extract_main_texts(*[page.replace("Site", f"Visitor {i}") for i in range(20)])
        == [article] * 20
    )


def test_preserves_unchanged_blocks_in_near_duplicate_pages():
    [page], [article] = make_site("semantic", 1)
    word = article.split()[20]
    edits = [f"edit{i}" for i in range(20)]
    assert extract_main_texts(*[page.replace(word, edit) for edit in edits]) == [
        article.replace(word, edit) for edit in edits
    ]


@pytest.mark.parametrize(
    "markup", ["<p class='lead'>{}</p><p>{}</p>", "<p>{}</p><div>{}</div>"]
)
def test_preserves_lead_and_body_in_duplicates_with_different_comments(markup):
    pages, articles = [], []
    for page_no in range(63):
        article_id = page_no if page_no % 3 else 0
        title, *body = (
            random_text(5, 10 * article_id),
            random_text(30, 10 * article_id + 1),
            random_text(150, 10 * article_id + 2),
        )
        comments = f"<div class='qa'><p>{random_text(70, -page_no - 1)}</p></div>"
        pages.append(
            f"<article><h1>{title}</h1>{markup.format(*body)}</article>{comments}"
        )
        articles.append("\n".join([title, *body]))
    assert extract_main_texts(*pages) == articles


def test_preserves_unique_text_in_rotating_notice_container():
    pages, articles = make_site("rotating notice", 12)
    unique_text = random_text(12, -77)
    pages[0] = pages[0].replace(random_text(12, -50), unique_text)
    assert extract_main_texts(*pages) == [
        f"{articles[0]}\n{unique_text}",
        *articles[1:],
    ]


def test_extracts_short_article_despite_long_boilerplate():
    pages, articles = make_site("table", 8)
    assert (
        extract_main_texts(
            *[f"{page}<div><p>{random_text(3000, 1)}</p></div>" for page in pages]
        )
        == articles
    )


def test_page_without_article_returns_empty_text():
    pages, articles = make_site("meaningless classes", 8)
    page_without_article = re.sub(
        "<h1>.*?<div class='qe'>", "<div class='qd'><div class='qe'>", pages[0]
    )
    assert extract_main_texts(*pages, page_without_article) == [*articles, ""]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a \n\t b&nbsp;&amp;&#x41;&eacute; <b>c</b>d<br>e<p>&lt;p&gt;",
            "a b &Aé cd\ne\n<p>",
        ),
        (
            "<p>a<script>'</p>x'</script><!-- x --> b<style>x</style><span hidden>x</span><button>x</button>",
            "a b",
        ),
        (
            "<p>a</p>b<ul><li>c<li>d</ul><table><tr><td>e<td>f</table>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<p>see <a href=x>this</a> too</p><form>x</form><p>same<p>same</i></div>",
            "see this too\nsame\nsame",
        ),
        ("<p>a<![if x]> b <![? c]>", "a b"),
        ("<div>" * 5000 + "deep<script>x</script>", "deep"),
    ],
    ids=[
        "references",
        "unshown",
        "blocks",
        "links and repeats",
        "marked sections",
        "depth",
    ],
)
def test_decodes_blocks_and_preserves_order(markup, text):
    assert extract_main_texts(f"<nav>menu</nav><article>{markup}</article>") == [text]


@pytest.mark.parametrize(
    ("rest", "text"),
    [
        ("<a " * 50_000, "a"),
        ("<!--" * 50_000, "a"),
        (" < 3 &amp", "a < 3 &"),
        (f"&#{'9' * 5000};", "a\ufffd"),
    ],
    ids=["tag", "comment", "text", "number"],
)
def test_parses_unterminated_markup_in_single_pass(rest, text):
    assert extract_main_texts(f"<p>a{rest}") == [text]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)), max_size=4))
def test_parses_arbitrary_markup(page_fragments):
    assert len(extract_main_texts(*map("".join, page_fragments))) == len(page_fragments)


def test_splits_large_host_and_returns_one_row_per_edge_case_page(spark):
    pages, articles = make_site("meaningless classes", 90)
    rows = [
        (i, f"HTTPS://Big.example.org:80/{i}", page, articles[i])
        for i, page in enumerate(pages)
    ]
    paragraphs = [random_text(40, seed) for seed in range(5000)]
    rows += [
        (
            100,
            "http://a.example.org",
            "".join(f"<p>{text}<h2>{i}</h2>" for i, text in enumerate(paragraphs)),
            None,
        ),
        (101, "http://a.example.org", None, ""),
        (102, None, "", ""),
        (None, "not a url", "plain text", "plain text"),
        *[(103, None, "<p>twice</p>", "twice")] * 2,
    ]
    long_article = "\n".join(f"{text}\n{i}" for i, text in enumerate(paragraphs))
    result = extract_main_text(
        make_documents(spark, [row[:3] for row in rows], PAGES_SCHEMA), cohort_size=30
    )
    assert_same_rows(
        result,
        [
            (page_id, url, long_article if text is None else text)
            for page_id, url, _, text in rows
        ],
    )
    assert extract_main_text(make_documents(spark, [], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize("cohort_size", [1, 16])
def test_removes_boilerplate_from_rare_layout_on_large_host_for_any_cohort_size(
    spark, cohort_size
):
    common_pairs = list(zip(*make_site("meaningless classes", 200)))
    rare_pairs = list(zip(*make_site("bare divs", 208)))[200:]
    rows = [
        (i, f"http://big.example.org/{i}", *pair)
        for i, pair in enumerate(common_pairs + rare_pairs)
    ]
    rows += [
        (i, f"http://copies.example.org/{i}", *next(zip(*make_site("semantic", 1))))
        for i in range(40)
    ] * 2
    result = extract_main_text(
        make_documents(spark, [row[:3] for row in rows], PAGES_SCHEMA), cohort_size
    )
    assert_same_rows(result, [(page_id, url, text) for page_id, url, _, text in rows])


def test_removes_boilerplate_from_pages_too_large_to_align_together(spark):
    pages, articles = make_site("bare divs", 7)
    legal_html = f"<div><p>{random_text(100, -7) * 4500}</p></div>"
    rows = [
        (i, "http://long.example.org", page + legal_html)
        for i, page in enumerate(pages)
    ]
    result = extract_main_text(make_documents(spark, rows, PAGES_SCHEMA))
    assert_same_rows(
        result.selectExpr("page_id", "left(text, 2000)"), list(enumerate(articles))
    )


def test_sample_page_text_matches_article_elements(spark, sample_dir):
    expected = []
    for page_id, url, page in read_corpus_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1|br?)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_text(spark, sample_dir), expected)
