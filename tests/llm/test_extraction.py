"""Tests that articles are extracted in full, without boilerplate, across site layouts. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import queries
from tallyworks.llm.extraction import wrapper
from tallyworks.llm.extraction.content import extract_articles
from tallyworks.llm.extraction.dom import parse_page
from tallyworks.llm.extraction.pages import extract_main_text
from tallyworks.llm.extraction.wrapper import max_weight_alignment
from tallyworks.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import TextGenerator, sort_rows, with_conflicting_columns
from tests.support import frame, to_sorted_rows

# `{other}` and `{long}` are placeholders for text that varies by page but is not part of the article.
PAGE_TEMPLATES = {
    "semantic": (
        "<header><h1>Daily News</h1><nav>{links}</nav></header><div class='cookieNotice'>{other}</div><main><article>"
        "<header><h1>{headline}</h1></header>{article}<div class='ad-slot'>{other}</div><footer>{other}</footer>"
        "</article><section id='comments'><article><p>{long}</p></article></section></main><aside>{other}</aside>"
    ),
    "unnamed": (
        "<div>Welcome to the best site there is</div><div>{links}</div><div><div><h1>{headline}</h1>{article}"
        "<div>Tell your friends about this story</div><div>{links}</div></div><div>{other}</div></div>"
        "<div>All rights reserved</div>"
    ),
    "opaque": (
        "<div class='q1'>{links}</div>{optional}<div class='q2'><div class='q3'><h2>{headline}</h2>{article}"
        "<p>Printed on recycled electrons</p></div><div class='q4'><h3>Elsewhere</h3><p>{other}</p></div></div>"
    ),
    "table": (
        "<form><table><tr><td colspan=2>Daily News<tr><td>{links}<td><h1>{headline}</h1>{article}"
        "<tr><td>Visitors today<td>{other}</table></form>"
    ),
    "misnamed": (
        "<div class='page has-sidebar'><div class='sidebar-layout'><div class='post tag-social'><h1>{headline}</h1>"
        "<div class='text'>{article}</div></div><div class='sidebar'>{other}</div></div></div>"
    ),
    "discussed": (
        "<div><div><h1>{headline}</h1>{article}</div><div><h3>What readers say</h3>"
        "<div><b>{other}</b><p>{long}</p></div><div><b>{other}</b><p>{long}</p></div></div></div>"
    ),
    "headline apart": (
        "<div><h1>Daily News</h1></div><div><div><p>{other}</p></div><div><div><h1>{headline}</h1></div>"
        "<div class='k'>{article}</div><div class='m'><p>{long}</p></div></div></div>"
    ),
    "boxes within": (
        "<div><h1>{headline}</h1>{article}<div><h3>Further reading</h3><p>{other}</p></div>"
        "<div><div><p>{long}</p></div></div></div>"
    ),
    "no paragraphs": "<div>{links}</div><div class='k'><div>{headline}</div>{divs}</div><div class='m'>{other}</div>",
    "line breaks": "<table><tr><td>{links}<td><b>{headline}</b><br>{lines}</table><div>{other}</div>",
    "sections": "<div><header><h1>{headline}</h1></header>{sections}</div><div><p>{other}</p></div>",
}


def make_site_pages(design: str, num_pages: int) -> list[tuple[str, str]]:
    """Generate (HTML, expected text) pairs for one site layout."""
    generator, pages = TextGenerator(design), []
    for _ in range(num_pages):
        headline, paragraphs = generator.prose(5), [
            generator.prose(40) for _ in range(generator.randint(1, 7))
        ]
        body = PAGE_TEMPLATES[design].format(
            headline=headline,
            article="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            divs="".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
            sections="".join(
                f"<section><p>{paragraph}</p></section>" for paragraph in paragraphs
            ),
            lines="<br>".join(paragraphs),
            links="".join(f"<a href='/'>{generator.word()}</a> " for _ in range(6)),
            other=generator.prose(8),
            long=generator.prose(300),
            optional=generator.choice(("", "<div class='q9'>Back soon</div>")),
        )
        pages.append(
            (
                f"<html><head><title>{headline}</title><body>{body}",
                "\n".join([headline, *paragraphs]),
            )
        )
    return pages


def make_long_page(design: str, num_blocks: int) -> tuple[str, str]:
    """Generate the HTML and expected text of a page whose article alternates headings and paragraphs."""
    generator = TextGenerator(num_blocks)
    headline = generator.prose(5)
    texts = [generator.prose(12) for _ in range(num_blocks)]
    article = "".join(
        f"<h2>{heading}</h2><p>{text}</p>"
        for heading, text in zip(texts[::2], texts[1::2])
    )
    links = "<a href='/'>Home</a>"
    short_noise = generator.prose(8)
    long_noise = generator.prose(300)
    body = PAGE_TEMPLATES[design].format(
        headline=headline,
        article=article,
        links=links,
        other=short_noise,
        long=long_noise,
        optional="",
    )
    return f"<html><head><title>{headline}</title><body>{body}", "\n".join(
        [headline, *texts]
    )


def extract_texts(*sources: str) -> list[str]:
    return extract_articles([parse_page(source) for source in sources])


@pytest.mark.parametrize("design", PAGE_TEMPLATES)
def test_extracts_articles_from_each_layout(design):
    sources, articles = zip(*make_site_pages(design, 12))
    assert extract_texts(*sources) == list(articles)


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    (first_page, article), (second_page, _) = make_site_pages("unnamed", 2)
    assert extract_texts(first_page) == [
        f"{article}\nTell your friends about this story"
    ]
    assert extract_texts(first_page, second_page)[0] == article


def test_duplicate_articles_are_not_treated_as_boilerplate():
    pages = make_site_pages("unnamed", 3)
    sources, articles = zip(*pages, *[pages[0]] * 30)
    assert extract_texts(*sources) == list(articles)


@pytest.mark.parametrize("place", [0, 4, 12])
@pytest.mark.parametrize("lengths", [[64], [100], [70, 1000, 300, 1000]], ids=str)
@pytest.mark.parametrize("design", ["unnamed", "opaque"])
def test_removes_trailing_boilerplate_with_mixed_article_lengths(
    design, lengths, place
):
    pages = make_site_pages(design, 12)
    pages[place:place] = [make_long_page(design, num_blocks) for num_blocks in lengths]
    sources, articles = zip(*pages)
    assert extract_texts(*sources) == list(articles)


@pytest.mark.parametrize("design", ["unnamed", "discussed", "boxes within"])
def test_shape_based_and_pairwise_scoring_assign_same_slots(monkeypatch, design):
    pages = [
        make_long_page(design, 80),
        *make_site_pages(design, 5),
        make_long_page(design, 120),
        make_long_page(design, 80),
    ]

    def compute_slot_ids(pair_threshold: int) -> list[int]:
        monkeypatch.setattr(wrapper, "FEW_PAIRS", pair_threshold)
        slots = wrapper.SiteTemplate([parse_page(source) for source, _ in pages]).slots
        slot_ids = {}
        return [slot_ids.setdefault(slot, len(slot_ids)) for slot in slots.values()]

    assert compute_slot_ids(0) == compute_slot_ids(10**9)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p> a&amp;b &lt;p&gt;\n\t&#233;&#x4e0a; </p><p> </p>", "a&b <p> é上"),
        ("<p><b>un</b>clo<i>sed<br><p>next<br>line", "unclosed\nnext\nline"),
        (
            "<script>'</p>x'</script><style>p{}</style><!-- c --><p>a<span hidden>b</span><![if x]>c",
            "ac",
        ),
        (
            "<h1>t</h1><ul><li>one<li>two</ul><p>see <a href='/'>this long link</a>",
            "t\none\ntwo\nsee this long link",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p hidden>a<p>b<ul><li hidden>c<li>d", "b\nd"),
        ("plain text", "plain text"),
    ],
    ids=["references", "unclosed", "unread", "lists", "deep", "hidden", "plain"],
)
def test_handles_markup_edge_cases(source, text):
    assert extract_texts(source) == [text]


TAG_SOUP_TOKENS = "<p> </p> <div> </div> <td> <tr> <li> <h1> <h2> </h1> <svg> <article> <nav> <br> <! <![ < & x y".split()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([*TAG_SOUP_TOKENS, "<p hidden>"]), max_size=25).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_malformed_html_yields_nonempty_trimmed_blocks(sources):
    for text in filter(None, extract_texts(*sources)):
        assert all(block and block == block.strip() for block in text.split("\n"))


def test_alignment_preserves_order():
    assert max_weight_alignment([[0, 5, 0], [4, 0, 0], [0, 2, 3]]) == (
        8,
        [(0, 1), (2, 2)],
    )


def test_handles_host_skew_and_edge_case_rows(either_session):
    long_text = "word " * 400_000
    pages = [
        ("https://Big.example/a", *page) for page in make_site_pages("unnamed", 90)
    ]
    pages += [
        ("http://user@small.example:80/", *page)
        for page in make_site_pages("semantic", 2)
    ]
    pages += [
        (None, "<p>no url", "no url"),
        ("junk", f"<p>{long_text}", long_text.strip()),
        ("http://big.example", None, ""),
    ]
    rows = [
        *((page_id, *page) for page_id, page in enumerate(pages)),
        *[(None, "//x", "<p>same", "same")] * 50,
    ]
    pages_df = with_conflicting_columns(
        frame(either_session, [row[:3] for row in rows], SCHEMAS["pages"])
    )
    expected = sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert to_sorted_rows(extract_main_text(pages_df, cohort_pages=16)) == expected


def test_handles_empty_input(spark):
    assert extract_main_text(frame(spark, [], SCHEMAS["pages"])).collect() == []


def test_query_returns_article_element_text(spark, large_tables):
    expected = {}
    for page_id, _, source in read_table(spark, large_tables, "pages").collect():
        blocks = re.split(
            r"</?(?:h1|p|b|br)>",
            re.search("<article>(.*)</article>", source, re.DOTALL)[1],
        )
        expected[page_id] = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
    assert (
        dict(
            to_sorted_rows(
                queries.page_texts(spark, large_tables).select("page_id", "text")
            )
        )
        == expected
    )
