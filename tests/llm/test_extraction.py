"""Tests for the min-cut solver against brute force, and for text extraction on synthetic pages."""

from __future__ import annotations

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgebook.llm import jobs
from pledgebook.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_page_text,
    extract_main_text,
    train_block_classifier,
)
from pledgebook.llm.html_blocks import split_blocks
from pledgebook.llm.min_cut import solve_min_cut
from pledgebook.llm.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_dataframe, generate_prose

PAGES_SCHEMA = "page_id bigint, html string"
FIRST = generate_prose(1, 60)
SECOND = generate_prose(2, 45)
OTHER = generate_prose(3, 50)
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
BODY_HTML = (
    f"<p>{FIRST}<p>Yes.<h2 id=comments>On comments</h2><ul><li>One<li>Two</ul>"
    f'<p>{SECOND} See <a href="/x">this</a>.</p><p>All rights reserved.</p>'
)
ARTICLE_HTML = f"<h1>Title</h1>{BODY_HTML}"
EXPECTED_TEXT = f"Title\n{FIRST}\nYes.\nOn comments\nOne\nTwo\n{SECOND} See this.\nAll rights reserved."
COMMENTS_HTML = f"<div><b>Reader</b><p>{OTHER}</p></div>" * 5

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments>{f'<article><p>{OTHER}</p></article>' * 9}</section></main>"
    f"<aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>",
    "named": f'<body class="has-sidebar"><div id=header>Site</div><div class=cookie-notice>{OTHER}'
    f'</div><div class="with-sidebar"><div class="post">{ARTICLE_HTML}</div><div class=sidebar><p>{OTHER}'
    f"</div></div><div class=comments>{COMMENTS_HTML}</div><div id=footer>© Site</div>",
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3><p>{OTHER}</p>{LINKS_HTML}"
    f"</div></div><div>{COMMENTS_HTML}</div><div>© Site. We use cookies.</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{OTHER}<tr><td>© Site</table>",
    "interrupted": f"<article><header><h1>Title</h1><div class=byline>By someone</div></header>"
    f"<div class=ad>{OTHER}</div><div>{BODY_HTML}</div><form><label>{OTHER}</label></form>{LINKS_HTML}"
    f"<footer>Filed under things.</footer></article><p>{OTHER}</p>",
    "camel case": f"<DIV CLASS=postBody>{ARTICLE_HTML}<div id=readerComments>{COMMENTS_HTML}</div>"
    f"<p class=cookieBanner>{OTHER}</DIV>",
    "in a form": f"<form><div class=menu>{LINKS_HTML}</div><article>{ARTICLE_HTML}</article></form>",
    "headline apart": f"<div>{LINKS_HTML}</div><div><h1>Title</h1></div><div><div>{BODY_HTML}</div></div>",
    "beside teasers": f"<div>{ARTICLE_HTML}</div><div><article><p>Read on.</p></article></div>",
}


@st.composite
def graphs(draw):
    gains = draw(st.lists(st.integers(-9, 9), min_size=2, max_size=7))
    endpoints = st.lists(
        st.integers(0, len(gains) - 1), min_size=2, max_size=2, unique=True
    )
    edges = draw(st.lists(st.tuples(endpoints, st.integers(0, 7)), max_size=14))
    return gains, [(*pair, weight) for pair, weight in edges]


@settings(deadline=None, max_examples=300)
@given(graphs())
def test_min_cut_returns_optimal_labelling_with_fewest_positives(graph):
    gains, edges = graph

    def score_labelling(labels):
        cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return sum(
            gain * label for gain, label in zip(gains, labels)
        ) - cut_weight, -sum(labels)

    best_labels = max(product([False, True], repeat=len(gains)), key=score_labelling)
    assert solve_min_cut(gains, edges) == list(best_labels)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a <B>b</B>c\n\t d&nbsp;&amp;lt; &#233;&#x1F642;</P>", ["a bc d &lt; é🙂"]),
        ("<p>a<br>b<br> <br>c</p>d", ["a b", "c", "d"]),
        ('<script>x = "</p><p>no"</script><style>p{}</style>a<!-- <p>no -->b', ["ab"]),
        (
            '<p title="1 > 0">1 < 2</i></div>next<p>open <a href="',
            ["1 < 2", "next", "open"],
        ),
        (
            '<p hidden>no<p style="display: none">no<p>a<svg><text>no</text></svg><svg/>b',
            ["ab"],
        ),
        ("<title>no</title><b><p>a</b>b</p><script>never closed", ["ab"]),
        ("<p>a <button><div>no<br><br></div></button> b</p>c", ["a b", "c"]),
        ("<ul><li>a <template><li>no<li>no</template> b<li>c</ul>", ["a b", "c"]),
        ("<p>a <svg><foreignObject><p>no</p></foreignObject></svg> b", ["a b"]),
        ("<div>a<button><p>never closed</div><p>b<label>no<p>c", ["a", "b", "c"]),
        ('<html hidden><body style="visibility: hidden"><p>a<p hidden>no', ["a"]),
        ('<section hidden="until-found"><p>a</br>b</section>', ["a b"]),
    ],
)
def test_splits_html_into_clean_text_blocks(page, blocks):
    assert [block.text for block in split_blocks(page)[0]] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(re.findall("<[^>]*>|[^<]{1,9}", "".join(LAYOUTS.values())))
    )
)
def test_malformed_html_yields_subset_of_blocks(fragments):
    page = "".join(fragments)
    assert set(extract_page_text(page).splitlines()) <= {
        block.text for block in split_blocks(page)[0]
    }


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_smoothing_labels_ambiguous_block_from_neighbours():
    page = f'<div><p>{FIRST}</p><p><a href="/x">The source</a></p><p>{SECOND}</p></div>'
    assert extract_page_text(page) == f"{FIRST}\nThe source\n{SECOND}"
    assert extract_page_text(page, smoothing=0) == f"{FIRST}\n{SECOND}"


def test_parses_long_and_deeply_nested_pages_without_truncation():
    assert extract_page_text(f"<p>a&#{'9' * 9_000};b") == "a\ufffdb"
    assert extract_page_text("<article>" + "<p>Line." * 20_000).count("Line.") == 20_000
    assert extract_page_text("<div>" * 20_000 + FIRST) == FIRST


def test_trained_weights_handle_all_layouts_and_edge_cases(spark, with_clashes):
    rows = [*enumerate(LAYOUTS.values()), (0, LAYOUTS["semantic"])]
    no_content_rows = [(None, None), (20, ""), (21, f"<nav>{LINKS_HTML}</nav>")]
    pages_df = with_clashes(make_dataframe(spark, rows + no_content_rows, PAGES_SCHEMA))
    weights = train_block_classifier(pages_df)
    assert weights != PRIOR_WEIGHTS
    expected = [(n, EXPECTED_TEXT) for n, _ in rows] + [
        (n, "") for n, _ in no_content_rows
    ]
    assert_same_rows(
        pages_df.select("page_id", extract_main_text("html", weights)), expected
    )


def test_empty_training_set_returns_prior_weights(spark):
    assert (
        train_block_classifier(make_dataframe(spark, [], PAGES_SCHEMA)) == PRIOR_WEIGHTS
    )


def test_job_extracts_article_element_from_every_page(spark, data_dir):
    expected = []
    for page_id, url, page in read_table(spark, data_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.page_texts(spark, data_dir), expected)


@pytest.mark.parametrize(
    "layout",
    [
        '{menu}<article class="post category-social tag-menu">{story}</article>',
        '{menu}<div class="with-sidebar"><div>{story}</div><div class="sidebar">More</div></div>',
        '<form id="page">{menu}<div class="content">{story}</div></form>',
        '{menu}<article>{story}<ins class="adsbygoogle">Buy shoes.</ins></article>',
        '{menu}<article>{story}<div aria-label="Advertisement">Buy shoes.</div></article>',
        "{menu}<article>{story}<label>Your address</label><input></article>",
        "{menu}<div>{story}<div><h3>2 Comments</h3><p>I liked it.</p><p>So did I.</p></div></div>",
    ],
)
def test_removes_boilerplate_around_article_without_h1(layout):
    lines = [
        "Harbour plan",
        *["The committee met on Tuesday to discuss the plan in detail."] * 3,
    ]
    article_html = f"<h2>{lines[0]}</h2>" + "".join(
        f"<p>{line}</p>" for line in lines[1:]
    )
    page = layout.format(menu="<nav><a href=/>Home</a></nav>", story=article_html)
    assert extract_page_text(page) == "\n".join(lines)
