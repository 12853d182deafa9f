"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    create_df,
    get_physical_plan,
    generate_text,
    read_sample_rows,
)
from tracktally.llm.dom import parse
from tracktally.llm.main_text import extract_main_text, train_content_model
from tracktally.llm.page_examples import generate_synthetic_pages, build_training_pages
from tracktally.llm.queries import page_main_texts
from tracktally.llm.tree_crf import sum_product, group_nodes_by_depth

PAGES_SCHEMA = "page_id long, html string"
TITLE = generate_text(1, 6)
FIRST = generate_text(2, 60)
SECOND = generate_text(3, 45)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Ok.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"{TITLE}\n{FIRST}\nOk.\n{SECOND}"
LINKS = "".join(f'<li><a href="/{i}">{generate_text(i, 2)}</a>' for i in range(6))
COMMENTS = "".join(
    f"<article><b>ann</b><p>{generate_text(i, 50)}</p></article>"
    for i in range(10, 200)
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{ARTICLE_HTML}"
    f"</article><aside><p>{generate_text(4, 150)}</p></aside></main><footer>{generate_text(5, 20)}</footer>",
    "named": f'<div id="cookieBar"><p>{generate_text(4, 40)}</p></div><div class="post-body">{ARTICLE_HTML}</div>'
    f'<div class="sidebar"><div class="content"><p>{generate_text(5, 150)}</p></div></div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div>{generate_text(5, 12)}</div>",
    "many comments": f'<article>{ARTICLE_HTML}</article><section id="comments">{COMMENTS}</section>',
    "clutter inside": f'<article>{ARTICLE_HTML}<div class="ad">{generate_text(4, 30)}</div><form><p>{generate_text(5, 9)}'
    f'</p></form><div class="comments">{COMMENTS}</div></article>',
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>{generate_text(5, 8)}</table>",
    "in a form": f'<form><div class="sidebar-left"><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div></form>',
    "modifiers": f'<h1>{TITLE}</h1><div class="has-comments tag-social">{ARTICLE_HTML.split("</h1>")[1]}',
    "nothing else": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(build_training_pages(create_df(spark, [], PAGES_SCHEMA)))


def extract_text_blocks(page):
    return [node.text for node in parse(page) if node.text]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d<P>e", ["a bc d", "e"]),
        ("<div>a<p>b</p>c<hr>d</div>", ["a", "b", "c", "d"]),
        (
            "<p> &lt;b&gt; &amp;amp;\n\t&#x41;&nbsp;&bogus; 1 < 2</p>",
            ["<b> &amp; A &bogus; 1 < 2"],
        ),
        ('<script>x="</p><p>no"</SCRIPT ><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        ("""<p title="a > b" data-x='>'>a</p></div></b>b<svg/>c""", ["a", "bc"]),
        ('<p>a <span class="ad">buy <span>it</span>!</span> b</p>', ["buy it!", "a b"]),
        ("<p>a</p><script>never closed <p>b", ["a"]),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;</p>", ["\ufffdA"]),
    ],
    ids=range(8),
)
def test_parser_tolerates_malformed_html(page, blocks):
    assert extract_text_blocks(page) == blocks


def test_sum_product_matches_brute_force_enumeration():
    parents = np.array([-1, 0, 0, 1, 1, 3, -1, 6, -1])
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(9, 3))
    edge_scores = rng.normal(size=(3, 3))
    states = np.array(list(product(range(3), repeat=9)))
    children = np.flatnonzero(parents >= 0)
    parent_states = states[:, parents[children]]
    child_states = states[:, children]
    weights = np.exp(
        scores[np.arange(9), states].sum(1)
        + edge_scores[parent_states, child_states].sum(1)
    )
    probs = weights / weights.sum()
    expected_pair_counts = np.zeros((3, 3))
    np.add.at(expected_pair_counts, (parent_states, child_states), probs[:, None])

    marginals, pair_counts = sum_product(
        parents, group_nodes_by_depth(parents), scores, edge_scores
    )
    assert marginals == pytest.approx(np.tensordot(probs, np.eye(3)[states], 1))
    assert pair_counts == pytest.approx(expected_pair_counts)


def test_extraction_is_accurate_on_held_out_layouts(spark, model):
    held_out = generate_synthetic_pages(spark, 300, seed=7).withColumnRenamed(
        "text", "truth"
    )
    matched_chars = mismatched_chars = 0
    for page in extract_main_text(held_out, model).collect():
        actual = set(page.text.split("\n"))
        expected = set(page.truth.split("\n"))
        matched_chars += sum(map(len, actual & expected))
        mismatched_chars += sum(map(len, actual ^ expected))
    assert matched_chars / (matched_chars + mismatched_chars) > 0.98


def test_extracts_only_article_text_from_handwritten_layouts(spark, model):
    pages = create_df(spark, LAYOUTS.items(), "layout string, html string")
    actual = {
        page.layout: page.text for page in extract_main_text(pages, model).collect()
    }
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_edge_case_rows_and_column_name_collisions(spark, model):
    lines = [generate_text(i, 20) for i in range(20_000)]
    cases = [
        *[
            (None, ""),
            ("", ""),
            (f"<nav><ul>{LINKS}</ul></nav><footer>Bye</footer>", ""),
        ],
        *[(f"<article>{ARTICLE_HTML}</article>", ARTICLE_TEXT)] * 2,
        ("<div>" * 5000 + f"<article>{ARTICLE_HTML}</article>", ARTICLE_TEXT),
        ("<article><p>" + "<p>".join(lines), "\n".join(lines)),
    ]
    pages = create_df(spark, [(page, 7) for page, _ in cases], "html string, TEXT int")
    result = extract_main_text(pages, model)
    assert result.columns == ["html", "text", "confidence"]
    assert [page.text for page in result.collect()] == [text for _, text in cases]


def test_empty_input_returns_no_rows_and_untrained_model_extracts_nothing(spark, model):
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA), model).count() == 0
    untrained = train_content_model(create_df(spark, [], "html string, text string"))
    assert (
        extract_main_text(
            create_df(spark, [(1, ARTICLE_HTML)], PAGES_SCHEMA), untrained
        )
        .first()
        .text
        == ""
    )


def test_query_extracts_exact_article_text_from_sample_pages(spark, data_root):
    result = page_main_texts(spark, f"{data_root}/sf0.01")
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    actual = {page.page_id: page[1:4] for page in result.collect()}
    for page_id, url, page in read_sample_rows(
        data_root, "pages", "page_id", "url", "html"
    ):
        fragments = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", " ", fragment)).split())
            for fragment in fragments
        )
        text = "\n".join(filter(None, blocks))
        assert actual[page_id] == (url, text, len(text))
