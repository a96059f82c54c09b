"""Test the minimum cut against brute force, and main text extraction on synthetic pages."""

import random
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest

from placewise.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from placewise.llm.min_cut import solve_min_cut
from tests.llm.corpus import collect_multiset, fetch, make_df, generate_text

LINES = [
    "A title",
    generate_text(1, 60) + ".",
    "Yes.",
    generate_text(2, 45) + ".",
    "the end",
]
BODY = f"<h1>{LINES[0]}</h1>" + "".join(f"<p>{line}</p>" for line in LINES[1:])
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_text(3, 6).split()
)
NOISE = generate_text(4, 15) + "."
RANT = f"<p>{generate_text(5, 400)}.</p>"
LAYOUTS = {
    "landmarks": f"<header>{NOISE}</header><nav><ul>{LINKS}</ul></nav><article>{BODY}</article><aside>{RANT}</aside>",
    "class names": (
        f"<div id=topNav>{NOISE}</div><div class='post has-comments'>{BODY}</div><div class=comments>{RANT}</div>"
    ),
    "no names": f"<div><ul>{LINKS}</ul></div><div><p>{NOISE}</p></div><div>{BODY}</div><div><p>© {NOISE}</p></div>",
    "a table": f"<table><tr><td>{LINKS}<td>{BODY}<td><p>{NOISE}</table>",
    "inserts": f"<main>{BODY.replace('<p>Yes', f'<div class=ad>{NOISE}</div><form>{NOISE}</form><p>Yes')}</main>",
    "wrappers": f"<form><div class=sidebar-layout><div>{BODY}</div><div class=sidebar>{NOISE}</div></div></form>",
    "comments": f"<article>{BODY}<section id=comments><article class=content>{RANT}</article></section></article>",
    "unnamed comments": f"<main><article>{BODY}</article><div><div><p>{LINES[1]}</p></div></div></main>",
    "title outside": f"<main>{BODY.replace('</h1>', '</h1><article><div class=entry-content>')}</div></article></main>",
    "own header": f"<article><header>{BODY.replace('</h1>', '</h1><p>By someone</p></header>')}</article>",
    "unclosed": f"<article>{BODY.replace('</p>', '<br>').replace('<p>', '<P><b>')}</article><footer>{NOISE}",
    "unseen": (
        f"<title>{NOISE}</title><script>var a = '</p><p>{NOISE}';</script><style>p > a {{}}</style><!-- <p>{NOISE} -->"
        f"<div>{BODY}<p hidden>{NOISE}<p style='display: none'>{NOISE}</p><svg><text>{NOISE}</text></svg></div>"
    ),
}


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_finds_minimum_cost_labelling(seed):
    rng = random.Random(seed)
    node_scores = [rng.randint(-6, 6) for _ in range(8)]
    edges = [
        (u, v, rng.randint(1, 4))
        for u, v in combinations(range(8), 2)
        if rng.random() < 0.35
    ]

    def cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        ), sum(labels)

    assert cost(solve_min_cut(node_scores, edges)) == min(
        map(cost, product([False, True], repeat=8))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == LINES


def test_ambiguous_block_takes_label_of_adjacent_blocks():
    ambiguous_block = "<p>see also <a href=/x>this page</a></p>"
    assert "see also this page" in extract_page_text(
        f"<div><p>{LINES[1]}</p>{ambiguous_block}<p>{LINES[3]}</p></div>"
    )
    assert extract_page_text(f"<div>{ambiguous_block}</div>") == ""


def test_keeps_single_word_but_drops_standalone_separator():
    assert [
        extract_page_text(html) for html in ("<p>Hello</p>", "hello", "<p>* * *</p>")
    ] == ["Hello", "hello", ""]
    assert (
        extract_page_text(f"<p>{LINES[1]}<p>* * *<p>{LINES[3]}").split("\n")[1]
        == "* * *"
    )


def test_decodes_html_entities_and_normalizes_whitespace():
    html = f"<article><p title='a > b'> A &amp;amp; b&nbsp;&lt;c&gt;\n\t<i>d</i>e &#x1F600; 1 < 2 &#{'9' * 5000};</p>"
    assert extract_page_text(html) == "A &amp; b <c> de 😀 1 < 2 �"


def test_handles_long_deeply_nested_and_malformed_html():
    assert extract_page_text("<article>" + f"<p>{NOISE}" * 20_000) == "\n".join(
        [NOISE] * 20_000
    )
    assert (
        extract_page_text("<div><span>" * 20_000 + LINES[1] + "</b>" * 20_000)
        == LINES[1]
    )
    assert (
        extract_page_text("<a b='" * 20_000)
        == extract_page_text("<!--" * 20_000)
        == extract_page_text(f"<nav>{NOISE}</nav>")
        == ""
    )


def test_fitted_classifier_handles_all_layouts_and_edge_cases(spark):
    rows = [
        (index, f"http://example.com/{index}", html)
        for index, html in enumerate(LAYOUTS.values())
    ]
    rows += [
        rows[0],
        (None, None, rows[1][2]),
        (0, "", None),
        (100, None, ""),
        (101, None, "<"),
    ]
    weights = fit_block_classifier(make_pages_df(spark, rows))
    expected = Counter(
        (page_id, url, "\n".join(LINES) if len(html or "") > 1 else "")
        for page_id, url, html in rows
    )
    assert weights != PRIOR_WEIGHTS
    assert (
        collect_multiset(extract_main_text(make_pages_df(spark, rows), weights))
        == expected
    )


def test_empty_input(spark):
    assert fit_block_classifier(make_pages_df(spark, [])) == PRIOR_WEIGHTS
    assert fetch(extract_main_text(make_pages_df(spark, []))) == []
