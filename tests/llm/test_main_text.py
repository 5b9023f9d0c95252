"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm.main_text import (
    WEIGHTS,
    fit_weights,
    fit_weights_to_markup,
    main_text,
)
from curbflow.llm.min_cut import source_side
from tests.llm.texts import generate_prose

FIRST = generate_prose(1, 60)
SECOND = generate_prose(2, 48)
OTHER = generate_prose(3, 36)
NOTICE = "Get the first three months at half the price, and cancel at any time."
BODY = f"<h1>The title</h1><p>{FIRST}<p>Short.<h2>Part two</h2><ul><li>one<li>two</ul><p>{SECOND}</p>"
ARTICLE = "\n".join(["The title", FIRST, "Short.", "Part two", "one", "two", SECOND])
LINKS = "<ul>" + '<li><a href="/x">A link</a></li>' * 6 + "</ul>"

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1>{LINKS}</header><main><article>{BODY}</article><aside><p>{OTHER}</aside>"
    f"</main><footer><p>{OTHER}</footer>",
    "named parts": f'<div id="topNav">{LINKS}</div><div class="cookie-notice"><p>{OTHER}</div><div class=post>{BODY}'
    f"</div><div class='sidebar'><p>{OTHER}</div>",
    "no hints": f"<div>{LINKS}</div><div><div>{BODY}</div><div>Buy it now</div></div><div>© Someone{LINKS}</div>",
    "unmarked notices": f"<div><p>{NOTICE}</div><div><div>{BODY}</div></div><div><p>{NOTICE}</div>{LINKS}",
    "a table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>All rights reserved.</table>",
    "long comments": f"<article>{BODY}<section id=comments>"
    + f"<article><p>{OTHER}</article>" * 20,
    "clutter inside": "<article>"
    + BODY.replace(
        "<h2>",
        f"<div class=ad>{OTHER}</div><form><p>Sign up<button>Go</button></form><h2>",
    )
    + f"<p hidden>{OTHER}</p><footer>Filed under things</footer></article>",
    "misleading wrappers": f"<body class=has-sidebar><form><div class=with-ads>{BODY}</div><nav>{LINKS}</nav></form>",
    "sections": f"{LINKS}<div><section>{BODY.replace('<h2>', '</section><section><h2>')}</section></div>",
    "teasers": f"<div class=content>{BODY}</div><div>"
    + "<article><h3><a href=/x>More</a></h3><p>Read on.</article>" * 3,
}


@settings(deadline=None, database=None)
@given(st.data(), st.lists(st.integers(-9, 9), min_size=1, max_size=7))
def test_min_cut_finds_minimum_cost_labelling(data, terminals):
    node_strategy = st.integers(0, len(terminals) - 1)
    edges = data.draw(
        st.lists(
            st.tuples(node_strategy, node_strategy, st.integers(0, 9)), max_size=14
        )
    )

    def cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            max(-terminal if label else terminal, 0)
            for label, terminal in zip(labels, terminals)
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        ), sum(labels)

    assert cost(source_side(terminals, edges)) == min(
        map(cost, product((False, True), repeat=len(terminals)))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_smoothing_labels_ambiguous_block_from_its_neighbours():
    page = f"<div><p>{FIRST}<p><a href=x>See</a> this one<p>{SECOND}</div>"
    assert "See this" in main_text(page) and "See this" not in main_text(
        page, smoothness=0
    )


def test_fit_weights_learns_site_specific_content_from_labelled_pages(spark):
    page = f"<article>{BODY}{LINKS}</article><nav><a href=/>Home</a></nav>"
    text = ARTICLE + "\nA link" * 6
    pages_df = spark.createDataFrame(
        [(page, text)] * 20 + [(None, ""), (page, None)], "html string, text string"
    )
    assert main_text(page) != text and main_text(page, fit_weights(pages_df)) == text
    assert fit_weights(pages_df.limit(0)) == WEIGHTS


def test_detects_short_article_by_title_without_semantic_markup():
    assert (
        main_text(f"{LINKS}<div>{NOTICE}</div><div><h1>News</h1><p>None today.</div>")
        == "News\nNone today."
    )


def test_weights_fitted_to_semantic_markup_generalise_to_pages_without_it(spark):
    def make_page(seed: int, article: str, aside: str) -> str:
        return f"<div><{article}>{BODY}</{article}></div>{LINKS}<div><{aside}><p>{generate_prose(seed, 72)}</{aside}></div>"

    pages = [
        *(make_page(seed, "article", "aside") for seed in range(30)),
        make_page(30, "div", "div"),
        None,
        "",
    ]
    pages_df = spark.createDataFrame([(html,) for html in pages], "html string")
    weights = fit_weights_to_markup(pages_df)
    held_out = [make_page(seed, "div", "div") for seed in range(40, 50)]
    assert all(
        main_text(html) != ARTICLE and main_text(html, weights) == ARTICLE
        for html in held_out
    )
    assert fit_weights_to_markup(pages_df.union(pages_df).repartition(5)) == weights
    assert fit_weights_to_markup(pages_df, max_pages=8) not in (weights, WEIGHTS)
    assert (
        fit_weights_to_markup(pages_df.filter("html not like '%<article>%'")) == WEIGHTS
    )
    assert fit_weights_to_markup(pages_df.limit(0)) == WEIGHTS


def test_weights_do_not_overfit_to_single_template(spark, data_root):
    weights = fit_weights_to_markup(
        spark.read.parquet(str(data_root / "sf0.1" / "pages.parquet"))
    )
    assert {
        name: main_text(page, weights) for name, page in LAYOUTS.items()
    } == dict.fromkeys(LAYOUTS, ARTICLE)


def test_strips_markup_and_decodes_html_entities():
    page = """<title>No</title><script>x = "</p>"</script><ARTICLE><!-- <p>no --><p title="a>b">1 < 2 &amp;&#x20;
        <b>bo</b>ld&nbsp;&lt;i&gt;<br>next<style>p{}</style> line</i></div></article"""
    assert main_text(page) == "1 < 2 & bold <i>\nnext line"


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b>x",
        "</p>",
        "<a ",
        "<!--",
        '<a x="',
        "&#9",
        "9",
        "<p>Word.",
        "<script>",
    ],
)
def test_handles_very_long_malformed_pages(unit):
    assert main_text(f"<article><p>{FIRST}</p>&#" + unit * 30_000).startswith(FIRST)
