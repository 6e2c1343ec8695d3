"""Tests for main-text extraction. All pages, including the malformed ones, are synthetic."""

import itertools
import random

import numpy as np
import pytest

from hazeline.llm.corpus import PAGES
from hazeline.llm.crf import ChainModel, Likelihood, fit_chain_model
from hazeline.llm.extraction import train_extractor, with_main_text
from hazeline.llm.html_blocks import extract_leaf_blocks
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_tuples

LABELLED_PAGE_SCHEMA = {"html": "string", "main_text": "string"}


def generate_page(rng, n_paragraphs=None):
    """Return ``(html, main_text)``. Comments and ads share the article's word distribution."""
    lines = [
        generate_text(rng, rng.randint(1, 40))
        for _ in range(n_paragraphs or rng.randint(1, 6))
    ]
    body = [f"<p>{line}</p>" for line in lines]
    body.insert(
        rng.randint(0, len(body)),
        rng.choice(["", f"<div class=ad>{generate_text(rng, 20)}</div>"]),
    )
    boilerplate = [
        f"<nav><li><a href=/>{generate_text(rng, 2)}</a><li><a href=/>{generate_text(rng, 1)}</a></nav>",
        f'<div id="readerComments"><p>{generate_text(rng, 30)}<p>{generate_text(rng, 9)}</div>',
        f"<aside><p>{generate_text(rng, 15)}</p></aside>",
        f"<footer>&copy; {generate_text(rng, 5)}</footer>",
    ]
    article = rng.choice(["<article>{}</article>", "<div class='post wide'>{}</div>"])
    parts = [*rng.sample(boilerplate, 3), article.format("".join(body))]
    return "<body>" + "".join(rng.sample(parts, 4)), "\n".join(lines)


def score(model, features, labels):
    emission_score = sum(
        model.weights[name]
        for names, label in zip(features, labels)
        if label
        for name in names
    )
    return emission_score + sum(
        model.transitions[a][b] for a, b in itertools.pairwise(labels)
    )


def enumerate_labellings(features):
    return itertools.product([False, True], repeat=len(features))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    pages = [
        *(generate_page(rng) for _ in range(200)),
        (None, "x"),
        ("<p>x", None),
        ("", ""),
    ]
    pages.append(("<nav><a>w1</a></nav><article>" + "<p>w1" * 30_000, "w1\n" * 29_999))
    return train_extractor(
        with_clashing_columns(make_df(spark, LABELLED_PAGE_SCHEMA, pages)),
        max_pages=120,
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("a<P>b <b>c</b>d<br>e\n\t f<p>g</div>h", ["a", "b cd e f", "g", "h"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#x41;&#66;&copy&nbsp;&nope; &am<i>p;",
            ["<p> &amp; AB© &nope; &amp;"],
        ),
        (
            '<title>t</title><script>"</p>"</script ><style>a{}</style>x<!-- <p> -->y',
            ["xy"],
        ),
        (
            """<!DOCTYPE html><p title="a>b" lang='>' x=it's>1 < 2 <3<svg/>!""",
            ["1 < 2 <3!"],
        ),
        ("<p>a<script>never closed", ["a"]),
        ('<p>a<a href="never closed>b', ["a"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"]),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000 + "<a " * 50_000, ["deep"]),
        ("<p> </p>", []),
    ],
    ids=range(9),
)
def test_splits_page_into_text_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_block_inherits_features_from_open_ancestors():
    page = "<head><ul class=siteMenus><li id=ad><a>x</a><li><b>y</ul><p><span class=by>z</span>!"
    ancestors = [
        {name for name in block.features if name.startswith(("in:", "named:"))}
        for block in extract_leaf_blocks(page)
    ]
    menu_features = {"in:ul", "in:li", "named:site", "named:menu"}
    assert ancestors == [
        menu_features | {"named:ad", "in:a"},
        menu_features | {"in:b"},
        {"in:p"},
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<html class=no-ads><body class='comments-open'><article>{}</article><footer>c</footer>",
        "<div class=with-ads><main><div class=post>{}</div></main><aside>a b</aside></div>",
        "<div id=ad-wrap><article class='post tag-comments'><h1></h1>{}</article></div><footer>c",
        "<form class=comments><div class=post><h1></h1>{}</div><footer>c</footer></form>",
    ],
    ids=["body", "around main", "around article", "around everything"],
)
def test_extracts_article_despite_misleading_wrapper_classes_and_ids(
    spark, model, layout
):
    lines = [generate_text(random.Random(seed), 30) for seed in range(3)]
    page = layout.format("".join(f"<p>{line}</p>" for line in lines))
    extracted = with_main_text(make_df(spark, PAGES, [(1, None, page)]), model)
    assert collect_tuples(extracted, "text") == [("\n".join(lines),)]


def test_boilerplate_containing_smaller_landmark_keeps_class_features():
    page = (
        "<main><article><h1>a long title</h1><div class=ad><p><b class=x>buy</div></article></main>"
        "<div class=related><article><h1>teaser</article></div><div class=modal><main>agree"
    )
    features = {block.text: block.features for block in extract_leaf_blocks(page)}
    assert "named:related" in features["teaser"] and "named:modal" in features["agree"]
    assert {name for name in features["buy"] if "nearest" in name} == {
        "nearest-named:ad"
    }


def test_decoding_finds_highest_scoring_labelling():
    rng = np.random.default_rng(2)
    for length in list(range(9)) * 10:
        model = ChainModel(
            dict(zip("abcd", rng.normal(size=4))), rng.normal(size=(2, 2)).tolist()
        )
        features = [set(rng.choice(list("abcd"), 2)) for _ in range(length)]
        best_score = max(
            score(model, features, labels) for labels in enumerate_labellings(features)
        )
        assert score(model, features, model.decode(features)) == pytest.approx(
            best_score
        )


def test_likelihood_gradient_matches_finite_differences():
    rng = random.Random(3)
    chains = [
        [(rng.sample("abc", 2), rng.random() < 0.5) for _ in range(n)]
        for n in (1, 4, 0, 6)
    ]

    def log_likelihood(params):
        model = ChainModel(dict(zip("abc", params)), params[3:].reshape(2, 2).tolist())
        total = 0
        for features, labels in (zip(*chain) for chain in chains if chain):
            all_scores = [
                score(model, features, other)
                for other in enumerate_labellings(features)
            ]
            total += score(model, features, labels) - np.logaddexp.reduce(all_scores)
        return total

    params = np.random.default_rng(3).normal(size=7)
    numerical_gradient = [
        (log_likelihood(params + h) - log_likelihood(params - h)) / 2e-6
        for h in np.eye(7) * 1e-6
    ]
    assert Likelihood(chains).gradient(params) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_ambiguous_block_takes_label_of_neighbours():
    chains = [
        [(name, label), ("?", label), (name, label)]
        for name, label in [("+", True), ("-", False)]
    ]
    model = fit_chain_model(chains * 5)
    assert model.decode("+?+") == [True] * 3 and model.decode("-?-") == [False] * 3


def test_extracts_exact_text_from_held_out_and_long_pages(spark, model):
    rng = random.Random(4)
    pages = [generate_page(rng) for _ in range(100)] + [generate_page(rng, 30_000)]
    extracted = with_main_text(
        make_df(spark, PAGES, [(i, None, page) for i, (page, _) in enumerate(pages)]),
        model,
    )
    assert [text for _, text in collect_tuples(extracted, "page_id", "text")] == [
        text for _, text in pages
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark, model):
    rows = [
        (None, None, None),
        (1, "u", ""),
        *[(2, "u", "<article><p>a  b</article>")] * 2,
    ]
    extracted = with_main_text(
        with_clashing_columns(make_df(spark, PAGES, rows)), model
    )
    assert collect_tuples(extracted, "page_id", "text") == [
        (None, ""),
        (1, ""),
        (2, "a b"),
        (2, "a b"),
    ]
    assert_columns_preserved(extracted)


def test_handles_empty_tables(spark, model):
    assert with_main_text(make_df(spark, PAGES, []), model).toArrow().num_rows == 0
    untrained = train_extractor(make_df(spark, LABELLED_PAGE_SCHEMA, []))
    assert collect_tuples(
        with_main_text(make_df(spark, PAGES, [(1, "u", "<p>a")]), untrained), "text"
    ) == [("",)]
