import random
import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, strategies

from rentlens.llm import queries
from rentlens.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
)
from rentlens.llm.html_tokens import read_page
from tests.llm.corpus import pages, prose, read_column_by_key

LONG_TEXT = "word " * 40


def main_text(html: str, weights: TokenWeights = TokenWeights()) -> str:
    return next(weights.main_texts([read_page(html)]))


def make_non_semantic_page(rng: random.Random) -> tuple[str, str]:
    """Return a synthetic page and its main text, with no tag or class identifying the article."""

    def generate_text(min_words: int, max_words: int) -> str:
        return " ".join(prose(rng, rng.randint(min_words, max_words)))

    blocks = [
        generate_text(2, 8),
        *(generate_text(1, 60) for _ in range(rng.randint(2, 6))),
    ]
    menu = "".join(f"<li><a href=/x>{generate_text(1, 2)}</a>" for _ in range(6))
    content = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    boilerplate = [
        f"<table><tr><td>{generate_text(20, 90)}</td></tr></table>" for _ in range(2)
    ]
    return (
        f"<ul>{menu}</ul>{boilerplate[0]}<div>{content}</div>{boilerplate[1]}",
        "\n".join(blocks),
    )


@given(strategies.lists(strategies.integers(-5, 5), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[index] for index in find_max_subarray(scores)) == max(sums)


def test_max_subarray_returns_first_range_on_tie():
    assert find_max_subarray([2, -5, 1, 1]) == range(1)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("plain text", "plain text"),
        ("<p>a &amp;\n b&#233;&nbsp;&lt;p&gt; 1 < 2", "a & bé <p> 1 < 2"),
        (
            "<article><p>un<b>broken</b> <i>words</i><br>next<p>last",
            "unbroken words\nnext\nlast",
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</Script><!-- <p>c --><p title="a>b">seen',
            "seen",
        ),
        (
            f"<nav>{LONG_TEXT}</nav><article><h1>Hi</h1></article><div>{LONG_TEXT}</div>",
            "Hi",
        ),
        (
            f"<article><p>one<div class='top-ad'><p>{LONG_TEXT}</div><p>two</article>",
            "one\ntwo",
        ),
        (
            f"<main><p>story</p><section id=comments><article>{LONG_TEXT}</article></section>",
            "story",
        ),
        (
            "<article><header><h1>Title</h1><p>By me</header><p>Body<footer>Tags",
            "Title\nBody",
        ),
        (
            "<body class=sidebar><form><h1>Title</h1><p>All in one form",
            "Title\nAll in one form",
        ),
        (
            "<div class='post has-sidebar'><p>shown<p hidden>not<p style='display: none'>no",
            "shown",
        ),
        ("<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e", "a\nb\nc\nd\ne"),
        (f"<footer>{LONG_TEXT}</footer><div class=cookieNotice>{LONG_TEXT}", ""),
        (
            f"<article class=comments-open><h1>Hi</h1></article><aside>{LONG_TEXT}</aside>",
            "Hi",
        ),
        ("<p>cut <a href='x", "cut"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(15),
)
def test_extracts_main_text_from_example_pages(html, expected):
    assert main_text(html) == expected


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>x", "<", "<a b='", "</i>", "<!--", "<p><b></i>"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert isinstance(main_text("<i><div>" + piece * 50_000), str)


def test_fitted_weights_outperform_priors_on_held_out_pages(spark):
    rng = random.Random(6)
    labelled_pages = [make_non_semantic_page(rng) for _ in range(150)] + [
        (None, "x"),
        ("<p>x", None),
    ]
    weights = fit_weights(
        spark.createDataFrame(labelled_pages, "html string, main_text string")
    )
    assert all(
        (weights.weight(context) > 0) == context[0] for context in weights.counts
    )

    held_out = [make_non_semantic_page(rng) for _ in range(100)]
    assert sum(main_text(html, weights) == text for html, text in held_out) >= 98
    assert sum(main_text(html) == text for html, text in held_out) < 50


@pytest.mark.parametrize("rest", ["<article>{}</article>", "{}", "<div>{}</div>"])
def test_extracts_content_continuing_after_first_article_element(spark, rest):
    # In every tenth synthetic page, the content continues past the first <article> element.
    rng, rows, expected = random.Random(7), [], {}
    for page_id in range(100):
        title, *blocks = (
            " ".join(prose(rng, num_words)) for num_words in (3, 8, 30, 40)
        )
        lead, *body = (f"<p>{block}</p>" for block in blocks)
        body_template = "{}</article>" if page_id % 10 else "</article>" + rest
        content = f"<article><h1>{title}</h1>{lead}" + body_template.format(
            "".join(body)
        )
        rows.append(
            (
                page_id,
                "u",
                f"<nav>{LONG_TEXT}</nav>{content}<footer>{LONG_TEXT}</footer>",
            )
        )
        expected[page_id] = "\n".join([title, *blocks])
    pages_df = pages(spark, rows)
    actual = extract_main_text(
        pages_df, fit_weights(label_by_markup(pages_df))
    ).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert {page_id: main_text(html) for page_id, _, html in rows} == expected


def test_keeps_article_elements_unseen_in_training(spark):
    template = f"<nav>menu</nav><article><p>{LONG_TEXT}</p>{{}}</article><footer>legal</footer>"
    weights = fit_weights(
        label_by_markup(pages(spark, [(1, "u", template.format(""))] * 50))
    )
    for fragment in (
        "<div class=ad>buy</div><p>end",
        "<ul><li>a<li>end</ul>",
        "<p><a>end</a>",
    ):
        assert main_text(template.format(fragment), weights).endswith("\nend")


def test_handles_edge_case_rows_and_very_long_pages(spark):
    long_html = "<article>" + "<p>some words</p>" * 30_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", long_html),
        *[(None, "u", "<p>twice")] * 2,
    ]
    pages_df = pages(spark, rows)
    actual = extract_main_text(
        pages_df, fit_weights(label_by_markup(pages_df))
    ).collect()
    full_text = "\n".join(["some words"] * 30_000)
    expected = [
        (1, None, ""),
        (2, "u", ""),
        (3, "u", full_text),
        *[(None, "u", "twice")] * 2,
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = pages(spark, [])
    assert extract_main_text(empty_df, fit_weights(label_by_markup(empty_df))).isEmpty()


def test_query_returns_article_text_blocks(spark, data_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    html_by_id = read_column_by_key(data_dir, "pages", "page_id", "html")
    actual = queries.page_main_text(spark, data_dir).collect()
    assert {row.page_id: row.text for row in actual} == {
        n: extract_article(s) for n, s in html_by_id.items()
    }
    assert all(row.n_chars == len(row.text) for row in actual)
