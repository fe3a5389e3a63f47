"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Based on Pasternack and Roth (2009): words get positive scores and tags negative ones, and the
article is the contiguous span with the highest total, found in one linear scan. Both kinds of
weight are learned from labelled pages. A word's score is the rate at which words in its context are
content, and a tag's is the log of the rate at which such tags occur inside the content.

A page's own article markup supplies labels but is excluded from the context to avoid label leakage:
the weights would only reproduce it, and text that continues outside the marked element would be
lost. The markup also adjusts the priors, which matter only for contexts with few labelled tokens.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.html_tokens import (
    LAYOUT_TAGS,
    LIST_TAGS,
    PROSE_TAGS,
    Page,
    Token,
    read_page,
)
from rentlens.llm.rows import bounded_sample, sanitise_text
from rentlens.llm.tasks import map_batches, prepare_tasks

# Whether the token is a word, and its element type. There are at most about a hundred contexts.
TokenContext = tuple[bool, str]

# The prior content rate of each context, used for smoothing. A prior has the weight of
# ``_PRIOR_TOKENS`` labelled tokens.
_PRIOR_TOKENS = 4
_WORD_PRIORS = {"furniture": 0.01, "link": 0.1} | dict.fromkeys(PROSE_TAGS, 0.9)
_TAG_PRIORS = (
    {"furniture": 0.1, "inset": 0.1, "link": 0.6}
    | dict.fromkeys(LIST_TAGS, 0.7)
    | dict.fromkeys(LAYOUT_TAGS, 0.2)
)
_TAG_SCALE = 2.0
_CONTEXT_TAGS = PROSE_TAGS | LIST_TAGS | LAYOUT_TAGS


def _get_token_context(token: Token) -> TokenContext:
    element, is_word = token.element, bool(token.text)
    if element.is_inset and not is_word:
        return is_word, "inset"
    if element.is_furniture or element.is_link:
        return is_word, "furniture" if element.is_furniture else "link"
    name = element.block.name if is_word else element.name
    return is_word, name if name in _CONTEXT_TAGS else "other"


def _get_content_prior(context: TokenContext, in_article: bool | None) -> float:
    """Return the prior probability that a token in ``context`` is content.

    ``in_article`` is None if the page has no article markup. Outside a marked article, only words
    that are not in a paragraph or list are assumed to be boilerplate.
    """
    is_word, name = context
    if in_article and not (is_word and name == "furniture"):
        return 0.99
    if in_article is False and is_word and name in LAYOUT_TAGS:
        return 0.01
    return _WORD_PRIORS.get(name, 0.6) if is_word else _TAG_PRIORS.get(name, 0.9)


def _token_count(token: Token) -> int:
    """Return the token's score multiplier. Only the outermost tags of boilerplate are penalised,
    so that a deeply nested advert between two paragraphs does not split the article."""
    if token.text:
        return token.words
    return 0 if token.element.is_furniture and token.element.parent.is_furniture else 1


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the contiguous index range with the highest sum (Kadane's algorithm). Ties resolve to
    the first range, and the result is empty if no score is positive."""
    best_range = range(0)
    best_total = 0.0
    start = 0
    total = 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best_total:
            best_range = range(start, index + 1)
            best_total = total
    return best_range


@dataclass(frozen=True)
class TokenWeights:
    """Token weights derived from the (content, total) counts of labelled tokens per context."""

    counts: dict[TokenContext, tuple[int, int]] = field(default_factory=dict)

    def weight(self, context: TokenContext, in_article: bool | None = None) -> float:
        content, total = self.counts.get(context, (0, 0))
        rate = (content + _PRIOR_TOKENS * _get_content_prior(context, in_article)) / (
            total + _PRIOR_TOKENS
        )
        return rate if context[0] else _TAG_SCALE * math.log(rate)

    def main_texts(self, pages: Iterable[Page]) -> Iterator[str]:
        """Yield the lines that overlap each page's highest-scoring span, excluding boilerplate."""
        weight = cache(self.weight)
        for page in pages:
            tokens, has_article = page.tokens, page.marks_article
            best_span = find_max_subarray(
                weight(
                    _get_token_context(token),
                    token.element.in_article if has_article else None,
                )
                * _token_count(token)
                for token in tokens
            )
            content_lines = {tokens[index].line for index in best_span}
            yield "\n".join(
                text for line, text in page.lines().items() if line in content_lines
            )


def _label_tokens(page: Page, main_text: str) -> Iterator[tuple[Token, bool]]:
    """Yield ``(token, is_content)`` pairs. A tag is content if it lies between words of the main
    text, or belongs to a main text block or to an article element that contains such a block.
    """
    expected_lines = {" ".join(line.split()) for line in main_text.split("\n")}
    content_lines = {
        line for line, text in page.lines().items() if text in expected_lines
    }
    word_blocks = {
        index: token.element.block
        for index, token in enumerate(page.tokens)
        if token.words
        and token.line in content_lines
        and not token.element.is_furniture
    }
    blocks, content_span = set(word_blocks.values()), range(
        min(word_blocks, default=0), max(word_blocks, default=0)
    )
    blocks |= {
        block.parent
        for block in blocks
        if block.parent and block.parent.role == "article"
    }
    for index, token in enumerate(page.tokens):
        is_content_tag = index in content_span or token.element.block in blocks
        yield token, index in word_blocks if token.text else is_content_tag


def _count_contexts(batch: pa.RecordBatch) -> dict:
    content_counts = Counter()
    total_counts = Counter()
    for html, main_text in zip(
        batch["html"].to_pylist(), batch["main_text"].to_pylist()
    ):
        page = read_page(html)
        for token, is_content in _label_tokens(page, main_text):
            context = _get_token_context(token)
            content_counts[context] += _token_count(token) * is_content
            total_counts[context] += _token_count(token)
    context_type = pa.struct({"is_word": pa.bool_(), "name": pa.string()})
    return {
        "context": pa.array(list(total_counts), context_type),
        "content": pa.array(
            [content_counts[context] for context in total_counts], pa.int64()
        ),
        "total": pa.array(total_counts.values(), pa.int64()),
    }


def fit_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit the weights on all ``labelled_pages`` (``html``, ``main_text`` with one block per line).

    Rows with a null ``main_text`` are skipped. With no labels, the weights fall back to the priors.
    """
    labelled = labelled_pages.where("main_text IS NOT NULL")
    texts = labelled.select(
        *(sanitise_text(name).alias(name) for name in ("html", "main_text"))
    )
    schema = "context struct<is_word boolean, name string>, content long, total long"
    counts = (
        map_batches(texts, _count_contexts, schema)
        .groupBy("context")
        .sum("content", "total")
    )
    return TokenWeights(
        {tuple(context): tuple(sums) for context, *sums in counts.collect()}
    )


def _extract_article_text(html: str) -> str | None:
    page = read_page(html)
    article_lines = {
        token.line for token in page.tokens if token.words and token.element.in_article
    }
    return (
        "\n".join(text for line, text in page.lines().items() if line in article_lines)
        or None
    )


def label_by_markup(pages: DataFrame, max_pages: int = 2000) -> DataFrame:
    """Derive labels from page markup, for a crawl that has no manual labels.

    Samples at most ``max_pages`` pages. Those with an article or main element get its text as
    their ``main_text``.
    """

    def label_batch(batch: pa.RecordBatch) -> dict:
        texts = map(_extract_article_text, batch["html"].to_pylist())
        return {"html": batch["html"], "main_text": pa.array(texts, pa.string())}

    sample = bounded_sample(
        pages.select("page_id", "html"), "page_id", max_pages, pages.count()
    )
    sanitised = sample.select(sanitise_text("html").alias("html"))
    return map_batches(sanitised, label_batch, "html string, main_text string")


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id``, ``url`` and main ``text`` for each row of ``pages``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order; a line break ends a block. The ``html`` is parsed in full, however
    long or malformed. If it is null, empty or all boilerplate, the text is empty. Ties between
    spans resolve to the first. Null ids, null URLs and duplicate rows are processed normally. Other
    columns are ignored, and empty input gives empty output.
    """
    prepare_tasks(pages.sparkSession)

    @F.arrow_udf("string")
    def main_text(sources: pa.Array) -> pa.Array:
        return pa.array(
            weights.main_texts(map(read_page, sources.to_pylist())), pa.string()
        )

    return pages.select(
        "page_id", "url", main_text(sanitise_text("html")).alias("text")
    )
