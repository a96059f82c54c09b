"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

Each text block is a graph node. Its source or sink capacity is a logistic classifier's log-odds that it is content,
adjusted for landmarks such as ``<article>`` and ``<nav>``. Edges connect consecutive blocks on the page or under the
same parent. Blocks that are closer in the DOM get higher edge weights, so short lines are kept with their article.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import mul
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from placewise.llm.html_blocks import Block, Element, Landmark, Page
from placewise.llm.min_cut import solve_min_cut
from placewise.llm.runtime import map_rows, utf8


class Features(NamedTuple):
    """A block's feature vector, or the corresponding classifier weights."""

    constant: float
    log_words: float
    link_share: float
    ends_sentence: float
    is_heading: float
    in_densest_element: float


# Initial weights for training, and the prior that the fit is regularised towards.
PRIOR_WEIGHTS = Features(-3.5, 0.7, -4.0, 0.5, 1.0, 3.6)

_PRIOR_STRENGTH = 0.05
_INSIDE_LOG_ODDS = 2.5
_BESIDE_LOG_ODDS = -2.0
_BOILERPLATE_LOG_ODDS = -20.0
# Extra weight, in characters of text, that an <h1> title adds to its element.
_TITLE_CHARS = 500
_SIBLING_WEIGHT = 1.0
_COUSIN_WEIGHT = 0.5
_NEIGHBOUR_WEIGHT = 0.1
_CAPACITY_STEPS = 100
# The word count assigned to symbol-only blocks, and the cap above which word count adds no signal.
_SEPARATOR_WORDS, _MANY_WORDS = 0.1, 100
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre section ul".split()
)
_SENTENCE_ENDS = tuple(".!?…。\"'”»)")


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = 1000, sample_blocks: int = 100_000
) -> Features:
    """Fit classifier weights on landmark-labelled blocks, to generalise to blocks and pages without landmarks.

    Samples about ``sample_pages`` pages by a hash of their ``html`` and trains on at most ``sample_blocks`` of their
    blocks. Returns ``PRIOR_WEIGHTS`` if there are no labelled blocks.
    """
    modulus = max(1, pages.count() // sample_pages)
    sample = (
        pages.select(utf8("html").alias("html"))
        .filter(pmod(xxhash64("html"), lit(modulus)) == 0)
        .distinct()
    )
    blocks = map_rows(
        sample, _label_blocks, "draw long, is_content double, features array<double>"
    )
    examples = (
        blocks.orderBy(xxhash64("draw", "features"), "is_content")
        .limit(sample_blocks)
        .toArrow()
    )
    labels = examples["is_content"].to_numpy()
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS))
    )
    weights = prior = np.array(PRIOR_WEIGHTS)
    l2_penalty = _PRIOR_STRENGTH * len(labels) + 10
    # The second derivative of the logistic loss is at most 1/4, so steps using this Hessian bound never overshoot.
    hessian_bound = features.T @ features / 4 + l2_penalty * np.eye(len(prior))
    while True:
        residuals = labels - 1 / (1 + np.exp(-features @ weights))
        step = np.linalg.solve(
            hessian_bound, features.T @ residuals - l2_penalty * (weights - prior)
        )
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            return Features(*weights.round(4).tolist())


def extract_main_text(pages: DataFrame, weights: Features = PRIOR_WEIGHTS) -> DataFrame:
    """Apply ``extract_page_text`` to the full ``html`` and return ``page_id``, ``url`` and ``text`` for each row.

    Pages that are null, empty or have no content produce an empty string. Accepts pages of any length and markup,
    duplicate rows, and null ids and urls. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    page_id = col("page_id").cast("long").alias("page_id")
    url = col("url").cast("string").alias("url")
    rows = pages.select(page_id, url, utf8("html").alias("html"))
    return map_rows(
        rows,
        partial(_extract_text_rows, weights=weights),
        "page_id long, url string, text string",
    )


def extract_page_text(html: str, weights: Features = PRIOR_WEIGHTS) -> str:
    """Return a page's content blocks in document order, one per line. Ties are treated as boilerplate."""
    page = Page(html)
    landmarks = _resolve_landmarks(page)
    log_odds = [
        sum(map(mul, weights, features)) + evidence
        for features, evidence in zip(
            _extract_features(page, landmarks),
            _landmark_log_odds(page.blocks, landmarks),
        )
    ]
    edges = [
        (u, v, round(weight * _CAPACITY_STEPS))
        for u, v, weight in _smoothness_edges(page.blocks)
    ]
    is_content = solve_min_cut(
        [round(logit * _CAPACITY_STEPS) for logit in log_odds], edges
    )
    return "\n".join(block.text for block, keep in zip(page.blocks, is_content) if keep)


def _non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _block_weight(block: Block) -> float:
    return _non_link_chars(block) + (block.element.tag == "h1") * _TITLE_CHARS * (
        1 - block.link_share
    )


def _resolve_landmarks(page: Page) -> list[Landmark]:
    """Return the effective landmark of each block. Descendants inherit boilerplate status, with two exceptions.

    A form or div containing the title and most of the text is treated as a page wrapper, and headings in an article's
    header take the article's landmark.
    """
    char_counts = Counter()
    with_title = {element for element in page.elements if element.tag in ("h1", "main")}
    for block in page.blocks:
        char_counts[block.element] += _non_link_chars(block)
    for element in reversed(page.elements):
        char_counts[element.holder] += char_counts[element]
        if element in with_title:
            with_title.add(element.holder)
    resolved = {None: Landmark.NONE}
    article_headers = {}
    for element in page.elements:
        inherited = resolved[element.holder]
        declared = element.landmark
        is_wrapper = (
            element.tag in ("div", "form", "main")
            and element in with_title
            and char_counts[element] > char_counts[None] / 2
        )
        resolved[element] = (
            inherited
            if is_wrapper and declared is Landmark.BOILERPLATE
            else max(inherited, declared)
        )
        if element.holder in article_headers or element.tag == "header" and inherited:
            article_headers[element] = article_headers.get(element.holder, inherited)
        if element in article_headers and element.tag in _HEADINGS:
            resolved[element] = article_headers[element]
    return [resolved[block.element] for block in page.blocks]


def _landmark_log_odds(
    blocks: Sequence[Block], landmarks: Sequence[Landmark]
) -> Iterator[float]:
    """Yield each block's log-odds adjustment based on its landmark.

    The most specific landmark type with over a third of the non-boilerplate text identifies the main content.
    """
    weights = Counter()
    for block, landmark in zip(blocks, landmarks):
        weights[landmark] += _block_weight(block)
    threshold = (weights.total() - weights[Landmark.BOILERPLATE]) / 3
    main_landmark = next(
        (
            kind
            for kind in (Landmark.ARTICLE, Landmark.CONTENT)
            if weights[kind] > threshold
        ),
        Landmark.NONE,
    )
    for block, landmark in zip(blocks, landmarks):
        if landmark is Landmark.BOILERPLATE:
            yield _BOILERPLATE_LOG_ODDS
        elif landmark < main_landmark and block.element.tag != "h1":
            yield _BESIDE_LOG_ODDS
        else:
            yield _INSIDE_LOG_ODDS if landmark else 0.0


def _extract_features(page: Page, landmarks: Sequence[Landmark]) -> Iterator[Features]:
    densest_subtree = _find_densest_subtree(page, landmarks)
    for block in page.blocks:
        word_count = (
            block.text.count(" ") + 1
            if any(map(str.isalnum, block.text))
            else _SEPARATOR_WORDS
        )
        log_words = math.log(min(word_count, _MANY_WORDS))
        ends_sentence = block.text.endswith(_SENTENCE_ENDS)
        is_heading = block.element.tag in _HEADINGS
        yield Features(
            1.0,
            log_words,
            block.link_share,
            ends_sentence,
            is_heading,
            block.element in densest_subtree,
        )


def _find_densest_subtree(page: Page, landmarks: Sequence[Landmark]) -> set[Element]:
    """Return the element whose own paragraphs have the most non-link, non-boilerplate text, plus its descendants."""
    parents = {element.holder for element in page.elements}
    containers = {}
    for element in page.elements:
        is_paragraph = element.holder and (
            element.tag in _PARAGRAPHS or element not in parents
        )
        containers[element] = (
            containers[element.holder]
            if is_paragraph and not element.landmark
            else element
        )
    container_weights = Counter()
    for block, landmark in zip(page.blocks, landmarks):
        if landmark is not Landmark.BOILERPLATE:
            container_weights[containers[block.element]] += _block_weight(block)
    subtree = {element for element, _ in container_weights.most_common(1)}
    for element in page.elements:
        if element.holder in subtree:
            subtree.add(element)
    return subtree


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    last_child = {}
    for index, block in enumerate(blocks):
        parent = block.element.holder
        if parent in last_child:
            yield last_child[parent], index, _SIBLING_WEIGHT
        if index and last_child.get(parent) != index - 1:
            common_ancestors = _ancestors(block.element) & _ancestors(
                blocks[index - 1].element
            )
            yield index - 1, index, (
                _COUSIN_WEIGHT if common_ancestors else _NEIGHBOUR_WEIGHT
            )
        last_child[parent] = index


def _ancestors(element: Element) -> set[Element]:
    """Return the element, its parent and its grandparent, excluding the root because all blocks share it."""
    lineage = [element, element.holder, element.holder and element.holder.holder]
    return {ancestor for ancestor in lineage if ancestor and ancestor.holder}


def _label_blocks(rows: Iterable[tuple]) -> Iterator[tuple]:
    for (html,) in rows:
        page = Page(html.decode(errors="replace"))
        landmarks = _resolve_landmarks(page)
        for index, (features, landmark) in enumerate(
            zip(_extract_features(page, landmarks), landmarks)
        ):
            if landmark:
                yield len(html) + index, float(
                    landmark is not Landmark.BOILERPLATE
                ), list(map(float, features))


def _extract_text_rows(rows: Iterable[tuple], weights: Features) -> Iterator[tuple]:
    for page_id, url, html in rows:
        yield page_id, url, extract_page_text(html.decode(errors="replace"), weights)
