"""Extract the main content of web pages by minimum-cut labelling.

A linear classifier scores each block with its log-odds of being content, which is the cost of assigning it the
opposite label. Consecutive and sibling blocks incur a smoothness penalty when their labels differ, weighted by how
close they are in the DOM tree. The lowest-cost labelling is a minimum cut, so a short line inside the article is
kept and a long one between menus is dropped. Pages are processed independently, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from enum import Enum, auto
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.batches import Columns, map_batches, with_computed_columns
from curbflow.llm.documents import text_or_empty
from curbflow.llm.html_blocks import Block, Element, parse_page
from curbflow.llm.min_cut import source_side


class Features(NamedTuple):
    """A block's feature values, each between 0 and 1, or the corresponding classifier weights."""

    bias: float
    length: float
    link_share: float
    is_prose_element: float
    is_title: float
    ends_sentence: float
    has_notice_words: float
    in_densest_element: float
    in_named_content: float
    in_article: float
    beside_article: float
    in_boilerplate: float


# Hand-tuned log-odds weights, also the starting point for training.
WEIGHTS = Features(
    bias=-3.0,
    length=2.5,
    link_share=-6.0,
    is_prose_element=0.7,
    is_title=2.5,
    ends_sentence=0.4,
    has_notice_words=-2.0,
    in_densest_element=2.5,
    in_named_content=1.0,
    in_article=3.0,
    beside_article=-5.0,
    in_boilerplate=-14.0,
)
SMOOTHNESS = 1.0
MAX_TRAINING_PAGES = 1000
SHRINKAGE = 0.01

_Example = tuple[Features, bool]

# Tags and id, class and role keywords that commonly identify page regions.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer disqus foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_SEMANTIC_TAGS = _BOILERPLATE_TAGS | {"article", "main"}
_CONTENT_NAMES = frozenset("article content entry main post story text".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | {"blockquote", "p", "pre"}
_NOTICE_WORDS = (
    "©",
    "all rights reserved",
    "use cookies",
    "uses cookies",
    "privacy policy",
    "advertisement",
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_FULL_LENGTH = 400
# Extra characters credited to a title, so that a short article outscores the notices around it.
_TITLE_BONUS = 200
_MIN_ARTICLE_SHARE = 0.2
_MAX_TREE_DISTANCE = 8
_CAPACITY_UNITS = 100
_NEWTON_STEPS = 25


class _Region(Enum):
    PLAIN = auto()
    NAMED_CONTENT = auto()
    ARTICLE = auto()
    BOILERPLATE = auto()


def extract_main_text(
    pages: DataFrame, weights: Features = WEIGHTS, smoothness: float = SMOOTHNESS
) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html`` in document order, joined by newlines.

    Character references are decoded and whitespace within a block is collapsed. Block elements and ``<br>`` end a
    block. Null or empty HTML and pages with no content produce an empty string. Rows are processed independently.
    """

    def extract_batch(html_pages: pa.Array) -> Columns:
        return [
            [main_text(page, weights, smoothness) for page in html_pages.to_pylist()]
        ]

    return with_computed_columns(
        pages, extract_batch, [text_or_empty("html")], "text string"
    )


def fit_weights(
    pages: DataFrame, prior: Features = WEIGHTS, prior_strength: float = 1.0
) -> Features:
    """Fit logistic regression weights on pages labelled with their main ``text``, regularised towards ``prior``.

    No sampling is applied. Pages with a null ``text`` are ignored.
    """
    labelled_pages = pages.filter(F.isnotnull("text")).select(
        text_or_empty("html"), "text"
    )
    return _fit_logistic_regression(
        _count_examples(labelled_pages, _label_by_text), prior, prior_strength
    )


def fit_weights_to_markup(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    prior: Features = WEIGHTS,
    shrinkage: float = SHRINKAGE,
) -> Features:
    """Fit the classifier on weak labels derived from article markup, so it generalises to pages without that markup.

    At most ``max_pages`` distinct pages are sampled by ``html`` hash, so the sample is independent of partitioning
    and ids. Regularisation towards ``prior`` grows by ``shrinkage`` per block, so that many pages from one template
    cannot cause overfitting to its layout. Null, empty and unmarked pages are ignored. If there are no other pages,
    the result is ``prior``.
    """
    html_pages = pages.select(text_or_empty("html").alias("html"))
    hash_fraction = F.pmod(F.xxhash64("html"), F.lit(2**53)) / 2**53
    sampled = (
        html_pages.filter(hash_fraction * html_pages.count() < max_pages)
        .distinct()
        .orderBy(hash_fraction)
        .limit(max_pages)
    )
    examples = _count_examples(sampled, _label_by_markup)
    return _fit_logistic_regression(
        examples, prior, max(shrinkage * examples.total(), 1.0)
    )


def main_text(
    page: str, weights: Features = WEIGHTS, smoothness: float = SMOOTHNESS
) -> str:
    elements, blocks = parse_page(page)
    terminals = [
        round(_CAPACITY_UNITS * math.sumprod(weights, features))
        for features in _extract_features(elements, blocks)
    ]
    edges = [
        (src, dst, round(_CAPACITY_UNITS * smoothness * affinity))
        for src, dst, affinity in _smoothness_edges(blocks)
    ]
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, source_side(terminals, edges))
        if is_content
    )


def _label_by_text(page: str, text: str) -> Iterator[_Example]:
    (elements, blocks), content_lines = parse_page(page), set(text.split("\n"))
    return zip(
        _extract_features(elements, blocks),
        (block.text in content_lines for block in blocks),
    )


def _label_by_markup(page: str) -> Iterator[_Example]:
    """Yield examples from a page with article markup, both as is and with its semantic markup stripped.

    Sites use paragraph tags inconsistently, so each stripped block is emitted both as a paragraph and as plain text.
    """
    elements, blocks = parse_page(page)
    original_features = list(_extract_features(elements, blocks))
    labels = [
        features.in_article and features.in_boilerplate < 0.5
        for features in original_features
    ]
    if not any(labels):
        return
    yield from zip(original_features, labels)
    for element in elements:
        element.tag, element.names = (
            "div" if element.tag in _SEMANTIC_TAGS else element.tag
        ), ""
    for features, label in zip(_extract_features(elements, blocks), labels):
        yield from (
            (features._replace(is_prose_element=is_prose), label)
            for is_prose in (False, True)
        )


def _count_examples(
    pages: DataFrame, label_page: Callable[..., Iterator[_Example]]
) -> Counter[_Example]:
    """Count identical examples after rounding features to one decimal, to bound the data collected to the driver."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        examples = [example for row in rows for example in label_page(*row)]
        return [
            [round(float(value), 1) for value in features] for features, _ in examples
        ], [label for _, label in examples]

    example_counts = (
        map_batches(pages, featurize_batch, "seen array<double>, label boolean")
        .groupBy("seen", "label")
        .count()
    )
    return Counter(
        {
            (Features(*features), label): count
            for features, label, count in sorted(example_counts.collect())
        }
    )


def _fit_logistic_regression(
    examples: Counter[_Example], prior: Features, prior_strength: float
) -> Features:
    """Fit a logistic regression by Newton's method, with an L2 penalty centred on ``prior``."""
    feature_matrix = np.array([features for features, _ in examples]).reshape(
        -1, len(prior)
    )
    labels = np.array([label for _, label in examples], float)
    counts = np.array(list(examples.values()), float)

    def loss(weights: np.ndarray) -> float:
        logits = feature_matrix @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + prior_strength * np.sum((weights - prior) ** 2) / 2
        )

    weights = np.array(prior)
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(feature_matrix @ weights / 2)) / 2
        gradient = feature_matrix.T @ (
            counts * (probabilities - labels)
        ) + prior_strength * (weights - prior)
        hessian = (
            feature_matrix.T * counts * probabilities * (1 - probabilities)
        ) @ feature_matrix + prior_strength * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            [weights - step / 2**halvings for halvings in range(20)], key=loss
        )
    return Features(*weights.tolist())


def _extract_features(
    elements: list[Element], blocks: list[Block]
) -> Iterator[Features]:
    regions = _assign_regions(elements, blocks)
    prose_sizes = [
        sum(
            size
            for element, size in block.parts
            if not element.in_link and regions[element] != _Region.BOILERPLATE
        )
        for block in blocks
    ]
    densest_elements = _find_densest_elements(elements, blocks, prose_sizes)
    article_elements = _find_article_elements(elements, blocks, prose_sizes, regions)
    for block in blocks:
        region = regions[block.container]
        tag = block.container.tag
        total_size = sum(size for _, size in block.parts)
        notice_text = block.text.lower() if total_size < _FULL_LENGTH else ""
        yield Features(
            bias=1,
            length=math.sqrt(min(total_size / _FULL_LENGTH, 1)),
            link_share=sum(size for element, size in block.parts if element.in_link)
            / total_size,
            is_prose_element=tag in _PROSE_TAGS,
            is_title=tag == "h1",
            ends_sentence=block.text[-1] in ".!?…。",
            has_notice_words=any(phrase in notice_text for phrase in _NOTICE_WORDS),
            in_densest_element=block.container in densest_elements,
            in_named_content=region is _Region.NAMED_CONTENT,
            in_article=block.container in article_elements,
            beside_article=bool(article_elements)
            and block.container not in article_elements,
            in_boilerplate=sum(
                size
                for element, size in block.parts
                if regions[element] is _Region.BOILERPLATE
            )
            / total_size,
        )


def _assign_regions(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, _Region]:
    """Map each element to a page region based on its own markup and that of its ancestors."""
    wrappers = _find_article_wrappers(elements, blocks)
    regions = {elements[0]: _Region.PLAIN}
    for element in elements[1:]:
        region = regions[element.parent]
        names = {word.lower() for word in _NAME_WORD.findall(element.names)}
        boilerplate_markers = (
            names & _BOILERPLATE_NAMES | {element.tag} & _BOILERPLATE_TAGS
        )
        if region is _Region.ARTICLE:
            boilerplate_markers.discard("header")
        if (
            region is _Region.BOILERPLATE
            or boilerplate_markers
            and element not in wrappers
        ):
            region = _Region.BOILERPLATE
        elif element.tag == "article" or {"article", "body"} <= names:
            region = _Region.ARTICLE
        elif region is _Region.PLAIN and (
            element.tag == "main" or names & _CONTENT_NAMES
        ):
            region = _Region.NAMED_CONTENT
        regions[element] = region
    return regions


def _find_article_wrappers(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return the elements wrapping the article, which are not boilerplate even with a class like ``has-sidebar``."""
    sizes = Counter()
    ancestors_by_tag = {"main": set(), "h1": set()}
    for block in blocks:
        sizes[block.container] += sum(
            size for element, size in block.parts if not element.in_link
        )
    for element in elements[:0:-1]:
        sizes[element.parent] += 0 if element.tag in _HEADINGS else sizes[element]
        for tag, ancestors in ancestors_by_tag.items():
            if element.tag == tag or element in ancestors:
                ancestors.update((element, element.parent))
    title_wrappers = {
        ancestor
        for ancestor in ancestors_by_tag["h1"]
        if 2 * sizes[ancestor] > sizes[elements[0]] and ancestor.tag != "header"
    }
    return (
        ancestors_by_tag["main"]
        | title_wrappers
        | {element for element in elements if element.tag in ("html", "body")}
    )


def _find_densest_elements(
    elements: list[Element], blocks: list[Block], prose_sizes: list[int]
) -> set[Element]:
    """Return the element with the most prose in its children and grandchildren, its matching siblings and their descendants."""
    scores = Counter({elements[0]: 0})
    for block, size in zip(blocks, prose_sizes):
        parent = block.container.parent or block.container
        if size and block.container.tag == "h1":
            size += _TITLE_BONUS
        scores[block.container] += 0 if block.container.tag in _PROSE_TAGS else 3 * size
        scores[parent] += 2 * size
        scores[parent.parent or parent] += size
    best = max(scores, key=scores.get)
    sibling_key = attrgetter("parent", "tag", "names")
    include_siblings = best.names or best.tag == "section"
    return _with_descendants(
        elements,
        (
            {
                element
                for element in elements
                if sibling_key(element) == sibling_key(best)
            }
            if include_siblings
            else {best}
        ),
    )


def _find_article_elements(
    elements: list[Element],
    blocks: list[Block],
    prose_sizes: list[int],
    regions: dict[Element, _Region],
) -> set[Element]:
    """Return the elements of the article region with the title, or else the most prose. Short teasers are ignored."""
    article_roots: dict[Element, Element] = {}
    for element in elements:
        if regions[element] is _Region.ARTICLE:
            article_roots[element] = article_roots.get(element.parent, element)
    total_size, scores = sum(prose_sizes), Counter()
    for block, size in zip(blocks, prose_sizes):
        if size and block.container in article_roots:
            scores[article_roots[block.container]] += (
                total_size if block.container.tag == "h1" else size
            )
    best = {
        article
        for article, score in scores.most_common(1)
        if score >= _MIN_ARTICLE_SHARE * total_size
    }
    return _with_descendants(elements, best)


def _with_descendants(elements: list[Element], selected: set[Element]) -> set[Element]:
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges joining each block to the previous block, and to the last one with the same parent and tag."""
    last_sibling = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, 1 / max(
                _tree_distance(blocks[index - 1].container, block.container), 1
            )
        sibling_key = block.container.parent, block.container.tag
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], index, 0.5
        last_sibling[sibling_key] = index


def _tree_distance(left: Element, right: Element) -> int:
    for distance in range(_MAX_TREE_DISTANCE):
        if left is right:
            return distance
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
    return _MAX_TREE_DISTANCE
