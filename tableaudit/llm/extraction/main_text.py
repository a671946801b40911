"""Training the node classifier and decoding its predictions into each page's main text.

The classifier predicts the log-odds that each node contains main text. Thresholding nodes independently could keep a
paragraph inside a dropped sidebar, so each page is decoded jointly, as the most likely labeling in which every kept
node has a kept parent.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.columns import apply_arrow_udf, sanitize_utf8
from tableaudit.llm.extraction.boosting import BoostedTrees, fit_trees
from tableaudit.llm.extraction.dom import INSET, TEXT, get_block_text, parse
from tableaudit.llm.extraction.features import (
    BOILERPLATE_TAGS,
    Forest,
    extract_name_features,
    extract_node_features,
)
from tableaudit.llm.extraction.layouts import MAIN_LETTER, LayoutGenerator
from tableaudit.llm.extraction.names import token_bits
from tableaudit.llm.sampling import hash_sample

SAMPLE_PAGES = 150
NODES_PER_PAGE = 100
GENERATED_PAGES = 3_000
# Pages are batched for classification until the batch reaches this many nodes.
NODES_PER_FOREST = 20_000
EXAMPLES_SCHEMA = "array<struct<features: array<float>, label: boolean>>"


def fit_extractor(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    generated_pages: int = GENERATED_PAGES,
    nodes_per_page: int = NODES_PER_PAGE,
) -> BoostedTrees:
    """Fit the classifier on ``generated_pages`` synthetic pages and a sample of ``sample_pages`` real pages.

    Sampled pages are labeled from their markup, so only those that mark up an article are used. At most
    ``nodes_per_page`` evenly spaced nodes per page are collected to the driver. Null and duplicate pages add no
    examples, and with empty input the classifier is trained on synthetic pages only.
    """
    sample = hash_sample(
        pages.select(sanitize_utf8("html").alias("html")), sample_pages
    )
    examples = sample.select(
        F.inline(
            apply_arrow_udf(
                _extract_labeled_examples,
                EXAMPLES_SCHEMA,
                "html",
                F.lit(nodes_per_page),
            )
        )
    ).toArrow()

    generator = LayoutGenerator(seed=0)
    forest = Forest.of([parse(generator.page()) for _ in range(generated_pages)])
    features = extract_node_features(forest)
    labels = (
        forest.over_subtree(
            np.array([MAIN_LETTER in node.text for node in forest.nodes])
        )
        > 0
    )
    sample_features = (
        np.array(examples["features"].to_pylist(), np.float32)
        .reshape(-1, len(features))
        .T
    )
    return fit_trees(
        np.hstack([features, sample_features]),
        np.concatenate([labels, examples["label"].to_numpy()]),
    )


def extract_main_text(pages: DataFrame, classifier: BoostedTrees) -> DataFrame:
    """Add or overwrite a ``text`` column with the main text extracted from each row's full ``html``.

    Character references are decoded, whitespace and line breaks within a block collapse to one space, and blocks are
    joined by blank lines in document order. Scripts, styles, controls and hidden elements are always excluded.
    Malformed markup is parsed on a best-effort basis; null pages and pages with no main text yield an empty string.
    Nodes with even odds are dropped. Only ``html`` is read, so duplicate rows get the same text. Empty input yields
    no rows.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            extract_main_texts((html.as_py() for html in htmls), classifier),
            pa.string(),
        )

    return pages.withColumn("text", extract(sanitize_utf8("html")))


def extract_main_texts(htmls: Iterable[str], classifier: BoostedTrees) -> Iterator[str]:
    """Yield the main text of each page."""
    for forest in _iter_forests(htmls):
        blocks_by_root = {root: [] for root in np.flatnonzero(forest.depth == 0)}
        keep_mask = decode(forest, classifier.log_odds(extract_node_features(forest)))
        for node_idx in np.flatnonzero(keep_mask):
            if (node := forest.nodes[node_idx]).tag == TEXT:
                blocks_by_root[forest.root[node_idx]].append(
                    get_block_text(node, keep_mask[node_idx + 1 :])
                )
        yield from map("\n\n".join, blocks_by_root.values())


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the keep mask that maximizes total log-odds, subject to no kept node having a dropped ancestor.

    A node's score is its own log-odds plus the positive scores of its children.
    """
    scores = log_odds.astype(float)
    for level in reversed(forest.levels):
        np.add.at(scores, forest.parent[level], np.maximum(scores[level], 0))
    return forest.over_ancestry(scores, np.minimum) > 0


def _iter_forests(htmls: Iterable[str]) -> Iterator[Forest]:
    pages, n_nodes = [], 0
    for html in htmls:
        pages.append(parse(html))
        n_nodes += len(pages[-1])
        if n_nodes >= NODES_PER_FOREST:
            yield Forest.of(pages)
            pages, n_nodes = [], 0
    if pages:
        yield Forest.of(pages)


def _extract_labeled_examples(html: str, most: int) -> list[tuple[np.ndarray, bool]]:
    """Return up to ``most`` (features, label) pairs if the page has exactly one ``article`` outside its boilerplate.

    That article is labeled as the main text. Insets and ambiguously named subtrees are excluded, because they cannot
    be labeled from markup alone.
    """
    forest = Forest.of([parse(html)])
    tags = np.array([node.tag for node in forest.nodes])
    is_boilerplate = np.array(
        [
            node.tag in BOILERPLATE_TAGS or token_bits(node.names) > 1
            for node in forest.nodes
        ]
    )
    is_outside_boilerplate = (
        forest.over_ancestry(is_boilerplate & (forest.over_subtree(tags == "h1") == 0))
        == 0
    )
    is_article = (tags == "article") & is_outside_boilerplate
    if is_article.sum() != 1:
        return []
    has_text = np.array([bool(node.text) for node in forest.nodes])
    labels = (
        forest.over_subtree(
            has_text & is_outside_boilerplate & (forest.over_ancestry(is_article) > 0)
        )
        > 0
    )
    sample_idx = np.unique(np.linspace(0, len(labels) - 1, most).astype(int))
    sample_idx = sample_idx[
        forest.over_ancestry(extract_name_features(forest)[-1] + (tags == INSET))[
            sample_idx
        ]
        == 0
    ]
    return list(
        zip(
            extract_node_features(forest).T[sample_idx],
            labels[sample_idx].tolist(),
            strict=True,
        )
    )
