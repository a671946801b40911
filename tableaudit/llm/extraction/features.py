"""DOM node features: tags, attribute tokens, subtree densities, depth and sibling statistics."""

from dataclasses import dataclass

import numpy as np

from tableaudit.llm.extraction.dom import HEADING_TAGS, INSET, ROOT, TEXT, Node
from tableaudit.llm.extraction.names import (
    BOILERPLATE_TOKEN_GROUPS,
    AMBIGUOUS_TOKENS,
    SITE_TOKENS,
    TOKEN_BITS,
    tokenize_names,
    token_bits,
)

MAIN_TAGS = frozenset({"article", "main"})
BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav", "search"}
)
TAG_GROUPS = (
    {ROOT},
    {TEXT},
    MAIN_TAGS,
    BOILERPLATE_TAGS - {"header", "form"},
    {"header"},
    {"form"},
    {"h1"},
    HEADING_TAGS - {"h1"},
    {"blockquote", "figcaption", "p", "pre"},
    {"dl", "ol", "table", "tbody", "tfoot", "thead", "tr", "ul"},
    {"dd", "dt", "li", "td", "th"},
    {INSET},
)
TAG_TO_GROUP = {
    tag: group_id for group_id, group in enumerate(TAG_GROUPS) for tag in group
}
# Elements that structure prose. Their text is attributed to the nearest non-prose ancestor, their container.
PROSE_TAGS = frozenset({TEXT, "figure"}.union(*TAG_GROUPS[6:]))
# Data table elements, and the name tokens that do not indicate a site header or footer when used on them.
TABLE_PARTS = frozenset({"tfoot", "th", "thead", "tr"})
TABLE_TOKENS = frozenset({"foot", "footer", "head", "header"})


@dataclass(frozen=True)
class Forest:
    """The nodes of multiple pages, flattened into shared arrays for vectorized processing."""

    nodes: list[Node]
    parent: np.ndarray
    root: np.ndarray
    depth: np.ndarray
    #: Node indices grouped by depth, starting at depth 1.
    levels: list[np.ndarray]

    @staticmethod
    def of(pages: list[list[Node]]) -> "Forest":
        """Build a forest from one or more parsed pages."""
        sizes = np.array([len(page) for page in pages])
        root = np.repeat(sizes.cumsum() - sizes, sizes)
        nodes = [node for page in pages for node in page]
        parent = root + [node.parent for node in nodes]
        depths = [-1] * len(nodes)
        for node_idx, parent_idx in enumerate(parent.tolist()):
            depths[node_idx] = depths[parent_idx] + 1
        levels = np.split(
            np.argsort(depths, kind="stable"), np.bincount(depths).cumsum()[:-1]
        )
        return Forest(nodes, parent, root, np.array(depths), levels[1:])

    def over_subtree(
        self, values: np.ndarray, combine: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate ``values`` over each node and all its descendants."""
        totals = values.astype(float)
        for level in reversed(self.levels):
            combine.at(totals, self.parent[level], totals[level])
        return totals

    def over_ancestry(
        self, values: np.ndarray, combine: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate ``values`` over each node and all its ancestors."""
        totals = values.astype(float)
        for level in self.levels:
            totals[level] = combine(totals[level], totals[self.parent[level]])
        return totals

    def over_siblings(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's siblings, excluding the node itself."""
        non_root_values = np.where(self.depth > 0, values, 0)
        return np.bincount(self.parent, non_root_values)[self.parent] - non_root_values


def extract_name_features(forest: Forest) -> np.ndarray:
    """Extract signals that a node is article content despite a boilerplate token in its name.

    The rows are: whether the boilerplate tokens occur only in the id, the fraction of id tokens that are site tokens,
    whether the id matches the node's heading, whether the boilerplate tokens are all common words, and whether they
    name a table part. The last row combines these into a flag for an *ambiguous* name, which may not be boilerplate.
    """
    features = np.zeros((6, len(forest.nodes)))
    for node_idx, node in enumerate(forest.nodes):
        if not (
            boilerplate := {
                token
                for token in tokenize_names(node.names)
                if TOKEN_BITS.get(token, 0) > 1
            }
        ):
            continue
        id_tokens = tokenize_names(node.anchor)
        is_id_only = (
            bool(id_tokens) and token_bits(node.names.replace(node.anchor, "", 1)) < 2
        )
        site_ratio = (
            sum(token in SITE_TOKENS for token in id_tokens) / len(id_tokens)
            if id_tokens
            else 1
        )
        id_in_heading = is_id_only and set(id_tokens) <= set(
            tokenize_names(_get_heading_text(forest, node_idx))
        )
        is_common = boilerplate <= AMBIGUOUS_TOKENS
        is_table_part = node.tag in TABLE_PARTS and boilerplate <= TABLE_TOKENS
        is_section = node.tag == "section" or node.tag in HEADING_TAGS
        is_topic = is_id_only and (
            (id_in_heading and site_ratio < 1)
            or (is_common and (id_in_heading or is_section))
        )
        features[:, node_idx] = (
            is_id_only,
            site_ratio,
            id_in_heading,
            is_common,
            is_table_part,
            is_topic or is_table_part,
        )
    return features


def _get_heading_text(forest: Forest, node_idx: int) -> str:
    """Return the heading text if the node is a heading or starts with one, otherwise an empty string."""
    for i in range(node_idx + 1, len(forest.nodes)):
        if forest.parent[i] != i - 1:
            break
        if forest.nodes[i - 1].tag in HEADING_TAGS:
            return forest.nodes[i].text
    return ""


def extract_node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix, with shape (n_features, n_nodes)."""
    nodes, parent = forest.nodes, forest.parent
    group = np.array([TAG_TO_GROUP.get(node.tag, len(TAG_GROUPS)) for node in nodes])
    counts = np.array(
        [(len(node.text), node.link_chars, 1 + node.inline_tags) for node in nodes]
    )
    # Inset text is already counted in its parent text block.
    counts[group == TAG_TO_GROUP[INSET]] = 0, 0, 1
    raw_bits = np.array([token_bits(node.names) if node.names else 0 for node in nodes])
    name_signals = extract_name_features(forest)
    is_ambiguous = _is_ambiguous(forest, group, raw_bits, name_signals[-1] > 0)
    name_bits = np.where(is_ambiguous, raw_bits & 1, raw_bits)
    chars, link_chars, n_tags = forest.over_subtree(counts).T
    link_density = _safe_divide(link_chars, chars)
    is_container = [node.tag not in PROSE_TAGS for node in nodes]
    container = forest.over_ancestry(
        np.arange(len(nodes)) * is_container, np.maximum
    ).astype(int)
    n_siblings = forest.over_siblings(np.ones(len(nodes)))
    sibling_chars = forest.over_siblings(chars)

    markup_features = [
        *(group == group_id for group_id in range(len(TAG_GROUPS))),
        *(name_bits >> bit & 1 for bit in range(1 + len(BOILERPLATE_TOKEN_GROUPS))),
        forest.over_ancestry(group == TAG_TO_GROUP["p"]),
        forest.depth,
    ]
    name_features = [*name_signals, forest.over_ancestry(is_ambiguous)]
    density_features = [
        chars,
        (chars / n_tags)[container],
        link_density,
        link_density[parent],
        link_density[parent[parent]],
        link_density[container],
    ]
    sibling_features = [
        n_siblings[container],
        _safe_divide(sibling_chars, n_siblings)[container],
        _safe_divide(forest.over_siblings(link_chars), sibling_chars),
    ]
    position_features = _extract_position_features(
        forest, group, name_bits, container, own_prose=counts[:, 0] - counts[:, 1]
    )
    return np.array(
        markup_features
        + name_features
        + density_features
        + sibling_features
        + position_features,
        np.float32,
    )


def _is_ambiguous(
    forest: Forest,
    group: np.ndarray,
    raw_bits: np.ndarray,
    has_ambiguous_name: np.ndarray,
) -> np.ndarray:
    """Flag ambiguously named nodes that are headings or inside main content, and contain no form or user comment."""
    comment_bit = TOKEN_BITS["comment"]
    is_form_or_comment = (group == TAG_TO_GROUP["form"]) | (
        (raw_bits & comment_bit > 0)
        & ~has_ambiguous_name
        & (group != TAG_TO_GROUP[INSET])
    )
    is_inside_main = (
        forest.over_ancestry((group == TAG_TO_GROUP["article"]) | (raw_bits == 1)) > 0
    )
    is_heading = np.isin(group, [TAG_TO_GROUP["h1"], TAG_TO_GROUP["h2"]])
    return (
        has_ambiguous_name
        & (is_inside_main | is_heading)
        & (forest.over_subtree(is_form_or_comment) == 0)
    )


def _extract_position_features(
    forest: Forest,
    group: np.ndarray,
    name_bits: np.ndarray,
    container: np.ndarray,
    own_prose: np.ndarray,
) -> list[np.ndarray]:
    """Extract each node's position relative to main content markers, boilerplate markers and the densest prose."""
    root = forest.root
    is_main = (group == TAG_TO_GROUP["article"]) | (name_bits == 1)
    is_landmark = np.isin(group, [TAG_TO_GROUP["nav"], TAG_TO_GROUP["header"]])
    is_boilerplate = is_landmark | (group == TAG_TO_GROUP["form"]) | (name_bits > 1)
    is_title = group == TAG_TO_GROUP["h1"]
    has_title = forest.over_subtree(is_title) > 0
    main_depth = forest.over_ancestry(is_main)

    # Down-weight text for each enclosing boilerplate marker. A marker around the whole page cancels out in the ratios.
    weighted = own_prose * 0.001 ** np.minimum(forest.over_ancestry(is_boilerplate), 8)
    container_prose = np.bincount(container, weighted, len(root))
    relative_density = _safe_divide(
        container_prose, forest.over_subtree(container_prose, np.maximum)[root]
    )
    max_subtree_density = forest.over_subtree(relative_density, np.maximum)
    prose, weighted_prose = forest.over_subtree(
        np.column_stack([own_prose, weighted])
    ).T

    # Ignore boilerplate markers that only wrap the whole article or its title.
    is_wrapper = (
        ~is_landmark & (max_subtree_density == 1) & (has_title | (prose == prose[root]))
    )
    is_title_wrapper = has_title & (main_depth > 0)
    boilerplate_depth = forest.over_ancestry(
        is_boilerplate & ~is_wrapper & ~is_title_wrapper
    )
    is_outside_main = _is_unrelated_to(forest, is_main & (boilerplate_depth == 0))
    is_title_container = (
        np.bincount(container, is_title & (boilerplate_depth == 0), len(root)) > 0
    )
    is_content_candidate = (boilerplate_depth == 0) & ~is_outside_main
    return [
        boilerplate_depth,
        main_depth,
        is_outside_main,
        _is_unrelated_to(forest, is_title_container) & (main_depth == 0),
        _is_unrelated_to(forest, relative_density == 1),
        _safe_divide(forest.over_subtree(own_prose * is_content_candidate), prose),
        _safe_divide(weighted_prose, weighted_prose[root])[container],
        relative_density[container],
        max_subtree_density[container],
    ]


def _is_unrelated_to(forest: Forest, is_target: np.ndarray) -> np.ndarray:
    """Flag nodes whose page has target nodes, none of which is the node itself, an ancestor or a descendant."""
    subtree_targets = forest.over_subtree(is_target)
    return (subtree_targets[forest.root] > 0) & (
        subtree_targets + forest.over_ancestry(is_target) == 0
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
    )
