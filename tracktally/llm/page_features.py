"""Extract DOM node features for the content model."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from tracktally.llm.dom import BOILERPLATE_HINT, CONTENT_HINT, TEXT_TAG, Node

# Tags that structure text, as opposed to page layout tags.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre table "
    "tbody tfoot thead tr ul".split()
)


class NodeProfile(NamedTuple):
    """Node features, coarsely bucketed so that a batch of pages has few distinct profiles."""

    tag: str
    hint: str
    # Whether the node is within an element hinted as boilerplate (`fenced`) or content (`named`).
    fenced: bool
    named: bool
    # Position relative to the main container, the element with the most body text.
    place: str
    log_chars: int
    link_thirds: int

    def features(self) -> list[str]:
        """Return the names of the individual features and selected feature crosses."""
        kind = "text" if self.tag.startswith(TEXT_TAG) else "element"
        context = f"{kind} {self.place} fenced={self.fenced}"
        return [
            kind,
            f"tag={self.tag}",
            f"hint={self.hint} {self.place}",
            f"{kind} fenced={self.fenced}",
            f"{kind} {self.place}",
            f"{kind} chars={self.log_chars}",
            f"{kind} links={self.link_thirds}",
            context,
            f"{context} named={self.named}",
            f"{context} links={self.link_thirds}",
            f"{context} tag={self.tag}",
            f"{context} tag={self.tag} named={self.named}",
            f"{context} tag={self.tag} links={self.link_thirds}",
        ]


def build_node_profiles(nodes: Sequence[Node]) -> list[NodeProfile]:
    """Return a profile for each node in a page."""
    in_boilerplate, content_levels = _compute_ancestor_context(nodes)
    positions = _compute_relative_positions(
        nodes, _find_main_container(nodes, in_boilerplate, content_levels)
    )
    return [
        NodeProfile(
            (
                f"{TEXT_TAG} in {nodes[node.parent].tag}"
                if node.tag == TEXT_TAG
                else node.tag
            ),
            node.hint,
            is_boilerplate,
            content_level > 0,
            position,
            min(node.n_chars.bit_length(), 10),
            (3 * node.n_link_chars + node.n_chars // 2) // max(1, node.n_chars),
        )
        for node, is_boilerplate, content_level, position in zip(
            nodes, in_boilerplate, content_levels, positions
        )
    ]


def _compute_ancestor_context(nodes: Sequence[Node]) -> tuple[list[bool], list[int]]:
    """Return each node's boilerplate flag and content level, both inherited from its ancestors.

    The level is 2 within an `<article>`, 1 within an element with a content hint, and 0 otherwise.
    """
    # Page wrappers, such as a page-wide form or a "sidebar-left" layout, are not boilerplate.
    is_page_wrapper = [False] * len(nodes)
    half_page_chars = (nodes[0].n_chars - nodes[0].n_link_chars) / 2
    has_headline = [node.tag in ("h1", "main") for node in nodes]
    has_content = [False] * len(nodes)
    for idx in range(len(nodes) - 1, 0, -1):
        node = nodes[idx]
        has_content[node.parent] |= has_content[idx] or node.hint == CONTENT_HINT
        if has_headline[idx]:
            has_headline[node.parent] = True
            is_large = node.n_chars - node.n_link_chars > half_page_chars
            is_page_wrapper[idx] = node.tag != "header" and (
                is_large or has_content[idx] or node.tag in ("article", "main")
            )

    in_boilerplate, content_levels = [False], [0]
    for node, is_wrapper in zip(nodes[1:], is_page_wrapper[1:]):
        in_boilerplate.append(
            in_boilerplate[node.parent]
            or (node.hint == BOILERPLATE_HINT and not is_wrapper)
        )
        node_level = 2 if node.tag == "article" else int(node.hint == CONTENT_HINT)
        content_levels.append(max(content_levels[node.parent], node_level))
    return in_boilerplate, content_levels


def _find_main_container(
    nodes: Sequence[Node], in_boilerplate: Sequence[bool], content_levels: Sequence[int]
) -> int | None:
    """Return the index of the layout element whose own paragraphs score highest on text length.

    Boilerplate and link text are excluded from the score.
    """
    n_children = Counter(node.parent for node in nodes)
    containers, scores = [0], Counter()
    for idx, node in enumerate(nodes[1:], 1):
        is_text_wrapper = (
            n_children[idx] == 1 and nodes[idx + 1].tag == TEXT_TAG and not node.hint
        )
        is_prose = node.tag == TEXT_TAG or node.tag in _PROSE_TAGS or is_text_wrapper
        container = (
            containers[node.parent]
            if is_prose or content_levels[node.parent] == 2
            else idx
        )
        containers.append(container)
        if node.tag == TEXT_TAG and not in_boilerplate[idx]:
            headline_bonus = 300 * (
                nodes[node.parent].tag == "h1" and not node.n_link_chars
            )
            scores[container] += (
                node.n_chars - node.n_link_chars + headline_bonus
            ) * 4 ** content_levels[idx]
    return max(scores, key=scores.get, default=None)


def _compute_relative_positions(
    nodes: Sequence[Node], main_idx: int | None
) -> list[str]:
    if main_idx is None:
        return ["after"] * len(nodes)
    positions = {main_idx: "lead"}
    ancestor = nodes[main_idx].parent
    while ancestor >= 0:
        positions[ancestor], ancestor = "above", nodes[ancestor].parent

    main_node = nodes[main_idx]
    for idx, node in enumerate(nodes):
        if idx in positions:
            continue
        if (position := positions[node.parent]) == "above":
            position = "before" if idx < main_idx else "after"
            if node.parent == main_node.parent:
                matches_main = (node.tag, node.attributes) == (
                    main_node.tag,
                    main_node.attributes,
                )
                is_distinctive = node.attributes or node.tag == "section"
                position = (
                    "twin" if matches_main and is_distinctive else f"just {position}"
                )
        positions[idx] = "inside" if position == "lead" else position
    return [positions[idx] for idx in range(len(nodes))]
