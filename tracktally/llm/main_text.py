"""Extract the main text of web pages with a graphical model over their DOM trees.

Every node has one of three states: its subtree is all boilerplate, all content, or mixed.
Parent-child potentials let the surrounding region inform the labels of short or atypical nodes.
A text block is kept if its marginal probability of being content exceeds a threshold.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.llm.dom import TEXT_TAG, Node, parse
from tracktally.llm.frames import deterministic_sample, text_of, with_struct_fields
from tracktally.llm.page_features import build_node_profiles
from tracktally.llm.texts import map_texts
from tracktally.llm.tree_crf import TreeCrf

BOILERPLATE, CONTENT, MIXED = STATES = range(3)
MAX_TRAINING_PAGES = 1000
MAX_PAGE_CHARS = 200_000


def train_content_model(
    labelled: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_chars: int = MAX_PAGE_CHARS,
) -> TreeCrf:
    """Fit the model to at most `max_pages` labelled pages of at most `max_chars` each.

    `labelled` has each page's `html` and its main `text`, one block per line; nulls are treated as
    empty strings. A model trained on no pages extracts no text.
    """
    pages = labelled.select(
        text_of("html").alias("html"), text_of("text").alias("text")
    )
    eligible_pages = pages.filter(
        F.greatest(F.length("html"), F.length("text")) <= max_chars
    )
    sample = deterministic_sample(eligible_pages, max_pages).collect()
    trees = [parse(page.html) for page in sample]
    states = [
        state
        for nodes, page in zip(trees, sample)
        for state in _label_nodes(nodes, page.text)
    ]
    return TreeCrf.fit(*_encode_trees(trees), np.array(states, np.int64), len(STATES))


def extract_main_text(
    pages: DataFrame, model: TreeCrf, html: str = "html", min_probability: float = 0.5
) -> DataFrame:
    """Add each page's main `text`, one block per line, and the model's `confidence` in it.

    `confidence` is the expected fraction of the page's characters that were classified correctly.
    Null and empty pages give empty text with confidence 1. Long, deeply nested and malformed pages
    are parsed in full, duplicate rows are preserved, and empty input gives an empty result. Output
    columns replace input columns of the same name. No shuffle is required.
    """

    def extract_batch(htmls: pa.Array) -> list[tuple[str, float]]:
        trees = [parse(page) for page in htmls.to_pylist()]
        probabilities = iter(
            model.marginals(*_encode_trees(trees))[:, CONTENT].tolist()
        )
        blocks = (
            [(n.text, p) for n, p in zip(nodes, probabilities) if n.text]
            for nodes in trees
        )
        return [_select_content_blocks(page, min_probability) for page in blocks]

    return with_struct_fields(
        pages, map_texts(extract_batch, text_of(html), "text string, confidence double")
    )


def _select_content_blocks(
    blocks: Sequence[tuple[str, float]], min_probability: float
) -> tuple[str, float]:
    main_text = "\n".join(text for text, p in blocks if p > min_probability)
    expected_correct = sum(
        len(text) * (p if p > min_probability else 1 - p) for text, p in blocks
    )
    return main_text, (
        expected_correct / sum(len(text) for text, _ in blocks) if blocks else 1.0
    )


def _encode_trees(
    trees: Sequence[Sequence[Node]],
) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    parents, symbols, profile_ids = [], [], {}
    for nodes in trees:
        root = len(parents)
        parents += [-1, *(root + node.parent for node in nodes[1:])]
        symbols += [
            profile_ids.setdefault(profile, len(profile_ids))
            for profile in build_node_profiles(nodes)
        ]
    features = [profile.features() for profile in profile_ids]
    return np.array(parents, np.int64), np.array(symbols, np.int64), features


def _label_nodes(nodes: Sequence[Node], main_text: str) -> list[int]:
    """Label nodes from `main_text`. Among duplicate blocks, the most content-like match first."""
    unmatched_lines = Counter(" ".join(line.split()) for line in main_text.split("\n"))
    profiles = build_node_profiles(nodes)
    blocks = [idx for idx, node in enumerate(nodes) if node.tag == TEXT_TAG]
    content_chars = [0] * len(nodes)
    for idx in sorted(
        blocks, key=lambda i: (profiles[i].fenced, profiles[i].place != "inside")
    ):
        if unmatched_lines[nodes[idx].text] > 0:
            unmatched_lines[nodes[idx].text] -= 1
            content_chars[idx] = nodes[idx].n_chars
    for idx in range(len(nodes) - 1, 0, -1):
        content_chars[nodes[idx].parent] += content_chars[idx]
    return [
        BOILERPLATE if not n_chars else CONTENT if n_chars == node.n_chars else MIXED
        for node, n_chars in zip(nodes, content_chars)
    ]
