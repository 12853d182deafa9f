import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_df, generate_text, read_sample_rows
from tracktally.llm import near_duplicates
from tracktally.llm.components import connected_components
from tracktally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tracktally.llm.queries import near_duplicate_components
from tracktally.llm.shingles import (
    SimilaritySettings,
    compute_fingerprints,
    sketch_distance,
)


def get_shingles(text, n):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n])
        for i in range(max(len(words) - n + 1, min(len(words), 1)))
    }


def brute_force_components(nodes, edges):
    component = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if component[edge[0]] != component[edge[1]]
    ]:
        for a, b in unmerged_edges:
            component[a] = component[b] = min(component[a], component[b])
    return component


def brute_force_duplicate_groups(docs, n):
    shingle_sets = [(doc_id, get_shingles(text, n)) for doc_id, text in docs]
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(sets_with_id, 2)
        if (n_shared := len(shingles_a & shingles_b))
        and 100 * n_shared >= 80 * len(shingles_a | shingles_b)
    ]
    component = brute_force_components([doc_id for doc_id, _ in sets_with_id], edges)
    return [
        (i, len(shingles), component.get(i), component.get(i) == i)
        for i, shingles in shingle_sets
    ]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def test_edge_cases_match_brute_force(spark):
    numbered_words = [f"w{i}" for i in range(200)]
    long_text = generate_text(1, 200_000)
    docs = [
        *[(1, None), (2, None), (3, ""), (4, " \t\n")],
        *[
            (5, "Two words"),
            (6, " two\x0bWORDS "),
            (7, "two words more"),
            (8, "two\xa0words"),
        ],
        *[(9, "É a b c d"), (10, "é a b c d"), (11, "la " * 50), (12, "la " * 9)],
        *[(13, " ".join(numbered_words[:104])), (14, " ".join(numbered_words[:84]))],
        *[(15, " ".join(numbered_words[96:])), (16, " ".join(numbered_words[117:]))],
        *[(17, long_text), (-18, apply_random_edits(long_text, 1, 500))],
        *[
            (19, generate_text(2, 60)),
            (19, generate_text(2, 60)),
            (20, generate_text(2, 60)),
            (20, generate_text(3, 60)),
        ],
        *[(21, generate_text(3, 60)), (None, generate_text(3, 60))],
    ]
    actual = near_duplicate_groups(create_df(spark, docs)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        brute_force_duplicate_groups(docs, 5), key=str
    )
    component = {row.doc_id: row.component_id for row in actual}
    assert (component[14], component[16]) == (
        13,
        16,
    ), "exactly 80% links, and 79% does not"


def test_near_threshold_and_boilerplate_docs_match_brute_force_with_small_tiles(
    spark, tiny_limits
):
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 80)
    words = generate_text(3, 400).split()
    texts = [
        *(apply_random_edits(base_text, seed, 1 + seed % 3) for seed in range(90)),
        *(
            f"{boilerplate} {generate_text(100 + seed, 2 + seed % 30)}"
            for seed in range(90)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 9)),
        *[generate_text(4, 30)] * 100,
    ]
    random.Random(0).shuffle(texts)
    docs = list(enumerate(texts))
    groups_df = near_duplicate_groups(
        create_df(spark, docs).repartition(5), tile_rows=16
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(docs, 5)


def test_shared_boilerplate_does_not_trigger_pairwise_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_pairs_still_apart = near_duplicates._pairs_still_apart

    def spy_pairs_still_apart(members_df, unmerged_groups_df, *args):
        comparison_counts.extend(
            group.n * group.n_apart for group in unmerged_groups_df.collect()
        )
        return original_pairs_still_apart(members_df, unmerged_groups_df, *args)

    monkeypatch.setattr(near_duplicates, "_pairs_still_apart", spy_pairs_still_apart)
    docs = [
        (i, f"{generate_text(0, 100)} {generate_text(i, 40)}") for i in range(1, 3000)
    ]
    groups_df = near_duplicate_groups(
        create_df(spark, [*docs, (0, docs[0][1] + " ba")]), tile_rows=8
    )
    assert groups_df.filter("NOT kept").collect() == [(1, 136, 0, False)]
    assert sum(comparison_counts) < len(docs)


def test_deduplication_keeps_one_row_per_group_and_preserves_conflicting_columns(spark):
    text = generate_text(1, 200)
    rows = [
        *[
            (3, apply_random_edits(text, 1, 1), "a", 0),
            (1, text, "b", 0),
            (1, text, "b", 0),
        ],
        *[(2, None, "c", 0), (None, text, "d", 0)],
    ]
    docs_df = create_df(spark, rows, "id long, body string, kept string, text int")
    deduplicated_df = drop_near_duplicates(docs_df, doc_id="id", text="body")
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.kept for row in deduplicated_df.collect()) == ["b", "c", "d"]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_root):
    expected = brute_force_duplicate_groups(
        read_sample_rows(data_root, "documents", "doc_id", "text"), 4
    )
    assert (
        sorted(near_duplicate_components(spark, f"{data_root}/sf0.01").collect())
        == expected
    )


def test_connected_components_handles_shuffled_chain_star_and_self_loops(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_df(spark, edges * 2, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_half_key_collision_rate_matches_theoretical_probability():
    similarity = SimilaritySettings(shingle_words=1)
    words = [[f"{pair}x{i}" for i in range(100)] for pair in range(400)]
    full_fingerprints = compute_fingerprints(
        pa.array(" ".join(row) for row in words), similarity
    )
    prefix_fingerprints = compute_fingerprints(
        pa.array(" ".join(row[:80]) for row in words), similarity
    )
    collisions = np.array(
        [
            [a[2] == b[2], a[3] == b[3]]
            for a, b in zip(full_fingerprints, prefix_fingerprints)
        ]
    )
    assert collisions.mean() == pytest.approx(0.8**3, abs=0.02)
    assert collisions.any(axis=2).all() and similarity.miss_probability() < 1e-5


def test_sketch_distance_is_lower_bound_on_symmetric_difference():
    texts = [
        apply_random_edits(generate_text(1, n), n, n // 40)
        for n in (3, 100, 126, 140, 500, 530, 3000)
    ]
    fingerprints = compute_fingerprints(pa.array(texts), SimilaritySettings())
    for (a, fingerprint_a), (b, fingerprint_b) in combinations(
        zip(texts, fingerprints), 2
    ):
        assert sketch_distance(fingerprint_a[4], fingerprint_b[4]) <= len(
            get_shingles(a, 5) ^ get_shingles(b, 5)
        )


def test_no_keys_sketches_or_texts_are_broadcast(spark, monkeypatch):
    broadcast_columns = set()
    original_materialize = near_duplicates.materialize

    def record_broadcast_columns(plan):
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        if plan.nodeName() == "BroadcastHashJoin":
            build_side = children[plan.buildSide().toString() == "BuildRight"]
            broadcast_columns.update(build_side.schema().fieldNames())
        for child in children:
            record_broadcast_columns(child)

    def spy_materialize(df):
        record_broadcast_columns(df._jdf.queryExecution().sparkPlan())
        return original_materialize(df)

    monkeypatch.setattr(near_duplicates, "materialize", spy_materialize)
    docs = [
        (seed, apply_random_edits(generate_text(1, 200), seed, 1)) for seed in range(20)
    ]
    actual = near_duplicate_groups(create_df(spark, docs)).collect()
    assert sorted(map(tuple, actual)) == brute_force_duplicate_groups(docs, 5)
    assert not broadcast_columns & {
        "key",
        "rights",
        "sketch",
        "pivot_sketch",
        "first",
        "second",
    }
