"""Tests for loading, validating and scoring with random forests."""

import random

import pytest
from pyspark.ml.feature import SQLTransformer

from tests import brute_force, orchard
from tests.support import assert_rows_equal, records
from tracktally.operators.features import prepare_features
from tracktally.operators.forest import Forest, score, score_with_mllib
from tracktally.schemas import (
    FEATURE_ROWS_SCHEMA,
    FEATURES,
    TREE_NODES_SCHEMA,
    SchemaError,
)
from tracktally.settings import ForestSettings
from tracktally.sources.tables import from_records
from tracktally.storage.registry import load_model, read_forest, save_model

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=6, max_depth=5)
GRID = [-1.0, -0.5, 0.0, 0.1 + 0.2, 0.3, 1.0]


def make_random_tree(rng, tree_no: int) -> list[dict]:
    """Build an unbalanced tree of depth 0 (a single leaf) to 10, with sparse node numbers."""
    node_numbers = iter(rng.sample(range(1, 10**12), 2048))

    def build_subtree(node_no, depth):
        if depth == 10 or rng.random() < 0.3:
            return [(node_no, -1, 0.0, -1, -1, rng.random())]
        left = next(node_numbers)
        right = next(node_numbers)
        split = (
            node_no,
            rng.randrange(len(FEATURES)),
            rng.choice(GRID),
            left,
            right,
            0.5,
        )
        return [
            split,
            *build_subtree(left, depth + 1),
            *build_subtree(right, depth + 1),
        ]

    return [
        dict(zip(TREE_NODES_SCHEMA.names, (tree_no, *node)))
        for node in build_subtree(0, 0)
    ]


@pytest.fixture(scope="module")
def grid_rows():
    """Return feature rows whose values often equal a split threshold."""
    rng = random.Random(5)
    return [
        {"row_seq": n} | {name: rng.choice(GRID) for name in FEATURES}
        for n in range(200)
    ]


def test_scores_match_brute_force_tree_traversal(spark, grid_rows):
    rng = random.Random(4)
    nodes = [
        node for tree_no in range(0, 120, 10) for node in make_random_tree(rng, tree_no)
    ]
    rng.shuffle(nodes)
    scored_df = score(
        from_records(spark, grid_rows, FEATURE_ROWS_SCHEMA),
        orchard.forest(spark, nodes),
    )
    expected = [
        {"row_seq": row["row_seq"], "p_true": brute_force.p_true(nodes, row)}
        for row in grid_rows
    ]
    assert_rows_equal(scored_df, expected, tolerance=1e-12)


def test_probability_of_exactly_half_predicts_false(spark, grid_rows):
    forest = orchard.forest(spark, orchard.make_stump("area", 0.0, 0.5, 0.5000001))
    scored_df = score(from_records(spark, grid_rows, FEATURE_ROWS_SCHEMA), forest)
    assert_rows_equal(
        scored_df,
        [{"row_seq": r["row_seq"], "y_pred": r["area"] > 0} for r in grid_rows],
    )


def test_missing_feature_raises_schema_error(spark, grid_rows):
    df = from_records(spark, grid_rows, FEATURE_ROWS_SCHEMA).drop("velocity")
    with pytest.raises(SchemaError, match="velocity is missing"):
        score(df, orchard.forest(spark, orchard.GOOD_MODEL))


@pytest.mark.parametrize(
    ("nodes", "message"),
    [
        ([], "between 1 and"),
        (orchard.GOOD_MODEL[:2], "incomplete"),
        (orchard.GOOD_MODEL[1:], "incomplete"),
        (orchard.changed(orchard.GOOD_MODEL, left_no=0), "malformed"),
        (orchard.changed(orchard.GOOD_MODEL, feature_no=12), "not among its inputs"),
    ],
)
def test_rejects_invalid_forest(spark, nodes, message):
    with pytest.raises(ValueError, match=message):
        orchard.forest(spark, nodes).p_true()


def test_scoring_accepts_any_mllib_transformer(spark, grid_rows):
    model = SQLTransformer(
        statement="SELECT *, double(area > 0) AS prediction FROM __THIS__"
    )
    scored_df = score_with_mllib(
        from_records(spark, grid_rows, FEATURE_ROWS_SCHEMA), model
    )
    assert_rows_equal(
        scored_df,
        [{"row_seq": r["row_seq"], "y_pred": r["area"] > 0} for r in grid_rows],
    )


def test_imported_forest_preserves_its_feature_order(spark, tmp_path, grid_rows):
    tree = [
        (0, 1, 0.0, 1, 2, 0.5),
        (1, -1, -2.0, -1, -1, 0.25),
        (2, -1, -2.0, -1, -1, 0.75),
    ]
    nodes = [
        dict(zip(TREE_NODES_SCHEMA.names, (tree_no, *node)))
        for tree_no in (0, 1)
        for node in tree
    ]
    path = f"{tmp_path}/outside"
    from_records(spark, nodes, TREE_NODES_SCHEMA).write.parquet(path)
    with pytest.raises(ValueError, match="colour"):
        read_forest(spark, path, ["scores", "colour"])
    save_model(read_forest(spark, path, ["scores", "area"]), str(tmp_path))
    scored_df = score(
        from_records(spark, grid_rows, FEATURE_ROWS_SCHEMA),
        load_model(spark, str(tmp_path)),
    )
    expected = [
        {"row_seq": r["row_seq"], "p_true": 0.25 + (r["area"] > 0) / 2}
        for r in grid_rows
    ]
    assert_rows_equal(scored_df, expected)


def test_bitset_scoring_exactly_matches_tree_traversal(spark, grid_rows, monkeypatch):
    rng = random.Random(6)
    nodes = [node for tree_no in range(12) for node in make_random_tree(rng, tree_no)]
    splits = [
        (n, n % 12, rng.choice(GRID), 2 * n + 1, 2 * n + 2, 0.5) for n in range(200)
    ]
    leaves = [(n, -1, 0.0, -1, -1, rng.random()) for n in range(200, 401)]
    nodes += [
        dict(zip(TREE_NODES_SCHEMA.names, (12, *node))) for node in splits + leaves
    ]
    special_values = [None, float("nan"), float("inf"), float("-inf"), -0.0]
    rows = [
        row | {rng.choice(FEATURES): rng.choice(special_values)} for row in grid_rows
    ]
    rows = from_records(spark, rows, FEATURE_ROWS_SCHEMA).coalesce(1)

    with monkeypatch.context() as patch:
        patch.setattr("tracktally.operators.forest.MAX_DEPTH", 0)
        traversal_scores = records(score(rows, orchard.forest(spark, nodes)))
    monkeypatch.setattr(Forest, "_walker", None)
    monkeypatch.setattr("tracktally.operators.forest._ROWS_AT_ONCE", 130)
    assert_rows_equal(
        score(rows, orchard.forest(spark, nodes)), traversal_scores, tolerance=0
    )
