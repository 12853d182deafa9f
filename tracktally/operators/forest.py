"""Batch inference with a random forest stored as a table of nodes.

Hundreds of trees are too many for one generated SQL expression, and joining rows to nodes would
shuffle every row once per tree and level. The forest is therefore broadcast after a size check,
and each task scores its Arrow batches with NumPy. Scoring uses bitsets, falling back to per-row
traversal if the trees are too deep or have too many distinct thresholds.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tracktally.operators.routing import (
    MAX_DEPTH,
    Route,
    get_bit_positions,
    build_route,
    rows_above,
    compute_decision_paths,
)
from tracktally.schemas import (
    DOUBLE,
    FEATURES,
    TREE_NODES_SCHEMA,
    require_columns,
    build_schema,
)
from tracktally.settings import ForestSettings

# Eight times the node count of 300 full trees of depth 10; about 200 MB once flattened.
MAX_NODES = 5_000_000

LEAF = -1

# These limit a task's bitsets to 64 MB and the path-indexed leaf lookup tables to 32 MB.
_ROWS_AT_ONCE = 1 << 14
_MAX_SPLIT_CONDITIONS = 1 << 15
_MAX_DECISION_PATHS = 1 << 22


@dataclass(frozen=True, eq=False)
class Forest:
    """A random forest's nodes, input feature order and optional training settings."""

    nodes: DataFrame
    features: tuple[str, ...] = FEATURES
    settings: ForestSettings | None = None
    example: Mapping[str, float] | None = None

    @property
    def n_trees(self) -> int:
        return len(self._arrays["roots"])

    def p_true(self, n_trees: int | None = None, zeroed: str | None = None) -> Column:
        """Return the probability that a row is a real object, averaged over the trees.

        `n_trees` uses only the lowest-numbered trees; `zeroed` names a feature to replace with 0.
        """
        scorer = (
            self._walker(n_trees) if self._routes is None else self._router(n_trees)
        )
        return scorer(
            *(F.lit(0.0) if name == zeroed else name for name in self.features)
        )

    def _router(self, n_trees: int | None) -> Callable[..., Column]:
        broadcast_routes = self._routes

        @F.arrow_udf(DOUBLE)
        def score_with_bitsets(*columns: pa.Array) -> pa.Array:
            thresholds, trees = broadcast_routes.value
            trees = trees[:n_trees]
            score_sum = np.zeros(len(columns[0]))
            for start in range(0, len(score_sum), _ROWS_AT_ONCE):
                chunk = slice(start, start + _ROWS_AT_ONCE)
                values = [
                    column[chunk].to_numpy(zero_copy_only=False) for column in columns
                ]
                bitsets = [*map(rows_above, values, thresholds)]
                goes_right = np.vstack([*bitsets, np.zeros(bitsets[0].shape[1], "<u8")])
                bit_positions = get_bit_positions(len(values[0]))
                for route, p_true in trees:
                    score_sum[chunk] += p_true.take(
                        compute_decision_paths(route, goes_right, *bit_positions)
                    )
            return pa.array(score_sum / len(trees))

        return score_with_bitsets

    def _walker(self, n_trees: int | None) -> Callable[..., Column]:
        broadcast_forest = self._broadcast

        @F.arrow_udf(DOUBLE)
        def score_with_traversal(*columns: pa.Array) -> pa.Array:
            forest = broadcast_forest.value
            feature = forest["feature"]
            threshold = forest["threshold"]
            child = forest["child"]
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            row_offsets = np.arange(0, values.size, len(columns))
            trees = list(zip(forest["roots"], forest["depths"]))[:n_trees]
            score_sum = np.zeros(len(values))
            for root, depth in trees:
                node = np.full(len(values), root)
                for _ in range(depth):
                    goes_left = values.take(
                        row_offsets + feature.take(node)
                    ) <= threshold.take(node)
                    node = child.take(2 * node + goes_left)
                score_sum += forest["p_true"].take(node)
            return pa.array(score_sum / len(trees))

        return score_with_traversal

    @property
    def base_value(self) -> float:
        """The baseline score before any split: the mean `p_true` of the root nodes."""
        return float(self._arrays["p_true"][self._arrays["roots"]].mean())

    def credits(self) -> Column:
        """Return each feature's contribution to a row's score, relative to `base_value`."""
        broadcast_forest = self._broadcast

        @F.arrow_udf(ArrayType(DOUBLE))
        def compute_contributions(*columns: pa.Array) -> pa.Array:
            forest = broadcast_forest.value
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            row_offsets = np.arange(0, values.size + 1, len(columns))
            contributions = np.zeros(values.size)
            for root, depth in zip(forest["roots"], forest["depths"]):
                node = np.full(len(values), root)
                for _ in range(depth):
                    value_idx = row_offsets[:-1] + forest["feature"].take(node)
                    goes_left = values.take(value_idx) <= forest["threshold"].take(node)
                    parent = node
                    node = forest["child"].take(2 * node + goes_left)
                    contributions[value_idx] += forest["p_true"].take(node) - forest[
                        "p_true"
                    ].take(parent)
            return pa.ListArray.from_arrays(
                row_offsets, contributions / len(forest["roots"])
            )

        return compute_contributions(*self.features)

    def check_input(self, df: DataFrame) -> None:
        """Raise `SchemaError` unless `df` has every feature that the forest requires."""
        require_columns(
            df, build_schema(**dict.fromkeys(self.features, DOUBLE)), "model input"
        )

    @cached_property
    def _arrays(self) -> dict[str, np.ndarray]:
        nodes = (
            self.nodes.select(*TREE_NODES_SCHEMA.names)
            .limit(MAX_NODES + 1)
            .toArrow()
            .to_pandas()
        )
        if not 0 < len(nodes) <= MAX_NODES:
            raise ValueError(f"A forest must have between 1 and {MAX_NODES:,} nodes")
        if not nodes.feature_no.between(LEAF, len(self.features) - 1).all():
            raise ValueError("The forest tests a feature that is not among its inputs")
        return _flatten_nodes(nodes.sort_values(["tree_no", "node_no"]))

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self.nodes.sparkSession.sparkContext.broadcast(self._arrays)

    @cached_property
    def _routes(self) -> Broadcast | None:
        routes = _build_routes(self._arrays, len(self.features))
        return routes and self.nodes.sparkSession.sparkContext.broadcast(routes)


def is_real(p_true: Column) -> Column:
    """Return the predicted class. A probability of exactly 0.5 is classified as negative."""
    return p_true > 0.5


def score(features: DataFrame, forest: Forest | None) -> DataFrame:
    """Replace the feature columns with `p_true` and `y_pred`, and rename the label to `y`.

    Return an empty DataFrame if `forest` is None.
    """
    if forest is None:
        features = features.limit(0)
        p_true = F.lit(None).cast(DOUBLE)
    else:
        forest.check_input(features)
        p_true = forest.p_true()
    return (
        features.withColumn("p_true", p_true)
        .withColumn("y_pred", is_real(F.col("p_true")))
        .withColumnRenamed("ground_truth", "y")
        .drop(*FEATURES)
    )


def score_with_mllib(features: DataFrame, model: Transformer) -> DataFrame:
    """Like `score`, but for any MLlib model or pipeline that adds a binary `prediction` column."""
    scored = model.transform(features).withColumn(
        "y_pred", F.col("prediction").cast("boolean")
    )
    passthrough_cols = [name for name in features.columns if name not in FEATURES]
    return scored.select(*passthrough_cols, "y_pred").withColumnRenamed(
        "ground_truth", "y"
    )


def score_variants(
    features: DataFrame, variant_col: str, variant_scores: Mapping[int | str, Column]
) -> DataFrame:
    """Score several variants in one pass, returning `y` and `y_pred` per input row and variant.

    `variant_col` holds the keys of `variant_scores`. Features are serialized to Python only once.
    """
    variant_structs = [
        F.struct(F.lit(variant).alias(variant_col), is_real(p_true).alias("y_pred"))
        for variant, p_true in variant_scores.items()
    ]
    scored = features.select("*", F.inline(F.array(*variant_structs)))
    return scored.withColumnRenamed("ground_truth", "y").drop(*FEATURES)


def _flatten_nodes(nodes: pd.DataFrame) -> dict[str, np.ndarray]:
    """Flatten the nodes into arrays. `child` holds (right, left) pairs; a leaf points to itself."""
    node_index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
    is_leaf = (nodes.feature_no == LEAF).to_numpy()

    def get_child_indices(child_col: str) -> np.ndarray:
        indices = node_index.get_indexer(
            pd.MultiIndex.from_frame(nodes[["tree_no", child_col]])
        )
        return np.where(is_leaf, np.arange(len(nodes)), indices)

    child = np.column_stack(
        [get_child_indices("right_no"), get_child_indices("left_no")]
    )
    roots = np.flatnonzero(nodes.node_no == 0)
    tree_idx, tree_numbers = pd.factorize(nodes.tree_no)
    if len(roots) != len(tree_numbers) or (child < 0).any():
        raise ValueError("The forest is incomplete: a root or a child node is missing")
    if np.bincount(np.append(child[~is_leaf], roots)).max() > 1:
        raise ValueError("The forest is malformed: a node can be reached in two ways")

    depths = np.zeros(len(roots), dtype=np.int64)
    frontier = roots
    while len(splits := frontier[~is_leaf[frontier]]):
        depths[np.unique(tree_idx[splits])] += 1
        frontier = child[splits].ravel()

    return {
        "roots": roots,
        "depths": depths,
        "tree": tree_idx,
        "feature": np.where(is_leaf, 0, nodes.feature_no).astype(np.int64),
        "threshold": nodes.threshold.to_numpy(),
        "child": child.ravel(),
        "p_true": nodes.p_true.to_numpy(),
    }


def _build_routes(
    forest: dict[str, np.ndarray], n_features: int
) -> tuple[list[np.ndarray], list[tuple[Route, np.ndarray]]] | None:
    """Return each feature's thresholds, and each tree's route and path-indexed `p_true` table.

    Return None if the forest is too large for bitset scoring or has a NaN threshold.
    """
    child = forest["child"].reshape(-1, 2)
    roots = forest["roots"]
    depths = forest["depths"]
    is_split = child[:, 0] != np.arange(len(child))
    if depths.max() > MAX_DEPTH or (1 << depths).sum() > _MAX_DECISION_PATHS:
        return None

    thresholds = []
    condition_ids = np.zeros(len(child), np.int64)
    for feature_no in range(n_features):
        uses_feature = is_split & (forest["feature"] == feature_no)
        values, value_idx = np.unique(
            forest["threshold"][uses_feature], return_inverse=True
        )
        condition_ids[uses_feature] = sum(map(len, thresholds)) + value_idx
        thresholds.append(values)
    if (
        condition_ids.max() >= _MAX_SPLIT_CONDITIONS
        or np.isnan(np.concatenate(thresholds)).any()
    ):
        return None

    # Nodes that are unreachable from any root keep heap index 0.
    heap_idx = np.zeros_like(condition_ids)
    levels = np.zeros_like(condition_ids)
    frontier = roots
    heap_idx[roots] = 1
    while len(splits := frontier[is_split[frontier]]):
        heap_idx[child[splits]] = 2 * heap_idx[splits, None] + [1, 0]
        levels[child[splits]] = levels[splits, None] + 1
        frontier = child[splits].ravel()

    order = np.lexsort((heap_idx, forest["tree"]))
    order = order[heap_idx[order] > 0]
    trees = []
    for nodes, depth in zip(
        np.split(order, np.flatnonzero(heap_idx[order] == 1)[1:]), depths
    ):
        splits = nodes[is_split[nodes]]
        leaves = nodes[~is_split[nodes]]
        p_true = np.zeros(1 << depth)
        p_true[(heap_idx[leaves] << depth - levels[leaves]) - len(p_true)] = forest[
            "p_true"
        ][leaves]
        trees.append(
            (build_route(heap_idx[splits], condition_ids[splits], depth), p_true)
        )
    return thresholds, trees
