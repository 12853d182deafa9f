import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df, read_sample_rows
from tracktally.llm.binary_codes import MultiIndex
from tracktally.llm.neighbours import (
    build_index,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from tracktally.llm.queries import embedding_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, query_ids, k=10):
    for query_id, query in (row for row in rows if row[0] in query_ids):
        nearest = sorted(
            (math.dist(query, vector), i) for i, vector in rows if i != query_id
        )
        yield from (
            (query_id, rank, i, score) for rank, (score, i) in enumerate(nearest[:k], 1)
        )


def test_multi_index_returns_exactly_the_codes_within_hamming_radius():
    rng = np.random.default_rng(0)
    bits = rng.random((3000, 64)) < rng.random((3000, 1)) / 2
    codes = np.packbits(bits, axis=1).view(np.uint16)
    index = MultiIndex(codes)
    distances = (bits != bits[0]).sum(axis=1)
    for radius in (0, 3, 4, 7, 8, 19, 64):
        assert (
            index.within(codes[0], radius).tolist()
            == np.flatnonzero(distances <= radius).tolist()
        )
    for n_rows in (1, 50, 5000):
        radius = np.sort(distances)[min(n_rows, 3000) - 1]
        assert (
            index.nearest(codes[0], n_rows).tolist()
            == np.flatnonzero(distances <= radius).tolist()
        )


@pytest.mark.parametrize("n_dimensions", [4, 48])
def test_sharded_index_recall_on_clusters_with_varying_norms(spark, n_dimensions):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, n_dimensions)) * rng.uniform(0.2, 3, (12, 1)) + 5
    points = centres[rng.integers(12, size=12_000)] + rng.normal(
        size=(12_000, n_dimensions)
    )
    vectors_df = create_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors_df, shard_rows=6000)
    queries_df = vectors_df.filter("vec_id % 200 = 0")
    assert index.rows.count() == 12_000 and index.n_shards == 2
    assert (
        recall(
            nearest_neighbours(index, queries_df), exact_neighbours(index, queries_df)
        )
        >= 0.9
    )


def test_handles_invalid_vectors_ties_and_conflicting_columns(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (-5, [0.0, 2.0]),
        *((i, [3.0, 4.0]) for i in range(10, 40)),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *valid_rows,
        *valid_rows[:3],
        *enumerate(invalid_vectors, 1),
        (None, [1.0, 0.0]),
    ]
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"code": F.lit(1), "score": F.lit("x")}
    )
    index = build_index(vectors_df, shard_rows=8)
    queries_df = vectors_df.filter("vec_id <= 10")
    expected = sorted(brute_force_neighbours(valid_rows, {-5, 0, 10}))
    for search in (nearest_neighbours, exact_neighbours):
        assert np.array(sorted(search(index, queries_df).collect())) == pytest.approx(
            np.array(expected)
        )
    assert {
        row.query_id
        for row in nearest_neighbours(index, queries_df, radius=0).collect()
    } == {10}


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_returns_all_neighbours_when_fewer_than_k_rows(spark, n_rows):
    vectors_df = create_df(
        spark, [(i, [1.0, i]) for i in range(n_rows)], VECTORS_SCHEMA
    )
    assert nearest_neighbours(build_index(vectors_df), vectors_df).count() == n_rows * (
        n_rows - 1
    )


def test_query_has_exact_scores_and_high_recall(spark, data_root):
    rows = read_sample_rows(data_root, "embeddings", "vec_id", "embedding")
    expected = {
        (q, i) for q, _, i, _ in brute_force_neighbours(rows, range(0, len(rows), 100))
    }
    actual = embedding_neighbours(spark, f"{data_root}/sf0.01").collect()
    vectors_by_id = dict(rows)
    assert len(actual) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.9 * len(
        expected
    )
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors_by_id[row.query_id], vectors_by_id[row.vec_id]), 1e-12
        )
