"""The skew-resistant operators return the same results as their naive equivalents."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import group_by_key
from tests.support import assert_rows_equal, index_by_key, records
from tracktally.distributed.joins import join_lookup_table
from tracktally.distributed.ordering import (
    with_previous,
    with_running_totals,
    with_shuffled_index,
)
from tracktally.distributed.quantiles import QUARTILES, exact_quantiles


def create_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_above_broadcast_limit(spark, tiny_limits, how):
    keys = [1] * 40 + [2] * 30 + [None] * 20 + [3] * 10 + [5] * 9 + list(range(4, 20))
    df = create_df(spark, key=keys, row=range(len(keys)))
    lookup_df = create_df(spark, key=range(1, 20, 2), value=range(10))
    assert_rows_equal(
        join_lookup_table(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "positions", [range(1, 200), range(-3000, 3000, 7)], ids=["dense", "sparse"]
)
def test_previous_row_across_buckets(spark, tiny_limits, positions):
    rng = random.Random(1)
    df = create_df(
        spark,
        group=[rng.choice("aaaabc") for _ in positions],
        position=positions,
        value=[rng.choice([None, rng.random()]) for _ in positions],
    )
    actual = records(
        with_previous(df, ["group"], "position", ["value"]).orderBy("position")
    )
    assert len(actual) == len(positions)
    for group in group_by_key(actual, "group").values():
        expected = [None] + [{"value": row["value"]} for row in group[:-1]]
        assert [row["previous"] for row in group] == expected


def test_running_totals_across_buckets(spark, tiny_limits):
    rng = random.Random(2)
    df = create_df(
        spark,
        group=[rng.choice("aaaabc") for _ in range(300)],
        value=[1e9 + rng.random() for _ in range(300)],
        n=[rng.randint(0, 5) for _ in range(300)],
    )
    actual = records(
        with_running_totals(df, ["group"], ["value"], ["n"]).orderBy("value")
    )
    assert len(actual) == 300
    for group in group_by_key(actual, "group").values():
        expected = list(accumulate(row["n"] for row in group))
        assert [row["n_so_far"] for row in group] == expected
        assert {row["n_in_all"] for row in group} == {expected[-1]}


def test_shuffled_index_is_dense_and_independent_of_partitioning(spark):
    df = create_df(spark, group=["a"] * 3000 + ["b"] * 5, key=range(3005))
    actual = records(with_shuffled_index(df, ["key"], ["group"]))
    for group in group_by_key(actual, "group").values():
        assert sorted(row["index"] for row in group) == list(range(len(group)))
    assert_rows_equal(
        with_shuffled_index(df.repartition(5), ["key"], ["group"]), actual
    )


def test_exact_quantiles_of_large_groups(spark):
    rng, n = np.random.default_rng(3), 60_002
    columns = {
        "smooth": rng.normal(size=n),
        "heavy_tailed": rng.standard_cauchy(size=n),
        "rising": np.arange(n, dtype=float),
        "few_values": rng.integers(0, 4, n).astype(float),
        "two_halves": np.arange(n) % 2 * 100.0,
        "constant": np.full(n, 0.1),
        "mostly_missing": np.where(rng.random(n) < 0.001, rng.normal(size=n), np.nan),
        "missing": np.full(n, np.nan),
    }
    group_ids = np.repeat([0, 1, 2, 3], [50_000, 9_999, 2, 1])
    arrays = {
        name: pa.array(values, from_pandas=True) for name, values in columns.items()
    }
    df = create_df(spark, group=group_ids, **arrays).repartition(6)
    actual = index_by_key(exact_quantiles(df, ["group"], list(columns)), "group")
    assert len(actual) == 4
    for group_id, row in actual.items():
        for name, values in columns.items():
            non_null_values = values[(group_ids == group_id) & ~np.isnan(values)]
            assert row[f"{name}_count"] == len(non_null_values)
            if len(non_null_values):
                expected = np.quantile(non_null_values, QUARTILES).tolist()
                assert row[f"{name}_quantiles"] == pytest.approx(expected, rel=1e-14)
            else:
                assert row[f"{name}_quantiles"] is None
