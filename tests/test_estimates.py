"""Approximate results stay within their documented error bounds."""

import math
import random
from statistics import fmean, pvariance

import numpy as np
import pyarrow as pa
import pytest

from tests import orchard
from tests.brute_force import group_by_key
from tests.support import (
    assert_rows_equal,
    index_by_key,
    records,
    run_sql,
    write_tables,
)
from tracktally.operators.bootstrap import bootstrap_mean
from tracktally.plans.run_history import estimate_coverage
from tracktally.queries import features, features_sql, runs, runs_sql
from tracktally.schemas import FEATURES, MEASUREMENTS
from tracktally.storage.table import open_table


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, odd_tables):
    """Write the edge-case history plus a recording long enough to make its sketches lossy."""
    history = odd_tables["history_detections"] + orchard.recording(
        "very long.csv", 2500, 0.05
    )
    return write_tables(tmp_path_factory.mktemp("long"), history_detections=history)


@pytest.fixture(scope="module")
def unscaled(data_dir):
    return group_by_key(
        run_sql(data_dir, features_sql.UNSCALED_FEATURES).to_pylist(), "source_file"
    )


def assert_close_in_rank(estimate, rows, column):
    values = sorted(row[column] for row in rows if row[column] is not None)
    n = len(values)
    assert estimate["n_values"] == n
    for name, quantile in (
        [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)] if values else []
    ):
        lower_bound = values[max(1, math.floor((quantile - 0.001) * n)) - 1]
        upper_bound = values[min(n, math.ceil((quantile + 0.001) * n) + 1) - 1]
        assert lower_bound - 1e-9 <= estimate[name] <= upper_bound + 1e-9


def test_approximate_measurement_quartiles(spark, data_dir, unscaled):
    estimates_df = features.approx_recording_quartiles(spark, data_dir)
    actual = index_by_key(estimates_df, "source_file", "measurement")
    assert set(actual) == {
        (file, column)
        for file, rows in unscaled.items()
        for column in MEASUREMENTS
        if any(row[column] is not None for row in rows)
    }
    for (file, column), estimate in actual.items():
        assert_close_in_rank(estimate, unscaled[file], column)


def test_approximate_features_are_scaled_with_saved_quartiles(
    spark, data_dir, unscaled, tmp_path
):
    result_df = features.approx_prepare_features(spark, data_dir, str(tmp_path))
    saved_quartiles = index_by_key(
        open_table(spark, str(tmp_path)).read(), "source_file", "feature"
    )
    for (file, column), estimate in saved_quartiles.items():
        assert_close_in_rank(estimate, unscaled[file], column)

    def scale(row, column):
        quartiles = saved_quartiles[row["source_file"], column]
        return (row[column] - quartiles["q50"]) / quartiles["divisor"]

    expected = [
        {
            name: scale(row, name) if name in FEATURES else row[name]
            for name in result_df.columns
        }
        for rows in unscaled.values()
        for row in rows
        if row["complete"]
    ]
    assert_rows_equal(result_df, expected)


def test_distinct_counts_of_small_runs_are_nearly_exact(spark, odd_dir, odd_tables):
    actual = index_by_key(runs.approx_run_object_counts(spark, odd_dir), "run_id")
    for run_id, rows in group_by_key(odd_tables["run_predictions"], "run_id").items():
        assert actual[run_id]["n_rows"] == len(rows)
        assert abs(actual[run_id]["n_names"] - len(group_by_key(rows, "name"))) <= 2
        assert (
            abs(
                actual[run_id]["n_objects"]
                - len(group_by_key(rows, "name", "object_id"))
            )
            <= 2
        )


def test_distinct_counts_of_large_runs_are_within_five_percent_and_ignore_duplicates(
    spark,
):
    df = spark.range(300_000).selectExpr(
        "1 AS run_id", "string(id div 6) AS name", "id % 6 AS object_id"
    )
    baseline = estimate_coverage(df).first()
    duplicated = estimate_coverage(df.union(df)).first()
    assert (baseline.n_names, baseline.n_objects) == pytest.approx(
        (50_000, 300_000), rel=0.05
    )
    assert (duplicated.n_names, duplicated.n_objects) == (
        baseline.n_names,
        baseline.n_objects,
    )


def test_bootstrap_across_blocks_matches_naive_bootstrap(spark):
    rng = random.Random(6)
    groups = {
        "skewed": [rng.expovariate(1) for _ in range(101)],
        "flat": [3.0] * 50,
        "one": [7.0],
    }
    rows = [
        {"group": group, "key": key, "value": value}
        for group, values in groups.items()
        for key, value in enumerate(values)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    actual = records(bootstrap_mean(df, ["group"], ["key"], "value", block_rows=8))
    assert len(actual) == 3
    for row in actual:
        values = groups[row["group"]]
        means = (
            np.random.default_rng(1).choice(values, (50_000, len(values))).mean(axis=1)
        )
        assert (row["n"], row["mean"]) == pytest.approx((len(values), fmean(values)))
        assert row["std_error"] == pytest.approx(means.std(), rel=0.06)
        assert np.quantile(means, 0.01) <= row["low"] <= np.quantile(means, 0.04)
        assert np.quantile(means, 0.96) <= row["high"] <= np.quantile(means, 0.99)
    repartitioned_df = bootstrap_mean(
        df.repartition(5), ["group"], ["key"], "value", block_rows=8
    )
    assert_rows_equal(repartitioned_df, actual)


def test_confidence_interval_uses_names_with_two_finite_errors(spark, odd_dir):
    report = run_sql(
        odd_dir, f"FROM ({runs_sql.RUN_ERRORS}) WHERE run_id = 4 AND isfinite(error)"
    )
    by_name = group_by_key(report.sort_by("model_version").to_pylist(), "name").values()
    gains = [pair[0]["error"] - pair[1]["error"] for pair in by_name if len(pair) == 2]

    actual = index_by_key(runs.promotion_confidence_interval(spark, odd_dir), "run_id")
    assert set(actual) == {4, 9}
    assert (actual[4]["n_names"], actual[4]["mean_gain"]) == pytest.approx(
        (len(gains), fmean(gains))
    )
    assert actual[4]["std_error"] == pytest.approx(
        math.sqrt(pvariance(gains) / len(gains)), rel=0.1
    )
    assert actual[4]["gain_low"] < actual[4]["mean_gain"] < actual[4]["gain_high"]
    assert (actual[9]["gain_low"], actual[9]["gain_high"]) == (0, 0)
