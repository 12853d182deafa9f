"""Tests for resampling the negative class and for reports on the balanced data."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute_force, orchard
from tests.support import (
    assert_rows_equal,
    index_by_key,
    records,
    run_sql,
    session_settings,
)
from tracktally.operators.balance import (
    MissingClassError,
    repeat_rows,
    with_sample_counts,
)
from tracktally.queries import features, features_sql, scoring
from tracktally.settings import MAX_BROADCAST_ROWS_CONF
from tracktally.storage.table import open_table


def make_labelled_df(spark, n_true, n_false):
    return spark.range(n_true + n_false).selectExpr(
        "concat('f', id % 7) AS source_file",
        "id AS row_seq",
        f"id < {n_true} AS ground_truth",
    )


@pytest.fixture(scope="module")
def drawn_features(spark, odd_dir):
    """Return the feature rows of the edge-case history with their sample counts."""
    sample_counts = index_by_key(
        features.balance_classes(spark, odd_dir), "source_file", "row_seq"
    )
    rows = run_sql(odd_dir, features_sql.PREPARE_FEATURES).to_pylist()
    assert len(rows) == len(sample_counts)
    return [row | sample_counts[row["source_file"], row["row_seq"]] for row in rows]


@pytest.mark.parametrize(("n_true", "n_false"), [(9000, 3000), (500, 4000), (50, 1)])
def test_sampling_is_uniform_with_exact_sample_size(spark, n_true, n_false):
    rows = records(with_sample_counts(make_labelled_df(spark, n_true, n_false)))
    false_rows = [row for row in rows if not row["ground_truth"]]
    assert [row["copies"] for row in rows if row["ground_truth"]] == [1] * n_true
    assert (len(false_rows), sum(row["copies"] for row in false_rows)) == (
        n_false,
        n_true,
    )

    expected_distinct = n_false * (1 - (1 - 1 / n_false) ** n_true)
    n_distinct = sum(row["copies"] > 0 for row in false_rows)
    assert abs(n_distinct - expected_distinct) <= 2 * math.sqrt(n_false)
    for file_rows in brute_force.group_by_key(false_rows, "source_file").values():
        expected = n_true * len(file_rows) / n_false
        assert abs(sum(row["copies"] for row in file_rows) - expected) <= 5 * math.sqrt(
            expected
        )


def test_sampling_depends_on_seed_but_not_row_order(spark):
    df = make_labelled_df(spark, 600, 200)
    sampled_rows = records(with_sample_counts(df))
    assert_rows_equal(
        with_sample_counts(df.orderBy(F.desc("row_seq")).repartition(3)), sampled_rows
    )
    assert index_by_key(with_sample_counts(df, seed=7), "row_seq") != index_by_key(
        sampled_rows, "row_seq"
    )


def test_sample_counts_above_broadcast_limit_are_read_without_shuffle(spark):
    df = make_labelled_df(spark, 300, 200)
    with session_settings(spark, {MAX_BROADCAST_ROWS_CONF: "3"}):
        sampled_df = with_sample_counts(df)
    assert "Exchange" not in sampled_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(sampled_df, with_sample_counts(df))


@pytest.mark.parametrize(("n_true", "n_false"), [(5, 0), (0, 5), (0, 0)])
def test_missing_class_raises_descriptive_error(spark, n_true, n_false):
    with pytest.raises(
        MissingClassError, match=f"{n_true} true rows and {n_false} false rows"
    ):
        with_sample_counts(make_labelled_df(spark, n_true, n_false))


def test_repeat_rows_generates_copies_in_batches(spark, tiny_limits):
    df = make_labelled_df(spark, 0, 20).withColumn("copies", F.col("row_seq"))
    repeated = index_by_key(repeat_rows(df), "row_seq", "copy_no")
    assert set(repeated) == {
        (n, copy_no) for n in range(20) for copy_no in range(1, n + 1)
    }


def test_output_table_contains_unmodified_row_copies(
    spark, odd_dir, tmp_path, drawn_features
):
    features.balance_classes(spark, odd_dir, str(tmp_path))
    output_df = open_table(spark, str(tmp_path)).read()
    expected = brute_force.expand_copies(drawn_features)
    assert_rows_equal(
        output_df, [{k: v for k, v in row.items() if k != "copies"} for row in expected]
    )


def test_balanced_report_counts_every_copy(spark, odd_dir, drawn_features):
    rows = brute_force.predictions(
        orchard.NOISY_MODEL, brute_force.expand_copies(drawn_features)
    )
    class_counts = Counter((row["name"], row["y"]) for row in rows)
    expected = [
        row
        | {
            "n_true_rows": class_counts[row["name"], True],
            "n_false_draws": class_counts[row["name"], False],
        }
        for row in brute_force.build_count_report(rows)
    ]
    assert_rows_equal(scoring.balanced_count_report(spark, odd_dir), expected)
