"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import session_settings
from tracktally.distributed.joins import join_lookup_table
from tracktally.distributed.layout import apply_by_recording
from tracktally.distributed.quantiles import exact_quantiles
from tracktally.operators.features import prepare_features
from tracktally.operators.tracks import with_velocity
from tracktally.queries import files, runs, scoring, tracks
from tracktally.schemas import MEASUREMENTS
from tracktally.settings import MAX_GROUP_ROWS_CONF
from tracktally.sources.csv_files import _explode_upload_lines
from tracktally.sources.tables import read_table

# HotSpot interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT = 8000


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_partition_sizes(df) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.fixture
def fixed_partitions(spark):
    """Prevent partition coalescing so that skew is visible on small inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.minPartitionNum": "8",
    }
    with session_settings(spark, settings):
        yield


def test_feature_plan_has_one_shuffle_one_sort_and_no_python_udfs(spark, odd_dir):
    plan = get_physical_plan(
        prepare_features(read_table(spark, odd_dir, "history_detections"))
    )
    assert re.findall(r"Exchange (\w+\(\w+|\w+)", plan) == [
        "hashpartitioning(source_file"
    ]
    assert plan.count("Sort [") == 1
    assert "Python" not in plan


def test_feature_codegen_stays_below_jit_limit(spark, odd_dir):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        features_df = prepare_features(read_table(spark, odd_dir, "history_detections"))
        execution = features_df._jdf.queryExecution()
        codegen_output = spark._jvm.PythonSQLUtils.explainString(execution, "codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
        < JIT_LIMIT
    )


def test_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_physical_plan(tracks.label_conflicts(spark, odd_dir))
    assert "PushedFilters: [IsNotNull(object_id)" in plan
    assert not any(column in plan for column in MEASUREMENTS)


def test_all_models_are_scored_in_one_pass(spark, odd_dir):
    assert (
        get_physical_plan(scoring.model_leaderboard(spark, odd_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_training_corpus_is_filtered_without_shuffle(spark, odd_dir):
    assert "hashpartitioning" not in get_physical_plan(
        files.build_training_corpus(spark, odd_dir)
    )


def test_only_large_upload_content_is_shuffled(spark, odd_dir):
    uploads_df = read_table(spark, odd_dir, "csv_uploads")
    large_df = uploads_df.withColumn("content", F.repeat("content", 30)).filter(
        "upload_id < 6"
    )
    lines_df = _explode_upload_lines(large_df, spread_all=False)
    shuffled, unshuffled = (
        get_physical_plan(lines_df).split("Exchange")[1].split("FileScan")[:2]
    )
    assert (
        "octet_length" in shuffled
        and ">= 1048576" in shuffled
        and "< 1048576" in unshuffled
    )
    assert lines_df.exceptAll(
        _explode_upload_lines(large_df, spread_all=True)
    ).isEmpty()
    assert lines_df.select("upload_id").distinct().count() == 6


def test_quantiles_stay_exact_with_multi_stage_sketch_merge(spark):
    df = spark.range(0, 40_001, numPartitions=24).selectExpr(
        "0 AS key", "double(id * id) AS value"
    )
    actual = exact_quantiles(df, ["key"], ["value"], sketches_per_task=5).first()
    assert (actual.value_count, actual.value_quantiles) == (40_001, [1e8, 4e8, 9e8])


def test_worst_recordings_limit_is_applied_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(runs.worst_recordings(spark, odd_dir)),
    )


def test_long_track_is_split_across_partitions(spark, fixed_partitions):
    n_rows = 40_000
    track_df = spark.range(1, n_rows + 1).selectExpr(
        "'stuck.csv' AS source_file",
        "id AS row_seq",
        "7L AS object_id",
        "double(3 * id) AS centroids_x",
        "id AS frames",
    )
    with session_settings(spark, {MAX_GROUP_ROWS_CONF: "2000"}):
        sizes = get_partition_sizes(
            apply_by_recording(track_df, with_velocity).filter("velocity = 3")
        )
    assert sum(sizes) == n_rows - 1
    assert max(sizes) < n_rows / 4


@pytest.mark.parametrize("hot_key", ["5", "null"])
def test_hot_join_key_is_split_across_partitions(
    spark, tiny_limits, fixed_partitions, hot_key
):
    df = spark.range(0, 9000, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    sizes = get_partition_sizes(
        join_lookup_table(df, spark.range(9000).selectExpr("id AS key", "id"), ["key"])
    )
    assert sum(sizes) == 9000
    assert max(sizes) < 1500
