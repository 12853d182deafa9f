"""Every query that can be expressed in SQL must match its reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from tests import orchard
from tests.support import assert_rows_equal, run_sql, write_tables
from tracktally.cli import discover_queries
from tracktally.queries import training
from tracktally.sources.tables import read_table

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if query.__module__ != training.__name__
    and (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
QUERIES_REQUIRING_MODEL = [
    "score_detections",
    "count_objects_per_recording",
    "remove_false_tracks",
    "classifier_gain_over_tracker",
    "feature_ablation_importance",
    "stream_monitor_uploads",
]
QUERIES_WITH_ROWS_ON_EMPTY_INPUT = [
    "ingest_csv_folder",
    "batch_readiness",
    "feature_drift",
    "model_leaderboard",
    "forest_size_curve",
    "stream_track_stats",
]


def check(spark, name, data_dir):
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, REFERENCE_SQL[name])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual.to_pylist(), expected.to_pylist())
    return actual.num_rows


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_dir, odd_tables, tmp_path_factory):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""
    no_model_tables = odd_tables | orchard.make_model_tables(
        {1: orchard.GOOD_MODEL}, production=None
    )
    data_dirs = {
        "sample": f"{data_root}/sf0.01",
        "odd": odd_dir,
        "no_production_model": write_tables(
            tmp_path_factory.mktemp("no_model"), **no_model_tables
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    selected = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["tables"], test.callspec.params["name"])
        for test in selected
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(check, spark, case[1], data_dirs[case[0]])
            for case in cases
        }


@pytest.mark.parametrize(
    ("tables", "name"),
    [
        *product(["sample", "odd"], REFERENCE_SQL),
        *product(["no_production_model"], QUERIES_REQUIRING_MODEL),
        *product(["empty"], QUERIES_WITH_ROWS_ON_EMPTY_INPUT),
    ],
)
def test_query_matches_reference_sql(comparisons, tables, name):
    n_rows = comparisons[tables, name].result()
    assert n_rows > 0 or tables != "sample"


@pytest.mark.parametrize(
    "name",
    [
        "track_stats",
        "appearance_gaps",
        "speed_adjusted_span",
        "track_order_faults",
        "prepare_features",
        "scaler_parameters",
        "robust_scale_measurements",
        "build_training_corpus",
        "model_disagreements",
    ],
)
def test_query_matches_sql_with_split_groups_and_no_broadcast(
    spark, odd_dir, tiny_limits, name
):
    assert check(spark, name, odd_dir) > 0


@pytest.mark.parametrize(
    "object_id", ["row_seq div 17", "7", "if(row_seq % 2 = 0, 7, null)"]
)
def test_features_match_sql_on_skewed_input_at_default_limits(
    spark, tmp_path, odd_dir, object_id
):
    noise = "pmod(xxhash64(row_seq, {}), {})".format
    row_seq_df = spark.range(1, 70_001).toDF("row_seq")
    long_recording_df = row_seq_df.selectExpr(
        "'very long.csv' AS source_file",
        "row_seq",
        f"bigint({object_id}) AS object_id",
        f"double({noise(1, 40)} - 9 * row_seq) AS centroids_x",
        f"double({noise(2, 500)}) AS centroids_y",
        f"{noise(3, 10**9)} / 1e9 AS aspect_ratio",
        f"nullif(double({noise(4, 900)}), 0) AS area",
        f"row_seq + {noise(5, 3)} AS frames",
        f"{noise(6, 100)} / 100 AS scores",
        f"string({noise(7, 9)} > 0) AS counted",
        f"string({noise(8, 2)}) AS ground_truth",
    )
    data_dir = write_tables(tmp_path)
    history_df = long_recording_df.unionByName(
        read_table(spark, odd_dir, "history_detections")
    )
    history_df.write.mode("append").parquet(f"{data_dir}/history_detections.parquet")
    assert check(spark, "prepare_features", data_dir) > 20_000
