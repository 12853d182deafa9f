"""Tests for feature preparation against hand-computed examples."""

import math

import pytest
from pyspark.sql import functions as F

from tests import orchard
from tests.support import assert_rows_equal, index_by_key, records
from tracktally.distributed.layout import apply_by_recording
from tracktally.functions.labels import is_counted, normalize_label
from tracktally.operators.features import prepare_features, compute_unscaled_features
from tracktally.operators.scaling import robust_scale
from tracktally.operators.tracks import with_velocity
from tracktally.schemas import FEATURE_ROWS_SCHEMA, SchemaError

TP, FP = "True Positive", "False Positive"


def lines(source_file, *rows):
    """Build detections from (id, x, area, frame, counted, label); other measurements are constant."""
    full_rows = [
        (i, x, 5, 2, area, frame, 0.5, flag, label)
        for i, x, area, frame, flag, label in rows
    ]
    return orchard.number_lines(source_file, full_rows)


# Moves left. Track 3 is never counted; track 5 has one row and starts before track 4.
LEFTWARD = lines(
    "a.csv",
    (1, 100, 10, 10, "True", TP),
    (1, 90, 12, 12, "True", TP),
    (1, 70, 14, 14, "True", TP),
    (2, 80, 20, 13, "False", FP),
    (2, 78, 24, 14, "True", FP),
    (2, 76, 28, 15, "True", FP),
    (3, 60, 9, 16, "False", FP),
    (3, 59, 9, 17, "False", FP),
    (4, 50, 30, 20, "False", TP),
    (4, 38, 36, 23, "False", TP),
    (4, 26, 42, 26, "True", TP),
    (5, 40, 16, 18, "True", TP),
)

# Moves right at constant velocity, reuses the object IDs and has numeric flags and labels.
RIGHTWARD = lines(
    "b.csv",
    (1, 0, 10, 1, "0", "1"),
    (1, 3, 11, 2, "0", "1"),
    (1, 6, 12, 3, "1", "1"),
    (2, 5, 20, 6, "0", "0"),
    (2, 11, 22, 8, "0", "0"),
    (2, 17, 24, 10, "1.0", "0"),
)

TRACK_FEATURES = (
    "frames velocity mean_velocity_fps std_area adj_std_area dist_between_apps adjusted_frames"
).split()


def test_unscaled_features(spark):
    expected = [
        ("a", 1, 4, None, 7.5, 2, 0.5, 10, 4),
        ("a", 2, 4, 5, 7.5, 2, 0.5, 10, 4),
        ("a", 3, 4, 10, 7.5, 2, 0.5, 10, 4),
        ("a", 5, 2, 2, 2, 4, 2, 3, 0),
        ("a", 6, 2, 2, 2, 4, 2, 3, 0),
        ("a", 11, 6, 4, 4, 6, 1, 7, 24 / 11),
        ("a", 12, 0, None, None, None, None, -2, None),
        ("b", 3, 2, 3, 3, 1, 0.5, 1, 0),
        ("b", 6, 4, 3, 3, 2, 0.5, 5, 0),
    ]
    columns = ["name", "row_seq", *TRACK_FEATURES]
    result_df = compute_unscaled_features(
        orchard.detections(spark, LEFTWARD + RIGHTWARD)
    )
    assert_rows_equal(result_df, [dict(zip(columns, row)) for row in expected])


def test_scaled_features(spark):
    expected = [
        ("a", 2, True, 14 / 29, -4 / 13, 0, 1 / 3, 0.35, -0.5, -0.2, 3 / 7, 5 / 19),
        ("a", 3, True, -6 / 29, -2 / 13, 0, 2, 0.35, -0.5, -0.2, 3 / 7, 5 / 19),
        ("a", 5, False, 2 / 29, 8 / 13, -1, -2 / 3, -0.75, 0.5, 1, -4 / 7, -17 / 19),
        ("a", 6, False, 0, 12 / 13, -1, -2 / 3, -0.75, 0.5, 1, -4 / 7, -17 / 19),
        ("a", 11, True, -50 / 29, 2, 1, 0, -0.35, 1.5, 0.2, 0, -5 / 19),
        ("b", 3, True, -1, -1, -1, 0, 0, -1, 0, -1, 0),
        ("b", 6, False, 1, 1, 1, 0, 0, 1, 0, 1, 0),
    ]
    columns = [
        "name",
        "row_seq",
        "ground_truth",
        "centroids_x",
        "area",
        *TRACK_FEATURES,
    ]
    constant_features = {"centroids_y": 0, "aspect_ratio": 0, "scores": 0}
    result_df = prepare_features(orchard.detections(spark, LEFTWARD + RIGHTWARD))
    assert result_df.columns == FEATURE_ROWS_SCHEMA.names
    assert_rows_equal(
        result_df, [dict(zip(columns, row)) | constant_features for row in expected]
    )


def test_velocity_uses_consecutive_rows_in_file_order(spark):
    steps = [
        (1, 0, 5, None),
        (None, 1, 6, None),
        (None, 9, 7, None),
        (1, 10, 3, -5.0),
        (1, 12, 3, None),
        (1, math.nan, 4, None),
        (1, 20, 5, None),
        (1, 26, None, None),
        (1, 30, 7, None),
        (1, 36, 9, 3.0),
    ]
    rows = lines("a.csv", *((i, x, 1, frame, "True", TP) for i, x, frame, _ in steps))
    result_df = apply_by_recording(
        orchard.detections(spark, reversed(rows)), with_velocity
    )
    assert [row["velocity"] for row in records(result_df.orderBy("row_seq"))] == [
        s[3] for s in steps
    ]


def test_gaps_follow_numeric_id_order(spark):
    rows = lines(
        "a.csv", (10, 0, 1, 4, "1", TP), (2, 0, 1, 9, "1", TP), (5, 0, 1, 1, "0", TP)
    )
    actual = index_by_key(
        compute_unscaled_features(orchard.detections(spark, rows)), "object_id"
    )
    assert {key: row["dist_between_apps"] for key, row in actual.items()} == {
        2: 9,
        10: -5,
    }


def test_zero_iqr_column_is_centred_but_not_scaled(spark):
    rows = lines("a.csv", *((1, 0, area, 1, "1", TP) for area in (5, 5, 5, 5, 9)))
    scaled_df = apply_by_recording(
        orchard.detections(spark, rows),
        lambda df, layout: robust_scale(df, ["area"], layout),
    )
    assert sorted(row["area"] for row in records(scaled_df)) == [0, 0, 0, 0, 4]


def test_flag_and_label_parsing(spark):
    texts = [
        "TRUE",
        "tRue",
        "1.0",
        " True",
        "yes",
        "0",
        "0.0",
        FP,
        "false positive",
        TP,
        None,
    ]
    df = spark.range(1).select(F.explode(F.lit(texts)).alias("text"))
    result_df = df.select(
        is_counted("text"),
        normalize_label("text"),
        normalize_label("text", unknown="null"),
    )
    counted, labels, strict_labels = zip(*result_df.collect())
    assert [text for text, value in zip(texts, counted) if value] == [
        "TRUE",
        "tRue",
        "1.0",
    ]
    assert [text for text, value in zip(texts, labels) if value is not True] == [
        "0",
        "0.0",
        FP,
    ]
    assert [text for text, value in zip(texts, strict_labels) if value] == ["1.0", TP]


def test_features_are_independent_of_other_files_and_partitioning(spark):
    rows = orchard.recording("x.1.csv", faults=0.2)
    combined_df = orchard.detections(
        spark, rows + orchard.generate_recordings(["x.2.csv", "y.csv"])
    ).repartition(7)
    result_df = prepare_features(combined_df).filter("source_file = 'x.1.csv'")
    assert_rows_equal(
        result_df, prepare_features(orchard.detections(spark, rows)), tolerance=0
    )


def test_mirroring_a_recording_changes_only_its_positions(spark):
    detections_df = orchard.detections(spark, orchard.recording("x.csv", faults=0.2))
    mirrored_df = prepare_features(
        detections_df.withColumn("centroids_x", 1920 - F.col("centroids_x"))
    )
    assert_rows_equal(mirrored_df, prepare_features(detections_df).drop("centroids_x"))


def test_schema_error_lists_every_invalid_column(spark):
    invalid_df = (
        orchard.detections(spark, LEFTWARD)
        .drop("area")
        .withColumn("counted", F.lit(True))
    )
    with pytest.raises(
        SchemaError, match="area is missing; counted is boolean, not string"
    ):
        prepare_features(invalid_df)
