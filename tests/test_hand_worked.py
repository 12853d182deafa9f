"""Tests for reports on small synthetic inputs against hand-computed results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests import orchard
from tests.support import assert_rows_equal, write_tables
from tracktally.operators import balance, distributions
from tracktally.operators.forest import score
from tracktally.operators.votes import vote_objects
from tracktally.plans import diagnostics
from tracktally.queries import features, files, runs, scoring, tracks
from tracktally.schemas import (
    FEATURE_ROWS_SCHEMA,
    FEATURES,
    FOLDER_LISTING_SCHEMA,
    RUN_PREDICTIONS_SCHEMA,
)
from tracktally.sources.tables import from_records
from tracktally.storage.registry import ModelRegistry

INF = math.inf
CHECK_TIME = datetime(2024, 6, 1, 2)
# Predicts 0.75 for a scaled area above 0, and 0.25 otherwise.
AREA_STUMP = orchard.make_stump("area", 0.0, 0.25, 0.75)


def assert_df_matches(df, *expected):
    assert_rows_equal(
        df, [dict(zip(df.columns, values, strict=True)) for values in expected]
    )


def line(object_id, frame=0, x=0.0, area=100.0, counted="1", label="1"):
    return (object_id, x, 0.0, 1.0, area, frame, 0.5, counted, label)


def make_track(object_id, **overrides):
    """Build a three-row track whose last two rows can be scored."""
    return [line(object_id, frame, 10.0 * frame, **overrides) for frame in range(3)]


def make_arrivals(*entries, folder="pending"):
    return [
        {"file_name": name, "folder": folder, "arrived_at": time}
        for name, time in entries
    ]


def make_features_df(spark, **recordings):
    """Build features from strings in which each word is an object and each letter a row.

    H is a true positive, M a false negative, F a false positive and R a true negative.
    """
    rows = [
        dict.fromkeys(FEATURES, 0.0)
        | {"source_file": f"{name}.csv", "name": name, "object_id": object_id}
        | {"ground_truth": outcome in "HM", "area": 1.0 if outcome in "HF" else -1.0}
        for name, objects in recordings.items()
        for object_id, outcomes in enumerate(objects.split())
        for outcome in outcomes
    ]
    return from_records(spark, rows, FEATURE_ROWS_SCHEMA)


def make_scored_df(spark, **recordings):
    return score(
        make_features_df(spark, **recordings), orchard.forest(spark, AREA_STUMP)
    )


def run_log(folder, run_outcomes, *tracking_runs):
    """Write the run log tables and return their directory.

    `run_outcomes` maps (run, model, name) to objects encoded as in `make_features_df`.
    """
    predictions = [
        dict(
            zip(
                RUN_PREDICTIONS_SCHEMA.names,
                (*key, object_id, outcome in "HM", outcome in "HF"),
            )
        )
        for key, objects in run_outcomes.items()
        for object_id, outcomes in enumerate(objects.split())
        for outcome in outcomes
    ]
    columns = (
        "run_id",
        "run_kind",
        "run_status",
        "production_version",
        "challenger_version",
    )
    tracking_runs = [
        dict(zip(columns, run), started_at=orchard.JUNE) for run in tracking_runs
    ]
    return write_tables(
        folder, run_predictions=predictions, tracking_runs=tracking_runs
    )


@pytest.mark.parametrize(("n_files", "since"), [(14, None), (15, 7), (17, 7)])
def test_batch_becomes_ready_at_fifteen_files(spark, tmp_path, n_files, since):
    listing = make_arrivals(
        *((f"{n}.csv", CHECK_TIME + timedelta(n // 2)) for n in range(n_files))
    )
    listing += make_arrivals((".a.csv", CHECK_TIME), ("b.CSV", CHECK_TIME))
    listing += make_arrivals(("1.csv", CHECK_TIME), folder="history")
    pending = orchard.number_lines("0.csv", [line(1)])
    result_df = files.batch_readiness(
        spark,
        write_tables(tmp_path, folder_listing=listing, pending_detections=pending),
    )
    assert_df_matches(
        result_df,
        (
            n_files,
            n_files - 1,
            1,
            n_files >= 15,
            since and CHECK_TIME + timedelta(since),
        ),
    )


def test_name_collisions_and_superseded_recording_changes(spark, tmp_path):
    history = orchard.number_lines("x.1.csv", [line(1), line(2), line(None)])
    history += orchard.number_lines("fix.csv", [line(1), line(2), line(3), line(4)])
    pending = orchard.number_lines("x.2.csv", [line(2), line(2), line(3)])
    pending += orchard.number_lines("X.csv", [line(1)])
    pending += orchard.number_lines(
        "fix.csv", [line(1), line(3), line(3), line(4, label="0.0"), line(5)]
    )
    data_dir = write_tables(
        tmp_path, history_detections=history, pending_detections=pending
    )
    assert_df_matches(
        files.recording_name_collisions(spark, data_dir), ("x", 2, 4, 3, 1)
    )
    assert_df_matches(
        files.superseded_recording_changes(spark, data_dir),
        ("fix.csv", 2, "deleted", 1, 0, 1, 0),
        ("fix.csv", 3, "resized", 1, 2, 1, 2),
        ("fix.csv", 4, "relabelled", 1, 1, 1, 0),
        ("fix.csv", 5, "added", 0, 1, 0, 1),
    )


def test_recording_is_flipped_only_when_mean_velocity_is_negative(spark, tmp_path):
    positions = {
        "left": [0.0, -6.0, -3.0, -9.0],
        "still": [0.0, 5.0, 0.0],
        "dot": [1.0],
    }
    rows = [
        row
        for name, xs in positions.items()
        for row in orchard.number_lines(
            name, [line(1, frame, x) for frame, x in enumerate(xs)]
        )
    ]
    assert_df_matches(
        tracks.recording_direction(
            spark, write_tables(tmp_path, history_detections=rows)
        ),
        *[
            ("left", 3, -3.0, True, 1),
            ("still", 2, 0.0, False, 1),
            ("dot", 0, None, False, 0),
        ],
    )


def test_frame_order_faults_and_label_conflicts(spark, tmp_path):
    lines = [
        *(line(1, frame) for frame in (5, 6, 6, 4, None, 3)),
        *(
            line(2, frame, label=label)
            for frame, label in enumerate(["1.0", "0", None, " 1", "?"])
        ),
        *[line(3, 0), line(3, 1, counted="yes", label="0")],
    ]
    rows = orchard.number_lines("a", lines)
    data_dir = write_tables(tmp_path, history_detections=rows, pending_detections=rows)
    assert_df_matches(
        tracks.track_order_faults(spark, data_dir), ("a", 1, 6, 1, 1, 1, 3)
    )
    assert_df_matches(
        tracks.label_conflicts(spark, data_dir), ("a", 2, 1, 1, 3, 0.8, " 1")
    )


def test_dropped_rows_are_attributed_to_first_matching_reason(spark, tmp_path):
    lines = [*make_track(1), line(1, 2), line(2), line(None), line(None, counted="0")]
    data_dir = write_tables(
        tmp_path, history_detections=orchard.number_lines("a", lines)
    )
    assert_df_matches(
        features.row_attrition(spark, data_dir), ("a", 7, 1, 1, 2, 1, 2, 1)
    )


def test_class_weights_profile_and_drift(spark):
    history_df = make_features_df(spark, a="HHM MR")
    assert_df_matches(
        balance.summarize_classes(history_df), (True, 4, 2, 5 / 8), (False, 1, 1, 5 / 2)
    )
    assert_df_matches(
        distributions.profile_features(history_df).filter("feature = 'area'"),
        ("area", True, 4, 0.0, math.sqrt(4 / 3), -1.0, 0.0, 1.0),
        ("area", False, 1, -1.0, None, -1.0, -1.0, -1.0),
    )
    assert_df_matches(
        distributions.feature_drift(
            history_df, make_features_df(spark, b="HHHM")
        ).filter("feature = 'area'"),
        *[("area", True, 4, 4, 0.5, 0.25), ("area", False, 1, 0, None, None)],
    )


def test_false_track_removal_and_classifier_gain(spark, tmp_path):
    real_tracks = [*make_track(1), *make_track(2)]
    false_track = [
        *make_track(3, area=10.0, label="0"),
        line(3, 9, area=10.0, counted="0"),
    ]
    rows = orchard.number_lines(
        "a.csv", [*real_tracks, *false_track, line(4, label="0"), line(None)]
    )
    rows += orchard.number_lines("ghost.csv", [line(1, label="0")])
    models = orchard.make_model_tables({1: orchard.GOOD_MODEL}, production=1)
    data_dir = write_tables(
        tmp_path, history_detections=rows, pending_detections=rows, **models
    )

    filtered_df = scoring.remove_false_tracks(spark, data_dir).filter(
        "source_file = 'a.csv'"
    )
    verdicts = [*((n, "real") for n in range(1, 7)), (11, "unscored"), (12, "unscored")]
    assert_df_matches(filtered_df.select("row_seq", "verdict"), *verdicts)
    assert_df_matches(
        scoring.classifier_gain_over_tracker(spark, data_dir),
        *[("a", 2.0, 4, 2, 100.0, 0.0, 100.0), ("ghost", 0.0, 1, 0, INF, None, None)],
    )


def test_auc_gives_half_credit_to_tied_scores(spark):
    assert_df_matches(
        distributions.compute_detection_metrics(
            make_scored_df(spark, a="HHM FR", b="H"), ["name"]
        ),
        ("a", 2, 1, 1, 1, (3 / 16 + 2 * 9 / 16) / 5, (2 + 3 / 2) / 6),
        ("b", 1, 0, 0, 0, 1 / 16, None),
    )


def test_error_by_track_length_and_close_votes(spark):
    scored_df = make_scored_df(spark, a="F HM HF HHHM HHHHM HHHHHHHH")
    assert_df_matches(
        diagnostics.compute_error_by_length(vote_objects(scored_df)),
        *[
            (1, 1, 0, 0, 1, 1.0),
            (2, 2, 1, 1, 1, 1.0),
            (4, 2, 2, 0, 0, 0.0),
            (8, 1, 1, 0, 0, 0.0),
        ],
    )
    assert_df_matches(
        diagnostics.find_close_votes(scored_df),
        ("a", 1, 2, 0.5, 0.5, 0),
        ("a", 3, 4, 0.75, 0.625, 1),
    )


def test_file_arriving_exactly_at_check_time_is_included_in_same_day_check(spark):
    entries = make_arrivals(
        ("a.csv", CHECK_TIME), ("b.csv", CHECK_TIME + timedelta(microseconds=1))
    )
    scored_df = make_scored_df(spark, a="H " * 9 + "M", b="H M")
    result_df = diagnostics.compute_error_by_arrival_day(
        scored_df, from_records(spark, entries, FOLDER_LISTING_SCHEMA)
    )
    assert_df_matches(
        result_df.select("check_date", "mean_error", "degraded"),
        *[(date(2024, 6, 1), 10.0, False), (date(2024, 6, 2), 50.0, True)],
    )


def test_leaderboard_ranks_infinite_error_last_and_breaks_ties_by_latest_version(
    spark, tmp_path
):
    models = {
        1: AREA_STUMP,
        2: AREA_STUMP,
        3: orchard.ACCEPT_ALL,
        4: orchard.REJECT_ALL,
    }
    registry = ModelRegistry.open(
        spark, write_tables(tmp_path, **orchard.make_model_tables(models, 1))
    )
    assert_df_matches(
        diagnostics.build_leaderboard(
            make_features_df(spark, a="H M", b="H", c="R"), registry
        ),
        *[(2, False, 25.0, 50.0, 1 / 3, 1), (1, True, 25.0, 50.0, 1 / 3, 2)],
        *[(4, False, 100.0, 100.0, 1.0, 3), (3, False, INF, INF, -1 / 3, 4)],
    )


def test_forest_size_ablation_and_explanations(spark):
    nodes = orchard.make_stump("scores", 0.5, 0.25, 1.0, tree_no=1)
    nodes += [
        node
        for n in (2, 3, 4)
        for node in orchard.make_stump("area", 0.0, 0.0, 1.0, tree_no=n)
    ]
    df = make_features_df(spark, a="HH HHM R")
    forest = orchard.forest(spark, nodes)
    assert_df_matches(
        diagnostics.compute_size_curve(df, forest),
        (1, 100.0, 2),
        (3, 0.0, 0),
        (4, 0.0, 0),
    )
    assert_df_matches(
        diagnostics.compute_ablation_importance(df, forest),
        *(
            (name, *((4, 2, 100.0) if name == "area" else (0, 0, 0.0)), 0.0)
            for name in FEATURES
        ),
    )

    contributions = {"scores": -1 / 16, "area": (3 / 8 + 3 / 8 - 3 / 8) / 3}
    assert_df_matches(
        diagnostics.explain_votes(df, forest).filter("object_id = 1"),
        *(
            ("a", 1, name, contributions.get(name, 0.0), 0.5, 9 / 16, 1)
            for name in FEATURES
        ),
    )
    assert diagnostics.explain_votes(df, None).isEmpty()


def test_feature_contributions_of_deep_trees_sum_to_score(spark, data_root):
    explanations_df = scoring.explain_object_votes(spark, f"{data_root}/sf0.001")
    totals_df = explanations_df.groupBy(
        "name", "object_id", "base_value", "mean_p_true"
    ).sum("contribution")
    residuals = [
        abs(base + total - score) for _, _, base, score, total in totals_df.collect()
    ]
    assert residuals and max(residuals) < 1e-8


def test_worst_recordings_rank_infinite_error_first_and_break_ties_by_code_point(
    spark, tmp_path
):
    outcomes = {
        "z": "F",
        "é": "H M",
        "a": "H F",
        "B": "H M",
        "none": "R",
        "y": "H",
        "x": "H",
    }
    data_dir = run_log(
        tmp_path, {(1, 1, name): objects for name, objects in outcomes.items()}
    )
    assert_df_matches(
        runs.worst_recordings(spark, data_dir).select("place", "name", "error"),
        (1, "z", INF),
        *[(2, "a", 100.0), (3, "B", 50.0), (4, "é", 50.0), (5, "x", 0.0)],
    )


def test_confusion_counts_and_persistently_misclassified_objects(spark, tmp_path):
    outcomes = {
        (1, 1, "a"): "HM HF M H R",
        (2, 2, "a"): "F HF H",
        (1, 1, "b"): "M",
        (3, 1, "b"): "M",
    }
    data_dir = run_log(tmp_path, outcomes)
    assert_df_matches(
        runs.misses_and_false_alarms(spark, data_dir).filter("run_id = 1"),
        *[
            (1, 1, "a", 1, 2, 1, 1, 1, 1 / 2, 1 / 3),
            (1, 1, "b", 0, 1, 0, 0, 0, None, 0.0),
        ],
    )
    assert_df_matches(
        runs.persistently_wrong_objects(spark, data_dir),
        ("a", 0, 2, 2, 1, 1),
        ("a", 1, 2, 2, 0, 2),
    )


def test_vote_share_equal_to_threshold_is_rejected(spark, tmp_path):
    result_df = runs.vote_threshold_sweep(
        spark, run_log(tmp_path, {(1, 1, "a"): "HMMMM HM"})
    )
    accepted = {10: 2, 20: 1, 30: 1, 40: 1} | dict.fromkeys(range(50, 100, 10), 0)
    assert_df_matches(
        result_df,
        *((1, 1, percent, n, 50.0 * (2 - n)) for percent, n in accepted.items()),
    )


def test_error_trend_skips_failed_runs_and_resets_streak_on_model_change(
    spark, tmp_path
):
    outcomes = {
        (1, 1, "a"): "H",
        (2, 1, "a"): "H M",
        (3, 1, "a"): "H",
        (4, 1, "a"): "F",
    }
    tracking_runs = [
        (n, "monitoring", "failed" if n == 3 else "finished", 1 + n // 5)
        for n in range(1, 7)
    ]
    assert_df_matches(
        runs.monitoring_error_trend(
            spark, run_log(tmp_path, outcomes | {(6, 2, "a"): "M"}, *tracking_runs)
        ),
        *[
            (1, 1, 0.0, False, None, 0),
            (2, 1, 50.0, True, 50.0, 1),
            (4, 1, INF, True, None, 2),
        ],
        *[(5, 2, None, True, None, 1), (6, 2, 100.0, True, None, 2)],
    )


def test_logged_model_comparison_and_disagreements(spark, tmp_path):
    pairs_by_run = {
        1: ("H M", "H H"),
        2: ("H M", "M H"),
        3: ("F", "F"),
        4: ("F", "H M"),
        5: ("M", ""),
    }
    outcomes = {
        (run, model, "a"): pair[model - 1]
        for run, pair in pairs_by_run.items()
        for model in (1, 2)
    }
    data_dir = run_log(
        tmp_path,
        outcomes,
        *((run, "retraining", "failed", 1, 2) for run in pairs_by_run),
    )
    assert_df_matches(
        runs.compare_logged_models(spark, data_dir).drop(
            "production_version", "challenger_version"
        ),
        *[(1, 50.0, 0.0, True), (2, 50.0, 50.0, False), (3, INF, INF, False)],
        *[(4, INF, 50.0, True), (5, 100.0, None, False)],
    )
    assert_df_matches(
        runs.model_disagreements(spark, data_dir),
        (1, "a", 1, 1.0, 0, 1, True),
        (2, "a", 0, 1.0, 1, 0, False),
        (2, "a", 1, 1.0, 0, 1, True),
    )
