"""Test that trained models beat the accept-all baseline and held-out labels do not leak into training."""

import math
from collections import Counter
from statistics import fmean

import pytest

from tests import brute_force, orchard
from tests.support import (
    assert_rows_equal,
    index_by_key,
    records,
    run_sql,
    write_tables,
)
from tracktally.operators.features import prepare_features
from tracktally.plans import validation
from tracktally.queries import features_sql, training
from tracktally.settings import ForestSettings
from tracktally.sources.tables import read_tables
from tracktally.storage.registry import load_model
from tracktally.storage.store import Store
from tracktally.storage.table import open_table

TINY_FOREST_SETTINGS = ForestSettings(n_trees=3, max_depth=3)

ARCHIVED_FILES = [*(f"h{n}.csv" for n in range(10)), "p0.csv", "p1.old.csv"]
HISTORY_ROWS = orchard.generate_recordings(ARCHIVED_FILES, faults=0.1)
PENDING_ROWS = orchard.generate_recordings(
    [f"p{n}.csv" for n in range(6)], faults=0.1, seed=1
)


def tables(folder, history=HISTORY_ROWS, pending=PENDING_ROWS) -> str:
    model_tables = orchard.make_model_tables({3: orchard.ACCEPT_ALL}, production=3)
    return write_tables(
        folder, history_detections=history, pending_detections=pending, **model_tables
    )


def relabelled(rows, recording_names) -> list[dict]:
    """Return the rows with ground-truth labels flipped for the given recordings."""
    flipped_labels = {
        "True Positive": "False Positive",
        "False Positive": "True Positive",
    }
    return [
        (
            row | {"ground_truth": flipped_labels.get(row["ground_truth"])}
            if row["source_file"].split(".")[0] in recording_names
            else row
        )
        for row in rows
    ]


def compute_accept_all_error(data_dir, sql=features_sql.PREPARE_FEATURES) -> float:
    features = run_sql(data_dir, sql).to_pylist()
    return brute_force.mean_error(brute_force.predictions(orchard.ACCEPT_ALL, features))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return tables(tmp_path_factory.mktemp("training"))


def test_train_classifier(spark, data_dir, tmp_path):
    report = records(training.train_classifier(spark, data_dir, str(tmp_path)))
    mean_error = fmean(row["error"] for row in report)
    assert len(report) == 12
    assert mean_error < compute_accept_all_error(data_dir) / 4

    forest = load_model(spark, f"{tmp_path}/model")
    trees = brute_force.group_by_key(
        records(forest.nodes.orderBy("node_no")), "tree_no"
    ).values()
    distinct_trees = {
        tuple((node["feature_no"], node["p_true"]) for node in tree) for tree in trees
    }
    assert (forest.n_trees, forest.settings) == (300, ForestSettings())
    assert len(distinct_trees) > 290

    balanced_rows = records(open_table(spark, f"{tmp_path}/balanced_rows").read())
    assert sum(row["ground_truth"] for row in balanced_rows) == len(balanced_rows) / 2
    expected_summary = {
        "mean_error": mean_error,
        "max_error": max(row["error"] for row in report),
    }
    assert_rows_equal(
        open_table(spark, f"{tmp_path}/summary").read(), [expected_summary]
    )


def test_retraining_registers_one_version_and_leaves_the_alias(
    spark, data_dir, tmp_path
):
    predictions = records(training.retrain_and_register(spark, data_dir, str(tmp_path)))
    assert_rows_equal(
        training.retrain_and_register(spark, data_dir, str(tmp_path)), predictions
    )

    feature_rows = run_sql(data_dir, features_sql.REFRESH_FEATURE_TABLE).to_pylist()
    expected_objects = [
        {"name": name, "object_id": object_id, "model_version": 4, "n_rows": len(rows)}
        | {"y": fmean(row["ground_truth"] for row in rows)}
        for (name, object_id), rows in brute_force.group_by_key(
            feature_rows, "name", "object_id"
        ).items()
    ]
    assert_rows_equal(predictions, expected_objects)
    assert fmean(row["y_pred"] == (row["y"] > 0.5) for row in predictions) > 0.95

    store = Store(spark, str(tmp_path), read_tables(spark, data_dir, "model_versions"))
    assert (store.registry.version_numbers(), store.registry.production_version()) == (
        [3, 4],
        3,
    )
    assert_rows_equal(
        store.run_log.runs(), [{"run_kind": "retraining", "challenger_version": 4}]
    )


def test_class_weights_replace_resampling(spark, data_dir):
    rows_by_label = brute_force.group_by_key(
        records(training.train_weighted_classifier(spark, data_dir)), "y"
    )
    n_rows = run_sql(data_dir, features_sql.PREPARE_FEATURES).num_rows
    for label in (True, False):
        assert sum(row["weight"] for row in rows_by_label[label]) == pytest.approx(
            n_rows / 2
        )
        assert fmean(row["y_pred"] == label for row in rows_by_label[label]) > 0.9


def test_holdout_sees_no_pending_label_and_no_pending_name(spark, data_dir, tmp_path):
    predictions_df = training.holdout_evaluation(spark, data_dir, f"{tmp_path}/out")
    mean_error = brute_force.mean_error(records(predictions_df))
    assert (
        mean_error
        < compute_accept_all_error(data_dir, features_sql.PENDING_FEATURES) / 4
    )
    assert_rows_equal(
        open_table(spark, f"{tmp_path}/out/summary").read(),
        [{"mean_error": mean_error}],
    )

    pending_names = {f"p{n}" for n in range(6)}
    relabelled_dir = tables(
        tmp_path / "in",
        relabelled(HISTORY_ROWS, pending_names),
        relabelled(PENDING_ROWS, pending_names),
    )
    assert_rows_equal(
        training.holdout_evaluation(spark, relabelled_dir),
        predictions_df.drop("y"),
        tolerance=0,
    )


def test_holdout_accuracy_on_the_sample_tables(spark, data_root):
    predictions = records(training.holdout_evaluation(spark, f"{data_root}/sf0.01"))

    def compute_finite_mean_error(rows):
        return fmean(
            row["error"] for row in brute_force.build_count_report(rows) if row["y"] > 0
        )

    accept_all_predictions = orchard.changed(predictions, y_pred=True)
    assert compute_finite_mean_error(predictions) < compute_finite_mean_error(
        accept_all_predictions
    )


def test_fair_comparison(spark, data_dir, tmp_path):
    result_df = training.fair_holdout_comparison(spark, data_dir)
    rows = records(result_df)
    holdout_names = {row["name"] for row in rows if row["held_out"]}
    assert len(rows) == 16
    assert len(holdout_names) == math.ceil(6 / 5) and all(
        name.startswith("p") for name in holdout_names
    )
    assert {row["promote"] for row in rows} == {True}

    relabelled_dir = tables(
        tmp_path,
        relabelled(HISTORY_ROWS, holdout_names),
        relabelled(PENDING_ROWS, holdout_names),
    )
    assert_rows_equal(
        training.fair_holdout_comparison(spark, relabelled_dir),
        result_df.drop("y", "promote"),
    )


def test_cross_validation(spark, data_dir, tmp_path):
    report = records(
        training.cross_validate_by_recording(spark, data_dir, str(tmp_path))
    )
    assert Counter(row["fold"] for row in report) == {0: 3, 1: 3, 2: 2, 3: 2, 4: 2}
    assert (
        fmean(row["error"] for row in report) < compute_accept_all_error(data_dir) / 4
    )
    expected_summary = [
        {"fold": fold, "mean_error": fmean(row["error"] for row in rows)}
        for fold, rows in brute_force.group_by_key(report, "fold").items()
    ]
    assert_rows_equal(open_table(spark, f"{tmp_path}/summary").read(), expected_summary)


def test_cross_validation_does_not_leak_fold_labels(spark):
    def predict_first_fold(history):
        features_df = prepare_features(orchard.detections(spark, history))
        return validation.cross_validate(features_df, 2, TINY_FOREST_SETTINGS).filter(
            "fold = 0"
        )

    expected = records(predict_first_fold(HISTORY_ROWS).select("name", "y_pred"))
    assert_rows_equal(
        predict_first_fold(relabelled(HISTORY_ROWS, {row["name"] for row in expected})),
        expected,
    )


def test_tuning_saves_the_depth_with_the_lowest_error(spark, data_dir, tmp_path):
    report = index_by_key(
        training.tune_forest(spark, data_dir, str(tmp_path)), "max_depth", "name"
    )
    rows_by_depth = brute_force.group_by_key(report.values(), "max_depth")
    mean_errors = {
        depth: fmean(row["error"] for row in rows)
        for depth, rows in rows_by_depth.items()
    }
    best_depth = min(
        mean_errors, key=lambda depth: (round(mean_errors[depth], 6), depth)
    )
    assert (sorted(rows_by_depth), len(report)) == ([5, 10, 15], 18)
    for row in report.values():
        assert row["mean_error"] == pytest.approx(mean_errors[row["max_depth"]])
        assert row["chosen"] == (row["max_depth"] == best_depth)
    assert load_model(spark, str(tmp_path)).settings.max_depth == best_depth
