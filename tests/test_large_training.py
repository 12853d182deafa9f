"""Tests for every training job on inputs that are too large for MLlib's cache."""

from statistics import fmean

import pytest

from tests import test_training
from tests.support import records
from tracktally.queries import training
from tracktally.storage.registry import load_model

pytestmark = pytest.mark.usefixtures("without_mllib")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return test_training.tables(tmp_path_factory.mktemp("large-training"))


def test_full_forest_is_trained_and_saved(spark, data_dir, tmp_path):
    report = records(training.train_classifier(spark, data_dir, str(tmp_path)))
    mean_error = fmean(row["error"] for row in report)
    assert mean_error < test_training.compute_accept_all_error(data_dir) / 4
    assert load_model(spark, f"{tmp_path}/model").n_trees == 300


def test_five_folds_are_trained_and_reported(spark, data_dir, tmp_path):
    test_training.test_cross_validation(spark, data_dir, tmp_path)


def test_retraining_registers_one_model_version(spark, data_dir, tmp_path):
    test_training.test_retraining_registers_one_version_and_leaves_the_alias(
        spark, data_dir, tmp_path
    )


def test_held_out_labels_do_not_leak_into_challenger(spark, data_dir, tmp_path):
    test_training.test_fair_comparison(spark, data_dir, tmp_path)


def test_pending_labels_do_not_leak_into_holdout_forest(spark, data_dir, tmp_path):
    test_training.test_holdout_sees_no_pending_label_and_no_pending_name(
        spark, data_dir, tmp_path
    )


def test_weighted_training_predicts_both_classes_correctly(spark, data_dir):
    test_training.test_class_weights_replace_resampling(spark, data_dir)
