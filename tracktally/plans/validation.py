"""Holdout evaluation and cross-validation. Splits are grouped by recording name to avoid leakage."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.distributed.concurrency import side_by_side
from tracktally.distributed.joins import join_lookup_table
from tracktally.distributed.ordering import with_shuffled_index
from tracktally.functions.errors import RANKING_DECIMALS
from tracktally.operators.balance import with_sample_counts
from tracktally.operators.corpus import get_distinct_files, merge_training_corpus
from tracktally.operators.features import prepare_features, with_name
from tracktally.operators.forest import Forest, score, score_variants
from tracktally.operators.training import train_forest, train_forests
from tracktally.operators.votes import build_count_report, summarize_errors
from tracktally.plans.evaluation import decide_promotion, build_report_by_role
from tracktally.plans.training import balance
from tracktally.settings import ForestSettings
from tracktally.storage.scratch import materialize, materialize_compressed

# Trial forests are only trained for comparison, so a tenth of the usual tree count is enough.
TRIAL_FOREST_SETTINGS = ForestSettings(n_trees=30)


def predict_holdout(
    history: DataFrame,
    pending: DataFrame,
    settings: ForestSettings = TRIAL_FOREST_SETTINGS,
) -> DataFrame:
    """Score `pending` with a forest trained on `history`, excluding any shared recording names."""
    forest = train_forest(_build_balanced_training_set(history, pending), settings)
    return score(prepare_features(pending), forest)


def tune_depth(
    history: DataFrame,
    pending: DataFrame,
    depths: Sequence[int] = (5, 10, 15),
    settings: ForestSettings = TRIAL_FOREST_SETTINGS,
) -> tuple[Forest, DataFrame]:
    """Evaluate each depth on the `predict_holdout` split; return the best forest and all reports."""
    training_set = _build_balanced_training_set(history, pending)
    trial_settings = [replace(settings, max_depth=depth) for depth in depths]
    forests = dict(zip(depths, train_forests(training_set, trial_settings)))

    group_cols = ["max_depth"]
    p_true = {depth: forest.p_true() for depth, forest in forests.items()}
    report = materialize(
        build_count_report(
            score_variants(prepare_features(pending), *group_cols, p_true), group_cols
        )
    )
    mean_errors = summarize_errors(report, group_cols).select(*group_cols, "mean_error")
    best_trial = mean_errors.orderBy(
        F.round("mean_error", RANKING_DECIMALS).asc_nulls_last(), *group_cols
    ).first()
    best_depth = min(depths) if best_trial is None else best_trial.max_depth
    report = join_lookup_table(report, mean_errors, group_cols, at_most=len(depths))
    return forests[best_depth], report.withColumn(
        "chosen", F.col("max_depth") == best_depth
    )


def cross_validate(
    features: DataFrame,
    n_folds: int = 5,
    settings: ForestSettings = TRIAL_FOREST_SETTINGS,
) -> DataFrame:
    """Run k-fold cross-validation grouped by recording name and return a count report per `fold`."""
    features = materialize(features)
    names = with_shuffled_index(
        features.select("name").distinct(), ["name"], seed=settings.seed
    )
    fold_assignments = materialize(
        names.selectExpr("name", f"int(index % {n_folds}) AS fold")
    )
    features_with_fold = materialize(
        join_lookup_table(features, fold_assignments, ["name"])
    )

    def predict_fold(fold: int) -> DataFrame:
        training_set = with_sample_counts(
            features_with_fold.filter(F.col("fold") != fold)
        )
        return score(
            features_with_fold.filter(F.col("fold") == fold),
            train_forest(training_set, settings),
        )

    fold_ids = range(min(n_folds, max(1, fold_assignments.count())))
    predictions = side_by_side(features_with_fold.sparkSession, predict_fold, fold_ids)
    return build_count_report(reduce(DataFrame.unionByName, predictions), ["fold"])


def compare_on_holdout(
    history: DataFrame,
    pending: DataFrame,
    champion: Forest | None,
    holdout_divisor: int = 5,
    settings: ForestSettings = TRIAL_FOREST_SETTINGS,
) -> DataFrame:
    """Train a challenger and compare it with the champion on a holdout set.

    The holdout set is `1 / holdout_divisor` of the pending recording names, rounded up. Returns
    both models' counts for every name, with a `held_out` flag and the `promote` decision.
    """
    features = materialize_compressed(
        prepare_features(merge_training_corpus(history, pending))
    )
    prepared_files = get_distinct_files(features).join(
        get_distinct_files(pending), "source_file", "semi"
    )
    candidate_names = materialize(with_name(prepared_files).select("name").distinct())
    n_holdout = math.ceil(candidate_names.count() / holdout_divisor)
    holdout_names = materialize(
        with_shuffled_index(candidate_names, ["name"], seed=settings.seed)
        .filter(F.col("index") < n_holdout)
        .selectExpr("name", "true AS held_out")
    )
    training_set = join_lookup_table(
        features, holdout_names, ["name"], "anti", at_most=n_holdout
    )
    challenger = train_forest(with_sample_counts(training_set), settings)

    reports = build_report_by_role(features, champion, challenger)
    reports = materialize(
        reports.join(holdout_names, "name", "left").fillna(False, ["held_out"])
    )
    return reports.groupBy("name", "held_out").agg(
        F.expr("max(y) AS y"),
        F.expr("bigint(max(if(role = 'champion', y_pred, null))) AS champion_count"),
        F.expr(
            "bigint(max(if(role = 'challenger', y_pred, null))) AS challenger_count"
        ),
        F.lit(decide_promotion(reports.filter("held_out")).promote).alias("promote"),
    )


def _build_balanced_training_set(history: DataFrame, pending: DataFrame) -> DataFrame:
    """Build class-balanced features from `history`, excluding recording names found in `pending`."""
    overlapping_files = with_name(get_distinct_files(history)).join(
        with_name(get_distinct_files(pending)), "name", "semi"
    )
    training_detections = join_lookup_table(
        history, materialize(overlapping_files.drop("name")), ["source_file"], "anti"
    )
    return balance(prepare_features(training_detections))
