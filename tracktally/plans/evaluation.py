"""Count error evaluation and champion/challenger comparison on the same rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally.functions.errors import beats_champion, percent_error
from tracktally.functions.numbers import TOLERANCE
from tracktally.operators.balance import MissingClassError, with_sample_counts
from tracktally.operators.features import prepare_features
from tracktally.operators.forest import Forest, score, score_variants
from tracktally.operators.votes import (
    with_count_error,
    count_objects,
    build_count_report,
    summarize_errors,
    majority,
    count_votes,
    with_majority_vote,
    vote_objects,
)
from tracktally.schemas import BIGINT
from tracktally.settings import SEED
from tracktally.sources.csv_files import CsvLoadResult, load_folder
from tracktally.storage.registry import ModelRegistry
from tracktally.storage.scratch import materialize
from tracktally.storage.table import save


@dataclass(frozen=True)
class Evaluation:
    """Count report per recording name: `error` on all rows, `balanced_error` after class balancing.

    `predictions` holds the scored rows; `copies` is each row's count in the balanced sample.
    """

    report: DataFrame
    predictions: DataFrame

    @property
    def summary(self) -> DataFrame:
        """A single row with the maximum and mean errors."""
        balanced_aggs = [
            F.expr("max(balanced_error) AS balanced_max_error"),
            F.expr("avg(balanced_error) AS balanced_mean_error"),
        ]
        return summarize_errors(self.report, also=balanced_aggs)

    def save(self, output: str) -> "Evaluation":
        """Write `report` and `summary` under `output`."""
        saved = replace(self, report=save(self.report, f"{output}/report"))
        save(saved.summary, f"{output}/summary")
        return saved

    def of_model(self, version: int) -> "Evaluation":
        """Add a `model_version` column to the report and the predictions."""
        version_column = {"model_version": F.lit(version).cast(BIGINT)}
        return Evaluation(
            self.report.withColumns(version_column),
            self.predictions.withColumns(version_column),
        )


class ModelComparison(NamedTuple):
    champion_error: float | None
    challenger_error: float | None
    promote: bool


def evaluate(
    features: DataFrame, forest: Forest, balance: bool | None = None
) -> Evaluation:
    """Score each feature row once and report errors with and without class balancing.

    An existing `copies` column is reused. Otherwise, a missing class gives null balanced errors by
    default, or raises `MissingClassError` if `balance=True`. With `balance=False`, sampling is
    skipped and the balanced errors are null.
    """
    predictions = materialize(score(features, forest).drop("p_true"))
    if "copies" not in predictions.columns:
        unsampled = predictions.withColumn("copies", F.lit(None).cast(BIGINT))
        try:
            predictions = (
                unsampled if balance is False else with_sample_counts(predictions, "y")
            )
        except MissingClassError:
            if balance:
                raise
            predictions = unsampled
    return _evaluate_predictions(predictions)


def evaluate_models(features: DataFrame, forests: Mapping[int, Forest]) -> Evaluation:
    """Evaluate several models in one pass, grouped by `model_version`. Requires a `copies` column."""
    p_true = {version: forest.p_true() for version, forest in forests.items()}
    return _evaluate_predictions(
        materialize(score_variants(features, "model_version", p_true)),
        ["model_version"],
    )


def with_prediction_sample_counts(
    predictions: DataFrame, seed: int = SEED
) -> DataFrame:
    """Apply `with_sample_counts` to predictions, which may be empty if there is no model."""
    if predictions.isEmpty():
        return predictions.withColumn("copies", F.lit(1))
    return with_sample_counts(predictions, "y", seed)


def build_balanced_report(predictions: DataFrame) -> DataFrame:
    """Build the count report on a class-balanced sample, excluding objects with no sampled rows."""
    predictions = materialize(predictions.drop("p_true"))
    class_size_aggs = [
        F.expr("sum(n_true) AS n_true_rows"),
        F.expr("sum(n_rows - n_true) AS n_false_draws"),
    ]
    counts = count_objects(
        vote_objects(with_prediction_sample_counts(predictions), weight="copies"),
        also=class_size_aggs,
    )
    filled_counts = (
        predictions.select("name").distinct().join(counts, "name", "left").fillna(0)
    )
    return with_count_error(
        filled_counts.select("name", "n_true_rows", "n_false_draws", "y", "y_pred")
    )


def compare_models(
    features: DataFrame, champion: Forest | None, challenger: Forest, weight: str = "1"
) -> ModelComparison:
    """Return both models' mean errors on the same rows and whether to promote the challenger."""
    return decide_promotion(
        build_report_by_role(features, champion, challenger, weight)
    )


def build_report_by_role(
    features: DataFrame, champion: Forest | None, challenger: Forest, weight: str = "1"
) -> DataFrame:
    """Build the champion and challenger count reports in one pass, keyed by `role`."""
    models = {"champion": champion, "challenger": challenger}
    p_true = {
        role: forest.p_true() for role, forest in models.items() if forest is not None
    }
    return build_count_report(
        score_variants(features, "role", p_true), ["role"], weight
    )


def decide_promotion(reports: DataFrame) -> ModelComparison:
    """Decide whether to promote the challenger, given the output of `build_report_by_role`."""
    errors = reports.selectExpr(
        "avg(if(role = 'champion', error, null)) AS champion_error",
        "avg(if(role = 'challenger', error, null)) AS challenger_error",
    )
    # Means of identical reports can differ by floating-point rounding, so treat these as a tie.
    is_tie = F.abs(F.col("challenger_error") - F.col("champion_error")) <= TOLERANCE
    challenger_error = F.when(is_tie, F.col("champion_error")).otherwise(
        F.col("challenger_error")
    )
    promote = beats_champion("challenger_error", "champion_error")
    return ModelComparison(
        *errors.select("champion_error", challenger_error, promote).first()
    )


def evaluate_files(
    load_result: CsvLoadResult, registry: ModelRegistry, output: str
) -> Evaluation:
    """Evaluate the latest model on loaded CSV files; write `report`, `summary` and `quarantine`."""
    version = registry.newest_version()
    save(load_result.rejected, f"{output}/quarantine")
    evaluation = evaluate(
        prepare_features(load_result.detections), registry.load(version)
    )
    return evaluation.of_model(version).save(output)


def evaluate_folder(
    spark: SparkSession, input_dir: str, registry_path: str, output: str
) -> Evaluation:
    """Run `evaluate_files` on the CSV files in `input_dir` with the registry at `registry_path`."""
    registry = ModelRegistry.open(spark, registry_path)
    return evaluate_files(load_folder(spark, input_dir), registry, output)


def _evaluate_predictions(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> Evaluation:
    """Compute `error` and `balanced_error` in one pass. The latter excludes unsampled objects."""
    sample_aggs = [
        F.expr("sum(copies) AS n_drawn"),
        F.expr("sum(if(y, copies, 0)) AS n_drawn_true"),
        F.expr("sum(if(y_pred, copies, 0)) AS n_drawn_pred"),
    ]
    balanced_aggs = [
        F.expr("sum(try_divide(n_drawn_true, n_drawn)) AS drawn_y"),
        F.sum(majority("n_drawn_pred", "n_drawn")).alias("drawn_y_pred"),
    ]
    report = with_count_error(
        count_objects(
            with_majority_vote(count_votes(predictions, group_cols, also=sample_aggs)),
            group_cols,
            balanced_aggs,
        )
    )
    report = report.withColumn(
        "balanced_error", percent_error("drawn_y", "drawn_y_pred")
    )
    return Evaluation(materialize(report.drop("drawn_y", "drawn_y_pred")), predictions)
