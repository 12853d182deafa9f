"""Diagnostics for registered models: ranking, feature importance and error analysis."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracktally.distributed.joins import join_lookup_table
from tracktally.functions.errors import RANKING_DECIMALS, percent_error
from tracktally.functions.numbers import power_of_two_floor, snap_columns_to_zero
from tracktally.operators.arrivals import waiting_files
from tracktally.operators.forest import Forest, is_real, score, score_variants
from tracktally.operators.votes import (
    with_count_error,
    count_objects,
    build_count_report,
    summarize_errors,
    flag_degraded,
    majority,
    merge_vote_counts,
    count_votes,
    with_majority_vote,
    with_outcome,
)
from tracktally.plans.evaluation import with_prediction_sample_counts
from tracktally.schemas import (
    BIGINT,
    DOUBLE,
    FEATURES,
    INT,
    OBJECT_KEY,
    RECORDING_KEY,
    STRING,
    build_schema,
)
from tracktally.settings import SEED
from tracktally.sources.tables import from_records
from tracktally.storage.registry import PRODUCTION_ALIAS, ModelRegistry
from tracktally.storage.scratch import materialize

FOREST_SIZES = (1, 3, 10, 30, 100)

_LEADERBOARD_SCHEMA = build_schema(
    model_version=BIGINT, mean_error=DOUBLE, max_error=DOUBLE, mean_bias=DOUBLE
)
_SIZE_CURVE_SCHEMA = build_schema(
    n_trees=INT, mean_error=DOUBLE, n_changed_objects=BIGINT
)
_ABLATION_SCHEMA = build_schema(
    feature=STRING,
    n_changed_rows=BIGINT,
    n_changed_objects=BIGINT,
    mean_error=DOUBLE,
    baseline_error=DOUBLE,
)


def build_leaderboard(features: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Rank all registered model versions by mean error on the same rows (`place` 1 is best)."""
    p_true = {
        version: registry.load(version).p_true()
        for version in registry.version_numbers()
    }
    if p_true:
        group_cols = ["model_version"]
        report = build_count_report(
            score_variants(features, "model_version", p_true), group_cols
        )
        metrics = summarize_errors(
            report, group_cols, also=[F.expr("avg(diff) AS mean_bias")]
        )
    else:
        metrics = from_records(features.sparkSession, [], _LEADERBOARD_SCHEMA)
    # There is only one row per version, so an unpartitioned window is safe.
    rank_window = Window.orderBy(
        F.round("mean_error", RANKING_DECIMALS).asc_nulls_last(),
        F.desc("model_version"),
    )
    return (
        registry.versions()
        .select(
            "model_version",
            F.col("model_alias").eqNullSafe(PRODUCTION_ALIAS).alias("is_production"),
        )
        .join(metrics.select(*_LEADERBOARD_SCHEMA.names), "model_version", "left")
        .withColumns(snap_columns_to_zero("mean_error", "max_error", "mean_bias"))
        .withColumn("place", F.row_number().over(rank_window))
    )


def compute_size_curve(
    features: DataFrame, forest: Forest | None, sizes: Sequence[int] = FOREST_SIZES
) -> DataFrame:
    """Return each forest size's mean error and number of objects reclassified vs. the full forest."""
    if forest is None:
        return from_records(features.sparkSession, [], _SIZE_CURVE_SCHEMA)
    with_baseline = features.withColumn("p_all", forest.p_true())
    p_true = {
        size: forest.p_true(n_trees=size) for size in sizes if size < forest.n_trees
    }
    p_true[forest.n_trees] = F.col("p_all")
    changes = _compare_to_baseline(
        score_variants(with_baseline, "n_trees", p_true), "n_trees"
    )
    evaluated_sizes = from_records(
        features.sparkSession, ({"n_trees": n} for n in p_true), _SIZE_CURVE_SCHEMA
    )
    curve = evaluated_sizes.select("n_trees").join(changes, "n_trees", "left")
    return curve.select(*_SIZE_CURVE_SCHEMA.names).fillna(0, ["n_changed_objects"])


def compute_ablation_importance(
    features: DataFrame, forest: Forest | None
) -> DataFrame:
    """Measure each feature's importance by setting it to 0, its scaled per-recording median."""
    if forest is None:
        return from_records(features.sparkSession, [], _ABLATION_SCHEMA)
    with_baseline = features.withColumn("p_all", forest.p_true())
    p_true = {feature: forest.p_true(zeroed=feature) for feature in forest.features}
    changes = _compare_to_baseline(
        score_variants(with_baseline, "feature", p_true), "feature"
    )
    return changes.select(*_ABLATION_SCHEMA.names)


def compute_error_by_length(votes: DataFrame) -> DataFrame:
    """Count misclassified objects by track length (scored rows), in power-of-two buckets."""
    return (
        with_outcome(votes)
        .groupBy(power_of_two_floor("n_rows").alias("min_length"))
        .agg(
            F.expr("count(*) AS n_objects"),
            F.expr("count_if(is_real) AS n_real"),
            F.expr("count_if(is_miss) AS misses"),
            F.expr("count_if(is_false_alarm) AS false_alarms"),
            F.expr("count_if(is_miss OR is_false_alarm) / count(*) AS wrong_share"),
        )
    )


def find_close_votes(predictions: DataFrame, max_majority_pct: int = 75) -> DataFrame:
    """Return objects whose majority class has at most `max_majority_pct` percent of the votes."""
    mean_p_true = F.expr("avg(p_true) AS mean_p_true")
    return (
        with_majority_vote(count_votes(predictions, also=[mean_p_true]))
        .filter(
            f"100 * greatest(n_pred, n_rows - n_pred) <= {max_majority_pct} * n_rows"
        )
        .select(*OBJECT_KEY, "n_rows", "share_pred", "mean_p_true", "y_pred")
    )


def explain_votes(features: DataFrame, forest: Forest | None) -> DataFrame:
    """Return each object's feature contributions, which sum with `base_value` to `mean_p_true`."""
    if forest is None:
        feature_names, base_value, contributions = FEATURES, 0.0, F.array(F.lit(0.0))
    else:
        feature_names, base_value, contributions = (
            forest.features,
            forest.base_value,
            forest.credits(),
        )
    mean_aggs = [
        F.avg("p_true").alias("mean_p_true"),
        F.array(*(F.avg(F.get("credits", i)) for i in range(len(feature_names)))).alias(
            "credits"
        ),
    ]
    votes = with_majority_vote(
        count_votes(
            score(features.withColumn("credits", contributions), forest), also=mean_aggs
        )
    )
    return votes.select(
        *OBJECT_KEY,
        F.explode(F.map_from_arrays(F.lit(list(feature_names)), "credits")).alias(
            "feature", "contribution"
        ),
        F.lit(base_value).alias("base_value"),
        "mean_p_true",
        "y_pred",
    ).withColumns(snap_columns_to_zero("contribution", "base_value", "mean_p_true"))


def compute_error_by_arrival_day(
    predictions: DataFrame, listing: DataFrame
) -> DataFrame:
    """Summarize errors by the date of the daily check that first picked up each file."""
    group_cols = ["check_date"]
    vote_counts = materialize(count_votes(predictions, RECORDING_KEY))
    dated_counts = join_lookup_table(
        vote_counts, waiting_files(listing), RECORDING_KEY, "inner"
    )
    return flag_degraded(
        summarize_errors(
            with_count_error(
                count_objects(
                    with_majority_vote(merge_vote_counts(dated_counts, group_cols)),
                    group_cols,
                )
            ),
            group_cols,
        )
    )


def compute_error_by_seed(predictions: DataFrame, n_seeds: int = 5) -> DataFrame:
    """Summarize errors on class-balanced samples for `n_seeds` consecutive seeds from `SEED`."""
    predictions = materialize(predictions.drop("p_true"))
    seeds = range(SEED, SEED + n_seeds)
    samples = (
        with_prediction_sample_counts(predictions, seed).withColumn("seed", F.lit(seed))
        for seed in seeds
    )
    report = build_count_report(
        reduce(DataFrame.unionByName, samples), ["seed"], weight="copies"
    )
    return flag_degraded(summarize_errors(report, ["seed"]))


def _compare_to_baseline(predictions: DataFrame, variant_col: str) -> DataFrame:
    """Compare each variant's row and object predictions and mean error to the `p_all` baseline."""
    group_cols = [variant_col]
    with_baseline = predictions.withColumn("baseline", is_real(F.col("p_all")))
    object_aggs = [
        F.expr("count_if(baseline) AS n_baseline"),
        F.expr("count_if(baseline <> y_pred) AS n_changed_rows"),
    ]
    votes = with_majority_vote(
        count_votes(with_baseline, group_cols, also=object_aggs)
    ).withColumn("baseline", majority("n_baseline"))
    recording_aggs = [
        F.expr("sum(baseline) AS baseline"),
        F.expr("sum(n_changed_rows) AS n_changed_rows"),
        F.expr("count_if(baseline <> y_pred) AS n_changed_objects"),
    ]
    summary_aggs = [
        F.expr("sum(n_changed_rows) AS n_changed_rows"),
        F.expr("sum(n_changed_objects) AS n_changed_objects"),
        F.avg(percent_error("y", "baseline")).alias("baseline_error"),
    ]
    return summarize_errors(
        with_count_error(count_objects(votes, group_cols, recording_aggs)),
        group_cols,
        summary_aggs,
    )
