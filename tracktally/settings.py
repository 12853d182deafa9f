"""Retraining policy, random forest hyperparameters and size limits that guard against skew."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SEED = 42

MAX_GROUP_ROWS_CONF = "spark.tracktally.maxGroupRows"
MAX_RECORDING_ROWS_CONF = "spark.tracktally.maxRecordingRows"
MAX_BROADCAST_ROWS_CONF = "spark.tracktally.maxBroadcastRows"
MAX_MLLIB_ROWS_CONF = "spark.tracktally.maxMllibRows"

# Maximum number of keys to filter with an IN list, which is pushed down to the scan.
MAX_LISTED_VALUES = 1000


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters of the true/false positive classifier. Each tree uses a bootstrap sample."""

    n_trees: int = 300
    max_depth: int = 10
    features_per_split: int = 3
    min_leaf_rows: int = 1
    max_bins: int = 32
    seed: int = SEED


@dataclass(frozen=True)
class Policy:
    """Retraining thresholds: the minimum file count for a check and the maximum mean error (%)."""

    min_files: int = 15
    max_error: float = 10.0
    forest: ForestSettings = ForestSettings()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key to process in a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, "50000"))


def max_recording_rows(spark: SparkSession) -> int:
    """Return the row limit for leaving a recording unsplit if it is a small share of the input."""
    return int(spark.conf.get(MAX_RECORDING_ROWS_CONF, "300000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast in a join."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS_CONF, "250000"))


def max_mllib_rows(spark: SparkSession) -> int:
    """Return the row limit for MLlib caching, counting duplicates; larger sets are stored binned."""
    return int(spark.conf.get(MAX_MLLIB_ROWS_CONF, "100000"))
