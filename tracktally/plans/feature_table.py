"""A persisted feature table with incremental upserts of new and corrected recordings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally.operators.corpus import get_distinct_files
from tracktally.operators.features import prepare_features
from tracktally.schemas import (
    FEATURE_KEYS_SCHEMA,
    MODEL_INPUT_SCHEMA,
    RECORDING_KEY,
    STRING,
    build_schema,
)
from tracktally.storage.table import Table

_SCHEMA = build_schema(
    FEATURE_KEYS_SCHEMA, build_schema(origin=STRING), MODEL_INPUT_SCHEMA
)


class FeatureTable:
    """A table of feature rows, each tagged with the `origin` of its source batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _SCHEMA, RECORDING_KEY)

    def exists(self) -> bool:
        return self._table.is_written()

    def read(self) -> DataFrame:
        return self._table.read()

    def refresh(self, detections: DataFrame, origin: str) -> None:
        """Compute features for `detections` and upsert them by source file.

        A file's existing rows are deleted even if it now yields no features. Other files are
        neither read nor rewritten.
        """
        features = prepare_features(detections).withColumn("origin", F.lit(origin))
        self._table.merge(features, also_remove=get_distinct_files(detections))
