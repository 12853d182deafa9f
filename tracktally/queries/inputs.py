"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from tracktally.operators.corpus import merge_training_corpus
from tracktally.operators.features import prepare_features
from tracktally.operators.forest import Forest
from tracktally.sources.tables import read_table
from tracktally.storage.registry import ModelRegistry


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_detections")


def pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pending_detections")


def read_history_and_pending(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return history(spark, data_dir), pending(spark, data_dir)


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_training_corpus(*read_history_and_pending(spark, data_dir))


def load_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_features(history(spark, data_dir))


def load_pending_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_features(pending(spark, data_dir))


def load_corpus_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_features(load_corpus(spark, data_dir))


def load_production_model(spark: SparkSession, data_dir: str) -> Forest | None:
    return ModelRegistry.open(spark, data_dir).load_production()
