"""Counts incoming files and flags the daily checks at which enough files are pending."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracktally.operators.arrivals import waiting_files
from tracktally.schemas import BIGINT, BOOLEAN, DATE, build_schema
from tracktally.settings import Policy
from tracktally.streaming.job import StreamJob

_CHECKS_SCHEMA = build_schema(
    check_date=DATE, n_arrived=BIGINT, n_waiting=BIGINT, ready=BOOLEAN
)


class BatchTrigger(StreamJob):
    """Consumes folder listing entries and maintains one row per check date with new files."""

    def __init__(
        self, spark: SparkSession, path: str, min_files: int = Policy.min_files
    ):
        super().__init__(spark, path)
        self._min_files = min_files
        self._checks = self.table("checks", _CHECKS_SCHEMA)

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            waiting_files(stream)
            .groupBy("check_date")
            .agg(F.count("*").alias("n_arrived"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A late file raises the running total of every later date, so overwrite the whole table.
        # Counts never decrease, so the max of a date's stored and new counts is the correct one.
        self._checks.replace(
            self.result()
            .select(*batch_df.columns)
            .unionByName(self.snapshot(batch_df))
            .groupBy("check_date")
            .agg(F.max("n_arrived").alias("n_arrived"))
            .withColumn(
                "n_waiting", F.sum("n_arrived").over(Window.orderBy("check_date"))
            )
            .withColumn("ready", F.col("n_waiting") >= self._min_files)
        )

    def result(self) -> DataFrame:
        return self._checks.read()
