"""Base class for streaming jobs: table and checkpoint locations, and micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tracktally.storage.scratch import materialize, scratch_scope
from tracktally.storage.table import Table


class StreamJob(ABC):
    """A streaming job that updates tables under `path` and resumes from its checkpoint there.

    Spark replays unfinished micro-batches, so `apply` must be idempotent: it either upserts by
    key or tags its write with the batch ID.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._tables: dict[str, Table] = {}

    def changes(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream. Each micro-batch contains the output rows that changed."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of `changes` to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored result as of the last micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger at each `interval` (e.g. '10 minutes'), or process only available data if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.changes(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def table(self, name: str, schema: StructType, key: Sequence[str] = ()) -> Table:
        """Get or create the job's table with the given name."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, f"{self.path}/{name}", schema, key, clustered=True
            )
        return self._tables[name]

    def snapshot(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch for reuse in the job's own session, where AQE is enabled."""
        return materialize(batch_df, self.spark)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, batch_id)
            for table in self._tables.values():
                table.compact()
