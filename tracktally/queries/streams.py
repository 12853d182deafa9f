"""Streaming jobs that run until all available data in an input table is processed.

Rerunning a job with the same `output` processes only the table's new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tracktally.sources.tables import stream_table
from tracktally.storage.registry import ModelRegistry
from tracktally.storage.scratch import new_output_path
from tracktally.streaming.batch_trigger import BatchTrigger
from tracktally.streaming.run_errors import RunErrors
from tracktally.streaming.track_stats import TrackStats
from tracktally.streaming.uploads import UploadIngest, UploadMonitor


def stream_ingest_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally ingest new, re-uploaded and corrected CSV files into a detection table."""
    job = UploadIngest(spark, output or new_output_path(spark, "upload-ingest"))
    return job.drain(stream_table(spark, data_dir, "csv_uploads"))


def stream_monitor_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Preprocess each incoming file once and update the production model's report on all files."""
    registry = ModelRegistry.open(spark, data_dir)
    job = UploadMonitor(
        spark, output or new_output_path(spark, "upload-monitor"), registry
    )
    return job.drain(stream_table(spark, data_dir, "csv_uploads"))


def stream_batch_trigger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incoming files and flag the daily checks at which the batch threshold is met."""
    job = BatchTrigger(spark, output or new_output_path(spark, "batch-trigger"))
    return job.drain(stream_table(spark, data_dir, "folder_listing"))


def stream_track_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update per-track statistics from pending detections, which may arrive out of order."""
    job = TrackStats(spark, output or new_output_path(spark, "track-stats"))
    return job.drain(stream_table(spark, data_dir, "pending_detections"))


def stream_run_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update object-level predictions and count errors as runs log predictions."""
    job = RunErrors(spark, output or new_output_path(spark, "run-errors"))
    return job.drain(stream_table(spark, data_dir, "run_predictions"))
