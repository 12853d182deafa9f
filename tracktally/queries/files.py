"""Queries that ingest, validate and archive tracker files."""

from pyspark.sql import DataFrame, SparkSession

from tracktally.operators import arrivals, audits, corpus
from tracktally.plans import archiving, ingestion
from tracktally.queries import inputs
from tracktally.schemas import ROW_KEY, TRACKER_LINE_SCHEMA
from tracktally.sources.csv_files import load_uploads, validate_uploads
from tracktally.sources.tables import read_table, read_tables
from tracktally.storage.scratch import new_output_path
from tracktally.storage.store import Store
from tracktally.storage.table import save


def ingest_csv_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the latest upload of each CSV file into a detection table, quarantining bad files."""
    uploads = load_uploads(read_table(spark, data_dir, "csv_uploads"))
    return ingestion.ingest(uploads, output or new_output_path(spark, "ingest")).drop(
        "upload_id"
    )


def validate_csv_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a report of each upload's validation status and first invalid line, if any."""
    report = validate_uploads(read_table(spark, data_dir, "csv_uploads"))
    return save(report, output or new_output_path(spark, "upload-report"))


def batch_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether enough files are pending to start a cycle, and when the batch became ready."""
    listing = read_table(spark, data_dir, "folder_listing")
    return arrivals.batch_readiness(listing, inputs.pending(spark, data_dir))


def build_training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archived and pending detections; a pending file replaces its archived copy."""
    return inputs.load_corpus(spark, data_dir).select(
        *ROW_KEY, "origin", *TRACKER_LINE_SCHEMA.names
    )


def recording_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with the same recording name, whose objects would be merged when counting."""
    return audits.name_collisions(inputs.load_corpus(spark, data_dir))


def superseded_recording_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks that differ between a corrected file and its archived copy."""
    return audits.superseded_changes(*inputs.read_history_and_pending(spark, data_dir))


def archive_pending_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_id: str = "pending",
) -> DataFrame:
    """Seed the history table, upsert the pending files into it and return a per-file summary."""
    seed_tables = read_tables(spark, data_dir, "pending_detections")
    store = Store(spark, output or new_output_path(spark, "archive"), seed_tables)
    history = inputs.history(spark, data_dir)
    store.history.put(history, corpus.get_distinct_files(history), batch="initial")
    archiving.archive_batch(store, batch_id)
    return archiving.describe_history(store, batch_id)
