"""Merge archived and pending recordings. A file's rows are always replaced as a unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.distributed.joins import join_lookup_table
from tracktally.schemas import RECORDING_KEY
from tracktally.storage.scratch import materialize


def get_distinct_files(df: DataFrame) -> DataFrame:
    """Return the distinct recording keys in `df`."""
    return df.select(*RECORDING_KEY).distinct()


def exclude_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Drop the rows that belong to the given files.

    Usually only a few of these files appear in `df`. Finding them first with a semi join on the
    recording key avoids shuffling `df`, even when `files` is too large to broadcast.
    """
    matched_files = materialize(
        get_distinct_files(df).join(files, list(RECORDING_KEY), "semi")
    )
    return join_lookup_table(df, matched_files, RECORDING_KEY, "anti")


def merge_training_corpus(history: DataFrame, pending: DataFrame) -> DataFrame:
    """Upsert `pending` into `history` by file, tagging each row with its `origin`."""
    retained = exclude_files(history, get_distinct_files(pending)).withColumn(
        "origin", F.lit("history")
    )
    return retained.unionByName(pending.withColumn("origin", F.lit("pending")))
