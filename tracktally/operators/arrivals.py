"""Identify pending files and assign each to the daily check that first detects it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.functions.files import check_date, is_pending_file
from tracktally.operators.corpus import get_distinct_files
from tracktally.settings import Policy


def waiting_files(listing: DataFrame) -> DataFrame:
    """Return the non-hidden, pending CSV files in `listing`, each with its first check date."""
    return listing.filter(is_pending_file()).select(
        F.col("file_name").alias("source_file"),
        "arrived_at",
        check_date().alias("check_date"),
    )


def batch_readiness(
    listing: DataFrame, pending_rows: DataFrame, min_files: int = Policy.min_files
) -> DataFrame:
    """Return a one-row readiness summary of the pending batch.

    It counts pending files, those with no rows and those that replace an archived file, and
    reports whether and when the batch reached `min_files`.
    """
    pending_files = waiting_files(listing)
    non_empty_files = get_distinct_files(pending_rows).selectExpr(
        "source_file", "true AS has_rows"
    )
    archived_files = listing.filter("folder = 'history'").selectExpr(
        "file_name AS source_file", "true AS is_archived"
    )
    counts = (
        pending_files.join(non_empty_files, "source_file", "left")
        .join(archived_files, "source_file", "left")
        .selectExpr(
            "count(*) AS n_files",
            "count(*) - count(has_rows) AS n_without_rows",
            "count(is_archived) AS n_replacing",
        )
    )
    earliest_arrivals = (
        pending_files.select("arrived_at").orderBy("arrived_at").limit(min_files)
    )
    return counts.unionByName(earliest_arrivals, allowMissingColumns=True).selectExpr(
        *(f"max({name}) AS {name}" for name in counts.columns),
        f"max(n_files) >= {min_files} AS ready",
        f"if(max(n_files) >= {min_files}, max(arrived_at), null) AS ready_since",
    )


def count_arrivals_per_check(listing: DataFrame) -> dict[date, int]:
    """Count new files per daily check, filling gaps between the first and last date with zero."""
    counts_by_date = dict(
        waiting_files(listing).groupBy("check_date").count().collect()
    )
    if not counts_by_date:
        return {}
    first_date = min(counts_by_date)
    last_date = max(counts_by_date)
    days = (
        first_date + timedelta(days=offset)
        for offset in range((last_date - first_date).days + 1)
    )
    return {day: counts_by_date.get(day, 0) for day in days}
