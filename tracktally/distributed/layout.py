"""Size-based execution strategies for per-recording transformations.

Almost all recordings are short. They are repartitioned once by file, and every later step runs
as a window function in the same task. A recording too long for one task is split across
partitions, and the same steps run as partial aggregations and joins. Operators are written once
against the `Layout` interface.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracktally.distributed import ordering, quantiles
from tracktally.distributed.joins import join_lookup_table
from tracktally.schemas import RECORDING_KEY, TRACK_KEY
from tracktally.settings import (
    MAX_LISTED_VALUES,
    max_broadcast_rows,
    max_group_rows,
    max_recording_rows,
)
from tracktally.storage.scratch import materialize

Aggregates = Mapping[str, Column]
Step = Callable[[DataFrame], DataFrame]
Job = Callable[[DataFrame, "Layout"], DataFrame]


class Layout(ABC):
    """Interface for operations that span multiple rows of a recording."""

    @abstractmethod
    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if downstream steps would otherwise recompute it."""

    @abstractmethod
    def with_previous(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order_col: str,
        columns: Sequence[str],
        ties: bool = False,
    ) -> DataFrame:
        """Add `previous`, a struct of `columns` from the preceding row in the group."""

    @abstractmethod
    def with_recording_aggregates(
        self, df: DataFrame, aggregates: Aggregates
    ) -> DataFrame:
        """Add per-recording aggregates to every row."""

    @abstractmethod
    def with_track_aggregates(
        self, df: DataFrame, aggregates: Aggregates, transform: Job
    ) -> DataFrame:
        """Add per-track aggregates, and the columns `transform` derives from them, to every row.

        `transform` may use only the track key and the aggregates, and must be insensitive to
        duplicate track rows. Rows of tracks it filters out are either dropped or left with nulls.
        """

    @abstractmethod
    def quartiles(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return one row per recording with `<column>_count` and exact `<column>_quantiles`."""

    @abstractmethod
    def with_quartiles(
        self, df: DataFrame, columns: Sequence[str], transform: Step
    ) -> DataFrame:
        """Add the columns `transform` derives from each recording's exact `<column>_quantiles`."""


class SinglePartitionLayout(Layout):
    """Layout for recordings that fit in one task; shuffle-free if input is partitioned by file."""

    def reusable(self, df):
        return df

    def with_previous(self, df, group_cols, order_col, columns, ties=False):
        return ordering.with_lag_in_task(df, group_cols, order_col, columns, ties)

    def with_recording_aggregates(self, df, aggregates):
        return _with_window_aggregates(df, RECORDING_KEY, aggregates)

    def with_track_aggregates(self, df, aggregates, transform):
        return transform(_with_window_aggregates(df, TRACK_KEY, aggregates), self)

    def quartiles(self, df, columns):
        return quantiles.quantiles_in_task(df, RECORDING_KEY, columns)

    def with_quartiles(self, df, columns, transform):
        probabilities = F.lit(list(quantiles.QUARTILES))
        aggregates = {
            f"{name}_quantiles": F.percentile(name, probabilities) for name in columns
        }
        return transform(_with_window_aggregates(df, RECORDING_KEY, aggregates))


class MultiPartitionLayout(Layout):
    """Layout for recordings and tracks of any length; no task has to hold an entire one."""

    def __init__(self, n_recordings: int):
        self._n_recordings = n_recordings

    def reusable(self, df):
        return materialize(df)

    def with_previous(self, df, group_cols, order_col, columns, ties=False):
        return materialize(
            ordering.with_previous(df, group_cols, order_col, columns, ties)
        )

    def with_recording_aggregates(self, df, aggregates):
        return self._attach(df, materialize(aggregate(df, RECORDING_KEY, aggregates)))

    def with_track_aggregates(self, df, aggregates, transform):
        tracks_df = materialize(aggregate(df, TRACK_KEY, aggregates))
        n_tracks = tracks_df.count()
        if n_tracks <= max_group_rows(df.sparkSession):
            derived_df = transform(
                tracks_df.repartition(*RECORDING_KEY), SinglePartitionLayout()
            )
        else:
            derived_df = transform(tracks_df, self)
        return join_lookup_table(df, derived_df, TRACK_KEY, at_most=n_tracks)

    def quartiles(self, df, columns):
        return self._quartiles(
            materialize(df.select(*RECORDING_KEY, *columns)), columns
        )

    def with_quartiles(self, df, columns, transform):
        df = materialize(df)
        quartiles_df = self._quartiles(df, columns).drop(
            *(f"{name}_count" for name in columns)
        )
        return self._attach(df, transform(quartiles_df))

    def _quartiles(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return quantiles.exact_quantiles(
            df, RECORDING_KEY, columns, max_groups=self._n_recordings
        )

    def _attach(self, df: DataFrame, per_recording_df: DataFrame) -> DataFrame:
        return join_lookup_table(
            df, per_recording_df, RECORDING_KEY, at_most=self._n_recordings
        )


def apply_by_recording(
    df: DataFrame, transform: Job, position: str = "row_seq"
) -> DataFrame:
    """Apply `transform` to short and long recordings in their own layouts and union the results.

    `df` is evaluated more than once, so pass a plain table scan. `position` names an integer
    column that is unique within a file.
    """
    short_df, long_df, n_long = _split_by_recording_size(df, position)
    result_df = transform(short_df.repartition(*RECORDING_KEY), SinglePartitionLayout())
    return (
        result_df.unionByName(transform(long_df, MultiPartitionLayout(n_long)))
        if n_long
        else result_df
    )


def aggregate(
    df: DataFrame, group_cols: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Return one row per group with the named aggregates."""
    return df.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def _with_window_aggregates(
    df: DataFrame, group_cols: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    window = Window.partitionBy(*group_cols)
    return df.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )


def _split_by_recording_size(
    df: DataFrame, position: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return short-recording rows, long-recording rows and the number of long recordings."""
    spark = df.sparkSession
    # At most `head_size` rows per file have positions 1 to `head_size`, so count only the rest.
    # Predicate pushdown on Parquet position statistics then skips the short recordings entirely.
    head_size = max_group_rows(spark) // 2
    candidates_df = (
        df.filter(f"{position} < 1 OR {position} > {head_size}")
        .groupBy(*RECORDING_KEY)
        .agg(F.expr(f"count(*) + {head_size} AS max_rows"))
        .filter(f"max_rows > {2 * head_size}")
    )
    max_isin_values = min(MAX_LISTED_VALUES, max_broadcast_rows(spark))
    candidate_rows = candidates_df.take(max_isin_values + 1)
    if not candidate_rows:
        return df, df.limit(0), 0

    # A recording within one core's share of the input causes no straggler and is cheaper unsplit.
    rows_per_core = df.count() // spark.sparkContext.defaultParallelism
    split_threshold = min(rows_per_core, max_recording_rows(spark))
    if len(candidate_rows) <= max_isin_values:
        long_files = [
            row.source_file for row in candidate_rows if row.max_rows > split_threshold
        ]
        is_long = F.col("source_file").isin(long_files)
        return df.filter(~is_long), df.filter(is_long), len(long_files)

    long_files_df = materialize(
        candidates_df.filter(f"max_rows > {split_threshold}").select(*RECORDING_KEY)
    )
    n_long = long_files_df.count()
    short_df = join_lookup_table(
        df, long_files_df, RECORDING_KEY, "anti", at_most=n_long
    )
    return (
        short_df,
        join_lookup_table(df, long_files_df, RECORDING_KEY, "semi", at_most=n_long),
        n_long,
    )
