"""State that the retraining cycle persists between runs."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tracktally.distributed.joins import join_lookup_table
from tracktally.operators.arrivals import waiting_files
from tracktally.operators.corpus import get_distinct_files, exclude_files
from tracktally.operators.features import prepare_features
from tracktally.schemas import (
    BIGINT,
    DETECTIONS_SCHEMA,
    FEATURE_ROWS_SCHEMA,
    FOLDER_LISTING_SCHEMA,
    RECORDING_KEY,
    STRING,
    build_schema,
)
from tracktally.sources.csv_files import FILE_STATUS_SCHEMA
from tracktally.storage.registry import ModelRegistry
from tracktally.storage.run_log import RunLog
from tracktally.storage.table import Table

_FILE_ENTRY_KEY = ("file_name", "folder")
_RECEIVED_FILES_SCHEMA = build_schema(FOLDER_LISTING_SCHEMA, checksum=BIGINT)
_CHANGES_SCHEMA = build_schema(
    batch_id=STRING, folder=STRING, file_name=STRING, action=STRING
)
_QUARANTINE_SCHEMA = build_schema(FILE_STATUS_SCHEMA, folder=STRING, size_bytes=BIGINT)
_BATCHES_SCHEMA = build_schema(
    batch_id=STRING, source_file=STRING, n_rows=BIGINT, n_rows_before=BIGINT
)


class Recordings:
    """Stores the detections of a set of files and their features, which are computed only once."""

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self._detections = Table(
            spark, f"{path}/detections", DETECTIONS_SCHEMA, RECORDING_KEY, initial
        )
        self._features = Table(
            spark, f"{path}/features", FEATURE_ROWS_SCHEMA, RECORDING_KEY
        )

    def detections(self) -> DataFrame:
        return self._detections.read()

    def features(self) -> DataFrame:
        if not self._features.is_written():
            self._features.replace(prepare_features(self.detections()))
        return self._features.read()

    def put(self, detections: DataFrame, files: DataFrame, batch: str = "") -> None:
        """Replace all rows of the given files with their new detections. Idempotent."""
        self._detections.merge(detections, also_remove=files, batch=batch)
        if self._features.is_written():
            self._features.merge(
                prepare_features(detections), also_remove=files, batch=batch
            )

    def move_to(self, target: "Recordings", files: DataFrame) -> None:
        """Move the given files' detections and features to `target`, replacing existing copies.

        Rows are written to the target before being deleted here, and features are deleted last, so
        the move can be retried after a failure at any point. `files` is evaluated several times.
        """
        n_files = files.count()

        def filter_by_files(df: DataFrame, how: str) -> DataFrame:
            return join_lookup_table(df, files, RECORDING_KEY, how, at_most=n_files)

        detections = self.detections()
        moved_detections = filter_by_files(detections, "semi")
        target._detections.merge(moved_detections)
        if target._features.is_written():
            target._features.merge(
                filter_by_files(self.features(), "semi"),
                also_remove=get_distinct_files(moved_detections),
            )
        self._detections.replace(filter_by_files(detections, "anti"))
        if self._features.is_written():
            self._features.replace(filter_by_files(self.features(), "anti"))

    def compact(self, max_writes: int) -> None:
        self._detections.compact(max_writes)
        self._features.compact(max_writes)


class Store:
    """Archived and pending recordings, the model registry and the run log, under one root path.

    `seed` maps input table names to their initial rows. Seed data is read in place, so a store
    must always be opened with the same seed. `registry` overrides the default model registry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: Mapping[str, DataFrame] | None = None,
        registry: ModelRegistry | None = None,
    ):
        get_seed = dict(seed or {}).get
        self.spark = spark
        self.path = path
        self.history = Recordings(
            spark, f"{path}/history", get_seed("history_detections")
        )
        self.pending = Recordings(
            spark, f"{path}/pending", get_seed("pending_detections")
        )
        self.listing = Table(
            spark,
            f"{path}/listing",
            FOLDER_LISTING_SCHEMA,
            _FILE_ENTRY_KEY,
            get_seed("folder_listing"),
        )
        self.received = Table(
            spark, f"{path}/received", _RECEIVED_FILES_SCHEMA, _FILE_ENTRY_KEY
        )
        self.changes = Table(spark, f"{path}/changes", _CHANGES_SCHEMA, ["batch_id"])
        self.quarantine = Table(
            spark, f"{path}/quarantine", _QUARANTINE_SCHEMA, _FILE_ENTRY_KEY
        )
        self.batches = Table(spark, f"{path}/batches", _BATCHES_SCHEMA, ["batch_id"])
        self.registry = registry or ModelRegistry(
            spark,
            f"{path}/registry",
            get_seed("model_versions"),
            get_seed("forest_nodes"),
        )
        self.run_log = RunLog(spark, f"{path}/log", get_seed("tracking_runs"))

    def state_id(self) -> str:
        """Return an identifier that changes whenever the file listing or production model does."""
        return f"files {self.listing.version()}, model {self.registry.production_version()}"

    def compact(self, max_writes: int = 100) -> None:
        """Compact each table that has more than `max_writes` live commits."""
        ingestion_tables = (
            self.listing,
            self.received,
            self.changes,
            self.quarantine,
            self.batches,
        )
        for component in (self.history, self.pending, self.run_log, *ingestion_tables):
            component.compact(max_writes)

    def waiting_files(self, as_of: date | None = None) -> DataFrame:
        """Return pending files with a check date on or before `as_of`, or all if it is None."""
        files = waiting_files(self.listing.read())
        return files if as_of is None else files.filter(files.check_date <= as_of)

    def pending_detections(self, as_of: date | None = None) -> DataFrame:
        return self._seen(self.pending.detections(), as_of)

    def pending_features(self, as_of: date | None = None) -> DataFrame:
        return self._seen(self.pending.features(), as_of)

    def training_features(self, files: DataFrame) -> DataFrame:
        """Return features for the history and the pending `files`, which override archived copies."""
        non_empty_files = get_distinct_files(self.pending.detections()).join(
            files, list(RECORDING_KEY), "semi"
        )
        history_features = exclude_files(self.history.features(), non_empty_files)
        return history_features.unionByName(
            join_lookup_table(self.pending.features(), files, RECORDING_KEY, "semi")
        )

    def file_sizes(self) -> DataFrame:
        """Return the detection count per `folder` and file, omitting files with no detections."""
        history = self.history.detections().selectExpr(
            "'history' AS folder", *RECORDING_KEY
        )
        pending = self.pending.detections().selectExpr(
            "'pending' AS folder", *RECORDING_KEY
        )
        row_counts = (
            history.unionByName(pending).groupBy("folder", *RECORDING_KEY).count()
        )
        return row_counts.withColumnRenamed("count", "n_rows")

    def _seen(self, df: DataFrame, as_of: date | None) -> DataFrame:
        return (
            df
            if as_of is None
            else join_lookup_table(df, self.waiting_files(as_of), RECORDING_KEY, "semi")
        )
