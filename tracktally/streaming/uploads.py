"""Streaming jobs that ingest and monitor new, re-uploaded and corrected CSV files.

Both jobs read either a stream of uploads (`stream_table`) or a stream of lines from a landing
folder (`read_folder_lines`). Spark's file source reads each path only once, so corrections that
reuse a file name must arrive as uploads. The folder stream also does not detect empty files.
For a folder whose files are edited in place, use `plans.following`.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally.operators.features import prepare_features, with_name
from tracktally.operators.forest import score
from tracktally.operators.votes import (
    VOTE_COUNT_COLUMNS,
    with_count_error,
    count_objects,
    summarize_errors,
    flag_degraded,
    merge_vote_counts,
    count_votes,
    with_majority_vote,
)
from tracktally.schemas import (
    BIGINT,
    DOUBLE,
    FEATURE_ROWS_SCHEMA,
    RECORDING_KEY,
    STRING,
    TRACKER_LINE_SCHEMA,
    build_schema,
)
from tracktally.settings import Policy
from tracktally.sources.csv_files import (
    FILE_STATUS_SCHEMA,
    CsvLoadResult,
    load_lines,
    load_uploads,
    get_latest_uploads,
)
from tracktally.storage.ledger import MetadataTable
from tracktally.storage.registry import ModelRegistry
from tracktally.streaming.job import StreamJob

_FILES_SCHEMA = build_schema(FILE_STATUS_SCHEMA, upload_id=BIGINT)
_DETECTIONS_SCHEMA = build_schema(
    build_schema(source_file=STRING, row_seq=BIGINT, upload_id=BIGINT, name=STRING),
    TRACKER_LINE_SCHEMA,
)
_TALLIES_SCHEMA = build_schema(
    source_file=STRING,
    name=STRING,
    object_id=BIGINT,
    **dict.fromkeys(VOTE_COUNT_COLUMNS, BIGINT),
)
_COUNTS_SCHEMA = build_schema(
    name=STRING, n_rows=BIGINT, y=DOUBLE, y_pred=DOUBLE, diff=DOUBLE, error=DOUBLE
)
_CHECK_SCHEMA = build_schema(
    batch_id=BIGINT, n_files=BIGINT, model_version=BIGINT, status=STRING
)
_REPORTS_SCHEMA = build_schema(_COUNTS_SCHEMA, _CHECK_SCHEMA)


class _FileStream(StreamJob):
    """Base job that tracks the load status of each file's latest version and skips stale uploads."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.files = self.table("files", _FILES_SCHEMA, ["file_name"])
        self.quarantine = self.table("quarantine", _FILES_SCHEMA, ["file_name"])

    @abstractmethod
    def replace_files(
        self, detections: DataFrame, files: DataFrame, batch_id: int
    ) -> None:
        """Replace the stored rows for `files`, some of which may now have no detections."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        load_result = self._load(batch, batch_id)
        self.quarantine.merge(
            load_result.rejected, also_remove=load_result.files, batch=str(batch_id)
        )
        self.files.merge(load_result.files, batch=str(batch_id))
        files = load_result.files.selectExpr("file_name AS source_file")
        self.replace_files(load_result.detections, files, batch_id)

    def _load(self, batch: DataFrame, batch_id: int) -> CsvLoadResult:
        if "upload_id" not in batch.columns:
            load_result = load_lines(batch)
            upload_columns = {"upload_id": F.lit(batch_id)}
            return CsvLoadResult(
                load_result.files.withColumns(upload_columns),
                load_result.detections.withColumns(upload_columns),
            )
        latest_uploads = self.snapshot(get_latest_uploads(batch))
        stored_files = self.files.read_matching(latest_uploads.select("file_name"))
        stored_versions = stored_files.selectExpr(
            "file_name", "struct(modified_at, upload_id) AS known"
        )
        # Use >= so that a replayed batch selects the same uploads again.
        uploads_to_load = (
            latest_uploads.join(stored_versions, "file_name", "left")
            .filter("known IS NULL OR struct(modified_at, upload_id) >= known")
            .drop("known")
        )
        return load_uploads(batch, uploads_to_load)


class UploadIngest(_FileStream):
    """Keeps the detections table in sync with the latest version of every file."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._detections = self.table("detections", _DETECTIONS_SCHEMA, RECORDING_KEY)

    def replace_files(
        self, detections: DataFrame, files: DataFrame, batch_id: int
    ) -> None:
        self._detections.merge(detections, also_remove=files, batch=str(batch_id))

    def result(self) -> DataFrame:
        return self._detections.read()


class UploadMonitor(_FileStream):
    """Computes features once per upload and reports on all files once enough have arrived.

    Vote counts are stored per model version, so a batch scores only its own files and re-aggregates
    only the affected names. All files are rescored only when the production model changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        registry: ModelRegistry,
        policy: Policy = Policy(),
    ):
        super().__init__(spark, path)
        self._registry = registry
        self._policy = policy
        self.features = self.table("features", FEATURE_ROWS_SCHEMA, RECORDING_KEY)
        self.reports = self.table("reports", _REPORTS_SCHEMA, ["batch_id"])
        self._counts = self.table("counts", _COUNTS_SCHEMA, ["name"])
        self._check = MetadataTable(spark, f"{path}/check", _CHECK_SCHEMA)

    def replace_files(
        self, detections: DataFrame, files: DataFrame, batch_id: int
    ) -> None:
        self.features.merge(
            prepare_features(detections), also_remove=files, batch=str(batch_id)
        )

        n_files = self.files.read().count()
        version = self._registry.production_version()
        check = {"batch_id": batch_id, "n_files": n_files, "model_version": version}
        if n_files < self._policy.min_files or version is None:
            check["status"] = (
                "waiting" if n_files < self._policy.min_files else "no_model"
            )
        else:
            self._recount(version, files, batch_id)
            counts = self._counts.read()
            summary = flag_degraded(
                summarize_errors(counts), self._policy.max_error
            ).first()
            check["status"] = "degraded" if summary.degraded else "healthy"
            check_columns = {name: F.lit(value) for name, value in check.items()}
            self.reports.merge(counts.withColumns(check_columns))
        self._check.write([check])

    def result(self) -> DataFrame:
        check = next(iter(self._check.records()), {})
        if check.get("status") in ("healthy", "degraded"):
            counts = self._counts.read()
        else:
            null_metrics = dict.fromkeys(
                ("y", "y_pred", "error"), F.lit(None).cast(DOUBLE)
            )
            row_counts = (
                self.features.read().groupBy("name").agg(F.count("*").alias("n_rows"))
            )
            counts = row_counts.withColumns(null_metrics)
        n_files, status = (
            F.lit(check.get(name)).cast(_CHECK_SCHEMA[name].dataType).alias(name)
            for name in ("n_files", "status")
        )
        return counts.select("name", "n_rows", n_files, "y", "y_pred", "error", status)

    def _recount(self, version: int, files: DataFrame, batch_id: int) -> None:
        forest = self._registry.load(version)
        vote_counts = self.table(
            f"tallies/{version}", _TALLIES_SCHEMA, ["name", *RECORDING_KEY]
        )
        if vote_counts.has_batch(str(batch_id - 1)):
            batch_features = self.features.read_matching(files)
            files = with_name(files)
            vote_counts.merge(
                count_votes(score(batch_features, forest), RECORDING_KEY),
                files,
                str(batch_id),
            )
            affected_names = files.select("name").distinct()
            self._counts.merge(
                _report(vote_counts.read_matching(affected_names)),
                also_remove=affected_names,
            )
        else:
            vote_counts.replace(
                count_votes(score(self.features.read(), forest), RECORDING_KEY),
                str(batch_id),
            )
            self._counts.replace(_report(vote_counts.read()))


def _report(vote_counts: DataFrame) -> DataFrame:
    return with_count_error(
        count_objects(
            with_majority_vote(merge_vote_counts(vote_counts)),
            also=[F.expr("sum(n_rows) AS n_rows")],
        )
    )
