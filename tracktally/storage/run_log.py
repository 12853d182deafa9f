"""Run log for baseline, monitoring and retraining runs, with their reports and predictions."""

from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    RUN_PREDICTIONS_SCHEMA,
    STRING,
    TRACKING_RUNS_SCHEMA,
    build_schema,
)
from tracktally.sources.tables import from_records
from tracktally.storage.ledger import MetadataTable
from tracktally.storage.registry import utc_now
from tracktally.storage.table import Table

_RUN_DETAILS_SCHEMA = build_schema(
    job_id=STRING,
    check_date=DATE,
    n_files=BIGINT,
    mean_error=DOUBLE,
    balanced_mean_error=DOUBLE,
    champion_error=DOUBLE,
    challenger_error=DOUBLE,
    outcome=STRING,
    resumed=BOOLEAN,
)
_RUNS_SCHEMA = build_schema(TRACKING_RUNS_SCHEMA, _RUN_DETAILS_SCHEMA)
_REPORTS_SCHEMA = build_schema(
    run_id=BIGINT,
    model_version=BIGINT,
    name=STRING,
    y=DOUBLE,
    y_pred=DOUBLE,
    diff=DOUBLE,
    error=DOUBLE,
    balanced_error=DOUBLE,
)


@dataclass(frozen=True)
class Run:
    """A logged run. `job_id` is a caller-supplied idempotency key used to look it up on retry."""

    run_id: int
    run_kind: str
    started_at: datetime
    run_status: str = "running"
    production_version: int | None = None
    challenger_version: int | None = None
    job_id: str | None = None
    check_date: date | None = None
    n_files: int | None = None
    mean_error: float | None = None
    balanced_mean_error: float | None = None
    champion_error: float | None = None
    challenger_error: float | None = None
    outcome: str | None = None
    resumed: bool | None = None


class RunLog:
    """Runs, reports and predictions stored at `path`, optionally seeded from `initial_runs`."""

    def __init__(
        self, spark: SparkSession, path: str, initial_runs: DataFrame | None = None
    ):
        self._spark = spark
        self._runs = MetadataTable(
            spark, f"{path}/runs", _RUNS_SCHEMA, initial=initial_runs
        )
        self._reports = Table(spark, f"{path}/reports", _REPORTS_SCHEMA, key=["run_id"])
        self._predictions = Table(
            spark, f"{path}/predictions", RUN_PREDICTIONS_SCHEMA, key=["run_id"]
        )

    def exists(self) -> bool:
        return self._runs.is_written()

    def runs(self) -> DataFrame:
        return self._runs.read()

    def reports(self) -> DataFrame:
        return self._reports.read()

    def predictions(self) -> DataFrame:
        return self._predictions.read()

    def import_predictions(self, historical_predictions: DataFrame) -> None:
        """Backfill predictions from historical runs. Idempotent; call before starting a new run."""
        self._predictions.merge(historical_predictions, batch="earlier runs")
        if not self.exists():
            self._runs.write(self._runs.records())

    def latest(self, run_kind: str | None = None) -> Run | None:
        runs = (run for run in self._all() if run_kind in (None, run.run_kind))
        return max(runs, key=lambda run: (run.started_at, run.run_id), default=None)

    def find(self, job_id: str, run_kind: str) -> Run | None:
        matching = (
            run
            for run in self._all()
            if (run.job_id, run.run_kind) == (job_id, run_kind)
        )
        return next(matching, None)

    def start(self, job_id: str, run_kind: str, **details) -> Run:
        """Return the job's existing run of this kind, or create one with status 'running'."""
        if (run := self.find(job_id, run_kind)) is not None:
            return run
        runs = self._all()
        used_ids = [0, *(run.run_id for run in runs)]
        if self._predictions.is_written() and not any(run.job_id for run in runs):
            # Imported predictions may reference run IDs that are missing from the runs table.
            used_ids.append(self.predictions().agg(F.max("run_id")).first()[0] or 0)
        started_at = max(
            [utc_now(), *(run.started_at + timedelta(microseconds=1) for run in runs)]
        )
        return self.update(
            Run(max(used_ids) + 1, run_kind, started_at, job_id=job_id, **details)
        )

    def store_results(
        self, run: Run, report: DataFrame, predictions: DataFrame | None = None
    ) -> None:
        """Store a run's results per `model_version`, overwriting its previous results."""
        run_key_df = from_records(self._spark, [{"run_id": run.run_id}], _RUNS_SCHEMA)
        self._reports.merge(report.withColumn("run_id", F.lit(run.run_id)), run_key_df)
        if predictions is not None:
            self._predictions.merge(
                predictions.withColumn("run_id", F.lit(run.run_id)), run_key_df
            )

    def finish(self, run: Run, **details) -> Run:
        """Mark a run as finished. Call only after all its results are stored."""
        return self.update(replace(run, run_status="finished", **details))

    def compact(self, max_writes: int) -> None:
        self._reports.compact(max_writes)
        self._predictions.compact(max_writes)

    def update(self, run: Run) -> Run:
        """Upsert `run` by `run_id`."""
        other_runs = [other for other in self._all() if other.run_id != run.run_id]
        self._runs.write(map(asdict, [*other_runs, run]))
        return run

    def _all(self) -> list[Run]:
        return [Run(**record) for record in self._runs.records()]
