"""Backfills and backtests of the daily check, reconstructed from file arrival times.

Each row is scored once per model, regardless of how many days it was pending. Only one metric per
day and model is collected to the driver.
"""

from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.distributed.joins import join_lookup_table
from tracktally.functions.errors import is_degraded
from tracktally.functions.numbers import TOLERANCE
from tracktally.operators.arrivals import count_arrivals_per_check, waiting_files
from tracktally.operators.corpus import get_distinct_files
from tracktally.operators.features import prepare_features
from tracktally.operators.forest import Forest, score, score_variants
from tracktally.operators.timeline import compute_daily_mean_error
from tracktally.operators.votes import VOTE_COUNT_COLUMNS, flag_degraded, count_votes
from tracktally.schemas import BIGINT, DATE, DOUBLE, RECORDING_KEY, STRING, build_schema
from tracktally.settings import Policy
from tracktally.sources.tables import from_records
from tracktally.storage.registry import ModelRegistry
from tracktally.storage.scratch import materialize

_ErrorsByModelAndDay = dict[tuple[int, date], float | None]

_CHECKS_SCHEMA = build_schema(check_date=DATE, n_files=BIGINT)
_BACKTEST_SCHEMA = build_schema(
    _CHECKS_SCHEMA,
    status=STRING,
    mean_error=DOUBLE,
    challenger_version=BIGINT,
    champion_error=DOUBLE,
    challenger_error=DOUBLE,
    final_version=BIGINT,
)


def backfill_checks(
    listing: DataFrame,
    pending: DataFrame,
    forest: Forest | None,
    policy: Policy = Policy(),
) -> DataFrame:
    """Backfill each daily check's cumulative pending file count, mean error and status."""
    arrivals = count_arrivals_per_check(listing)
    cumulative_counts = zip(arrivals, accumulate(arrivals.values()))
    checks = from_records(
        listing.sparkSession,
        ({"check_date": day, "n_files": n} for day, n in cumulative_counts),
        _CHECKS_SCHEMA,
    )
    vote_counts = materialize(
        count_votes(score(prepare_features(pending), forest), RECORDING_KEY)
    )
    vote_deltas = join_lookup_table(
        vote_counts, waiting_files(listing), RECORDING_KEY, "inner"
    )
    errors = compute_daily_mean_error(vote_deltas, max(arrivals, default=date.max))

    below_min_files = F.col("n_files") < policy.min_files
    status = (
        F.when(below_min_files, "waiting")
        .when(F.lit(forest is None), "no_model")
        .when(is_degraded("mean_error", policy.max_error), "degraded")
        .otherwise("healthy")
    )
    return checks.join(errors, "check_date", "left").withColumns(
        {"mean_error": F.when(~below_min_files, F.col("mean_error")), "status": status}
    )


def backtest(
    listing: DataFrame,
    history: DataFrame,
    pending: DataFrame,
    registry: ModelRegistry,
    policy: Policy = Policy(),
) -> DataFrame:
    """Replay the daily policy starting from the oldest model, with later versions as challengers."""
    arrivals = count_arrivals_per_check(listing)
    production_version = registry.oldest_version()
    challenger_queue = registry.version_numbers()[1:]
    error_cache = _DailyErrorCache(
        waiting_files(listing), history, pending, registry, list(arrivals)
    )

    checks = []
    n_files = 0
    archived_until = date.min
    daily_errors = None
    for day, n_arrived in arrivals.items():
        n_files += n_arrived
        check = {"check_date": day, "n_files": n_files, "status": "waiting"}
        if n_files >= policy.min_files:
            if daily_errors is None:
                daily_errors = error_cache.on_waiting_files(
                    production_version, archived_until, policy.max_error
                )
            check["mean_error"], degraded = daily_errors.get(day, (None, True))
            check["status"] = "exhausted" if degraded else "healthy"
            if degraded and challenger_queue:
                check |= _evaluate_challenger(
                    error_cache.on_corpus,
                    day,
                    production_version,
                    challenger_queue.pop(0),
                )
        if check["status"] == "promoted":
            production_version = check["challenger_version"]
            n_files = 0
            archived_until = day
            daily_errors = None
        checks.append(check | {"final_version": production_version})
    return from_records(listing.sparkSession, checks, _BACKTEST_SCHEMA)


def _evaluate_challenger(
    errors: _ErrorsByModelAndDay, day: date, champion: int, challenger: int
) -> dict:
    champion_error = errors.get((champion, day))
    challenger_error = errors.get((challenger, day))
    promote = (
        champion_error is not None
        and challenger_error is not None
        and challenger_error < champion_error - TOLERANCE
    )
    return {
        "status": "promoted" if promote else "rejected",
        "challenger_version": challenger,
        "champion_error": champion_error,
        "challenger_error": challenger_error,
    }


@dataclass
class _DailyErrorCache:
    """Lazily computed daily mean errors for a backtest."""

    files: DataFrame
    history: DataFrame
    pending: DataFrame
    registry: ModelRegistry
    days: list[date]

    def on_waiting_files(
        self, version: int, cutoff_date: date, max_error: float
    ) -> dict[date, tuple[float | None, bool]]:
        """Return a model's daily `(mean_error, degraded)` on files first seen after `cutoff_date`."""
        pending_counts = self._arrived.filter(
            f"model_version = {version} AND check_date > '{cutoff_date}'"
        )
        errors = flag_degraded(
            compute_daily_mean_error(pending_counts, self.days[-1]), max_error
        )
        return {
            row.check_date: (row.mean_error, row.degraded) for row in errors.collect()
        }

    @cached_property
    def on_corpus(self) -> _ErrorsByModelAndDay:
        """The mean error per model and day on archived and pending files combined.

        Archiving only moves files within this set, so promotion decisions do not affect the result.
        """
        archived_counts = self._tallies(self.history)
        non_empty_files = materialize(
            self.files.join(get_distinct_files(self.pending), "source_file", "semi")
        )
        superseded_counts = join_lookup_table(
            archived_counts, non_empty_files.drop("arrived_at"), RECORDING_KEY, "inner"
        )
        vote_deltas = (
            archived_counts.withColumn("check_date", F.lit(self.days[0]))
            .unionByName(
                superseded_counts.withColumns(
                    {column: -F.col(column) for column in VOTE_COUNT_COLUMNS}
                )
            )
            .unionByName(self._arrived)
        )
        errors = compute_daily_mean_error(vote_deltas, self.days[-1], ["model_version"])
        return {
            (row.model_version, row.check_date): row.mean_error
            for row in errors.collect()
        }

    @cached_property
    def _arrived(self) -> DataFrame:
        vote_counts = self._tallies(self.pending)
        return join_lookup_table(
            vote_counts, self.files.drop("arrived_at"), RECORDING_KEY, "inner"
        )

    def _tallies(self, detections: DataFrame) -> DataFrame:
        p_true = {
            v: self.registry.load(v).p_true() for v in self.registry.version_numbers()
        }
        predictions = score_variants(
            prepare_features(detections), "model_version", p_true
        )
        return materialize(count_votes(predictions, ["model_version", *RECORDING_KEY]))
