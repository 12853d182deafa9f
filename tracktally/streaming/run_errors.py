"""Incrementally updates majority votes and count errors as runs log predictions."""

from pyspark.sql import DataFrame, SparkSession

from tracktally.operators.votes import (
    VOTE_COUNT_COLUMNS,
    with_count_error,
    count_objects,
    merge_vote_counts,
    count_votes,
    with_majority_vote,
)
from tracktally.schemas import BIGINT, DOUBLE, INT, RUN_MODEL_KEY, STRING, build_schema
from tracktally.streaming.job import StreamJob

_REPORT_KEY_SCHEMA = build_schema(run_id=BIGINT, model_version=BIGINT, name=STRING)
_TALLIES_SCHEMA = build_schema(
    _REPORT_KEY_SCHEMA, object_id=BIGINT, **dict.fromkeys(VOTE_COUNT_COLUMNS, BIGINT)
)
_VOTES_SCHEMA = build_schema(_TALLIES_SCHEMA, y=DOUBLE, share_pred=DOUBLE, y_pred=INT)
_REPORT_SCHEMA = build_schema(
    _REPORT_KEY_SCHEMA, n_objects=BIGINT, y=DOUBLE, y_pred=DOUBLE, error=DOUBLE
)
# `name` comes first for data skipping: a few runs hold most rows, so run IDs are not selective.
_REPORT_KEY = ("name", *RUN_MODEL_KEY)


class RunErrors(StreamJob):
    """Consumes logged predictions and maintains one row per run, model and name.

    State (three counters per object) is stored in a table, not in executor memory. Later rows can
    change a majority vote, so every name affected by a micro-batch is re-read and re-aggregated.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.votes = self.table("votes", _VOTES_SCHEMA, _REPORT_KEY)
        self._report = self.table("report", _REPORT_SCHEMA, _REPORT_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.votes.has_batch(str(batch_id)):
            return
        new_counts = self.snapshot(count_votes(batch_df, RUN_MODEL_KEY))
        existing_votes = self.votes.read_matching(
            new_counts.select(*_REPORT_KEY).distinct()
        )
        vote_counts = new_counts.unionByName(
            existing_votes.select(*_TALLIES_SCHEMA.names)
        )
        votes = self.snapshot(
            with_majority_vote(merge_vote_counts(vote_counts, RUN_MODEL_KEY))
        )
        self._report.merge(with_count_error(count_objects(votes, RUN_MODEL_KEY)))
        # Commit the votes last, tagged with the batch ID, so a replayed batch is never double-counted.
        self.votes.merge(votes, batch=str(batch_id))

    def result(self) -> DataFrame:
        return self._report.read()
