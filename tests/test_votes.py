"""Tests for majority votes, counts and error metrics against hand-computed examples."""

import math

import pytest

from tests.support import assert_rows_equal, index_by_key, records, write_tables
from tracktally.operators.votes import (
    build_count_report,
    summarize_errors,
    flag_degraded,
)
from tracktally.queries import runs
from tracktally.schemas import DOUBLE, RUN_PREDICTIONS_SCHEMA, build_schema
from tracktally.sources.tables import from_records

# (recording name, object ID, per-row labels, per-row predictions)
OBJECTS = [
    ("majority and tie", 1, "111", "110"),
    ("majority and tie", 2, "11", "10"),
    ("majority and tie", 3, "0", "0"),
    ("errors cancel", 1, "1", "0"),
    ("errors cancel", 2, "0", "1"),
    ("mixed labels", 1, "10", "11"),
    ("nothing real", 1, "0", "0"),
    ("false alarm only", 1, "0", "1"),
]
PREDICTIONS = [
    {"name": name, "object_id": object_id, "y": y == "1", "y_pred": y_pred == "1"}
    for name, object_id, labels, predictions in OBJECTS
    for y, y_pred in zip(labels, predictions)
]


@pytest.fixture
def report(spark):
    return build_count_report(from_records(spark, PREDICTIONS, RUN_PREDICTIONS_SCHEMA))


def test_count_report(report):
    actual = {
        row.name: (row.y, row.y_pred, row["diff"], row.error)
        for row in report.collect()
    }
    assert actual == {
        "majority and tie": (2, 1, 1, 50),
        "errors cancel": (1, 1, 0, 0),
        "mixed labels": (0.5, 1, -0.5, 100),
        "nothing real": (0, 0, 0, None),
        "false alarm only": (0, 1, -1, math.inf),
    }


def test_summary_ignores_null_errors_and_propagates_infinity(report):
    assert summarize_errors(report).first() == (5, 1, 0.5, math.inf, math.inf)
    finite_df = report.filter("name <> 'false alarm only'")
    assert summarize_errors(finite_df).first() == (4, 1, 0.375, 100, 50)


def test_flags_degraded_only_when_error_exceeds_threshold_or_is_null(spark):
    errors = [10.0, 10 + 1e-12, 10.001, math.inf, None]
    summary_df = from_records(
        spark, [{"mean_error": e} for e in errors], build_schema(mean_error=DOUBLE)
    )
    actual = [row["degraded"] for row in records(flag_degraded(summary_df))]
    assert actual == [False, False, True, True, True]


def test_log_run_reports_upserts_by_run_id(spark, tmp_path):
    def with_run_metadata(run_id, rows):
        return [row | {"run_id": run_id, "model_version": 1} for row in rows]

    initial_rows = with_run_metadata(1, PREDICTIONS) + with_run_metadata(2, PREDICTIONS)
    output = str(tmp_path / "reports")
    before_df = runs.log_run_reports(
        spark, write_tables(tmp_path / "a", run_predictions=initial_rows), output
    )
    rerun_dir = write_tables(
        tmp_path / "b", run_predictions=with_run_metadata(2, PREDICTIONS[:3])
    )
    after_df = runs.log_run_reports(spark, rerun_dir, output)
    assert_rows_equal(after_df.filter("run_id = 1"), before_df.filter("run_id = 1"))
    assert list(index_by_key(after_df.filter("run_id = 2"), "name", "error")) == [
        ("majority and tie", 0)
    ]
