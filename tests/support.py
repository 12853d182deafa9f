"""Helpers for building small test inputs and comparing results."""

import math
import traceback
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tracktally.schemas import INPUT_TABLE_SCHEMAS
from tracktally.storage.table import Table


def records(rows) -> list[dict]:
    """Return the rows of a DataFrame or a list of records as dictionaries."""
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def index_by_key(rows, *key) -> dict:
    """Index records by the given key columns, asserting that the key is unique."""
    all_rows = records(rows)
    by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in all_rows
    }
    assert len(by_key) == len(all_rows), f"{key} is not unique"
    return by_key


def is_close(actual, expected, tolerance=1e-9) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that the rows match on the columns of `expected`, ignoring row order."""
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(expected)
    if not expected:
        return
    columns = list(expected[0])
    float_columns = {
        c
        for c in columns
        if any(isinstance(row[c], float) for row in actual + expected)
    }

    def sort_key(row):
        return [(row[c] is None, row[c]) for c in columns if c not in float_columns]

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatched_columns = [
            c for c in columns if not is_close(left[c], right[c], tolerance)
        ]
        assert not mismatched_columns, f"{mismatched_columns} differ:\n{left}\n{right}"


def write_table(folder, name: str, rows, part: str = "0") -> str:
    """Write records to an input table as a Parquet part file and return `folder`."""
    path = Path(folder) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLE_SCHEMAS[name]))
    pq.write_table(table, path / f"part-{part}.parquet")
    return str(folder)


def write_tables(folder, **tables) -> str:
    """Write all input tables, leaving unspecified ones empty, and return `folder`."""
    for name in INPUT_TABLE_SCHEMAS:
        write_table(folder, name, tables.get(name, []))
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


class PowerCut(Exception):
    """Raised to simulate a job crash."""


def run_with_injected_crashes(monkeypatch, job):
    """Run `job`, injecting one crash after each commit and restarting until it completes.

    Return the job's result and the number of restarts.
    """
    original_commit = Table._commit
    seen_crash_points = set()

    def commit_then_crash(table, number, kind, batch):
        original_commit(table, number, kind, batch)
        callers = [
            frame
            for frame in traceback.extract_stack()
            if "tracktally" in frame.filename
        ]
        crash_point = (batch, *((frame.filename, frame.lineno) for frame in callers))
        if crash_point not in seen_crash_points:
            seen_crash_points.add(crash_point)
            raise PowerCut("PowerCut")

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_commit", commit_then_crash)
        while True:
            try:
                return job(), len(seen_crash_points)
            except (PowerCut, StreamingQueryException) as error:
                if "PowerCut" not in str(error):
                    raise


@contextmanager
def session_settings(spark, settings: dict):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
