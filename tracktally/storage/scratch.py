"""Scratch space on shared storage, so intermediate results survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tracktally.storage.folders import TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_log = logging.getLogger(__name__)
_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracktally-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a new persistent path in the shared folder, for a job with no output path set."""
    path = _new_unique_path(spark, prefix)
    _log.info("No output folder was given; writing to %s", path)
    return path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application exits."""
    folder = TemporaryFolder(spark, _new_unique_path(spark, "scratch"))
    if (temp_folders := _scope.get()) is not None:
        temp_folders.append(folder)
    return f"{folder.path}/data"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created in the block on exit. Use in streams and long-running loops."""
    temp_folders: list[TemporaryFolder] = []
    token = _scope.set(temp_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in temp_folders:
            folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to temporary Parquet and read them back, by default in their own session.

    The plan is evaluated once. Downstream steps benefit from column pruning, see the same rows on
    every retry, and are unaffected by executor loss.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_compressed(rows: DataFrame) -> DataFrame:
    """Like `materialize`, with stronger compression and shuffle cleanup for input-sized data."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    with freeing_shuffles(spark):
        rows.write.options(**_COMPRESSION_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each query in the block finishes.

    Otherwise they accumulate until the driver runs garbage collection. Intended for queries that
    run only once. An explicit session setting is never overridden.
    """
    if was_unset := spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)


def _new_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/tracktally/{prefix}-{uuid.uuid4().hex}"
