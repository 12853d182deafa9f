"""Tests that training cleans up its shuffle files on executor disks."""

from pathlib import Path

import pytest

from tests.support import session_settings
from tracktally.operators.features import prepare_features
from tracktally.plans import validation
from tracktally.schemas import MEASUREMENTS
from tracktally.settings import MAX_BROADCAST_ROWS_CONF, ForestSettings
from tracktally.storage import scratch

N_ROWS = 20_000
TINY_FOREST_SETTINGS = ForestSettings(n_trees=3, max_depth=2)


@pytest.fixture(scope="module")
def detections(spark):
    """Generate ten recordings of ten tracks each, with incompressible measurements."""
    df = spark.range(N_ROWS, numPartitions=2).selectExpr(
        "concat('f', id div 2000, '.csv') AS source_file",
        "id % 2000 + 1 AS row_seq",
        "id div 200 AS object_id",
        "id AS frames",
        "'True' AS counted",
        "if(id div 200 % 3 = 0, '0', '1') AS ground_truth",
        *(f"xxhash64(id, '{name}') / 1e16 AS {name}" for name in MEASUREMENTS),
    )
    return scratch.materialize(df)


@pytest.fixture
def bytes_left_per_row(spark, without_mllib):
    """Yield a function that measures the test's remaining shuffle files in bytes per input row."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        local_dirs = map(Path, disk_manager.localDirsString())
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def get_file_size(file: Path) -> int:
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    with session_settings(spark, {MAX_BROADCAST_ROWS_CONF: "1000"}):
        yield lambda: sum(
            map(get_file_size, list_shuffle_files() - existing_files)
        ) / N_ROWS


@pytest.mark.parametrize("choice", [{}, {scratch.SHUFFLE_CLEANUP_CONF: "false"}])
def test_shuffle_cleanup_restores_session_config(spark, choice):
    conf_key = scratch.SHUFFLE_CLEANUP_CONF
    with session_settings(spark, choice):
        with pytest.raises(LookupError), scratch.freeing_shuffles(spark):
            assert spark.conf.get(conf_key) == choice.get(conf_key, "true")
            raise LookupError
        assert spark.conf.get(conf_key, None) == choice.get(conf_key)


def test_holdout_comparison_cleans_up_shuffle_files(detections, bytes_left_per_row):
    history_df = detections.filter("frames < 10000")
    pending_df = detections.filter("frames >= 10000")
    result_df = validation.compare_on_holdout(
        history_df, pending_df, None, settings=TINY_FOREST_SETTINGS
    )
    assert bytes_left_per_row() < 5
    assert (result_df.count(), result_df.filter("held_out").count()) == (10, 1)
