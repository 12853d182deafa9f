"""Tests for table storage, scratch space and the model registry."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import orchard
from tests.support import index_by_key, session_settings
from tracktally.schemas import BIGINT, STRING, build_schema
from tracktally.sources.tables import from_records
from tracktally.storage.registry import ModelRegistry, NoModelError
from tracktally.storage.scratch import materialize, scratch_scope, get_shared_folder
from tracktally.storage.table import Table, open_table

SCHEMA = build_schema(file=STRING, value=BIGINT)


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from tokens such as 'a1' (file 'a', value 1)."""
    return lambda spec: from_records(
        spark,
        [{"file": token[0], "value": int(token[1])} for token in spec.split()],
        SCHEMA,
    )


def format_rows(df) -> str:
    return " ".join(sorted(f"{row.file}{row.value}" for row in df.collect()))


def test_merge_replaces_all_rows_for_matching_keys(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, ["file"], initial=rows("a1 a2 b1 c1"))
    table.merge(rows("a3 d1 d1"), also_remove=rows("c0"))
    snapshot_df = table.read()
    table.merge(rows("c2"))
    table.merge(rows(""), also_remove=rows("a0"))
    assert format_rows(table.read()) == "b1 c2 d1 d1"
    assert format_rows(table.read_matching(rows("a0 b0 c0").select("file"))) == "b1 c2"
    assert format_rows(snapshot_df) == "a3 b1 d1 d1"
    with pytest.raises(ValueError, match="initial rows"):
        open_table(spark, str(tmp_path)).read()

    assert table.obsolete_paths() == []
    table.compact(max_writes=2)
    assert format_rows(open_table(spark, str(tmp_path)).read()) == "b1 c2 d1 d1"
    assert len(table.obsolete_paths()) == 6


def test_merge_with_keys_above_broadcast_limit(spark, tmp_path, rows, tiny_limits):
    table = Table(spark, str(tmp_path), SCHEMA, ["file"])
    table.replace(rows("a1 " * 20 + "b1 c1 d1 e1 f1"))
    table.merge(rows("a2 b2 c2 x2 y2"), also_remove=rows("d0"))
    assert format_rows(table.read()) == "a2 b2 c2 e1 f1 x2 y2"


def test_current_path_exposes_current_rows_as_plain_parquet(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, ["file"])
    table.replace(rows("a1 b1"))
    table.merge(rows("a2"))
    path = open_table(spark, str(tmp_path)).current_path()
    assert (
        format_rows(spark.read.parquet(path)) == "a2 b1"
        and table.current_path() == path
    )


@pytest.mark.parametrize("n_keys", [20, 3000])
def test_read_matching_prunes_scan_of_clustered_table(spark, tmp_path, n_keys):
    large_df = spark.range(200_000).selectExpr(
        "format_string('f%06d', id) AS file", "id AS value"
    )
    table = Table(spark, str(tmp_path), SCHEMA, ["file"], clustered=True)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.replace(large_df.repartition(8))
        table.compact(max_writes=0)
        matched_df = table.read_matching(
            large_df.filter(F.col("value") < n_keys).select("file")
        )
        assert len(matched_df.collect()) == n_keys
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 200_000 / 6


def test_merge_is_idempotent_per_batch_id(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, ["file"])
    table.merge(rows("a1 b1"), batch="2024-06-01T02:00/a b")
    table.merge(rows("a2"))
    table.merge(rows("a1 b1"), batch="2024-06-01T02:00/a b")
    assert format_rows(open_table(spark, str(tmp_path)).read()) == "a2 b1"


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, ["file"])
    table.replace(rows("a1 b1"))
    failing_keys_df = spark.range(1).select(
        F.raise_error("disk full").cast("string").alias("file")
    )
    with pytest.raises(Exception, match="disk full"):
        table.merge(rows("a2"), also_remove=failing_keys_df, batch="next")
    assert format_rows(table.read()) == "a1 b1"
    table.merge(rows("a2"), batch="next")
    assert format_rows(table.read()) == "a2 b1"


def test_scratch_data_uses_shared_folder_and_is_deleted_on_scope_exit(spark, rows):
    outer_df = materialize(rows("a1"))
    with scratch_scope():
        path = Path(materialize(rows("b1")).inputFiles()[0].removeprefix("file://"))
        assert path.exists()
        assert path.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
    assert not path.exists()
    assert format_rows(outer_df) == "a1"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_registry_versions_models_and_keeps_one_in_production(spark, tmp_path):
    registry = ModelRegistry.open(spark, str(tmp_path))
    with pytest.raises(NoModelError, match="empty"):
        registry.newest_version()
    good_model = orchard.forest(spark, orchard.GOOD_MODEL)
    noisy_model = orchard.forest(spark, orchard.NOISY_MODEL)
    assert [
        registry.register(good_model, "one"),
        registry.register(noisy_model, "two"),
    ] == [1, 2]
    assert registry.register(noisy_model, "one") == 1
    assert registry.production() == (None, None)

    registry.promote(1)
    registry.promote(2)
    with pytest.raises(NoModelError, match="not registered"):
        registry.promote(3)
    reopened = ModelRegistry.open(spark, str(tmp_path))
    versions = index_by_key(reopened.versions(), "model_version")
    assert {key: row["model_alias"] for key, row in versions.items()} == {
        1: None,
        2: "production",
    }
    assert (reopened.load(1).n_trees, reopened.load_production().n_trees) == (1, 4)
