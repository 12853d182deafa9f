"""End-to-end CLI tests, from CSV ingestion to model retraining."""

import pytest

from tests import orchard
from tests.support import assert_rows_equal, index_by_key
from tracktally.cli import main, discover_queries
from tracktally.storage.registry import load_model, save_model
from tracktally.storage.store import Store
from tracktally.storage.table import open_table

FAST_TRAINING_ARGS = "--trees 8 --depth 4"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to the test's temp directory and returns stdout."""

    def run_command(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def drop(folder, names, **options) -> list[dict]:
    folder.mkdir(exist_ok=True)
    for name in names:
        (folder / name).write_text(orchard.to_csv(orchard.recording(name, **options)))
    return orchard.generate_recordings(names, **options)


def test_cycle_replaces_underperforming_model_and_ingests_files_once(
    spark, tmp_path, run
):
    history = drop(tmp_path / "history", ["h1.csv"])
    drop(tmp_path / "history", ["fixed.csv"])
    save_model(orchard.forest(spark, orchard.ACCEPT_ALL), f"{tmp_path}/first")
    run("register @first @history --store @store")
    assert "production" in run("promote 1 --store @store")

    cycle_command = f"cycle --store @store --history @history --pending @pending --min-files 4 {FAST_TRAINING_ARGS}"
    pending = drop(tmp_path / "pending", ["p1.csv", "fixed.csv"], seed=1)
    (tmp_path / "pending/empty.csv").touch()
    # Synthetic file that is deliberately malformed.
    (tmp_path / "pending/broken.csv").write_text("a,b\n1,2\n")
    assert "promoted" in run(f"{cycle_command} --cycle-id monday")
    store = Store(spark, f"{tmp_path}/store")
    assert_rows_equal(store.history.detections(), history + pending)
    quarantine_df = open_table(spark, f"{tmp_path}/store/quarantine").read()
    assert_rows_equal(
        quarantine_df, [{"file_name": "broken.csv", "status": "wrong_columns"}]
    )
    assert len(list((tmp_path / "pending").iterdir())) == 4

    corrected = drop(tmp_path / "pending", ["p1.csv"], seed=2)
    assert "|waiting|1 " in run(f"{cycle_command} --cycle-id tuesday")
    assert_rows_equal(store.pending.detections(), corrected)
    assert_rows_equal(store.history.detections(), history + pending)
    assert "waiting" in run("catch-up --store @store --pending @pending")

    run("evaluate @pending --models @store/registry --output @evaluation")
    report_df = open_table(spark, f"{tmp_path}/evaluation/report").read()
    assert_rows_equal(
        report_df, [{"name": name, "model_version": 2} for name in ("p1", "fixed")]
    )
    run("count @history --models @store/registry --output @counts")
    assert (
        index_by_key(open_table(spark, f"{tmp_path}/counts/counts").read(), "name")[
            "h1"
        ]["n_real"]
        == 6
    )
    assert "healthy" in run(
        "watch @history --models @store/registry --output @watch --min-files 2"
    )


def test_ingest_prepare_and_train(spark, tmp_path, run):
    rows = drop(tmp_path / "csv", ["a.csv", "b.csv"])
    run("ingest @csv --output @loaded")
    assert_rows_equal(open_table(spark, f"{tmp_path}/loaded/detections").read(), rows)
    assert "detections/rows/write=1" in run("locate @loaded/detections")
    assert "adjusted_frames" in run("features @loaded/detections --output @prepared")
    assert "mean_error" in run(f"train @csv --output @trained {FAST_TRAINING_ARGS}")
    assert load_model(spark, f"{tmp_path}/trained/model").n_trees == 8


def test_register_adds_version_only_when_model_changes(spark, tmp_path, run):
    drop(tmp_path / "history", ["a.csv"])
    registry = Store(spark, f"{tmp_path}/store").registry
    save_model(orchard.forest(spark, orchard.ACCEPT_ALL), f"{tmp_path}/model")
    run("register @model @history --store @store")
    run("register @model @history --store @store")
    assert registry.version_numbers() == [1]
    save_model(orchard.forest(spark, orchard.NOISY_MODEL), f"{tmp_path}/model")
    run("register @model @history --store @store")
    assert [
        registry.load(version).n_trees for version in registry.version_numbers()
    ] == [1, 4]


def test_user_error_exits_with_one_line_message(run):
    with pytest.raises(
        SystemExit, match="tracktally promote: Version 9 is not registered"
    ):
        run("promote 9 --store @store")


def test_named_query_writes_result_table(spark, odd_dir, tmp_path, run):
    run(f"query log_run_reports {odd_dir} --output @out")
    expected_df = discover_queries()["log_run_reports"](spark, odd_dir)
    assert_rows_equal(open_table(spark, f"{tmp_path}/out/result").read(), expected_df)
