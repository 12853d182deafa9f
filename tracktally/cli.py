"""Command-line interface. Run with `python -m tracktally COMMAND ...` or `spark-submit`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tracktally.operators.balance import MissingClassError
from tracktally.operators.features import prepare_features
from tracktally.plans import (
    counting,
    cycle,
    evaluation,
    following,
    ingestion,
    monitoring,
)
from tracktally.plans.training import train_from_path
from tracktally.queries import (
    features,
    files,
    lifecycle,
    runs,
    scoring,
    streams,
    tracks,
    training,
)
from tracktally.schemas import STRING, SchemaError, build_schema
from tracktally.settings import ForestSettings, Policy
from tracktally.sources.csv_files import load_folder
from tracktally.sources.tables import from_records
from tracktally.storage.registry import (
    ModelRegistry,
    NoModelError,
    load_model,
    saved_model_id,
)
from tracktally.storage.store import Store
from tracktally.storage.table import open_table, save

Arguments = argparse.Namespace

_SOURCE_HELP = (
    "a folder of CSV files, a stored detection table, or a path ending in .parquet"
)
_OPTIONS = {
    "source": {"help": _SOURCE_HELP},
    "folder": {"help": "a folder of CSV files"},
    "model": {"help": "the folder of a saved model"},
    "version": {"type": int},
    "table": {"help": "the folder of a stored table"},
    "--output": {"required": True, "help": "the folder to write to"},
    "--models": {"required": True, "help": "a model registry, such as STORE/registry"},
    "--store": {"required": True, "help": "the folder that keeps the cycle's state"},
    "--tables": {"help": "a folder of Parquet input tables that the store starts from"},
    "--history": {"help": "a folder of archived CSV files"},
    "--pending": {"help": "a folder of new CSV files"},
    "--cycle-id": {
        "help": "a cycle runs once per id (default: per day and state of the store)"
    },
    "--min-files": {
        "type": int,
        "default": Policy.min_files,
        "help": "files needed for a check",
    },
    "--max-error": {
        "type": float,
        "default": Policy.max_error,
        "help": "tolerated percent error",
    },
    "--trees": {"type": int, "default": ForestSettings.n_trees},
    "--depth": {"type": int, "default": ForestSettings.max_depth},
    "--every": {
        "type": float,
        "help": "keep running, with this many seconds between checks",
    },
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `tracktally.queries`, keyed by name."""
    return {
        name: function
        for module in (
            files,
            tracks,
            features,
            scoring,
            training,
            lifecycle,
            runs,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tracktally {args.command}").getOrCreate()
    try:
        args.run(spark, args).show(truncate=False)
    except (MissingClassError, NoModelError, SchemaError) as error:
        raise SystemExit(f"tracktally {args.command}: {error}") from error


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a folder of CSV files into a detection table."""
    load_result = load_folder(spark, args.folder)
    ingestion.ingest(load_result, args.output)
    return load_result.files.groupBy("status").count()


def _features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute and write scaled features for the input recordings."""
    detections_df = ingestion.read_detections(
        spark, args.source, f"{args.output}/quarantine"
    )
    return save(prepare_features(detections_df), f"{args.output}/features")


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and save a random forest, and report its in-sample count error."""
    return train_from_path(
        spark, args.source, args.output, _build_forest_settings(args)
    ).evaluation.summary


def _register(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add a saved model to a store's registry, with its baseline error."""
    store = cycle.open_store(spark, args.store, args.tables)
    forest = load_model(spark, args.model)
    job_id = saved_model_id(spark, args.model)
    detections_df = ingestion.read_detections(
        spark, args.source, f"{args.store}/baseline_quarantine"
    )
    return monitoring.register_baseline(
        store, forest, prepare_features(detections_df), job_id
    ).summary


def _promote(spark: SparkSession, args: Arguments) -> DataFrame:
    """Assign the production alias to a model version, for initial deployment or rollback."""
    registry = cycle.open_store(spark, args.store, args.tables).registry
    registry.promote(args.version)
    return registry.versions().orderBy("model_version")


def _evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the latest model's count error on a folder of CSV files."""
    return evaluation.evaluate_folder(
        spark, args.folder, args.models, args.output
    ).summary


def _count(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the real objects in unlabelled recordings with the production model."""
    detections_df = ingestion.read_detections(
        spark, args.source, f"{args.output}/quarantine"
    )
    registry = ModelRegistry.open(spark, args.models)
    return counting.write_counts(detections_df, registry, f"{args.output}/counts")


def _cycle(spark: SparkSession, args: Arguments) -> DataFrame:
    """Monitor the production model; retrain, promote and archive if it has degraded."""
    policy = replace(_policy(args), forest=_build_forest_settings(args))
    return cycle.run_scheduled_cycle(
        spark,
        args.store,
        args.cycle_id,
        args.tables,
        args.history,
        args.pending,
        policy,
    )


def _catch_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill missed daily cycles for the files that arrived in the meantime."""
    store = cycle.open_store(spark, args.store, args.tables)
    policy = replace(_policy(args), forest=_build_forest_settings(args))
    cycle.take_in(store, args.history, args.pending, policy)
    return cycle.catch_up(store, policy)


def _watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Watch a folder for new, modified and deleted files, and monitor the production model."""
    store = Store(spark, args.output, registry=ModelRegistry.open(spark, args.models))
    checks = following.watch_pending(store, args.folder, args.every or 0, _policy(args))
    while args.every is not None:
        next(checks).as_row(spark).show(truncate=False)
    return next(checks).as_row(spark)


def _locate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the path of a plain Parquet folder containing a stored table's current snapshot."""
    path = open_table(spark, args.table).current_path()
    return from_records(spark, [{"path": path}], build_schema(path=STRING))


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a folder of Parquet input tables and store its result."""
    query = discover_queries()[args.name]
    accepts_output = "output" in inspect.signature(query).parameters
    options = {"output": f"{args.output}/job"} if accepts_output else {}
    return save(query(spark, args.tables, **options), f"{args.output}/result")


def _build_forest_settings(args: Arguments) -> ForestSettings:
    return ForestSettings(n_trees=args.trees, max_depth=args.depth)


def _policy(args: Arguments) -> Policy:
    return Policy(min_files=args.min_files, max_error=args.max_error)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tracktally")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    store_opts = ("--store", "--tables")
    policy_opts = ("--min-files", "--max-error")
    forest_opts = ("--trees", "--depth")
    add_command("ingest", _ingest, "folder", "--output")
    add_command("features", _features, "source", "--output")
    add_command("train", _train, "source", "--output", *forest_opts)
    add_command("register", _register, "model", "source", *store_opts)
    add_command("promote", _promote, "version", *store_opts)
    add_command("evaluate", _evaluate, "folder", "--models", "--output")
    add_command("count", _count, "source", "--models", "--output")
    add_command(
        "cycle",
        _cycle,
        *store_opts,
        "--history",
        "--pending",
        "--cycle-id",
        *policy_opts,
        *forest_opts,
    )
    add_command(
        "catch-up",
        _catch_up,
        *store_opts,
        "--history",
        "--pending",
        *policy_opts,
        *forest_opts,
    )
    add_command(
        "watch", _watch, "folder", "--models", "--output", "--every", *policy_opts
    )
    add_command("locate", _locate, "table")
    query_parser = add_command("query", _query, "--output")
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    query_parser.add_argument("tables", help="a folder of Parquet input tables")
    return parser
