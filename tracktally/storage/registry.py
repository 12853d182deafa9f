"""Model persistence and a model registry that tracks versions and the production alias."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tracktally.operators.forest import Forest
from tracktally.schemas import (
    DOUBLE,
    FEATURES,
    FOREST_NODES_SCHEMA,
    MODEL_VERSIONS_SCHEMA,
    STRING,
    TREE_NODES_SCHEMA,
    conform_to_schema,
    build_schema,
)
from tracktally.settings import ForestSettings
from tracktally.sources.tables import from_records, read_table
from tracktally.storage.folders import Folder
from tracktally.storage.ledger import MetadataTable
from tracktally.storage.table import Table, is_table

PRODUCTION_ALIAS = "production"

_MODEL_CARD_SCHEMA = build_schema(
    features=ArrayType(STRING), example=ArrayType(DOUBLE), settings=STRING
)
_VERSIONS_SCHEMA = build_schema(
    MODEL_VERSIONS_SCHEMA, registered_by=STRING, node_files=ArrayType(STRING)
)


class NoModelError(LookupError):
    """Raised when a required model or model version does not exist."""


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def save_model(forest: Forest, path: str) -> None:
    """Save a forest's nodes and a model card with its feature order, example input and settings."""
    spark = forest.nodes.sparkSession
    card = {
        "features": list(forest.features),
        "example": forest.example
        and [forest.example[name] for name in forest.features],
        "settings": forest.settings and json.dumps(asdict(forest.settings)),
    }
    Table(spark, f"{path}/nodes", TREE_NODES_SCHEMA).replace(forest.nodes)
    Table(spark, f"{path}/card", _MODEL_CARD_SCHEMA).replace(
        from_records(spark, [card], _MODEL_CARD_SCHEMA)
    )


def load_model(spark: SparkSession, path: str) -> Forest:
    """Load a forest saved by `save_model`."""
    card = Table(spark, f"{path}/card", _MODEL_CARD_SCHEMA).read().first()
    if card is None:
        raise NoModelError(f"No model has been saved at {path}")
    return Forest(
        nodes=Table(spark, f"{path}/nodes", TREE_NODES_SCHEMA).read(),
        features=tuple(card.features),
        settings=card.settings and ForestSettings(**json.loads(card.settings)),
        example=card.example and dict(zip(card.features, card.example)),
    )


def read_forest(
    spark: SparkSession, path: str, features: Sequence[str] = FEATURES
) -> Forest:
    """Read a single forest from a Parquet node table whose `feature_no` indexes into `features`."""
    if unknown_features := set(features) - set(FEATURES):
        raise ValueError(
            f"The forest needs features that we do not prepare: {sorted(unknown_features)}"
        )
    nodes = conform_to_schema(spark.read.parquet(path), TREE_NODES_SCHEMA, path)
    if not nodes.groupBy("tree_no", "node_no").count().filter("count > 1").isEmpty():
        raise ValueError(f"{path} lists a node twice; it must hold a single forest")
    return Forest(nodes, tuple(features))


def saved_model_id(spark: SparkSession, path: str) -> str:
    """Return an identifier for the model at `path` that changes whenever it is overwritten."""
    return f"{path}#{Table(spark, f'{path}/card', _MODEL_CARD_SCHEMA).version()}"


class ModelRegistry:
    """Registry of model versions at `path`. At most one version has the production alias.

    It can be seeded from existing `versions` and `nodes` tables, which are treated as read-only.
    Writing the registry records the node file paths, so it can be reopened without the seed tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        versions: DataFrame | None = None,
        nodes: DataFrame | None = None,
    ):
        self._spark = spark
        self._path = path
        self._versions = MetadataTable(
            spark, f"{path}/versions", _VERSIONS_SCHEMA, initial=versions
        )
        self._nodes = nodes
        self._loaded: dict[int, Forest] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, output_path: str | None = None
    ) -> "ModelRegistry":
        """Open a registry, or a folder with `model_versions` and `forest_nodes` tables.

        New versions and alias updates are written to `output_path`, which defaults to `folder`.
        """
        if not (Folder(spark, folder) / "model_versions.parquet").exists():
            return cls(spark, output_path or folder)
        versions = read_table(spark, folder, "model_versions")
        return cls(
            spark,
            output_path or folder,
            versions,
            read_table(spark, folder, "forest_nodes"),
        )

    def versions(self) -> DataFrame:
        return self._versions.read().select(*MODEL_VERSIONS_SCHEMA.names)

    def version_numbers(self) -> list[int]:
        """Return all version numbers in ascending order."""
        return sorted(entry["model_version"] for entry in self._versions.records())

    def oldest_version(self) -> int:
        return self._required_numbers()[0]

    def newest_version(self) -> int:
        return self._required_numbers()[-1]

    def production_version(self) -> int | None:
        return self._version_with("model_alias", PRODUCTION_ALIAS)

    def version_registered_by(self, job_id: str) -> int | None:
        return self._version_with("registered_by", job_id)

    def load(self, version: int) -> Forest:
        if version not in self._loaded:
            path = self._model_path(version)
            seed_nodes = self._earlier_nodes(version)
            if seed_nodes is None or is_table(self._spark, f"{path}/card"):
                forest = load_model(self._spark, path)
            else:
                forest = Forest(seed_nodes.filter(F.col("model_version") == version))
            self._loaded[version] = forest
        return self._loaded[version]

    def production(self) -> tuple[int, Forest] | tuple[None, None]:
        """Return the production version and its forest, or `(None, None)` if there is none."""
        version = self.production_version()
        return (None, None) if version is None else (version, self.load(version))

    def load_production(self) -> Forest | None:
        return self.production()[1]

    def register(self, forest: Forest, job_id: str) -> int:
        """Register the forest as the next version, without an alias. Idempotent per `job_id`."""
        if (version := self.version_registered_by(job_id)) is not None:
            return version
        version = max(self.version_numbers(), default=0) + 1
        save_model(forest, self._model_path(version))
        entry = {
            "model_version": version,
            "created_at": utc_now(),
            "registered_by": job_id,
        }
        self._write([*self._versions.records(), entry])
        return version

    def promote(self, version: int) -> None:
        """Atomically move the production alias to `version`, so two versions never share it."""
        if version not in self.version_numbers():
            raise NoModelError(f"Version {version} is not registered")
        if version == self.production_version():
            return
        entries = self._versions.records()
        for entry in entries:
            if entry["model_version"] == version:
                entry["model_alias"] = PRODUCTION_ALIAS
            elif entry["model_alias"] == PRODUCTION_ALIAS:
                entry["model_alias"] = None
        self._write(entries)

    def save(self) -> None:
        """Persist the registry if it has never been written, even if nothing has changed."""
        if not self._versions.is_written():
            self._write(self._versions.records())

    def _write(self, entries: list[dict]) -> None:
        if self._nodes is not None:
            seed_location = {"node_files": self._nodes.inputFiles()}
            entries = [
                entry if entry["registered_by"] else entry | seed_location
                for entry in entries
            ]
        self._versions.write(entries)

    def _earlier_nodes(self, version: int) -> DataFrame | None:
        if self._nodes is not None:
            return self._nodes
        for entry in self._versions.records():
            if entry["model_version"] == version and entry["node_files"]:
                paths = map(unquote, entry["node_files"])
                return self._spark.read.schema(FOREST_NODES_SCHEMA).parquet(*paths)
        return None

    def _version_with(self, column: str, value: str) -> int | None:
        matching = (
            entry for entry in self._versions.records() if entry[column] == value
        )
        return max((entry["model_version"] for entry in matching), default=None)

    def _required_numbers(self) -> list[int]:
        if not (versions := self.version_numbers()):
            raise NoModelError("The model registry is empty")
        return versions

    def _model_path(self, version: int) -> str:
        return f"{self._path}/models/{version}"
