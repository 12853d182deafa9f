"""A merge-on-read Parquet table with append-only storage, safe against retries and crashes.

    <path>/rows/write=N/    the data files of write N
    <path>/keys/write=N/    for a merge, the keys whose older rows it supersedes
    <path>/commits/N-...    an empty commit marker, created last, that makes write N visible

Writes are atomic, and the cost of a merge depends only on the rows being merged.
Files are never deleted here; `obsolete_paths` lists what a cleanup job may remove. Concurrent
writers are not supported.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracktally.distributed.joins import join_lookup_table
from tracktally.schemas import INT, conform_to_schema, build_schema
from tracktally.settings import MAX_LISTED_VALUES, max_broadcast_rows
from tracktally.sources.tables import from_records
from tracktally.storage.folders import Folder
from tracktally.storage.scratch import materialize

_REPLACE, _MERGE = "replace", "merge"
_MAX_KEY_RANGES = 64


class _Commit(NamedTuple):
    number: int
    kind: str
    batch: str


class Table:
    """A table that supports full overwrites and upserts of all rows sharing a `key`.

    `initial` holds the table's contents before its first write; it is read in place, not copied.
    Writes with a `batch` ID are idempotent. A `clustered` table is sorted by its first key column
    within each partition, so `read_matching` can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        initial: DataFrame | None = None,
        clustered: bool = False,
    ):
        self._spark = spark
        self._clustered = clustered and bool(key)
        self._folder = Folder(spark, path)
        self._commit_folder = self._folder / "commits"
        self._schema = schema
        self._key = list(key)
        self._initial = initial
        self._known: list[_Commit] = []

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self._read_where(F.lit(True))

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching `keys`, the distinct values of some or all key columns.

        The values of the first column are pushed down as an IN list or as range predicates, so the
        scan skips files and pages with no matches.
        """
        if self._initial is None and not self.is_written():
            return self.read().limit(0)
        pushdown_filter = _build_pushdown_filter(
            keys.select(keys.columns[0]).distinct()
        )
        return join_lookup_table(
            self._read_where(pushdown_filter), keys, keys.columns, "semi"
        )

    def replace(self, df: DataFrame, batch: str = "") -> None:
        """Overwrite the table with `df`."""
        if not self.has_batch(batch):
            self._commit(self._write_rows(df), _REPLACE, batch)

    def merge(
        self, df: DataFrame, also_remove: DataFrame | None = None, batch: str = ""
    ) -> None:
        """Upsert `df`, dropping all existing rows whose key appears in `df` or `also_remove`."""
        if self._initial is None and not self.is_written():
            self.replace(df, batch)
        elif not self.has_batch(batch):
            write_id = self._write_rows(df)
            keys = self._scan("rows", [write_id], self._schema).select(*self._key)
            if also_remove is not None:
                keys = keys.unionByName(also_remove.select(*self._key))
            keys.distinct().write.parquet(self._path("keys", write_id))
            self._commit(write_id, _MERGE, batch)

    def compact(self, max_writes: int = 100) -> None:
        """Rewrite the table as a single commit if it has more than `max_writes` live commits."""
        if len(self._live_commits()) > max_writes:
            df = self.read()
            if self._clustered:
                # Salt with a row hash so that a skewed key can span several range partitions.
                df = df.repartitionByRange(self._key[0], F.xxhash64(*df.columns))
            self.replace(df)

    def current_path(self) -> str:
        """Return a plain Parquet path of the current rows for external readers, compacting if needed."""
        if [commit.kind for commit in self._live_commits()] != [_REPLACE]:
            self.replace(self.read())
        return self._path("rows", self.version())

    def version(self) -> int:
        """Return the ID of the latest committed write, or 0 if there is none."""
        return max((commit.number for commit in self._commits()), default=0)

    def is_written(self) -> bool:
        return self.version() > 0

    def has_batch(self, batch: str) -> bool:
        return bool(batch) and any(commit.batch == batch for commit in self._commits())

    def obsolete_paths(self) -> list[str]:
        """Return the paths of superseded or aborted writes, which no new reader will open."""
        live_ids = [commit.number for commit in self._live_commits()]
        return [
            self._path(subdir, write_id)
            for subdir in ("rows", "keys")
            for write_id in self._numbers(subdir)
            if write_id not in live_ids and write_id < max(live_ids, default=0)
        ]

    def _read_where(self, key_filter: Column) -> DataFrame:
        commits = self._live_commits()
        if not commits:
            is_empty = self._initial is None
            df = (
                from_records(self._spark, [], self._schema)
                if is_empty
                else self._initial
            )
            return df.filter(key_filter)
        df = self._scan("rows", [commit.number for commit in commits], self._schema)
        if commits[0].kind == _MERGE:
            if self._initial is None:
                raise ValueError(
                    f"{self._folder.path} builds on initial rows that were not given"
                )
            df = df.unionByName(self._initial.withColumn("write", F.lit(0)))
        df = df.filter(key_filter)
        if merge_ids := [commit.number for commit in commits if commit.kind == _MERGE]:
            key_schema = StructType([self._schema[name] for name in self._key])
            df = self._without_replaced(
                df, self._scan("keys", merge_ids, key_schema).filter(key_filter)
            )
        return df.select(*self._schema.names)

    def _without_replaced(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        latest_writes = keys.groupBy(*self._key).agg(F.max("write").alias("latest"))
        n_keys = keys.count()
        if n_keys > max_broadcast_rows(self._spark):
            # Most merged keys are plain inserts; the rest may be small enough to broadcast.
            earliest_writes = df.groupBy(*self._key).agg(
                F.min("write").alias("earliest")
            )
            latest_writes = materialize(
                latest_writes.join(earliest_writes, self._key).filter(
                    "earliest < latest"
                )
            )
            n_keys = latest_writes.count()
        is_current = "latest IS NULL OR latest = write"
        return join_lookup_table(df, latest_writes, self._key, at_most=n_keys).filter(
            is_current
        )

    def _write_rows(self, df: DataFrame) -> int:
        write_id = max(self._numbers("rows"), default=0) + 1
        df = conform_to_schema(df, self._schema, self._folder.path)
        df = df.sortWithinPartitions(self._key[0]) if self._clustered else df
        df.write.parquet(self._path("rows", write_id))
        return write_id

    def _commit(self, write_id: int, kind: str, batch: str) -> None:
        self._commit_folder.touch(f"{write_id}-{kind}-{quote(batch, safe='')}")
        self._known.append(_Commit(write_id, kind, batch))

    def _commits(self) -> list[_Commit]:
        # The commit log is append-only, so comparing counts is enough to detect a stale cache.
        if self._commit_folder.n_entries() != len(self._known):
            self._known = _read_commits(self._commit_folder)
        return self._known

    def _live_commits(self) -> list[_Commit]:
        commits = self._commits()
        last_replace_id = max(
            (commit.number for commit in commits if commit.kind == _REPLACE), default=0
        )
        return [commit for commit in commits if commit.number >= last_replace_id]

    def _numbers(self, subdir: str) -> list[int]:
        partition_dirs = [
            name
            for name in (self._folder / subdir).names()
            if name.startswith("write=")
        ]
        return sorted(int(name.removeprefix("write=")) for name in partition_dirs)

    def _path(self, subdir: str, write_id: int) -> str:
        return f"{self._folder.path}/{subdir}/write={write_id}"

    def _scan(
        self, subdir: str, write_ids: Sequence[int], schema: StructType
    ) -> DataFrame:
        reader = self._spark.read.schema(build_schema(schema, write=INT))
        reader = reader.option("basePath", f"{self._folder.path}/{subdir}")
        return reader.parquet(*(self._path(subdir, write_id) for write_id in write_ids))


def save(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the rows read back from it."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether `path` holds a table with at least one commit."""
    return bool(_read_commits(Folder(spark, path) / "commits"))


def open_table(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> Table:
    """Open an existing table, inferring its schema and key from the latest commit's files."""
    commits = _read_commits(Folder(spark, path) / "commits")
    if not commits:
        raise FileNotFoundError(f"No table has been written at {path}")
    write_id, kind, _ = commits[-1]
    schema = spark.read.parquet(f"{path}/rows/write={write_id}").schema
    key = (
        spark.read.parquet(f"{path}/keys/write={write_id}").columns
        if kind == _MERGE
        else ()
    )
    return Table(spark, path, schema, key, initial)


def _build_pushdown_filter(values: DataFrame) -> Column:
    """Build a Parquet pushdown predicate that matches all of `values`, and possibly others."""
    col_name = values.columns[0]
    if len(collected_rows := values.take(MAX_LISTED_VALUES + 1)) <= MAX_LISTED_VALUES:
        return F.col(col_name).isin([row[0] for row in collected_rows])
    ranges = values.repartitionByRange(_MAX_KEY_RANGES, col_name).groupBy(
        F.spark_partition_id()
    )
    bounds = ranges.agg(F.min(col_name), F.max(col_name)).collect()
    return reduce(or_, (F.col(col_name).between(low, high) for _, low, high in bounds))


def _read_commits(folder: Folder) -> list[_Commit]:
    parts = (name.split("-", 2) for name in folder.names() if name[0].isdigit())
    return sorted(
        _Commit(int(write_id), kind, unquote(batch)) for write_id, kind, batch in parts
    )
