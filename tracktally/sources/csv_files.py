"""Load tracker CSV files from a folder or an uploads table, using the same validation rules.

Each file has a header, whose names are ignored, and one nine-field line per detection. A single
invalid line rejects the whole file, since missing rows would produce incorrect velocities and
counts. Line numbering and parsing are distributed across tasks, so files can be of any size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracktally.distributed.joins import join_lookup_table
from tracktally.functions.files import is_tracker_file, recording_name
from tracktally.schemas import (
    BIGINT,
    STRING,
    TIMESTAMP,
    TRACKER_LINE_SCHEMA,
    build_schema,
)
from tracktally.sources.csv_lines import parse_lines
from tracktally.sources.task_files import list_files, read_lines
from tracktally.storage.folders import Folder
from tracktally.storage.scratch import materialize

FILE_STATUS_SCHEMA = build_schema(
    file_name=STRING,
    modified_at=TIMESTAMP,
    status=STRING,
    n_lines=BIGINT,
    first_bad_line=BIGINT,
)

_LINES_PER_CHUNK = 1024
_LONG_UPLOAD_BYTES = 1 << 20
_FOLDER_OPTIONS = {
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": "true",
    "lineSep": "\n",
}
# Glob and regex for special file names that Spark's readers skip or fail on.
_AWKWARD_GLOB = "{_*.csv,.*.csv,.csv,*:*.csv}"
_AWKWARD_NAME = "^[_.]|:"


@dataclass(frozen=True)
class CsvLoadResult:
    """The validation status of each file and the detections from the valid files."""

    files: DataFrame
    detections: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """The files to quarantine, with the rejection reason and first invalid line."""
        return self.files.filter("first_bad_line IS NOT NULL")


@dataclass(frozen=True)
class FolderView:
    """A listing of a folder's current CSV files and a function to load a subset of them.

    `files` includes `modified_at`, `size_bytes` and, if known without loading, `checksum`.
    Files returned by `load` always have a checksum.
    """

    files: DataFrame
    load: Callable[[DataFrame], CsvLoadResult]


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the ID and modification time of the latest upload of each tracker file."""
    return (
        uploads.filter(is_tracker_file())
        .groupBy("file_name")
        .agg(F.expr("max(struct(modified_at, upload_id)) AS newest"))
        .select("file_name", "newest.*")
    )


def load_uploads(
    uploads: DataFrame, selected: DataFrame | None = None
) -> CsvLoadResult:
    """Load the latest upload of each file, or only the `selected` rows of `get_latest_uploads`."""
    selected = get_latest_uploads(uploads) if selected is None else selected
    spark = selected.sparkSession
    tracker_files = uploads.filter(is_tracker_file())
    # Few uploads are skipped, so their IDs can be broadcast to avoid shuffling file contents.
    skipped_ids = materialize(
        tracker_files.select("upload_id").join(selected, "upload_id", "anti")
    )
    uploads_to_load = join_lookup_table(
        tracker_files, skipped_ids, ["upload_id"], "anti"
    )
    lines = materialize(
        parse_lines(
            _explode_upload_lines(uploads_to_load, _is_underpartitioned(uploads))
        ),
        spark,
    )
    return _load(selected, lines, "upload_id")


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return each upload's status. Ignored and superseded uploads are line-counted, not parsed."""
    upload_ids = uploads.select("upload_id")
    skipped_ids = materialize(
        upload_ids.join(get_latest_uploads(uploads), "upload_id", "anti")
    )
    n_skipped = skipped_ids.count()
    latest_uploads, skipped_uploads = (
        join_lookup_table(uploads, skipped_ids, ["upload_id"], how, n_skipped)
        for how in ("anti", "semi")
    )
    lines = parse_lines(
        _explode_upload_lines(latest_uploads, _is_underpartitioned(uploads))
    )
    skipped_statuses = skipped_uploads.select(
        "upload_id",
        "file_name",
        F.when(is_tracker_file(), "superseded").otherwise("ignored").alias("status"),
        F.greatest(F.array_size(_split_content_lines()) - 1, F.lit(0)).alias("n_lines"),
    )
    latest_statuses = _compute_file_statuses(
        latest_uploads.select("upload_id", "file_name"), lines, "upload_id"
    )
    return latest_statuses.unionByName(skipped_statuses, allowMissingColumns=True)


def build_uploads_view(uploads: DataFrame) -> FolderView:
    """Build a `FolderView` over the latest upload of each file."""
    content = F.coalesce("content", F.lit(""))
    metadata_cols = F.octet_length(content).cast(BIGINT).alias(
        "size_bytes"
    ), F.xxhash64(content).alias("checksum")
    files = get_latest_uploads(uploads).join(
        uploads.select("upload_id", *metadata_cols), "upload_id"
    )
    return FolderView(files, lambda selected: load_uploads(uploads, selected))


def build_folder_view(spark: SparkSession, folder: str) -> FolderView:
    """Build a view of a folder's top level. Loads skip files older than the oldest requested."""
    special_files = _find_special_name_files(spark, folder)

    def load(files: DataFrame) -> CsvLoadResult:
        since = files.agg(F.min("modified_at")).first()[0] or datetime.max
        return load_lines(
            _read_lines(spark, folder, special_files, since=since),
            files.drop("checksum"),
        )

    return FolderView(
        _build_listing(spark, folder, special_files).withColumn(
            "checksum", F.lit(None).cast(BIGINT)
        ),
        load,
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List top-level CSV files with `size_bytes` and, for non-empty files, `modified_at`."""
    return _build_listing(spark, folder, _find_special_name_files(spark, folder))


def _build_listing(
    spark: SparkSession, folder: str, special_files: DataFrame | None
) -> DataFrame:
    scan = spark.read.options(**_FOLDER_OPTIONS).format("binaryFile").load(folder)
    # The scan returns no rows for empty files, so take the names from its input file list.
    file_names = (
        _get_input_files(scan)
        .select(_get_relative_path(spark, folder, "value"))
        .filter(_is_regular_tracker_file())
    )
    non_empty_files = scan.select(
        _get_relative_path(spark, folder, "_metadata.file_path"),
        _micros_to_timestamp().alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )
    regular_files = file_names.join(non_empty_files, "file_name", "left").fillna(
        0, ["size_bytes"]
    )
    return (
        regular_files
        if special_files is None
        else regular_files.unionByName(special_files)
    )


def read_folder_lines(
    spark: SparkSession,
    folder: str,
    streaming: bool = False,
    since: datetime | None = None,
) -> DataFrame:
    """Read raw lines from a folder's CSV files, skipping files last modified before `since`.

    Streaming reads do not support file names that start with a dot or underscore or contain a
    colon, and raise `ValueError` if the folder has any. Use `plans.following` for such folders.
    """
    return _read_lines(
        spark, folder, _find_special_name_files(spark, folder), streaming, since
    )


def _read_lines(
    spark: SparkSession,
    folder: str,
    special_files: DataFrame | None,
    streaming: bool = False,
    since: datetime | None = None,
) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    text_df = reader.options(**_FOLDER_OPTIONS).format("text").load(folder)
    lines = text_df.select(
        _get_relative_path(spark, folder, "_metadata.file_path"),
        _micros_to_timestamp().alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )
    is_recent = F.col("modified_at") >= F.lit((since or datetime.min).isoformat()).cast(
        TIMESTAMP
    )
    lines = lines.filter(_is_regular_tracker_file() & is_recent)
    if special_files is None:
        return lines
    if streaming:
        raise ValueError(
            f"A stream cannot read {folder}/{special_files.first().file_name}"
        )
    files_to_read = special_files.filter(is_recent).drop("size_bytes")
    files_to_read = files_to_read.repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    )
    special_file_lines = read_lines(files_to_read, Folder(spark, folder).uri())
    return lines.unionByName(special_file_lines.withColumn("block", F.lit(0)))


def load_folder(spark: SparkSession, folder: str) -> CsvLoadResult:
    """Load all top-level CSV files in a folder, including those with special names."""
    special_files = _find_special_name_files(spark, folder)
    return load_lines(
        _read_lines(spark, folder, special_files),
        _build_listing(spark, folder, special_files),
    )


def load_lines(raw_lines: DataFrame, files: DataFrame | None = None) -> CsvLoadResult:
    """Load `read_folder_lines` output, which must be unshuffled; limit it to `files` if given."""
    # Within a file block, monotonically_increasing_id numbers lines consecutively in read order.
    lines = materialize(
        parse_lines(
            raw_lines.withColumn("line", F.regexp_replace("line", r"\r\z", ""))
            .filter("line IS DISTINCT FROM ''")
            .withColumns(
                {"read_no": F.monotonically_increasing_id(), "hash": F.xxhash64("line")}
            )
        )
    )
    if files is None:
        files = lines.select("file_name", "modified_at").distinct()
    file_window = Window.partitionBy("file_name").orderBy("block")
    block_offsets = materialize(
        lines.groupBy("file_name", "block")
        .agg(F.expr("count(*) AS n_lines"), F.expr("max(read_no) AS last_read"))
        .join(files, "file_name", "semi")
        .withColumn(
            "shift", F.sum("n_lines").over(file_window) - F.expr("last_read + 1")
        )
        .select("file_name", "block", "shift")
    )
    joined_df = join_lookup_table(lines, block_offsets, ["file_name", "block"], "inner")
    return _load(
        files, joined_df.withColumn("line_no", F.expr("read_no + shift")), "file_name"
    )


def _split_content_lines() -> Column:
    content = F.col("content")
    without_bom = F.when(
        content.startswith("\ufeff"), F.substr(content, F.lit(2))
    ).otherwise(content)
    return F.array_remove(
        F.split(F.replace(without_bom, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def _is_underpartitioned(uploads: DataFrame) -> bool:
    return (
        uploads.rdd.getNumPartitions()
        < uploads.sparkSession.sparkContext.defaultParallelism
    )


def _explode_upload_lines(uploads: DataFrame, spread_all: bool) -> DataFrame:
    """Explode each upload into its non-empty lines, numbered from 0.

    By default, only large uploads are repartitioned by chunk; the rest are parsed without a
    shuffle. Set `spread_all` to repartition every upload when the input would leave cores idle.
    """
    chunk_size = _LINES_PER_CHUNK
    chunks_expr = f"transform(sequence(1, size(lines) + 1, {chunk_size}), at -> slice(lines, at, {chunk_size}))"

    def explode_chunks(condition: Column) -> DataFrame:
        split_df = uploads.filter(condition).withColumn("lines", _split_content_lines())
        return split_df.selectExpr(
            "upload_id", "file_name", f"posexplode({chunks_expr}) AS (chunk_no, chunk)"
        )

    needs_repartition = F.octet_length("content") >= (
        0 if spread_all else _LONG_UPLOAD_BYTES
    )
    chunks = explode_chunks(needs_repartition).repartition("upload_id", "chunk_no")
    return (
        (chunks if spread_all else chunks.union(explode_chunks(~needs_repartition)))
        .selectExpr(
            "upload_id", "file_name", "chunk_no", "posexplode(chunk) AS (offset, line)"
        )
        .selectExpr(
            "upload_id",
            "file_name",
            f"chunk_no * {chunk_size}L + offset AS line_no",
            "line",
        )
    )


def _compute_file_statuses(
    files: DataFrame, lines: DataFrame, join_key: str
) -> DataFrame:
    checksum_exprs = (
        {"checksum": "bit_xor(xxhash64(line_no, hash))"}
        if "hash" in lines.columns
        else {}
    )
    file_stats = lines.groupBy(join_key).agg(
        F.expr("max(line_no) AS n_lines"),
        F.expr("min(if(fault = 'unreadable', line_no, null)) AS unread"),
        F.expr("min(if(fault = 'wrong_columns', line_no, null)) AS malformed"),
        F.expr(
            "min(if(fault = 'bad_number' AND line_no > 0, line_no, null)) AS mistyped"
        ),
        *(F.expr(f"{expr} AS {name}") for name, expr in checksum_exprs.items()),
    )
    status_expr = """
        CASE WHEN unread IS NOT NULL THEN 'unreadable'
             WHEN n_lines = 0 THEN 'empty'
             WHEN malformed IS NOT NULL THEN 'wrong_columns'
             WHEN mistyped IS NOT NULL THEN 'bad_number'
             ELSE 'ok' END
    """
    return (
        files.join(file_stats, join_key, "left")
        .fillna(0, ["n_lines", *checksum_exprs])
        .selectExpr(
            *files.columns,
            f"{status_expr} AS status",
            "n_lines",
            "nvl(unread, if(n_lines = 0, null, coalesce(malformed, mistyped))) AS first_bad_line",
            *checksum_exprs,
        )
    )


def _load(files: DataFrame, lines: DataFrame, join_key: str) -> CsvLoadResult:
    file_statuses = materialize(_compute_file_statuses(files, lines, join_key))
    rejected_keys = file_statuses.filter("first_bad_line IS NOT NULL").select(join_key)
    detections = join_lookup_table(
        lines.filter("line_no > 0"), rejected_keys, [join_key], "anti"
    ).select(
        F.col("file_name").alias("source_file"),
        F.col("line_no").alias("row_seq"),
        *({join_key} - {"file_name"}),
        recording_name("file_name").alias("name"),
        *TRACKER_LINE_SCHEMA.names,
    )
    return CsvLoadResult(file_statuses, detections)


def _get_relative_path(spark: SparkSession, folder: str, uri_col: str) -> Column:
    """Return the file path relative to `folder`. URIs are percent-encoded, but '+' is literal."""
    encoded_path = F.regexp_replace(uri_col, "^[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    start = len(Folder(spark, folder).absolute_path().rstrip("/")) + 2
    return F.substr(path, F.lit(start)).alias("file_name")


def _micros_to_timestamp(
    micros_expr: str = "unix_micros(_metadata.file_modification_time)",
) -> Column:
    return F.expr(
        f"timestampadd(MICROSECOND, {micros_expr}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )


def _is_regular_tracker_file() -> Column:
    return is_tracker_file() & ~F.col("file_name").rlike(_AWKWARD_NAME)


def _get_input_files(scan: DataFrame) -> DataFrame:
    """Return a scan's input file URIs in a `value` column, without copying them out of the JVM."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark)


def _find_special_name_files(spark: SparkSession, folder: str) -> DataFrame | None:
    # Only use PyArrow if there are special names, since it supports fewer file systems than Spark.
    location = Folder(spark, folder)
    if not location.has_entry_like(_AWKWARD_GLOB):
        return None
    file_name = F.col("file_name")
    modified_at = _micros_to_timestamp("millis * 1000").alias("modified_at")
    files = list_files(spark, location.uri())
    files = files.filter(file_name.rlike(_AWKWARD_NAME) & file_name.endswith(".csv"))
    files = materialize(files.select(file_name, modified_at, "size_bytes"))
    return None if files.isEmpty() else files
