"""Export detections to a folder of CSV files in the tracker format."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tracktally.distributed.joins import join_lookup_table
from tracktally.functions.files import is_tracker_file
from tracktally.schemas import (
    BIGINT,
    DETECTIONS_SCHEMA,
    DOUBLE,
    STRING,
    TRACKER_LINE_SCHEMA,
    build_schema,
)
from tracktally.settings import max_recording_rows
from tracktally.sources.csv_files import list_folder, load_folder
from tracktally.sources.task_files import write_lines
from tracktally.storage.folders import Folder
from tracktally.storage.scratch import materialize
from tracktally.storage.table import Table

MANIFEST_SCHEMA = build_schema(
    file_name=STRING, source_file=STRING, n_rows=BIGINT, n_rows_before=BIGINT
)

_MAX_NAME_BYTES = 255
# At four bytes per character, this leaves room for a hash and a part number.
_STEM_CHARS = 45


def export_recordings(detections: DataFrame, path: str) -> None:
    """Write each recording to the folder `path`, preserving its file name and row order.

    Invalid file names are sanitised, truncated and suffixed with a hash. A recording too large for
    one task is split into numbered part files, each with a header. `read_manifest` maps renamed
    and split files back to their recordings.

    Re-exporting overwrites file by file. Stale files are truncated to their header, never deleted.
    Raises `FileExistsError` if the folder contains CSV files but no export manifest.
    """
    spark = detections.sparkSession
    folder = Folder(spark, path)
    manifest = _get_manifest_table(spark, path)
    if (
        folder.exists()
        and not manifest.is_written()
        and not list_folder(spark, path).isEmpty()
    ):
        raise FileExistsError(f"{path} holds CSV files that an export could overwrite")

    max_rows = max_recording_rows(spark)
    chunked_df = detections.withColumn(
        "stretch", F.expr(f"(row_seq - pmod(row_seq, {max_rows})) div {max_rows}")
    )
    plan = materialize(_plan_export_files(chunked_df, max_rows))
    files = plan.groupBy("file_name", "source_file").agg(
        F.sum("n_rows").alias("n_rows"), F.min("n_rows_before").alias("n_rows_before")
    )
    stale_files = (
        manifest.read().join(plan, "file_name", "anti").withColumn("n_rows", F.lit(0))
    )
    # Write the manifest first so that a retry can identify every file left by an interrupted run.
    manifest.replace(files.unionByName(stale_files))

    line = F.concat_ws(",", *map(_format_csv_field, TRACKER_LINE_SCHEMA)).alias("line")
    export_df = join_lookup_table(
        chunked_df,
        plan.select("source_file", "stretch", "file_name"),
        ["source_file", "stretch"],
    )
    lines = export_df.select("file_name", F.col("row_seq").alias("line_no"), line)
    lines = lines.unionByName(stale_files.select("file_name"), allowMissingColumns=True)
    write_lines(lines, folder.uri(), ",".join(TRACKER_LINE_SCHEMA.names))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return each exported file's source recording, row count and row offset in that recording."""
    return _get_manifest_table(spark, path).read().filter("n_rows > 0")


def load_export(spark: SparkSession, path: str) -> DataFrame:
    """Load exported detections, restoring original file names and reassembling split recordings."""
    files = read_manifest(spark, path).withColumnsRenamed({"source_file": "recording"})
    df = load_folder(spark, path).detections.withColumnRenamed(
        "source_file", "file_name"
    )
    restored_cols = {
        "source_file": F.col("recording"),
        "row_seq": F.expr("n_rows_before + row_seq"),
    }
    return (
        join_lookup_table(df, files, ["file_name"], "inner")
        .withColumns(restored_cols)
        .select(*DETECTIONS_SCHEMA.names)
    )


def _get_manifest_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, f"{path}/_manifest", MANIFEST_SCHEMA)


def _plan_export_files(df: DataFrame, max_rows: int) -> DataFrame:
    """Assign an output file name to each recording chunk of at most `max_rows` rows."""
    recording_window = Window.partitionBy("source_file")
    ordered_window = recording_window.orderBy("stretch")
    fits_one_file = F.sum("n_rows").over(recording_window) <= max_rows
    has_valid_name = (
        is_tracker_file("source_file")
        & (F.octet_length("source_file") <= _MAX_NAME_BYTES)
        & ~F.col("source_file").contains("\0")
    )
    stem = F.regexp_replace(F.substring("source_file", 1, _STEM_CHARS), r"[/\x00]", "_")
    part_suffix = F.when(
        ~fits_one_file,
        F.format_string("part-%08d", F.row_number().over(ordered_window)),
    )
    generated_name = F.concat_ws(
        ".", stem, F.md5("source_file"), part_suffix, F.lit("csv")
    )
    return (
        df.groupBy("source_file", "stretch")
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "n_rows_before", F.sum("n_rows").over(ordered_window) - F.col("n_rows")
        )
        .withColumn(
            "file_name",
            F.when(fits_one_file & has_valid_name, df.source_file).otherwise(
                generated_name
            ),
        )
    )


def _format_csv_field(field: StructField) -> Column:
    text = F.coalesce(F.col(field.name).cast(STRING), F.lit(""))
    if field.dataType == DOUBLE:
        # The format has no infinity literal, but 1e999 overflows to infinity when parsed.
        return F.replace(text, F.lit("Infinity"), F.lit("1e999"))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)
        if field.dataType == STRING
        else text
    )
