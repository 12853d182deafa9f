"""Readers for input tables at `<folder>/<name>.parquet`, each a file or a folder of files."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracktally.schemas import INPUT_TABLE_SCHEMAS, conform_to_schema


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return conform_to_schema(
        spark.read.parquet(f"{folder}/{name}.parquet"), INPUT_TABLE_SCHEMAS[name], name
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read several input tables into a dict keyed by table name."""
    return {name: read_table(spark, folder, name) for name in names}


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read an input table as a stream of its Parquet files, with the declared schema."""
    reader = spark.readStream.schema(INPUT_TABLE_SCHEMAS[name])
    # File streams require a directory or a glob; this glob also matches single-file tables.
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        f"{folder}/{{{name}.parquet}}"
    )


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from metadata records. Missing fields are null; extras are ignored."""
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)
