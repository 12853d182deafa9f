"""DataFrame helpers that let operators pass unrelated input columns through unchanged."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally.settings import SEED
from tracktally.storage.scratch import new_scratch_path, scratch_scope


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_of(name: str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `df` that are not in `names`, ignoring case."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing any of the same name.

    The struct is evaluated once per row, regardless of downstream filters or projections.
    """
    fields = F.inline(F.array(struct))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def deterministic_sample(df: DataFrame, n_rows: int, seed: int = SEED) -> DataFrame:
    """Sample and order at most `n_rows` rows by content hash, independent of partitioning."""
    sample_key = F.xxhash64(F.lit(seed), *map(column, df.columns)) / float(2**64) + 0.5
    # Without this filter, every task would send `n_rows` rows to the task that applies the limit.
    candidates = df.filter(sample_key <= (2 * n_rows + 100) / max(1, df.count()))
    return candidates.orderBy(sample_key).limit(n_rows)


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run `job`, write its result to shared scratch storage and delete its intermediate tables."""
    path = new_scratch_path(spark)
    with scratch_scope():
        result = job()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
