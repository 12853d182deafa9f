"""Synthetic text and DataFrame helpers for the text operator tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SYLLABLES = "ba ko ri mu sel an tor vi den lu ga pe ñé stö".split()


def generate_text(seed, n_words):
    """Generate synthetic text. Texts with different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = DataType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_sample_rows(data_root, table_name, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(
        f"{data_root}/sf0.01/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
