"""Per-recording scaling, which makes features comparable across cameras, distances and speeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.distributed.layout import Layout
from tracktally.functions.numbers import safe_divisor, snap_columns_to_zero
from tracktally.schemas import RECORDING_KEY


def minmax_scale(
    df: DataFrame, input_col: str, output_col: str, layout: Layout
) -> DataFrame:
    """Min-max scale `input_col` to [0, 1] within each recording and add it as `output_col`."""
    df = layout.with_recording_aggregates(
        df, {"low": F.min(input_col), "high": F.max(input_col)}
    )
    scaled = F.expr(f"{input_col} - low") / safe_divisor("high - low")
    return df.withColumn(output_col, scaled).drop("low", "high")


def robust_scale(df: DataFrame, columns: Sequence[str], layout: Layout) -> DataFrame:
    """Centre each column on its recording's median and divide by its interquartile range."""
    return apply_scaler_params(with_scaler_params(df, columns, layout), columns)


def with_scaler_params(
    df: DataFrame, columns: Sequence[str], layout: Layout
) -> DataFrame:
    """Add the per-recording `<column>_median` and `<column>_spread` for each column."""
    return layout.with_quartiles(
        df, columns, lambda quartiles: derive_scaler_params(quartiles, columns)
    )


def derive_scaler_params(quartiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each `<column>_quantiles` with the median and interquartile range."""
    median_sql = "get({0}_quantiles, 1) AS {0}_median"
    iqr_sql = "get({0}_quantiles, 2) - get({0}_quantiles, 0) AS {0}_spread"
    params = quartiles.selectExpr(
        "*", *map(median_sql.format, columns), *map(iqr_sql.format, columns)
    )
    return params.drop(*(f"{name}_quantiles" for name in columns))


def apply_scaler_params(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale each column using its median and spread columns, then drop those parameter columns."""
    # Keep each projection small. With a single expression per column, the generated method
    # exceeds the JVM's compilation size limit and feature preparation takes five times as long.
    scaled = {
        name: F.try_divide(
            F.expr(f"{name} - {name}_median"), safe_divisor(f"{name}_spread")
        )
        for name in columns
    }
    param_cols = [
        f"{name}_{suffix}" for name in columns for suffix in ("median", "spread")
    ]
    return (
        df.withColumns(scaled)
        .drop(*param_cols)
        .withColumns(snap_columns_to_zero(*columns))
    )


def unpivot_quartiles(
    quartiles: DataFrame, columns: Sequence[str], variable_col: str
) -> DataFrame:
    """Unpivot to one row per recording and column, with the column name in `variable_col`."""
    stack_args = ", ".join(
        f"'{name}', {name}_count, {name}_quantiles" for name in columns
    )
    return (
        quartiles.selectExpr(
            *RECORDING_KEY,
            f"stack({len(columns)}, {stack_args}) AS ({variable_col}, n, q)",
        )
        .selectExpr(
            *RECORDING_KEY,
            variable_col,
            "n AS n_values",
            "q[0] AS q25",
            "q[1] AS q50",
            "q[2] AS q75",
        )
        .withColumn("divisor", safe_divisor("q75 - q25"))
    )
