"""Handle missing, near-zero and infinite values. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences this small are floating-point noise.
TOLERANCE = 1e-9

# About ten machine epsilons: a smaller range or interquartile range means a constant column.
MIN_SPREAD = 2.2e-15


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    # Spark orders NaN above infinity, so one comparison excludes NaN, +inf and -inf.
    return F.expr(f"if(abs({value}) < double('inf'), {value}, null)")


def snap_to_zero(value: str) -> Column:
    """Replace values within `TOLERANCE` of zero with exactly 0."""
    return F.expr(f"if(abs({value}) <= {TOLERANCE}, 0, {value})")


def snap_columns_to_zero(*columns: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that applies `snap_to_zero` to each column."""
    return {name: snap_to_zero(name) for name in columns}


def safe_divisor(spread: str) -> Column:
    """Return a column's spread, or 1 for a constant column so that it scales to 0."""
    return F.expr(f"if({spread} < {MIN_SPREAD}, 1, {spread})")


def power_of_two_floor(count: str) -> Column:
    """Round a positive integer down to the nearest power of two."""
    return F.expr(f"shiftleft(1L, length(bin({count})) - 1)")
