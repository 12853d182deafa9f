"""Normalise inconsistently formatted counter flags and manual labels to booleans."""

from collections.abc import Iterable
from itertools import product
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag values that mark a row as counted (case-insensitive).
COUNTED_FLAGS = ("true", "1", "1.0")

# Recognised values for each label (exact match).
TRUE_LABELS = ("True Positive", "1", "1.0")
FALSE_LABELS = ("False Positive", "0", "0.0")


def is_counted(flag_col: str = "counted") -> Column:
    """Return whether the upstream counter accepted the row; never null."""
    # A set lookup over the few case variants is cheaper than lower-casing every row.
    variants = {
        "".join(chars)
        for word in COUNTED_FLAGS
        for chars in product(*zip(word, word.upper()))
    }
    return _is_one_of(flag_col, sorted(variants))


def is_known_label(label_col: str = "ground_truth") -> Column:
    """Return whether the value is a recognised true or false label; never null."""
    return _is_one_of(label_col, TRUE_LABELS + FALSE_LABELS)


def normalize_label(
    label_col: str = "ground_truth", unknown: Literal["positive", "null"] = "positive"
) -> Column:
    """Return true for a true positive and false for a false positive.

    Only an explicit false label maps to false. Missing or unrecognised labels map to true,
    or to null if `unknown` is "null".
    """
    label = ~_is_one_of(label_col, FALSE_LABELS)
    if unknown == "positive":
        return label
    if unknown == "null":
        return F.when(is_known_label(label_col), label)
    raise ValueError(f"unknown must be 'positive' or 'null', not {unknown!r}")


def _is_one_of(col_name: str, values: Iterable[str]) -> Column:
    values_sql = ", ".join(f"'{value}'" for value in values)
    return F.expr(f"coalesce({col_name} IN ({values_sql}), false)")
