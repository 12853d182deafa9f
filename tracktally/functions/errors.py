"""The count error metric and the retraining and promotion decisions based on it."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracktally.functions.numbers import TOLERANCE, snap_to_zero

# Round mean errors to this many decimals so that summation order cannot change a decision.
DECISION_DECIMALS = 9

# Errors that are equal to this many decimals are ranked as ties.
RANKING_DECIMALS = 6


def percent_error(true_count: str, count: str) -> Column:
    """Return the absolute error of a count as a percentage of the true count.

    If the true count is zero, the error is infinite for a positive count and null for a zero
    count. The null excludes that recording from the mean.
    """
    percent = F.try_divide(
        100 * F.abs(snap_to_zero(f"{true_count} - {count}")), true_count
    )
    return F.when(F.col(true_count) > 0, percent).when(F.col(count) > 0, math.inf)


def is_degraded(mean_error: str, max_error: float) -> Column:
    """Return whether retraining is needed: the error exceeds the threshold or is null."""
    return F.coalesce(F.round(mean_error, DECISION_DECIMALS) > max_error, F.lit(True))


def beats_champion(challenger_error: str, champion_error: str) -> Column:
    """Return whether the challenger's error is lower beyond tolerance; false on ties and nulls."""
    return F.coalesce(
        F.col(challenger_error) < F.col(champion_error) - TOLERANCE, F.lit(False)
    )
