"""Ratios, rounding and relative changes."""

import math
from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from appvitals.functions.columns import ColumnOrName, as_column

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    on_zero: Literal["null", "ieee"] = "null",
) -> Column:
    """Return the quotient as a double. Division by zero gives null, or infinity/NaN with ``on_zero="ieee"``."""
    quotient = F.try_divide(numerator, denominator)
    if on_zero == "null":
        return quotient
    if on_zero == "ieee":
        return F.when(
            as_column(denominator) == 0, as_column(numerator) * math.inf
        ).otherwise(quotient)
    raise ValueError(f"unknown on_zero {on_zero!r}")


def round_metric(value: ColumnOrName, digits: int) -> Column:
    """Round half to even on the scaled double, so at two digits 9/8 gives 1.12 and 49/40 gives 1.23.

    ``F.round`` and ``F.bround`` use the decimal representation and can give different results near ties.
    """
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale


def relative_change(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the signed change relative to ``baseline``, or null if the baseline is zero or null."""
    baseline = as_column(baseline)
    return ratio(as_column(value) - baseline, baseline)


def abs_deviation(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the absolute relative change from ``previous``, or null if ``previous`` is zero or null."""
    return F.abs(1 - ratio(value, previous))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def weighted_sum(values: Iterable[ColumnOrName], weights: Iterable[float]) -> Column:
    """Return the row-wise weighted sum of the given columns."""
    return sum(
        as_column(value) * float(weight)
        for value, weight in zip(values, weights, strict=True)
    )
