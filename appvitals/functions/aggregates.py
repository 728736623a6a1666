"""Aggregate expressions shared across plans."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from appvitals.functions.columns import ColumnOrName, as_column


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name and replacing a null sum with 0."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``; other rows contribute 0."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))


def min_if(condition: Column, value: ColumnOrName) -> Column:
    """Return the minimum of ``value`` over the rows matching ``condition``."""
    return F.min(F.when(condition, as_column(value)))


def max_if(condition: Column, value: ColumnOrName) -> Column:
    """Return the maximum of ``value`` over the rows matching ``condition``."""
    return F.max(F.when(condition, as_column(value)))


def histogram_quantile(
    value_col: str, cumulative_count_col: str, total_count_col: str, p: float
) -> Column:
    """Compute the exact, linearly interpolated quantile of a histogram with one row per distinct value.

    ``cumulative_count_col`` holds the number of observations up to and including the row's value, and
    ``total_count_col`` holds the total number of observations.
    """
    position = (F.col(total_count_col) - 1) * p
    lower = min_if(F.col(cumulative_count_col) > F.floor(position), value_col)
    upper = min_if(F.col(cumulative_count_col) > F.ceil(position), value_col)
    return lower + (upper - lower) * F.max(position - F.floor(position))


def cross_products(values: Sequence[ColumnOrName]) -> list[Column]:
    """Return the sum of products for each pair of columns: the Gram matrix's upper triangle in row-major order."""
    pairs = combinations_with_replacement(map(as_column, values), 2)
    return [F.coalesce(F.sum(left * right), F.lit(0.0)) for left, right in pairs]


def to_symmetric_matrix(products: Sequence[float]) -> np.ndarray:
    """Build the full symmetric matrix from the results of :func:`cross_products`."""
    size = math.isqrt(2 * len(products))
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = products
    return upper + np.triu(upper, 1).T
