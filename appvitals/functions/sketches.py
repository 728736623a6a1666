"""Approximate distinct counts in bounded memory, using HyperLogLog (HLL) sketches that can be stored and merged."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from appvitals.functions.columns import ColumnOrName

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%. Nearly exact at low cardinality.
_LOG_REGISTERS = 14
# Registers stored as rows are sparse (empty ones cost nothing), so use enough to keep small counts nearly exact.
_LOG_ROW_REGISTERS = 18


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate the non-null values into an HLL sketch."""
    return F.hll_sketch_agg(value, _LOG_REGISTERS)


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct values in an HLL sketch.

    The estimate of an unmerged sketch depends on insertion order. Unioning the sketch with itself forces
    a register-only estimate, which is unaffected by duplicate rows and partitioning.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def register_and_rank(value: ColumnOrName) -> tuple[Column, Column]:
    """Return a value's HLL register index and rank (1 + the number of trailing zeros in the remaining hash bits)."""
    hash_value = F.xxhash64(value)
    high_bits = F.shiftrightunsigned(hash_value, _LOG_ROW_REGISTERS)
    return hash_value.bitwiseAND(2**_LOG_ROW_REGISTERS - 1), F.bit_count(
        high_bits.bitwiseXOR(high_bits - 1)
    )


def estimate_from_ranks(rank_col: str) -> Column:
    """Aggregate the maximum rank of each non-empty register into a distinct count estimate.

    Uses linear counting while more than 1% of the registers are empty, as it is more accurate in that range.
    """
    num_registers = 2.0**_LOG_ROW_REGISTERS
    num_empty = num_registers - F.count(rank_col)
    raw_estimate = (
        num_registers**2 / (2 * math.log(2)) / (num_empty + F.sum(F.pow(0.5, rank_col)))
    )
    estimate = F.when(
        num_empty > num_registers / 100,
        num_registers * F.log(num_registers / num_empty),
    ).otherwise(raw_estimate)
    return F.round(estimate).cast("long")
