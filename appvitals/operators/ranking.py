"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.columns import ColumnOrName


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], size: int
) -> DataFrame:
    """Return the first ``size`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a large group is never sent to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= size)
