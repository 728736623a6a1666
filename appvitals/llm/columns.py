"""Column expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that distinguishes rows even if ids are null or reused. Only duplicate rows share a key.

    The key is cast to the exact type of a stored key. Otherwise a join would add a cast and lose its partitioning.
    """
    return F.struct(F.col(id_col), F.xxhash64(text_col)).cast(ROW_KEY_TYPE)


def text_or_empty(col_name: str) -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. All-ASCII text uses ``lower``, which gives the same result much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
