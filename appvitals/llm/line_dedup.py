"""Cross-document line deduplication using only built-in Spark functions.

Duplicates are found by shuffling line hashes rather than line text. The hashes are range-partitioned and sorted by
document and position, so the document that keeps a line comes first and later occurrences can be evaluated in a
streaming pass. The keep/drop decisions are joined back to the documents as compressed bitmaps.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from appvitals.llm.columns import (
    ascii_lower,
    row_key,
    text_or_empty,
    unique_column_name,
)
from appvitals.workspace import materialized

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_HASH_BYTES = 16
_KEEP_ALL_MASK = -1
_SALT_BUCKETS_PER_TASK = 2


def build_keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    lanes: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``key``, ``keep`` and ``n_dropped`` for documents with dropped lines; see :func:`dedup_lines` for the rule.

    ``keep`` maps ``position // 64`` to a 64-bit word in which bit ``position % 64`` is set if that line is kept.
    Words with no dropped lines are omitted, as are documents with no dropped lines.
    """
    lines = docs.select(
        row_key(id_col, text_col).alias("key"), _split_lines(text_col).alias("lines")
    )
    trimmed = lines.select(
        "key", F.posexplode("lines").alias("position", "line")
    ).withColumn("line", F.btrim("line", F.lit(_ASCII_WHITESPACE)))
    digest = F.substring(
        F.unhex(F.sha2(ascii_lower(F.col("line")), 256)), 1, _HASH_BYTES
    )
    # Materialize because range partitioning samples its input, which would otherwise hash the corpus twice.
    hashes = materialized(
        trimmed.filter(F.length("line") >= min_chars).select(
            digest.alias("hash"), "key", "position"
        )
    )

    # Rank within salt buckets (``lane``) first to avoid skew on frequent lines. Rows beyond a bucket's first
    # ``min_docs`` documents are always dropped and stay in their bucket; only the top rows are re-ranked globally.
    lanes = lanes or _SALT_BUCKETS_PER_TASK * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_ranks = _rank_docs_per_hash(
        hashes.withColumn("lane", F.pmod(F.hash("key.id"), F.lit(lanes)))
    )
    is_keep_candidate = F.col("lane") < 0
    merged = _rank_docs_per_hash(
        salted_ranks.withColumn(
            "lane", F.when(F.col("rank") > min_docs, F.col("lane")).otherwise(-1)
        )
    )
    doc_count = F.max("rank").over(
        _occurrences().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    dropped = merged.withColumn("holders", doc_count).filter(
        ~is_keep_candidate | ((F.col("holders") >= min_docs) & (F.col("rank") > 1))
    )

    bitmap_words = (
        dropped.repartition("key")
        .groupBy("key", F.shiftright("position", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("dropped"))
    )
    return bitmap_words.groupBy("key").agg(
        F.map_from_entries(
            F.collect_list(F.struct("word", F.bitwise_not("dropped")))
        ).alias("keep"),
        F.sum(F.bit_count("dropped")).alias("n_dropped"),
    )


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    lanes: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    counts_col: str = "line_counts",
) -> DataFrame:
    """Remove lines duplicated across documents and add ``counts_col`` (``n_lines``, ``n_dropped``).

    All rows and columns of ``docs`` are preserved. Lines are compared after trimming ASCII whitespace and lowercasing
    A-Z. A line of at least ``min_chars`` code points that appears under at least ``min_docs`` distinct ids is kept
    only under the largest id, including any repeats there. A null or empty text counts as one empty line and is left
    unchanged. Rows with the same id count as one document, and null is the smallest id. Texts are never truncated,
    empty input returns no rows, and an existing ``counts_col`` column is overwritten. ``lanes`` is the number of salt
    buckets for frequent lines, by default enough to cover all shuffle partitions; it never affects the result.
    """
    key_col = unique_column_name(docs, "key")
    bitmap_col = unique_column_name(docs, "verdict")
    bitmaps = build_keep_bitmaps(
        docs, min_chars, min_docs, lanes, id_col, text_col
    ).select(
        F.col("key").alias(key_col), F.struct("keep", "n_dropped").alias(bitmap_col)
    )

    def should_keep(_: Column, position: Column) -> Column:
        mask = F.coalesce(
            F.try_element_at(F.col(bitmap_col)["keep"], F.shiftright(position, 6)),
            F.lit(_KEEP_ALL_MASK),
        )
        return F.bit_get(mask, position % 64) == 1

    deduped_text = F.array_join(F.filter(_split_lines(text_col), should_keep), "\n")
    counts = F.struct(
        F.size(_split_lines(text_col)).cast("long").alias("n_lines"),
        F.coalesce(F.col(bitmap_col)["n_dropped"], F.lit(0)).alias("n_dropped"),
    )
    # A partition's bitmaps are much smaller than its texts, so use a shuffle hash join to avoid sorting the texts.
    joined = docs.withColumn(key_col, row_key(id_col, text_col)).join(
        bitmaps.hint("shuffle_hash"), key_col, "left"
    )
    text = F.when(F.isnull(bitmap_col), F.col(text_col)).otherwise(deduped_text)
    return joined.withColumns({counts_col: counts, text_col: text}).drop(
        key_col, bitmap_col
    )


def _split_lines(text_col: str) -> Column:
    return F.split(text_or_empty(text_col), "\n")


def _occurrences() -> WindowSpec:
    return Window.partitionBy("hash", "lane").orderBy(F.desc("holder"))


def _rank_docs_per_hash(hashes: DataFrame) -> DataFrame:
    """Dense-rank documents by descending id within each line hash and salt bucket."""
    partitioned = hashes.select("hash", "lane", "key", "position").repartitionByRange(
        "hash", "lane"
    )
    sorted_hashes = partitioned.withColumn(
        "holder", F.col("key.id")
    ).sortWithinPartitions("hash", "lane", F.desc("holder"), "position")
    return sorted_hashes.withColumn("rank", F.dense_rank().over(_occurrences()))
