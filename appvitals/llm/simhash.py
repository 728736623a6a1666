"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, SODA 2016).

A covering family of bit masks guarantees that any ``radius`` differing bits are all excluded by at least one mask.
Two fingerprints within the radius therefore share a bucket in some hash table, so there are no false negatives.
Oversized buckets are split recursively with masks over the bits on which their members may still differ.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from appvitals.llm.columns import (
    ROW_KEY_TYPE,
    row_key,
    text_or_empty,
    unique_column_name,
)
from appvitals.llm.components import (
    MEMBERSHIP_SCHEMA,
    memberships_from_roots,
    union_edges,
    assign_component_ids,
)
from appvitals.llm.tasks import group_start_mask, map_slices, map_sorted_groups
from appvitals.operators.skew import find_hot_keys_from_counts, salted_join
from appvitals.workspace import materialized

_HASH_SEED = 42
# Largest batch of shingles that cannot overflow the 16-bit counters.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_rows: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two fingerprints are linked if their Hamming distance is at most ``radius``. Text is split on ASCII whitespace
    with A-Z lowercased; a text shorter than a shingle forms a single shingle. Null texts and texts without words
    have fingerprint zero and are linked like any other. Tied bits resolve to 0. Duplicate rows are preserved, and
    ``component_id`` is null only if every id in the component is null. Texts are never truncated, other columns are
    ignored, and empty input returns no rows. ``bucket_rows`` caps the number of fingerprints compared pairwise in a
    bucket and does not affect the result.
    """
    fingerprints = materialized(
        _fingerprint_documents(docs, shingle_words, id_col, text_col)
    )
    distinct_fingerprints = _deduplicate_fingerprints(fingerprints)
    components = _find_components(
        distinct_fingerprints, radius, bucket_rows
    ).withColumn("component_id", F.col("component_id.key.id"))
    clustered = salted_join(
        fingerprints,
        components,
        "node",
        find_hot_keys_from_counts(distinct_fingerprints, "node", "copies"),
        spread_by="key",
    )
    return clustered.select(
        F.col("key.id").alias(id_col),
        F.col("node").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_rows: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`cluster_by_simhash` component, with all its columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    components = _find_components(
        _deduplicate_fingerprints(
            _fingerprint_documents(docs, shingle_words, id_col, text_col)
        ),
        radius,
        bucket_rows,
    )
    canonical_keys = components.filter(
        F.col("first_id") == F.col("component_id")
    ).select(F.col("first_id.key").alias(key_col))
    numbered = docs.withColumn(key_col, row_key(id_col, text_col)).withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(key_col).orderBy(id_col))
    )
    return (
        numbered.filter(F.col(row_number_col) == 1)
        .join(canonical_keys, key_col)
        .drop(key_col, row_number_col)
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned SimHash of UTF-8 text: the bits set in more than half of its shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little"
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed masks extending ``base_mask`` such that any ``radius`` other bits are all excluded by one mask.

    Each free bit is assigned a nonzero vector of ``radius + 1`` bits, and mask ``v`` contains the bits whose vector
    has an odd dot product with ``v``. For any ``radius`` vectors, some nonzero ``v`` is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bit_vectors = list(
        zip((bit for bit in range(64) if not base_mask >> bit & 1), cycle(vectors))
    )
    masks = {
        base_mask % 2**64
        | sum(1 << bit for bit, vector in bit_vectors if (vector & v).bit_count() % 2)
        for v in vectors
    }
    return sorted(mask - 2**64 * (mask >> 63) for mask in masks)


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return component memberships for distinct fingerprints (column ``node``).

    The memberships give exactly the same connectivity as linking every pair within Hamming distance ``radius``.
    """
    if radius < 0 or bucket_rows < 2**radius:
        raise ValueError(
            "radius must not be negative, and bucket_rows must be at least 2 ** radius"
        )
    entries = reduce(
        DataFrame.unionByName, _bounded_buckets(fingerprints, radius, bucket_rows)
    )
    compare = partial(_compare_in_buckets, radius=radius)
    return map_sorted_groups(
        entries.select("bucket", "mask", "node"),
        ["bucket", "mask"],
        compare,
        MEMBERSHIP_SCHEMA,
    )


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> tuple:
        fingerprints = [
            compute_fingerprint(text, shingle_words)
            for text in batch["text"].to_pylist()
        ]
        return batch["key"], np.array(fingerprints, np.uint64).view(np.int64)

    texts = docs.select(
        row_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    return map_slices(texts, fingerprint_batch, f"key {ROW_KEY_TYPE}, node bigint")


def _deduplicate_fingerprints(prints: DataFrame) -> DataFrame:
    """Return one row per fingerprint, with its row count (``copies``) and smallest row key (null ids last)."""
    sort_key = F.struct(F.isnull("key.id").alias("no_id"), "key")
    return materialized(
        prints.groupBy("node").agg(
            F.min(sort_key).alias("first_id"), F.count("*").alias("copies")
        )
    )


def _find_components(
    distinct_fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    return assign_component_ids(
        distinct_fingerprints,
        link_fingerprints(distinct_fingerprints.select("node"), radius, bucket_rows),
    )


def _bounded_buckets(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield, for each refinement level, the entries of the buckets with at most ``bucket_rows`` rows."""
    initial_masks = F.array(
        *(F.lit(mask).cast("long") for mask in covering_masks(radius))
    )
    entries = fingerprints.select("node", F.explode(initial_masks).alias("mask"))
    while True:
        entries = entries.withColumn("bucket", F.col("node").bitwiseAND(F.col("mask")))
        oversized_buckets = materialized(
            entries.groupBy("bucket", "mask")
            .count()
            .filter(F.col("count") > bucket_rows)
        )
        # Safe to collect: the number of masks is small and depends only on the radius, not on the data.
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if not masks:
            yield entries
            return
        yield entries.join(oversized_buckets, ["bucket", "mask"], "left_anti")
        refinements = [
            (mask, refined_mask)
            for mask in masks
            for refined_mask in covering_masks(radius, mask)
        ]
        entries = materialized(
            entries.join(oversized_buckets, ["bucket", "mask"], "left_semi")
            .join(
                F.broadcast(
                    entries.sparkSession.createDataFrame(
                        refinements, "mask bigint, finer bigint"
                    )
                ),
                "mask",
            )
            .select("node", F.col("finer").alias("mask"))
            .distinct()
        )


def _compare_in_buckets(
    buckets: np.ndarray, masks: np.ndarray, prints: np.ndarray, radius: int
) -> tuple:
    """Compare each entry with the one ``offset`` positions later in its bucket, vectorized across all buckets."""
    bucket_ids = np.cumsum(group_start_mask(buckets, masks))
    in_shared_bucket = np.bincount(bucket_ids)[bucket_ids] > 1
    bucket_ids = np.append(bucket_ids[in_shared_bucket], 0)
    bits = prints[in_shared_bucket].view(np.uint64)
    nodes, node_indices = np.unique(prints[in_shared_bucket], return_inverse=True)
    roots = np.arange(len(nodes))
    entries = np.arange(len(bits))
    offset = 1
    while len(entries := entries[bucket_ids[entries] == bucket_ids[entries + offset]]):
        matches = entries[
            np.bitwise_count(bits[entries] ^ bits[entries + offset]) <= radius
        ]
        roots = union_edges(
            roots, node_indices[matches], node_indices[matches + offset]
        )
        offset += 1
    return memberships_from_roots(nodes, roots)
