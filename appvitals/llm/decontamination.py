"""Benchmark decontamination: detect benchmark passages in documents to keep test data out of training sets.

A benchmark within the size limit is indexed and broadcast, and the documents are scanned map-side, so only match
positions are shuffled. A larger one uses a distributed join; see :mod:`appvitals.llm.large_benchmark`. Both
strategies read the documents once.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.llm.columns import (
    ROW_KEY_TYPE,
    row_key,
    text_or_empty,
    unique_column_name,
)
from appvitals.llm.large_benchmark import find_contamination_by_join
from appvitals.llm.tasks import map_slices
from appvitals.llm.words import item_windows, split_words, word_to_text_index
from appvitals.llm.wu_manber import PatternTable
from appvitals.workspace import materialized

_FINDINGS_SCHEMA = (
    f"key {ROW_KEY_TYPE}, n_words bigint, hit_words array<int>, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    words_per_hit: int = 20,
    broadcast_bytes: int = 4 << 20,
    screen_slots: int = 1 << 23,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Measure each document's n-gram overlap with the benchmark.

    Returns one row per document with its id, ``n_words``, ``hit_words`` (matched word positions), ``item_ids`` (sorted
    strings) and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is an n-gram of ``window_words`` words from an
    item, or the whole item if it is shorter. A word is a hit if a matching window covers it, and a document is
    contaminated if at least one in ``words_per_hit`` of its words is a hit. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. Null texts have no words and therefore no hits. Duplicate rows in
    either table count once, and a null item id is treated as an empty string. Texts are never truncated and other
    columns are ignored. Empty ``docs`` yields no rows, and an empty ``benchmark`` yields no hits.

    A benchmark of up to ``broadcast_bytes`` is broadcast in full. For a larger one, only a prefilter table of at most
    ``screen_slots`` nine-byte slots is broadcast; above about three windows per slot, false positives cause more and
    more windows of clean text to be shuffled. Neither setting affects the result.
    """
    findings = _find_contamination_by_key(
        docs,
        benchmark,
        window_words,
        words_per_hit,
        broadcast_bytes,
        screen_slots,
        id_col,
        text_col,
    )
    return findings.select(
        F.col("key.id").alias(id_col),
        "n_words",
        "hit_words",
        "item_ids",
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    words_per_hit: int = 20,
    broadcast_bytes: int = 4 << 20,
    screen_slots: int = 1 << 23,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, leaving the rest unchanged."""
    key_col = unique_column_name(docs, "key")
    findings = _find_contamination_by_key(
        docs,
        benchmark,
        window_words,
        words_per_hit,
        broadcast_bytes,
        screen_slots,
        id_col,
        text_col,
    )
    # Materialize so Spark has accurate size statistics and can broadcast a small result instead of shuffling the texts.
    contaminated_keys = materialized(
        findings.filter("contaminated").select(F.col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, row_key(id_col, text_col))
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


class _BenchmarkIndex:
    """Index of benchmark windows, with a pattern table and a pattern-to-items mapping for each window length."""

    def __init__(self, items: list[tuple[str, bytes]], window_words: int):
        self.item_ids = [item_id for item_id, _ in items]
        words, item_offsets = split_words([text for _, text in items])
        self.vocabulary = pc.unique(words)
        word_ids, self.tables = self.word_ids(words), []
        for length, starts in item_windows(item_offsets, window_words):
            patterns, pattern_ids = np.unique(
                sliding_window_view(word_ids, length)[starts],
                axis=0,
                return_inverse=True,
            )
            offsets = np.append(0, np.cumsum(np.bincount(pattern_ids)))
            items_by_pattern = pa.ListArray.from_arrays(
                offsets,
                word_to_text_index(item_offsets, starts[np.argsort(pattern_ids)]),
            )
            self.tables.append((length, PatternTable.build(patterns), items_by_pattern))

    def word_ids(self, words: pa.Array) -> np.ndarray:
        """Map each word to its vocabulary index. All out-of-vocabulary words share one extra id."""
        return (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
            .view(np.uint32)
        )


def _find_contamination_by_key(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    words_per_hit: int,
    broadcast_bytes: int,
    screen_slots: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    texts = docs.select(
        row_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"),
        text_or_empty("text").cast("binary").alias("text"),
    )
    (benchmark_bytes,) = items.agg(
        F.sum(F.octet_length("item_id") + F.length("text") + 1)
    ).first()
    if (benchmark_bytes or 0) <= broadcast_bytes:
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(items.collect(), window_words)
        )
        findings = map_slices(
            texts, partial(_scan_batch, broadcast_index), _FINDINGS_SCHEMA
        )
    else:
        findings = find_contamination_by_join(texts, items, window_words, screen_slots)
    merged = findings.groupBy("key", "n_words").agg(
        *(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
            for name in ("hit_words", "item_ids")
        )
    )
    n_hits = F.size("hit_words").cast("long")
    return merged.withColumn(
        "contaminated", (n_hits > 0) & (n_hits * words_per_hit >= F.col("n_words"))
    )


def _scan_batch(shared: Broadcast, batch: pa.RecordBatch) -> tuple:
    index: _BenchmarkIndex = shared.value
    words, doc_offsets = split_words(batch["text"].to_pylist())
    word_ids = index.word_ids(words)
    hit_mask = np.zeros(len(words), bool)
    items_by_doc = defaultdict(set)
    for length, table, items_by_pattern in index.tables:
        starts, pattern_ids = table.search(word_ids)
        doc_indices = word_to_text_index(doc_offsets, starts)
        within_doc = starts + length <= doc_offsets[doc_indices + 1]
        for offset in range(length):
            hit_mask[starts[within_doc] + offset] = True
        matched_docs, pattern_ids = np.divmod(
            np.unique(
                doc_indices[within_doc] * len(items_by_pattern)
                + pattern_ids[within_doc]
            ),
            len(items_by_pattern),
        )
        for doc, matched_items in zip(
            matched_docs.tolist(), items_by_pattern.take(pattern_ids).to_pylist()
        ):
            items_by_doc[doc].update(matched_items)

    positions = np.flatnonzero(hit_mask)
    hit_offsets = np.searchsorted(positions, doc_offsets)
    hit_words = pa.ListArray.from_arrays(
        hit_offsets,
        (positions - np.repeat(doc_offsets[:-1], np.diff(hit_offsets))).astype(
            np.int32
        ),
    )
    item_ids = [
        [index.item_ids[item] for item in items_by_doc.get(doc, ())]
        for doc in range(len(batch))
    ]
    return batch["key"], np.diff(doc_offsets), hit_words, item_ids
