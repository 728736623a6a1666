"""Contamination search for benchmarks that are too large to broadcast, still in a single pass over the documents.

Only the shift table is broadcast, as a bounded-size prefilter (:class:`Screen`) that Spark aggregates from all items.
The hash buckets stay in a DataFrame, and the few candidate windows that pass the prefilter are verified against them
with a shuffle join. Consecutive windows are emitted from their task as a single *run* of words.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from appvitals.llm.columns import ROW_KEY_TYPE
from appvitals.llm.tasks import group_start_mask, map_slices
from appvitals.llm.words import item_windows, split_words, word_to_text_index
from appvitals.llm.wu_manber import Screen, hash_table_size
from appvitals.operators.skew import find_hot_keys, salted_join
from appvitals.workspace import materialized

_WINDOWS_PER_RUN = 128
_RUNS_FIELD = "runs array<struct<start: bigint, length: bigint, words: array<binary>>>"


def find_contamination_by_join(
    texts: DataFrame, items: DataFrame, window_words: int, max_prefilter_slots: int
) -> DataFrame:
    """Return matches as ``key``, ``n_words``, ``hit_words`` and ``item_ids``. A text may span several result rows."""
    item_runs = map_slices(
        items,
        partial(_extract_item_runs, window_words),
        f"item_id string, {_RUNS_FIELD}",
    )
    buckets = materialized(
        _explode_windows(item_runs)
        .groupBy("bucket", "words")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    lengths, pattern_count = buckets.agg(
        F.collect_set(F.size("words")), F.count("*")
    ).first()
    num_slots = min(
        hash_table_size(pattern_count), 1 << (max_prefilter_slots.bit_length() - 1)
    )
    prefilter = texts.sparkSession.sparkContext.broadcast(
        _build_prefilter(items, window_words, num_slots)
    )
    candidate_runs = materialized(
        map_slices(
            texts,
            partial(_extract_candidate_runs, prefilter, lengths),
            f"key {ROW_KEY_TYPE}, n_words bigint, {_RUNS_FIELD}",
        )
    )

    candidates = _explode_windows(candidate_runs)
    patterns = buckets.withColumnRenamed("words", "pattern")
    joined = salted_join(
        candidates,
        patterns,
        "bucket",
        find_hot_keys(candidates, "bucket"),
        spread_by="key",
    )
    hits = (
        joined.filter(F.col("words") == F.col("pattern"))
        .groupBy("key", "n_words")
        .agg(
            F.collect_set(
                F.sequence("start", F.col("start") + F.size("words") - 1)
            ).alias("windows"),
            F.flatten(F.collect_set("item_ids")).alias("item_ids"),
        )
    )
    matches = hits.select(
        "key",
        "n_words",
        F.array_distinct(F.flatten("windows")).alias("hit_words"),
        "item_ids",
    )
    return matches.union(candidate_runs.select("key", "n_words", F.array(), F.array()))


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode ``runs`` into one row per window, with its ``start``, ``words`` and ``bucket``."""
    other_cols = df.drop("runs").columns
    step = F.col("step")
    runs = df.select(*other_cols, F.inline("runs")).withColumn(
        "length", F.col("length").cast("int")
    )
    exploded = runs.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    )
    start = (F.col("start") + step).cast("int")
    words = F.slice("words", step + 1, "length")
    return exploded.select(
        *other_cols,
        start.alias("start"),
        words.alias("words"),
        F.xxhash64(words).alias("bucket"),
    )


def _build_prefilter(items: DataFrame, window_words: int, num_slots: int) -> Screen:
    def build_entries(batch: pa.RecordBatch) -> tuple:
        words, bounds = split_words(batch["text"].to_pylist())
        batch_prefilter = Screen.blank(num_slots)
        hashes = _hash_words(words)
        for length, starts in item_windows(bounds, window_words):
            batch_prefilter.add(hashes, starts, length)
        return batch_prefilter.entries()

    entries = map_slices(
        items, build_entries, "slot int, shift tinyint, signature bigint"
    )
    merged = (
        entries.groupBy("slot").agg(F.min("shift"), F.bit_or("signature")).toArrow()
    )
    prefilter, (slots, shifts, signatures) = Screen.blank(num_slots), (
        column.to_numpy() for column in merged.columns
    )
    prefilter.shifts[slots], prefilter.signatures[slots] = shifts, signatures
    return prefilter


def _extract_item_runs(window_words: int, batch: pa.RecordBatch) -> tuple:
    words, bounds = split_words(batch["text"].to_pylist())
    return batch["item_id"], _build_runs(
        words, bounds, item_windows(bounds, window_words)
    )


def _extract_candidate_runs(
    screen: Broadcast, lengths: list[int], batch: pa.RecordBatch
) -> tuple:
    words, bounds = split_words(batch["text"].to_pylist())
    hashes = _hash_words(words)
    windows = ((length, screen.value.candidates(hashes, length)) for length in lengths)
    return batch["key"], np.diff(bounds), _build_runs(words, bounds, windows)


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.view(pa.binary()).dictionary_encode()
    return np.fromiter(
        map(xxh32_intdigest, encoded.dictionary.to_numpy(False)), np.uint32
    )[encoded.indices.to_numpy()]


def _build_runs(
    words: pa.Array, bounds: np.ndarray, windows: Iterable[tuple[int, np.ndarray]]
) -> pa.ListArray:
    """Merge ``(length, sorted starts)`` windows into runs per text, dropping those that cross a text boundary."""
    run_spans = [np.empty((0, 3), np.int64)]
    for length, starts in windows:
        starts = starts[
            starts + length <= bounds[word_to_text_index(bounds, starts) + 1]
        ]
        run_keys = starts - np.arange(len(starts))
        first_indices = np.flatnonzero(
            group_start_mask(
                word_to_text_index(bounds, starts), run_keys, starts // _WINDOWS_PER_RUN
            )
        )
        sizes = np.diff(first_indices, append=len(starts)) + length - 1
        run_spans.append(
            np.column_stack(
                [starts[first_indices], np.full(len(first_indices), length), sizes]
            )
        )
    starts, lengths, sizes = np.unique(np.concatenate(run_spans), axis=0).T
    offsets = np.append(0, np.cumsum(sizes))
    run_words = words.view(pa.binary()).take(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    )
    fields = (
        starts - bounds[word_to_text_index(bounds, starts)],
        lengths,
        pa.ListArray.from_arrays(offsets, run_words),
    )
    runs = pa.StructArray.from_arrays(fields, ["start", "length", "words"])
    return pa.ListArray.from_arrays(np.searchsorted(starts, bounds), runs)
