"""Sequence packing for training data with little padding and no unnecessary document splits.

Only documents longer than a sequence are split. Chunks shorter than a sequence are assigned to packing groups (the
``lot`` column) of a few thousand, each with the same length distribution as the corpus. Each group is bin-packed by an
island-model genetic algorithm; between epochs, a shuffle migrates each island's best packing to its neighbour. The
search uses only chunk lengths, never tokens.
"""

from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.llm.bin_evolution import Island
from appvitals.llm.columns import text_or_empty, unique_column_name
from appvitals.llm.tasks import arrow_schema, map_groups, map_slices
from appvitals.llm.tokens import broadcast_encoder
from appvitals.workspace import materialized, materialize_with_aggregates

_GROUPS_PER_BUCKET = 16
_POPULATION_SCHEMA = (
    "lot bigint, island int, lengths array<int>, packing array<int>, cost double"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings for the packing search.

    Each packing group wastes half a sequence on average, so a larger ``lot_pieces`` packs slightly more tightly.
    """

    lot_pieces: int = 4096
    islands: int = 2
    epochs: int = 2
    population: int = 3
    births_per_epoch: int = 20
    seed: int = 0


def chunk_documents(
    docs: DataFrame,
    capacity: int = 2048,
    vocabulary: str | None = None,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of ``capacity``; only the last can be shorter.

    Returns the id, ``piece`` (zero-based chunk index), ``start`` (offset in the document), ``length``, ``ids`` and
    ``ids_crc32``, a checksum of the ids as little-endian 32-bit integers. A null or empty text yields only ``end_id``.
    Duplicate rows each produce their own chunks, other columns are ignored, and empty input returns no rows.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def chunk_batch(batch: pa.RecordBatch) -> tuple:
        encoded = encoder.value.encode(batch["text"])
        doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(doc_lengths - 1), end_id
        ).astype("<i4", copy=False)
        doc_indices = np.repeat(
            np.arange(len(doc_lengths)), -(-doc_lengths // capacity)
        )
        chunk_indices = np.arange(len(doc_indices)) - np.searchsorted(
            doc_indices, doc_indices
        )
        lengths = np.minimum(
            doc_lengths[doc_indices] - chunk_indices * capacity, capacity
        )
        bounds = np.append(0, np.cumsum(lengths))
        checksums = [crc32(chunk) for chunk in np.split(ids, bounds[1:-1])]
        ids_by_chunk = pa.ListArray.from_arrays(bounds, ids)
        return (
            batch["id"].take(doc_indices),
            chunk_indices,
            chunk_indices * capacity,
            lengths,
            ids_by_chunk,
            checksums,
        )

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    schema = "id bigint, piece int, start bigint, length bigint, ids array<int>, ids_crc32 bigint"
    return map_slices(texts, chunk_batch, schema).withColumnRenamed("id", id_col)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence. Chunks are contiguous from offset 0.

    Only ``length`` is read; a null or a value outside 1 to ``capacity`` raises ``ValueError``. Duplicate rows are
    packed separately, empty input returns no rows, and existing ``sequence_id`` and ``offset`` columns are
    overwritten. The packing is deterministic for the same input files and settings.
    """
    row_id_col = unique_column_name(chunks, "serial")
    indexed_chunks, (short_count, invalid_count) = materialize_with_aggregates(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        ),
        F.count_if(F.col("length") < capacity),
        F.count("*") - F.count_if(F.col("length").between(1, capacity)),
    )
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces have no length between 1 and {capacity}"
        )

    short_chunks = indexed_chunks.filter(F.col("length") < capacity).select(
        F.col(row_id_col).alias("serial"), F.col("length").cast("int")
    )
    num_groups = max(1, -(-short_count // evolution.lot_pieces))
    groups = materialized(_assign_packing_groups(short_chunks, num_groups))
    binned = groups.join(
        _search_best_packings(groups, num_groups, capacity, evolution), "lot"
    ).select("lot", F.inline(F.arrays_zip("pieces", "packing")))
    # Use the first chunk's row id as the sequence id, which is unique without a global counter.
    bin_window = Window.partitionBy("lot", "packing").orderBy("pieces.serial")
    assignments = binned.select(
        F.col("pieces.serial").alias(row_id_col),
        F.first("pieces.serial").over(bin_window).alias("sequence_id"),
        (F.sum("pieces.length").over(bin_window) - F.col("pieces.length")).alias(
            "offset"
        ),
    )
    full_chunk_defaults = {
        "sequence_id": F.coalesce("sequence_id", row_id_col),
        "offset": F.coalesce("offset", F.lit(0)),
    }
    return (
        indexed_chunks.join(assignments, row_id_col, "left")
        .withColumns(full_chunk_defaults)
        .drop(row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its ``ids`` and the ``offsets`` where attention must reset."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


def build_packing_plan(
    docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None
) -> DataFrame:
    """Return each chunk's sequence and offset, with a checksum instead of its token ids to avoid shuffling them."""
    return pack_chunks(
        chunk_documents(docs, capacity, vocabulary).drop("ids"), capacity
    )


def _assign_packing_groups(short_chunks: DataFrame, num_groups: int) -> DataFrame:
    """Hash chunks into buckets small enough for one task, then assign them to groups round-robin in length order."""
    num_buckets = -(-num_groups // _GROUPS_PER_BUCKET)
    groups_per_bucket = -(-num_groups // num_buckets)
    row_number = F.row_number().over(
        Window.partitionBy("deck").orderBy("length", "serial")
    )
    assigned = short_chunks.withColumn(
        "deck", F.pmod(F.xxhash64("serial"), F.lit(num_buckets))
    ).withColumn("hand", row_number % groups_per_bucket)
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("length", "serial")), asc=False
    ).alias("pieces")
    group_id = F.col("deck") * groups_per_bucket + F.col("hand")
    return (
        assigned.groupBy("deck", "hand")
        .agg(sorted_chunks)
        .select(group_id.alias("lot"), "pieces")
    )


def _search_best_packings(
    groups: DataFrame, num_groups: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    individuals = groups.select(
        "lot",
        F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias("island"),
        F.col("pieces.length").alias("lengths"),
    )
    # The rows are small but CPU-intensive, so set the partition count explicitly instead of relying on data size.
    num_partitions = min(
        num_groups * evolution.islands,
        int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    for epoch in range(evolution.epochs):
        evolve_fn = partial(
            _evolve_island, capacity, evolution, epoch, arrow_schema(_POPULATION_SCHEMA)
        )
        by_island = individuals.repartition(num_partitions, "lot", "island").groupBy(
            "lot", "island"
        )
        individuals = map_groups(by_island, evolve_fn, _POPULATION_SCHEMA)
    return individuals.groupBy("lot").agg(
        F.min(F.struct("cost", "packing"))["packing"].alias("packing")
    )


def _evolve_island(
    capacity: int,
    evolution: EvolutionConfig,
    epoch: int,
    layout: pa.Schema,
    dwellers: pa.Table,
) -> pa.Table:
    """Run one epoch and return the survivors, plus a copy of the best that migrates to the next island in the ring."""
    group_id = dwellers["lot"][0].as_py()
    island_id = dwellers["island"][0].as_py()
    lengths = dwellers["lengths"][0].values.to_numpy()
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([evolution.seed, group_id, island_id, epoch]),
    )
    if epoch:
        population = sorted(
            (packing.values.to_numpy() for packing in dwellers["packing"]),
            key=np.ndarray.tobytes,
        )
    else:
        population = island.founders(evolution.population)
    survivors = island.evolve(
        population, evolution.population, evolution.births_per_epoch
    )
    assignments = [
        *((island_id, packing) for packing in survivors),
        ((island_id + 1) % evolution.islands, survivors[0]),
    ]
    rows = [
        (group_id, destination, lengths, packing, island.cost(packing))
        for destination, packing in assignments
    ]
    return pa.table(list(map(list, zip(*rows))), schema=layout)
