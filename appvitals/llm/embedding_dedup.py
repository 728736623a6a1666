"""Near-duplicate detection for embeddings, partitioned into spherical k-means cells (after Abbas et al., 2023).

Exact duplicates are removed first. Each vector is then assigned to the cell of its nearest centroid (its home cell)
and probes the next nearest cells, so pairs that straddle a cell boundary are still compared. More cells mean more
boundaries, so the probe count is calibrated on synthetic pairs. A dense cluster can account for most links while having
too few vectors to affect that calibration, so near-identical centroids are deduplicated and each vector also probes
every cell with a nearby centroid, regardless of the probe count. Cells are split into tiles of bounded size. Each tile
emits link counts and component labels rather than pairs, so a large duplicate cluster does not inflate the row count.

Vectors are shuffled to their cells as int8-quantized codes. The known quantization error bounds the true cosine
similarity, which resolves nearly every pair. Full-precision vectors are joined back only for pairs that are too close
to the threshold to resolve from the codes.
"""

from collections.abc import Callable
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.llm.components import (
    MEMBERSHIP_SCHEMA,
    memberships_from_roots,
    union_edges,
    assign_component_ids,
)
from appvitals.llm.tasks import map_groups, map_slices
from appvitals.operators.skew import find_hot_keys_from_counts, salted_join
from appvitals.workspace import materialized, materialize_with_aggregates

_SAMPLE_PER_CELL = 32
_RECALL_SAMPLE_PAIRS = 2048
_MAX_PRODUCTS_PER_CHUNK = 1 << 20
# Added to each quantization error to cover floating-point rounding in the bounds themselves.
_ROUNDING_TOLERANCE = 1e-6
_CELL_ASSIGNMENT_SCHEMA = (
    "node bigint, copies bigint, code binary, error float, cells array<int>"
)
_TILE_KEY = ("cell", "dimensions", "left_block", "right_block")


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    cell_rows: int = 512,
    probes: int = 8,
    recall: float = 0.97,
    max_sample: int = 262_144,
    block_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each row's id, ``n_links``, ``component_id`` (the smallest id in its component) and a ``kept`` flag.

    Two rows are compared if either probes the other's home cell, and linked if their double-precision cosine
    similarity is at least ``threshold``. A vector probes up to its ``probes`` nearest cells, or more if needed to reach
    the target ``recall`` on the hardest pairs, those exactly at the threshold. Regardless of these two settings, no
    link is missed between vectors that each have a similarity of at least ``threshold`` to some centroid, as is the
    case in a large cluster of near duplicates. With a ``recall`` of 1, a vector probes every cell that could contain a
    match, so the search is exact. There is at most one centroid per ``cell_rows`` distinct vectors, fitted on a sample
    of at most ``max_sample``; for very large tables the cells grow instead. All rows are indexed, and ``block_rows``
    does not affect the result.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links, and vectors of
    different dimensions are never linked. Duplicate rows are linked to each other. The smallest id in each component
    is kept; a null id is kept only if the component has no other id. Other columns are ignored, and empty input yields
    no rows.
    """
    vector = F.col(vector_col)
    is_valid = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    ) & F.exists(vector, lambda x: x != 0)
    digest = F.concat_ws(
        ":", F.hex(F.xxhash64(vector)), F.hex(F.xxhash64(F.size(vector), vector))
    )
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("id"),
        vector.alias("vector"),
        F.when(is_valid, digest).alias("digest"),
    )
    distinct_vectors, (n_distinct,) = materialize_with_aggregates(
        rows.filter(F.isnotnull("digest"))
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        F.count("*"),
    )

    # Cap the cell count at the square root: beyond it, cell assignment would cost more than searching the cells.
    n_cells = max(
        1, min(n_distinct // cell_rows, isqrt(probes * n_distinct), max_sample // 4)
    )
    sample = _sample_unit_vectors(
        distinct_vectors,
        n_distinct,
        min(max_sample, n_cells * _SAMPLE_PER_CELL + _RECALL_SAMPLE_PAIRS),
    )
    train, holdout = np.split(
        sample, [len(sample) - min(_RECALL_SAMPLE_PAIRS, len(sample) // 2)]
    )
    centroids = _deduplicate_centroids(spherical_kmeans(train, n_cells), threshold)
    probes = max(probes, probes_for_recall(holdout, centroids, threshold, recall))
    assign_fn = partial(
        _assign_cells,
        embeddings.sparkSession.sparkContext.broadcast(centroids),
        probes,
        threshold,
    )
    assignments = materialized(
        map_slices(
            distinct_vectors.select("node", "copies", "vector"),
            assign_fn,
            _CELL_ASSIGNMENT_SCHEMA,
        )
    )
    memberships = _search_tiles(
        _build_tiles(assignments, block_rows),
        distinct_vectors.select("node", "vector"),
        threshold,
    )

    link_counts = memberships.groupBy("node").agg(F.sum("links").alias("links"))
    components = assign_component_ids(
        distinct_vectors.drop("vector"), memberships.select("node", "label")
    ).join(link_counts, "node", "left")
    valid_rows = rows.filter(F.isnotnull("digest")).select("id", "digest")
    clustered_rows = salted_join(
        valid_rows,
        components,
        "digest",
        find_hot_keys_from_counts(distinct_vectors, "digest", "copies"),
        spread_by="id",
    ).select(
        "id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    invalid_rows = rows.filter(F.isnull("digest")).select(
        "id", F.lit(0).alias("n_links"), F.col("id").alias("component_id")
    )
    is_kept = F.col("id").eqNullSafe(F.col("component_id"))
    return (
        clustered_rows.unionByName(invalid_rows)
        .withColumn("kept", is_kept)
        .withColumnRenamed("id", id_col)
    )


def spherical_kmeans(
    points: np.ndarray, n_cells: int, tolerance: float = 1e-3
) -> np.ndarray:
    """Fit unit centroids to shuffled unit vectors, stopping when the mean cosine improves by under ``tolerance``."""
    centroids = points[:n_cells].copy()
    score = -np.inf
    while True:
        sums = np.zeros_like(centroids)
        for chunk in _chunk_slices(len(points), len(centroids)):
            np.add.at(sums, (points[chunk] @ centroids.T).argmax(axis=1), points[chunk])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
        prev_score = score
        score = norms.sum() / len(points)
        if score - prev_score < tolerance:
            return centroids


def probes_for_recall(
    points: np.ndarray, centroids: np.ndarray, threshold: float, recall: float
) -> int:
    """Estimate the probe count needed to reach ``recall`` on pairs with a cosine similarity of exactly ``threshold``.

    ``points`` must be unit vectors held out from centroid training. Each gets a synthetic neighbor by rotating it
    towards another point, because a direction in which the data vary crosses more cell boundaries than a random one.
    """
    if recall >= 1 or len(points) < 2:
        return len(centroids)
    targets = np.roll(points, 1, axis=0)
    orthogonal = _l2_normalize(
        targets - points * (targets * points).sum(axis=1, keepdims=True)
    )
    neighbors = threshold * points + max(0.0, 1 - threshold**2) ** 0.5 * orthogonal

    def count_probes(query_scores: np.ndarray, target_scores: np.ndarray) -> np.ndarray:
        return (
            query_scores
            >= np.take_along_axis(
                query_scores, target_scores.argmax(axis=1, keepdims=True), 1
            )
        ).sum(axis=1)

    required_probes = np.empty(len(points), np.int64)
    for chunk in _chunk_slices(len(points), len(centroids)):
        point_scores = points[chunk] @ centroids.T
        neighbor_scores = neighbors[chunk] @ centroids.T
        required_probes[chunk] = np.minimum(
            count_probes(point_scores, neighbor_scores),
            count_probes(neighbor_scores, point_scores),
        )
    return int(np.quantile(required_probes, recall, method="higher"))


def _sample_unit_vectors(
    distinct_vectors: DataFrame, n_distinct: int, sample_size: int
) -> np.ndarray:
    """Sample up to ``sample_size`` vectors and return them as L2-normalized rows in random order."""
    if not n_distinct:
        return np.ones((1, 1), np.float32)
    uniform_hash = F.shiftrightunsigned(F.xxhash64("digest"), 1) / 2.0**63
    candidates = distinct_vectors.filter(
        uniform_hash < (2 * sample_size + 100) / n_distinct
    )
    sample = (
        candidates.orderBy(uniform_hash)
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    dimensions = int(np.median(sample.value_lengths()))
    return np.concatenate(
        [
            _l2_normalize(_to_scaled_matrix(sample[chunk], dimensions))
            for chunk in _chunk_slices(len(sample), dimensions)
        ]
    )


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop each centroid that is within half the threshold angle of an earlier retained centroid.

    Such cells would all probe each other, and tiling a single cell produces far fewer rows.
    """
    merge_threshold = np.sqrt(max(0.0, 1 + threshold) / 2)
    keep_mask = np.ones(len(centroids), bool)
    for chunk in _chunk_slices(len(centroids), len(centroids)):
        for i, is_duplicate in enumerate(
            centroids[chunk] @ centroids[: chunk.stop].T >= merge_threshold, chunk.start
        ):
            keep_mask[i] = not (is_duplicate[:i] & keep_mask[:i]).any()
    return centroids[keep_mask]


def _assign_cells(
    shared: Broadcast, probes: int, threshold: float, batch: pa.RecordBatch
) -> tuple:
    """Quantize each vector and list the cells it probes, home cell first.

    The candidates are the ``probes`` nearest cells plus all cells within twice the threshold angle. The latter contain
    every match that is within the threshold angle of its own centroid. If two linked vectors are in different cells,
    one of them is within half their distance of the boundary between those cells, so cells with a more distant
    boundary are pruned.
    """
    centroids = shared.value
    half_distance = np.sqrt(max(0.0, 2 - 2 * threshold)) / 2
    points = _l2_normalize(_to_scaled_matrix(batch["vector"], centroids.shape[1]))
    probes = min(probes, len(centroids))
    double_angle_cos = 2 * max(0.0, threshold) ** 2 - 1
    cells, counts = [], []
    for chunk in _chunk_slices(len(points), len(centroids)):
        scores = points[chunk] @ centroids.T
        kth_score = np.partition(scores, -probes, axis=1)[:, -probes, None]
        rows, candidates = np.nonzero(
            scores >= np.minimum(kth_score, double_angle_cos - 1e-5)
        )
        home_cells = scores.argmax(axis=1)[rows]
        pair_slices = _chunk_slices(len(rows), centroids.shape[1])
        centroid_distances = np.concatenate(
            [
                np.linalg.norm(
                    centroids[candidates[s]] - centroids[home_cells[s]], axis=1
                )
                for s in pair_slices
            ]
        )
        near_boundary = (
            scores[rows, home_cells] - scores[rows, candidates]
            <= half_distance * centroid_distances + 1e-5
        )
        rows, candidates, home_cells = (
            rows[near_boundary],
            candidates[near_boundary],
            home_cells[near_boundary],
        )
        cells.append(
            candidates[np.lexsort((candidates != home_cells, rows))].astype(np.int32)
        )
        counts.append(np.bincount(rows))
    offsets = np.append(0, np.cumsum(np.concatenate(counts)))
    probed_cells = pa.ListArray.from_arrays(offsets, np.concatenate(cells))
    return batch["node"], batch["copies"], *_quantize(batch["vector"]), probed_cells


def _quantize(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's int8 code and quantization error (the distance between the two after L2 normalization)."""
    lengths = vectors.value_lengths().to_numpy()
    codes = np.empty(len(vectors), object)
    errors = np.empty(len(vectors), np.float32)
    for dimensions in np.unique(lengths):
        rows = np.flatnonzero(lengths == dimensions)
        exact = _to_scaled_matrix(vectors.take(rows), dimensions)
        quantized = np.rint(exact * 127 / np.abs(exact).max(axis=1, keepdims=True))
        codes[rows] = np.array(
            [code.tobytes() for code in quantized.astype(np.int8)], object
        )
        errors[rows] = (
            np.linalg.norm(_l2_normalize(exact) - _l2_normalize(quantized), axis=1)
            + _ROUNDING_TOLERANCE
        )
    return codes, errors


def _build_tiles(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each cell into blocks and replicate each row to the tiles that include its block.

    Blocks of residents (vectors in their home cell) are numbered before blocks of visitors (vectors that only probe
    the cell). A tile pairs a resident block with itself or a later block.
    """
    members = assignments.select(
        "*",
        F.length("code").alias("dimensions"),
        F.posexplode("cells").alias("rank", "cell"),
    )
    is_resident = F.col("rank") == 0
    block_counts = members.groupBy("cell", "dimensions").agg(
        F.ceil(F.count_if(is_resident) / block_rows).alias("resident_blocks"),
        F.ceil(F.count_if(~is_resident) / block_rows).alias("visitor_blocks"),
    )
    node_hash = F.xxhash64("node")
    resident_blocks = F.col("resident_blocks")
    visitor_blocks = F.col("visitor_blocks")
    block = F.when(is_resident, F.pmod(node_hash, resident_blocks)).otherwise(
        resident_blocks + F.pmod(node_hash, visitor_blocks)
    )
    bucketed = members.join(
        materialized(block_counts.filter(resident_blocks > 0)), ["cell", "dimensions"]
    ).withColumn("block", block)
    n_partner_blocks = resident_blocks + F.when(is_resident, visitor_blocks).otherwise(
        0
    )
    return bucketed.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1))
    ).select(
        *assignments.columns,
        "cell",
        "dimensions",
        "block",
        F.least("block", "partner").alias("left_block"),
        F.greatest("block", "partner").alias("right_block"),
    )


def _search_tiles(tiles: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the component memberships found in each tile, with each node's per-tile ``links`` count."""
    schema = f"{tiles.schema.toDDL()}, label bigint, links bigint"
    screened, (n_ambiguous,) = materialize_with_aggregates(
        map_groups(
            tiles.groupBy(*_TILE_KEY),
            partial(_screen_tile, threshold),
            f"{schema}, doubtful boolean",
        ),
        F.count_if("doubtful"),
    )
    memberships = screened.drop("doubtful")
    if n_ambiguous:
        # Materialize so Spark has accurate size statistics and can broadcast a small result instead of shuffling
        # the vectors.
        ambiguous = materialized(
            screened.filter("doubtful").select(*tiles.columns)
        ).join(vectors, "node")
        verified = map_groups(
            ambiguous.groupBy(*_TILE_KEY), partial(_verify_tile, threshold), schema
        )
        memberships = memberships.union(materialized(verified))
    return memberships.filter("links > 0").select("node", "label", "links")


class _QuantizedTile:
    """A tile's quantized vectors. Their dot products are exact integers, so screening and verification always agree."""

    def __init__(self, tile: pa.Table, threshold: float):
        self.codes = (
            np.frombuffer(b"".join(tile["code"].to_numpy()), np.int8)
            .reshape(len(tile), -1)
            .astype(float)
        )
        self.norms = np.linalg.norm(self.codes, axis=1)
        self.errors = tile["error"].to_numpy().astype(float)
        self.threshold = threshold

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the pairs that are definitely linked and of those that need a full-precision check."""
        margins = self.codes[left] @ self.codes[right].T
        margins /= np.outer(self.norms[left], self.norms[right])
        margins -= self.threshold
        error_bound = self.errors[left, None] + self.errors[right]
        return margins >= error_bound, np.abs(margins) < error_bound


def _screen_tile(threshold: float, tile: pa.Table) -> pa.Table:
    quantized = _QuantizedTile(tile, threshold)
    needs_verification = np.zeros(len(tile), bool)

    def screen_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        linked, ambiguous = quantized.compare(left, right)
        needs_verification[left] |= ambiguous.any(axis=1)
        needs_verification[right] |= ambiguous.any(axis=0)
        return linked

    labeled = _add_labels_and_degrees(tile, screen_pairs).append_column(
        "doubtful", [needs_verification]
    )
    return labeled.filter(needs_verification | (labeled["links"].to_numpy() > 0))


def _verify_tile(threshold: float, tile: pa.Table) -> pa.Table:
    quantized = _QuantizedTile(tile, threshold)
    vectors = _to_scaled_matrix(
        tile["vector"].combine_chunks(), tile["dimensions"][0].as_py()
    )
    norms = np.linalg.norm(vectors, axis=1)

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        _, ambiguous = quantized.compare(left, right)
        return ambiguous & (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )

    return _add_labels_and_degrees(tile.drop_columns("vector"), verify_pairs)


def _add_labels_and_degrees(
    tile: pa.Table, adjacency_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> pa.Table:
    """Append each row's component ``label`` and ``links`` count.

    ``adjacency_fn`` takes two arrays of row indices and returns the boolean adjacency matrix between them.
    """
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    cell = tile["cell"][0].as_py()
    probed_cells = tile["cells"].combine_chunks()
    probed_cells = _pad_lists(
        probed_cells, probed_cells.value_lengths().to_numpy().max(), -1
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("left_block", "right_block")
    )

    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for chunk in _chunk_slices(len(left), len(right)):
        left_chunk = left[chunk]
        adjacency = adjacency_fn(left_chunk, right)
        rows = adjacency.any(axis=1)
        columns = adjacency.any(axis=0)
        src = left_chunk[rows]
        dst = right[columns]
        adjacency = adjacency[rows][:, columns]
        if not len(src):
            continue
        # Count each pair once: in one direction within a block, and in the lower-numbered cell if both vectors probe
        # each other's home cell.
        if blocks[src[0]] == blocks[dst[0]]:
            adjacency &= src[:, None] < dst
        home_cells, home_indices = np.unique(probed_cells[dst, 0], return_inverse=True)
        adjacency &= ~(
            _probe_mask(probed_cells[src], home_cells) & (home_cells < cell)
        )[:, home_indices]
        degrees[src] += adjacency @ copies[dst]
        degrees[dst] += (adjacency * copies[src, None]).sum(axis=0)
        # Union one edge per row and column first. This merges dense clusters and leaves few cross-component edges.
        rows = adjacency.any(axis=1)
        columns = adjacency.any(axis=0)
        roots = union_edges(roots, src[rows], dst[adjacency.argmax(axis=1)[rows]])
        roots = union_edges(roots, src[adjacency.argmax(axis=0)[columns]], dst[columns])
        rows, columns = np.nonzero(adjacency & (roots[src, None] != roots[dst]))
        roots = union_edges(roots, src[rows], dst[columns])
    members, member_labels = memberships_from_roots(nodes, roots)
    order, labels = np.argsort(nodes), nodes.copy()
    labels[order[np.searchsorted(nodes, members, sorter=order)]] = member_labels
    return tile.append_column("label", [labels]).append_column("links", [degrees])


def _probe_mask(probed_cells: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return a mask where ``[i, j]`` is true if ``probed_cells[i]`` contains ``cells[j]``. ``cells`` must be sorted."""
    positions = np.searchsorted(cells, probed_cells)
    rows, columns = np.nonzero(cells.take(positions, mode="clip") == probed_cells)
    mask = np.zeros((len(probed_cells), len(cells)), bool)
    mask[rows, positions[rows, columns]] = True
    return mask


def _chunk_slices(n_rows: int, n_columns: int) -> list[slice]:
    step = max(1, _MAX_PRODUCTS_PER_CHUNK // max(1, n_columns))
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def _pad_lists(lists: pa.ListArray, width: int, fill_value: float) -> np.ndarray:
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    indices = (np.cumsum(lengths) - lengths)[:, None] + np.arange(width)
    return np.where(
        np.arange(width) < lengths[:, None],
        values.take(indices, mode="clip"),
        fill_value,
    )


def _to_scaled_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row exactly by a power of two so products cannot overflow."""
    matrix = _pad_lists(vectors, dimensions, 0).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)
