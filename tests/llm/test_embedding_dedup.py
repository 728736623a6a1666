import numpy as np
import pytest

from appvitals.llm.embedding_dedup import cluster_embeddings
from appvitals.llm.queries import near_duplicate_embeddings
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    reference_components,
    read_table_rows,
    add_conflicting_columns,
)


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), components[n], components[n] == n)
        for n in range(len(unit_vectors))
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert collect_sorted(
        near_duplicate_embeddings(spark, sample_dir)
    ) == brute_force_dedup(vectors)


@pytest.mark.parametrize("block_rows", [60, 4096])
def test_edges_across_cells_and_tiles_are_counted_once(spark, block_rows):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(500, 8))
    near_duplicates = random_vectors[0] + rng.normal(size=(250, 8)) / 9
    vectors = np.concatenate(
        [random_vectors, near_duplicates, random_vectors[[1] * 80], random_vectors[:40]]
    )
    result_df = cluster_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        cell_rows=100,
        block_rows=block_rows,
    )
    assert collect_sorted(result_df) == brute_force_dedup(vectors)


def test_recall_just_above_threshold_with_many_cells(spark):
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(3000, 64, 2)))[0]
    vectors = np.concatenate([bases[:, :, 0], bases @ [0.901, np.sqrt(1 - 0.901**2)]])
    actual = collect_sorted(
        cluster_embeddings(
            make_embeddings_df(spark, enumerate(vectors.tolist())),
            cell_rows=30,
            max_sample=800,
        )
    )
    assert all(
        component in (vec_id, vec_id - 3000) and degree <= 1
        for vec_id, degree, component, _ in actual
    )
    assert np.mean([degree for _, degree, _, _ in actual]) >= 0.95


def test_probes_more_cells_to_meet_target_recall(spark):
    bases = np.linalg.qr(np.random.default_rng(3).normal(size=(1500, 24, 2)))[0]
    vectors = np.concatenate([bases[:, :, 0], bases @ [0.901, np.sqrt(1 - 0.901**2)]])
    # Zero-pad so that, as with real embeddings, the intrinsic dimension is lower than the vector dimension.
    vectors = np.pad(vectors, [(0, 0), (0, 40)])
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    expected = brute_force_dedup(vectors)

    def run_clustering(target_recall: float) -> list[tuple]:
        return collect_sorted(
            cluster_embeddings(
                embeddings_df, cell_rows=100, probes=1, recall=target_recall
            )
        )

    def measure_recall(rows: list[tuple]) -> float:
        return sum(row[1] for row in rows) / sum(row[1] for row in expected)

    assert measure_recall(run_clustering(0.0)) < 0.7
    assert measure_recall(run_clustering(0.97)) >= 0.95
    assert run_clustering(1.0) == expected


@pytest.mark.parametrize(("rows", "cosine"), [(20_000, 0.98), (400, 0.98), (400, 0.85)])
def test_near_duplicates_spanning_more_centroids_than_probes_keep_all_edges(
    spark, rows, cosine
):
    vectors = np.random.default_rng(4).normal(size=(rows, 64))
    vectors[:400] = 1 + vectors[:400] * np.sqrt(1 / cosine - 1)
    result_df = cluster_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        cell_rows=10,
        probes=1,
        recall=0.0,
    )
    assert collect_sorted(result_df.filter("vec_id < 400")) == brute_force_dedup(
        vectors[:400]
    )


@pytest.mark.parametrize("block_rows", [50, 4096])
def test_pairs_within_quantization_error_of_threshold_are_rescored_in_double_precision(
    spark, block_rows
):
    bases = np.linalg.qr(np.random.default_rng(2).normal(size=(100, 48, 2)))[0]
    cosines = 0.9 + np.tile([1e-12, -1e-12], 50)[:, None]
    neighbors = bases[:, :, 0] * cosines + bases[:, :, 1] * np.sqrt(1 - cosines**2)
    vectors = np.concatenate([bases[:, :, 0], neighbors, 3 * neighbors[:10]])
    expected = brute_force_dedup(vectors)
    assert [degree for _, degree, _, _ in expected[10:100]] == [1, 0] * 45
    assert (
        collect_sorted(
            cluster_embeddings(
                make_embeddings_df(spark, enumerate(vectors.tolist())),
                block_rows=block_rows,
            )
        )
        == expected
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(23, [-1.0, -1.0]), (23, [-1.0, -1.0]), (None, [2.0, 2.1])]
    assert collect_sorted(cluster_embeddings(make_embeddings_df(spark, rows))) == [
        (None, 2, 20, False),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *[
            (20, 2, 20, True),
            (21, 2, 20, False),
            (22, 0, 22, True),
            (23, 1, 23, True),
            (23, 1, 23, True),
        ],
    ]


def test_empty_input(spark):
    assert cluster_embeddings(make_embeddings_df(spark, [])).count() == 0
