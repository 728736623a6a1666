import random
import re
from itertools import combinations

import pytest
import xxhash

from appvitals.llm.components import assign_component_ids
from appvitals.llm.queries import near_duplicate_documents
from appvitals.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    compute_fingerprint,
    link_fingerprints,
    cluster_by_simhash,
)
from appvitals.session import session_settings
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    get_executed_plan,
    random_text,
    reference_components,
    read_table_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return sum(
        1 << 63 - bit
        for bit, column in enumerate(zip(*hashes))
        if 2 * column.count("1") > len(hashes)
    )


def reference_clusters(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 3
    ]
    return reference_components(fingerprints, edges)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "two  Words",
        "a b c d",
        "É\u00a0é \x1c 😀\x0bX\x85y",
        random_text(1, 70_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint(text.encode(), 3) == reference_fingerprint(text)


@pytest.mark.parametrize(
    "agreed", [0, covering_masks(3)[0], covering_masks(3, covering_masks(3)[9])[4]]
)
def test_any_three_free_bits_are_excluded_by_some_mask(agreed):
    masks = covering_masks(3, agreed)
    free_bits = [1 << bit for bit in range(64) if not agreed >> bit & 1]
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations(free_bits, 3)
    )
    assert all(mask & agreed == agreed != mask for mask in masks)


def test_sample_clusters_match_brute_force(spark, sample_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_id)
        for doc_id, cluster_id in sorted(reference_clusters(fingerprints).items())
    ]
    assert collect_sorted(near_duplicate_documents(spark, sample_dir)) == expected


@pytest.mark.parametrize("bucket_rows", [8, 1024])
def test_oversized_buckets_preserve_connected_components(spark, bucket_rows):
    rng = random.Random(3)
    free_bits = [1 << bit for bit in range(63) if not covering_masks(3)[2] >> bit & 1][
        :20
    ]
    fingerprints = {
        value: value
        for value in (
            sum(bit for bit in free_bits if rng.random() < 0.5) for _ in range(500)
        )
    }
    nodes_df = spark.createDataFrame(
        list(fingerprints.items()), "node bigint, first_id bigint"
    )
    components_df = assign_component_ids(
        nodes_df, link_fingerprints(nodes_df.select("node"), 3, bucket_rows)
    )
    expected = reference_clusters(fingerprints)
    assert 1 < len(set(expected.values())) < 450
    assert dict(collect_sorted(components_df, "node", "component_id")) == expected


def test_handles_null_blank_and_duplicate_rows(spark):
    text = random_text(1, 400)
    other_text = random_text(2, 400)
    rows = [
        (9, None),
        (4, ""),
        (6, " \n"),
        (7, text),
        (7, text),
        (8, text.upper()),
        (None, text),
        (None, other_text),
    ]
    docs_df = make_documents_df(spark, rows)
    expected_clusters = [
        (None, None),
        (None, 7),
        (4, 4),
        (6, 4),
        (7, 7),
        (7, 7),
        (8, 7),
        (9, 4),
    ]
    assert (
        collect_sorted(cluster_by_simhash(docs_df), "doc_id", "component_id")
        == expected_clusters
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text", "key") == [
        (None, other_text, "mine"),
        (4, "", "mine"),
        (7, text, "mine"),
    ]


def test_deduplication_shuffles_text_once(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            drop_near_duplicates(make_documents_df(spark, [(1, "a"), (2, "a")]))
        )
    assert len(re.findall(r"Exchange hashpartitioning\((?:cast\()?key", plan)) == 2


def test_handles_empty_input(spark):
    assert cluster_by_simhash(make_documents_df(spark, [])).count() == 0
