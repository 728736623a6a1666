import os
import struct
from collections import defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from appvitals.llm.bin_evolution import Island
from appvitals.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    build_packing_plan,
)
from appvitals.llm.queries import packed_documents
from appvitals.llm.tokens import DEFAULT_VOCABULARY, TextEncoder
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    read_table_rows,
    add_conflicting_columns,
)

EDGE_CASE_WORDS = [
    "It's",
    "'LL",
    "ΟΔΟΣ",
    "İ",
    "e\u0301",
    "\u0301",
    "<|endoftext|>",
    "12.5",
    "😀",
    "word",
    "Word.",
    "Éßà!",
]
SEPARATORS = [" ", "  ", "\n", "\x0b", "\u00a0", "\x1c", "\x00", ",", "'", "=\u0338"]


def read_tokenizer_file(name: str = DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def validate_and_count_sequences(chunks, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    encoder = TextEncoder(read_tokenizer_file(name))

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(
                st.sampled_from(EDGE_CASE_WORDS + SEPARATORS) | st.text(max_size=3)
            ).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            encoder.encode(pa.array(["skipped", *texts]).slice(1)).to_pylist()
            == expected
        )

    assert_token_ids_match()


def test_sample_chunks_match_reference_and_packing_is_near_optimal(spark, sample_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk_tokens = token_ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk_tokens),
                    crc32(struct.pack(f"<{len(chunk_tokens)}I", *chunk_tokens)),
                )
            )
    chunks = packed_documents(spark, sample_dir).collect()
    assert sorted(tuple(chunk)[:5] for chunk in chunks) == sorted(expected)
    assert (
        validate_and_count_sequences(chunks, 2048)
        <= sum(chunk.length for chunk in chunks) // 2048 + 2
    )


def test_evolution_improves_on_initial_population():
    rng = np.random.default_rng(0)
    island = Island(np.sort(rng.integers(250, 500, size=120))[::-1], 1000, rng)
    initial_population = island.founders(3)
    best, *_ = island.evolve(initial_population, size=6, births=1500)
    assert np.bincount(best, island.lengths).max() <= 1000
    assert island.cost(best) < min(map(island.cost, initial_population))
    assert best.max() < initial_population[0].max()


def test_packs_multiple_batches_with_skewed_chunk_lengths(spark):
    lengths = [
        *np.random.default_rng(1).integers(1, 101, size=1000).tolist(),
        *[30] * 500,
    ]
    chunks_df = add_conflicting_columns(
        spark.createDataFrame([(length,) for length in lengths], "length bigint")
    )
    packed_df = pack_chunks(
        chunks_df, 100, EvolutionConfig(lot_pieces=300, islands=3, epochs=3)
    )
    assert packed_df.columns == [*chunks_df.columns, "sequence_id", "offset"]
    rows = packed_df.collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert validate_and_count_sequences(rows, 100) <= 1.04 * sum(lengths) / 100


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, random_text(1, 9000)),
        (None, "b c"),
        (None, "b c"),
    ]
    packed_df = pack_chunks(
        chunk_documents(make_documents_df(spark, rows), capacity=64), 64
    )
    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    restored = defaultdict(list)
    for chunk in packed_df.orderBy("piece").collect():
        restored[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
    assert restored == expected
    boundary_chunks = collect_sorted(
        packed_df.filter("doc_id IN (3, 4)"), "doc_id", "start", "length"
    )
    assert boundary_chunks == [(3, 0, 64), (4, 0, 64), (4, 64, 1)]


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="no length between"):
        pack_chunks(spark.createDataFrame([(length,)], "length bigint"), 100)


def test_handles_empty_input(spark):
    assert build_packing_plan(make_documents_df(spark, [])).count() == 0
