import pytest

from appvitals.llm.definitions import SHARED_LINE_REPORT_SQL
from appvitals.llm.line_dedup import dedup_lines, build_keep_bitmaps
from appvitals.llm.queries import shared_line_report
from tests.comparing import assert_same_rows, collect_sorted, run_sql
from tests.llm.corpus import make_documents_df, get_executed_plan

SHARED_LINES, PAIRED, SHORT = (
    "exactly twenty é 😀 ch",
    "a line that only two documents hold",
    "nineteen characters",
)
SHARED_LINES = SHARED_LINES[:20]


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        shared_line_report(spark, sample_dir),
        run_sql(sample_dir, SHARED_LINE_REPORT_SQL),
    )


def test_threshold_boundaries_and_edge_case_rows(spark):
    upper_accent_line = SHARED_LINES.replace("é", "É")
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{SHARED_LINES}\n{PAIRED}\n{PAIRED}\n{SHORT}\n"),
            (
                2,
                f" \t{SHARED_LINES.replace('exactly', 'EXACTLY')}\r\n{SHORT} \n{upper_accent_line}",
            ),
            (3, f"{SHARED_LINES}\n{PAIRED}\n{SHORT}\n{SHARED_LINES}"),
            (None, SHARED_LINES),
            (0, SHARED_LINES),
            (0, SHARED_LINES),
            (0, f"own\n{SHARED_LINES}"),
            (4, None),
            (5, ""),
        ],
    )
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "line_counts"]
    assert collect_sorted(
        result_df.where("key = 'mine'"), "doc_id", "text", "line_counts.*"
    ) == [
        (None, "", 1, 1),
        (0, "", 1, 1),
        (0, "", 1, 1),
        (0, "own", 2, 1),
        (1, f"{PAIRED}\n{PAIRED}\n{SHORT}\n", 5, 1),
        (2, f"{SHORT} \n{upper_accent_line}", 3, 1),
        (3, f"{SHARED_LINES}\n{PAIRED}\n{SHORT}\n{SHARED_LINES}", 4, 0),
        (4, None, 1, 0),
        (5, "", 1, 0),
    ]


@pytest.mark.parametrize("lanes", [1, 4, 256])
def test_line_shared_by_all_documents_is_kept_only_in_last(spark, lanes):
    docs_df = make_documents_df(
        spark, [(n, f"{n}\n{SHARED_LINES}") for n in range(300)]
    )
    expected = [*((n, str(n)) for n in range(299)), (299, f"299\n{SHARED_LINES}")]
    assert (
        collect_sorted(dedup_lines(docs_df, lanes=lanes), "doc_id", "text") == expected
    )


def test_sparse_bitmap_of_long_document_stores_only_words_with_dropped_lines(spark):
    lines = [
        SHARED_LINES if n in (0, 63, 64, 99_999) else str(n) for n in range(100_000)
    ]
    docs_df = make_documents_df(
        spark, [(1, "\n".join(lines)), (2, SHARED_LINES), (3, SHARED_LINES)]
    )
    bitmap = build_keep_bitmaps(docs_df).where("key.id = 1").first()
    assert (bitmap.keep, bitmap.n_dropped) == (
        {0: 2**63 - 2, 1: ~1, 1562: ~(1 << 31)},
        4,
    )
    assert dedup_lines(docs_df).where("doc_id = 1").first().text == "\n".join(
        line for line in lines if line != SHARED_LINES
    )


def test_plan_range_partitions_by_hash_and_has_no_python_udfs(spark, sample_dir):
    plan = get_executed_plan(shared_line_report(spark, sample_dir))
    assert "rangepartitioning(hash" in plan and "hashpartitioning(hash" not in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).count() == 0
