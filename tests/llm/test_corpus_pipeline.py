import shutil

from pyspark.sql import functions as F

import corpus_pipeline
from appvitals.llm.queries import read_table
from appvitals.workspace import materialized
from tests.llm.corpus import read_table_rows, add_conflicting_columns


def test_each_stage_removes_its_injected_content(spark, sample_dir):
    # The injected documents are synthetic, built by reordering the sample's English words.
    english_texts = [
        text
        for text, lang in read_table_rows(sample_dir, "documents", "text", "lang")
        if lang == "en"
    ]
    words = [word for word in " ".join(english_texts).split()[::-3] if word.isalpha()]
    text_a, text_b, text_c, shared_line = (
        " ".join(words[start : start + 2000]) for start in range(0, 8000, 2000)
    )
    benchmark_text = max(
        text for (text,) in read_table_rows(sample_dir, "benchmark", "text")
    )
    injected_docs = {
        -1: None,
        -2: "1234 5678",
        -3: f"{text_c[:900]}\n{shared_line[:400]}",
        -4: f"{text_c[900:1800]}\n{shared_line[:400]}",
        -5: f"{text_c[1800:2700]}\n{shared_line[:400]}",
        -6: f"{text_a} the",
        -7: text_a,
        -8: f"{text_b[:1200]} {benchmark_text}",
    }
    rows = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in [*injected_docs.items(), (-7, text_a)]
    ]
    sample_df = read_table(spark, sample_dir, "documents")
    docs_df = add_conflicting_columns(
        sample_df.union(spark.createDataFrame(rows, sample_df.schema))
    ).withColumn("language", F.lit(1))

    remaining_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialized(stage(spark, docs_df, sample_dir))
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.count() > 0.85 * docs_df.count()
        )
        remaining_by_stage.append(
            sorted(result_df.filter("doc_id < 0").collect(), reverse=True)
        )
        docs_df = result_df
    assert [
        [row.doc_id for row in stage_rows] for stage_rows in remaining_by_stage
    ] == [
        [-3, -4, -5, -6, -7, -7, -8],
        [-3, -4, -5, -6, -7, -7, -8],
        [-3, -4, -5, -7, -8],
        [-3, -4, -5, -7],
    ]
    assert [(row.text, row.n_chars) for row in remaining_by_stage[1][:2]] == [
        (injected_docs[-3], 1301),
        (text_c[900:1800], 900),
    ]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
    assert sorted(pieces_df.filter("piece = 0").select("doc_id").collect()) == sorted(
        docs_df.select("doc_id").collect()
    )


def test_empty_corpus(spark, sample_dir, tmp_path):
    read_table(spark, sample_dir, "documents").filter("false").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    shutil.copy(f"{sample_dir}/benchmark.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
