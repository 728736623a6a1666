from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from appvitals.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from appvitals.llm.queries import document_languages, read_table
from tests.comparing import collect_sorted
from tests.llm.corpus import make_documents_df, random_text, read_table_rows


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_language_model(
        read_table(spark, sample_dir, "documents").filter("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def unseen(sample_dir):
    return [
        row[1:]
        for row in read_table_rows(sample_dir, "documents", "doc_id", "text", "lang")
        if row[0] % 2
    ]


def test_identifies_held_out_documents_regardless_of_their_labels(
    spark, sample_dir, tmp_path
):
    true_labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 4 == 2
    ]
    mislabelled_lang = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    docs_df = read_table(spark, sample_dir, "documents").withColumn(
        "lang", mislabelled_lang
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_languages(spark, str(tmp_path)).filter("held_out").collect()
    assert sorted(row.doc_id for row in rows) == sorted(held_out_ids)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id] and not row.rejected
                for row in rows
            ]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_single_word_scores_are_calibrated(model, unseen):
    words = [
        (word, lang)
        for text, lang in unseen
        for word in text.split()[-3:]
        if word.isalpha()
    ]
    predictions = [(*model.predict(word), lang) for word, lang in words]
    scores, is_correct = np.array(
        [(score, predicted_lang == lang) for predicted_lang, score, lang in predictions]
    ).T
    assert abs(scores.mean() - is_correct.mean()) < 0.1
    assert is_correct[scores >= 0.6].mean() > 0.93 > is_correct[scores < 0.6].mean()


def test_long_text_is_not_truncated(model, unseen):
    german, french = (
        " ".join(text for text, lang in unseen if lang == target_lang)
        for target_lang in ("de", "fr")
    )
    assert model.predict(german[:20_000] + " " + french * 3)[0] == "fr"


def test_rejects_edge_case_texts_and_unknown_scripts(spark, model, unseen):
    text, lang = max(unseen, key=lambda row: len(row[0]))
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 😀 ²"),
        (4, random_text(1, 200, "абвгдежзик")),
        (None, text),
        (None, text),
    ]
    docs_df = make_documents_df(spark, rows)
    actual = collect_sorted(identify_language(docs_df, model), "doc_id", "language.*")
    assert [row[1:] for row in actual[2:5]] == [("und", 0.0, True)] * 3
    assert actual[0] == actual[1] and (actual[0][1], actual[0][3], actual[5][3]) == (
        lang,
        False,
        True,
    )
    filtered_df = drop_unidentified(
        docs_df.withColumn("language", F.lit("mine")), model
    )
    assert filtered_df.columns == [*docs_df.columns, "language"]
    assert collect_sorted(filtered_df, "text", "language") == [(text, "mine")] * 2


def test_model_is_invariant_to_row_order_and_duplicates(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    duplicated_df = docs_df.unionByName(
        docs_df.filter("doc_id = 1").withColumn(
            "doc_id", F.expr("explode(sequence(1, 500))")
        )
    )
    baseline_model, duplicated_model = (
        fit_language_model(df, max_examples=200, steps=50)
        for df in (docs_df, duplicated_df.repartition(5))
    )
    assert np.array_equal(baseline_model.votes, duplicated_model.votes)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0.0)),
        ([("word", None), (None, "en"), ("12", "de")], ("und", 0.0)),
        ([("word", "en")], ("en", 1.0)),
    ],
)
def test_insufficient_training_data(spark, rows, expected):
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.predict("some text") == expected
    assert identify_language(make_documents_df(spark, []), model).count() == 0
