"""A five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve their
input columns. See each stage's operator for how it handles nulls, duplicates and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.llm.columns import unique_column_name
from appvitals.llm.decontamination import drop_contaminated
from appvitals.llm.language import drop_unidentified, fit_language_model
from appvitals.llm.line_dedup import dedup_lines
from appvitals.llm.packing import build_packing_plan
from appvitals.llm.queries import read_table
from appvitals.llm.simhash import drop_near_duplicates
from appvitals.workspace import materialize_step, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents, and drop documents it cannot confidently identify."""
    return drop_unidentified(docs, fit_language_model(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines duplicated across many documents. Keep every document, updating ``n_chars`` if its text changed."""
    counts_col = unique_column_name(docs, "line_counts")
    deduped = dedup_lines(docs, counts_col=counts_col)
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.col(counts_col)["n_dropped"] > 0, F.length("text")
        ).otherwise(F.col("n_chars"))
        deduped = deduped.withColumn("n_chars", n_chars)
    return deduped.drop(counts_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2,048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_overlap),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet in the shared checkpoint folder.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize_step(stage, spark, docs, sf_dir)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
