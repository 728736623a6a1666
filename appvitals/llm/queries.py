"""Entry points that run each operator on a directory of tables: ``query(spark, data_dir)``.

The results are audit reports: long texts and lists in an operator's output are summarised as counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.llm.columns import text_or_empty
from appvitals.llm.credentials import DETECTORS, find_credentials
from appvitals.llm.decontamination import find_contamination
from appvitals.llm.embedding_dedup import cluster_embeddings
from appvitals.llm.language import fit_language_model, identify_language
from appvitals.llm.line_dedup import dedup_lines
from appvitals.llm.main_text import extract_main_text
from appvitals.llm.packing import build_packing_plan
from appvitals.llm.simhash import cluster_by_simhash
from appvitals.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    match_listed_rules,
    mine_block_rules,
)
from appvitals.queries.dataset import Dataset

# Curated URL rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(Dataset(spark, data_dir).location(name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = F.crc32(text_or_empty("doc_id")) % 4 == 2
    predictions = identify_language(docs, fit_language_model(docs.filter(~is_holdout)))
    return predictions.select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.rejected",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using pages that match the curated rules as labels for the rest."""
    pages = read_table(spark, data_dir, "pages")
    curated_rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    return classify_urls(
        pages, curated_rules, mine_block_rules(match_listed_rules(pages, curated_rules))
    )


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of its deduplicated text."""
    docs = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs.select(
        "doc_id",
        "line_counts.*",
        F.sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, plus all findings as ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents")
    precedence = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), F.col("kind")
    )
    findings_by_doc = (
        find_credentials(docs)
        .groupBy(F.col("doc_id").alias("holder"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", precedence, "kind", "end", "strong"))
            ).alias("findings")
        )
    )
    findings = F.coalesce("findings", F.array())

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(findings, lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return (
        docs.select("doc_id")
        .join(findings_by_doc, F.col("doc_id").eqNullSafe(F.col("holder")), "left")
        .select(
            "doc_id",
            *(
                count_findings(detector.kind)
                for detector in DETECTORS
                if detector.strong
            ),
            F.sha2(
                format_spans(F.filter(findings, lambda finding: finding["strong"])), 256
            ).alias("base_sha256"),
            format_spans(findings).alias("spans"),
        )
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a count and digest of matched items, and contamination flag."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document chunk when packed into 2,048-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its cluster, and whether it is the representative."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))
