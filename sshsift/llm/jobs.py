"""Predefined jobs that each run an operator over a full table in a Parquet data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    struct,
    when,
)

from sshsift.llm.decontamination import split_questions_and_answers, find_leaks
from sshsift.llm.divergence import audit_sources
from sshsift.llm.fingerprints import with_fingerprint
from sshsift.llm.fitting import in_fold
from sshsift.llm.language_id import identify_languages, train_language_filters
from sshsift.llm.line_dedup import drop_repeated_lines
from sshsift.llm.main_text import extract_main_text, train_extractor
from sshsift.llm.mixing import plan_mix
from sshsift.llm.neighbours import search_all_lengths
from sshsift.llm.prefix_trie import build_prefix_trie
from sshsift.llm.quality import grade_documents, train_quality_model
from sshsift.llm.simhash import near_duplicate_groups
from sshsift.llm.token_counts import UnigramTokenizer, count_tokens
from sshsift.llm.toxicity import score_toxicity, train_toxicity_model
from sshsift.sources.filesystem import read_exact_paths
from sshsift.sources.tables import repartition_if_underpartitioned, table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)
DEFAULT_TOKENIZER = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, which is expected to have at least the columns listed in CORPUS_SCHEMAS."""
    return read_exact_paths(spark, table_path(data_dir, name))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: UnigramTokenizer | None = None
) -> DataFrame:
    """Count the tokens in each document. The default tokenizer is loaded from $TOKENIZER_DIR."""
    if tokenizer is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a tokenizer, or a $TOKENIZER_DIR with {DEFAULT_TOKENIZER}"
            )
        path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        tokenizer = UnigramTokenizer.from_file(path, scores_are_ranks=True)
    docs = repartition_if_underpartitioned(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    return count_tokens(docs, tokenizer).select("doc_id", "n_tokens")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are `held_out` of training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    filters = train_language_filters(docs.filter(~col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop boilerplate lines and return each document's line counts and cleaned-text digest."""
    cleaned = drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose ID is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_all_lengths(embeddings, embeddings.filter(col("vec_id") % 100 == 0))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding navigation, ads and comments."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix using SOURCE_WEIGHTS."""
    return plan_mix(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade: 0 (low quality), 1 (good but toxic) or 2 (clean).

    `keep` flags grade 1 or higher. A fifth of the documents are `held_out` of training.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    labels = read_corpus_table(spark, data_dir, "labels").withColumn("grade", grade)
    graded = grade_documents(
        docs, train_quality_model(docs, labels.filter(~held_out), top_grade=2)
    )
    return graded.select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        "keep",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and best-matching item.

    Items are ranked by question overlap, then by the other metrics. Ties go to the highest item ID.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    items = split_questions_and_answers(read_corpus_table(spark, data_dir, "benchmark"))
    metric_cols = ["question_overlap", "answer_overlap", "longest_quote", "bm25_share"]
    leaks_by_doc = (
        find_leaks(docs, items)
        .groupBy("doc_id")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.max(struct(*metric_cols, "item_id")).alias("worst"),
        )
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id", isnotnull("worst").alias("contaminated"), "n_items", "worst.*"
        )
        .fillna(0, ["n_items", *metric_cols])
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A third are `held_out` of training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a similarity digest of each document, for matching it to later versions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_fingerprint(docs).select("doc_id", "fingerprint")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's divergence from same-language sources and its overrepresented words."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix and how much text prefix sharing would save."""
    return build_prefix_trie(
        read_corpus_table(spark, data_dir, "conversations")
    ).report()
