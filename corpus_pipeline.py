"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight sources.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

TABLES contains `documents.parquet` and `benchmark.parquet`. Each stage reads the materialized
output of the previous one, so losing an executor only recomputes part of one stage.

The pipeline does not filter on quality or toxicity, so low-quality or toxic text in a known
language reaches the mix. Apply `sshsift.llm.quality` and `sshsift.llm.toxicity` first if needed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from sshsift.llm.decontamination import split_questions_and_answers, drop_contaminated
from sshsift.llm.jobs import SOURCE_WEIGHTS, read_corpus_table
from sshsift.llm.language_id import identify_languages, train_language_filters
from sshsift.llm.line_dedup import drop_repeated_lines
from sshsift.llm.mixing import plan_mix
from sshsift.llm.simhash import drop_near_duplicates
from sshsift.session import get_session
from sshsift.sources.filesystem import to_absolute_path
from sshsift.sources.scratch import materialize, scratch_scope

# The exact output columns of every stage except the last.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Minimum fraction of a text's n-grams that must be typical of a single known language.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose detected language is one of those in the `lang` column.

    Texts that are null, empty or have no letters are dropped. A document's own `lang` may be null
    or wrong, and duplicate rows get the same result. If no document has a language label, all rows
    are kept. Returns only DOCUMENT_COLUMNS. Empty input produces empty output.
    """
    filters = train_language_filters(docs)
    if filters.languages:
        docs = identify_languages(docs, filters).filter(
            col("score") >= MIN_LANGUAGE_SCORE
        )
    return docs.select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines from each text and recompute `n_chars`. No rows are dropped.

    Null and empty texts are unchanged, and rows with the same id count as one document. Returns
    only DOCUMENT_COLUMNS. Empty input produces empty output.
    """
    cleaned = drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )
    return cleaned.select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near-duplicates.

    Null and empty texts form one group. Identical rows are also deduplicated. Returns only
    DOCUMENT_COLUMNS. Empty input produces empty output.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept.

    Rows with the same id are kept or dropped together. Returns only DOCUMENT_COLUMNS. Empty input
    produces empty output.
    """
    benchmark_items = split_questions_and_answers(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark_items)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix: one row per sampled text span, with its shard and block.

    A document appears each time it is sampled. Null and empty texts are never sampled, and
    duplicate rows count separately. The only input columns retained are doc_id and source. Empty
    input produces an empty mix.
    """
    return plan_mix(docs, SOURCE_WEIGHTS).texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Empty input produces an empty mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turns raw documents into a training mix."
    )
    parser.add_argument("tables", help="the folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    spark = get_session()
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(to_absolute_path(spark, args.output))


if __name__ == "__main__":
    main()
