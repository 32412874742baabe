"""Benchmark decontamination: detect training documents that leak benchmark items.

The `leaks` module defines what counts as a leak. A small benchmark is indexed once and broadcast to
avoid shuffling the corpus; a larger one is searched in shards (`leak_shards`). Both strategies scan
the corpus once and return the same rows and scores.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    concat_ws,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    substr,
    when,
)

from sshsift.llm.frames import unique_column_name
from sshsift.llm.leak_shards import search_shards
from sshsift.llm.leaks import LEAK_SCHEMA, HashedItems, LeakDetector, LeakSettings
from sshsift.llm.workers import make_text_udf
from sshsift.sources.scratch import materialize


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into a question and an answer after its last question mark.

    Items with no question mark are treated as completion tasks, with the last quarter of the words
    as the answer.
    """
    words = regexp_extract_all("text", lit(r"\s*\S+"), 0)
    completion_prompt = array_join(
        F.slice(words, 1, ceil(0.75 * size(words)).cast("int")), ""
    )
    explicit_question = regexp_extract("text", r"(?s)^.*[?？]", 0)
    question = when(explicit_question != "", explicit_question).otherwise(
        completion_prompt
    )
    answer = substr("text", length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row for each leak of a benchmark item in a document.

    Output columns are (doc_id, item_id, bm25_share, question_overlap, answer_overlap,
    longest_quote). `items` has columns (item_id, question, answer); other columns are ignored.

    Matching ignores case, punctuation and whitespace. A null text, question or answer is treated
    as empty. Empty texts and items with no words never match, and an empty question or answer has
    overlap 0. Long texts are searched in chunks, without truncation. Items are deduplicated, but
    documents are not. If either input is empty, the result is empty.
    """
    text_columns = (
        make_valid_utf8(name).alias(name) for name in ("question", "answer")
    )
    items = items.select(col("item_id").cast("long"), *text_columns).distinct()
    ((total_bytes,),) = items.agg(
        F.sum(octet_length(concat_ws(" ", *items.columns)))
    ).collect()
    if (total_bytes or 0) > settings.index_bytes:
        leaks = search_shards(
            docs, items, -(-total_bytes // settings.index_bytes), settings
        )
    else:
        detector = LeakDetector(HashedItems(items.collect()), settings)
        return_schema = f"leaks array<struct<{LEAK_SCHEMA}>>"
        leaks_udf = make_text_udf(docs.sparkSession, detector.in_texts, return_schema)
        leaks = docs.select("doc_id", inline(leaks_udf("text").leaks))
    return materialize(leaks, "leaks")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns.

    Rows with the same `doc_id`, including null, are kept or dropped together. If `items` is empty,
    all documents are kept.
    """
    join_key = unique_column_name(docs, "leaky_id")
    contaminated_ids = (
        find_leaks(docs, items, settings)
        .select(col("doc_id").alias(join_key))
        .distinct()
    )
    return docs.join(
        contaminated_ids, col("doc_id").eqNullSafe(col(join_key)), "left_anti"
    )
