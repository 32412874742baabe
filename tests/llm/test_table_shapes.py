"""Tests that every document operator handles empty tables and conflicting column names."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, make_valid_utf8

from sshsift.llm.decontamination import drop_contaminated
from sshsift.llm.fingerprints import with_fingerprint
from sshsift.llm.jobs import DEFAULT_TOKENIZER
from sshsift.llm.language_id import identify_languages, train_language_filters
from sshsift.llm.line_dedup import drop_repeated_lines
from sshsift.llm.main_text import extract_main_text, train_extractor
from sshsift.llm.mixing import plan_mix
from sshsift.llm.quality import grade_documents, train_quality_model
from sshsift.llm.simhash import drop_near_duplicates
from sshsift.llm.token_counts import UnigramTokenizer, count_tokens
from sshsift.llm.toxicity import score_toxicity, train_toxicity_model
from tests.builders import values
from tests.llm.corpus import make_df, prose

CONFLICTING_COLUMNS = """n_tokens lang_pred SCORE n_lines n_dropped dropped dropped_key lines line position key
    document place fingerprint keeper size start words label lot predicted keep expected_grade
    tail_probability leaky_id item_id _key_hash a.b""".split()


def with_labels(docs):
    parity = (col("doc_id") % 2).cast("int")
    return docs.withColumns({"toxic": parity, "grade": parity})


def with_html(docs):
    return docs.withColumn("html", concat(lit("<article><p>"), make_valid_utf8("text")))


def first_doc_as_benchmark_item(docs):
    benchmark_cols = {"item_id": lit(1), "question": col("text"), "answer": col("lang")}
    return docs.filter("doc_id = 1").withColumns(benchmark_cols)


OPERATORS = {
    "token counts": lambda docs: count_tokens(
        docs,
        UnigramTokenizer.from_file(
            Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ),
    ),
    "languages": lambda docs: identify_languages(docs, train_language_filters(docs)),
    "repeated lines": drop_repeated_lines,
    "near duplicates": drop_near_duplicates,
    "main text": lambda docs: extract_main_text(
        with_html(docs), train_extractor(with_html(docs), composed_pages=40)
    ),
    "fingerprints": with_fingerprint,
    "mixing": lambda docs: plan_mix(docs, [1]).texts(docs),
    "quality": lambda docs: grade_documents(
        docs, train_quality_model(docs, with_labels(docs), 1)
    ),
    "leaks": lambda docs: drop_contaminated(docs, first_doc_as_benchmark_item(docs)),
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, with_labels(docs))
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_tables_invalid_utf8_and_conflicting_columns(spark, name):
    operator = OPERATORS[name]
    rows = [(n, f"{prose(n % 3, 20)}\n{prose(9, 8)}", "north", "web") for n in range(5)]
    # Simulate corrupt input by appending an invalid UTF-8 byte to every text.
    invalid_utf8_text = concat("text", lit(b"\xff").cast("string"))
    docs = make_df(spark, "documents", [*rows, rows[0], ()]).withColumn(
        "text", invalid_utf8_text
    )
    baseline_df = operator(docs)

    empty_df = operator(make_df(spark, "documents", []))
    assert (empty_df.dtypes, empty_df.count()) == (baseline_df.dtypes, 0)

    conflicting_df = operator(
        docs.select("*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS))
    )
    text_as_binary = {"text": col("text").cast("binary")}
    assert values(
        conflicting_df.withColumns(text_as_binary), *baseline_df.columns
    ) == values(baseline_df.withColumns(text_as_binary))
    if name != "mixing":
        passthrough_cols = [
            f"`{name}`"
            for name in CONFLICTING_COLUMNS
            if name.lower() not in baseline_df.columns
        ]
        assert set(values(conflicting_df, *passthrough_cols)) == {
            ("own",) * len(passthrough_cols)
        }
