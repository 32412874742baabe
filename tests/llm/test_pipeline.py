"""End-to-end pipeline tests on a corpus with synthetic duplicates and benchmark contamination."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, keep_known_languages, run
from sshsift.sources.scratch import materialize
from tests.builders import collect_records, values
from tests.llm.corpus import make_documents_df, make_df, prose

BOILERPLATE_LINE = prose(100, 12)
BENCHMARK_ITEM = prose(101, 30)


@pytest.fixture
def tables(spark, tmp_path) -> str:
    make_df(spark, "benchmark", [(1, BENCHMARK_ITEM), (None, None)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_content(spark, tables):
    long_text = prose(50, 60_000)
    rows = [(n, f"{prose(n)}\n{BOILERPLATE_LINE}", "north", "web") for n in range(4)]
    rows += [(4, prose(4, 90, "south"), "south", None), (None, prose(5), None, "web")]
    rows += [
        (6, None, "north", "web"),
        (7, "", None, None),
        (8, "1 + 1"),
        (9, "ξένη γλώσσα"),
    ]
    rows += [
        *[(10, long_text, "north", "books")] * 2,
        (11, f"{long_text} end", "north", "web"),
    ]
    rows += [(12, f"{prose(12)} {BENCHMARK_ITEM}", "north", "web")]
    conflicting_cols = dict.fromkeys(
        ["score", "n_lines", "document", "size", "item_id"], lit("own")
    )
    docs = make_df(spark, "documents", rows).withColumns(conflicting_cols)
    outputs = {}
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name)
        assert docs.columns == DOCUMENT_COLUMNS or stage is STAGES[-1][1]
        outputs[name], docs = collect_records(docs), docs.withColumns(conflicting_cols)

    def count_ids(stage: str) -> Counter:
        return Counter(row["doc_id"] for row in outputs[stage])

    clean_ids = [None, 0, 1, 2, 3, 4, 10]
    assert (
        count_ids("language_id")
        == count_ids("line_dedup")
        == Counter([*clean_ids, 10, 11, 12])
    )
    assert [
        row["doc_id"]
        for row in outputs["line_dedup"]
        if BOILERPLATE_LINE in row["text"]
    ] == [3]
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["line_dedup"])
    assert count_ids("simhash_dedup") == Counter([*clean_ids, 12])
    assert count_ids("decontamination") == Counter(clean_ids)
    words_per_source = Counter(
        row["source"] for row in outputs["source_mixing"] for _ in row["text"].split()
    )
    # The remaining 59,196 words round to 1,518 blocks of 39 words.
    assert words_per_source == {"web": 3 * 312, None: 3 * 90, "books": 1518 * 39}


def test_empty_corpus_produces_empty_mix(spark, tables):
    make_documents_df(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert values(run(spark, tables), "doc_id", "shard", "text") == []


def test_language_filter_keeps_all_documents_when_none_are_labelled(spark, tables):
    assert (
        keep_known_languages(
            spark, make_documents_df(spark, [prose(1), None]), tables
        ).count()
        == 2
    )
