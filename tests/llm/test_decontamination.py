"""Tests for benchmark decontamination. All benchmark items defined here are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from sshsift.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from sshsift.llm.bm25 import Bm25Index
from sshsift.llm.decontamination import (
    split_questions_and_answers,
    drop_contaminated,
    find_leaks,
)
from sshsift.llm.hashing import Sequences
from sshsift.llm.jobs import benchmark_leaks
from sshsift.llm.leaks import LeakSettings
from tests.builders import values
from tests.llm.corpus import make_documents_df, make_df, prose

ITEM_SCHEMA = "item_id long, question string, answer string"
QUESTION = prose(1, 30, "south")
ANSWER = prose(2, 10, "south")


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.7, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, size) % 300 for size in rng.integers(1, 30, 203)]
    queries = [rng.zipf(1.3, size) % 400 for size in rng.integers(0, 200, 600)]
    doc_freq = Counter(word for entry in entries for word in set(entry))
    mean_length = np.mean(list(map(len, entries)))
    expected = {}
    for entry_id, entry in enumerate(entries):
        norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            word: math.log(1 + (203.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
            * tf
            / (tf + norm)
            for word, tf in Counter(entry).items()
        }
        for query_id, words in enumerate(queries):
            score = sum(weights[w] for w in weights.keys() & words.tolist()) / sum(
                weights.values()
            )
            if score >= threshold - 1e-9:
                expected[query_id, entry_id] = score

    lengths = np.array(list(map(len, entries)))
    index = Bm25Index(
        Sequences(np.concatenate(entries), lengths_to_offsets(lengths)), threshold
    )
    terms = index.terms_of(np.concatenate(queries))
    query_ids = lengths_to_parent_indices(list(map(len, queries)))
    hits = index.search(query_ids[terms >= 0], terms[terms >= 0])
    actual = [
        ((query, entry), score) for batch in hits for query, entry, score in zip(*batch)
    ]
    assert len(actual) == len(expected) > 0
    assert dict(actual) == pytest.approx(expected)


def test_flags_exact_and_near_duplicates_but_not_shared_vocabulary(spark):
    words = f"{QUESTION} {ANSWER}".split()
    passages = [
        f"{QUESTION.upper()}?\nAnswer: {ANSWER}",
        QUESTION,
        " ".join("edit" if n % 10 == 9 else word for n, word in enumerate(words)),
        " ".join(sorted(words)),
        ANSWER,
        " ".join(words[:12]),
    ]
    docs = make_documents_df(
        spark, [f"{prose(5, 100)} {text} {prose(6, 100)}" for text in passages]
    )
    leaks = find_leaks(docs, make_df(spark, ITEM_SCHEMA, [(7, QUESTION, ANSWER)]))
    assert values(leaks, "doc_id", "item_id", "question_overlap", "answer_overlap") == [
        (0, 7, 1.0, 1.0),
        (1, 7, 1.0, 0.0),
        (2, 7, 0.9, 0.9),
    ]


@pytest.mark.parametrize("index_bytes", [1 << 20, 1500])
def test_finds_short_and_long_items_at_every_offset(spark, index_bytes):
    items = [prose(size, size, "south") for size in (4, 16, 17, 400)]
    injected = [(offset, offset % 4) for offset in [*range(260), 100_001]]
    docs = make_df(
        spark,
        "documents",
        [(n, f"{prose(n, n)} {items[item]}") for n, item in injected],
    )
    benchmark = split_questions_and_answers(
        make_df(spark, "benchmark", enumerate(items))
    )
    leaks = find_leaks(docs, benchmark, LeakSettings(index_bytes=index_bytes))
    assert values(leaks, "doc_id", "item_id") == injected


def test_flags_any_13_gram_from_a_long_item(spark):
    words = prose(3, 100, "south").split()
    quotes = [
        " ".join(words[start : start + size])
        for size in (13, 12)
        for start in range(88)
    ]
    docs = make_documents_df(
        spark, [f"{prose(n, n)} {quote} {prose(n)}" for n, quote in enumerate(quotes)]
    )
    items = make_df(
        spark, ITEM_SCHEMA, [(7, " ".join(words[:60]), " ".join(words[60:]))]
    )
    assert values(find_leaks(docs, items), "doc_id", "longest_quote") == [
        (n, 13) for n in range(88)
    ]


def test_sharded_index_matches_unsharded_in_a_single_scan(spark):
    def perturb(words: list[str]) -> str:
        start = rng.choice([0, 0, 3, 20])
        interval = rng.choice([5, 7, 12, 999])
        return " ".join(
            w if (n + 1) % interval else "x" for n, w in enumerate(words[start:])
        )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rng = random.Random(0)
    rows_read = spark.sparkContext.accumulator(0)
    items = [
        f"{prose(0, n % 7)} {prose(n, rng.randint(2, 90))}".split()
        for n in range(1, 60)
    ]
    fillers = (prose(-n - 99, rng.choice([0, 5, 40, 300])) for n in range(9999))
    subsets = (rng.sample(items, n % 4) for n in range(150))
    texts = [
        " ".join(f"{next(fillers)} {perturb(item)}" for item in subset)
        for subset in subsets
    ]
    docs = make_documents_df(spark, texts)
    docs = docs.mapInArrow(count_rows, docs.schema)
    benchmark = split_questions_and_answers(
        make_df(spark, "benchmark", enumerate(map(" ".join, items)))
    )
    configs = [{}, {"index_bytes": 1500}, {"index_bytes": 5000, "router_bytes": 64}]
    unsharded, *sharded = (
        values(find_leaks(docs, benchmark, LeakSettings(**c))) for c in configs
    )
    assert sharded == [unsharded, unsharded] and len({row[2] for row in unsharded}) > 30
    assert rows_read.value == 3 * len(texts)


@pytest.mark.parametrize("index_bytes", [1 << 20, 60])
def test_flags_short_and_cjk_items_but_not_similar_questions(spark, index_bytes):
    cjk_item = "小明有五个苹果，他吃了两个，还剩几个？答案是三个"
    items = [
        "What is the capital of France? Paris",
        cjk_item,
        "Quokka habitat? Rottnest",
        "xyzzy",
    ]
    texts = {
        "Quiz: what is the capital of France? Answer: Paris.": 0,
        "What is the capital of France, he asked.": 0,
        f"今天的练习题如下{cjk_item}请大家复习": 1,
        "Notes. Quokka habitat: Rottnest.": 2,
        "Say xyzzy to enter.": 3,
        "What is the capital of Spain? Madrid": None,
        "小明有五个朋友，他们都喜欢吃苹果。": None,
        "The quokka habitat is shrinking.": None,
    }
    benchmark = split_questions_and_answers(
        make_df(spark, "benchmark", enumerate(items))
    )
    leaks = find_leaks(
        make_documents_df(spark, texts),
        benchmark,
        LeakSettings(index_bytes=index_bytes),
    )
    expected = [(n, item) for n, item in enumerate(texts.values()) if item is not None]
    assert values(leaks, "doc_id", "item_id") == expected


def test_breaks_ties_by_highest_item_id(spark, tmp_path):
    make_documents_df(spark, [QUESTION]).write.parquet(f"{tmp_path}/documents.parquet")
    duplicates = spark.range(3).select(
        col("id").alias("item_id"), lit(QUESTION).alias("text")
    )
    duplicates.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert values(benchmark_leaks(spark, str(tmp_path)), "n_items", "item_id") == [
        (3, 2)
    ]


def test_splits_items_at_last_question_mark_with_length_fallback(spark):
    benchmark = make_df(
        spark, "benchmark", enumerate(["Who? Why? So.", "a b\nc d", "a", "", None])
    )
    assert values(split_questions_and_answers(benchmark)) == [
        (0, "Who? Why?", " So."),
        (1, "a b\nc", " d"),
        (2, "a", ""),
        (3, "", ""),
        (4, None, None),
    ]


def test_handles_null_empty_and_duplicate_inputs(spark):
    items = [
        (1, QUESTION, None),
        (1, QUESTION, None),
        (None, None, ANSWER),
        (3, "", None),
    ]
    items = make_df(spark, ITEM_SCHEMA, [*items, (4, "too few", "words")])
    rows = [
        (1, None),
        (2, ""),
        (3, "too few words"),
        (4, QUESTION),
        (4, QUESTION),
        (None, ANSWER),
    ]
    docs = make_df(spark, "documents", rows)
    expected = [(None, None), (3, 4), (4, 1), (4, 1)]
    for settings in (LeakSettings(), LeakSettings(index_bytes=9)):
        assert (
            values(find_leaks(docs, items, settings), "doc_id", "item_id") == expected
        )
    assert values(drop_contaminated(docs, items), "doc_id") == [(1,), (2,)]
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)


def test_job_matches_substring_search_on_sample_data(spark, sample):
    def read_texts(table: str) -> dict[int, str]:
        ids, texts, *_ = pq.read_table(f"{sample}/{table}.parquet").to_pydict().values()
        return {
            n: " ".join(re.findall(r"\w+", text.lower())) for n, text in zip(ids, texts)
        }

    items = read_texts("benchmark").values()
    counts = {
        n: sum(item in text for item in items)
        for n, text in read_texts("documents").items()
    }
    assert any(counts.values())
    assert values(
        benchmark_leaks(spark, sample), "doc_id", "contaminated", "n_items"
    ) == sorted((n, count > 0, count) for n, count in counts.items())
