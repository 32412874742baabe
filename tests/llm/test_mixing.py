import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sshsift.llm.apportionment import capped_shares, sainte_lague
from sshsift.llm.jobs import source_mix
from sshsift.llm.mixing import MixSettings, plan_mix
from tests.builders import collect_records, session_settings, values
from tests.llm.corpus import make_df

SMALL_BLOCKS = MixSettings(block_words=10, blocks_per_shard=40)


def make_unique_word_docs(spark):
    """Build documents with globally unique words: 500 in source a, 1000 in b and 2500 in c."""
    sources = ["a"] * 20 + ["b"] * 40 + ["c"] * 100
    texts = (
        " ".join(f"{name}{n}.{k}" for k in range(25)) for n, name in enumerate(sources)
    )
    return make_df(spark, "documents", zip(range(160), texts, sources, sources))


def test_sainte_lague_allocates_seats_by_highest_quotient():
    assert sainte_lague([53, 24, 23], 7, [7, 7, 7]) == [3, 2, 2]
    rng = random.Random(0)
    for seats in range(300):
        votes, caps = rng.choices(range(6), k=5), rng.choices(range(120), k=5)
        quotients = [
            (-Fraction(v, 2 * k + 1), n)
            for n, v in enumerate(votes)
            for k in range(caps[n])
        ]
        expected_seats = Counter(
            n for quotient, n in sorted(quotients)[:seats] if quotient
        )
        assert sainte_lague(votes, seats, caps) == [expected_seats[n] for n in range(5)]


def test_capped_shares_redistributes_excess_until_within_caps():
    weights = list(map(Fraction, [5, 2, 1, 0]))
    assert capped_shares(Fraction(80), weights, [99, 99, 99, 99]) == [50, 20, 10, 0]
    assert capped_shares(Fraction(80), weights, [20, 30, 99, 99]) == [20, 30, 30, 0]
    assert capped_shares(Fraction(80), weights, [1, 0, 2, 99]) == [1, 0, 2, 0]


def test_shards_and_blocks_have_expected_sizes_and_upsampling_is_even(spark):
    docs = make_unique_word_docs(spark)
    mix = plan_mix(docs, (5, 2, 1), SMALL_BLOCKS)
    quotas = collect_records(mix.quotas)
    shares = {"a": 15, "b": 50 / 3, "c": 25 / 3}
    assert len(quotas) == 30 and all(
        abs(q["blocks"] - shares[q["source"]]) < 1 for q in quotas
    )

    spans = collect_records(mix.texts(docs))
    block_sizes = Counter(
        (s["shard"], s["source"], s["block"]) for s in spans for _ in s["text"].split()
    )
    assert set(block_sizes.values()) == {10}
    assert Counter(key[:2] for key in block_sizes) == {
        (q["shard"], q["source"]): q["blocks"] for q in quotas
    }
    word_counts = Counter(word for span in spans for word in span["text"].split())
    assert Counter((word[0], count) for word, count in word_counts.items()) == {
        ("a", 3): 500,
        ("b", 2): 670,
        ("b", 1): 330,
        ("c", 1): 830,
    }
    words_per_doc = Counter(
        span["doc_id"] for span in spans for _ in span["text"].split()
    )
    assert values(mix.usage(), "doc_id", "taken") == [
        (n, words_per_doc[n]) for n in range(160)
    ]


def test_explicit_block_size_is_respected_for_small_corpus(spark):
    docs = make_unique_word_docs(spark)
    mix = plan_mix(docs, [1], MixSettings(block_words=500))
    block_sizes_df = mix.spans.groupBy("source", "block").agg(
        F.sum("n_words").alias("words")
    )
    assert values(block_sizes_df, "words") == [(500,)] * 8
    assert (mix.block_words, plan_mix(docs, [1]).block_words) == (500, 2)


def test_block_sampling_depends_on_seed_not_partitioning(spark):
    docs = make_unique_word_docs(spark)
    weights = {"b": 1, "c": 1}
    baseline = values(plan_mix(docs, weights, SMALL_BLOCKS).usage())
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            values(plan_mix(docs.repartition(5), weights, SMALL_BLOCKS).usage())
            == baseline
        )
    assert (
        values(plan_mix(docs, weights, replace(SMALL_BLOCKS, seed=1)).usage())
        != baseline
    )


def test_null_sources_sort_last_and_empty_texts_are_not_sampled(spark):
    rows = [
        (1, None, None, "A"),
        (2, "x y", None, "a"),
        (2, "x y", None, "a"),
        (3, "", None, "a"),
    ]
    rows += [(None, "w " * 40, None, "é"), (5, "w\x0b" * 20, None, None)]
    usage = plan_mix(make_df(spark, "documents", rows), (5, 2, 1)).usage()
    assert values(usage, "doc_id", "size", "source_size", "target", "taken") == [
        (None, 40, 40, pytest.approx(52 / 6), 9),
        (1, 0, 0, 0.0, 0),
        (2, 2, 4, 12.0, 6),
        (2, 2, 4, 12.0, 6),
        (3, 0, 4, 12.0, 0),
        (5, 20, 20, pytest.approx(260 / 6), 43),
    ]


def test_source_smaller_than_one_block_reaches_its_target(spark):
    docs = make_unique_word_docs(spark).union(
        make_df(spark, "documents", [(999, "word", None, "tiny")])
    )
    usage = plan_mix(docs, [1], SMALL_BLOCKS).usage()
    assert values(usage.filter("doc_id = 999"), "target", "taken") == [(3.0, 3)]


def test_sample_mix_is_within_one_percent_of_every_target(spark, sample):
    by_source = source_mix(spark, sample).groupBy("source", "source_size", "target")
    totals = collect_records(
        by_source.agg(
            F.sum("taken").alias("taken"), expr("max(taken / size) AS epochs")
        )
    )
    assert sum(row["target"] for row in totals) == pytest.approx(
        sum(r["source_size"] for r in totals)
    )
    assert all(row["taken"] == pytest.approx(row["target"], rel=0.01) for row in totals)
    assert all(row["epochs"] <= 3 for row in totals)
