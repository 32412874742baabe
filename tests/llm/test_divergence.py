"""Tests that compare the source audit with a brute-force Python version and its reference SQL."""

import random
import re
from collections import Counter

import duckdb
import pytest

from sshsift.llm.divergence import AuditSettings, audit_sources
from sshsift.llm.jobs import source_divergence
from sshsift.llm.statements import SOURCE_DIVERGENCE_SQL
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_df, prose

SCHEMA = "lang string, source string, text string"


def brute_force(rows: list[tuple], settings: AuditSettings) -> list[tuple]:
    def tokenize(text: str) -> list[str]:
        return re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )

    def to_distribution(term_freq: Counter) -> dict[str, int]:
        counts = {term: term_freq[term] + settings.smoothing for term in vocab}
        total = sum(counts.values())
        return {term: 1 + 10**9 * count // total for term, count in counts.items()}

    result = []
    docs = [
        (lang or "", source or "", tokenize(text or "")) for lang, source, text in rows
    ]
    for lang in {doc[0] for doc in docs}:
        doc_freq, source_counts = Counter(), {}
        for _, source, terms in (doc for doc in docs if doc[0] == lang):
            doc_freq.update(set(terms))
            source_counts.setdefault(source, Counter()).update(terms)
        vocab = [term for term in doc_freq if doc_freq[term] >= settings.min_documents]
        overall = to_distribution(sum(source_counts.values(), Counter()))
        dists = {
            source: to_distribution(counts) for source, counts in source_counts.items()
        }
        for source, p in dists.items():
            pairs = {
                peer: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for peer, q in dists.items()
            }
            del pairs[source]
            overrepresented = (
                t for t in vocab if source_counts[source][t] and p[t] > overall[t]
            )
            terms = {t: (p[t] - overall[t]) ** 2 // overall[t] for t in overrepresented}
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, settings.top_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                result += [
                    (lang, source, part, i, scores[i], n + 1)
                    for n, i in enumerate(ranked)
                ]
    return sorted(result)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["web"] * 6 + ["books", "Books", "ｚ", "😀", "", None]
    rows = [
        (lang, rng.choice(sources), prose(seed, rng.randint(0, 80), lang or "east"))
        for seed, lang in enumerate(rng.choices(["north", "south", "", None], k=150))
    ]
    return [
        *rows,
        *rows[:9],
        *[
            (
                "north",
                "marks",
                "It's a_b@c[d`e{f\x7fg\0h É é ｚ 😀 x\N{NO-BREAK SPACE}y 12",
            )
        ]
        * 3,
        ("north", "silent", None),
        ("north", "long", prose(7, 30_000)),
        *[("bare", source, "rare words, twice rare") for source in "ab"],
        *[("alone", "only", "one source")] * 3,
    ]


@pytest.mark.parametrize(
    "settings",
    [
        AuditSettings(),
        AuditSettings(min_documents=2, smoothing=4, top_terms=5, shard_postings=40),
    ],
)
def test_matches_brute_force_with_and_without_sharding(spark, settings):
    rows = make_edge_case_rows()
    actual = values(audit_sources(make_df(spark, SCHEMA, rows), settings))
    assert actual == brute_force(rows, settings)
    assert ("bare", "a", "pair", "b", 0, 1) in actual


def test_stays_exact_when_products_exceed_int64(spark):
    rows = make_edge_case_rows()[-12:]
    settings = AuditSettings(smoothing=10**12)
    result = audit_sources(make_df(spark, SCHEMA, rows), settings)
    assert values(result) == brute_force(rows, settings)


def test_flushing_partial_aggregates_preserves_counts(spark):
    def make_word(index: int) -> str:
        return "".join(chr(0x4E00 + digit) for digit in divmod(index, 1000))

    text = " ".join(map(make_word, range(450_000)))
    rows = [("x", source, f"{text} {source} {source}") for source in "abcd"]
    result = audit_sources(
        make_df(spark, SCHEMA, rows).coalesce(1), AuditSettings(min_documents=1)
    )
    p_present, p_absent = (1 + 10**9 * count // (2 * 450_000 + 6) for count in (3, 1))
    expected = (p_present - p_absent) ** 2 // p_absent + (
        p_present - p_absent
    ) ** 2 // p_present
    assert values(result.filter("part = 'pair'"), "value") == [(expected,)] * 12


def test_handles_empty_input_and_column_name_collisions(spark):
    rows = make_edge_case_rows()[:30]
    colliding_cols = [
        f"1 AS {name}" for name in "term uses share part item value rank total".split()
    ]
    result = audit_sources(
        make_df(spark, SCHEMA, rows).selectExpr("*", *colliding_cols)
    )
    assert values(result) == brute_force(rows, AuditSettings())
    empty_result = audit_sources(make_df(spark, SCHEMA, []))
    assert (empty_result.dtypes, empty_result.count()) == (result.dtypes, 0)


def test_job_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        expected = connection.sql(SOURCE_DIVERGENCE_SQL).to_arrow_table()
    assert_same_rows(source_divergence(spark, sample).toArrow(), expected)
