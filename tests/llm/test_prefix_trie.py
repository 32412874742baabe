"""Compare the trie and tree contraction with reference implementations on synthetic data."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from sshsift.llm.id_digests import id_list_digests
from sshsift.llm.jobs import read_corpus_table, shared_openings
from sshsift.llm.prefix_trie import build_prefix_trie
from sshsift.llm.tree_contraction import Contraction, subtree_totals
from tests.builders import SMALL_DATA_CONF, session_settings, values
from tests.llm.corpus import make_df

FOREST_SCHEMA = (
    "node long, parent long, depth int, n_children long, one long, weight long"
)


@pytest.fixture(autouse=True)
def few_rows(spark):
    with session_settings(spark, SMALL_DATA_CONF):
        yield


def digest(ids) -> str:
    return sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force(rows: list[tuple], turnless: tuple[int, ...] = ()) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            row[1],
            row[2] or "",
            sha256((row[3] or "").encode()).digest(),
        )

    conversations = defaultdict(tuple, dict.fromkeys(turnless, ()))
    for conv_id, _, role, text in sorted(
        (row for row in rows if row[0] is not None), key=sort_key
    ):
        conversations[conv_id] += ((role or "", text or ""),)
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    result = []
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        saved_bytes = sum(
            (len(ids_by_prefix[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n
        )
        parent = min(ids_by_prefix[node[:-1]]) if node else None
        counts = (
            len(ids),
            child_counts[node],
            sum(not child_counts[n] for n in subtree),
            saved_bytes,
        )
        terminal_digest = digest(
            conv_id for conv_id in ids if conversations[conv_id] == node
        )
        result.append((min(ids), len(node), parent, *counts, terminal_digest))
    return sorted(result)


def make_forest_rows(parents: list[int | None]) -> list[tuple]:
    depths, child_counts = [], Counter(parents)
    for parent in parents:
        depths.append(0 if parent is None else depths[parent] + 1)
    return [
        (n, p, depths[n], child_counts[n], 1, n * n % 97 - 40)
        for n, p in enumerate(parents)
    ]


def test_subtree_totals_for_chains_high_fanout_and_isolated_roots(spark):
    rng = random.Random(1)
    parents = [None, None, None]
    for node in range(3, 900):
        parents.append(
            rng.choices([node - 1, rng.randrange(1, node), 5], [12, 3, 2])[0]
        )
    rows = make_forest_rows(parents)
    totals = [list(row[4:]) for row in rows]
    for node in reversed(range(3, 900)):
        totals[parents[node]] = [
            a + b for a, b in zip(totals[parents[node]], totals[node])
        ]
    result_df = subtree_totals(make_df(spark, FOREST_SCHEMA, rows), ["one", "weight"])
    assert values(result_df) == [(node, *sums) for node, sums in enumerate(totals)]


def test_chain_contracts_in_logarithmic_steps(spark):
    contraction = Contraction(weights=1)
    steps = contraction.contract(
        make_df(spark, FOREST_SCHEMA, make_forest_rows([None, *range(999)])), ["one"]
    )
    assert len(steps) <= 12
    assert values(contraction.expand(steps)) == [
        (node, 1000 - node) for node in range(1000)
    ]


def test_subtree_totals_rejects_cycles(spark):
    with pytest.raises(ValueError, match="no forest"):
        subtree_totals(
            make_df(spark, FOREST_SCHEMA, [(1, 2, 1, 1, 1), (2, 1, 1, 1, 1)]), ["one"]
        )


def test_matches_brute_force_with_nulls_ties_and_duplicates(spark, either_way):
    rng = random.Random(2)
    texts = ["hi", "hi", "hi", "é😀", "", None]
    roles = ["user", "user", "user", "", None]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 5 + [0, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in range(-20, 120)
        for turn in range(rng.randint(1, 5))
    ]
    rows += [
        *rows[:15],
        (None, 0, "user", "lost"),
        (200, 0, "ab", "c"),
        (201, 0, "a", "bc"),
    ]
    rows += [
        (300 + n, 0, "user", "long " * 50_000 + suffix)
        for n, suffix in enumerate("aab")
    ]
    rows += [(400, turn, "user", "hi") for turn in range(600)]
    conflicting_cols = [
        f"1 AS {name}" for name in "node parent depth size digest id lane_0".split()
    ]
    turns = make_df(spark, "conversations", rows).selectExpr("*", *conflicting_cols)
    trie = build_prefix_trie(
        turns, make_df(spark, "conv_id long", [(-99,), (-99,), (5,), (None,)])
    )
    assert values(trie.report()) == brute_force(rows, turnless=(-99,))


def test_duplicates_and_prefixes_of_other_conversations_are_redundant(spark):
    conversations = dict(
        enumerate(["ab", "abc", "abd", "b", "ab", "", *["c"] * 23], start=1)
    )
    rows = [
        (c, turn, "user", text)
        for c, turns in conversations.items()
        for turn, text in enumerate(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        canonical_id = min(c for c, other in conversations.items() if other == turns)
        n_extensions = sum(
            other != turns and other.startswith(turns)
            for other in conversations.values()
        )
        expected.append(
            (
                conv_id,
                len(turns),
                canonical_id,
                n_extensions,
                conv_id not in (2, 3, 4, 7),
            )
        )
    empty_conversations_df = make_df(spark, "conv_id long", [(6,)])
    trie = build_prefix_trie(
        make_df(spark, "conversations", rows), empty_conversations_df
    )
    assert values(trie.conversations()) == expected


def test_empty_input_produces_empty_trie(spark):
    trie = build_prefix_trie(make_df(spark, "conversations", []))
    report = trie.report()
    assert report.count() == trie.conversations().count() == 0
    assert [dtype for _, dtype in report.dtypes] == [*["bigint"] * 7, "string"]


def test_long_id_lists_are_hashed_in_chunks(spark, splitting):
    ids_by_key = {
        "hot": range(-50, 950),
        "full": range(7),
        "over": range(8),
        "one": [3],
    }
    rows = [(key, n) for key, ids in ids_by_key.items() for n in reversed(ids)]
    result_df = id_list_digests(
        make_df(spark, "key string, id long", rows), ids_per_piece=7
    )
    assert dict(values(result_df)) == {
        key: digest(ids) for key, ids in ids_by_key.items()
    }


def test_job_matches_brute_force(spark, sample):
    rows = values(read_corpus_table(spark, sample, "conversations"))
    assert values(shared_openings(spark, sample)) == brute_force(rows)
