"""Tests that compare SimHash fingerprints and near-duplicate groups with brute-force results."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from xxhash import xxh64

from sshsift.llm.bit_trie import find_connected_components
from sshsift.llm.hamming import find_spanning_edges, top_bit_masks
from sshsift.llm.jobs import near_duplicates
from sshsift.llm.simhash import SimHash, drop_near_duplicates, near_duplicate_groups
from tests.builders import session_settings, values
from tests.llm.corpus import make_documents_df, make_df, prose


def plain_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_component_labels(n_nodes: int, edges) -> list[int]:
    components = [{n} for n in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [min(component) for component in components]


def reference_groups(keys: list[int], budget: int = 4) -> list[int]:
    pairs = combinations(range(len(keys)), 2)
    edges = ((a, b) for a, b in pairs if (keys[a] ^ keys[b]).bit_count() <= budget)
    return connected_component_labels(len(keys), edges)


def make_clustered_keys(seed: int, count: int) -> list[int]:
    """Generate chains of keys with Hamming distances on both sides of the 4-bit threshold."""
    rng = random.Random(seed)
    keys = [0, 2**64 - 1, 2**63]
    while len(keys) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        keys.append(
            rng.choice(keys) ^ flip_mask if rng.random() < 0.9 else rng.getrandbits(64)
        )
    return sorted(set(keys))


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "a b c",
        "a b c d e",
        "É\x1c\N{NO-BREAK SPACE}K\x0bx y z",
        "long",
    ],
)
def test_fingerprint_matches_reference_implementation(text):
    text = prose(1, 70_000) if text == "long" else text
    assert SimHash().fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_finds_connected_components_within_each_trie(budget):
    tries = [make_clustered_keys(1, 500), [7], make_clustered_keys(2, 300)]
    offsets = np.cumsum([0, *map(len, tries[:-1])])
    actual = find_connected_components(
        np.array(sum(tries, []), dtype=np.uint64), offsets, budget
    )
    expected = [
        offset + n
        for offset, keys in zip(offsets, tries)
        for n in reference_groups(keys, budget)
    ]
    assert actual.tolist() == expected


def test_dense_cluster_is_merged_without_pairwise_comparison():
    keys = np.arange(1 << 17, dtype=np.uint64)
    assert not find_connected_components(keys, np.array([0]), 4).any()


@pytest.mark.parametrize(
    ("count", "tries"), [(10**3, 5), (10**8, 15), (10**10, 35), (10**12, 70)]
)
def test_four_bit_flips_leave_at_least_one_trie_prefix_unchanged(count, tries):
    masks = top_bit_masks(count, 4)
    rng = random.Random(0)
    assert len(masks) == tries
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flip_mask & mask == 0 for mask in masks)


@pytest.mark.parametrize("max_leaves", [10, 10_000])
def test_spanning_edges_preserve_components_with_and_without_subtrie_splitting(
    spark, max_leaves
):
    keys = make_clustered_keys(3, 600)
    signed_keys = np.array(keys, dtype=np.uint64).view(np.int64).tolist()
    edges_df = find_spanning_edges(
        make_df(spark, "fingerprint long", zip(signed_keys)), 4, max_leaves
    ).distinct()
    index_pairs = (
        (signed_keys.index(a), signed_keys.index(b)) for a, b in values(edges_df)
    )
    assert connected_component_labels(len(keys), index_pairs) == reference_groups(keys)


def test_job_matches_brute_force(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pydict()
    ids = docs["doc_id"]
    keys = list(map(plain_fingerprint, docs["text"]))
    expected = [
        (n, f"{key:016x}", ids[g])
        for n, key, g in zip(ids, keys, reference_groups(keys))
    ]
    assert values(near_duplicates(spark, sample)) == expected


def test_keeps_one_row_per_group_with_nulls_blanks_and_duplicate_ids(spark):
    text, other_text = prose(1, 3000), prose(2)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (None, text.upper()),
        (5, other_text),
    ]
    docs = make_df(
        spark, "documents", [*rows, (8, None), (9, ""), (10, " "), (None, prose(3))]
    )
    assert values(near_duplicate_groups(docs), "doc_id", "component_id") == [
        *[(None, None), (None, 5), (5, 5), (5, 5), (5, 5), (7, 5)],
        *[(8, 8), (9, 8), (10, 8)],
    ]
    deduplicated = values(drop_near_duplicates(docs), "doc_id", "text")
    assert deduplicated == [
        (None, prose(3)),
        *sorted([(5, text), (5, other_text)]),
        (8, None),
    ]


def test_heavy_duplication_does_not_skew_partitions(spark):
    texts = [prose(0) if n % 3 == 0 else prose(n, 8) for n in range(1500)]
    shuffle_join_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.minPartitionNum": "20",
    }
    with session_settings(spark, shuffle_join_conf):
        groups = near_duplicate_groups(
            make_documents_df(spark, texts).repartition(20, "doc_id")
        )
        rows = values(groups.select("component_id", spark_partition_id().alias("task")))
    component_sizes, partition_sizes = map(Counter, zip(*rows))
    assert component_sizes[0] == 500 and len(rows) == 1500
    assert max(partition_sizes.values()) < 150
