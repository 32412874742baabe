"""Tests for quartile digests: parity with a reference version and near-duplicate detection."""

import random
import tracemalloc
import zlib
from collections import Counter
from itertools import product
from math import floor, log2

import pytest
from pyspark.sql.functions import count_distinct

from sshsift.llm.fingerprints import (
    MULTIPLIERS,
    TRIPLETS,
    QuartileDigest,
    with_fingerprint,
)
from sshsift.llm.jobs import document_fingerprints, read_corpus_table
from tests.builders import values
from tests.llm.corpus import make_documents_df, make_df, prose

EDGE_CASE_TEXTS = [
    "",
    "a",
    "ab",
    "\0\0\0",
    "a" * 999,
    "日本語😀",
    prose(1, 3),
    prose(2),
    prose(3, 9000),
]


def reference_digest(text: str, buckets: int = 256) -> str:
    data = text.encode()
    padded, counts = bytes(4) + data, Counter()
    for start, (salt, (first, second)) in product(
        range(len(data)), enumerate(TRIPLETS)
    ):
        window = padded[start : start + 5]
        value = int.from_bytes([salt, window[first], window[second], window[4]])
        value = value * MULTIPLIERS[0] % 2**32
        value = (value ^ value >> 15) * MULTIPLIERS[1] % 2**32
        counts[value * buckets >> 32] += 1
    sorted_counts = sorted(counts[bucket] for bucket in range(buckets))
    quartiles = [sorted_counts[buckets * n // 4 - 1] for n in (1, 2, 3)]
    levels = [sum(counts[bucket] > q for q in quartiles) for bucket in range(buckets)]
    ratios = "".join(f"{15 * q // max(1, quartiles[2]):x}" for q in quartiles[:2])
    bits = "".join(str(level >> shift & 1) for shift in (1, 0) for level in levels)
    header = f"{floor(8 * log2(len(data) + 1)):02x}{ratios}{zlib.crc32(data) % 256:02x}"
    return f"{header}{int(bits, 2):0{buckets // 2}x}"


def reference_difference(left: str, right: str) -> float:
    def decode_levels(digest: str) -> list[int]:
        bits = "".join(f"{int(digit, 16):04b}" for digit in digest[6:])
        return [int(high + low, 2) for high, low in zip(bits, bits[len(bits) // 2 :])]

    length, q1, q2, checksum = (
        abs(int(left[a:b], 16) - int(right[a:b], 16))
        for a, b in [(0, 2), (2, 3), (3, 4), (4, 6)]
    )
    pairs = list(zip(decode_levels(left), decode_levels(right)))
    body = sum(abs(a - b) for a, b in pairs) / max(1, sum(map(max, pairs)))
    return (
        0.8 * body + 0.15 * min(1, length / 16) + (q1 + q2) / 750 + (checksum > 0) / 100
    )


def compute_differences(spark, pairs, digest=QuartileDigest()) -> list[float]:
    df = make_df(
        spark, "n int, a string, b string", ((n, *pair) for n, pair in enumerate(pairs))
    )
    return [
        value
        for _, value in values(df.select("n", digest.difference("a", "b").alias("d")))
    ]


@pytest.mark.parametrize("buckets", [64, 256])
def test_digests_and_differences_match_reference(spark, buckets):
    digest = QuartileDigest(buckets)
    result = with_fingerprint(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, None]), digest=digest
    )
    digests = [value for _, value in values(result, "doc_id", "fingerprint")]
    assert digests == [
        reference_digest(text, buckets) for text in [*EDGE_CASE_TEXTS, ""]
    ]
    assert set(digests[-1]) == {"0"}
    pairs = list(product(digests, repeat=2))
    expected = [reference_difference(*pair) for pair in pairs]
    assert compute_differences(spark, pairs, digest) == pytest.approx(expected)


def test_difference_is_a_bounded_metric(spark):
    digests = [*QuartileDigest().of_texts(EDGE_CASE_TEXTS)["digest"], "f" * 134]
    pairs = list(product(digests, repeat=2))
    dist = dict(zip(pairs, compute_differences(spark, pairs)))
    assert max(dist.values()) == 1
    assert all(
        (dist[a, b] == 0) == (a == b) and dist[a, b] == dist[b, a] for a, b in pairs
    )
    assert all(
        dist[a, c] <= dist[a, b] + dist[b, c] + 1e-12
        for a, b, c in product(digests, repeat=3)
    )
    assert compute_differences(spark, [(digests[0], None), (digests[0], "00")]) == [
        None,
        None,
    ]


def test_difference_increases_with_edit_rate(spark):
    def perturb(edit_rate: float) -> str:
        rng = random.Random(0)
        return " ".join(
            b if rng.random() < edit_rate else a for a, b in zip(words, replacements)
        )

    words = prose(1, 400).split()
    replacements = prose(2, 400).split()
    original, *edits = QuartileDigest().of_texts(
        [*map(perturb, (0, 0.01, 0.1, 0.5, 1))]
    )["digest"]
    distances = compute_differences(spark, [(original, edit) for edit in edits])
    assert 0 < distances[0] < 0.1 < distances[-1] and distances == sorted(distances)


def test_digest_covers_entire_long_text_with_bounded_memory():
    text = "ab" * 2_000_000
    tracemalloc.start()
    (digest,) = QuartileDigest().of_texts([text])["digest"]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 3 * len(text)
    assert digest[6:] != QuartileDigest().of_texts([text[:-1] + "c"])["digest"][0][6:]


def test_job_assigns_same_fingerprint_to_duplicates(spark, sample):
    docs = read_corpus_table(spark, sample, "documents")
    joined = document_fingerprints(spark, sample).join(docs, "doc_id")
    distinct_counts = count_distinct("text"), count_distinct("text", "fingerprint")
    n_texts, n_pairs = joined.agg(*distinct_counts).first()
    assert n_texts == n_pairs < joined.count() == docs.count()


def test_rejects_non_power_of_two_bucket_count():
    with pytest.raises(ValueError, match="power of two"):
        QuartileDigest(100)
