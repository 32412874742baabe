"""Tests generic operators against brute-force results on random data with a hot key and many ties."""

import ipaddress
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, lit

from sshsift.functions.times import MINUTE
from sshsift.operators import ordered
from sshsift.operators.as_of import count_covering_spans, count_within_spans
from sshsift.operators.graphs import connected_components
from sshsift.operators.networks import join_containing_ranges, with_subnet
from sshsift.operators.similarity import SimilarSets
from sshsift.operators.windows import Trailing, peak_windows, with_trailing_counts
from tests.builders import MICROSECOND_IN_MINUTES, at, values

KEYS = ["hot"] * 6 + ["a", "b", "c", "d"]


def test_running_aggregates_match_reference(spark, either_way):
    rng = random.Random(1)
    keys = [*KEYS, None, None, None]
    rows = [
        (n, rng.choice(keys), rng.choice([None] * 60 + [-5, 3, 8])) for n in range(500)
    ]
    value_col = col("value")
    aggregates = {
        "sum": ordered.running_sum(value_col),
        "max": ordered.running_max(value_col),
        "min": ordered.running_min(value_col),
        "before": ordered.previous_non_null(value_col),
    }
    df = spark.createDataFrame(rows, "n int, key string, value int")

    expected = []
    for n, key, current in rows:
        preceding = [v for m, k, v in rows if k == key and m < n and v is not None]
        window_values = preceding if current is None else [*preceding, current]
        extrema = max(window_values, default=None), min(window_values, default=None)
        expected.append(
            (n, sum(window_values), *extrema, preceding[-1] if preceding else None)
        )
    assert (
        values(ordered.with_running(df, ["key"], ["n"], aggregates), "n", *aggregates)
        == expected
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_are_consecutive_with_duplicate_rows(spark, either_way, keys):
    df = spark.range(1000).select(
        lit("hot").alias("key"), (col("id") % 3).alias("value")
    )
    actual = values(
        ordered.with_row_number(df, keys, ["value"], "number"), "number", "value"
    )
    assert actual == list(enumerate(sorted(n % 3 for n in range(1000)), start=1))


def test_only_large_skewed_groups_are_hot(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    assert ordered.find_hot_groups(df, ["key"]).select(df).count() == 1_000_000
    assert not ordered.find_hot_groups(df.limit(30_000), ["key"]).hashes


def test_trailing_counts_match_reference(spark, either_way):
    rng = random.Random(2)
    # The second origin is 1970, so some timestamps fall before the Unix epoch.
    origins = [0, -at(0).timestamp() / 60]
    rows = [
        (
            n,
            rng.choice(KEYS),
            rng.randint(1, 12),
            at(rng.choice(origins)) + (at(minute) - at(0)),
        )
        for n in range(400)
        for minute in [
            rng.randint(-15, 15)
            + rng.choice([0, 0, MICROSECOND_IN_MINUTES, -MICROSECOND_IN_MINUTES])
        ]
    ]
    windows = {
        "short": Trailing(MINUTE),
        "long": Trailing(3 * MINUTE),
        "names": Trailing(3 * MINUTE, distinct="name"),
    }
    df = spark.createDataFrame(
        rows, "n int, key string, name int, event_time timestamp"
    )

    def get_names(key, end, seconds):
        return [
            v
            for _, k, v, t in rows
            if k == key and 0 <= (end - t).total_seconds() <= seconds
        ]

    assert values(with_trailing_counts(df, ["key"], windows), "n", *windows) == [
        (
            n,
            len(get_names(key, t, 60)),
            len(get_names(key, t, 180)),
            len(set(get_names(key, t, 180))),
        )
        for n, key, _, t in rows
    ]


def test_peak_windows_handle_weights_and_ties_within_and_across_slices(
    spark, either_way
):
    rng = random.Random(3)
    keys = [*KEYS, *[None] * 5]
    rows = [
        (
            rng.choice(keys),
            rng.randint(1, 9),
            rng.choice([1, 1, 4]),
            at(second / 60 + jitter),
        )
        for second in rng.choices(range(-200, 200), k=900)
        for jitter in [
            rng.choice([0, 0, MICROSECOND_IN_MINUTES, -MICROSECOND_IN_MINUTES])
        ]
    ]
    thresholds = {
        Trailing(MINUTE): 17,
        Trailing(MINUTE // 30, distinct="name"): 3,
        Trailing(MINUTE // 2, distinct="name", weight="size"): 1,
    }

    def score_window(key, end, window):
        width = timedelta(microseconds=window.width)
        window_rows = [
            row for row in rows if row[0] == key and end - width <= row[3] <= end
        ]
        size = sum(row[2] for row in window_rows) if window.weight else len(window_rows)
        return len({row[1] for row in window_rows}) if window.distinct else size, size

    expected = Counter()
    for key, (index, window) in product(set(keys), enumerate(thresholds)):
        end_times = sorted(row[3] for row in rows if row[0] == key)
        peak_end = max(end_times, key=lambda end: score_window(key, end, window))
        if score_window(key, peak_end, window)[0] >= thresholds[window]:
            expected[key, index, peak_end, *score_window(key, peak_end, window)] += 1
    df = spark.createDataFrame(
        rows, "key string, name int, size long, event_time timestamp"
    )
    assert Counter(values(peak_windows(df, ["key"], thresholds))) == expected


def test_counts_spans_per_point_and_points_per_span(spark, either_way):
    rng = random.Random(3)
    points = [(n, rng.choice(KEYS), rng.randint(0, 20)) for n in range(150)]
    spans = [
        (n, rng.choice(KEYS), *sorted(rng.choices(range(21), k=2))) for n in range(150)
    ]
    points_df = spark.createDataFrame(points, "n int, key string, instant long")
    spans_df = spark.createDataFrame(spans, "n int, key string, start long, end long")
    bounds = col("start"), col("end")

    span_counts_df = count_covering_spans(
        points_df, spans_df, ["key"], *bounds, {"spans": lit(True)}
    )
    assert values(span_counts_df, "n", "spans") == [
        (n, sum(k == key and a <= t <= b for _, k, a, b in spans))
        for n, key, t in points
    ]
    point_counts_df = count_within_spans(
        spans_df, points_df, ["key"], *bounds, "points"
    )
    assert values(point_counts_df, "n", "points") == [
        (n, sum(k == key and a <= t <= b for _, k, t in points))
        for n, key, a, b in spans
    ]


def test_cidr_containment_matches_ipaddress_for_all_prefix_lengths(spark):
    rng = random.Random(4)
    addresses, networks = set(), set()
    for address_cls, bits in (
        (ipaddress.IPv4Address, 32),
        (ipaddress.IPv6Address, 128),
    ):
        base = rng.getrandbits(bits) | 1 << (bits - 1)
        addresses |= {address_cls(base ^ (1 << bit) >> 1) for bit in range(bits + 1)}
        networks |= {
            ipaddress.ip_network((address_cls(base), n), strict=False)
            for n in range(bits + 1)
        }
    address_by_text = {str(address): address for address in addresses}
    for address in addresses:
        address_by_text[
            f"::ffff:{address}" if address.version == 4 else f"{address}%eth0"
        ] = address
    sources_df = spark.createDataFrame(
        [(text,) for text in [*address_by_text, None]], "source_ip string"
    )
    ranges_df = spark.createDataFrame(
        [(str(network),) for network in networks], "cidr string"
    )

    assert values(
        join_containing_ranges(sources_df, ranges_df), "source_ip", "cidr"
    ) == sorted(
        (text, str(net))
        for text, ip in address_by_text.items()
        for net in networks
        if ip in net
    )
    assert values(with_subnet(sources_df.dropna())) == sorted(
        (
            text,
            str(
                ipaddress.ip_network((ip, 24 if ip.version == 4 else 64), strict=False)
            ),
        )
        for text, ip in address_by_text.items()
    )


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(10_000), 500)
    chain = nodes[:300]
    star = nodes[300:498]
    pair = nodes[498:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        tuple(pair),
        tuple(pair),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert values(components_df) == sorted(
        (n, min(g)) for g in (chain, star, pair) for n in g
    )


@pytest.mark.parametrize("limit", [1000, 4])
def test_similar_sets_pairs_and_clusters_match_reference(spark, limit):
    rng = random.Random(6)
    base_sets = [rng.sample(range(60), rng.randint(4, 16)) for _ in range(12)]
    sets = {
        owner: {0, *(item for item in rng.choice(base_sets) if rng.random() < 0.8)}
        | ({1000 + owner} if rng.random() < 0.3 else set())
        for owner in range(150)
    }
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    df = spark.createDataFrame(rows + rows[:50], "owner int, item int")
    similar_sets = SimilarSets(
        df, Fraction(3, 5), min_size=4, shard_items=limit, rare=limit
    )

    eligible_owners = [owner for owner in sets if len(sets[owner]) >= 4]
    expected_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(eligible_owners, 2)
        if 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    assert values(similar_sets.pairs()) == expected_pairs

    labels = {owner: owner for owner in eligible_owners}
    for a, b, _, _ in expected_pairs:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = {
            owner: min_label if label == max_label else label
            for owner, label in labels.items()
        }
    assert values(similar_sets.clusters(crowd=limit), "owner", "cluster") == list(
        labels.items()
    )


def test_small_vocabulary_generates_few_candidate_pairs(spark):
    rng = random.Random(1)
    rows = [
        (owner, item) for owner in range(2000) for item in rng.sample(range(60), 12)
    ]
    similar_sets = SimilarSets(
        spark.createDataFrame(rows, "owner int, item int"), Fraction(3, 5)
    )
    # Of the two million pairs, over a third share one of their rarest items.
    assert similar_sets.candidates().count() < 20_000


def test_signatures_find_pairs_at_similarity_threshold_across_set_sizes(spark):
    rng, sets = random.Random(2), []
    for overlap in range(3, 120, 3):
        for offset in (0, overlap // 3, overlap // 2):
            items = rng.sample(range(1000), overlap * 5 // 3)
            sets += [set(items[: overlap + offset]), set(items[offset:])]
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    similar_sets = SimilarSets(
        spark.createDataFrame(rows, "owner int, item int"), Fraction(3, 5), rare=0
    )
    expected = [(owner, owner + 1, 0.6) for owner in range(0, len(sets), 2)]
    assert values(similar_sets.pairs(), "owner_a", "owner_b", "similarity") == expected


def test_clusters_many_sets_with_shared_vocabulary_without_false_positive_candidates(
    spark,
):
    rng = random.Random(3)
    sets = [rng.sample(range(300), 15) for _ in range(3000)]
    sets += [[*sets[0][:12], 300, 301, 302], [*sets[0][:9], *range(300, 306)]]
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    similar_sets = SimilarSets(
        spark.createDataFrame(rows, "owner int, item int"), Fraction(3, 5)
    )
    assert values(similar_sets.candidates()) == [(0, 3000), (3000, 3001)]
    assert values(similar_sets.clusters().filter("owner != cluster")) == [
        (3000, 15, 0),
        (3001, 15, 0),
    ]


@pytest.mark.parametrize("rare", [0, 3])
def test_mixed_size_sets_yield_exact_pairs_with_few_unrelated_candidates(spark, rare):
    rng = random.Random(4)
    base_sets = [
        rng.sample(range(120), size) for size in (1, 2, 3, 4, 9, 28, 40, 46, 52, 64)
    ]
    sets = [
        {item for item in base if rng.random() < 0.8} or {*base}
        for base in base_sets * 14
    ]
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    df = spark.createDataFrame(rows, "owner int, item int")
    similar_sets = SimilarSets(df, Fraction(3, 5), rare=rare)
    expected = [
        (a, b, len(set_a & set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if 5 * len(set_a & set_b) >= 3 * len(set_a | set_b)
    ]
    assert values(similar_sets.pairs(), "owner_a", "owner_b", "shared") == expected
    unrelated_df = similar_sets.candidates().filter("set_a % 10 != set_b % 10")
    assert unrelated_df.count() < 20


def test_large_unrelated_sets_generate_few_candidate_pairs(spark):
    rng = random.Random(5)
    sets = [rng.sample(range(5000), 300) for _ in range(300)]
    sets.append([*sets[0][:225], *range(5000, 5075)])
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    df = spark.createDataFrame(rows, "owner int, item int")
    similar_sets = SimilarSets(df, Fraction(3, 5), rare=0)
    assert values(similar_sets.pairs()) == [(0, 300, 225, 0.6)]
    assert similar_sets.candidates().count() < 300
