"""Tests that compare the permutation index with brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from sshsift.llm.jobs import nearest_neighbours
from sshsift.llm.neighbours import InvertedFiles, build_index, search_all_lengths
from tests.builders import values
from tests.llm.corpus import make_df


def compute_recall(
    results: list[tuple], vectors: dict[int, list[float]], every: int
) -> float:
    """Return recall@10, asserting that each query has ten sorted rows with correct distances."""
    hits = []
    for query in (vec_id for vec_id in vectors if vec_id % every == 0):
        distances = {
            n: math.dist(vectors[query], v) for n, v in vectors.items() if n != query
        }
        _, ranks, ids, scores = zip(*(row for row in results if row[0] == query))
        assert ranks == tuple(range(1, 11))
        assert scores == pytest.approx([distances[n] for n in ids], rel=1e-12)
        assert list(zip(scores, ids)) == sorted(zip(scores, ids))
        hits += [
            n in ids for n in sorted(distances, key=lambda n: (distances[n], n))[:10]
        ]
    return float(np.mean(hits))


def test_inverted_files_compute_footrule_distance():
    permutations = np.argsort(np.random.default_rng(0).random((50, 20)), axis=1)[:, :6]
    ranks = np.full((50, 20), 6)
    np.put_along_axis(ranks, permutations, np.arange(6)[None], axis=1)
    distances = InvertedFiles(permutations, 20).footrules(permutations[:4])
    assert distances.tolist() == np.abs(ranks - ranks[:4, None]).sum(axis=2).tolist()


def test_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    columns = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"]))
    assert (
        compute_recall(values(nearest_neighbours(spark, data_dir)), vectors, every=100)
        >= 0.9
    )


def test_recall_with_many_shards_and_duplicate_vectors(spark):
    points = np.random.default_rng(1).normal(size=(1500, 8)).astype(np.float32)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = make_df(spark, "embeddings", vectors.items())
    queries = embeddings.filter("vec_id % 4 = 0")
    exact_index = build_index(
        embeddings, pivot_count=128, prefix=16, shard_values=24 * 300
    )
    assert compute_recall(values(exact_index.search(queries)), vectors, every=4) == 1
    tuned_index = exact_index.tuned()
    assert tuned_index.rerank_share < 0.2
    assert compute_recall(values(tuned_index.search(queries)), vectors, every=4) >= 0.9


def test_queries_on_clustered_vectors_probe_few_shards(spark):
    rng = np.random.default_rng(2)
    points = 10 * rng.normal(size=(41, 16))[np.arange(4000) % 41] + rng.normal(
        size=(4000, 16)
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    embeddings = make_df(spark, "embeddings", vectors.items())
    index = build_index(
        embeddings, pivot_count=256, prefix=16, shard_values=32 * 100
    ).tuned()
    # The index has 40 shards in total.
    assert index.visits(index.rows).count() / len(vectors) < 8
    assert (
        compute_recall(
            values(index.search(embeddings.filter("vec_id % 50 = 0"))), vectors, 50
        )
        >= 0.9
    )


def test_shards_probed_grow_sublinearly_with_clustered_table_size(spark):
    def measure_shards_per_query(count: int) -> float:
        rng = np.random.default_rng(3)
        centres = 10 * rng.normal(size=(count // 101, 16))
        points = centres[np.arange(count) % len(centres)] + rng.normal(size=(count, 16))
        points = points.astype(np.float32)
        embeddings = make_df(spark, "embeddings", enumerate(points.tolist()))
        index = build_index(embeddings, prefix=16, shard_values=32 * 100).tuned()
        actual = values(
            index.search(embeddings.filter("vec_id % 100 = 0")), "query_id", "vec_id"
        )
        expected = {
            (query, neighbour)
            for query in range(0, count, 100)
            for neighbour in np.argsort(np.square(points - points[query]).sum(axis=1))[
                1:11
            ]
        }
        assert len(expected.intersection(actual)) >= 0.9 * len(expected)
        return index.visits(index.rows).count() / count

    small = measure_shards_per_query(2_500)
    large = measure_shards_per_query(40_000)
    assert large < 4 * small


def test_search_skips_invalid_vectors_groups_by_dimension_and_breaks_ties_by_lowest_id(
    spark,
):
    valid = [
        (0, [1, 1]),
        (0, [1, 1]),
        (3, [1, 2]),
        (2, [2, 1]),
        (2, [7, 7]),
        (4, [1, 1]),
    ]
    edge_cases = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf], [1, 1, 1]]
    embeddings = make_df(
        spark, "embeddings", [*valid, *enumerate(edge_cases, start=10), (None, [1, 1])]
    )
    embeddings = embeddings.union(make_df(spark, "embeddings", [(5, [1, 1, 3])]))
    result_df = search_all_lengths(
        embeddings, embeddings.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert values(result_df) == [
        (0, 1, 4, 0.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1.0),
        (16, 1, 5, 2.0),
    ]
    with pytest.raises(ValueError, match="2 different lengths"):
        build_index(embeddings)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_too_few_rows_with_conflicting_columns_return_empty_result(spark, rows):
    embeddings = make_df(
        spark, "vec_id long, embedding array<double>, vector int, rank int", rows
    )
    result_df = search_all_lengths(embeddings, embeddings)
    assert (result_df.columns, result_df.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )
