"""Approximate nearest neighbours with a permutation index (Amato and Savino, 2008).

Nearby points rank their nearest pivots in a similar order. An inverted index stores each vector
under its nearest pivots, along with their ranks. A query scans the posting lists of its own pivots,
ranks candidates by Spearman's footrule, and computes exact distances only for the top candidates.

The pivot count grows with the square root of the row count. Pivots are sorted by their own
permutation prefixes so that nearby pivots are adjacent. Vectors are ordered by nearest pivot and
split into equal-sized shards, so a skewed pivot spans many shards. Queries are routed in blocks to
the shards of their nearest pivots. Neither side is ever broadcast.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from sshsift.functions.times import floor_div
from sshsift.llm.arrays import lengths_to_offsets, slices_within_budget, spans
from sshsift.llm.fitting import bounded_sample
from sshsift.llm.workers import ship_library
from sshsift.operators.joins import skew_join
from sshsift.sources.scratch import materialize

_PIVOTS_PER_SQRT_ROWS = 4
# The pivots are sent to every task, so cap the total number of values they contain.
_MAX_PIVOT_VALUES = 1 << 23
_VALUES_PER_BATCH = 1 << 20
_SEARCH_RESULT_SCHEMA = (
    "query_id long, vec_id long, score double, depth double, home int"
)


@dataclass(frozen=True)
class Pivots:
    """Sampled reference points. Each vector is encoded by its `prefix` nearest pivots."""

    points: np.ndarray
    prefix: int

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add a `pivots` column, ordered nearest first, to (vec_id, vector) rows."""
        ship_library(vectors.sparkSession)
        return vectors.mapInArrow(
            self._encoded, f"{vectors.schema.toDDL()}, pivots array<int>"
        )

    def nearest(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the vectors' permutation prefixes in batches."""
        squared_norms = np.square(self.points).sum(axis=1)
        batch_size = max(1, _VALUES_PER_BATCH // len(self.points))
        for start in range(0, len(vectors), batch_size):
            distance_scores = squared_norms - 2 * (
                vectors[start : start + batch_size] @ self.points.T
            )
            yield _smallest_k_indices(distance_scores, self.prefix).astype(np.int32)

    def _encoded(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prefixes in self.nearest(_to_matrix(batch["vector"])):
                rows = batch[: len(prefixes)]
                batch = batch[len(prefixes) :]
                pivot_lists = pa.FixedSizeListArray.from_arrays(
                    prefixes.ravel(), self.prefix
                )
                yield rows.append_column(
                    "pivots", pivot_lists.cast(pa.list_(pa.int32()))
                )


class InvertedFiles:
    """Inverted index for one shard, mapping each pivot to its (row, rank) postings."""

    def __init__(self, permutations: np.ndarray, pivot_count: int) -> None:
        self._count, self._prefix = permutations.shape
        postings = np.argsort(permutations, axis=None, kind="stable")
        self._rows, self._ranks = np.divmod(postings, self._prefix)
        self.lengths = np.bincount(permutations.ravel(), minlength=pivot_count)
        self._starts = lengths_to_offsets(self.lengths)

    def footrules(self, permutations: np.ndarray) -> np.ndarray:
        """Return the sum of absolute rank differences for each (query, row) pair.

        A pivot that is missing from a prefix is ranked immediately after that prefix.
        """
        lengths = self.lengths[permutations.ravel()]
        postings = spans(self._starts[permutations.ravel()], lengths)
        query_idx, query_ranks = (
            np.repeat(indices, lengths) for indices in np.indices(permutations.shape)
        )
        pair_idx = query_idx * self._count + self._rows[postings]
        row_ranks = self._ranks[postings]
        weights = self._prefix - np.maximum(query_ranks, row_ranks)
        similarity = np.bincount(pair_idx, weights, len(permutations) * self._count)
        return self._prefix * (self._prefix + 1) - 2 * similarity.reshape(
            -1, self._count
        )


@dataclass(frozen=True)
class PermutationIndex:
    """Sharded index over `rows`, a materialized (vec_id, vector, pivots) table.

    In the global row order, rows nearest to pivot p occupy `offsets[p]` up to `offsets[p + 1]`. A
    search scans the shards of a query's `probes` nearest pivots, or all shards if `probes` is None.
    In each shard, the top `rerank_share` fraction by footrule is reranked by exact distance. The
    defaults give an exact search.
    """

    pivots: Pivots
    rows: DataFrame
    offsets: list[int]
    shard_rows: int
    probes: int | None = None
    rerank_share: float = 1.0

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Search for the k nearest neighbours of each (vec_id, embedding) query.

        The result has columns (query_id, rank, vec_id, score). The score is the double-precision
        Euclidean distance, with ties broken by the smaller ID. A query never matches its own ID; if
        there are fewer than k other rows, all are returned. Queries that `build_index` would drop
        have no results, and a dimension mismatch raises ValueError.
        """
        has_rows = lit(len(self.pivots.points) > 0)
        vectors = materialize(
            _clean_embeddings(queries.filter(has_rows)), "query-vectors"
        )
        if _lengths(vectors).keys() - {self.pivots.points.shape[1]}:
            raise ValueError("the queries have another length than the indexed vectors")
        routed_queries = materialize(self.visits(vectors), "visits")
        return self._nearest(routed_queries, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def tuned(
        self, k: int = 10, target_recall: float = 0.97, sample_size: int = 200
    ) -> "PermutationIndex":
        """Return the index with the lowest `probes` and `rerank_share` that meet `target_recall`.

        Recall is measured against brute force, with up to `sample_size` indexed vectors as queries.
        """
        ids = bounded_sample(
            self.rows.select(lit("trial").alias("use"), "vec_id"), sample_size
        )
        sample = self.rows.join(broadcast(ids), "vec_id", "left_semi").drop("pivots")
        sample = materialize(sample, "trials")
        exact_index = replace(self, probes=None, rerank_share=1.0)
        ground_truth = exact_index._nearest(exact_index.visits(sample), k).collect()
        if not ground_truth:
            return self
        required_probes = []
        all_pivots = replace(self.pivots, prefix=len(self.pivots.points))
        for vec_id, vector in sample.collect():
            (permutation,) = next(all_pivots.nearest(np.array([vector])))
            neighbour_pivots = [
                row.home for row in ground_truth if row.query_id == vec_id
            ]
            required_probes += (1 + np.argsort(permutation)[neighbour_pivots]).tolist()
        # Split the allowed recall loss evenly between the probe and rerank limits.
        requirements = [required_probes, [row.depth for row in ground_truth]]
        probes, rerank_share = np.quantile(
            requirements, (1 + target_recall) / 2, axis=1
        ).tolist()
        return replace(self, probes=math.ceil(probes), rerank_share=rerank_share)

    def visits(self, vectors: DataFrame) -> DataFrame:
        """Add `pivots` to each (vec_id, vector) query and emit one row per `shard` to search."""
        probe_pivots = replace(
            self.pivots, prefix=max(self.pivots.prefix, self.probes or 0)
        )
        if self.probes is None:
            shards = sequence(lit(0), self._shard_at(lit(max(0, self.offsets[-1] - 1))))
        else:
            shard_ranges = transform(
                F.slice("pivots", 1, self.probes),
                lambda pivot: sequence(*map(self._shard_at, self._places_of(pivot))),
            )
            shards = array_distinct(flatten(shard_ranges))
        prefix = F.slice("pivots", 1, self.pivots.prefix).alias("pivots")
        encoded = probe_pivots.encode(vectors.select("vec_id", "vector"))
        return encoded.select(
            "vec_id", "vector", prefix, explode(shards).alias("shard")
        )

    def _places_of(self, pivot: Column) -> tuple[Column, Column]:
        """Return the first and last global positions of the rows assigned to a pivot."""
        offsets = from_json(lit(json.dumps(self.offsets)), "array<long>")
        return offsets[pivot], offsets[pivot + 1] - 1

    def _shard_at(self, position: Column) -> Column:
        row_count = max(1, self.offsets[-1])
        return floor_div(
            position, math.ceil(row_count / math.ceil(row_count / self.shard_rows))
        )

    def _nearest(self, routed_queries: DataFrame, k: int) -> DataFrame:
        first, last = self._places_of(col("pivots")[0])
        sharded_rows = self.rows.withColumn(
            "shard", self._shard_at(first + _hash_bucket(last - first + 1))
        )
        block_count = floor_div(count("*"), self.shard_rows) + 1
        blocks = materialize(
            routed_queries.groupBy("shard").agg(block_count.alias("block")), "blocks"
        )
        block_ids = explode(sequence(lit(0), col("block") - 1))
        index_side = skew_join(sharded_rows, blocks, ["shard"]).withColumn(
            "block", block_ids
        )
        query_side = skew_join(routed_queries, blocks, ["shard"]).withColumn(
            "block", _hash_bucket(col("block"))
        )
        search = partial(_search_shard, len(self.pivots.points), k, self.rerank_share)
        # The search is CPU-bound, so Spark must not coalesce partitions based on their data size.
        num_partitions = int(
            routed_queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        index_side, query_side = (
            side.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
            for side in (index_side, query_side)
        )
        matches = index_side.cogroup(query_side).applyInArrow(
            lambda shard, queries: search(shard, queries), _SEARCH_RESULT_SCHEMA
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return matches.withColumn("rank", rank).filter(col("rank") <= k)


def build_index(
    embeddings: DataFrame,
    pivot_count: int | None = None,
    prefix: int = 64,
    shard_values: int = 1 << 19,
) -> PermutationIndex:
    """Index (vec_id, embedding) rows of one dimension; see `search_all_lengths` for mixed input.

    At most `pivot_count` rows are sampled as pivots. The default is four times the square root of
    the row count, capped at 64 MB. Rows with a null ID are dropped, as are vectors that are null,
    empty or all zeros, or contain a null or non-finite value. Duplicate IDs keep the
    lexicographically smallest vector. Other columns are ignored, and empty input yields an index
    that returns no results. Each shard and each query block holds about `shard_values` values.
    """
    vectors = materialize(_clean_embeddings(embeddings), "vectors")
    dimension_counts = _lengths(vectors) or {1: 0}
    if len(dimension_counts) > 1:
        raise ValueError(f"the vectors have {len(dimension_counts)} different lengths")
    ((dimension, row_count),) = dimension_counts.items()
    default_pivot_count = max(
        1,
        min(
            _PIVOTS_PER_SQRT_ROWS * math.isqrt(row_count),
            _MAX_PIVOT_VALUES // dimension,
        ),
    )
    ids = bounded_sample(vectors.select("vec_id"), pivot_count or default_pivot_count)
    sample = vectors.join(broadcast(ids), "vec_id").toArrow()["vector"]
    points = np.asarray(pc.list_flatten(sample), np.float64).reshape(-1, dimension)
    points = _sort_by_permutation_prefix(np.unique(points, axis=0))
    pivots = Pivots(points, min(prefix, len(points)))
    rows = materialize(pivots.encode(vectors), "permutation-index")
    rows_per_pivot = dict(rows.groupBy(col("pivots")[0]).count().collect())
    offsets = lengths_to_offsets(
        [rows_per_pivot.get(pivot, 1) for pivot in range(len(points))]
    ).tolist()
    return PermutationIndex(
        pivots, rows, offsets, max(1, shard_values // (dimension + prefix))
    )


def search_all_lengths(
    embeddings: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Build, tune and search a separate index for each vector dimension in `queries`.

    Distance is undefined across dimensions, so a query only matches vectors of the same dimension.
    """
    results = []
    for dimension in _lengths(_clean_embeddings(queries)) or [0]:
        has_dimension = size("embedding") == dimension
        results.append(
            build_index(embeddings.filter(has_dimension))
            .tuned(k)
            .search(queries.filter(has_dimension), k)
        )
    return reduce(DataFrame.union, results)


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        embeddings.filter(isnotnull("vec_id") & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("vector"))
    )


def _lengths(vectors: DataFrame) -> dict[int, int]:
    return dict(vectors.groupBy(size("vector")).count().collect())


def _sort_by_permutation_prefix(points: np.ndarray) -> np.ndarray:
    """Sort points by permutation prefix, using a small subset of the points as pivots."""
    if not len(points):
        return points
    pivot_points = points[:: math.isqrt(len(points))]
    prefixes = np.vstack(
        [*Pivots(pivot_points, min(4, len(pivot_points))).nearest(points)]
    )
    return points[np.lexsort(prefixes.T[::-1])]


def _hash_bucket(bucket_count: Column) -> Column:
    return pmod(xxhash64(lit("place"), "vec_id"), bucket_count)


def _search_shard(
    pivot_count: int, k: int, rerank_share: float, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return each query's k nearest neighbours in one shard, with statistics for tuning.

    `depth` is the fraction of the shard ranked ahead of the neighbour by footrule, and `home` is
    the neighbour's nearest pivot.
    """
    results = [
        tuple(
            np.empty(0, dtype) for dtype in (np.int64, np.int64, float, float, np.int32)
        )
    ]
    if len(shard) and len(queries):
        ids, vectors, permutations = _to_numpy_arrays(shard.sort_by("vec_id"))
        query_ids, query_vectors, query_permutations = _to_numpy_arrays(queries)
        inverted_index = InvertedFiles(permutations, pivot_count)
        tie_break = np.arange(len(ids)) / len(ids)
        rerank_count = min(len(ids), 1 + max(k, math.ceil(rerank_share * len(ids))))
        posting_counts = inverted_index.lengths[query_permutations].sum(axis=1)
        query_costs = posting_counts + len(ids) + rerank_count * vectors.shape[1]
        for batch in slices_within_budget(query_costs, _VALUES_PER_BATCH):
            candidates = _smallest_k_indices(
                inverted_index.footrules(query_permutations[batch]) + tie_break,
                rerank_count,
            )
            distances = np.sqrt(
                np.square(vectors[candidates] - query_vectors[batch, None]).sum(axis=2)
            )
            # Keep k + 1 candidates, since a query may match itself.
            cutoffs = np.partition(distances, min(k, rerank_count - 1))[
                :, min(k, rerank_count - 1), None
            ]
            query_idx, rank = np.nonzero(
                (distances <= cutoffs) & (ids[candidates] != query_ids[batch, None])
            )
            order = np.lexsort(
                (candidates[query_idx, rank], distances[query_idx, rank], query_idx)
            )
            top_k = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            query_idx, rank = query_idx[top_k], rank[top_k]
            row_idx = candidates[query_idx, rank]
            score = distances[query_idx, rank]
            depth = rank / len(ids)
            results.append(
                (
                    query_ids[batch][query_idx],
                    ids[row_idx],
                    score,
                    depth,
                    permutations[row_idx, 0],
                )
            )
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.table(columns, names=["query_id", "vec_id", "score", "depth", "home"])


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's k smallest values, smallest first, without a full sort."""
    indices = np.argpartition(values, k - 1)[:, :k]
    return np.take_along_axis(
        indices, np.argsort(np.take_along_axis(values, indices, 1)), 1
    )


def _to_numpy_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _to_matrix(rows["vector"]).astype(np.float64)
    return rows["vec_id"].to_numpy(), vectors, _to_matrix(rows["pivots"])


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)
