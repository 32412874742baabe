"""Audit how term distributions differ between the sources of each language.

Each (language, source) group is a distribution over its language's vocabulary. The audit reports
the pairwise chi-square divergence between sources, and the terms most overrepresented in each
source relative to its language. Integer arithmetic keeps results independent of summation order.

Divergences are computed as a row-wise sparse matrix product (Gustavson, 1978). The vocabulary is
partitioned into shards. Within a shard, each group looks up its terms in an inverted index and
scatter-adds into a dense accumulator with one entry per peer, so posting pairs are never
materialized as rows. Smoothing also gives absent terms a nonzero share (relative frequency). Their
contribution is computed from histograms as a baseline that assumes no two groups have a term in
common, and the scatter-add corrects that baseline for overlapping terms.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from sshsift.llm.arrays import count_distinct_pairs, lengths_to_offsets, spans
from sshsift.llm.term_counts import (
    GROUP_COLUMNS,
    partial_term_counts,
    with_nulls_as_empty,
)
from sshsift.operators.joins import lookup_join
from sshsift.sources.scratch import materialize

# Fixed-point scale for shares. Its square, which bounds a divergence, still fits in a long.
FIXED_POINT_SCALE = 1_000_000_000


@dataclass(frozen=True)
class AuditSettings:
    """Settings for the source divergence audit.

    A term must occur in at least `min_documents` of a language's documents to enter its vocabulary.
    `smoothing` is added to every count, and `top_terms` limits the terms reported per group.
    `shard_postings` is the approximate number of (term, source) postings indexed per task; it does
    not affect results.
    """

    min_documents: int = 3
    smoothing: int = 1
    top_terms: int = 200
    shard_postings: int = 250_000

    def __post_init__(self) -> None:
        if min(self.smoothing, self.shard_postings) < 1:
            raise ValueError("smoothing and shard_postings must be at least 1")


def audit_sources(
    docs: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Return (lang, source, part, item, value, rank) audit rows for (lang, source, text) documents.

    Given smoothing s and vocabulary size V, a term with c of a group's N occurrences has the share
    p = 1 + FIXED_POINT_SCALE * (c + s) // (N + s * V). Its chi-square contribution relative to
    another share q is (p - q)**2 // q.

    - Part 'pair' lists each other source of the language, with contributions summed over all terms.
    - Part 'term' lists the group's most overrepresented terms relative to the language.

    Ranks start at 1 per group and part, ordered by value descending, then by the item's UTF-8
    bytes. A null lang, source or text is treated as an empty string, and texts are never truncated.
    Groups with no terms are still compared; if the vocabulary is empty, all values are 0. Duplicate
    rows count as separate documents. Other columns are ignored, and empty input returns no rows.
    """
    postings = materialize(_build_postings(docs, settings), "postings")
    groups = materialize(_group_sizes(docs, postings), "audit-groups")

    def smoothed_share(count_expr: str, total_expr: str) -> Column:
        numerator = f"CAST({count_expr} + {settings.smoothing} AS DECIMAL(20)) * {FIXED_POINT_SCALE}"
        denominator = f"greatest(1, {total_expr} + {settings.smoothing} * vocabulary)"
        return 1 + expr(f"{numerator} DIV {denominator}")

    shares = lookup_join(postings, groups, GROUP_COLUMNS, "postings").withColumns(
        {
            "share": smoothed_share("uses", "total"),
            "lang_share": smoothed_share("lang_uses", "lang_total"),
        }
    )
    absent_shares = groups.withColumn("share", smoothed_share("0", "total"))
    ranked_pairs = _rank_items(
        _pair_divergences(shares, absent_shares, settings), "pair"
    )
    chi_square = expr("(share - lang_share) * (share - lang_share) DIV lang_share")
    overrepresented = shares.filter("share > lang_share").select(
        *GROUP_COLUMNS, "term", chi_square
    )
    return ranked_pairs.union(
        _rank_items(overrepresented, "term").filter(col("rank") <= settings.top_terms)
    )


def _build_postings(docs: DataFrame, settings: AuditSettings) -> DataFrame:
    """Return one row per group and vocabulary term that occurs in it, using a single shuffle."""
    term_window = Window.partitionBy("lang", "term")
    return (
        partial_term_counts(docs)
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
        .withColumns(
            {
                "lang_uses": F.sum("uses").over(term_window),
                "documents": F.sum("documents").over(term_window),
                "is_first": col("source") == F.min("source").over(term_window),
            }
        )
        .filter(col("documents") >= settings.min_documents)
        .drop("documents")
    )


def _group_sizes(docs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return group-level and language-level counts for every group with at least one document."""
    group_keys = with_nulls_as_empty(docs, *GROUP_COLUMNS)
    lang_window = Window.partitionBy("lang")
    return (
        postings.unionByName(group_keys, allowMissingColumns=True)
        .groupBy(*GROUP_COLUMNS)
        .agg(
            coalesce(F.sum("uses"), lit(0)).alias("total"),
            count("uses").alias("postings"),
            count_if("is_first").alias("vocabulary"),
        )
        .withColumns(
            {
                "lang_total": F.sum("total").over(lang_window),
                "lang_postings": F.sum("postings").over(lang_window),
                "vocabulary": F.sum("vocabulary").over(lang_window),
            }
        )
    )


def _pair_divergences(
    shares: DataFrame, absent: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Compute pairwise source divergences per vocabulary shard and sum them.

    Each shard receives its terms' shares, plus every group's absent-term share as a null-term row.
    """
    num_shards = 1 + floor(col("lang_postings") / settings.shard_postings)
    term_shard = pmod(xxhash64("term"), num_shards).alias("shard")
    all_shards = explode(sequence(lit(0), num_shards - 1))
    return (
        shares.select(*GROUP_COLUMNS, "share", term_shard, "term")
        .union(absent.select(*GROUP_COLUMNS, "share", all_shards, lit(None)))
        .groupBy("lang", "shard")
        .applyInArrow(
            _shard_divergences, "lang string, source string, peer string, value long"
        )
        .groupBy(*GROUP_COLUMNS, "peer")
        .agg(F.sum("value"))
    )


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    items = df.toDF(*GROUP_COLUMNS, "item", "value")
    return items.select(
        *GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _shard_divergences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    baselines = table.filter(table["term"].is_null())
    postings = table.drop_null()
    sources = baselines["source"].combine_chunks()
    matrix = ShareMatrix(
        groups=pc.index_in(postings["source"], sources).to_numpy(),
        terms=postings["term"].combine_chunks().dictionary_encode().indices.to_numpy(),
        shares=postings["share"].to_numpy(),
        absent=baselines["share"].to_numpy(),
    )
    for group_id, source in enumerate(sources):
        key_columns = [
            pa.repeat(key, len(sources)) for key in (table["lang"][0], source)
        ]
        batch = pa.record_batch(
            [*key_columns, sources, matrix.row(group_id)],
            [*GROUP_COLUMNS, "peer", "value"],
        )
        yield batch.filter(np.arange(len(sources)) != group_id)


class ShareMatrix:
    """Sparse group-by-term share matrix. Missing entries default to the group's `absent` share."""

    def __init__(
        self,
        groups: np.ndarray,
        terms: np.ndarray,
        shares: np.ndarray,
        absent: np.ndarray,
    ):
        self._absent = absent
        group_order = np.argsort(groups, kind="stable")
        term_order = np.argsort(terms, kind="stable")
        self._row_offsets = lengths_to_offsets(
            np.bincount(groups, minlength=len(absent))
        )
        self._row_terms = terms[group_order]
        self._row_shares = shares[group_order]
        self._holder_counts = np.bincount(terms)
        self._term_offsets = lengths_to_offsets(self._holder_counts)
        self._holders = groups[term_order]
        self._held_shares = shares[term_order]
        # Most terms are rare, so a group has far fewer distinct shares than terms.
        self._histogram = count_distinct_pairs(groups, shares)

    def row(self, group_id: int) -> np.ndarray:
        """Return the group's divergence from every group over this matrix's terms."""
        accumulator = self._baseline(group_id)
        group_slice = slice(*self._row_offsets[group_id : group_id + 2])
        terms = self._row_terms[group_slice]
        posting_counts = self._holder_counts[terms]
        posting_indices = spans(self._term_offsets[terms], posting_counts)
        peers = self._holders[posting_indices]
        p = np.repeat(self._row_shares[group_slice], posting_counts)
        q = self._held_shares[posting_indices]
        p0 = self._absent[group_id]
        q0 = self._absent[peers]
        np.add.at(
            accumulator,
            peers,
            _chi_square_term(p, q)
            - _chi_square_term(p, q0)
            - _chi_square_term(p0, q)
            + _chi_square_term(p0, q0),
        )
        return accumulator

    def _baseline(self, group_id: int) -> np.ndarray:
        """Return the group's divergences assuming it has no terms in common with any peer."""
        group_ids, shares, term_counts = self._histogram
        both_absent = _chi_square_term(self._absent[group_id], self._absent)
        totals = len(self._holder_counts) * both_absent
        peer_only_delta = (
            _chi_square_term(self._absent[group_id], shares) - both_absent[group_ids]
        )
        np.add.at(totals, group_ids, term_counts * peer_only_delta)
        group_slice = slice(*np.searchsorted(group_ids, [group_id, group_id + 1]))
        for share, term_count in zip(shares[group_slice], term_counts[group_slice]):
            totals += term_count * (_chi_square_term(share, self._absent) - both_absent)
        return totals


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q
