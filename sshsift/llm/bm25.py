"""A BM25 inverted index that evaluates batches of long queries with block-max WAND.

WAND (Broder et al., 2003) skips entries whose term scores cannot sum to the threshold. Block-max
WAND (Ding and Suel, 2011) uses much tighter per-block upper bounds for each term. Here, block
boundaries are aligned across all terms, so whole blocks are pruned first, and the cursors for all
remaining blocks and queries then advance in lockstep.

Common terms have a posting in nearly every block but contribute little to the score. Block pruning
assumes that each entry's lowest-impact terms match, so those long posting lists are only accessed
by seeking and are never scanned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from sshsift.llm.arrays import (
    count_distinct_pairs,
    lengths_to_offsets,
    run_starts,
    slices_within_budget,
    spans,
)
from sshsift.llm.hashing import Sequences

_BLOCK_SIZE = 8
_CURSORS_PER_BATCH = 1 << 18
# An entry's low-impact ("light") terms sum to at most this fraction of the threshold.
_LIGHT_SHARE = 0.3
# Tolerance so that rounding never pushes an upper bound below a score that meets the threshold.
_EPSILON = 1e-9
# Impacts are quantized to multiples of this, so sums are exact and independent of cursor order.
_QUANTUM = 2.0**-40

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Statistics:
    """Collection-wide BM25 statistics. An index may hold only one shard of the collection."""

    entry_count: int
    word_count: int
    # The shard's vocabulary in ascending order, and each word's collection-wide document frequency.
    words: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, entries: Sequences) -> "Statistics":
        vocabulary, terms = np.unique(entries.values, return_inverse=True)
        doc_freqs = np.bincount(count_distinct_pairs(terms, entries.owners)[0])
        return cls(len(entries.lengths), len(entries.values), vocabulary, doc_freqs)


class Bm25Index:
    """A BM25 index with scores normalized by each entry's score when all its terms match.

    Normalization lets a single threshold apply to both short and long entries.
    """

    def __init__(
        self,
        entries: Sequences,
        threshold: float,
        statistics: Statistics | None = None,
        k1: float = 1.2,
        b: float = 0.75,
    ):
        self._threshold = threshold - _EPSILON
        statistics = statistics or Statistics.of(entries)
        vocabulary = statistics.words
        entry_count = statistics.entry_count
        self._vocabulary = pd.Index(vocabulary)
        self._blocks = -(-len(entries.lengths) // _BLOCK_SIZE)

        terms, self._entries, term_freqs = count_distinct_pairs(
            self.terms_of(entries.values), entries.owners
        )
        doc_freqs = statistics.holders[terms]
        relative_length = (
            entries.lengths[self._entries] * entry_count / max(1, statistics.word_count)
        )
        weights = np.log1p((entry_count - doc_freqs + 0.5) / (doc_freqs + 0.5))
        weights *= (
            term_freqs * (k1 + 1) / (term_freqs + k1 * (1 - b + b * relative_length))
        )
        normalized_weights = (
            weights / np.bincount(self._entries, weights)[self._entries]
        )
        self._impacts = np.ceil(normalized_weights / _QUANTUM) * _QUANTUM
        self._posting_keys = terms * self._blocks * _BLOCK_SIZE + self._entries

        # A run is the postings of one term within one block.
        starts = run_starts(self._posting_keys // _BLOCK_SIZE)
        self._run_offsets = np.append(starts, len(terms))
        self._run_keys = self._posting_keys[starts] // _BLOCK_SIZE
        self._run_maxima = np.maximum.reduceat(self._impacts, starts)

        self._light_bound = _LIGHT_SHARE * threshold
        impact_order = np.lexsort((self._impacts, self._entries))
        cumulative_impacts = np.empty(len(terms))
        cumulative_impacts[impact_order] = _segmented_cumsum(
            self._impacts[impact_order], run_starts(self._entries[impact_order])
        )
        heavy_maxima = np.maximum.reduceat(
            self._impacts * (cumulative_impacts > self._light_bound), starts
        )
        self._heavy_maxima = heavy_maxima[heavy_maxima > 0]
        heavy_terms, self._heavy_blocks = np.divmod(
            self._run_keys[heavy_maxima > 0], self._blocks
        )
        self._first_heavy = np.searchsorted(heavy_terms, np.arange(len(vocabulary) + 1))
        self._heavy_counts = np.diff(self._first_heavy)

    def terms_of(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each word hash, or -1 if it is out of vocabulary."""
        return self._vocabulary.get_indexer(word_hashes)

    def search(self, queries: np.ndarray, terms: np.ndarray) -> Iterator[Hits]:
        """Yield all (query, entry, score) hits meeting the threshold, given (query, term) pairs."""
        queries, terms, _ = count_distinct_pairs(queries, terms)
        term_counts = np.bincount(queries)
        term_offsets = lengths_to_offsets(term_counts)
        # A cell is a (query, block) pair.
        candidate_cells = np.concatenate(
            [queries[:0], *self._live_cells(queries, terms)]
        )
        for batch in slices_within_budget(
            term_counts[candidate_cells // self._blocks], _CURSORS_PER_BATCH
        ):
            batch_queries = candidate_cells[batch] // self._blocks
            cells = np.repeat(candidate_cells[batch], term_counts[batch_queries])
            target_keys = (
                terms[spans(term_offsets[batch_queries], term_counts[batch_queries])]
                * self._blocks
            )
            target_keys += cells % self._blocks
            runs = np.searchsorted(self._run_keys, target_keys)
            exists = self._run_keys.take(runs, mode="clip") == target_keys
            for cell, entry, score in self._wand(cells[exists], runs[exists]):
                yield cell // self._blocks, entry, score

    def _live_cells(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the candidate cells whose block-max upper bound meets the threshold."""
        run_counts = self._heavy_counts[terms]
        query_costs = np.bincount(queries, run_counts).astype(np.int64) + self._blocks
        for batch in slices_within_budget(query_costs, _CURSORS_PER_BATCH):
            pairs = slice(*np.searchsorted(queries, [batch.start, batch.stop]))
            runs = spans(self._first_heavy[terms[pairs]], run_counts[pairs])
            cells = np.repeat(
                (queries[pairs] - batch.start) * self._blocks, run_counts[pairs]
            )
            upper_bounds = np.bincount(
                cells + self._heavy_blocks[runs], self._heavy_maxima[runs]
            )
            is_candidate = upper_bounds >= self._threshold - self._light_bound
            yield batch.start * self._blocks + np.flatnonzero(is_candidate)

    def _wand(self, cells: np.ndarray, runs: np.ndarray) -> Iterator[Hits]:
        """Run WAND with one cursor per (cell, run). Each step scores one pivot entry per cell."""
        no_pivot = self._blocks * _BLOCK_SIZE
        cursors = np.stack([cells, runs, self._run_offsets[runs]])
        while cursors.size:
            cursors = cursors[:, np.lexsort((self._entries[cursors[2]], cursors[0]))]
            cells, runs, postings = cursors
            entries = self._entries[postings]
            upper_bounds = self._run_maxima[runs]
            starts = run_starts(cells)

            # The pivot is the first entry at which the cumulative upper bound meets the threshold.
            meets_threshold = _segmented_cumsum(upper_bounds, starts) >= self._threshold
            cell_pivots = np.minimum.reduceat(
                np.where(meets_threshold, entries, no_pivot), starts
            )
            cursor_pivots = np.repeat(cell_pivots, np.diff(starts, append=len(cells)))

            target_keys = self._posting_keys[postings] - entries + cursor_pivots
            postings = np.maximum(
                postings, np.searchsorted(self._posting_keys, target_keys)
            )
            is_on_pivot = self._posting_keys.take(postings, mode="clip") == target_keys
            is_on_pivot &= cursor_pivots < no_pivot
            impacts = self._impacts.take(postings, mode="clip")
            scores = np.add.reduceat(impacts * is_on_pivot, starts)
            is_hit = scores >= self._threshold
            yield cells[starts][is_hit], cell_pivots[is_hit], scores[is_hit]

            cursors[2] = postings + is_on_pivot
            cursors = cursors[
                :,
                (cursor_pivots < no_pivot) & (cursors[2] < self._run_offsets[runs + 1]),
            ]


def _segmented_cumsum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return cumulative sums that reset at each index in `starts`."""
    sums = np.cumsum(values)
    return sums - np.repeat(
        sums[starts] - values[starts], np.diff(starts, append=len(values))
    )
