"""Benchmark leak criteria and leak detection against a single index.

Every passage of a text is a BM25 query. Retrieval ignores word order, so each candidate item is
then verified: its question and answer must appear near the passage in their original word order.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from sshsift.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    slices_within_budget,
    spans,
)
from sshsift.llm.bm25 import Bm25Index, Statistics
from sshsift.llm.hashing import Sequences, ngram_hashes, hash_words_in_batches

# Items are indexed as entries of STRIDE words with 50% overlap, so a quotation covers most of an
# entry. Passages are twice as long and start at every multiple of STRIDE, so any copy of an entry
# is fully contained in at least one passage.
STRIDE = 16
# Number of strides of context used for verification on each side of a passage.
MARGIN = 2
LEAK_SCHEMA = """
    item_id long, bm25_share double, question_overlap double, answer_overlap double,
    longest_quote int
"""
_WORDS_PER_BATCH = 1 << 17

# (item_id, question, answer)
Item = tuple[int | None, str | None, str | None]


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and size limits for leak detection.

    An item is retrieved if a passage reaches `min_bm25_share` of the full BM25 score of one of its
    index entries. A retrieved item counts as leaked if any of the following holds:

    - Its question and answer both reach `min_overlap`, the fraction of their words covered by
      n-grams of length `run_words` that also occur in the text. A shorter part is a single n-gram.
    - The full item is quoted, regardless of length, or its full question is quoted and has at least
      `run_words` words.
    - At least `min_quote` consecutive words are quoted.

    In scripts without spaces, each character is a token and counts as half a word in a quotation.
    `index_bytes` is the amount of benchmark data per index, and `router_bytes` caps the Bloom
    filter that routes texts to index shards. Neither affects the results.
    """

    min_bm25_share: float = 0.5
    min_overlap: float = 0.6
    run_words: int = 4
    min_quote: int = 13
    index_bytes: int = 4 << 20
    router_bytes: int = 64 << 20


class HashedItems:
    """Benchmark items tokenized into word hashes."""

    def __init__(self, items: Sequence[Item]) -> None:
        self.ids = [item[0] for item in items]
        # Questions and answers are interleaved.
        self._parts = tokenize_for_leak_detection(
            [part or "" for item in items for part in item[1:]]
        )
        self.wholes = Sequences(self._parts.values, self._parts.offsets[::2])

    def parts(self, item_idx: int) -> tuple[np.ndarray, np.ndarray]:
        return self._parts[2 * item_idx], self._parts[2 * item_idx + 1]

    def entries(self) -> tuple[np.ndarray, Sequences]:
        """Split items into overlapping entries and return each entry's item index and words."""
        item_lengths = self.wholes.lengths
        step = STRIDE // 2
        entry_counts = np.where(
            item_lengths > 0, np.maximum(1, (item_lengths - 1) // step), 0
        )
        item_indices = lengths_to_parent_indices(entry_counts)
        lengths = np.minimum(item_lengths[item_indices], STRIDE)
        starts = np.minimum(
            step * spans(np.zeros_like(entry_counts), entry_counts),
            item_lengths[item_indices] - lengths,
        )
        return item_indices, self.wholes.cut(
            self.wholes.offsets[item_indices] + starts, lengths
        )

    def run_widths(self, ngram_size: int) -> np.ndarray:
        """Return, per item, the minimum n-gram length that a text must share to leak it."""
        question_lengths = self._parts.lengths[::2]
        return np.minimum(
            ngram_size,
            np.where(question_lengths > 0, question_lengths, self.wholes.lengths),
        )


class LeakDetector:
    """Retrieves candidate items from a BM25 index and verifies them by n-gram overlap."""

    def __init__(
        self,
        items: HashedItems,
        settings: LeakSettings,
        statistics: Statistics | None = None,
    ) -> None:
        self._items, self._settings = items, settings
        self._run_widths = items.run_widths(settings.run_words).tolist()
        widths = set(self._run_widths) - {0}
        self._runs = {
            width: ngram_hashes(items.wholes.values, range(width)) for width in widths
        }
        self._entry_items, entries = items.entries()
        self._index = Bm25Index(entries, settings.min_bm25_share, statistics)

    def in_texts(self, texts: list[str]) -> dict[str, list[list[tuple]]]:
        leaks_by_text: list[list[tuple]] = [[] for _ in texts]
        for text_idx, leak in self.in_words(tokenize_for_leak_detection(texts)):
            leaks_by_text[text_idx].append(leak)
        return {"leaks": leaks_by_text}

    def in_words(self, words: Sequences) -> Iterator[tuple[int, tuple]]:
        """Yield (text index, LEAK_SCHEMA values) for each item leaked by a tokenized text."""

        @lru_cache(maxsize=1 << 12)
        def get_passage_ngrams(text_idx: int, start: int, width: int) -> set[int]:
            return set(
                ngram_hashes(
                    words[text_idx][start : start + 2 * STRIDE], range(width)
                ).tolist()
            )

        for (text_idx, item_idx), scores in self._retrieve(words).items():
            width, offsets = self._run_widths[item_idx], self._items.wholes.offsets
            item_ngrams = self._runs[width][
                offsets[item_idx] : offsets[item_idx + 1] - width + 1
            ].tolist()
            starts = [
                start
                for start in scores
                if not get_passage_ngrams(text_idx, start, width).isdisjoint(
                    item_ngrams
                )
            ]
            if starts:
                excerpt = extract_excerpt(
                    words[text_idx], np.array(starts) // STRIDE, MARGIN, MARGIN + 1
                )
                if metrics := self._verify(item_idx, excerpt):
                    score = min(1.0, max(map(scores.get, starts)))
                    yield text_idx, (self._items.ids[item_idx], score, *metrics)

    def _retrieve(self, words: Sequences) -> dict[tuple[int, int], dict[int, float]]:
        """Map each retrieved (text index, item index) to {passage offset in text: best score}."""
        text_indices, starts, lengths = words.passages(STRIDE)
        starts_in_text = starts - words.offsets[text_indices]
        candidates = defaultdict(dict)
        for chunk in slices_within_budget(lengths, _WORDS_PER_BATCH):
            chunk_start = starts[chunk][0]
            chunk_end = starts[chunk][-1] + lengths[chunk][-1]
            terms = self._index.terms_of(words.values[chunk_start:chunk_end])
            terms = terms[spans(starts[chunk] - chunk_start, lengths[chunk])]
            for hits in self._index.search(
                lengths_to_parent_indices(lengths[chunk])[terms >= 0], terms[terms >= 0]
            ):
                passages = hits[0] + chunk.start
                item_indices = self._entry_items[hits[1]]
                columns = (
                    text_indices[passages],
                    item_indices,
                    starts_in_text[passages],
                    hits[2],
                )
                for text_idx, item_idx, start, score in zip(
                    *(col.tolist() for col in columns)
                ):
                    scores = candidates[text_idx, item_idx]
                    scores[start] = max(score, scores.get(start, 0))
        return candidates

    def _verify(
        self, item_idx: int, excerpt: np.ndarray
    ) -> tuple[float, float, int] | None:
        """Return (question overlap, answer overlap, longest quote) for a leak, otherwise None."""
        settings = self._settings
        item_words = self._items.wholes[item_idx]
        parts = self._items.parts(item_idx)
        question_overlap, answer_overlap = (
            _overlap_ratio(part, excerpt, settings.run_words) for part in parts
        )
        quote_length = _longest_quote_length(
            item_words, excerpt, min(settings.run_words, len(item_words))
        )
        exact_match_words = (
            parts[0]
            if _half_word_weights(parts[0]).sum() >= 2 * settings.run_words
            else item_words
        )
        is_leak = (
            min(question_overlap, answer_overlap) >= settings.min_overlap
            or quote_length >= settings.min_quote
            or exact_match_words.tobytes() in excerpt.tobytes()
        )
        return (question_overlap, answer_overlap, quote_length) if is_leak else None


def tokenize_for_leak_detection(texts: Sequence[str]) -> Sequences:
    return hash_words_in_batches(texts, split_unspaced=True)


def extract_excerpt(
    words: np.ndarray, strides: np.ndarray, before: int, after: int
) -> np.ndarray:
    """Extract the given strides plus context strides, replacing each gap with a stride of zeros."""
    selected = np.unique(strides[:, None] + np.arange(-before, after + 1))
    selected = selected[(selected >= 0) & (selected * STRIDE < len(words))]
    segments = []
    for run in np.split(selected, np.flatnonzero(np.diff(selected) > 1) + 1):
        segments += [
            np.zeros(STRIDE, words.dtype),
            words[run[0] * STRIDE : (run[-1] + 1) * STRIDE],
        ]
    return np.concatenate(segments[1:])


def _overlap_ratio(words: np.ndarray, excerpt: np.ndarray, ngram_size: int) -> float:
    """Return the fraction of `words` covered by shared n-grams, with n capped at `len(words)`."""
    if not len(words):
        return 0.0
    width = min(ngram_size, len(words))
    return float(
        np.mean(
            np.convolve(_shared_ngram_mask(words, excerpt, width), np.ones(width)) > 0
        )
    )


def _longest_quote_length(
    item_words: np.ndarray, excerpt: np.ndarray, width: int
) -> int:
    """Return the word count of the item's longest span whose n-grams all occur in the excerpt."""
    edges = np.flatnonzero(
        np.diff([False, *_shared_ngram_mask(item_words, excerpt, width), False])
    )
    cum_weights = lengths_to_offsets(_half_word_weights(item_words))
    return (
        int(
            max(
                cum_weights[edges[1::2] + width - 1] - cum_weights[edges[::2]],
                default=0,
            )
        )
        // 2
    )


def _half_word_weights(words: np.ndarray) -> np.ndarray:
    return np.where(words & 1, 1, 2)


def _shared_ngram_mask(
    words: np.ndarray, excerpt: np.ndarray, width: int
) -> list[bool]:
    excerpt_ngrams = set(ngram_hashes(excerpt, range(width)).tolist())
    return [
        ngram in excerpt_ngrams for ngram in ngram_hashes(words, range(width)).tolist()
    ]
