"""Vectorized word and n-gram hashing for batches of texts."""

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from sshsift.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    slices_within_budget,
    spans,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_CHARACTERS_PER_BATCH = 1 << 18
# There are no cased letters or word-forming combining marks beyond the first two Unicode planes.
_END_OF_ALPHABETS = 0x20000
# Code point ranges of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana,
# Han, compatibility ideographs, half-width kana and the supplementary ideographic planes.
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)
_WORD_BREAK = re.compile(r"[\s!-/:-@]")


@dataclass(frozen=True)
class Sequences:
    """A ragged array with one numeric sequence per text, such as its code points or word hashes."""

    values: np.ndarray
    offsets: np.ndarray

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return lengths_to_parent_indices(self.lengths)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.offsets[text] : self.offsets[text + 1]]

    def grams(self, pattern: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return (text index, hash) for every n-gram within a single text. See `ngram_hashes`."""
        hashes = ngram_hashes(self.values, pattern)
        text_indices = self.owners[: len(hashes)]
        is_within_text = text_indices == self.owners[pattern[-1] :]
        return text_indices[is_within_text], hashes[is_within_text]

    def passages(self, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, start in `values`, length) for sliding windows of size 2 * `stride`.

        The windows overlap by half and cover every text. An empty text gets one empty window.
        """
        passage_counts = np.maximum(1, -(-self.lengths // stride) - 1)
        text_indices = lengths_to_parent_indices(passage_counts)
        starts = self.offsets[text_indices] + stride * spans(
            np.zeros_like(passage_counts), passage_counts
        )
        return (
            text_indices,
            starts,
            np.minimum(2 * stride, self.offsets[text_indices + 1] - starts),
        )

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Sequences":
        """Extract the given spans of `values` as separate sequences."""
        return Sequences(
            self.values[spans(starts, lengths)], lengths_to_offsets(lengths)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(values: np.ndarray, pattern: Sequence[int]) -> np.ndarray:
    """For each position, hash the values at the relative offsets in `pattern`.

    (0, 1, 2) gives trigrams, and (0, 2) gives skip-bigrams. Each pattern uses a different hash seed.
    """
    count = max(0, len(values) - pattern[-1])
    hashes = np.full(count, sum(1 << offset for offset in pattern), dtype=np.uint64)
    for offset in pattern:
        hashes *= GOLDEN_RATIO
        hashes += values[offset : offset + count]
    return mix64(hashes)


def code_points(texts: Sequence[str]) -> Sequences:
    """Return the code points of each text, padded with a leading and a trailing space."""
    encoded = "".join(f" {text} " for text in texts).encode("utf-32-le")
    lengths = np.array([len(text) + 2 for text in texts], dtype=np.int64)
    return Sequences(
        np.frombuffer(encoded, dtype=np.uint32), lengths_to_offsets(lengths)
    )


def all_characters() -> np.ndarray:
    """Return every code point as a string, for building lookup tables indexed by code point."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def folding_table(digits: bool) -> np.ndarray:
    """Build a lookup table that maps letters to lowercase.

    Combining marks map to themselves, as do digits if `digits` is set. All else maps to zero.
    """
    characters = all_characters()
    is_word_char = (
        np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)
    )
    table = characters.view(np.uint32) * is_word_char
    for code_point, character in enumerate(map(chr, range(_END_OF_ALPHABETS))):
        if unicodedata.category(character) in ("Mn", "Mc", "Lu", "Lt"):
            table[code_point] = ord(character.lower()[0])
    return table


def word_hashes(
    characters: Sequences, stem_length: int | None = None, split_unspaced: bool = False
) -> Sequences:
    """Return a case-insensitive 64-bit hash of each word (a run of letters, marks and digits).

    If `stem_length` is set, only a prefix of that length is hashed. With `split_unspaced`, each
    character of a script written without spaces is a separate word, and only those get odd hashes.
    """
    folded = folding_table(digits=True)[characters.values]
    in_word = folded != 0
    if split_unspaced:
        is_unspaced = _unspaced_script_table()[folded]
        in_word &= ~is_unspaced
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    if split_unspaced and len(unspaced_indices := np.flatnonzero(is_unspaced)):
        starts = np.sort(np.append(starts, unspaced_indices))
        ends = np.sort(np.append(ends, unspaced_indices + 1))
    if stem_length is not None:
        ends = np.minimum(ends, starts + stem_length)
    hashes = np.empty(len(starts), dtype=np.uint64)
    for batch in slices_within_budget(
        np.diff(starts, append=len(folded)), _CHARACTERS_PER_BATCH
    ):
        start, end = starts[batch][0], ends[batch][-1]
        hashes[batch] = _span_hashes(
            folded[start:end], starts[batch] - start, ends[batch] - start
        )
    if split_unspaced:
        hashes = hashes << 1 | is_unspaced[starts]
    return Sequences(hashes, np.searchsorted(starts, characters.offsets))


def hash_words_in_batches(texts: Sequence[str], **options) -> Sequences:
    """Compute `word_hashes` for texts of any length, chunking long ones to bound working memory."""
    if max(map(len, texts), default=0) <= _CHARACTERS_PER_BATCH:
        return word_hashes(code_points(texts), **options)
    hashes = []
    lengths = np.zeros(len(texts), np.int64)
    for text_index, text in enumerate(texts):
        for chunk in portions(text):
            hashes.append(word_hashes(code_points([chunk]), **options).values)
            lengths[text_index] += len(hashes[-1])
    return Sequences(np.concatenate(hashes), lengths_to_offsets(lengths))


def portions(text: str) -> Iterator[str]:
    """Split the text into chunks of bounded length, at word boundaries where possible.

    A word is split only if the second half of a chunk contains no word break.
    """
    start = 0
    while len(text) - start > _CHARACTERS_PER_BATCH:
        min_end = start + _CHARACTERS_PER_BATCH // 2
        max_end = start + _CHARACTERS_PER_BATCH
        word_break = _WORD_BREAK.search(text, min_end, max_end)
        end = word_break.end() if word_break else max_end
        yield text[start:end]
        start = end
    yield text[start:]


@cache
def _unspaced_script_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, dtype=bool)
    for first, last in _UNSPACED_SCRIPTS:
        table[first : last + 1] = True
    return table


def _span_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each span's polynomial hash from prefix sums, dividing by the power at its start."""
    powers, inverse_powers = _powers(
        max(_CHARACTERS_PER_BATCH, 1 << len(values).bit_length())
    )
    prefix_sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


@cache
def _powers(count: int) -> tuple[np.ndarray, ...]:
    bases = (GOLDEN_RATIO, pow(GOLDEN_RATIO, -1, 1 << 64))
    return tuple(np.cumprod(np.full(count, base, dtype=np.uint64)) for base in bases)
