"""Count tokens with a unigram tokenizer without materializing the token sequence."""

import math
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from ctypes import c_float
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from sshsift.llm.frames import with_struct_fields
from sshsift.llm.workers import make_text_udf

# SentencePiece's whitespace marker, and its unknown-character penalty relative to the lowest score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
# SentencePiece's score for each byte after the first in a user-defined piece, and the magnitude
# above which it resets a path's score to zero.
USER_DEFINED_BONUS = 0.1
SCORE_LIMIT = 100_000.0

# Pre-tokenization patterns: split before spaces, or also between letters and punctuation or digits.
_SYMBOL_RANGES = r"\x00-@\[-`{-\xbf\u2000-\u206f"
_WORD_PATTERN = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")
_WORD_PART_PATTERN = re.compile(
    f"{SPACE_MARK}*(?:[^{SPACE_MARK}{_SYMBOL_RANGES}]+|[{_SYMBOL_RANGES}]+)|{SPACE_MARK}+"
)
_REMEMBERED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 48


class _WordCountCache(dict[str, int]):
    """Cache of token counts for short words, cleared when it reaches capacity."""

    def __init__(self, search: Callable[[str], int]) -> None:
        self._search = search

    def __missing__(self, word: str) -> int:
        count = self._search(word)
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count


class PieceCounter:
    """Viterbi search over scored pieces that tracks token counts instead of backpointers."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._longest = max(map(len, scores))
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        # All paths pass through any boundary that no piece or merged run of unknowns can span, so
        # the words between such boundaries can be searched independently and cached.
        patterns = (
            [_WORD_PART_PATTERN, _WORD_PATTERN]
            if byte_fallback
            else [_WORD_PATTERN] if SPACE_MARK in scores else []
        )
        self._word = next(
            (pattern for pattern in patterns if all(map(pattern.fullmatch, scores))),
            None,
        )
        self._remembered = _WordCountCache(self._search)

    def count(self, normalized: str) -> int:
        """Return the number of pieces in the best segmentation of a normalized text."""
        if self._word is None:
            return self._search(normalized)
        return sum(map(self._remembered.__getitem__, self._word.findall(normalized)))

    def _search(self, text: str) -> int:
        # The tokenizer tries the pieces ending at a position from longest to shortest, then the
        # unknown piece, and accepts a later one only if it scores strictly higher. The automaton
        # yields matches in the same order.
        if not self._characters.issuperset(text):
            return self._search_with_unknowns(text)
        scores, counts = [0.0], [0]
        best_score, count = -math.inf, 0
        for _, (length, score) in self._pieces.iter(text):
            score += scores[-length]
            if score > best_score:
                best_score, count = score, counts[-length] + 1
            if length == 1:
                scores.append(best_score)
                counts.append(count)
                best_score = -math.inf
        return count

    def _search_with_unknowns(self, text: str) -> int:
        """Search text with out-of-vocabulary characters, which have no single-character match."""
        scores, counts = [0.0], [0]
        matches = self._pieces.iter(text)
        match = next(matches, None)
        prev_is_unknown = False
        for position, character in enumerate(text):
            best_score, count, length = -math.inf, 0, 0
            while match is not None and match[0] == position:
                length, score = match[1]
                score += scores[-length]
                if score > best_score:
                    best_score, count = score, counts[-length] + 1
                match = next(matches, None)
            is_unknown = length != 1 and scores[-1] + self._unknown_score > best_score
            if is_unknown:
                best_score = scores[-1] + self._unknown_score
                increment = (
                    len(character.encode())
                    if self._byte_fallback
                    else not prev_is_unknown
                )
                count = counts[-1] + increment
            prev_is_unknown = is_unknown
            scores.append(best_score)
            counts.append(count)
        return counts[-1]


class _BestPath(NamedTuple):
    """Best path to a position. `offset` is subtracted from its score and all paths spanning it."""

    score: float = 0.0
    offset: float = 0.0
    pieces: int = 0
    ends_unknown: bool = False


class SinglePrecisionCounter(PieceCounter):
    """Viterbi search that reproduces the tokenizer's float32 rounding to resolve near ties.

    A word's count depends on the score of all preceding text, so counts cannot be cached and the
    search is much slower. The number of positions stored is bounded by the longest piece's length.
    """

    def count(self, normalized: str) -> int:
        paths = deque([_BestPath()], maxlen=self._longest)
        for character, scores_by_length in zip(normalized, self._endings(normalized)):
            best_score = -math.inf
            count = 0
            is_unknown = False
            for length in range(max(scores_by_length, default=1), 0, -1):
                prefix = paths[-length]
                if prefix.offset:
                    best_score = c_float(best_score - prefix.offset).value
                score = c_float(
                    prefix.score + scores_by_length.get(length, -math.inf)
                ).value
                if score > best_score:
                    best_score, count = score, prefix.pieces + 1
            if 1 not in scores_by_length:
                prefix = paths[-1]
                score = c_float(prefix.score + c_float(self._unknown_score).value).value
                if score > best_score:
                    is_new_token = not prefix.ends_unknown
                    increment = (
                        len(character.encode()) if self._byte_fallback else is_new_token
                    )
                    best_score = score
                    count = prefix.pieces + increment
                    is_unknown = True
            offset = best_score if abs(best_score) > SCORE_LIMIT else 0.0
            paths.append(_BestPath(best_score - offset, offset, count, is_unknown))
        return paths[-1].pieces

    def _endings(self, text: str) -> Iterator[dict[int, float]]:
        """Yield the scores of the pieces ending at each position, keyed by piece length."""
        matches = self._pieces.iter(text)
        match = next(matches, None)
        for position in range(len(text)):
            candidates = []
            while match is not None and match[0] == position:
                candidates.append(match[1])
                match = next(matches, None)
            yield dict(candidates)


@dataclass(frozen=True)
class UnigramTokenizer:
    """Unigram tokenizer using the normalizer and piece scores of a SentencePiece model.

    Unigram scores are used as is. BPE models store merge ranks instead; set `scores_are_ranks` to
    convert them to log-probabilities using Zipf's law. The resulting counts are those of a unigram
    tokenizer with the same vocabulary and closely approximate the BPE counts.

    `single_precision` reproduces the tokenizer's rounding but is much slower. By default it is
    enabled only for models with user-defined pieces, where rounding frequently breaks ties.
    """

    model: bytes
    scores_are_ranks: bool = False
    single_precision: bool | None = None

    @classmethod
    def from_file(
        cls, path: str | Path, scores_are_ranks: bool = False
    ) -> "UnigramTokenizer":
        return cls(Path(path).read_bytes(), scores_are_ranks)

    def piece_scores(self) -> dict[str, float]:
        """Return the scores of matchable pieces. Control tokens never match, even literally."""
        model = self._processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        pieces = [model.id_to_piece(i) for i in ids]
        scores = np.array([model.get_score(i) for i in ids])
        if self.scores_are_ranks:
            ranks = np.searchsorted(np.sort(-scores), -scores) + 1
            scores = -np.log(ranks * np.sum(1 / ranks))
        else:
            # Only user-defined pieces are stored with a log-probability of zero.
            bonuses = [
                USER_DEFINED_BONUS * (len(piece.encode()) - 1) for piece in pieces
            ]
            scores = np.where(scores == 0, bonuses, scores)
        # Sums of float32 scores are exact in float64, so ties are not rounding artifacts.
        return dict(zip(pieces, scores.astype(np.float32).tolist()))

    def count(self, texts: list[str]) -> dict[str, list[int]]:
        return {
            "n_tokens": [
                self._counter.count(self._processor.normalize(t)) for t in texts
            ]
        }

    def __reduce__(self) -> tuple:
        return type(self), (self.model, self.scores_are_ranks, self.single_precision)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _counter(self) -> PieceCounter:
        byte_fallback = any(map(self._processor.is_byte, range(len(self._processor))))
        scores = self.piece_scores()
        use_float32 = self.single_precision
        if use_float32 is None:
            use_float32 = max(scores.values()) >= 0
        return (SinglePrecisionCounter if use_float32 else PieceCounter)(
            scores, byte_fallback
        )


def count_tokens(docs: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Add `n_tokens`, the token count of the full text excluding BOS and EOS, without a shuffle.

    Null or empty text has 0 tokens. Ties are broken in favour of the path with the longer last
    piece. With byte fallback, an unknown character counts as one token per UTF-8 byte; otherwise
    consecutive unknowns count as one token. Duplicate rows and other columns are preserved, and an
    existing `n_tokens` column is overwritten. Empty input returns an empty DataFrame.
    """
    count_udf = make_text_udf(docs.sparkSession, tokenizer.count, "n_tokens long")
    return with_struct_fields(docs, count_udf("text"))
