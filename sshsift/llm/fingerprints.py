"""Similarity digests of whole texts, after TLSH (Oliver, Cheng and Chen, 2013).

A window slides over a text's bytes, and triplets from it are hashed into buckets. The digest keeps
the quartile in which each bucket's count lies, and the text's length. An edit moves few buckets to
another quartile, so two digests tell how alike their texts were, long after the texts are gone.

A digest is hexadecimal text. Its fields, with their digits:

    length (2) | first and second quartile, relative to the third (1 each) | checksum (2)
    | the high bit of every bucket's quartile | the low bit of every bucket's quartile
"""

import operator
import zlib
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    conv,
    greatest,
    least,
    length,
    lit,
    signum,
    struct,
    substring,
    when,
)

from sshsift.llm.arrays import lengths_to_offsets
from sshsift.llm.frames import with_struct_fields
from sshsift.llm.workers import make_text_udf

WINDOW = 5
# A triplet is a window's last byte and two of the others, given by their places in the window.
TRIPLETS = tuple(combinations(range(WINDOW - 1), 2))
# The multipliers of MurmurHash3's 32-bit finalizer.
MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)
LENGTH_STEPS_PER_DOUBLING = 8

_HEADER_DIGITS = 6
_BYTES_AT_ONCE = 1 << 15
# What each field can add to a difference, in hundredths.
_BUCKET_POINTS = 80
_LENGTH_POINTS = 15
_RATIO_POINTS = 4
_CHECKSUM_POINTS = 1
# Lengths are wholly unlike if one is four times the other.
_DISSIMILAR_LENGTH_STEPS = 2 * LENGTH_STEPS_PER_DOUBLING


@dataclass(frozen=True)
class QuartileDigest:
    """More `buckets` tell long texts apart better, at two bits each."""

    buckets: int = 256

    def __post_init__(self) -> None:
        if self.buckets not in (64, 128, 256, 512, 1024):
            raise ValueError("buckets must be a power of two from 64 to 1024")

    def of_texts(self, texts: list[str]) -> dict[str, list[str]]:
        contents = [text.encode() for text in texts]
        counts = self._bucket_counts(contents)
        quartiles = np.sort(counts)[:, np.arange(1, 4) * self.buckets // 4 - 1]
        levels = (counts[:, None, :] > quartiles[:, :, None]).sum(
            axis=1, dtype=np.uint8
        )
        ratios = 15 * quartiles[:, :2] // np.maximum(1, quartiles[:, 2:])
        fields = np.column_stack(
            [
                [_length_code(len(data)) for data in contents],
                ratios[:, 0] << 4 | ratios[:, 1],
                [zlib.crc32(data) & 0xFF for data in contents],
                np.packbits(levels >> 1, axis=1),
                np.packbits(levels & 1, axis=1),
            ]
        )
        return {"digest": [row.tobytes().hex() for row in fields.astype(np.uint8)]}

    def difference(self, left: Column | str, right: Column | str) -> Column:
        """How far two digests are apart, from 0 for equal ones to at most 1. It is a metric.

        Most of it is the quartiles by which the buckets differ, as a share of those that either
        digest reaches. Buckets that are low in both do not count, so two short texts are not alike
        just for being short. Null if either value is null or of another size. No Python runs.
        """

        def gap(first_digit: int, digits: int) -> Column:
            return F.abs(
                _extract_digest_field(left, first_digit, digits)
                - _extract_digest_field(right, first_digit, digits)
            )

        pairs = list(zip(self._thresholds(left), self._thresholds(right)))
        differing, reached = (
            reduce(operator.add, (bit_count(combine(a, b)) for a, b in pairs))
            for combine in (lambda a, b: a.bitwiseXOR(b), lambda a, b: a.bitwiseOR(b))
        )
        points = (
            _BUCKET_POINTS * differing / greatest(reached, lit(1))
            + _LENGTH_POINTS * least(gap(0, 2) / _DISSIMILAR_LENGTH_STEPS, lit(1.0))
            + _RATIO_POINTS * (gap(2, 1) + gap(3, 1)) / 30
            + _CHECKSUM_POINTS * signum(gap(4, 2))
        )
        size = _HEADER_DIGITS + self.buckets // 2
        return points / when((length(left) == size) & (length(right) == size), 100)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        return 1 - self.difference(left, right)

    def _bucket_counts(self, contents: list[bytes]) -> np.ndarray:
        """A window ends at every byte of a text. Zeros fill those that begin before it."""
        padding = bytes(WINDOW - 1)
        stretches = [stretch for data in contents for stretch in (padding, data)]
        stream = np.frombuffer(b"".join(stretches), np.uint8)
        edges = lengths_to_offsets(list(map(len, stretches)))
        # The windows that end in the padding go to one more row, which is left out.
        rows = np.full(len(stretches), len(contents))
        rows[1::2] = np.arange(len(contents))
        counts = np.zeros((len(contents) + 1) * self.buckets, np.int64)
        for start in range(len(padding), len(stream), _BYTES_AT_ONCE):
            piece = stream[start - len(padding) : start + _BYTES_AT_ONCE].astype(
                np.uint32
            )
            windows = len(piece) - len(padding)
            windows_per_stretch = np.diff(edges.clip(start, start + windows))
            first_cells = np.repeat(rows * self.buckets, windows_per_stretch)
            for salt, (first, second) in enumerate(TRIPLETS):
                hashes = piece[first:][:windows] << 16 | piece[second:][:windows] << 8
                hashes |= piece[len(padding) :] | salt << 24
                hashes *= MULTIPLIERS[0]
                hashes ^= hashes >> 15
                hashes *= MULTIPLIERS[1]
                hashes >>= 33 - self.buckets.bit_length()
                counts += np.bincount(first_cells + hashes, minlength=len(counts))
        return counts.reshape(-1, self.buckets)[:-1]

    def _thresholds(self, digest: Column | str) -> list[Column]:
        """Bit sets of the buckets that lie above the first, the second and the third quartile."""
        plane_digits, sets = self.buckets // 4, []
        for start in range(_HEADER_DIGITS, _HEADER_DIGITS + plane_digits, 16):
            high = _extract_digest_field(digest, start, 16)
            low = _extract_digest_field(digest, start + plane_digits, 16)
            sets += [high.bitwiseOR(low), high, high.bitwiseAND(low)]
        return sets


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    digest: QuartileDigest = QuartileDigest(),
) -> DataFrame:
    """Adds the digest of the whole of the column `text`, without a shuffle.

    Equal texts, as in repeated rows, have equal digests. Null is the empty text, whose digest is
    all zeros, and a bad byte is U+FFFD. A long text is hashed in portions. Other columns stay, but
    for one called `name`, which is replaced. An empty table stays empty.
    """
    digest_of = make_text_udf(docs.sparkSession, digest.of_texts, "digest string")
    return with_struct_fields(docs, struct(digest_of(text).digest.alias(name)))


def _length_code(size: int) -> int:
    """A logarithm that is taken in integers, so that all machines round it alike."""
    return ((size + 1) ** LENGTH_STEPS_PER_DOUBLING).bit_length() - 1


def _extract_digest_field(
    digest: Column | str, first_digit: int, digits: int
) -> Column:
    return conv(substring(digest, first_digit + 1, digits), 16, -10).cast("long")
