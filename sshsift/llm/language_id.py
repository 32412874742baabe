"""Language identification with one Bloom filter of character n-grams per language.

The filters share their hash functions and are stored bit-sliced: a slot holds one bit for each
language. The bitwise AND of an n-gram's slots gives the set of languages that contain it, so a
lookup costs the same for eight languages as for one.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    create_map,
    explode,
    expr,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from sshsift.llm.arrays import slices_within_budget
from sshsift.llm.frames import with_struct_fields
from sshsift.llm.hashing import Sequences, code_points, folding_table, ngram_hashes
from sshsift.llm.workers import ship_library, make_text_udf
from sshsift.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (1, 3, 4)
# Each Bloom filter probe derives its slot from a different bit range of the n-gram hash.
_PROBE_SHIFTS = (0, 32)
_SLOTS_PER_NGRAM = 16
_MIN_SLOTS = 1 << 18
# A saturated filter would make the false positive correction divide by zero.
_MAX_FILL_RATIO = 0.999
_CHARACTERS_PER_BATCH = 1 << 18
_COUNT_BATCH_SIZE = 1 << 20
# Row b holds the eight bits of byte b, least significant first.
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. `planes[p, slot]` holds the bits of languages 8p to 8p + 7."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, languages: Sequence[str], planes: np.ndarray) -> "LanguageFilters":
        """Build from bit planes, deriving each filter's false positive rate from its fill ratio."""
        fill_ratios = [
            np.mean(planes[n // 8] >> n % 8 & 1) for n in range(len(languages))
        ]
        return cls(
            tuple(languages),
            planes,
            np.minimum(fill_ratios, _MAX_FILL_RATIO) ** len(_PROBE_SHIFTS),
        )

    def shares(self, texts: list[str]) -> np.ndarray:
        """Return an unbiased estimate of the fraction of each text's n-grams in each language."""
        totals = np.zeros((len(texts), 1))
        hits = np.zeros((len(texts), len(self.planes), 8))
        for text_indices, hashes in _iter_letter_ngrams(texts):
            totals[:, 0] += np.bincount(text_indices, minlength=len(texts))
            probes = _probe_indices(hashes, self.planes.shape[1])
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane[probe] for probe in probes])
                histogram = np.bincount(
                    text_indices * 256 + masks, minlength=len(texts) * 256
                )
                hits[:, plane_idx] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)

    def identify(self, texts: list[str]) -> dict[str, list]:
        languages = [UNDETERMINED] * len(texts)
        scores = [0.0] * len(texts)
        for text_idx, hit_rates in enumerate(
            self.shares(texts) if self.languages else ()
        ):
            if any(map(str.isalpha, texts[text_idx])):
                languages[text_idx] = self.languages[hit_rates.argmax()]
                scores[text_idx] = min(1.0, max(0.0, hit_rates.max()))
        return {"lang_pred": languages, "score": scores}


def train_language_filters(
    labelled_docs: DataFrame,
    documents_per_language: int = 10_000,
    min_relative_rate: float = 0.25,
    max_filter_bytes: int = 32 << 20,
) -> LanguageFilters:
    """Train a Bloom filter per language on a sample of about `documents_per_language` rows.

    Rows with a null `lang` or `text` are ignored. A filter holds all of its language's n-grams,
    except those whose frequency is below `min_relative_rate` times that in another language. This
    excludes quotations and mislabelled texts. The filters grow with the n-gram count, up to
    `max_filter_bytes` in total. Beyond that they still hold every n-gram, but the false positive
    rate rises. Empty input produces no filters.
    """
    spark = labelled_docs.sparkSession
    docs = labelled_docs.select("doc_id", "lang", "text").filter(isnotnull("lang"))
    doc_counts = dict(docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not doc_counts:
        return LanguageFilters.of((), np.zeros((0, 1), np.uint8))

    num_docs = create_map(*(lit(x) for pair in doc_counts.items() for x in pair))[
        col("lang")
    ]
    sample = docs.filter(pmod(xxhash64("doc_id"), num_docs) < documents_per_language)
    ship_library(spark)
    counts = (
        sample.select("lang", make_valid_utf8("text").alias("text"))
        .dropna()
        .mapInArrow(_count_ngrams, "lang string, gram long, uses long")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    typical_ngrams = _select_typical_ngrams(
        materialize(counts, "gram-counts"), min_relative_rate
    )
    typical_ngrams = materialize(typical_ngrams.select("lang", "gram"), "typical-grams")
    ngram_counts = dict(typical_ngrams.groupBy("lang").count().collect())
    sorted_languages = sorted(
        ngram_counts, key=lambda language: (-doc_counts[language], language)
    )
    target_slots = 2 * max(
        _MIN_SLOTS, _SLOTS_PER_NGRAM * max(ngram_counts.values(), default=0)
    )
    max_slots = max_filter_bytes // -(-len(doc_counts) // 8)
    return build_language_filters(
        typical_ngrams,
        sorted_languages,
        1 << min(target_slots, max_slots).bit_length() - 1,
    )


def build_language_filters(
    ngrams: DataFrame, languages: Sequence[str], num_slots: int
) -> LanguageFilters:
    """Build Bloom filters from (lang, gram) rows, collecting only the filter bits to the driver.

    `num_slots` must be a power of two and at least 8.
    """
    lang_idx = array_position(lit([*languages]).cast("array<string>"), col("lang")) - 1
    probes = [
        shiftrightunsigned("gram", shift).bitwiseAND(num_slots - 1)
        for shift in _PROBE_SHIFTS
    ]
    packed_bits = (
        ngrams.select(
            lang_idx.cast("int").alias("number"), explode(array(probes)).alias("slot")
        )
        .groupBy(expr(f"(number DIV 8 * {num_slots} + slot) DIV 8"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 8 * 8) + number % 8))"))
    )
    indices, bits = (column.to_numpy() for column in packed_bits.toArrow().columns)
    planes = np.zeros((-(-len(languages) // 8), num_slots), np.uint8)
    planes.reshape(-1).view("<i8")[indices] = bits
    return LanguageFilters.of(languages, planes)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of the text's n-grams typical of that language.

    Null texts and texts without letters get `und` with score 0, as do all texts if no language was
    trained. Ties go to the language with more training documents, then to the first by name.
    Duplicate rows are each scored. Existing `lang_pred` and `score` columns are overwritten and
    other columns are preserved. Empty input gives empty output. Does not shuffle.
    """
    predict = make_text_udf(
        docs.sparkSession, filters.identify, "lang_pred string, score double"
    )
    return with_struct_fields(docs, predict("text"))


def _select_typical_ngrams(counts: DataFrame, min_relative_rate: float) -> DataFrame:
    # Safe to broadcast: one row per language, so at most MAX_LANGUAGES rows.
    totals = broadcast(counts.groupBy("lang").agg(F.sum("uses").alias("total")))
    return (
        counts.join(totals, "lang")
        .withColumn("rate", col("uses") / col("total"))
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(col("rate") >= min_relative_rate * col("top_rate"))
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts per language and n-gram to avoid shuffling individual occurrences."""
    for batch in batches:
        texts_by_language: dict[str, list[str]] = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            for chunk in slices_within_budget(
                np.array(list(map(len, texts))), _COUNT_BATCH_SIZE
            ):
                hashes = np.concatenate(
                    [hashes for _, hashes in _iter_letter_ngrams(texts[chunk])]
                )
                ngrams, counts = np.unique(hashes.view(np.int64), return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "uses": counts,
                    }
                )


def _iter_letter_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, n-gram hashes) batches. Letters are folded; non-letters split words."""
    characters = code_points(texts)
    folded = folding_table(digits=False)[characters.values]
    keep_mask = folded != 0
    keep_mask[1:] |= folded[:-1] != 0
    keep_mask[characters.offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    letters = Sequences(
        folded[keep_indices], np.searchsorted(keep_indices, characters.offsets)
    )
    for start in range(0, len(keep_indices), _CHARACTERS_PER_BATCH):
        for order in _NGRAM_ORDERS:
            chunk = slice(start, start + _CHARACTERS_PER_BATCH + order - 1)
            values = letters.values[chunk]
            text_indices = letters.owners[chunk]
            hashes = ngram_hashes(values, range(order))
            start_text_indices = text_indices[: len(hashes)]
            is_valid = (
                values != 0
                if order == 1
                else start_text_indices == text_indices[order - 1 :]
            )
            yield start_text_indices[is_valid], hashes[is_valid]


def _probe_indices(hashes: np.ndarray, num_slots: int) -> list[np.ndarray]:
    return [(hashes >> shift & num_slots - 1).view(np.int64) for shift in _PROBE_SHIFTS]
