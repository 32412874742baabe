"""Tests that a huge text is processed in full, using little more memory than its word hashes."""

import re
import tracemalloc
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from sshsift.llm import term_counts
from sshsift.llm.fingerprints import QuartileDigest
from sshsift.llm.hashing import (
    code_points,
    portions,
    word_hashes,
    hash_words_in_batches,
)
from sshsift.llm.leaks import HashedItems, LeakDetector, LeakSettings
from sshsift.llm.quality import text_features
from sshsift.llm.toxicity import Passages, ToxicityModel
from tests.llm.corpus import prose

ENDING = prose(2, 20, "east")


def has_the_ending_among_its_features(text: str) -> bool:
    ending_features = text_features([ENDING]).features[:10]
    return np.isin(ending_features, text_features([text]).features).all()


def is_toxic_by_its_ending(text: str) -> bool:
    features = np.unique(Passages([ENDING]).uses(slice(None))[1])
    model = ToxicityModel(features, np.append(np.ones(len(features) - 1), -30))
    return model.score([text])["score"][0] > 0.99


def leaks_its_ending(text: str) -> bool:
    detector = LeakDetector(HashedItems([(1, ENDING, None)]), LeakSettings())
    return len(detector.in_texts([text])["leaks"][0]) == 1


def count_terms(*texts: str) -> list[pa.RecordBatch]:
    docs = pa.RecordBatch.from_pylist(
        [{"lang": "a", "source": "b", "text": t} for t in texts]
    )
    return list(term_counts._count_partition(iter([docs])))


def has_the_ending_among_its_terms(text: str) -> bool:
    def extract_terms(text: str) -> set[str]:
        return {
            term for batch in count_terms(text) for term in batch["term"].to_pylist()
        }

    return extract_terms(ENDING) <= extract_terms(text)


@pytest.mark.parametrize(
    "reader",
    [
        has_the_ending_among_its_features,
        is_toxic_by_its_ending,
        leaks_its_ending,
        has_the_ending_among_its_terms,
    ],
)
def test_long_text_peak_memory_is_under_seven_bytes_per_char(reader):
    filler = prose(1, 200_000)[: 10**6 - 1]
    assert not reader(filler)
    text = f"{filler} " * 20 + ENDING
    tracemalloc.start()
    try:
        assert reader(text)
        assert tracemalloc.get_traced_memory()[1] < 7 * len(text)
    finally:
        tracemalloc.stop()


def test_digest_peak_memory_is_under_three_bytes_per_char():
    text = prose(1, 200_000)[: 10**6] * 20
    tracemalloc.start()
    try:
        QuartileDigest().of_texts([text])
        assert tracemalloc.get_traced_memory()[1] < 3 * len(text)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("bytes_at_once", [1, 7, 100])
def test_term_and_document_frequencies_are_independent_of_chunk_size(bytes_at_once):
    texts = [
        "Ab ab,AB é😀É-x " * 20,
        "ab",
        "",
        "字" * 90 + " ab",
        "1, 2; " * 30,
        "x" * 100 + "  ",
    ]
    doc_terms = [
        re.findall("[a-z\x80-\U0010ffff]+", t.encode().lower().decode()) for t in texts
    ]
    term_freq = Counter(term for terms in doc_terms for term in terms)
    with patch.object(term_counts, "_BYTES_AT_ONCE", bytes_at_once):
        rows = pa.Table.from_batches(count_terms(*texts)).to_pylist()
    assert sorted(
        (row["term"], row["uses"], row["documents"]) for row in rows
    ) == sorted(
        (term, count, sum(term in terms for terms in doc_terms))
        for term, count in term_freq.items()
    )


def test_flushes_long_terms_when_buffer_exceeds_byte_limit():
    texts = [char * 1000 for char in "字文言語"]
    with patch.multiple(term_counts, _BYTES_AT_ONCE=3000, _BYTES_HELD=5000):
        batches = count_terms(*texts)
    assert [batch["term"].to_pylist() for batch in batches] == [texts[:2], texts[2:]]


def test_chunking_preserves_characters_and_word_boundaries():
    text = prose(1, 150_000) + "字" * 600_000
    assert "".join(portions(text)) == text and max(map(len, portions(text))) < 300_000
    unbatched = word_hashes(code_points(["a", text]), split_unspaced=True)
    batched = hash_words_in_batches(["a", text], split_unspaced=True)
    assert batched.offsets.tolist() == unbatched.offsets.tolist() == [0, 1, 750_001]
    assert (batched.values == unbatched.values).all()
