import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from sshsift.llm.jobs import document_languages, read_corpus_table
from sshsift.llm.language_id import (
    build_language_filters,
    identify_languages,
    train_language_filters,
)
from tests.builders import collect_records, values
from tests.llm.corpus import SYLLABLES, make_documents_df, make_df, prose


def test_predicts_language_of_held_out_sample_documents(spark, sample):
    labels = read_corpus_table(spark, sample, "documents").select("doc_id", "lang")
    rows = collect_records(document_languages(spark, sample).join(labels, "doc_id"))
    assert len(rows) == labels.count()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.98
    )


def test_scores_full_text_and_returns_undetermined_without_letters(spark):
    training = [(n, prose(n, 200, lang), lang) for lang in SYLLABLES for n in range(8)]
    training += [
        (None, None, "north"),
        (90, prose(1), None),
        (91, prose(2, 9, "south"), "north"),
    ]
    filters = train_language_filters(make_df(spark, "documents", training))
    mostly_eastern = f"{prose(50, 60_000)} {prose(51, 90_000, 'east')}"
    texts = [
        None,
        "",
        "12 + 34!",
        prose(52, 5, "south").upper(),
        mostly_eastern,
        "ξένη γλώσσα",
    ]
    predictions = values(
        identify_languages(make_documents_df(spark, texts), filters),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predictions[:3] == [(0, "und", 0.0), (1, "und", 0.0), (2, "und", 0.0)]
    assert [language for _, language, _ in predictions[3:5]] == ["south", "east"]
    assert predictions[4][2] == pytest.approx(0.6, abs=0.05)
    assert predictions[5][1] in SYLLABLES and predictions[5][2] < 0.05


def test_supports_more_than_eight_languages_and_breaks_ties(spark):
    alphabets = ["".join(chr(0x4E00 + 5 * n + k) for k in range(5)) for n in range(19)]
    training = [(n, text, f"l{n:02}") for n, text in enumerate(alphabets)]
    training += [(50, alphabets[0], "twin"), *[(60, alphabets[1], "often")] * 2]
    filters = train_language_filters(make_df(spark, "documents", training))
    expected = ["l00", "often", *(f"l{n:02}" for n in range(2, 19))]
    assert filters.identify(alphabets)["lang_pred"] == expected


def plain_grams(text: str) -> list[str]:
    letters = " {} ".format(" ".join(re.findall(r"[^\W\d_]+", text.lower())))
    ngrams = (
        letters[n : n + size]
        for size in (1, 3, 4)
        for n in range(len(letters) - size + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def test_filter_scores_match_exact_ngram_sets(spark):
    training = {lang: prose(1, 300, lang) for lang in SYLLABLES}
    counts = {lang: Counter(plain_grams(text)) for lang, text in training.items()}

    def is_typical(ngram: str, lang: str) -> bool:
        rates = {
            language: freq[ngram] / freq.total() for language, freq in counts.items()
        }
        return rates[lang] > 0 and rates[lang] >= max(rates.values()) / 4

    rows = [(0, text, lang) for lang, text in training.items()]
    filters = train_language_filters(make_df(spark, "documents", rows))
    texts = [
        prose(2),
        f"{prose(3, 40, 'south').upper()}, 12 {prose(4, 20, 'east')}!",
        "ξένη",
    ]
    expected = [
        [
            np.mean([is_typical(ngram, lang) for ngram in ngrams])
            for lang in filters.languages
        ]
        for ngrams in map(plain_grams, texts)
    ]
    assert filters.shares(texts) == pytest.approx(np.array(expected), abs=0.002)


@pytest.mark.parametrize("max_filter_bytes", [32 << 20, 1 << 18])
def test_filter_retains_all_ngrams_within_size_limit(spark, max_filter_bytes):
    text = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x9000, 60_000)))
    docs = make_df(spark, "documents", [(0, text, "rich"), (1, prose(1), "north")])
    filters = train_language_filters(docs, max_filter_bytes=max_filter_bytes)
    assert filters.planes.nbytes <= max_filter_bytes
    assert filters.identify([text]) == {"lang_pred": ["rich"], "score": [1.0]}


def test_corrects_for_false_positives_in_saturated_filter(spark):
    noise = np.random.default_rng(0).integers(-(2**63), 2**63, 3000).tolist()
    ngrams = [
        *(("full", ngram) for ngram in noise),
        *(("sparse", ngram) for ngram in noise[:10]),
    ]
    filters = build_language_filters(
        make_df(spark, "lang string, gram long", ngrams), ["full", "sparse"], 4096
    )
    text = "".join(map(chr, range(0x4E00, 0x9000)))
    assert filters.false_positive_rates[0] > 0.5
    assert filters.shares([text])[0] == pytest.approx([0, 0], abs=0.03)


def test_returns_undetermined_without_training_labels(spark):
    docs = make_documents_df(spark, [prose(1)])
    assert values(
        identify_languages(docs, train_language_filters(docs)), "lang_pred"
    ) == [("und",)]


def test_rejects_high_cardinality_language_column(spark):
    docs = make_documents_df(spark, ["a"] * 300).withColumn(
        "lang", col("doc_id").cast("string")
    )
    with pytest.raises(ValueError, match="more than 256"):
        train_language_filters(docs)
