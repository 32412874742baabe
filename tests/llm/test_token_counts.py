"""Compare token counts with two reference unigram encoders. The small vocabularies are synthetic."""

import os
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers.models import Unigram

from sshsift.llm.jobs import DEFAULT_TOKENIZER, token_counts
from sshsift.llm.token_counts import PieceCounter, UnigramTokenizer, count_tokens
from tests.builders import values
from tests.llm.corpus import make_df

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
BYTE_TOKENS = [f"<0x{byte:02X}>" for byte in range(256)]


def make_unigram_model(
    scores: dict[str, float],
    byte_fallback: bool = False,
    user_defined: Sequence[str] = (),
) -> bytes:
    model = ModelProto()
    piece_type = ModelProto.SentencePiece
    model.trainer_spec.byte_fallback = byte_fallback
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", type=piece_type.UNKNOWN)
    for piece in BYTE_TOKENS if byte_fallback else ():
        model.pieces.add(piece=piece, type=piece_type.BYTE)
    for piece in user_defined:
        model.pieces.add(piece=piece, type=piece_type.USER_DEFINED)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return model.SerializeToString()


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1, "b": -1, "cd": -1, "abc": -2, "d": -1}
    assert PieceCounter(scores, byte_fallback=False).count("abcd") == 3
    assert PieceCounter({**scores, "abc": -1.5}, byte_fallback=False).count("abcd") == 2


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("letters", ["ab", "ab.", "ab.▁é"])
def test_counts_match_sentencepiece_with_tied_scores(letters, byte_fallback):
    rng = random.Random(letters)
    for _ in range(40):
        words = ["".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(14)]
        pieces = [
            *words[:9],
            *(f"▁{word}" for word in words[9:]),
            *rng.sample("▁.,", k=2),
        ]
        model = make_unigram_model(
            {piece: -rng.randint(1, 4) for piece in pieces}, byte_fallback
        )
        texts = ["".join(rng.choices("aaabbb ., é😀", k=size)) for size in range(40)]
        expected = map(len, SentencePieceProcessor(model_proto=model).encode(texts))
        assert UnigramTokenizer(model).count(texts)["n_tokens"] == list(expected)


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("worst_score", [-4, -12_000])
def test_counts_match_sentencepiece_with_user_defined_pieces_and_large_sums(
    worst_score, byte_fallback
):
    rng = random.Random(worst_score)
    for _ in range(60):
        words = ["".join(rng.choices("ab.é", k=rng.randint(1, 4))) for _ in range(18)]
        pieces = list(dict.fromkeys([*words, "▁"]))
        scores = {piece: rng.uniform(worst_score, -0.01) for piece in pieces[5:]}
        model = make_unigram_model(scores, byte_fallback, user_defined=pieces[:5])
        texts = [
            "".join(rng.choices("aabb.é 😀", k=size)) for size in (0, 1, 30, 40, 1500)
        ]
        expected = map(
            len, map(SentencePieceProcessor(model_proto=model).encode, texts)
        )
        assert UnigramTokenizer(model).count(texts)["n_tokens"] == list(expected)


def test_single_precision_matches_sentencepiece_on_near_ties(spark):
    model = make_unigram_model({"▁": -1, "a": -2, "b": -2, "ab": -4.001})
    text = "ab " * 50_000
    expected = len(SentencePieceProcessor(model_proto=model).encode(text))
    docs = make_df(spark, "documents", [(1, text)])
    counts_df = count_tokens(docs, UnigramTokenizer(model, single_precision=True))
    assert 100_000 < expected < 150_000
    assert values(counts_df, "n_tokens") == [(expected,)]


def test_counts_are_independent_of_word_cache_size(monkeypatch):
    rng = random.Random(0)
    scores = {"▁": -2, "a": -2, "b": -2, "▁a": -3, "ab": -3, "bab": -4}
    text = "".join(rng.choices("aabb▁", k=5000))
    expected = PieceCounter(scores, byte_fallback=False).count(text)
    monkeypatch.setattr("sshsift.llm.token_counts._REMEMBERED_WORDS", 3)
    assert PieceCounter(scores, byte_fallback=False).count(text) == expected


def test_handles_null_empty_long_and_duplicate_rows(spark):
    tokenizer = UnigramTokenizer(make_unigram_model({"▁a": -1, "a": -2, "aa": -3}))
    rows = [(1, None), (2, ""), (3, "a a"), (3, "a a"), (4, "a" * 300_001), (None, "a")]
    counts_df = count_tokens(make_df(spark, "documents", rows), tokenizer)
    assert values(counts_df, "doc_id", "n_tokens") == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 2),
        (3, 2),
        (4, 150_001),
    ]


def test_sample_counts_match_unigram_encoder_and_approximate_bpe(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    piece_scores = UnigramTokenizer.from_file(
        MODEL_FILE, scores_are_ranks=True
    ).piece_scores()
    unigram = Unigram(
        [*((token, 0.0) for token in ["<unk>", *BYTE_TOKENS]), *piece_scores.items()],
        0,
        True,
    )
    bpe = SentencePieceProcessor(model_file=str(MODEL_FILE))
    expected = [len(unigram.tokenize(bpe.normalize(text))) for text in docs["text"]]
    assert values(token_counts(spark, sample)) == sorted(zip(docs["doc_id"], expected))
    assert sum(expected) == pytest.approx(
        sum(map(len, bpe.encode(docs["text"]))), rel=0.03
    )
