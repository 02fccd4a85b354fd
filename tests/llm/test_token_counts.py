from __future__ import annotations

import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lotwise.llm.queries import resolve_tokenizer_path
from lotwise.llm.texts import TextBatch
from lotwise.llm.token_counts import (
    UnigramModel,
    count_tokens,
    read_pieces,
    zipf_scores,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    assert_rows_preserved,
    make_text,
)

PIECE_SCORES = {
    "a": -2.0,
    "b": -2.0,
    "ab": -4.0,
    "ba": -3.0,
    "aba": -5.5,
    "bbb": -7.0,
    " ": -1.0,
}


def enumerate_segmentations(text):
    if not text:
        yield []
    for piece in filter(text.startswith, PIECE_SCORES):
        yield from (
            [piece, *rest] for rest in enumerate_segmentations(text[len(piece) :])
        )


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=9), unique=True))
def test_scores_match_brute_force_segmentation(pre_tokens):
    scores = UnigramModel.of(PIECE_SCORES).score(
        TextBatch.of(pa.array(pre_tokens, pa.string()))
    )
    for text, (n_tokens, best_log_prob, log_likelihood) in zip(pre_tokens, scores.T):
        candidates = [
            (sum(map(PIECE_SCORES.get, pieces)), -len(pieces))
            for pieces in enumerate_segmentations(text)
        ]
        assert (best_log_prob, -n_tokens) == max(candidates)
        assert log_likelihood == pytest.approx(
            math.log(sum(math.exp(score) for score, _ in candidates))
        )


def load_as_unigram_model(path):
    # Protobuf keeps a field's last value, so the appended bytes set trainer_spec.model_type to UNIGRAM.
    return SentencePieceProcessor(
        model_proto=Path(path).read_bytes() + b"\x12\x02\x18\x01"
    )


def test_counts_match_sentencepiece_in_unigram_mode(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    reference_tokenizer = load_as_unigram_model(path)
    texts = [
        "The quick brown fox jumps over the lazy dog.",
        "Tokenisation isn't always obvious",
    ]
    texts += [make_text(n, 40).replace("ñ", "n") for n in range(20)]
    rows = list(enumerate(texts))
    counts_df = count_tokens(documents(spark, rows), UnigramModel.of(read_pieces(path)))
    for row in assert_rows_preserved(counts_df, rows):
        assert row.n_tokens == len(reference_tokenizer.encode(row.text))
        assert row.n_pre_tokens == len(row.text.split())


def test_byte_fallback_counts_one_token_per_unknown_byte(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "😀" * 100_000),
        (21, make_text("long", 100_000)),
    ]
    for row in assert_rows_preserved(
        count_tokens(documents(spark, rows), UnigramModel.of({})), rows
    ):
        n_bytes = len(row.text.encode()) + 1 if row.text else 0
        assert row.n_tokens == n_bytes
        assert row.best_log_prob == row.log_likelihood == -10.0 * n_bytes


def test_long_pre_tokens_are_split_on_character_boundaries(spark):
    model = UnigramModel.of({" ": -1.0, "中": -1.0})
    assert (
        count_tokens(documents(spark, [(1, "中" * 1000)]), model).first().n_tokens
        == 1001
    )


def compute_prefix_scores(text):
    viterbi, forward = [(0.0, 0)], [0.0]
    for end in range(1, len(text) + 1):
        edges = [
            (end - len(p), score)
            for p, score in PIECE_SCORES.items()
            if text.endswith(p, 0, end)
        ]
        viterbi.append(
            max(
                (viterbi[start][0] + score, viterbi[start][1] - 1)
                for start, score in edges
            )
        )
        forward.append(
            np.logaddexp.reduce([forward[start] + score for start, score in edges])
        )
    return [
        (-neg_n_tokens, best_log_prob, log_likelihood)
        for (best_log_prob, neg_n_tokens), log_likelihood in zip(viterbi, forward)
    ]


def test_text_without_whitespace_is_scored_exactly_at_any_length(spark):
    lengths = (254, 255, 256, 257, 1_000, 5_000)
    texts = ["".join(random.Random(n).choices("ab", k=n)) for n in lengths]
    texts += [
        (pattern * n)[:n]
        for pattern in ("b", "ab", "abb", "b" * 300 + "aa")
        for n in lengths
    ]
    rows = list(enumerate(texts))
    for row in assert_rows_preserved(
        count_tokens(documents(spark, rows), UnigramModel.of(PIECE_SCORES)), rows
    ):
        n_tokens, best_log_prob, log_likelihood = compute_prefix_scores(" " + row.text)[
            -1
        ]
        assert (row.n_pre_tokens, row.n_tokens, row.best_log_prob) == (
            1,
            n_tokens,
            best_log_prob,
        )
        assert row.log_likelihood == pytest.approx(log_likelihood)


def test_counts_for_concatenated_words_match_sentencepiece(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    rows = [
        (1, "internationalunderstanding" * 40),
        (2, "path/to/some-file_name.txt?" * 40),
    ]
    counts_df = count_tokens(documents(spark, rows), UnigramModel.of(read_pieces(path)))
    for row in assert_rows_preserved(counts_df, rows):
        assert row.n_tokens == len(load_as_unigram_model(path).encode(row.text))


def test_very_long_single_character_run_is_counted_exactly(spark):
    model = UnigramModel.of({" ": -1.0, "b": -2.0, "bbb": -3.0})
    row = (
        count_tokens(documents(spark, [(1, "b" * 3_000_001)]), model)
        .drop("text")
        .first()
    )
    assert (row.n_pre_tokens, row.n_tokens, row.best_log_prob) == (
        1,
        1_000_002,
        -3_000_003,
    )


def test_zipf_scores_are_normalized_and_decrease_with_rank():
    scores = np.array(list(zipf_scores(PIECE_SCORES).values()))
    assert np.exp(scores).sum() == pytest.approx(1) and (np.diff(scores) < 0).all()
