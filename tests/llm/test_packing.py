from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotwise.llm.bin_plans import best_fit_decreasing, fix_dominant_sets, plan_bins
from lotwise.llm.packing import assemble_sequences, pack_pieces
from lotwise.llm.queries import resolve_tokenizer_path
from lotwise.llm.token_ids import CachingEncoder, tokenize_into_pieces
from tests.llm.corpora import documents, make_df, make_edge_case_rows, make_text

TEXT_FRAGMENTS = [
    *" \n\t\r.,;!?'\"aZsté×ÿǅЯ1٣中😀 \u0085 \x1c\x00",
    "'ll",
    " the",
    "<|endoftext|>",
]


@cache
def encoders(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = encoders(name)
    ids, offsets = encoder.encode(pa.array(texts))
    for text, token_ids in zip(texts, np.split(ids, offsets[1:-1])):
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )


@cache
def fewest_bins(sizes, capacity, rooms=()):
    if not sizes:
        return len(rooms)
    placements = [(*rooms, capacity - sizes[0])]
    placements += [
        (*rooms[:i], free_space - sizes[0], *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
    ]
    return min(
        fewest_bins(sizes[1:], capacity, tuple(sorted(p)))
        for p in placements
        if min(p) >= 0
    )


def loads(plan):
    return sorted(sum(size * n for size, n in pattern) for pattern in plan.elements())


@settings(deadline=None, max_examples=400)
@given(st.lists(st.one_of(st.integers(1, 30), st.integers(7, 15)), max_size=10))
def test_fixing_dominant_sets_preserves_optimal_bin_count(sizes):
    histogram = np.bincount(np.array(sizes, int), minlength=31)
    fixed_bins, remaining_counts = fix_dominant_sets(histogram)
    remaining_sizes = tuple(np.repeat(np.arange(31), remaining_counts).tolist())
    assert fixed_bins.total() + fewest_bins(remaining_sizes, 30) == fewest_bins(
        tuple(sorted(sizes)), 30
    )
    plan = plan_bins(histogram)
    assert sum(
        (Counter(dict(pattern)) for pattern in plan.elements()), Counter()
    ) == Counter(sizes)
    assert all(load <= 30 for load in loads(plan))


def test_reduction_fixes_singles_pairs_and_triples():
    fixed_bins, remaining_counts = fix_dominant_sets(
        np.bincount([99, 70, 30, 45, 28, 27, 27, 27], minlength=101)
    )
    assert {((99, 1),), ((70, 1), (30, 1)), ((45, 1), (28, 1), (27, 1))} < set(
        fixed_bins
    )
    assert not remaining_counts.any()


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    bins = []
    for size in sorted(sizes, reverse=True):
        bins = sorted([*filter(None, bins), 0], reverse=True)
        bins[next(i for i, load in enumerate(bins) if load + size <= 20)] += size
    plan = best_fit_decreasing(np.bincount(np.array(sizes, int), minlength=21))
    assert loads(plan) == sorted(filter(None, bins))


def test_plan_stays_small_for_trillions_of_pieces():
    histogram = np.append(0, np.random.default_rng(0).integers(1, 10**10, 2048))
    plan = plan_bins(histogram)
    assert len(plan) < 3 * 2048
    assert plan.total() < 1.02 * (histogram @ np.arange(2049)) / 2048


def test_packed_sequences_round_trip_every_document(spark):
    rows = [
        *make_edge_case_rows(),
        (20, make_text("long", 60_000)),
        (21, " a" * 127),
        (22, " a" * 128),
    ]
    rows += [(100 + n, make_text(n % 70, n % 35)) for n in range(200)]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path("byte_bpe_50k.json"), 128, 0
    )
    packed_df = pack_pieces(pieces_df, 128)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = [*encoders("byte_bpe_50k.json")[1].encode(text or "").ids, 0]
        for piece, stop in enumerate(range(len(ids), 0, -128)[::-1]):
            start = max(stop - 128, 0)
            expected[doc_id, piece, start, tuple(ids[start:stop])] += 1
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")[row.offset :][
            : row.length
        ]
        actual[row.doc_id, row.piece, row.start, tuple(ids.tolist())] += 1
    assert actual == expected
    assert max(sequence_lengths.values()) <= 128
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 128 + 5


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(
            make_df(spark, [(1, 0, length)], "doc_id LONG, piece INT, length LONG"), 8
        )
