from __future__ import annotations

import os

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lotwise.llm.arrays import merge_spans, concat_ranges, sliding_window_argmin
from lotwise.llm.fm_index import FMIndex
from lotwise.llm.suffixes import (
    build_lcp_array,
    suffix_array_by_doubling,
    suffix_array_two_stage,
)
from tests.llm.corpora import positions_to_spans

short_byte_strings = st.lists(
    st.sampled_from([0, 1, 97, 98, 254, 255]), max_size=12
).map(bytes)
repetitive_byte_strings = st.lists(
    st.tuples(short_byte_strings, st.integers(1, 30)), max_size=5
).map(lambda parts: b"".join(part * count for part, count in parts))


@settings(deadline=None, max_examples=300)
@given(st.one_of(repetitive_byte_strings, st.binary(max_size=200)))
@example(b"mississippi")
@example(b"a" * 300)
def test_suffix_and_lcp_arrays_match_naive_sort(data):
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffix_array = suffix_array_two_stage(text)
    assert suffix_array.tolist() == suffix_array_by_doubling(text).tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert (
        build_lcp_array(text, suffix_array).tolist() == [0, *expected_lcp][: len(data)]
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=150), st.integers(1, 9), st.data()
)
def test_fm_index_locates_every_occurrence(text, sample_rate, data):
    pattern = data.draw(st.lists(st.sampled_from(text), min_size=1, max_size=4))
    index = FMIndex(np.array(text), sample_rate)
    rows, counts = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(concat_ranges(rows, counts))) == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 12))
def test_sliding_window_argmin_returns_rightmost_minimum(values, width):
    expected = [
        min(range(start, start + width), key=lambda i: (values[i], -i))
        for start in range(len(values) - width + 1)
    ]
    assert (
        sliding_window_argmin(np.array(values, np.uint64) << 32, width).tolist()
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 8))))
def test_spans_merge_into_maximal_runs(spans):
    doc_ids, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    expected = [
        (doc_id, *run)
        for doc_id in range(3)
        for run in positions_to_spans(
            i
            for span_doc_id, start, n in spans
            if span_doc_id == doc_id
            for i in range(start, start + n)
        )
    ]
    assert list(zip(*merge_spans(doc_ids, starts, starts + lengths))) == expected
