from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lotwise.llm import repeats
from lotwise.llm.byte_repeats import remove_repeated_bytes
from lotwise.llm.repeats import WindowConfig, remove_repeats
from lotwise.llm.stretches import Chunker
from lotwise.llm.texts import TextBatch
from lotwise.llm.word_repeats import remove_repeated_words
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    assert_rows_preserved,
    make_text,
    positions_to_spans,
)


def assert_bytes_match_brute_force(spark, rows, width=400, **options):
    def get_byte_windows(text):
        data = (text or "").encode()
        return [data[i : i + width] for i in range(len(data) - width + 1)]

    counts = Counter(window for _, text in rows for window in get_byte_windows(text))
    result_rows = assert_rows_preserved(
        remove_repeated_bytes(documents(spark, rows), width, **options), rows
    )
    for row in result_rows:
        data = (row.text or "").encode()
        repeat_starts = positions_to_spans(
            i
            for i, window in enumerate(get_byte_windows(row.text))
            if counts[window] > 1
        )
        removed = {
            i for start, stop in repeat_starts for i in range(start, stop + width - 1)
        }
        assert row.n_bytes == len(data)
        assert row.removed_spans == positions_to_spans(removed)
        assert row.kept_bytes == bytes(
            byte for i, byte in enumerate(data) if i not in removed
        )
    return result_rows


def assert_words_match_brute_force(spark, rows, width=13, **options):
    def get_word_windows(text):
        words = (text or "").encode().split()
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    def rank(doc_id):
        return math.inf if doc_id is None else doc_id

    min_ranks = {}
    for doc_id, text in sorted(rows, key=lambda row: -rank(row[0])):
        min_ranks |= dict.fromkeys(get_word_windows(text), rank(doc_id))
    result_rows = assert_rows_preserved(
        remove_repeated_words(documents(spark, rows), width, **options), rows
    )
    for row in result_rows:
        words = (row.text or "").encode().split()
        repeat_starts = [
            i
            for i, window in enumerate(get_word_windows(row.text))
            if min_ranks[window] < rank(row.doc_id)
        ]
        removed = {i + offset for i in repeat_starts for offset in range(width)}
        assert row.n_words == len(words)
        assert row.removed_spans == positions_to_spans(removed)
        kept_words = (word for i, word in enumerate(words) if i not in removed)
        assert row.kept_text == b" ".join(kept_words).decode()
    return result_rows


def make_repetitive_rows():
    """Return rows with exact and near duplicates, a shared passage and periodic text."""
    passage = make_text("passage", 90)
    duplicate_text = make_text("copied", 150)
    rows = [(n, duplicate_text) for n in range(40)]
    rows += [
        (100 + n, f"{make_text(n, 40)} {passage} {make_text(-n - 1, 40)}")
        for n in range(40)
    ]
    rows += [(200 + n, apply_random_edits(duplicate_text, n, 2)) for n in range(10)]
    return [
        *rows,
        (300, "so on and " * 900),
        (301, "so on and " * 20),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "check", [assert_bytes_match_brute_force, assert_words_match_brute_force]
)
class TestBothUnits:
    def test_edge_case_rows(self, spark, check):
        assert any(row.removed_spans for row in check(spark, make_edge_case_rows()))

    def test_long_texts_are_not_truncated(self, spark, check):
        suffix = make_text("ending", 100)
        rows = [
            (1, suffix),
            (2, f"{make_text('long', 50_000)} {suffix}"),
            (3, "la " * 400_000),
        ]
        rows_by_id = {
            row.doc_id: row for row in check(spark, [*rows, (4, "a" * 700_000)])
        }
        assert len(rows_by_id[2].removed_spans) == 1

    def test_skewed_slots_are_rechunked_without_losing_repeats(
        self, spark, check, monkeypatch
    ):
        calls = []
        original_settle_copies = repeats._settle_copies
        monkeypatch.setattr(
            repeats,
            "_settle_copies",
            lambda *args: calls.append(args) or original_settle_copies(*args),
        )
        check(spark, make_repetitive_rows(), bucket_bytes=16_000)
        assert len(calls) > 1

    def test_short_windows_over_small_alphabet(self, spark, check):
        rng = np.random.default_rng(0)
        rows = [(n, " ".join(rng.choice(list("abcdefg"), n % 25))) for n in range(60)]
        check(spark, rows, width=4, bucket_bytes=800)


def test_minimum_repeat_length_equals_window_width(spark):
    full_text = make_text("whole", 200).encode("ascii", "ignore").decode()
    short_text = make_text("short", 200)
    short_text = short_text.encode("ascii", "ignore").decode()[:399]
    rows = [
        (1, f"<{full_text[:400]}>"),
        (2, f"({full_text[:400]})"),
        (3, f"<{short_text}>"),
        (4, f"({short_text})"),
    ]
    split_rows = [
        (5, full_text[500:750]),
        (6, full_text[750:1000]),
        (7, full_text[500:1000]),
    ]
    result_rows = assert_bytes_match_brute_force(spark, rows + split_rows)
    assert {row.doc_id for row in result_rows if row.removed_spans} == {1, 2}


def test_each_window_is_emitted_once_and_equal_windows_share_a_key():
    texts = [make_text(seed % 3, 60 + seed).encode() for seed in range(6)] + [
        b"ab" * 3000,
        b"x",
    ]
    columns = dict.fromkeys(("variant", "start"), [0] * len(texts))
    batch = pa.record_batch({"rank": list(range(len(texts))), "text": texts} | columns)
    chunk_batches = Chunker(TextBatch.of, 40, 6, 4).stretches(
        [batch], np.empty(0, np.int64), invert=True
    )
    chunks = pa.Table.from_batches(chunk_batches).to_pylist()
    positions = []
    key_by_window = {}
    for chunk in chunks:
        for i in range(chunk["length"] - 39):
            positions.append((chunk["rank"], chunk["start"] + i))
            assert (
                key_by_window.setdefault(chunk["text"][i : i + 40], chunk["key"])
                == chunk["key"]
            )
    assert positions == [
        (rank, i) for rank, text in enumerate(texts) for i in range(len(text) - 39)
    ]
    assert len(chunks) < len(positions) / 15


def test_shared_passage_does_not_cause_key_skew(spark):
    bucket_bytes = 40_000

    def check_key_sizes(shard, width):
        key_sizes = (
            pa.table(shard).group_by("key").aggregate([("length", "sum")])["length_sum"]
        )
        if max(key_sizes.to_pylist()) > bucket_bytes / 4:
            raise ValueError("one key holds too much")
        return np.empty(0, np.int64)

    rows = [
        (n, f"{make_text(n, 30)} {make_text('passage', 25)} {make_text(-n - 1, 30)}")
        for n in range(400)
    ]
    config = WindowConfig(
        TextBatch.of, 100, (8, 90), check_key_sizes, keeps_first=False
    )
    remove_repeats(documents(spark, rows), config, dict, "unused LONG", bucket_bytes)
