from __future__ import annotations

import re

import pytest

from lotwise.llm.decontamination import remove_contaminated_spans, find_contamination
from tests.llm.corpora import (
    documents,
    make_df,
    make_edge_case_rows,
    assert_rows_preserved,
    get_executed_plan,
    make_text,
    positions_to_spans,
    words,
)

BENCHMARK_ITEMS = [
    (2, make_text("shared", 30)),
    (10, " ".join(words("shared", 60)[15:])),
    (10, " ".join(words("shared", 60)[15:])),
    (3, "What's 2+2?"),
    (4, "?!"),
    (5, None),
    (None, make_text("twice", 12)),
    (6, make_text("split", 10)),
    (7, "one"),
    (8, "ONE"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, items, "item_id LONG, text STRING")


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


@pytest.mark.parametrize("block_bytes", [2**20, 500])
def test_hits_match_brute_force_ngram_scan(spark, block_bytes):
    rows = [
        *make_edge_case_rows(),
        (20, "so, WHAT_S 2 - 2 then"),
        (21, " ".join(words("split", 10)[:5])),
        (22, " ".join(words("split", 10)[5:])),
        (23, " ".join(words("shared", 9))),
        (24, f"{make_text('long', 100_000)} {make_text('split', 10)}"),
    ]
    items_by_ngram = {}
    for item_id, text in BENCHMARK_ITEMS:
        for i in range(max(len(split(text)) - 9, bool(split(text)))):
            items_by_ngram.setdefault(split(text)[i : i + 10], set()).add(item_id)

    result_df = find_contamination(
        documents(spark, rows), benchmark(spark), block_bytes=block_bytes
    )
    for row in assert_rows_preserved(result_df, rows):
        doc_words = split(row.text)
        spans = [
            (i, n)
            for n in {*map(len, items_by_ngram)}
            for i in range(len(doc_words) - n + 1)
        ]
        hits = [(i, n) for i, n in spans if doc_words[i : i + n] in items_by_ngram]
        item_ids = {
            item for i, n in hits for item in items_by_ngram[doc_words[i : i + n]]
        } - {None}
        assert row.n_words == len(doc_words)
        assert row.hit_spans == positions_to_spans(
            i + offset for i, n in hits for offset in range(n)
        )
        assert row.item_ids == sorted(map(str, item_ids))


def test_removing_contaminated_spans_preserves_remaining_text(spark):
    rows = [(1, "Él asked: what's 2+2? Then, ONE."), (2, "Nothing  here."), (3, None)]
    cleaned_df = remove_contaminated_spans(
        find_contamination(documents(spark, rows), benchmark(spark))
    )
    expected = {1: "Él asked: ? Then, .", 2: "Nothing  here.", 3: ""}
    assert dict(cleaned_df.select("doc_id", "clean_text").collect()) == expected


def test_empty_benchmark_has_no_hits_and_corpus_is_not_shuffled(spark):
    result_df = find_contamination(
        documents(spark, make_edge_case_rows()), benchmark(spark, [])
    )
    assert not any(
        row.hit_spans or row.item_ids
        for row in assert_rows_preserved(result_df, make_edge_case_rows())
    )
    assert "Exchange" not in get_executed_plan(result_df)
