from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lotwise.llm.arrays import RollingHash
from lotwise.llm.winnowing import (
    format_fingerprint,
    jaccard_similarity,
    with_fingerprint,
)
from tests.llm.corpora import (
    documents,
    make_df,
    make_edge_case_rows,
    assert_rows_preserved,
    make_text,
)


def reference_winnowing(text, gram=16, window=49):
    def hash_ngram(ngram):
        return (
            int(RollingHash(np.array([ord(c) for c in ngram])).grams(len(ngram))[0])
            >> 16
        )

    hashes = [
        hash_ngram(text[i : i + gram])
        for i in range(max(len(text) - gram + 1, bool(text)))
    ]
    positions = {
        min(
            range(start, min(start + window, len(hashes))),
            key=lambda i: (hashes[i], -i),
        )
        for start in range(max(len(hashes) - window + 1, bool(hashes)))
    }
    return [hashes[i] for i in sorted(positions)], sorted(positions)


def test_fingerprints_match_reference_winnowing(spark):
    boundary_rows = [(n, make_text("cut", 20)[:n]) for n in (1, 15, 16, 17, 63, 64, 65)]
    rows = [*make_edge_case_rows(), *boundary_rows, (70, "a" * 100), (71, "ab" * 20)]
    for row in assert_rows_preserved(with_fingerprint(documents(spark, rows)), rows):
        assert row.fingerprint == reference_winnowing(row.text or "")


def test_shared_substring_of_guaranteed_length_has_matching_hash_and_offset(spark):
    long_text = make_text("long", 150_000)
    offsets = [0, 1234, 400_001, len(long_text) - 64]
    rows = [
        (-1, long_text),
        *(
            (offset, f"{'#' * 33}{long_text[offset : offset + 64]}###")
            for offset in offsets
        ),
    ]
    actual = (
        with_fingerprint(documents(spark, rows))
        .select("doc_id", "fingerprint")
        .collect()
    )
    fingerprints = {doc_id: set(zip(*fingerprint)) for doc_id, fingerprint in actual}
    for offset in offsets:
        assert {
            (value, position - 33 + offset) for value, position in fingerprints[offset]
        } & fingerprints[-1]


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = make_text("text", 900)
    other_text = make_text("other", 900)
    edited_text = text[: len(text) * 2 // 3] + other_text[: len(text) // 3]
    pairs = [
        (0, text, text),
        (1, text, edited_text),
        (2, text, other_text),
        (3, None, ""),
        (4, text, None),
    ]
    df = make_df(spark, pairs, "n INT, a STRING, b STRING")
    df = with_fingerprint(with_fingerprint(df, "a", "a"), "b", "b")
    a, b = F.col("a"), F.col("b")
    actual = sorted(
        df.select(
            "n",
            jaccard_similarity(a, b),
            format_fingerprint(a) == format_fingerprint(b),
        ).collect()
    )
    assert [round(row[1], 1) for row in actual] == [1, 0.5, 0, 1, 0]
    assert [row[2] for row in actual] == [True, False, False, True, False]
