from __future__ import annotations

import hashlib
import shutil
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lotwise.llm import queries
from tests.compare import assert_same_rows
from tests.llm.corpora import positions_to_spans


def read_texts_by_id(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    "name", ["repeated_words", "benchmark_overlap", "near_duplicate_groups"]
)
def test_queries_match_reference_sql(spark, larger_data_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{larger_data_dir}/{table}.parquet'"
        )
    expected = connection.sql(queries.expected_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, larger_data_dir), expected)


def test_repeated_bytes_match_brute_force_substring_counts(spark, data_dir):
    texts = {
        doc_id: text.encode() for doc_id, text in read_texts_by_id(data_dir).items()
    }
    counts = Counter(
        data[i : i + 400] for data in texts.values() for i in range(len(data) - 399)
    )
    expected = []
    for doc_id, text in texts.items():
        repeat_starts = positions_to_spans(
            i for i in range(len(text)) if counts[text[i : i + 400]] > 1
        )
        removed = {i for start, stop in repeat_starts for i in range(start, stop + 399)}
        kept_hash = hashlib.sha256(
            bytes(byte for i, byte in enumerate(text) if i not in removed)
        )
        expected.append(
            (
                doc_id,
                len(text),
                len(removed),
                len(positions_to_spans(removed)),
                kept_hash.hexdigest(),
            )
        )
    assert sorted(queries.repeated_bytes(spark, data_dir).collect()) == sorted(expected)


def test_manifest_has_correct_checksums_and_low_padding(spark, larger_data_dir):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path("byte_bpe_50k.json"))
    texts = read_texts_by_id(larger_data_dir)
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_sequences(spark, larger_data_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert len({piece.sequence_id for piece in pieces}) <= 1.005 * n_tokens / 2048 + 1


def test_token_counts_are_bounded_by_pre_token_and_byte_counts(spark, data_dir):
    texts = read_texts_by_id(data_dir)
    result_rows = queries.unigram_token_counts(spark, data_dir).collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        assert row.n_pre_tokens <= row.n_tokens <= len(texts[row.doc_id].encode()) + 1
        assert row.best_log_prob <= row.log_likelihood < 0


def test_pii_counts_and_digests_match_spans(spark, larger_data_dir):
    result_rows = queries.personal_data_spans(spark, larger_data_dir).collect()
    assert any(row.spans for row in result_rows)
    for row in result_rows:
        kinds = ("email", "ip", "card", "phone")
        spans = [span for span in row.spans.split(",") if span.split(":")[0] in kinds]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        for kind in kinds:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_toxicity_is_accurate_on_holdout_set_without_label_leakage(
    spark, larger_data_dir, tmp_path
):
    labels = pq.read_table(f"{larger_data_dir}/labels.parquet").to_pandas()
    scores = queries.toxicity_scores(spark, larger_data_dir).toArrow()
    holdout_df = labels.merge(scores.to_pandas()).query("held_out")
    assert (holdout_df.predicted == holdout_df.toxic).mean() > 0.95
    assert holdout_df.query("toxic == 1").predicted.mean() > 0.7

    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    assert set(holdout_df.doc_id) == set(labels.doc_id[is_held_out])
    labels.loc[is_held_out, "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{larger_data_dir}/documents.parquet", tmp_path)
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores)
