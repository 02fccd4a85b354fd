"""Named queries over a directory containing `documents`, `benchmark` and `labels` tables.

Each query runs one operator with its default parameters and returns counts and digests instead of
the text, so that two runs can be compared without storing another copy of the corpus.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.byte_repeats import remove_repeated_bytes
from lotwise.llm.decontamination import find_contamination
from lotwise.llm.near_duplicates import group_near_duplicates
from lotwise.llm.packing import pack_pieces
from lotwise.llm.personal_data import find_personal_data
from lotwise.llm.token_counts import (
    UnigramModel,
    count_tokens,
    read_pieces,
    zipf_scores,
)
from lotwise.llm.token_ids import tokenize_into_pieces
from lotwise.llm.toxicity import ToxicityModel, score_toxicity
from lotwise.llm.toxicity_training import train_toxicity
from lotwise.llm.word_repeats import remove_repeated_words

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
_COUNTED_KINDS = ("email", "ip", "card", "phone")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def expected_sql(name: str) -> str:
    """Load the brute-force DuckDB SQL that serves as a query's reference implementation."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per document, the removal of 400-byte substrings that occur more than once."""
    return remove_repeated_bytes(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per document, the removal of word 13-grams that occur in an earlier document."""
    return remove_repeated_words(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _total_span_length("removed_spans").alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's word 10-gram overlap with the benchmark and the items matched."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _total_span_length("hit_spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    groups = group_near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model over a public 32,000-piece vocabulary."""
    log_probs = zipf_scores(
        read_pieces(resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    )
    counts = count_tokens(
        table(spark, data_dir, "documents"), UnigramModel.of(log_probs)
    )
    return counts.select(
        "doc_id", "n_pre_tokens", "n_tokens", "best_log_prob", "log_likelihood"
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each document piece, with a checksum instead of token ids."""
    vocab_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(docs, vocab_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing all documents into 2,048-token sequences."""
    return packing_manifest(table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the most common kinds."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("personal_spans")).alias("spans"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on 80% of the labels, holding out the rest for evaluation."""
    train_labels = table(spark, data_dir, "labels").filter(~_is_holdout())
    return train_toxicity(table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the holdout set."""
    scored = score_toxicity(
        table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _total_span_length(spans_col: str) -> Column:
    return F.expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.stop - span.start)"
    )
