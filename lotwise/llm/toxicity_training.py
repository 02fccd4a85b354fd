"""Learn a toxicity lexicon and model coefficients from labelled documents."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lotwise.llm.arrays import run_start_mask, segment_ids
from lotwise.llm.documents import HASH_BATCH_BYTES, make_text_udf, sanitise_text
from lotwise.llm.lexicon import LexiconMatcher, Term, default_max_edits
from lotwise.llm.minhash import SKETCH_SCHEMA, SimilarityConfig
from lotwise.llm.near_duplicates import find_shared_buckets
from lotwise.llm.toxicity import (
    FEATURES,
    TokenizedBatch,
    ToxicityModel,
    extract_features,
)
from lotwise.llm.workspace import Workspace, workspace

_NEAR_DUPLICATE_CONFIG = SimilarityConfig(bands=16, rows=2)
_STEM_LENGTHS = range(4, 9)
_MIN_TOXIC_SHARE = 0.6
_MAX_BENIGN_NEIGHBOURS = 3
_PRIOR_PRECISION = 0.05


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 1_000,
    known_terms: Sequence[Term] = (),
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    At most `max_examples` labelled ids are sampled by hash. Up to `max_terms` words and stems that
    occur significantly and predominantly in toxic texts are added to `known_terms`. Each word's
    maximum edit distance is limited so that fuzzy matching picks up very few benign words.

    Label rows containing a null are ignored. An id with several labels is toxic if any of them is,
    and an id with several texts uses the lexicographically smallest. Identical texts are
    deduplicated, and near-duplicates share a total weight of about 1. With no examples, the model
    keeps its defaults.
    """
    with workspace(docs.sparkSession) as work:
        examples = _add_sample_weights(
            work.save(_sample_examples(docs, labels, max_examples)), work
        )
        partial_counts = examples.mapInArrow(
            _count_words, "text STRING, toxic DOUBLE, clean DOUBLE"
        )
        word_counts = work.save(
            partial_counts.groupBy("text").agg(*_class_weight_sums())
        )
        learned_terms = [
            Term(
                row.text,
                round(row.toxic / (row.toxic + row.clean + 1), 6),
                is_stem=row.is_stem,
            )
            for row in _drop_redundant_stems(
                _select_candidate_terms(word_counts, max_terms)
            )
        ]
        terms = (*known_terms, *_assign_max_edits(learned_terms, word_counts))
        features_df = examples.withColumn("found", extract_features(terms))
        training_table = features_df.select(
            "toxic", "weight", *(f"found.{name}" for name in FEATURES)
        ).toArrow()
    return _fit_logistic_regression(ToxicityModel(terms), training_table)


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    any_toxic = F.max("toxic").alias("toxic")
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(any_toxic)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("doc_id").agg(
        F.min(sanitise_text()).alias("text"), any_toxic
    )
    return deduplicated_df.groupBy("text").agg(any_toxic)


def _add_sample_weights(examples: DataFrame, work: Workspace) -> DataFrame:
    """Add a `weight` of 1 / n, where n examples share a quarter of this example's MinHash bands.

    Without it, every rare word in a toxic text with many near-duplicates would itself look toxic.
    """
    keyed_df = examples.withColumn("node", F.xxhash64("text"))
    signature = make_text_udf(
        _NEAR_DUPLICATE_CONFIG.sketch, SKETCH_SCHEMA, HASH_BATCH_BYTES
    )("text")["signature"]
    shared_buckets = find_shared_buckets(
        work.save(keyed_df.select("node", signature.alias("signature"))),
        _NEAR_DUPLICATE_CONFIG,
    )
    n_copies = F.expr(
        f"get(sort_array(collect_list(n), false), {_NEAR_DUPLICATE_CONFIG.bands // 4 - 1}) AS copies"
    )
    counted_df = keyed_df.join(
        F.broadcast(work.save(shared_buckets.groupBy("node").agg(n_copies))),
        "node",
        "left",
    )
    return counted_df.selectExpr("text", "toxic", "1 / coalesce(copies, 1) AS weight")


def _class_weight_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("toxic", "clean")]


def _count_words(examples: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's weighted document frequency in the toxic and clean examples of a batch."""
    for record_batch in examples:
        tokenized = TokenizedBatch(record_batch["text"])
        row_word_keys = np.sort(
            (segment_ids(tokenized.words.offsets) << 32) | tokenized.numbers
        )
        row, word_ids = np.divmod(row_word_keys[run_start_mask(row_word_keys)], 2**32)
        toxic, weight = (
            record_batch[name].to_numpy()[row] for name in ("toxic", "weight")
        )
        counts = {
            "text": pa.array(tokenized.spellings, pa.string()),
            "toxic": np.bincount(word_ids, weight * toxic).astype(float),
            "clean": np.bincount(word_ids, weight * (1 - toxic)).astype(float),
        }
        yield pa.record_batch(counts)


def _select_candidate_terms(word_counts: DataFrame, limit: int) -> list[Row]:
    """Return the top words and stems by log-likelihood ratio of toxic share against the base rate.

    To correct for multiple comparisons, the ratio must exceed the log of the number of words
    tested. A stem is kept only if no single word accounts for most of its toxic occurrences.
    """
    n_toxic, n_clean, n_tested = word_counts.agg(
        *_class_weight_sums(), F.expr("count_if(toxic > 1)")
    ).first()
    if not (n_toxic and n_clean and n_tested):
        return []
    stem_counts = (
        word_counts.withColumn("size", F.explode(F.lit(list(_STEM_LENGTHS))))
        .filter("size <= length(text)")
        .groupBy(F.expr("left(text, size) AS text"))
        .agg(*_class_weight_sums(), F.max("toxic").alias("most"))
        .filter("2 * most <= toxic")
        .selectExpr("text", "toxic", "clean", "true AS is_stem")
    )
    base_rate = n_toxic / (n_toxic + n_clean)
    toxic_share = F.expr("toxic / (toxic + clean)")
    clean_llr = F.coalesce(
        F.col("clean") * F.log((1 - toxic_share) / (1 - base_rate)), F.lit(0.0)
    )
    return (
        word_counts.withColumn("is_stem", F.lit(False))
        .unionByName(stem_counts)
        .filter(
            (toxic_share >= _MIN_TOXIC_SHARE)
            & (toxic_share > base_rate)
            & (F.col("text") != "")
        )
        .withColumn(
            "ratio", F.col("toxic") * F.log(toxic_share / base_rate) + clean_llr
        )
        .filter(F.col("ratio") > math.log(n_tested))
        .orderBy(F.desc("ratio"), "is_stem", F.desc(F.length("text")), "text")
        .take(limit)
    )


def _drop_redundant_stems(candidates: Sequence[Row]) -> list[Row]:
    """Drop a stem if a longer stem covers nearly all of its toxic occurrences.

    The shorter stem would only add matches on unrelated words.
    """
    max_toxic_by_prefix = defaultdict(int)
    for row in candidates:
        for size in range(len(row.text) if row.is_stem else 0):
            max_toxic_by_prefix[row.text[:size]] = max(
                max_toxic_by_prefix[row.text[:size]], row.toxic
            )
    return [
        row
        for row in candidates
        if not row.is_stem or max_toxic_by_prefix[row.text] < 0.9 * row.toxic
    ]


def _assign_max_edits(terms: Sequence[Term], word_counts: DataFrame) -> list[Term]:
    """Limit each term's edit distance so that it matches few benign words.

    Benign words that still match are appended as zero-weight exceptions.
    """
    terms = [
        replace(term, edits=0 if term.is_stem else default_max_edits(term.text))
        for term in terms
    ]
    matcher = LexiconMatcher(tuple(terms))

    def find_fuzzy_matches(column: pa.Array) -> dict:
        all_matches = map(matcher.matches, column.to_numpy(zero_copy_only=False))
        fuzzy_matches = [
            matches if all(edits for edits, _ in matches) else []
            for matches in all_matches
        ]
        match_type = pa.struct({"edits": pa.int32(), "term": pa.int32()})
        return {"near": pa.array(fuzzy_matches, pa.list_(match_type))}

    matches_col = make_text_udf(
        find_fuzzy_matches, "near ARRAY<STRUCT<edits: INT, term: INT>>"
    )("text")["near"]
    benign_neighbours = (
        word_counts.filter("clean > toxic")
        .select("text", F.inline_outer(matches_col))
        .dropna()
        .withColumn(
            "place",
            F.expr("row_number() OVER (PARTITION BY term ORDER BY edits, text)"),
        )
        .filter(F.col("place") <= _MAX_BENIGN_NEIGHBOURS + 1)
        .collect()
    )
    for row in benign_neighbours:
        if row.place > _MAX_BENIGN_NEIGHBOURS:
            terms[row.term] = replace(terms[row.term], edits=row.edits - 1)
    false_positives = {
        row.text for row in benign_neighbours if row.edits <= terms[row.term].edits
    }
    return terms + [Term(word, weight=0.0) for word in sorted(false_positives)]


def _fit_logistic_regression(prior: ToxicityModel, examples: pa.Table) -> ToxicityModel:
    """Fit a logistic regression by damped Newton steps, with a weak L2 penalty towards `prior`."""
    examples = examples.sort_by([(name, "ascending") for name in examples.column_names])
    labels, sample_weights, *features = (
        column.to_numpy() for column in examples.columns
    )
    inputs = np.column_stack([np.ones(len(labels)), *features])
    prior_mean = np.array([prior.intercept, *prior.slopes])
    weights = prior_mean.copy()
    prior_precision = _PRIOR_PRECISION * np.eye(len(prior_mean))
    for _ in range(100):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = inputs.T @ (sample_weights * (probs - labels)) + prior_precision @ (
            weights - prior_mean
        )
        step = np.linalg.solve(
            (inputs.T * sample_weights * probs * (1 - probs)) @ inputs
            + prior_precision,
            gradient,
        )
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    intercept, *slopes = weights.tolist()
    return replace(prior, intercept=intercept, slopes=tuple(slopes))
