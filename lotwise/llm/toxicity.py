"""Score documents for toxicity using lexicon matches and their context."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.arrays import segment_ids_at
from lotwise.llm.documents import make_text_udf, sanitise_text
from lotwise.llm.lexicon import LexiconMatcher, Term
from lotwise.llm.texts import (
    SPACE,
    TextBatch,
    WordBatch,
    make_translation_table,
    build_list_array,
)

FEATURES = ("variety", "density")
_FEATURES_SCHEMA = (
    "variety DOUBLE, density DOUBLE, "
    "hits ARRAY<STRUCT<position: LONG, word: STRING, term: STRING, edits: INT, context: DOUBLE>>"
)
# @, $ and * replace letters in obfuscated spellings, so they are not word separators.
_TRANSLATION_TABLE = make_translation_table(
    rb"[^0-9A-Za-z@$*\x80-\xFF]", lower_case=False
)
_EDIT_DISCOUNT = 0.85

# Weight multipliers for hits that are quoted, in reported speech, negated or aimed at the reader.
_QUOTED = 0.15
_REPORTED = 0.3
_DENIED = 0.5
_AIMED = 1.5
_WINDOW_WORDS, _QUOTE_BYTES = 6, 200
# Cue words in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called calls calling quoted quote word words term terms slur insult insults "
    "sagte nannte wort begriff écrit traité mot terme dijo llamó palabra término".split()
)
_NEGATION_WORDS = frozenset("not never isn aren kein keine jamais nunca".split())
_SECOND_PERSON_WORDS = frozenset("you your yourself dich dein toi vous usted".split())
_QUOTATION_PATTERN = re.compile(
    r"""(?<!\w)"(?=\S)[^"\n]*"|(?<!\w)'(?=\S)[^'\n]*'(?!\w)"""
    r"|“[^”\n]*”|„[^“\n]*“|«[^»\n]*»|\n>.*"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic regression over two features of a text's weighted hits.

    `variety` increases with the number of distinct matched words, and `density` with the number of
    hits per 100 words. The default coefficients suit a hand-written lexicon.
    """

    terms: tuple[Term, ...]
    intercept: float = -5.0
    slopes: tuple[float, float] = (3.0, 2.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` in [0, 1], `predicted` (1 if score >= 0.5) and the lexicon `hits`.

    Each hit has the word's `position`, the matched `term`, their edit distance (`edits`) and a
    `context` multiplier: below 1 if the term is quoted, reported or negated, above 1 if it
    addresses the reader. Ties go to the term with the highest weight. Scoring depends only on the
    text and needs no shuffle.

    Null and empty texts score the same as a text with no hits, and duplicate rows get equal scores.
    Long texts are not truncated. Empty input yields no rows, and other columns pass through unless
    they share a name with an output column.
    """
    features = extract_features(model.terms)
    weighted_features = (
        slope * features[name] for name, slope in zip(FEATURES, model.slopes)
    )
    score = 1 / (1 + F.exp(-sum(weighted_features, model.intercept)))
    return docs.withColumns(
        {
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
            "hits": features["hits"],
        }
    )


def extract_features(terms: Sequence[Term]) -> Column:
    """Return a struct column with the features and lexicon hits of the `text` column."""
    matcher = LexiconMatcher(terms)

    def compute_features(column: pa.Array) -> dict:
        batch = TokenizedBatch(column)
        matches = {
            n: match
            for n, match in enumerate(map(matcher.best, batch.spellings))
            if match
        }
        weights = np.zeros(len(batch.spellings))
        for word_id, (edits, term_idx) in matches.items():
            weights[word_id] = terms[term_idx].weight * _EDIT_DISCOUNT**edits

        hit_positions = np.flatnonzero((weights > 0)[batch.numbers])
        row = segment_ids_at(hit_positions, batch.words.offsets)
        word_ids = batch.numbers[hit_positions]
        context = np.array(
            [batch.context(*hit) for hit in zip(row.tolist(), hit_positions.tolist())]
        )
        hit_weights = weights[word_ids] * context
        row_word_keys, group_ids = np.unique(
            (row << 32) | word_ids, return_inverse=True
        )
        max_weights = np.zeros(len(row_word_keys))
        np.maximum.at(max_weights, group_ids, hit_weights)
        # Add 10 to the word count as smoothing, so very short texts don't get an inflated density.
        hit_rate = np.bincount(row, hit_weights, len(column)) / (
            np.diff(batch.words.offsets) + 10
        )
        hits = {
            "position": hit_positions - batch.words.offsets[row],
            "word": pa.array(batch.spellings[word_ids], pa.string()),
            "term": pa.array(
                [terms[matches[n][1]].text for n in word_ids], pa.string()
            ),
            "edits": pa.array([matches[n][0] for n in word_ids], pa.int32()),
            "context": context,
        }
        return {
            "variety": np.log1p(
                np.bincount(row_word_keys >> 32, max_weights, len(column))
            ),
            "density": np.log1p(100 * hit_rate),
            "hits": build_list_array(row, len(column), hits),
        }

    return make_text_udf(compute_features, _FEATURES_SCHEMA)(sanitise_text())


class TokenizedBatch:
    """A batch of texts split into lowercase, dictionary-encoded words.

    `numbers` holds the id of every word occurrence, and `spellings` maps each id to its string.
    """

    def __init__(self, column: pa.Array):
        self._texts = TextBatch.of(pc.utf8_lower(column))
        self.words = WordBatch.of(
            _blank_unicode_punctuation(self._texts).to_arrow(), _TRANSLATION_TABLE
        )
        self.numbers, distinct_words = self.words.numbered()
        trimmed = pc.ascii_trim(distinct_words.cast(pa.large_string()), "* ")
        self.spellings: np.ndarray = trimmed.to_numpy(zero_copy_only=False)

    def context(self, row: int, at: int) -> float:
        """Return the weight multiplier for the word at index `at`, from nearby words and quotes."""
        row_start, row_end = self.words.offsets[row : row + 2]
        before = self.spellings[
            self.numbers[max(row_start, at - _WINDOW_WORDS) : at]
        ].tolist()
        after = self.spellings[
            self.numbers[at + 1 : min(row_end, at + 1 + _WINDOW_WORDS)]
        ].tolist()
        factor = _DENIED if _NEGATION_WORDS.intersection(before[-3:]) else 1.0
        if self._is_quoted(row, at):
            return (
                factor
                * _QUOTED
                * (
                    _REPORTED
                    if _REPORTED_SPEECH_WORDS.intersection(before + after)
                    else 1
                )
            )
        if _SECOND_PERSON_WORDS.intersection(before + after):
            return factor * _AIMED
        return factor * (
            _REPORTED if _REPORTED_SPEECH_WORDS.intersection(before) else 1
        )

    def _is_quoted(self, row: int, at: int) -> bool:
        row_start, row_end = self._texts.offsets[row : row + 2]
        word_start = row_start + self.words.sources[at]
        data = self._texts.data
        prefix = "\n" if word_start - row_start <= _QUOTE_BYTES else ""
        before = prefix + data[
            max(row_start, word_start - _QUOTE_BYTES) : word_start
        ].decode(errors="ignore")
        after = data[word_start : min(row_end, word_start + _QUOTE_BYTES)].decode(
            errors="ignore"
        )
        quotations = _QUOTATION_PATTERN.finditer(before + after)
        return any(match.start() < len(before) < match.end() for match in quotations)


def _blank_unicode_punctuation(texts: TextBatch) -> TextBatch:
    """Replace U+0080 to U+00BF and U+2000 to U+203F with spaces, preserving byte offsets."""
    data = texts.symbols().copy()
    latin_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data == 0xE2)
    punct_starts = punct_starts[data[punct_starts + 1] == 0x80]
    data[
        np.concatenate(
            [
                latin_starts,
                latin_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = SPACE
    return TextBatch(data.tobytes(), texts.offsets)
