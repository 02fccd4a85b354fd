"""Test toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

from __future__ import annotations

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm.lexicon import LexiconMatcher, Term, default_max_edits
from lotwise.llm.toxicity import ToxicityModel, score_toxicity
from lotwise.llm.toxicity_training import train_toxicity
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_df,
    make_edge_case_rows,
    assert_rows_preserved,
    make_text,
)

INSULTS = ("idiot", "moron", "worthless", "trash")
HANDCRAFTED_MODEL = ToxicityModel(
    (
        *(Term(word, edits=default_max_edits(word)) for word in INSULTS),
        Term("crash", weight=0),
    )
)


@cache
def distance(a, b):
    if not (a and b):
        return len(a + b)
    costs = [
        distance(a[1:], b),
        distance(a, b[1:]),
        distance(a[1:], b[1:]) - (a[0] == b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(distance(a[2:], b[2:]))
    return 1 + min(costs)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.text("abé", min_size=1, max_size=5), st.integers(0, 2)), max_size=6
    ),
    st.lists(st.text("abéx", max_size=6), max_size=20),
)
def test_matcher_finds_exactly_the_terms_within_max_edit_distance(terms, words):
    matcher = LexiconMatcher([Term(text, edits=edits) for text, edits in terms])
    for word in words:
        distances = [
            (distance(word, text), term_index)
            for term_index, (text, _) in enumerate(terms)
        ]
        expected = [
            (edits, term_index)
            for edits, term_index in distances
            if edits <= terms[term_index][1]
        ]
        assert sorted(matcher.matches(word)) == sorted(expected)


def collect_toxicity_scores(spark, model, *texts):
    return (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_flags_obfuscated_spellings_but_not_similar_benign_words(spark):
    texts = ("What an IDOIT!", "m0ron…", "**w0rthle$s**", "a car crash", "idiom" * 2)
    result_rows = collect_toxicity_scores(spark, HANDCRAFTED_MODEL, *texts)
    assert [[(hit.term, hit.edits) for hit in row.hits] for row in result_rows[:3]] == [
        [("idiot", 1)],
        [("moron", 1)],
        [("worthless", 2)],
    ]
    assert [row.predicted for row in result_rows] == [1, 1, 1, 0, 0]


def test_context_distinguishes_quotation_from_abuse(spark):
    cases = {
        "You are a worthless idiot.": 1,
        'Fine, "expert". Worthless idiot. Some "plan".': 1,
        'The witness said "you worthless idiot" was shouted twice.': 0,
        "Le mot « idiot » est une insulte.": 0,
        "> worthless idiot\nPlease keep this thread civil.": 0,
        "The word moron was once a clinical label.": 0,
    }
    assert [
        row.predicted
        for row in collect_toxicity_scores(spark, HANDCRAFTED_MODEL, *cases)
    ] == list(cases.values())


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark):
    rows = [*make_edge_case_rows(), (20, f"{make_text('long', 150_000)} idiot")]
    result_rows = assert_rows_preserved(
        score_toxicity(documents(spark, rows), HANDCRAFTED_MODEL), rows
    )
    assert [hit.position for row in result_rows for hit in row.hits] == [150_000]
    assert len({row.score for row in result_rows if not row.hits}) == 1
    assert all(0 < row.score < 0.5 for row in result_rows)


def test_training_learns_words_and_stems_without_overfitting_to_near_duplicates(spark):
    suffixes = [
        "crash" if n % 9 == 0 else "garden" if n % 20 == 1 else "" for n in range(600)
    ]
    clean = [f"{make_text(n, 60)} {suffix}" for n, suffix in enumerate(suffixes)]
    toxic = [
        f"{make_text(-n, 50)} {INSULTS[n % 4]} {INSULTS[n % 3]} grubl{n}x"
        for n in range(1, 60)
    ]
    near_duplicates = [
        f"{apply_random_edits(make_text('rant', 30), n, 1)} garden moron trash"
        for n in range(60)
    ]
    rows = [
        *enumerate(clean + toxic + near_duplicates),
        (None, "idiot"),
        (0, clean[0]),
        (900, None),
    ]
    labels = [
        (n, int(n >= len(clean))) for n in range(len(clean + toxic + near_duplicates))
    ]
    labels += [(None, 1), (1, None), (2, 0), (900, 0), (901, 1)]
    model = train_toxicity(
        documents(spark, rows), make_df(spark, labels, "doc_id LONG, toxic INT")
    )

    cases = {
        "idoit tr4sh": 1,
        "grublish grubler": 1,
        "crash crash": 0,
        "garden garden": 0,
        "": 0,
    }
    result_rows = collect_toxicity_scores(
        spark, model, *(f"{make_text('new', 40)} {text}" for text in cases)
    )
    assert [row.predicted for row in result_rows] == list(cases.values())


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_training_without_toxic_examples_uses_only_known_terms(spark, labels):
    docs = documents(spark, [(1, "hello")])
    labels = make_df(spark, labels, "doc_id LONG, toxic INT")
    model = train_toxicity(docs, labels, known_terms=HANDCRAFTED_MODEL.terms)
    assert [
        row.predicted
        for row in collect_toxicity_scores(spark, model, "hello", "you idiot")
    ] == [0, 1]
