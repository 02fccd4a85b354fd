"""Test PII detection and masking. All addresses and numbers are synthetic or published test values."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from lotwise.llm.personal_data import find_personal_data, mask_spans
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    assert_rows_preserved,
    get_executed_plan,
)


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
    ]
    return (
        14 <= len(luhn_terms) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *" .-_@+()a1é😀\n",
    "ann@mail.example.com",
    "10.0.0.255",
    "1.2.3.256",
    "000000000001.2.3.4",
    "4111 1111 1111 1111",
    "4111-1111-1111-1112",
    "+1 (202) 555-0100",
    "30569309025904",
    " version ",
]


def collect_pii_spans(spark, *texts, **options):
    result_df = find_personal_data(
        documents(spark, enumerate(texts)), **options
    ).orderBy("doc_id")
    return [row.personal_spans for row in result_df.collect()]


def collect_masked_texts(spark, *texts):
    result_df = find_personal_data(documents(spark, enumerate(texts))).orderBy("doc_id")
    return [
        row[0]
        for row in result_df.select(
            mask_spans(result_df.text, result_df.personal_spans)
        ).collect()
    ]


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    rows = [
        *make_edge_case_rows(),
        *((n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 30))) for n in range(20, 1500)),
    ]
    for row in assert_rows_preserved(find_personal_data(documents(spark, rows)), rows):
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, row.text or "")
            if is_valid(match[0])
        ]
        actual = [
            span[:3] for span in row.personal_spans if span.kind in REFERENCE_DETECTORS
        ]
        assert actual == sorted(expected, key=lambda span: span[1]), row.text


def test_iban_ssn_and_local_phone_are_validated_by_checksum_or_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "DE89370400440532013000": ["iban"],
        "GB83 WEST 1234 5698 7654 32": [],
        "SSN: 078-05-1120": ["ssn"],
        "SSN: 666-05-1120": [],
        "part 078-05-1120": [],
        "Call (202) 555-0100": ["local_phone"],
        "202-555-0100": [],
        "call +1 (202) 555-0100": ["phone"],
    }
    assert [
        [span.kind for span in spans] for spans in collect_pii_spans(spark, *cases)
    ] == [*cases.values()]


def test_trailing_text_is_not_parsed_as_part_of_account_number(spark):
    cases = {
        "BE68 5390 0754 7034 BIC TESTBEBB": "[IBAN] BIC TESTBEBB",
        "AT611904300234573201 EUR 20": "[IBAN] EUR 20",
        "ES91 2100 0418 4502 0005 1332 2025": "[IBAN] 2025",
        "GB82 WEST 1234 5698 7654 32 BIC": "[IBAN] BIC",
        "BE69 5390 0754 7034 BIC": "BE69 5390 0754 7034 BIC",
        "4111 1111 1111 1111 12/27 thanks": "[DATED_CARD] thanks",
        "4111111111111111 01/2030": "[DATED_CARD]",
        "4111 1111 1111 1112 12/27": "4111 1111 1111 1112 12/27",
    }
    assert collect_masked_texts(spark, *cases) == list(cases.values())


def test_context_words_adjust_score(spark):
    texts = (
        "Server 1.2.3.4",
        "1.2.3.4",
        "version 1.2.3.4",
        f"server{' far' * 20} 1.2.3.4",
    )
    assert [spans[0].score for spans in collect_pii_spans(spark, *texts)] == [
        1.0,
        0.7,
        0.5,
        0.7,
    ]
    assert [
        len(spans) for spans in collect_pii_spans(spark, *texts, min_score=0.6)
    ] == [1, 1, 0, 1]


def test_masking_replaces_only_detected_spans(spark):
    cases = {
        "﻿😀 a@b.cd,﻿10.0.0.1 é": "﻿😀 [EMAIL],﻿[IP] é",
        "1.2.3.4@5.6.7.8.example.org!": "[EMAIL]!",
        "+1 202 555 0100@fax.example.org!": "[PHONE]!",
        "a@b.c_d@e.f": "[EMAIL][EMAIL]",
        "nothing": "nothing",
        "": "",
        None: None,
    }
    assert collect_masked_texts(spark, *cases) == list(cases.values())


def test_long_runs_and_many_matches_take_linear_time(spark):
    n = 500_000
    adversarial_texts = [
        "a" * n + "@",
        "1" * n,
        "1 " * n,
        "+1" + " " * n,
        "x@" + "y." * n + "z",
    ]
    masked_texts = collect_masked_texts(spark, *adversarial_texts, "é a@b.cd " * 20_000)
    assert masked_texts == [*adversarial_texts[:4], "[EMAIL]", "é [EMAIL] " * 20_000]


def test_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    result_df = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plan = get_executed_plan(
        result_df.select(mask_spans(F.col("text"), F.col("personal_spans")))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
