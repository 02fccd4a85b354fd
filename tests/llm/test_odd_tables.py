"""Test each document operator on empty tables, all-null rows and extra columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotwise.llm.byte_repeats import remove_repeated_bytes
from lotwise.llm.decontamination import find_contamination
from lotwise.llm.near_duplicates import group_near_duplicates
from lotwise.llm.personal_data import find_personal_data
from lotwise.llm.queries import packing_manifest
from lotwise.llm.token_counts import UnigramModel, count_tokens
from lotwise.llm.toxicity import ToxicityModel, score_toxicity
from lotwise.llm.winnowing import with_fingerprint
from lotwise.llm.word_repeats import remove_repeated_words
from tests.llm.corpora import documents, make_text

OPERATORS = {
    "bytes": remove_repeated_bytes,
    "words": remove_repeated_words,
    "benchmark": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", F.lit(1))
    ),
    "fingerprints": with_fingerprint,
    "near_duplicates": group_near_duplicates,
    "tokens": lambda docs: count_tokens(docs, UnigramModel.of({"a": -1.0})),
    "personal_data": find_personal_data,
    "toxicity": lambda docs: score_toxicity(docs, ToxicityModel(())),
}
INTERNAL_COLUMN_NAMES = (
    "rank variant key row ROW_KEY repeats start span node label a.b length".split()
)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_handles_empty_tables_and_column_name_collisions(spark, operator):
    empty_df = operator(documents(spark, []))
    assert empty_df.collect() == []
    output_columns = empty_df.columns[2:]

    docs = documents(spark, [(1, make_text("text", 90)), (2, make_text("text", 91))])
    extra_columns = {
        name: F.create_map(F.lit(name), F.lit(1))
        for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
    }
    result_df = operator(docs.withColumns(extra_columns))
    assert sorted(result_df.columns) == sorted(
        [*empty_df.columns, *INTERNAL_COLUMN_NAMES]
    )
    assert [
        result_df.schema[name].dataType.simpleString() for name in output_columns
    ] == [empty_df.schema[name].dataType.simpleString() for name in output_columns]
    result_rows = result_df.collect()
    assert len(result_rows) == 2
    assert all(
        row[name] == {name: 1} for row in result_rows for name in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_handles_all_null_and_invalid_utf8_batches(spark, operator):
    # The second text is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1L, cast(X'61C320FFE2' AS string)")
    assert (
        len(
            operator(documents(spark, [(None, None)]).union(invalid_utf8_df))
            .drop("text")
            .collect()
        )
        == 2
    )


def test_packing_handles_empty_tables_and_ignores_extra_columns(spark):
    assert packing_manifest(documents(spark, [])).collect() == []
    extra_columns = dict.fromkeys(
        (*INTERNAL_COLUMN_NAMES, "ids", "piece", "offset"), F.lit("other")
    )
    manifest_df = packing_manifest(
        documents(spark, [(None, None)]).withColumns(extra_columns)
    )
    assert manifest_df.drop("ids_crc32").collect() == [(None, 0, 0, 1, 0, 0)]
