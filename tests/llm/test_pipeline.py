"""Test the corpus pipeline. The insults and email address are synthetic test data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import COLUMNS, STAGES, pack, run
from lotwise.llm.queries import table
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_df,
    make_edge_case_rows,
    make_text,
)

TOXIC = 500
COPY = 501
LEAK = 502
PRIVATE = 503
SURVIVOR = 504


def with_metadata_columns(docs):
    columns = {"lang": F.lit(None).cast("string"), "source": F.lit("web")}
    return docs.withColumns(columns | {"n_chars": F.length("text").cast("long")})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus of clean (100-299) and toxic (300-329) documents, plus one case per stage."""
    rows = [
        (n, make_text(n, 60) + " idiot moron" * (n >= 300)) for n in range(100, 330)
    ]
    rows += [
        (TOXIC, f"{make_text('rant', 60)} moron idiot"),
        (COPY, f"{make_text(100, 60)} again"),
        (LEAK, f"{make_text('leak', 40)} {make_text('question', 12)}"),
        (PRIVATE, f"{make_text('private', 40)} ann@mail.example.com"),
        (SURVIVOR, make_text("rant", 60)),
    ]
    labels = [(n, int(n >= 300)) for n in range(100, 330)]
    tables = {
        "documents": with_metadata_columns(documents(spark, rows)),
        "labels": make_df(spark, labels, "doc_id LONG, toxic INT"),
        "benchmark": make_df(
            spark, [(1, make_text("question", 20))], "item_id LONG, text STRING"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    docs, dropped_ids = table(spark, folder, "documents"), []
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        previous_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == previous_docs.dtypes
        dropped_ids.append(
            {row.doc_id for row in previous_docs.join(docs, "doc_id", "anti").collect()}
        )
    assert dropped_ids == [{TOXIC, *range(300, 330)}, {COPY}, {LEAK}, set()]
    (masked_row,) = docs.subtract(previous_docs).collect()
    assert masked_row.text == f"{make_text('private', 40)} [EMAIL]"
    assert masked_row.n_chars == len(masked_row.text)
    assert sorted(run(spark, folder).collect()) == sorted(
        pack(spark, docs, folder).collect()
    )


@pytest.mark.parametrize("name, stage", STAGES)
def test_stages_handle_edge_cases_extra_columns_and_empty_tables(
    spark, folder, name, stage
):
    rows = [
        *make_edge_case_rows(),
        (20, apply_random_edits(make_text("long", 60_000), 0, 1)),
    ]
    extra_columns = dict.fromkeys(
        ("score", "predicted", "hit_spans", "personal_spans", "row"), F.lit("x")
    )
    result_df = stage(
        spark,
        with_metadata_columns(documents(spark, rows)).withColumns(extra_columns),
        folder,
    )
    doc_ids = {row.doc_id for row in result_df.collect()}
    assert doc_ids >= {1, 2, 3, 4, 5, 6, 7, 20, None}
    assert name == "packing" or result_df.columns == list(COLUMNS)
    empty_df = stage(spark, with_metadata_columns(documents(spark, [])), folder)
    assert empty_df.columns == result_df.columns and empty_df.collect() == []
