"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
but the last return only the `documents` columns, filling any missing column with nulls.

Null and empty texts pass every filter and are packed as a single end-of-document id. Nulls in other
columns are passed through. Duplicate rows are removed during near-deduplication, which keeps the
lowest id in each group. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.decontamination import find_contamination
from lotwise.llm.near_duplicates import drop_near_duplicates
from lotwise.llm.personal_data import find_personal_data, mask_spans
from lotwise.llm.queries import packing_manifest, table, toxicity_model
from lotwise.llm.toxicity import score_toxicity
from lotwise.llm.workspace import workspace
from lotwise.session import build_session
from lotwise.sources.scratch import materialise

COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored below 0.5 by a model trained on the labelled documents in `sf_dir`.

    The score depends only on the text, so duplicate rows get the same result. Null texts are kept.
    """
    scored_df = score_toxicity(docs, toxicity_model(spark, sf_dir))
    return _select_document_columns(scored_df.filter("predicted = 0"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Null ids sort last, ties are broken by hash, and texts without words are not deduplicated.
    """
    return drop_near_duplicates(_select_document_columns(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark phrase, since the surrounding text may leak answers.

    The check depends only on the text, so duplicate rows get the same result. Null texts are kept.
    """
    annotated_df = find_contamination(docs, table(spark, sf_dir, "benchmark"))
    return _select_document_columns(annotated_df.filter(F.size("hit_spans") == 0))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data (PII) and update `n_chars` to match. No documents are dropped.

    Rows without PII, including those with null or empty text, are unchanged.
    """
    masked_text = mask_spans(F.col("text"), F.col("personal_spans"))
    n_chars = F.expr("if(size(personal_spans) > 0, length(text), n_chars)")
    annotated_df = find_personal_data(_select_document_columns(docs))
    return _select_document_columns(
        annotated_df.withColumn("text", masked_text).withColumn("n_chars", n_chars)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence.

    Every row is packed, including duplicates and rows without text or id. Long texts are split.
    """
    return packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing intermediate results as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = table(spark, sf_dir, "documents")
    with workspace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))


def _select_document_columns(df: DataFrame) -> DataFrame:
    exprs = {
        name: F.col(name) if name in df.columns else F.lit(None) for name in COLUMNS
    }
    return df.select(
        *(exprs[name].cast(dtype).alias(name) for name, dtype in COLUMNS.items())
    )


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with the documents, benchmark and labels tables"
    )
    parser.add_argument("out", help="new Parquet folder for the place of every piece")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.out)
