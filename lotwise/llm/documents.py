"""Helpers for adding result columns to a document table, via Arrow UDFs or a join on the row key."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.llm.arrays import batches, lengths_to_offsets

Kernel = Callable[..., dict]

KEY_COLUMNS = ("rank", "variant")
NULL_ID_SENTINEL = 2**63 - 1
SPANS_TYPE = "ARRAY<STRUCT<start: LONG, stop: LONG>>"
BATCH_BYTES = 2**22
# Hashing allocates several 8-byte values per input byte and is fastest when they fit in CPU cache.
HASH_BATCH_BYTES = 2**18


def sanitise_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit, as the default is too large for text processing."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def make_text_udf(
    kernel: Kernel, schema: str, max_bytes: int = 2 * BATCH_BYTES
) -> Callable[..., Column]:
    """Build a struct-returning Arrow UDF from a kernel that maps arrays to a dict of arrays.

    Each kernel call receives at most `max_bytes` of its first argument, or a single longer text.
    Unused memory is released to the OS because Python workers are reused across tasks.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(pc.binary_length(columns[0]).to_numpy())
        results = [
            pa.record_batch(kernel(*(column[rows] for column in columns))).cast(
                arrow_schema
            )
            for rows in batches(offsets, max_bytes)
        ]
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return F.arrow_udf(apply_kernel, spark_schema)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    field_names = docs.select(struct_col).schema[0].dataType.names
    return docs.withColumns({name: struct_col[name] for name in field_names})


def row_key(unique_ids: bool = False) -> Column:
    """Return a struct key that sorts by id. Rows share a key only if both id and text match.

    Set `unique_ids` if ids are unique and non-null. This skips hashing the text and makes the keys
    compress better.
    """
    doc_id = F.col("doc_id").cast("long")
    variant = (
        F.lit(0).cast("long")
        if unique_ids
        else F.xxhash64(doc_id.isNull(), sanitise_text())
    )
    return F.struct(
        F.coalesce(doc_id, F.lit(NULL_ID_SENTINEL)).alias("rank"),
        variant.alias("variant"),
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Append underscores to `name` until it doesn't collide with an existing column."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_on_key(docs: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join `results_df`, which must be unique on `KEY_COLUMNS`. Unmatched rows get nulls.

    This is a plain join so that adaptive query execution can split heavily skewed keys.
    """
    join_key = unique_column_name(docs, "row_key")
    result_cols = [column for column in results_df.columns if column not in KEY_COLUMNS]
    keyed_df = results_df.select(F.struct(*KEY_COLUMNS).alias(join_key), *result_cols)
    return (
        docs.withColumn(join_key, key)
        .drop(*result_cols)
        .join(keyed_df, join_key, "left")
        .drop(join_key)
    )
