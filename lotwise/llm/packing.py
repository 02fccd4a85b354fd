"""Bin packing of document pieces into training sequences with minimal padding."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.bin_plans import BinPattern, plan_bins
from lotwise.llm.workspace import workspace
from lotwise.sources.scratch import materialise
from lotwise.sources.small import create_local_df

_ASSIGNMENT_SCHEMA = (
    "length LONG, first LONG, n_pieces LONG, each LONG, sequence LONG, offset LONG"
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a `sequence_id` and a contiguous `offset` to pieces (`doc_id`, `piece`, `length`).

    Packing is global and is planned from the length histogram alone: dominant sets are fixed
    first, and the rest is packed by best fit. Pieces are numbered with a range-partitioned sort,
    which spreads skewed lengths across partitions, and then joined to the broadcast plan, whose
    size depends only on `capacity`.

    Pieces of equal length are assigned in order of id (nulls first) and piece. Duplicate rows each
    get their own slot. Raises `ValueError` if a length is null or outside 1 to `capacity`. Empty
    input gives empty output, and other columns pass through unless an output column has the same
    name.
    """
    spark = pieces.sparkSession
    numbered = _number_pieces(pieces)
    # Safe to collect: range partitioning gives one row per length plus one per partition boundary.
    runs = (
        numbered.groupBy("length", "part").agg(F.min("number"), F.count("*")).collect()
    )
    if not all(run.length and 0 < run.length <= capacity for run in runs):
        raise ValueError(f"pieces must have from 1 to {capacity} tokens")
    histogram = np.zeros(capacity + 1, np.int64)
    shifts = []
    for length, partition_id, min_number, n_pieces in sorted(runs):
        shifts.append(
            {
                "length": length,
                "part": partition_id,
                "shift": int(histogram[length]) - min_number,
            }
        )
        histogram[length] += n_pieces

    shifts = F.broadcast(
        create_local_df(spark, shifts, "length LONG, part INT, shift LONG")
    )
    plan_df = F.broadcast(
        create_local_df(
            spark, _iter_assignments(plan_bins(histogram)), _ASSIGNMENT_SCHEMA
        )
    )
    assigned = (
        numbered.join(shifts, ["length", "part"])
        .join(plan_df, "length")
        .withColumn("seat", F.expr("number + shift - first"))
        .filter("seat >= 0 AND seat < n_pieces")
    )
    row = F.col("row").withField("sequence_id", F.expr("sequence + seat div each"))
    row = row.withField("offset", F.expr("offset + seat % each * length"))
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated, unpadded `ids` and its piece `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
            "parts.length AS lengths",
        )
    )


def _number_pieces(pieces: DataFrame) -> DataFrame:
    """Return each `row` with its `length`, partition id `part` and consecutive `number` within it."""
    sort_cols = ("length", "row.doc_id", "row.piece", "number")
    row_id = F.monotonically_increasing_id().alias("number")
    partition_id = F.spark_partition_id().alias("part")
    with workspace(pieces.sparkSession) as ws:
        rows = pieces.select(
            F.struct("*").alias("row"), F.col("length").cast("long"), row_id
        )
        sorted_rows = (
            ws.save(rows)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        return materialise(sorted_rows.select("row", "length", partition_id, row_id))


def _iter_assignments(plan: Counter[BinPattern]) -> Iterator[dict]:
    """Yield rows mapping ranges of equal-length pieces to sequences and offsets, `each` per sequence."""
    n_assigned, sequence_id = Counter(), 0
    for pattern, n_bins in plan.items():
        offset = 0
        for length, pieces_per_bin in pattern:
            yield {
                "length": length,
                "first": n_assigned[length],
                "n_pieces": pieces_per_bin * n_bins,
                "each": pieces_per_bin,
                "sequence": sequence_id,
                "offset": offset,
            }
            n_assigned[length] += pieces_per_bin * n_bins
            offset += pieces_per_bin * length
        sequence_id += n_bins
