"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken 2003)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.arrays import (
    RollingHash,
    run_start_mask,
    lengths_to_offsets,
    segment_ids_at,
    sliding_window_argmin,
    window_starts,
)
from lotwise.llm.documents import HASH_BATCH_BYTES, make_text_udf, sanitise_text
from lotwise.llm.texts import TextBatch, build_list_array

_FINGERPRINT_SCHEMA = "hashes ARRAY<LONG>, positions ARRAY<INT>"
_HASH_BITS = 48


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    result: str = "fingerprint",
    gram: int = 16,
    guarantee: int = 64,
) -> DataFrame:
    """Add a `result` column with the 48-bit `hashes` and `positions` of selected k-grams of `text`.

    In every window of `guarantee` code points, the k-gram of `gram` code points with the minimum
    hash is selected, taking the rightmost on ties. Two texts that share a substring of at least
    `guarantee` code points therefore share a hash, at the same offset within that substring.
    No shuffle is needed.

    A text shorter than `guarantee` is a single window, and one shorter than `gram` is hashed whole.
    Null and empty texts get an empty fingerprint. The fingerprint depends only on the text, so
    duplicate rows get equal results. Long texts are not truncated. Empty input yields no rows, and
    other columns pass through unless they share a name with the output column.
    """
    if not 1 <= gram <= guarantee:
        raise ValueError("a gram must have from 1 to `guarantee` code points")
    winnow_udf = make_text_udf(
        partial(_winnow, gram=gram, guarantee=guarantee),
        _FINGERPRINT_SCHEMA,
        HASH_BATCH_BYTES,
    )
    return docs.withColumn(result, winnow_udf(sanitise_text(text)))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated `hash:position` pairs, with hexadecimal hashes."""
    pairs = F.zip_with(
        fingerprint["hashes"],
        fingerprint["positions"],
        lambda value, position: F.concat(
            F.hex(value), F.lit(":"), position.cast("string")
        ),
    )
    return F.array_join(pairs, ",")


def _winnow(column: pa.Array, gram: int, guarantee: int) -> dict:
    code_points = np.frombuffer(
        TextBatch.of(column).data.decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(column).to_numpy()
    offsets = lengths_to_offsets(lengths)
    rolling_hash = RollingHash(code_points)
    gram_hashes = rolling_hash.grams(gram)

    min_positions = sliding_window_argmin(gram_hashes, guarantee - gram + 1)[
        window_starts(offsets, guarantee)
    ]
    selected_starts = [
        min_positions[run_start_mask(min_positions)],
        offsets[:-1][(lengths > 0) & (lengths < gram)],
    ]
    for row in np.flatnonzero((lengths >= gram) & (lengths < guarantee)):
        row_hashes = gram_hashes[offsets[row] : offsets[row + 1] - gram + 1]
        selected_starts.append(
            offsets[row] + sliding_window_argmin(row_hashes, len(row_hashes))
        )

    starts = np.sort(np.concatenate(selected_starts), kind="stable")
    row = segment_ids_at(starts, offsets)
    hashes = rolling_hash.of(starts, np.minimum(starts + gram, offsets[row + 1]))
    return {
        "hashes": build_list_array(
            row, len(column), (hashes >> (64 - _HASH_BITS)).view(np.int64)
        ),
        "positions": build_list_array(
            row, len(column), (starts - offsets[row]).astype(np.int32)
        ),
    }
