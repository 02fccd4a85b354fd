"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lotwise.sources.small import create_local_df

Rows = Sequence[tuple[int | None, str | None]]
_SYLLABLES = "ba ko mi tu re sa lé ñu vo zi gü da Pe Fo".split()


def words(seed: object, n: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def make_text(seed: object, n: int) -> str:
    return " ".join(words(seed, n))


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    tokens = text.split(" ")
    rng = random.Random(str(seed))
    for edit_index, position in enumerate(rng.sample(range(len(tokens)), n_edits)):
        tokens[position] = f"edit{seed}x{edit_index}"
    return " ".join(tokens)


def make_edge_case_rows() -> Rows:
    """Return rows covering nulls, blanks, duplicate rows and IDs, extreme IDs, and multibyte and
    control characters."""
    shared_text = make_text("shared", 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, shared_text),
        (6, make_text("twice", 90)),
        (6, make_text("twice", 90)),
        (7, make_text("first of seven", 80)),
        (
            7,
            f"{make_text('second of seven', 30)}\n\n{shared_text}\t{make_text('tail', 9)}",
        ),
        (None, f"  {shared_text}  "),
        (None, make_text("no id", 70)),
        (None, None),
        (-(2**63), "﻿😀 中文 text\x00\x1f ǅİß   " * 30),
        (2**62 + 1, shared_text.upper()),
        (2**62, apply_random_edits(shared_text, "big", 1)),
    ]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id LONG, text STRING")


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open spans."""
    position_set = set(positions)
    starts = sorted(pos for pos in position_set if pos - 1 not in position_set)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in position_set if pos + 1 not in position_set),
        )
    )


def assert_rows_preserved(result_df: DataFrame, input_rows: Rows) -> list:
    """Assert that the result has exactly the input (doc_id, text) pairs, and return its rows."""
    actual_rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual_rows) == Counter(input_rows)
    return actual_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
