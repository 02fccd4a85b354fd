"""Schema evolution: store undeclared record fields as additional string columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_BOUNDARY_PATTERN = re.compile(
    r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|[^A-Za-z0-9]+"
)


def assign_column_names(
    fields: Iterable[str], existing_columns: Iterable[str]
) -> dict[str, str]:
    """Assign each field a new snake_case column name, adding a numeric suffix on collision."""
    reserved_names = {name.lower() for name in existing_columns}
    column_to_field = {}
    for field in sorted(fields):
        base_name = _WORD_BOUNDARY_PATTERN.sub("_", field).strip("_").lower()
        base_name = base_name if base_name[:1].isalpha() else f"field_{base_name}"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        column_to_field[
            next(
                name
                for name in candidates
                if name not in reserved_names | column_to_field.keys()
            )
        ] = field
    return column_to_field


def extract_json_fields(df: DataFrame, column_to_field: Mapping[str, str]) -> DataFrame:
    """Replace the JSON `record` with the given columns, using the last value of duplicate keys."""
    conflicts = [column for column in column_to_field if column.lower() in df.columns]
    if conflicts:
        raise ValueError(f"the feed already has a column {conflicts[0]}")
    if not column_to_field:
        return df.drop("record")
    parsed_record = F.from_json("record", "MAP<STRING, STRING>")
    keys, values = (
        F.reverse(map_fn("record")) for map_fn in (F.map_keys, F.map_values)
    )
    column_exprs = {
        name: F.get(values, F.array_position(keys, key) - 1)
        for name, key in column_to_field.items()
    }
    return (
        df.withColumn("record", parsed_record).withColumns(column_exprs).drop("record")
    )
