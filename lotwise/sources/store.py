"""Named Parquet tables under one root, with atomic appends and additive schema evolution.

    ROOT/NAME.parquet                      pre-existing historical data; never modified
    ROOT/NAME/batch=00000007-append/...    one folder per subsequent write

Each write is staged in a hidden folder and committed by renaming it, so an interrupted write
leaves the table unchanged. Like a streaming checkpoint, this requires a file system with atomic
renames and a single writer per table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from copy import copy
from datetime import datetime, timedelta
from functools import partial
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotwise.errors import MissingTableError, SchemaConflictError
from lotwise.parallel import run_concurrently
from lotwise.periods import DAY, Period, PeriodSet
from lotwise.sources.files import Location, ScratchFolder
from lotwise.sources.schemas import EVENT_TIME_COLUMNS, SCHEMAS
from lotwise.sources.small import create_local_df

_BATCH_FOLDER_PATTERN = re.compile(r"batch=(\d+)-(append|overwrite)(?:-(\w+))?")
# Holds the table's schema and row count after a write, to avoid reading every Parquet footer.
_METADATA_FILE = "_table.json"
# The ledger is a small table, committed with a batch, that records the batch's inputs.
_LEDGER, _ENTRIES = "_ledger", "entries"
_PARTITION_COLUMN = "event_day"
RESERVED_COLUMNS = ("batch", _PARTITION_COLUMN)


class Batch(NamedTuple):
    number: int
    overwrites: bool
    label: str | None
    folder: Location

    def note(self) -> dict:
        return json.loads((self.folder / _METADATA_FILE).read_text())


class Store:
    """Reads and writes the Parquet tables under `root`.

    `history` is an alternative folder for the `NAME.parquet` files, which lets a store extend
    read-only historical data without copying it. Time series tables are partitioned by event
    date.
    """

    # Batches committed by this process. These are the only ones it is allowed to delete.
    _own_writes: ClassVar[dict[str, ScratchFolder]] = {}

    def __init__(self, spark: SparkSession, root: str, history: str | None = None):
        self.spark = spark
        self.root = Location(spark, str(root))
        self._history = Location(spark, str(history or root))
        self._polled: Period | None = None

    def polled_before(self, cutoff: datetime) -> Store:
        """Return a view for replaying a past run, with time series as ingested before `cutoff`."""
        view = copy(self)
        view._polled = Period(end=cutoff)
        return view

    def names(self) -> list[str]:
        """Return the sorted names of all readable tables."""
        written_tables = {name for name in self.root.names() if self.batches(name)}
        return sorted(
            written_tables
            | {name for name in SCHEMAS if self._history_of(name).exists()}
        )

    def exists(self, name: str) -> bool:
        return bool(self.batches(name)) or self._history_of(name).exists()

    def require(self, names: Iterable[str]) -> None:
        missing = [name for name in names if not self.exists(name)]
        if missing:
            raise MissingTableError(
                f"the store {self.root} lacks: {', '.join(missing)}"
            )

    def size(self, name: str) -> int:
        batches = self.batches(name)
        return batches[-1].note()["rows"] if batches else self.read(name).count()

    def batches(self, name: str) -> list[Batch]:
        """Return all committed batches of the table, oldest first."""
        table_path = self.root / name
        matches = filter(None, map(_BATCH_FOLDER_PATTERN.fullmatch, table_path.names()))
        return [
            Batch(int(m[1]), m[2] == "overwrite", m[3], table_path / m[0])
            for m in matches
        ]

    def live_batches(self, name: str) -> list[Batch]:
        """Return the batches in the current snapshot, starting from the latest overwrite."""
        batches = self.batches(name)
        last_overwrite = max(
            (batch.number for batch in batches if batch.overwrites), default=0
        )
        return [batch for batch in batches if batch.number >= last_overwrite]

    def read(self, name: str, period: Period | PeriodSet | None = None) -> DataFrame:
        """Read the table with the merged schema of its writes.

        If `period` is given, filter by event time and scan only the matching date partitions.
        """
        batches = self.live_batches(name)
        history_path = self._history_of(name)
        df = self.read_batches(name, batches, period) if batches else None
        if history_path.exists() and not (batches and batches[0].overwrites):
            reader = (
                self.spark.read.schema(SCHEMAS[name])
                if name in SCHEMAS
                else self.spark.read
            )
            history_df = reader.parquet(str(history_path))
            df = (
                history_df.unionByName(df, allowMissingColumns=True)
                if batches
                else history_df
            )
        if df is None:
            raise MissingTableError(f"the store {self.root} lacks: {name}")
        if self._polled and name in EVENT_TIME_COLUMNS:
            df = df.filter(self._polled.holds("ingested_at"))
        return df.filter(period.holds(EVENT_TIME_COLUMNS[name])) if period else df

    def notes(self, name: str) -> Iterator[dict]:
        """Iterate over the metadata of the table's live batches, newest first."""
        return (batch.note() for batch in reversed(self.live_batches(name)))

    def ledger(self, name: str, schema: str) -> DataFrame:
        """Read the ledger entries of the table's live batches.

        For a batch without a ledger, fall back to its data if it has all the fields in `schema`.
        """
        required_fields = _get_field_signatures(StructType.fromDDL(schema))
        paths = []
        for batch in self.live_batches(name):
            if (batch.folder / _LEDGER).exists():
                paths.append(str(batch.folder / _LEDGER / _ENTRIES))
            elif required_fields <= _get_field_signatures(
                StructType.fromJson(batch.note()["columns"])
            ):
                paths.append(str(batch.folder))
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in names}

    def read_batches(
        self, name: str, batches: list[Batch], period: Period | PeriodSet | None = None
    ) -> DataFrame:
        """Read the given batches, optionally pruning to date partitions that overlap `period`."""
        schema = StructType.fromJson(batches[-1].note()["columns"])
        read_schema = (
            StructType(list(schema)).add(_PARTITION_COLUMN, "date")
            if period
            else schema
        )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", str(self.root / name))
            .parquet(*(str(batch.folder) for batch in batches))
        )
        if period:
            partition_range = period.padded(DAY - timedelta.resolution, timedelta(0))
            df = df.filter(
                partition_range.holds(f"cast({_PARTITION_COLUMN} AS timestamp_ntz)")
            )
        return df.drop(*RESERVED_COLUMNS)

    def stream(self, name: str, max_files: int) -> DataFrame:
        """Read a feed table as a stream, using its declared schema.

        The stream is append-only: rows superseded by an overwrite are not retracted.
        """
        self.require([name])
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            recursiveFileLookup=True, maxFilesPerTrigger=max_files
        )
        history_df = reader.parquet(self._history_of(name).as_pattern())
        return history_df.unionByName(reader.parquet(str(self.root / name / "batch=*")))

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        overwrite: bool = False,
        label: str | None = None,
        ledger: DataFrame | None = None,
        note: Mapping | None = None,
    ) -> int:
        """Append `df`, creating the store and table if needed. Return the number of rows written.

        `label` is an idempotency key: a write with an already committed label is skipped, so
        retries are safe. An overwrite supersedes earlier rows but keeps their files for in-flight
        readers. The `ledger` and the JSON metadata in `note` are committed atomically with the
        data. A ledger is committed even if `df` is empty.
        """
        batches = self.batches(name)
        if label is not None and any(batch.label == label for batch in batches):
            return 0
        batch_number = batches[-1].number + 1 if batches else 1
        name_parts = [
            f"batch={batch_number:08d}",
            "overwrite" if overwrite else "append",
            label,
        ]
        folder_name = "-".join(filter(None, name_parts))
        if not _BATCH_FOLDER_PATTERN.fullmatch(folder_name):
            raise ValueError(
                f"a label has only letters, digits and underscores, unlike {label!r}"
            )
        is_append = not overwrite and self.exists(name)
        schema = (
            _merge_schemas(name, self.read(name).schema, df.schema)
            if is_append
            else df.schema
        )
        if name in EVENT_TIME_COLUMNS:
            df = df.selectExpr(
                "*", f"date({EVENT_TIME_COLUMNS[name]}) AS {_PARTITION_COLUMN}"
            )

        with ScratchFolder.under(self.root / name, "_pending") as staging_dir:
            staged_batch = staging_dir / "rows"
            write_tasks = [
                partial(
                    staged_batch.write_parquet,
                    df,
                    _PARTITION_COLUMN if name in EVENT_TIME_COLUMNS else None,
                )
            ]
            if ledger is not None:
                write_tasks.append(
                    partial(ledger.write.parquet, str(staging_dir / _LEDGER / _ENTRIES))
                )
            rows_written, *_ = run_concurrently(self.spark, write_tasks)
            if ledger is not None:
                (staging_dir / _LEDGER).publish_as(staged_batch / _LEDGER)
            if rows_written or ledger is not None or not is_append:
                total_rows = rows_written + (self.size(name) if is_append else 0)
                note = {
                    **(note or {}),
                    "columns": schema.jsonValue(),
                    "rows": total_rows,
                }
                (staged_batch / _METADATA_FILE).write_text(json.dumps(note))
                target = self.root / name / folder_name
                staged_batch.publish_as(target)
                self._own_writes[target.uri] = ScratchFolder(self.spark, target.uri)
        return rows_written

    def retire(self, name: str) -> None:
        """Delete batches written by this process that precede the last two overwrites.

        The snapshot before the latest overwrite is retained for in-flight readers. A labelled
        batch leaves an empty marker folder, so that retries with its label are still skipped.
        """
        batches = self.batches(name)
        overwrite_numbers = [
            0,
            0,
            *(batch.number for batch in batches if batch.overwrites),
        ]
        for batch in batches:
            if (
                batch.number < overwrite_numbers[-2]
                and batch.folder.uri in self._own_writes
            ):
                self._own_writes.pop(batch.folder.uri).remove()
                if batch.label:
                    batch.folder.make_folder()

    def _history_of(self, name: str) -> Location:
        return self._history / f"{name}.parquet"


def _get_field_signatures(schema: StructType) -> set[str]:
    return {field.simpleString() for field in schema}


def _merge_schemas(name: str, existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raise if an existing column changes type."""
    fields = {field.name.lower(): field for field in existing}
    for field in incoming:
        old_type = fields.setdefault(field.name.lower(), field).dataType.simpleString()
        new_type = field.dataType.simpleString()
        if old_type != new_type:
            raise SchemaConflictError(
                f"{name}.{field.name} is {old_type}; the new rows have {new_type}"
            )
    return StructType(list(fields.values()))
