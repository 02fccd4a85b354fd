"""Incrementally load landed feed documents into the stored tables, exactly once per document."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lotwise.errors import LoadError
from lotwise.parallel import run_concurrently
from lotwise.sources import landing
from lotwise.sources.extra_fields import assign_column_names, extract_json_fields
from lotwise.sources.feeds import FEEDS, Feed, opened_documents
from lotwise.sources.schemas import TABLES
from lotwise.sources.scratch import materialise, staged, working_tables
from lotwise.sources.small import create_local_df
from lotwise.sources.store import RESERVED_COLUMNS, Store

log = logging.getLogger(__name__)

ExtraFields = Mapping[str, Mapping[str, str]]

QUARANTINE_TABLE = "quarantine"
SAMPLE_ROWS = 5
# More new fields than this in one load means the feed is using data values as keys, so the load fails.
MAX_NEW_FIELDS = 1_000

_LEDGER_SCHEMA = "poll_id BIGINT, verdict STRING"


@dataclass(frozen=True)
class LoadOutcome:
    """The result of loading one table.

    `rows_loaded` is the table's row count after the load, and `sample` holds a few of the added
    rows, read back from the table. `documents` and `rejected` cover all delivered documents,
    including those processed by earlier runs.
    """

    table_name: str
    status: str
    documents: int
    rejected: int
    rows_added: int = 0
    rows_loaded: int | None = None
    message: str | None = None
    sample: Sequence[Row] = ()


def load_feeds(
    deliveries: DataFrame,
    store: Store,
    feeds: Sequence[str] = TABLES,
    extra_fields: ExtraFields | None = None,
    overwrite: bool = False,
) -> list[LoadOutcome]:
    """Append each feed's new documents to its table and quarantine the invalid ones.

    Returns one outcome per feed, followed by one for the quarantine table. A failure in one table
    does not stop the others. Each table's new rows are committed atomically with a ledger of their
    source documents. A rerun checks ids against the ledgers, so it neither parses processed
    documents nor scans existing rows.

    New fields in the car park and holiday feeds are added as string columns automatically.
    `extra_fields` maps each feed to custom column names and the record fields that populate them
    in this and later loads. With `overwrite`, these documents replace the tables' contents.
    """
    unknown_feeds = [feed for feed in feeds if feed not in FEEDS]
    if unknown_feeds:
        raise ValueError(f"unknown feeds: {', '.join(unknown_feeds)}")
    feeds = list(dict.fromkeys(feeds))
    ledgers = [
        store.ledger(name, _LEDGER_SCHEMA)
        for name in [QUARANTINE_TABLE, *([] if overwrite else feeds)]
    ]
    with working_tables():
        unprocessed_df, processed_counts = _find_unprocessed_deliveries(
            deliveries.filter(F.col("feed").isin(feeds)), ledgers
        )
        with opened_documents(unprocessed_df, feeds) as (documents, places):
            batch = _LoadBatch(documents, places, store, overwrite)
            fields_by_feed = extra_fields or {}
            writers = {
                name: partial(batch.append, name, fields_by_feed.get(name, {}))
                for name in feeds
            }
            writers[QUARANTINE_TABLE] = batch.set_aside
            tally = processed_counts + batch.tally
            tasks = (
                partial(_try_load_table, store, *table_writer, tally)
                for table_writer in writers.items()
            )
            return run_concurrently(store.spark, tasks)


def get_stored_extra_fields(store: Store, name: str) -> dict[str, str]:
    """Return a mapping from the table's extra columns to their raw source field names."""
    return next((note["fields"] for note in store.notes(name) if "fields" in note), {})


def validate_feeds(deliveries: DataFrame, store: Store) -> DataFrame:
    """Return each document's verdict and quarantine the invalid ones, without loading any feed."""
    with staged(landing.parse_documents(deliveries), "verdict") as documents:
        _quarantine_documents(documents, store)
        return materialise(landing.get_verdicts(documents))


def _quarantine_documents(documents: DataFrame, store: Store) -> int:
    """Append failed documents to the quarantine table, skipping those already in it."""
    failed_df = landing.get_failed_documents(documents)
    if store.exists(QUARANTINE_TABLE):
        failed_df = failed_df.join(store.read(QUARANTINE_TABLE), "poll_id", "left_anti")
    return store.write(QUARANTINE_TABLE, failed_df.hint("rebalance"))


def raise_on_error(outcomes: Sequence[LoadOutcome]) -> None:
    failures = [f"{o.table_name}: {o.message}" for o in outcomes if o.status == "error"]
    if failures:
        raise LoadError("; ".join(failures))


def build_load_report(
    spark: SparkSession, outcomes: Sequence[LoadOutcome]
) -> DataFrame:
    schema = """table_name STRING, status STRING, documents BIGINT, rejected BIGINT,
                rows_added BIGINT, rows_loaded BIGINT, message STRING"""
    return create_local_df(spark, map(vars, outcomes), schema)


def _find_unprocessed_deliveries(
    deliveries: DataFrame, ledgers: Sequence[DataFrame]
) -> tuple[DataFrame, Counter]:
    """Return the deliveries not in any ledger, and counts of the rest by feed and verdict.

    Only ids are compared. The range of new ids is pushed down to the scan to skip older bodies.
    """
    if all(ledger.isLocal() for ledger in ledgers):
        return deliveries, Counter()
    processed_ids = (
        reduce(DataFrame.union, ledgers).fillna("ok", ["verdict"]).distinct()
    )
    delivered_ids = deliveries.select("feed", "poll_id").distinct()
    verdicts_df = materialise(delivered_ids.join(processed_ids, "poll_id", "left"))
    new_ids = verdicts_df.filter("verdict IS NULL").select("poll_id")
    in_range = F.col("poll_id").between(
        *new_ids.agg(F.min("poll_id"), F.max("poll_id")).first()
    )
    processed_counts = verdicts_df.dropna().groupBy("feed", "verdict").count().collect()
    tally = Counter({(feed, verdict): n for feed, verdict, n in processed_counts})
    return deliveries.filter(in_range).join(new_ids, "poll_id", "left_semi"), tally


def _try_load_table(
    store: Store, name: str, write: Callable[[], int], tally: Counter
) -> LoadOutcome:
    verdict_counts = Counter()
    for (feed, verdict), n in tally.items():
        if feed == name or (
            name == QUARANTINE_TABLE and verdict not in landing.VALID_VERDICTS
        ):
            verdict_counts[verdict] += n
    outcome = LoadOutcome(
        name,
        "success",
        verdict_counts.total(),
        sum(verdict_counts[v] for v in landing.UNREADABLE_VERDICTS),
    )
    try:
        outcome = replace(outcome, rows_added=write(), rows_loaded=store.size(name))
        sample = (
            _read_last_write(store, name).take(SAMPLE_ROWS)
            if outcome.rows_added
            else ()
        )
    except Exception as error:
        log.exception("%s could not be loaded", name)
        return replace(outcome, status="error", message=str(error) or repr(error))
    log.info("%s: %d rows added, such as %.300s", name, outcome.rows_added, sample[:1])
    return replace(outcome, sample=sample)


class _LoadBatch:
    """A batch of new documents to write to the feed and quarantine tables."""

    def __init__(
        self, documents: DataFrame, places: DataFrame, store: Store, overwrite: bool
    ):
        self._documents = documents
        self._sound = documents.filter(F.col("verdict").isin(*landing.VALID_VERDICTS))
        self._places = places
        self._store = store
        self._overwrite = overwrite
        self.tally, self._n_places = Counter(), Counter()
        totals_df = documents.groupBy("feed", "verdict").agg(
            F.count("*"), F.sum("n_places")
        )
        for feed, verdict, n_documents, n_places in totals_df.collect():
            self.tally[feed, verdict] = n_documents
            self._n_places[feed] += n_places

    def set_aside(self) -> int:
        all_valid = all(verdict in landing.VALID_VERDICTS for _, verdict in self.tally)
        if all_valid and self._store.exists(QUARANTINE_TABLE):
            return 0
        return _quarantine_documents(self._documents, self._store)

    def append(self, name: str, custom_fields: Mapping[str, str]) -> int:
        feed, store = FEEDS[name], self._store
        is_incremental = not self._overwrite and store.exists(name)
        if is_incremental and not any(
            self.tally[name, verdict] for verdict in landing.VALID_VERDICTS
        ):
            return 0
        first_row_ord = _next_row_ord(store, name)
        records_df = feed.rows(self._sound, self._places, first_row_ord)
        extra_columns = {
            **(get_stored_extra_fields(store, name) if is_incremental else {}),
            **custom_fields,
        }
        if feed.known_fields:
            stored_columns = store.read(name).columns if is_incremental else []
            used_names = [
                *records_df.columns,
                *stored_columns,
                *extra_columns,
                *RESERVED_COLUMNS,
            ]
            extra_columns |= assign_column_names(
                _discover_new_fields(feed, self._sound, list(extra_columns.values())),
                used_names,
            )
        return store.write(
            name,
            extract_json_fields(records_df, extra_columns),
            overwrite=self._overwrite,
            ledger=feed.own(self._sound).select("poll_id", "verdict"),
            note={
                "fields": extra_columns,
                "next_row_ord": first_row_ord + self._n_places[name],
            },
        )


def _discover_new_fields(
    feed: Feed, documents: DataFrame, mapped_fields: list[str]
) -> list[str]:
    new_fields = (
        feed.new_fields(documents)
        .filter(~F.col("field").isin(mapped_fields))
        .take(MAX_NEW_FIELDS + 1)
    )
    if len(new_fields) > MAX_NEW_FIELDS:
        raise LoadError(
            f"the {feed.name} feed sends more than {MAX_NEW_FIELDS} new fields"
        )
    return [row.field for row in new_fields]


def _next_row_ord(store: Store, name: str) -> int:
    """Return the next `row_ord`. It increases across writes, and each load saves it as metadata."""
    saved_row_ord = next(store.notes(name), {}).get("next_row_ord")
    if saved_row_ord is not None or not store.exists(name):
        return saved_row_ord or 0
    return (
        _read_last_write(store, name)
        .selectExpr("coalesce(max(row_ord) + 1, 0)")
        .first()[0]
    )


def _read_last_write(store: Store, name: str) -> DataFrame:
    last_batch = store.batches(name)[-1:]
    return store.read_batches(name, last_batch) if last_batch else store.read(name)
