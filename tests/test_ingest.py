"""Tests for ingesting landed documents. The malformed documents here are synthetic."""

import json
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotwise.errors import LoadError
from lotwise.jobs.ingest import (
    QUARANTINE_TABLE,
    get_stored_extra_fields,
    load_feeds,
    raise_on_error,
    validate_feeds,
)
from lotwise.plans import LANDING_FILE, read_deliveries, feeds
from lotwise.plans.catalog import QUERIES
from lotwise.sources.landing import read_landing
from lotwise.sources.schemas import TABLES
from lotwise.sources.store import Store
from tests import plain_feeds
from tests.builders import NOON, make_delivery, make_df, write_landing, write_tables
from tests.geometry import project_to_svy21

AVAILABILITY_RECORD = {"carparkNo": "A", "lotType": "C", "lotsAvailable": "3"}
TARIFF_RECORD = {
    "ppCode": "A",
    "vehCat": "Car",
    "monthlyRate": 70.9,
    "weekdayRate": 1.5,
}
FAR_WEST_GEOMETRIES = [{"coordinates": " -250000.5 , 4e5"}, {"coordinates": "1,2"}]
STATIONS = [
    {"id": "G", "name": "Bay"},
    None,
    {"id": "G", "location": {"latitude": "1.5"}},
    {},
]
READINGS = [
    {"station_id": "G", "value": 2},
    {"station_id": "X"},
    {},
    {"station_id": "G"},
]

EDGE_CASE_DELIVERIES = [
    make_delivery(
        1,
        "availability",
        {
            "Result": [
                7,
                None,
                [AVAILABILITY_RECORD],
                AVAILABILITY_RECORD | {"geometries": FAR_WEST_GEOMETRIES},
            ]
        },
    ),
    make_delivery(
        2,
        "availability",
        {
            "Result": [
                {"geometries": ["x", 1]} | AVAILABILITY_RECORD,
                AVAILABILITY_RECORD,
                AVAILABILITY_RECORD,
            ]
        },
    ),
    make_delivery(3, "availability", {"Result": {"not": "a list"}}),
    make_delivery(4, "availability", {"result": [AVAILABILITY_RECORD]}),
    make_delivery(5, "availability", '{"Result": [{"lotType": "C"}]} trailing'),
    make_delivery(6, "availability", '{"Result": [{"lotType": "C"}]}}'),
    make_delivery(7, "availability", '{"Result": [{"lotType": "C"}], "cut'),
    make_delivery(8, "availability", "{'Result': [{'lotType': 'C'}]}"),
    make_delivery(9, "availability", '[{"Result": [{"lotType": "C"}]}]'),
    make_delivery(10, "availability", " \n\t"),
    make_delivery(11, "availability", "null"),
    make_delivery(12, "Availability", {"Result": [AVAILABILITY_RECORD]}),
    make_delivery(13, "tariffs", {"Result": [TARIFF_RECORD | {"geometries": "none"}]}),
    make_delivery(
        14,
        "season_tariffs",
        {"Result": [TARIFF_RECORD, TARIFF_RECORD | {"vehCat": "car"}]},
    ),
    make_delivery(
        15,
        "rainfall",
        {
            "items": [
                {"readings": READINGS, "timestamp": "2025-03-08T18:30:00Z"},
                {"readings": []},
            ],
            "metadata": {"stations": STATIONS},
        },
    ),
    make_delivery(16, "rainfall", {"items": []}),
    make_delivery(
        17,
        "attractions",
        {"data": [None, {"name": " ", "location": 0, "rating": "0.0"}]},
    ),
    make_delivery(
        18, "incidents", {"value": [{"Latitude": 0, "Message": "(29/2)10:00 Made up"}]}
    ),
    make_delivery(
        19,
        "holidays",
        {"result": {"records": [{"DaTe": None, "date": "2025-01-01"}, 3]}},
    ),
    make_delivery(20, "incidents", '{"value": [{"Type": "Made up"}]}, "more": {}'),
    make_delivery(22, "incidents", '{"value": []}, {"value": []}'),
    make_delivery(23, "incidents", '{"value": [{"Type": "Made up"},]}'),
    make_delivery(
        21,
        "rainfall",
        {"items": [{"readings": READINGS}, "x"], "metadata": {"stations": 1}},
    ),
    make_delivery(
        24, "incidents", '{"value": [{"Type": "Made up"}]},{"end_of_text":1,"mark":1}'
    ),
    make_delivery(
        25, "incidents", '{"value": [{"Type": "Made up"}]},{"mark":"yes"}] and more'
    ),
    make_delivery(
        26,
        "availability",
        {
            "Result": [
                json.dumps(AVAILABILITY_RECORD | {"quoted": 1}),
                AVAILABILITY_RECORD | {"a": ["{"]},
            ]
        },
    ),
    make_delivery(27, "availability", r'{"Result": ["\u007b\"lotType\": \"C\"}"]}'),
    make_delivery(28, "rainfall", {"items": [json.dumps({"readings": READINGS})]}),
    make_delivery(
        29,
        "availability",
        {
            "Result": [
                AVAILABILITY_RECORD
                | {"geometries": [json.dumps(FAR_WEST_GEOMETRIES[1])]}
            ]
        },
    ),
]


@pytest.fixture(scope="module")
def landed(spark, larger_data_dir) -> list[dict]:
    return (
        pq.read_table(Path(larger_data_dir) / LANDING_FILE).to_pylist()
        + EDGE_CASE_DELIVERIES * 2
    )


@pytest.fixture(scope="module")
def landing_dir(landed, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("landing")
    write_landing(directory / LANDING_FILE, landed)
    return str(directory)


def documents(landed: list[dict], feed: str | None = None) -> list[dict]:
    return list({d["poll_id"]: d for d in landed if feed in (None, d["feed"])}.values())


def get_expected_rows(landed: list[dict], feed: str) -> list[dict]:
    return [
        row
        for document in documents(landed, feed)
        for row in plain_feeds.extract_rows(document)
    ]


def place(row: dict) -> tuple:
    return tuple(
        row.get(name, 0) for name in ("poll_id", "pos", "station_pos", "reading_pos")
    )


@pytest.mark.parametrize("feed", TABLES)
def test_ingested_feed_matches_reference(spark, landed, landing_dir, feed):
    actual = QUERIES[f"ingest_{feed}"](spark, landing_dir).toArrow().to_pylist()
    expected = get_expected_rows(landed, feed)

    for actual_row, expected_row in zip(
        sorted(actual, key=place), sorted(expected, key=place), strict=True
    ):
        if "metres" in expected_row:
            lat_lon = (actual_row.pop("latitude"), actual_row.pop("longitude"))
            svy21_coords = expected_row.pop("metres")
            if feed != "season_tariffs":
                assert actual_row.pop("region") == plain_feeds.region(*lat_lon)
            if svy21_coords:
                assert project_to_svy21(*lat_lon) == pytest.approx(
                    svy21_coords, abs=1e-4
                )
            else:
                assert lat_lon == (None, None)
        assert actual_row == expected_row
    if feed == "rainfall":
        assert actual == sorted(actual, key=lambda row: row["station_id"])
    if feed == "holidays":
        dates = [str(row["holiday_date"] or "") for row in actual]
        assert dates == sorted(dates, reverse=True)


def test_load_report_counts_documents_and_rows(spark, landed, landing_dir):
    def get_expected_report_row(feed: str) -> tuple:
        rejected = [
            d for d in documents(landed, feed) if plain_feeds.parse_document(d) is None
        ]
        counts = map(
            len, (documents(landed, feed), rejected, get_expected_rows(landed, feed))
        )
        return (feed, "success", *counts, None)

    assert feeds.ingest_all(spark, landing_dir).collect() == [
        get_expected_report_row(feed) for feed in TABLES
    ]


def test_streaming_ingest_counts_match_reference(spark, landed, landing_dir):
    expected = Counter()
    for document in documents(landed):
        if document["feed"] in TABLES:
            key = (document["feed"], document["ingested_at"])
            n_rows = len(list(plain_feeds.extract_rows(document)))
            expected.update(
                {(*key, "documents"): min(n_rows, 1), (*key, "n_rows"): n_rows}
            )
    actual = {
        (row.table_name, row.ingested_at, metric): row[metric]
        for row in QUERIES["stream_ingest"](spark, landing_dir).collect()
        for metric in ("documents", "n_rows")
    }
    assert actual == +expected


def test_validates_every_document_and_quarantines_invalid_ones(
    spark, landed, landing_dir, store
):
    delivery_counts = Counter(d["poll_id"] for d in landed)
    results = validate_feeds(read_deliveries(spark, landing_dir), store).collect()
    assert sorted(feeds.validate_feeds(spark, landing_dir).collect()) == sorted(results)
    results_by_poll_id = {row.poll_id: row for row in results}
    expected_quarantine = {}
    for document in documents(landed):
        row, status = results_by_poll_id.pop(document["poll_id"]), plain_feeds.verdict(
            document
        )
        is_valid = status in ("ok", "empty")
        n_records = len(plain_feeds.get_record_list(document)) if is_valid else None
        assert (row.verdict, row.n_records, row.copies) == (
            status,
            n_records,
            delivery_counts[row.poll_id],
        )
        if not is_valid:
            expected_quarantine[row.poll_id] = (status, document["body"])
    assert not results_by_poll_id
    assert {
        r.poll_id: (r.verdict, r.body) for r in store.read(QUARANTINE_TABLE).collect()
    } == expected_quarantine


@pytest.mark.parametrize(
    ("query", "names", "field"),
    [
        (
            feeds.scan_carpark_feeds,
            ("availability", "tariffs", "season_tariffs"),
            "vehCat",
        ),
        (feeds.scan_rainfall_feed, ("rainfall",), "station_id"),
        (feeds.scan_attraction_feed, ("attractions",), "name"),
        (feeds.scan_incident_feed, ("incidents",), "Message"),
    ],
)
def test_scans_return_every_raw_record(spark, landed, landing_dir, query, names, field):
    expected = [
        (document["poll_id"], pos, plain_feeds.get_nested(record, field))
        for name in names
        for document in documents(landed, name)
        for pos, record in enumerate(plain_feeds.get_record_list(document) or [])
    ]
    scanned = query(spark, landing_dir).collect()
    assert Counter((row.poll_id, row.pos, row[field]) for row in scanned) == Counter(
        expected
    )
    records_by_poll_id = {
        d["poll_id"]: plain_feeds.get_record_list(d)
        for d in landed
        if d["feed"] in names
    }
    for row in scanned:
        if isinstance(raw_record := records_by_poll_id[row.poll_id][row.pos], dict):
            assert json.loads(row.record) == raw_record


def test_holiday_scan_preserves_field_name_case(spark, landing_dir):
    scanned = (
        feeds.scan_holiday_feeds(spark, landing_dir).filter("poll_id = 19").collect()
    )
    assert [(row.field, row.value) for row in scanned] == [
        ("DaTe", None),
        ("date", "2025-01-01"),
    ]


def test_field_inventory(spark, landed, landing_dir):
    occurrences_by_field = {}
    for document in (d for d in documents(landed) if d["feed"] in TABLES):
        for record in plain_feeds.get_record_list(document) or []:
            for field, value in record.items() if isinstance(record, dict) else ():
                occurrences = occurrences_by_field.setdefault(
                    (document["feed"], field), []
                )
                occurrences.append((document["ingested_at"], value is None))
    expected = {
        (
            *key,
            len(occurrences),
            sum(is_null for _, is_null in occurrences),
            min(occurrences)[0],
            max(occurrences)[0],
        )
        for key, occurrences in occurrences_by_field.items()
    }
    assert (
        set(map(tuple, feeds.feed_field_inventory(spark, landing_dir).collect()))
        == expected
    )


def test_append_evolves_schema_of_existing_table(spark, data_dir):
    landed = pq.read_table(Path(data_dir) / LANDING_FILE).to_pylist()
    existing_rows = pq.read_table(Path(data_dir) / "tariffs.parquet").to_pylist()
    new_rows = [
        (record.get("ppCode"), True, *map(record.get, feeds.NEW_TARIFF_FIELDS.values()))
        for document in documents(landed, "tariffs")
        for record in plain_feeds.get_record_list(document) or []
        if record.get("vehCat") == "Car"
    ]
    actual = feeds.append_evolving(spark, data_dir).selectExpr(
        "carpark_no", "region IS NOT NULL", *feeds.NEW_TARIFF_FIELDS
    )
    expected = [
        (row["carpark_no"], False, None, None, None) for row in existing_rows
    ] + new_rows
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


def test_undeclared_fields_are_preserved(spark, landed, landing_dir):
    common_fields = {
        *AVAILABILITY_RECORD,
        "geometries",
        "_id",
        "ppCode",
        "ppName",
        "vehCat",
    }
    tariff_fields = "startTime endTime weekdayRate weekdayMin satdayRate satdayMin sunPHRate parkCapacity"
    fields_by_feed = {
        "tariffs": tariff_fields,
        "season_tariffs": "monthlyRate",
        "availability": "",
        "holidays": "",
    }
    expected = Counter()
    for feed, fields in fields_by_feed.items():
        for document in documents(landed, feed):
            records = plain_feeds.get_record_list(document)
            for row in plain_feeds.extract_rows(document):
                record = (
                    records[row["pos"]] if isinstance(records[row["pos"]], dict) else {}
                )
                for field in record.keys() - common_fields - {*fields.split()}:
                    value = record[field]
                    if value is not None and field.lower() not in ("date", "holiday"):
                        text = value if isinstance(value, str) else json.dumps(value)
                        expected[feed, row["poll_id"], row["pos"], field, text] += 1
    assert Counter(feeds.ingest_new_fields(spark, landing_dir).collect()) == expected


def test_empty_landing_produces_empty_tables(spark, empty_dir):
    report = feeds.ingest_all(spark, empty_dir).collect()
    assert report == [(feed, "success", 0, 0, 0, None) for feed in TABLES]


def make_availability_poll(poll_id: int, *codes: str, hours: int = 0) -> dict:
    body = {"Result": [AVAILABILITY_RECORD | {"carparkNo": code} for code in codes]}
    return make_delivery(poll_id, "availability", body, NOON + timedelta(hours=hours))


def list_store_files(store: Store) -> set[Path]:
    return set(Path(str(store.root)).rglob("*"))


def test_rerun_loads_only_new_documents(spark, tmp_path):
    existing_row = {"row_ord": 40, "carpark_no": "old"}
    history_dir = write_tables(tmp_path / "history", availability=[existing_row])
    store = Store(spark, str(tmp_path / "store"), history_dir)
    first_batch = [
        make_availability_poll(9, "c", "d"),
        make_availability_poll(2, "a", "b"),
        make_delivery(3, "availability", None),
    ]

    def load(name: str, landed: list[dict]):
        write_landing(tmp_path / "landing" / name, landed)
        return load_feeds(
            read_landing(spark, tmp_path / "landing"), store, ["availability"]
        )[0]

    assert load("first", first_batch).rows_loaded == 5
    files_before = list_store_files(store)
    assert load("again", first_batch).rows_loaded == 5
    assert list_store_files(store) == files_before

    result = load(
        "later",
        [make_availability_poll(9, "c", "d"), make_availability_poll(5, "e", hours=30)],
    )
    assert (result.documents, result.rejected, result.rows_loaded) == (4, 1, 6)
    assert [row.carpark_no for row in result.sample] == ["e"]
    stored = store.read("availability").orderBy("row_ord").collect()
    assert [row.carpark_no for row in stored] == ["old", "a", "b", "c", "d", "e"]
    assert len({row.row_ord for row in stored}) == 6


def test_rerun_does_not_reparse_documents_or_read_stored_rows(spark, tmp_path, store):
    write_landing(
        tmp_path / "landing" / "old",
        [
            make_availability_poll(1, "a"),
            make_availability_poll(3, "c"),
            make_availability_poll(4),
        ],
    )
    load_feeds(read_landing(spark, tmp_path / "landing"), store, ["availability"])
    # Corrupt the data files and the already loaded bodies, so that reading either fails the test.
    for file in list_store_files(store):
        if file.parent.name.startswith("event_day") and file.suffix == ".parquet":
            file.write_bytes(b"spoiled")
    corrupt_deliveries = [
        make_delivery(poll_id, "availability", "spoiled") for poll_id in (1, 3, 4)
    ]
    write_landing(tmp_path / "landing" / "old", corrupt_deliveries)
    write_landing(
        tmp_path / "landing" / "new",
        [make_availability_poll(2, "b"), make_availability_poll(5, "e")],
    )

    landing_df = read_landing(spark, tmp_path / "landing")
    result, quarantine_result = load_feeds(landing_df, store, ["availability"])

    assert (result.status, result.documents, result.rejected, result.rows_added) == (
        "success",
        5,
        0,
        2,
    )
    assert quarantine_result.rows_loaded == 0


def test_colliding_field_names_get_distinct_columns(spark, tmp_path, store):
    extra_fields = {
        "note": "a",
        "Note": "",
        "region": 1,
        "a.b `c`": {"d": True},
        "": "e",
        "batch": "f",
    }
    duplicate_key_body = (
        '{"Result": [{"lotType": "C", "NOTE": "g", "note": "h", "note": "i"}]}'
    )
    for poll_id, body in enumerate(
        [
            {"Result": [AVAILABILITY_RECORD]},
            {"Result": [AVAILABILITY_RECORD | extra_fields]},
            duplicate_key_body,
        ]
    ):
        file = write_landing(
            tmp_path / str(poll_id), [make_delivery(poll_id, "availability", body)]
        )
        raise_on_error(load_feeds(read_landing(spark, file), store, ["availability"]))

    field_by_column = get_stored_extra_fields(store, "availability")
    assert [
        {
            field: row[column]
            for column, field in field_by_column.items()
            if row[column] is not None
        }
        for row in store.read("availability").orderBy("row_ord").collect()
    ] == [
        {},
        extra_fields | {"region": "1", "a.b `c`": '{"d":true}'},
        {"NOTE": "g", "note": "i"},
    ]


def test_overwrite_replaces_existing_rows(spark, tmp_path, store):
    def load(name: str, *landed: dict, **options):
        landing_df = read_landing(spark, write_landing(tmp_path / name, list(landed)))
        return load_feeds(landing_df, store, ["availability"], **options)[0]

    assert (
        load(
            "both", make_availability_poll(1, "a"), make_availability_poll(2, "b")
        ).rows_loaded
        == 2
    )
    assert load("one", make_availability_poll(2, "b"), overwrite=True).rows_loaded == 1
    assert [row.carpark_no for row in store.read("availability").collect()] == ["b"]


def test_failed_table_does_not_block_other_tables(spark, tmp_path, store):
    incompatible_df = make_df(spark, "incidents", [{}]).selectExpr(
        "* EXCEPT (latitude)", "'N' AS latitude"
    )
    store.write("incidents", incompatible_df)
    landed = [
        make_availability_poll(1, "a"),
        make_delivery(2, "incidents", {"value": [{"Latitude": 1.3}]}),
    ]
    landing_df = read_landing(
        spark, write_landing(tmp_path / "landing.parquet", landed)
    )

    failed, loaded, _ = load_feeds(landing_df, store, ["incidents", "availability"])

    assert (failed.status, loaded.status, loaded.rows_loaded) == ("error", "success", 1)
    with pytest.raises(LoadError, match="incidents.latitude"):
        raise_on_error([failed, loaded])


def test_rejects_unknown_feed_name(spark, empty_dir, store):
    with pytest.raises(ValueError, match="weather"):
        load_feeds(read_deliveries(spark, empty_dir), store, ["weather"])
