"""Builders for small test tables. All data is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.sources.schemas import LANDING_SCHEMA, SCHEMAS

# A Wednesday.
NOON = datetime(2025, 3, 5, 12)
DEFAULT_POSITION = {"latitude": 1.3, "longitude": 103.8}

_DEFAULTS = {
    "availability": {
        "carpark_no": "A",
        "lot_type": "C",
        "lots_available": 25,
        "observed_at": NOON,
    },
    "tariffs": {
        "carpark_no": "A",
        "veh_cat": "Car",
        "start_time": "07.00 AM",
        "end_time": "05.00 PM",
        "weekday_rate": 0.6,
        "weekday_min": "30 mins",
        "satday_rate": 0.4,
        "satday_min": "60 mins",
        "park_capacity": 100,
    },
    "season_tariffs": {"carpark_no": "A", "veh_cat": "Car", "monthly_rate": 90},
    "rainfall": {"station_id": "G", "read_at": NOON, "rainfall_amount": 1.0},
    "attractions": {"seen_at": NOON},
    "incidents": {"incident_time": NOON},
    "holidays": {"holiday_date": date(2025, 1, 1)},
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, using defaults for omitted fields."""
    rows_with_defaults = [
        {
            "row_ord": index,
            "ingested_at": NOON,
            **DEFAULT_POSITION,
            **_DEFAULTS[name],
            **row,
        }
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all seven tables to `folder` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=500)
    write_landing(folder / "feed_polls.parquet", [])
    return str(folder)


def make_delivery(
    poll_id: int, feed: str, body: dict | str | None, ingested_at: datetime = NOON
) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    return {"poll_id": poll_id, "feed": feed, "ingested_at": ingested_at, "body": text}


def write_landing(path: Path, deliveries: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(LANDING_SCHEMA))
    pq.write_table(pa.Table.from_pylist(deliveries, schema), path)
    return str(path)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, late rows, a skewed site code (a third of the rows),
    relocated sites and gauges, more than 64 gauges in one area, and window-boundary timestamps.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def make_positions(count: int) -> list[dict]:
        return [
            {
                "latitude": rng.uniform(1.26, 1.31),
                "longitude": rng.uniform(103.81, 103.86),
            }
            for _ in range(count)
        ]

    site_codes = ["KERB"] * 8 + [
        "",
        "a",
        "A",
        "A ",
        "É",
        "😀",
        "\uffff",
        *(f"S{i}" for i in range(9)),
    ]
    site_positions = make_positions(22) + [{"latitude": 1.4, "longitude": 103.95}]
    invalid_positions = [
        {"latitude": 103.83, "longitude": 1.3},
        {"latitude": 0.0, "longitude": 0.0},
    ]
    days = [
        date(2024, 12, 30),
        *(date(2025, 1, 1) + timedelta(11 * i) for i in range(10)),
    ]
    days += [
        date(2025, 3, 9),
        *(date(2025, 4, 20) + timedelta(i) for i in range(0, 26, 2)),
    ]
    days += [date(2025, 4, 28), date(2025, 4, 29)]
    poll_times = sorted(
        datetime(day.year, day.month, day.day) + timedelta(minutes=minute)
        for day in days
        for minute in (0, 150, *rng.sample([420, 719, 1020, 1350, 1439], 2))
    )
    boundary_offsets = [
        timedelta(hours=h, microseconds=us)
        for h in (-8, -3, -1, 0, 1)
        for us in (-1, 0, 1)
    ]
    band_times = [
        "07.00 AM",
        "7:00 am",
        "05.00 PM",
        "10.30 PM",
        "12.00 AM",
        "12:0  PM",
        "13:00 PM",
    ]
    billing_units = [
        "30 mins",
        "30 mins",
        " 60  mins",
        "7.5",
        "0 mins",
        "30mins",
        "per entry",
    ]
    tariff_poll_times = [poll_times[0], poll_times[20], poll_times[41], poll_times[60]]
    gauges = [
        {"station_id": f"G{i % 90}", **position}
        for i, position in enumerate(make_positions(30) * 4)
    ]

    def make_event(time_column: str, locations: list[dict]) -> dict:
        poll_time = choice(poll_times)
        timestamps = {
            time_column: poll_time + choice(boundary_offsets),
            "ingested_at": choice([poll_time, poll_time, poll_times[-1]]),
        }
        return timestamps | choice(locations)

    def make_listing() -> dict:
        return {
            "carpark_no": choice(site_codes),
            "carpark_name": choice(["Quay", "quay", "Yard", "Éden"]),
            "veh_cat": choice(["Car"] * 6 + ["car", "Motorcycle"]),
            "ingested_at": choice(tariff_poll_times),
            **choice(site_positions),
        }

    table_specs = {
        "availability": (
            2500,
            lambda: {
                "carpark_no": choice([*site_codes, "UNLISTED"]),
                "lot_type": choice("CCCCCCCcM"),
                "lots_available": choice([-1, 0, 0, 5, 17, 40, 333]),
                "observed_at": choice(poll_times),
                "ingested_at": choice(poll_times),
                **choice(site_positions),
            },
        ),
        "tariffs": (
            260,
            lambda: {
                **make_listing(),
                "start_time": choice(band_times),
                "end_time": choice(band_times),
                "weekday_rate": choice([0.0, 0.6, 0.6, 1.25]),
                "weekday_min": choice(billing_units),
                "satday_rate": choice([0.0, 0.5]),
                "satday_min": choice(billing_units),
                "sun_ph_rate": 0.1,
                "park_capacity": choice([0, 32, 80, 160, 400, 400]),
            },
        ),
        "season_tariffs": (
            20,
            lambda: {**make_listing(), "monthly_rate": choice([0, 80, 120])},
        ),
        "rainfall": (
            2500,
            lambda: {
                **make_event("read_at", gauges),
                "station_name": choice(["Hill", "Bay"]),
                "rainfall_amount": choice([0.0, 0.0, 0.2, 7.4]),
            },
        ),
        "attractions": (
            150,
            lambda: {
                **make_event("seen_at", make_positions(1)),
                "attraction_type": choice(["Fair", "fair"]),
            },
        ),
        "incidents": (
            400,
            lambda: {
                **make_event(
                    "incident_time",
                    make_positions(8) + site_positions[:2] + invalid_positions,
                ),
                "incident_type": choice(["Accident", "Accident ", "Roadwork"]),
                "incident_description": choice(["left lane", "right lane"]),
            },
        ),
        "holidays": (
            12,
            lambda: {"holiday_date": choice(days), "holiday_name": "Feast"},
        ),
    }

    def inject_nulls(row: dict) -> dict:
        return {
            k: v if k == "ingested_at" or rng.random() > 0.03 else None
            for k, v in row.items()
        }

    tables = {}
    for name, (count, make_row) in table_specs.items():
        rows = [inject_nulls(make_row()) for _ in range(count)]
        rows += rng.sample(rows, count // 10)
        tables[name] = [{**row, "row_ord": index} for index, row in enumerate(rows)]
        rng.shuffle(tables[name])
    return tables
