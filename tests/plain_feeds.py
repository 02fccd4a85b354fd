"""Pure-Python, per-document reference implementation used to verify the Spark ingestion jobs."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from datetime import date, datetime, timedelta, timezone

RECORD_LIST_PATHS = {
    "availability": ("Result",),
    "tariffs": ("Result",),
    "season_tariffs": ("Result",),
    "rainfall": ("items", 0, "readings"),
    "attractions": ("data",),
    "incidents": ("value",),
    "holidays": ("result", "records"),
}


def get_nested(value, *path):
    for key in path:
        if isinstance(key, int):
            value = value[key] if isinstance(value, list) and len(value) > key else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_document(document: dict) -> dict | None:
    try:
        value = json.loads(document["body"] or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_record_list(document: dict) -> list | None:
    records = get_nested(parse_document(document), *RECORD_LIST_PATHS[document["feed"]])
    return records if isinstance(records, list) else None


def verdict(document: dict) -> str:
    if document["feed"] not in RECORD_LIST_PATHS:
        return "unknown_feed"
    if not (document["body"] or "").strip():
        return "no_body"
    if parse_document(document) is None:
        return "malformed"
    records = get_record_list(document)
    return "no_list" if records is None else "ok" if records else "empty"


def region(latitude: float | None, longitude: float | None) -> str:
    if latitude is None or longitude <= 103.825:
        return "West"
    if 1.27 <= latitude <= 1.356:
        return "East" if longitude > 103.9 else "West"
    return "North" if latitude > 1.356 else "South"


def extract_rows(document: dict) -> Iterator[dict]:
    """Yield the rows to store. Car park rows have projected `metres` instead of lat/lon."""
    for pos, record in enumerate(get_record_list(document) or []):
        for row in _FEED_PARSERS[document["feed"]](
            record if isinstance(record, dict) else {}, document
        ):
            pos_column = "reading_pos" if document["feed"] == "rainfall" else "pos"
            yield {"poll_id": document["poll_id"], pos_column: pos, **row}


def _parse_number(value) -> float | None:
    match = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", str(value)
    )
    return float(value) if match else None


def _parse_price(value) -> float | None:
    return (
        None
        if value is None
        else _parse_number(str(value).replace("$", "").strip(" ") or 0)
    )


def _parse_coordinates(record: dict) -> tuple | None:
    coordinates = get_nested(record, "geometries", 0, "coordinates") or ""
    parts = [_parse_number(part) for part in coordinates.split(",")]
    return tuple(parts) if len(parts) == 2 and None not in parts else None


def _try_convert(converter, *args):
    try:
        return converter(*args)
    except (TypeError, ValueError):
        return None


def _parse_availability(record, document):
    lots = _parse_number(record.get("lotsAvailable"))
    ingested_at = document["ingested_at"]
    if record.get("lotType") == "C":
        yield {
            "carpark_no": record.get("carparkNo"),
            "lot_type": "C",
            "lots_available": _try_convert(int, lots),
            "metres": _parse_coordinates(record),
            "observed_at": ingested_at.replace(microsecond=0),
            "observed_date": ingested_at.date(),
            "observed_time": f"{ingested_at:%H:%M:%S}",
        }


def _parse_tariff_base(record, document):
    if record.get("vehCat") == "Car":
        yield {
            "carpark_no": record.get("ppCode"),
            "carpark_name": record.get("ppName"),
            "veh_cat": "Car",
            "metres": _parse_coordinates(record),
            "ingested_at": document["ingested_at"],
        }


def _parse_tariffs(record, document):
    for base_row in _parse_tariff_base(record, document):
        yield base_row | {
            "start_time": record.get("startTime"),
            "end_time": record.get("endTime"),
            "weekday_rate": _parse_price(record.get("weekdayRate")),
            "weekday_min": record.get("weekdayMin"),
            "satday_rate": _parse_price(record.get("satdayRate")),
            "satday_min": record.get("satdayMin"),
            "sun_ph_rate": _parse_price(record.get("sunPHRate")),
            "park_capacity": int(_parse_number(record.get("parkCapacity")) or 0),
        }


def _parse_season_tariffs(record, document):
    for base_row in _parse_tariff_base(record, document):
        yield base_row | {
            "monthly_rate": int(_parse_number(record.get("monthlyRate")) or 0)
        }


def _parse_rainfall(record, document):
    body = parse_document(document)
    read_at = _try_convert(
        datetime.fromisoformat, get_nested(body, "items", 0, "timestamp")
    )
    if read_at and read_at.tzinfo:
        read_at = read_at.astimezone(timezone(timedelta(hours=8))).replace(tzinfo=None)
    stations = get_nested(body, "metadata", "stations")
    for station_pos, station in enumerate(
        stations if isinstance(stations, list) else []
    ):
        if get_nested(station, "id") is not None and station["id"] == record.get(
            "station_id"
        ):
            yield {
                "station_pos": station_pos,
                "station_id": station["id"],
                "station_name": station.get("name"),
                "latitude": _parse_number(get_nested(station, "location", "latitude")),
                "longitude": _parse_number(
                    get_nested(station, "location", "longitude")
                ),
                "read_at": read_at,
                "reading_unit": get_nested(body, "metadata", "reading_unit"),
                "rainfall_amount": _parse_number(record.get("value")),
                "ingested_at": document["ingested_at"],
            }


def _parse_attractions(record, document):
    fields = {
        "attraction_name": record.get("name"),
        "attraction_type": record.get("type"),
        "description": record.get("description"),
        "latitude": _parse_number(get_nested(record, "location", "latitude")),
        "longitude": _parse_number(get_nested(record, "location", "longitude")),
        "street": get_nested(record, "address", "streetName"),
        "postal_code": get_nested(record, "address", "postalCode"),
        "rating": _parse_number(record.get("rating")),
        "nearest_mrt": record.get("nearestMrtStation"),
        "admission_info": record.get("admissionInfo"),
        "ticketed": record.get("ticketed"),
        "official_website": record.get("officialWebsite"),
        "seen_at": document["ingested_at"],
    }
    yield {
        column: None if value in ("", 0) else value for column, value in fields.items()
    }


def _parse_incidents(record, document):
    message = record.get("Message")
    incident_time = None
    match = re.match(r"\(([0-9]+)/([0-9]+)\)([0-9]{2}):([0-9]{2}) (.+)", message or "")
    if match:
        day, month, hour, minute = map(int, match.groups()[:4])
        incident_time = _try_convert(
            datetime, document["ingested_at"].year, month, day, hour, minute
        )
    yield {
        "incident_type": record.get("Type"),
        "latitude": _parse_number(record.get("Latitude")),
        "longitude": _parse_number(record.get("Longitude")),
        "incident_time": incident_time,
        "incident_description": match[5] if match else message,
        "ingested_at": document["ingested_at"],
    }


def _parse_holidays(record, document):
    normalised_record = {key.lower(): value for key, value in reversed(record.items())}
    date_match = re.fullmatch(
        r" *([0-9]{4}-[0-9]{2}-[0-9]{2}) *", normalised_record.get("date") or ""
    )
    yield {
        "holiday_date": date_match and _try_convert(date.fromisoformat, date_match[1]),
        "holiday_name": normalised_record.get("holiday"),
        "ingested_at": document["ingested_at"],
    }


_FEED_PARSERS = {
    "availability": _parse_availability,
    "tariffs": _parse_tariffs,
    "season_tariffs": _parse_season_tariffs,
    "rainfall": _parse_rainfall,
    "attractions": _parse_attractions,
    "incidents": _parse_incidents,
    "holidays": _parse_holidays,
}
