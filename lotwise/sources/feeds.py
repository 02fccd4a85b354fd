"""Parse each feed's raw records into typed rows.

Scalar fields are declared as strings because the feeds send both quoted and unquoted numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import text
from lotwise.functions.projection import unproject
from lotwise.functions.regions import stored_region
from lotwise.functions.times import clock_text, parse_local_time, whole_second
from lotwise.operators.cleaning import is_car_observation, is_car_tariff
from lotwise.sources import landing
from lotwise.sources.scratch import staged

_GEOMETRIES_FIELD = "geometries ARRAY<STRING>"
_LOCATION_FIELD = "location STRUCT<latitude: STRING, longitude: STRING>"

AVAILABILITY_RECORD_SCHEMA = (
    f"carparkNo STRING, lotType STRING, lotsAvailable STRING, {_GEOMETRIES_FIELD}"
)
TARIFF_RECORD_SCHEMA = f"""
    ppCode STRING, ppName STRING, vehCat STRING, startTime STRING, endTime STRING,
    weekdayRate STRING, weekdayMin STRING, satdayRate STRING, satdayMin STRING, sunPHRate STRING,
    parkCapacity STRING, {_GEOMETRIES_FIELD}"""
SEASON_RECORD_SCHEMA = f"ppCode STRING, ppName STRING, vehCat STRING, monthlyRate STRING, {_GEOMETRIES_FIELD}"
_STATIONS_SQL = landing.json_array_sql("body", "metadata", "stations")
STATION_RECORD_SCHEMA = f"id STRING, name STRING, {_LOCATION_FIELD}"
READING_RECORD_SCHEMA = "station_id STRING, value STRING"
ATTRACTION_RECORD_SCHEMA = f"""
    name STRING, type STRING, description STRING, {_LOCATION_FIELD},
    address STRUCT<streetName: STRING, postalCode: STRING>, rating STRING,
    nearestMrtStation STRING, admissionInfo STRING, ticketed STRING, officialWebsite STRING"""
INCIDENT_RECORD_SCHEMA = (
    "Type STRING, Latitude STRING, Longitude STRING, Message STRING"
)
# Parsed as a map because key casing is inconsistent across the holiday datasets.
HOLIDAY_RECORD_SCHEMA = "MAP<STRING, STRING>"


def curate_availability(records: DataFrame) -> DataFrame:
    """Parse car availability records, using the poll time as the observation time."""
    columns = {
        "carpark_no": F.col("sent.carparkNo"),
        "lot_type": F.col("sent.lotType"),
        "lots_available": text.parse_integer("sent.lotsAvailable"),
    }
    snapshot_columns = {
        "observed_at": whole_second("ingested_at"),
        "observed_date": F.col("ingested_at").cast("date"),
        "observed_time": clock_text("ingested_at"),
        "region": stored_region(),
    }
    observations_df = (
        _parse_records(records, AVAILABILITY_RECORD_SCHEMA)
        .withColumns(columns)
        .filter(is_car_observation())
    )
    return _with_position(observations_df).withColumns(snapshot_columns).drop("sent")


def curate_tariffs(records: DataFrame) -> DataFrame:
    """Parse daily tariff bands for cars."""
    columns = {
        "start_time": F.col("sent.startTime"),
        "end_time": F.col("sent.endTime"),
        "weekday_rate": text.parse_price("sent.weekdayRate"),
        "weekday_min": F.col("sent.weekdayMin"),
        "satday_rate": text.parse_price("sent.satdayRate"),
        "satday_min": F.col("sent.satdayMin"),
        "sun_ph_rate": text.parse_price("sent.sunPHRate"),
        "park_capacity": text.parse_integer("sent.parkCapacity", otherwise=0),
    }
    bands_df = _parse_car_tariffs(records, TARIFF_RECORD_SCHEMA).withColumns(columns)
    return _with_position(bands_df).withColumn("region", stored_region()).drop("sent")


def curate_season_tariffs(records: DataFrame) -> DataFrame:
    """Parse monthly season tariffs for cars."""
    monthly_rate = text.parse_integer("sent.monthlyRate", otherwise=0)
    tariffs_df = _parse_car_tariffs(records, SEASON_RECORD_SCHEMA).withColumn(
        "monthly_rate", monthly_rate
    )
    return _with_position(tariffs_df).drop("sent")


def listed_records(documents: DataFrame) -> DataFrame:
    """Explode each document's records, adding `place`: the document's offset plus the index."""
    records = landing.explode_records(documents, "first_place")
    return records.selectExpr("* EXCEPT (first_place)", "first_place + pos AS place")


def station_readings(documents: DataFrame) -> DataFrame:
    """Join each rainfall reading to every station with the same ID in the same document."""
    stations_df = (
        documents.filter("verdict = 'ok'")
        .selectExpr(
            "poll_id",
            "from_json(body, 'metadata STRUCT<reading_unit: STRING>').metadata.reading_unit"
            " AS reading_unit",
            f"from_json({landing.FIRST_ITEM_SQL}, 'timestamp STRING').timestamp AS read_at",
            "bigint(array_size(records)) AS n_readings",
            f"{_STATIONS_SQL} AS stations",
        )
        .withColumn("read_at", parse_local_time("read_at"))
        .selectExpr(
            "* EXCEPT (stations)", "posexplode_outer(stations) AS (station_pos, record)"
        )
        .transform(_parse_records, STATION_RECORD_SCHEMA)
        .selectExpr(
            "* EXCEPT (record, sent)", "sent.id AS station_id", "sent AS station"
        )
    )
    readings_df = _parse_records(
        listed_records(documents), READING_RECORD_SCHEMA
    ).selectExpr("* EXCEPT (pos, sent)", "pos AS reading_pos", "sent.*")
    pairs = stations_df.join(readings_df, ["poll_id", "station_id"])
    return pairs.withColumn("place", F.expr("place + station_pos * n_readings")).drop(
        "n_readings"
    )


def curate_rainfall(pairs: DataFrame) -> DataFrame:
    """Parse rainfall readings along with their station's name and coordinates."""
    columns = {
        "station_name": F.col("station.name"),
        "latitude": text.number("station.location.latitude"),
        "longitude": text.number("station.location.longitude"),
        "rainfall_amount": text.number("value"),
    }
    return pairs.withColumns(columns).drop("station", "value")


def curate_attractions(records: DataFrame) -> DataFrame:
    """Parse attraction search results. The feed sends empty strings and 0 for missing values."""
    columns = {
        "attraction_name": text.blank_to_null("sent.name"),
        "attraction_type": text.blank_to_null("sent.type"),
        "description": text.blank_to_null("sent.description"),
        "latitude": text.parse_nonzero_number("sent.location.latitude"),
        "longitude": text.parse_nonzero_number("sent.location.longitude"),
        "street": text.blank_to_null("sent.address.streetName"),
        "postal_code": text.blank_to_null("sent.address.postalCode"),
        "rating": text.parse_nonzero_number("sent.rating"),
        "nearest_mrt": text.blank_to_null("sent.nearestMrtStation"),
        "admission_info": text.blank_to_null("sent.admissionInfo"),
        "ticketed": text.blank_to_null("sent.ticketed"),
        "official_website": text.blank_to_null("sent.officialWebsite"),
        "seen_at": F.col("ingested_at"),
    }
    return (
        _parse_records(records, ATTRACTION_RECORD_SCHEMA)
        .withColumns(columns)
        .drop("sent")
    )


def curate_incidents(records: DataFrame) -> DataFrame:
    """Parse traffic incidents, taking the year from the poll time."""
    columns = {
        "incident_type": F.col("sent.Type"),
        "latitude": text.number("sent.Latitude"),
        "longitude": text.number("sent.Longitude"),
        "incident_time": text.parse_message_time("sent.Message", "year(ingested_at)"),
        "incident_description": text.parse_message_description("sent.Message"),
    }
    return (
        _parse_records(records, INCIDENT_RECORD_SCHEMA)
        .withColumns(columns)
        .drop("sent")
    )


def curate_holidays(records: DataFrame) -> DataFrame:
    """Parse public holidays. Rows with an unparseable date are kept with a null date."""
    columns = {
        "holiday_date": text.parse_date(_case_insensitive_lookup_sql("date")),
        "holiday_name": F.expr(_case_insensitive_lookup_sql("holiday")),
    }
    return (
        _parse_records(records, HOLIDAY_RECORD_SCHEMA).withColumns(columns).drop("sent")
    )


def _parse_records(records: DataFrame, schema: str) -> DataFrame:
    """Parse the JSON `record` column into a new `sent` column.

    Wrapping `from_json` in `explode` ensures each record is parsed once. With a plain projection,
    Spark would inline the parse into every filter on one of the parsed fields.
    """
    return records.selectExpr(
        "*", f"explode(array(from_json(record, '{schema}'))) AS sent"
    )


def _parse_car_tariffs(records: DataFrame, schema: str) -> DataFrame:
    tariffs_df = _parse_records(records, schema).selectExpr(
        "*",
        "sent.ppCode AS carpark_no",
        "sent.ppName AS carpark_name",
        "sent.vehCat AS veh_cat",
    )
    return tariffs_df.filter(is_car_tariff())


def _with_position(df: DataFrame) -> DataFrame:
    """Add `latitude` and `longitude` from the 'easting,northing' of the first geometry."""
    parts = F.expr("split(get_json_object(record, '$.geometries[0].coordinates'), ',')")
    projected_coords = {
        name: text.number(f"if(array_size(parts) = 2, parts[{index}], NULL)")
        for index, name in enumerate(("easting", "northing"))
    }
    return unproject(
        df.withColumn("parts", parts).withColumns(projected_coords).drop("parts")
    )


def _case_insensitive_lookup_sql(key: str) -> str:
    return (
        f"get(filter(map_entries(sent), entry -> lower(entry.key) = '{key}'), 0).value"
    )


@dataclass(frozen=True)
class Feed:
    """Parsing configuration for a feed, which loads into the table of the same name.

    `split` explodes documents with row offsets into raw records, and `curate` converts those to
    typed rows. `n_places` is a SQL expression for the maximum number of records a document can
    produce. `known_fields` is a regex matching the keys that `curate` reads or drops; when it is
    set, all other fields in the feed are stored too.
    """

    name: str
    record_schema: str
    curate: Callable[[DataFrame], DataFrame]
    known_fields: str | None = None
    split: Callable[[DataFrame], DataFrame] = listed_records
    n_places: str = "array_size(records)"

    def as_sent(self, documents: DataFrame) -> DataFrame:
        """Return this feed's records, with raw JSON in `record` and declared fields in `sent`."""
        return _parse_records(
            landing.explode_records(self.own(documents)), self.record_schema
        )

    def own(self, documents: DataFrame) -> DataFrame:
        return documents.filter(F.col("feed") == self.name)

    def rows(
        self, documents: DataFrame, offsets_df: DataFrame, first_row_ord: int = 0
    ) -> DataFrame:
        """Build this feed's typed rows from `opened_documents` output, keeping the JSON `record`.

        `row_ord` increases monotonically, with gaps, by poll time, document and record position.
        """
        records = self.split(
            self.own(documents).join(offsets_df, ["feed", "poll_id"])
        ).selectExpr("* EXCEPT (feed, place)", f"place + {first_row_ord}L AS row_ord")
        return self.curate(records)

    def new_fields(self, documents: DataFrame) -> DataFrame:
        """Return each distinct `field` in the records that does not match `known_fields`."""
        records = landing.explode_records(self.own(documents))
        fields_df = records.selectExpr(
            "explode_outer(json_object_keys(record)) AS field"
        )
        return fields_df.filter(
            ~F.col("field").rlike(rf"^(?:{self.known_fields})\z")
        ).distinct()


def _field_name_pattern(schema: str) -> str:
    return "|".join(column.split()[0] for column in schema.split(","))


FEEDS = {
    feed.name: feed
    for feed in (
        Feed(
            "availability",
            AVAILABILITY_RECORD_SCHEMA,
            curate_availability,
            _field_name_pattern(AVAILABILITY_RECORD_SCHEMA),
        ),
        Feed(
            "tariffs",
            TARIFF_RECORD_SCHEMA,
            curate_tariffs,
            _field_name_pattern(TARIFF_RECORD_SCHEMA),
        ),
        Feed(
            "season_tariffs",
            SEASON_RECORD_SCHEMA,
            curate_season_tariffs,
            _field_name_pattern(SEASON_RECORD_SCHEMA),
        ),
        Feed(
            "rainfall",
            READING_RECORD_SCHEMA,
            curate_rainfall,
            split=station_readings,
            n_places=f"bigint(array_size(records)) * array_size({_STATIONS_SQL})",
        ),
        Feed("attractions", ATTRACTION_RECORD_SCHEMA, curate_attractions),
        Feed("incidents", INCIDENT_RECORD_SCHEMA, curate_incidents),
        Feed(
            "holidays", HOLIDAY_RECORD_SCHEMA, curate_holidays, "(?i:date|holiday)|_id"
        ),
    )
}


@contextmanager
def opened_documents(
    deliveries: DataFrame, feeds: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Stage and yield the feeds' parsed documents and row offsets for the `with` block.

    Each document reserves `n_places` row numbers starting at its `first_place` offset, so records
    can be numbered without a sort. `body` is kept only if the document failed validation or
    contains required data outside its record array.
    """
    size_cases = " ".join(
        f"WHEN '{name}' THEN {feed.n_places}" for name, feed in FEEDS.items()
    )
    needs_body = ~F.col("verdict").isin(*landing.VALID_VERDICTS) | (
        F.col("feed") == "rainfall"
    )
    columns = {
        "n_places": F.expr(f"coalesce(CASE feed {size_cases} END, 0)"),
        "body": F.when(needs_body, F.col("body")),
    }
    parsed_df = landing.parse_documents(deliveries, feeds).withColumns(columns)
    with staged(parsed_df, "feed") as documents, staged(
        _compute_row_offsets(documents)
    ) as offsets_df:
        yield documents, offsets_df


def _compute_row_offsets(documents: DataFrame) -> DataFrame:
    """Compute each document's row offset using running totals within and across polls."""
    poll_keys = ["feed", "ingested_at"]
    poll_offset = F.expr(
        "sum(n) OVER (PARTITION BY feed ORDER BY ingested_at) - n AS earlier"
    )
    poll_offsets_df = (
        documents.groupBy(poll_keys)
        .agg(F.sum("n_places").alias("n"))
        .select(*poll_keys, poll_offset)
    )
    offset_in_poll_sql = "sum(n_places) OVER (PARTITION BY feed, ingested_at ORDER BY poll_id) - n_places"
    return documents.join(poll_offsets_df, poll_keys).selectExpr(
        "feed", "poll_id", f"earlier + {offset_in_poll_sql} AS first_place"
    )
