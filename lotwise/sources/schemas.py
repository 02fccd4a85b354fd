"""Base schemas for the stored tables. Loads may add more columns.

`row_ord` is unique within a table and `ingested_at` is the time of the poll that fetched the row.
Together they define the load order. All other columns are nullable, and no other key is unique.
"""

LOAD_ORDER = ("ingested_at", "row_ord")

SCHEMAS = {
    "availability": """
        row_ord BIGINT, carpark_no STRING, lot_type STRING, lots_available BIGINT,
        latitude DOUBLE, longitude DOUBLE, observed_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ""",
    "tariffs": """
        row_ord BIGINT, carpark_no STRING, carpark_name STRING, veh_cat STRING,
        start_time STRING, end_time STRING, weekday_rate DOUBLE, weekday_min STRING,
        satday_rate DOUBLE, satday_min STRING, sun_ph_rate DOUBLE, park_capacity BIGINT,
        latitude DOUBLE, longitude DOUBLE, ingested_at TIMESTAMP_NTZ""",
    "season_tariffs": """
        row_ord BIGINT, carpark_no STRING, carpark_name STRING, veh_cat STRING,
        monthly_rate BIGINT, latitude DOUBLE, longitude DOUBLE, ingested_at TIMESTAMP_NTZ""",
    "rainfall": """
        row_ord BIGINT, station_id STRING, station_name STRING, latitude DOUBLE, longitude DOUBLE,
        read_at TIMESTAMP_NTZ, reading_unit STRING, rainfall_amount DOUBLE,
        ingested_at TIMESTAMP_NTZ""",
    "attractions": """
        row_ord BIGINT, attraction_name STRING, attraction_type STRING, description STRING,
        latitude DOUBLE, longitude DOUBLE, street STRING, postal_code STRING, rating DOUBLE,
        nearest_mrt STRING, admission_info STRING, ticketed STRING, official_website STRING,
        seen_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ""",
    "incidents": """
        row_ord BIGINT, incident_type STRING, latitude DOUBLE, longitude DOUBLE,
        incident_time TIMESTAMP_NTZ, incident_description STRING, ingested_at TIMESTAMP_NTZ""",
    "holidays": """
        row_ord BIGINT, holiday_date DATE, holiday_name STRING, ingested_at TIMESTAMP_NTZ""",
}

TABLES = tuple(SCHEMAS)

# Event time column for each time series table.
EVENT_TIME_COLUMNS = {
    "availability": "observed_at",
    "rainfall": "read_at",
    "attractions": "seen_at",
    "incidents": "incident_time",
}

# One row per landed response. Rows sharing a `poll_id` are duplicate deliveries of one document.
LANDING_SCHEMA = "poll_id BIGINT, feed STRING, ingested_at TIMESTAMP_NTZ, body STRING"
