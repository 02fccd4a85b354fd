"""Assign region labels from coordinates. Rows without coordinates default to West."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region boundaries in degrees. Conditions are evaluated in order and the first match is used.
_REGION_CONDITIONS = {
    "Central": "latitude BETWEEN 1.28D AND 1.32D AND longitude BETWEEN 103.83D AND 103.86D",
    "North": "latitude > 1.356D AND longitude > 103.825D",
    "South": "latitude < 1.27D AND longitude > 103.825D",
    "East": "longitude > 103.9D",
    "West": "true",
}

REPORT_REGIONS = tuple(_REGION_CONDITIONS)
STORED_REGIONS = ("North", "South", "East", "West")


def report_region() -> Column:
    """Map `latitude` and `longitude` to one of the five regions used in reports."""
    return _first_matching_region(REPORT_REGIONS)


def stored_region() -> Column:
    """Map coordinates to one of the four regions stored at load time, which exclude Central."""
    return _first_matching_region(STORED_REGIONS)


def _first_matching_region(regions: tuple[str, ...]) -> Column:
    when_clauses = " ".join(
        f"WHEN {_REGION_CONDITIONS[region]} THEN '{region}'" for region in regions
    )
    return F.expr(f"CASE {when_clauses} END")
