"""Spatial queries: proximity, nearest neighbours and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.functions.geodesy import COORDINATE_COLUMNS
from lotwise.operators import clusters, neighbours, proximity, sites
from lotwise.operators.features import ID_COLUMNS
from lotwise.operators.joins import lookup
from lotwise.plans import table
from lotwise.sources.scratch import materialise


def station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reported positions of each rain gauge."""
    return sites.get_gauge_positions(table(spark, data_dir, "rainfall"))


def located_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site, coordinates and capacity of each tariff row that has coordinates."""
    return sites.get_located_rows(table(spark, data_dir, "tariffs"))


def first_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site with the coordinates from its first listing."""
    return sites.get_first_listings(table(spark, data_dir, "tariffs")).select(
        "carpark_no", *COORDINATE_COLUMNS
    )


def nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from each car park to its nearest neighbour."""
    return neighbours.with_nearest_distance(
        materialise(first_position(spark, data_dir))
    )


def attach_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tariff row that has coordinates to its site's nearest-neighbour distance."""
    distances_df = nearest_site(spark, data_dir).drop(*COORDINATE_COLUMNS)
    return lookup(located_sites(spark, data_dir), distances_df, ["carpark_no"], "left")


def nearest_free_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each observation of a full car park, find the nearest with available lots at the time."""
    nearest_df = neighbours.find_nearest_free_sites(
        table(spark, data_dir, "availability")
    )
    return nearest_df.select(*ID_COLUMNS, "free_carpark_no", "free_lots", "distance_m")


def ellipsoid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rain gauges within 2 km of each car park, with their distances."""
    rainfall_df = table(spark, data_dir, "rainfall")
    return proximity.compute_gauge_distances(
        first_position(spark, data_dir), rainfall_df
    )


def incident_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each car park's all-time exposure to distinct traffic incidents within 2 km."""
    incidents_df = table(spark, data_dir, "incidents")
    return proximity.compute_incident_exposure(
        first_position(spark, data_dir), incidents_df
    )


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of car parks connected by links of up to 250 m, with their capacity."""
    return clusters.cluster_sites_by_distance(
        sites.get_first_listings(table(spark, data_dir, "tariffs"))
    )
