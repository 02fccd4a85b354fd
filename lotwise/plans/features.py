"""Queries for the feature matrix and the individual feature engineering steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.functions.geodesy import COORDINATE_COLUMNS
from lotwise.jobs.training import stored_matrix
from lotwise.model.linear import Scaler
from lotwise.model.moments import total
from lotwise.operators import features
from lotwise.operators.features import FEATURES, ID_COLUMNS, LABEL
from lotwise.sources.inputs import load_feature_inputs
from lotwise.sources.schemas import EVENT_TIME_COLUMNS
from lotwise.sources.store import Store


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine features and the utilisation label for each valid car observation."""
    matrix = features.feature_matrix(load_feature_inputs(Store(spark, data_dir)))
    return matrix.select(*ID_COLUMNS, *FEATURES, LABEL)


def standardise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature matrix with each feature scaled to zero mean and unit variance."""
    matrix, daily_moments = stored_matrix(load_feature_inputs(Store(spark, data_dir)))
    return (
        Scaler.of(total(daily_moments))
        .standardise(matrix)
        .select("row_ord", *FEATURES, LABEL)
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the context features and price using only data available at observation time."""
    tables = Store(spark, data_dir).read_all([*EVENT_TIME_COLUMNS, "tariffs"])
    features_df = features.point_in_time_features(tables)
    return features_df.select(
        *ID_COLUMNS, "is_traffic", "has_nearby_event", "rainfall", "parking_rate"
    )


def flag_nearby_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag observations with an incident within 2 km in the preceding three hours."""
    return _compute_context_feature(Store(spark, data_dir), "incidents", "is_traffic")


def flag_nearby_attraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag observations with an attraction listed within 2 km in the preceding eight hours."""
    return _compute_context_feature(
        Store(spark, data_dir), "attractions", "has_nearby_event"
    )


def mean_nearby_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the rainfall readings within 2 km and one hour either side of each observation."""
    return _compute_context_feature(Store(spark, data_dir), "rainfall", "rainfall")


def _compute_context_feature(store: Store, source: str, feature: str) -> DataFrame:
    observations = store.read("availability").select(*ID_COLUMNS, *COORDINATE_COLUMNS)
    enriched_df = features.with_context(
        observations, store.read_all([source]), [feature]
    )
    return enriched_df.select(*ID_COLUMNS, feature)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour, day of week, and weekend and holiday flags of timestamped observations."""
    store = Store(spark, data_dir)
    timestamped_df = store.read("availability").filter("observed_at IS NOT NULL")
    return features.with_calendar_features(
        timestamped_df.select("row_ord", "observed_at"), store.read("holidays")
    )


def join_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid car observations to their site's capacity, dropping sites where it is unknown."""
    store = Store(spark, data_dir)
    with_capacity_df = features.get_observations_with_capacity(
        store.read("availability"), store.read("tariffs")
    )
    return with_capacity_df.select(*ID_COLUMNS, "lots_available", "total_lots")


def utilisation_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid car observation with the occupied fraction of its site's capacity."""
    store = Store(spark, data_dir)
    labelled_df = features.get_labelled_observations(
        store.read("availability"), store.read("tariffs")
    )
    return labelled_df.select(*ID_COLUMNS, "lots_available", "total_lots", LABEL)


def impute_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid observation's hourly price, imputing the mean where no band applies."""
    store = Store(spark, data_dir)
    priced_df = features.get_priced_observations(
        store.read("availability"), store.read("tariffs")
    )
    imputed_df = features.impute_rates(priced_df, features.mean_rate(priced_df))
    return imputed_df.select(*ID_COLUMNS, "parking_rate", "imputed")
