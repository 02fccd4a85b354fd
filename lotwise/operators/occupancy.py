"""Site occupancy patterns, associated context factors, and reporting quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.geodesy import COORDINATE_COLUMNS
from lotwise.functions.times import is_weekend
from lotwise.operators.cleaning import is_car_observation
from lotwise.operators.features import LABEL
from lotwise.operators.joins import lookup
from lotwise.operators.ordering import (
    last_rows,
    rank_distinct_times,
    find_state_runs,
    estimate_sort_tasks,
)
from lotwise.sources.schemas import LOAD_ORDER
from lotwise.sources.scratch import materialise

# SQL predicates for whether each factor is present in a row of the feature matrix.
_FACTOR_CONDITIONS = {
    "rain": "rainfall > 0",
    "incident": "is_traffic",
    "attraction": "has_nearby_event",
    "holiday": "is_holiday",
    "weekend": "is_weekend",
}


def car_counts(availability: DataFrame) -> DataFrame:
    """Return car observations with a non-null site, time and count. Coordinates may be null."""
    observations = availability.filter(is_car_observation()).filter(
        "carpark_no IS NOT NULL AND observed_at IS NOT NULL AND lots_available IS NOT NULL"
    )
    return observations.select(
        "carpark_no", "observed_at", "lots_available", *COORDINATE_COLUMNS, *LOAD_ORDER
    )


def newest_counts(counts: DataFrame) -> DataFrame:
    """Return each site's latest `car_counts` row by event time, breaking ties by load order."""
    return last_rows(counts, ["carpark_no"], ("observed_at", *LOAD_ORDER))


def compute_hourly_profile(labelled: DataFrame) -> DataFrame:
    """Aggregate utilisation per site and hour of day, separately for weekdays and weekends."""
    return labelled.groupBy(
        "carpark_no",
        is_weekend("observed_at").alias("is_weekend"),
        F.hour("observed_at").alias("hour_of_day"),
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"avg({LABEL}) AS mean_utilisation"),
        F.expr(f"max({LABEL}) AS max_utilisation"),
        F.expr("avg(int(lots_available <= 0)) AS full_share"),
    )


def compute_context_effects(enriched: DataFrame) -> DataFrame:
    """Compute mean utilisation with and without each factor, and its excess over the baseline.

    The baseline (`norm`) is the site's hourly mean. Total excess is `sum - count * norm`, so sums
    per site and hour are enough and the baseline is never joined back to the rows. The result
    covers the same rows as the feature matrix: the labelled ones, provided that at least one
    observation has a price.
    """
    factor_structs = [
        f"""struct('{factor}' AS factor, {is_present} AS is_present,
                   count(if(({condition}) = {is_present}, {LABEL}, NULL)) AS n,
                   sum(if(({condition}) = {is_present}, {LABEL}, 0)) AS total)"""
        for factor, condition in _FACTOR_CONDITIONS.items()
        for is_present in ("true", "false")
    ]
    return (
        enriched.groupBy("carpark_no", "hour_of_day")
        .agg(
            F.expr(f"avg({LABEL}) AS norm"),
            F.expr("count(parking_rate) AS n_priced"),
            F.expr(f"array({', '.join(factor_structs)}) AS cases"),
        )
        .selectExpr("norm", "n_priced", "inline(cases)")
        .groupBy("factor", "is_present")
        .agg(
            F.expr("if(sum(n_priced) > 0, sum(n), 0) AS n_rows"),
            F.expr("try_divide(sum(total), sum(n)) AS mean_utilisation"),
            F.expr("try_divide(sum(total - n * norm), sum(n)) AS mean_excess"),
        )
        .filter("n_rows > 0")
    )


def full_spells(availability: DataFrame) -> DataFrame:
    """Find each site's runs of consecutive snapshots with no free lots, and when each run ended.

    A snapshot with several counts is full only if all of them show no free lots.
    """
    n_partitions = estimate_sort_tasks(availability)
    snapshots = _deduplicate_snapshots(availability, n_partitions).selectExpr(
        "*", "lots_available <= 0 AS is_full"
    )
    return find_state_runs(
        snapshots, ["carpark_no"], "observed_at", "is_full", n_partitions, "is_full"
    ).selectExpr(
        "carpark_no",
        "first_at AS first_full_at",
        "last_at AS last_full_at",
        "n_rows AS n_snapshots",
        "next_at AS freed_at",
    )


def find_reporting_gaps(availability: DataFrame) -> DataFrame:
    """Find the gaps in which a site missed polls between two consecutive reports.

    Polls are numbered, and each site's reports are encoded as a bitmap with 64 polls per word.
    This collapses duplicates and hot keys before the shuffle, so only the words need sorting.
    """
    polls = materialise(rank_distinct_times(availability, "observed_at", "poll"))
    reports = lookup(
        availability.filter("carpark_no IS NOT NULL"), polls, ["observed_at"]
    )
    gaps = (
        reports.groupBy("carpark_no", F.expr("poll & -64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(poll & 63))) AS bits"))
        .selectExpr(
            "*",
            "filter(sequence(word, word + 63), p -> getbit(bits, int(p & 63)) = 1) AS reported",
        )
        .selectExpr(
            "*",
            "lead(reported[0]) OVER (PARTITION BY carpark_no ORDER BY word) AS beyond",
        )
        .selectExpr("*", "array_append(slice(reported, 2, 64), beyond) AS following")
        .selectExpr("carpark_no", "inline(arrays_zip(reported, following))")
        .filter("following > reported + 1")
    )
    for poll_column, time_column in (
        ("reported", "last_report_at"),
        ("following", "next_report_at"),
    ):
        gaps = lookup(gaps, polls.toDF(time_column, poll_column), [poll_column], "left")
    return gaps.selectExpr(
        "carpark_no",
        "last_report_at",
        "next_report_at",
        "following - reported - 1 AS missed_polls",
    )


def find_stuck_counters(availability: DataFrame, min_snapshots: int = 6) -> DataFrame:
    """Find runs in which a site kept reporting the same free-lot count, suggesting a counter fault.

    Runs in which a site stays full are excluded; see `full_spells`.
    """
    n_partitions = estimate_sort_tasks(availability)
    snapshots = _deduplicate_snapshots(availability, n_partitions)
    is_stuck_sql = f"n_rows >= {min_snapshots} AND lots_available > 0"
    stuck_runs = find_state_runs(
        snapshots,
        ["carpark_no"],
        "observed_at",
        "lots_available",
        n_partitions,
        is_stuck_sql,
    )
    return stuck_runs.selectExpr(
        "carpark_no", "lots_available", "first_at", "last_at", "n_rows AS n_snapshots"
    )


def find_capacity_conflicts(observations: DataFrame) -> DataFrame:
    """Find sites that report more free lots than their capacity, which label clipping hides."""
    site_stats = observations.groupBy("carpark_no", "total_lots").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(lots_available > total_lots) AS n_above"),
        F.expr("max(lots_available) AS most_lots"),
        F.expr(
            "max(if(lots_available > total_lots, observed_at, NULL)) AS last_above_at"
        ),
    )
    return site_stats.filter("n_above > 0")


def _deduplicate_snapshots(availability: DataFrame, n_partitions: int) -> DataFrame:
    """Deduplicate by site and timestamp, keeping the highest count.

    Most keys are unique, so aggregating before the shuffle would hold a whole file in memory.
    """
    keys = ("carpark_no", "observed_at")
    grouped = car_counts(availability).repartition(n_partitions, *keys).groupBy(*keys)
    return grouped.agg(F.expr("max(lots_available) AS lots_available"))
