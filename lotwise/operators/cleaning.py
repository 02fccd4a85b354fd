"""Row validation for the feature input tables, with counts of dropped rows by reason."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.errors import MissingTableError
from lotwise.functions.geodesy import has_coordinates
from lotwise.sources.schemas import EVENT_TIME_COLUMNS

Tables = Mapping[str, DataFrame]

FEATURE_INPUTS = (
    "availability",
    "tariffs",
    "rainfall",
    "attractions",
    "incidents",
    "holidays",
)


def is_car_observation() -> Column:
    return F.expr("lot_type = 'C'")


def is_car_tariff() -> Column:
    return F.expr("veh_cat = 'Car'")


def filter_car_rows(name: str, df: DataFrame) -> DataFrame:
    """Filter out motorcycle and heavy vehicle rows from tables that have a vehicle type."""
    if name == "availability":
        return df.filter(is_car_observation())
    if name in ("tariffs", "season_tariffs"):
        return df.filter(is_car_tariff())
    return df


def require_tables(tables: Tables, names: Iterable[str] = FEATURE_INPUTS) -> None:
    missing = [name for name in names if name not in tables]
    if missing:
        raise MissingTableError(
            f"the features need the missing tables: {', '.join(missing)}"
        )


def _get_validation_rules(name: str) -> dict[str, Column]:
    """Return the conditions a valid row must meet, in check order, keyed by rejection reason."""
    if name == "holidays":
        return {"no_time": F.expr("holiday_date IS NOT NULL")}
    if name == "tariffs":
        return {"not_car": is_car_tariff(), "no_position": has_coordinates()}
    common_rules = {
        "no_time": F.expr(f"{EVENT_TIME_COLUMNS[name]} IS NOT NULL"),
        "no_position": has_coordinates(),
    }
    if name == "availability":
        has_lot_count = F.expr("lots_available IS NOT NULL")
        return {
            "not_car": is_car_observation(),
            **common_rules,
            "no_lots": has_lot_count,
        }
    return common_rules


def filter_valid_rows(name: str, df: DataFrame) -> DataFrame:
    """Return the rows of an input table that pass all of its validation rules."""
    return df.filter(reduce(and_, _get_validation_rules(name).values()))


def clean_inputs(
    tables: Tables, names: Iterable[str] = FEATURE_INPUTS
) -> dict[str, DataFrame]:
    """Return the valid rows of each input table. Raises if a table is missing."""
    require_tables(tables, names)
    return {name: filter_valid_rows(name, tables[name]) for name in names}


def count_cleaning_outcomes(tables: Tables) -> DataFrame:
    """Count each input table's rows by outcome: kept, or the first validation rule that failed."""
    require_tables(tables)

    def classify_rows(name: str) -> DataFrame:
        failures = [
            F.when(~rule.eqNullSafe(True), reason)
            for reason, rule in _get_validation_rules(name).items()
        ]
        outcome = F.coalesce(*failures, F.lit("kept"))
        return tables[name].select(
            F.lit(name).alias("table_name"), outcome.alias("outcome")
        )

    outcomes_df = reduce(DataFrame.unionByName, map(classify_rows, FEATURE_INPUTS))
    return outcomes_df.groupBy("table_name", "outcome").agg(
        F.expr("count(*) AS n_rows")
    )
