"""Joins from a large, skewed fact table to a dimension with few rows per key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.sources.scratch import materialise
from lotwise.sources.small import create_local_df

ROWS_PER_TASK = 100_000
# Roughly this many distance checks cost as much as shuffling and sorting one row.
PAIRS_PER_ROW = 20
# Minimum fraction of the total hot-key load per task, which bounds the number of hot keys.
_LEAST_SHARE = 1e-5
# Spark automatically broadcasts a dimension with up to this many narrow rows.
BROADCAST_ROWS = 100_000
# Maximum rows in one task's hash table, since hash tables can't spill to disk.
HASHED_ROWS_PER_TASK = 1_000_000


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on `keys` and `condition`, allowing a hot key of `facts` to be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. A dimension that was just grouped by the keys is not shuffled again, which would
    leave the whole hot key in one task. Adding the keys' hash to the join condition forces that
    small shuffle, and still lets Spark broadcast a dimension that turns out to be small.
    """
    fact_types = dict(facts.dtypes)
    dimension_types = dict(dimension.dtypes)
    if any(fact_types[key] != dimension_types[key] for key in keys):
        raise TypeError(
            f"the keys {', '.join(keys)} must have the same types on both sides"
        )
    dimension_keys = [f"looked_up_{key}" for key in keys]
    hash_match_sql = (
        f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(dimension_keys)})"
    )
    keys_match = F.expr(
        " AND ".join(
            [hash_match_sql, *(f"{a} = {b}" for a, b in zip(keys, dimension_keys))]
        )
    )
    renamed = dimension.withColumnsRenamed(dict(zip(keys, dimension_keys)))
    return facts.join(
        renamed, keys_match if condition is None else keys_match & condition, how
    ).drop(*dimension_keys)


def repartition_by_zone(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition by the integer `zone`, so joins whose keys include it need no further shuffle."""
    return rows.repartitionById(n_partitions, "zone")


def prepare_lookup_table(
    dimension: DataFrame, zone_tasks: int | None = None
) -> DataFrame:
    """Materialise a dimension and add a join hint so that `lookup` streams the fact side.

    If the dimension is too large to broadcast, Spark would sort the facts, and each task would
    buffer all the facts for its keys. With a shuffle hash join, a task holds only its partition of
    the dimension. If even that is too large, a sort-merge join is used because it can spill.

    Pass `zone_tasks` to co-partition the dimension with facts that `repartition_by_zone` split
    into that many partitions.
    """
    materialised = materialise(dimension)
    n_rows = materialised.count()
    n_partitions = zone_tasks or int(
        materialised.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    strategy = (
        "shuffle_hash" if n_rows <= n_partitions * HASHED_ROWS_PER_TASK else "merge"
    )
    if zone_tasks:
        return repartition_by_zone(materialised, zone_tasks).hint(strategy)
    return materialised.hint(strategy) if n_rows > BROADCAST_ROWS else materialised


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side whose size Spark underestimates, e.g. after `explode`.

    Spark would otherwise broadcast data many times larger than its broadcast threshold.
    """
    return rows.hint("merge")


def find_skewed_keys(key_loads: DataFrame, per_task: int) -> dict[int, int]:
    """Map each key (the first column) whose `load` is too large for one task to its task count."""
    candidates = key_loads.filter(F.col("load") > per_task)
    (total_load,) = candidates.selectExpr("sum(double(load))").first()
    if total_load is None:
        return {}
    target_load = max(per_task, total_load * _LEAST_SHARE)
    hot_keys = key_loads.filter(F.col("load") > target_load).collect()
    return {key: math.ceil(load / target_load) for key, load in hot_keys}


class HotKeySalter:
    """Salts the few values of a 64-bit `key` whose `load`, in rows, is too large for one task.

    Intended for a chain of joins and aggregations that share one shuffle, which AQE can't split.
    It costs one counting pass; keys that aren't hot are not replicated.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        rows_per_task: int = ROWS_PER_TASK,
        *,
        load: str = "count(*)",
    ):
        self._key = key
        key_loads = rows.groupBy(key).agg(F.expr(load).alias("load"))
        hot_keys = [
            {key: value, "splits": n}
            for value, n in find_skewed_keys(key_loads, rows_per_task).items()
        ]
        schema = f"{key} BIGINT, splits BIGINT"
        self._splits = (
            F.broadcast(create_local_df(rows.sparkSession, hot_keys, schema))
            if hot_keys
            else None
        )

    def scatter(self, rows: DataFrame, hash_column: str) -> DataFrame:
        """Distribute each hot key's rows across its salt buckets by hashing `hash_column`."""
        return self._salted(rows, f"pmod(xxhash64({hash_column}), coalesce(splits, 1))")

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate the other join side's rows to every salt bucket of their key."""
        return self._salted(rows, "explode(sequence(0L, coalesce(splits, 1) - 1))")

    def tile(self, rows: DataFrame, hash_column: str, is_left_sql: str) -> DataFrame:
        """Salt both sides of a hot key so that each left-right pair shares exactly one tile."""
        n = "coalesce(splits, 1)"
        bucket_sql = f"pmod(xxhash64({hash_column}), {n})"
        row_tiles_sql = f"sequence({bucket_sql} * {n}, ({bucket_sql} + 1) * {n} - 1)"
        column_tiles_sql = f"sequence({bucket_sql}, {n} * {n} - 1, {n})"
        return self._salted(
            rows, f"explode(if({is_left_sql}, {row_tiles_sql}, {column_tiles_sql}))"
        )

    def _salted(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        if self._splits is None:
            return rows
        key = self._key
        return (
            rows.join(self._splits, key, "left")
            .selectExpr("*", f"{salt_sql} AS salt")
            .selectExpr(
                f"* EXCEPT ({key}, splits, salt)", f"xxhash64({key}, salt) AS {key}"
            )
        )
