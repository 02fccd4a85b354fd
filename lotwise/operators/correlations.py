"""Counts and correlations over many-to-many joins that are too large to materialise."""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.joins import lookup
from lotwise.sources.small import create_local_df

_PAIR_COLUMNS = ["var_x", "var_y"]
# Per-key moments are pooled in roughly this many parallel hash buckets before the final merge.
_NUM_PARTS = 4096


def count_joined_rows(key: str, *tables: DataFrame) -> DataFrame:
    """Return the distinct rows of the inner join on `key`, with their counts in `n_rows`.

    Each table is pre-aggregated, so duplicates multiply the counts instead of fanning out the
    join. `n_rows` is null if it overflows 64 bits.
    """
    table_counts = [
        table.groupBy(*table.columns).agg(F.expr(f"count(*) AS n_{index}"))
        for index, table in enumerate(tables)
    ]
    count_columns = [f"n_{index}" for index in range(len(tables))]
    joined = reduce(lambda left, right: lookup(right, left, [key]), table_counts)
    return joined.withColumn(
        "n_rows", reduce(F.try_multiply, map(F.col, count_columns))
    ).drop(*count_columns)


def compute_joined_correlation_matrix(key: str, *tables: DataFrame) -> DataFrame:
    """Compute Pearson correlation for each ordered pair of non-key columns in the join on `key`.

    Nulls are excluded pairwise, and a pair with a constant column has a null coefficient.
    The join is never materialised. The tables are independent within a key, so central moments per
    key and table, weighted by the product of the row counts, give the within-key covariance, and
    the per-key means give the between-key covariance. `n_rows` is null if it overflows 64 bits.
    """
    builders = [
        _KeyAggregateBuilder(table, key, f"table{index}")
        for index, table in enumerate(tables)
    ]
    variables = [name for builder in builders for name in builder.variables]
    pairs = list(combinations_with_replacement(variables, 2))
    statistics_sql = ", ".join(_pair_statistics_sql(builders, x, y) for x, y in pairs)
    key_aggregates = reduce(
        lambda left, right: left.join(right, key), (b.compute() for b in builders)
    )
    # Zero-weight rows ensure that every pair appears even if the join is empty.
    placeholders = create_local_df(
        key_aggregates.sparkSession,
        [{"var_x": x, "var_y": y, "n": 0} for x, y in pairs],
        "var_x STRING, var_y STRING, n INT",
    )
    key_moments = (
        key_aggregates.selectExpr(
            f"xxhash64({key}) % {_NUM_PARTS} AS part",
            f"inline(array({statistics_sql}))",
        )
        .filter("n > 0")
        .unionByName(placeholders.coalesce(1), allowMissingColumns=True)
    )
    return _mirror_upper_triangle(
        _pool_moments(
            _pool_moments(key_moments, [*_PAIR_COLUMNS, "part"]), _PAIR_COLUMNS
        ).selectExpr(
            *_PAIR_COLUMNS,
            "try_cast(n AS bigint) AS n_rows",
            "min_x < max_x AND min_y < max_y AS varies",
            "try_divide(xy, sqrt(xx) * sqrt(yy)) AS ratio",
        )
    )


def _pool_moments(partial_moments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial moments by `keys`, adding the within-group and between-group components."""

    def weighted_mean_sql(value: str, over: str = "") -> str:
        return f"try_divide(sum(double(n) * ({value})) {over}, sum(double(n)) {over})"

    window_sql = f"OVER (PARTITION BY {', '.join(keys)})"
    centred = partial_moments.selectExpr(
        "*", *(f"{v} - {weighted_mean_sql(v, window_sql)} AS d{v}" for v in "xy")
    )
    aggregates = [
        "sum(n) AS n",
        *(f"{weighted_mean_sql(v)} AS {v}" for v in "xy"),
        *(f"{func}({func}_{v}) AS {func}_{v}" for func in ("min", "max") for v in "xy"),
        *(
            f"{weighted_mean_sql(f'{a}{b} + d{a} * d{b}')} AS {a}{b}"
            for a, b in ("xx", "yy", "xy")
        ),
    ]
    return centred.groupBy(keys).agg(*map(F.expr, aggregates))


class _KeyAggregateBuilder:
    """Collects the per-key aggregates needed from one table and computes them in a single pass."""

    def __init__(self, table: DataFrame, key: str, prefix: str):
        self.variables = [column for column in table.columns if column != key]
        self._grouped = table.groupBy(key)
        self._prefix = prefix
        self._columns: dict[str, str] = {}

    def column(self, aggregate: str, pair: tuple[str, str]) -> str:
        """Register `aggregate` over the rows with no null in `pair` and return its column name."""
        not_null_conditions = [
            f"{name} IS NOT NULL" for name in self.variables if name in pair
        ]
        filtered_sql = (
            f"{aggregate} FILTER (WHERE {' AND '.join(not_null_conditions) or 'true'})"
        )
        return self._columns.setdefault(
            filtered_sql, f"{self._prefix}_{len(self._columns)}"
        )

    def compute(self) -> DataFrame:
        aggregates = (F.expr(f"{sql} AS {name}") for sql, name in self._columns.items())
        return self._grouped.agg(*aggregates)


def _pair_statistics_sql(builders: list[_KeyAggregateBuilder], x: str, y: str) -> str:
    """Build SQL for a struct of one key's joined row count and the pair's moments and ranges."""
    builder_by_variable = {
        name: builder for builder in builders for name in builder.variables
    }

    def register_aggregate(function: str, *names: str) -> str:
        arguments = ", ".join(f"double({name})" for name in names)
        return builder_by_variable[names[0]].column(f"{function}({arguments})", (x, y))

    fields = {
        "n": " * ".join(
            ["1BD", *(builder.column("count(*)", (x, y)) for builder in builders)]
        ),
        "xy": (
            register_aggregate("covar_pop", x, y)
            if builder_by_variable[x] is builder_by_variable[y]
            else "0D"
        ),
    }
    for axis, name in (("x", x), ("y", y)):
        fields |= {
            f"var_{axis}": f"'{name}'",
            axis: register_aggregate("avg", name),
            axis * 2: register_aggregate("var_pop", name),
            f"min_{axis}": register_aggregate("min", name),
            f"max_{axis}": register_aggregate("max", name),
        }
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"


def _mirror_upper_triangle(pairs: DataFrame) -> DataFrame:
    """Build the full symmetric correlation matrix from its upper triangle."""
    correlation_sql = """CASE WHEN varies AND var_x = var_y THEN 1D
                          WHEN varies AND abs(ratio) > 1 THEN sign(ratio)
                          WHEN varies THEN ratio END AS correlation"""
    symmetric_pairs_sql = """inline(array_distinct(array(
        struct(var_x, var_y), struct(var_y AS var_x, var_x AS var_y))))"""
    return pairs.selectExpr("*", correlation_sql).selectExpr(
        symmetric_pairs_sql, "n_rows", "correlation"
    )
