"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.workspace import Workspace


def merge_connected_labels(
    rows: DataFrame, links: DataFrame, work: Workspace
) -> DataFrame:
    """Give the rows whose `label`s are connected by `links` (a, b) one of those labels.

    Every label takes the least name in its neighbourhood, and the graph is contracted, until no
    link is left (Łącki, Mirrokni and Włodarczyk 2018). That takes a logarithmic number of passes
    if labels were given at random. A pass is an aggregate and two joins, so hubs can be split.
    """
    links = work.save(_normalise_edges(links))
    while not links.isEmpty():
        names = work.save(
            links.groupBy(F.col("b").alias("old")).agg(F.min("a").alias("new"))
        )
        rows = _relabel(rows, "label", names)
        links = work.save(
            _normalise_edges(
                _relabel(_relabel(links, "a", names), "b", names)
            ).distinct()
        )
    return work.save(rows)


def _normalise_edges(links: DataFrame) -> DataFrame:
    return links.filter("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _relabel(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    renamed = rows.join(names.withColumnRenamed("old", column), column, "left")
    return renamed.withColumn(column, F.coalesce("new", column)).drop("new")
