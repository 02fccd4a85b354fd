"""Read and validate landed feed responses and extract their records."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.sources.schemas import LANDING_SCHEMA

# Validation verdicts for loadable documents, and for documents that are not a JSON object.
VALID_VERDICTS = ("ok", "empty")
UNREADABLE_VERDICTS = ("no_body", "malformed")

_STRING_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Matches a JSON key (group 1) or a string value (its quotes are groups 2 and 3).
_KEY_OR_STRING_PATTERN = rf'("{_STRING_PATTERN}"\s*:)|("){_STRING_PATTERN}(")'
_JSON_LIKE_ELEMENT_PATTERN = r'[\[,]\s*"\s*[{\\]'


def json_array_sql(json_expr: str, *path: str) -> str:
    """Build SQL that extracts the array at `path` in a JSON object as an array of strings.

    Keeping elements as strings stops one malformed element from affecting the others. Spark
    unquotes string elements, which could then be mistaken for objects. If the JSON may contain
    such an element, it is parsed again with all string values blanked to identify the string
    elements, which are set to null.
    """
    schema = "ARRAY<STRING>"
    for name in reversed(path):
        schema = f"STRUCT<{name}: {schema}>"
    blanked_json = f"regexp_replace({json_expr}, r'{_KEY_OR_STRING_PATTERN}', '$1$2$3')"
    elements, blanked_elements = (
        f"from_json({expr}, '{schema}').{'.'.join(path)}"
        for expr in (json_expr, blanked_json)
    )
    sanitised_elements = f"zip_with({elements}, {blanked_elements}, (element, shape) -> if(shape = '', NULL, element))"
    return f"if({json_expr} RLIKE r'{_JSON_LIKE_ELEMENT_PATTERN}', {sanitised_elements}, {elements})"


FIRST_ITEM_SQL = f"get({json_array_sql('body', 'items')}, 0)"
_RECORD_ARRAY_SQL = {
    "availability": json_array_sql("body", "Result"),
    "tariffs": json_array_sql("body", "Result"),
    "season_tariffs": json_array_sql("body", "Result"),
    "rainfall": f"transform(array({FIRST_ITEM_SQL}), item -> {json_array_sql('item', 'readings')})[0]",
    "attractions": json_array_sql("body", "data"),
    "incidents": json_array_sql("body", "value"),
    "holidays": json_array_sql("body", "result", "records"),
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_landing(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed deliveries from a Parquet, ORC or JSON Lines file or folder."""
    return spark.read.schema(LANDING_SCHEMA).format(file_format).load(str(path))


def parse_documents(
    deliveries: DataFrame, feeds: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate deliveries into documents with `copies`, `body`, `records` and `verdict`.

    The verdict is the first match among unknown_feed, no_body, malformed (not a JSON object),
    no_list (no record array, as in an error response), empty and ok. If `feeds` is given, only
    documents from those feeds are returned.
    """
    if feeds is not None:
        deliveries = deliveries.filter(F.col("feed").isin(list(feeds)))
    record_array_cases = " ".join(
        f"WHEN feed = '{feed}' THEN {sql}" for feed, sql in _RECORD_ARRAY_SQL.items()
    )
    failure_reason = (
        F.when(~F.col("feed").isin(*_RECORD_ARRAY_SQL), "unknown_feed")
        .when(F.expr(r"body IS NULL OR body NOT RLIKE r'\S'"), "no_body")
        .when(~_is_json_object(F.col("body")), "malformed")
    )
    return (
        deliveries.groupBy("feed", "poll_id", "ingested_at")
        .agg(F.expr("count(*) AS copies"), F.expr("any_value(body) AS body"))
        .withColumn("fault", failure_reason)
        .selectExpr(
            "*",
            f"CASE WHEN fault IS NOT NULL THEN NULL {record_array_cases} END AS records",
        )
        .selectExpr(
            "* EXCEPT (fault)",
            """CASE WHEN fault IS NOT NULL THEN fault
                    WHEN records IS NULL THEN 'no_list'
                    WHEN array_size(records) = 0 THEN 'empty'
                    ELSE 'ok' END AS verdict""",
        )
    )


def _is_json_object(json_col: Column) -> Column:
    """Check that the string is exactly one JSON object.

    Spark ignores trailing content after the first value, so the string is wrapped in an array and
    followed by a random sentinel, which parses as the second element only after exactly one value.
    """
    sentinel = uuid.uuid4().hex
    wrapped_json = F.concat(F.lit("["), json_col, F.lit(f',{{"mark":"{sentinel}"}}]'))
    second_element = F.get(
        F.from_json(wrapped_json, "ARRAY<STRUCT<mark: STRING>>", _STRICT_JSON_OPTIONS),
        1,
    )
    return json_col.rlike(r"^\s*\{") & second_element["mark"].eqNullSafe(sentinel)


def get_verdicts(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "poll_id",
        "feed",
        "ingested_at",
        "copies",
        "verdict",
        "array_size(records) AS n_records",
    )


def get_failed_documents(documents: DataFrame) -> DataFrame:
    """Return the documents that failed validation and need refetching, with their raw bodies."""
    failed_df = documents.filter(~F.col("verdict").isin(*VALID_VERDICTS))
    return failed_df.select("poll_id", "feed", "ingested_at", "verdict", "body")


def explode_records(documents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode `records` into one row per element, with its index `pos` and raw JSON `record`."""
    return documents.selectExpr(
        "feed",
        "poll_id",
        "ingested_at",
        *passthrough_columns,
        "posexplode_outer(records) AS (pos, record)",
    ).filter("pos IS NOT NULL")


def build_field_inventory(documents: DataFrame) -> DataFrame:
    """Profile each feed's top-level record fields, with counts and first and last seen times."""
    return (
        explode_records(documents)
        .selectExpr(
            "feed", "ingested_at", "from_json(record, 'MAP<STRING, STRING>') AS sent"
        )
        .selectExpr("*", "explode_outer(array_distinct(map_keys(sent))) AS field")
        .filter("field IS NOT NULL")
        .groupBy("feed", "field")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count_if(sent[field] IS NULL) AS n_null"),
            F.expr("min(ingested_at) AS first_seen"),
            F.expr("max(ingested_at) AS last_seen"),
        )
    )
