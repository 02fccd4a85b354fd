"""Filter web captures using the blocklists and allowlists in effect at fetch time.

A list entry has a `list_name`, `pattern`, `action`, `listed_at` and a nullable `expires_at`. A
pattern is a domain, which also matches its subdomains, plus an optional path, which also matches
its subpaths. The `block` and `allow` actions supersede the list's previous entry for that pattern;
any other action, such as `remove`, revokes it. Timestamps are truncated to whole seconds.

Uses only built-in Spark functions, with no UDFs.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotwise.llm.array_columns import let, prefix_scan
from lotwise.llm.workspace import Workspace, workspace
from lotwise.operators.joins import lookup
from lotwise.sources.scratch import materialise

_RULE_KEY = ["pattern", "list_name"]
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+"  # scheme
    r"(?:[^/?#]*@)?"  # user
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*"  # host and port
    r"([^?#\s]*)"  # path
)
# `tick` is unique within a rule, so a block holds at most 2^17 rows even for a hot key.
_BLOCK_BITS = 17


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return `list_name`, `pattern`, `action` and the half-open [`valid_from`, `valid_to`) range.

    An entry is valid until it expires or is superseded by the next entry for its list and pattern;
    `valid_to` is null if neither happens. Ties within a second are resolved by action (block, then
    allow, then removal) and then by latest expiry. Entries missing a host, action or `listed_at`
    are ignored, and a null list name is treated as an empty string.
    """
    host, path = _parse_url(F.col("pattern"))
    normalised_df = entries.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        F.when(F.size(host) > 0, _build_pattern(host, path)).alias("pattern"),
        F.lower("action").alias("action"),
        _epoch_seconds("listed_at").alias("start"),
        _epoch_seconds("expires_at").alias("expiry"),
    ).dropna(subset=["pattern", "action", "start"])
    top_entry_expr = "max(struct(action = 'block', action = 'allow', expiry IS NULL, expiry, action))"
    changes_df = normalised_df.groupBy(*_RULE_KEY, "start").agg(
        F.expr(top_entry_expr).alias("entry")
    )
    with_next_df = _forward_fill(
        changes_df.withColumn("tick", -F.col("start")), "start", "next"
    )
    return with_next_df.selectExpr(
        "list_name",
        "pattern",
        "entry.action",
        "timestamp_seconds(start) AS valid_from",
        "timestamp_seconds(least(next, entry.expiry)) AS valid_to",
    ).filter(
        "action IN ('block', 'allow') AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `blocked` flag and the deciding `rule`, if any, to captures (`url`, `fetched_at`).

    Among the rules that match the URL and are valid at fetch time, precedence goes to the longest
    host, then the longest path, then block over allow, then the list name that sorts last. Scheme,
    user, port, query, fragment and host case are ignored. Percent escapes and `.` and `..` segments
    are normalised so they cannot bypass a rule.

    This is an as-of join on each distinct pattern and second, so a capture joins to one interval
    per rule rather than its full history. A capture with a null URL or fetch time has no rule and
    is not blocked. Duplicate rows get equal results. Empty input yields no rows, and other columns
    pass through unless they share a name with an output column.
    """
    fetch_second = _epoch_seconds("fetched_at").alias("second")
    keyed_df = captures.select(
        F.struct("*").alias("row"), F.col("url").cast("string"), fetch_second
    )
    with workspace(captures.sparkSession) as work:
        rule_versions = work.save(
            _build_rule_versions(build_validity_intervals(entries))
        )
        max_depths = rule_versions.agg(
            F.max("claim.n_labels"), F.max("claim.n_segments")
        ).first()
        candidate_patterns = _covering_patterns(
            F.col("url"), max_depths[0] or 1, max_depths[1] or 0
        )
        candidates_df = (
            keyed_df.drop("row")
            .dropna()
            .distinct()
            .withColumn("pattern", F.explode(candidate_patterns))
        )
        probes_df = work.save(
            candidates_df.join(rule_versions.select(*_RULE_KEY).distinct(), "pattern")
        )
        join_keys = [*_RULE_KEY, "second"]
        active_versions = _find_active_versions(
            probes_df.select(join_keys).distinct(), rule_versions, work
        )
        grouped_matches = lookup(probes_df, active_versions, join_keys).groupBy(
            "url", "second"
        )
        decisions_df = materialise(grouped_matches.agg(F.max("claim").alias("claim")))
    joined_df = keyed_df.join(decisions_df, ["url", "second"], "left")
    row = F.col("row").withField("blocked", F.expr("claim.blocks <=> true"))
    return joined_df.select(
        row.withField("rule", F.col("claim.rule")).alias("row")
    ).select("row.*")


def _build_rule_versions(intervals: DataFrame) -> DataFrame:
    """Return each interval's start `second` and a `claim` struct that sorts by precedence."""
    parts = F.split("pattern", "/")
    rule = F.struct("list_name", "pattern", "action", "valid_from", "valid_to").alias(
        "rule"
    )
    depths = F.size(_split_host(parts[0])).alias("n_labels"), (F.size(parts) - 1).alias(
        "n_segments"
    )
    version = F.struct(*depths, F.expr("action = 'block' AS blocks"), rule).alias(
        "claim"
    )
    return intervals.select(
        *_RULE_KEY, _epoch_seconds("valid_from").alias("second"), version
    )


def _find_active_versions(
    lookup_keys: DataFrame, rule_versions: DataFrame, work: Workspace
) -> DataFrame:
    """Return the version (`claim`) in effect, if any, for each requested rule and `second`."""
    timeline = work.save(
        rule_versions.unionByName(lookup_keys, allowMissingColumns=True)
    )
    timeline = timeline.withColumn("tick", F.expr("2 * second + int(claim IS NULL)"))
    return (
        _forward_fill(timeline, "claim", "latest")
        .filter("claim IS NULL AND latest IS NOT NULL")
        .filter("coalesce(second < unix_seconds(latest.rule.valid_to), true)")
        .selectExpr(*_RULE_KEY, "second", "latest AS claim")
    )


def _forward_fill(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add `output_col` with the rule's last non-null `value_col` at an earlier `tick`.

    Ticks are partitioned into blocks that are sorted in parallel, and one summary row per block
    carries values across block boundaries.
    """

    def preceding_window(order_col: str, *partition_cols: str) -> WindowSpec:
        window = Window.partitionBy(*_RULE_KEY, *partition_cols).orderBy(order_col)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    df = df.withColumn("block", F.shiftright("tick", _BLOCK_BITS))
    block_last = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col("tick"))
    ).alias("closing")
    carry_in = (
        F.last("closing", ignorenulls=True)
        .over(preceding_window("block"))
        .alias("opening")
    )
    blocks_df = (
        df.groupBy(*_RULE_KEY, "block")
        .agg(block_last)
        .select(*_RULE_KEY, "block", carry_in)
    )
    prev_in_block = F.last(value_col, ignorenulls=True).over(
        preceding_window("tick", "block")
    )
    return df.join(blocks_df, [*_RULE_KEY, "block"]).withColumn(
        output_col, F.coalesce(prev_in_block, "opening")
    )


def _epoch_seconds(column: str) -> Column:
    return F.unix_seconds(F.col(column).cast("timestamp"))


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Parse a URL into arrays of host labels and path segments."""
    host, path = (
        _percent_decode(F.regexp_extract(url, _URL_PATTERN, group)) for group in (1, 2)
    )
    return let(F.lower(host), _split_host), _split_path(path)


def _percent_decode(component: Column) -> Column:
    """Decode percent escapes once, preserving `+` and any `%` that doesn't start a valid escape."""
    return F.url_decode(
        F.replace(
            F.regexp_replace(component, "%(?![0-9A-Fa-f]{2})", "%25"),
            F.lit("+"),
            F.lit("%2B"),
        )
    )


def _split_host(host: Column) -> Column:
    """Split a host into labels, treating an IP address as a single label."""
    labels = F.when(host.rlike(r"^(\[.*|[0-9.]+)$"), F.array(host)).otherwise(
        F.split(host, r"\.")
    )
    return F.array_remove(labels, "")


def _split_path(path: Column) -> Column:
    """Split a path into segments, resolving `.` and `..` as a web server would."""

    def resolve(segments: Column) -> Column:
        return F.when(
            F.array_contains(segments, ".."), _resolve_parent_segments(segments)
        ).otherwise(segments)

    return let(F.array_remove(F.array_remove(F.split(path, "/"), ""), "."), resolve)


def _resolve_parent_segments(segments: Column) -> Column:
    """Resolve `..` by keeping a segment only if no later position has a smaller path depth."""

    def is_suffix_min(depths: Column) -> Column:
        return F.zip_with(
            depths, F.reverse(prefix_scan(F.reverse(depths), F.least)), operator.eq
        )

    depth_deltas = F.transform(
        segments, lambda segment: F.when(segment == "..", -1).otherwise(1)
    )
    keep_mask = let(prefix_scan(depth_deltas, operator.add), is_suffix_min)
    masked_segments = F.zip_with(
        keep_mask, segments, lambda keep, segment: F.when(keep, segment)
    )
    return F.array_remove(F.array_compact(masked_segments), "..")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _covering_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return every pattern that matches the URL, up to the given host and path depths."""

    def enumerate_patterns(parts: Column) -> Column:
        host, path = parts["host"], parts["path"]
        host_depths = F.sequence(F.lit(1), F.least(F.size(host), F.lit(max_labels)))
        path_depths = F.sequence(F.lit(0), F.least(F.size(path), F.lit(max_segments)))

        def patterns_for_domain(n_labels: Column) -> Column:
            domain = F.slice(host, -n_labels, n_labels)
            return F.transform(
                path_depths,
                lambda depth: _build_pattern(domain, F.slice(path, 1, depth)),
            )

        return F.when(
            F.size(host) > 0, F.flatten(F.transform(host_depths, patterns_for_domain))
        )

    host, path = _parse_url(url)
    return let(F.struct(host.alias("host"), path.alias("path")), enumerate_patterns)
