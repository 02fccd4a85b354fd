"""Tests for URL blocklists and allowlists. All hosts and lists are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lotwise.llm.url_lists import apply_url_rules, build_validity_intervals
from tests.llm.corpora import make_df, get_executed_plan


def cast_to_timestamps(df, *columns):
    return df.withColumns({name: F.timestamp_seconds(name) for name in columns})


def make_entries_df(spark, rows):
    schema = "list_name STRING, pattern STRING, action STRING, listed_at LONG, expires_at LONG"
    return cast_to_timestamps(make_df(spark, rows, schema), "listed_at", "expires_at")


def make_captures_df(spark, rows):
    return cast_to_timestamps(
        make_df(spark, rows, "url STRING, fetched_at LONG"), "fetched_at"
    )


def test_builds_validity_intervals_from_entries(spark):
    rows = [
        ("a", "Site.Example/", "block", 10, None),
        ("a", "site.example", "allow", 10, None),
        ("a", "site.example", "remove", 10**6, None),
        ("a", "site.example", "allow", 10**7, 10**8),
        ("a", "site.example", "allow", 10**7, 10**8),
        ("a", "site.example", "block", 10**9, 5),
        (None, "https://site.example/x/?q", "BLOCK", -5, None),
        ("a", None, "block", 1, None),
        ("a", "", "block", 1, None),
        ("a", "site.example", None, 20, None),
        ("a", "site.example", "block", None, None),
    ]
    intervals_df = build_validity_intervals(make_entries_df(spark, rows)).selectExpr(
        "list_name",
        "pattern",
        "action",
        "unix_seconds(valid_from)",
        "unix_seconds(valid_to)",
    )
    assert sorted(intervals_df.collect()) == [
        ("", "site.example/x", "block", -5, None),
        ("a", "site.example", "allow", 10**7, 10**8),
        ("a", "site.example", "block", 10, 10**6),
    ]


def test_url_rules_match_point_in_time_reference(spark):
    rng = random.Random(0)
    hosts = ["a.example"] * 4 + [
        "www.a.example",
        "x.www.a.example",
        "aa.example",
        "b.example",
    ]
    paths = ["", "", "/en", "/en/1", "/english"]

    def random_timestamp():
        return rng.randrange(60) * 40_000

    def random_url():
        return rng.choice(hosts) + rng.choice(paths)

    actions = ["remove", "allow", "block"]
    entries = [
        (
            rng.choice("lm"),
            random_url(),
            rng.choice(actions),
            random_timestamp(),
            rng.choice([None, random_timestamp()]),
        )
        for _ in range(150)
    ]
    captures = [
        (f"https://{random_url()}", random_timestamp() + rng.choice([-1, 0, 1]))
        for _ in range(600)
    ]

    def get_expected_row(url, fetched_at):
        latest = {}
        for entry in sorted(
            entries, key=lambda e: (e[3], actions.index(e[2]), e[4] is None, e[4])
        ):
            if entry[3] <= fetched_at:
                latest[entry[:2]] = entry
        host, *path = url.removeprefix("https://").split("/")
        candidates = [(0, 0, False, None, None)]
        for name, pattern, action, _, expiry in latest.values():
            domain, *prefix = pattern.split("/")
            is_match = (
                f".{host}".endswith(f".{domain}") and path[: len(prefix)] == prefix
            )
            if (
                is_match
                and action != "remove"
                and (expiry is None or fetched_at < expiry)
            ):
                candidates.append(
                    (len(domain), len(prefix), action == "block", name, pattern)
                )
        return url, fetched_at, *max(candidates)[2:]

    result_df = apply_url_rules(
        make_captures_df(spark, captures), make_entries_df(spark, entries)
    )
    columns = (
        "url",
        "unix_seconds(fetched_at)",
        "blocked",
        "rule.list_name",
        "rule.pattern",
    )
    assert Counter(result_df.selectExpr(*columns).collect()) == Counter(
        get_expected_row(*c) for c in captures
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )


def test_handles_edge_case_urls(spark):
    expected = {
        " HTTP://user:pw@WWW.Bad.Example.:8080/x?y#z": True,
        "bad.example": True,
        "//bad.example?next=/": True,
        "https://" + "a." * 20_000 + "bad.example" + "/b" * 20_000: True,
        "http://192.0.2.1/": True,
        "http://[2001:db8::1]:80/": True,
        "http://10.192.0.2.1/": False,
        "https://notbad.example/": False,
        "https://bad.example@good.example/bad.example": False,
        "https://good.example/?to=x@bad.example": False,
        "": False,
        "://": False,
        None: False,
    }
    hosts = ("bad.example", "192.0.2.1", "[2001:db8::1]")
    entries_df = make_entries_df(
        spark, [("l", host, "block", 0, None) for host in hosts]
    )
    captures_df = make_captures_df(
        spark, [*((url, 5) for url in expected), ("http://bad.example/when", None)]
    )
    actual = dict(
        apply_url_rules(captures_df, entries_df).select("url", "blocked").collect()
    )
    assert actual == expected | {"http://bad.example/when": False}


def test_handles_empty_tables_and_column_name_collisions(spark):
    colliding_columns = {
        name: F.lit(name) for name in ("row", "second", "pattern", "claim", "blocked")
    }
    captures_df = make_captures_df(spark, [("a.example", 1)] * 2).withColumns(
        colliding_columns
    )
    actual = apply_url_rules(
        captures_df, make_entries_df(spark, []).withColumn("tick", F.lit("x"))
    ).collect()
    assert [row[2:] for row in actual] == [
        ("row", "second", "pattern", "claim", False, None)
    ] * 2
    entries_df = make_entries_df(spark, [("l", "a.example", "block", 0, None)])
    assert apply_url_rules(make_captures_df(spark, []), entries_df).isEmpty()


def test_normalises_percent_encoding_and_dot_segments_before_matching(spark):
    patterns = [
        "a.example/bad",
        "a.example/caf%C3%A9 ",
        "a.example/x/../two%20words/deep/c++",
    ]
    expected = {
        "http://a.example/%62ad/page": True,
        "http://%41.example/bad": True,
        "http://a.example/./good/../bad": True,
        "http://a.example/../../bad/x/y/../..": True,
        "http://a.example/good/%2E%2e/bad": True,
        "http://a.example/bad/100%/%zz%F": True,
        "http://a.example/café": True,
        "http://a.example/two%20words/deep/c%2B+/1": True,
        "http://a.example" + "/x" * 20_000 + "/.." * 20_000 + "/bad": True,
        "http://a.example/two+words/deep/c++": False,
        "http://a.example/bad/../good": False,
        "http://a.example/bad/..": False,
        "http://a.example/%2562ad": False,
        "http://a.example/%FF": False,
    }
    entries_df = make_entries_df(
        spark, [("l", pattern, "block", 0, None) for pattern in patterns]
    )
    result_df = apply_url_rules(
        make_captures_df(spark, [(url, 1) for url in expected]), entries_df
    )
    assert {row.url: row.blocked for row in result_df.collect()} == expected
