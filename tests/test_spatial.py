"""Test neighbour searches against brute force, on skewed data unsuited to a fixed-size grid."""

import random
from datetime import timedelta

import pytest

from lotwise.functions.geodesy import SPHERE, with_cartesian
from lotwise.operators import box_tree
from lotwise.operators.clusters import cluster_sites_by_distance
from lotwise.operators.neighbours import with_nearest_distance, find_nearest_free_sites
from lotwise.operators.proximity import compute_incident_exposure
from lotwise.operators.sites import get_first_listings
from tests.builders import NOON, make_df
from tests.geometry import geodesic_m, great_circle_m


def make_point_cluster(
    rng, count: int, spread_deg: float, centre=(1.3, 103.8)
) -> list[tuple]:
    return [
        tuple(c + rng.uniform(-spread_deg, spread_deg) for c in centre)
        for _ in range(count)
    ]


def at(position: tuple) -> dict:
    return dict(zip(("latitude", "longitude"), position))


def make_sites_df(spark, positions):
    rows = [
        {"carpark_no": f"{i:04d}", **at(position)}
        for i, position in enumerate(positions)
    ]
    return get_first_listings(make_df(spark, "tariffs", rows))


def collect_sorted_by_carpark(df) -> list:
    return sorted(df.collect(), key=lambda row: row.carpark_no)


def make_skewed_positions() -> list[tuple]:
    rng = random.Random(1)
    positions = [
        p
        for spread_deg in (1e-9, 1e-5, 1e-2, 1.0, 80.0)
        for p in make_point_cluster(rng, 60, spread_deg)
    ]
    positions += [
        (90.0, 0.0),
        (89.9, 170.0),
        (-30.0, 179.9999),
        (-30.0, -179.9999),
        (103.8, 1.3),
    ]
    return positions + positions[-7:-5]


@pytest.mark.parametrize(
    "positions",
    [make_skewed_positions(), [(1.3, 103.8), (-1.0, -76.0)]],
    ids=["uneven", "antipodes"],
)
def test_nearest_distance_is_exact_at_any_density(spark, positions):
    expected = [
        min(
            great_circle_m(position, other)
            for j, other in enumerate(positions)
            if j != i
        )
        for i, position in enumerate(positions)
    ]
    actual = [
        row.nearest_m
        for row in collect_sorted_by_carpark(
            with_nearest_distance(make_sites_df(spark, positions))
        )
    ]
    assert actual == pytest.approx(expected, rel=1e-9, abs=1e-8)


def test_single_site_has_no_neighbour_and_forms_singleton_cluster(spark):
    single_site_df = make_sites_df(spark, [(1.3, 103.8)])
    assert with_nearest_distance(single_site_df).first().nearest_m is None
    assert cluster_sites_by_distance(single_site_df).collect() == [
        ("0000", "0000", 1, 100)
    ]


def test_clusters_match_connected_components_on_long_chains(spark):
    rng = random.Random(2)
    chain = [(0.0012 * step, 179.0 + 0.0018 * step) for step in range(-100, 900)]
    del chain[700]
    positions = (
        chain + make_point_cluster(rng, 150, 1e-4) + make_point_cluster(rng, 350, 0.02)
    )
    rng.shuffle(positions)

    unvisited, expected = set(range(len(positions))), {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            position = positions[member]
            neighbours = {
                i for i in unvisited if great_circle_m(position, positions[i]) <= 250
            }
            unvisited -= neighbours
            members += neighbours
        cluster = (f"{min(members):04d}", len(members), 100 * len(members))
        expected |= dict.fromkeys(members, cluster)

    actual = cluster_sites_by_distance(make_sites_df(spark, positions)).collect()
    assert {int(row[0]): tuple(row[1:]) for row in actual} == expected


def test_nearest_free_site_matches_brute_force_in_dense_cluster(spark):
    rng = random.Random(3)
    positions = (
        make_point_cluster(rng, 1200, 2e-4)
        + [(1.31, 103.8)] * 60
        + make_point_cluster(rng, 80, 0.06)
    )
    observations = [
        ("KERB" if i % 2 else f"S{i % 700}", rng.choice([0, 1, 1, 2, 2, 3]), position)
        for i, position in enumerate(positions)
    ]
    rows = [
        {"carpark_no": c, "lots_available": lots, **at(position)}
        for c, lots, position in observations
    ]

    actual = find_nearest_free_sites(make_df(spark, "availability", rows)).collect()

    assert sorted(row.row_ord for row in actual) == [
        i for i, obs in enumerate(observations) if obs[1] == 0
    ]
    for row in actual:
        candidates = [
            (great_circle_m(observations[row.row_ord][2], position), code, -lots)
            for code, lots, position in observations
            if lots > 0 and code != row.carpark_no
        ]
        distance_m, code, negated_lots = min(candidates)
        expected = (
            (code, -negated_lots, pytest.approx(distance_m))
            if distance_m <= 2000
            else (None, None, None)
        )
        assert (row.free_carpark_no, row.free_lots, row.distance_m) == expected


@pytest.mark.parametrize(
    ("degrees", "code"),
    [
        (0.002, "string(id)"),
        (0.0, "string(id)"),
        (0.002, "if(id < 9, string(id), 'KERB')"),
    ],
    ids=["two patches", "two positions", "one code"],
)
def test_search_between_dense_clusters_prunes_distance_computations(
    spark, monkeypatch, degrees, code
):
    n = 20_000
    sites = spark.range(2 * n).selectExpr(
        "id AS row_ord",
        f"{code} AS carpark_no",
        "id % 2 AS lots_available",
        f"1.3D + id % 2 * 0.01D + {degrees}D * rand(1) AS latitude",
        f"103.8D + {degrees}D * rand(2) AS longitude",
        "0L AS slot",
        "0L AS observed_at",
    )
    arrow_table = with_cartesian(sites, SPHERE).toArrow()
    pair_counts = []
    original_haversine = box_tree._haversine_m

    def haversine_spy(points_a, points_b):
        pair_counts.append(points_a.shape[1])
        return original_haversine(points_a, points_b)

    monkeypatch.setattr(box_tree, "_haversine_m", haversine_spy)
    (matches,) = box_tree.best_offers(arrow_table.to_batches(), 2_000)

    assert len(matches) == n and sum(pair_counts) < n * n / 25
    sites = arrow_table.to_pylist()
    for row in matches.to_pylist()[:: n // 10]:
        query_site = sites[row["row_ord"]]
        distance_m, expected_code = min(
            (
                great_circle_m(
                    *((s["latitude"], s["longitude"]) for s in (query_site, candidate))
                ),
                candidate_code,
            )
            for candidate in sites[1::2]
            if (candidate_code := candidate["carpark_no"]) != query_site["carpark_no"]
        )
        assert (row["carpark_no"], row["distance_m"]) == (
            expected_code,
            pytest.approx(distance_m),
        )


def test_nearest_free_site_breaks_ties_by_code_then_lots(spark):
    rows = [
        {"carpark_no": "A", "lots_available": 0, "longitude": 104.0},
        {"carpark_no": "A", "lots_available": 9, "longitude": 104.0},
        {"carpark_no": "C", "lots_available": 8, "longitude": 104.0 + 2**-8},
        {"carpark_no": "B", "lots_available": 1, "longitude": 104.0 - 2**-8},
        {"carpark_no": "B", "lots_available": 2, "longitude": 104.0 + 2**-8},
    ]
    (row,) = find_nearest_free_sites(make_df(spark, "availability", rows)).collect()
    assert (row.free_carpark_no, row.free_lots) == ("B", 2)


def test_exposure_with_incident_hotspot_at_radius_boundary(spark):
    rng = random.Random(4)
    sites = make_point_cluster(rng, 40, 0.001) + make_point_cluster(rng, 10, 0.05)
    incidents = [
        (position, NOON + timedelta(hours=rng.randrange(24 * 200)))
        for position in make_point_cluster(rng, 800, 0.0005, (1.318, 103.8))
        + make_point_cluster(rng, 100, 0.03)
    ]
    rows = [{**at(position), "incident_time": time} for position, time in incidents * 2]

    exposure_df = compute_incident_exposure(
        make_sites_df(spark, sites), make_df(spark, "incidents", rows)
    )

    for row, site in zip(collect_sorted_by_carpark(exposure_df), sites, strict=True):
        times = [
            time for position, time in incidents if geodesic_m(site, position) <= 2000
        ]
        days = {time.date() for time in times}
        assert tuple(row[1:]) == (len(times), len(days), max(times, default=None))
