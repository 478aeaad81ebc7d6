"""Check nearest-neighbour search and connected components against brute-force references."""

import math
import random

import pytest

from skyledger.operators import nearest
from skyledger.operators.components import connected_components
from skyledger.operators.nearest import find_nearest_cities
from skyledger.operators.regional import with_neighbour_readings
from skyledger.session import create_small_dataframe
from tests.comparison import get_physical_plan


def metres(origin, destination):
    (lat_1, lon_1), (lat_2, lon_2) = (
        map(math.radians, location) for location in (origin, destination)
    )
    lon_term = math.cos(lat_1) * math.cos(lat_2) * math.sin((lon_2 - lon_1) / 2) ** 2
    return round(
        2
        * 6_371_000
        * math.asin(math.sqrt(min(1, math.sin((lat_2 - lat_1) / 2) ** 2 + lon_term)))
    )


def generate_skewed_locations():
    """Generate coordinates of which about a third are identical.

    The rest cover a cluster a few metres wide, both poles, the antimeridian and random points worldwide.
    """
    rng = random.Random(5)
    return [
        *[(20.0, 75.0)] * 100,
        *[(20 + rng.gauss(0, 3e-5), 75 + rng.gauss(0, 3e-5)) for _ in range(60)],
        *[
            (90.0, 0.0),
            (90.0, 120.0),
            (-90.0, 5.0),
            (0.0, 180.0),
            (-0.0, -180.0),
            (0.0, 179.999),
            (0.0, -180.0),
        ],
        *[(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(130)],
    ]


def crowd(count):
    """Generate distinct coordinates along a 1.5-metre line, so that most rounded distances tie."""
    return [(20 + 1e-5 * i / count, 75 + 1e-5 * i / count) for i in range(count)]


@pytest.mark.parametrize(
    "places",
    [
        generate_skewed_locations() + crowd(300),
        [(10.0, 10.0)],
        [(0.0, 0.0), (0.0, 180.0), (0.0, 0.0)],
    ],
)
def test_nearest_cities_match_brute_force(spark, short_slices, places):
    cities = {f"city {i}": location for i, location in enumerate(places)}
    rows = [(city, *location) for city, location in cities.items()]
    cities_df = create_small_dataframe(
        spark, rows, "city string, lat double, lon double"
    )
    expected = {
        city: sorted(
            cities.keys() - {city},
            key=lambda other: (metres(location, cities[other]), other),
        )[:3]
        for city, location in cities.items()
    }
    assert dict(find_nearest_cities(cities_df, 3).collect()) == expected


def test_connected_components_of_chain_star_and_small_subgraphs(spark):
    chain, star = range(600), range(1000, 1400)
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[0]) for leaf in star],
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    size_estimate = (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert (
        size_estimate.bit_length() < 1000
    ), "estimates that compound from pass to pass stall the planner"
    nodes_by_component = {}
    for node, component in components_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-5],
        [-2, -1],
        list(chain),
        list(star),
    ]


def test_nearest_cities_avoids_all_pairs_join_in_dense_cluster(spark, monkeypatch):
    pair_counts = []
    original_join = nearest.salted_join

    def join_and_count(*args):
        pairs_df = original_join(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(nearest, "salted_join", join_and_count)
    rows = [(f"{i:04}", *location) for i, location in enumerate(crowd(5000))]
    assert find_nearest_cities(
        create_small_dataframe(spark, rows, "city string, lat double, lon double"), 3
    ).count() == len(rows)
    assert sum(pair_counts) < 100 * len(rows)


def test_neighbour_join_salts_hot_keys(spark, short_slices):
    cities_df = spark.range(200).selectExpr(
        "string(id) AS city", "20D AS lat", "75D AS lon"
    )
    daily_df = cities_df.selectExpr(
        "city", "DATE '2025-01-01' AS date", "30D AS temperature_2m_max"
    )
    result_df = with_neighbour_readings(daily_df, cities_df)
    assert {row.neighbours_reporting for row in result_df.collect()} == {
        3
    } and "_salt" in get_physical_plan(result_df)
