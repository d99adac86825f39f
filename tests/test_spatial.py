"""Test spatial searches against brute force on dense clusters, chains, the antimeridian and a pole."""

import math
import random
from collections import defaultdict
from datetime import date
from itertools import product
from statistics import fmean

import pytest

from aerocohort.functions.geo import EARTH_RADIUS_M
from aerocohort.operators.components import connected_components
from aerocohort.operators.gap_fill import fill_gaps
from aerocohort.operators.proximity import add_other_prefix, knn_join, radius_join
from aerocohort.operators.sites import group_into_sites
from aerocohort.plans.rasters import aod_gap_fill
from aerocohort.plans.surroundings import monitor_siting
from aerocohort.settings import AOD, POPULATION
from aerocohort.sources.workspace import create_small_df
from tests.builders import centre, make_pixel, reading
from tests.comparison import assert_same_rows, collect_rows


def haversine(place_a, place_b):
    (x1, y1), (x2, y2) = (map(math.radians, place) for place in (place_a, place_b))
    hav_lat = math.sin((y2 - y1) / 2) ** 2
    hav_lon = math.sin((x2 - x1) / 2) ** 2
    hav_angle = hav_lat + math.cos(y1) * math.cos(y2) * hav_lon
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(hav_angle))


def make_random_places(spread_degrees: float) -> list[tuple[float, float]]:
    """Generate places around a city, the antimeridian and the North Pole, plus a dense cluster."""
    rng = random.Random(2)

    def jitter(value, scale=1.0):
        return value + rng.uniform(-spread_degrees, spread_degrees) * scale

    return [
        *((jitter(10), jitter(50)) for _ in range(60)),
        *((jitter(10, 0.02), jitter(50, 0.02)) for _ in range(60)),
        *(((jitter(180) + 180) % 360 - 180, jitter(-20)) for _ in range(60)),
        *((rng.uniform(-180, 180), 90 - abs(jitter(0))) for _ in range(40)),
        (180.0, -20.0),
        (-180.0, -20.0),
    ]


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


@pytest.mark.usefixtures("as_if_large")
def test_radius_join_matches_brute_force(spark):
    places = make_random_places(0.1)
    places_df = create_small_df(spark, places, "x double, y double")
    pairs = ((*a, *b, haversine(a, b)) for a, b in product(places, places))
    assert_same_rows(
        radius_join(places_df, add_other_prefix(places_df), 3000),
        [p for p in pairs if p[-1] <= 3000],
    )


@pytest.mark.usefixtures("as_if_large")
def test_knn_join_is_exact_in_and_around_dense_clusters(spark):
    places = make_random_places(0.3)
    expected = []
    for place in places:
        candidates = [
            (round(haversine(place, other), 3), other)
            for other in places
            if other != place
        ]
        neighbours = [
            other for distance, other in sorted(candidates)[:3] if distance <= 9000
        ]
        expected += [
            (*place, *other, haversine(place, other), rank)
            for rank, other in enumerate(neighbours, 1)
        ]
    places_df = create_small_df(spark, places, "x double, y double")
    assert_same_rows(
        knn_join(places_df, add_other_prefix(places_df), 3, 9000, skip_own=True),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(3).sample(range(10**6), 400)
    edges = [edge for i, edge in enumerate(zip(nodes, nodes[1:])) if i != 150]
    nodes_by_component = defaultdict(set)
    edges_df = create_small_df(spark, edges, "node bigint, other_node bigint")
    for node, component in collect_rows(connected_components(edges_df)):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(nodes[:151]),
        set(nodes[151:]),
    ]


def test_sites_are_connected_components_of_nearby_places(spark, monkeypatch):
    monkeypatch.setattr("aerocohort.operators.proximity.CUBE_CAPACITY", 8)
    places = make_random_places(0.004)
    edges = [(a, b) for a, b in product(places, places) if haversine(a, b) <= 100]
    sites = find_connected_components(places, edges)
    place_counts = [(*place, 2) for place in places]
    places_df = create_small_df(spark, place_counts, "x double, y double, count bigint")
    assert_same_rows(
        group_into_sites(places_df, 100),
        [
            (*place, *min(site), len(site), 2 * len(site))
            for place, site in sites.items()
        ],
    )


def test_gap_fill_is_consistent_across_tiles_and_passes(spark):
    rng = random.Random(4)
    cells = {
        (x, y, day): rng.uniform(0, 900) if rng.random() < valid_fraction else None
        for day, valid_fraction in (
            (date(2023, 1, 1), 0.01),
            (date(2023, 1, 2), 0.5),
            (date(1969, 1, 1), 0),
        )
        for x, y in product(range(-12, 12), range(-6, 6))
        if rng.random() < 0.85
    }
    grid_df = create_small_df(
        spark,
        [(*cell, value) for cell, value in cells.items()],
        "cell_x bigint, cell_y bigint, day date, value double",
    )
    known_cells = {
        cell: (value, 0) for cell, value in cells.items() if value is not None
    }
    for fill_round in range(1, 30):
        filled_cells = {}
        for x, y, day in cells.keys() - known_cells.keys():
            neighbours = product(range(x - 1, x + 2), range(y - 1, y + 2), [day])
            if values := [
                known_cells[cell][0] for cell in neighbours if cell in known_cells
            ]:
                filled_cells[x, y, day] = (fmean(values), fill_round)
        known_cells |= filled_cells
    assert max(fill_round for _, fill_round in known_cells.values()) > 6
    expected = [(*cell, *known_cells.get(cell, (None, None))) for cell in cells]
    assert_same_rows(fill_gaps(grid_df, tile_cells=5, rings=3), expected)
    assert_same_rows(fill_gaps(grid_df), expected)


def test_null_and_masked_pixels_are_treated_as_gaps(spark, tables):
    band_values = [
        (0, "100"),
        (0, "300"),
        (0, None),
        (1, None),
        (2, "masked"),
        (4, None),
    ]
    pixels = [
        make_pixel(AOD, "2023-01-01T23:00", value, **centre(AOD, x, 7))
        for x, value in band_values
    ]
    filled_df = aod_gap_fill(spark, tables(aod_pixels=pixels))
    assert filled_df.columns == ["cell_x", "cell_y", "day", "aod", "fill_round"]
    assert_same_rows(
        filled_df.drop("cell_y", "day"),
        [(0, 200.0, 0), (1, 200.0, 1), (2, 200.0, 2), (4, None, None)],
    )


@pytest.mark.parametrize("side", [7, 40])
def test_monitor_siting_matches_greedy_max_coverage(spark, tables, side):
    rng = random.Random(side)
    population = {
        cell: rng.choice([-3, 0, 1, 2, 9])
        for cell in product(range(-3, side - 3), repeat=2)
    }
    input_dir = tables(
        readings=[
            reading(1, **centre(POPULATION, -4, 0)),
            reading(2, sourcetype="other", **centre(POPULATION, 2, 2)),
        ],
        population_pixels=[
            make_pixel(
                POPULATION, edition, str(count + offset), **centre(POPULATION, *cell)
            )
            for cell, count in population.items()
            for edition, offset in (("2015-01-01", -1), ("2020-01-01", 0.9))
        ],
    )

    def get_neighbourhood(x, y):
        return set(product(range(x - 2, x + 3), range(y - 2, y + 3)))

    covered_cells, expected = get_neighbourhood(-4, 0), []
    for rank in range(1, 11):
        gains = {
            c: sum(
                max(population.get(n, 0), 0)
                for n in get_neighbourhood(*c) - covered_cells
            )
            for c in population
        }
        best_cell = min(gains, key=lambda cell: (-gains[cell], cell))
        if gains[best_cell]:
            expected.append((rank, *best_cell, gains[best_cell]))
            covered_cells |= get_neighbourhood(*best_cell)
    assert collect_rows(monitor_siting(spark, input_dir)) == expected
