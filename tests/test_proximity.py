"""Tests for radius searches and connected components against a brute-force pairwise reference."""

import itertools
import math
import random

import pytest

from hazeline.operators import proximity
from hazeline.operators.components import with_component
from tests.support import (
    assert_same_rows,
    find_connected_components,
    make_df,
    group_rows,
    haversine_km,
    collect_dicts,
    collect_tuples,
)

POSITION_SCHEMA = {"location_id": "bigint", "latitude": "double", "longitude": "double"}
CELL_CAPACITIES = [proximity.CELL_CAPACITY, 6]


def generate_positions(seed, first_id=0):
    """Generate positions covering a dense cluster, the antimeridian, the North Pole and duplicates."""
    rng = random.Random(seed)
    positions = [(rng.gauss(15, 0.003), rng.gauss(-105, 0.003)) for _ in range(40)]
    positions += [(rng.gauss(15, 0.1), rng.gauss(-105, 0.1)) for _ in range(40)]
    positions += [
        (rng.gauss(0, 0.05), rng.gauss(0, 0.05) % 360 - 180) for _ in range(20)
    ]
    positions += [(90 - rng.uniform(0, 0.1), rng.uniform(-180, 180)) for _ in range(20)]
    return dict(enumerate(positions + [(-30.0, 20.0)] * 10, first_id))


def make_points_df(spark, positions):
    invalid_rows = [
        (-1, None, 0.0),
        (-2, -999.0, 0.0),
        (-3, float("nan"), 0.0),
        (-4, 0.0, 180.01),
    ]
    rows = [(location_id, *position) for location_id, position in positions.items()]
    return proximity.to_points(make_df(spark, POSITION_SCHEMA, rows + invalid_rows))


def close_pairs(probes, targets, radius_km):
    return [
        (probe, target, distance)
        for probe, target in itertools.product(probes, targets)
        if (distance := haversine_km(probes[probe], targets[target])) <= radius_km
    ]


@pytest.mark.parametrize("capacity", CELL_CAPACITIES)
def test_finds_all_pairs_within_radius(spark, capacity):
    probes = generate_positions(1)
    targets = generate_positions(2, 1000)
    pairs_df = proximity.find_pairs_within_radius(
        make_points_df(spark, probes), make_points_df(spark, targets), 4, capacity
    )
    assert_same_rows(pairs_df, close_pairs(probes, targets, 4))


@pytest.mark.parametrize("capacity", CELL_CAPACITIES)
def test_finds_nearest_target_and_breaks_ties_by_lowest_id(spark, capacity):
    probes = generate_positions(3)
    targets = generate_positions(4, 1000)
    pairs_by_probe = itertools.groupby(
        close_pairs(probes, targets, 4), lambda pair: pair[0]
    )
    expected = [
        min(pairs, key=lambda pair: (round(pair[2], 6), pair[1]))
        for _, pairs in pairs_by_probe
    ]
    nearest_df = proximity.find_nearest_within_radius(
        make_points_df(spark, probes),
        make_points_df(spark, targets),
        4,
        cell_capacity=capacity,
    )
    assert len(expected) < len(probes)
    assert_same_rows(nearest_df, expected)


@pytest.mark.parametrize("capacity", CELL_CAPACITIES)
def test_sparse_edges_preserve_connected_components(spark, capacity):
    positions = generate_positions(5)
    all_edges = [pair[:2] for pair in close_pairs(positions, positions, 4)]
    edges = collect_tuples(
        proximity.build_connectivity_edges(
            make_points_df(spark, positions), 4, cell_capacity=capacity
        )
    )
    assert find_connected_components(positions, edges) == find_connected_components(
        positions, all_edges
    )
    assert len(edges) < len(all_edges) / 2


@pytest.mark.parametrize("capacity", CELL_CAPACITIES)
def test_dense_clusters_connect_only_if_closest_points_are_within_radius(
    spark, capacity
):
    rng = random.Random(7)
    centres = [
        (lat, lon)
        for lat in range(20)
        for lon in (0, 0.045 / math.cos(math.radians(lat)))
    ]
    points = [
        (rng.gauss(y, 0.002), rng.gauss(x, 0.002))
        for y, x in centres
        for _ in range(30)
    ]
    positions = dict(enumerate(points))
    components = find_connected_components(
        positions, [pair[:2] for pair in close_pairs(positions, positions, 4)]
    )
    edges = collect_tuples(
        proximity.build_connectivity_edges(
            make_points_df(spark, positions), 4, cell_capacity=capacity
        )
    )
    assert len(centres) / 2 < len(components) < len(centres)
    assert find_connected_components(positions, edges) == components


def test_connected_components_handle_chains_stars_and_isolated_nodes(spark):
    rng, nodes = random.Random(6), range(600)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(250, n) for n in range(251, 400)]
        + [(220, 220)]
    )
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    labelled_df = with_component(
        spark.range(len(nodes)),
        "id",
        make_df(spark, {"a": "bigint", "b": "bigint"}, edges * 2),
    )
    components = group_rows(collect_dicts(labelled_df), "component").values()
    assert {
        frozenset(row["id"] for row in rows) for rows in components
    } == find_connected_components(nodes, edges)


def test_connected_components_handle_very_long_chains(spark):
    nodes_df = spark.range(200_000)
    edges_df = nodes_df.filter("id % 100000 > 0").selectExpr("id AS a", "id - 1 AS b")
    sizes_df = with_component(nodes_df, "id", edges_df).groupBy("component").count()
    assert collect_tuples(sizes_df, "count") == [(100_000,)] * 2
