import random
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components, with_component
from skyledger.operators.proximity import (
    build_proximity_graph,
    find_nearest_within_radius,
    join_within_radius,
)
from skyledger.operators.running import with_preceding_max, with_preceding_sum
from tests.brute_force import (
    find_connected_components,
    group_by_first_column,
    haversine_km,
)
from tests.builders import make_df
from tests.compare import assert_same_rows

POINT_SCHEMA = "id BIGINT, latitude DOUBLE, longitude DOUBLE"


def make_random_points(count: int, seed: int) -> list[tuple]:
    """Generate random points near both poles, the antimeridian and the origin, and in one very dense cluster."""
    rng = random.Random(seed)
    region_samplers = [
        lambda: (rng.uniform(89.3, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(-90, -89.3), rng.uniform(-180, 180)),
        lambda: (rng.uniform(60, 61), (rng.uniform(179, 181) + 180) % 360 - 180),
        lambda: (rng.uniform(-0.6, 0.6), rng.uniform(-0.6, 0.6)),
        lambda: (rng.gauss(0.3, 0.01), rng.gauss(0.3, 0.01)),
    ]
    return [(point_id, *rng.choice(region_samplers)()) for point_id in range(count)]


@pytest.mark.parametrize("radius_km", [1.0, 30.0, 9000.0])
def test_join_within_radius_returns_each_pair_once(spark, radius_km):
    left = make_random_points(150, 1)
    right = make_random_points(150, 2)
    pairs = join_within_radius(
        make_df(spark, POINT_SCHEMA, left),
        make_df(spark, POINT_SCHEMA, right),
        radius_km,
    )
    distances = [(a[0], b[0], haversine_km(a[1:], b[1:])) for a in left for b in right]
    assert_same_rows(
        pairs.select("id", "other_id", "distance_km"),
        [row for row in distances if row[2] <= radius_km],
    )


@pytest.mark.parametrize("places", [40, 2000])
def test_nearest_neighbour_matches_brute_force(spark, places):
    points = make_random_points(200, 3)
    candidates = make_random_points(places, 4)
    result = find_nearest_within_radius(
        make_df(spark, POINT_SCHEMA, points),
        make_df(spark, POINT_SCHEMA, candidates),
        25.0,
        tie_break="id",
    )
    nearest = [
        (
            *point[1:],
            *min(
                (haversine_km(point[1:], candidate[1:]), candidate[0])
                for candidate in candidates
            ),
        )
        for point in points
    ]
    assert_same_rows(result, [row for row in nearest if row[2] <= 25])


def test_proximity_graph_is_sparse_and_preserves_connected_components(spark):
    points = make_random_points(500, 5)
    members, edges = build_proximity_graph(make_df(spark, POINT_SCHEMA, points), 10.0)
    pairs_within_radius = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if haversine_km(a[1:], b[1:]) <= 10
    ]
    ids_by_component = group_by_first_column(
        with_component(members, edges).select("component", "id").collect()
    )
    assert set(map(frozenset, ids_by_component.values())) == find_connected_components(
        range(500), pairs_within_radius
    )
    assert edges.count() < len(pairs_within_radius) / 4


@pytest.mark.parametrize("edges_per_task", [100_000, 400])
def test_connected_components_handles_path_star_and_random_graphs(
    spark, edges_per_task
):
    rng = random.Random(6)
    path_nodes = rng.sample(range(-(2**61), 2**61), 1500)
    edges = [
        *pairwise(path_nodes),
        *[(9999, leaf) for leaf in range(5000, 6000)],
        (77_777, 77_777),
    ]
    edges += [(rng.randrange(900), rng.randrange(900)) for _ in range(500)]
    labels = connected_components(
        make_df(spark, "a BIGINT, b BIGINT", edges), edges_per_task
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes)
    nodes_by_component = group_by_first_column(
        (row.component, row.node) for row in labels
    )
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(nodes, edges)


def test_running_aggregates_carry_across_range_partitions(spark):
    rng = random.Random(7)
    ids = sorted(
        {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (5, 22, 43, 63)
            for _ in range(50)
        }
    )
    values = [rng.randrange(-50, 50) for _ in ids]
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = make_df(no_coalesce_session, "id BIGINT, value BIGINT", zip(ids, values))
    preceding_sums = with_preceding_sum(df, "earlier", F.col("value"), ["id"])
    assert_same_rows(preceding_sums, zip(ids, values, [0, *accumulate(values)]))
    preceding_maxima = with_preceding_max(df, "earlier", F.col("value"), ["id"])
    assert_same_rows(
        preceding_maxima, zip(ids, values, [None, *accumulate(values, max)])
    )
