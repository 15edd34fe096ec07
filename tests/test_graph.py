import random
from collections import Counter
from itertools import pairwise

from kinrec.operators import graph
from tests.support import assert_rows_equal, table


def test_k_core_prunes_until_convergence(spark):
    rng = random.Random(3)
    edges = {(rng.randrange(25), rng.randrange(25)) for _ in range(100)}
    core, iterations = set(edges), 0
    while True:
        user_degrees, item_degrees = (Counter(ids) for ids in zip(*core))
        pruned_edges = {
            (user, item)
            for user, item in core
            if min(user_degrees[user], item_degrees[item]) < 3
        }
        if not pruned_edges:
            break
        core, iterations = core - pruned_edges, iterations + 1
    assert iterations > 1
    edges_df = spark.createDataFrame(sorted(edges), "user_id long, item_id long")
    assert_rows_equal(graph.k_core(edges_df, 3), core)
    assert_rows_equal(graph.k_core(edges_df, 20), [])


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(-40, 40), 80)
    edges = [
        *pairwise(chain),
        *((leaf, 150) for leaf in range(100, 130)),
        (201, 200),
        (200, 201),
    ]
    components = [chain, [*range(100, 130), 150], [200, 201]]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_rows_equal(
        graph.connected_components(
            spark.createDataFrame(edges, "id long, neighbor_id long")
        ),
        expected,
    )


def test_categories_propagate_one_hop_per_iteration_through_catalog_items_only(spark):
    category_by_item = {1: "toys", 2: "", 3: None, 4: None, 5: None, 6: None, 7: None}
    neighbors_by_item = {
        3: [4, 2, 1],
        4: [1],
        5: [99, 3, 4],
        6: [5],
        7: [99],
        99: [1],
        1: [2],
    }
    model = [
        (item, neighbor, rank)
        for item, neighbors in neighbors_by_item.items()
        for rank, neighbor in enumerate(neighbors, 1)
    ]
    actual = graph.propagate_categories(
        spark.createDataFrame(model, "id long, neighbor_id long, rank int"),
        table(
            spark,
            "item_catalog",
            [
                (item, None, category, None, None)
                for item, category in category_by_item.items()
            ],
        ),
    )
    assert_rows_equal(
        actual,
        [
            (3, "", 2, 1),
            (4, "toys", 1, 1),
            (5, "", 3, 2),
            (6, "", 5, 3),
            (7, None, None, None),
        ],
    )
