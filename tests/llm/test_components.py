"""Tests for connected components using the large-star/small-star algorithm."""

import random

from axlewise.llm.components import star_components
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import connected_component_labels


def test_labels_chains_stars_and_random_graphs_with_min_node_id(spark):
    rng = random.Random(2)
    node_ids = rng.sample(range(400), 400)
    chain = node_ids[:40]
    star = node_ids[40:200]
    rest = node_ids[200:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *(rng.choices(rest, k=2) for _ in range(90)),
    ]
    components_df = star_components(
        spark.createDataFrame([*edges * 2, (None, 1)], "a long, b long")
    )
    assert collect_sorted_tuples(components_df) == [
        (node, min_id)
        for node, min_id in enumerate(connected_component_labels(400, edges))
        if node != min_id
    ]
