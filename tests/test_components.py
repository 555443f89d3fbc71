"""Connected components against a plain union of sets."""

import random

from blockwatch.operators.components import connected_components


def test_components_match_union_of_sets(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(k, k + 1) for k in range(300, 340)] + [(7, 7)]
    smallest = {k: k for edge in edges for k in edge if edge[0] != edge[1]}
    for _ in range(len(smallest)):
        for a, b in edges:
            if a != b:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(smallest) and {r.node: r.component for r in got} == smallest
