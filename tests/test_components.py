"""Connected components on long chains, stars and odd edges."""

import random

from devpulse.operators.components import connected_components


def test_random_chain_and_star(spark):
    order = random.Random(3).sample(range(2000), 2000)
    edges = [*zip(order, order[1:]), *((5000, 5001 + i) for i in range(300)), (9000, 9000), (None, 1), (7, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(2000)} | {i: 5000 for i in range(5000, 5301)} | {9000: 9000}
