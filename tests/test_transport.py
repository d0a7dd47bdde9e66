"""Auctioned transport against every possible assignment of single units."""

import random
from itertools import permutations

import numpy as np
import pytest

from dockwise.operators.transport import auction


@pytest.mark.parametrize("seed", range(60))
def test_within_the_tolerance_of_the_optimum(seed):
    rng = random.Random(seed)
    bidders = [rng.randint(0, 3) for _ in range(rng.randint(1, 3))][:3]
    places = [rng.randint(0, 3) for _ in range(rng.randint(1, 3))]
    while sum(places) < sum(bidders) or sum(places) > 7:
        places[rng.randrange(len(places))] = rng.randint(0, 7)
    costs = np.array([[rng.choice([1.0, 2.5, rng.uniform(0, 9)]) for _ in places] for _ in bidders])
    moves = auction(bidders, places, lambda i: costs[i], tolerance=0.01)
    for i, n in enumerate(bidders):
        assert sum(m for a, _, m in moves if a == i) == n
    for j, n in enumerate(places):
        assert sum(m for _, b, m in moves if b == j) <= n
    units = [i for i, n in enumerate(bidders) for _ in range(n)]
    slots = [j for j, n in enumerate(places) for _ in range(n)]
    least = min(sum(costs[i, j] for i, j in zip(units, chosen)) for chosen in permutations(slots, len(units)))
    assert sum(costs[i, j] * n for i, j, n in moves) <= least + 0.01 * len(units) + 1e-9
