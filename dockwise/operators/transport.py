"""Least-cost transport by auction.

Units of the scarcer side bid for units of the other.  Each bid goes to the
unit that is cheapest with its price, and raises that price to where the next
best would have been as good, plus a small tolerance.  Whoever is outbid bids
again.  When all units have found a place, the total cost is above the least
possible by at most the tolerance for each unit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

NOBODY = -1


def auction(bidders: Sequence[int], places: Sequence[int], cost: Callable[[int], np.ndarray], tolerance: float
            ) -> list[tuple[int, int, int]]:
    """Assign every unit of ``bidders`` to one of ``places``, which must hold as many units or more.

    ``cost(i)`` is the cost per unit from bidder ``i`` to every place.
    Returns ``(bidder, place, units)``.  Memory grows with bidders plus
    places, never with their pairs.
    """
    # The units of a place, as lots of one price and holder.
    lots = [[(0.0, NOBODY, int(n))] if n else [] for n in places]
    lowest = np.array([0.0 if n else np.inf for n in places])
    holds: list[set[int]] = [set() for _ in bidders]
    waiting = {i: int(n) for i, n in enumerate(bidders) if n}
    while waiting:
        i, units = waiting.popitem()
        costs = cost(i)
        values = costs + lowest
        for j in holds[i]:  # a bidder does not outbid itself
            values[j] = costs[j] + min((price for price, holder, _ in lots[j] if holder != i), default=np.inf)
        j = int(values.argmin())
        best, values[j] = values[j], np.inf
        offers = sorted(lot for lot in lots[j] if lot[1] != i)
        price = offers[0][0]
        cheapest = [lot for lot in offers if lot[0] == price]
        taken = min(units, sum(n for _, _, n in cheapest))
        # The next best: another place, or the unit that comes after those taken.
        after = offers[len(cheapest)][0] if len(offers) > len(cheapest) else np.inf
        if taken < sum(n for _, _, n in cheapest):
            after = price
        second = min(values.min(), costs[j] + after)
        raised = price + tolerance + (second - best if np.isfinite(second) else 0.0)

        left = taken
        lots[j] = [lot for lot in lots[j] if lot[1] == i or lot[0] != price]
        for _, holder, n in cheapest:
            lost = min(n, left)
            left -= lost
            if n > lost:
                lots[j].append((price, holder, n - lost))
            if lost and holder != NOBODY:
                waiting[holder] = waiting.get(holder, 0) + lost
                if all(lot[1] != holder for lot in lots[j]):
                    holds[holder].discard(j)
        lots[j].append((raised, i, taken))
        holds[i].add(j)
        lowest[j] = min(lot[0] for lot in lots[j])
        if units > taken:
            waiting[i] = waiting.get(i, 0) + units - taken
    pairs: dict[tuple[int, int], int] = {}
    for j, held in enumerate(lots):
        for _, i, n in held:
            if i != NOBODY:
                pairs[i, j] = pairs.get((i, j), 0) + n
    return sorted((i, j, n) for (i, j), n in pairs.items())
