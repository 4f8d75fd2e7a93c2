import random
from collections import Counter

import pytest

from linkrank.llm import packing

rng = random.Random(8)
DISTRIBUTIONS = {
    "even": [rng.randrange(1, 257) for _ in range(5000)],
    "short": [min(256, int(rng.expovariate(1 / 40)) + 1) for _ in range(5000)],
    "long": [min(256, max(1, int(rng.gauss(110, 30)))) for _ in range(5000)],
    "full": [256] * 900 + [rng.randrange(1, 257) for _ in range(2000)],
    "thirds": [rng.choice([84, 85, 86, 87]) for _ in range(3000)],
    "one": [7],
}


def best_fit_decreasing(lengths, capacity):
    """The number of sequences, with the room left in each kept in counts."""
    rooms, used = Counter(), 0
    for n in sorted(lengths, reverse=True):
        room = next((r for r in range(n, capacity) if rooms[r]), None)
        if room is None:
            used, room = used + 1, capacity
        else:
            rooms[room] -= 1
        rooms[room - n] += 1
    return used


@pytest.mark.parametrize("name", DISTRIBUTIONS)
def test_plans_place_all_and_need_no_more_than_best_fit(name):
    lengths = DISTRIBUTIONS[name]
    counts = dict(Counter(lengths))
    plan = packing.shortest_plan(counts, 256)
    placed, filled = Counter(), Counter()
    for length, first, n, sequence, _ in plan:
        placed.update((length, first + i) for i in range(n))
        filled.update({sequence + i: length for i in range(n)})
    assert set(placed) == {(length, i) for length, n in counts.items() for i in range(n)} and set(placed.values()) == {1}
    assert max(filled.values()) <= 256 and len(filled) == packing.sequences_of(plan)
    assert len(filled) <= best_fit_decreasing(lengths, 256)
