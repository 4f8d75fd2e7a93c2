"""Triangles, cores and updated ranks, each against a plain computation."""

import datetime
import random
from collections import Counter
from itertools import combinations

import pytest
from linkrank.plans import jobs


@pytest.fixture(scope="module")
def links():
    """Random links with a hub, a clique, a loner and repeats."""
    rng = random.Random(14)
    pairs = [(f"p{rng.randrange(50):02}", f"p{rng.randrange(50):02}") for _ in range(180)]
    pairs += [("hub", f"p{i:02}") for i in range(50)] + [(f"q{i:02}", "hub") for i in range(150)]
    pairs += [(f"c{a}", f"c{b}") for a, b in combinations(range(7), 2)] + [("c0", "p00"), ("alone", "alone")]
    return pairs + pairs[:40]


def neighbours_of(links):
    near = {p: set() for pair in links for p in pair}
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def settled(links):
    """Ranks after so many rounds that they no longer change."""
    out = Counter(a for a, _ in links)
    ranks = dict.fromkeys((p for pair in links for p in pair), 1.0)
    for _ in range(300):
        received = Counter()
        for a, b in links:
            received[b] += ranks[a] / out[a]
        spare = 1 - sum(received.values()) / len(ranks)
        ranks = {p: 0.15 + 0.85 * (received[p] + spare) for p in ranks}
    return ranks


def test_updated_ranks_equal_ranking_anew(spark, scratch, links):
    day = datetime.datetime(2026, 3, 1)
    rows = [("new" if i % 9 == 0 else f"old{i % 2}", i, i, f"<{a}> <l> <{b}> .", day + datetime.timedelta(days=i % 9 == 0, minutes=i))
            for i, (a, b) in enumerate(links)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line_id long, value string, loaded_at timestamp")
    found = jobs.update_ranks(lines, f"{scratch}/ranks", tolerance=1e-5).collect()
    before = settled([pair for i, pair in enumerate(links) if i % 9])
    after = settled(links)
    assert {r["id"]: r["rank"] for r in found} == pytest.approx(after, rel=1e-4)
    assert {r["id"]: r["rank_before"] for r in found if r["rank_before"] is not None} == pytest.approx(before, rel=1e-4)
    assert sum(r["rank"] for r in found) == pytest.approx(len(after), rel=1e-9)
    alone = jobs.update_ranks(lines.where("file_name = 'new'"), f"{scratch}/alone", tolerance=0.1).collect()
    assert alone and all(r["rank_before"] is None for r in alone)
