"""Hubs, mirrors, distances and page numbers, each against a plain computation."""

import random
from collections import Counter
from itertools import combinations

import pytest

from linkrank.operators import communities, cycles, hubs, mirrors, numbering

from small_graphs import edge_df

EDGES = "src string, dst string"


@pytest.fixture(scope="module")
def links():
    """Random links with a hub, near copies of long lists, clones, a chain, a loner and repeats."""
    rng = random.Random(5)
    pairs = [(f"p{rng.randrange(40):02}", f"p{rng.randrange(40):02}") for _ in range(70)]
    pairs += [(f"q{i:02}", "hub") for i in range(30)] + [("alone", "alone"), ("é", "É")]
    pairs += [(f"r{i}", f"r{i + 1}") for i in range(9)]
    for i in range(25):
        targets = [f"t{j:02}" for j in range(rng.choice([4, 5, 9, 10]))]
        for _ in range(rng.randint(0, 2)):
            targets[rng.randrange(len(targets))] = f"u{rng.randrange(6)}"
        pairs += [(f"m{i:02}", t) for t in targets]
    return pairs + pairs[:40]


def test_hubs_and_authorities(spark, links):
    found = {r["id"]: (r["authority"], r["hub"]) for r in hubs.hubs_and_authorities(edge_df(spark, "ab ac dc")).collect()}
    assert found["b"] == pytest.approx((1.527864, 0), abs=1e-6) and found["a"] == pytest.approx((0, 2.472136), abs=1e-6)
    pages = {p for pair in links for p in pair}
    hub = dict.fromkeys(pages, 1.0)
    for _ in range(10):
        authority, new = dict.fromkeys(pages, 0.0), dict.fromkeys(pages, 0.0)
        for a, b in links:
            authority[b] += hub[a]
        for a, b in links:
            new[a] += authority[b]
        authority, hub = ({p: v * len(pages) / sum(s.values()) for p, v in s.items()} for s in (authority, new))
    rows = hubs.hubs_and_authorities(spark.createDataFrame(links, EDGES)).collect()
    assert {r["id"]: r["authority"] for r in rows} == pytest.approx(authority, abs=1e-9)
    assert {r["id"]: r["hub"] for r in rows} == pytest.approx(hub, abs=1e-9)
    assert hubs.hubs_and_authorities(spark.createDataFrame([], EDGES)).count() == 0


def test_mirrors_equal_comparing_all_pairs(spark, links):
    targets = {}
    for a, b in links:
        targets.setdefault(a, set()).add(b)
    group = {p: p for p in targets}
    for a, b in combinations(sorted(targets), 2):
        if 5 * len(targets[a] & targets[b]) >= 4 * len(targets[a] | targets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {p: low if g == high else g for p, g in group.items()}
    sizes = Counter(group.values())
    want = {(p, g, sizes[g], len(targets[p])) for p, g in group.items() if sizes[g] > 1}
    assert len({g for _, g, _, _ in want}) > 2
    assert {tuple(r) for r in mirrors.mirror_pages(spark.createDataFrame(links, EDGES)).collect()} == want


def test_page_numbers_follow_the_order_of_ids(spark, links):
    edges = spark.createDataFrame(links, EDGES)
    pages = numbering.number_pages(edges)
    ids = sorted({p for pair in links for p in pair}, key=str.encode)
    assert [r["id"] for r in pages.orderBy("page_no").collect()] == ids
    assert {r["page_no"] for r in pages.collect()} == set(range(len(ids)))
    found = {(ids[r["src_no"]], ids[r["dst_no"]]): r["links"] for r in numbering.number_edges(edges, pages).collect()}
    assert found == Counter(links)


def plain_cycles(pairs):
    """(id, smallest id of the group, size) from every page's set of reachable pages."""
    near = {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set())
    reach = {}
    for page in near:
        seen, last = {page}, [page]
        while last:
            new = near[last.pop()] - seen
            seen |= new
            last += new
        reach[page] = seen
    groups = {p: [o for o in reach[p] if p in reach[o]] for p in near}
    return {(p, min(g, key=str.encode), len(g)) for p, g in groups.items()}


def test_cycles_equal_plain_reachability(spark, links):
    found = {tuple(r) for r in cycles.link_cycles(spark.createDataFrame(links, EDGES)).collect()}
    assert found == plain_cycles(links) and len({s for _, _, s in found}) > 1
    small = {tuple(r) for r in cycles.link_cycles(edge_df(spark, "ab bc cb bc dd")).collect()}
    assert small == {("a", "a", 1), ("b", "b", 2), ("c", "b", 2), ("d", "d", 1)}
    assert cycles.link_cycles(spark.createDataFrame([], EDGES)).count() == 0


def test_cycles_on_long_ways(spark):
    """A ring of 400 pages, and a chain of 100 that leads into rings of two."""
    pairs = [(f"r{i:03}", f"r{(i + 1) % 400:03}") for i in range(400)] + [(f"c{i:02}", f"c{i + 1:02}") for i in range(99)]
    pairs += [("c99", "x0")] + [(f"x{i}", f"x{i ^ 1}") for i in range(6)] + [("x1", "x2"), ("x3", "x4")]
    assert {tuple(r) for r in cycles.link_cycles(spark.createDataFrame(pairs, EDGES)).collect()} == plain_cycles(pairs)


def test_communities_find_planted_topics(spark):
    """Five topics of twelve pages with six links each inside, one link in eight to another topic, and a hub."""
    rng = random.Random(3)
    topics = [[f"{t}{i:02}" for i in range(12)] for t in "abcde"]
    pairs = [(p, q) for topic in topics for p in topic for q in rng.sample(topic, 6)]
    pairs += [(rng.choice(rng.choice(topics)), rng.choice(rng.choice(topics))) for _ in range(40)]
    pairs += [(p, "a00") for topic in topics for p in topic[::4]] + [("alone", "alone")]
    rows = communities.page_communities(spark.createDataFrame(pairs + pairs[:50], EDGES)).collect()
    assert {(r["id"], r["community"], r["size"]) for r in rows} == {(p, topic[0], 12) for topic in topics for p in topic} | {("alone", "alone", 1)}
    home = {p: topic[0] for topic in topics for p in topic}
    links = {(a, b) for a, b in pairs if a != b}
    for r in rows:
        ends = [home[a] == home[b] for a, b in links for end in (a, b) if home[end] == r["community"]]
        assert r["inside"] == (pytest.approx(sum(ends) / len(ends)) if ends else None)
    assert communities.page_communities(spark.createDataFrame([], EDGES)).count() == 0
