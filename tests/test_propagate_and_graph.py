"""One ranking round step by step, and the graph-structure operators."""

import random

import pytest
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators import propagate as P
from linkrank.operators import components
from linkrank import session
from linkrank.operators.ranking import LAGGED, RankOptions, rank_pages

from small_graphs import edge_df, ranks_of

EDGES = "ab ab ac bc ca cc cd ea"


RANKS = [("a", 2.0), ("a", 1.0), ("b", None), ("c", 0.5), ("e", 3.0), ("z", 9.0)]


def test_composed_round_equals_one_ranking_round(spark):
    edges = edge_df(spark, EDGES)
    received = P.received_mass(P.edge_contributions(edges, P.init_ranks(edges)))
    composed = ranks_of(P.damped_update(received))
    looped = ranks_of(rank_pages(edges, RankOptions(iterations=1)).ranks)
    assert composed == pytest.approx(looped, rel=1e-12)
    assert sum(composed.values()) == pytest.approx(5, rel=1e-12)


def test_contributions_sum_to_sender_rank(spark):
    edges, ranks = edge_df(spark, EDGES), spark.createDataFrame(RANKS, "id STRING, rank DOUBLE")
    # the largest known rank counts, 1.0 if there is none; pages outside the graph don't matter
    assert {tuple(r) for r in P.ranks_with_degree(edges, ranks).collect()} == {("a", 2.0, 3), ("b", 1.0, 1), ("c", 0.5, 3), ("e", 3.0, 1)}
    contribs = P.edge_contributions(edges, ranks)
    per_src = {r["src"]: r["s"] for r in contribs.groupBy("src").agg(F.sum("contrib").alias("s")).collect()}
    assert per_src == pytest.approx({"a": 2.0, "b": 1.0, "c": 0.5, "e": 3.0})
    by_pair = {(r["src"], r["dst"]): r["contrib"] for r in P.edge_contributions(G.distinct_edges(edges), ranks).collect()}
    assert len(by_pair) == 7 and by_pair["a", "b"] == pytest.approx(1.0)
    received = P.received_mass(contribs)
    assert received.count() == 5 and received.where("id = 'e'").first()["received"] == 0.0
    mass = P.dangling_mass(received).first()
    assert mass["n"] == 5 and mass["transmitted"] == pytest.approx(6.5)
    assert mass["dangling_mass"] == pytest.approx(-1.5)


def test_round_computes_contributions_once(spark):
    edges = edge_df(spark, EDGES)
    plan = P.damped_update(P.received_mass(P.edge_contributions(edges, P.init_ranks(edges))))
    plan.collect()
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in text or "ReusedSubquery" in text


def test_mass_deficit_after_a_lagged_round(spark):
    edges = edge_df(spark, "ab")
    ranks = rank_pages(edges, RankOptions(iterations=1, dangling=LAGGED)).ranks
    row = P.mass_deficit(edges, ranks).first()
    assert row["total_rank"] == pytest.approx(1.15)
    assert row["deficit"] == pytest.approx(0.85)


def test_components_reach_along_chains(spark):
    edges = edge_df(spark, "ba cb dc xy zz yx")
    found = {r["id"]: r["component"] for r in components.component_of_pages(edges).collect()}
    assert found == dict.fromkeys("abcd", "a") | {"x": "x", "y": "x", "z": "z"}


def test_graph_structure(spark):
    edges = edge_df(spark, EDGES)
    assert G.vertex_count(edges).first()["n"] == 5
    assert G.distinct_edges(edges).count() == 7
    assert {r["src"]: r["out_degree"] for r in G.out_degrees(edges).collect()} == {"a": 3, "b": 1, "c": 3, "e": 1}
    assert {r["src"]: r["targets"] for r in G.adjacency_lists(edges).collect()}["c"] == ["a", "c", "d"]
    complete = {r["id"]: r["targets"] for r in G.complete_adjacency(edges).collect()}
    assert complete["d"] == [] and len(complete) == 5
    assert [(r["id"], r["in_links"]) for r in G.sink_vertices(edges).collect()] == [("d", 1)]
    assert [tuple(r) for r in G.repeated_edges(edges).collect()] == [("a", "b", 2)]
    summary = G.graph_summary(edges).first().asDict()
    assert summary == {"edges": 8, "distinct_edges": 7, "n": 5, "sinks": 1, "no_in_links": 1,
                       "self_loop_rows": 1, "max_in_degree": 3}


def test_empty_graph_summary_and_count(spark):
    empty = spark.createDataFrame([], "src STRING, dst STRING")
    assert G.vertex_count(empty).first()["n"] == 0
    assert G.graph_summary(empty).first().asDict() == {
        "edges": 0, "distinct_edges": 0, "n": 0, "sinks": 0, "no_in_links": 0,
        "self_loop_rows": 0, "max_in_degree": 0}


def test_components_equal_plain_search_in_few_steps(spark, monkeypatch):
    # a chain in the order of its ids, a star, random links, a loop, a lone page and links without an end
    rng = random.Random(7)
    pairs = [(i, i + 1) for i in range(1000)] + [(3000, 2000 + i) for i in range(300)]
    pairs += [(rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(700)]
    pairs += [(7000, 7001), (7001, 7000), (8000, 8000)]
    names = [(f"{a:05}", f"{b:05}") for a, b in pairs]
    top = {x: x for pair in names for x in pair}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for a, b in names:
        low, high = sorted((find(a), find(b)))
        top[high] = low
    written = []
    plain = session.saved
    for module in (session, components):
        monkeypatch.setattr(module, "saved", lambda df, job: written.append(job) or plain(df, job))
    edges = spark.createDataFrame(names, "src string, dst string")
    found = {r["id"]: r["component"] for r in components.component_of_pages(edges).collect()}
    assert found == {x: find(x) for x in top}
    assert len(written) <= 40
    assert components.connected_components(edges.limit(0)).count() == 0


def test_components_are_sought_among_keys(spark, monkeypatch):
    given, plain = [], components.connected_components
    monkeypatch.setattr(components, "connected_components", lambda edges: given.append(edges.dtypes) or plain(edges))
    found = {r["id"]: r["component"] for r in components.component_of_pages(edge_df(spark, "ba cb zz")).collect()}
    assert found == {"a": "a", "b": "a", "c": "a", "z": "z"} and given == [[("src", "bigint"), ("dst", "bigint")]]
