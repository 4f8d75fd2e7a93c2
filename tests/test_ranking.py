"""Ranking on small graphs with exact expectations, and its invariants."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators import ranking
from linkrank.operators.ranking import CONSERVE, LAGGED, NotConverged, RankOptions, rank_pages

from small_graphs import edge_df, ranks_of

# (edges, rounds, dangling, dedup or None for either, ranks in id order);
# values from exact fractions, rounded to nine decimals.
SMALL = [
    ("ab bc ca", 10, None, None, [1, 1, 1]),
    ("aa", 10, None, None, [1]),
    ("ab", 1, CONSERVE, None, [0.575, 1.425]),
    ("ab", 1, LAGGED, None, [0.15, 1]),
    ("ab", 2, CONSERVE, None, [0.755625, 1.244375]),
    ("ab", 2, LAGGED, None, [0.51125, 0.63875]),
    ("ab", 10, CONSERVE, None, [0.701811727, 1.298188273]),
    ("ab", 10, LAGGED, None, [0.453238000, 0.833260824]),
    ("ab ab ac ba ca", 10, None, False, [1.369003652, 1.037330899, 0.593665449]),
    ("ab ab ac ba ca", 10, None, True, [1.369003652, 0.815498174, 0.815498174]),
    ("ah bh ch", 10, CONSERVE, None, [0.615003215] * 3 + [2.154990355]),
    ("ah bh ch", 10, LAGGED, None, [0.390912377] * 3 + [1.516678216]),
    ("ab ba cd", 10, CONSERVE, None, [1.646092536, 1.646092536, 0.248125016, 0.459689912]),
    ("ab ba cd", 10, LAGGED, None, [1.492618605, 1.492618605, 0.227978319, 0.422903838]),
    ("ab ab ac bc ca cc cd ea", 10, CONSERVE, False,
     [1.077140568, 0.901341848, 1.900770703, 0.829735476, 0.291011405]),
    ("ab ab ac bc ca cc cd ea", 10, CONSERVE, True,
     [1.106640058, 0.765779770, 1.976636470, 0.855510151, 0.295433551]),
    ("ab ab ac bc ca cc cd ea", 10, LAGGED, False,
     [0.944106305, 0.790043459, 1.665516597, 0.727512251, 0.255075226]),
    ("ab ab ac bc ca cc cd ea", 10, LAGGED, True,
     [0.966048559, 0.668685006, 1.725508948, 0.747103533, 0.257999070]),
]


def _cases():
    for edges, rounds, dangling, dedup, want in SMALL:
        for d in ([dangling] if dangling else [CONSERVE, LAGGED]):
            for u in ([dedup] if dedup is not None else [False, True]):
                yield edges, rounds, d, u, want


@pytest.mark.parametrize("edges,rounds,dangling,dedup,want", list(_cases()))
def test_small_graphs(spark, edges, rounds, dangling, dedup, want):
    opts = RankOptions(iterations=rounds, dangling=dangling, dedup=dedup)
    got = ranks_of(rank_pages(edge_df(spark, edges), opts).ranks)
    assert [got[k] for k in sorted(got)] == pytest.approx(want, abs=1e-9)


def test_empty_graph_gives_empty_table(spark):
    empty = spark.createDataFrame([], "src STRING, dst STRING")
    result = rank_pages(empty, RankOptions())
    assert result.ranks.count() == 0
    assert result.ranks.columns == ["id", "rank"]


def test_hub_split_gives_same_ranks(spark):
    edges = edge_df(spark, "ab ac ad ae af ag ba ca da hb hc ah ab")
    plain = ranks_of(rank_pages(edges, RankOptions()).ranks)
    split = ranks_of(rank_pages(edges, RankOptions(split_threshold=2)).ranks)
    assert split == pytest.approx(plain, rel=1e-12)


def test_grouped_ranking_equals_separate_runs(spark):
    rows = [("en", s, d) for s, d in ["ab", "bc", "cd"]] + [("fr", s, d) for s, d in ["ab", "ba", "ab", "bx"]]
    edges = spark.createDataFrame(rows, "lang STRING, src STRING, dst STRING")
    grouped = rank_pages(edges, RankOptions(group_cols=("lang",))).ranks.collect()
    for lang in ("en", "fr"):
        alone = ranks_of(rank_pages(edges.where(F.col("lang") == lang), RankOptions()).ranks)
        mine = {r["id"]: r["rank"] for r in grouped if r["lang"] == lang}
        assert mine == pytest.approx(alone, rel=1e-12)


def test_mass_identities(spark):
    edges = edge_df(spark, "ab ac bd ce cf fa gg gh")
    n = 8
    conserve = ranks_of(rank_pages(edges, RankOptions()).ranks)
    assert sum(conserve.values()) == pytest.approx(n, rel=1e-12)
    assert min(conserve.values()) >= 0.15 - 1e-12
    lagged = ranks_of(rank_pages(edges, RankOptions(dangling=LAGGED)).ranks)
    assert sum(lagged.values()) < n


def test_invariant_under_order_partitions_and_doubling(spark):
    base = edge_df(spark, "ab bc ca cd de ea ac")
    want = ranks_of(rank_pages(base, RankOptions(dedup=True)).ranks)
    shuffled = base.union(base).repartition(5).orderBy(F.rand(7))
    got = ranks_of(rank_pages(shuffled, RankOptions(dedup=True, num_partitions=3)).ranks)
    assert got == pytest.approx(want, rel=1e-12)
    # Doubling every row leaves multigraph ranks unchanged too: weights are shares.
    multi = ranks_of(rank_pages(base, RankOptions()).ranks)
    doubled = ranks_of(rank_pages(base.union(base), RankOptions()).ranks)
    assert doubled == pytest.approx(multi, rel=1e-12)


def test_relabelling_moves_ranks_with_pages(spark):
    base = edge_df(spark, "ab ab bc cd da ce")
    renamed = base.select(F.concat(F.lit("p:"), "src").alias("src"), F.concat(F.lit("p:"), "dst").alias("dst"))
    a = ranks_of(rank_pages(base, RankOptions()).ranks)
    b = ranks_of(rank_pages(renamed, RankOptions()).ranks)
    assert {k[2:]: v for k, v in b.items()} == pytest.approx(a, rel=1e-12)


def test_convergence_reaches_fixed_point(spark):
    edges = edge_df(spark, "ab bc ca cd")
    result = rank_pages(edges, RankOptions(tolerance=1e-12))
    r = ranks_of(result.ranks)
    assert result.rounds > 10
    # Fixed point of the conserving update: r = 0.15 + 0.85 * (recv + D / N).
    n = 4
    d_mass = r["d"]
    recv = {"a": r["c"] / 2, "b": r["a"], "c": r["b"], "d": r["c"] / 2}
    for k in r:
        assert r[k] == pytest.approx(0.15 + 0.85 * (recv[k] + d_mass / n), rel=1e-9)


def test_unreached_tolerance_is_an_error(spark):
    with pytest.raises(NotConverged):
        rank_pages(edge_df(spark, "ab bc ca cd"), RankOptions(tolerance=1e-12, max_iterations=5))


def test_trace_has_five_leaders_per_round(spark):
    edges = edge_df(spark, "ab ac ad ae af bg ch")
    result = rank_pages(edges, RankOptions(dedup=True, dangling=LAGGED, trace_k=5))
    rows = result.trace.collect()
    assert len(rows) == 50
    for t in range(1, 11):
        board = sorted((r["position"], r["id"], r["rank"]) for r in rows if r["iteration"] == t)
        assert [p for p, _, _ in board] == [1, 2, 3, 4, 5]
        ranks = [x for _, _, x in board]
        assert ranks == sorted(ranks, reverse=True)
    last = sorted(((-r["rank"], r["id"]) for r in result.ranks.collect()))[:5]
    assert [i for _, i in last] == [r[1] for r in sorted((r["position"], r["id"]) for r in rows if r["iteration"] == 10)]


def _conserve_rounds(pairs, rounds):
    """Plain-Python conserving update from all ones, one rank dict per round."""
    pages = sorted({p for e in pairs for p in e})
    out = {p: sum(1 for s, _ in pairs if s == p) for p in pages}
    r = {p: 1.0 for p in pages}
    history = [r]
    for _ in range(rounds):
        sink_mass = sum(r[p] for p in pages if out[p] == 0)
        recv = {p: 0.0 for p in pages}
        for s, d in pairs:
            recv[d] += r[s] / out[s]
        r = {p: 0.15 + 0.85 * (recv[p] + sink_mass / len(pages)) for p in pages}
        history.append(r)
    return history


def test_recorded_changes_match_plain_iteration(spark):
    graph = "ab bc ca cd de ee"
    pairs = [(e[0], e[1]) for e in graph.split()]
    result = rank_pages(edge_df(spark, graph), RankOptions(iterations=10, record_changes=True))
    rows = sorted(result.changes.collect(), key=lambda r: r["iteration"])
    history = _conserve_rounds(pairs, 10)
    assert [r["iteration"] for r in rows] == list(range(1, 11))
    for row, prev, cur in zip(rows, history, history[1:]):
        assert row["total_rank"] == pytest.approx(sum(cur.values()), rel=1e-12)
        assert row["l1_change"] == pytest.approx(sum(abs(cur[p] - prev[p]) for p in cur), rel=1e-9)
        assert row["max_relative_change"] == pytest.approx(
            max(abs(cur[p] - prev[p]) / cur[p] for p in cur), rel=1e-9)
    assert ranks_of(result.ranks) == pytest.approx(history[-1], rel=1e-12)


def test_recorded_changes_end_at_tolerance(spark):
    result = rank_pages(edge_df(spark, "ab bc ca cd"), RankOptions(tolerance=1e-8, record_changes=True))
    moves = [r["max_relative_change"] for r in sorted(result.changes.collect(), key=lambda r: r["iteration"])]
    assert len(moves) == result.rounds
    assert moves[-1] <= 1e-8 < max(moves[:-1])


def test_closed_groups_of_pages_converge_in_few_rounds(spark):
    # pages that link only among themselves settle by the damping alone: 150 plain rounds
    graph = "ab ba cd de ec ff ga gc hf hg ih"
    history = _conserve_rounds([(e[0], e[1]) for e in graph.split()], 250)
    result = rank_pages(edge_df(spark, graph), RankOptions(tolerance=1e-10))
    assert result.rounds < 60
    assert ranks_of(result.ranks) == pytest.approx(history[-1], rel=1e-9)


def test_pages_that_settle_at_many_paces_converge_in_few_rounds(spark):
    graph = "ab ac bd ce cf fa gg gh da eb ff hc"
    history = _conserve_rounds([(e[0], e[1]) for e in graph.split()], 250)
    result = rank_pages(edge_df(spark, graph), RankOptions(tolerance=1e-10))
    assert result.rounds < 40
    assert ranks_of(result.ranks) == pytest.approx(history[-1], rel=1e-9)


def test_pages_whose_keys_collide_stay_apart(spark, monkeypatch):
    edges = edge_df(spark, "ab ac bc ca cd")
    want, real = ranks_of(rank_pages(edges, RankOptions()).ranks), ranking.page_key
    monkeypatch.setattr(ranking, "page_key", lambda page, attempt: real(page, attempt) if attempt else F.length(page).cast("long"))
    assert ranks_of(rank_pages(edges, RankOptions()).ranks) == pytest.approx(want, rel=1e-12)
