"""Sets of pages that link far more among themselves than to the rest.

Pages move to the neighbouring set that they have most links with, beyond what their
and its number of links would bring by chance (the gain in modularity).  When moving
no longer helps, each set becomes one page of a smaller graph, and whole sets move.

All pages choose at once, but only a random half of them moves in each round; else
two neighbours would swap places for ever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators.numbering import number_edges, number_pages
from linkrank.session import saved


def _moved(links: DataFrame, pages: DataFrame, total: float, turn: int) -> tuple[DataFrame, float]:
    """``pages(node, degree, team)`` after one round, and the modularity before it, links within nodes left out."""
    sizes = pages.groupBy("team").agg(F.sum("degree").alias("size"))
    towards = links.where("node != other").join(pages.select(F.col("node").alias("other"), "team"), "other")
    offers = towards.groupBy("node", "team").agg(F.sum("w").alias("w"), F.lit(False).alias("base")).unionByName(
        pages.select("node", "team", F.lit(0).cast("long").alias("w"), F.lit(True).alias("base"))
    )
    seen = Observation()
    rated = (
        offers.join(sizes, "team").join(pages.select("node", "degree", F.col("team").alias("own")), "node")
        .withColumn("stays", F.expr("team = own"))
        .withColumn("gain", F.col("w") - F.col("degree") * (F.col("size") - F.when(F.col("stays"), F.col("degree")).otherwise(0)) / total)
        .observe(
            seen, F.sum(F.when(F.col("stays"), F.col("w"))).alias("inside"),
            F.sum(F.when(F.col("base"), F.col("degree") * F.col("size") / total)).alias("expected"),
        )
    )
    best = rated.groupBy("node").agg(
        F.first("degree").alias("degree"), F.first("own").alias("own"), F.max(F.struct("gain", "stays", "team")).alias("best")
    )
    may_move = F.xxhash64(F.lit(turn), "node") % 2 == 0
    after = saved(best.select("node", "degree", F.when(may_move, F.col("best.team")).otherwise(F.col("own")).alias("team")), "communities")
    return after, (seen.get["inside"] - seen.get["expected"]) / total


def _teams(links: DataFrame, total: float, least_gain: float) -> tuple[DataFrame, float]:
    """``(node, team)`` when moving single nodes no longer helps, and how much it has helped."""
    pages = saved(links.groupBy("node").agg(F.sum("w").alias("degree")).withColumn("team", F.col("node")), "communities")
    best, first, score, turn, idle = pages, None, 0.0, 0, 0
    while idle < 2:  # a node sits out a round half of the time
        after, now = _moved(links, pages, total, turn)
        if first is None:
            first = score = now
        elif now > score + least_gain:
            best, score, idle = pages, now, 0
        else:
            idle += 1
        pages, turn = after, turn + 1
    return best.select("node", "team"), score - first


def page_communities(edges: DataFrame, least_gain: float = 1e-3) -> DataFrame:
    """``(id, community, size, inside)`` for every page of ``edges(src, dst)``.

    ``community`` is the smallest id in the page's set, ``size`` its number of pages
    and ``inside`` the share of the set's link ends whose other end lies in it too.
    Repeated links count once, a page's links to itself not at all; a page without
    others is a set of its own, with ``inside`` null.  Moving goes on while
    modularity, which is 1 at most, grows by more than ``least_gain``.
    """
    numbers = saved(number_pages(edges), "communities")
    pages = numbers.select("id", F.col("page_no").alias("node"))
    linked = number_edges(edges.where("src != dst"), numbers)
    both_ways = linked.selectExpr("inline(array(struct(src_no as node, dst_no as other), struct(dst_no as node, src_no as other)))")
    links = saved(both_ways.groupBy("node", "other").agg(F.count("*").alias("w")), "communities")
    total = float(links.agg(F.sum("w")).first()[0] or 0)
    helped = total
    while helped > least_gain:
        teams, helped = _teams(links, total, least_gain)
        pages = saved(pages.join(teams, "node", "left").select("id", F.coalesce("team", "node").alias("node")), "communities")
        for end in ("node", "other"):
            links = links.join(teams.select(F.col("node").alias(end), F.col("team").alias(f"{end}_team")), end)
        links = links.groupBy(F.col("node_team").alias("node"), F.col("other_team").alias("other")).agg(F.sum("w").alias("w"))
        links = saved(links, "communities")
    kept = links.groupBy("node").agg((F.sum(F.expr("if(node = other, w, 0)")) / F.sum("w")).alias("inside"))
    sets = pages.groupBy("node").agg(F.min("id").alias("community"), F.count("*").alias("size")).join(kept, "node", "left")
    return pages.join(sets, "node").select("id", "community", "size", "inside")
