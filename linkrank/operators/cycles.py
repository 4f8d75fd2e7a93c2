"""Groups of pages within which every page leads to every other and back.

Pages get numbers in random order.  Each learns the smallest number among the pages
it leads to and the smallest among those that lead to it.  Where both are the same,
the page lies in a group with that page.  Other pages can share a group only if they
agree in both numbers, so links between pages that don't are dropped, and the rest
is done again in a new random order.  A handful of such passes is enough, as about
half of what is left falls apart in each.

Within a pass, a page takes over not only what its neighbours know, but also what
the page behind its smallest number knows.  So a chain of links takes a number of
rounds that grows with the logarithm of its length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.numbering import number_edges, number_pages
from linkrank.session import saved, saved_and_counted


def _on_some_way(links: DataFrame) -> DataFrame:
    """``links`` without those from pages that nothing leads to, or to pages that lead nowhere."""
    entered, left = links.select(F.col("b").alias("a")).distinct(), links.select(F.col("a").alias("b")).distinct()
    return links.join(entered, "a", "left_semi").join(left, "b", "left_semi").select("a", "b")


def _smallest_on_the_way(links: DataFrame, order: Column) -> DataFrame:
    """``(no, ahead, behind)``: the smallest ``order`` that each page leads to, and that leads to it."""
    pages = links.select(F.explode(F.array("a", "b")).alias("no")).distinct()
    known, moved = saved_and_counted(
        pages.select("no", order.alias("ahead"), order.alias("behind"), F.lit(True).alias("new_ahead"), F.lit(True).alias("new_behind")), "cycles"
    )
    while moved:
        news = [known.select("no", "ahead", "behind", F.col("ahead").alias("old_ahead"), F.col("behind").alias("old_behind"))]
        for side, here, there in (("ahead", "a", "b"), ("behind", "b", "a")):
            told = known.where(f"new_{side}").select(F.col("no").alias(there), side)
            news.append(links.join(told, there).select(F.col(here).alias("no"), side))
            further = known.select(order.alias("best"), F.col(side).alias("further")).where("further < best")
            news.append(known.select("no", F.col(side).alias("best")).join(further, "best").select("no", F.col("further").alias(side)))
        best = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), news).groupBy("no")
        known, moved = saved_and_counted(
            best.agg(*(F.min(c).alias(c) for c in ("ahead", "behind", "old_ahead", "old_behind")))
            .select("no", "ahead", "behind", F.expr("ahead < old_ahead").alias("new_ahead"), F.expr("behind < old_behind").alias("new_behind")),
            "cycles", F.expr("new_ahead or new_behind"),
        )
    return known.select("no", "ahead", "behind")


def link_cycles(edges: DataFrame) -> DataFrame:
    """``(id, cycle_group, size)`` for every page of ``edges(src, dst)``.

    ``cycle_group`` is the smallest id of the page's group.  A page that no path
    leaves and enters again by way of another page is a group of its own, even if it
    links to itself.  Repeated links change nothing; no edges give no rows.
    """
    pages = saved(number_pages(edges).select("id", F.col("page_no").alias("no")), "cycles")
    numbered = number_edges(edges.where("src != dst"), pages.withColumnRenamed("no", "page_no"))
    links, left = saved_and_counted(numbered.select(F.col("src_no").alias("a"), F.col("dst_no").alias("b")), "cycles")
    found = [pages.sparkSession.createDataFrame([], "no long, turn int, ahead long")]
    turn = 0
    while left:
        links = saved(_on_some_way(links), "cycles")
        # of a single long, this hash is one-to-one: no two pages get the same number
        ways = _smallest_on_the_way(links, F.xxhash64(F.lit(turn), "no"))
        found.append(ways.where("ahead = behind").select("no", F.lit(turn).alias("turn"), "ahead"))
        apart = ways.where("ahead != behind")
        for end in ("a", "b"):
            links = links.join(apart.select(F.col("no").alias(end), F.struct("ahead", "behind").alias(f"{end}_way")), end)
        links, left = saved_and_counted(links.where("a_way = b_way").select("a", "b"), "cycles")
        turn += 1
    grouped = saved(pages.join(reduce(DataFrame.unionByName, found), "no"), "cycles")
    groups = grouped.groupBy("turn", "ahead").agg(F.min("id").alias("cycle_group"), F.count("*").alias("size"))
    members = grouped.join(groups, ["turn", "ahead"]).select("id", "cycle_group", "size")
    return pages.select("id").join(members, "id", "left").select(
        "id", F.coalesce("cycle_group", "id").alias("cycle_group"), F.coalesce("size", F.lit(1).cast("long")).alias("size")
    )
