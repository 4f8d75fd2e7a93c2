"""Connected components of an undirected graph, by repeated contraction.

Each round points every vertex to the smallest id among itself and its
neighbours, follows these pointers to their ends, and rewrites the edges to the
ends they lead to; what has become a self-loop or a repeat is dropped.  Every end
gathers at least one other vertex, so each round halves the vertices at least.
Pointers are followed by doubling: a chain whose ids are in order, such as
numbered pages that link to the next, is one pointer path and takes a logarithmic
number of steps too.  The vertex maps are then composed from the last round back
to the first.

Every step is a grouped minimum (combined before the shuffle, so a hub costs one
row per task) or an equi-join, and is written to the session's checkpoint folder,
which cuts the lineage.  Nothing but row counts reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.numbering import with_keys, with_names
from linkrank.session import saved, saved_and_counted


def _followed(pointers: DataFrame) -> DataFrame:
    """``(id, next)`` with every ``next`` led on to the end of its path."""
    moved = 1
    while moved:
        ahead = pointers.select(F.col("id").alias("next"), F.col("next").alias("after"))
        pointers, moved = saved_and_counted(
            pointers.join(ahead, "next").select("id", F.col("after").alias("next"), (F.col("after") != F.col("next")).alias("moved")),
            "components", F.col("moved"),
        )
    return pointers.select("id", "next")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, component)`` for every vertex of a proper edge.

    ``component`` is the smallest id that the vertex can reach.  Edges with a
    null end and self-loops connect nothing and are ignored, so a vertex that
    has no other edge is absent; an edgeless graph gives no rows.
    """
    a, b = F.col(src), F.col(dst)
    edges, left = saved_and_counted(
        edges.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct(),
        "components",
    )
    levels: list[DataFrame] = []
    while left:
        ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        nearest = saved(
            ends.groupBy(F.col("e.a").alias("id"))
            .agg(F.min("e.b").alias("low"))
            .select("id", F.least("id", "low").alias("next")),
            "components",
        )
        levels.append(_followed(nearest))
        to_a = levels[-1].select(F.col("id").alias("a"), F.col("next").alias("na"))
        to_b = levels[-1].select(F.col("id").alias("b"), F.col("next").alias("nb"))
        edges, left = saved_and_counted(
            edges.join(to_a, "a").join(to_b, "b").where("na != nb")
            .select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b"))
            .distinct(),
            "components",
        )
    if not levels:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    labels = levels.pop().withColumnRenamed("next", "component")
    while levels:
        up = labels.select(F.col("id").alias("next"), F.col("component").alias("final"))
        labels = saved(
            levels.pop().join(up, "next", "left")
            .select("id", F.coalesce("final", "next").alias("component")),
            "components",
        )
    return labels


def component_of_pages(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of an edge, also of one that only links to itself.

    Keys stand for the pages until each component is known by its smallest id.
    """
    keyed, names = with_keys(saved(edges.select("src", "dst"), "components"))
    sets = names.select("id").join(connected_components(keyed), "id", "left").select("id", F.coalesce("component", "id").alias("set"))
    pages = saved(with_names(sets, names), "components")
    return pages.join(pages.groupBy("set").agg(F.min("id").alias("component")), "set", "left").select("id", "component")
