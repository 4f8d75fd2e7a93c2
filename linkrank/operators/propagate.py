"""The steps of one ranking round, exposed one by one.

They are for inspecting a round and for building other iterations; the loop in
:mod:`linkrank.operators.ranking` runs the same arithmetic on pre-weighted pairs.

A round starts from known ranks ``(id, rank)``, which may lack pages: those
count as 1.0.  Only linking pages send rank, so it is looked up for them alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import out_degrees, vertices

DAMPING = 0.85


def init_ranks(edges: DataFrame) -> DataFrame:
    """Every page of the edge graph with rank 1.0."""
    return vertices(edges).select("id", F.lit(1.0).alias("rank"))


def with_known_rank(pages: DataFrame, ranks: DataFrame) -> DataFrame:
    """``pages`` (with an ``id``) and each one's largest non-null rank in ``ranks``, else 1.0."""
    known = ranks.groupBy("id").agg(F.max("rank").alias("known"))
    return pages.join(known, "id", "left").withColumn("rank", F.coalesce("known", F.lit(1.0))).drop("known")


def ranks_with_degree(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(id, rank, out_degree)`` of every page that links to one; sinks are absent."""
    return with_known_rank(out_degrees(edges).withColumnRenamed("src", "id"), ranks).select("id", "rank", "out_degree")


def edge_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(src, dst, contrib)``: what each edge row carries, an even part of its source's rank.

    Over distinct edges, this splits a rank evenly among distinct targets.
    """
    parts = ranks_with_degree(edges, ranks).select(F.col("id").alias("src"), (F.col("rank") / F.col("out_degree")).alias("contrib"))
    return edges.select("src", "dst").join(parts, "src").select("src", "dst", "contrib")


def sum_contributions(contribs: DataFrame) -> DataFrame:
    """``(dst, sum_contrib)`` for pages that receive at least one row."""
    return contribs.groupBy("dst").agg(F.sum("contrib").alias("sum_contrib"))


def received_mass(contribs: DataFrame) -> DataFrame:
    """``(id, received)`` for every page; 0.0 when nothing links to it.

    One aggregate: each row brings its target the contribution and its source
    nothing, which keeps pages without incoming links.
    """
    target = F.struct(F.col("dst").alias("id"), "contrib")
    source = F.struct(F.col("src").alias("id"), F.lit(0.0).alias("contrib"))
    return contribs.select(F.inline(F.array(target, source))).groupBy("id").agg(F.sum("contrib").alias("received"))


def dangling_mass(received: DataFrame) -> DataFrame:
    """One row ``(n, transmitted, dangling_mass)``: the pages, what they received, and what is missing to one each."""
    n, total = F.count("*"), F.coalesce(F.sum("received"), F.lit(0.0))
    return received.agg(n.alias("n"), total.alias("transmitted"), (n - total).alias("dangling_mass"))


def mass_deficit(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """One row ``(n, total_rank, deficit)``: how far the pages' ranks are from one each."""
    n, total = F.count("*"), F.coalesce(F.sum("rank"), F.lit(0.0))
    return with_known_rank(vertices(edges), ranks).agg(n.alias("n"), total.alias("total_rank"), (n - total).alias("deficit"))


def damped_update(received: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``(id, rank)`` after a conserving round: ``(1 - d) + d * (received + dangling_mass / n)``."""
    share = dangling_mass(received).select(F.col("dangling_mass") / F.nullif("n", F.lit(0))).scalar()
    return received.select("id", (F.lit(1.0 - damping) + F.lit(damping) * (F.col("received") + share)).alias("rank"))
