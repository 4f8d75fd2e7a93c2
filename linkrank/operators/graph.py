"""Structure of the link graph: pages, degrees, adjacency and a profile.

An edge table is a bag of ``(src, dst)`` rows of exact strings.  A page
exists only as an endpoint of some edge.  All operators are aggregates with
partial (map-side) aggregation, so a hot target that receives a large share
of all links costs one row per map task in the shuffle, not one per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids appearing as src or dst: ``(id)``.

    One scan of the edges; each row emits both endpoints and the distinct is
    partially aggregated before the shuffle.
    """
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("id"))
        .distinct()
    )


def vertex_count(edges: DataFrame) -> DataFrame:
    """One row ``(n)``: the number of pages; 0 for an empty graph."""
    return vertices(edges).agg(F.count("*").cast("bigint").alias("n"))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per ordered page pair."""
    return edges.select("src", "dst").distinct()


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """``(src, dst, copies)``: how many edge rows each ordered pair has."""
    return edges.groupBy("src", "dst").agg(F.count("*").alias("copies"))


def repeated_edges(edges: DataFrame) -> DataFrame:
    """Pairs occurring in two or more edge rows, with their row count."""
    return edge_multiplicity(edges).where(F.col("copies") >= 2)


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(src, out_degree)``: edge rows per source, repeats counted; sinks absent."""
    return edges.groupBy("src").agg(F.count("*").alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree)``: edge rows per target, repeats counted."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(src, targets)``: the sorted distinct targets of each source.

    Pairs are made distinct first (a shuffle on the pair, which spreads a
    hub source over many tasks); only the final list of one source is built
    in one task, and its size is the source's distinct out-degree.
    """
    return (
        distinct_edges(edges)
        .groupBy("src")
        .agg(F.sort_array(F.collect_list("dst")).alias("targets"))
    )


def complete_adjacency(edges: DataFrame) -> DataFrame:
    """``(id, targets)`` for every page; sinks get an empty list, never null."""
    lists = adjacency_lists(edges)
    return (
        vertices(edges)
        .join(lists, F.col("id") == F.col("src"), "left")
        .select("id", F.coalesce("targets", F.array().cast("array<string>")).alias("targets"))
    )


def sink_vertices(edges: DataFrame) -> DataFrame:
    """Pages that never occur as src, with their count of incoming edge rows."""
    sources = edges.select(F.col("src").alias("id")).distinct()
    return in_degrees(edges).join(sources, "id", "left_anti").select(
        "id", F.col("in_degree").alias("in_links")
    )


def graph_summary(edges: DataFrame) -> DataFrame:
    """One-row profile of an edge table.

    ``edges, distinct_edges, n, sinks, no_in_links, self_loop_rows,
    max_in_degree``.  One linear plan: the per-pair aggregate, then each
    pair as a sender row and a receiver row grouped per page, then a single
    global aggregate.  Pair-level totals ride on the sender rows, so no
    branch of the plan is computed twice and nothing is joined.
    """
    pairs = edge_multiplicity(edges)
    zero = F.lit(0).cast("bigint")
    self_rows = F.when(F.col("src") == F.col("dst"), F.col("copies")).otherwise(zero)
    sides = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("copies").alias("out_rows"),
                         zero.alias("in_rows"), F.lit(1).cast("bigint").alias("out_pairs"),
                         self_rows.alias("self_rows")),
                F.struct(F.col("dst").alias("id"), zero.alias("out_rows"),
                         F.col("copies").alias("in_rows"), zero.alias("out_pairs"),
                         zero.alias("self_rows")),
            )
        ).alias("e")
    )
    per_page = sides.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.out_rows").alias("out_rows"),
        F.sum("e.in_rows").alias("in_rows"),
        F.sum("e.out_pairs").alias("out_pairs"),
        F.sum("e.self_rows").alias("self_rows"),
    )
    return per_page.agg(
        F.coalesce(F.sum("out_rows"), zero).cast("bigint").alias("edges"),
        F.coalesce(F.sum("out_pairs"), zero).cast("bigint").alias("distinct_edges"),
        F.count("*").cast("bigint").alias("n"),
        F.count_if(F.col("out_rows") == 0).cast("bigint").alias("sinks"),
        F.count_if(F.col("in_rows") == 0).cast("bigint").alias("no_in_links"),
        F.coalesce(F.sum("self_rows"), zero).cast("bigint").alias("self_loop_rows"),
        F.coalesce(F.max("in_rows"), zero).cast("bigint").alias("max_in_degree"),
    )

