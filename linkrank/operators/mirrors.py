"""Pages with nearly the same outgoing links: copies of a page, or clones of a link farm.

Pages with exactly the same targets are united first, so a thousand clones are
compared as one.  The others are found by their rarest targets: of n targets, two
alike pages always share one of the first few when all are put in order of rarity.
Popular targets come last in that order, so a hub brings hardly any pages together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.components import connected_components
from linkrank.session import saved


def alike_pages(links: DataFrame, percent: int = 80) -> DataFrame:
    """``(a, b)``: pages, ``a < b``, that share ``percent`` of the targets that either links to.

    ``links`` has distinct ``(src, dst)``; pages with equal targets should be united before.
    """
    rarity = links.groupBy("dst").agg(F.count("*").alias("linked"))
    rarest = Window.partitionBy("src").orderBy("linked", "dst")
    sizes = links.groupBy("src").agg(F.count("*").alias("n"))
    first = (
        links.join(rarity, "dst").withColumn("place", F.row_number().over(rarest)).join(sizes, "src")
        .where(F.col("place") <= F.col("n") - F.expr(f"(n * {percent} + 99) div 100") + 1)
    )
    first = saved(first.select("src", "dst", "n", "place"), "mirrors")
    a, b = (first.select("dst", *[F.col(c).alias(f"{c}_{side}") for c in ("src", "n", "place")]) for side in "ab")

    def enough(shared):
        return shared * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent

    # at the first target that two pages share, what follows it bounds how many they can share
    most = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) + 1
    pairs = a.join(b, "dst").where((F.col("src_a") < F.col("src_b")) & enough(most)).select("src_a", "src_b", "n_a", "n_b").distinct()
    shared = (
        pairs.join(links.withColumnRenamed("src", "src_a"), "src_a").join(links.withColumnRenamed("src", "src_b"), ["src_b", "dst"])
        .groupBy("src_a", "src_b", "n_a", "n_b").agg(F.count("*").alias("shared"))
    )
    return shared.where(enough(F.col("shared"))).select(F.col("src_a").alias("a"), F.col("src_b").alias("b"))


def mirror_pages(edges: DataFrame, percent: int = 80) -> DataFrame:
    """``(id, mirror_group, size, links)`` of every page that is alike to another, directly or through others.

    Target lists count as equal when their lengths and 128 bits of hashes are.
    """
    links = saved(edges.select("src", "dst").distinct(), "mirrors")
    lists = saved(
        links.groupBy("src").agg(
            F.count("*").alias("links"), F.bit_xor(F.xxhash64("dst")).alias("mark"), F.bit_xor(F.xxhash64(F.lit("again"), "dst")).alias("second")
        ),
        "mirrors",
    )
    same = ["links", "mark", "second"]
    pages = saved(lists.join(lists.groupBy(*same).agg(F.min("src").alias("first")), same).select("src", "links", "first"), "mirrors")
    distinct_lists = saved(links.join(pages.where("src = first").select("src"), "src", "left_semi"), "mirrors")
    groups = connected_components(alike_pages(distinct_lists, percent), "a", "b")
    found = pages.join(groups.withColumnRenamed("id", "first"), "first", "left")
    found = saved(found.select(F.col("src").alias("id"), F.coalesce("component", "first").alias("mirror_group"), "links"), "mirrors")
    sizes = found.groupBy("mirror_group").agg(F.count("*").alias("size")).where("size > 1")
    return found.join(sizes, "mirror_group").select("id", "mirror_group", "size", "links")
