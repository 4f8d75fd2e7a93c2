"""Pages as numbers, so that a graph takes less room and other tools can read it."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import vertices
from linkrank.session import saved


def page_key(page: Column, attempt: int) -> Column:
    """A 64-bit number for a page id, another one in each ``attempt``; null for null."""
    return F.when(page.isNotNull(), F.xxhash64(F.lit(attempt), page))


def with_keys(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``edges`` ``(src, dst)`` with a key for each page, and ``(id, name)``, the page of every key.

    Hashes need no join with the pages, unlike dense numbers.  Should two pages
    share a key, all get others.  ``edges`` is read three times.
    """
    pages = vertices(edges).withColumnRenamed("id", "name")
    for attempt in count():
        names = saved(pages.select(page_key(F.col("name"), attempt).alias("id"), "name"), "page-keys")
        if names.groupBy("id").count().where("count > 1").isEmpty():
            return edges.select(*[page_key(F.col(end), attempt).alias(end) for end in ("src", "dst")]), names


def with_names(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``rows`` with page ids in place of the keys in ``id``."""
    pages = names.select(F.col("id").alias("_key"), "name")
    return rows.join(pages, F.col("id").eqNullSafe(F.col("_key"))).select(*[F.col("name").alias(c) if c == "id" else c for c in rows.columns])


def number_pages(edges: DataFrame) -> DataFrame:
    """``(id, page_no)``: every page of ``edges``, numbered from 0 without gaps in the binary order of the ids.

    The ids are sorted by ranges.  Each task numbers its own rows, and the sizes of
    the ranges before it, one row for each task, give its first number.
    """
    ordered = vertices(edges).repartitionByRange("id").sortWithinPartitions("id")
    # the upper bits hold the partition, the lower 33 the row's place in it
    place = F.monotonically_increasing_id()
    placed = saved(
        ordered.select("id", place.alias("place"))
        .select("id", F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND(2**33 - 1).alias("row")),
        "page-numbers",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("part").count()
    firsts = sizes.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return placed.join(F.broadcast(firsts), "part").select("id", (F.col("first") + F.col("row")).alias("page_no"))


def number_edges(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """``(src_no, dst_no, links)``, one row for each linked pair, by the numbers of ``pages``."""
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("links"))
    for end in ("src", "dst"):
        pairs = pairs.join(pages.select(F.col("id").alias(end), F.col("page_no").alias(f"{end}_no")), end)
    return pairs.select("src_no", "dst_no", "links")
