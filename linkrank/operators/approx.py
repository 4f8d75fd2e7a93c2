"""Cheap estimates for sizing and monitoring runs, each from one aggregate.

* distinct page counts use HyperLogLog++, a fixed-size sketch per task;
* heavy targets use Spark's sketch of frequent items;
* rank percentiles come from counts in logarithmic buckets, which bound the
  error of the value itself, also far out in a heavy tail.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation asked of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def approx_vertex_count(edges: DataFrame) -> DataFrame:
    """One row ``(n_estimate, edges)``: estimated pages, exact edge rows."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.agg(
        F.approx_count_distinct("id", DISTINCT_RSD).cast("bigint").alias("n_estimate"),
        (F.count("*") / 2).cast("bigint").alias("edges"),
    )


def approx_distinct_pages_by_group(edges: DataFrame, group: str) -> DataFrame:
    """Per group: exact edge rows and estimated distinct sources and targets."""
    return edges.groupBy(group).agg(
        F.count("*").cast("bigint").alias("edges"),
        F.approx_count_distinct("src", DISTINCT_RSD).cast("bigint").alias("sources_estimate"),
        F.approx_count_distinct("dst", DISTINCT_RSD).cast("bigint").alias("targets_estimate"),
    )


def approx_percentiles(ranks: DataFrame, group: str, error: float = 0.005) -> DataFrame:
    """Per group: ``p50, p90, p99, p999`` of the positive ``rank``, each within ``error`` of the exact value."""
    bucket = F.floor(F.log("rank") / math.log1p(error))
    counts = ranks.where("rank > 0").groupBy(group, bucket.alias("bucket")).agg(F.count("*").alias("rows"), F.max("rank").alias("most"))
    # a few thousand buckets for each group, however many ranks there are
    whole = Window.partitionBy(group)
    so_far = F.sum("rows").over(whole.orderBy("bucket"))
    placed = counts.select(group, "most", so_far.alias("so_far"), F.sum("rows").over(whole).alias("n"))
    return placed.groupBy(group).agg(
        *[F.min(F.when(F.col("so_far") >= F.lit(p) * F.col("n"), F.col("most"))).alias(name) for name, p in PERCENTILES.items()]
    )


def approx_heavy_targets(edges: DataFrame, report_share: float = 0.0075, tracked: int = 50_000) -> DataFrame:
    """Pages receiving at least about ``report_share`` of all edge rows: ``(id, share_estimate)``.

    At most ``tracked`` pages are counted at a time.  With the defaults an
    estimate is within 0.0001 of the true share, so every page above 1% is
    reported and none below 0.5% is.
    """
    most = math.ceil(1 / report_share)
    found = edges.agg(F.expr(f"approx_top_k(dst, {most}, {tracked})").alias("top"), F.count("*").alias("rows"))
    shares = found.select("rows", F.inline("top")).select(F.col("item").alias("id"), (F.col("count") / F.col("rows")).alias("share_estimate"))
    return shares.where(F.col("share_estimate") >= report_share)
