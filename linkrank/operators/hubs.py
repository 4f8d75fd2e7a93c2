"""Hubs and authorities: pages that are good lists, and pages that good lists point to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators.numbering import with_keys, with_names
from linkrank.operators.ranking import PreparedGraph, RankOptions
from linkrank.session import new_run_dir, saved


def _passed_on(graph: PreparedGraph, scores: DataFrame, pages: int) -> DataFrame:
    """``(id, score)``: what each page gets along the edges of ``graph``, scaled to sum to ``pages``."""
    total = Observation()
    givers = graph.pages.join(scores, "id").withColumn("score", F.col("score") * F.col("out"))  # all of it goes along every edge row
    sums = graph.edges.join(graph.senders(givers, "score"), ["src", "salt"]).groupBy(F.col("dst").alias("id"))
    got = saved(sums.agg(F.sum(F.col("weight") * F.col("sent")).alias("score")).observe(total, F.sum("score").alias("total")), "hubs")
    return got.select("id", (F.col("score") * (pages / (total.get.get("total") or 1.0))).alias("score"))


def hubs_and_authorities(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """``(id, authority, hub)`` of every page after ``rounds`` rounds; repeated links count each time.

    The links are cached twice, by source and by target, and never move again.
    Scores are scaled in every half round: only that keeps them within range,
    and it changes no proportion.
    """
    run_dir = new_run_dir(edges.sparkSession, "hubs")
    links, names = with_keys(saved(edges.select("src", "dst"), "hubs"))
    ahead = PreparedGraph(links, RankOptions(), run_dir)
    back = PreparedGraph(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), RankOptions(), run_dir)
    try:
        count = ahead.pages.count()
        authority = hub = ahead.pages.select("id", F.lit(1.0).alias("score"))
        for _ in range(rounds):
            authority = _passed_on(ahead, hub, count)
            hub = _passed_on(back, authority, count)
        pages = ahead.pages.select("id")
        for name, scores in (("authority", authority), ("hub", hub)):
            pages = pages.join(scores.withColumnRenamed("score", name), "id", "left")
        scored = pages.select("id", F.coalesce("authority", F.lit(0.0)).alias("authority"), F.coalesce("hub", F.lit(0.0)).alias("hub"))
        return saved(with_names(ahead.named(scored), names), "hubs")
    finally:
        ahead.release()
        back.release()
