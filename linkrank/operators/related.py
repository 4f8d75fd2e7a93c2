"""Explains a ranking: what is closest to a page, and where its rank comes from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.ranking import PreparedGraph, RankOptions, rank_prepared
from linkrank.operators.topk import RANK_TIE, top_k_per_group
from linkrank.session import new_run_dir, saved

#: Seeds whose scores share a row, so that a page's key is sent once for all of them.
SIDE_BY_SIDE = 10


def related_pages(edges: DataFrame, seeds: DataFrame, k: int = 10, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """``(seed, position, id, score)``: the ``k`` pages that links connect most closely to each of ``seeds(id)``.

    All seeds are ranked in one loop.  Each starts with a score of 1 on itself;
    a round spreads scores along the links, repeats counted, damps them, and
    returns what is missing to the seed.  Scores are kept only for pages that
    they have reached, in rows that hold those of up to ``SIDE_BY_SIDE`` seeds.
    """
    graph = PreparedGraph(edges.select("src", "dst"), RankOptions(), new_run_dir(edges.sparkSession, "related"))
    number = F.row_number().over(Window.orderBy("seed")) - 1  # one narrow row for each seed
    starts = seeds.select(graph.key("id").alias("seed")).distinct().select("seed", number.alias("number"))
    starts = saved(starts.select("seed", F.floor(F.col("number") / SIDE_BY_SIDE).alias("block"), (F.col("number") % SIDE_BY_SIDE).alias("slot")), "related")
    slots = [f"score_{i}" for i in range(max(1, min(SIDE_BY_SIDE, starts.count())))]
    own_score = F.get(F.array(*slots), F.col("slot"))

    def on_seeds(score: Column) -> list[Column]:
        return ["block", F.col("seed").alias("id"), *[F.when(F.col("slot") == i, score).otherwise(0.0).alias(c) for i, c in enumerate(slots)]]

    scores = starts.select(*on_seeds(F.lit(1.0)))
    try:
        for _ in range(rounds):
            senders = graph.senders(graph.pages.join(scores, "id").withColumn("one", F.lit(1.0)), "one", "block", *slots)
            given = damping * F.col("sent") * F.col("weight")
            received = saved(
                graph.edges.join(senders, ["src", "salt"]).groupBy("block", F.col("dst").alias("id"))
                .agg(*[F.sum(F.col(c) * given).alias(c) for c in slots]),
                "related",
            )
            kept = received.groupBy("block").agg(*[F.sum(c).alias(c) for c in slots])
            missing = starts.join(kept, "block", "left").select(*on_seeds(1 - F.coalesce(own_score, F.lit(0.0))))
            scores = received.unionByName(missing)  # the seeds may have two rows, which add up
        reached = scores.join(F.broadcast(starts), "block").select("seed", "id", own_score.alias("score")).where("id != seed and score > 0")
        # Ids are long: only pages that can still be among the first get theirs back, all that are tied with the last included.
        last = top_k_per_group(reached, ["seed"], k, "score").groupBy("seed").agg(F.min("score").alias("last"))
        first = reached.join(F.broadcast(last), "seed").where(F.col("score") >= F.col("last") * (1 - RANK_TIE)).drop("last")
        pages = graph.named(starts.select("seed", F.col("seed").alias("id"))).withColumnRenamed("id", "page")
        near = saved(graph.named(first).join(F.broadcast(pages), "seed").select(F.col("page").alias("seed"), "id", "score"), "related")
    finally:
        graph.release()
    return top_k_per_group(near, ["seed"], k, "score", tie=RANK_TIE).select("seed", "position", "id", "score")


def leader_backers(edges: DataFrame, leaders: int = 10, k: int = 5, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """``(leader, position, backer, links, given, share)``: the ``k`` pages that give each leading page most of its rank.

    ``given`` is what the backer sent in the last round, over ``links`` edge rows;
    ``share`` is its part of the leader's final rank.
    """
    run_dir = new_run_dir(edges.sparkSession, "backers")
    edges = saved(edges.select("src", "dst"), "backers")
    graph = PreparedGraph(edges, RankOptions(), run_dir)
    try:
        # the first run's last state is kept, and the second continues from it
        before = rank_prepared(graph, RankOptions(iterations=rounds - 1, damping=damping), run_dir).ranks
        final = rank_prepared(graph, RankOptions(iterations=rounds, damping=damping), run_dir, resume=True).ranks
    finally:
        graph.release()
    board = saved(top_k_per_group(final, [], leaders, tie=RANK_TIE).select(F.col("id").alias("leader"), "rank"), "backers")
    links = (
        edges.join(F.broadcast(board), edges["dst"] == board["leader"])  # at most `leaders` rows
        .groupBy("leader", "rank", F.col("src").alias("backer")).agg(F.count("*").alias("links"))
    )
    backers = links.select(F.col("backer").alias("id")).distinct()
    sent = (
        edges.join(backers, edges["src"] == backers["id"], "left_semi").groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out"))
        .join(before, "id").select(F.col("id").alias("backer"), (damping * F.col("rank") / F.col("out")).alias("each"))
    )
    given = saved(
        links.join(sent, "backer").withColumn("given", F.col("links") * F.col("each"))
        .select("leader", "backer", "links", "given", (F.col("given") / F.col("rank")).alias("share")),
        "backers",
    )
    return top_k_per_group(given, ["leader"], k, "given", "backer", tie=RANK_TIE).select(
        "leader", "position", "backer", "links", "given", "share"
    )
