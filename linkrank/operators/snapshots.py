"""Working with stored rank vectors (the rank history).

The history holds ``(snapshot, page, rank, computed_at)`` rows written by
ranking runs.  Rows can repeat, ranks can be lost (null) and pages can be
missing from a run.  A page counts once per run, with its largest rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.topk import top_k, top_k_per_group

RANK_FLOOR = 0.15


def snapshot_ranks(history: DataFrame, snapshot: str | None = None,
                   keep_null: bool = False) -> DataFrame:
    """``(snapshot, id, rank)``: one row per page and run, its largest rank.

    Null ranks are ignored by ``max``; a page whose ranks are all null keeps
    a null rank when ``keep_null`` and is dropped otherwise.
    """
    rows = history
    if snapshot is not None:
        rows = rows.where(F.col("snapshot") == snapshot)
    best = rows.groupBy("snapshot", F.col("page").alias("id")).agg(F.max("rank").alias("rank"))
    if not keep_null:
        best = best.where(F.col("rank").isNotNull())
    return best


def stored_top_k(history: DataFrame, snapshot: str, k: int = 10) -> DataFrame:
    """The k best pages of one run: ``(id, rank)``."""
    return top_k(snapshot_ranks(history, snapshot).select("id", "rank"), k)


def snapshot_leaderboards(history: DataFrame, k: int = 10) -> DataFrame:
    """``(snapshot, position, id, rank)``: the k best pages of every run."""
    return top_k_per_group(snapshot_ranks(history), ["snapshot"], k).select(
        "snapshot", "position", "id", "rank"
    )


def compare_rankings(a: DataFrame, b: DataFrame, tol: float = 1e-6) -> DataFrame:
    """Page-by-page agreement of two rank tables ``(id, rank)``.

    ``(id, rank_a, rank_b, abs_diff, agrees)``; a page missing or null on
    one side disagrees.
    """
    ra = a.select("id", F.col("rank").alias("rank_a"))
    rb = b.select("id", F.col("rank").alias("rank_b"))
    diff = F.abs(F.col("rank_a") - F.col("rank_b"))
    return ra.join(rb, "id", "full").select(
        "id",
        "rank_a",
        "rank_b",
        diff.alias("abs_diff"),
        F.coalesce(diff <= F.lit(tol), F.lit(False)).alias("agrees"),
    )


def rank_movers(old: DataFrame, new: DataFrame, k: int = 10) -> DataFrame:
    """The k pages whose rank changed most between two rank tables.

    ``(position, id, rank_old, rank_new, change)``, ordered by ``|change|``
    descending, then id.  Only pages ranked in both tables take part.
    """
    both = old.select("id", F.col("rank").alias("rank_old")).join(
        new.select("id", F.col("rank").alias("rank_new")), "id"
    )
    moves = both.select(
        "id", "rank_old", "rank_new", (F.col("rank_new") - F.col("rank_old")).alias("change")
    ).withColumn("_size", F.abs("change"))
    return top_k_per_group(moves, [], k, "_size", "id").select(
        "position", "id", "rank_old", "rank_new", "change"
    )


def top_k_overlap(old_board: DataFrame, new_board: DataFrame) -> DataFrame:
    """How two leaderboards ``(position, id)`` agree: one row per page in either."""
    o = old_board.select("id", F.col("position").cast("int").alias("position_old"))
    n = new_board.select("id", F.col("position").cast("int").alias("position_new"))
    return o.join(n, "id", "full").select(
        "id",
        "position_old",
        "position_new",
        (F.col("position_old").isNotNull() & F.col("position_new").isNotNull()).alias("in_both"),
    )


def validate_rank_snapshot(history: DataFrame) -> DataFrame:
    """Health of every run in the history, one row per snapshot.

    ``rows, pages, repeated_rows, null_ranks, total_rank, min_rank,
    below_floor, computed_at``.  Two aggregation levels: whole rows, then
    pages, then runs; each level is partially aggregated before its shuffle.
    """
    whole = history.groupBy("snapshot", "page", "rank", "computed_at").agg(
        F.count("*").alias("copies")
    )
    per_page = whole.groupBy("snapshot", "page").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.when(F.col("rank").isNull(), F.col("copies")).otherwise(F.lit(0))).alias("nulls"),
        F.max("rank").alias("best"),
        F.min("rank").alias("least"),
        F.max("computed_at").alias("computed_at"),
    )
    return per_page.groupBy("snapshot").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("pages"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.sum("nulls").cast("bigint").alias("null_ranks"),
        F.coalesce(F.sum("best"), F.lit(0.0)).alias("total_rank"),
        F.min("least").alias("min_rank"),
        F.count_if(F.col("best") < F.lit(RANK_FLOOR)).cast("bigint").alias("below_floor"),
        F.max("computed_at").alias("computed_at"),
    )
