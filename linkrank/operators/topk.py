"""Leaderboards: the k highest-ranked rows, numbered from 1.

Order is by score descending, then id ascending in binary order.  Scores that
were summed in another order differ in their last digits, so a board of computed
ranks names a tolerance within which scores count as tied.

Without groups every task keeps its own k best rows and one task merges them.
With groups (one board per snapshot or language), Spark limits each group per
task before the shuffle, so a group with most rows still sends at most k a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Relative difference within which computed ranks count as tied.
RANK_TIE = 1e-9


def top_k(df: DataFrame, k: int = 10, score: str = "rank", key: str = "id") -> DataFrame:
    """The k rows with the highest ``score``, ties broken by ascending ``key``."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)


def _first_rows(df: DataFrame, groups: list[str], order: list, k: int) -> DataFrame:
    """The first k rows of each group, or of all."""
    if not groups:
        return df.orderBy(*order).limit(k)
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")


def top_k_per_group(df: DataFrame, group_cols: list[str] | tuple[str, ...], k: int = 10,
                    score: str = "rank", key: str = "id", tie: float = 0.0) -> DataFrame:
    """The k best rows of each group, with ``position`` (INT) from 1.

    Scores within ``tie`` of each other, relative, are ordered by ``key``.  With
    a tolerance ``df`` is read twice: for the k-th score of each group, and for
    the rows above it and the first by ``key`` of those tied with it.
    """
    g = list(group_cols)
    value = F.col(score)
    best = _first_rows(df, g, [value.desc(), F.col(key).asc()], k)
    if tie:
        last = best.groupBy(*g).agg(F.min(score).alias("_last"))
        near = df.join(F.broadcast(last), g) if g else df.withColumn("_last", last.scalar())  # a row for each group
        margin = F.abs("_last") * tie
        near = near.where(value >= F.col("_last") - margin).withColumn("_above", value > F.col("_last") + margin)
        best = _first_rows(near, g, [F.col("_above").desc(), F.col(key).asc()], k).drop("_last", "_above")
    # at most k rows of each group are left to number
    falling = Window.partitionBy(*g).orderBy(value.desc(), F.col(key).asc())
    before = F.lag(score).over(falling)
    drops = F.coalesce((before - value > F.abs(before) * tie).cast("int"), F.lit(0))
    level = F.sum("_drops").over(falling.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = best.withColumn("_drops", drops).withColumn("_level", level)
    position = F.row_number().over(Window.partitionBy(*g).orderBy("_level", key))
    return numbered.withColumn("position", position.cast("int")).drop("_drops", "_level")


def leaderboard(ranks: DataFrame, k: int = 10, score: str = "rank", key: str = "id") -> DataFrame:
    """``(position, key, score)`` for the top k rows."""
    return top_k_per_group(ranks, [], k, score, key).select("position", key, score)
