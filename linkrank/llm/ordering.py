"""Running totals over a whole table in a global order, without one big sort task.

The rows are dealt to tasks by ranges of the order.  Each task's total is
summed first, the totals (one row per task) are accumulated into offsets, and
every row adds its place within its own range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import saved


def running_totals(df: DataFrame, order: list[str | Column], totals: dict[str, str]) -> DataFrame:
    """``df`` with one column per entry of ``totals``: the sum before this row.

    ``totals`` maps each new column to the numeric column it accumulates.  Rows
    that tie in ``order`` take any order among themselves, so give enough order
    columns to tell apart what matters.  Only narrow tables should come here:
    the rows are shuffled twice.
    """
    placed = saved(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ordering"
    )
    sums = placed.groupBy("_range").agg(*[F.sum(c).alias(f"_sum_{n}") for n, c in totals.items()])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "_range", *[F.coalesce(F.sum(f"_sum_{n}").over(earlier), F.lit(0)).alias(f"_off_{n}") for n in totals]
    )
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.select("*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_in_{n}") for n, c in totals.items()])
    return inside.join(F.broadcast(offsets), "_range").select(
        *df.columns, *[(F.col(f"_off_{n}") + F.col(f"_in_{n}")).alias(n) for n in totals]
    )
