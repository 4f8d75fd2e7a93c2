"""Contiguous shards of near-equal byte size, from global prefix sums.

Documents keep their id order.  Each task's bytes are summed, the totals are
accumulated into every row's global byte position, and the positions are cut
at equal targets.  A shard's size differs from the target by less than one
document at each end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.ordering import running_totals

#: Bytes that a record takes in a shard file besides its text.
RECORD_OVERHEAD = 8


def balanced_shards(docs: DataFrame, shards: int, overhead: int = RECORD_OVERHEAD) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus ``overhead``; a null text has no
    bytes.  A row belongs to the shard in which the middle of its bytes falls;
    ``slot`` counts from 0 within the shard.  A null ``doc_id`` sorts first,
    rows that repeat an id lie side by side, and extra columns are ignored.
    An empty table gives no rows; more shards than rows leave some empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit(1).cast("long").alias("one"),
    )
    placed = running_totals(sizes, ["doc_id", "size", "text_crc32"], {"start": "size", "row": "one"})
    total = placed.agg(F.sum("size")).first()[0] or 1
    cut = placed.withColumn("shard", F.expr(f"(2 * start + size) * {shards} div (2 * {total})").cast("int"))
    first = cut.groupBy("shard").agg(F.min("row").alias("first_row"))
    return cut.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write the rows of ``docs`` under ``path``, one folder for each shard, in slot order.

    ``assigned`` comes from ``balanced_shards`` over the same rows, whose
    ``doc_id`` must be unique and not null.
    """
    (docs.drop("shard", "slot").join(assigned.select("doc_id", "shard", "slot"), "doc_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
