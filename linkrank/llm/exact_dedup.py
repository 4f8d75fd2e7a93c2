"""Exact duplicates by a tree merge of sorted digest runs.

Every task first turns its documents into a run: one entry per text digest, in
the order of the digests, with the identifier that stays, the number of copies
and two checks.  A run is stored in blocks, each an array for one small range of
digests.  Runs are then exchanged in rounds.  In a round, the holders of ``fan_in``
runs swap blocks, so that each afterwards holds one merged run for its share of
the ranges.  After ``log(tasks) / log(fan_in)`` rounds a range lies in one place.
Copies collapse before runs move, so a text that fills a third of the corpus
costs one entry per task, never a large group.

A digest alone doesn't prove equality: at every level each entry also carries the
range of text lengths and of an independent 64-bit hash; if either range is
wider than one value, two texts share a digest and the job stops.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, n_bytes, check)`` of each text with A-Z lower-cased; null is empty."""
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    return docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        F.xxhash64("text").alias("check"),
    )


def _merged(runs: Column, most_equal: int, pick: Callable[[Column], Column]) -> Column:
    """One sorted run of the sorted ``runs``, each of which holds a digest at most once.

    Sorting an array that consists of sorted stretches merges them in linear
    time.  Equal digests are then neighbours, ``most_equal`` at most.
    """

    def united(run: Column, entry: Column, i: Column) -> Column:
        same = F.filter(F.slice(run, i + 1, F.lit(most_equal)), lambda e: e["digest"] == entry["digest"])

        def column(name: str) -> Column:
            return F.transform(same, lambda e: e[name])

        return F.struct(
            entry["digest"].alias("digest"), pick(column("keep_id")).alias("keep_id"),
            F.aggregate(column("copies"), F.lit(0).cast("long"), lambda a, b: a + b).alias("copies"),
            F.array_min(column("least")).alias("least"), F.array_max(column("most")).alias("most"),
            F.array_min(column("low")).alias("low"), F.array_max(column("high")).alias("high"),
        )

    def collapsed(run: Column) -> Column:
        def differs(i: Column, j: Column) -> Column:
            return ~F.get(run, i)["digest"].eqNullSafe(F.get(run, j)["digest"])

        firsts = F.transform(run, lambda e, i: F.when(differs(i, i - 1), F.when(differs(i, i + 1), e).otherwise(united(run, e, i))))
        return F.filter(firsts, lambda e: e.isNotNull())

    # a one-element array gives the merged run a name, so that it is computed once
    return F.transform(F.array(F.array_sort(F.flatten(runs))), collapsed)[0]


def merge_runs(rows: DataFrame, keep: str = "max", fan_in: int = 8, tasks: int | None = None, block: int = 2000) -> DataFrame:
    """``(digest, keep_id, copies)``, one row per distinct digest of ``digests``' rows.

    ``keep`` is ``"min"`` or ``"max"``: which identifier stays.  A finished block
    holds about ``block`` entries, whatever the number of rows.
    """
    across, within = {"min": (F.min, F.array_min), "max": (F.max, F.array_max)}[keep]
    tasks = tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = max(1, math.ceil(math.log(max(2, tasks), fan_in)))
    holders = fan_in**rounds
    blocks = holders * math.ceil(rows.count() / (block * holders) or 1)
    # digests are uniform: their first 48 bits, scaled, number equal ranges
    prefix = F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("double")
    held = rows.select(
        F.pmod(F.spark_partition_id(), F.lit(holders)).cast("long").alias("holder"),
        F.floor(prefix / 2**48 * blocks).alias("block"), "digest", "doc_id", "n_bytes", "check",
    )
    entries = held.repartition(tasks, "holder", "block").groupBy("holder", "block", "digest").agg(
        across("doc_id").alias("keep_id"), F.count("*").alias("copies"),
        F.min("n_bytes").alias("least"), F.max("n_bytes").alias("most"), F.min("check").alias("low"), F.max("check").alias("high"),
    )
    entry = F.struct("digest", "keep_id", "copies", "least", "most", "low", "high")
    runs = entries.groupBy("holder", "block").agg(F.array_sort(F.collect_list(entry)).alias("run"))
    owner = F.pmod("block", F.lit(holders))
    for done in range(1, rounds + 1):
        # the first `done` digits of the holder's number now come from the block, the rest from where the run was
        step = fan_in ** (rounds - done)
        runs = (
            runs.select((owner - owner % step + F.col("holder") % step).alias("holder"), "block", "run")
            .repartition(tasks, "holder", "block").groupBy("holder", "block")
            .agg(F.collect_list("run").alias("runs"))
            .select("holder", "block", _merged(F.col("runs"), fan_in, within).alias("run"))
        )
    found = runs.select(F.inline("run"))
    same = (F.col("least") == F.col("most")) & (F.col("low") == F.col("high"))
    checked = F.when(same, F.col("copies")).otherwise(F.raise_error(F.lit("two different texts share one digest")).cast("long"))
    return found.select("digest", "keep_id", checked.alias("copies"))


def exact_duplicates(docs: DataFrame, keep: str = "max") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; a null text equals an
    empty one.  Of each group the largest (or smallest) ``doc_id`` stays.  Rows
    that repeat both text and ``doc_id`` count in ``group_size`` and are kept or
    dropped together.  A null ``doc_id`` is never kept unless its whole group has
    none.  Extra columns are ignored; an empty table gives no rows.
    """
    rows = saved(digests(docs), "exact-dedup")
    groups = merge_runs(rows, keep)
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest",
    )


def without(docs: DataFrame, judged: DataFrame, kept: str) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` has no row in ``judged``, or one where ``kept`` holds.

    Only the ids to drop are joined: they are the smaller part.
    """
    dropped = judged.groupBy(F.col("doc_id").alias("_dropped_id")).agg(F.max(F.expr(kept)).alias("_kept")).where("not _kept")
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["_dropped_id"]), "left_anti")


def drop_exact_duplicates(docs: DataFrame, keep: str = "max") -> DataFrame:
    """The rows and columns of ``docs`` without those whose text has a preferred copy.

    Rows that share a ``doc_id`` stay or go together; they stay if one of them does.
    """
    return without(docs, exact_duplicates(docs, keep), "kept")
