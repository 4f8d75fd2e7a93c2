"""Incremental, restartable loading of dump lines into an edge table.

Layout under the target folder:

* ``loads/load=<id>/kind=<kind>/file=<name>/``  the lines of one load: ``edge``,
  ``quarantine`` (lines without an edge, with the reason) and ``rejected`` (rows
  that lack a required field)
* ``files/``  a published table that tells for each file which load holds it

A run loads only files that are new or changed (a re-delivery changes a file's
row count and latest load time), each as a whole.  Publishing the new ``files``
table then switches all of them in one step.  What an interrupted run wrote is
named by no file and is never read, so no line is lost or seen twice.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.lines import classify_lines, dedupe_redelivered_lines
from linkrank.operators.validate import admitted_lines
from linkrank.session import saved
from linkrank.sources.sinks import publish_table, read_published

REQUIRED = ("line_id", "file_name", "line_no", "value", "loaded_at")
EDGE, QUARANTINE, REJECTED = "edge", "quarantine", "rejected"
LOADED = (
    "file_name STRING, line_no BIGINT, src STRING, dst STRING, value STRING, reason STRING, loaded_at TIMESTAMP, "
    "load STRING, kind STRING, file STRING"
)


def _of_files(rows: DataFrame, files: DataFrame, how: str, *also: str) -> DataFrame:
    """``rows`` joined to ``files`` by file name, where null is a name too, and further columns."""
    return rows.join(files, reduce(lambda a, b: a & b, [rows[c].eqNullSafe(files[c]) for c in ("file_name", *also)]), how)


def ingest_link_files(lines: DataFrame, target_dir: str, manifest: DataFrame | None = None) -> DataFrame:
    """Load new or changed files of ``lines``; return the whole edge table.

    With a ``manifest``, files that fail the delivery check are not loaded.
    """
    spark = lines.sparkSession
    if manifest is not None:
        lines = admitted_lines(lines, manifest)
    files_dir = os.path.join(target_dir, "files")
    found = lines.groupBy("file_name").agg(F.count("*").alias("rows"), F.max("loaded_at").alias("last_loaded_at"))
    known = read_published(spark, files_dir)
    todo = saved(found if known is None else _of_files(found, known, "left_anti", "rows", "last_loaded_at"), "ingest")
    if not todo.isEmpty():
        batch = _of_files(lines, todo, "left_semi")
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED])
        sorted_out = classify_lines(dedupe_redelivered_lines(batch.where(complete))).select(
            "file_name", "line_no", "src", "dst", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason", "loaded_at",
            F.when(F.col("reason").isNull(), EDGE).otherwise(QUARANTINE).alias("kind"),
        )
        rejected = batch.where(~complete).select(
            "file_name", "line_no", "value", F.lit("schema").alias("reason"), "loaded_at", F.lit(REJECTED).alias("kind")
        )
        load = uuid.uuid4().hex
        (
            sorted_out.unionByName(rejected, allowMissingColumns=True).withColumn("file", F.col("file_name"))
            .repartitionByRange("file_name", "line_no")  # few files for each partition, however large a dump file is
            .write.partitionBy("kind", "file").parquet(os.path.join(target_dir, "loads", f"load={load}"))
        )
        new = todo.withColumn("load", F.lit(load))
        publish_table(new if known is None else _of_files(known, todo, "left_anti").unionByName(new), files_dir)
    return read_edge_table(spark, target_dir)


def _loaded(spark: SparkSession, target_dir: str, kind: str) -> DataFrame:
    files = read_published(spark, os.path.join(target_dir, "files"))
    if files is None:
        return spark.createDataFrame([], LOADED)
    rows = spark.read.schema(LOADED).parquet(os.path.join(target_dir, "loads")).where(F.col("kind") == kind)
    return _of_files(rows, files, "left_semi", "load")


def read_edge_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """The loaded edges, ``(file_name, line_no, src, dst, loaded_at)``."""
    return _loaded(spark, target_dir, EDGE).select("file_name", "line_no", "src", "dst", "loaded_at")


def read_quarantine(spark: SparkSession, target_dir: str, kind: str = QUARANTINE) -> DataFrame:
    """Lines set aside by the load, ``(file_name, line_no, value, reason)``; also the ``rejected`` ones."""
    return _loaded(spark, target_dir, kind).select("file_name", "line_no", "value", "reason")
