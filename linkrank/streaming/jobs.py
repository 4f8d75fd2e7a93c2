"""Streaming jobs over dump lines as they are loaded.

All jobs share one micro-batch step: keep the earliest copy of each line
key ``(file_name, line_no)`` in the batch, drop keys already seen in earlier
batches within the seven-day re-delivery horizon, and classify the rest
with the default cleaning.  Outputs are written per batch id (see
:mod:`linkrank.streaming.lines`), so a restart from the checkpoint replays
at most one batch and replaces its output: exactly once.

Running totals (in-link counts, re-ranked vectors) are published as table
versions numbered by the batch that produced them; a replayed batch whose
result is already published is skipped.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators.lines import LINE_KEY, classify_lines, extract_edges, latest_copy
from linkrank.operators.ranking import RankOptions, rank_pages
from linkrank.session import output_root
from linkrank.sources import tables
from linkrank.sources.sinks import latest_version, publish_table, read_published
from linkrank.streaming.lines import (
    exact_file_glob,
    read_batches,
    read_line_stream,
    run_until_caught_up,
    write_batch,
)

REDELIVERY_HORIZON = "7 days"
KEYS_SCHEMA = "file_name STRING, line_no BIGINT, loaded_at TIMESTAMP"
EDGES_SCHEMA = "file_name STRING, line_no BIGINT, src STRING, dst STRING, loaded_at TIMESTAMP"
QUARANTINE_SCHEMA = "file_name STRING, line_no BIGINT, value STRING, reason STRING"


class LineStreamJob:
    """Folders and the shared batch step of one streaming job."""

    def __init__(self, spark: SparkSession, target_dir: str):
        self.spark = spark
        self.target = target_dir
        self.keys_dir = os.path.join(target_dir, "keys")
        self.edges_dir = os.path.join(target_dir, "edges")
        self.quarantine_dir = os.path.join(target_dir, "quarantine")
        self.checkpoint = os.path.join(target_dir, "_checkpoint")

    def new_first_copies(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Earliest copy of each key in the batch whose key was not seen before."""
        firsts = latest_copy(
            batch.select(*LINE_KEY, "loaded_at", "line_id", "value"),
            LINE_KEY, ["loaded_at", "line_id"], earliest=True,
        )
        seen = read_batches(self.spark, self.keys_dir, KEYS_SCHEMA, before=batch_id)
        if seen is not None:
            horizon = batch.agg(F.min("loaded_at")).first()[0]
            if horizon is not None:
                seen = seen.where(
                    F.col("loaded_at") >= F.lit(horizon) - F.expr(f"INTERVAL {REDELIVERY_HORIZON}")
                )
            firsts = firsts.join(seen.select(*LINE_KEY), LINE_KEY, "left_anti")
        return firsts

    def ingest_batch(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's new keys, edges and quarantined lines; return its edges."""
        firsts = classify_lines(self.new_first_copies(batch, batch_id)).cache()
        try:
            write_batch(firsts.select(*LINE_KEY, "loaded_at"), self.keys_dir, batch_id)
            write_batch(
                firsts.where(F.col("reason").isNull()).select(*LINE_KEY, "src", "dst", "loaded_at"),
                self.edges_dir, batch_id,
            )
            write_batch(
                firsts.where(F.col("reason").isNotNull()).select(*LINE_KEY, "value", "reason"),
                self.quarantine_dir, batch_id,
            )
        finally:
            firsts.unpersist()
        return read_batches(self.spark, self.edges_dir, EDGES_SCHEMA).where(
            F.col("batch_id") == batch_id
        )

    def edges(self) -> DataFrame:
        df = read_batches(self.spark, self.edges_dir, EDGES_SCHEMA)
        if df is None:
            return self.spark.createDataFrame([], EDGES_SCHEMA)
        return df.select("file_name", "line_no", "src", "dst", "loaded_at")

    def keys(self) -> DataFrame | None:
        return read_batches(self.spark, self.keys_dir, KEYS_SCHEMA)


def _published_batch(spark: SparkSession, table_dir: str) -> int | None:
    latest = latest_version(spark, table_dir)
    return None if latest is None else latest[0]


def _job(spark: SparkSession, name: str, target_dir: str | None) -> LineStreamJob:
    return LineStreamJob(spark, target_dir or os.path.join(output_root(spark), name, uuid.uuid4().hex))


def ingest_line_stream(stream: DataFrame, target_dir: str) -> DataFrame:
    """Turn a stream of dump lines into an edge table plus a quarantine."""
    job = LineStreamJob(stream.sparkSession, target_dir)
    run_until_caught_up(stream, lambda df, bid: job.ingest_batch(df, bid), job.checkpoint)
    return job.edges()


def in_link_counts_stream(stream: DataFrame, target_dir: str) -> DataFrame:
    """Running ``(id, in_links)`` per target page, updated after each batch."""
    spark = stream.sparkSession
    job = LineStreamJob(spark, target_dir)
    counts_dir = os.path.join(target_dir, "in_links")

    def handle(batch: DataFrame, batch_id: int) -> None:
        edges = job.ingest_batch(batch, batch_id)
        done = _published_batch(spark, counts_dir)
        if done is not None and done >= batch_id:
            return
        fresh = edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n_new"))
        current = read_published(spark, counts_dir)
        if current is None:
            total = fresh.select("id", F.col("n_new").alias("in_links"))
        else:
            total = current.join(fresh, "id", "full").select(
                "id", (F.coalesce("in_links", F.lit(0)) + F.coalesce("n_new", F.lit(0))).alias("in_links")
            )
        publish_table(total, counts_dir, batch_id)

    run_until_caught_up(stream, handle, job.checkpoint)
    result = read_published(spark, counts_dir)
    return result if result is not None else spark.createDataFrame([], "id STRING, in_links BIGINT")


def file_completion(deliveries: DataFrame, manifest: DataFrame) -> DataFrame:
    """``(file_name, expected_lines, completed_at)`` for every manifest file.

    ``deliveries`` has a ``loaded_at`` for each copy of a line; the earliest
    counts, however late another one comes.  A file completes at the first time
    by which as many distinct lines have arrived as were announced.
    """
    firsts = deliveries.groupBy(*LINE_KEY).agg(F.min("loaded_at").alias("loaded_at"))
    # lines that came at one time are one row, so a bulk load is no work here
    arrived = firsts.groupBy("file_name", "loaded_at").agg(F.count("*").alias("lines"))
    so_far = F.sum("lines").over(Window.partitionBy("file_name").orderBy("loaded_at"))
    announced = manifest.select("file_name", "expected_lines")
    done = (
        arrived.withColumn("so_far", so_far).join(announced, "file_name").where("so_far >= expected_lines")
        .groupBy("file_name").agg(F.min("loaded_at").alias("completed_at"))
    )
    return announced.join(done, "file_name", "left").select("file_name", "expected_lines", "completed_at")


def file_completion_stream(stream: DataFrame, manifest: DataFrame, target_dir: str) -> DataFrame:
    """Emit one completion record per manifest file as soon as it is complete."""
    spark = stream.sparkSession
    job = LineStreamJob(spark, target_dir)
    done_dir = os.path.join(target_dir, "completed")
    done_schema = "file_name STRING, expected_lines BIGINT, completed_at TIMESTAMP"

    def handle(batch: DataFrame, batch_id: int) -> None:
        job.ingest_batch(batch, batch_id)
        earlier = read_batches(spark, done_dir, done_schema, before=batch_id)
        pending = manifest.where(F.col("expected_lines").isNotNull())
        if earlier is not None:
            pending = pending.join(earlier.select("file_name"), "file_name", "left_anti")
        arrived = job.keys().join(pending.select("file_name"), "file_name", "left_semi")
        fresh = file_completion(arrived, pending).where(F.col("completed_at").isNotNull())
        write_batch(fresh, done_dir, batch_id)

    run_until_caught_up(stream, handle, job.checkpoint)
    done = read_batches(spark, done_dir, done_schema)
    announced = manifest.select("file_name", "expected_lines")
    if done is None:
        return announced.withColumn("completed_at", F.lit(None).cast("timestamp"))
    return announced.join(done.select("file_name", "completed_at"), "file_name", "left")


def load_volume_stream(stream: DataFrame, target_dir: str) -> DataFrame:
    """``(window_start, lines, files, redelivered)`` per hour of loading."""
    spark = stream.sparkSession
    job = LineStreamJob(spark, target_dir)
    partial_dir = os.path.join(target_dir, "hourly")
    partial_schema = "window_start TIMESTAMP, file_name STRING, lines BIGINT, redelivered BIGINT"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*LINE_KEY, "loaded_at", "line_id").cache()
        try:
            seen = read_batches(spark, job.keys_dir, KEYS_SCHEMA, before=batch_id)
            first_here = latest_copy(rows, LINE_KEY, ["loaded_at", "line_id"], earliest=True)
            if seen is not None:
                first_here = first_here.join(seen.select(*LINE_KEY), LINE_KEY, "left_anti")
            flagged = rows.join(
                first_here.select("line_id", F.lit(True).alias("_first")), "line_id", "left"
            )
            partial = flagged.groupBy(
                F.window("loaded_at", "1 hour").start.alias("window_start"), "file_name"
            ).agg(
                F.count("*").alias("lines"),
                F.count_if(F.col("_first").isNull()).alias("redelivered"),
            )
            write_batch(partial, partial_dir, batch_id)
            write_batch(first_here.select(*LINE_KEY, "loaded_at"), job.keys_dir, batch_id)
        finally:
            rows.unpersist()

    run_until_caught_up(stream, handle, job.checkpoint)
    parts = read_batches(spark, partial_dir, partial_schema)
    if parts is None:
        return spark.createDataFrame([], "window_start TIMESTAMP, lines BIGINT, files BIGINT, redelivered BIGINT")
    return parts.groupBy("window_start").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count_distinct("file_name").cast("bigint").alias("files"),
        F.sum("redelivered").cast("bigint").alias("redelivered"),
    )


def redelivery_report(lines: DataFrame) -> DataFrame:
    """Line keys delivered more than once, with copies, first/last load, same value."""
    return (
        lines.groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            (F.min("value") == F.max("value")).alias("same_value"),
        )
        .where(F.col("copies") >= 2)
    )


def rerank_stream(stream: DataFrame, target_dir: str, **options) -> DataFrame:
    """Keep the full rank vector of all lines received so far, re-ranked per batch.

    Each batch's parsed lines are stored; after the batch, the latest copy
    of every received line gives the edges, which are ranked from scratch
    (ten conserving rounds by default) and published atomically.
    """
    spark = stream.sparkSession
    job = LineStreamJob(spark, target_dir)
    received_dir = os.path.join(target_dir, "received")
    ranks_dir = os.path.join(target_dir, "ranks")
    received_schema = "file_name STRING, line_no BIGINT, loaded_at TIMESTAMP, line_id BIGINT, value STRING"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("file_name", "line_no", "loaded_at", "line_id", "value"),
                    received_dir, batch_id)
        done = _published_batch(spark, ranks_dir)
        if done is not None and done >= batch_id:
            return
        received = read_batches(spark, received_dir, received_schema).drop("batch_id")
        edges = extract_edges(received)
        ranks = rank_pages(edges.select("src", "dst"), RankOptions(**options)).ranks
        publish_table(ranks, ranks_dir, batch_id)

    run_until_caught_up(stream, handle, job.checkpoint)
    result = read_published(spark, ranks_dir)
    return result if result is not None else spark.createDataFrame([], "id STRING, rank DOUBLE")


# Named queries over a folder of tables.

def _lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_stream(spark, exact_file_glob(tables.table_path(folder, "link_lines")))


def stream_ingest_lines(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, "stream_ingest_lines", None)
    return ingest_line_stream(_lines_stream(spark, folder), job.target)


def stream_in_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, "stream_in_link_counts", None)
    return in_link_counts_stream(_lines_stream(spark, folder), job.target)


def stream_file_completion(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, "stream_file_completion", None)
    manifest = tables.read_dump_manifest(spark, folder)
    return file_completion_stream(_lines_stream(spark, folder), manifest, job.target)


def stream_load_volume_hourly(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, "stream_load_volume_hourly", None)
    return load_volume_stream(_lines_stream(spark, folder), job.target)


def stream_redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return redelivery_report(tables.read_link_lines(spark, folder))


def stream_rerank_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, "stream_rerank_on_arrival", None)
    return rerank_stream(_lines_stream(spark, folder), job.target)
