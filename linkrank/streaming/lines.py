"""Structured Streaming plumbing for arriving dump lines.

Lines are read as a file stream with the declared ``link_lines`` schema and
processed micro-batch by micro-batch with ``foreachBatch``.  Every output a
batch writes goes to a folder named after its batch id and is written in
overwrite mode, so when a stopped query restarts from its checkpoint and
replays the last batch, the replay replaces that batch's output instead of
adding to it: each row lands exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.sinks import path_exists
from linkrank.sources.tables import LINK_LINES_SCHEMA

BATCH_COLUMN = "batch_id"


def read_line_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream of ``link_lines`` rows from the files at ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(LINK_LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def exact_file_glob(path: str) -> str:
    """A glob matching exactly one file; file streams need a folder or a glob."""
    return path[:-1] + f"[{path[-1]}]"


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                        checkpoint: str, timeout_s: float | None = None) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one batch's rows to ``<table_dir>/batch_id=<id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(os.path.join(table_dir, f"{BATCH_COLUMN}={batch_id}"))


def read_batches(spark: SparkSession, table_dir: str, schema: str,
                 before: int | None = None) -> DataFrame | None:
    """All batch folders of a table (optionally only batches before ``before``)."""
    if not path_exists(spark, table_dir):
        return None
    df = spark.read.schema(f"{schema}, {BATCH_COLUMN} BIGINT").parquet(table_dir)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < before)
    return df
