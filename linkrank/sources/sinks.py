"""Writers for leaderboards and rank tables.

Two kinds of output exist:

* a leaderboard, at most k rows, written as exactly one CSV part file with a
  header, replacing whatever the target folder held;
* a full table, written in parallel as a new numbered version beside the older
  ones.  Spark marks a folder when all of it is written, and readers take the
  newest marked version: they see the old table or the new one, whenever a
  writer stops.  Nothing is renamed or deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPLETE = "_SUCCESS"


def write_single_csv(rows: DataFrame, path: str, header: bool = True) -> None:
    """Write a small, already ordered result as one CSV part file.

    ``coalesce(1)`` keeps the order of a top-k result and yields one part file.
    Strings are written as they are, white space included, and quoted where they
    hold a comma, quote or line break.
    """
    (
        rows.coalesce(1).write.mode("overwrite")
        .options(header=header, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def read_single_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a CSV written by :func:`write_single_csv`, whose strings are never null."""
    rows = spark.read.schema(schema).options(header=True, escape='"', multiLine=True, lineSep="\n").csv(path)
    return rows.select(*[F.coalesce(c, F.lit("")).alias(c) if kind == "string" else c for c, kind in rows.dtypes])


def _filesystem(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``."""
    fs, hpath = _filesystem(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for those that the caller made in this run."""
    fs, hpath = _filesystem(spark, path)
    fs.delete(hpath, True)


def write_version(df: DataFrame, table_dir: str, number: int) -> str:
    """Write ``df`` as version ``number`` of the table at ``table_dir``; returns its folder."""
    target = os.path.join(table_dir, f"{number:012d}-{uuid.uuid4().hex}")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(target)
    return target


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``; none if it doesn't exist."""
    fs, hpath = _filesystem(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def latest_version(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    """Number and folder of the newest complete version, or None before the first."""
    for name in reversed(child_folders(spark, table_dir)):
        folder = os.path.join(table_dir, name)
        if path_exists(spark, os.path.join(folder, COMPLETE)):
            return int(name.split("-")[0]), folder
    return None


def publish_table(df: DataFrame, table_dir: str, number: int | None = None) -> None:
    """Replace the table at ``table_dir`` by ``df``, which may read the old one.

    Versions are numbered on from the latest unless ``number`` is given.
    """
    if number is None:
        latest = latest_version(df.sparkSession, table_dir)
        number = latest[0] + 1 if latest else 0
    write_version(df, table_dir, number)


def read_published(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete version of a published table, or None if there is none."""
    latest = latest_version(spark, table_dir)
    return None if latest is None else spark.read.parquet(latest[1])
