"""Where iterative and restartable jobs keep their intermediate tables.

Iterative jobs cut their lineage by writing each round to a table in the
shared folder the cluster names in ``spark.checkpoint.dir``, so a lost
executor costs at most one round of recomputation.  That setting is read
from the session.  Only a session running in local mode without the setting
gets a fresh private folder, which is then registered as its checkpoint
directory; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.linkrank.outputDir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises when the session runs on a cluster without one: a folder local to
    the driver machine would not be visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running iterative jobs"
        )
    root = tempfile.mkdtemp(prefix="linkrank-checkpoint-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "linkrank", job, uuid.uuid4().hex)


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the checkpoint root and read back.

    Cuts the lineage: what reads the result survives lost executors without
    repeating the work above it, and sees one fixed set of rows.
    """
    path = os.path.join(new_run_dir(df.sparkSession, job), "rows")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """The session's setting ``name`` is ``value`` within the block."""
    before = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def saved_and_counted(df: DataFrame, job: str, what: Column | None = None) -> tuple[DataFrame, int]:
    """``saved`` together with how many rows there are, or for how many ``what`` holds, in one pass."""
    seen = Observation()
    written = saved(df.observe(seen, F.count_if(F.lit(True) if what is None else what).alias("n")), job)
    return written, seen.get.get("n", 0)


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs when the caller names no explicit target.

    ``spark.linkrank.outputDir`` wins; otherwise outputs go under the
    checkpoint root.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_root(spark), "linkrank-output")
