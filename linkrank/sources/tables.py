"""Declared schemas and readers for the tables a link-ranking team works with.

* ``link_lines``    one row per loaded line of a dump file, with provenance
* ``dump_manifest`` one row per dump file the publisher announced
* ``link_edges``    an edge list produced by an upstream extractor
* ``page_ranks``    rank vectors written by earlier ranking runs

Every reader declares its schema instead of inferring it, so a file with a
different layout fails at read time instead of flowing on with wrong types.
Readers only build a lazy scan; filters and projections applied later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINK_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

DUMP_MANIFEST_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("lang", StringType()),
        StructField("expected_lines", LongType()),
        StructField("published_at", TimestampType()),
        StructField("compression", StringType()),
    ]
)

LINK_EDGES_SCHEMA = StructType(
    [
        StructField("src", StringType()),
        StructField("dst", StringType()),
    ]
)

PAGE_RANKS_SCHEMA = StructType(
    [
        StructField("snapshot", StringType()),
        StructField("page", StringType()),
        StructField("rank", DoubleType()),
        StructField("computed_at", TimestampType()),
    ]
)

SCHEMAS = {
    "link_lines": LINK_LINES_SCHEMA,
    "dump_manifest": DUMP_MANIFEST_SCHEMA,
    "link_edges": LINK_EDGES_SCHEMA,
    "page_ranks": PAGE_RANKS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_lines")


def read_dump_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_manifest")


def read_link_edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_edges")


def read_page_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_ranks")
